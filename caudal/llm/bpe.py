"""Byte-pair encoding and decoding with a compiled lexicon.

Frequent words are compiled into a minimal acyclic automaton whose equal suffixes are shared. Its edges
carry numbers that add up to the word's place in a list of ready token sequences. The tables lie in one
file that Spark hands to the executors, where all workers map it into memory. Words that are not in the
lexicon are merged by rank, many at a time, so the result is exact whatever the lexicon holds. A word that
occurs many times in a block of texts is encoded once.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.arrays import blocks, text_bytes

LETTER, NUMBER, OTHER, SPACE = range(4)
SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
NEVER = np.iinfo(np.int32).max
LONG = 256  # bytes of a word that is merged pair by pair


@lru_cache(1)
def kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    table = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[SPACES] = SPACE
    return table


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every start, ``counts`` numbers each, end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def word_starts(data: np.ndarray, offsets: np.ndarray, special: re.Pattern | None = None) -> np.ndarray:
    """Byte positions where a word begins in texts that lie end to end.

    A word is a run of letters, of digits or of other signs, each with one blank before it, if any;
    an English contraction ('s, 't, 'm, 'd, 're, 've, 'll); or white space without the character just
    before a word. Special tokens are words of their own."""
    if not len(data):
        return np.zeros(0, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind, n = kinds()[codes], len(codes)
    fresh = np.zeros(n + 1, bool)  # a text or segment begins here
    fresh[np.searchsorted(at, offsets)] = True
    fresh[n] = True
    inner = []
    for found in special.finditer(data.tobytes()) if special else ():
        if not ((offsets > found.start()) & (offsets < found.end())).any():
            a, b = np.searchsorted(at, found.span())
            fresh[[a, b]] = True
            inner.append(slice(a + 1, b))
    new_run = fresh[:n].copy()
    new_run[1:] |= kind[1:] != kind[:-1]
    blank_before = np.append(False, codes[:-1] == 32) & ~fresh[:n]
    space = kind == SPACE
    before_word = space & np.append(~space[1:], False) & ~fresh[1:]
    start = np.append((new_run & (space | ~blank_before)) | before_word, True)
    quotes = np.flatnonzero((codes == 39) & start[:n] & ~fresh[1:])
    if len(quotes):
        first = codes[quotes + 1]
        second = np.where(fresh[quotes + 2], 0, codes[np.minimum(quotes + 2, n - 1)])
        short = np.isin(first, [ord(c) for c in "stmd"])
        long = np.isin(first * 1024 + second, [ord(a) * 1024 + ord(b) for a, b in ("re", "ve", "ll")])
        for chosen, size in ((quotes[short], 2), (quotes[long], 3)):
            start[(chosen[:, None] + np.arange(1, size)).ravel()] = False
            start[chosen + size] = True
    for part in inner:
        start[part] = False
    return at[start[:n]]


def as_words(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Words that lie end to end as an Arrow array over the same bytes."""
    bounds = np.append(starts, len(data)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


class Merges:
    """A tokenizer's vocabulary: ids of bytes, ranks of pairs, and the bytes of every id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # Vocabulary files write every byte as a printable character: itself if it is one, else the next free one from 256.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        vocab = spec["model"]["vocab"]
        self.special = {x["content"].encode(): x["id"] for x in spec["added_tokens"]}
        texts = {i: bytes(shown[c] for c in word) for word, i in vocab.items() if i not in self.special.values()}
        texts |= {i: word for word, i in self.special.items()}
        self.texts = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.of_byte = np.array([vocab[c] for c in sorted(shown, key=shown.get)], np.int64)
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def ranks_at(self, places: np.ndarray, ids: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each of ``places``; ``NEVER`` if it is unknown or the word ends there."""
        after = np.minimum(places + 1, len(ids) - 1)
        keys = ids[places] << 32 | ids[after]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[found] == keys) & (word[places] == word[after]) & (places < after), self.ranks[found], NEVER)

    def encode_words(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many words end to end, and the number of ids of each word.

        In every pass each word merges its pair of lowest rank, wherever it occurs; a word without a
        known pair is done. Only pairs beside a merge are looked up again. Long words would need too many
        passes and are merged pair by pair."""
        short = np.flatnonzero(sizes <= LONG)
        word = np.repeat(short, sizes[short])
        ids = self.of_byte[data[spread(starts[short], sizes[short])]]
        done_words, done_ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in np.flatnonzero(sizes > LONG):
            merged = self.merge_long(self.of_byte[data[starts[i] : starts[i] + sizes[i]]].tolist())
            done_words.append(np.full(len(merged), i))
            done_ids.append(np.array(merged, np.int64))
        ranks = self.ranks_at(np.arange(len(ids)), ids, word)
        while len(ids):
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, heads), np.diff(np.append(heads, len(ids))))
            done = lowest == NEVER
            done_words.append(word[done])
            done_ids.append(ids[done])
            merge = (ranks == lowest) & ~done
            run = np.flatnonzero(merge)  # of a pair like "aa" in "aaaa", every second place merges
            first = np.append(True, np.diff(run) > 1) if len(run) else np.zeros(0, bool)
            run = run[(np.arange(len(run)) - np.maximum.accumulate(np.where(first, np.arange(len(run)), 0))) % 2 == 0]
            ids[run] = self.made[ranks[run]]
            keep = ~done
            keep[run + 1] = False
            merged = np.cumsum(keep)[run] - 1
            ids, word, ranks = ids[keep], word[keep], ranks[keep]
            beside = np.concatenate([merged, merged[merged > 0] - 1])
            ranks[beside] = self.ranks_at(beside, ids, word)
        words = np.concatenate(done_words)
        return np.concatenate(done_ids)[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(starts))

    @cached_property
    def pairs(self) -> dict[int, tuple[int, int]]:
        """Rank and merged id of every pair."""
        return dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.made[self.ranks].tolist())))

    def merge_long(self, ids: list[int]) -> list[int]:
        """Token ids of one long word, given those of its bytes. A queue holds its pairs by rank and place."""
        pairs, gone = self.pairs, -1
        after, before = [*range(1, len(ids)), gone], [gone, *range(len(ids) - 1)]
        queue = [(pairs[key][0], i, key) for i, key in enumerate(a << 32 | b for a, b in zip(ids, ids[1:])) if key in pairs]
        heapify(queue)
        while queue:
            _, left, key = heappop(queue)
            right = after[left]
            if right == gone or ids[left] << 32 | ids[right] != key:
                continue  # one of the two has been merged since
            ids[left], ids[right] = pairs[key][1], gone
            after[left] = after[right]
            after[right] = gone
            if after[left] != gone:
                before[after[left]] = left
            for first, second in ((before[left], left), (left, after[left])):
                if first != gone and second != gone and (key := ids[first] << 32 | ids[second]) in pairs:
                    heappush(queue, (pairs[key][0], first, key))
        return [i for i in ids if i != gone]


def automaton(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Minimal acyclic automaton of sorted, distinct words.

    Returns the class of every byte and a table with a row per state and a column per class: the next
    state in the upper half, and in the lower half the number of words that sort before those of this
    edge. Edge numbers along a word, one added for each word that ends on the way, give its place.
    Column 0 tells whether a word ends in the state."""
    classes = np.zeros(256, np.int64)
    used = sorted(set(b"".join(words)))
    classes[used] = np.arange(1, len(used) + 1)
    states: dict[tuple, int] = {}
    sizes: list[int] = []

    def close(final: bool, edges: list[tuple[int, int]]) -> int:
        """Number of the state with these edges; one that is there already is shared."""
        key = (final, *edges)
        if key not in states:
            states[key] = len(sizes)
            sizes.append(final + sum(sizes[to] for _, to in edges))
        return states[key]

    open_states: list[list] = [[False, []]]
    last = b""
    for word in [*words, b""]:
        shared = len(os.path.commonprefix([last, word]))
        while len(open_states) > shared + 1:
            final, edges = open_states.pop()
            open_states[-1][1].append((last[len(open_states) - 1], close(final, edges)))
        open_states += [[False, []] for _ in word[shared:]]
        open_states[-1][0] |= bool(word)
        last = word
    root = close(*open_states[0])
    table = np.zeros((len(sizes), len(used) + 1), np.int64)
    for (final, *edges), state in states.items():
        table[state, 0] = before = int(final)
        for byte, to in edges:
            table[state, classes[byte]] = (to + 1) << 32 | before
            before += sizes[to]
    return np.append(classes, root), table


@dataclass(frozen=True)
class Codec:
    """Encoder and decoder for the tasks of a Spark job; the lexicon's file travels with the job."""

    vocabulary: str
    lexicon: str

    def coded(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each block of texts: the token ids of its distinct words end to end, the number of ids of each,
        which of them every word is, and the number of words before each text and after the last."""
        merges, lexicon = opened(self.vocabulary, self.lexicon)
        data, offsets = text_bytes(texts)
        for first, end in blocks(offsets):
            part, bounds = data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
            starts = word_starts(part, bounds, lexicon.special)
            words = as_words(part, starts).dictionary_encode()
            distinct, places = text_bytes(words.dictionary)
            yield *lexicon.encode_words(merges, distinct, places[:-1], np.diff(places)), words.indices.to_numpy(), np.searchsorted(starts, bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and the offsets that part the texts; null is empty."""
        ids, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for tokens, counts, word, before in self.coded(texts):
            ids.append(tokens[spread((np.cumsum(counts) - counts)[word], counts[word])])
            sizes.append(np.diff(np.append(0, np.cumsum(counts[word]))[before]))
        return np.concatenate(ids), np.cumsum(np.concatenate(sizes))

    def sizes(self, texts: pa.Array) -> np.ndarray:
        """Number of token ids of every text."""
        sizes = [np.diff(np.append(0, np.cumsum(counts[word]))[before]) for _, counts, word, before in self.coded(texts)]
        return np.concatenate([np.zeros(0, np.int64), *sizes])

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of token ids in UTF-8; bytes that form no character become replacement marks."""
        _, lexicon = opened(self.vocabulary, self.lexicon)
        sizes = lexicon.token_sizes[ids]
        return lexicon.token_bytes[spread(lexicon.token_starts[ids], sizes)].tobytes().decode("utf-8", "replace").encode()

    def ids(self, text: Column | str) -> Column:
        """Column of token ids."""

        def compute(texts: pa.Array) -> pa.Array:
            ids, offsets = self.encode(texts)
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

        return F.arrow_udf(compute, "array<int>")(text)

    def count(self, text: Column | str) -> Column:
        """Column of the number of tokens; a null text has none."""
        return F.arrow_udf(lambda texts: pa.array(self.sizes(texts), pa.int64()), "long")(text)

    def text(self, ids: Column | str) -> Column:
        """Column of texts from a column of token ids; null gives an empty text."""

        def compute(lists: pa.Array) -> pa.Array:
            return pa.array([self.decode(np.array(x or [], np.int64)).decode() for x in lists.to_pylist()], pa.string())

        return F.arrow_udf(compute, "string")(ids)

    def digests(self, text: Column | str) -> Column:
        """Column of structs that describe a text's encoding and what it decodes to: ``n_tokens``,
        ``ids_sha256`` (ids as little-endian unsigned 32-bit integers) and ``decoded_sha256``."""

        def compute(texts: pa.Array) -> pa.Array:
            ids, offsets = self.encode(texts)
            parts = [ids[a:b] for a, b in zip(offsets, offsets[1:])]
            coded = [sha256(x.astype("<u4").tobytes()).hexdigest() for x in parts]
            decoded = [sha256(self.decode(x)).hexdigest() for x in parts]
            return pa.StructArray.from_arrays(
                [pa.array(np.diff(offsets), pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

        return F.arrow_udf(compute, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


class Lexicon:
    """The compiled tables, as views of a memory-mapped file of 64-bit integers.

    The file begins with the sizes of its parts: byte classes and root, automaton, places and ids of the
    ready sequences, places and bytes of all tokens."""

    @staticmethod
    def write(path: str, merges: Merges, words: list[bytes]) -> None:
        words = sorted({*words, *merges.special} - {b""})
        data, sizes = np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words])
        ids, counts = merges.encode_words(data, np.cumsum(sizes) - sizes, sizes)
        ready = np.split(ids, np.cumsum(counts)[:-1])
        ready = [[merges.special[w]] if w in merges.special else ids for w, ids in zip(words, ready)]
        classes, table = automaton(words)
        packed = b"".join(merges.texts)
        parts = [
            classes, table.ravel(), np.cumsum([0, *map(len, ready)]), np.concatenate(ready),
            np.cumsum([0, *map(len, merges.texts)]), np.frombuffer(packed + bytes(-len(packed) % 8), np.int64),
        ]
        np.concatenate([[len(p) for p in parts], *parts]).astype(np.int64).tofile(path)

    def __init__(self, path: str, merges: Merges):
        whole = np.memmap(path, np.int64, "r")
        classes, table, ready, self.ready_ids, tokens, packed = np.split(whole[6:], np.cumsum(whole[:5]))
        self.classes, self.root = np.array(classes[:256]), int(classes[256])
        self.width = int(self.classes.max()) + 1
        self.table = table
        self.ready_starts, self.ready_sizes = ready[:-1], np.diff(ready)
        self.token_starts, self.token_sizes, self.token_bytes = np.array(tokens[:-1]), np.diff(tokens), packed.view(np.uint8)
        self.special = re.compile(b"|".join(map(re.escape, sorted(merges.special, key=len, reverse=True)))) if merges.special else None

    def places(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Place of every word in the lexicon, -1 if it is not there. All words take a step at a time."""
        found = np.full(len(starts), -1)
        row, at, left = np.arange(len(starts)), starts, sizes
        state, place = np.full(len(starts), self.root * self.width), np.zeros(len(starts), np.int64)
        while len(row):
            kind = self.classes[data[at]]
            edge = np.where(kind > 0, self.table[state + kind], 0)
            on = np.flatnonzero(edge)
            row, at, left, edge = row[on], at[on] + 1, left[on] - 1, edge[on]
            state, place = ((edge >> 32) - 1) * self.width, place[on] + (edge & 0xFFFFFFFF)
            over = left == 0
            ends = over & (self.table[state] == 1)
            found[row[ends]] = place[ends]
            on = np.flatnonzero(~over)
            row, at, left, state, place = row[on], at[on], left[on], state[on], place[on]
        return found

    def encode_words(self, merges: Merges, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``Merges.encode_words``, with ready sequences for the words that the lexicon has."""
        places = self.places(data, starts, sizes)
        new = np.flatnonzero(places < 0)
        ids, counts = merges.encode_words(data, starts[new], sizes[new])
        begin, count = self.ready_starts[places], self.ready_sizes[places]
        begin[new], count[new] = len(self.ready_ids) + np.cumsum(counts) - counts, counts
        return np.concatenate([self.ready_ids, ids])[spread(begin, count)], count


@lru_cache(2)
def opened(vocabulary: str, lexicon: str) -> tuple[Merges, Lexicon]:
    """Tables of this worker process, from the files that came with the job."""
    merges = Merges(SparkFiles.get(vocabulary))
    return merges, Lexicon(SparkFiles.get(lexicon), merges)


def frequent_words(docs: DataFrame, text_col: str, words: int, sample_rows: int | None = None) -> list[bytes]:
    """The most frequent words of all texts, or of about ``sample_rows`` texts drawn by chance with a fixed seed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            found = [pa.table({"word": pa.array([], pa.large_binary()), "n": pa.array([], pa.int64())})]
            for first, end in blocks(offsets):
                part = data[offsets[first] : offsets[end]]
                words, n = pc.value_counts(as_words(part, word_starts(part, offsets[first : end + 1] - offsets[first]))).flatten()
                found.append(pa.table({"word": words, "n": n}).filter(pc.less_equal(pc.binary_length(words), 32)))
            counts = pa.concat_tables(found).group_by("word", use_threads=False).aggregate([("n", "sum")])
            yield from counts.select(["word", "n_sum"]).cast(pa.schema([("word", pa.binary()), ("n_sum", pa.int64())])).rename_columns(["word", "n"]).to_batches()

    texts = docs.select(text_col)
    if sample_rows is not None:
        texts = texts.sample(min(1.0, sample_rows / max(1, docs.count())), seed=1)
    counts = texts.mapInArrow(count, "word binary, n long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(words)
    return [bytes(r.word) for r in top.collect()]


def build_codec(docs: DataFrame, vocabulary: str, text_col: str = "text", words: int = 60_000, sample_rows: int | None = None) -> Codec:
    """A codec for the byte-level vocabulary file ``vocabulary``, with a lexicon of the frequent words
    of ``docs``. All texts count, unless ``sample_rows`` bounds the cost. The lexicon changes the speed only.

    Special tokens in a text are encoded as such, and no others are added."""
    context = docs.sparkSession.sparkContext
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".bin")
    os.close(handle)
    Lexicon.write(path, Merges(vocabulary), frequent_words(docs, text_col, words, sample_rows))
    for file in (vocabulary, path):
        context.addFile(file)
    return Codec(os.path.basename(vocabulary), os.path.basename(path))

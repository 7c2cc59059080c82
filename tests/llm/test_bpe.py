"""The codec against the tokenizers library, on texts made up for the test."""

import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from caudal.llm import bpe

PIECES = [
    "'", "s", "t", "re", "ve", "ll", "d", "m", " ", "  ", "\n", "\t", "\xa0", "　", "é", "日本", "1", "²", "!", "word", " the",
    "<|endoftext|>", "<|endof", "aaaa", "====", "😀", "\x85", "​", "Ⅷ", "'S", "\x1c", "İ", "́",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_texts_equal_the_library(spark, vocabulary):
    rng = random.Random(1)
    texts = ["", None, "'", "a" * 3000, "ab" * 2000, " " * 999, *("".join(rng.choices(letters, k=9000)) for letters in ("ab", "etaoin", "eéß日"))] + ["".join(rng.choices(PIECES, k=rng.randint(1, 14))) for _ in range(4000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    codec = bpe.build_codec(docs, vocabulary, words=500, sample_rows=1000)
    coded = docs.select("doc_id", codec.ids("text").alias("ids"), codec.digests("text").alias("d"))
    library = Tokenizer.from_file(vocabulary)
    for row in coded.select("*", codec.text("ids").alias("back")).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.back == library.decode(want, skip_special_tokens=False) == (texts[row.doc_id] or "")
        assert row.d.n_tokens == len(want)
        assert row.d.ids_sha256 == sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert row.d.decoded_sha256 == sha256(row.back.encode()).hexdigest()
    assert bpe.build_codec(docs.limit(0), vocabulary) and docs.limit(0).select(codec.ids("text")).count() == 0


def test_automaton_numbers_words_in_order_and_shares_suffixes():
    words = sorted({a + b + c for a in (b"", b"un", b"re") for b in (b"do", b"tie", b"wind") for c in (b"", b"s", b"ing")})
    classes, table = bpe.automaton(words)
    for place, word in enumerate(words):
        state, total = int(classes[256]), 0
        for byte in word:
            edge = int(table[state, classes[byte]])
            assert edge
            state, total = (edge >> 32) - 1, total + (edge & 0xFFFFFFFF)
        assert total == place and table[state, 0]
    assert len(table) < 20


def test_words_of_all_texts_count(spark):
    """The frequent word stands in the last of many texts, all made up for the test."""
    docs = spark.range(12_000, numPartitions=3).selectExpr("if(id = 11999, repeat('zyx ', 20000), 'a') AS text")
    assert bpe.frequent_words(docs, "text", 1) == [b" zyx"]


def test_a_repeated_word_is_encoded_once(vocabulary, tmp_path, monkeypatch):
    """Texts made up for the test."""
    merges, path = bpe.Merges(vocabulary), str(tmp_path / "lexicon")
    bpe.Lexicon.write(path, merges, [b" the"])
    monkeypatch.setattr(bpe, "opened", lambda *_: (merges, bpe.Lexicon(path, merges)))
    codec, texts = bpe.Codec("", ""), ["qzyx" + " qzyx the" * 999, None, " qzyx", ""]
    ((_, counts, word, _),) = codec.coded(pa.array(texts))
    assert len(counts) == 3 and len(word) == 2000
    library = Tokenizer.from_file(vocabulary)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    ids, offsets = codec.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want
    assert codec.sizes(pa.array(texts)).tolist() == [len(x) for x in want]

"""Importance resampling against a plain restatement."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import regex

from caudal.llm import importance


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def features(text, longest):
    w = words(text)
    return [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def plain(docs, target, longest, percent=10, buckets=10_000):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in features(text, longest)) for texts in ([d[1] for d in docs], target))
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))
    rows = []
    for i, text in docs:
        found = features(text, longest)
        weight = sum(gain(bucket(f)) for f in found)
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r, (_, text) in zip(rows, docs) if len(words(text)) >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


def test_equals_plain_restatement(spark):
    rng = random.Random(5)
    pool = ["".join(rng.choices("abcdeÉß9", k=rng.randint(1, 6))) for _ in range(200)]  # invented words
    text = lambda part: "".join(rng.choice(part) + rng.choice([" ", ", ", "\n\n", "-", "İ"]) for _ in range(rng.choice([3, 19, 20, 60])))
    docs = [(i, text(pool[: 50 + i])) for i in range(150)] + [(150, None), (151, ""), (152, " .,! "), (153, "Aa " * 5000)]
    target = [text(pool[:40]) for _ in range(20)] + [None]
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 3):
        got = importance.resample(rows, wanted, longest=longest).collect()
        assert sorted(map(tuple, got)) == plain(docs, target, longest)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(7, "one two " * 15), (7, "one two " * 15), (None, "one two " * 15)], "doc_id long, text string")
    none = docs.limit(0)
    assert importance.resample(none, docs).count() == 0
    got = importance.resample(docs, none, percent=70).collect()
    assert sorted((str(r.doc_id), r.rank or 0) for r in got)[:2] in ([("7", 0), ("7", 1)], [("7", 1), ("7", 2)])
    assert sorted(r.rank or 0 for r in got) == [0, 1, 2]


def test_pieces_of_long_texts_lose_no_sequence(monkeypatch):
    monkeypatch.setattr(importance, "PIECE", 50)
    text = " ".join(f"w{i}" for i in range(400))
    for n, pattern in enumerate(importance.patterns(4), 1):
        got = np.concatenate(list(importance.sequences(text.encode(), pattern, n)))
        assert got.tolist() == [zlib.crc32(f.encode()) for f in features(text, n) if f.count(" ") == n - 1]
    assert regex.findall(rb" \K[^ ]++", b" a b", overlapped=True) == [b"a", b"b"]

"""Syncmer anchors against a plain restatement, and what fingerprints say about edited texts."""

import random

import numpy as np

from caudal.llm import syncmers


def test_anchors_are_closed_syncmers_and_free_of_context():
    rng = random.Random(8)
    data = np.frombuffer(bytes(rng.choices(b"abcd efgh", k=800)), np.uint8)
    order = [int(syncmers.mixed(np.frombuffer(data[i : i + 8].tobytes(), np.uint64))[0]) for i in range(len(data) - 7)]
    want = [i for i in range(len(data) - 15) if min(order[i : i + 9]) in (order[i], order[i + 8])]
    at, hashes = syncmers.anchors(data)
    assert at.tolist() == want
    part, same = syncmers.anchors(data[100:500])
    assert (same == hashes[np.isin(at, part + 100)]).all()


def test_likeness_of_copies_edits_and_strangers(spark):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))
    one, other = text(900), text(900)
    half = len(one) // 2
    rows = [(one, one), (one, one[:half] + other[:half]), (one, other), (one, "New start. " + one), (None, ""), ("", one), ("short", "short"), ("short", "other"), ("é" * 20, "é" * 20)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(syncmers.likeness(syncmers.fingerprint("a"), syncmers.fingerprint("b"))).collect()]
    assert got[0] == got[4] == got[6] == got[8] == 1
    assert 0.3 < got[1] < 0.7 and got[2] < 0.05 and got[3] > 0.9
    assert got[5] == got[7] == 0


def test_passage_shared_by_long_texts_counts(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))
    passage = text(200)
    rows = [(f"{text(9000)} {passage} {text(8000)}", f"{text(3000)} {passage} {text(14000)}"), (text(17000), text(17000))]
    df = spark.createDataFrame(rows, "a string, b string")
    shared, apart = (r[0] for r in df.select(syncmers.likeness(syncmers.fingerprint("a"), syncmers.fingerprint("b"))).collect())
    assert shared > 0.004 > apart


def test_next_text_loses_no_row(spark):
    ids = [None, None, 3, 3, 3, 10**12, -5, *range(100, 160)]
    docs = spark.createDataFrame([(i, f"text {n}" if n % 9 else None, "x") for n, i in enumerate(ids)], "doc_id long, text string, slice string")
    want = sorted(((i is not None, i or 0), t or "") for i, t, _ in docs.collect())
    want = sorted((str(i[1]) if i[0] else "None", t, after) for (i, t), (_, after) in zip(want, want[1:] + want[:1]))
    for slices in (1, 4, 10_000):
        got = syncmers.with_next_text(docs.repartition(5), slice_rows=3, most_slices=slices).collect()
        assert sorted((str(r.id), r.text, r.next_text) for r in got) == want
    assert syncmers.with_next_text(docs.limit(0)).count() == 0

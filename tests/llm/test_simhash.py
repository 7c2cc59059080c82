"""SimHash groups against a plain restatement of the rules over all pairs."""

import random

import numpy as np
import xxhash

from caudal.llm import simhash
from caudal.llm.components import connected_components


def plain_print(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, within):
    group = {i: i for i in range(len(prints))}
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= within:
                a, b = group[i], group[j]
                group = {k: min(a, b) if g in (a, b) else g for k, g in group.items()}
    return group


def made_up_texts():
    """Invented word salad: originals, exact copies, copies with one changed word, odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeilnorstu", k=rng.randint(2, 8))) for _ in range(300)]
    texts = []
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([2, 5, 30, 200]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            if rng.random() < 0.6:
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts + [None, "", " \t\n", "É É É", "One", "ONE", "one\x0btwo\x1cthree", "x " * 5000]


def test_groups_equal_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_print(t) for t in texts]
    group = plain_groups(prints, 2)
    assert len(got) == len(texts)
    for i, p in enumerate(prints):
        assert got[i].fingerprint == f"{p:016x}"
        assert got[i].component_id == group[i]
    kept = {r.doc_id for r in simhash.keep_one(docs).collect()}
    assert kept == set(group.values())


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "A b c"), (4, "a b c"), (None, "other words here")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicates(docs).collect())
    assert got == [("4", "4"), ("4", "4"), ("None", "4"), ("None", "None")]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_tree_search_finds_every_close_pair():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 1 << 63, 3000, np.uint64)
    ball = points[0] ^ (np.uint64(1) << rng.integers(0, 12, 1500, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 12, 1500, np.uint64))
    points = np.unique(np.concatenate([points, ball, points[:200] ^ np.uint64(5)]))
    want = {(i, j) for i in range(len(points)) for j in np.nonzero(np.bitwise_count(points ^ points[i]) <= 2)[0] if i < j}
    found = {(min(i, j), max(i, j)) for a, b in simhash.near_pairs(points, 2, leaf=64) for i, j in zip(a, b)}
    assert found == want
    # The same through shards planned from a part of the points, some of them dealt in slices.
    tree = simhash.build_tree(points[::7], 2, 16)
    met = set()
    for _, rows in simhash.visits(tree, points, np.arange(len(points)), 2):
        for a, b in simhash.near_pairs(points[rows], 2):
            met |= {(min(i, j), max(i, j)) for i, j in zip(rows[a], rows[b])}
    assert met == want


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 400)] + [(7, 7), (None, 3), (500, 499)]
    got = dict(connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    want = {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 400)} | {500: 499}
    assert got == want


def test_repeated_ids_lose_no_text(spark):
    one, other = "a b c d e f", "quite another text stands here"
    rows = [(2, one), (4, one), (4, other), (6, other + " now and then it goes on"), (6, other + " now and then it goes on"), (None, one), (None, one)]
    kept = simhash.keep_one(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, root string"))
    assert kept.columns == ["doc_id", "text", "root"]
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == sorted([("2", one), ("4", other), ("6", rows[3][1]), ("None", one), ("None", one)])

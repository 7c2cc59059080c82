"""Neighbour search against brute force."""

import numpy as np

from caudal.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(vectors, query, k):
    points = np.array([v for _, v in vectors], np.float32).astype(float)
    ids = np.array([i for i, _ in vectors])
    scores = points @ points[ids == query][0]
    return [i for i in ids[np.lexsort((ids, -np.round(scores, 12)))] if i != query][:k]


def test_recall_order_and_ties(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = [(i, (centres[i % 12] + 0.5 * rng.standard_normal(16)).tolist()) for i in range(3000)]
    vectors += [(3000 + i, vectors[7][1]) for i in range(400)]  # one vector many times
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] + [1.0] * 15), (5080, [1.0, 2.0]), (None, [1.0] * 16), (5100, [float("inf")] * 16)]
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], SCHEMA).repartition(5)
    rows = neighbours.search(df, df.where("vec_id % 20 = 0"), k=20, block_rows=300, sample_rows=2000).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    queries = [i for i, _ in vectors if i % 20 == 0]
    assert sorted(got) == queries and all(len(g) == 20 for g in got.values())
    table = {i: np.array(v, np.float32).astype(float) for i, v in vectors}
    hits = 0
    for q in queries:
        hits += len({i for i, _ in got[q]} & {*brute(vectors, q, 20)})
        assert got[q] == sorted(got[q], key=lambda x: (-x[1], x[0]))
        assert all(abs(s - table[q] @ table[i]) < 1e-9 and i != q for i, s in got[q])
    assert hits >= 0.9 * 20 * len(queries)
    assert [i for i, _ in got[3000]] == [7, *range(3001, 3020)]


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)], "x") for i in range(5)], SCHEMA)
    rows = neighbours.search(df, df.where("vec_id = 0")).collect()
    assert [(r.rank, r.vec_id) for r in sorted(rows, key=lambda r: r.rank)] == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert neighbours.search(df.limit(0), df).count() == 0


def test_small_parts_still_give_k_rows(spark):
    rng = np.random.default_rng(5)
    far = np.where(np.arange(400) % 50 == 0, -1.0, 1.0)  # 8 vectors point the other way
    points = 0.1 * rng.standard_normal((400, 8)) + far[:, None]
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(points)], SCHEMA)
    found = neighbours.search(df, df.where("vec_id % 20 = 0"), k=20).groupBy("query_id").count().collect()
    assert len(found) == 20 and all(r["count"] == 20 for r in found)
    assert neighbours.enough_parts([10, 30, 5, 0], 20) == 4 and neighbours.enough_parts([50, 30, 40], 20) == 1


def test_order_does_not_depend_on_length(spark):
    rng = np.random.default_rng(9)
    points = rng.standard_normal((600, 12))
    for factor in (1.0, 1e-7, 1e7):
        scaled = points * factor
        df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(scaled)], "vec_id long, embedding array<double>, score string")
        got = {}
        for r in neighbours.search(df, df.where("vec_id % 20 = 0"), k=5, depth=0).collect():
            got.setdefault(r.query_id, {})[r.rank] = r.vec_id
        for query, ranks in got.items():
            scores = (scaled * scaled[query]).sum(1)
            want = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:5]
            assert [ranks[r] for r in range(1, 6)] == want

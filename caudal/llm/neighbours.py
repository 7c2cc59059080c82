"""Approximate nearest neighbours with learnt partitions.

The neighbour graph of a sample is cut into parts of equal size with few edges between them. A small
classifier learns which part a vector belongs to; it assigns every row to its likeliest part and sends a
query to as many likely parts as a test on the sample asks for. There all rows are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from caudal.llm.arrays import stored


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of number lists of one length as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def nearest(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k points with the largest inner product for each query, in blocks of queries."""
    found = [np.argpartition(-(queries[i : i + 512] @ points.T), k - 1, axis=1)[:, :k] for i in range(0, len(queries), 512)]
    return np.concatenate(found)


def balanced_parts(points: np.ndarray, depth: int, neighbours: int = 10) -> np.ndarray:
    """Number of the part of each point, 2 ** depth parts whose sizes differ by at most one per halving.

    Each halving follows the graph: values that start at random are averaged over neighbours again and
    again until they vary slowly along edges, then the points are cut at the median value."""
    part, rng = np.zeros(len(points), np.int64), np.random.default_rng(0)
    for _ in range(depth):
        halves = np.zeros(len(points), np.int64)
        for p in np.unique(part):
            rows = np.flatnonzero(part == p)
            if len(rows) < 2:
                continue
            links = nearest(points[rows], points[rows], min(neighbours + 1, len(rows)))
            values = rng.standard_normal(len(rows))
            for _ in range(60):
                back = np.bincount(links.ravel(), np.repeat(values, links.shape[1]), len(rows))
                values = values[links].mean(1) + back / links.shape[1]
                values -= values.mean()
                values /= np.abs(values).max() or 1.0
            halves[rows[np.argsort(values, kind="stable")[len(rows) // 2 :]]] = 1
        part = 2 * part + halves
    return part


def fit_classifier(points: np.ndarray, part: np.ndarray, parts: int, steps: int = 300, rate: float = 0.5) -> np.ndarray:
    """Weights of a softmax classifier from vectors (and a constant) to parts, by gradient steps with momentum."""
    inputs, wanted = with_constant(points), np.eye(parts)[part]
    weights, speed = np.zeros((inputs.shape[1], parts)), 0.0
    for _ in range(steps):
        scores = inputs @ weights
        chance = np.exp(scores - scores.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        speed = 0.9 * speed + inputs.T @ (wanted - chance) / len(points) * parts
        weights += rate * speed
    return weights


def with_constant(points: np.ndarray) -> np.ndarray:
    """Unit vectors with a last component of 1; only the direction decides on the part."""
    return np.hstack([points / np.linalg.norm(points, axis=1, keepdims=True), np.ones((len(points), 1))])


@dataclass(frozen=True)
class Router:
    """Classifier of the parts, and how many of the likeliest ones a query visits."""

    weights: np.ndarray
    probes: int

    def likeliest(self, vector: Column | str, count: int) -> Column:
        """Column with the numbers of the ``count`` likeliest parts of a vector."""

        def compute(vectors: pa.Array) -> pa.Array:
            if not len(vectors):
                return pa.array([], pa.list_(pa.int32()))
            order = np.argsort(-(with_constant(matrix(vectors)) @ self.weights), axis=1, kind="stable")[:, :count]
            return pa.ListArray.from_arrays(pa.array(np.arange(len(order) + 1) * order.shape[1], pa.int32()), pa.array(order.ravel(), pa.int32()))

        return F.arrow_udf(compute, "array<int>")(vector)


def learn_router(sample: np.ndarray, depth: int = 5, k: int = 20, recall: float = 0.97) -> Router:
    """Fit parts and classifier to a sample, and find the number of parts in which its own nearest
    neighbours are found with the wished recall."""
    depth = min(depth, int(np.log2(max(1, len(sample) // 64))) if len(sample) >= 64 else 0)
    part = balanced_parts(sample, depth)
    weights = fit_classifier(sample, part, 2**depth)
    scores = with_constant(sample) @ weights
    home, queries = scores.argmax(1), slice(0, 1000)
    ranks = np.argsort(np.argsort(-scores[queries], axis=1, kind="stable"), axis=1)
    near = nearest(sample[queries], sample, min(k + 1, len(sample)))
    needed = np.sort(np.take_along_axis(ranks, home[near], 1).ravel())
    return Router(weights, int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that have an id and a vector of the commonest length with
    finite components, not all of them zero."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (size["size"] if size else 0))


def sizes(placed: DataFrame) -> dict[int, int]:
    """Number of rows in each part."""
    return {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}


def enough_parts(counts: list[int], k: int) -> int:
    """How many parts a query must visit to meet ``k`` rows beside its own, whichever parts they are."""
    met = np.cumsum(np.sort(counts))
    return min(len(counts), int(np.searchsorted(met, k, "right")) + 1)


def best(queries: pa.Table, rows: pa.Table, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every query id the k best rows other than its own, and their scores; ties to smaller ids.

    A product of matrices finds the candidates. As it may round equal rows unequally, all rows within its
    error of the k-th are compared again by plain sums of products, which alone decide."""
    order = np.argsort(rows["id"].to_numpy(), kind="stable")
    ids, points = rows["id"].to_numpy()[order], matrix(rows["vector"])[order]
    wanted, asked = queries["id"].to_numpy(), matrix(queries["vector"])
    error = 4 * np.finfo(float).eps * points.shape[1] * np.linalg.norm(points, axis=1).max()
    for start in range(0, len(wanted), 256):
        products = asked[start : start + 256] @ points.T
        for query, vector, row in zip(wanted[start : start + 256], asked[start : start + 256], products):
            row[ids == query] = -np.inf
            count = min(k, int((row > -np.inf).sum()))
            if not count:
                continue
            near = np.flatnonzero(row >= np.partition(row, len(row) - count)[len(row) - count] - error * np.linalg.norm(vector))
            near = near[row[near] > -np.inf]
            scores = (points[near] * vector).sum(1)
            chosen = np.argsort(-scores, kind="stable")[:count]
            yield query, ids[near[chosen]], scores[chosen]


def search(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
    depth: int = 5, recall: float = 0.97, sample_rows: int = 8_000, block_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank`` from 1, the row's id and
    ``score``, the inner product in double precision. Ties go to the smaller id; a row with the query's
    own id is left out.

    At most about ``sample_rows`` vectors, drawn with a fixed seed, train the partitions; every row is
    indexed. Parts with many rows or queries are searched in blocks of at most about ``block_rows``, so
    no task grows with the table. Rows without an id, and vectors that are null, zero, not finite or not
    of the commonest length, take no part. Further columns are ignored.
    """
    rows = stored(usable(vectors, id_col, vector_col), "vectors")
    total = rows.count()
    asked = usable(queries, id_col, vector_col)
    if not total:
        return asked.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score")).limit(0)
    sample = matrix(rows.select("vector").sample(min(1.0, sample_rows / total), seed=1).limit(2 * sample_rows).toArrow()["vector"])
    router = learn_router(sample if len(sample) else matrix(rows.select("vector").limit(1).toArrow()["vector"]), depth, k, recall)
    placed = stored(rows.withColumn("part", router.likeliest("vector", 1)[0]), "placed")
    rows_in = sizes(placed)
    probes = max(router.probes, enough_parts([rows_in.get(p, 0) for p in range(router.weights.shape[1])], k))
    sent = stored(asked.withColumn("part", F.explode(router.likeliest("vector", probes))), "sent")

    def cut(counts: dict[int, int]) -> Column:
        """Number of blocks of each part."""
        return F.coalesce(*[F.when(F.col("part") == p, -(-n // block_rows)) for p, n in counts.items() if n > block_rows], F.lit(1))

    row_blocks, query_blocks = cut(rows_in), cut(sizes(sent))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), blocks - 1))
    own = lambda blocks: F.pmod(F.xxhash64("id"), blocks).cast("int")
    placed = placed.withColumn("a", own(row_blocks)).withColumn("b", every(query_blocks))
    sent = sent.withColumn("b", own(query_blocks)).withColumn("a", every(row_blocks))

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = list(best(queries, rows, k)) if len(queries) and len(rows) else []
        return pa.table({
            "query_id": pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
            "id": pa.array(np.concatenate([np.zeros(0, np.int64), *(f[1] for f in found)]), pa.int64()),
            "score": pa.array(np.concatenate([np.zeros(0), *(f[2] for f in found)]), pa.float64()),
        })

    keys = ["part", "a", "b"]
    found = sent.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(compare, "query_id long, id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")

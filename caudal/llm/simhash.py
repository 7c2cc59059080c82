"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint holds 64 majority bits over the hashes of a document's word shingles. Documents whose
fingerprints differ in few bits are linked, and linked documents form a group.

The search partitions the distinct fingerprints by Hamming distance: every inner node of a
vantage-point tree has a fingerprint and a distance, and sends the closer ones one way and the others
the other way. By the triangle inequality a link across that border has its closer end within the
link distance of the border, so only those ends visit both sides. Every pair meets in some shard, and
each shard is searched by a deeper tree of the same kind. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.arrays import stored, text_bytes
from caudal.llm.components import connected_components

SEED = 42
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of one UTF-8 text: bit i is set if it is set in over half of the shingles' XXH64.

    ASCII letters count in lower case, words are parted by ASCII white space, and repeated shingles
    count each time. Fewer words than ``shingle`` make one shingle; no word gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else iter([words])
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, total, CHUNK):
        n = min(CHUNK, total - start)
        hashes = np.fromiter((digest(join(next(parts)), SEED) for _ in range(n)), np.uint64, n)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(n, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > total).view(np.uint64)[0])


def fingerprints(text: Column | str, shingle: int = 3) -> Column:
    """Column of fingerprints (as signed 64-bit integers) of a text column; null counts as empty."""

    def compute(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        found = [fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(offsets, offsets[1:])]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return F.arrow_udf(compute, "long")(text)


def distances(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point)


def split(points: np.ndarray, within: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """Vantage point and border distance whose larger side holds the fewest points, overlap included.

    Tries a few points as vantage points. None if every split leaves one side nearly whole, as in a
    set of points that all lie within a few bits of each other."""
    best = (len(points) * 0.9, None)
    for vantage in points[rng.integers(0, len(points), 8)]:
        upto = np.cumsum(np.bincount(distances(points, vantage), minlength=65))
        inner = upto[:-1]
        outer = len(points) - np.concatenate([np.zeros(within, np.int64), upto])[:64]
        sizes = np.maximum(inner, outer)
        border = int(sizes.argmin())
        if sizes[border] < best[0]:
            best = (sizes[border], (vantage, border))
    return best[1]


def sides(points: np.ndarray, node: tuple[np.uint64, int], within: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the points of the inner and outer side; those just inside the border are in both."""
    far = distances(points, node[0]).astype(np.int16)
    return far <= node[1], far > node[1] - within


@dataclass(frozen=True)
class Tree:
    """Inner nodes carry a vantage point, a border and two subtrees; leaves carry a shard number and
    the number of slices its points are dealt to."""

    node: tuple[np.uint64, int] | None = None
    inner: Tree | None = None
    outer: Tree | None = None
    shard: int = 0
    slices: int = 1


def build_tree(sample: np.ndarray, within: int, leaf: int) -> Tree:
    """Tree over a sample of distinct fingerprints whose leaves hold about ``leaf`` of them.

    A leaf that no border can divide is dealt in slices; every two slices meet in a shard of their own."""
    rng, shards = np.random.default_rng(SEED), iter(range(1 << 62))

    def grow(points: np.ndarray) -> Tree:
        node = split(points, within, rng) if len(points) > leaf else None
        if node is None:
            return Tree(shard=next(shards), slices=-(-len(points) // (4 * leaf)) or 1)
        inner, outer = sides(points, node, within)
        return Tree(node, grow(points[inner]), grow(points[outer]))

    return grow(sample)


def visits(tree: Tree, points: np.ndarray, rows: np.ndarray, within: int) -> Iterator[tuple[str, np.ndarray]]:
    """The shards that points visit, each with the row numbers of its visitors."""
    if tree.node is None:
        part = (points * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(tree.slices)
        for i in range(tree.slices):
            for j in range(i, tree.slices):
                yield f"{tree.shard}/{i}/{j}", rows[(part == i) | (part == j)]
        return
    for subtree, mask in zip((tree.inner, tree.outer), sides(points, tree.node, within)):
        if mask.any():
            yield from visits(subtree, points[mask], rows[mask], within)


def near_pairs(points: np.ndarray, within: int, leaf: int = 384) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions whose points differ in at most ``within`` bits, in batches; some repeat."""
    rng, todo = np.random.default_rng(SEED), [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        node = split(points[rows], within, rng) if len(rows) > leaf else None
        if node is not None:
            todo += [rows[mask] for mask in sides(points[rows], node, within)]
            continue
        for start in range(0, len(rows), leaf):
            block = rows[start : start + leaf]
            i, j = np.nonzero(np.bitwise_count(points[block, None] ^ points[None, rows[start:]]) <= within)
            yield block[i[i < j]], rows[start:][j[i < j]]


def joined(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Union of the groups of i and j; a label is the smallest position in its group."""
    while True:
        a, b = labels[i], labels[j]
        if (a == b).all():
            return labels
        low = np.minimum(a, b)
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        while (labels != (up := labels[labels])).any():
            labels = up


def grouped(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, within: int = 2,
    shard_rows: int = 10_000, sample_rows: int = 50_000,
) -> DataFrame:
    """One row per document: ``id``, ``print``, the ``root`` fingerprint of its group and the smallest id in
    that group, ``component_id``."""
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("print")), "prints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("id")), "distinct")
    total = distinct.count()
    sample = distinct.select("print").sample(min(1.0, sample_rows / max(1, total)), seed=SEED).toArrow()
    sample = np.sort(sample["print"].to_numpy()).view(np.uint64)
    tree = build_tree(sample, within, max(16, len(sample) * shard_rows // max(1, total)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["print"].to_numpy().view(np.uint64)
            for shard, rows in visits(tree, points, np.arange(len(points)), within):
                if len(rows):
                    yield pa.RecordBatch.from_arrays([pa.repeat(shard, len(rows)), pa.array(points[rows].view(np.int64))], ["shard", "print"])

    def link(shard: pa.Table) -> pa.Table:
        points = shard["print"].to_numpy().view(np.uint64)
        labels = np.arange(len(points))
        for i, j in near_pairs(points, within):
            labels = joined(labels, i, j)
        rows = np.nonzero(labels != np.arange(len(points)))[0]
        return pa.table({"a": points[rows].view(np.int64), "b": points[labels[rows]].view(np.int64)})

    placed = distinct.select("print").mapInArrow(place, "shard string, print long")
    groups = connected_components(placed.groupBy("shard").applyInArrow(link, "a long, b long"))
    rooted = distinct.join(groups, distinct["print"] == groups["node"], "left").select("print", "id", F.coalesce("root", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("print", "root", "component_id"), "print")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    id among the documents that links of at most ``within`` bits lead to, its own included.

    Null and empty texts have fingerprint zero and are linked like others. Repeated rows stay; a
    document without an id takes part and gets the smallest id of its group, null if there is none.
    Other columns are ignored, and an empty table gives an empty result. ``settings`` are ``shingle`` (3
    words), ``within`` (2 bits), ``shard_rows`` and ``sample_rows``, which bounds the fingerprints from
    which the shards are planned; the last two change the shards' sizes, never the result.
    """
    return grouped(docs, id_col, text_col, **settings).select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, **settings) -> DataFrame:
    """The documents that stay when each group of near duplicates keeps one, that with the smallest id.

    All columns of ``docs`` stay. A document without an id stays, as nothing can name it. Ids need not be
    unique: rows that share one are told apart by their fingerprints, so a text is only ever dropped for one
    like it, and of repeated rows one stays."""
    found = grouped(docs, id_col, text_col, shingle, **settings).where(F.col("id").isNotNull())
    by_id = found.groupBy("id").agg(F.count("*").alias("rows"), F.max(F.col("id") != F.col("component_id")).alias("gone"))
    named = stored(by_id.where("gone or rows > 1").select(F.col("id").alias("__id"), "rows"), "named")
    plain = docs.join(named, F.col(id_col) == F.col("__id"), "left_anti")
    repeated = named.where("rows > 1").select("__id")
    if repeated.isEmpty():
        return plain
    rows = docs.join(repeated, F.col(id_col) == F.col("__id")).withColumn("__print", fingerprints(F.col(text_col), shingle))
    kept = found.where("id = component_id").select(F.col("id").alias("__id"), F.col("print").alias("__print"), F.col("root").alias("__root")).distinct()
    return plain.unionByName(rows.join(kept, ["__id", "__print"]).dropDuplicates(["__root"]).select(*docs.columns))

"""Document fingerprints from closed syncmers.

Of all sequences of 16 bytes in a text, those count whose smallest inner sequence of 8 bytes (in hash
order) lies at either edge. Whether one counts depends on its own bytes alone, so a passage gives the
same anchors wherever it stands. A fingerprint keeps the anchors whose hash lies below a fixed threshold, in
text order, so it grows with the text; two fingerprints are compared by the anchors that both have in the
same order.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from caudal.llm.arrays import blocks, text_bytes

INNER, WHOLE = 8, 16
THRESHOLD = (1 << 32) // 32  # one anchor in 32, about one in 140 bytes of text
LEAST = 64  # anchors of a text that has so many, whatever their hashes


def mixed(x: np.ndarray) -> np.ndarray:
    """Hash order of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and 32-bit hash of every closed syncmer in a row of bytes."""
    if len(data) < WHOLE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    inner = data.astype(np.uint64)
    for size in (1, 2, 4):  # the next 2, 4 and 8 bytes as one number
        inner = inner[:-size] | (inner[size:] << np.uint64(8 * size))
    order = mixed(inner)
    least = order
    for size in (1, 2, 4, 1):  # smallest of 2, 4, 8 and 9 neighbours
        least = np.minimum(least[:-size], least[size:])
    at = np.flatnonzero((least == order[: len(least)]) | (least == order[INNER:]))
    return at, (mixed(order[at] + inner[at + INNER]) >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: Column | str) -> Column:
    """Column of fingerprints: anchors of 8 hex digits each, in the order of the text. They are all distinct
    anchors below the threshold, or the smallest ``LEAST`` where there are fewer.

    A text without an anchor, such as one under 16 bytes, has its own hash as the only one; null and
    empty texts have an empty fingerprint. Equal texts have equal fingerprints."""

    def compute(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        found = []
        for first, end in blocks(offsets):
            start = offsets[first]
            at, hashes = anchors(data[start : offsets[end]])
            bounds = offsets[first : end + 1] - start
            from_, upto = np.searchsorted(at, bounds[:-1]), np.searchsorted(at, bounds[1:] - WHOLE, "right")
            for row, (a, b) in enumerate(zip(from_, upto)):
                if a < b:
                    values, places = np.unique(hashes[a:b], return_index=True)
                    kept = max(LEAST, int(np.searchsorted(values, THRESHOLD)))
                    found.append(values[:kept][np.argsort(places[:kept])].astype(">u4").tobytes().hex())
                else:
                    short = data[start + bounds[row] : start + bounds[row + 1]]
                    found.append(f"{hash_short(short.tobytes()):08x}" if len(short) else "")
        return pa.array(found, pa.string())

    return F.arrow_udf(compute, "string")(text)


def hash_short(text: bytes) -> int:
    value = np.zeros(1, np.uint64)
    for byte in text:
        value = mixed(value + np.uint64(byte + 1))
    return int(value[0] >> np.uint64(32))


def complete_upto(anchors: np.ndarray) -> int:
    """Largest hash up to which a fingerprint holds all anchors of its text."""
    return 1 << 32 if len(anchors) < LEAST else max(THRESHOLD - 1, int(anchors.max()))


def compare(one: str, other: str) -> float:
    """Estimated share, from 0 to 1, that two texts have in common, from their fingerprints.

    Of the anchors up to the hash to which both are complete, it counts those that both have, in the same
    order."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x), ">u4").astype(np.int64) for x in (one, other))
    if not len(a) or not len(b):
        return 0.0
    upto = min(complete_upto(a), complete_upto(b))
    a, b = a[a <= upto], b[b <= upto]
    both = np.union1d(a, b)
    place = {x: i for i, x in enumerate(b.tolist())}
    rising: list[int] = []  # longest run of shared anchors in the same order
    for x in a[np.isin(a, b)].tolist():
        if (i := place.get(x)) is not None:
            at = bisect_left(rising, i)
            rising[at : at + 1] = [i]
    share = len(rising) / len(both)
    return 2 * share / (1 + share)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Column with ``compare`` of two fingerprint columns; a null fingerprint counts as empty."""

    def compute(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([compare(a or "", b or "") for a, b in zip(ones.to_pylist(), others.to_pylist())], pa.float64())

    return F.arrow_udf(compute, "double")(one, other)


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slice_rows: int = 2_048, most_slices: int = 10_000) -> DataFrame:
    """``id``, ``text`` and ``next_text``, that of the next larger id; after the last comes the first.

    Null texts are empty. Rows with the same id follow each other by text, and rows without an id come
    first. Ids are cut into even ranges of about ``slice_rows`` rows, ``most_slices`` at most; a task orders
    one range, and only the first text of each is looked up from outside."""
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows, low, high = docs.agg(F.count("*"), F.min("id"), F.max("id")).first()
    low, high = (low, high) if low is not None else (0, 0)
    width = (high - low) // max(1, min(most_slices, rows // slice_rows)) + 1
    docs = docs.withColumn("slice", F.coalesce(F.expr(f"(id - {low}) div {width}"), F.lit(-1).cast("long")))
    place = F.struct("id", "text")  # nulls first
    firsts = docs.groupBy("slice").agg(F.min(place)["text"].alias("first_text"))
    order = W.orderBy("slice")
    after = F.coalesce(F.lead("slice").over(order), F.first("slice").over(order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
    slices = firsts.select(F.col("slice"), after.alias("after"))
    slices = slices.join(firsts.select(F.col("slice").alias("after"), "first_text"), "after").select("slice", "first_text")
    following = F.lead("text").over(W.partitionBy("slice").orderBy("id", "text"))
    return docs.withColumn("next_text", following).join(slices, "slice").select("id", "text", F.coalesce("next_text", "first_text").alias("next_text"))

"""Resampling of documents towards a target collection by importance weights.

Texts are scanned with one pattern per length of word sequence; overlapped matches between word borders
give every sequence as it stands, and its CRC-32 names its bucket. Buckets that the target fills more often
than the documents do raise a document's weight. Gumbel noise on top of the weights makes the highest
scores a weighted sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from caudal.llm.arrays import stored, text_bytes

# Bytes of words: digits, lower-case letters and all of non-ASCII characters. A-Z turn into a-z, the rest into spaces.
BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
GAPS = regex.compile(rb"  +")
PIECE = 1 << 20


def patterns(longest: int) -> list[regex.Pattern]:
    """For 1 to ``longest`` words, the pattern of so many words between two spaces."""
    return [regex.compile(rb" \K[^ ]++(?: [^ ]++){%d}(?= )" % (n - 1)) for n in range(1, longest + 1)]


def sequences(text: bytes, pattern: regex.Pattern, words: int) -> Iterator[np.ndarray]:
    """CRC-32 of every sequence of so many words in a UTF-8 text, in pieces of bounded size."""
    line = GAPS.sub(b" ", b" %b " % text.translate(BYTES))
    start, last = 0, len(line) - 1
    while start < last:
        end = upto = line.find(b" ", min(start + PIECE, last))
        for _ in range(words - 1):  # the last sequence of a piece reaches into the next one
            upto = line.find(b" ", min(upto + 1, last))
        found = pattern.findall(line, start, upto + 1, overlapped=True)
        yield np.fromiter(map(crc32, found), np.uint32, len(found))
        start = end


def bucket_counts(texts: DataFrame, text_col: str, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many word sequences of all texts fall into each bucket. Each task sends one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found = np.zeros(buckets, np.int64), patterns(longest)
        for batch in batches:
            data, offsets = text_bytes(batch[text_col])
            for a, b in zip(offsets, offsets[1:]):
                for words, pattern in enumerate(found, 1):
                    for hashes in sequences(data[a:b].tobytes(), pattern, words):
                        np.add.at(total, hashes % buckets, 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total), pa.int32()), pa.array(total[total > 0])], ["bucket", "count"])

    counted = texts.select(text_col).mapInArrow(count, "bucket int, count long")
    summed = counted.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[summed["bucket"].to_numpy()] = summed["count"].to_numpy()
    return total


def log_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the logarithm of how much more often the target fills it, rounded down.

    One is added to every count, so empty buckets and empty collections have a gain too."""
    more, less = (target + 1.0) * (source.sum() + len(source)), (source + 1.0) * (target.sum() + len(target))
    return np.array([floor(1000 * log(ratio)) for ratio in more / less], np.int64)


def weighed(text: Column | str, gains: np.ndarray, longest: int = 1) -> Column:
    """Column with ``n_words``, ``n_features`` (word sequences, repeats included) and ``weight``, the sum
    of their gains; all are 0 for a null text or one without words."""

    def compute(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        sums, found = np.zeros((3, len(texts)), np.int64), patterns(longest)
        for row, (a, b) in enumerate(zip(offsets, offsets[1:])):
            for words, pattern in enumerate(found, 1):
                for hashes in sequences(data[a:b].tobytes(), pattern, words):
                    sums[:, row] += (len(hashes) if words == 1 else 0, len(hashes), gains[hashes % len(gains)].sum())
        return pa.StructArray.from_arrays(list(map(pa.array, sums)), ["n_words", "n_features", "weight"])

    return F.arrow_udf(compute, "n_words long, n_features long, weight long")(text)


def gumbel(ids: Column, seed: int) -> Column:
    """Noise that depends on the seed and a row's id only: 1000 times a Gumbel number, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(ids.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("long") + 0.5) / 4294967296)))


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
    percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024,
) -> DataFrame:
    """One row per document: its id, ``n_features``, ``weight``, ``score`` and ``rank`` in the sample.

    Of the documents with at least ``least_words`` words, ``percent`` of 100 are drawn, rounded down:
    those with the highest scores, ties to the smaller id. ``rank`` counts them from 1 and is null for the
    others. Repeated rows each take part, in either order; null texts count as empty, and a missing id as
    the smallest. Other columns are ignored; an empty table gives an empty result, and an empty target
    prefers the words that are rare in ``docs``.

    The ranks come from a sort over many tasks, of which only the sizes are brought together.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gains = log_gains(bucket_counts(target, target_col, longest, buckets), bucket_counts(docs, "text", longest, buckets))
    found = docs.select("id", weighed("text", gains, longest).alias("w")).select("id", "w.*")
    found = stored(found.withColumn("score", F.col("weight") + gumbel(F.col("id"), seed)), "weights")
    able = F.col("n_words") >= least_words
    order = [F.desc("score"), F.asc("id")]
    place = F.monotonically_increasing_id()  # number of the task, and in the last 33 bits of the row in it
    ranked = stored(found.where(able).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place), "ranked")
    ranked = ranked.withColumns({"task": F.shiftright("place", 33), "place": F.col("place").bitwiseAND((1 << 33) - 1)})
    sizes = ranked.groupBy("task").count()
    before = sizes.select("task", (F.sum("count").over(W.orderBy("task")) - F.col("count")).alias("before"))
    ranked = ranked.join(F.broadcast(before), "task").withColumn("rank", F.col("before") + F.col("place") + 1)
    drawn = percent * ranked.count() // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionAll(found.where(~able).withColumn("rank", F.lit(None).cast("long")).select(*columns))

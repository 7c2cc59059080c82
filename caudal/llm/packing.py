"""Batches of documents of similar length, with the least padding.

Dynamic programming over the histogram of all lengths chooses the bucket boundaries; batches of a fixed
token budget form inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W


def count_pieces(text: Column | str) -> Column:
    """Words and single punctuation marks of a text, as a stand-in for tokens; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]")), F.lit(0)).cast("long")


def histogram(lengths: DataFrame, column: str) -> DataFrame:
    """Count and largest length per bin. A bin holds one length up to 256, longer ones within 1 %.

    So there are some hundred bins for each factor of ten in length, however many rows there are."""
    width = F.when(F.col(column) <= 256, F.lit(1.0)).otherwise(F.pow(F.lit(2.0), F.floor(F.log2(column)) - 7))
    bins = lengths.groupBy((F.ceil(F.col(column) / width) * width).alias("bin"))
    return bins.agg(F.max(column).alias("longest"), F.count("*").alias("rows")).select("longest", "rows")


def boundaries(longest: np.ndarray, rows: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise the padded size of all rows.

    ``longest`` ascends; every row is padded to the upper length of its bucket."""
    before = np.concatenate([[0], np.cumsum(rows)]).astype(float)
    cost = longest[None, :] * (before[None, 1:] - before[:-1, None])  # bins i..j in one bucket
    cost[np.tril_indices(len(longest), -1)] = np.inf
    best, cuts = cost[0], []
    for _ in range(min(buckets, len(longest)) - 1):
        total = np.concatenate([[np.inf], best[:-1]])[:, None] + cost
        cuts.append(np.where(total.min(0) < best, total.argmin(0), 0))
        best = np.minimum(best, total.min(0))
    ends, end = [], len(longest) - 1
    for cut in reversed(cuts):
        if cut[end]:
            ends.append(end)
            end = cut[end] - 1
    return [int(longest[i]) for i in reversed([*ends, end])]


def pack(
    docs: DataFrame, id_col: str = "doc_id", length: Column | None = None, text_col: str = "text",
    buckets: int = 12, budget: int = 32_768, slice_rows: int = 100_000,
) -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``bucket_tokens`` (the length it is padded to),
    ``batch_id`` and ``place`` in the batch, from 0.

    A batch holds as many documents of one bucket as fit into ``budget`` padded tokens; a document that
    is longer is a batch of its own, and none is cut. ``length`` gives exact token counts where they
    are known. A bucket with many rows is cut into slices by hash, so no task orders more than about
    ``slice_rows``; only the last batch of a slice may be part empty.

    Null and empty texts have length 0 and are packed like others. Repeated rows and ids stay; other
    columns are ignored, and an empty table gives an empty result.
    """
    sized = docs.select(F.col(id_col).alias("id"), (count_pieces(text_col) if length is None else F.coalesce(length, F.lit(0)).cast("long")).alias("n"))
    bins = np.array(sorted(map(tuple, histogram(sized.select("n"), "n").collect())), float).reshape(-1, 2)
    ends = boundaries(bins[:, 0], bins[:, 1], buckets) if len(bins) else [0]
    shares = np.bincount(np.searchsorted(ends, bins[:, 0]), bins[:, 1], len(ends))
    chosen = [(end, max(1, budget // max(1, end)), -(-int(rows) // slice_rows) or 1) for end, rows in zip(ends, shares)]
    values = [F.struct(*[F.lit(x).cast("long").alias(name) for name, x in zip(("end", "fit", "slices"), row)]) for row in chosen]
    by_bucket = F.coalesce(*[F.when(F.col("n") <= row[0], value) for row, value in zip(chosen, values)])
    placed = sized.withColumn("b", by_bucket).select("id", "n", "b.*").withColumn("slice", F.pmod(F.xxhash64("id", "n"), "slices"))
    row = F.row_number().over(W.partitionBy("end", "slice").orderBy("id", "n")) - 1
    return placed.withColumn("row", row.cast("long")).select(
        F.col("id").alias(id_col), F.col("n").alias("n_tokens"), F.col("end").alias("bucket_tokens"),
        F.concat_ws("-", "end", "slice", F.expr("row div fit")).alias("batch_id"), (F.col("row") % F.col("fit")).alias("place"),
    )

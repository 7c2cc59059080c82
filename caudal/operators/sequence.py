"""Ordered per-key sequences that stay parallel when one key holds a large share of the rows.

A window partitioned by account alone sends all of an account's rows to one task; with one account
holding a tenth (or a third) of all tickets that task becomes the whole job. These helpers partition
by (key, time slice) instead, answer what they can inside a slice, and stitch slices together through
a small per-(key, slice) summary whose size is bounded by the number of slices, not by the rows.

* ``neighbours``: the previous and next row of each row in (time, tie) order within its key.
* ``count_in_lookback``: how many rows of the same key fall in a time range before each row,
  computed from exact prefix counts C(x) = #rows with time <= x within slices as wide as that range.
* ``first_at_or_after``: the earliest time of the same key at least so much later than each row.
* ``counts_upto``: how many events of a key, by kind, lie up to the times asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.exprs import MICROS_PER_HOUR, micros

# Default slice width: 30 days of event time. A key's rows in one slice go to one task; slices of one hour
# took three times as long, as most then hold a single row.
DEFAULT_SLICE_MICROS = 30 * 24 * MICROS_PER_HOUR
# Slice width of the running counts: one day. They stream in constant memory (the sort spills), and hour
# slices measured six times slower from per-group overhead.
LOOKBACK_SLICE_MICROS = 24 * MICROS_PER_HOUR


def _slice_of(us_col, slice_micros: int):
    return F.floor(us_col / F.lit(slice_micros)).cast("long")


def neighbours(
    df: DataFrame, key: str, ts: str, tie: str, slice_micros: int = DEFAULT_SLICE_MICROS, stored_slice: str | None = None
) -> DataFrame:
    """Adds ``prev_ts``, ``prev_tie``, ``next_ts``, ``next_tie``: adjacent rows in (ts, tie) order per key.

    Rows must have non-null ``key``, ``ts`` and ``tie``. Neighbours inside a slice come from lag/lead
    over (key, slice); the first and last rows of a slice take the last row of the previous non-empty
    slice and the first row of the next one from a per-(key, slice) summary. The join back to the
    rows reuses the window's (key, slice) partitioning, so only the summary is shuffled for it.

    ``stored_slice`` names a column that already numbers the slices in order of time. If the table is
    bucketed by key and that column, the rows are not shuffled at all.
    """
    us, part = micros(ts), stored_slice or "_slice"
    rows = df if stored_slice else df.withColumn(part, _slice_of(us, slice_micros))
    rows = rows.withColumn("_pt", F.struct(us.alias("t"), F.col(tie).alias("i")))
    w = Window.partitionBy(key, part).orderBy("_pt")
    rows = rows.withColumn("_lag", F.lag("_pt").over(w)).withColumn("_lead", F.lead("_pt").over(w))
    bounds = rows.groupBy(key, part).agg(F.min("_pt").alias("_first"), F.max("_pt").alias("_last"))
    ws = Window.partitionBy(key).orderBy(part)
    bounds = bounds.select(
        key, part, F.lag("_last").over(ws).alias("_pl"), F.lead("_first").over(ws).alias("_nf")
    )
    out = rows.join(bounds, [key, part], "left").select(*rows.columns, "_pl", "_nf")
    prev = F.coalesce("_lag", "_pl")
    nxt = F.coalesce("_lead", "_nf")
    return out.withColumns(
        {
            "prev_ts": F.timestamp_micros(prev["t"]),
            "prev_tie": prev["i"],
            "next_ts": F.timestamp_micros(nxt["t"]),
            "next_tie": nxt["i"],
        }
    ).drop("_slice", "_pt", "_lag", "_lead", "_pl", "_nf")


def count_in_lookback(
    df: DataFrame,
    key: str,
    ts: str,
    row_id: str,
    min_micros: int,
    max_micros: int,
    out: str,
    slice_micros: int | None = None,
) -> DataFrame:
    """Per row of ``df`` (keyed by ``row_id``): rows of the same key whose time t' satisfies
    ``min_micros <= t - t' < max_micros``, as column ``out``. ``min_micros`` must not be negative.

    Every row lies in its own time slice, and its key and time also in the later slices from which it can be
    seen; slices are ``max_micros`` wide by default, so that is one. Within a (key, slice) partition the
    count is C(t - min) - C(t - max), where C(x) is the running number of rows with time <= x. Rows of
    ``df`` must have non-null ``key`` and ``ts``; they are returned with ``out`` added.
    """
    width = slice_micros or max_micros
    own = F.struct(F.lit(0).alias("later"), F.struct(*df.columns).alias("row"))
    seen = [F.struct(F.lit(i).alias("later"), F.lit(None).alias("row")) for i in range(1, -(-max_micros // width) + 1)]
    points = df.select(F.col(key).alias("_k"), micros(ts).alias("_x"), F.explode(F.array(own, *seen)).alias("_p"))
    points = points.withColumn("_s", _slice_of(F.col("_x"), width) + F.col("_p.later"))
    w = Window.partitionBy("_k", "_s").orderBy("_x")
    upto = lambda before: F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, -before))
    counted = points.withColumn(out, upto(min_micros) - upto(max_micros)).where("_p.later = 0")
    return counted.select("_p.row.*", out)


def first_at_or_after(
    df: DataFrame, key: str, us: str, later: int, out: str, slice_micros: int = LOOKBACK_SLICE_MICROS
) -> DataFrame:
    """Adds ``out``: the smallest ``us`` (epoch microseconds) of the same key that is at least ``later``
    above the row's own, null if there is none. ``key`` and ``us`` must not be null.

    Every row looks from ``us + later`` on: first within that time slice, then at the first time of the
    next slice that has any."""
    rows = df.select(F.struct(*df.columns).alias("_row"), F.col(key).alias("_k"), (F.col(us) + later).alias("_x"), F.lit(None).cast("long").alias("_ev"))
    events = df.select(F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"), F.col(key).alias("_k"), F.col(us).alias("_x"), F.col(us).alias("_ev"))
    points = rows.unionByName(events).withColumn("_s", _slice_of(F.col("_x"), slice_micros))
    # Latest first, so a running minimum sees what lies ahead; events come before rows at one instant.
    ahead = Window.partitionBy("_k", "_s").orderBy(F.col("_x").desc(), F.col("_ev").desc_nulls_last())
    points = points.withColumn("_in", F.min("_ev").over(ahead.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    firsts = points.groupBy("_k", "_s").agg(F.min("_ev").alias("_first"))
    next_slices = Window.partitionBy("_k").orderBy(F.col("_s").desc()).rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select("_k", "_s", F.min("_first").over(next_slices).alias("_next"))
    found = points.where(F.col("_row").isNotNull()).join(firsts, ["_k", "_s"])
    return found.select("_row.*", F.coalesce("_in", "_next").alias(out))


def counts_upto(
    events: DataFrame, probes: DataFrame, kinds: Sequence[str], slice_micros: int = LOOKBACK_SLICE_MICROS
) -> DataFrame:
    """``probes`` with a column for each of ``kinds``: how many ``events`` of that ``kind`` and the same ``key``
    have a time ``us`` (epoch microseconds) up to the probe's own.

    Both are ordered together inside (key, time slice) partitions, and running totals per slice add what
    lies before. Key and time of a probe and the kind of an event must not be null."""
    asked = F.struct(*[c for c in probes.columns if c not in ("key", "us")])
    points = events.select("key", "us", "kind").unionByName(
        probes.select("key", "us", asked.alias("_probe")), allowMissingColumns=True
    ).withColumn("_s", _slice_of(F.col("us"), slice_micros))
    is_probe, of_kind = F.col("kind").isNull(), {k: F.count_if(F.col("kind") == k) for k in kinds}
    inside = Window.partitionBy("key", "_s").orderBy("us", is_probe).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = points.withColumns({f"_in_{k}": n.over(inside) for k, n in of_kind.items()})
    before = Window.partitionBy("key").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    slices = points.groupBy("key", "_s").agg(F.count_if(is_probe).alias("_probes"), *[n.alias(k) for k, n in of_kind.items()])
    slices = slices.withColumns({f"_before_{k}": F.coalesce(F.sum(k).over(before), F.lit(0)) for k in kinds})
    slices = slices.where("_probes > 0").drop("_probes", *kinds)
    found = points.where("_probe is not null").join(slices, ["key", "_s"])
    return found.select("key", "us", "_probe.*", *[(F.col(f"_in_{k}") + F.col(f"_before_{k}")).alias(k) for k in kinds])

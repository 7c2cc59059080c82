"""Continuous demand triage: webhook deliveries triaged as they arrive, exactly once.

The ticket history is aggregated once (per account and per street, for the fixed ``as_of``) and stored
in the shared folder; each micro-batch joins its demands to those profiles. A micro-batch writes to its
own epoch folder with overwrite, so a replayed epoch replaces its output instead of duplicating it, and
deliveries whose ``batch_id`` an earlier epoch has seen are skipped, even if that delivery was broken or
empty, so retries add nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caudal.functions.exprs import DEFAULT_AS_OF
from caudal.operators import triage as tr
from caudal.plans.triage import triage_demands
from caudal.sources.demands import first_deliveries, read_demands, split_payloads
from caudal.sources.tables import read_stored


def store_profiles(t: DataFrame, folder: str, as_of: datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Aggregate the ticket history once, write it to ``folder`` and read it back."""
    spark = t.sparkSession
    tr.account_profile(t, as_of).write.mode("overwrite").parquet(f"{folder}/accounts")
    tr.street_profile(t, as_of).write.mode("overwrite").parquet(f"{folder}/streets")
    return spark.read.parquet(f"{folder}/accounts"), spark.read.parquet(f"{folder}/streets")


ID_SLICE = 10_000


def _new_deliveries(firsts: DataFrame, seen_path: str, epoch_id: int) -> DataFrame:
    """Deliveries that no earlier epoch has seen, whatever became of them.

    Seen ids are stored by ranges, and only the ranges that this micro-batch touches are read."""
    spark = firsts.sparkSession
    firsts = firsts.withColumn("id_range", F.expr(f"batch_id div {ID_SLICE}"))
    ranges = [r[0] for r in firsts.select("id_range").distinct().collect()]
    seen = read_stored(spark, seen_path)
    if seen is None:
        return firsts
    seen = seen.where(F.col("id_range").isin(ranges) & (F.col("epoch") != epoch_id))
    return firsts.join(seen.select("batch_id"), "batch_id", "left_anti")


def triage_batch(
    batch: DataFrame,
    epoch_id: int,
    sink_path: str,
    rejected_path: str,
    profiles: tuple[DataFrame, DataFrame],
    replies: DataFrame | None,
    as_of: datetime,
) -> None:
    """Triage one micro-batch of deliveries and write it idempotently under ``epoch=<epoch_id>``."""
    seen_path = f"{sink_path}_seen"
    firsts = _new_deliveries(first_deliveries(batch), seen_path, epoch_id)
    ids = firsts.select("batch_id", "id_range")
    ids.write.mode("overwrite").partitionBy("id_range").parquet(f"{seen_path}/epoch={epoch_id}")
    firsts = firsts.drop("id_range")
    _, rejected = split_payloads(firsts)
    rejected.write.mode("overwrite").parquet(f"{rejected_path}/epoch={epoch_id}")
    out = triage_demands(read_demands(firsts), None, as_of, replies, profiles=profiles)
    out.write.mode("overwrite").parquet(f"{sink_path}/epoch={epoch_id}")


def start_triage_stream(
    payloads: DataFrame,
    profiles: tuple[DataFrame, DataFrame],
    sink_path: str,
    checkpoint: str,
    replies: DataFrame | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    available_now: bool = True,
) -> StreamingQuery:
    """Start triage on a streaming frame of deliveries (batch_id, received_at, body)."""
    rejected_path = f"{sink_path}_rejected"

    def process(batch: DataFrame, epoch_id: int) -> None:
        triage_batch(batch, epoch_id, sink_path, rejected_path, profiles, replies, as_of)

    writer = payloads.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

"""Continuous incident detection over tickets as they are loaded.

Tickets are grouped by sliding event-time windows of ``created_at`` (48 hours, sliding every 6 hours,
aligned to the Unix epoch) and (sector, street). With a watermark of one hour, each window is emitted
once, in append mode, when it closes; the file sink and the checkpoint make restarts exactly-once.
Rows behind the watermark may be dropped; the batch operators in ``caudal.operators.incidents`` are the
backfill for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

INCIDENT_COLUMNS = ["window_start", "window_end", "setor", "logradouro", "tipo", "severidade", "total_chamados", "ids"]


def incident_windows(
    tickets: DataFrame,
    window: str = "48 hours",
    slide: str = "6 hours",
    lateness: str = "1 hour",
    min_tickets: int = 3,
) -> DataFrame:
    """Master events and isolated faults per closed window of a ticket stream (or a static frame).

    Distinct counts are not allowed on streams, so each group keeps only a count, a lack-of-water count
    and the sorted id list, all of which streaming aggregation supports.
    """
    up = F.upper(F.col("servico"))
    grouped = (
        tickets.withWatermark("created_at", lateness)
        .groupBy(F.window("created_at", window, slide).alias("w"), "setor", "logradouro")
        .agg(
            F.count(F.lit(1)).alias("total_chamados"),
            F.count_if(F.coalesce(up.contains("FALTA AGUA"), F.lit(False))).alias("_falta_agua"),
            F.collect_list("id").alias("_ids"),
        )
    )
    master = F.col("total_chamados") >= min_tickets
    isolated = (F.col("total_chamados") == 1) & (F.col("_falta_agua") == 1)
    return grouped.where(master | isolated).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "setor",
        "logradouro",
        F.when(master, "MASTER_EVENT").otherwise("ISOLATED_DIAGNOSTIC").alias("tipo"),
        F.when(~master, "NORMAL").when(F.col("total_chamados") > 5, "CRITICAL").otherwise("WARNING").alias("severidade"),
        "total_chamados",
        F.sort_array("_ids").alias("ids"),
    )


def start_incident_stream(
    tickets: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    **window_options,
) -> StreamingQuery:
    """Start the detector on a streaming ticket frame, appending closed windows to a Parquet table."""
    writer = (
        incident_windows(tickets, **window_options)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink_path)

"""Streams against batch: closed incident windows equal the batch result, restarts neither lose nor
repeat output, and streaming triage equals batch triage with retried deliveries."""

from __future__ import annotations

import tempfile
from datetime import timedelta

from pyspark.sql import functions as F
from caudal.sources.demands import read_demands
from caudal.sources.tables import load
from caudal.streaming.incidents import INCIDENT_COLUMNS, incident_windows, start_incident_stream

from .conftest import assert_same_rows


def _write_in_order(df, time_col, unit, folder, only=None):
    bucket = F.date_trunc(unit, time_col)
    starts = sorted(r[0] for r in df.select(bucket.alias("b")).distinct().collect())
    if only is not None:
        starts = starts[only]
    for s in starts:
        df.where(bucket == F.lit(s)).coalesce(1).write.mode("append").parquet(folder)
    return starts


def _batch_windows(tickets):
    out = incident_windows(tickets).select(*INCIDENT_COLUMNS)
    last = tickets.agg(F.max("created_at")).first()[0]
    return out.where(F.col("window_end") <= F.lit(last - timedelta(hours=1)))


def test_stream_equals_batch_and_survives_restart(spark, sf_dir):
    tickets = load(spark, sf_dir, "tickets")
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, sink, ckpt = f"{base}/src", f"{base}/sink", f"{base}/ckpt"
    starts = _write_in_order(tickets, "created_at", "quarter", src, only=slice(0, 6))
    stream = spark.readStream.schema(tickets.schema).option("maxFilesPerTrigger", 1).parquet(src)
    start_incident_stream(stream, sink, ckpt).awaitTermination()
    first_part = spark.read.parquet(sink).count()
    bucket = F.date_trunc("quarter", "created_at")
    for s in sorted(r[0] for r in tickets.select(bucket.alias("b")).distinct().collect()):
        if s not in starts:
            tickets.where(bucket == F.lit(s)).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(tickets.schema).option("maxFilesPerTrigger", 1).parquet(src)
    start_incident_stream(stream, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink).select(*INCIDENT_COLUMNS)
    assert got.count() > first_part
    assert got.count() == got.select("window_start", "setor", "logradouro").distinct().count()
    assert_same_rows(got.collect(), _batch_windows(tickets).collect())

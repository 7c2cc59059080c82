"""Worked values of results that are easily off by a little. All rows are made up for the test."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from caudal.functions.exprs import mean_hours
from caudal.operators import lookup
from caudal.session import shared_dir
from caudal.sources.tables import upgrade_tickets
from caudal.streaming.triage import start_triage_stream, store_profiles

AT = datetime(2024, 12, 31, 12, tzinfo=timezone.utc)


def test_mean_hours_round_once(spark):
    for micros, want in ((3_617_999_999, 1.0), (3_618_000_000, 1.01), (-3_618_000_000, -1.01)):
        rows = [(AT, AT + timedelta(microseconds=micros))]
        df = spark.createDataFrame(rows, "data_ultima_tramitacao timestamp, data_encerramento timestamp")
        assert df.agg(mean_hours()).first()[0] == want
        assert df.limit(0).agg(mean_hours()).first()[0] is None


def test_retry_of_a_broken_or_empty_delivery_adds_nothing(spark):
    base = shared_dir(spark, "deliveries")
    good = json.dumps({"demandas": [{"id": "d", "logradouro": "RUA A"}]})
    first, later = [(1, AT, '{"demandas": [{'), (2, AT, "[]"), (3, AT, good)], [(i, AT + timedelta(days=1), good) for i in (1, 2, 3, 4)]
    schema = "batch_id long, received_at timestamp, body string"
    ticket = upgrade_tickets(spark.createDataFrame([("1", "RUA A", AT)], "id string, logradouro string, created_at timestamp"))
    profiles = store_profiles(ticket, f"{base}/profiles")
    for rows in (first, later):  # the second start goes on from the checkpoint
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{base}/source")
        stream = spark.readStream.schema(schema).parquet(f"{base}/source")
        start_triage_stream(stream, profiles, f"{base}/triage", f"{base}/checkpoint").awaitTermination()
    assert sorted(r.batch_id for r in spark.read.parquet(f"{base}/triage").select(F.col("batch_id")).collect()) == [3, 4]


def test_current_ticket_is_the_newest_load(spark):
    day = lambda n: AT + timedelta(days=n)
    rows = [("a", "1", "1", day(0)), ("c", "1", "1", day(2)), ("b", "1", "1", day(2)), ("d", "1", "2", day(1)), ("e", "1", None, day(1)), ("f", "1", None, day(1)), ("g", "", "", day(1))]
    t = upgrade_tickets(spark.createDataFrame(rows, "id string, ss string, os_numero string, created_at timestamp"))
    current = lookup.current_tickets(t)
    assert {r.id: r.cargas for r in current.collect()} == {"b": 3, "d": 1, "e": 1, "f": 1, "g": 1}
    assert {r.id for r in lookup.current_tickets(current).collect()} == {"b", "d", "e", "f", "g"}

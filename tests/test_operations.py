"""Alerts, unit efficiency, forecasts, prediction checks and scheduled runs. Rows without a folder are made up for the test."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from caudal import jobs
from caudal.operators import alerts, forecast, monitoring, teams
from caudal.sources.tables import load, table_state, upgrade_tickets

from .conftest import data_root, duck

AT = datetime(2024, 1, 1, tzinfo=timezone.utc)
CASES = {
    "alerts": (lambda t, p: alerts.operational_alerts(t, p), alerts.OPERATIONAL_ALERTS_SQL, 2),
    "teams": (lambda t, p: teams.team_efficiency(t), teams.TEAM_EFFICIENCY_SQL, 1),
    "monitoring": (lambda t, p: monitoring.prediction_monitoring(p, t), monitoring.PREDICTION_MONITORING_SQL, 1),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", CASES)
def test_matches_sql(spark, folder, case):
    root = os.path.join(data_root(), folder)
    job, sql, keys = CASES[case]
    by_key = lambda rows: {tuple(r)[:keys]: tuple(r)[keys:] for r in rows}
    got, want = (by_key(rows) for rows in (job(load(spark, root, "tickets"), load(spark, root, "prediction_log")).collect(), duck(root).execute(sql).fetchall()))
    assert got.keys() == want.keys() and got
    for key, values in got.items():
        assert values == pytest.approx(want[key]), key


def closings(spark, rows):
    """Tickets from (account, unit, days after the start)."""
    rows = [(str(i), a, u, AT + timedelta(days=d)) for i, (a, u, d) in enumerate(rows)]
    df = spark.createDataFrame(rows, "id string, matricula string, unidade_os string, data_encerramento timestamp")
    return upgrade_tickets(df.withColumn("created_at", F.col("data_encerramento")))


def test_share_of_repairs_that_hold(spark):
    t = closings(spark, [("1", "A", 0), ("1", "B", 0.5), ("1", "B", 10), ("2", "A", 0), ("3", "A", 95), ("nan", "A", 1)])
    got = {r.unidade_os: tuple(r)[1:] for r in teams.team_efficiency(t).collect()}
    # A: a return after 10 days, one repair that held 95 days and one that was just made.
    assert got["A"] == pytest.approx((3, None, 0.5, 0.5, 0.5))
    # B: a return after 9 whole days, then 85 days without one.
    assert got["B"] == pytest.approx((2, None, 0.5, 0.5, 0.5))
    assert teams.team_efficiency(t.limit(0)).count() == 0


def test_forecast_sees_earlier_closings_only(spark, sf_dir):
    t = load(spark, sf_dir, "tickets").select("setor", "data_encerramento")
    cut = datetime(2024, 12, 2, tzinfo=timezone.utc)
    rows = {(r.setor, r.inicio): r for r in forecast.volume_forecast(t).collect()}
    later = F.when(F.col("data_encerramento") < F.lit(cut), F.col("data_encerramento"))
    for r in forecast.volume_forecast(t.withColumn("data_encerramento", later)).collect():
        if r.inicio <= cut.replace(tzinfo=None):
            assert r.previsto == rows[r.setor, r.inicio].previsto >= 0
    past = [r for r in rows.values() if r.realizado is not None]
    assert len(rows) == 13 * t.select("setor").distinct().count() and len(past) * 13 == len(rows) * 12
    before = {(s, at + timedelta(days=30)): r.realizado for (s, at), r in rows.items()}
    known = [r for r in past if before.get((r.setor, r.inicio)) is not None]
    assert sum(abs(r.previsto - r.realizado) for r in known) <= sum(abs(before[r.setor, r.inicio] - r.realizado) for r in known)


def test_retraining_is_due_once_a_week(spark, sf_dir):
    session = spark.newSession()
    session.conf.set("spark.caudal.results.dir", tempfile.mkdtemp(prefix="results-"))
    assert jobs.retraining_due(session, sf_dir, AT)
    row = session.createDataFrame([(AT,)], "training_date timestamp")
    row.write.parquet(session.conf.get("spark.caudal.results.dir") + "/model_metrics")
    assert not jobs.retraining_due(session, sf_dir, AT + timedelta(hours=6))
    assert jobs.retraining_due(session, sf_dir, AT + timedelta(days=7))
    assert table_state(spark, sf_dir, "tickets") == table_state(spark, sf_dir, "tickets") != table_state(spark, sf_dir, "insight_log")

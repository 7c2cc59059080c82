"""Figures by load month, demands in incidents, maintenance lists, replayed triage and harmonized names."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from caudal.functions.exprs import ts_literal
from caudal.operators import harmonize, history, maintenance, sequence
from caudal.plans import backtest
from caudal.session import shared_dir
from caudal.sources.demands import read_demands
from caudal.sources.tables import load

from .conftest import assert_same_rows, data_root, duck


@pytest.fixture(params=["sf0.01", "odd"])
def root(request) -> str:
    return os.path.join(data_root(), request.param)


def test_kpi_history_in_two_runs_equals_sql(spark, root):
    t, path = load(spark, root, "tickets"), shared_dir(spark, "kpi-state")
    part = t.where(F.col("created_at") < ts_literal(datetime(2024, 7, 15, tzinfo=timezone.utc)))
    assert [history.add_new_loads(part, path), history.add_new_loads(t, path), history.add_new_loads(t, path)] == [part.count(), t.count() - part.count(), 0]
    assert_same_rows(history.kpi_history(spark.read.parquet(path)).collect(), duck(root).execute(history.KPI_HISTORY_SQL).fetchall())


def test_maintenance_lists_equal_sql(spark, root):
    got = maintenance.maintenance_priorities(load(spark, root, "tickets")).collect()
    assert_same_rows(got, duck(root).execute(maintenance.MAINTENANCE_PRIORITIES_SQL).fetchall())


def test_replayed_triage_equals_sql(spark, root):
    got = backtest.triage_backtest(load(spark, root, "tickets")).collect()
    assert_same_rows(got, duck(root).execute(backtest.TRIAGE_BACKTEST_SQL).fetchall())


def test_replayed_triage_asks_at_most_three_times_per_ticket(spark, monkeypatch):
    # Tickets made up for the test (id, account, street, day of closing): "b" comes twice, "c" has no street, "d" was
    # never closed and "e" has no time at all.
    day = lambda n: None if n is None else datetime.fromtimestamp(1_600_000_000 + 86_400 * n, timezone.utc)
    rows = [("a", "1", "RUA FLOR", 0), ("b", "1", "RUA FLOR", 181), ("b", "1", "RUA FLOR", 181), ("c", "1", None, 180)]
    rows += [("d", "1", "RUA FLORIDA", None), ("e", None, "RUA FLOR", None), ("f", "1", "RUA", 366), ("g", "2", "Rua Flor", 365)]
    t = spark.createDataFrame(
        [(i, account, street, day(n), None if i == "e" else day(10)) for i, account, street, n in rows],
        "id string, matricula string, logradouro string, data_encerramento timestamp, created_at timestamp",
    )
    asked = []
    monkeypatch.setattr(backtest, "counts_upto", lambda events, probes, *a: asked.append(probes) or sequence.counts_upto(events, probes, *a))
    found = {r.id: tuple(r)[1:] for r in backtest.past_demands(t).collect()}
    assert found == {"a": (0, 0, 0, 1, 0), "b": (6, 4, 6, 6, 2), "c": (2, 2, 2, 0, 0), "f": (5, 0, 4, 0, 0), "g": (0, 0, 0, 5, 0)}
    assert {r.id: r["count"] for r in asked[0].groupBy("id").count().collect()} == {"a": 3, "b": 6, "c": 1, "f": 1, "g": 3}


def test_harmonized_names(spark, root):
    t = load(spark, root, "tickets")
    once = harmonize.harmonize(t)
    rows, got = ({r.id: r for r in df.collect()} for df in (t, once))
    for c in harmonize.NAMED:
        plain = {i: " ".join((r[c] or "").split()) for i, r in rows.items()}
        plain = {i: v for i, v in plain.items() if v.lower() not in ("", "nan", "none")}
        name = lambda v: "".join(x for x in unicodedata.normalize("NFD", v.upper()) if not unicodedata.category(x).startswith("M"))
        best = {}
        for v, n in sorted(Counter(plain.values()).items(), key=lambda x: (-x[1], x[0])):
            best.setdefault(name(v), v)
        assert all(got[i][c] == (best[name(plain[i])] if i in plain else None) for i in rows), c
    assert len(got) == len(rows) == once.count()
    assert once.drop("matricula").exceptAll(harmonize.harmonize(once).drop("matricula")).isEmpty()


def test_accounts_are_cleaned(spark):
    df = spark.createDataFrame([(" 12.0 ",), ("NaN",), ("nan.0",), ("1.0.0",), (" None",), (None,)], "m string")
    assert [r[0] for r in df.select(harmonize.clean_account("m")).collect()] == ["12", None, None, "1.0", None, None]


def test_only_distinct_values_are_trimmed(spark):
    # Names made up for the test: outer and inner white space, a placeholder, accents, a null.
    df = spark.createDataFrame([(v, "1") for v in ("SÃO  JOSÉ ", "Sao Jose", "Sao Jose", " NaN", None, "CENTRO")], "bairro string, matricula string")
    found = harmonize.harmonize(df, ["bairro"])
    assert Counter(r.bairro for r in found.collect()) == {"Sao Jose": 3, None: 2, "CENTRO": 1}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(bairro") == 0

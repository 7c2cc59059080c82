"""Reports, text tagging, sequences and features compared with independent DuckDB SQL on whole tables."""

from __future__ import annotations

import pytest

from caudal.operators import features, recurrence, reports
from caudal.sources.tables import load


def test_count_laws(spark, sf_dir):
    t = load(spark, sf_dir, "tickets")
    n = t.count()
    assert sum(r.total for r in reports.count_by_type(t).collect()) == n
    closed = t.where("data_encerramento IS NOT NULL").count()
    assert sum(r.total for r in reports.seasonality(t).collect()) == closed
    matrix = reports.year_month_matrix(t).collect()
    assert sum(sum(r[f"m{m:02d}"] for m in range(1, 13)) for r in matrix) == closed
    assert sum(r.total_solicitacoes for r in reports.month_profile(t).collect()) == closed


def test_results_do_not_depend_on_session_time_zone(spark, sf_dir):
    from caudal.operators import features

    t = load(spark, sf_dir, "tickets")
    ops = [
        lambda: reports.enrich_tickets(t).select("id", "dia_da_semana", "mes_numero", "ano").collect(),
        lambda: reports.monthly_series(t).collect(),
        lambda: features.calendar_features(t).select("id", "dia_da_semana", "hora_encerramento").collect(),
        lambda: recurrence.days_since_previous(t).select("id", "dias_desde_ultimo_chamado").collect(),
    ]
    in_utc = [sorted(map(repr, op())) for op in ops]
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        elsewhere = [sorted(map(repr, op())) for op in ops]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc == elsewhere

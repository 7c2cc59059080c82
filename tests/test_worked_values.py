"""Values worked out by hand for rules, features and models, and what briefs and scheduled runs contain.

All rows that are not read from the tables are made up for the test."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

from caudal import jobs
from caudal.operators import features
from caudal.sources.tables import load

from .conftest import data_root


def test_interaction_features(spark):
    t = spark.createDataFrame([(6.0, 3, 10), (0.0, 0, 1)], "tempo_resolucao_horas double, count_reincidencia_matricula_90d long, freq_localizacao long")
    values = lambda median: [tuple(r)[3:] for r in features.interaction_features(t, median).collect()]
    assert values(4.0) == [(18.0, 1.5, 0.4 * 10 + 0.6 * 3), (0.0, 0.0, 0.4)]
    assert [v[1] for v in values(0.0)] == [v[1] for v in values(None)] == [1.0, 1.0]


def test_rare_levels_are_pooled_and_the_first_level_has_no_column(spark):
    t = spark.createDataFrame([(v,) for v in ["b", "b", "b", "c", "c", "a", "a", "d"]], "tipo string")
    levels = features.fit_capped_levels(t, ["tipo"], 2)
    assert levels == {"tipo": ["b", "a"]}  # a and c tie for second place
    capped = features.cap_categories(t, levels)
    assert sorted(r.tipo for r in capped.collect()) == ["OUTROS"] * 3 + ["a"] * 2 + ["b"] * 3
    dummies = features.fit_one_hot_levels(levels)
    assert dummies == {"tipo": ["a", "b"]}
    rows = features.one_hot(capped, dummies).distinct().collect()
    assert sorted(map(tuple, rows)) == [("OUTROS", 0, 0), ("a", 1, 0), ("b", 0, 1)]
    assert features.varying_levels(capped, ["tipo"]) == {"tipo": {"a", "b", "OUTROS"}}
    assert features.varying_levels(capped.where("tipo = 'a'"), ["tipo"]) == {"tipo": set()}


def test_small_count_tables_need_no_shuffle_of_tickets(spark, monkeypatch):
    t = spark.createDataFrame([(str(i), "u", f"b{i % 3}") for i in range(60)], "id string, unidade_os string, bairro string")
    plans = []
    for most in (20_000, 2):
        monkeypatch.setattr(features, "LOOKUP_ROWS", most)
        found = features.location_frequency(t, features.fit_location_counts(t))
        assert {r.freq_localizacao for r in found.collect()} == {20}
        plans.append(found._jdf.queryExecution().optimizedPlan().toString())
    assert "strategy=broadcast" in plans[0] and "strategy=broadcast" not in plans[1]


def parts_of(brief):
    row = brief.first()
    return {c: json.loads(row[c]) if isinstance(row[c], str) and c != "insights" else row[c] for c in brief.columns}


def test_scheduled_runs_add_to_lasting_tables(spark, monkeypatch):
    monkeypatch.setattr(jobs, "TRAINING_TREES", 1)
    root = os.path.join(data_root(), "sf0.001")
    tickets = load(spark, root, "tickets").count()
    demands = jobs.parse_demand_payloads(spark, root).select("batch_id", "pos").distinct().count()
    rows = {(r.execucao.hour, r.tabela): (r.linhas_novas, r.total) for r in jobs.scheduled_refresh(spark, root).collect()}
    assert rows == {
        (3, "metricas"): (1, 1), (3, "predicoes"): (tickets, tickets), (3, "triagem"): (demands, demands), (3, "insights"): (1, 1),
        (9, "metricas"): (0, 1), (9, "predicoes"): (tickets, 2 * tickets), (9, "triagem"): (0, demands), (9, "insights"): (1, 2),
    }


def test_brief_lists_the_scores_of_its_own_run(spark, monkeypatch):
    monkeypatch.setattr(jobs, "TRAINING_TREES", 1)
    spark.conf.set("spark.caudal.results.dir", jobs.shared_dir(spark, "own-results"))
    try:
        rows = jobs.refreshed_brief(spark, os.path.join(data_root(), "sf0.001"), datetime(2025, 1, 6, 9, tzinfo=timezone.utc)).collect()
    finally:
        spark.conf.unset("spark.caudal.results.dir")
    assert [r.posicao for r in rows] == list(range(1, 21)) and {r.created_at.isoformat()[:16] for r in rows} == {"2025-01-06T09:00"}
    assert all(r.score_prioridade == round(100 * r.probabilidade_reincidencia, 2) for r in rows)

"""Recurrence model: split, learning, metric definitions, persistence and batch-independent scoring."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from caudal.operators.features import build_features
from caudal.sources.tables import load, upgrade_tickets


def made_up_tickets(spark, n=240):
    """Tickets made up for the test, with dots, backticks and empty text among their categories."""
    places = ["JD. AMERICA", "a`b", "", "CENTRO", None]
    rows = [(str(i), f"acc{i % 40}", places[i % 5], "Tipo. 1" if i % 3 else "x.y`z", i * 11 % 97) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, matricula string, bairro string, tipo string, day int")
    closed = F.timestamp_seconds(F.lit(1_640_995_200) + F.col("day") * 86_400)
    df = df.withColumns({"data_encerramento": closed, "data_ultima_tramitacao": closed - F.expr("INTERVAL 3 HOURS"), "created_at": closed})
    return upgrade_tickets(df.drop("day"))


def test_new_ticket_joins_the_history(spark):
    t = made_up_tickets(spark)
    _, state = build_features(t)
    new = t.where("id = '40'")
    alone, _ = build_features(new, state=state, history=t.where("id <> '40'"))
    batch, _ = build_features(t, state=state)
    column = "dias_desde_ultimo_chamado"
    assert alone.first()[column] == batch.where("id = '40'").first()[column] != 0


def test_stored_rows_have_no_text(spark):
    narrow = build_features(made_up_tickets(spark))[0]
    assert not {"observacao", "logradouro", "especificacao"} & set(narrow.columns)

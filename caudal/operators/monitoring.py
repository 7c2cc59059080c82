"""Stored predictions against what happened."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.exprs import DEFAULT_AS_OF, ts_literal, utc_date
from caudal.operators.recurrence import recurrence_label

SLICES = 4_096  # ranges of probability that are ordered apart from each other


def prediction_monitoring(predictions: DataFrame, t: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per month of scoring: number of predictions, mean probability, share that did recur, mean
    squared difference (Brier score) and ROC AUC, the latter null if all or none recurred.

    Only tickets closed at least 31 days before ``as_of`` count, as their outcome is known, and only
    probabilities from 0 to 1. Equal probabilities of a month are counted together and ranked by range,
    so no task orders all predictions of a month."""
    known = recurrence_label(t.select("id", "matricula", "data_encerramento"))
    known = known.where(F.col("data_encerramento") <= ts_literal(as_of - timedelta(days=31)))
    scored = predictions.where(F.col("probabilidade_reincidencia").between(0, 1)).select(
        F.col("solicitacao_id").alias("id"), F.date_format(utc_date("created_at"), "yyyy-MM").alias("mes_execucao"),
        F.col("probabilidade_reincidencia").alias("p"),
    )
    values = scored.join(known.select("id", "is_reincidencia_30d"), "id").groupBy("mes_execucao", "p").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_reincidencia_30d").alias("ones")
    )
    values = values.withColumn("zeros", F.col("n") - F.col("ones")).withColumn("slice", F.floor(F.col("p") * SLICES))
    lower = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    slices = values.groupBy("mes_execucao", "slice").agg(F.sum("zeros").alias("zeros"))
    slices = slices.select("mes_execucao", "slice", F.coalesce(F.sum("zeros").over(lower("mes_execucao", "slice")), F.lit(0)).alias("before"))
    inside = F.coalesce(F.sum("zeros").over(lower("mes_execucao", "slice", "p")), F.lit(0))
    ranked = values.withColumn("inside", inside).join(slices, ["mes_execucao", "slice"])
    total, p, ones = F.sum("n"), F.col("p"), F.col("ones")
    won = F.sum(ones.cast("double") * (F.col("before") + F.col("inside") + F.col("zeros") / 2))
    return ranked.groupBy("mes_execucao").agg(
        total.alias("total_previsoes"), (F.sum(p * F.col("n")) / total).alias("probabilidade_media"), (F.sum("ones") / total).alias("taxa_reincidencia"),
        (F.sum(ones * (1 - p) * (1 - p) + F.col("zeros") * p * p) / total).alias("brier"),
        F.try_divide(won, F.sum("ones").cast("double") * F.sum("zeros")).alias("roc_auc"),
    )


PREDICTION_MONITORING_SQL = """
WITH l AS (
  SELECT id, data_encerramento, coalesce((epoch_us(lead(data_encerramento) OVER (PARTITION BY matricula ORDER BY data_encerramento, id))
         - epoch_us(data_encerramento)) // 86400000000 BETWEEN 1 AND 30, false)
         AND matricula IS NOT NULL AND matricula NOT IN ('', 'nan', 'None') AS y
  FROM tickets WHERE data_encerramento IS NOT NULL),
s AS (
  SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS m, probabilidade_reincidencia AS p, CAST(y AS INTEGER) AS y
  FROM prediction_log JOIN l ON solicitacao_id = id
  WHERE probabilidade_reincidencia BETWEEN 0 AND 1 AND data_encerramento <= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 31 DAY),
a AS (
  SELECT one.m, avg(CASE WHEN one.p > zero.p THEN 1.0 WHEN one.p = zero.p THEN 0.5 ELSE 0.0 END) AS auc
  FROM s one JOIN s zero ON one.m = zero.m AND one.y = 1 AND zero.y = 0 GROUP BY one.m)
SELECT s.m AS mes_execucao, count(*) AS total_previsoes, avg(p) AS probabilidade_media, avg(y) AS taxa_reincidencia,
       avg((p - y) * (p - y)) AS brier, any_value(auc) AS roc_auc
FROM s LEFT JOIN a ON s.m = a.m GROUP BY s.m
"""

"""Alert sheet for engineers: places with repeated recent tickets."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.exprs import DEFAULT_AS_OF, is_valid_account, mean_micros_as_hours, plausible_micros, ts_literal
from caudal.operators import features, recurrence
from caudal.operators.hotspots import HOTSPOT_KEYS, located_tickets


def operational_alerts(
    t: DataFrame, predictions: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 180, min_tickets: int = 3
) -> DataFrame:
    """One row per location with at least ``min_tickets`` tickets closed (undated ones: loaded) in the
    last ``days`` days: volume, share of repeated accounts, response time beside the city's, stop-gap
    repairs and the mean predicted chance of a new failure.

    Stop-gap repairs are judged on each account's full history, and a ticket's chance is the newest one
    in ``predictions``."""
    steps = t.select("id", "matricula", "data_encerramento", "data_ultima_tramitacao")
    judged = features.resolution_hours(recurrence.days_since_previous(steps), features.fit_hours_median(steps))
    stop_gaps = features.palliative_flag(judged).where("flag_reparo_paliativo = 1").select("id", "flag_reparo_paliativo")
    chances = (
        predictions.where("probabilidade_reincidencia is not null").groupBy(F.col("solicitacao_id").alias("id"))
        .agg(F.max(F.struct("created_at", "probabilidade_reincidencia"))["probabilidade_reincidencia"].alias("chance"))
    )
    recent = located_tickets(t).where(F.coalesce("data_encerramento", "created_at") >= ts_literal(as_of - timedelta(days=days)))
    recent = recent.select("id", *HOTSPOT_KEYS, F.when(is_valid_account("matricula"), F.col("matricula")).alias("account"), plausible_micros().cast("decimal(38,0)").alias("spent"))
    mean_hours = mean_micros_as_hours(F.sum("spent"), F.count("spent"))
    city = recent.agg(mean_hours).first()[0]
    places = recent.join(stop_gaps, "id", "left").join(chances, "id", "left").groupBy(*HOTSPOT_KEYS).agg(
        F.count(F.lit(1)).alias("total_chamados"),
        (F.lit(100.0) * (F.count("account") - F.countDistinct("account")) / F.count(F.lit(1))).alias("indice_reincidencia"),
        mean_hours.alias("tempo_medio_horas"),
        F.lit(city).cast("double").alias("tempo_medio_cidade"),
        F.count("flag_reparo_paliativo").alias("reparos_paliativos"),
        F.avg("chance").alias("probabilidade_30d"),
    )
    return places.where(F.col("total_chamados") >= min_tickets)


OPERATIONAL_ALERTS_SQL = """
WITH h AS (
  SELECT id, CASE WHEN data_encerramento IS NULL OR data_ultima_tramitacao IS NULL THEN NULL ELSE
         least(greatest((epoch_us(data_encerramento) - epoch_us(data_ultima_tramitacao)) / 3600000000.0, 0), 10000) END AS h
  FROM tickets),
g AS (
  SELECT id, (epoch_us(data_encerramento) - lag(epoch_us(data_encerramento)) OVER (PARTITION BY matricula ORDER BY data_encerramento, id))
         // 86400000000 AS gap
  FROM tickets WHERE data_encerramento IS NOT NULL AND matricula NOT IN ('', 'nan', 'None')),
p AS (
  SELECT solicitacao_id AS id, first(probabilidade_reincidencia ORDER BY created_at DESC, probabilidade_reincidencia DESC) AS p
  FROM prediction_log WHERE probabilidade_reincidencia IS NOT NULL GROUP BY 1),
r AS (
  SELECT t.id, coalesce(nullif(logradouro, ''), nullif(unidade_os, ''), 'N/A') AS l, coalesce(nullif(bairro, ''), 'N/A') AS b,
         CASE WHEN matricula NOT IN ('', 'nan', 'None') THEN matricula END AS a,
         CASE WHEN data_encerramento > data_ultima_tramitacao AND epoch_us(data_encerramento) - epoch_us(data_ultima_tramitacao) < 36000000000000
              THEN (epoch_us(data_encerramento) - epoch_us(data_ultima_tramitacao)) / 3600000000.0 END AS d,
         coalesce(h.h, (SELECT median(h) FROM h)) < 4 AND gap BETWEEN 1 AND 7 AS stop_gap, p.p
  FROM tickets t JOIN h USING (id) LEFT JOIN g USING (id) LEFT JOIN p USING (id)
  WHERE coalesce(data_encerramento, created_at) >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 180 DAY)
SELECT l AS logradouro, b AS bairro, count(*) AS total_chamados, 100.0 * (count(a) - count(DISTINCT a)) / count(*) AS indice_reincidencia,
       avg(d) AS tempo_medio_horas, (SELECT avg(d) FROM r) AS tempo_medio_cidade,
       count(*) FILTER (WHERE stop_gap) AS reparos_paliativos, avg(p) AS probabilidade_30d
FROM r GROUP BY l, b HAVING count(*) >= 3
"""

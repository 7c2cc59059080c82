"""Efficiency of operating units: how fast they close tickets, and how long their repairs hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.exprs import MICROS_PER_DAY, is_valid_account, mean_micros_as_hours, micros, plausible_micros
from caudal.operators.sequence import first_at_or_after

HORIZONS = (30, 90, 365)


def repair_waits(t: DataFrame) -> DataFrame:
    """Per dated ticket of a valid account: its unit, the ``wait`` in whole days until the account's
    earliest closing at least 24 hours later (at any unit), and whether it ``returned``. Without such a
    closing the wait runs to the latest closing of all."""
    t = t.where(is_valid_account("matricula") & F.col("data_encerramento").isNotNull()).select(
        "matricula", "unidade_os", micros("data_encerramento").alias("closed"), plausible_micros().alias("spent")
    )
    last = t.agg(F.max("closed")).first()[0]
    back = first_at_or_after(t, "matricula", "closed", MICROS_PER_DAY, "back")
    until = F.coalesce("back", F.lit(last).cast("long"))
    return back.select(
        "unidade_os", "spent", F.floor((until - F.col("closed")) / F.lit(float(MICROS_PER_DAY))).cast("long").alias("wait"),
        F.col("back").isNotNull().cast("long").alias("returned"),
    )


def team_efficiency(t: DataFrame) -> DataFrame:
    """One row per operating unit: tickets, mean hours to close, and the Kaplan-Meier share of repairs
    without a return after 30, 90 and 365 days.

    Tickets are first counted per unit and day of waiting, so the running totals go over days, not
    over tickets. Each share is the one before it times the factors of the days between, so it never
    exceeds it."""
    days = repair_waits(t).groupBy("unidade_os", "wait").agg(
        F.count(F.lit(1)).alias("n"), F.sum("returned").alias("returns"),
        F.sum(F.col("spent").cast("decimal(38,0)")).alias("spent"), F.count("spent").alias("timed"),
    )
    longest_first = Window.partitionBy("unidade_os").orderBy(F.col("wait").desc())
    kept = 1 - F.col("returns") / F.sum("n").over(longest_first)
    spans = zip((None, *HORIZONS), HORIZONS)
    held = [F.coalesce(F.product(F.when((F.col("wait") <= upto) & (F.lit(after is None) | (F.col("wait") > (after or 0))), F.col("kept"))), F.lit(1.0)) for after, upto in spans]
    units = days.withColumn("kept", kept).groupBy("unidade_os").agg(
        F.sum("n").alias("total_chamados"), mean_micros_as_hours(F.sum("spent"), F.sum("timed")).alias("tempo_medio_horas"),
        *[h.alias(f"h{i}") for i, h in enumerate(held)],
    )
    return units.select(
        "unidade_os", "total_chamados", "tempo_medio_horas", F.col("h0").alias("sem_retorno_30"),
        (F.col("h0") * F.col("h1")).alias("sem_retorno_90"), (F.col("h0") * F.col("h1") * F.col("h2")).alias("sem_retorno_365"),
    )


TEAM_EFFICIENCY_SQL = """
WITH t AS (
  SELECT id, matricula, unidade_os, epoch_us(data_encerramento) AS c,
         epoch_us(data_encerramento) - epoch_us(data_ultima_tramitacao) AS d
  FROM tickets WHERE data_encerramento IS NOT NULL AND matricula NOT IN ('', 'nan', 'None')),
w AS (
  SELECT a.id, any_value(a.unidade_os) AS u, any_value(a.d) AS d, any_value(a.c) AS c, min(b.c) AS b
  FROM t a LEFT JOIN t b ON a.matricula = b.matricula AND b.c >= a.c + 86400000000 GROUP BY a.id),
x AS (SELECT u, d, (coalesce(b, (SELECT max(c) FROM t)) - c) // 86400000000 AS wait, b IS NOT NULL AS back FROM w),
days AS (SELECT u, wait, count(*) AS n, count(*) FILTER (WHERE back) AS r FROM x GROUP BY u, wait),
km AS (SELECT u, wait, 1 - r / sum(n) OVER (PARTITION BY u ORDER BY wait DESC) AS kept FROM days),
s AS (
  SELECT u, coalesce(product(kept) FILTER (WHERE wait <= 30), 1) AS s30,
         coalesce(product(kept) FILTER (WHERE wait <= 90), 1) AS s90, coalesce(product(kept) FILTER (WHERE wait <= 365), 1) AS s365
  FROM km GROUP BY u),
m AS (SELECT u, count(*) AS n, avg(d / 3600000000.0) FILTER (WHERE d > 0 AND d < 36000000000000) AS h FROM x GROUP BY u)
SELECT m.u AS unidade_os, n AS total_chamados, h AS tempo_medio_horas, s30, s90, s365
FROM m JOIN s ON m.u IS NOT DISTINCT FROM s.u
"""

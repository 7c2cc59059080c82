"""Where the next pipe and sewer failures are to be expected, and how well past lists would have done."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.exprs import DEFAULT_AS_OF, MICROS_PER_DAY, micros, non_empty, ts_literal
from caudal.operators.text import CATEGORIZE_TICKETS_SQL, categorize_tickets

FAILURES = ["REDE_DISTRIBUICAO", "ESGOTAMENTO"]
PLACE = ["logradouro", "bairro", "categoria"]
PAST = 12  # lists that are checked against what happened
YEAR = 365


def maintenance_priorities(t: DataFrame, as_of: datetime = DEFAULT_AS_OF, limit: int = 20, days: int = 30) -> DataFrame:
    """For the next ``days`` days and each of the 12 periods before, the ``limit`` places (street,
    neighbourhood, kind of failure) with the most expected failures, and how many there were.

    A place is expected to fail as often as in the year before the period, spread evenly; failures older
    than that only make it eligible. Ties go to the place that sorts first, nulls last. Failures are
    first counted per place and day, so a place with very many tickets costs little more than others."""
    width, end = days * MICROS_PER_DAY, micros(ts_literal(as_of)) + F.lit(days * MICROS_PER_DAY)
    tagged = categorize_tickets(t.where(F.col("data_encerramento").isNotNull() & non_empty("logradouro")))
    # Whole days back from the end of the next period: 0 is the last day of it.
    back = F.floor((end - 1 - micros("data_encerramento")) / F.lit(float(MICROS_PER_DAY))).cast("int")
    daily = tagged.where(back >= 0).groupBy("logradouro", "bairro", back.alias("back")).agg(
        *[F.count_if(F.col("categoria") == c).alias(c) for c in FAILURES]
    )
    kinds = F.explode(F.array(*[F.struct(F.lit(c).alias("categoria"), F.col(c).alias("n")) for c in FAILURES]))
    daily = daily.select("logradouro", "bairro", "back", kinds.alias("k")).select("*", "k.*").where("n > 0")
    # A day counts for its own period and for all later ones.
    own = F.least(F.floor(F.col("back") / days), F.lit(PAST)).cast("int")
    spread = daily.withColumn("period", F.explode(F.sequence(F.lit(0), own)))
    age = F.col("back") - (F.col("period") + 1) * days  # whole days before the period; negative within it
    counted = spread.groupBy("period", *PLACE).agg(
        F.sum(F.when(age.between(0, YEAR - 1), F.col("n")).otherwise(0)).alias("year"),
        F.sum(F.when(age < 0, F.col("n")).otherwise(0)).alias("falhas_ocorridas"),
        F.max(F.when(age >= 0, 1).otherwise(0)).alias("known"),
    )
    order = Window.partitionBy("period").orderBy(F.desc("year"), *[F.asc_nulls_last(c) for c in PLACE])
    listed = counted.where("known = 1").withColumn("posicao", F.row_number().over(order)).where(F.col("posicao") <= limit)
    return listed.select(
        F.timestamp_micros(end - (F.col("period") + 1) * F.lit(width)).alias("inicio"), "posicao", *PLACE,
        (F.col("year") * F.lit(days / YEAR)).alias("falhas_previstas"),
        F.when(F.col("period") > 0, F.col("falhas_ocorridas")).cast("long").alias("falhas_ocorridas"),
    )


MAINTENANCE_PRIORITIES_SQL = f"""
WITH failures AS (
  SELECT logradouro, bairro, c.categoria, data_encerramento AS closed FROM tickets JOIN ({CATEGORIZE_TICKETS_SQL}) c USING (id)
  WHERE data_encerramento IS NOT NULL AND logradouro <> '' AND c.categoria IN ('REDE_DISTRIBUICAO', 'ESGOTAMENTO')),
periods AS (SELECT i, TIMESTAMPTZ '2025-01-01 00:00:00+00' - i * INTERVAL 30 DAY AS inicio FROM range(13) r(i)),
counted AS (
  SELECT i, inicio, logradouro, bairro, categoria,
         count(*) FILTER (WHERE closed < inicio AND closed >= inicio - INTERVAL 365 DAY) AS y,
         count(*) FILTER (WHERE closed >= inicio) AS happened
  FROM periods JOIN failures ON closed < inicio + INTERVAL 30 DAY GROUP BY ALL HAVING bool_or(closed < inicio))
SELECT inicio, CAST(row_number() OVER (PARTITION BY i ORDER BY y DESC, logradouro, bairro NULLS LAST, categoria) AS INTEGER) AS posicao,
       logradouro, bairro, categoria, y * (30 / 365) AS falhas_previstas, CASE WHEN i > 0 THEN happened END AS falhas_ocorridas
FROM counted QUALIFY posicao <= 20
"""

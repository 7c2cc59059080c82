"""Headline figures month by month, kept up to date from new tickets alone.

The stored state has one row per run and load month with sums that add up, and one row per value of the
counted columns with the month in which it first appeared. A value is stored once, ever, so distinct
counts over any number of months are exact and need no second look at old tickets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.exprs import mean_micros_as_hours, micros, utc_date
from caudal.operators.reports import resolved, still_open
from caudal.sources.tables import LOAD_DAY, read_stored

# Output name of each distinct count, and the column that it counts.
COUNTED = {
    "total_bairros": "bairro", "total_logradouros": "logradouro", "total_clientes": "matricula",
    "total_tipos_problema": "tipo", "total_servicos": "servico",
}
ADDED_UP = ["total_solicitacoes", "total_resolvidas", "total_abertas", "micros", "medidas"]


def add_new_loads(t: DataFrame, path: str) -> int:
    """Bring the state at ``path`` up to date with tickets loaded since its last run; returns how many.

    New are those with a later ``created_at`` than any seen, so only they are read, and a run without new
    tickets changes nothing. All rows of a run are written at once."""
    stored, created = read_stored(t.sparkSession, path), micros("created_at")
    if stored is not None:
        last = F.timestamp_micros(F.lit(stored.agg(F.max("ate")).first()[0]))
        t = t.where(F.col("created_at") > last)
        if LOAD_DAY in t.columns:
            t = t.where(F.col(LOAD_DAY) >= utc_date(last))
    rows, upto = t.agg(F.count(F.lit(1)), F.max(created)).first()
    if not rows:
        return 0
    spent = micros("data_encerramento") - micros("data_ultima_tramitacao")
    t = t.withColumn("mes_carga", F.date_format(utc_date("created_at"), "yyyy-MM"))
    sums = t.groupBy("mes_carga").agg(
        F.count(F.lit(1)).alias("total_solicitacoes"), F.count_if(resolved()).alias("total_resolvidas"),
        F.count_if(still_open()).alias("total_abertas"), F.sum(spent.cast("decimal(38,0)")).alias("micros"), F.count(spent).alias("medidas"),
    )
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("contagem"), F.col(c).alias("valor")) for name, c in COUNTED.items()]))
    values = t.select("mes_carga", pairs.alias("p")).select("mes_carga", "p.*").where("valor is not null")
    firsts = values.groupBy("contagem", "valor").agg(F.min("mes_carga").alias("mes_carga"))
    if stored is not None:
        firsts = firsts.join(stored.where("contagem is not null").select("contagem", "valor"), ["contagem", "valor"], "left_anti")
    state = sums.unionByName(firsts, allowMissingColumns=True).withColumn("ate", F.lit(upto))
    state.write.mode("append").parquet(path)
    return rows


def kpi_history(state: DataFrame) -> DataFrame:
    """Per load month the headline figures over all tickets loaded up to its end. Sums and counts are
    brought down to one row per month before they are accumulated."""
    sums = state.where("contagem is null").groupBy("mes_carga").agg(*[F.sum(c).alias(c) for c in ADDED_UP])
    new = state.where("contagem is not null").groupBy("mes_carga").agg(
        *[F.count_if(F.col("contagem") == name).alias(name) for name in COUNTED]
    )
    upto = Window.orderBy("mes_carga").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = sums.join(new, "mes_carga", "left").select("mes_carga", *[F.sum(c).over(upto).alias(c) for c in [*ADDED_UP, *COUNTED]])
    counts = lambda names: [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names]
    mean = mean_micros_as_hours(F.col("micros"), F.col("medidas")).alias("tempo_medio_resolucao_horas")
    return months.select("mes_carga", *counts(ADDED_UP[:3]), mean, *counts(COUNTED))


KPI_HISTORY_SQL = """
WITH months AS (SELECT DISTINCT strftime(timezone('UTC', created_at), '%Y-%m') AS mes_carga FROM tickets)
SELECT mes_carga, count(*) AS total_solicitacoes,
       count(*) FILTER (WHERE contains(lower(situacao), 'conclu')) AS total_resolvidas,
       count(*) FILTER (WHERE situacao IS NULL OR situacao = 'Aberta') AS total_abertas,
       avg((epoch_us(data_encerramento) - epoch_us(data_ultima_tramitacao)) / 3600000000.0) AS tempo_medio_resolucao_horas,
       count(DISTINCT bairro) AS total_bairros, count(DISTINCT logradouro) AS total_logradouros,
       count(DISTINCT matricula) AS total_clientes, count(DISTINCT tipo) AS total_tipos_problema,
       count(DISTINCT servico) AS total_servicos
FROM months JOIN tickets ON strftime(timezone('UTC', created_at), '%Y-%m') <= mes_carga
GROUP BY mes_carga
"""

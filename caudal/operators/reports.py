"""Reports over the ticket table: the enriched base view, headline figures and breakdowns by place,
service, account and month.

Each report is one aggregation with map-side partial aggregation, so a hot key (one account holding a
large share of the tickets) is combined inside each task before the shuffle. Ranked outputs use a
global top-k, and the constants below hold DuckDB SQL that states each result independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.exprs import (
    col,
    contains_ci,
    mean_hours,
    non_empty,
    or_default,
    resolution_hours,
    utc_date,
    utc_month,
    utc_year,
    whole_days,
)
from caudal.functions.lexicons import CRITICAL_SERVICE_TERMS
from caudal.operators.lookup import top_k

# DuckDB fragments shared by the SQL statements below.
_HOURS_US = "(epoch_us(data_encerramento) - epoch_us(data_ultima_tramitacao))"
_MEAN_H2 = f"round(CAST(sum(CAST({_HOURS_US} AS DECIMAL(38,0))) AS DOUBLE) / (count({_HOURS_US}) * 3600000000.0), 2)"
_MONTH = "CAST(month(timezone('UTC', data_encerramento)) AS INTEGER)"
_YEAR = "CAST(year(timezone('UTC', data_encerramento)) AS INTEGER)"


def resolved(situacao: str | Column = "situacao") -> Column:
    """Status says the ticket was concluded ('conclu' in any case); never null."""
    return F.coalesce(F.lower(col(situacao)).contains("conclu"), F.lit(False))


def still_open(situacao: str | Column = "situacao") -> Column:
    """Status is exactly 'Aberta' or missing."""
    s = col(situacao)
    return s.isNull() | (s == F.lit("Aberta"))


def enrich_tickets(t: DataFrame) -> DataFrame:
    """The base view of all reports: tickets plus resolution hours, calendar fields and a status class.

    ``tempo_resolucao_horas`` is closing minus last workflow step in hours, unclipped (it can be
    negative). ``dia_da_semana`` (Sunday 0), ``mes_numero`` and ``ano`` come from the UTC closing
    time. ``status_operacional`` is Resolvido, Em Aberto or Em Andamento.
    """
    closing_day = utc_date("data_encerramento")
    return t.withColumns(
        {
            "tempo_resolucao_horas": resolution_hours(),
            "dia_da_semana": (F.dayofweek(closing_day) - 1).cast("int"),
            "mes_numero": F.month(closing_day).cast("int"),
            "ano": F.year(closing_day).cast("int"),
            "status_operacional": F.when(resolved(), "Resolvido")
            .when(still_open(), "Em Aberto")
            .otherwise("Em Andamento"),
        }
    )


ENRICHED_TICKETS_SQL = f"""
SELECT id, matricula, bairro, logradouro, servico, situacao, data_encerramento, data_ultima_tramitacao, created_at,
       {_HOURS_US} / 3600000000.0 AS tempo_resolucao_horas,
       CAST(dayofweek(timezone('UTC', data_encerramento)) AS INTEGER) AS dia_da_semana,
       {_MONTH} AS mes_numero, {_YEAR} AS ano,
       CASE WHEN contains(lower(situacao), 'conclu') THEN 'Resolvido'
            WHEN situacao IS NULL OR situacao = 'Aberta' THEN 'Em Aberto'
            ELSE 'Em Andamento' END AS status_operacional
FROM tickets
"""


def kpis(t: DataFrame) -> DataFrame:
    """Headline figures in one row: totals, resolved and open counts, mean hours, distinct places etc."""
    return t.agg(
        F.count(F.lit(1)).alias("total_solicitacoes"),
        F.count_if(resolved()).alias("total_resolvidas"),
        F.count_if(still_open()).alias("total_abertas"),
        mean_hours(2).alias("tempo_medio_resolucao_horas"),
        F.countDistinct("bairro").alias("total_bairros"),
        F.countDistinct("logradouro").alias("total_logradouros"),
        F.countDistinct("matricula").alias("total_clientes"),
        F.countDistinct("tipo").alias("total_tipos_problema"),
        F.countDistinct("servico").alias("total_servicos"),
    )


KPIS_SQL = f"""
SELECT count(*) AS total_solicitacoes,
       count(*) FILTER (WHERE contains(lower(situacao), 'conclu')) AS total_resolvidas,
       count(*) FILTER (WHERE situacao IS NULL OR situacao = 'Aberta') AS total_abertas,
       {_MEAN_H2} AS tempo_medio_resolucao_horas,
       count(DISTINCT bairro) AS total_bairros, count(DISTINCT logradouro) AS total_logradouros,
       count(DISTINCT matricula) AS total_clientes, count(DISTINCT tipo) AS total_tipos_problema,
       count(DISTINCT servico) AS total_servicos
FROM tickets
"""


def by_neighbourhood(t: DataFrame) -> DataFrame:
    """Per stored neighbourhood (null left out): volume, accounts, streets, types, services, hours, span."""
    out = (
        t.where(F.col("bairro").isNotNull())
        .groupBy("bairro")
        .agg(
            F.count(F.lit(1)).alias("total_solicitacoes"),
            F.countDistinct("matricula").alias("clientes_afetados"),
            F.countDistinct("logradouro").alias("logradouros_afetados"),
            F.countDistinct("tipo").alias("tipos_problema"),
            F.countDistinct("servico").alias("servicos_distintos"),
            mean_hours(2).alias("tempo_medio_horas"),
            F.min("data_encerramento").alias("primeira_solicitacao"),
            F.max("data_encerramento").alias("ultima_solicitacao"),
        )
    )
    return out.orderBy(F.col("total_solicitacoes").desc(), F.col("bairro").asc())


NEIGHBOURHOOD_REPORT_SQL = f"""
SELECT bairro, count(*) AS total_solicitacoes, count(DISTINCT matricula) AS clientes_afetados,
       count(DISTINCT logradouro) AS logradouros_afetados, count(DISTINCT tipo) AS tipos_problema,
       count(DISTINCT servico) AS servicos_distintos, {_MEAN_H2} AS tempo_medio_horas,
       min(data_encerramento) AS primeira_solicitacao, max(data_encerramento) AS ultima_solicitacao
FROM tickets WHERE bairro IS NOT NULL GROUP BY bairro
ORDER BY total_solicitacoes DESC, bairro ASC
"""

STREET_KEYS = ["logradouro", "bairro", "setor", "localidade"]


def _street_rows(t: DataFrame, neighbourhood: str | None) -> DataFrame:
    rows = t.where(non_empty("logradouro"))
    if neighbourhood:
        rows = rows.where(contains_ci("bairro", neighbourhood))
    return rows


def _key_order(keys: list[str]) -> list[Column]:
    return [F.col(k).asc_nulls_last() for k in keys]


def by_street(t: DataFrame, neighbourhood: str | None = None, limit: int | None = 30) -> DataFrame:
    """Top streets by volume per (street, neighbourhood, sector, town), optionally within a neighbourhood."""
    grouped = (
        _street_rows(t, neighbourhood)
        .groupBy(*STREET_KEYS)
        .agg(
            F.count(F.lit(1)).alias("total_solicitacoes"),
            F.countDistinct("matricula").alias("clientes_afetados"),
            F.countDistinct("tipo").alias("tipos_problema"),
            F.countDistinct("servico").alias("servicos_distintos"),
            mean_hours(2).alias("tempo_medio_horas"),
            F.min("data_encerramento").alias("primeira_solicitacao"),
            F.max("data_encerramento").alias("ultima_solicitacao"),
        )
    )
    return top_k(grouped, [F.col("total_solicitacoes").desc(), *_key_order(STREET_KEYS)], limit)


STREET_REPORT_SQL = f"""
SELECT logradouro, bairro, setor, localidade, count(*) AS total_solicitacoes,
       count(DISTINCT matricula) AS clientes_afetados, count(DISTINCT tipo) AS tipos_problema,
       count(DISTINCT servico) AS servicos_distintos, {_MEAN_H2} AS tempo_medio_horas,
       min(data_encerramento) AS primeira_solicitacao, max(data_encerramento) AS ultima_solicitacao
FROM tickets WHERE logradouro IS NOT NULL AND logradouro <> ''
GROUP BY logradouro, bairro, setor, localidade
ORDER BY total_solicitacoes DESC, logradouro ASC NULLS LAST, bairro ASC NULLS LAST, setor ASC NULLS LAST,
         localidade ASC NULLS LAST
LIMIT 30
"""


def critical_streets(
    t: DataFrame, min_tickets: int = 3, neighbourhood: str | None = None, limit: int | None = 30
) -> DataFrame:
    """Streets that keep failing: street groups with at least ``min_tickets`` tickets and their span."""
    grouped = (
        _street_rows(t, neighbourhood)
        .groupBy(*STREET_KEYS)
        .agg(
            F.count(F.lit(1)).alias("total_chamados"),
            F.countDistinct("matricula").alias("matriculas_afetadas"),
            F.countDistinct("servico").alias("servicos_distintos"),
            mean_hours(2).alias("tempo_medio_horas"),
            F.min("data_encerramento").alias("primeiro_chamado"),
            F.max("data_encerramento").alias("ultimo_chamado"),
        )
        .where(F.col("total_chamados") >= min_tickets)
        .withColumn("dias_entre_primeiro_ultimo", whole_days("ultimo_chamado", "primeiro_chamado"))
    )
    return top_k(grouped, [F.col("total_chamados").desc(), *_key_order(STREET_KEYS)], limit)


CRITICAL_STREETS_SQL = f"""
SELECT logradouro, bairro, setor, localidade, count(*) AS total_chamados,
       count(DISTINCT matricula) AS matriculas_afetadas, count(DISTINCT servico) AS servicos_distintos,
       {_MEAN_H2} AS tempo_medio_horas,
       min(data_encerramento) AS primeiro_chamado, max(data_encerramento) AS ultimo_chamado,
       CAST(floor((epoch_us(max(data_encerramento)) - epoch_us(min(data_encerramento))) / 86400000000.0) AS BIGINT)
           AS dias_entre_primeiro_ultimo
FROM tickets WHERE logradouro IS NOT NULL AND logradouro <> ''
GROUP BY logradouro, bairro, setor, localidade
HAVING count(*) >= 3
ORDER BY total_chamados DESC, logradouro ASC NULLS LAST, bairro ASC NULLS LAST, setor ASC NULLS LAST,
         localidade ASC NULLS LAST
LIMIT 30
"""


def by_service(t: DataFrame) -> DataFrame:
    """Per stored service (null left out): volume, neighbourhoods, streets, accounts and mean hours."""
    out = (
        t.where(F.col("servico").isNotNull())
        .groupBy("servico")
        .agg(
            F.count(F.lit(1)).alias("total_solicitacoes"),
            F.countDistinct("bairro").alias("bairros_afetados"),
            F.countDistinct("logradouro").alias("logradouros_afetados"),
            F.countDistinct("matricula").alias("clientes_afetados"),
            mean_hours(2).alias("tempo_medio_horas"),
        )
    )
    return out.orderBy(F.col("total_solicitacoes").desc(), F.col("servico").asc())


SERVICE_REPORT_SQL = f"""
SELECT servico, count(*) AS total_solicitacoes, count(DISTINCT bairro) AS bairros_afetados,
       count(DISTINCT logradouro) AS logradouros_afetados, count(DISTINCT matricula) AS clientes_afetados,
       {_MEAN_H2} AS tempo_medio_horas
FROM tickets WHERE servico IS NOT NULL GROUP BY servico
ORDER BY total_solicitacoes DESC, servico ASC
"""

ACCOUNT_ADDRESS_KEYS = ["matricula", "bairro", "logradouro", "setor"]


def repeat_accounts(t: DataFrame, min_tickets: int = 3, limit: int | None = 50) -> DataFrame:
    """Accounts with repeated tickets at one address: (account, neighbourhood, street, sector) groups."""
    grouped = (
        t.where(F.col("matricula").isNotNull())
        .groupBy(*ACCOUNT_ADDRESS_KEYS)
        .agg(
            F.count(F.lit(1)).alias("total_chamados"),
            F.countDistinct("tipo").alias("tipos_distintos"),
            F.countDistinct("servico").alias("servicos_distintos"),
            F.min("data_encerramento").alias("primeiro_chamado"),
            F.max("data_encerramento").alias("ultimo_chamado"),
            mean_hours(2).alias("tempo_medio_horas"),
        )
        .where(F.col("total_chamados") >= min_tickets)
        .withColumn("dias_entre_chamados", whole_days("ultimo_chamado", "primeiro_chamado"))
        .select(
            *ACCOUNT_ADDRESS_KEYS, "total_chamados", "tipos_distintos", "servicos_distintos",
            "primeiro_chamado", "ultimo_chamado", "dias_entre_chamados", "tempo_medio_horas",
        )
    )
    return top_k(grouped, [F.col("total_chamados").desc(), *_key_order(ACCOUNT_ADDRESS_KEYS)], limit)


REPEAT_ACCOUNTS_SQL = f"""
SELECT matricula, bairro, logradouro, setor, count(*) AS total_chamados,
       count(DISTINCT tipo) AS tipos_distintos, count(DISTINCT servico) AS servicos_distintos,
       min(data_encerramento) AS primeiro_chamado, max(data_encerramento) AS ultimo_chamado,
       CAST(floor((epoch_us(max(data_encerramento)) - epoch_us(min(data_encerramento))) / 86400000000.0) AS BIGINT)
           AS dias_entre_chamados,
       {_MEAN_H2} AS tempo_medio_horas
FROM tickets WHERE matricula IS NOT NULL
GROUP BY matricula, bairro, logradouro, setor
HAVING count(*) >= 3
ORDER BY total_chamados DESC, matricula ASC NULLS LAST, bairro ASC NULLS LAST, logradouro ASC NULLS LAST,
         setor ASC NULLS LAST
LIMIT 50
"""


def _closed(t: DataFrame, year: int | None = None) -> DataFrame:
    rows = t.where(F.col("data_encerramento").isNotNull())
    if year is not None:
        rows = rows.where(utc_year("data_encerramento") == F.lit(year))
    return rows


def monthly_series(t: DataFrame) -> DataFrame:
    """Closed tickets per (month label, month, year) in chronological order; no rows for empty months."""
    closed = _closed(t).withColumns(
        {"mes_numero": utc_month("data_encerramento").cast("int"), "ano": utc_year("data_encerramento").cast("int")}
    )
    out = closed.groupBy("mes", "mes_numero", "ano").agg(
        F.count(F.lit(1)).alias("total_solicitacoes"),
        F.countDistinct("bairro").alias("bairros_afetados"),
        F.countDistinct("logradouro").alias("logradouros_afetados"),
        mean_hours(2).alias("tempo_medio_horas"),
    )
    return out.orderBy("ano", "mes_numero", F.col("mes").asc_nulls_last())


MONTHLY_SERIES_SQL = f"""
SELECT mes, {_MONTH} AS mes_numero, {_YEAR} AS ano, count(*) AS total_solicitacoes,
       count(DISTINCT bairro) AS bairros_afetados, count(DISTINCT logradouro) AS logradouros_afetados,
       {_MEAN_H2} AS tempo_medio_horas
FROM tickets WHERE data_encerramento IS NOT NULL
GROUP BY mes, mes_numero, ano
ORDER BY ano, mes_numero, mes ASC NULLS LAST
"""


def count_by(t: DataFrame, column: str) -> DataFrame:
    """Tickets per stored value of ``column``, null being a group; largest first, ties by value."""
    out = t.groupBy(column).agg(F.count(F.lit(1)).alias("total"))
    return out.orderBy(F.col("total").desc(), F.col(column).asc_nulls_last())


def count_by_type(t: DataFrame) -> DataFrame:
    return count_by(t, "tipo")


def count_by_sector(t: DataFrame) -> DataFrame:
    return count_by(t, "setor")


COUNT_BY_TYPE_SQL = "SELECT tipo, count(*) AS total FROM tickets GROUP BY tipo ORDER BY total DESC, tipo ASC NULLS LAST"
COUNT_BY_SECTOR_SQL = (
    "SELECT setor, count(*) AS total FROM tickets GROUP BY setor ORDER BY total DESC, setor ASC NULLS LAST"
)


def critical_service(servico: str | Column = "servico", terms: list[str] = CRITICAL_SERVICE_TERMS) -> Column:
    """Upper-cased service contains one of the dissatisfaction terms; null never matches."""
    up = F.upper(col(servico))
    hit = F.lit(False)
    for term in terms:
        hit = hit | F.coalesce(up.contains(term), F.lit(False))
    return hit


def critical_neighbourhoods(t: DataFrame, year: int | None = None, limit: int | None = 10) -> DataFrame:
    """Neighbourhoods ranked by 2 x repeat accounts + dissatisfaction tickets, optionally for one year.

    A repeat account is a non-empty account with 2 or more tickets in the neighbourhood. Tickets of
    any account, or none, count towards the second term, but a neighbourhood with no non-empty
    account at all is left out. Two aggregations: per (neighbourhood, account), then per neighbourhood.
    """
    rows = t if year is None else t.where(utc_year("data_encerramento") == F.lit(year))
    per_account = (
        rows.withColumn("bairro", or_default("bairro", "Sem Bairro"))
        .groupBy("bairro", "matricula")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(critical_service()).alias("criticos"))
    )
    has_account = non_empty("matricula")
    out = (
        per_account.groupBy("bairro")
        .agg(
            F.count_if(has_account & (F.col("n") >= 2)).alias("reincidentes"),
            F.sum("criticos").alias("criticos"),
            F.bool_or(has_account).alias("com_matricula"),
        )
        .where(F.col("com_matricula"))
        .select("bairro", (F.col("reincidentes") * 2 + F.col("criticos")).cast("long").alias("indice_critico"))
    )
    return top_k(out, [F.col("indice_critico").desc(), F.col("bairro").asc()], limit)


CRITICAL_NEIGHBOURHOODS_SQL = """
WITH base AS (
  SELECT CASE WHEN bairro IS NULL OR bairro = '' THEN 'Sem Bairro' ELSE bairro END AS b, matricula,
         CASE WHEN upper(servico) LIKE '%FALTA AGUA%' OR upper(servico) LIKE '%VAZ%' OR upper(servico) LIKE '%RECL%'
                OR upper(servico) LIKE '%QUALIDADE%' OR upper(servico) LIKE '%RETORNO%' OR upper(servico) LIKE '%DESOBS%'
              THEN 1 ELSE 0 END AS crit
  FROM tickets
), acc AS (
  SELECT b, count(*) FILTER (WHERE n >= 2) AS rep FROM (
    SELECT b, matricula, count(*) AS n FROM base WHERE matricula IS NOT NULL AND matricula <> '' GROUP BY b, matricula
  ) GROUP BY b
), crit AS (SELECT b, sum(crit) AS c FROM base GROUP BY b)
SELECT acc.b AS bairro, CAST(2 * acc.rep + crit.c AS BIGINT) AS indice_critico
FROM acc JOIN crit USING (b)
ORDER BY indice_critico DESC, bairro ASC
LIMIT 10
"""


def heat_levels(df: DataFrame, value: str, by: str | list[str], levels: int = 5) -> DataFrame:
    """Adds ``nivel``: max(1, ceil(levels x value / the group's largest value)), in exact integer math."""
    keys = [by] if isinstance(by, str) else by
    top = F.max(value).over(Window.partitionBy(*keys))
    level = F.floor((F.col(value) * levels + top - 1) / top)
    return df.withColumn("nivel", F.greatest(F.lit(1), level).cast("int"))


def sector_heatmap(t: DataFrame, sectors: int = 15, per_sector: int = 10) -> DataFrame:
    """Heat map cells: the top sectors, each with its top neighbourhoods and a 1-5 heat level.

    ``total_setor`` counts all the sector's tickets, including neighbourhoods cut off. The sector
    ranking runs over one row per sector and keeps ``sectors`` rows, so its broadcast is bounded.
    """
    cells = (
        t.select(or_default("setor", "DESCONHECIDO").alias("setor"), or_default("bairro", "Sem Bairro").alias("bairro"))
        .groupBy("setor", "bairro")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    top_sectors = (
        cells.groupBy("setor")
        .agg(F.sum("total").alias("total_setor"))
        .orderBy(F.col("total_setor").desc(), F.col("setor").asc())
        .limit(sectors)
    )
    ranked_sectors = top_sectors.withColumn(
        "rank_setor",
        F.row_number().over(Window.orderBy(F.col("total_setor").desc(), F.col("setor").asc())).cast("int"),
    )
    w = Window.partitionBy("setor").orderBy(F.col("total").desc(), F.col("bairro").asc())
    kept = (
        cells.join(F.broadcast(ranked_sectors), "setor")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= per_sector)
    )
    out = heat_levels(kept, "total", "setor").select(
        "setor", "rank_setor", F.col("total_setor").cast("long").alias("total_setor"), "bairro", "total", "nivel"
    )
    return out.orderBy("rank_setor", F.col("total").desc(), "bairro")


SECTOR_HEATMAP_SQL = """
WITH cells AS (
  SELECT CASE WHEN setor IS NULL OR setor = '' THEN 'DESCONHECIDO' ELSE setor END AS s,
         CASE WHEN bairro IS NULL OR bairro = '' THEN 'Sem Bairro' ELSE bairro END AS b, count(*) AS n
  FROM tickets GROUP BY 1, 2
), sect AS (
  SELECT s, sum(n) AS ts, row_number() OVER (ORDER BY sum(n) DESC, s ASC) AS rk FROM cells GROUP BY s
), kept AS (
  SELECT c.s, sect.rk, sect.ts, c.b, c.n,
         row_number() OVER (PARTITION BY c.s ORDER BY c.n DESC, c.b ASC) AS rb
  FROM cells c JOIN sect USING (s) WHERE sect.rk <= 15
)
SELECT s AS setor, CAST(rk AS INTEGER) AS rank_setor, CAST(ts AS BIGINT) AS total_setor, b AS bairro, n AS total,
       CAST(greatest(1, (5 * n + max(n) OVER (PARTITION BY s) - 1) // max(n) OVER (PARTITION BY s)) AS INTEGER) AS nivel
FROM kept WHERE rb <= 10
ORDER BY rank_setor, total DESC, bairro
"""


def month_profile(t: DataFrame, year: int | None = None) -> DataFrame:
    """Closed tickets per calendar month number, labelled with the earliest group's month name."""
    closed = _closed(t, year).withColumns(
        {"mes_numero": utc_month("data_encerramento").cast("int"), "ano": utc_year("data_encerramento").cast("int")}
    )
    out = closed.groupBy("mes_numero").agg(
        F.min(F.struct("ano", F.col("mes").isNull().alias("_null"), "mes")).getField("mes").alias("mes"),
        F.count(F.lit(1)).alias("total_solicitacoes"),
    )
    return out.orderBy("mes_numero")


MONTH_PROFILE_SQL = f"""
SELECT {_MONTH} AS mes_numero,
       first(mes ORDER BY {_YEAR} ASC, mes ASC NULLS LAST) AS mes,
       count(*) AS total_solicitacoes
FROM tickets WHERE data_encerramento IS NOT NULL
GROUP BY mes_numero ORDER BY mes_numero
"""

SEASONS = [("chuvosa", (4, 5, 6, 7)), ("seca", (8, 9, 10, 11)), ("verao", (12, 1, 2, 3))]


def seasonality(t: DataFrame, year: int | None = None) -> DataFrame:
    """Closed tickets in the rainy season (Apr-Jul), dry season (Aug-Nov) and summer (Dec-Mar).

    Always three rows, largest first. One pass with three conditional counts, then an unpivot.
    """
    month = utc_month("data_encerramento")
    counts = _closed(t, year).agg(*[F.count_if(month.isin(*months)).alias(name) for name, months in SEASONS])
    out = counts.unpivot([], [name for name, _ in SEASONS], "estacao", "total")
    return out.orderBy(F.col("total").desc(), F.col("estacao").asc())


SEASONALITY_SQL = f"""
WITH m AS (SELECT {_MONTH} AS mn FROM tickets WHERE data_encerramento IS NOT NULL)
SELECT estacao, total FROM (
  SELECT 'chuvosa' AS estacao, count(*) FILTER (WHERE mn BETWEEN 4 AND 7) AS total FROM m
  UNION ALL SELECT 'seca', count(*) FILTER (WHERE mn BETWEEN 8 AND 11) FROM m
  UNION ALL SELECT 'verao', count(*) FILTER (WHERE mn IN (12, 1, 2, 3)) FROM m
) ORDER BY total DESC, estacao ASC
"""


def year_month_matrix(t: DataFrame) -> DataFrame:
    """One row per closing year with twelve zero-filled monthly totals (m01..m12)."""
    closed = _closed(t).withColumns(
        {"ano": utc_year("data_encerramento").cast("int"), "m": utc_month("data_encerramento").cast("int")}
    )
    wide = closed.groupBy("ano").pivot("m", list(range(1, 13))).agg(F.count(F.lit(1)))
    return wide.select(
        "ano", *[F.coalesce(F.col(str(m)), F.lit(0)).cast("long").alias(f"m{m:02d}") for m in range(1, 13)]
    ).orderBy("ano")


YEAR_MONTH_MATRIX_SQL = f"""
SELECT {_YEAR} AS ano,
""" + ",\n".join(
    f"       count(*) FILTER (WHERE {_MONTH} = {m}) AS m{m:02d}" for m in range(1, 13)
) + """
FROM tickets WHERE data_encerramento IS NOT NULL GROUP BY ano ORDER BY ano
"""


# View names under which the base view and the reports are exposed to SQL users.
VIEW_NAMES = {
    "solicitacoes_analise": lambda t: enrich_tickets(t),
    "kpis_gerais": kpis,
    "analise_por_bairro": by_neighbourhood,
    "analise_por_logradouro": lambda t: by_street(t, limit=None),
    "pontos_criticos_logradouro": lambda t: critical_streets(t, limit=None),
    "analise_por_servico": by_service,
    "reincidencia_matricula": lambda t: repeat_accounts(t, limit=None),
    "analise_temporal": monthly_series,
}


def register_views(t: DataFrame) -> list[str]:
    """Register the enriched base view and the seven reports as temporary views over ``t``.

    Views are lazy: each query against them plans from the ticket scan, so filters written in SQL
    still reach the Parquet reader. Returns the registered names.
    """
    for name, build in VIEW_NAMES.items():
        build(t).createOrReplaceTempView(name)
    return list(VIEW_NAMES)

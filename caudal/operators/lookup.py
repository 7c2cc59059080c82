"""Row lookups and rankings: search, point lookup, recent and latest rows, global and per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.exprs import DEFAULT_AS_OF, col, contains_ci, ts_literal, utc_date
from caudal.sources.tables import LOAD_DAY

SEARCH_FIELDS = ("bairro", "tipo", "situacao", "setor", "localidade", "logradouro", "servico")


def search_tickets(t: DataFrame, limit: int = 100, offset: int = 0, **terms: str | None) -> DataFrame:
    """Tickets whose columns contain every given term, ignoring case, newest loaded first, one page.

    Terms are matched literally ('%' and '_' are ordinary characters); empty terms are ignored and a
    null column never matches. The page is ``offset`` rows into the order (created_at desc, id).
    """
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    if offset < 0:
        raise ValueError("offset must not be negative")
    unknown = set(terms) - set(SEARCH_FIELDS)
    if unknown:
        raise ValueError(f"unknown search fields: {sorted(unknown)}")
    out = t
    for field, term in terms.items():
        if term:
            out = out.where(contains_ci(field, term))
    out = out.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").asc())
    if offset:
        out = out.offset(offset)
    return out.limit(limit)


def ticket_by_id(t: DataFrame, ticket_id: str) -> DataFrame:
    """The ticket whose id equals ``ticket_id`` exactly, or no row. Pushed into the Parquet scan."""
    return t.where(F.col("id") == F.lit(ticket_id))


def recent_tickets(
    t: DataFrame, as_of: datetime = DEFAULT_AS_OF, hours: int = 48, time_col: str = "created_at"
) -> DataFrame:
    """Tickets with ``time_col`` at or after ``as_of - hours``; there is no upper bound.

    The window is 1 to 168 hours. The predicate is a timestamp literal, so it reaches the scan; in a table
    cut into folders by load day, only those of the window are opened.
    """
    if not 1 <= hours <= 168:
        raise ValueError("hours must be between 1 and 168")
    since = ts_literal(as_of - timedelta(hours=hours))
    if LOAD_DAY in t.columns and time_col == "created_at":
        t = t.where(F.col(LOAD_DAY) >= utc_date(since))
    return t.where(F.col(time_col) >= since)


def current_tickets(t: DataFrame) -> DataFrame:
    """One row per work order (``ss``, ``os_numero``): its newest loaded row, ties to the smaller id, with
    the number of rows it stands for (``cargas``) and their earliest load time (``primeira_carga``).

    Rows without either number cannot be matched and stay. Only keys are grouped; the chosen rows are
    then looked up by id, so a work order loaded very often moves no more than one row."""
    matched = (F.length("ss") > 0) & (F.length("os_numero") > 0)
    own = F.when(F.coalesce(matched, F.lit(False)), F.lit("")).otherwise(F.col("id"))
    newest = F.min(F.struct((-F.unix_micros("created_at")).alias("age"), "id"))
    orders = t.groupBy("ss", "os_numero", own.alias("_own")).agg(
        newest["id"].alias("id"), F.count(F.lit(1)).alias("cargas"), F.min("created_at").alias("primeira_carga")
    )
    return t.drop("cargas", "primeira_carga").join(orders.select("id", "cargas", "primeira_carga"), "id")


def latest(
    df: DataFrame,
    by: str,
    n: int | None,
    where: Column | None = None,
    ties: Sequence[Column | str] = ("id",),
) -> DataFrame:
    """The ``n`` newest rows by ``by`` (nulls first, so unclosed tickets lead), ties by ``ties``.

    Planned as a distributed top-k (TakeOrderedAndProject): each task keeps its own n best rows.
    """
    if where is not None:
        df = df.where(where)
    order = [F.col(by).desc_nulls_first()] + [col(c) if not isinstance(c, str) else F.col(c).asc() for c in ties]
    out = df.orderBy(*order)
    return out.limit(n) if n is not None else out


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """Global top ``k`` rows by ``order``; all rows, sorted, when ``k`` is None."""
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out


def top_values(df: DataFrame, group: str | Sequence[str], value: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``value`` per ``group``, with counts; null is a value.

    Returns the group columns, ``value``, ``rank`` (1 = most frequent) and ``total``; ties go to the
    smaller value, nulls last. Counting is a partial aggregation and the rank filter becomes a
    WindowGroupLimit, so a group with very many rows or values never lands whole in one task.
    """
    keys = [group] if isinstance(group, str) else list(group)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("total"))
    w = Window.partitionBy(*keys).orderBy(F.col("total").desc(), F.col(value).asc_nulls_last())
    return counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_values_array(df: DataFrame, group: str | Sequence[str], value: str, k: int, name: str) -> DataFrame:
    """``top_values`` folded into one row per group: ``name`` is array<struct<value, total>>, most first."""
    keys = [group] if isinstance(group, str) else list(group)
    ranked = top_values(df, keys, value, k)
    return ranked.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", F.col(value).alias("value"), "total"))),
            lambda s: F.struct(s["value"].alias("value"), s["total"].alias("total")),
        ).alias(name)
    )




def top_values_arrays(df: DataFrame, group: Sequence[str], values: dict[str, str], k: int) -> DataFrame:
    """Several ``top_values_array`` lists in one pass: ``values`` maps a value column to its output
    name. The columns are unpivoted into (column, value) pairs, counted and ranked together, so the
    table is shuffled once for all of them."""
    keys = list(group)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("_c"), F.col(c).cast("string").alias("_v")) for c in values])
    )
    long = df.select(*keys, pairs.alias("_p")).select(*keys, "_p._c", "_p._v")
    ranked = top_values(long, [*keys, "_c"], "_v", k)
    collected = ranked.groupBy(*keys).agg(F.collect_list(F.struct("_c", "rank", "_v", "total")).alias("_all"))

    def one(c: str) -> Column:
        mine = F.array_sort(F.filter("_all", lambda x: x["_c"] == F.lit(c)), lambda a, b: (a["rank"] - b["rank"]).cast("int"))
        return F.transform(mine, lambda x: F.struct(x["_v"].alias("value"), x["total"].alias("total")))

    return collected.select(*keys, *[one(c).alias(name) for c, name in values.items()])


# DuckDB statements of the lookups with the parameters of the sample jobs.
SEARCH_TICKETS_SQL = """
SELECT id, bairro, tipo, situacao, setor, localidade, logradouro, servico, created_at FROM tickets
WHERE contains(lower(bairro), 'centro') AND contains(lower(servico), 'vaz')
ORDER BY created_at DESC, id ASC LIMIT 100
"""

TICKET_BY_ID_SQL = """
SELECT id, ss, matricula, logradouro, data_encerramento, created_at FROM tickets
WHERE id = (SELECT min(id) FROM tickets)
"""

RECENT_TICKETS_SQL = """
SELECT id, setor, logradouro, servico, matricula, created_at FROM tickets
WHERE created_at >= TIMESTAMPTZ '2024-12-30 00:00:00+00'
"""

LATEST_TICKETS_SQL = """
SELECT id, matricula, data_encerramento, created_at FROM tickets
ORDER BY data_encerramento DESC NULLS FIRST, id ASC LIMIT 5000
"""

TOP_VALUES_BY_GROUP_SQL = """
SELECT grupo, valor, CAST(rank AS INTEGER) AS rank, total FROM (
  SELECT bairro AS grupo, servico AS valor, count(*) AS total,
         row_number() OVER (PARTITION BY bairro ORDER BY count(*) DESC, servico ASC NULLS LAST) AS rank
  FROM tickets GROUP BY bairro, servico)
WHERE rank <= 3
"""

LATEST_PREDICTIONS_SQL = """
SELECT * FROM prediction_log ORDER BY created_at DESC, solicitacao_id ASC, score_prioridade DESC LIMIT 50
"""

ACTIVE_INSIGHTS_SQL = """
SELECT id, tipo_insight, titulo, bairro, nivel_criticidade, ativo, created_at FROM insight_log
WHERE ativo ORDER BY created_at DESC, id ASC LIMIT 10
"""

LATEST_MODEL_METRICS_SQL = """
SELECT * FROM model_metrics ORDER BY training_date DESC, modelo_versao ASC LIMIT 10
"""

CURRENT_TICKETS_SQL = """
WITH keyed AS (
  SELECT *, CASE WHEN ss <> '' AND os_numero <> '' THEN '' ELSE id END AS own FROM tickets)
SELECT * EXCLUDE (own), count(*) OVER w AS cargas, min(created_at) OVER w AS primeira_carga FROM keyed
WINDOW w AS (PARTITION BY ss, os_numero, own)
QUALIFY row_number() OVER (PARTITION BY ss, os_numero, own ORDER BY created_at DESC, id) = 1
"""

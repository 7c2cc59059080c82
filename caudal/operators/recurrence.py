"""Recurrence by account: gaps between closings, prior counts, next-ticket labels, chronic accounts.

Only tickets of a valid account with a closing time take part in the ordered sequences; all others get
the fixed defaults (0 prior tickets, 999 days, label 0) and are unioned back without a join. The
sequences use ``caudal.operators.sequence`` so the account holding a large share of the tickets is
split across tasks by time slice. Tickets read from a table that ``store_by_account`` wrote need no shuffle
for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.exprs import (
    MICROS_PER_DAY,
    first_row,
    is_valid_account,
    percent,
    ratio_half_up,
    whole_days,
)
from caudal.operators.lookup import top_k, top_values_array
from caudal.operators.sequence import count_in_lookback, neighbours
from caudal.sources.tables import ACCOUNT_SLICE

NO_PREVIOUS_DAYS = 999


def _split_sequenced(t: DataFrame) -> tuple[DataFrame, DataFrame]:
    keep = is_valid_account("matricula") & F.col("data_encerramento").isNotNull()
    return t.where(keep), t.where(~keep)


def with_neighbours(t: DataFrame) -> DataFrame:
    """Adds prev_ts/prev_tie/next_ts/next_tie within the account's dated tickets in (closing, id) order."""
    seq, rest = _split_sequenced(t)
    linked = neighbours(seq, "matricula", "data_encerramento", "id", stored_slice=ACCOUNT_SLICE if ACCOUNT_SLICE in t.columns else None)
    empty = {
        "prev_ts": F.lit(None).cast("timestamp"), "prev_tie": F.lit(None).cast("string"),
        "next_ts": F.lit(None).cast("timestamp"), "next_tie": F.lit(None).cast("string"),
    }
    return linked.unionByName(rest.withColumns(empty))


def days_since_previous(t: DataFrame) -> DataFrame:
    """Adds ``dias_desde_ultimo_chamado``: whole days since the account's previous closing, else 999."""
    linked = with_neighbours(t)
    gap = whole_days("data_encerramento", "prev_ts")
    return linked.withColumn("dias_desde_ultimo_chamado", F.coalesce(gap, F.lit(NO_PREVIOUS_DAYS)).cast("long")).drop(
        "prev_ts", "prev_tie", "next_ts", "next_tie"
    )


def recurrence_label(t: DataFrame, days: int = 30) -> DataFrame:
    """Adds ``is_reincidencia_30d``: 1 when the account's immediately next ticket closes 1-``days``
    whole days later, else 0 (also for the last, undated and account-less tickets)."""
    linked = with_neighbours(t)
    ahead = whole_days("next_ts", "data_encerramento")
    label = F.when(ahead.between(1, days), 1).otherwise(0).cast("int")
    return linked.withColumn("is_reincidencia_30d", label).drop("prev_ts", "prev_tie", "next_ts", "next_tie")


def gap_and_label(t: DataFrame, days: int = 30) -> DataFrame:
    """``days_since_previous`` and ``recurrence_label`` from a single neighbour pass."""
    linked = with_neighbours(t)
    gap = whole_days("data_encerramento", "prev_ts")
    ahead = whole_days("next_ts", "data_encerramento")
    return linked.withColumns(
        {
            "dias_desde_ultimo_chamado": F.coalesce(gap, F.lit(NO_PREVIOUS_DAYS)).cast("long"),
            "is_reincidencia_30d": F.when(ahead.between(1, days), 1).otherwise(0).cast("int"),
        }
    ).drop("prev_ts", "prev_tie", "next_ts", "next_tie")


def prior_ticket_count(t: DataFrame, days: int = 90) -> DataFrame:
    """Adds ``count_reincidencia_matricula_90d``: the account's tickets closed 1 to ``days`` whole days
    before this one (elapsed time in [1 day, days + 1 days)); 0 when undated or without account."""
    name = "count_reincidencia_matricula_90d"
    seq, rest = _split_sequenced(t)
    counted = count_in_lookback(
        seq, "matricula", "data_encerramento", "id", MICROS_PER_DAY, (days + 1) * MICROS_PER_DAY, name
    )
    counted = counted.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
    return counted.unionByName(rest.withColumn(name, F.lit(0).cast("long")))


def account_gaps(t: DataFrame) -> DataFrame:
    """Per valid account: number of gaps, their sum and minimum (whole days between consecutive closings)."""
    seq, _ = _split_sequenced(t)
    sliced = [ACCOUNT_SLICE] if ACCOUNT_SLICE in t.columns else []
    linked = neighbours(seq.select("id", "matricula", "data_encerramento", *sliced), "matricula", "data_encerramento", "id", stored_slice=(sliced or [None])[0])
    gap = whole_days("data_encerramento", "prev_ts")
    return (
        linked.where(F.col("prev_ts").isNotNull())
        .groupBy("matricula")
        .agg(F.count(F.lit(1)).alias("_gaps"), F.sum(gap).alias("_gap_sum"), F.min(gap).alias("_gap_min"))
    )


def chronic_candidates(t: DataFrame, min_tickets: int = 3) -> DataFrame:
    """Valid accounts with at least ``min_tickets`` tickets (dated or not), with closing-time gaps.

    ``intervalo_medio_dias``: mean gap to 1 place, 999 without gaps; ``menor_intervalo_dias``: minimum
    gap, 999 without gaps; ``alerta_falha_definitiva``: unrounded mean under 90 days; ``tipos``: the
    3 most frequent types; ``bairro``, ``unidade_os`` and ``tipo_recente`` of the newest ticket
    (unclosed first).
    All inputs are per-account aggregates, joined on the account.
    """
    valid = t.where(is_valid_account("matricula"))
    base = (
        valid.groupBy("matricula")
        .agg(F.count(F.lit(1)).alias("total_chamados"), first_row("bairro", "unidade_os", "tipo").alias("_first"))
        .where(F.col("total_chamados") >= min_tickets)
    )
    gaps = account_gaps(valid)
    tipos = top_values_array(valid, "matricula", "tipo", 3, "tipos")
    has_gap = F.col("_gaps") > 0
    joined = base.join(gaps, "matricula", "left").join(tipos, "matricula", "left")
    return joined.select(
        "matricula",
        "total_chamados",
        F.col("_first.bairro").alias("bairro"),
        F.col("_first.unidade_os").alias("unidade_os"),
        "tipos",
        F.when(has_gap, ratio_half_up(F.col("_gap_sum"), F.col("_gaps"), 1))
        .otherwise(F.lit(float(NO_PREVIOUS_DAYS)))
        .alias("intervalo_medio_dias"),
        F.when(has_gap, F.col("_gap_min")).otherwise(F.lit(NO_PREVIOUS_DAYS)).cast("long").alias("menor_intervalo_dias"),
        F.coalesce(has_gap & (F.col("_gap_sum") < F.col("_gaps") * 90), F.lit(False)).alias("alerta_falha_definitiva"),
        F.col("_first.tipo").alias("tipo_recente"),
    )


def chronic_accounts(t: DataFrame, min_tickets: int = 3, limit: int | None = 15) -> DataFrame:
    """Chronic accounts ranked by ticket count (see ``chronic_candidates``), ties by account."""
    return most_tickets(chronic_candidates(t, min_tickets), limit)


def most_tickets(chronic: DataFrame, limit: int | None = 15) -> DataFrame:
    """The accounts with the most tickets among rows of ``chronic_candidates``."""
    return top_k(chronic.drop("tipo_recente"), [F.col("total_chamados").desc(), F.col("matricula").asc()], limit)


def palliative_accounts(t: DataFrame, max_gap: int = 7, limit: int | None = 10, min_tickets: int = 3) -> DataFrame:
    """Suspected stop-gap repairs: chronic accounts whose shortest gap is between 0 and ``max_gap`` days."""
    return shortest_gaps(chronic_candidates(t, min_tickets), max_gap, limit)


def shortest_gaps(chronic: DataFrame, max_gap: int = 7, limit: int | None = 10) -> DataFrame:
    """The accounts with the shortest gaps among rows of ``chronic_candidates``, up to ``max_gap`` days."""
    kept = chronic.where(F.col("menor_intervalo_dias").between(0, max_gap)).select(
        "matricula",
        F.col("menor_intervalo_dias").alias("reincidencia_dias"),
        "total_chamados",
        "bairro",
        "unidade_os",
        F.col("tipo_recente").alias("tipo"),
    )
    return top_k(kept, [F.col("reincidencia_dias").asc(), F.col("matricula").asc()], limit)


def recurrence_summary(t: DataFrame, min_tickets: int = 3) -> DataFrame:
    """Valid accounts with at least ``min_tickets`` tickets, all valid accounts, and the rate (1 place)."""
    per_account = t.where(is_valid_account("matricula")).groupBy("matricula").agg(F.count(F.lit(1)).alias("n"))
    agg = per_account.agg(
        F.count_if(F.col("n") >= min_tickets).alias("total_matriculas_reincidentes"),
        F.count(F.lit(1)).alias("total_matriculas"),
    )
    return agg.withColumn(
        "taxa_reincidencia", percent(F.col("total_matriculas_reincidentes"), F.col("total_matriculas"))
    )


_VALID_SQL = "matricula IS NOT NULL AND matricula NOT IN ('', 'nan', 'None')"
_DAYS_SQL = "CAST(floor((epoch_us({a}) - epoch_us({b})) / 86400000000.0) AS BIGINT)"

DAYS_SINCE_PREVIOUS_SQL = f"""
WITH s AS (
  SELECT id, matricula, data_encerramento,
         lag(data_encerramento) OVER (PARTITION BY matricula ORDER BY data_encerramento, id) AS prev
  FROM tickets WHERE {_VALID_SQL} AND data_encerramento IS NOT NULL
)
SELECT t.id, t.matricula, t.data_encerramento,
       coalesce({_DAYS_SQL.format(a='s.data_encerramento', b='s.prev')}, 999) AS dias_desde_ultimo_chamado
FROM tickets t LEFT JOIN s USING (id)
"""

RECURRENCE_LABEL_SQL = f"""
WITH s AS (
  SELECT id, data_encerramento,
         lead(data_encerramento) OVER (PARTITION BY matricula ORDER BY data_encerramento, id) AS nxt
  FROM tickets WHERE {_VALID_SQL} AND data_encerramento IS NOT NULL
)
SELECT t.id, t.matricula, t.data_encerramento,
       CAST(CASE WHEN {_DAYS_SQL.format(a='s.nxt', b='s.data_encerramento')} BETWEEN 1 AND 30 THEN 1 ELSE 0 END
            AS INTEGER) AS is_reincidencia_30d
FROM tickets t LEFT JOIN s USING (id)
"""

PRIOR_TICKET_COUNT_SQL = f"""
WITH s AS (
  SELECT id, count(*) OVER (PARTITION BY matricula ORDER BY epoch_us(data_encerramento)
                            RANGE BETWEEN {91 * MICROS_PER_DAY - 1} PRECEDING AND {MICROS_PER_DAY} PRECEDING) AS c
  FROM tickets WHERE {_VALID_SQL} AND data_encerramento IS NOT NULL
)
SELECT t.id, t.matricula, t.data_encerramento, coalesce(s.c, 0) AS count_reincidencia_matricula_90d
FROM tickets t LEFT JOIN s USING (id)
"""

_GAPS_SQL = f"""
  gaps AS (
    SELECT matricula, count(g) AS n, sum(g) AS s, min(g) AS m FROM (
      SELECT matricula, {_DAYS_SQL.format(a='data_encerramento', b='prev')} AS g FROM (
        SELECT matricula, data_encerramento,
               lag(data_encerramento) OVER (PARTITION BY matricula ORDER BY data_encerramento, id) AS prev
        FROM tickets WHERE {_VALID_SQL} AND data_encerramento IS NOT NULL))
    WHERE g IS NOT NULL GROUP BY matricula),
  base AS (
    SELECT matricula, count(*) AS total_chamados,
           first(bairro ORDER BY data_encerramento DESC NULLS FIRST, id) AS bairro,
           first(unidade_os ORDER BY data_encerramento DESC NULLS FIRST, id) AS unidade_os,
           first(tipo ORDER BY data_encerramento DESC NULLS FIRST, id) AS tipo
    FROM tickets WHERE {_VALID_SQL} GROUP BY matricula HAVING count(*) >= 3)"""

RECURRENCE_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE n >= 3) AS total_matriculas_reincidentes, count(*) AS total_matriculas,
       coalesce(((2000 * count(*) FILTER (WHERE n >= 3) + count(*)) // (2 * count(*))) / 10.0, 0.0)
           AS taxa_reincidencia
FROM (SELECT matricula, count(*) AS n FROM tickets WHERE {_VALID_SQL} GROUP BY matricula)
"""

PALLIATIVE_ACCOUNTS_SQL = f"""
WITH {_GAPS_SQL}
SELECT base.matricula, gaps.m AS reincidencia_dias, base.total_chamados, base.bairro, base.unidade_os, base.tipo
FROM base JOIN gaps USING (matricula)
WHERE gaps.m BETWEEN 0 AND 7
ORDER BY reincidencia_dias ASC, matricula ASC
LIMIT 10
"""

CHRONIC_ACCOUNTS_SQL = f"""
WITH {_GAPS_SQL},
  tv AS (
    SELECT matricula, list(struct_pack(value := tipo, total := n) ORDER BY n DESC, tipo ASC NULLS LAST) AS tipos
    FROM (SELECT matricula, tipo, n, row_number() OVER (PARTITION BY matricula ORDER BY n DESC, tipo ASC NULLS LAST) AS r
          FROM (SELECT matricula, tipo, count(*) AS n FROM tickets WHERE {_VALID_SQL} GROUP BY matricula, tipo))
    WHERE r <= 3 GROUP BY matricula)
SELECT base.matricula, base.total_chamados, base.bairro, base.unidade_os, tv.tipos,
       CASE WHEN gaps.n > 0 THEN ((20 * gaps.s + gaps.n) // (2 * gaps.n)) / 10.0 ELSE 999.0 END AS intervalo_medio_dias,
       CASE WHEN gaps.n > 0 THEN gaps.m ELSE 999 END AS menor_intervalo_dias,
       coalesce(gaps.n > 0 AND gaps.s < 90 * gaps.n, false) AS alerta_falha_definitiva
FROM base LEFT JOIN gaps USING (matricula) LEFT JOIN tv USING (matricula)
ORDER BY total_chamados DESC, matricula ASC
LIMIT 15
"""

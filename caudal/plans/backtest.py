"""The triage rules replayed on past tickets: how often was each recommendation followed by recurrence?"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.exprs import DEFAULT_AS_OF, MICROS_PER_DAY, is_valid_account, micros, ts_literal
from caudal.operators import triage as tr
from caudal.operators.recurrence import RECURRENCE_LABEL_SQL, recurrence_label
from caudal.operators.sequence import counts_upto


def past_demands(t: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each ticket of a valid account, closed at least 31 days before ``as_of``, as a demand that arrives at
    its closing time: ``id`` and the counts of the triage over tickets whose time lies strictly before.

    Counts within n days are those up to the arrival less those more than n days older. For accounts, each
    ticket is sent on as an event of its own once it is that old, so a demand asks for its account once. A
    search term can match far more tickets than there are demands, so there the demand asks once more."""
    last = ts_literal(as_of - timedelta(days=31))
    judged = t.where(is_valid_account("matricula") & (F.col("data_encerramento") <= last))
    judged = tr.street_search_term(judged.select("id", "matricula", F.coalesce("logradouro", F.lit("")).alias("logradouro"), micros("data_encerramento").alias("at")))
    account, street = F.concat(F.lit("a"), "matricula"), F.when(F.col("termo_valido"), F.concat(F.lit("s"), F.lower("termo_busca")))
    asked = {"account": (account, 1), "street": (street, 1), "street_6m": (street, 181 * MICROS_PER_DAY)}
    probes = [F.struct(key.alias("key"), (F.col("at") - before).alias("us"), F.lit(name).alias("name")) for name, (key, before) in asked.items()]
    probes = judged.select("id", F.explode(F.array(*probes)).alias("p")).select("id", "p.*").where("key is not null")

    times = t.select("matricula", F.lower("logradouro").alias("_street"), F.coalesce(micros("data_encerramento"), micros("created_at")).alias("us"))
    streets = times.where("_street is not null").select("_street").distinct()
    ages = {"all": 0, "over_6m": 181 * MICROS_PER_DAY - 1, "over_12m": 366 * MICROS_PER_DAY - 1}
    aged = F.explode(F.array(*[F.struct((F.col("us") + age).alias("us"), F.lit(kind).alias("kind")) for kind, age in ages.items()]))
    by_account = times.where(is_valid_account("matricula")).select(account.alias("key"), aged.alias("e")).select("key", "e.*")
    by_term = times.join(tr.matching_streets(judged, streets), "_street").select(F.concat(F.lit("s"), "_term").alias("key"), "us", F.lit("all").alias("kind"))
    # No demand sees what comes after the last of them; tickets without any time count as the oldest.
    events = by_account.unionAll(by_term).where(F.coalesce(F.col("us") <= micros(last), F.lit(True)))
    counted = counts_upto(events, probes, list(ages))
    total = lambda name, n: F.coalesce(F.sum(F.when(F.col("name") == name, n)), F.lit(0))
    return counted.groupBy("id").agg(
        total("account", F.col("all")).alias("q_mat_total"),
        total("account", F.col("all") - F.col("over_6m")).alias("q_mat_6m"),
        total("account", F.col("all") - F.col("over_12m")).alias("q_mat_12m"),
        total("street", F.col("all")).alias("q_logr"),
        (total("street", F.col("all")) - total("street_6m", F.col("all"))).alias("q_logr_6m"),
    )


def triage_backtest(t: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per recommendation: tickets that would have got it, their mean risk score, and how many of
    their accounts called again within 30 days. Later tickets never change a recommendation."""
    d = tr.risk_score(past_demands(t, as_of)).withColumns({"last_req_date": F.lit(tr.NO_DATE), "sentimento": F.lit(tr.NEUTRAL)})
    outcome = recurrence_label(t.select("id", "matricula", "data_encerramento")).select("id", "is_reincidencia_30d")
    again = F.sum("is_reincidencia_30d")
    return tr.recommendation(d).join(outcome, "id").groupBy("recomendacao").agg(
        F.count(F.lit(1)).alias("total_chamados"), F.avg("chance_reincidencia").alias("chance_media"),
        again.cast("long").alias("reincidentes"), (again * 100 / F.count(F.lit(1))).alias("taxa_reincidencia"),
    )


TRIAGE_BACKTEST_SQL = f"""
WITH times AS (SELECT matricula, lower(logradouro) AS s, coalesce(data_encerramento, created_at) AS tt FROM tickets),
judged AS (
  SELECT id, matricula, data_encerramento AS closed,
         lower(trim(regexp_split_to_array(regexp_replace(coalesce(logradouro, ''), '^[0-9]+\\s*[-–—]\\s*', ''), ' [-–—] ')[1])) AS term
  FROM tickets WHERE matricula NOT IN ('', 'nan', 'None') AND data_encerramento <= TIMESTAMPTZ '2024-12-01 00:00:00+00'),
a AS (
  SELECT id, count(tt) AS qt, count(tt) FILTER (WHERE closed - tt < INTERVAL 181 DAY) AS q6, count(tt) FILTER (WHERE closed - tt < INTERVAL 366 DAY) AS q12
  FROM judged j LEFT JOIN times t ON t.matricula = j.matricula AND tt < closed GROUP BY id),
pairs AS (SELECT term, s FROM (SELECT DISTINCT term FROM judged WHERE length(term) > 3), (SELECT DISTINCT s FROM times WHERE s IS NOT NULL) WHERE contains(s, term)),
b AS (
  SELECT id, count(*) AS ql, count(*) FILTER (WHERE closed - tt < INTERVAL 181 DAY) AS ql6
  FROM judged JOIN pairs USING (term) JOIN times USING (s) WHERE tt < closed GROUP BY id),
scored AS (
  SELECT *, least(CASE WHEN q12 = 0 AND qt > 0 THEN least(10 + 0.5 * qt, 25)
                       ELSE 10 + 40 * q6 + 15 * q12 + least(0.5 * coalesce(ql, 0), CASE WHEN q12 > 0 THEN 40 ELSE 20 END) END, 98)::DOUBLE AS p
  FROM a LEFT JOIN b USING (id)),
labelled AS ({RECURRENCE_LABEL_SQL})
SELECT CASE WHEN p > 75 AND q6 > 0 THEN 'CRITICO' WHEN q6 > 0 THEN 'ATENCAO' WHEN p > 50 AND coalesce(ql6, 0) > 10 THEN 'ALERTA_LOGRADOURO'
            WHEN qt >= 5 AND q12 = 0 THEN 'PASSIVO' ELSE 'REGULAR' END AS recomendacao,
       count(*) AS total_chamados, avg(p) AS chance_media, sum(is_reincidencia_30d)::BIGINT AS reincidentes,
       100 * avg(is_reincidencia_30d) AS taxa_reincidencia
FROM scored JOIN labelled USING (id) GROUP BY 1
"""

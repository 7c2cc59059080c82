"""Feature engineering for the 30-day recurrence model.

Steps that learn from data ("fitted") return their state with the result: the median of clipped hours,
count tables, the capped category levels and the one-hot levels. Scalars and level lists are bounded
(a median, k x columns levels); count tables stay DataFrames, saved as Parquet beside the model and
joined back to the tickets: small ones go to every task, larger ones meet the tickets in a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions import text as tx
from caudal.functions.exprs import MICROS_PER_HOUR, micros, strip, utc_date, utc_hour
from caudal.operators import recurrence, reports
from caudal.operators.lookup import top_values
from caudal.operators.selection import middle_values
from caudal.session import written

# Null fills of the categorical fields, and which of them are stripped and upper-cased.
CATEGORY_FILLS = {
    "tipo": "DESCONHECIDO", "bairro": "DESCONHECIDO", "setor": "DESCONHECIDO", "situacao": "DESCONHECIDO",
    "mes": "DESCONHECIDO", "localidade": "DESCONHECIDA", "unidade_os": "DESCONHECIDA",
    "especificacao": "NAO_ESPECIFICADO",
}
NORMALIZED = ["tipo", "bairro", "setor", "localidade", "unidade_os", "especificacao"]
CAPPED = ["tipo", "bairro", "setor", "localidade", "unidade_os", "categoria"]
FREQUENCY_COLUMNS = ["bairro", "tipo", "setor"]
MAX_HOURS = 10_000.0
OTHER = "OUTROS"
LOOKUP_ROWS = 20_000  # of a count table that goes to every task, some hundred KB


def normalize_categories(t: DataFrame) -> DataFrame:
    """Fill nulls of the categorical fields, then strip and upper-case all but status and month name."""
    filled = t.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in CATEGORY_FILLS.items()})
    return filled.withColumns({c: F.upper(strip(c)) for c in NORMALIZED})


def clipped_hours() -> Column:
    """Resolution hours clipped to [0, 10,000]; null stays null (least/greatest alone would turn it to 0)."""
    h = (micros("data_encerramento") - micros("data_ultima_tramitacao")) / F.lit(float(MICROS_PER_HOUR))
    return F.when(h.isNotNull(), F.least(F.greatest(h, F.lit(0.0)), F.lit(MAX_HOURS)))


def fit_hours_median(t: DataFrame) -> float | None:
    """Exact median of the clipped hours of ``t``, selected on whole microseconds."""
    clipped = F.least(F.greatest(micros("data_encerramento") - micros("data_ultima_tramitacao"), F.lit(0)), F.lit(int(MAX_HOURS) * MICROS_PER_HOUR))
    dated = t.where(F.col("data_encerramento").isNotNull() & F.col("data_ultima_tramitacao").isNotNull())
    middle = middle_values(dated.select(clipped.alias("h")), "h")
    return middle and (middle[0] / MICROS_PER_HOUR + middle[1] / MICROS_PER_HOUR) / 2.0


def resolution_hours(t: DataFrame, median: float | None) -> DataFrame:
    """Adds ``tempo_resolucao_horas``: clipped hours, nulls filled with the fitted ``median``."""
    return t.withColumn("tempo_resolucao_horas", F.coalesce(clipped_hours(), F.lit(median).cast("double")))


def calendar_features(t: DataFrame) -> DataFrame:
    """Weekday (Monday 0, -1 undated), month (0 undated), hour (0 undated), weekend flag; UTC closing time."""
    day = utc_date("data_encerramento")
    weekday = F.coalesce(F.weekday(day), F.lit(-1)).cast("int")
    return t.withColumns(
        {
            "dia_da_semana": weekday,
            "mes_do_ano": F.coalesce(F.month(day), F.lit(0)).cast("int"),
            "hora_encerramento": F.coalesce(utc_hour("data_encerramento"), F.lit(0)).cast("int"),
            "eh_fim_de_semana": (weekday >= 5).cast("int"),
        }
    )


def resolved_flag(t: DataFrame) -> DataFrame:
    return t.withColumn("is_resolved", reports.resolved().cast("int"))


def at_hand(table: DataFrame) -> DataFrame:
    """``table``, sent to every task of a join if it has at most ``LOOKUP_ROWS`` rows, so that the tickets
    need no shuffle. Larger tables stay as they are."""
    rows = table.limit(LOOKUP_ROWS + 1).toArrow()
    return table if rows.num_rows > LOOKUP_ROWS else F.broadcast(table.sparkSession.createDataFrame(rows, table.schema))


def fit_location_counts(normalized: DataFrame) -> DataFrame:
    return normalized.groupBy("unidade_os", "bairro").agg(F.count(F.lit(1)).alias("freq_localizacao"))


def location_frequency(normalized: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds ``freq_localizacao``: tickets sharing (unit, neighbourhood) in the fitted counts; 0 if unseen."""
    out = normalized.join(at_hand(counts), ["unidade_os", "bairro"], "left")
    return out.withColumn("freq_localizacao", F.coalesce("freq_localizacao", F.lit(0)).cast("long"))


def palliative_flag(t: DataFrame) -> DataFrame:
    """Adds ``flag_reparo_paliativo``: imputed hours under 4 and 1-7 days since the previous ticket."""
    flag = (F.col("tempo_resolucao_horas") < 4) & F.col("dias_desde_ultimo_chamado").between(1, 7)
    return t.withColumn("flag_reparo_paliativo", F.coalesce(flag, F.lit(False)).cast("int"))


def fit_frequency_tables(normalized: DataFrame) -> dict[str, DataFrame]:
    """Count tables per value of neighbourhood, type, sector (normalised) and account (as stored)."""
    tables = {c: normalized.groupBy(c).agg(F.count(F.lit(1)).alias(f"frequencia_{c}")) for c in FREQUENCY_COLUMNS}
    tables["matricula"] = (
        normalized.where(F.col("matricula").isNotNull())
        .groupBy("matricula")
        .agg(F.count(F.lit(1)).alias("frequencia_matricula"))
    )
    return tables


def frequency_encode(normalized: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Adds ``frequencia_*`` from the fitted count tables; unseen or null values get 0.

    The account table has one row per account, so its join is usually a shuffle join; the hot
    account is split by adaptive skew-join handling rather than sent whole to one task.
    """
    out = normalized
    for c, table in tables.items():
        table = at_hand(table)
        name = f"frequencia_{c}"
        # A null value can never match. It is joined under a per-row key that no real value can take
        # (a NUL-prefixed id), so rows without a value spread over the partitions instead of all
        # hashing to one.
        key = F.coalesce(F.col(c), F.concat(F.lit("\u0000"), F.col("id")))
        out = (
            out.withColumn("_fk", key)
            .join(table.withColumnRenamed(c, "_fk"), "_fk", "left")
            .drop("_fk")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
        )
    return out


def interaction_features(t: DataFrame, median: float | None) -> DataFrame:
    """Products and ratios of resolution time, recent recurrence and location frequency."""
    h = F.col("tempo_resolucao_horas")
    r = F.col("count_reincidencia_matricula_90d").cast("double")
    f = F.col("freq_localizacao").cast("double")
    ratio = h / F.lit(median) if median is not None and median > 0 else F.lit(1.0)
    return t.withColumns(
        {
            "resolucao_x_reincidencia": (h * r).cast("double"),
            "ratio_velocidade_resolucao": ratio.cast("double"),
            "score_risco_local": (F.lit(0.4) * f + F.lit(0.6) * r).cast("double"),
        }
    )


def day_period(t: DataFrame) -> DataFrame:
    """Adds ``periodo_dia``: 0 for hours 0-6, 1 for 7-12, 2 for 13-18, 3 for 19-23."""
    h = F.col("hora_encerramento")
    return t.withColumn(
        "periodo_dia", F.when(h <= 6, 0).when(h <= 12, 1).when(h <= 18, 2).otherwise(3).cast("int")
    )


def model_category(t: DataFrame) -> DataFrame:
    """Adds ``categoria``: the technical category of type, detail and note joined without stripping."""
    joined = F.lower(tx.fields_text("_raw_tipo", "_raw_especificacao", "observacao", stripped=False))
    return t.withColumn("_low", joined).withColumn("categoria", tx.category("_low", lowered=True)).drop("_low")


def column_values(t: DataFrame, columns: list[str]) -> DataFrame:
    """The values of several text columns as rows (``c``, ``v``)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns]))
    return t.select(pairs.alias("p")).select("p.c", "p.v")


def varying_levels(capped: DataFrame, columns: list[str]) -> dict[str, set[str]]:
    """For each capped column the levels that some rows hold and others do not."""
    counts = column_values(capped, columns).groupBy("c", "v").count().collect()
    found = {c: {r["v"] for r in counts if r["c"] == c} for c in columns}
    return {c: levels if len(levels) > 1 else set() for c, levels in found.items()}


def fit_capped_levels(t: DataFrame, columns: list[str] = CAPPED, k: int = 30) -> dict[str, list[str]]:
    """The ``k`` most frequent values of each column, ties by value ascending.

    One pass: the columns are unpivoted into (column, value) pairs, counted with map-side combining and
    ranked per column; at most k x columns levels reach the driver.
    """
    ranked = top_values(column_values(t, columns), "c", "v", k).collect()
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for row in ranked:
        levels[row["c"]].append(row["v"])
    return levels


def cap_categories(t: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Values outside the fitted levels of each column become 'OUTROS'."""
    return t.withColumns(
        {c: F.when(F.col(c).isin(*vals), F.col(c)).otherwise(F.lit(OTHER)) for c, vals in levels.items()}
    )


def fit_one_hot_levels(levels: dict[str, list[str]]) -> dict[str, list[str]]:
    """Dummy levels per capped column: its kept values and 'OUTROS', without the alphabetically first."""
    return {c: sorted(set(vals) | {OTHER})[1:] for c, vals in levels.items()}


def one_hot(t: DataFrame, dummy_levels: dict[str, list[str]]) -> DataFrame:
    """One 0/1 column ``<column>_<level>`` per dummy level; levels may hold any character."""
    return t.withColumns(
        {f"{c}_{v}": (F.col(c) == F.lit(v)).cast("int") for c, vals in dummy_levels.items() for v in vals}
    )


@dataclass
class FeatureState:
    """Everything the feature build learnt from its training tickets."""

    median: float | None = None
    location_counts: DataFrame | None = None
    frequency_tables: dict[str, DataFrame] = field(default_factory=dict)
    capped_levels: dict[str, list[str]] = field(default_factory=dict)
    dummy_levels: dict[str, list[str]] = field(default_factory=dict)
    feature_columns: list[str] = field(default_factory=list)


BASE_FEATURES = [
    "tempo_resolucao_horas", "dia_da_semana", "mes_do_ano", "hora_encerramento", "eh_fim_de_semana",
    "count_reincidencia_matricula_90d", "dias_desde_ultimo_chamado", "freq_localizacao", "flag_reparo_paliativo",
    "frequencia_bairro", "frequencia_tipo", "frequencia_setor", "frequencia_matricula",
    "resolucao_x_reincidencia", "ratio_velocidade_resolucao", "score_risco_local", "periodo_dia",
    "mes_numero", "ano",
]


# Features that say nothing where tickets name no account.
ACCOUNT_FEATURES = {
    "count_reincidencia_matricula_90d", "dias_desde_ultimo_chamado", "flag_reparo_paliativo", "frequencia_matricula",
    "resolucao_x_reincidencia", "score_risco_local",
}

# Numeric columns of a single ticket, known before any join.
NUMBERS = [
    "data_encerramento", "data_ultima_tramitacao", "dia_da_semana", "mes_do_ano", "hora_encerramento",
    "eh_fim_de_semana", "is_resolved", "mes_numero", "ano",
]


def sequence_features(t: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Prior 90-day count, days since previous and the 30-day label, computed over ``history``
    (default: ``t`` itself) and kept for the rows of ``t``. Tickets of ``t`` that the history does not
    have yet are added to it first."""
    keys = ["id", "matricula", "data_encerramento"]
    base = t.select(*keys)
    if history is not None:
        base = history.select(*keys).unionByName(base.join(history.select("id"), "id", "left_anti"))
    seq = recurrence.prior_ticket_count(recurrence.gap_and_label(base))
    seq = seq.select("id", "count_reincidencia_matricula_90d", "dias_desde_ultimo_chamado", "is_reincidencia_30d")
    if history is None:
        return t.join(seq, "id")
    return t.join(seq, "id", "left")


def ticket_rows(t: DataFrame) -> DataFrame:
    """What the feature build needs of each ticket on its own: keys, normalised categories and numbers.

    Nothing here depends on other tickets. The rows are written once to the shared folder, as later steps
    read them several times; notes and other texts stay behind."""
    if "matricula" not in t.columns:
        t = t.withColumn("matricula", F.lit(None).cast("string"))
    raw = t.withColumns({"_raw_tipo": F.col("tipo"), "_raw_especificacao": F.col("especificacao")})
    enriched = reports.enrich_tickets(raw).select(
        *raw.columns, F.coalesce("mes_numero", F.lit(0)).alias("mes_numero"), F.coalesce("ano", F.lit(0)).alias("ano")
    )
    x = resolved_flag(calendar_features(normalize_categories(enriched)))
    return written(model_category(x).select("id", "matricula", *CAPPED, *NUMBERS), "ticket-features")


def build_features(
    t: DataFrame, state: FeatureState | None = None, history: DataFrame | None = None, k: int = 30
) -> tuple[DataFrame, FeatureState]:
    """The model's feature table for tickets ``t`` (one row per ticket, with ``id`` and the label).

    With ``state`` None the fitted steps learn from ``t``; otherwise the given state is applied, so a
    ticket gets the same features alone or in a batch. ``history`` supplies the account sequences.
    Tickets without an account column get no features that need one.
    """
    usable = [c for c in BASE_FEATURES if "matricula" in t.columns or c not in ACCOUNT_FEATURES]
    return features_of(ticket_rows(t), state, history, k, usable)


def features_of(
    x: DataFrame, state: FeatureState | None = None, history: DataFrame | None = None, k: int = 30, usable: list[str] = BASE_FEATURES
) -> tuple[DataFrame, FeatureState]:
    """As ``build_features``, from rows of ``ticket_rows``."""
    fitting = state is None
    state = state or FeatureState()
    if fitting:
        state.median = fit_hours_median(x)
        state.location_counts = fit_location_counts(x)
        state.frequency_tables = fit_frequency_tables(x)
    x = resolution_hours(x, state.median)
    x = sequence_features(x, history)
    x = location_frequency(x, state.location_counts)
    x = palliative_flag(x)
    x = frequency_encode(x, state.frequency_tables)
    x = interaction_features(x, state.median)
    x = day_period(x)
    if fitting:
        x = written(x, "ticket-features")
        state.capped_levels = fit_capped_levels(x, CAPPED, k)
        state.dummy_levels = fit_one_hot_levels(state.capped_levels)
    capped = cap_categories(x, state.capped_levels)
    x = one_hot(capped, state.dummy_levels)
    dummies = [f"{c}_{v}" for c, vals in state.dummy_levels.items() for v in vals]
    candidates = usable + dummies
    x = x.select("id", "is_reincidencia_30d", "is_resolved", *[F.coalesce(quoted(c), F.lit(0)).alias(c) for c in candidates])
    if fitting:
        varying = varying_levels(capped, CAPPED)
        state.feature_columns = non_constant(x, usable) + [f"{c}_{v}" for c, vals in state.dummy_levels.items() for v in vals if v in varying[c]]
    for c in state.feature_columns:
        if c not in x.columns:
            x = x.withColumn(c, F.lit(0))
    return x.select("id", "is_reincidencia_30d", "is_resolved", *map(quoted, state.feature_columns)), state


def quoted(name: str) -> str:
    """A column name as Spark reads it, whatever characters a category value brought into it."""
    return "`" + name.replace("`", "``") + "`"


def non_constant(df: DataFrame, columns: list[str]) -> list[str]:
    """Columns whose minimum differs from their maximum: one aggregation over all of them."""
    if not columns:
        return []
    row = df.agg(*[F.min(quoted(c)).alias(f"a{i}") for i, c in enumerate(columns)],
                 *[F.max(quoted(c)).alias(f"b{i}") for i, c in enumerate(columns)]).first()
    return [c for i, c in enumerate(columns) if row[f"a{i}"] != row[f"b{i}"]]


# DuckDB statements of the deterministic feature steps.
_WS_SQL = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def _norm_sql(c: str) -> str:
    return f"upper(regexp_replace(coalesce({c}, '{CATEGORY_FILLS[c]}'), '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'))"


_NORMALIZED_SELECT = ", ".join(f"{_norm_sql(c)} AS {c}" for c in NORMALIZED)

NORMALIZED_CATEGORIES_SQL = f"""
SELECT id, tipo, especificacao, bairro, setor, localidade, unidade_os, situacao, mes FROM (
  SELECT id, {_NORMALIZED_SELECT}, coalesce(situacao, 'DESCONHECIDO') AS situacao, coalesce(mes, 'DESCONHECIDO') AS mes
  FROM tickets)
"""

_CLIPPED_SQL = (
    "CASE WHEN data_encerramento IS NULL OR data_ultima_tramitacao IS NULL THEN NULL ELSE "
    "least(greatest((epoch_us(data_encerramento) - epoch_us(data_ultima_tramitacao)) / 3600000000.0, 0.0), 10000.0) END"
)

RESOLUTION_HOURS_IMPUTED_SQL = f"""
WITH h AS (SELECT id, {_CLIPPED_SQL} AS h FROM tickets), m AS (SELECT median(h) AS m FROM h)
SELECT id, coalesce(h, m) AS tempo_resolucao_horas, m AS mediana FROM h, m
"""

CALENDAR_FEATURES_SQL = """
SELECT id, CAST(coalesce(isodow(timezone('UTC', data_encerramento)) - 1, -1) AS INTEGER) AS dia_da_semana,
       CAST(coalesce(month(timezone('UTC', data_encerramento)), 0) AS INTEGER) AS mes_do_ano,
       CAST(coalesce(hour(timezone('UTC', data_encerramento)), 0) AS INTEGER) AS hora_encerramento,
       CAST(coalesce(isodow(timezone('UTC', data_encerramento)) - 1, -1) >= 5 AS INTEGER) AS eh_fim_de_semana
FROM tickets
"""

RESOLVED_FLAG_SQL = """
SELECT id, CAST(coalesce(contains(lower(situacao), 'conclu'), false) AS INTEGER) AS is_resolved FROM tickets
"""

DAY_PERIOD_SQL = """
SELECT id, CAST(CASE WHEN h <= 6 THEN 0 WHEN h <= 12 THEN 1 WHEN h <= 18 THEN 2 ELSE 3 END AS INTEGER) AS periodo_dia
FROM (SELECT id, coalesce(hour(timezone('UTC', data_encerramento)), 0) AS h FROM tickets)
"""

LOCATION_FREQUENCY_SQL = f"""
WITH n AS (SELECT id, {_norm_sql('unidade_os')} AS u, {_norm_sql('bairro')} AS b FROM tickets)
SELECT id, count(*) OVER (PARTITION BY u, b) AS freq_localizacao FROM n
"""

FREQUENCY_ENCODING_SQL = f"""
WITH n AS (SELECT id, matricula, {_norm_sql('bairro')} AS b, {_norm_sql('tipo')} AS t, {_norm_sql('setor')} AS s
           FROM tickets)
SELECT id, count(*) OVER (PARTITION BY b) AS frequencia_bairro, count(*) OVER (PARTITION BY t) AS frequencia_tipo,
       count(*) OVER (PARTITION BY s) AS frequencia_setor,
       CASE WHEN matricula IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY matricula) END AS frequencia_matricula
FROM n
"""

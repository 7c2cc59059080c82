"""Named jobs: each takes a session and a folder of Parquet tables and returns the job's DataFrame.

These are the entry points a scheduler or notebook calls. They read the stored tables, apply the
library's operators with their default parameters and select the published output columns.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from caudal.functions.exprs import ts_literal, utc_date
from caudal.operators import hotspots as hotspot_ops
from caudal.operators import alerts, features, forecast, harmonize, history, incidents, lookup, maintenance, model, monitoring, recurrence, reports, selection, teams, text, triage
from caudal.plans import backtest, briefs, training, validation
from caudal.plans import triage as triage_plan
from caudal.sources import demands, exports, sinks
from caudal.session import results_dir, shared_dir, written
from caudal.sources.tables import LOAD_DAY, TICKET_COLUMNS, load, read_stored, table_state


log = logging.getLogger(__name__)


def _tickets(spark: SparkSession, root: str, heavy: bool = False) -> DataFrame:
    """The ticket table; ``heavy`` jobs (text tagging, features, models) spread a narrow scan first."""
    return load(spark, root, "tickets", spread_rows=heavy)


# Reports --------------------------------------------------------------------------------------------


def enriched_tickets(spark: SparkSession, root: str) -> DataFrame:
    return reports.enrich_tickets(_tickets(spark, root)).select(
        "id", "matricula", "bairro", "logradouro", "servico", "situacao", "data_encerramento",
        "data_ultima_tramitacao", "created_at", "tempo_resolucao_horas", "dia_da_semana", "mes_numero",
        "ano", "status_operacional",
    )


def kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpis(_tickets(spark, root))


def neighbourhood_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.by_neighbourhood(_tickets(spark, root))


def street_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.by_street(_tickets(spark, root))


def critical_streets(spark: SparkSession, root: str) -> DataFrame:
    return reports.critical_streets(_tickets(spark, root))


def service_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.by_service(_tickets(spark, root))


def repeat_accounts(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeat_accounts(_tickets(spark, root))


def monthly_series(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_series(_tickets(spark, root))


def count_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_by_type(_tickets(spark, root))


def count_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_by_sector(_tickets(spark, root))


def critical_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    return reports.critical_neighbourhoods(_tickets(spark, root))


def sector_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return reports.sector_heatmap(_tickets(spark, root))


def month_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.month_profile(_tickets(spark, root))


def seasonality(spark: SparkSession, root: str) -> DataFrame:
    return reports.seasonality(_tickets(spark, root))


def year_month_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.year_month_matrix(_tickets(spark, root))


# Lookups --------------------------------------------------------------------------------------------


def search_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Sample search: tickets in a neighbourhood containing 'centro' with a service containing 'vaz'."""
    return lookup.search_tickets(_tickets(spark, root), limit=100, offset=0, bairro="centro", servico="vaz").select(
        "id", "bairro", "tipo", "situacao", "setor", "localidade", "logradouro", "servico", "created_at"
    )


def ticket_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Point lookup of the ticket with the smallest id."""
    t = _tickets(spark, root)
    smallest = t.agg({"id": "min"}).first()[0]
    return lookup.ticket_by_id(t, smallest).select(
        "id", "ss", "matricula", "logradouro", "data_encerramento", "created_at"
    )


def recent_tickets(spark: SparkSession, root: str) -> DataFrame:
    return lookup.recent_tickets(_tickets(spark, root)).select(
        "id", "setor", "logradouro", "servico", "matricula", "created_at"
    )


def latest_tickets(spark: SparkSession, root: str) -> DataFrame:
    return lookup.latest(_tickets(spark, root), "data_encerramento", 5000).select(
        "id", "matricula", "data_encerramento", "created_at"
    )


def top_values_by_group(spark: SparkSession, root: str) -> DataFrame:
    """The 3 most frequent services per neighbourhood."""
    ranked = lookup.top_values(_tickets(spark, root), "bairro", "servico", 3)
    return ranked.selectExpr("bairro AS grupo", "servico AS valor", "CAST(rank AS INT) AS rank", "total")


def latest_predictions(spark: SparkSession, root: str) -> DataFrame:
    return lookup.latest(
        load(spark, root, "prediction_log"), "created_at", 50,
        ties=[F.col("solicitacao_id").asc(), F.col("score_prioridade").desc()],
    )


def active_insights(spark: SparkSession, root: str) -> DataFrame:
    return lookup.latest(load(spark, root, "insight_log"), "created_at", 10, where=F.col("ativo")).select(
        "id", "tipo_insight", "titulo", "bairro", "nivel_criticidade", "ativo", "created_at"
    )


def latest_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    return lookup.latest(load(spark, root, "model_metrics"), "training_date", 10, ties=["modelo_versao"])


# Text -----------------------------------------------------------------------------------------------


def categorize_tickets(spark: SparkSession, root: str) -> DataFrame:
    return text.categorize_tickets(_tickets(spark, root, heavy=True)).select("id", "categoria", "categoria_label", "source_text")


def categorize_notes(spark: SparkSession, root: str) -> DataFrame:
    return text.categorize_notes(_tickets(spark, root, heavy=True)).select("id", "categoria", "categoria_label")


def extract_note_addresses(spark: SparkSession, root: str) -> DataFrame:
    return text.extract_note_addresses(_tickets(spark, root, heavy=True)).select(
        "id", "logradouro_extraido", "numero", "referencia"
    )


def note_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return text.note_sentiment(_tickets(spark, root, heavy=True)).select("id", "sentimento")


def note_urgency(spark: SparkSession, root: str) -> DataFrame:
    return text.note_urgency(_tickets(spark, root, heavy=True)).select("id", "urgente")


def category_mix(spark: SparkSession, root: str) -> DataFrame:
    return text.category_mix(_tickets(spark, root, heavy=True))


def text_summary_latest(spark: SparkSession, root: str, newest: int | None = None) -> DataFrame:
    """Summary of the notes of all tickets, or of the ``newest`` ones."""
    return text.text_summary(_tickets(spark, root, heavy=True), newest)


def current_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Write the newest state of every work order as a ticket table that the reports can read."""
    path = shared_dir(spark, "current-tickets")
    lookup.current_tickets(_tickets(spark, root)).select(*TICKET_COLUMNS, "cargas", "primeira_carga").write.parquet(path)
    return spark.read.parquet(path)


def harmonized_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Write the tickets with one spelling per name as a ticket table that the reports can read."""
    return written(harmonize.harmonize(_tickets(spark, root)).select(*TICKET_COLUMNS), "harmonized-tickets")


def text_summary(spark: SparkSession, root: str) -> DataFrame:
    return text.text_summary(_tickets(spark, root, heavy=True))


# Recurrence -----------------------------------------------------------------------------------------


def prior_ticket_count(spark: SparkSession, root: str) -> DataFrame:
    return recurrence.prior_ticket_count(_tickets(spark, root)).select(
        "id", "matricula", "data_encerramento", "count_reincidencia_matricula_90d"
    )


def days_since_previous(spark: SparkSession, root: str) -> DataFrame:
    return recurrence.days_since_previous(_tickets(spark, root)).select(
        "id", "matricula", "data_encerramento", "dias_desde_ultimo_chamado"
    )


def recurrence_label(spark: SparkSession, root: str) -> DataFrame:
    return recurrence.recurrence_label(_tickets(spark, root)).select(
        "id", "matricula", "data_encerramento", "is_reincidencia_30d"
    )


def chronic_accounts(spark: SparkSession, root: str) -> DataFrame:
    return recurrence.chronic_accounts(_tickets(spark, root))


def palliative_accounts(spark: SparkSession, root: str) -> DataFrame:
    return recurrence.palliative_accounts(_tickets(spark, root))


def recurrence_summary(spark: SparkSession, root: str) -> DataFrame:
    return recurrence.recurrence_summary(_tickets(spark, root))


def hotspots(spark: SparkSession, root: str) -> DataFrame:
    return hotspot_ops.hotspots(_tickets(spark, root, heavy=True))


# Incidents ------------------------------------------------------------------------------------------


def master_events(spark: SparkSession, root: str) -> DataFrame:
    return incidents.master_events(_tickets(spark, root))


def isolated_faults(spark: SparkSession, root: str) -> DataFrame:
    return incidents.isolated_faults(_tickets(spark, root))


def network_incidents(spark: SparkSession, root: str) -> DataFrame:
    return incidents.network_incidents(_tickets(spark, root))


# Demands --------------------------------------------------------------------------------------------


def _demands(spark: SparkSession, root: str) -> DataFrame:
    return demands.read_demands(load(spark, root, "demand_payloads"))


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "review_replies")


def parse_demand_payloads(spark: SparkSession, root: str) -> DataFrame:
    return _demands(spark, root)


def rejected_demand_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries set aside because their body is not valid JSON or holds no demand array."""
    return demands.split_payloads(load(spark, root, "demand_payloads"))[1]


def recover_demand_accounts(spark: SparkSession, root: str) -> DataFrame:
    return triage.recover_account(_demands(spark, root)).select(
        "batch_id", "pos", "matricula", "matricula_final", "recuperada"
    )


def street_search_terms(spark: SparkSession, root: str) -> DataFrame:
    return triage.street_search_term(_demands(spark, root)).select(
        "batch_id", "pos", "logradouro", "termo_busca", "termo_valido"
    )


def throttle_demands(spark: SparkSession, root: str) -> DataFrame:
    return triage.throttle_demands(_demands(spark, root)).select(
        "batch_id", "pos", "chave_logradouro", "ordem_na_rua", "limitada"
    )


def _history(spark: SparkSession, root: str) -> DataFrame:
    return triage_plan.demand_history(_demands(spark, root), _tickets(spark, root))


def demand_account_history(spark: SparkSession, root: str) -> DataFrame:
    d = triage.account_history(triage.recover_account(_demands(spark, root)), _tickets(spark, root))
    return d.select("batch_id", "pos", "q_mat_total", "q_mat_6m", "q_mat_12m", "q_mat_24m", "last_req_date")


def demand_street_history(spark: SparkSession, root: str) -> DataFrame:
    d = triage.street_history(triage.street_search_term(_demands(spark, root)), _tickets(spark, root))
    return d.select("batch_id", "pos", "q_logr", "q_logr_6m")


def attention_levels(spark: SparkSession, root: str) -> DataFrame:
    d = triage.attention_level(triage.account_history(triage.recover_account(_demands(spark, root)), _tickets(spark, root)))
    return d.select("batch_id", "pos", "risco_nivel", "risco_alerta")


def risk_scores(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).select("batch_id", "pos", "chance_reincidencia")


def recommendations(spark: SparkSession, root: str) -> DataFrame:
    d = triage_plan.with_reviews(_history(spark, root), _replies(spark, root))
    return triage.recommendation(d).select("batch_id", "pos", "recomendacao", "relatorio")


def review_requests(spark: SparkSession, root: str) -> DataFrame:
    return triage.review_requests(_history(spark, root)).select("batch_id", "pos", "texto_pedido")


def attach_reviews(spark: SparkSession, root: str) -> DataFrame:
    requests = triage.review_requests(_history(spark, root))
    return triage.attach_reviews(requests, _replies(spark, root)).select("batch_id", "pos", "insight", "sentimento")


def triage_demands(spark: SparkSession, root: str) -> DataFrame:
    """Triage all demands, and add those not triaged before to the lasting triage table."""
    found = triage_plan.triage_demands(_demands(spark, root), _tickets(spark, root), replies=_replies(spark, root))
    path = shared_dir(spark, "triage")
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    sinks.append_new(found, f"{results_dir(spark, root)}/triage", ["batch_id", "pos"])
    return found


def demand_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Whether each demand belongs to a network incident under way on its street."""
    found = triage.demand_incidents(triage.street_search_term(_demands(spark, root)), _tickets(spark, root))
    return found.select("batch_id", "pos", "em_incidente", *triage.INCIDENT_FIELDS)


def triage_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How often each recommendation of the triage would have been followed by recurrence."""
    return backtest.triage_backtest(_tickets(spark, root))


def maintenance_priorities(spark: SparkSession, root: str) -> DataFrame:
    """Streets where most failures are expected in the next 30 days, beside 12 past lists."""
    return maintenance.maintenance_priorities(_tickets(spark, root, heavy=True))


def update_kpi_history(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures by load month, from the lasting state brought up to date with newly loaded tickets."""
    path = f"{results_dir(spark, root)}/kpi_state"
    history.add_new_loads(_tickets(spark, root), path)
    return history.kpi_history(spark.read.parquet(path))


def operational_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Locations with repeated recent tickets, for the engineers' alert sheet."""
    return alerts.operational_alerts(_tickets(spark, root), load(spark, root, "prediction_log"))


def volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Tickets per sector in the next 30 days, beside forecasts of 12 past periods."""
    return forecast.volume_forecast(_tickets(spark, root))


def team_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """How fast each operating unit closes tickets, and how long its repairs hold."""
    return teams.team_efficiency(_tickets(spark, root))


# Features -------------------------------------------------------------------------------------------


def normalized_categories(spark: SparkSession, root: str) -> DataFrame:
    return features.normalize_categories(_tickets(spark, root)).select(
        "id", "tipo", "especificacao", "bairro", "setor", "localidade", "unidade_os", "situacao", "mes"
    )


def resolution_hours_imputed(spark: SparkSession, root: str) -> DataFrame:
    t = _tickets(spark, root)
    median = features.fit_hours_median(t)
    out = features.resolution_hours(t, median)
    return out.select("id", "tempo_resolucao_horas", F.lit(median).cast("double").alias("mediana"))


def resolution_median_approx(spark: SparkSession, root: str) -> DataFrame:
    hours = _tickets(spark, root).select(features.clipped_hours().alias("h"))
    return selection.approx_median(hours, "h", 0.01)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return features.calendar_features(_tickets(spark, root)).select(
        "id", "dia_da_semana", "mes_do_ano", "hora_encerramento", "eh_fim_de_semana"
    )


def resolved_flag(spark: SparkSession, root: str) -> DataFrame:
    return features.resolved_flag(_tickets(spark, root)).select("id", "is_resolved")


def location_frequency(spark: SparkSession, root: str) -> DataFrame:
    x = features.normalize_categories(_tickets(spark, root))
    return features.location_frequency(x, features.fit_location_counts(x)).select("id", "freq_localizacao")


def palliative_flag(spark: SparkSession, root: str) -> DataFrame:
    t = _tickets(spark, root, heavy=True)
    x = features.resolution_hours(recurrence.days_since_previous(t), features.fit_hours_median(t))
    return features.palliative_flag(x).select("id", "flag_reparo_paliativo")


def frequency_encoding(spark: SparkSession, root: str) -> DataFrame:
    x = features.normalize_categories(_tickets(spark, root))
    return features.frequency_encode(x, features.fit_frequency_tables(x)).select(
        "id", "frequencia_bairro", "frequencia_tipo", "frequencia_setor", "frequencia_matricula"
    )


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    t = _tickets(spark, root, heavy=True)
    median = features.fit_hours_median(t)
    x = features.normalize_categories(recurrence.prior_ticket_count(t))
    x = features.location_frequency(features.resolution_hours(x, median), features.fit_location_counts(x))
    return features.interaction_features(x, median).select(
        "id", "resolucao_x_reincidencia", "ratio_velocidade_resolucao", "score_risco_local"
    )


def day_period(spark: SparkSession, root: str) -> DataFrame:
    return features.day_period(features.calendar_features(_tickets(spark, root))).select("id", "periodo_dia")


def _categorised(spark: SparkSession, root: str) -> DataFrame:
    t = _tickets(spark, root, heavy=True)
    raw = t.withColumns({"_raw_tipo": F.col("tipo"), "_raw_especificacao": F.col("especificacao")})
    return features.model_category(features.normalize_categories(raw))


def capped_categories(spark: SparkSession, root: str) -> DataFrame:
    x = _categorised(spark, root)
    levels = features.fit_capped_levels(x, features.CAPPED, 30)
    return features.cap_categories(x, levels).select("id", *features.CAPPED)


def one_hot_features(spark: SparkSession, root: str) -> DataFrame:
    x = _categorised(spark, root)
    levels = features.fit_capped_levels(x, features.CAPPED, 30)
    dummies = features.fit_one_hot_levels(levels)
    out = features.one_hot(features.cap_categories(x, levels), dummies)
    return out.select("id", *[features.quoted(f"{c}_{v}") for c, vals in dummies.items() for v in vals])


def model_feature_table(spark: SparkSession, root: str) -> DataFrame:
    table, state = features.build_features(_tickets(spark, root, heavy=True))
    return table.select("id", *map(features.quoted, state.feature_columns))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    labelled = recurrence.recurrence_label(_tickets(spark, root)).select("id", "is_reincidencia_30d")
    return model.stratified_split(labelled).select("id", "is_reincidencia_30d", "conjunto")


# Models ---------------------------------------------------------------------------------------------

TRAINING_TREES = 200
_HOLDOUT: dict = {}


def _holdout(spark: SparkSession, root: str, model_type: str):
    """One hold-out fit per session, state of the ticket files and model type, shared by the model reports."""
    key = (id(spark), root, model_type, TRAINING_TREES, table_state(spark, root, "tickets"))
    if key not in _HOLDOUT:
        _HOLDOUT[key] = training.holdout_predictions(_tickets(spark, root, heavy=True), model_type, TRAINING_TREES)
    return _HOLDOUT[key]


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    return _holdout(spark, root, "gradient_boosting")[1]


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    return _holdout(spark, root, "random_forest")[1]


def evaluate_model(spark: SparkSession, root: str) -> DataFrame:
    _, preds, state, total = _holdout(spark, root, "gradient_boosting")
    return model.evaluate(preds, total, len(state.feature_columns))


def class_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 of the recurrence model for each class."""
    return model.class_report(_holdout(spark, root, "gradient_boosting")[1])


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    fitted, _, state, _ = _holdout(spark, root, "gradient_boosting")
    return model.feature_importance(fitted, state.feature_columns, 15)


def train_recurrence_model(spark: SparkSession, root: str, at: datetime | None = None) -> DataFrame:
    """Retrain, keep the model as the latest version and append its metrics to the lasting table."""
    kept = results_dir(spark, root)
    return training.train_recurrence_model(
        _tickets(spark, root, heavy=True), f"{kept}/models", trees=TRAINING_TREES, metrics_path=f"{kept}/model_metrics", at=at
    )


def train_resolution_model(spark: SparkSession, root: str) -> DataFrame:
    """Train as for tickets that name no accounts: on whether they get resolved. Returns the held-out
    predictions; the model is kept apart from the recurrence models, and its metrics with theirs."""
    kept = results_dir(spark, root)
    t = _tickets(spark, root, heavy=True).drop("matricula")
    _, found = training.train_and_keep(t, f"{kept}/resolution_models", trees=TRAINING_TREES, metrics_path=f"{kept}/model_metrics")
    return found.select("id", model.RESOLVED, "probabilidade", "predicao", *training.judged(F.col("probabilidade"), model.RESOLVED))


def _stored_models(spark: SparkSession, root: str) -> str:
    """The folder of recurrence models; a first one is trained only if none was ever stored."""
    models = f"{results_dir(spark, root)}/models"
    if model.latest_version(spark, models) is None:
        train_recurrence_model(spark, root)
    return models


def score_tickets(spark: SparkSession, root: str, at: datetime | None = None) -> DataFrame:
    """Score every ticket with the latest stored model against all tickets and add the scores to the
    lasting log."""
    models, t = _stored_models(spark, root), _tickets(spark, root, heavy=True)
    return training.score_tickets(t, models, history=t, log_path=f"{results_dir(spark, root)}/prediction_log", at=at)


def score_single_ticket(spark: SparkSession, root: str, ticket: DataFrame | None = None) -> DataFrame:
    """Score one ticket alone, by default the newest stored one, beside its score among all tickets."""
    models, t = _stored_models(spark, root), _tickets(spark, root, heavy=True)
    if ticket is None:
        newest = t.orderBy(F.desc("created_at"), "id").select("id").first()["id"]
        ticket = t.where(F.col("id") == F.lit(newest))
    return training.score_single_ticket(ticket, t, models)


def prediction_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """How well stored predictions matched what happened, by month of scoring."""
    return monitoring.prediction_monitoring(load(spark, root, "prediction_log"), _tickets(spark, root))


def rolling_validation(spark: SparkSession, root: str, months: Sequence[str] = ("2024-09", "2024-10", "2024-11")) -> DataFrame:
    """The recurrence model tested month by month, each time trained on what was known before."""
    return validation.rolling_validation(_tickets(spark, root, heavy=True), months, TRAINING_TREES)


# Loading --------------------------------------------------------------------------------------------


def load_ticket_exports(spark: SparkSession, root: str) -> DataFrame:
    """Load the export rows into a new ticket table in the shared folder and return what was stored."""
    target = shared_dir(spark, "tickets")
    tickets, rejects = exports.load_exports(load(spark, root, "ticket_exports", spread_rows=True))
    rows = exports.write_tickets(tickets, f"{target}/tickets")
    log.info("loaded %d tickets into %s", rows, target)
    exports.write_rejects(rejects, f"{target}/rejects", target.rsplit("/", 1)[-1])
    return spark.read.parquet(f"{target}/tickets").select(*TICKET_COLUMNS)


def load_export_folder(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Load a folder of CSV exports, each file by its own header, into the ticket table below ``store``.

    The exports may lie in sub-folders, which ``origem`` names. Rejected rows go to the table of rejects,
    with their reasons. Returns the rows that this load added.

    The files are read and parsed once. The parsed rows stay on the executors' disks until both tables are
    written, so a file that changes meanwhile neither loses a row nor stores it twice."""
    loaded_at, raw = datetime.now(timezone.utc), exports.read_exports(spark, folder)
    prepared = exports.prepare_exports(raw).persist(StorageLevel.DISK_ONLY)
    try:
        tickets, rejects = exports.load_exports(raw, loaded_at, prepared)
        exports.write_tickets(tickets, f"{store}/tickets")
        exports.write_rejects(rejects, f"{store}/rejects", loaded_at.isoformat())
    finally:
        prepared.unpersist()
    stored = spark.read.parquet(f"{store}/tickets").where(F.col(LOAD_DAY) == utc_date(ts_literal(loaded_at)))
    return stored.where(F.col("created_at") == ts_literal(loaded_at)).select("origem", *TICKET_COLUMNS)


def export_rejects(spark: SparkSession, root: str) -> DataFrame:
    return exports.rejected_rows(exports.prepare_exports(load(spark, root, "ticket_exports", spread_rows=True)))


# Briefs ---------------------------------------------------------------------------------------------


def operations_brief(spark: SparkSession, root: str, at: datetime | None = None, predictions: DataFrame | None = None) -> DataFrame:
    """The operations brief, also added as an active insight to the lasting insight table. It lists the newest
    of ``predictions``, by default those of the prediction log."""
    predictions = load(spark, root, "prediction_log") if predictions is None else predictions
    brief = briefs.operations_brief(_tickets(spark, root, heavy=True), predictions)
    path = shared_dir(spark, "brief")
    brief.write.parquet(path)
    saved = spark.read.parquet(path)
    insight = briefs.brief_as_insight(saved, "operations_brief", "Brief operacional", at)
    sinks.append_results(insight, f"{results_dir(spark, root)}/insight_log")
    return saved


def executive_brief(spark: SparkSession, root: str) -> DataFrame:
    return briefs.executive_brief(_tickets(spark, root, heavy=True))


def status_brief(spark: SparkSession, root: str) -> DataFrame:
    return briefs.status_brief(_tickets(spark, root, heavy=True), load(spark, root, "insight_log"))


def refreshed_brief(spark: SparkSession, root: str, at: datetime = datetime(2025, 1, 6, 9, tzinfo=timezone.utc)) -> DataFrame:
    """Score all tickets, store the scores beside earlier ones, then save an operations brief on them.

    Returns the predictions that the saved brief lists, in its order."""
    store = f"{shared_dir(spark, 'predictions')}/prediction_log"
    load(spark, root, "prediction_log").write.parquet(f"{store}/run=earlier")
    t = _tickets(spark, root, heavy=True)
    training.score_tickets(t, _stored_models(spark, root), history=t, log_path=store, at=at)
    brief = operations_brief(spark, root, at, spark.read.parquet(store).drop("run"))
    columns = load(spark, root, "prediction_log").schema
    listed = F.from_json("predicoes", ArrayType(columns), briefs.JSON_OPTIONS)
    return brief.select(F.posexplode(listed).alias("i", "p")).select((F.col("i") + 1).alias("posicao"), "p.*")


def incident_counts(spark: SparkSession, root: str) -> DataFrame:
    """Side output of the incident feed: incidents per severity."""
    return incidents.incident_counts(incidents.network_incidents(_tickets(spark, root)))


# Scheduled runs -------------------------------------------------------------------------------------

RETRAIN_AFTER = timedelta(days=7)
LASTING_TABLES = {"metricas": "model_metrics", "predicoes": "prediction_log", "triagem": "triage", "insights": "insight_log"}


def _lasting_rows(spark: SparkSession, kept: str) -> dict[str, int]:
    """Number of rows of every lasting table; one that does not exist yet has none."""
    tables = {name: read_stored(spark, f"{kept}/{folder}") for name, folder in LASTING_TABLES.items()}
    return {name: 0 if table is None else table.count() for name, table in tables.items()}


def retraining_due(spark: SparkSession, root: str, at: datetime) -> bool:
    """Whether no stored model was trained within the week before ``at``."""
    runs = read_stored(spark, f"{results_dir(spark, root)}/model_metrics")
    return runs is None or runs.where(F.col("training_date") > ts_literal(at - RETRAIN_AFTER)).isEmpty()


def refresh(spark: SparkSession, root: str, at: datetime) -> list[tuple[datetime, str, int, int]]:
    """One scheduled run: retrain if a week has passed, score all tickets, triage deliveries, save a brief.

    Everything is added to the lasting tables with the run's time. Returns for each of them the time, its
    name, the rows the run added and those it has now."""
    kept = results_dir(spark, root)
    before = _lasting_rows(spark, kept)
    if retraining_due(spark, root, at):
        train_recurrence_model(spark, root, at)
    score_tickets(spark, root, at)
    triage_demands(spark, root)
    earlier, scored = load(spark, root, "prediction_log"), spark.read.parquet(f"{kept}/prediction_log")
    operations_brief(spark, root, at, earlier.unionByName(scored.select(*earlier.columns)))
    return [(at, name, rows - before[name], rows) for name, rows in _lasting_rows(spark, kept).items()]


def scheduled_refresh(
    spark: SparkSession, root: str,
    runs: tuple[datetime, ...] = (datetime(2025, 1, 6, 3, tzinfo=timezone.utc), datetime(2025, 1, 6, 9, tzinfo=timezone.utc)),
) -> DataFrame:
    """Scheduled runs one after the other on a new results folder, each in a session of its own."""
    store, found = shared_dir(spark, "scheduled"), []
    for at in runs:
        session = spark.newSession()
        session.conf.set("spark.caudal.results.dir", store)
        found += refresh(session, root, at)
    return spark.createDataFrame(found, "execucao timestamp, tabela string, linhas_novas long, total long")

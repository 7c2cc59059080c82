"""Address extraction on worked examples, and the export loader on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from caudal.functions import text as tagging
from caudal.sources import exports
from caudal.sources.tables import load

# Notes made up for the test, with the street, house number and landmark they name.
ADDRESSES = [
    ("Vazamento na RUA DAS FLORES, N° 12 perto da escola.", "DAS FLORES", "12", "DA ESCOLA"),
    ("av. brasil 100 - bairro x", "BRASIL 100", None, None),
    ("Água suja na travessa sete bairro novo, esquina com a padaria", "SETE", None, "COM A PADARIA"),
    ("R. UM, AV DOIS, NO. 7", "UM", "7", None),
    ("ramal 5", "5", None, None),
    ("RUA\tJOSE\t\n", "JOSE", None, None),
    ("PROXIMO AO MERCADO\n", None, None, "AO MERCADO"),
    ("sem endereço", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


def test_category_counts_each_keyword_once(spark):
    # Notes made up for the test: no hit, a tie that the earlier category wins, no text.
    df = spark.createDataFrame([("bom dia",), ("troca do esgoto",), ("vazando no ramal, troca",), (None,)], "low string")
    found = df.select(tagging.category("low", lowered=True).alias("c"))
    assert [r.c for r in found.collect()] == ["NAO_CLASSIFICADO", "ESGOTAMENTO", "REDE_DISTRIBUICAO", "NAO_CLASSIFICADO"]
    plan = df.select(tagging.category("low", lowered=True).alias("c"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("vazamento") == 1


def test_exports_loaded_plus_rejected_equals_input(spark, odd_dir):
    raw = load(spark, odd_dir, "ticket_exports")
    good, bad = exports.load_exports(raw)
    assert good.count() + bad.count() == raw.count()
    assert bad.where(F.size("reasons") == 0).count() == 0
    ids = good.select("id").distinct().count()
    assert ids == good.count()
    again, _ = exports.load_exports(raw)
    assert sorted(r.id for r in again.select("id").collect()) == sorted(r.id for r in good.select("id").collect())


def test_export_cleaning_on_made_up_rows(spark):
    # Export cells made up for the test.
    cols = list(exports.EXPORT_COLUMNS) + ["arquivo", "prioridade"]
    base = {c: "" for c in cols}
    rows = [
        {**base, "arquivo": "a.xlsx", "ss": " 123.0 ", "matricula": "nan", "cep": "01310-100", "logradouro": "\trua x ",
         "servico": " None ", "encerramento": "2024-02-29 10:00:00", "data_hora_ultima_tramitacao_da_os": "45356.5"},
        {**base, "arquivo": "a.xlsx", "cep": "abc", "encerramento": "31/02/2024 10:00",
         "data_hora_ultima_tramitacao_da_os": "05/03/2024"},
        {**base, "arquivo": "a.xlsx", "cep": "40000000.0", "encerramento": "05/03/2024 08:30", "logradouro": "none"},
    ]
    raw = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ", ".join(f"{c} string" for c in cols))
    good, bad = exports.load_exports(raw)
    g = sorted(good.collect(), key=lambda r: r.cep)
    assert [r.cep for r in g] == ["01310100", "40000000"]
    first = g[0]
    assert (first.ss, first.matricula, first.logradouro, first.servico) == ("123", None, "RUA X", None)
    assert first.data_encerramento.strftime("%Y-%m-%d %H:%M:%S") == "2024-02-29 10:00:00"
    assert first.data_ultima_tramitacao.strftime("%Y-%m-%d %H:%M:%S") == "2024-03-05 12:00:00"
    assert g[1].logradouro is None
    (rej,) = bad.collect()
    assert rej.reasons == ["bad_cep", "bad_data_encerramento"] and rej.cep == "abc"


def test_register_views(spark, sf_dir):
    from caudal.operators import reports

    names = reports.register_views(load(spark, sf_dir, "tickets"))
    assert len(names) == 8
    total = spark.sql("SELECT total_solicitacoes FROM kpis_gerais").first()[0]
    assert total == spark.sql("SELECT count(*) FROM solicitacoes_analise").first()[0]


def py_category(text_lower, lexicon):
    scores = [sum(1 for k in kws if k in text_lower) for _, _, kws in lexicon]
    best = max(scores)
    return lexicon[scores.index(best)][0] if best > 0 else "NAO_CLASSIFICADO"

"""Keyword lexicons of the text tagging jobs.

Entries are lower case and unaccented, matched as substrings of the lower-cased text. The lists and their
order are part of the results: a category's score counts every entry that occurs, so the repeated
``hidrometro`` scores twice, and ties between categories go to the earlier category.
"""

from __future__ import annotations

# Technical categories in priority order: (category id, display label, keywords).
TECHNICAL_CATEGORIES = [
    (
        "REDE_DISTRIBUICAO",
        "Rede de Distribuicao",
        [
            "vazamento", "vazando", "vaza", "estourou", "estourada", "rompimento",
            "baixa pressao", "pressao baixa", "sem pressao", "pouca pressao",
            "falta de agua", "falta d'agua", "faltando agua", "sem agua",
            "agua suja", "agua escura", "agua amarela", "turbidez",
            "tubulacao", "cano", "ramal", "rede rompida", "rede estourada",
            "agua jorrando", "desperdicio",
        ],
    ),
    (
        "COMERCIAL_MEDICAO",
        "Comercial/Medicao",
        [
            "hidrometro", "hidrometro", "medidor", "relogio",
            "leitura", "conta", "fatura", "cobranca",
            "lacre", "cavalete", "registro",
            "ligacao", "corte", "religacao", "supressao",
        ],
    ),
    (
        "ESGOTAMENTO",
        "Esgotamento Sanitario",
        [
            "esgoto", "obstrucao", "obstruido", "entupido", "entupimento",
            "extravasamento", "extravasando", "transbordando", "retorno",
            "mau cheiro", "mal cheiro", "fedor", "odor",
            "pv ", "poco de visita", "bueiro", "boca de lobo",
            "rede coletora", "fossa",
        ],
    ),
    (
        "MANUTENCAO",
        "Manutencao Preventiva",
        [
            "substituicao", "troca", "reparo", "conserto",
            "preventiva", "inspecao", "vistoria", "geofonamento",
            "reforma", "adequacao",
        ],
    ),
]

# Category id and label when no keyword occurs.
UNCLASSIFIED = ("NAO_CLASSIFICADO", "Nao Classificado")

# Sentiment keywords: 23 negative and 8 positive entries.
NEGATIVE_KEYWORDS = [
    "reclam", "denuncia", "urgente", "emergencia", "critico", "grave",
    "perigo", "risco", "prejudic", "insatisf", "absurdo", "descaso",
    "nunca", "pessimo", "horrivel", "demorand", "nao resolve", "sem solucao",
    "varios dias", "semanas", "meses", "faz tempo", "recorrente",
]

POSITIVE_KEYWORDS = [
    "resolvido", "concluido", "solucionado", "normalizado", "funcionando",
    "atendido", "rapido", "eficiente",
]

# Urgency keywords: 15 entries.
URGENCY_KEYWORDS = [
    "urgente", "emergencia", "critico", "imediato", "perigo", "risco",
    "alagamento", "inundacao", "desabamento", "contaminacao",
    "idoso", "crianca", "hospital", "escola", "creche",
]

# Upper-case service fragments that mark a dissatisfaction ticket in the critical-neighbourhood index.
CRITICAL_SERVICE_TERMS = ["FALTA AGUA", "VAZ", "RECL", "QUALIDADE", "RETORNO", "DESOBS"]

# Address patterns, applied to upper-cased text. Street markers in priority order, each a regex
# alternative; house number marker; proximity words that introduce a landmark.
STREET_MARKERS = [
    "RUA|R\\.",
    "AVENIDA|AV\\.?",
    "TRAVESSA|TV\\.?",
    "PRACA|PCA\\.?",
    "ALAMEDA|AL\\.?",
    "LADEIRA|LAD\\.?",
]
LANDMARK_WORDS = ["PROXIMO", "PERTO", "ENTRE", "FRENTE", "ESQUINA", "CRUZAMENTO"]

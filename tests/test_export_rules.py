"""The export loader against a plain-Python statement of its cleaning, parsing and rejection rules,
over every row of the dirty export table."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from caudal.sources import exports
from caudal.sources.tables import load


def strip(s):
    return s.strip()


def blank(v):
    return None if v is None or v == "" else v


def ident(v):
    v = blank(v)
    if v is None:
        return None
    v = re.sub(r"\.0$", "", strip(v))
    return None if v in ("", "nan") else v


def postcode(v):
    v = blank(v)
    if v is None:
        return None
    v = re.sub(r"\.0$", "", strip(v)).replace("-", "")
    return v or None


def street(v):
    v = blank(v)
    if v is None:
        return None
    v = strip(v).upper()
    return None if v in ("", "NAN", "NONE") else v


def service(v):
    v = blank(v)
    if v is None:
        return None
    v = strip(v)
    return None if v in ("nan", "None") else v


def parse(v):
    if v is None:
        return None
    text = strip(v)
    forms = [(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "%Y-%m-%d %H:%M:%S"),
             (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$", "%d/%m/%Y %H:%M"),
             (r"^\d{2}/\d{2}/\d{4}$", "%d/%m/%Y")]
    for pattern, fmt in forms:
        if re.match(pattern, text):
            try:
                return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
            except ValueError:
                return None
    if re.match(r"^\d+(\.\d+)?$", text):
        from decimal import ROUND_HALF_UP, Decimal

        seconds = ((Decimal(text) - 25569) * 86400).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=int(seconds))
    return None


def expected(row):
    cep = postcode(row["cep"])
    closing_raw, step_raw = blank(row["encerramento"]), blank(row["data_hora_ultima_tramitacao_da_os"])
    closing, step = parse(closing_raw), parse(step_raw)
    reasons = []
    if cep is not None and not re.fullmatch(r"[0-9]+", cep):
        reasons.append("bad_cep")
    if closing_raw is not None and strip(closing_raw) != "" and closing is None:
        reasons.append("bad_data_encerramento")
    if step_raw is not None and strip(step_raw) != "" and step is None:
        reasons.append("bad_data_ultima_tramitacao")
    cleaned = (ident(row["ss"]), ident(row["os"]), ident(row["matricula"]), cep, street(row["logradouro"]),
               service(row["servico"]), closing, step, blank(row["obs_da_ss"]))
    return cleaned, reasons


def utc(x):
    return None if x is None else (x.replace(tzinfo=timezone.utc) if x.tzinfo is None else x)


def test_loader_matches_python_rules(spark, odd_dir):
    raw = load(spark, odd_dir, "ticket_exports")
    prepared = exports.prepare_exports(raw).collect()
    source = raw.collect()
    assert len(prepared) == len(source)
    want = sorted((expected(r.asDict()) for r in source), key=repr)
    got = sorted(
        (
            (
                (p.ss, p.os_numero, p.matricula, p.cep, p.logradouro, p.servico, utc(p.data_encerramento),
                 utc(p.data_ultima_tramitacao), p.observacao),
                list(p.reasons),
            )
            for p in prepared
        ),
        key=repr,
    )
    assert got == want

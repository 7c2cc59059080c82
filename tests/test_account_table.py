"""Sequences over tickets stored by account: the same answers, without shuffling the tickets."""

from __future__ import annotations

import contextlib
import io
import re

from caudal.operators import recurrence
from caudal.session import shared_dir
from caudal.sources.tables import ACCOUNT_SLICE, load, store_by_account

from tests.conftest import rows_of


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("simple")
    return text.getvalue()


def ticket_shuffles(df) -> list[str]:
    """Exchanges of the tickets themselves, not of the summary that has a row for each account and period."""
    lines = plan_of(df).splitlines()
    return [line for i, line in enumerate(lines) if "Exchange" in line and "Aggregate" not in lines[i + 1] and re.search(r"\bid#|_pt#", lines[i + 1])]


def test_stored_by_account(spark, sf_dir, odd_dir):
    for n, folder in enumerate((sf_dir, odd_dir)):
        t = load(spark, folder, "tickets")
        stored = store_by_account(t, f"tickets_by_account_{n}", shared_dir(spark, "by-account"), 8)
        assert stored.count() == t.count()
        for job, name in ((recurrence.recurrence_label, "is_reincidencia_30d"), (recurrence.days_since_previous, "dias_desde_ultimo_chamado")):
            assert sorted(map(repr, rows_of(job(stored).select("id", name)))) == sorted(map(repr, rows_of(job(t).select("id", name))))
        gaps = [sorted(map(repr, rows_of(recurrence.account_gaps(x)))) for x in (stored, t)]
        assert gaps[0] == gaps[1] and ACCOUNT_SLICE in recurrence.recurrence_label(stored).columns
    label = lambda x: recurrence.recurrence_label(x).select("id", "is_reincidencia_30d")
    assert ticket_shuffles(label(t)) and not ticket_shuffles(label(stored))

"""Personal data against patterns over whole texts. All addresses and numbers are made up for the test."""

import random
import re

from caudal.llm import personal

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain(text):
    for kind, form in FORMS.items():
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                yield kind, *m.span()


def by_form(text):
    return sorted(s for s in personal.spans_of(text) if s[0] in FORMS)


def test_equals_patterns_on_random_texts():
    rng = random.Random(4)
    parts = ["@", ".", "+", "-", " ", "(", ")", "1", "9", "25", "255", "256", "a", "b.c", "é", "٣", "4111 1111 1111 1111", "+1 (555) 010-", "x@y.zz", "10.0.0.1", "\n", "http://", "iban "]
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 30)))
        assert by_form(text) == sorted(plain(text)), text
    for _ in range(3000):  # card-like numbers, half of them with a right check digit
        text = "".join(rng.choices("0123456789", k=rng.randint(11, 21)))
        text = next(text[:-1] + d for d in "0123456789" if luhn(text[:-1] + d)) if rng.random() < 0.5 else text
        text = "".join(d + rng.choice(["", "", " ", "-", "  "]) for d in text)
        assert by_form(text) == sorted(plain(text)), text


def test_accounts_and_profiles_need_a_cue_and_hold():
    text = "IBAN: GB82 WEST 1234 5698 7654 32, account no. 1234-5678-90 but discount 1234567890; see https://example.com/~ana."
    found = [(k, text[a:b]) for k, a, b in personal.spans_of(text) if k not in FORMS]
    assert found == [("account", "GB82 WEST 1234 5698 7654 32"), ("account", "1234-5678-90"), ("profile", "https://example.com/~ana")]
    for clean in ("See https://example.com/docs/index.html?page=2.", "on account of the 12 men", "conta 3 casas", "IBAN GB00"):
        assert not list(personal.spans_of(clean))


def test_column_with_odd_rows(spark):
    text = "é ana@example.org, 10.0.0.300 and 10.0.0.30"
    rows = [(1, None, "x"), (2, "", "x"), (3, text, "x"), (3, text, "x"), (4, "7" * 300_000 + " @" * 100_000 + "a" * 300_000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = [[tuple(s) for s in r[0]] for r in df.select(personal.find("text")).collect()]
    want = [("email", 2, 17), ("ip", 34, 43)]
    assert found == [[], [], want, want, []]
    assert [r[0] for r in df.select(personal.masked("text")).collect()][:3] == [None, "", "é [email], 10.0.0.300 and [ip]"]
    assert df.limit(0).select(personal.find("text")).count() == 0

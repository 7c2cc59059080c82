"""Personal data in texts, found from anchors.

An Aho-Corasick automaton looks for everything at once that personal data cannot do without: at-signs,
plus signs and digits, address schemes, and words that announce an account. From each anchor a small
parser expands to the borders of the e-mail address, network address, card, telephone number, personal
web address or account around it, and drops what does not hold as one. Text without anchors costs no more
than the automaton's pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "profile", "account"]
SCHEMES = ["http://", "https://", "ftp://", "sftp://", "ssh://"]
ACCOUNT_CUES = ["iban", "account", "acct", "a/c", "konto", "cuenta", "compte", "conta"]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LINK = re.compile(r"[^\s<>\"'`{}|\\^]++")
# A user before the host, or a path or query that names one.
NAMED = re.compile(r"[^/@?#]+@[A-Za-z0-9]|[^?#]*/(?:[~@]|(?:u|user|users|profile)/)[A-Za-z0-9]|[^#]*[?&](?:user|username|email)=[^&#]")
ACCOUNT_LINK = re.compile(r"(?: ?(?:number|no|nr|nº|num|#)\b\.?)?[ :=#]{0,3}", re.IGNORECASE)
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
ACCOUNT_DIGITS = re.compile(r"[0-9](?:[ .-]?[0-9]){5,17}(?![0-9A-Za-z])")


@cache
def anchors() -> ahocorasick.Automaton:
    """Automaton over all anchors; each says what to look for and how long it is."""
    found = ahocorasick.Automaton()
    for char in "@+0123456789":
        found.add_word(char, (char if char in "@+" else "0", 1))
    for scheme in SCHEMES:
        for word in (scheme, scheme.upper()):
            found.add_word(word, ("link", len(word)))
    for cue in ACCOUNT_CUES:
        for word in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(word, ("account", len(word)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that card numbers carry."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def is_iban(text: str) -> bool:
    """Whether the check digits of an international account number hold."""
    plain = text.replace(" ", "")
    return len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def spans_of(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of the personal data in one text, in code points.

    Matches of one kind never overlap; each begins as far left as that allows."""
    done = dict.fromkeys(KINDS, 0)  # where the last match of each kind ended, or the last failed attempt
    for last, (anchor, size) in anchors().iter(text):
        at = last - size + 1
        if anchor == "@":
            domain, start = DOMAIN.match(text, at + 1), at
            if domain:
                while start > done["email"] and text[start - 1] in LOCAL:
                    start -= 1
                if start < at:
                    done["email"] = domain.end()
                    yield "email", start, domain.end()
        elif anchor == "0":
            if at >= done["ip"]:
                dotted = DOTTED.match(text, at)
                done["ip"] = dotted.end()
                parts = dotted.group().split(".") if dotted.end() > at + 6 else []
                for i in range(0, len(parts) - 3, 4):  # more than four parts are several addresses
                    end = at + len(".".join(parts[i : i + 4]))
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[i : i + 4]):
                        yield "ip", at, end
                    at = end + 1
                at = last
            if at >= done["card"]:
                groups = DIGIT_GROUPS.match(text, at)
                done["card"] = groups.end()
                if groups.end() >= at + 13:
                    digits = groups.group().replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and passes_luhn(digits):
                        yield "card", at, groups.end()
        elif anchor == "+":
            if at >= done["phone"] and (phone := PHONE.match(text, at)):
                done["phone"] = phone.end()
                if 9 <= sum(map(str.isdigit, phone.group())) <= 15:
                    yield "phone", at, phone.end()
        elif anchor == "link":
            if at >= done["profile"] and (link := LINK.match(text, last + 1)):
                done["profile"] = link.end()
                address = link.group().rstrip(".,;:!?)]")
                if NAMED.match(address):
                    yield "profile", at, last + 1 + len(address)
        elif at >= done["account"] and not (at and text[at - 1].isalnum()):
            start = ACCOUNT_LINK.match(text, last + 1).end()
            number = IBAN.match(text, start)
            if not (number and is_iban(number.group())):
                number = ACCOUNT_DIGITS.match(text, start)
            if number:
                done["account"] = number.end()
                yield "account", start, number.end()


def find(text: Column | str) -> Column:
    """Column with the personal data of a text: an array of ``kind``, ``start`` and ``end``.

    Positions count code points from 0, the end exclusive. The order is that of ``KINDS``, then by start.
    ``email``, ``ip``, ``card`` and ``phone`` are found by form and checks alone; ``profile`` is a web
    address that names a user, ``account`` an account number after a word that announces one. A text may
    be of any length; null and empty ones give an empty array."""
    rank = {kind: i for i, kind in enumerate(KINDS)}

    def compute(texts: pa.Array) -> pa.Array:
        rows = [sorted(spans_of(t.as_py()), key=lambda s: (rank[s[0]], s[1])) if t.is_valid else [] for t in texts]
        flat = [span for row in rows for span in row]
        values = pa.StructArray.from_arrays(
            [pa.array([s[0] for s in flat], pa.string()), *(pa.array([s[i] for s in flat], pa.int64()) for i in (1, 2))], ["kind", "start", "end"]
        )
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), values)

    return F.arrow_udf(compute, "array<struct<kind:string,start:long,end:long>>")(text)


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column | str) -> Column:
    """Column with the text after each found span is replaced by its kind in brackets; where spans
    overlap, the one that begins first counts. Null stays null."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([mask(t.as_py()) if t.is_valid else None for t in texts], pa.string())

    return F.arrow_udf(compute, "string")(text)


def mask(text: str) -> str:
    parts, at = [], 0
    for kind, start, end in sorted(spans_of(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])

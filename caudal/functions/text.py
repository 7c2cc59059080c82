"""Text tagging as native column expressions: technical category, sentiment, urgency and addresses.

Keyword tests are plain substring checks on the lower-cased text, evaluated by the JVM for whole
columns; no Python runs per row. Address patterns follow Python regex semantics: white space and
digits are Unicode-aware and ``$`` also matches before a final line feed (UNIX_LINES mode).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.exprs import DIGIT, WS, WS_CHARS, col, strip
from caudal.functions.lexicons import (
    LANDMARK_WORDS,
    NEGATIVE_KEYWORDS,
    POSITIVE_KEYWORDS,
    STREET_MARKERS,
    TECHNICAL_CATEGORIES,
    UNCLASSIFIED,
    URGENCY_KEYWORDS,
)

Lexicon = Sequence[tuple[str, str, Sequence[str]]]


def _hit_marks(text_lower: Column, keywords: Sequence[str]) -> Column:
    # One character per entry that occurs; concat_ws skips the nulls of entries that do not. Spark
    # generates each child as its own small method, where a long chain of additions would become one
    # huge method that is slow to compile.
    return F.concat_ws("", *[F.when(text_lower.contains(kw), F.lit("1")) for kw in keywords])


def keyword_hits(text_lower: Column, keywords: Sequence[str]) -> Column:
    """How many entries of ``keywords`` occur in the (already lower-cased) text; 0 for null text.

    A repeated entry counts each time it is listed.
    """
    return F.length(_hit_marks(text_lower, keywords))


def any_keyword(text_lower: Column, keywords: Sequence[str]) -> Column:
    """True when any entry occurs in the (already lower-cased) text; false for null text."""
    return keyword_hits(text_lower, keywords) > 0


def category(text: str | Column, lexicon: Lexicon = TECHNICAL_CATEGORIES, lowered: bool = False) -> Column:
    """Category id of the text: the highest keyword score above 0, ties to the earlier category.

    With ``lowered`` the text is already lower case (see ``with_case_views``)."""
    low = col(text) if lowered else F.lower(col(text))
    # One maximum over (score, order, id) counts every keyword once. Without any hit the first entry wins.
    ranked = [(F.lit(0), UNCLASSIFIED[0]), *[(keyword_hits(low, kws), cid) for cid, _, kws in lexicon]]
    return F.array_max(F.array(*[F.struct(hits.alias("hits"), F.lit(-i).alias("order"), F.lit(cid).alias("id")) for i, (hits, cid) in enumerate(ranked)]))["id"]


def category_label(category_id: str | Column, lexicon: Lexicon = TECHNICAL_CATEGORIES) -> Column:
    """Display label of a category id."""
    pairs = [F.lit(x) for cid, label, _ in lexicon for x in (cid, label)]
    return F.coalesce(F.element_at(F.create_map(*pairs), col(category_id)), F.lit(UNCLASSIFIED[1]))


def fields_text(*fields: str | Column, stripped: bool = True) -> Column:
    """Fields joined by single spaces, a null field written as 'None', then optionally stripped."""
    joined = F.concat_ws(" ", *[F.coalesce(col(f), F.lit("None")) for f in fields])
    return strip(joined) if stripped else joined


def sentiment(text: str | Column, negative: Sequence[str] = NEGATIVE_KEYWORDS,
              positive: Sequence[str] = POSITIVE_KEYWORDS, lowered: bool = False) -> Column:
    """'negativo', 'positivo' or 'neutro' by comparing negative and positive keyword hits."""
    low = col(text) if lowered else F.lower(col(text))
    neg, pos = keyword_hits(low, negative), keyword_hits(low, positive)
    return F.when(neg > pos, "negativo").when(pos > neg, "positivo").otherwise("neutro")


def urgency(text: str | Column, keywords: Sequence[str] = URGENCY_KEYWORDS, lowered: bool = False) -> Column:
    """True when any urgency keyword occurs; false for no hit or no text."""
    return any_keyword(col(text) if lowered else F.lower(col(text)), keywords)


# Address patterns on upper-cased text. A street is a marker, white space, then the shortest run of
# A-Z, digits and white space before a comma, a number marker, a hyphen, BAIRRO or the end.
_STREET_BODY = f"[A-Z{WS_CHARS}{DIGIT}]+?"
_STREET_END = f"(?:{WS}*,|{WS}*N[°oO]|{WS}*-|{WS}*BAIRRO|{WS}*$)"
STREET_PATTERNS = [f"(?d)(?:{m}){WS}+({_STREET_BODY}){_STREET_END}" for m in STREET_MARKERS]
NUMBER_PATTERN = f"N[°oO.]*{WS}*({DIGIT}+)"
LANDMARK_PATTERN = f"(?d)(?:{'|'.join(LANDMARK_WORDS)}){WS}+(.+?)(?:\\.|,|$)"


def _clean(c: Column, max_len: int) -> Column:
    return F.nullif(F.substring(strip(c), 1, max_len), F.lit(""))


def street_in_text(text: str | Column, uppered: bool = False) -> Column:
    """Street named in the text: the first marker, in priority order, whose pattern matches; 80 chars."""
    up = col(text) if uppered else F.upper(col(text))
    out = None
    for p in STREET_PATTERNS:
        hit = up.rlike(p)
        value = F.regexp_extract(up, p, 1)
        out = F.when(hit, value) if out is None else out.when(hit, value)
    return _clean(out, 80)


def number_in_text(text: str | Column, uppered: bool = False) -> Column:
    """House number: digits after the first N marker."""
    up = col(text) if uppered else F.upper(col(text))
    return F.when(up.rlike(NUMBER_PATTERN), F.regexp_extract(up, NUMBER_PATTERN, 1))


def landmark_in_text(text: str | Column, uppered: bool = False) -> Column:
    """Landmark: text after a proximity word up to a full stop, a comma or the end; 100 chars."""
    up = col(text) if uppered else F.upper(col(text))
    return _clean(F.when(up.rlike(LANDMARK_PATTERN), F.regexp_extract(up, LANDMARK_PATTERN, 1)), 100)


def with_case_views(df: DataFrame, text: str, lower_name: str = "_low", upper_name: str = "_up") -> DataFrame:
    """Adds the lower- and upper-cased text once, so the many keyword and pattern tests read a column
    instead of re-casing long notes for every keyword."""
    return df.withColumns({lower_name: F.lower(F.col(text)), upper_name: F.upper(F.col(text))})

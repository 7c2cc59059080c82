"""Column expressions shared by the ticket jobs.

Every helper returns a native Spark ``Column`` so whole jobs stay inside whole-stage code generation.
Time arithmetic works on epoch microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# White space as Python's str.strip() and the regex class \s see it: tab, line feed, vertical tab,
# form feed, carriage return, the file/group/record/unit separators, space, next line, no-break space,
# ogham space, the en quad to hair space range, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WS_CHARS = "\\t\\n\\x0b\\f\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WS = f"[{WS_CHARS}]"
WS_TEXT = "".join(c for c in map(chr, range(0x3001)) if re.match(WS, c))  # the same characters one by one
# A decimal digit in any script, as Python's \d matches in text.
DIGIT = "\\p{Nd}"

# Account values that mean "no account".
INVALID_ACCOUNTS = ("", "nan", "None")

# Reference clock of the jobs when no other is given.
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


# Accented letters of Portuguese text and their plain forms, position by position, for optional
# accent folding before keyword matching.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN = "aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c: str | Column) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(col(c))


def ts_literal(value: datetime) -> Column:
    """A timestamp literal from an aware or UTC-naive datetime, independent of the session zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    delta = value - epoch
    us = (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds
    return F.timestamp_micros(F.lit(us))


def fold_accents(c: str | Column) -> Column:
    """The text with accented letters replaced by their plain forms ('água' becomes 'agua')."""
    return F.translate(col(c), ACCENTED, PLAIN)


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included."""
    return F.trim(col(c), F.lit(WS_TEXT))


def hours_between(end: str | Column, start: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``; negative when ``end`` is earlier, null if either is."""
    return (micros(end) - micros(start)) / F.lit(float(MICROS_PER_HOUR))


def resolution_hours(t_end: str = "data_encerramento", t_step: str = "data_ultima_tramitacao") -> Column:
    """Closing time minus last workflow step, in hours, unclipped."""
    return hours_between(t_end, t_step)


def whole_days(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed 24-hour days from ``earlier`` to ``later``, floored (so -2 hours is -1 day)."""
    return F.floor((micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_DAY))).cast("long")


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(micros(c) / F.lit(float(MICROS_PER_DAY))).cast("int"))


def utc_hour(c: str | Column) -> Column:
    """Hour of day, 0-23, of a timestamp in UTC."""
    return F.floor(F.pmod(micros(c), F.lit(MICROS_PER_DAY)) / F.lit(float(MICROS_PER_HOUR))).cast("int")


def utc_month(c: str | Column) -> Column:
    return F.month(utc_date(c))


def utc_year(c: str | Column) -> Column:
    return F.year(utc_date(c))


def is_valid_account(c: str | Column = "matricula") -> Column:
    """A usable account: not null and not one of the placeholders '', 'nan', 'None'."""
    c = col(c)
    return c.isNotNull() & ~c.isin(*INVALID_ACCOUNTS)


def non_empty(c: str | Column) -> Column:
    """True for a non-null, non-empty string; never null."""
    c = col(c)
    return F.coalesce(c != F.lit(""), F.lit(False))


def first_non_empty(*cols: str | Column) -> Column:
    """The first argument that is neither null nor ''."""
    return F.coalesce(*[F.nullif(col(c), F.lit("")) for c in cols])


def or_default(c: str | Column, default: str) -> Column:
    """The value, or ``default`` when it is null or ''."""
    return F.coalesce(F.nullif(col(c), F.lit("")), F.lit(default))


def contains_ci(c: str | Column, term: str) -> Column:
    """Literal, case-insensitive substring test (no wildcards); null columns never match."""
    return F.coalesce(F.lower(col(c)).contains(F.lower(F.lit(term))), F.lit(False))


def mean_hours(places: int = 2, t_end: str = "data_encerramento", t_step: str = "data_ultima_tramitacao") -> Column:
    """Aggregate: mean unclipped resolution hours over rows with both times, rounded half-up.

    Microsecond differences are summed exactly as decimals and divided once, so the mean does not
    depend on summation order; null when no row has both times.
    """
    diff = (micros(t_end) - micros(t_step)).cast("decimal(38,0)")
    return ratio_half_up(F.sum(diff), F.count(diff) * F.lit(MICROS_PER_HOUR), places)


def plausible_micros(most_hours: int = 10_000) -> Column:
    """Microseconds from the last workflow step to closing where they lie strictly between 0 and
    ``most_hours`` hours, else null."""
    spent = micros("data_encerramento") - micros("data_ultima_tramitacao")
    return F.when((spent > 0) & (spent < F.lit(most_hours * MICROS_PER_HOUR)), spent)


def mean_micros_as_hours(total: Column, count: Column) -> Column:
    """Unrounded mean in hours from summed microseconds and their number; null without any."""
    return F.try_divide(total.cast("double"), count * F.lit(float(MICROS_PER_HOUR)))


def ratio_half_up(num: Column, den: Column, places: int = 1) -> Column:
    """num / den rounded half-up (away from zero) to ``places``, exactly, for integers and den >= 0.

    Whole division of 2 * 10^p * |num| + den by 2 * den rounds once, where a decimal quotient would be
    rounded before; null when den is 0 or null.
    """
    scale = 10**places
    n = num.cast("decimal(38,0)")
    d = F.nullif(den.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    q = F.call_function("div", F.abs(n) * F.lit(2 * scale) + d, d * F.lit(2))
    return (F.when(n < 0, -q).otherwise(q) / F.lit(float(scale))).cast("double")


def percent(part: Column, whole: Column, places: int = 1) -> Column:
    """100 x part / whole rounded half-up; 0 when ``whole`` is 0."""
    return F.coalesce(ratio_half_up(part * F.lit(100), whole, places), F.lit(0.0))


def first_row_key(ts: str = "data_encerramento", tie: str = "id") -> list[Column]:
    """Sort fields whose minimum is a group's first row: newest ``ts`` first with nulls leading, then ``tie``."""
    return [col(ts).isNotNull().alias("_k_dated"), (-micros(ts)).alias("_k_newest"), col(tie).alias("_k_tie")]


def first_row(*payload: str, ts: str = "data_encerramento", tie: str = "id") -> Column:
    """Aggregate: a struct of ``payload`` columns taken from the group's first row (see ``first_row_key``)."""
    return F.min(F.struct(*first_row_key(ts, tie), *[col(p).alias(p) for p in payload]))

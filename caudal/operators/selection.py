"""Exact order statistics without gathering or sorting a column.

Spark's exact ``median``/``percentile`` merge every distinct value of a global aggregate in a single
task. Here a value is found digit by digit instead: each of four passes counts the rows per value of the
next 16 bits, among the rows that share the bits found so far. Only these counts reach the driver, so
neither the number of rows nor of equal values matters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGIT = 16


def order_statistics(df: DataFrame, column: str, positions: Callable[[int], list[int]], by: str | None = None) -> dict:
    """Values of the integer ``column`` at sorted positions (from 0), for each value of ``by``.

    ``positions`` gets a group's number of non-null values and returns the wanted positions, each at
    least 0 and below that number. The result maps every group (None without ``by``) to a list with a
    value per position."""
    group = F.col(by) if by else F.lit(None).cast("string")
    rows = df.select(group.alias("g"), F.col(column).cast("long").alias("v")).where(F.col("v").isNotNull())
    wanted: dict = {}  # (group, position) -> bits found so far and the position among rows that share them
    for shift in range(64 - DIGIT, -1, -DIGIT):
        upper = F.shiftright("v", shift)  # keeps the sign, so the first digit orders negative values, too
        if shift == 64 - DIGIT:
            inside = rows
        else:
            open_ = {(g, bits) for (g, _), (bits, _) in wanted.items()}
            shared = [F.col("g").eqNullSafe(F.lit(g)) & (F.shiftright("v", shift + DIGIT) == bits) for g, bits in open_]
            if not shared:
                break
            inside = rows.where(any_of(shared))
        counts: dict = {}
        for r in inside.groupBy("g", upper.alias("bits")).count().collect():
            counts.setdefault((r["g"], None if shift == 64 - DIGIT else r["bits"] >> DIGIT), []).append((r["bits"], r["count"]))
        if shift == 64 - DIGIT:
            sizes = {g: sum(n for _, n in found) for (g, _), found in counts.items()}
            wanted = {(g, k): (None, k) for g, n in sizes.items() for k in positions(n)}
        for key, (bits, k) in wanted.items():
            for digit, n in sorted(counts[key[0], bits]):
                if k < n:
                    wanted[key] = (digit, k)
                    break
                k -= n
    found: dict = {}
    for (g, _), (value, _) in sorted(wanted.items(), key=lambda x: x[0][1]):
        found.setdefault(g, []).append(value)
    return found


def any_of(conditions: list):
    out = conditions[0]
    for condition in conditions[1:]:
        out = out | condition
    return out


def middle_values(df: DataFrame, column: str) -> tuple[int, int] | None:
    """The lower and upper middle value of an integer column (equal for an odd count); None without values."""
    found = order_statistics(df, column, lambda n: sorted({(n - 1) // 2, n // 2})).get(None)
    return (found[0], found[-1]) if found else None


def approx_median(df: DataFrame, column: str, relative_error: float = 0.01) -> DataFrame:
    """One row: ``mediana_aprox`` within ``relative_error`` of rank, and ``n``, from a mergeable sketch."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    return df.agg(
        F.percentile_approx(F.col(column), 0.5, accuracy).cast("double").alias("mediana_aprox"),
        F.count(F.col(column)).alias("n"),
    )

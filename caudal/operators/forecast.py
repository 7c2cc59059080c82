"""Ticket volume of the next days per sector, and how well past periods would have been forecast."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.exprs import DEFAULT_AS_OF, MICROS_PER_DAY, micros, ts_literal

SPANS = (1, 2, 3, 6, 12)  # numbers of past periods whose mean may serve as forecast
PAST = 12  # periods forecast for comparison, and periods on which a span is judged


def _mean_before(period: int, span: int) -> Column:
    """Mean volume of the ``span`` periods before ``period``; larger numbers lie further back."""
    return sum(F.col(f"v{period + i}") for i in range(1, span + 1)) / F.lit(float(span))


def volume_forecast(t: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """One row per sector and period of ``days`` days: the next one from ``as_of`` on (``realizado`` is
    null) and the 12 before it.

    A forecast is the mean of the sector's latest periods. How many of them is chosen anew for every
    period: the number that forecast the 12 periods before it best over all sectors. So it sees only
    tickets closed before the period starts."""
    width = days * MICROS_PER_DAY
    start = micros(ts_literal(as_of))
    back = F.floor((start - 1 - micros("data_encerramento")) / F.lit(float(width))).cast("long") + 1
    periods = 2 * PAST + max(SPANS)
    volumes = t.select("setor", back.alias("back")).groupBy("setor").agg(
        *[F.count_if(F.col("back") == i).alias(f"v{i}") for i in range(1, periods + 1)]
    )
    missed = volumes.agg(*[
        F.sum(F.abs(F.col(f"v{i}") - _mean_before(i, span))).alias(f"e{i}_{span}") for i in range(1, 2 * PAST + 1) for span in SPANS
    ]).first()

    def best_span(period: int) -> int:
        return min(SPANS, key=lambda span: sum(missed[f"e{i}_{span}"] or 0 for i in range(period + 1, period + PAST + 1)))

    rows = [
        F.struct(
            F.timestamp_micros(start - F.lit(i * width)).alias("inicio"), _mean_before(i, best_span(i)).alias("previsto"),
            (F.col(f"v{i}") if i else F.lit(None)).cast("long").alias("realizado"),
        )
        for i in range(PAST + 1)
    ]
    return volumes.select("setor", F.explode(F.array(*rows)).alias("p")).select("setor", "p.*")

"""One spelling per name: values of a column that differ only in case, accents or white space become one.

Stored values are counted first, so they are trimmed, compared and chosen among distinct ones; only those that
give way are then looked up for the tickets.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caudal.functions.exprs import WS, strip
from caudal.operators.features import at_hand
from caudal.session import written

NAMED = ["tipo", "especificacao", "servico", "unidade_os", "setor", "bairro", "localidade", "logradouro", "situacao", "mes"]


def without_placeholders(c: Column) -> Column:
    """Null for an empty text, 'nan' and 'none' in any case."""
    return F.nullif(F.regexp_replace(c, "(?i)^(nan|none)$", ""), F.lit(""))


def trimmed(c: str | Column) -> Column:
    """The text without outer white space, with single spaces inside; placeholders are null."""
    return without_placeholders(F.trim(F.regexp_replace(c, f"{WS}+", " ")))


def clean_account(c: str | Column) -> Column:
    """The account without outer white space and one trailing '.0'; placeholders are null."""
    return without_placeholders(F.regexp_replace(strip(c), r"\.0$", ""))


def plain_name(text: str) -> str:
    """What spellings of one name have in common: upper case, without combining marks."""
    return "".join(c for c in unicodedata.normalize("NFD", text.upper()) if not unicodedata.category(c).startswith("M"))


@F.arrow_udf(StringType())
def plain_names(texts: pa.Array) -> pa.Array:
    return pa.array([plain_name(t.as_py()) if t.is_valid else None for t in texts], pa.string())


def harmonize(t: DataFrame, columns: list[str] = NAMED) -> DataFrame:
    """``t`` with each value of ``columns`` in its name's most frequent trimmed spelling, counted over all
    rows; ties go to the smallest by code point. ``matricula`` is cleaned as an account. Other columns and
    the number of rows stay as they are."""
    t = t.withColumn("matricula", clean_account("matricula"))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in columns]))
    counts = t.select(pairs.alias("p")).select("p.*").where("v is not null").groupBy("c", "v").count()
    # Most columns are in upper case without accents, so the name is often the spelling itself.
    named = written(counts.withColumn("spelling", trimmed("v")).withColumn("name", plain_names("spelling")), "spellings")
    spellings = named.where("name is not null").groupBy("c", "name", "spelling").agg(F.sum("count").alias("n"))
    chosen = spellings.groupBy("c", "name").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("best"))
    changed = at_hand(named.join(chosen, ["c", "name"], "left").where(~F.col("v").eqNullSafe(F.col("best"))).select("c", "v", "best"))
    for c in columns:
        own = changed.where(F.col("c") == c).select(F.col("v").alias(c), F.struct("best").alias("_new"))
        t = t.join(own, c, "left").withColumn(c, F.when(F.col("_new").isNotNull(), F.col("_new.best")).otherwise(F.col(c))).drop("_new")
    return t

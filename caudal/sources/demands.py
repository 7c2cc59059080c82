"""Webhook deliveries of new complaints, turned into one row per demand.

A delivery body is JSON: an object whose ``demandas`` array holds the demands, or a bare array. Bodies
are parsed on the JVM into Spark's variant type, so broken JSON yields null instead of an error and
field types (a number where text was expected) are read as their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEMAND_COLUMNS = ["batch_id", "pos", "received_at", "id", "matricula", "logradouro", "observacao", "bairro",
                  "numero_os"]


def first_deliveries(payloads: DataFrame) -> DataFrame:
    """One row per ``batch_id``: a retried delivery counts once, by its earliest ``received_at``
    (ties: the smallest body). An aggregation, so a much-retried batch is combined map-side."""
    first = payloads.groupBy("batch_id").agg(F.min(F.struct("received_at", "body")).alias("_f"))
    return first.select("batch_id", F.col("_f.received_at").alias("received_at"), F.col("_f.body").alias("body"))


def _demand_array(body: Column) -> Column:
    v = F.try_parse_json(body)
    return F.coalesce(
        F.try_variant_get(v, "$.demandas", "array<variant>"),
        F.try_variant_get(v, "$", "array<variant>"),
    )


def _field(element: Column, name: str) -> Column:
    return F.try_variant_get(element, f"$.{name}", "string")


def split_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(deliveries with a demand array, deliveries set aside): bodies that are not valid JSON or hold
    no array are kept aside with their batch_id and received_at."""
    first = first_deliveries(payloads).withColumn("_arr", _demand_array(F.col("body")))
    good = first.where(F.col("_arr").isNotNull())
    rejected = first.where(F.col("_arr").isNull()).select(
        "batch_id", "received_at", "body",
        F.when(F.try_parse_json("body").isNull(), "json_invalido").otherwise("sem_demandas").alias("motivo"),
    )
    return good, rejected


def read_demands(payloads: DataFrame) -> DataFrame:
    """One row per demand of the first delivery of each batch, with its 0-based position ``pos``.

    ``id`` is the element's id as text ('0' when absent); ``matricula`` as sent (a number as its
    digits); ``logradouro`` the first non-empty of ``logradouro`` and ``logr``, else ''; ``observacao``
    '' when null or absent; ``bairro`` and ``numero_os`` as sent. Text is not trimmed or re-cased.
    """
    good, _ = split_payloads(payloads)
    exploded = good.select("batch_id", "received_at", F.posexplode("_arr").alias("pos", "_e"))
    e = F.col("_e")
    raw_id = F.try_variant_get(e, "$.id", "variant")
    id_text = F.when(raw_id.isNull(), F.lit("0")).when(F.is_variant_null(raw_id), F.lit("None")).otherwise(
        _field(e, "id")
    )
    street = F.coalesce(F.nullif(_field(e, "logradouro"), F.lit("")), F.nullif(_field(e, "logr"), F.lit("")), F.lit(""))
    return exploded.select(
        "batch_id",
        F.col("pos").cast("long").alias("pos"),
        "received_at",
        id_text.alias("id"),
        _field(e, "matricula").alias("matricula"),
        street.alias("logradouro"),
        F.coalesce(_field(e, "observacao"), F.lit("")).alias("observacao"),
        _field(e, "bairro").alias("bairro"),
        _field(e, "numero_os").alias("numero_os"),
    )

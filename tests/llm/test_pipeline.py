"""Stages of the corpus pipeline keep clean documents and drop the rest."""

import os
import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_language_stage_drops_what_no_language_is_like(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    clean = docs.join(good, "doc_id").select(docs.columns)
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
    junk = [" ".join(word() for _ in range(n)) for n in (15, 60, 400) for _ in range(10)] + ["123 456 " * 20, "", None]  # made up for the test
    rows = spark.createDataFrame([(-1 - i, text) for i, text in enumerate([*junk, "ok then"])], "doc_id long, text string")
    mixed = clean.unionByName(rows.withColumn("lang", F.lit(None).cast("string")), allowMissingColumns=True)
    kept = corpus_pipeline.known_language(spark, mixed, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in clean.collect()} | {-1 - len(junk)}

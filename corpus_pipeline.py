"""Corpus pipeline: from raw documents to training batches.

``run(spark, folder)`` takes the ``documents`` of a folder of tables through ``STAGES``. Each stage
writes its result to the folder the cluster shares, and the next one reads it from there, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm import jobs, language, quality, simhash
from caudal.llm.arrays import stored
from caudal.sources.tables import load

FAR = 0.2  # cosine with the nearest language; random letters stay below it, prose of 64 characters lies well above
SHORT = 64  # characters; shorter texts hold too few letters to tell


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learnt from the labelled ones, finds likelier good than bad."""
    model = quality.learn_quality(docs, jobs.training_labels(spark, sf_dir))
    return docs.where(model.score("text") >= 0.5)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus names. Texts without letters go, and those whose
    letters are far from every language, such as codes and random strings. Short texts get the benefit of the doubt."""
    found = language.learn_languages(docs).predict("text")
    return docs.where((found["lang"] != language.UNKNOWN) & ((found["score"] >= FAR) | (F.length("text") < SHORT)))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return simhash.keep_one(docs, shingle=3, within=2)


def batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Batch and place of every document that is left."""
    return jobs.pack_by_tokens(docs)


STAGES = [("quality", good_quality), ("language", known_language), ("near_duplicates", one_of_each), ("packing", batches)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed documents of the corpus in ``sf_dir``, after all stages."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

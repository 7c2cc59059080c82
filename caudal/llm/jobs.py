"""One function per job on a folder of corpus tables: ``job(spark, tables_folder) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html), ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text) as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm import bpe, importance, language, licenses, neighbours, packing, personal, quality, simhash, warc, whitening
from caudal.llm.arrays import stored
from caudal.session import shared_dir
from caudal.sources.tables import load


def in_fold(parts: int, held_out: int) -> Column:
    """Whether a document is held out from training, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held_out


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicate documents of every document, by SimHash of three-word shingles."""
    return simhash.near_duplicates(load(spark, root, "documents"), shingle=3, within=2)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with its place and passage."""
    return licenses.scan(load(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of those whose language is known."""
    docs = load(spark, root, "documents", ["doc_id", "text", "lang"]).withColumn("held_out", in_fold(4, 2))
    model = language.learn_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", model.predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def codec_for(docs: DataFrame, vocabulary: str | None = None) -> bpe.Codec:
    """A codec for ``vocabulary``, a byte-level tokenizer file, by default that in the folder TOKENIZER_DIR."""
    return bpe.build_codec(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the text they decode to."""
    docs = load(spark, root, "documents", ["doc_id", "text"])
    codec = codec_for(docs, vocabulary)
    return docs.select("doc_id", codec.digests("text").alias("d")).select("doc_id", "d.*")


def pack_by_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Training batches of ``docs`` by their exact token counts, which are kept so that each text is encoded once."""
    counts = stored(docs.select("doc_id", codec_for(docs, vocabulary).count("text").alias("n_tokens")), "token_counts")
    return packing.pack(counts, length=F.col("n_tokens"))


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Training batch of every document, in length buckets with the least padding."""
    return pack_by_tokens(load(spark, root, "documents", ["doc_id", "text"]), vocabulary)


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Quality labels that may be used for training."""
    return load(spark, root, "labels", ["doc_id", "quality"]).where(~in_fold(3, 1))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones."""
    docs = load(spark, root, "documents", ["doc_id", "text"])
    score = quality.learn_quality(docs, training_labels(spark, root)).score("text")
    found = docs.select("doc_id", in_fold(3, 1).alias("held_out"), score.alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records, each payload once, and describe what reading them gives back."""
    path = shared_dir(spark, "archive")
    warc.write_archive(load(spark, root, "pages"), path)
    number = lambda name: F.col(name).cast("long").alias(name)
    return warc.read_archive(spark, path).select(number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th vector among all others."""
    vectors = load(spark, root, "embeddings", ["vec_id", "embedding"])
    return neighbours.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector in up to 32 whitened components, learnt from all vectors in steps of 1/64."""
    return whitening.whiten(load(spark, root, "embeddings", ["vec_id", "embedding"]), count=32, scale=64, shift=1_000_000)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what its form alone gives away, and all spans."""
    spans = F.col("found")
    by_form = ["email", "ip", "card", "phone"]
    found = load(spark, root, "documents", ["doc_id", "text"]).select("doc_id", personal.find("text").alias("found"))
    return found.select(
        "doc_id", *[F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in by_form],
        F.sha2(personal.listed(F.filter(spans, lambda s: s["kind"].isin(by_form))), 256).alias("base_sha256"), personal.listed(spans).alias("spans"),
    )


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts, beside all others."""
    docs = load(spark, root, "documents", ["doc_id", "text"])
    return importance.resample(docs, load(spark, root, "benchmark", ["text"]), percent=10, least_words=20)

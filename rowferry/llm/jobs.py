"""Ready-made corpus jobs: each takes (spark, folder of the tables) and returns one result for the whole corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm import (byte_pairs, exact_copies, languages, licences, near_copies, near_vectors, packing, personal_data,
                          quality, secrets, toxicity)
from rowferry.llm.sampling import bounded_sample


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold_of(doc_id: str, folds: int) -> Column:
    """A document's fold, 0 to folds - 1, for holding out documents from training."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return licences.scan_licences(read_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from the labelled documents outside fold 1 of 3."""
    documents = read_documents(spark, folder)
    model = languages.fit_languages(documents.where(fold_of("doc_id", 3) != 1))
    return (documents.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), languages.language_of(spark, model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents, packed into training sequences."""
    return packing.pack_documents(read_documents(spark, folder))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled documents outside fold 0 of 5."""
    documents = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold_of("doc_id", 5) != 0)
    chosen = bounded_sample(labels.select("doc_id", "toxic"), "toxic", "doc_id", 4000)  # few enough to broadcast
    model = toxicity.fit_toxicity(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return (documents.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), toxicity.toxicity_of(spark, model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    documents = read_documents(spark, folder)
    return documents.select("doc_id", byte_pairs.round_trip(spark, F.col("text")).alias("trip")).select("doc_id", "trip.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts, and whether it is good enough to keep."""
    judged = quality.judge_documents(read_documents(spark, folder))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each checked kind of personal data, a digest of these spans, and all spans as text."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    found = personal_data.find_personal_data(read_documents(spark, folder))
    counts = [F.expr(f"size(filter(checked, x -> x.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("checked"), 256).alias("base_sha256"), listed("found").alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document."""
    return secrets.scan_secrets(read_documents(spark, folder), path="source")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings, and which vector stays of each."""
    return near_vectors.link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document stays of each."""
    return near_copies.find_near_copies(read_documents(spark, folder), similar=85)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which document stays of each."""
    return exact_copies.find_exact_copies(read_documents(spark, folder))

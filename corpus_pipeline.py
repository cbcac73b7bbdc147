"""The corpus pipeline: from raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, folder of the tables) and returns a table that is written before the
next stage reads it. All but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm import languages, near_copies, packing, quality, secrets
from rowferry.llm.jobs import read_documents
from rowferry.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: without a letter, unlike all labelled texts, or as close to
    several languages as to one.

    The documents' own labels teach the languages. If none has a label, all documents stay.
    """
    docs = docs.select(COLUMNS)
    model = languages.fit_languages(docs)
    if not model.languages:
        return docs
    found = docs.withColumn("_found", languages.language_of(spark, model, F.col("text")))
    return found.where(F.col("_found.fits") & (F.col("_found.score") >= 0.5)).select(COLUMNS)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or are probably of low quality. Null texts go too."""
    measured = quality.measure(docs.select(COLUMNS))
    votes = materialize(measured.select(*quality.COUNTS), "text-measures")
    good = quality.quality_of(quality.fit_quality(votes)) >= 0.5
    return measured.where(~quality.base_failed() & good).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-copies, similar by 80 percent or more."""
    gone = near_copies.find_near_copies(docs, similar=80).where(~F.col("kept")).select("doc_id")
    return docs.select(COLUMNS).join(gone, "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; no document is dropped. n_chars follows where a text changes."""
    found = secrets.findings(docs.select(COLUMNS), path="source")
    model = secrets.fit_secrets(secrets.label_by_format(materialize(found.select("findings").where("size(findings) > 0"), "secret-findings")))
    masked = found.withColumn("_secrets", secrets.secrets_of(model)).withColumn("_masked", secrets.masked("text", "_secrets"))
    return (masked.withColumn("n_chars", F.when(F.size("_secrets") > 0, F.length("_masked").cast("long")).otherwise(F.col("n_chars")))
            .withColumn("text", F.col("_masked")).select(COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences; one row for each piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("near-copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    table = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        table = materialize(stage(spark, table, sf_dir), f"corpus-{name}")
    return table

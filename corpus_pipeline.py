"""From raw documents to training ids, in stages that each work on what the last one kept.

Every stage takes ``(spark, docs, data_dir)``; :func:`run` writes each result to
the shared checkpoint folder and reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.llm import decontamination, language_id, near_dedup, pieces, secrets
from cabmetrics.llm.queries import piece_model, read
from cabmetrics.llm.text import saved


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set each document's language; documents without any letter go, null and empty texts included.

    Texts and languages are learned from rows where neither is null. Repeated rows
    all stay; of equally likely languages the first by name is taken. If no row
    names a language, every document goes.
    """
    found = language_id.predict(docs, language_id.train(docs))
    named = found.where(F.col("lang_pred") != language_id.UNDETERMINED).withColumn("lang", F.col("lang_pred"))
    return named.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the least id.

    Repeated rows count once. Documents without an id stay, exact copies once.
    """
    return near_dedup.keep_one(docs).select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the documents; one of which no word is left goes.

    Null texts and texts without words stay as they are, repeated rows too; items
    without words match nothing.
    """
    clean = decontamination.remove_passages(docs, read(spark, data_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every secret; all rows stay, and null texts stay null."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The ids that a model is trained on, and a digest of the text they decode to, one row per document.

    A null text is encoded like an empty one: begin and end ids only.
    """
    encoded = pieces.encode_and_decode(docs.select("doc_id", "lang", "source", "text"), piece_model())
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded_sha256")


STAGES = [
    ("identify languages", identify_languages),
    ("drop near-duplicates", drop_near_duplicates),
    ("remove benchmark passages", remove_benchmark_passages),
    ("redact secrets", redact_secrets),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)

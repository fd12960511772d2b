"""Jobs over a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.llm import (
    chat, decontamination, fingerprints, language_id, near_dedup, nearest, pieces, quality, repeats, secrets, toxicity,
    vector_codes, whitening,
)
from cabmetrics.llm.text import add_columns, saved


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def piece_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality.train(docs, labels.where(~held_out(5, 0)))
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the languages of two thirds of them."""
    docs = read(spark, data_dir, "documents")
    trees = language_id.train(docs.where(~held_out(3, 1)))
    found = language_id.predict(docs.select("doc_id", "text"), trees)
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secrets.scan(read(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("secrets", lambda x: x["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded into pieces and decoded again."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.round_trip(docs, piece_model()).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of two thirds of them."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    trees = toxicity.train_characters(docs)
    model = toxicity.train(docs, labels.where(~held_out(3, 1)), trees)
    scored = toxicity.score(docs.select("doc_id", "text"), trees, model)
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.classes(read(spark, data_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read turns and loss text back from the training windows."""

    def work(conversations: pa.Array) -> list[pa.Array]:
        out = []
        for windows in conversations.to_pylist():
            back, loss = chat.read_turns(windows), chat.read_loss(windows)
            out.append((
                len(back), sha256("".join(f"{role}\n{text}\n" for role, text in back).encode()).hexdigest(),
                len(loss), sha256(loss.encode()).hexdigest(), sum(len(w["text"]) for w in windows),
            ))
        kinds = pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()
        return [pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)]

    ddl = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return add_columns(chat.format_conversations(turns, piece_model()), ["windows"], ddl, lambda: work).drop("windows")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur again."""
    left = repeats.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compared_fingerprints(versions: DataFrame) -> DataFrame:
    """Fingerprints of each ``text`` and its ``edited`` version, and how alike they and the ``next`` text are."""
    names = ("text", "edited", "next")
    found = versions.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), *(
        fingerprints.digests(F.col(name)).alias(name) for name in names
    ))
    cells = found.select("*", *(fingerprints.sketch(F.col(name)).alias(f"{name}_cells") for name in names))

    others = F.array(*(F.struct(F.col(name).alias("digests"), F.col(f"{name}_cells").alias("cells")) for name in names[1:]))
    near = F.transform(others, lambda x: fingerprints.likeness(F.col("text"), x["digests"], F.col("text_cells"), x["cells"]))
    return cells.withColumn("near", near).select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.written(F.col("text_cells")).alias("fingerprint"),
        fingerprints.written(F.col("edited_cells")).alias("edited_fingerprint"),
        F.get("near", F.lit(0)).alias("near_edited"), F.get("near", F.lit(1)).alias("near_next"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the directions of the largest variances, one row each."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    n, explained, error = (model.n, model.explained, model.identity_error) if model else (0, [], 0.0)
    found = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), F.col("deviation").cast("long"),
        "whitened", F.get(F.lit(explained).cast("array<double>"), "at").alias("explained"), F.lit(error).alias("identity_error"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every vector, and the error of all vectors with its label."""
    coded, codebooks = vector_codes.compress(read(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    coded = saved(coded)
    errors = saved(coded.groupBy("label").agg(F.sum("error").alias("label_error"))).withColumnRenamed("label", "same")
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner products with every fiftieth one."""
    found = nearest.search(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select(F.col("question").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")

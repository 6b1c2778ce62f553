"""The operators applied to whole tables of a folder.

Each function takes a session and the folder that holds the tables, reads
``<folder>/<table>.parquet`` and returns one row per document (or per query
and rank). Tokenizer files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import (
    bpe, language, mixing, near_duplicates, near_vectors, quality, repeated_bytes, substrings, token_files, top_scores, toxicity)
from gridlens.llm.batches import in_fold, saved
from gridlens.session import run_folder


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def merge_encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    return bpe.digest(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the written token files."""
    folder = run_folder(spark, "token-files")
    token_files.write(table(spark, sf_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, base check and verdict of every document."""
    return quality.judge(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of one fold in five are never learned from."""
    docs, held_out = table(spark, sf_dir, "documents"), in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.learn(docs, table(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; one fold in three is never learned from."""
    docs, held_out = table(spark, sf_dir, "documents"), in_fold(F.col("doc_id"), 3, 1)
    filters = language.learn(docs, ~held_out)
    return language.identify(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document, with its number of links."""
    return near_duplicates.classes(table(spark, sf_dir, "documents"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's target."""
    sizes = saved(mixing.word_counts(table(spark, sf_dir, "documents")).drop("digest"))
    targets = saved(mixing.source_targets(sizes))
    taken = mixing.mix(sizes, targets).groupBy("key").agg(F.sum("words").alias("taken"))
    about = targets.select("source", "source_size", "target")
    return (sizes.alias("d").join(about.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .join(taken, "key", "left")
            .select(F.col("key").alias("doc_id"), "d.source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = table(spark, sf_dir, "embeddings")
    return top_scores.top_scores(vectors, F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document, and those that go as an earlier document has the passage."""
    return substrings.removals(table(spark, sf_dir, "documents"))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of each document, and those in strings of 400 bytes that repeat."""
    return repeated_bytes.removals(table(spark, sf_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links of every vector at a cosine of 0.9, and the one kept of each connected group."""
    return near_vectors.groups(table(spark, sf_dir, "embeddings"))

"""Stages of the corpus pipeline.

Each takes a session, documents and the folder of tables. All but
``encode_documents`` return the columns they were given. Keys (``doc_id``)
are integers and never null. The quality rules reject null and empty texts, so
these end with the first stage. An empty table stays one through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import bpe, mixing, near_duplicates, quality, substrings
from gridlens.llm.queries import tokenizer_file


def chosen(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Documents whose keys the verdicts name."""
    return docs.join(verdicts.select("doc_id").distinct(), "doc_id", "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return chosen(docs, quality.judge(docs).where("kept"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest key of each near-duplicate class."""
    return chosen(docs, near_duplicates.classes(docs).where(F.col("doc_id") == F.col("class_id")))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` follows the text."""
    cleaned = substrings.without_repeats(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often and as far as the mix of sources takes them."""
    mixed = mixing.mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).select("doc_id", "n_tokens", "ids")

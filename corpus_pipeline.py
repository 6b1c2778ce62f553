"""From raw documents to token ids: one stage after the other.

``run`` applies the stages to the ``documents`` table of a folder. Each
stage's result is written as Parquet in the shared folder and read again, so
a lost executor never repeats an earlier stage. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm import stages
from gridlens.session import run_folder

STAGES = [
    ("quality rules", stages.keep_good),
    ("near duplicates", stages.keep_one_of_each_class),
    ("repeated passages", stages.remove_repeated_passages),
    ("source mixing", stages.mix_sources),
    ("byte-level BPE", stages.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the cleaned and mixed documents of a folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import run_folder

#: Text handled at a time inside one task; longer single texts pass alone.
SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the ``sizes`` of a part's rows sum up to ``most`` at most, or it has one row."""
    start, ends = 0, np.cumsum(sizes)
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_slices(batches: Iterator[pa.RecordBatch], *texts: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text at most."""
    for batch in batches:
        lengths = [pc.binary_length(batch.column(t).cast(pa.large_string())).fill_null(0).to_numpy() for t in texts]
        yield from slices(batch, sum(lengths), most)


def map_text(df: DataFrame, columns: list[str], schema: str,
             function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
             *texts: str) -> DataFrame:
    """Run ``function`` over slices of the named columns, cut by the columns ``texts`` (none: ``text``)."""
    def run(batches):
        yield from function(text_slices(batches, *(texts or ("text",))))
    return df.select(*columns).mapInArrow(run, schema)


CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folder of each table that ``saved`` wrote.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept as Parquet in the shared folder.

    The shuffle files behind them are deleted at once, the rows by ``discard``.
    """
    spark = df.sparkSession
    folder, before = run_folder(spark, "steps"), spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(CLEAN_UP, before)
    table = spark.read.schema(df.schema).parquet(folder)
    _folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` returned and that nothing will read again."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """True where the CRC-32 of the key as text leaves remainder ``fold``."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def parallelism(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

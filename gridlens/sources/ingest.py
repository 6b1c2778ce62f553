"""Ingest jobs and sinks: raw observations into curated, date-partitioned
tables with a quarantine, typed storage reports, review exports and the
forward settlement upsert.

Tables are written by ``VersionedTable``: rerunning a load for some dates
replaces exactly those dates, and a stopped job leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.sources.tables import SCHEMAS, nan_to_null
from gridlens.sources.versioned import VersionedTable
from gridlens.sources.workbooks import decoded_workbooks

CURATED_PRICE_SCHEMA = T.StructType([
    T.StructField("pcid", T.LongType()), T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()), T.StructField("settlement_point", T.StringType()),
    T.StructField("market_type", T.StringType()), T.StructField("interval_minutes", T.IntegerType()),
    T.StructField("date", T.DateType())])

CURATED_FORECAST_SCHEMA = T.StructType([
    T.StructField("fcid", T.LongType()), T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()), T.StructField("type", T.StringType()),
    T.StructField("date", T.DateType())])

STORAGE_SCHEMA = T.StructType([T.StructField("date", T.DateType()),
                               T.StructField("inventory", T.DoubleType())])

SETTLEMENT_TABLE_SCHEMA = T.StructType([
    T.StructField("curve_id", T.LongType()), T.StructField("settlement_price", T.DoubleType()),
    T.StructField("file_no", T.LongType()), T.StructField("line_no", T.LongType()), T.StructField("strip", T.DateType()),
    T.StructField("expiration_date", T.DateType()), T.StructField("trade_date", T.DateType()),
    T.StructField("trade_month", T.DateType())])


def _quarantine_reason(checks: list[tuple[Column, str]]) -> Column:
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return reason


def _ingest(spark: SparkSession, raw: DataFrame, curves: DataFrame, key: str,
            schema: T.StructType, out_dir: str, dates: Iterable | None) -> tuple[DataFrame, DataFrame]:
    curve_cols = [c for c in schema.names if c in curves.columns and c != key]
    known = curves.select(key, *curve_cols, F.lit(True).alias("_known"))
    rows = raw.withColumn("date", F.to_date("start_time"))
    if dates is not None:
        dates = list(dates)
        rows = rows.where(F.col("date").isin([F.lit(d).cast("date") for d in dates]))
    table = VersionedTable(spark, out_dir, T.StructType([*schema.fields, T.StructField("reason", T.StringType())]), "date")
    # The curves' columns come after the rows are dealt out by date, so they needn't be sent along.
    rows = table.dealt(rows).join(F.broadcast(known), key, "left").withColumn("reason", _quarantine_reason([
        (F.col("start_time").isNull(), "null start_time"),
        (F.col("_known").isNull(), f"unknown {key}")]))
    rows = rows.withColumn("value", F.when(F.col("reason").isNull(), nan_to_null("value")).otherwise(F.col("value")))
    table.replace(rows, dates, is_dealt=True)
    written = table.read()
    return (written.where(F.col("reason").isNull()).select(*schema.names),
            written.where(F.col("reason").isNotNull()).select(*raw.columns, "reason"))


def ingest_price_obs(spark: SparkSession, raw: DataFrame, curves: DataFrame, out_dir: str,
                     dates: Iterable | None = None) -> tuple[DataFrame, DataFrame]:
    """Load raw price observations into a curated table partitioned by date.

    ``raw`` is every observation there is, late files included. Without
    ``dates`` the whole table is built from it; with ``dates`` all its rows of
    these dates replace them, and other dates stay as they are.

    A row is placed when it has a start time and its curve is registered;
    repeated rows are all kept (later jobs average them) and NaN becomes
    null. Every other row is quarantined unchanged with a reason ('null
    start_time' or 'unknown pcid'). Both are written in one pass; returns the
    table's placed and its quarantined rows.
    """
    return _ingest(spark, raw, curves, "pcid", CURATED_PRICE_SCHEMA, out_dir, dates)


def ingest_forecast_obs(spark: SparkSession, raw: DataFrame, curves: DataFrame, out_dir: str,
                        dates: Iterable | None = None) -> tuple[DataFrame, DataFrame]:
    """Load raw forecast and actual observations into a curated table, in the
    manner of ``ingest_price_obs``; unregistered curves are 'unknown fcid'."""
    return _ingest(spark, raw, curves, "fcid", CURATED_FORECAST_SCHEMA, out_dir, dates)


def read_storage_reports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read weekly storage reports (``report_date``, ``inventory``) with a
    declared schema; CSV files need a header row."""
    reader = spark.read.schema(SCHEMAS["gas_storage"])
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    return reader.format(fmt).load(path)


def ingest_storage_reports(spark: SparkSession, reports: DataFrame, out_path: str) -> DataFrame:
    """Write the typed storage table to the new folder ``out_path``: one row
    per report, ``date`` and ``inventory`` (NaN becomes null). Revised and
    repeated reports are kept."""
    typed = reports.select(F.col("report_date").alias("date"),
                           nan_to_null(F.col("inventory").cast("double")).alias("inventory"))
    typed.write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(STORAGE_SCHEMA).parquet(out_path)


def ingest_storage_workbooks(files: DataFrame, out_path: str, keep: Sequence[str] = ("file_no",)) -> tuple[DataFrame, DataFrame]:
    """Write the reports of spreadsheet files (``content``) to the new folder ``out_path``.

    Repeated, revised and redelivered reports are all kept. Returns the
    table's reports (columns ``keep``, date, inventory) and the files set aside
    (``keep``, reason), which are written with them in one pass.
    """
    decoded = decoded_workbooks(files, keep)
    decoded.write.mode("errorifexists").parquet(out_path)
    written = files.sparkSession.read.schema(decoded.schema).parquet(out_path)
    return (written.where(F.col("reason").isNull()).drop("reason"),
            written.where(F.col("reason").isNotNull()).select(*keep, "reason"))


def export_sorted(df: DataFrame, path: str, keys: Sequence[str], files: int) -> DataFrame:
    """Write rows to ``files`` Parquet files that are sorted overall by ``keys``.

    Files read in the order of their names ascend by the keys, nulls first and
    text by code point; ``position`` counts the rows from 1. The other columns
    break ties, so that rows of one very common key are spread over several
    files. ``path`` is a new folder; ``<path>-ranges`` keeps the rows as first dealt out.
    """
    spark = df.sparkSession
    order = [*keys, *(c for c in df.columns if c not in keys)]
    (df.repartitionByRange(files, *order).withColumn("range", F.spark_partition_id())
     .write.mode("errorifexists").parquet(f"{path}-ranges"))
    dealt = spark.read.parquet(f"{path}-ranges")
    before = F.coalesce(F.sum("rows").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = dealt.groupBy("range").agg(F.count("*").alias("rows")).select("range", before.alias("start"))  # one row per file
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    numbered = (dealt.withColumn("place", place).join(F.broadcast(starts), "range")
                .select((F.col("start") + F.col("place")).alias("position"), *df.columns))
    (numbered.repartitionByRange(files, "position").sortWithinPartitions("position")
     .write.mode("errorifexists").parquet(path))
    return spark.read.schema(numbered.schema).parquet(path)


def export_rows(df: DataFrame, path: str, fmt: str = "csv") -> DataFrame:
    """Save rows for review as CSV (with header) or Parquet part files in a
    new folder ``path`` (an existing one is never replaced) and return them
    read back with the original schema."""
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
        return df.sparkSession.read.schema(df.schema).option("header", "true").csv(path)
    writer.format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def upsert_settlements(spark: SparkSession, lines: DataFrame, forwards: DataFrame,
                       table_path: str) -> DataFrame:
    """Merge lines of daily settlement files into the settlement table.

    The table holds one row per curve and trade date, partitioned by trade
    month; it is made if there is none. Of all lines with a price for a key the
    last counts: the one with the highest ``file_no``, and in it the highest
    ``line_no``. The table keeps that place, so files may come in any order and
    any number of times. Lines without a price (null or NaN) change nothing.
    Other rows stay, and untouched months aren't rewritten. Curve attributes
    come from the curve master.
    """
    table = VersionedTable(spark, table_path, SETTLEMENT_TABLE_SCHEMA, "trade_month")
    last = F.max(F.struct("file_no", "line_no", "settlement_price")).alias("last")
    incoming = (lines.withColumn("settlement_price", nan_to_null("settlement_price"))
                .where(F.col("settlement_price").isNotNull())
                .groupBy("curve_id", "trade_date").agg(last).select("curve_id", "trade_date", "last.*"))
    known = table.read().select("curve_id", "trade_date", F.struct("file_no", "line_no").alias("known"))
    newer = (incoming.join(known, ["curve_id", "trade_date"], "left")
             .where(F.col("known").isNull() | (F.struct("file_no", "line_no") > F.col("known")))
             .join(forwards.select("curve_id", "strip", "expiration_date"), "curve_id", "left")
             .withColumn("trade_month", F.trunc("trade_date", "month")))
    table.merge(newer, ["curve_id", "trade_date"])
    return table.read().select(
        "curve_id", "trade_date", "settlement_price", "file_no", "line_no", "strip", "expiration_date")

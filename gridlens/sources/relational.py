"""Parallel extract of real-time hub prices from a relational source.

The curve filter and the time range are part of the query sent to the
database, and the read is split into ``num_partitions`` time slices on
``start_time``, each fetched by its own task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import codes
from gridlens.sources.tables import nan_to_null

EXTRACT_COLUMNS = ["pcid", "value", "start_time", "settlement_point", "interval_minutes"]


def rt_hub_query(obs_table: str = "price_obs", curves_table: str = "price_curves",
                 pattern: str = codes.HUB_PATTERN) -> str:
    """SQL pushed to the source: RT hub curves joined to their observations."""
    market, interval = codes.REAL_TIME
    return (f"SELECT o.pcid, o.value, o.start_time, c.settlement_point, c.interval_minutes "
            f"FROM {obs_table} o JOIN {curves_table} c ON o.pcid = c.pcid "
            f"WHERE c.interval_minutes = {interval} AND c.market_type = '{market}' "
            f"AND c.settlement_point LIKE '{pattern}'")


def read_rt_hub_prices_jdbc(spark: SparkSession, url: str, start: dt.datetime,
                            end: dt.datetime, num_partitions: int = 64,
                            properties: dict[str, str] | None = None,
                            obs_table: str = "price_obs",
                            curves_table: str = "price_curves") -> DataFrame:
    """Read RT hub observations with ``start_time`` in [start, end) over JDBC.

    The derived table carries the curve filter, so only hub rows leave the
    database; Spark adds one ``start_time`` range per partition.
    """
    bounded = (f"({rt_hub_query(obs_table, curves_table)} "
               f"AND o.start_time >= '{start:%Y-%m-%d %H:%M:%S}' "
               f"AND o.start_time < '{end:%Y-%m-%d %H:%M:%S}') rt_hub")
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", bounded)
              .option("partitionColumn", "start_time")
              .option("lowerBound", f"{start:%Y-%m-%d %H:%M:%S}")
              .option("upperBound", f"{end:%Y-%m-%d %H:%M:%S}")
              .option("numPartitions", str(num_partitions))
              .option("preferTimestampNTZ", "true"))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(F.col("pcid").cast("long"), nan_to_null(F.col("value").cast("double")).alias("value"),
                     F.col("start_time").cast("timestamp_ntz"), "settlement_point",
                     F.col("interval_minutes").cast("int"))


def extract_rt_hub_prices(price_obs: DataFrame, price_curves: DataFrame,
                          start: str | None = None, end: str | None = None,
                          pattern: str = codes.HUB_PATTERN) -> DataFrame:
    """The same extract over tables Spark reads directly (a lake or a
    registered table): the curve filter joins the curve table and the time
    range is pushed to the observation scan. Bounds default to unbounded;
    rows without a start time fall outside every range."""
    market, interval = codes.REAL_TIME
    cond: Column = F.col("start_time").isNotNull()
    if start is not None:
        cond = cond & (F.col("start_time") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("start_time") < F.lit(end).cast("timestamp_ntz"))
    curves = price_curves.where((F.col("interval_minutes") == interval) &
                                (F.col("market_type") == market) &
                                F.col("settlement_point").like(pattern)).select(
        "pcid", "settlement_point", "interval_minutes")
    rows = price_obs.where(cond).join(curves, "pcid")
    return rows.select("pcid", nan_to_null("value").alias("value"), "start_time",
                       "settlement_point", "interval_minutes")

"""Declared schemas of the raw market tables and their readers.

Every table is read with its declared schema, so a file with a drifted
type fails at the scan instead of deep inside a job, and Parquet scans
only materialise the columns a plan asks for.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_OUTAGE_ZONES = ["south", "north", "west", "houston"]
_OUTAGE_KINDS = ["resource_mw_", "renewable_mw_", "new_equip_mw_"]

SCHEMAS: dict[str, T.StructType] = {
    "price_curves": _schema(("pcid", _L), ("settlement_point", _S),
                            ("interval_minutes", _I), ("market_type", _S)),
    "price_obs": _schema(("pcid", _L), ("start_time", _TS), ("value", _D)),
    "forecast_curves": _schema(("fcid", _L), ("type", _S)),
    "forecast_obs": _schema(("fcid", _L), ("start_time", _TS), ("value", _D)),
    "forwards": _schema(("curve_id", _L), ("strip", _DATE), ("expiration_date", _DATE),
                        ("hub_id", _L), ("commodity_id", _L), ("contract_id", _L),
                        ("contract_type_id", _L), ("exchange_id", _L), ("product_id", _L)),
    "forward_prices": _schema(("curve_id", _L), ("trade_date", _DATE),
                              ("settlement_price", _D)),
    "settlement_files": _schema(("file_no", _L), ("line_no", _L), ("curve_id", _L),
                                ("trade_date", _DATE), ("settlement_price", _D)),
    "storage_workbooks": _schema(("file_no", _L), ("file_name", _S), ("content", T.BinaryType())),
    "forward_codes": _schema(("code_id", _L), ("kind", _S), ("name", _S)),
    "imports": _schema(("commodity", _S), ("contract", _S), ("exchange", _S)),
    "outages": _schema(("date", _DATE), ("hour_ending", _I),
                       *[(k + z, _D) for k in _OUTAGE_KINDS for z in _OUTAGE_ZONES]),
    "gas_storage": _schema(("report_date", _DATE), ("inventory", _D)),
    "settlement_feed": _schema(("curve_key", _S), ("target_date", _TS),
                               ("settlement", T.DecimalType(36, 10))),
    "renewable_feed": _schema(("curve_key", _S), ("reference_date", _TS),
                              ("publish_time", _TS), ("value", T.DecimalType(36, 10))),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that it neither poisons means nor sorts above numbers."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double and keep the others as they are."""
    return df.select([
        F.col(f.name).cast("double").alias(f.name)
        if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
        for f in df.schema.fields
    ])


class MarketTables:
    """Lazy access to the raw tables under one folder.

    Each property is a DataFrame over one Parquet table; nothing is read
    until a plan built from them runs.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def price_curves(self) -> DataFrame:
        return self.table("price_curves")

    @cached_property
    def price_obs(self) -> DataFrame:
        return self.table("price_obs")

    @cached_property
    def forecast_curves(self) -> DataFrame:
        return self.table("forecast_curves")

    @cached_property
    def forecast_obs(self) -> DataFrame:
        return self.table("forecast_obs")

    @cached_property
    def forwards(self) -> DataFrame:
        return self.table("forwards")

    @cached_property
    def forward_prices(self) -> DataFrame:
        return self.table("forward_prices")

    @cached_property
    def forward_codes(self) -> DataFrame:
        return self.table("forward_codes")

    @cached_property
    def imports(self) -> DataFrame:
        return self.table("imports")

    @cached_property
    def outages(self) -> DataFrame:
        return self.table("outages")

    @cached_property
    def gas_storage(self) -> DataFrame:
        return self.table("gas_storage")

    @cached_property
    def settlement_feed(self) -> DataFrame:
        return self.table("settlement_feed")

    @cached_property
    def renewable_feed(self) -> DataFrame:
        return self.table("renewable_feed")

"""Hourly datasets kept as tables of which only changed dates are rewritten.

A delivery of observations names the dates that it changes. These dates are
built anew from all observations so far and replace their old rows; all other
dates stay as they are. A delivery that is applied again, after a failure or by
mistake, gives the same tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions import codes
from gridlens.plans import fundamentals as fd
from gridlens.plans import spot as sp
from gridlens.sources.versioned import VersionedTable

DATASETS = ("day_ahead_hub_prices", "real_time_hub_prices", "dart_spread", "renewable_forecast", "renewable_actuals",
            "temperature_forecast")
DAY = dt.timedelta(days=1)


def of_dates(rows: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """The rows whose start time is on one of ``dates``. Their range reaches the scan."""
    dates = sorted(dates)
    wanted = rows.sparkSession.createDataFrame([(d,) for d in dates], "_date date")  # bounded by the calendar
    if not dates:
        return rows.limit(0)
    time = lambda d: F.lit(d.isoformat()).cast("timestamp_ntz")
    near = rows.where((F.col("start_time") >= time(dates[0])) & (F.col("start_time") < time(dates[-1] + DAY)))
    return near.join(F.broadcast(wanted), F.to_date("start_time") == F.col("_date"), "left_semi")


class HourlyDatasets:
    """The tables of ``DATASETS`` under ``path``, each split by the date of ``start_time``."""

    def __init__(self, spark: SparkSession, path: str, price_curves: DataFrame, forecast_curves: DataFrame):
        self.spark, self.path = spark, path.rstrip("/")
        self.price_curves, self.forecast_curves = price_curves, forecast_curves
        self._tables: dict[str, VersionedTable] = {}

    def _table(self, name: str) -> VersionedTable:
        if name not in self._tables:
            prices = self.spark.createDataFrame([], "pcid long, start_time timestamp_ntz, value double")
            forecasts = self.spark.createDataFrame([], "fcid long, start_time timestamp_ntz, value double")
            empty = (getattr(sp, name)(prices, self.price_curves) if hasattr(sp, name) else
                     getattr(fd, name)(forecasts, self.forecast_curves))
            schema = T.StructType([*empty.schema.fields, T.StructField("date", T.DateType())])
            self._tables[name] = VersionedTable(self.spark, f"{self.path}/{name}", schema, "date")
        return self._tables[name]

    def read(self, name: str, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """The current rows of a dataset, with their ``date``."""
        return self._table(name).read(dates)

    def _replace(self, name: str, rows: DataFrame, dates: set[dt.date]) -> None:
        if dates:
            self._table(name).replace(rows.withColumn("date", F.to_date("start_time")), dates)

    def hub_prices(self, prices: DataFrame) -> DataFrame:
        """The observations of ``prices`` that the price datasets use, kept as a table.

        Each delivery looks at observations several times. Those of hubs are few
        among all, so deliveries taken from this table needn't pass over the rest.
        """
        path = f"{self.path}/hub_prices/{uuid.uuid4().hex}"
        prices.join(sp.hub_curves(self.price_curves).select("pcid"), "pcid", "left_semi").write.parquet(path)
        return self.spark.read.schema(prices.schema).parquet(path)

    def apply_prices(self, delivery: DataFrame, prices: DataFrame) -> None:
        """Bring the price datasets up to date with ``delivery``; ``prices`` is
        every price observation so far, the delivery included."""
        new = (sp.hub_observations(delivery, self.price_curves).groupBy("is_rt", F.to_date("start_time").alias("date"))
               .agg(F.date_trunc("hour", F.min("start_time")).cast("timestamp_ntz").alias("first"),
                    F.date_trunc("hour", F.max("start_time")).cast("timestamp_ntz").alias("last")).collect())  # two rows a date
        da_dates, rt_dates = ({r.date for r in new if r.is_rt == is_rt} for is_rt in (False, True))
        self._replace("day_ahead_hub_prices", sp.day_ahead_hub_prices(of_dates(prices, da_dates), self.price_curves), da_dates)
        if rt_dates:
            known = self._table("real_time_hub_prices").dates()
            ends = {min(known), max(known)} if known else ()
            held = self.read("real_time_hub_prices", ends).agg(F.min("start_time").alias("first"), F.max("start_time").alias("last")).first()
            first, last = min(r.first for r in new if r.is_rt), max(r.last for r in new if r.is_rt)
            if held.first is None:
                spans = [(first, last)]
            else:  # hours between the old ends of the grid and the new ones
                spans = [(first, held.first)] * (first < held.first) + [(held.last, last)] * (last > held.last)
                first, last = min(first, held.first), max(last, held.last)
            for start, end in spans:
                rt_dates |= {start.date() + DAY * i for i in range((end.date() - start.date()).days + 1)}
            hours = (self.spark.createDataFrame([(d,) for d in sorted(rt_dates)], "date date")
                     .select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.timestamp_add(
                         "HOUR", h, F.col("date").cast("timestamp_ntz")))).alias("start_time"))
                     .where(F.col("start_time").between(*(F.lit(t.isoformat()).cast("timestamp_ntz") for t in (first, last)))))
            priced = sp.real_time_hub_hours(of_dates(prices, rt_dates), self.price_curves)
            self._replace("real_time_hub_prices", hours.join(priced, "start_time", "left"), rt_dates)
        quoted = self._table("day_ahead_hub_prices").dates()
        both = {d for d in da_dates | rt_dates if str(d) in quoted}
        self._replace("dart_spread", sp.dart_from_hourly(*(self.read(n, both).drop("date") for n in (
            "real_time_hub_prices", "day_ahead_hub_prices"))), both)

    def apply_forecasts(self, delivery: DataFrame, forecasts: DataFrame) -> None:
        """As ``apply_prices``, for the datasets of forecasts and actual output."""
        curves = {"renewable_forecast": codes.RENEWABLE_FORECAST_LABELS, "renewable_actuals": codes.RENEWABLE_ACTUAL_LABELS,
                  "temperature_forecast": codes.TEMPERATURE_LABELS}
        every = [c for labels in curves.values() for c in labels]
        new = (fd.clean_forecasts(delivery, every).join(self.forecast_curves.select("fcid"), "fcid", "left_semi")
               .groupBy(F.to_date("start_time").alias("date"))
               .agg(*[F.max(F.col("fcid").isin(list(labels))).alias(n) for n, labels in curves.items()]).collect())  # a row a date
        for name in curves:
            dates = {r.date for r in new if r[name]}
            self._replace(name, getattr(fd, name)(of_dates(forecasts, dates), self.forecast_curves), dates)

    def totals(self) -> DataFrame:
        """Per dataset and date its rows, filled number columns and their sum, to reconcile the tables with others."""
        result = None
        for name in DATASETS:
            rows = self.read(name)
            numbers = F.array_compact(F.array(*[f.name for f in rows.schema if f.dataType == T.DoubleType()]))
            part = (rows.select("date", F.size(numbers).alias("n"), F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b).alias("sum"))
                    .groupBy(F.lit(name).alias("dataset"), "date")
                    .agg(F.count("*").alias("rows"), F.sum("n").alias("filled"), F.sum("sum").alias("control_total")))
            result = part if result is None else result.unionByName(part)
        return result

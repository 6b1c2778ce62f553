"""Datasets refreshed by date, and corrected load forecasts. All observations are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from compare import compare_frames
from gridlens.functions import codes
from gridlens.plans import fundamentals as fd
from gridlens.plans import outlook
from gridlens.plans import spot as sp
from gridlens.sources.changed_dates import DATASETS, HourlyDatasets

PRICES, FORECASTS = "pcid long, start_time timestamp_ntz, value double", "fcid long, start_time timestamp_ntz, value double"


def at(day, hour=0, minute=0):
    return dt.datetime(2021, 3, day, hour, minute)


def assert_current(tables, prices, forecasts):
    for name in DATASETS:
        build = (sp, prices, tables.price_curves) if hasattr(sp, name) else (fd, forecasts, tables.forecast_curves)
        want = getattr(build[0], name)(*build[1:]).toPandas()
        assert compare_frames(tables.read(name).drop("date").toPandas(), want) is None, name


def test_tables_equal_datasets_after_each_delivery(spark, scratch):
    hub = next(iter(codes.HUBS))
    curves = spark.createDataFrame([(1, hub, 60, "DAM"), (2, hub, 15, "RTM"), (3, "ELSEWHERE", 15, "RTM")],
                                   "pcid long, settlement_point string, interval_minutes int, market_type string")
    wind, warmth = next(iter(codes.RENEWABLE_FORECAST_LABELS)), next(iter(codes.TEMPERATURE_LABELS))
    series = spark.createDataFrame([(wind, "Wind"), (warmth, None)], "fcid long, type string")
    deliveries = [
        [(1, at(5, 3), 20.0), (2, at(5, 3), 10.0), (2, at(5, 3, 15), 30.0), (2, at(6, 1), 5.0), (1, at(6, 1), float("nan"))],
        [(2, at(9, 7, 45), 8.0), (1, at(8, 2), 9.0), (1, None, 1.0)],    # a gap before it, with a day-ahead hour inside
        [(2, at(3, 22), 7.0), (2, at(5, 3), 50.0), (3, at(7, 1), 1.0)],  # before the first hour, and a late row
        [(3, at(12), 4.0), (2, at(6, 2), None)],                         # changes nothing
    ]
    tables = HourlyDatasets(spark, f"{scratch}/datasets", curves, series)
    prices, forecasts = [], []
    for number, rows in enumerate(deliveries):
        late = [(wind, at(5 + number % 2, 4), 100.0 + number), (warmth, at(5, number), 60.0), (999, at(20), 1.0)]
        prices, forecasts = prices + rows, forecasts + late
        every = spark.createDataFrame(prices, PRICES), spark.createDataFrame(forecasts, FORECASTS)
        before = tables._table("real_time_hub_prices")._state()[1]["dates"]
        tables.apply_prices(spark.createDataFrame(rows, PRICES), every[0])
        tables.apply_forecasts(spark.createDataFrame(late, FORECASTS), every[1])
        assert_current(tables, *every)
        after = tables._table("real_time_hub_prices")._state()[1]["dates"]
        kept = {d for d in before if after[d] == before[d]}
        assert kept == [set(), {"2021-03-05"}, {f"2021-03-0{d}" for d in (6, 7, 8, 9)}, set(before)][number]
    tables.apply_prices(spark.createDataFrame(deliveries[2], PRICES), every[0])  # delivered again
    assert_current(tables, *every)
    totals = {(r.dataset, r.date): (r.rows, r.filled, r.control_total) for r in tables.totals().collect()}
    assert totals["day_ahead_hub_prices", dt.date(2021, 3, 8)] == (1, 1, 9.0)
    assert totals["real_time_hub_prices", dt.date(2021, 3, 7)] == (24, 0, 0.0)


def test_deliveries_pass_over_hub_prices_only(spark, scratch):
    """Prices of other points, by far the most, are left behind once."""
    hub = next(iter(codes.HUBS))
    curves = spark.createDataFrame([(1, hub, 60, "DAM"), (2, hub, 15, "RTM"), (3, "ELSEWHERE", 15, "RTM"), (4, hub, 15, "DAM")],
                                   "pcid long, settlement_point string, interval_minutes int, market_type string")
    rows = [(1, at(5, 3), 20.0), (1, at(5, 3), 20.0), (2, at(5, 3), 10.0), (2, at(6, 1), None)]
    every = spark.createDataFrame(rows + [(p, at(5, h), 1.0) for p in (3, 4, 9) for h in range(24)], PRICES)
    tables = HourlyDatasets(spark, f"{scratch}/datasets", curves, spark.createDataFrame([], "fcid long, type string"))
    used = tables.hub_prices(every)
    assert sorted(map(str, used.collect())) == sorted(map(str, spark.createDataFrame(rows, PRICES).collect()))
    tables.apply_prices(used, used)
    for name in ("day_ahead_hub_prices", "real_time_hub_prices", "dart_spread"):
        assert compare_frames(tables.read(name).drop("date").toPandas(), getattr(sp, name)(every, curves).toPandas()) is None, name


def made_up_loads(days=120, zones=3):
    rng = np.random.default_rng(5)
    day = np.repeat(np.arange(days), 24)
    system = 1 + 0.2 * np.sin(np.arange(len(day)) / 24 * 2 * np.pi) + 0.1 * rng.standard_normal(len(day))
    size = np.array([100.0, 50, 400])[:zones]
    actual = system[:, None] * size
    return day, actual * (1 + 0.03 * rng.standard_normal(actual.shape)), actual


def test_correction_uses_all_zones_and_only_earlier_loads():
    day, forecasts, actual = made_up_loads()
    published = np.abs(forecasts - actual)[:, 0]  # before some forecasts are spoiled
    forecasts[::17, 1] = np.nan
    forecasts[5::97, 0] *= 50
    load = actual[:, 0].copy()
    load[3::101] = 1e6
    load[::13] = np.nan
    got = outlook.correct_loads(day, forecasts, 0, load)
    assert np.isnan(got[day < 30]).all() and np.isfinite(got[day >= 30]).all()
    late = day >= 60
    assert np.abs(got - actual[:, 0])[late].mean() < 0.8 * published[late].mean()
    changed = np.where(day >= 80, 7.0, load)
    assert np.array_equal(outlook.correct_loads(day, forecasts, 0, changed)[day <= 80], got[day <= 80], equal_nan=True)


def test_forecasts_that_cannot_be_bettered_stay():
    day, forecasts, actual = made_up_loads()
    got = outlook.correct_loads(day, actual, 0, actual[:, 0])
    assert np.array_equal(got[day >= 30], actual[day >= 30, 0])


def test_correction_rows(spark):
    a, f = ({v: k for k, v in labels.items()} for labels in (codes.LOAD_ACTUAL_LABELS, codes.LOAD_FORECAST_LABELS))
    random.seed(2)
    rows = [(f["north"], at(1) + dt.timedelta(days=d), 100.0 + random.random()) for d in range(33)] + \
           [(a["north"], at(1) + dt.timedelta(days=d), 101.0) for d in range(32)]
    got = outlook.load_forecast_correction(spark.createDataFrame(rows, FORECASTS)).orderBy("start_time").collect()
    assert [(r.start_time, r.zone, r.actual) for r in got] == [
        (at(31), "north", 101.0), (dt.datetime(2021, 4, 1), "north", 101.0), (dt.datetime(2021, 4, 2), "north", None)]
    assert outlook.load_forecast_correction(spark.createDataFrame([], FORECASTS)).count() == 0

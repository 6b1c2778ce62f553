"""Hand-computed cases for the order- and bucket-sensitive rules.

All rows here are made up for the tests and describe no real market."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from gridlens.operators import timeseries as ts
from gridlens.operators.stats import pairwise_correlation
from gridlens.plans import forwards as fw
from gridlens.plans import fundamentals as fd
from gridlens.plans import spot as sp
from gridlens.plans import studies as st
from gridlens.sources.tables import SCHEMAS

D, TS = dt.date, dt.datetime

CURVES = [(1, "HB_NORTH", 60, "DAM"), (2, "HB_NORTH", 15, "RTM"), (3, "HB_NORTH ", 15, "RTM"),
          (4, "hb_north", 60, "DAM"), (5, "HB_PAN", 15, "RTM"), (6, "LZ_NORTH", 15, "RTM"),
          (7, "HB_WEST", 15, "DAM")]


def curves(spark):
    return spark.createDataFrame(CURVES, SCHEMAS["price_curves"])


def obs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["price_obs"])


def test_real_time_is_a_mean_of_interval_means(spark):
    rows = [(2, TS(2023, 1, 1, 0, 0), 10.0), (2, TS(2023, 1, 1, 0, 0), 30.0),
            (2, TS(2023, 1, 1, 0, 15), 50.0), (2, TS(2023, 1, 1, 0, 30), float("nan")),
            (2, None, 99.0), (99, TS(2023, 1, 1, 0, 0), 1000.0)]
    out = sp.real_time_hub_prices(obs(spark, rows), curves(spark)).collect()
    assert [(r.start_time, r.north_rt) for r in out] == [(TS(2023, 1, 1), 35.0)]


def test_real_time_gap_keeps_day_ahead_hour_with_null_spread(spark):
    rows = [(2, TS(2023, 1, 1, 0), 10.0), (2, TS(2023, 1, 1, 2), 12.0)]
    rows += [(1, TS(2023, 1, 1, h), 20.0 + h) for h in range(4)]
    out = sp.dart_spread(obs(spark, rows), curves(spark)).orderBy("start_time").collect()
    assert [r.start_time.hour for r in out] == [0, 1, 2]
    assert [r.north_dart for r in out] == [10.0, None, 10.0]


def test_grid_ends_come_from_every_hub_like_point(spark):
    rows = [(2, TS(2023, 1, 1, 1), 10.0), (5, TS(2023, 1, 1, 3), 7.0),
            (3, TS(2023, 1, 1, 0), 9.0), (6, TS(2023, 1, 1, 5), 1.0)]
    out = sp.real_time_hub_prices(obs(spark, rows), curves(spark)).orderBy("start_time").collect()
    assert [r.start_time.hour for r in out] == [0, 1, 2, 3]
    assert [r.north_rt for r in out] == [None, 10.0, None, None]


def test_day_ahead_pattern_and_exact_hub_names(spark):
    rows = [(1, TS(2023, 1, 1, 0), 10.0), (4, TS(2023, 1, 1, 1), 20.0),
            (7, TS(2023, 1, 1, 2), 5.0)]
    out = sp.day_ahead_hub_prices(obs(spark, rows), curves(spark)).collect()
    assert [(r.start_time.hour, r.north_da) for r in out] == [(0, 10.0)]


def test_on_peak_bounds_and_day_grid(spark):
    schema = T.StructType([T.StructField("start_time", T.TimestampNTZType())] +
                          [T.StructField(f"north_{s}", T.DoubleType()) for s in ("rt", "da", "dart")])
    rows = [(TS(2023, 1, 1, h), 1.0 * h, 2.0 * h, 1.0 * h) for h in (5, 6, 21, 22)]
    rows += [(TS(2023, 1, 3, 6), None, 4.0, None)]
    out = sp.on_peak_daily_dart(spark.createDataFrame(rows, schema)).orderBy("start_time").collect()
    assert [r.start_time for r in out] == [TS(2023, 1, 1), TS(2023, 1, 2), TS(2023, 1, 3)]
    assert out[0].north_rt == 13.5 and out[0].hour == 14.5
    assert out[1].north_da is None and out[1].hour is None
    assert out[2].north_rt is None and out[2].north_da == 4.0


def test_shared_label_pools_and_case_clash_columns(spark):
    rows = [(9, TS(2023, 1, 1), 100.0), (16, TS(2023, 1, 1), 20.0), (119, TS(2023, 1, 1), 90.0),
            (113, TS(2023, 1, 1), 5.0)]
    fobs = spark.createDataFrame(rows, SCHEMAS["forecast_obs"])
    err = fd.load_forecast_error(fobs).collect()[0]
    assert err.north_forc == 60.0 and err.north_diff == 30.0
    actual = fd.load_actuals(fobs).collect()[0]
    assert actual.wz_north == 5.0 and actual.north == 90.0


def test_outage_hour_ending_and_null_total(spark):
    row = (D(2023, 1, 1), 24) + (None,) + (1.0,) * 11
    out = fd.outage_totals(spark.createDataFrame([row], SCHEMAS["outages"])).collect()[0]
    assert out.start_time == TS(2023, 1, 1, 23)
    assert out.tot_resource_cap_out is None and out.tot_renew_resource_cap_out == 4.0


def _curve(spark, rows):
    schema = T.StructType([T.StructField("trade_date", T.DateType()),
                           T.StructField("strip", T.DateType()),
                           T.StructField("settlement_price", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def test_nearby_strips_and_missing_third(spark):
    d = D(2022, 12, 30)
    full = _curve(spark, [(d, D(2023, 1, 1), 3.0), (d, D(2023, 2, 1), 4.0), (d, D(2023, 3, 1), 5.0),
                          (D(2022, 11, 1), D(2022, 12, 1), 1.0), (D(2022, 11, 1), D(2023, 1, 1), 2.0)])
    out = fw.gas_nearby_contracts(full).collect()
    assert len(out) == 1
    assert (out[0].strip_date, out[0].strip_date_2, out[0].strip_date_3) == (
        D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1))


def test_registry_duplicate_multiplies_rows(spark):
    codes = [(1, "hub", "Henry"), (1, "commodity", "Natural Gas"), (1, "contract", "HLD"),
             (1, "contract_type", "Monthly Futures"), (1, "exchange", "EXCH_B"),
             (1, "product", "NG LD1 Futures")]
    fwd = [(c, D(2023, 1 + n, 1), D(2022, 12, 28), 1, 1, 1, 1, 1, 1)
           for c, n in ((10, 0), (11, 1), (12, 2))]
    prices = [(c, D(2022, 12, 20), 3.0 + c) for c in (10, 11, 12)]
    imports = [("Natural Gas", "HLD", "EXCH_B"), ("Natural Gas", "HLD", "EXCH_B"),
               ("natural gas", "HLD", "EXCH_B"), ("Natural Gas", "HLD", None)]
    curve = fw.forward_curve(spark.createDataFrame(prices, SCHEMAS["forward_prices"]),
                             spark.createDataFrame(fwd, SCHEMAS["forwards"]),
                             spark.createDataFrame(codes, SCHEMAS["forward_codes"]),
                             spark.createDataFrame(imports, SCHEMAS["imports"]))
    gas = fw.gas_forward_curve(curve)
    assert gas.count() == 6
    assert fw.gas_nearby_contracts(gas).count() == 8


def _power(spark, rows):
    schema = T.StructType([T.StructField("contract", T.StringType()),
                           T.StructField("trade_date", T.DateType()),
                           T.StructField("strip", T.DateType()),
                           T.StructField("settlement_price", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def test_weekend_leg_ignores_lead(spark):
    sat = D(2023, 2, 11)
    power = _power(spark, [("NED", D(2023, 2, 7), sat, 40.0), ("NED", D(2023, 2, 1), sat, 41.0),
                           ("END", D(2023, 2, 10), D(2023, 2, 10), 50.0),
                           ("END", D(2023, 2, 3), D(2023, 2, 10), 45.0)])
    out = fw.fixed_lead_price(power, tdelta=-7, as_of="2023-03-01").orderBy("trade_date").collect()
    assert [(r.trade_date, r.quote_trade_date, r.settlement_price, r.day) for r in out] == [
        (D(2023, 2, 10), D(2023, 2, 3), 45.0, None), (sat, D(2023, 2, 7), 40.0, "Saturday")]


def test_basis_legs(spark):
    d = D(2023, 3, 15)
    power = _power(spark, [("END", d - dt.timedelta(14), d, 50.0),
                           ("END", d - dt.timedelta(7), d, 45.0), ("END", d, d, 40.0)])
    schema = T.StructType([T.StructField("start_time", T.TimestampNTZType()),
                           T.StructField("north_da", T.DoubleType())])
    op = spark.createDataFrame([(TS(2023, 3, 15), 38.0)], schema)
    r = st.forward_basis(power, op).collect()[0]
    assert (r.basis, r.basis_2_1, r.basis_da) == (10.0, 5.0, 12.0)


def test_week_label_is_sunday(spark):
    df = spark.createDataFrame([(D(2023, 1, 29),), (D(2023, 1, 30),)], "d date")
    out = [r.w for r in df.select(ts.bucket_start("d", "week").alias("w")).collect()]
    assert out == [D(2023, 1, 29), D(2023, 2, 5)]


def test_empty_month_mean_null_sum_zero(spark):
    df = spark.createDataFrame([(D(2023, 1, 10), 1.0), (D(2023, 3, 10), 3.0)], "d date, v double")
    means = ts.resample_mean(df, [], "d", "month", ["v"], "m").orderBy("m").collect()
    sums = ts.resample_sum(df, [], "d", "month", ["v"], "m").orderBy("m").collect()
    assert [r.v for r in means] == [1.0, None, 3.0]
    assert [r.v for r in sums] == [1.0, 0.0, 3.0]
    assert [r.m for r in means] == [D(2023, 1, 31), D(2023, 2, 28), D(2023, 3, 31)]


def test_rolling_warm_up_and_running_sum(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 17)], "t int, v double")
    out = [r.m for r in df.select(ts.rolling_mean("v", [], "t", 15).alias("m")).orderBy("t").collect()]
    assert out[:14] == [None] * 14 and out[14:] == [8.0, 9.0]
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 2.0)], "t int, v double")
    out = [r.c for r in df.select("t", ts.running_sum("v", [], "t").alias("c")).orderBy("t").collect()]
    assert out == [1.0, None, 3.0]


def test_seasonal_norm_first_output_day(spark):
    reports = [(D(y, 1, 31), v) for y, v in zip(range(2014, 2019), (10.0, 20.0, 30.0, 40.0, 50.0))]
    reports += [(D(y, m, 15), 1.0) for y in range(2014, 2019) for m in range(2, 13)]
    reports += [(D(2019, 1, 31), 60.0)]
    storage = spark.createDataFrame(reports, SCHEMAS["gas_storage"])
    out = st.storage_seasonal_norm(storage).orderBy("date").collect()
    assert out[0].date == D(2018, 1, 31) and out[0].sma5yr == 30.0
    assert out[0].monthly_inventory == 50.0
    assert out[-1].date == D(2019, 1, 31) and out[-1].sma5yr == 40.0


def test_correlation_skips_missing_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0), (4.0, None, 5.0)],
                               "a double, b double, c double")
    out = {(r.col_a, r.col_b): (r.corr, r.n) for r in pairwise_correlation(df, ["a", "b", "c"]).collect()}
    assert len(out) == 9
    assert out[("a", "b")][0] == pytest.approx(0.993399, abs=1e-6) and out[("a", "b")][1] == 3
    assert out[("b", "a")] == out[("a", "b")]
    assert out[("a", "c")][0] is None and out[("c", "c")][0] is None
    assert out[("a", "a")] == (1.0, 4)


def test_sign_runs(spark):
    schema = T.StructType([T.StructField("start_time", T.TimestampNTZType()),
                           T.StructField("north_dart", T.DoubleType())])
    vals = [1.0, 2.0, None, 3.0, -1.0, -2.0, 0.0, -3.0]
    rows = [(TS(2023, 1, 1, h), v) for h, v in enumerate(vals)]
    out = sp.dart_sign_persistence(spark.createDataFrame(rows, schema)).orderBy("run_start").collect()
    assert [(r.sign, r.hours, r.total_dart) for r in out] == [
        ("positive", 2, 3.0), ("positive", 1, 3.0), ("negative", 2, -3.0), ("negative", 1, -3.0)]


def test_fill_gaps_matches_pandas(spark):
    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(3)
    hours = sorted(set(rng.integers(0, 200, 60).tolist()))
    pdf = pd.DataFrame({"k": 1, "t": [pd.Timestamp("2023-03-11") + pd.Timedelta(hours=h) for h in hours],
                        "v": rng.normal(size=len(hours))})
    df = spark.createDataFrame(pdf, "k int, t timestamp_ntz, v double")
    got = ts.fill_gaps(df, ["k"], "t", "hour").toPandas().sort_values("t").reset_index(drop=True)
    want = pdf.set_index("t")[["v"]].resample("h").mean().reset_index()
    assert list(got["t"]) == list(want["t"])
    assert np.allclose(got["v"].to_numpy(), want["v"].to_numpy(), equal_nan=True)

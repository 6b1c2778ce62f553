"""Data checks, lead-time reports and the price forecast on hand-computed rows.

All prices, forecasts and feeds in these tests are made up for them.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from gridlens.plans import fundamentals as fd
from gridlens.plans import outlook, spot, studies

TS, DAY = dt.datetime, dt.date


def test_reconciliation_keeps_prices_of_one_source(spark):
    feed = spark.createDataFrame([("HB_North", DAY(2021, 1, 1), 1, 10.0), ("HB_West", DAY(2021, 1, 1), 24, 5.0),
                                  ("HB_West", DAY(2021, 1, 2), 1, None)], "curve_key string, date date, hour int, settlement double")
    rt = spark.createDataFrame([(TS(2021, 1, 1), 8.0, None, None, 3.0), (TS(2020, 12, 31, 23), 1.0, 1.0, 1.0, 1.0)],
                               "start_time timestamp_ntz, north_rt double, west_rt double, south_rt double, houston_rt double")
    got = {tuple(r) for r in spot.hub_price_reconciliation(feed, rt).collect()}
    assert got == {("HB_NORTH", TS(2021, 1, 1), 10.0, 8.0, 2.0, "both"), ("HB_WEST", TS(2021, 1, 1, 23), 5.0, None, None, "feed only"),
                   ("HB_HOUSTON", TS(2021, 1, 1), None, 3.0, None, "warehouse only")}


def test_forward_premium_averages_repeated_quotes(spark):
    power = spark.createDataFrame(
        [("END", DAY(2021, 3, 5), DAY(2021, 3, 1), p) for p in (30.0, 50.0, None)] +
        [("END", DAY(2021, 3, 8), DAY(2021, 3, 4), 20.0), ("END", DAY(2021, 3, 5), DAY(2021, 3, 6), 1.0), ("XPC", DAY(2021, 3, 5), DAY(2021, 3, 1), 1.0)],
        "contract string, strip date, trade_date date, settlement_price double")
    spot_days = spark.createDataFrame([(TS(2021, 3, 5), 25.0), (TS(2021, 3, 8), 20.0)], "start_time timestamp_ntz, north_da double")
    assert [tuple(r) for r in studies.forward_premium_by_lead(power, spot_days).collect()] == [("END", 4, 2, 7.5, 0.5, 0.0)]


def test_wind_error_counts_a_publication_once(spark):
    at, d = TS(2021, 3, 5, 12), Decimal
    rows = [("ws2hb", at, None, d(100)), ("fw3so", at, TS(2021, 3, 4, 10, 30), d(110)), ("fw3so", at, TS(2021, 3, 4, 10, 30), d(110)),
            ("fw3so", at, TS(2021, 3, 4, 11), d(80)), ("fw3so", at, TS(2021, 3, 5, 13), d(0)), ("fw6nr", at, at, d(1)), ("fw3so", at, None, d(1))]
    feed = spark.createDataFrame(rows, "curve_key string, reference_date timestamp_ntz, publish_time timestamp_ntz, value decimal(36,10)")
    got, = fd.wind_forecast_error_by_lead(feed).collect()
    assert tuple(got)[:5] == ("south", 25, 2, -5.0, 15.0) and got.rmse == pytest.approx(250 ** 0.5)


def test_price_forecast_learns_from_earlier_days_only(spark):
    rng = np.random.default_rng(4)
    load = 40000 + 8000 * rng.random(90)
    price = (load - 38000) / 200 + rng.normal(0, 1, 90)
    times = [TS(2021, 1, 1, 12) + dt.timedelta(i) for i in range(90)]

    def forecast(prices_):
        return {r.date: r for r in outlook.north_price_forecast(
            spark.createDataFrame([(t, float(p)) for t, p in zip(times, prices_)], "start_time timestamp_ntz, north_da double"),
            spark.createDataFrame([(t, float(v)) for t, v in zip(times, load)] + [(TS(2021, 4, 1), 41000.0)], "start_time timestamp_ntz, system double"),
            spark.createDataFrame([], "start_time timestamp_ntz, coast double"),
            spark.createDataFrame([], "start_time timestamp_ntz, type string, west double")).collect()}

    got, changed = forecast(price), forecast(np.concatenate([price[:60], price[60:] * 9]))
    assert sorted(got) == [t.date() for t in times[30:]] + [DAY(2021, 4, 1)]
    assert all(got[t.date()].predicted_da == changed[t.date()].predicted_da for t in times[30:61])
    errors = [abs(got[t.date()].predicted_da - p) for t, p in zip(times[30:], price[30:])]
    usual = [abs(np.median(price[:i]) - price[i]) for i in range(30, 90)]
    assert np.mean(errors) < 0.3 * np.mean(usual) and got[DAY(2021, 4, 1)].actual_da is None

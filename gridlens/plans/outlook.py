"""Forecasts learned from earlier days: the on-peak day-ahead price and corrected load."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import calendar as cal
from gridlens.functions import codes
from gridlens.operators import timeseries as ts
from gridlens.plans.fundamentals import labelled_loads

#: Priced days that a model learns from, and the fewest that it needs.
HISTORY, LEAST = 365, 30


def fit_and_predict(past: np.ndarray, prices: np.ndarray, today: np.ndarray, turns: int = 8) -> float:
    """Price for the features ``today`` by regression on absolute errors.

    Spikes weigh no more than other days. A feature without a value counts as
    its usual one, and the answer stays within the prices seen.
    """
    middle = np.median(prices)
    rows = np.vstack([past, today])
    known = np.isfinite(rows)
    count = np.maximum(known[:-1].sum(0), 1)
    mean = np.where(known[:-1], past, 0).sum(0) / count
    spread = np.sqrt((np.where(known[:-1], past - mean, 0) ** 2).sum(0) / count)
    x = np.where(known & (spread > 0), (rows - mean) / np.where(spread > 0, spread, 1), 0).clip(-4, 4)
    x = np.hstack([x, np.ones((len(x), 1))])
    scale = max(np.median(np.abs(prices - middle)), 1e-6)
    target, beta = (prices - middle) / scale, np.zeros(x.shape[1])
    for _ in range(turns):
        weight = 1 / np.maximum(np.abs(target - x[:-1] @ beta), 0.05)
        beta = np.linalg.solve((x[:-1].T * weight) @ x[:-1] + 2 * np.eye(len(beta)), (x[:-1].T * weight) @ target)
    return float(np.clip(middle + scale * (x[-1] @ beta), prices.min(), prices.max()))


def north_price_forecast(da: DataFrame, load: DataFrame, temperature: DataFrame, renewables: DataFrame) -> DataFrame:
    """Each day's north on-peak day-ahead price as forecast from that day's
    load, temperature, wind and solar forecasts, beside the actual one.

    Every day has a model of its own, learned from the ``HISTORY`` priced days
    before it and the recent price level; later prices play no part. Days need
    a system load forecast and ``LEAST`` earlier days with one and a price.
    The windows see one row per calendar day.
    """
    def daily(rows: DataFrame, **columns) -> DataFrame:
        return rows.groupBy(F.to_date("start_time").alias("date")).agg(*[c.alias(n) for n, c in columns.items()])

    total = lambda df, kind: F.avg(F.when(F.col("type").startswith(kind), sum(
        F.coalesce(F.col(c), F.lit(0.0)) for c in df.columns if c not in ("start_time", "type"))))
    mean = sum(F.coalesce(F.avg(c), F.lit(0.0)) for c in temperature.columns if c != "start_time")
    held = sum(F.avg(c).isNotNull().cast("int") for c in temperature.columns if c != "start_time")
    price = daily(da.where(cal.is_on_peak("start_time")), price=F.avg("north_da"))
    days = (daily(load, load=F.avg("system"), peak=F.max("system")).where(F.col("load").isNotNull())
            .join(daily(temperature, warmth=mean / F.nullif(held, F.lit(0))), "date", "left")
            .join(daily(renewables, wind=total(renewables, "Wind"), solar=total(renewables, "Solar")), "date", "left")
            .join(price, "date", "left"))
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    lately = Window.orderBy("seen").rangeBetween(-7, -1)
    past = Window.orderBy("seen").rangeBetween(-HISTORY, -1)
    values = [F.coalesce(c.cast("double"), F.lit(float("nan"))) for c in (
        F.col("load"), F.col("peak"), F.col("warmth"), F.col("warmth") * F.col("warmth"), F.col("wind"), F.col("solar"),
        F.col("load") - F.col("wind") - F.col("solar"), F.col("level"), F.dayofweek("date").isin(1, 7))]
    rows = (days.withColumn("seen", F.count("price").over(earlier))
            .withColumn("level", F.percentile("price", 0.5).over(lately))
            .withColumn("features", F.array(*values))
            .withColumn("past", F.flatten(F.collect_list(F.when(
                F.col("price").isNotNull(), F.concat("features", F.array("price")))).over(past)))
            .where(F.col("seen") >= LEAST))

    @F.pandas_udf("double")
    def predict(features: pd.Series, past: pd.Series) -> pd.Series:
        def one(today, before):
            before = np.asarray(before).reshape(-1, len(today) + 1)
            return fit_and_predict(before[:, :-1], before[:, -1], np.asarray(today))
        return pd.Series([one(t, b) for t, b in zip(features, past)], dtype=float)

    return rows.repartition("date").select("date", predict("features", "past").alias("predicted_da"), F.col("price").alias("actual_da"))


def correct_loads(days: np.ndarray, forecasts: np.ndarray, own: int, actual: np.ndarray, least: int = LEAST) -> np.ndarray:
    """Better values for the forecasts in column ``own``, from rows sorted by day.

    Every day has a linear model of the actual load on all columns, learned
    from earlier days. Forecasts count relative to their usual level; one that
    is missing or far from the others of its hour counts as these do. Actual
    loads that the model missed by far weigh less. While the model hasn't
    clearly beaten the published forecast on earlier days, that one stays.
    Rows with fewer than ``least`` earlier days with both values are NaN.
    """
    out = np.full(len(days), np.nan)
    known = np.isfinite(actual) & np.isfinite(forecasts[:, own])
    judged = np.unique(days[known])
    if len(judged) < least:
        return out
    warm = forecasts[days <= judged[least - 1]]
    usual = np.array([np.median(c[np.isfinite(c)]) if np.isfinite(c).any() else np.nan for c in warm.T])
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(np.isfinite(forecasts / usual), forecasts / usual, np.nan)
        load = actual / usual[own]
    level = np.nanmedian(np.hstack([ratio, np.ones((len(days), 1))]), axis=1)[:, None]  # the usual level, 1, outvotes a lone outlier
    x = np.hstack([np.where(np.abs(ratio - level) <= 0.3 * np.abs(level), ratio, level), np.ones((len(days), 1))])
    width = x.shape[1]
    squares, products = 1e-3 * np.eye(width), np.full(width, 1e-3 / (width - 1))  # at first all columns count alike
    gain = gain_squares = seen = 0.0
    starts = np.flatnonzero(np.r_[True, days[1:] != days[:-1]])
    for start, end in zip(starts, np.r_[starts[1:], len(days)]):
        rows, learned = slice(start, end), np.searchsorted(judged, days[start])
        model = x[rows] @ np.linalg.solve(squares, products)
        if learned >= least:
            better = gain > 3 * np.sqrt(gain_squares) and np.isfinite(model).all()
            out[rows] = model * usual[own] if better else forecasts[rows, own]
        new = known[rows] & np.isfinite(load[rows])
        if new.any():
            xs, ys = x[rows][new], load[rows][new]
            miss = np.abs(ys - model[new])
            weight = np.minimum(1, 0.05 / np.maximum(miss, 1e-9)) ** 2
            squares += (xs.T * weight) @ xs
            products += (xs.T * weight) @ ys
            if seen >= 5 * width:
                won = np.abs(ys - ratio[rows, own][new]) - miss
                gain, gain_squares = gain + won.sum(), gain_squares + (won ** 2).sum()
            seen += new.sum()
    return np.where(np.isfinite(forecasts[:, own]), out, np.nan)


def load_forecast_correction(forecast_obs: DataFrame, pairs=codes.LOAD_ERROR_PAIRS) -> DataFrame:
    """Published load forecasts per zone and hour beside corrected and actual ones.

    The zones' forecasts err apart while their loads move together, so all of
    them tell something about each zone (see ``correct_loads``). Actual loads
    of the same day or later play no part. A zone is one group with a row per
    hour of the calendar, however many observations there are.
    """
    needed = [f"a_{a}" for _, a, _ in pairs] + [f"f_{f}" for _, _, f in pairs]
    wide = ts.pivot_mean(labelled_loads(forecast_obs), ["start_time"], "label", "value", needed)
    zones = F.array(*[F.struct(F.lit(i).alias("own"), F.lit(z).alias("zone"), F.col(f"f_{f}").alias("forecast"),
                               F.col(f"a_{a}").alias("actual")) for i, (z, a, f) in enumerate(pairs)])
    rows = wide.select("start_time", F.array(*[f"f_{f}" for _, _, f in pairs]).alias("forecasts"), F.inline(zones))

    def correct(zone: pd.DataFrame) -> pd.DataFrame:
        zone = zone.sort_values("start_time", ignore_index=True)
        forecasts = np.array([[np.nan if v is None else v for v in row] for row in zone["forecasts"]], float)
        days = zone["start_time"].to_numpy().astype("datetime64[D]").astype(int)
        zone["corrected"] = correct_loads(days, forecasts, int(zone["own"].iloc[0]), zone["actual"].to_numpy(float))
        return zone.loc[zone["corrected"].notna(), ["start_time", "zone", "forecast", "corrected", "actual"]]

    return (rows.where(F.col("forecast").isNotNull()).groupBy("zone")
            .applyInPandas(correct, "start_time timestamp_ntz, zone string, forecast double, corrected double, actual double"))

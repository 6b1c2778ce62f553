"""Fundamentals: load, temperature, wind and solar, outages and vendor feeds.

Forecast and actual series share one long observation table keyed by curve
id; each dataset selects its curves, relabels them and pivots to one column
per label with explicit label lists.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import calendar as cal
from gridlens.functions import codes
from gridlens.operators import timeseries as ts
from gridlens.sources.tables import decimals_to_double, nan_to_null


def clean_forecasts(forecast_obs: DataFrame, fcids: Sequence[int]) -> DataFrame:
    """Observations of the given curves with a time and a real value."""
    return (forecast_obs.where(F.col("fcid").isin(list(fcids)))
            .select("fcid", "start_time", nan_to_null("value").alias("value"))
            .where(F.col("start_time").isNotNull() & F.col("value").isNotNull()))


def _labelled(forecast_obs: DataFrame, labels: Mapping[int, str]) -> DataFrame:
    rows = clean_forecasts(forecast_obs, list(labels))
    return rows.withColumn("label", ts.recode("fcid", labels))


def _with_type(rows: DataFrame, forecast_curves: DataFrame) -> DataFrame:
    """Attach each curve's series type; unknown curves and null types drop."""
    curves = forecast_curves.where(F.col("type").isNotNull()).select("fcid", "type")
    return rows.join(curves, "fcid")


def wide_by_label(forecast_obs: DataFrame, labels: Mapping[int, str]) -> DataFrame:
    """One row per start time, one column per label: the mean of all values
    carrying that label (curves sharing a label are pooled)."""
    return ts.pivot_mean(_labelled(forecast_obs, labels), ["start_time"], "label", "value",
                         labels.values())


def load_actuals(forecast_obs: DataFrame,
                 labels: Mapping[int, str] = codes.LOAD_ACTUAL_LABELS) -> DataFrame:
    """Wide hourly actual load by weather zone (``wz_`` columns) and load zone."""
    return wide_by_label(forecast_obs, labels)


def load_forecasts(forecast_obs: DataFrame,
                   labels: Mapping[int, str] = codes.LOAD_FORECAST_LABELS) -> DataFrame:
    """Wide hourly load forecasts by zone; curves sharing a label are pooled."""
    return wide_by_label(forecast_obs, labels)


def labelled_loads(forecast_obs: DataFrame,
                   actual_labels: Mapping[int, str] = codes.LOAD_ACTUAL_LABELS,
                   forecast_labels: Mapping[int, str] = codes.LOAD_FORECAST_LABELS) -> DataFrame:
    """Clean load observations; labels begin with ``a_`` for actual load and ``f_`` for forecasts."""
    labels = {k: f"a_{v}" for k, v in actual_labels.items()} | {k: f"f_{v}" for k, v in forecast_labels.items()}
    return _labelled(forecast_obs, labels).select("start_time", "label", "value")


def load_error_by_hour(loads: DataFrame, pairs=codes.LOAD_ERROR_PAIRS) -> DataFrame:
    """Mean actual load, forecast and their difference per hour that has both, from ``labelled_loads``."""
    needed = [f"a_{a}" for _, a, _ in pairs] + [f"f_{f}" for _, _, f in pairs]
    wide = loads.groupBy("start_time").agg(
        *[F.avg(F.when(F.col("label") == c, F.col("value"))).alias(c)
          for c in dict.fromkeys(needed)],
        F.max(F.col("label").startswith("a_")).alias("has_actual"),
        F.max(F.col("label").startswith("f_")).alias("has_forecast"))
    out = [F.col("start_time")]
    for zone, a, f in pairs:
        out += [F.col(f"a_{a}").alias(f"{zone}_actual"), F.col(f"f_{f}").alias(f"{zone}_forc"),
                (F.col(f"a_{a}") - F.col(f"f_{f}")).alias(f"{zone}_diff")]
    return wide.where(F.col("has_actual") & F.col("has_forecast")).select(*out)


def load_forecast_error(forecast_obs: DataFrame) -> DataFrame:
    """Hourly actual, forecast and actual-minus-forecast load per zone, for
    hours present in both the actual and the forecast tables.

    Equal to joining the two wide tables on start time, computed with one
    scan and one aggregate: the actual and forecast labels are tagged
    apart and the hour is kept only if both sides have a value.
    """
    return load_error_by_hour(labelled_loads(forecast_obs))


def load_error_from_wide(actuals: DataFrame, forecasts: DataFrame,
                         pairs=codes.LOAD_ERROR_PAIRS) -> DataFrame:
    """The forecast error from already built wide actual and forecast tables:
    their inner join on start time with actual minus forecast per zone."""
    a = actuals.select("start_time", *[F.col(c).alias(f"a_{c}") for c in dict.fromkeys(
        p[1] for p in pairs)])
    f = forecasts.select("start_time", *[F.col(c).alias(f"f_{c}") for c in dict.fromkeys(
        p[2] for p in pairs)])
    out = [F.col("start_time")]
    for zone, ac, fc in pairs:
        out += [F.col(f"a_{ac}").alias(f"{zone}_actual"), F.col(f"f_{fc}").alias(f"{zone}_forc"),
                (F.col(f"a_{ac}") - F.col(f"f_{fc}")).alias(f"{zone}_diff")]
    return a.join(f, "start_time").select(*out)


def load_forecast_error_monthly(error: DataFrame, zones: Sequence[str] | None = None) -> DataFrame:
    """Monthly bias (mean error) and mean absolute error of the load forecast
    per zone, over the hours where the error is known."""
    zones = zones or [z for z, _, _ in codes.LOAD_ERROR_PAIRS]
    stacked = error.select(
        "start_time",
        F.inline(F.array(*[F.struct(F.lit(z).alias("zone"), F.col(f"{z}_diff").alias("diff"))
                           for z in zones])))
    return (stacked.where(F.col("diff").isNotNull())
            .groupBy("zone", cal.month_end("start_time").alias("month_end"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("diff").alias("bias"),
                 F.avg(F.abs("diff")).alias("mae")))


def renewable_forecast(forecast_obs: DataFrame, forecast_curves: DataFrame,
                       labels: Mapping[int, str] = codes.RENEWABLE_FORECAST_LABELS) -> DataFrame:
    """Hourly wind and solar forecasts by region, per hour and series type."""
    rows = _with_type(_labelled(forecast_obs, labels), forecast_curves)
    return ts.pivot_mean(rows, ["start_time", "type"], "label", "value", sorted(set(labels.values())))


def renewable_actuals(forecast_obs: DataFrame, forecast_curves: DataFrame,
                      labels: Mapping[int, str] = codes.RENEWABLE_ACTUAL_LABELS) -> DataFrame:
    """Hourly actual wind and solar output by region, per hour and series type."""
    rows = _with_type(_labelled(forecast_obs, labels), forecast_curves)
    return ts.pivot_mean(rows, ["start_time", "type"], "label", "value", sorted(set(labels.values())))


def temperature_forecast(forecast_obs: DataFrame, forecast_curves: DataFrame,
                         labels: Mapping[int, str] = codes.TEMPERATURE_LABELS) -> DataFrame:
    """Wide hourly temperature forecasts of the weather zones; only curves
    registered in the curve table count, whatever their type."""
    rows = _labelled(forecast_obs, labels).join(
        forecast_curves.select("fcid"), "fcid", "left_semi")
    return ts.pivot_mean(rows, ["start_time"], "label", "value", labels.values())


def renewables_daily(actuals: DataFrame, window_rows: int = 15) -> DataFrame:
    """Daily system-wide wind and solar output with trailing means.

    Within each series (wind, solar) ordered by hour, the trailing mean of
    ``window_rows`` rows is taken before daily averaging; the two daily
    series are joined by day and incomplete days drop.
    """
    series = actuals.where(F.col("type").isin(codes.WIND_ACTUALS, codes.SOLAR_ACTUALS)).select(
        "type", "start_time", F.col("system_wide").alias("rt"),
        ts.rolling_mean("system_wide", ["type"], "start_time", window_rows).alias("ma"))
    daily = series.groupBy(F.to_date("start_time").alias("day")).agg(
        F.avg(F.when(F.col("type") == codes.WIND_ACTUALS, F.col("rt"))).alias("wind_rt"),
        F.avg(F.when(F.col("type") == codes.WIND_ACTUALS, F.col("ma"))).alias(f"wind_ma{window_rows}"),
        F.avg(F.when(F.col("type") == codes.SOLAR_ACTUALS, F.col("rt"))).alias("solar_rt"),
        F.avg(F.when(F.col("type") == codes.SOLAR_ACTUALS, F.col("ma"))).alias(f"solar_ma{window_rows}"))
    return daily.na.drop("any").select(cal.day_start("day").alias("start_time"), "wind_rt",
                                       f"wind_ma{window_rows}", "solar_rt",
                                       f"solar_ma{window_rows}")


def renewables_monthly(daily: DataFrame) -> DataFrame:
    """Monthly mean system-wide wind and solar output in thousands of MW."""
    monthly = ts.resample_mean(daily, [], "start_time", "month", ["wind_rt", "solar_rt"],
                               label="month_end")
    return monthly.select("month_end", (F.col("wind_rt") / 1000).alias("wind_gw"),
                          (F.col("solar_rt") / 1000).alias("solar_gw"))


OUTAGE_ZONES = ("houston", "north", "south", "west")
_OUTAGE_TOTALS = (("resource", "resource_mw_", "tot_resource_cap_out"),
                  ("renewable", "renewable_mw_", "tot_renew_resource_cap_out"),
                  ("new_equip", "new_equip_mw_", "tot_new_equip_resource_cap_out"))


def outage_totals(outages: DataFrame) -> DataFrame:
    """Hourly outage capacity with four-zone totals per outage kind; a total
    is null when any zone is. Every input row is kept."""
    totals = []
    zones = []
    for short, prefix, total in _OUTAGE_TOTALS:
        parts = [F.col(f"{prefix}{z}") for z in ("south", "north", "west", "houston")]
        expr = parts[0]
        for p in parts[1:]:
            expr = expr + p
        totals.append(expr.alias(total))
        zones += [F.col(f"{prefix}{z}").alias(f"{short}_{z}") for z in OUTAGE_ZONES]
    return outages.select(cal.from_hour_ending("date", "hour_ending").alias("start_time"),
                          F.col("hour_ending").alias("he"), *totals, *zones)


def outage_monthly_sums(totals: DataFrame) -> DataFrame:
    """Monthly MW-hours of outage per kind, summed across the four zones; an
    empty month is 0."""
    cols = {t: o for (o, t) in (("resource_mwh", "tot_resource_cap_out"),
                                ("renewable_mwh", "tot_renew_resource_cap_out"),
                                ("new_equip_mwh", "tot_new_equip_resource_cap_out"))}
    sums = ts.resample_sum(totals, [], "start_time", "month", list(cols), label="month_end")
    return sums.select("month_end", *[F.col(t).alias(o) for t, o in cols.items()])


def _feed_rows(renewable_feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    return decimals_to_double(renewable_feed.where(F.col("curve_key").isin(list(keys))))


def wind_forecast_feed(renewable_feed: DataFrame,
                       keys: Sequence[str] = codes.WIND_FORECAST_KEYS) -> DataFrame:
    """All rows of the short-term wind forecast feed, decimals as double."""
    return _feed_rows(renewable_feed, keys)


def solar_forecast_feed(renewable_feed: DataFrame,
                        keys: Sequence[str] = codes.SOLAR_FORECAST_KEYS) -> DataFrame:
    """All rows of the short-term solar forecast feed, decimals as double."""
    return _feed_rows(renewable_feed, keys)


def wind_generation(renewable_feed: DataFrame,
                    keys: Mapping[str, str] = codes.WIND_ACTUAL_KEYS) -> DataFrame:
    """Actual wind generation rows, keys relabelled by region."""
    rows = _feed_rows(renewable_feed, list(keys))
    return rows.withColumn("curve_key", ts.recode("curve_key", keys))


def feed_decimal_cast(feed: DataFrame) -> DataFrame:
    """Any feed with every decimal column cast to double, nothing filtered."""
    return decimals_to_double(feed)


def feed_earliest_date(renewable_feed: DataFrame,
                       keys: Sequence[str] = tuple(codes.WIND_ACTUAL_KEYS)) -> DataFrame:
    """Earliest reference time of the actual wind generation feed (one row)."""
    return (renewable_feed.where(F.col("curve_key").isin(list(keys)))
            .agg(F.min("reference_date").alias("earliest_date")))


def load_forecast_error_by_hour(error: DataFrame, zones: Sequence[str] | None = None) -> DataFrame:
    """Bias and mean absolute error of the load forecast per zone and hour
    ending, over the hours where the error is known: where in the day the
    forecast misses."""
    zones = zones or [z for z, _, _ in codes.LOAD_ERROR_PAIRS]
    stacked = error.select(
        "start_time",
        F.inline(F.array(*[F.struct(F.lit(z).alias("zone"), F.col(f"{z}_diff").alias("diff"))
                           for z in zones])))
    return (stacked.where(F.col("diff").isNotNull())
            .groupBy("zone", cal.hour_ending("start_time").cast("int").alias("he"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("diff").alias("bias"),
                 F.avg(F.abs("diff")).alias("mae")))


def wind_forecast_error_by_lead(renewable_feed: DataFrame,
                                keys: Mapping[str, tuple[str, str]] = codes.WIND_KEY_PAIRS) -> DataFrame:
    """Error of the vendor's wind forecasts per region and whole hours between
    publication and delivery. A publication counts once, however often its
    rows are repeated. ``keys`` has each region's forecast and actual key."""
    regions = {key: region for region, pair in keys.items() for key in pair}
    rows = renewable_feed.where(F.col("curve_key").isin(list(regions)) & F.col("value").isNotNull()).select(
        ts.recode("curve_key", regions).alias("region"), "reference_date", "publish_time",
        F.col("curve_key").isin([f for f, _ in keys.values()]).alias("is_forecast"), F.col("value").cast("double").alias("value"))
    actual = rows.where(~F.col("is_forecast")).groupBy("region", "reference_date").agg(F.avg("value").alias("actual"))
    forecast = (rows.where(F.col("is_forecast") & (F.col("publish_time") <= F.col("reference_date")))
                .groupBy("region", "reference_date", "publish_time").agg(F.avg("value").alias("forecast")))
    ahead = F.col("reference_date") - F.col("publish_time")
    lead = F.extract(F.lit("DAY"), ahead) * 24 + F.extract(F.lit("HOUR"), ahead)
    error = F.col("error")
    return (forecast.join(actual, ["region", "reference_date"])
            .select("region", lead.cast("int").alias("lead_hours"), (F.col("forecast") - F.col("actual")).alias("error"))
            .groupBy("region", "lead_hours")
            .agg(F.count(error).alias("n"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"),
                 F.sqrt(F.avg(error * error)).alias("rmse")))

"""Hub and node price datasets: day-ahead, real-time and their spread.

Day-ahead (DA) curves post hourly, real-time (RT) curves every 15 minutes.
RT prices are a mean of means: first per exact interval and settlement
point, then per hour. Prices are naive wall-clock; the hour-ending (HE)
convention numbers hours 1 to 24.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import calendar as cal
from gridlens.functions import codes
from gridlens.operators import timeseries as ts
from gridlens.operators.stats import pairwise_correlation, sign_runs
from gridlens.sources.tables import nan_to_null


def clean_prices(price_obs: DataFrame) -> DataFrame:
    """Observations with a time and a real value: NaN counts as null and drops."""
    return (price_obs.select("pcid", "start_time", nan_to_null("value").alias("value"))
            .where(F.col("start_time").isNotNull() & F.col("value").isNotNull()))


def _market(market: str, interval: int) -> Column:
    return (F.col("market_type") == market) & (F.col("interval_minutes") == interval)


def curve_prices(price_obs: DataFrame, price_curves: DataFrame, curve_filter: Column,
                 extra: tuple[Column, ...] = ()) -> DataFrame:
    """Clean observations of the curves selected by ``curve_filter``, with the
    curve's settlement point. Unknown curves drop (inner join); the filtered
    curve table is the small side and is broadcast when the optimizer's size
    check allows, else the join falls back to a shuffle."""
    curves = price_curves.where(curve_filter).select("pcid", "settlement_point", *extra)
    return clean_prices(price_obs).join(curves, "pcid")


def _hub_columns(values: Column, point: Column, hubs: Mapping[str, str], suffix: str,
                 extra: Column | None = None) -> list[Column]:
    cols = []
    for name, prefix in hubs.items():
        cond = point == name
        if extra is not None:
            cond = cond & extra
        cols.append(F.avg(F.when(cond, values)).alias(f"{prefix}_{suffix}"))
    return cols


def day_ahead_hub_prices(price_obs: DataFrame, price_curves: DataFrame,
                         hubs: Mapping[str, str] = codes.HUBS,
                         pattern: str = codes.HUB_PATTERN) -> DataFrame:
    """Wide hourly DA prices: one row per start time at which any hub-like
    point has a value; one column per main hub with the mean of its values."""
    rows = curve_prices(price_obs, price_curves,
                        _market(*codes.DAY_AHEAD) & F.col("settlement_point").like(pattern))
    return rows.groupBy("start_time").agg(
        *_hub_columns(F.col("value"), F.col("settlement_point"), hubs, "da"))


def _rt_interval_means(price_obs: DataFrame, price_curves: DataFrame, curve_filter: Column,
                       extra: tuple[Column, ...] = ()) -> DataFrame:
    rows = curve_prices(price_obs, price_curves, curve_filter, extra)
    keys = ["settlement_point", "start_time"] + [c for c in rows.columns
                                                  if c not in ("pcid", "settlement_point",
                                                               "start_time", "value")]
    return rows.groupBy(*keys).agg(F.avg("value").alias("value"))


def point_day_means(price_obs: DataFrame, price_curves: DataFrame, curve_filter: Column,
                    extra: tuple[Column, ...] = ()) -> DataFrame:
    """Mean price of every point and exact start time, with its ``date``.

    For jobs over all points, whose intervals hardly repeat: the observations
    are dealt out once, by point and date, and whatever is grouped or ordered
    within a point and date afterwards stays where it is.
    """
    rows = curve_prices(price_obs, price_curves, curve_filter, extra)
    day = F.to_date("start_time")
    others = [c for c in rows.columns if c not in ("pcid", "settlement_point", "start_time", "value")]
    return (rows.drop("pcid").repartition("settlement_point", day).withColumn("date", day)
            .groupBy("settlement_point", "date", "start_time", *others).agg(F.avg("value").alias("value")))


def real_time_hub_prices(price_obs: DataFrame, price_curves: DataFrame,
                         hubs: Mapping[str, str] = codes.HUBS,
                         pattern: str = codes.HUB_PATTERN) -> DataFrame:
    """Hourly RT prices of the main hubs on a gap-free hourly grid.

    The grid spans the hours holding the first and last value of any hub-like
    point, not only the main hubs; hours without a hub's value are null.
    """
    return ts.fill_gaps(real_time_hub_hours(price_obs, price_curves, hubs, pattern), [], "start_time", "hour")


def real_time_hub_hours(price_obs: DataFrame, price_curves: DataFrame,
                        hubs: Mapping[str, str] = codes.HUBS,
                        pattern: str = codes.HUB_PATTERN) -> DataFrame:
    """The rows of ``real_time_hub_prices`` for hours with any hub-like value."""
    step1 = _rt_interval_means(price_obs, price_curves,
                               _market(*codes.REAL_TIME) & F.col("settlement_point").like(pattern))
    return step1.groupBy(cal.hour_start("start_time").alias("start_time")).agg(
        *_hub_columns(F.col("value"), F.col("settlement_point"), hubs, "rt"))


def hub_curves(price_curves: DataFrame, pattern: str = codes.HUB_PATTERN) -> DataFrame:
    """The DA and RT curves of hub-like points, which all hub datasets come from."""
    return price_curves.where(F.col("settlement_point").like(pattern) & (_market(*codes.DAY_AHEAD) | _market(*codes.REAL_TIME)))


def hub_observations(price_obs: DataFrame, price_curves: DataFrame,
                     pattern: str = codes.HUB_PATTERN) -> DataFrame:
    """Start time and market (``is_rt``) of every clean DA and RT observation of hub-like points."""
    return curve_prices(price_obs, price_curves,
                        F.col("settlement_point").like(pattern) & (_market(*codes.DAY_AHEAD) | _market(*codes.REAL_TIME)),
                        ((F.col("market_type") == codes.REAL_TIME[0]).alias("is_rt"),)).select("start_time", "is_rt")


def dart_spread(price_obs: DataFrame, price_curves: DataFrame,
                hubs: Mapping[str, str] = codes.HUBS,
                pattern: str = codes.HUB_PATTERN) -> DataFrame:
    """Hourly DA minus RT at the main hubs.

    Equal to joining the RT grid with the DA rows on start time, computed in
    one scan of the observations: the DA and RT curves are tagged, interval
    means are taken per market, point and start time, and one hourly
    aggregate yields both markets. A DA hour inside an RT gap keeps null RT
    values. The RT grid bounds come from the hourly rows, not a join.
    """
    hub_like = F.col("settlement_point").like(pattern)
    is_rt = F.col("market_type") == codes.REAL_TIME[0]
    step1 = _rt_interval_means(
        price_obs, price_curves,
        hub_like & (_market(*codes.DAY_AHEAD) | _market(*codes.REAL_TIME)),
        extra=(is_rt.alias("is_rt"),))
    on_hour = F.col("start_time") == cal.hour_start("start_time")
    rt, da = F.col("is_rt"), ~F.col("is_rt") & on_hour
    hourly = step1.groupBy(cal.hour_start("start_time").alias("hour")).agg(
        *_hub_columns(F.col("value"), F.col("settlement_point"), hubs, "rt", rt),
        *_hub_columns(F.col("value"), F.col("settlement_point"), hubs, "da", da),
        F.max(da).alias("has_da"), F.max(rt).alias("has_rt"))
    # The RT grid spans the first to the last hour with an RT value. The
    # bounds are taken over the hourly rows (one per hour, so bounded by the
    # calendar span, not the raw rows) in one unordered pass; a scalar
    # subquery would be planned apart and read the observations again.
    everything = Window.partitionBy()
    lo = F.min(F.when(F.col("has_rt"), F.col("hour"))).over(everything)
    hi = F.max(F.when(F.col("has_rt"), F.col("hour"))).over(everything)
    joined = hourly.withColumns({"_lo": lo, "_hi": hi}).where(
        F.col("has_da") & F.col("hour").between(F.col("_lo"), F.col("_hi")))
    prefixes = list(hubs.values())
    return joined.select(
        F.col("hour").alias("start_time"),
        *[f"{p}_rt" for p in prefixes], *[f"{p}_da" for p in prefixes],
        *[(F.col(f"{p}_da") - F.col(f"{p}_rt")).alias(f"{p}_dart") for p in prefixes])


def dart_from_hourly(rt: DataFrame, da: DataFrame,
                     hubs: Mapping[str, str] = codes.HUBS) -> DataFrame:
    """The spread from already built hourly RT (gap-free grid) and DA tables:
    their inner join on start time, with DA minus RT per hub."""
    prefixes = list(hubs.values())
    return rt.join(da, "start_time").select(
        "start_time", *[f"{p}_rt" for p in prefixes], *[f"{p}_da" for p in prefixes],
        *[(F.col(f"{p}_da") - F.col(f"{p}_rt")).alias(f"{p}_dart") for p in prefixes])


def on_peak_daily_dart(dart: DataFrame, hub: str = "north") -> DataFrame:
    """Daily on-peak (HE 7 to 22) means of one hub's RT, DA and spread, each
    over its own non-null values, plus the mean HE of the kept hours; on a
    gap-free day grid where a day without on-peak rows is all null."""
    kept = dart.where(cal.is_on_peak("start_time"))
    daily = kept.groupBy(F.to_date("start_time").alias("day")).agg(
        F.avg(f"{hub}_rt").alias(f"{hub}_rt"), F.avg(f"{hub}_da").alias(f"{hub}_da"),
        F.avg(f"{hub}_dart").alias(f"{hub}_dart"),
        F.avg(cal.hour_ending("start_time").cast("double")).alias("hour"))
    grid = ts.fill_gaps(daily, [], "day", "day")
    return grid.select(cal.day_start("day").alias("start_time"), f"{hub}_rt", f"{hub}_da",
                       f"{hub}_dart", "hour")


def settlement_point_dart(price_obs: DataFrame, price_curves: DataFrame) -> DataFrame:
    """Hourly DA minus RT for every settlement point quoted in both markets.

    Points match by exact name. One scan tags both markets; the second
    aggregate per point and hour yields DA (on the hour) and RT (mean of the
    interval means) together, so no join is needed.
    """
    is_rt = F.col("market_type") == codes.REAL_TIME[0]
    step1 = point_day_means(price_obs, price_curves,
                            _market(*codes.DAY_AHEAD) | _market(*codes.REAL_TIME),
                            extra=(is_rt.alias("is_rt"),))
    on_hour = F.col("start_time") == cal.hour_start("start_time")
    hourly = step1.groupBy("settlement_point", "date",
                           cal.hour_start("start_time").alias("hour")).agg(
        F.avg(F.when(~F.col("is_rt") & on_hour, F.col("value"))).alias("da"),
        F.avg(F.when(F.col("is_rt"), F.col("value"))).alias("rt"))
    return (hourly.where(F.col("da").isNotNull() & F.col("rt").isNotNull())
            .select("settlement_point", F.col("hour").alias("start_time"), "da", "rt",
                    (F.col("da") - F.col("rt")).alias("dart")))


def hub_hourly_settlement(settlement_feed: DataFrame,
                          keys: Mapping[str, str] = codes.SETTLEMENT_FEED_HUBS,
                          after: str = "2021-01-01 00:00:00") -> DataFrame:
    """Mean vendor settlement per hub, delivery date and hour ending, for
    intervals strictly after ``after``. Keys match exactly."""
    rows = settlement_feed.where(
        F.col("curve_key").isin(list(keys)) &
        (F.col("target_date") > F.lit(after).cast("timestamp_ntz")))
    return rows.groupBy(
        ts.recode("curve_key", keys).alias("curve_key"),
        F.to_date("target_date").alias("date"),
        cal.hour_ending("target_date").cast("int").alias("hour"),
    ).agg(F.avg(F.col("settlement").cast("double")).alias("settlement"))


def dart_columns(hubs: Mapping[str, str] = codes.HUBS) -> list[str]:
    p = list(hubs.values())
    return [f"{x}_rt" for x in p] + [f"{x}_da" for x in p] + [f"{x}_dart" for x in p]


def hub_price_correlation(dart: DataFrame, hubs: Mapping[str, str] = codes.HUBS) -> DataFrame:
    """Pearson correlation of every pair of hourly hub price and spread columns."""
    return pairwise_correlation(dart, dart_columns(hubs))


def dart_sign_persistence(dart: DataFrame, hub: str = "north") -> DataFrame:
    """Runs of consecutive hours in which DA stayed above (positive) or below
    (negative) RT; zero or missing spreads end a run."""
    runs = sign_runs(dart, "start_time", f"{hub}_dart")
    return runs.select("run_start", "run_end", "sign", "hours",
                       F.col("total").alias("total_dart"))


def rolling_dart_mean(on_peak: DataFrame, hub: str = "north", days: int = 15) -> DataFrame:
    """Trailing mean of the daily on-peak spread over ``days`` grid rows; null
    unless every one of them has a value."""
    col = f"{hub}_dart"
    return on_peak.select(F.to_date("start_time").alias("date"), col,
                          ts.rolling_mean(col, [], "start_time", days).alias(f"dart_ma{days}"))


def cumulative_dart(on_peak: DataFrame, hub: str = "north") -> DataFrame:
    """Running total of the daily on-peak spread; null days stay null."""
    col = f"{hub}_dart"
    return on_peak.select(F.to_date("start_time").alias("date"), col,
                          ts.running_sum(col, [], "start_time").alias("cum_dart"))


def hub_monthly_dart_matrix(on_peak: DataFrame, hub: str = "north") -> DataFrame:
    """Month-by-year table (long form) of the mean daily on-peak spread."""
    col = f"{hub}_dart"
    monthly = ts.resample_mean(on_peak, [], "start_time", "month", [col], label="month_end")
    return ts.month_year_long(monthly, "month_end", [col])


def hub_location_spreads(da: DataFrame, rt: DataFrame, reference: str = "north",
                         hubs: Mapping[str, str] = codes.HUBS) -> DataFrame:
    """Hourly DA and RT price of each other main hub minus the reference hub
    (the location basis a desk hedges when it holds power at one hub and
    sells at another); null when either price is missing. Hours that only one
    of the hourly DA and RT tables has are kept."""
    others = [p for p in hubs.values() if p != reference]
    cols = []
    for p in others:
        for m in ("da", "rt"):
            cols.append((F.col(f"{p}_{m}") - F.col(f"{reference}_{m}"))
                        .alias(f"{p}_{reference}_{m}"))
    return da.join(rt, "start_time", "full").select("start_time", *cols)


def dart_hourly_shape(dart: DataFrame, hub: str = "north") -> DataFrame:
    """Mean DA, RT and spread of one hub per calendar month and hour ending:
    the intraday shape of the spread, month by month. ``n`` counts the hours
    with a spread."""
    return (dart.groupBy(cal.month_end("start_time").alias("month_end"),
                         cal.hour_ending("start_time").cast("int").alias("he"))
            .agg(F.avg(f"{hub}_da").alias(f"{hub}_da"), F.avg(f"{hub}_rt").alias(f"{hub}_rt"),
                 F.avg(f"{hub}_dart").alias(f"{hub}_dart"),
                 F.count(f"{hub}_dart").alias("n")))


def rt_price_extremes_monthly(rt: DataFrame, spike: float = 1000.0,
                              hubs: Mapping[str, str] = codes.HUBS) -> DataFrame:
    """Per main hub and month: hours with an RT price, hours below zero,
    hours at or above ``spike`` (scarcity), and the lowest and highest
    hourly price. Reads the hourly RT hub table."""
    stacked = rt.select("start_time", F.inline(F.array(*[
        F.struct(F.lit(p).alias("hub"), F.col(f"{p}_rt").alias("price"))
        for p in hubs.values()])))
    return (stacked.where(F.col("price").isNotNull())
            .groupBy("hub", cal.month_end("start_time").alias("month_end"))
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.count(F.when(F.col("price") < 0, True)).alias("negative_hours"),
                 F.count(F.when(F.col("price") >= spike, True)).alias("spike_hours"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price")))


def hub_price_reconciliation(feed: DataFrame, rt: DataFrame, start: str = "2021-01-01 00:00:00",
                             hubs: Mapping[str, str] = codes.HUBS) -> DataFrame:
    """The vendor feed's hourly hub prices beside the warehouse's RT prices.

    ``feed`` is ``hub_hourly_settlement``, ``rt`` is ``real_time_hub_prices``.
    One row per hub and hour from ``start`` on that either source has a price
    for; ``status`` says which has one, ``difference`` is feed minus RT.
    """
    since = F.col("start_time") >= F.lit(start).cast("timestamp_ntz")
    vendor = feed.select(F.upper("curve_key").alias("hub"), cal.from_hour_ending("date", "hour").alias("start_time"),
                         F.col("settlement").alias("feed_price")).where(since & F.col("feed_price").isNotNull())
    warehouse = rt.where(since).select("start_time", F.inline(F.array(*[
        F.struct(F.lit(name).alias("hub"), F.col(f"{p}_rt").alias("rt_price")) for name, p in hubs.items()])))
    both = vendor.join(warehouse.where(F.col("rt_price").isNotNull()), ["hub", "start_time"], "full")
    return both.select(
        "hub", "start_time", "feed_price", "rt_price", (F.col("feed_price") - F.col("rt_price")).alias("difference"),
        F.when(F.col("rt_price").isNull(), "feed only").when(F.col("feed_price").isNull(), "warehouse only")
        .otherwise("both").alias("status"))

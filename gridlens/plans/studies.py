"""Research studies built on the spot, fundamentals and forward datasets:
forward-to-spot basis, gas storage norms, a short hedging strategy and its
feature reports.

Weekly buckets run Monday to Sunday and are labelled by the Sunday; monthly
buckets are labelled by the month's last day and reported in long
month-by-year form. Step order matters and is kept: weekly means are taken
before outlier filters, and monthly tables read the weekly rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import calendar as cal
from gridlens.functions import codes
from gridlens.operators import timeseries as ts
from gridlens.operators.stats import ols_fit, pairwise_correlation
from gridlens.plans.forwards import fixed_lead_price
from gridlens.sources.tables import nan_to_null

BASIS_COLUMNS = ["second_week", "spot_price", "first_week", "north_da", "basis", "basis_2_1",
                 "basis_da"]
POWER_GAS_COLUMNS = ["second_week", "first_week", "spot_price", "north_da", "basis",
                     "basis_2_1", "basis_da", "gas_price", "second_nearest", "third_nearest",
                     "nat_gas_basis", "nat_gas_basis_2"]


def _d(d: str) -> F.Column:
    return F.lit(dt.date.fromisoformat(d))


def forward_basis(power: DataFrame, on_peak: DataFrame, after: str = "2018-01-01",
                  contract: str = codes.WEEKDAY_DAILY,
                  leads: tuple[int, int] = (14, 7)) -> DataFrame:
    """Price of each delivery day two weeks, one week and zero days before
    delivery, with the bases against spot, the one-week price and the
    day-ahead on-peak price.

    Each leg is a filter on the strip-to-trade-date distance; legs and the
    daily on-peak row are inner-joined on the delivery day, so a missing leg
    or day drops the date and repeated rows multiply.
    """
    e = power.where((F.col("contract") == contract) & (F.col("trade_date") > _d(after)))
    far, near = leads

    def leg(days: int, name: str) -> DataFrame:
        return e.where(F.datediff("strip", "trade_date") == days).select(
            F.col("strip").alias("trade_date"), F.col("settlement_price").alias(name))

    spot = on_peak.select(F.to_date("start_time").alias("trade_date"), "north_da")
    joined = (leg(far, "second_week").join(leg(near, "first_week"), "trade_date")
              .join(leg(0, "spot_price"), "trade_date").join(spot, "trade_date"))
    return joined.select(
        "trade_date", F.date_sub("trade_date", far).alias("second_trade_date"),
        F.col("trade_date").alias("spot_date"), "second_week", "spot_price", "first_week",
        "north_da", (F.col("second_week") - F.col("spot_price")).alias("basis"),
        (F.col("second_week") - F.col("first_week")).alias("basis_2_1"),
        (F.col("second_week") - F.col("north_da")).alias("basis_da"))


def _weekly_complete(rows: DataFrame, cols: Sequence[str], day_col: str) -> DataFrame:
    """Weekly means of ``cols``; weeks with any null mean drop, so empty
    weeks of the gap-free grid never survive and the grid is not built."""
    weekly = rows.groupBy(cal.week_end(day_col).alias("week_end")).agg(
        *[F.avg(c).alias(c) for c in cols])
    return weekly.na.drop("any")


def weekly_basis(basis: DataFrame, start: str = "2020-01-01", end: str = "2023-02-07",
                 spike_limit: float = 5000.0) -> DataFrame:
    """Weekly means of the forward basis, then weeks with a spot spike at or
    over ``spike_limit`` and incomplete weeks removed."""
    rows = basis.where(F.col("trade_date").between(_d(start), _d(end)))
    weekly = _weekly_complete(rows, BASIS_COLUMNS, "trade_date")
    return weekly.where(F.col("spot_price") < spike_limit).select("week_end", *BASIS_COLUMNS)


def basis_by_month(weekly: DataFrame, before: str = "2023-01-01",
                   spike_limit: float = 5000.0) -> DataFrame:
    """Month-by-year table of the mean weekly basis (a week counts in its
    Sunday's month), months with a mean one-week basis at or over
    ``spike_limit`` removed."""
    monthly = weekly.groupBy(cal.month_end("week_end").alias("month_end")).agg(
        F.avg("basis").alias("basis"), F.avg("basis_2_1").alias("basis_2_1"))
    kept = monthly.where((F.col("basis_2_1") < spike_limit) & (F.col("month_end") < _d(before)))
    return ts.month_year_long(kept, "month_end", ["basis"])


def _monthly_sum(rows: DataFrame, day_col: str, col: str, before: str) -> DataFrame:
    sums = ts.resample_sum(rows, [], day_col, "month", [col], label="month_end")
    return ts.month_year_long(sums.where(F.col("month_end") < _d(before)), "month_end", [col])


def _monthly_mean(rows: DataFrame, day_col: str, col: str, before: str) -> DataFrame:
    means = ts.resample_mean(rows, [], day_col, "month", [col], label="month_end")
    return ts.month_year_long(means.where(F.col("month_end") < _d(before)), "month_end", [col])


def week_basis_sum_by_month(weekly: DataFrame, before: str = "2023-01-01") -> DataFrame:
    """Month-by-year table of summed weekly one-week basis; empty months are 0."""
    return _monthly_sum(weekly, "week_end", "basis_2_1", before)


def negative_basis_days(basis: DataFrame, threshold: float = -20.0) -> DataFrame:
    """Delivery days whose two-week forward traded more than ``threshold``
    below spot."""
    return basis.where(F.col("basis") < threshold)


def power_gas_basis(basis: DataFrame, gas_spreads: DataFrame) -> DataFrame:
    """Daily power basis beside the gas calendar spreads of the same date."""
    gas = gas_spreads.select(F.col("date").alias("trade_date"),
                             F.col("settlement_price").alias("gas_price"), "second_nearest",
                             "third_nearest", "nat_gas_basis", "nat_gas_basis_2")
    return basis.join(gas, "trade_date").select("trade_date", *POWER_GAS_COLUMNS)


def weekly_power_gas_basis(pgb: DataFrame, start: str = "2018-01-01",
                           end: str = "2020-02-06") -> DataFrame:
    """Weekly means of power basis and gas spreads; complete weeks only."""
    rows = pgb.where(F.col("trade_date").between(_d(start), _d(end)))
    return _weekly_complete(rows, POWER_GAS_COLUMNS, "trade_date").select(
        "week_end", *POWER_GAS_COLUMNS)


def da_basis_sum_by_month(pgb: DataFrame, before: str = "2023-01-01") -> DataFrame:
    """Month-by-year table of summed daily forward-minus-day-ahead basis."""
    return _monthly_sum(pgb, "trade_date", "basis_da", before)


def gas_spread_by_month(pgb: DataFrame, before: str = "2023-01-01") -> DataFrame:
    """Month-by-year table of the mean third-minus-prompt gas spread."""
    return _monthly_mean(pgb, "trade_date", "nat_gas_basis_2", before)


def storage_daily_reports(gas_storage: DataFrame) -> DataFrame:
    """One row per report date: the mean of its non-null inventories."""
    return gas_storage.groupBy(F.col("report_date").alias("date")).agg(
        F.avg(nan_to_null("inventory")).alias("inventory"))


def storage_seasonal_norm(gas_storage: DataFrame, start: str = "2018-01-01",
                          end: str = "2025-01-31", years: int = 5) -> DataFrame:
    """Monthly inventory beside its five-year same-month mean, spread onto
    every day of the kept months.

    The monthly value is the mean of the daily report means. ``sma5yr`` is
    the mean of the same month over the year and the four before, null
    unless all five are present. Months whose last day lies in
    [``start``, ``end``] are kept, and each day takes its month's values.
    This looks ahead: a day sees its whole month, and the first kept month
    contributes only its last day.
    """
    daily = storage_daily_reports(gas_storage)
    monthly = ts.resample_mean(daily, [], "date", "month", ["inventory"], label="month_end")
    normed = monthly.select("month_end", F.col("inventory").alias("monthly_inventory"),
                            ts.seasonal_mean("inventory", [], "month_end", years).alias("sma5yr"))
    kept = normed.where(F.col("month_end").between(_d(start), _d(end)))
    first = kept.agg(F.min("month_end")).scalar()
    days = F.sequence(F.greatest(F.trunc("month_end", "month"), first), F.col("month_end"))
    return kept.select(F.explode(days).alias("date"), "monthly_inventory", "sma5yr")


def storage_delta(nearby: DataFrame, gas_storage: DataFrame, norm: DataFrame) -> DataFrame:
    """Reported inventory minus its seasonal norm on gas trade dates.

    Dates must lie within the report calendar and the norm's days; the
    inventory is the day's report mean and is never filled, so the delta is
    null between reports.
    """
    bounds = gas_storage.agg(F.struct(F.min("report_date").alias("lo"),
                                      F.max("report_date").alias("hi"))).scalar()
    dates = nearby.select("date").where(F.col("date").between(bounds.lo, bounds.hi))
    rows = (dates.join(norm.select("date", "sma5yr"), "date")
            .join(storage_daily_reports(gas_storage), "date", "left"))
    return rows.select("date", "inventory", "sma5yr",
                       (F.col("inventory") - F.col("sma5yr")).alias("storage_delta"))


def inventory_by_month(delta: DataFrame, before: str = "2023-02-01") -> DataFrame:
    """Month-by-year table of mean reported inventory on gas trade dates."""
    return _monthly_mean(delta, "date", "inventory", before)


def storage_delta_by_month(delta: DataFrame, before: str = "2023-01-01") -> DataFrame:
    """Month-by-year table of mean inventory minus five-year norm."""
    return _monthly_mean(delta, "date", "storage_delta", before)


def short_hedge_table(power: DataFrame, on_peak: DataFrame, start_date: str = "2019-01-01",
                      days_before_settlement: int = 14, dart_volume: float = -100.0,
                      futures_volume: float = -100.0, include_uri: bool = False,
                      include_outliers: bool = False,
                      uri_window: tuple[str, str] = ("2021-02-13", "2021-02-19"),
                      outlier_limit: float = 5000.0, peak_hours: int = 16,
                      as_of: str | None = None) -> DataFrame:
    """Daily results of a short forward plus day-ahead/real-time hedge on
    north power, one row per delivery day from ``start_date``.

    The forward quoted ``days_before_settlement`` days before delivery
    (weekends use the weekend contract, see ``fixed_lead_price``; repeated
    quotes are averaged) is sold and settled against the on-peak day-ahead
    price; a day-ahead position is closed in real time. ``spread`` is forward
    minus on-peak day-ahead, and the day's profit over ``peak_hours`` hours is
    ``-peak_hours * (futures_volume * spread + dart_volume * north_dart)``;
    volumes are negative for short positions.

    Every day stays. ``storm`` marks the February 2021 winter storm and
    ``outlier`` days with ``|spread| >= outlier_limit``; unless included, such
    days are not ``counted``: they have no ``cum_pnl``, the running profit.
    """
    legs = fixed_lead_price(power, tdelta=-days_before_settlement, as_of=as_of)
    quotes = (legs.where(F.col("trade_date") >= _d(start_date)).groupBy("trade_date")
              .agg(F.avg("settlement_price").alias("forward_price")))
    spot = on_peak.select(F.to_date("start_time").alias("trade_date"), "north_da", "north_dart")
    spread, storm, outlier = F.col("spread"), F.col("storm"), F.col("outlier")
    rows = (quotes.join(spot, "trade_date")
            .withColumn("spread", F.col("forward_price") - F.col("north_da"))
            .withColumn("pnl", -peak_hours * (futures_volume * spread + dart_volume * F.col("north_dart")))
            .withColumn("storm", F.col("trade_date").between(_d(uri_window[0]), _d(uri_window[1])))
            .withColumn("outlier", F.coalesce(F.abs(spread) >= outlier_limit, F.lit(False)))
            .withColumn("counted", (F.lit(include_uri) | ~storm) & (F.lit(include_outliers) | ~outlier))
            .withColumn("counted_pnl", F.when(F.col("counted"), F.col("pnl"))))
    return rows.select("trade_date", "forward_price", "north_da", "north_dart", "spread", "pnl",
                       "storm", "outlier", "counted",
                       ts.running_sum("counted_pnl", [], "trade_date").alias("cum_pnl"))


FEATURE_COLUMNS = ["north_dart", "spread", "wind_rt", "wind_ma15", "solar_rt", "solar_ma15",
                   "gas_price", "hr", "total_inter"]


def strategy_features(strategy: DataFrame, renewables: DataFrame,
                      gas_hr: DataFrame) -> DataFrame:
    """Counted strategy days with daily renewables, prompt gas and heat rate,
    and ``total_inter`` (wind plus solar). Only days present in all three stay,
    one row each: repeated gas and heat-rate quotes are averaged."""
    s = strategy.where("counted").select("trade_date", "north_dart", "spread")
    r = renewables.select(F.to_date("start_time").alias("trade_date"), "wind_rt", "wind_ma15",
                          "solar_rt", "solar_ma15")
    g = gas_hr.groupBy(F.col("date").alias("trade_date")).agg(
        F.avg("gas_price").alias("gas_price"), F.avg("hr").alias("hr"))
    rows = s.join(r, "trade_date").join(g, "trade_date")
    return rows.withColumn("total_inter", F.col("wind_rt") + F.col("solar_rt")).select(
        "trade_date", *FEATURE_COLUMNS)


def monthly_spread_vs_renewables(features: DataFrame) -> DataFrame:
    """Monthly mean spread with its running total beside monthly mean
    intermittent output in thousands of MW."""
    monthly = ts.resample_mean(features, [], "trade_date", "month", ["spread", "total_inter"],
                               label="month_end")
    return monthly.select("month_end", "spread",
                          ts.running_sum("spread", [], "month_end").alias("cum_spread"),
                          (F.col("total_inter") / 1000).alias("total_inter_gw"))


def with_leads(features: DataFrame, rows: int = 14) -> DataFrame:
    """Gas price and heat rate ``rows`` trading rows ahead. Rows are ordered
    by trade date, then by the feature values, so repeated dates give the
    same answer on every run."""
    from pyspark.sql import Window

    w = Window.orderBy("trade_date", *FEATURE_COLUMNS)
    return features.withColumns({"lead_gas": F.lead("gas_price", rows).over(w),
                                 "lead_hr": F.lead("hr", rows).over(w)})


def weekly_spread_vs_gas(features: DataFrame, rows: int = 14,
                         after: str = "2019-12-01") -> DataFrame:
    """Weekly means of the features and of gas and heat rate ``rows`` trading
    rows ahead; complete weeks ending after ``after``, with the running total
    of the weekly spread."""
    cols = FEATURE_COLUMNS + ["lead_gas", "lead_hr"]
    weekly = _weekly_complete(with_leads(features, rows), cols, "trade_date")
    weekly = weekly.where(F.col("week_end") > _d(after))
    return weekly.select("week_end", *cols,
                         ts.running_sum("spread", [], "week_end").alias("cum_spread"))


def feature_correlation(features: DataFrame, rows: int = 14) -> DataFrame:
    """Pairwise correlation of the strategy, renewable, gas and heat-rate
    features, the leads included."""
    return pairwise_correlation(with_leads(features, rows),
                                FEATURE_COLUMNS + ["lead_gas", "lead_hr"])


def dart_fundamentals_regression(on_peak: DataFrame, renewables: DataFrame,
                                 load_actuals: DataFrame, outages: DataFrame) -> DataFrame:
    """Least-squares fit of the daily on-peak north spread on wind, solar,
    load and outages, one sample per day with all five values."""
    y = on_peak.select(F.to_date("start_time").alias("day"), "north_dart")
    r = renewables.select(F.to_date("start_time").alias("day"), "wind_rt", "solar_rt")
    load = load_actuals.groupBy(F.to_date("start_time").alias("day")).agg(
        F.avg("total").alias("load"))
    out = outages.groupBy(F.to_date("start_time").alias("day")).agg(
        F.avg("tot_resource_cap_out").alias("outage"))
    samples = y.join(r, "day").join(load, "day").join(out, "day")
    return ols_fit(samples, "north_dart", ["wind_rt", "solar_rt", "load", "outage"])


def implied_heat_rate(on_peak: DataFrame, gas_hr: DataFrame) -> DataFrame:
    """Market-implied heat rate beside the quoted one, per trade date.

    ``implied_hr`` is the day's on-peak north DA price divided by the prompt
    gas price of the same date (null when either is missing or the gas price
    is zero); ``quoted_hr`` is the prompt heat-rate settlement and ``hr_gap``
    the implied minus the quoted value. Rows pair as in ``gas_and_heat_rate``.
    """
    spot = on_peak.select(F.to_date("start_time").alias("date"), "north_da")
    rows = gas_hr.join(spot, "date")
    implied = F.try_divide(F.col("north_da"), F.col("gas_price"))
    return rows.select("date", "north_da", "gas_price", implied.alias("implied_hr"),
                       F.col("hr").alias("quoted_hr"),
                       (implied - F.col("hr")).alias("hr_gap"))


def forward_premium_by_lead(power: DataFrame, on_peak: DataFrame, after: str = "2018-01-01",
                            contracts: Sequence[str] = (codes.WEEKDAY_DAILY, codes.WEEKEND_DAILY)) -> DataFrame:
    """How far daily power forwards settled above the on-peak day-ahead price,
    by the number of days from trade to delivery: what a buyer pays for
    certainty. A day's repeated quotes are averaged to one premium."""
    quotes = (power.where(F.col("contract").isin(list(contracts)) & (F.col("trade_date") > _d(after)) &
                          (F.col("trade_date") <= F.col("strip")))
              .groupBy("contract", "strip", "trade_date").agg(F.avg("settlement_price").alias("quote")))
    spot = on_peak.select(F.to_date("start_time").alias("strip"), "north_da")
    premium = F.col("premium")
    return (quotes.join(spot, "strip").withColumn("premium", F.col("quote") - F.col("north_da"))
            .where(premium.isNotNull())
            .groupBy("contract", F.datediff("strip", "trade_date").alias("lead_days"))
            .agg(F.count(premium).alias("n"), F.avg(premium).alias("mean_premium"),
                 F.avg((premium > 0).cast("double")).alias("positive_share"), F.min(premium).alias("worst_premium")))

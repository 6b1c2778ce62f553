"""Entry points: one function per dataset or study, taking a session and the
folder holding the raw tables (``<base>/<table>.parquet``).

Each returns a lazy DataFrame over the whole tables; jobs that must write
(exports, curated tables, streams) do so under the session's shared folder
and return the written result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.plans import forwards as fw
from gridlens.plans import fundamentals as fd
from gridlens.plans import outlook
from gridlens.plans import prices as pr
from gridlens.plans import spot as sp
from gridlens.plans import studies as st
from gridlens.session import ensure_checkpoint_dir, run_folder
from gridlens.sources import ingest, relational
from gridlens.sources.tables import MarketTables, table_path
from gridlens.streaming import hourly


def _t(spark: SparkSession, base: str) -> MarketTables:
    return MarketTables(spark, base)


# Spot prices ---------------------------------------------------------------

def day_ahead_hub_prices(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sp.day_ahead_hub_prices(t.price_obs, t.price_curves)


def real_time_hub_prices(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sp.real_time_hub_prices(t.price_obs, t.price_curves)


def dart_spread(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sp.dart_spread(t.price_obs, t.price_curves)


def on_peak_daily_dart(spark: SparkSession, base: str) -> DataFrame:
    return sp.on_peak_daily_dart(dart_spread(spark, base))


def settlement_point_dart(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sp.settlement_point_dart(t.price_obs, t.price_curves)


def hub_hourly_settlement(spark: SparkSession, base: str) -> DataFrame:
    return sp.hub_hourly_settlement(_t(spark, base).settlement_feed)


def hub_price_correlation(spark: SparkSession, base: str) -> DataFrame:
    return sp.hub_price_correlation(dart_spread(spark, base))


def dart_sign_persistence(spark: SparkSession, base: str) -> DataFrame:
    return sp.dart_sign_persistence(dart_spread(spark, base))


def rolling_dart_mean(spark: SparkSession, base: str) -> DataFrame:
    return sp.rolling_dart_mean(on_peak_daily_dart(spark, base))


def cumulative_dart(spark: SparkSession, base: str) -> DataFrame:
    return sp.cumulative_dart(on_peak_daily_dart(spark, base))


def hub_monthly_dart_matrix(spark: SparkSession, base: str) -> DataFrame:
    return sp.hub_monthly_dart_matrix(on_peak_daily_dart(spark, base))


def hub_location_spreads(spark: SparkSession, base: str) -> DataFrame:
    return sp.hub_location_spreads(day_ahead_hub_prices(spark, base), real_time_hub_prices(spark, base))


def rt_price_extremes_monthly(spark: SparkSession, base: str) -> DataFrame:
    return sp.rt_price_extremes_monthly(real_time_hub_prices(spark, base))


def dart_hourly_shape(spark: SparkSession, base: str) -> DataFrame:
    return sp.dart_hourly_shape(dart_spread(spark, base))


def hub_price_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return sp.hub_price_reconciliation(hub_hourly_settlement(spark, base), real_time_hub_prices(spark, base))


# Price series ----------------------------------------------------------------

def hourly_price_grid(spark: SparkSession, base: str) -> DataFrame:
    return pr.hourly_price_grid(_t(spark, base).price_obs)


def price_backfill(spark: SparkSession, base: str) -> DataFrame:
    return pr.price_backfill(_t(spark, base).price_obs)


def daily_price_means(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return pr.daily_price_means(t.price_obs, t.price_curves)


def weekly_price_means(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return pr.weekly_price_means(t.price_obs, t.price_curves)


def monthly_price_means(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return pr.monthly_price_means(t.price_obs, t.price_curves)


def seasonal_price_norm(spark: SparkSession, base: str) -> DataFrame:
    return pr.seasonal_price_norm(monthly_price_means(spark, base))


def price_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return pr.price_quantiles_approx(t.price_obs, t.price_curves)


def price_curve_completeness(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return pr.price_curve_completeness(t.price_obs, t.price_curves)


def active_curves_per_day_approx(spark: SparkSession, base: str) -> DataFrame:
    return pr.active_curves_per_day_approx(_t(spark, base).price_obs)


def node_price_clusters(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return pr.node_price_clusters(t.price_obs, t.price_curves)


# Fundamentals ------------------------------------------------------------------

def load_actuals(spark: SparkSession, base: str) -> DataFrame:
    return fd.load_actuals(_t(spark, base).forecast_obs)


def load_forecasts(spark: SparkSession, base: str) -> DataFrame:
    return fd.load_forecasts(_t(spark, base).forecast_obs)


def load_forecast_error(spark: SparkSession, base: str) -> DataFrame:
    return fd.load_forecast_error(_t(spark, base).forecast_obs)


def load_forecast_error_monthly(spark: SparkSession, base: str) -> DataFrame:
    return fd.load_forecast_error_monthly(load_forecast_error(spark, base))


def load_forecast_error_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return fd.load_forecast_error_by_hour(load_forecast_error(spark, base))


def renewable_forecast(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return fd.renewable_forecast(t.forecast_obs, t.forecast_curves)


def renewable_actuals(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return fd.renewable_actuals(t.forecast_obs, t.forecast_curves)


def temperature_forecast(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return fd.temperature_forecast(t.forecast_obs, t.forecast_curves)


def renewables_daily(spark: SparkSession, base: str) -> DataFrame:
    return fd.renewables_daily(renewable_actuals(spark, base))


def renewables_monthly(spark: SparkSession, base: str) -> DataFrame:
    return fd.renewables_monthly(renewables_daily(spark, base))


def outage_totals(spark: SparkSession, base: str) -> DataFrame:
    return fd.outage_totals(_t(spark, base).outages)


def outage_monthly_sums(spark: SparkSession, base: str) -> DataFrame:
    return fd.outage_monthly_sums(outage_totals(spark, base))


def wind_forecast_feed(spark: SparkSession, base: str) -> DataFrame:
    return fd.wind_forecast_feed(_t(spark, base).renewable_feed)


def solar_forecast_feed(spark: SparkSession, base: str) -> DataFrame:
    return fd.solar_forecast_feed(_t(spark, base).renewable_feed)


def wind_generation(spark: SparkSession, base: str) -> DataFrame:
    return fd.wind_generation(_t(spark, base).renewable_feed)


def feed_decimal_cast(spark: SparkSession, base: str) -> DataFrame:
    return fd.feed_decimal_cast(_t(spark, base).settlement_feed)


def feed_earliest_date(spark: SparkSession, base: str) -> DataFrame:
    return fd.feed_earliest_date(_t(spark, base).renewable_feed)


# Forwards ------------------------------------------------------------------------

def forward_curve(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return fw.forward_curve(t.forward_prices, t.forwards, t.forward_codes, t.imports)


def gas_forward_curve(spark: SparkSession, base: str) -> DataFrame:
    return fw.gas_forward_curve(forward_curve(spark, base))


def north_power_forwards(spark: SparkSession, base: str) -> DataFrame:
    return fw.north_power_forwards(forward_curve(spark, base))


def north_heat_rate(spark: SparkSession, base: str) -> DataFrame:
    return fw.north_heat_rate(forward_curve(spark, base))


def west_heat_rate(spark: SparkSession, base: str) -> DataFrame:
    return fw.west_heat_rate(forward_curve(spark, base))


def gas_nearby_contracts(spark: SparkSession, base: str) -> DataFrame:
    return fw.gas_nearby_contracts(gas_forward_curve(spark, base))


def gas_calendar_spreads(spark: SparkSession, base: str) -> DataFrame:
    return fw.gas_calendar_spreads(gas_nearby_contracts(spark, base))


def gas_and_heat_rate(spark: SparkSession, base: str) -> DataFrame:
    curve = forward_curve(spark, base)
    return fw.gas_and_heat_rate(fw.gas_nearby_contracts(fw.gas_forward_curve(curve)),
                                fw.north_heat_rate(curve))


def fixed_lead_price(spark: SparkSession, base: str, tdelta: int = -14,
                     as_of: str | None = None) -> DataFrame:
    return fw.fixed_lead_price(north_power_forwards(spark, base), tdelta, as_of)


def term_structure(spark: SparkSession, base: str, **snapshots) -> DataFrame:
    """Named arguments (``enter_date`` and the others) as in ``forwards.term_structure``."""
    return fw.term_structure(north_power_forwards(spark, base), **snapshots)


def forward_curve_daily_change(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return fw.forward_curve_daily_change(t.forward_prices, t.forwards, t.forward_codes)


# Studies -------------------------------------------------------------------------

def _report_curve(spark: SparkSession, base: str) -> DataFrame:
    """The few contracts that reports combine, decoded once and kept in the
    shared folder; their legs then read this slice instead of the settlements."""
    ensure_checkpoint_dir(spark)
    return fw.report_contracts(forward_curve(spark, base)).checkpoint()


def forward_basis(spark: SparkSession, base: str) -> DataFrame:
    return st.forward_basis(north_power_forwards(spark, base), on_peak_daily_dart(spark, base))


def weekly_basis(spark: SparkSession, base: str) -> DataFrame:
    return st.weekly_basis(forward_basis(spark, base))


def basis_by_month(spark: SparkSession, base: str) -> DataFrame:
    return st.basis_by_month(weekly_basis(spark, base))


def week_basis_sum_by_month(spark: SparkSession, base: str) -> DataFrame:
    return st.week_basis_sum_by_month(weekly_basis(spark, base))


def power_gas_basis(spark: SparkSession, base: str) -> DataFrame:
    curve = _report_curve(spark, base)
    basis = st.forward_basis(fw.north_power_forwards(curve), on_peak_daily_dart(spark, base))
    nearby = fw.gas_nearby_contracts(fw.gas_forward_curve(curve))
    return st.power_gas_basis(basis, fw.gas_calendar_spreads(nearby))


def weekly_power_gas_basis(spark: SparkSession, base: str) -> DataFrame:
    return st.weekly_power_gas_basis(power_gas_basis(spark, base))


def da_basis_sum_by_month(spark: SparkSession, base: str) -> DataFrame:
    return st.da_basis_sum_by_month(power_gas_basis(spark, base))


def gas_spread_by_month(spark: SparkSession, base: str) -> DataFrame:
    return st.gas_spread_by_month(power_gas_basis(spark, base))


def storage_seasonal_norm(spark: SparkSession, base: str) -> DataFrame:
    return st.storage_seasonal_norm(_t(spark, base).gas_storage)


def storage_delta(spark: SparkSession, base: str) -> DataFrame:
    storage = _t(spark, base).gas_storage
    return st.storage_delta(gas_nearby_contracts(spark, base), storage,
                            st.storage_seasonal_norm(storage))


def inventory_by_month(spark: SparkSession, base: str) -> DataFrame:
    return st.inventory_by_month(storage_delta(spark, base))


def storage_delta_by_month(spark: SparkSession, base: str) -> DataFrame:
    return st.storage_delta_by_month(storage_delta(spark, base))


def short_hedge_table(spark: SparkSession, base: str, **strategy) -> DataFrame:
    """Named arguments (``start_date`` and the others) as in ``studies.short_hedge_table``."""
    return st.short_hedge_table(north_power_forwards(spark, base),
                                on_peak_daily_dart(spark, base), **strategy)


def strategy_features(spark: SparkSession, base: str) -> DataFrame:
    curve = _report_curve(spark, base)
    strategy = st.short_hedge_table(fw.north_power_forwards(curve), on_peak_daily_dart(spark, base))
    gas_hr = fw.gas_and_heat_rate(fw.gas_nearby_contracts(fw.gas_forward_curve(curve)),
                                  fw.north_heat_rate(curve))
    return st.strategy_features(strategy, renewables_daily(spark, base), gas_hr)


def monthly_spread_vs_renewables(spark: SparkSession, base: str) -> DataFrame:
    return st.monthly_spread_vs_renewables(strategy_features(spark, base))


def weekly_spread_vs_gas(spark: SparkSession, base: str) -> DataFrame:
    return st.weekly_spread_vs_gas(strategy_features(spark, base))


def feature_correlation(spark: SparkSession, base: str) -> DataFrame:
    return st.feature_correlation(strategy_features(spark, base))


def implied_heat_rate(spark: SparkSession, base: str) -> DataFrame:
    return st.implied_heat_rate(on_peak_daily_dart(spark, base), gas_and_heat_rate(spark, base))


def dart_fundamentals_regression(spark: SparkSession, base: str) -> DataFrame:
    return st.dart_fundamentals_regression(on_peak_daily_dart(spark, base),
                                           renewables_daily(spark, base),
                                           load_actuals(spark, base), outage_totals(spark, base))


def daily_forward_marks(spark: SparkSession, base: str, max_age: int = 5) -> DataFrame:
    t = _t(spark, base)
    return fw.daily_forward_marks(t.forward_prices, t.forwards, max_age)


def power_gas_hedge_ratio(spark: SparkSession, base: str, window_days: int = 60) -> DataFrame:
    return fw.power_gas_hedge_ratio(north_power_forwards(spark, base), gas_forward_curve(spark, base), window_days)


def price_spike_outages(spark: SparkSession, base: str, limit: float = 1000.0) -> DataFrame:
    t = _t(spark, base)
    return pr.price_spike_outages(t.price_obs, t.price_curves, fd.outage_totals(t.outages), limit)


def forward_premium_by_lead(spark: SparkSession, base: str) -> DataFrame:
    return st.forward_premium_by_lead(north_power_forwards(spark, base), on_peak_daily_dart(spark, base))


def wind_forecast_error_by_lead(spark: SparkSession, base: str) -> DataFrame:
    return fd.wind_forecast_error_by_lead(_t(spark, base).renewable_feed)


def north_price_forecast(spark: SparkSession, base: str) -> DataFrame:
    return outlook.north_price_forecast(day_ahead_hub_prices(spark, base), load_forecasts(spark, base),
                                        temperature_forecast(spark, base), renewable_forecast(spark, base))


def load_forecast_correction(spark: SparkSession, base: str) -> DataFrame:
    return outlook.load_forecast_correction(_t(spark, base).forecast_obs)


# Loads, exports and maintained tables ------------------------------------------

def negative_basis_days(spark: SparkSession, base: str) -> DataFrame:
    """Delivery days with a deeply negative two-week basis, exported as CSV
    for review under the shared folder; returns the exported rows."""
    rows = st.negative_basis_days(forward_basis(spark, base))
    return ingest.export_rows(rows, f"{run_folder(spark, 'negative_basis_days')}/export")


def storage_report_ingest(spark: SparkSession, base: str) -> DataFrame:
    reports = ingest.read_storage_reports(spark, table_path(base, "gas_storage"))
    return ingest.ingest_storage_reports(spark, reports,
                                         f"{run_folder(spark, 'storage')}/gas_storage")


def price_obs_ingest(spark: SparkSession, base: str, out_dir: str | None = None,
                     dates: Iterable | None = None) -> DataFrame:
    """Load the observations of ``dates`` (None: all) into the curated table at
    ``out_dir`` (None: a new one) and return the whole table."""
    t = _t(spark, base)
    return ingest.ingest_price_obs(spark, t.price_obs, t.price_curves,
                                   out_dir or run_folder(spark, "price_obs"), dates)[0]


def forecast_obs_ingest(spark: SparkSession, base: str, out_dir: str | None = None,
                        dates: Iterable | None = None) -> DataFrame:
    """As ``price_obs_ingest``, for forecasts and actuals."""
    t = _t(spark, base)
    return ingest.ingest_forecast_obs(spark, t.forecast_obs, t.forecast_curves,
                                      out_dir or run_folder(spark, "forecast_obs"), dates)[0]


def forward_settlement_upsert(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merge the settlement files under ``base`` into the settlement table at
    ``out_dir`` (None: a new one) and return the whole table."""
    t = _t(spark, base)
    return ingest.upsert_settlements(spark, t.table("settlement_files"), t.forwards,
                                     out_dir or run_folder(spark, "settlements"))


def storage_workbook_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load the storage reports from their spreadsheet files; returns the usable files' reports."""
    return ingest.ingest_storage_workbooks(_t(spark, base).table("storage_workbooks"),
                                           f"{run_folder(spark, 'storage_workbooks')}/reports")[0]


def gas_curve_export(spark: SparkSession, base: str, files: int = 16) -> DataFrame:
    """Export the gas curve as ``files`` files that are sorted overall."""
    keys = ["curve_source", "market", "product", "hub", "commodity", "strip", "contract", "lbl"]
    return ingest.export_sorted(gas_forward_curve(spark, base), f"{run_folder(spark, 'gas_curve')}/export", keys, files)


def load_forecast_error_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """As ``rt_hub_price_stream``, for the hourly load forecast error."""
    out = out_dir or run_folder(spark, "load_forecast_error")
    hourly.start_load_forecast_error(hourly.forecast_obs_stream(spark, base, "forecast_obs.parquet"), out).awaitTermination()
    return hourly.read_load_forecast_error(spark, out)


def price_limits_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Sum up each month's prices once, keep the summaries as a table and derive all limits from it."""
    obs, path = _t(spark, base).price_obs, f"{run_folder(spark, 'price_sketches')}/months"
    pr.month_sketches(obs).write.mode("errorifexists").parquet(path)
    return pr.price_limits_by_hour(obs, spark.read.parquet(path))


def relational_price_extract(spark: SparkSession, base: str, start: str | None = None,
                             end: str | None = None) -> DataFrame:
    """RT hub observations from ``start`` up to ``end`` (None: unbounded)."""
    t = _t(spark, base)
    return relational.extract_rt_hub_prices(t.price_obs, t.price_curves, start, end)


def rt_hub_price_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run the maintained RT hub table over the observation files in ``base``
    until they are all processed, then return the table. Given the same
    ``out_dir`` again, it goes on where it stopped."""
    out = out_dir or run_folder(spark, "rt_hub_prices")
    stream = hourly.price_obs_stream(spark, base, "price_obs.parquet")
    hourly.start_rt_hub_prices(stream, _t(spark, base).price_curves, out).awaitTermination()
    return hourly.read_rt_hub_prices(spark, out)


def hub_settlement_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """As ``rt_hub_price_stream``, for the vendor's hub settlements."""
    out = out_dir or run_folder(spark, "hub_settlements")
    stream = hourly.settlement_feed_stream(spark, base, "settlement_feed.parquet")
    hourly.start_hub_settlements(stream, out).awaitTermination()
    return hourly.read_hub_settlements(spark, out)


def _refresh_steps():
    """Datasets of the refresh in dependency order. Each step builds from the
    raw tables ``t`` or from tables already written in this run (``w``)."""
    return [
        ("day_ahead_hub_prices", lambda t, w: sp.day_ahead_hub_prices(t.price_obs, t.price_curves)),
        ("real_time_hub_prices", lambda t, w: sp.real_time_hub_prices(t.price_obs, t.price_curves)),
        ("dart_spread", lambda t, w: sp.dart_from_hourly(w("real_time_hub_prices"),
                                                         w("day_ahead_hub_prices"))),
        ("on_peak_daily_dart", lambda t, w: sp.on_peak_daily_dart(w("dart_spread"))),
        ("hub_hourly_settlement", lambda t, w: sp.hub_hourly_settlement(t.settlement_feed)),
        ("load_actuals", lambda t, w: fd.load_actuals(t.forecast_obs)),
        ("load_forecasts", lambda t, w: fd.load_forecasts(t.forecast_obs)),
        ("load_forecast_error", lambda t, w: fd.load_error_from_wide(w("load_actuals"),
                                                                    w("load_forecasts"))),
        ("renewable_forecast", lambda t, w: fd.renewable_forecast(t.forecast_obs, t.forecast_curves)),
        ("renewable_actuals", lambda t, w: fd.renewable_actuals(t.forecast_obs, t.forecast_curves)),
        ("temperature_forecast", lambda t, w: fd.temperature_forecast(t.forecast_obs,
                                                                      t.forecast_curves)),
        ("outage_totals", lambda t, w: fd.outage_totals(t.outages)),
        ("wind_generation", lambda t, w: fd.wind_generation(t.renewable_feed)),
        ("forward_curve", lambda t, w: fw.forward_curve(t.forward_prices, t.forwards,
                                                        t.forward_codes, t.imports)),
        ("gas_forward_curve", lambda t, w: fw.gas_forward_curve(w("forward_curve"))),
        ("gas_nearby_contracts", lambda t, w: fw.gas_nearby_contracts(w("gas_forward_curve"))),
        ("north_power_forwards", lambda t, w: fw.north_power_forwards(w("forward_curve"))),
        ("fixed_lead_price", lambda t, w: fw.fixed_lead_price(w("north_power_forwards"))),
        ("term_structure", lambda t, w: fw.term_structure(w("north_power_forwards"))),
        ("wind_forecast_feed", lambda t, w: fd.wind_forecast_feed(t.renewable_feed)),
        ("solar_forecast_feed", lambda t, w: fd.solar_forecast_feed(t.renewable_feed)),
        ("north_heat_rate", lambda t, w: fw.north_heat_rate(w("forward_curve"))),
        ("west_heat_rate", lambda t, w: fw.west_heat_rate(w("forward_curve"))),
    ]


REFRESH_DATASETS = tuple(name for name, _ in _refresh_steps())


def market_dataset_refresh(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the spot, fundamentals and forward datasets and write each as a
    Parquet table under ``out_dir`` (default: a new folder under the shared
    folder; existing tables are never replaced, so pass a new folder).

    Downstream datasets read the tables written before them (the spread from
    the hourly DA and RT tables, the forward views from the decoded curve), so
    each raw table is scanned and joined once per dataset family and every
    written table cuts the lineage behind it. Returns one row per dataset:
    name, path and row count, counted from the written table.
    """
    out_dir = out_dir or run_folder(spark, "market_datasets")
    t = _t(spark, base)

    def written(name: str) -> DataFrame:
        return spark.read.parquet(f"{out_dir}/{name}")

    summaries = []
    for name, build in _refresh_steps():
        path = f"{out_dir}/{name}"
        build(t, written).write.mode("errorifexists").parquet(path)
        summaries.append(written(name).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("dataset"), F.lit(path).alias("path"), "rows"))
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result

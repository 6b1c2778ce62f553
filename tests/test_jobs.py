"""Jobs without reference SQL: approximations against exact answers, the
regression against numpy, clusters on built profiles, loads, upserts and
streams against batch results, and plan shape.

Hand-written rows in these tests (prices, curves, settlements) are made up
for the tests and describe no real market."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import compare_frames, duckdb_result
from gridlens import jobs
from gridlens.operators.stats import ols_fit
from gridlens.plans import spot as sp
from gridlens.plans import studies as st
from gridlens.sources import ingest
from gridlens.sources.tables import SCHEMAS

TS = dt.datetime


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_quantiles_rank_within_tolerance(spark, data_dir, tables):
    base = str(data_dir / tables)
    got = jobs.price_quantiles_approx(spark, base).toPandas()
    raw = duckdb_result(base, """
        SELECT c.settlement_point, c.market_type, o.value FROM price_obs o
        JOIN price_curves c ON o.pcid = c.pcid
        WHERE o.start_time IS NOT NULL AND o.value IS NOT NULL AND NOT isnan(o.value)""")
    groups = {k: np.sort(g["value"].to_numpy()) for k, g in
              raw.groupby(["settlement_point", "market_type"], dropna=False)}
    assert len(got) == len(groups)
    for row in got.itertuples():
        key = (row.settlement_point, row.market_type if row.market_type is not None else np.nan)
        vals = next(v for k, v in groups.items()
                    if k[0] == key[0] and (k[1] == key[1] or (pd.isna(k[1]) and pd.isna(key[1]))))
        n = len(vals)
        assert row.n == n
        for q, p in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            lo = np.searchsorted(vals, p, "left") + 1
            hi = np.searchsorted(vals, p, "right")
            target = math.ceil(q * n)
            assert lo <= hi, "quantile must be a value of the group"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_active_curves_close_to_exact(spark, data_dir, tables):
    base = str(data_dir / tables)
    got = jobs.active_curves_per_day_approx(spark, base).toPandas()
    exact = duckdb_result(base, """
        SELECT CAST(start_time AS DATE) AS date, count(DISTINCT pcid) AS curves, count(*) AS rows
        FROM price_obs WHERE start_time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
        GROUP BY 1""")
    got["date"] = pd.to_datetime(got["date"])
    exact["date"] = pd.to_datetime(exact["date"])
    m = got.merge(exact, on="date", suffixes=("", "_exact"))
    assert len(m) == len(exact) == len(got)
    assert (m["rows"] == m["rows_exact"]).all()
    rel = (m["curves"] - m["curves_exact"]).abs() / m["curves_exact"]
    assert (rel <= 0.05).mean() >= 0.95


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(200, 3)) * [1000.0, 50.0, 3.0] + [20000.0, 300.0, 1.0]
    y = 2.0 + x @ [0.001, -0.3, 4.0] + rng.normal(size=200)
    pdf = pd.DataFrame(np.column_stack([y, x]), columns=["y", "a", "b", "c"])
    pdf.loc[5, "a"] = np.nan
    got = ols_fit(spark.createDataFrame(pdf), "y", ["a", "b", "c"]).toPandas()
    clean = pdf.dropna()
    design = np.column_stack([np.ones(len(clean)), clean[["a", "b", "c"]].to_numpy()])
    want, *_ = np.linalg.lstsq(design, clean["y"].to_numpy(), rcond=None)
    assert list(got["term"]) == ["intercept", "a", "b", "c"]
    assert np.allclose(got["coefficient"], want, rtol=1e-6, atol=1e-9)
    assert (got["n"] == 199).all()


def test_ols_needs_enough_independent_rows(spark):
    few = spark.createDataFrame(pd.DataFrame({"y": [1.0, 2, 3, 4], "a": [1.0, 2, 3, 5]}))
    assert ols_fit(few, "y", ["a"]).count() == 0
    same = spark.createDataFrame(pd.DataFrame({"y": np.arange(10.0), "a": np.arange(10.0),
                                               "b": 2 * np.arange(10.0)}))
    assert ols_fit(same, "y", ["a", "b"]).count() == 0


def test_regression_job_runs(spark, data_dir):
    out = jobs.dart_fundamentals_regression(spark, str(data_dir / "sf0.01")).toPandas()
    assert list(out.columns) == ["term", "coefficient", "n"]
    assert len(out) in (0, 5)


def _raw_prices(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["price_obs"])


def test_ingest_keeps_late_rows_and_replaces_only_the_given_dates(spark, scratch):
    # Made-up observations: copies, a row without a time, an unknown curve.
    curves = spark.createDataFrame([(1, "HB_NORTH", 60, "DAM")], SCHEMAS["price_curves"])
    rows = [(1, TS(2023, 1, 1, 0), 1.0), (1, TS(2023, 1, 1, 0), 1.0), (1, TS(2023, 1, 2, 0), 2.0),
            (1, None, 3.0), (7, TS(2023, 1, 1, 1), 4.0)]
    curated, quarantine = ingest.ingest_price_obs(spark, _raw_prices(spark, rows), curves, scratch)
    assert curated.count() == 3
    assert sorted(r.reason for r in quarantine.collect()) == ["null start_time", "unknown pcid"]
    # A second file brings a late row of the first day, and a change to the second day.
    rows += [(1, TS(2023, 1, 1, 2), 5.0), (1, TS(2023, 1, 2, 1), 6.0)]
    for _ in range(2):
        curated, quarantine = ingest.ingest_price_obs(spark, _raw_prices(spark, rows), curves, scratch,
                                                      [dt.date(2023, 1, 1)])
        assert sorted((r.start_time, r.value) for r in curated.collect()) == [
            (TS(2023, 1, 1, 0), 1.0), (TS(2023, 1, 1, 0), 1.0), (TS(2023, 1, 1, 2), 5.0), (TS(2023, 1, 2, 0), 2.0)]
        assert quarantine.count() == 2
    curated, quarantine = ingest.ingest_price_obs(spark, _raw_prices(spark, rows), curves, scratch)
    assert (curated.count(), quarantine.count()) == (5, 2)


def test_first_ingest_without_bad_rows(spark, scratch):
    curves = spark.createDataFrame([(1, "LoadActuals")], SCHEMAS["forecast_curves"])
    raw = spark.createDataFrame([(1, TS(2023, 1, 1, 0), float("nan"))], SCHEMAS["forecast_obs"])
    curated, quarantine = ingest.ingest_forecast_obs(spark, raw, curves, scratch)
    assert [r.value for r in curated.collect()] == [None] and quarantine.count() == 0


def test_location_spreads_keep_hours_of_one_market(spark):
    da = spark.createDataFrame([(TS(2023, 1, 1, 0), 1.0, 3.0, 5.0, 7.0)],
                               "start_time timestamp_ntz, north_da double, west_da double, south_da double, houston_da double")
    rt = spark.createDataFrame([(TS(2023, 1, 1, 1), 2.0, 1.0, 1.0, 1.0)],
                               "start_time timestamp_ntz, north_rt double, west_rt double, south_rt double, houston_rt double")
    out = sp.hub_location_spreads(da, rt).orderBy("start_time").collect()
    assert [(r.west_north_da, r.west_north_rt) for r in out] == [(2.0, None), (None, -1.0)]


def test_hedge_marks_days_and_features_have_one_row_per_day(spark):
    day = dt.date
    power = spark.createDataFrame(
        [(t, s, p, "END") for s, p in ((day(2021, 2, 15), 30.0), (day(2021, 3, 1), 40.0), (day(2021, 3, 2), 9000.0),
                                       (day(2021, 3, 3), None), (day(2021, 3, 4), 22.0))
         for t in (s - dt.timedelta(14), s)], "trade_date date, strip date, settlement_price double, contract string")
    on_peak = spark.createDataFrame([(TS(2021, m, d), 20.0, 1.0) for m, d in ((2, 15), (3, 1), (3, 2), (3, 3), (3, 4))],
                                    "start_time timestamp_ntz, north_da double, north_dart double")
    hedge = st.short_hedge_table(power, on_peak, as_of="2021-04-01")
    got = [(r.trade_date.day, r.pnl, r.storm, r.outlier, r.counted, r.cum_pnl) for r in hedge.orderBy("trade_date").collect()]
    assert got == [(15, 17600.0, True, False, False, None), (1, 33600.0, False, False, True, 33600.0),
                   (2, 14369600.0, False, True, False, None), (3, None, False, False, True, None),
                   (4, 4800.0, False, False, True, 38400.0)]
    every = st.short_hedge_table(power, on_peak, as_of="2021-04-01", include_uri=True, include_outliers=True)
    assert every.where("counted").count() == 5
    renewables = spark.createDataFrame([(TS(2021, 3, d), 1.0, 1.0, 2.0, 2.0) for d in (1, 3, 4)],
                                       "start_time timestamp_ntz, wind_rt double, wind_ma15 double, solar_rt double, solar_ma15 double")
    gas = spark.createDataFrame([(day(2021, 3, 1), 2.0, 8.0), (day(2021, 3, 1), 4.0, 8.0), (day(2021, 3, 4), 5.0, 9.0)],
                                "date date, gas_price double, hr double")
    features = st.strategy_features(hedge, renewables, gas)
    assert sorted((r.trade_date.day, r.gas_price) for r in features.collect()) == [(1, 3.0), (4, 5.0)]
    assert st.with_leads(features, 1).where("trade_date = '2021-03-01'").first().lead_gas == 5.0


def test_jobs_pass_parameters_on(spark, data_dir):
    base = str(data_dir / "sf0.001")
    leads = jobs.fixed_lead_price(spark, base, tdelta=-7, as_of="2022-01-01").where("day is null")
    assert {r[0] for r in leads.selectExpr("datediff(strip, quote_trade_date)").distinct().collect()} == {7}
    snapshots = jobs.term_structure(spark, base, enter_date="2022-03-02", window_1=1)
    assert {str(r[0]) for r in snapshots.select("trade_date").distinct().collect()} <= {"2022-03-01", "2022-02-28", "2022-02-18"}
    some = jobs.relational_price_extract(spark, base, "2021-01-01", "2021-01-02")
    assert {str(r[0]) for r in some.selectExpr("date(start_time)").distinct().collect()} == {"2021-01-01"}


@pytest.mark.parametrize("name", ["power_gas_basis", "feature_correlation"])
def test_reports_read_the_settlements_once(spark, data_dir, name):
    """They do while the decoded slice is kept; the report itself starts from that."""
    assert "forward_prices.parquet" not in _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["dart_spread", "forward_basis", "storage_delta",
                                  "load_forecast_error", "gas_nearby_contracts",
                                  "settlement_point_dart", "hub_price_correlation"])
def test_plans_stay_in_the_jvm_without_products(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    base = str(data_dir / "sf0.001")
    plan = _plan(jobs.gas_forward_curve(spark, base))
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThan(trade_date,2019-01-01)" in plan
    plan = _plan(jobs.day_ahead_hub_prices(spark, base))
    assert "ReadSchema: struct<pcid:bigint,start_time:timestamp_ntz,value:double>" in plan
    assert "ReadSchema: struct<pcid:bigint,settlement_point:string,interval_minutes:int,market_type:string>" in plan


@pytest.mark.parametrize("name", ["dart_spread", "on_peak_daily_dart", "fixed_lead_price",
                                  "storage_seasonal_norm", "renewables_daily"])
def test_results_ignore_partitioning_and_time_zone(spark, data_dir, name):
    base = str(data_dir / "sf0.001")
    want = getattr(jobs, name)(spark, base).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = getattr(jobs, name)(spark, base).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert compare_frames(got, want) is None, compare_frames(got, want)


def test_export_round_trip(spark, data_dir):
    rows = jobs.negative_basis_days(spark, str(data_dir / "sf0.01")).toPandas()
    assert (rows["basis"] < -20).all()
    want = jobs.forward_basis(spark, str(data_dir / "sf0.01")).where(F.col("basis") < -20).toPandas()
    assert compare_frames(rows, want) is None


def test_refresh_writes_every_dataset(spark, data_dir, scratch):
    base = str(data_dir / "sf0.001")
    summary = {r.dataset: r.rows for r in
               jobs.market_dataset_refresh(spark, base, f"{scratch}/out").collect()}
    assert set(summary) == set(jobs.REFRESH_DATASETS)
    assert summary["dart_spread"] == jobs.dart_spread(spark, base).count()
    assert summary["forward_curve"] == jobs.forward_curve(spark, base).count()


def test_refresh_tables_equal_direct_datasets(spark, data_dir, scratch):
    base = str(data_dir / "sf0.001")
    jobs.market_dataset_refresh(spark, base, f"{scratch}/out").collect()
    for name in ("dart_spread", "on_peak_daily_dart", "load_forecast_error",
                 "gas_nearby_contracts", "north_heat_rate"):
        got = spark.read.parquet(f"{scratch}/out/{name}").toPandas()
        want = getattr(jobs, name)(spark, base).toPandas()
        assert compare_frames(got, want) is None, (name, compare_frames(got, want))


@pytest.mark.parametrize("name", ["dart_spread", "on_peak_daily_dart", "settlement_point_dart",
                                  "real_time_hub_prices", "hourly_price_grid"])
def test_observations_are_read_once(spark, data_dir, name):
    import re
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    scans = re.findall(r"FileScan parquet \[[^\]]*\] .*?price_obs\.parquet", plan)
    assert len(scans) == 1, f"{name} reads the observations {len(scans)} times"


def test_regression_job_matches_numpy_on_the_tables(spark, data_dir):
    from gridlens.plans.sql import load_sql
    base = str(data_dir / "sf0.01")
    got = jobs.dart_fundamentals_regression(spark, base).toPandas()
    parts = {n: duckdb_result(base, load_sql(n)) for n in
             ("on_peak_daily_dart", "renewables_daily", "load_actuals", "outage_totals")}
    day = {n: pd.to_datetime(df["start_time"]).dt.normalize() for n, df in parts.items()}
    y = pd.DataFrame({"day": day["on_peak_daily_dart"], "north_dart": parts["on_peak_daily_dart"]["north_dart"]})
    r = pd.DataFrame({"day": day["renewables_daily"], "wind_rt": parts["renewables_daily"]["wind_rt"],
                      "solar_rt": parts["renewables_daily"]["solar_rt"]})
    load = (pd.DataFrame({"day": day["load_actuals"], "load": parts["load_actuals"]["total"]})
            .groupby("day", as_index=False)["load"].mean())
    out = (pd.DataFrame({"day": day["outage_totals"],
                         "outage": parts["outage_totals"]["tot_resource_cap_out"]})
           .groupby("day", as_index=False)["outage"].mean())
    samples = y.merge(r, on="day").merge(load, on="day").merge(out, on="day").dropna()
    terms = ["wind_rt", "solar_rt", "load", "outage"]
    if len(samples) < 5:
        assert len(got) == 0
        return
    design = np.column_stack([np.ones(len(samples)), samples[terms].to_numpy()])
    want, *_ = np.linalg.lstsq(design, samples["north_dart"].to_numpy(), rcond=None)
    assert list(got["term"]) == ["intercept"] + terms
    assert (got["n"] == len(samples)).all()
    assert np.allclose(got["coefficient"].to_numpy(), want, rtol=1e-6, atol=1e-9)


def test_relational_query_pushes_the_curve_filter():
    from gridlens.sources.relational import rt_hub_query
    sql = rt_hub_query("obs", "curves")
    assert "FROM obs o JOIN curves c ON o.pcid = c.pcid" in sql
    assert "c.interval_minutes = 15" in sql and "c.market_type = 'RTM'" in sql
    assert "c.settlement_point LIKE 'HB_%'" in sql


def test_relational_extract_bounds_are_half_open(spark):
    from gridlens.sources.relational import extract_rt_hub_prices
    obs = spark.createDataFrame([(2, TS(2023, 1, 1, 0), 1.0), (2, TS(2023, 1, 1, 1), 2.0),
                                 (2, None, 3.0), (1, TS(2023, 1, 1, 0), 4.0)],
                                SCHEMAS["price_obs"])
    curves = spark.createDataFrame([(1, "HB_NORTH", 60, "DAM"), (2, "HB_NORTH", 15, "RTM")],
                                   SCHEMAS["price_curves"])
    out = extract_rt_hub_prices(obs, curves, "2023-01-01 00:00:00", "2023-01-01 01:00:00")
    assert [(r.pcid, r.value) for r in out.collect()] == [(2, 1.0)]


@pytest.mark.parametrize("grid", ["hourly_price_grid", "price_backfill"])
def test_grids_deal_out_hourly_means_day_by_day(spark, data_dir, grid):
    """One row for each day of a curve takes less than half the room of one row per hour."""
    plan = _plan(getattr(jobs, grid)(spark, str(data_dir / "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.index("Generate posexplode(means") < plan.index("REPARTITION_BY_COL")


def test_spreads_of_all_points_deal_out_prices_once(spark, data_dir):
    """Nearly every interval is one row, so grouping twice must not send them twice."""
    assert _plan(jobs.settlement_point_dart(spark, str(data_dir / "sf0.001"))).count("Exchange hashpartitioning") == 1


def test_curated_files_keep_curves_together(spark, scratch):
    """Prices arrive hour by hour; sorted by curve, a date's file repeats names and times closely and stays small."""
    obs = spark.createDataFrame([(c, TS(2023, 1, d, h), float(c)) for d in (1, 2) for h in range(24) for c in (3, 1, 2)], SCHEMAS["price_obs"])
    curves = spark.createDataFrame([(c, f"P{c}", 60, "DAM") for c in (1, 2)], SCHEMAS["price_curves"])
    placed, aside = ingest.ingest_price_obs(spark, obs, curves, f"{scratch}/t")
    assert (placed.count(), aside.count()) == (96, 48)
    files = list(Path(f"{scratch}/t/data").glob("*/date=*/*.parquet"))
    assert len(files) == 2
    for file in files:
        keys = [(r.pcid, r.start_time) for r in spark.read.parquet(str(file)).collect()]
        assert keys == sorted(keys) and len(keys) == 72

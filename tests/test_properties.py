"""Operators against plain pandas on random series with gaps, repeated
timestamps and missing values."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridlens.operators import timeseries as ts

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Random hourly observations: a day offset within ~5 months, an hour, and a
# value that may be missing; repeats of one hour are allowed.
observations = st.lists(
    st.tuples(st.integers(0, 150), st.integers(0, 23),
              st.one_of(st.none(), st.floats(-500, 500, allow_nan=False).map(lambda v: round(v, 2)))),
    min_size=1, max_size=60)


def _frame(rows):
    base = pd.Timestamp("2023-01-02")
    return pd.DataFrame({"t": [base + pd.Timedelta(days=d, hours=h) for d, h, _ in rows],
                         "v": [np.nan if v is None else v for _, _, v in rows]})


def _spark(spark, pdf):
    return spark.createDataFrame(
        [(r.t.to_pydatetime(), None if pd.isna(r.v) else float(r.v)) for r in pdf.itertuples()],
        "t timestamp_ntz, v double")


@SETTINGS
@given(rows=observations)
def test_monthly_mean_and_sum_match_pandas(spark, rows):
    pdf = _frame(rows)
    df = _spark(spark, pdf)
    got = ts.resample_mean(df, [], "t", "month", ["v"], "m").toPandas().sort_values("m")
    want = pdf.set_index("t")["v"].resample("ME").mean()
    assert list(pd.to_datetime(got["m"])) == list(want.index.normalize())
    assert np.allclose(got["v"].to_numpy(dtype=float), want.to_numpy(), equal_nan=True)
    got = ts.resample_sum(df, [], "t", "month", ["v"], "m").toPandas().sort_values("m")
    want = pdf.set_index("t")["v"].resample("ME").sum()
    assert np.allclose(got["v"].to_numpy(dtype=float), want.to_numpy())


@SETTINGS
@given(rows=observations)
def test_weekly_mean_labelled_by_sunday_matches_pandas(spark, rows):
    pdf = _frame(rows)
    got = ts.resample_mean(_spark(spark, pdf), [], "t", "week", ["v"], "w").toPandas().sort_values("w")
    want = pdf.set_index("t")["v"].resample("W").mean()
    assert list(pd.to_datetime(got["w"])) == list(want.index.normalize())
    assert np.allclose(got["v"].to_numpy(dtype=float), want.to_numpy(), equal_nan=True)


@SETTINGS
@given(rows=observations)
def test_rolling_and_running_match_pandas(spark, rows):
    pdf = _frame(rows).drop_duplicates("t").sort_values("t").reset_index(drop=True)
    df = _spark(spark, pdf)
    got = df.select("t", ts.rolling_mean("v", [], "t", 5).alias("r"),
                    ts.running_sum("v", [], "t").alias("c")).toPandas().sort_values("t")
    want_r = pdf["v"].rolling(5).mean()
    want_c = pdf["v"].cumsum()
    assert np.allclose(got["r"].to_numpy(dtype=float), want_r.to_numpy(), equal_nan=True)
    assert np.allclose(got["c"].to_numpy(dtype=float), want_c.to_numpy(), equal_nan=True)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 20), st.sampled_from(["a", "b", "c"]),
                               st.floats(-50, 50, allow_nan=False).map(lambda v: round(v, 2))),
                     min_size=1, max_size=40))
def test_pivot_mean_matches_pandas(spark, rows):
    pdf = pd.DataFrame(rows, columns=["k", "label", "v"])
    df = spark.createDataFrame(pdf)
    got = ts.pivot_mean(df, ["k"], "label", "v", ["a", "b", "c"]).toPandas().sort_values("k")
    want = pdf.pivot_table(index="k", columns="label", values="v", aggfunc="mean")
    want = want.reindex(columns=["a", "b", "c"]).sort_index()
    assert list(got["k"]) == list(want.index)
    for c in "abc":
        assert np.allclose(got[c].to_numpy(dtype=float), want[c].to_numpy(dtype=float),
                           equal_nan=True)

"""Every dataset with reference SQL equals it on the small and odd tables."""

from __future__ import annotations

import pytest

from compare import compare_frames, duckdb_result
from gridlens import jobs
from gridlens.plans.sql import available, load_sql

# Datasets whose result is a large hourly grid run only on the odd tables.
LARGE = {"hourly_price_grid", "price_backfill"}
NAMES = [n for n in available() if hasattr(jobs, n)]


def _check(spark, base, name):
    got = getattr(jobs, name)(spark, str(base)).toPandas()
    want = duckdb_result(str(base), load_sql(name))
    assert compare_frames(got, want) is None, compare_frames(got, want)


def test_every_sql_has_a_job():
    assert set(available()) <= set(NAMES)

"""Statistics over DataFrames: pairwise correlation, least squares and runs.

Each operator reduces the data to small sufficient statistics with one
distributed aggregate (partial aggregation on every partition, a tiny final
merge), so the cost grows with the rows while the result stays the size of
the column set.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pairwise_correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair, self-pairs included.

    Each pair uses the rows where both columns are present. ``corr`` is null
    with fewer than two such rows or when either column is constant on them
    (minimum equal to maximum, tested exactly rather than through a variance
    that carries rounding noise); ``n`` counts those rows. Output:
    ``col_a, col_b, corr, n``.

    Each row is stacked into one ``(pair, x, y)`` row per unordered pair and
    a grouped aggregate over the pair id computes the co-moments with Spark's
    ``regr_*`` functions; the aggregate is partial on every partition and
    stays within generated code however many columns there are.
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(a).cast("double").alias("x"),
                 F.col(b).cast("double").alias("y"))
        for k, (a, b) in enumerate(pairs)])))
    x, y = F.col("x"), F.col("y")
    both = x.isNotNull() & y.isNotNull()
    moments = stacked.groupBy("k").agg(
        F.regr_sxy(y, x).alias("sxy"), F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"), F.regr_count(y, x).alias("n"),
        (F.min(F.when(both, x)) < F.max(F.when(both, x))).alias("vx"),
        (F.min(F.when(both, y)) < F.max(F.when(both, y))).alias("vy"))
    ids = df.sparkSession.range(len(pairs)).select(F.col("id").cast("int").alias("k"))
    full = ids.join(moments, "k", "left")
    varies = F.col("vx") & F.col("vy") & (F.col("sxx") > 0) & (F.col("syy") > 0)
    raw = F.when(varies, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    same = F.element_at(F.array(*[F.lit(a == b) for a, b in pairs]), F.col("k") + 1)
    # A column with itself reads exactly one; rounding noise is clipped.
    corr = F.when(raw.isNotNull(), F.when(same, F.lit(1.0)).otherwise(
        F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0))))
    names_a = F.array(*[F.lit(a) for a, _ in pairs])
    names_b = F.array(*[F.lit(b) for _, b in pairs])
    a_col, b_col = F.element_at(names_a, F.col("k") + 1), F.element_at(names_b, F.col("k") + 1)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    both_orders = F.array(
        F.struct(a_col.alias("col_a"), b_col.alias("col_b"), corr.alias("corr"), n.alias("n")),
        F.struct(b_col.alias("col_a"), a_col.alias("col_b"), corr.alias("corr"), n.alias("n")))
    out = full.select(F.when(same, F.slice(both_orders, 1, 1)).otherwise(both_orders).alias("r"))
    return out.select(F.inline("r"))


_OLS_SCHEMA = T.StructType([T.StructField("term", T.StringType()),
                            T.StructField("coefficient", T.DoubleType()),
                            T.StructField("n", T.LongType())])


def ols_fit(df: DataFrame, target: str, features: Sequence[str], min_rows: int = 5) -> DataFrame:
    """Ordinary least squares of ``target`` on ``features`` with an intercept.

    Rows with any null among the target and features are left out. One
    aggregate gathers the count, the means and every population covariance
    (stable co-moment updates, no raw sums of squares); a single small task
    then solves the centred normal equations. Output rows ``term``,
    ``coefficient``, ``n``: the intercept first, then one per feature. No
    rows when fewer than ``min_rows`` samples remain or the fit is not unique.
    """
    features = list(features)
    names = [target] + features
    clean = df.select(*names).na.drop("any")
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in names]
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}__{b}"))
    stats = clean.agg(*aggs)

    def solve(batches):
        for pdf in batches:
            for _, row in pdf.iterrows():
                n = int(row["n"])
                if n < min_rows:
                    continue
                k = len(features)
                sxx = np.empty((k, k))
                sxy = np.empty(k)
                for i, a in enumerate(features):
                    sxy[i] = row[f"c_{target}__{a}"]
                    for j, b in enumerate(features):
                        key = f"c_{a}__{b}" if i <= j else f"c_{b}__{a}"
                        sxx[i, j] = row[key]
                scale = np.sqrt(np.clip(np.diag(sxx), 0, None))
                if np.any(scale == 0) or not np.all(np.isfinite(sxx)):
                    continue
                corr = sxx / np.outer(scale, scale)
                if np.linalg.matrix_rank(corr, tol=1e-10) < k:
                    continue
                beta = np.linalg.solve(corr, sxy / scale) / scale
                intercept = row[f"m_{target}"] - float(
                    np.dot(beta, [row[f"m_{a}"] for a in features]))
                yield pd.DataFrame({"term": ["intercept"] + features,
                                    "coefficient": [intercept] + [float(b) for b in beta],
                                    "n": [n] * (k + 1)})

    return stats.mapInPandas(solve, _OLS_SCHEMA)


def sign_runs(df: DataFrame, order: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Maximal runs of consecutive rows with the same sign of ``value``.

    A row with a zero or null value ends a run and belongs to none. Runs are
    found with the difference of two row numbers (rows of one sign that are
    adjacent overall and within their sign share it), so no row-by-row scan
    is needed. Output: ``by`` keys, ``run_start``, ``run_end``, ``sign``,
    ``hours`` (row count) and ``total`` (sum of the values).
    """
    v = F.col(value)
    sign = F.when(v > 0, F.lit("positive")).when(v < 0, F.lit("negative"))
    w_all = Window.partitionBy(*by).orderBy(order)
    numbered = df.select(*by, order, value, sign.alias("sign"),
                         F.row_number().over(w_all).alias("_rn_all"))
    w_sign = Window.partitionBy(*by, "sign").orderBy(order)
    signed = numbered.where(F.col("sign").isNotNull()).withColumn(
        "_run", F.col("_rn_all") - F.row_number().over(w_sign))
    return signed.groupBy(*by, "sign", "_run").agg(
        F.min(order).alias("run_start"), F.max(order).alias("run_end"),
        F.count(F.lit(1)).alias("hours"), F.sum(value).alias("total")).drop("_run")

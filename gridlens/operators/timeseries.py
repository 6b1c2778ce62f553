"""Time-series operators: relabelling, long-to-wide means, gap-free grids and
order-dependent windows.

Every operator takes series keys ``by`` so that one job handles every hub,
zone or curve at once; windows are partitioned by those keys and ordered by
time. Aggregates run before windows, so a window partition holds one row per
time bucket of one series (bounded by the calendar span, not by the raw data
volume) even when a single curve carries a large share of the raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import calendar as cal

UNITS = ("hour", "day", "week", "month")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_literal(mapping: Mapping) -> Column:
    """A literal map column built from a small Python mapping."""
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def recode(c: Column | str, mapping: Mapping) -> Column:
    """Relabel codes through ``mapping``; unknown codes become null."""
    return F.try_element_at(map_literal(mapping), _col(c))


def pivot_mean(df: DataFrame, keys: Sequence[str], label: str, value: str,
               labels: Iterable[str]) -> DataFrame:
    """Long to wide: one row per ``keys``, one column per label holding the
    mean of that label's values (null when the label has none).

    The label set is explicit, so no job is spent discovering it and a
    missing label yields an all-null column rather than a missing one. Each
    column is a conditional average, which Spark aggregates partially before
    the shuffle on ``keys``.
    """
    cols = list(dict.fromkeys(labels))
    return df.groupBy(*keys).agg(
        *[F.avg(F.when(F.col(label) == F.lit(name), F.col(value))).alias(name) for name in cols])


def bucket_start(t: Column | str, unit: str) -> Column:
    """Label of the bucket holding ``t``: hour start, day, week-ending Sunday
    or month-end day."""
    if unit == "hour":
        return cal.hour_start(t)
    if unit == "day":
        return F.to_date(_col(t))
    if unit == "week":
        return cal.week_end(t)
    if unit == "month":
        return cal.month_end(t)
    raise ValueError(f"unknown unit {unit!r}; expected one of {UNITS}")


def _missing_buckets(t: Column, nxt: Column, unit: str) -> Column:
    """Labels strictly between consecutive labels ``t`` and ``nxt``."""
    if unit == "hour":
        step = F.expr("INTERVAL 1 HOUR")
        lo, hi = t + step, nxt - step
    elif unit == "day":
        step = F.expr("INTERVAL 1 DAY")
        lo, hi = F.date_add(t, 1), F.date_sub(nxt, 1)
    elif unit == "week":
        step = F.expr("INTERVAL 7 DAY")
        lo, hi = F.date_add(t, 7), F.date_sub(nxt, 7)
    elif unit == "month":
        starts = F.sequence(F.add_months(F.trunc(t, "month"), 1),
                            F.add_months(F.trunc(nxt, "month"), -1), F.expr("INTERVAL 1 MONTH"))
        return F.when(nxt.isNotNull() & (F.months_between(nxt, t) > 1.5),
                      F.transform(starts, lambda d: F.last_day(d)))
    else:
        raise ValueError(f"unknown unit {unit!r}; expected one of {UNITS}")
    return F.when(nxt.isNotNull() & (lo <= hi), F.sequence(lo, hi, step))


def _hours_by_week(rows: DataFrame, by: Sequence[str], time: str) -> tuple[DataFrame, Column]:
    """One row per row and week that it reaches before ``_nxt``, in the order
    of weeks within each partition, and the hours of that week it stands for."""
    hour = F.expr("INTERVAL 1 HOUR")
    last = F.coalesce(F.col("_nxt") - hour, F.col(time))
    monday = lambda t: F.trunc(F.to_date(t), "week")
    weeks = rows.withColumn("_week", F.explode(F.sequence(monday(F.col(time)), monday(last), F.expr("INTERVAL 7 DAY"))))
    start = F.greatest(F.col(time), cal.day_start("_week"))
    end = F.least(last, cal.day_start(F.date_add("_week", 7)) - hour)
    return weeks.sortWithinPartitions("_week", *by, time), F.sequence(start, end, hour)


def fill_gaps(df: DataFrame, by: Sequence[str], time: str, unit: str,
              next_cols: Sequence[str] = ()) -> DataFrame:
    """Make each series gap-free between its first and last bucket.

    ``df`` holds at most one row per ``by`` and ``time`` label. Each row looks
    at the next label of its series and emits the missing labels in between,
    with every other column null. One window and one generator; no spine
    table and no join. For each column in ``next_cols`` a ``<col>_next``
    column carries the next present row's value (a backfill), equal to the
    column itself on present rows.

    Hourly grids of many series come week by week, with the series of a week
    one after another. Their hours then repeat closely and written files stay
    small, even if most hours are filled in.
    """
    w = Window.partitionBy(*by).orderBy(time)
    t = F.col(time)
    others = [c for c in df.columns if c not in by and c != time]
    with_next = df.select(*by, t, *others, F.lead(t).over(w).alias("_nxt"),
                          *[F.lead(F.col(c)).over(w).alias(f"_next_{c}") for c in next_cols])
    if unit == "hour" and by:
        with_next, labels = _hours_by_week(with_next, by, time)
    else:
        empty = F.array().cast(f"array<{df.schema[time].dataType.simpleString()}>")
        labels = F.concat(F.array(t), F.coalesce(_missing_buckets(t, F.col("_nxt"), unit), empty))
    staged = with_next.select(*by, t.alias("_own"), F.explode(labels).alias("_t"), *others,
                              *[f"_next_{c}" for c in next_cols])
    present = F.col("_t") == F.col("_own")
    return staged.select(
        *by, F.col("_t").alias(time),
        *[F.when(present, F.col(c)).alias(c) for c in others],
        *[F.when(present, F.col(c)).otherwise(F.col(f"_next_{c}")).alias(f"{c}_next")
          for c in next_cols])


def resample_mean(df: DataFrame, by: Sequence[str], time: str, unit: str,
                  cols: Sequence[str], label: str | None = None) -> DataFrame:
    """Mean of each column per series and bucket on a gap-free bucket grid;
    empty buckets are null. The bucket label column is named ``label``."""
    label = label or time
    agg = df.groupBy(*by, bucket_start(time, unit).alias(label)).agg(
        *[F.avg(c).alias(c) for c in cols])
    return fill_gaps(agg, by, label, unit)


def resample_sum(df: DataFrame, by: Sequence[str], time: str, unit: str,
                 cols: Sequence[str], label: str | None = None) -> DataFrame:
    """Sum of each column per series and bucket on a gap-free grid; an empty
    bucket, or one with only nulls, sums to 0."""
    label = label or time
    agg = df.groupBy(*by, bucket_start(time, unit).alias(label)).agg(
        *[F.sum(c).alias(c) for c in cols])
    grid = fill_gaps(agg, by, label, unit)
    return grid.select(*by, label, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols])


def rolling_mean(c: Column | str, by: Sequence[str], order: str, rows: int) -> Column:
    """Trailing mean over the row and the ``rows - 1`` rows before it; null
    unless all of them are present."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    c = _col(c)
    return F.when(F.count(c).over(w) == rows, F.avg(c).over(w))


def running_sum(c: Column | str, by: Sequence[str], order: str) -> Column:
    """Running total; a null row stays null and the total resumes after it."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                           Window.currentRow)
    c = _col(c)
    return F.when(c.isNotNull(), F.sum(c).over(w))


def seasonal_mean(c: Column | str, by: Sequence[str], month_end_col: str,
                  years: int = 5) -> Column:
    """Mean of the same calendar month over ``years`` years ending with the
    row's own; null unless every one of those months is present and non-null.

    Expects at most one row per series and month.
    """
    m = F.col(month_end_col)
    w = (Window.partitionBy(*by, F.month(m)).orderBy(F.year(m))
         .rangeBetween(-(years - 1), Window.currentRow))
    c = _col(c)
    return F.when(F.count(c).over(w) == years, F.avg(c).over(w))


def month_year_long(df: DataFrame, month_end_col: str, cols: Sequence[str]) -> DataFrame:
    """A month-by-year matrix in long form: year, month and the value columns."""
    m = F.col(month_end_col)
    return df.select(F.year(m).alias("year"), F.month(m).alias("month"), *cols)

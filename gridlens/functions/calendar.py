"""Calendar expressions on naive wall-clock time.

All functions keep ``timestamp_ntz`` and ``date`` values naive, so results do
not depend on the session time zone: an autumn hour that repeats is simply
averaged and a skipped spring hour is an empty bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour-ending numbers of the on-peak block: 06:00 to 21:59 on every day.
ON_PEAK_FIRST_HE = 7
ON_PEAK_LAST_HE = 22


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour holding ``ts``, as ``timestamp_ntz``."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.lit(0), F.lit(0))


def day_start(d: Column | str) -> Column:
    """Midnight of a date or timestamp, as ``timestamp_ntz``."""
    return F.to_date(_col(d)).cast("timestamp_ntz")


def hour_ending(ts: Column | str) -> Column:
    """Hour ending 1 to 24: the clock hour plus one."""
    return F.hour(_col(ts)) + F.lit(1)


def from_hour_ending(d: Column | str, he: Column | str) -> Column:
    """Interval start of hour ending ``he`` on date ``d``."""
    return F.timestamp_add("HOUR", _col(he) - F.lit(1), day_start(d))


def week_end(d: Column | str) -> Column:
    """Sunday closing the Monday-to-Sunday week that holds ``d``."""
    return F.date_add(F.trunc(F.to_date(_col(d)), "week"), 6)


def month_end(d: Column | str) -> Column:
    """Last day of the month that holds ``d``."""
    return F.last_day(F.to_date(_col(d)))


def month_start(d: Column | str) -> Column:
    return F.trunc(F.to_date(_col(d)), "month")


def nth_month_start(d: Column | str, n: int) -> Column:
    """First day of the ``n``-th calendar month after the month of ``d``."""
    return F.add_months(month_start(d), n)


def is_on_peak(ts: Column | str) -> Column:
    """True from 06:00 to 21:59 on every day, weekends and holidays included."""
    return hour_ending(ts).between(ON_PEAK_FIRST_HE, ON_PEAK_LAST_HE)


def weekend_day_name(d: Column | str) -> Column:
    """'Saturday' or 'Sunday' for weekend days, null on weekdays."""
    dow = F.dayofweek(_col(d))
    return F.when(dow == 7, F.lit("Saturday")).when(dow == 1, F.lit("Sunday"))


def is_weekend(d: Column | str) -> Column:
    return F.dayofweek(_col(d)).isin(1, 7)

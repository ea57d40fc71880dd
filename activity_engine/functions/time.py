"""Time arithmetic in UTC, independent of the session time zone.

Calendar buckets are UTC days and months.  Computing them from epoch
microseconds keeps results identical whatever ``spark.sql.session.timeZone``
a cluster runs with, and keeps the work inside generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp (null stays null)."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def on_dates(ts: str, dates: list[dt.date]) -> Column:
    """Whether a timestamp falls on one of the UTC ``dates``.

    Neighbouring dates form one range of time, and plain ranges reach the
    Parquet scan, which skips what lies outside them.
    """
    found = F.lit(False)
    day, ordered = dt.timedelta(days=1), sorted(set(dates))
    starts = [d for d in ordered if d - day not in set(ordered)]
    ends = [d + day for d in ordered if d + day not in set(ordered)]
    for start, end in zip(starts, ends, strict=True):
        low, high = (dt.datetime.combine(d, dt.time(), tzinfo=dt.timezone.utc) for d in (start, end))
        found = found | ((F.col(ts) >= F.lit(low)) & (F.col(ts) < F.lit(high)))
    return found


def month_start(date: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(date) if isinstance(date, str) else date, "month")


def start_ms(ts: Column | str) -> Column:
    """The timestamp cut to whole seconds, in epoch milliseconds."""
    return F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) * F.lit(1000)


def cutoff_timestamp(as_of: dt.date | str, days: int = 365) -> Column:
    """Midnight UTC of ``as_of`` minus ``days`` days, as a timestamp literal."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    cut = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time(), tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(cut.timestamp()) * 1_000_000))

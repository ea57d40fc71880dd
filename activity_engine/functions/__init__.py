"""Column expressions shared by the operators (all built-in Spark SQL)."""

from activity_engine.functions.time import (
    cutoff_timestamp,
    month_start,
    on_dates,
    start_ms,
    utc_date,
)

__all__ = ["cutoff_timestamp", "month_start", "on_dates", "start_ms", "utc_date"]

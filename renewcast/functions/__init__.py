"""Column-level functions: every one is a native Spark expression (no UDF)."""

from renewcast.functions.scalars import (
    age_at, classify, clock_duration, clock_minutes, elapsed_micros, entitled_days,
    format_hour, fractional_hour, household_root, is_sentinel_exit, micros_to_ts,
    parse_day_first_date, parse_timestamp, range_label, sigmoid, strip_unicode, time_band,
    ts_to_micros, weekday_count, whole_days,
)

__all__ = [
    "age_at", "classify", "clock_duration", "clock_minutes", "elapsed_micros",
    "entitled_days", "format_hour", "fractional_hour", "household_root",
    "is_sentinel_exit", "micros_to_ts", "parse_day_first_date", "parse_timestamp", "range_label",
    "sigmoid", "strip_unicode", "time_band", "ts_to_micros", "weekday_count",
    "whole_days",
]

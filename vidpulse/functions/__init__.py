"""Column expressions shared by the jobs. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
from vidpulse.functions.text import (
    after_last, blank_to_null, counter_or_zero, parse_int_strict, strip_ws,
)
from vidpulse.functions.thumbnails import best_thumbnail, trend_thumbnail
from vidpulse.functions.time import (
    age_seconds, day_of, iso_utc, parse_iso_ts, ts_literal, whole_days_between,
)

__all__ = [
    
    "after_last", "blank_to_null", "counter_or_zero", "parse_int_strict", "strip_ws",
    "best_thumbnail", "trend_thumbnail",
    "age_seconds", "day_of", "iso_utc", "parse_iso_ts", "ts_literal", "whole_days_between",
]

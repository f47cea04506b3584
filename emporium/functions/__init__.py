"""Column expressions shared by the jobs; all run JVM-side except ``normalize_text``."""

from emporium.functions.dates import (
    parse_timestamp, year_month, whole_days_between, hours_between, month_start,
    DATE_PATTERN, NULL_MONTH,
)
from emporium.functions.money import line_total, percentage
from emporium.functions.geo import haversine_km, EARTH_RADIUS_KM
from emporium.functions.text import normalize_text

__all__ = [
    "parse_timestamp", "year_month", "whole_days_between", "hours_between",
    "month_start", "DATE_PATTERN", "NULL_MONTH", "line_total", "percentage",
    "haversine_km", "EARTH_RADIUS_KM", "normalize_text",
]

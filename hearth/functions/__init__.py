"""Column expressions shared by the jobs; all are built-in Spark functions."""

from hearth.functions.columns import (
    MISSING_TOKENS,
    haversine_km,
    month_end_at_or_before,
    nan_to_null,
    normalize_missing,
    parse_yyyymm,
    strict_long,
    sum_or_zero,
    unit_sphere_xyz,
    year_of_yyyymm,
    zip_from_region,
)

__all__ = [
    "MISSING_TOKENS",
    "haversine_km",
    "month_end_at_or_before",
    "nan_to_null",
    "normalize_missing",
    "parse_yyyymm",
    "strict_long",
    "sum_or_zero",
    "unit_sphere_xyz",
    "year_of_yyyymm",
    "zip_from_region",
]

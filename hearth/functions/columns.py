"""Scalar column functions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text cells that mean "missing" in the raw feeds (besides the empty cell).
MISSING_TOKENS = ("NA", "N/A", "NaN", "null", "#N/A")

# Mean Earth radius in km used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN means missing in the feeds: map it to null so sums and means skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def normalize_missing(c, tokens=MISSING_TOKENS) -> Column:
    """Text cell to null when empty or one of the missing-value tokens."""
    c = _col(c)
    return F.when((c == "") | c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def strict_long(c, what: str) -> Column:
    """Integer value of a text key; null or junk fails the job.

    Leading zeros do not matter ('00510' is 510). Surrounding blanks are allowed.
    The error names the offending value so a bad input row is easy to find.
    """
    text = F.trim(_col(c))
    return (F.when(text.rlike(r"^[+-]?[0-9]{1,18}$"), text.cast("bigint"))
            .otherwise(F.raise_error(F.concat(F.lit(f"cannot parse {what}: "),
                                              F.coalesce(_col(c), F.lit("<null>"))))))


def zip_from_region(c="region") -> Column:
    """Zip of a sales-tracker region such as 'Zip Code: 00501' (501).

    The zip is the second piece of the text split at ': '; a region without that
    piece fails the job.
    """
    return strict_long(F.split_part(_col(c), F.lit(": "), F.lit(2)), "region zip")


def year_of_yyyymm(c="month_date_yyyymm") -> Column:
    """Year of a 'yyyyMM' month text; unparseable text fails the job."""
    text = _col(c)
    ok = text.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$")
    return (F.when(ok, F.substring(text, 1, 4).cast("bigint"))
            .otherwise(F.raise_error(F.concat(F.lit("cannot parse month: "),
                                              F.coalesce(text, F.lit("<null>"))))))


def parse_yyyymm(c="month_date_yyyymm") -> Column:
    """First day of the month of a 'yyyyMM' text (202211 -> 2022-11-01)."""
    return F.to_date(_col(c), "yyyyMM")


def sum_or_zero(c) -> Column:
    """Sum over non-null, non-NaN values; 0 when a group has none."""
    return F.coalesce(F.sum(nan_to_null(c)), F.lit(0.0))


def month_end_at_or_before(d) -> Column:
    """The latest month-end date that is not after date ``d``."""
    d = _col(d)
    return F.when(F.last_day(d) == d, d).otherwise(F.last_day(F.add_months(d, -1)))


def unit_sphere_xyz(lat="latitude", lon="longitude"):
    """Cartesian coordinates on the unit sphere of a latitude/longitude in degrees."""
    la, lo = F.radians(_col(lat)), F.radians(_col(lon))
    return (F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km on a sphere of radius EARTH_RADIUS_KM."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))

"""Column functions on small made-up values, including the awkward ones."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hearth.functions import (haversine_km, month_end_at_or_before, nan_to_null,
                              normalize_missing, parse_yyyymm, strict_long, year_of_yyyymm,
                              zip_from_region)


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("text,want", [("00501", 501), ("501", 501), (" 501 ", 501),
                                       ("+7", 7), ("-3", -3)])
def test_strict_long_accepts_integers(spark, text, want):
    assert _one(spark, lambda c: strict_long(c, "zip"), text) == want


@pytest.mark.parametrize("text", ["5O1", "501.0", "", None, "1e3"])
def test_strict_long_fails_on_anything_else(spark, text):
    with pytest.raises(Exception, match="cannot parse zip"):
        _one(spark, lambda c: strict_long(c, "zip"), text)


def test_zip_from_region(spark):
    assert _one(spark, zip_from_region, "Zip Code: 00501") == 501
    with pytest.raises(Exception, match="cannot parse region zip"):
        _one(spark, zip_from_region, "Zip Code 00501")


def test_months(spark):
    assert _one(spark, year_of_yyyymm, "202211") == 2022
    assert _one(spark, parse_yyyymm, "202211") == dt.date(2022, 11, 1)
    with pytest.raises(Exception, match="cannot parse month"):
        _one(spark, year_of_yyyymm, "202213")


@pytest.mark.parametrize("day,want", [(dt.date(2020, 2, 29), dt.date(2020, 2, 29)),
                                      (dt.date(2020, 3, 15), dt.date(2020, 2, 29)),
                                      (dt.date(2021, 1, 1), dt.date(2020, 12, 31))])
def test_month_end_at_or_before(spark, day, want):
    assert _one(spark, month_end_at_or_before, day, "date") == want


def test_missing_values(spark):
    for token in ("", "NA", "N/A", "NaN", "null", "#N/A"):
        assert _one(spark, normalize_missing, token) is None
    assert _one(spark, normalize_missing, "na") == "na"
    assert _one(spark, lambda c: normalize_missing(c, ("x",)), "NA") == "NA"
    assert _one(spark, nan_to_null, float("nan"), "double") is None
    assert _one(spark, nan_to_null, 1.5, "double") == 1.5


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (40.0, -73.0, 40.0, -73.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert math.isclose(got[0], 6371.0088 * math.pi / 180, rel_tol=1e-12)
    assert got[1] == 0.0

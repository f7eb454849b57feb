"""A small hand-worked warehouse: every input row is built here and every
expected value worked out by hand, including the rows meant to be dropped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearth import tables as TB
from hearth.plans import warehouse as W
from hearth.session import scratch_dir
from hearth.sources.quality import TableCheckError, check_table
from hearth.sources.snapshots import write_snapshot

LISTING_INPUTS = [m.source for m in TB.LISTING_MEASURES]
SALES_INPUTS = [m.source for m in TB.SALES_MEASURES]


def _frame(spark, names, rows, types=None):
    types = types or {}
    schema = ", ".join(f"`{n}` {types.get(n, 'double')}" for n in names)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def golden(spark):
    # Every tract, zip, price and place below is made up for the test.
    crosswalk = _frame(spark, ["line_no", "GEOID_TRACT_20", "GEOID_TRACT_10"],
                       [(1, 101, 12), (2, 101, 11), (3, 102, 13), (4, 103, 14)],
                       {"line_no": "bigint", "GEOID_TRACT_20": "bigint", "GEOID_TRACT_10": "bigint"})
    # Tract 12 maps first to zip 501, tract 14 first to a null zip.
    tract_zip = _frame(spark, ["line_no", "tract", "zip"],
                       [(1, 11, 999), (2, 12, 501), (3, 12, 400), (4, 13, 501), (5, 14, None),
                        (6, 14, 502)],
                       {"line_no": "bigint", "tract": "bigint", "zip": "bigint"})
    appraisals = _frame(spark, ["TRACT", "SERIESID", "PURPOSE", "YEAR", "VALUE"], [
        (101, "COUNT", "Both", 2020, 10.0),      # first mapping wins, not the smallest tract
        (102, "COUNT", "Both", 2020, 30.0),      # second tract in the same zip
        (101, "MEAN", "Both", 2020, 100.0),
        (102, "MEAN", "Both", 2020, 200.0),      # plain mean 150, not count-weighted
        (101, "MEDIAN", "Both", 2020, 90.0),
        (102, "MEDIAN", "Both", 2020, None),     # null value dropped
        (102, "P25", "Both", 2020, float("nan")),  # NaN is missing too
        (101, "COUNT", "Purchase", 2020, 7.0),   # other purpose dropped
        (101, "MEAN", "Both", 2021, 120.0),      # no COUNT that year: no row
        (103, "COUNT", "Both", 2020, 5.0),       # first zip is null: dropped
        (104, "COUNT", "Both", 2020, 5.0),       # unmapped tract: dropped
        (101, "SHARE_FHA", "Both", 2020, 0.5),   # series outside the five
    ], {"TRACT": "bigint", "SERIESID": "string", "PURPOSE": "string", "YEAR": "bigint"})

    lcols = ["source_file", "line_no", "month_date_yyyymm", "postal_code"] + LISTING_INPUTS

    def listing(file, line, month, code, price=None, pending=None, active=None):
        values = {c: None for c in LISTING_INPUTS}
        values.update(median_listing_price=price, pending_listing_count=pending,
                      active_listing_count=active)
        return (file, line, month, code, *[values[c] for c in LISTING_INPUTS])

    ltypes = {"source_file": "string", "line_no": "bigint", "month_date_yyyymm": "string",
              "postal_code": "string"}
    listings = _frame(spark, lcols, [
        listing("a.csv", 1, "202001", "00501", 100.0),
        listing("a.csv", 2, "202002", "501", 200.0),          # same zip without leading zeros
        listing("a.csv", 3, "202101", "00502", 300.0, 2.0),
        listing("a.csv", 4, "Total", "Total", 600.0, 2.0),    # trailer with junk keys
        listing("b.csv", 1, "202001", "00501", float("nan"), None, 5.0),
        listing("b.csv", 2, "This file lists monthly inventory.", None),  # notice trailer
    ], ltypes)

    scols = ["period_end", "property_type", "region"] + SALES_INPUTS

    def sale(end, ptype, region, price, sold):
        values = {c: None for c in SALES_INPUTS}
        values.update(median_sale_price=price, homes_sold=sold)
        return (end, ptype, region, *[values[c] for c in SALES_INPUTS])

    sales = _frame(spark, scols, [
        sale("2020-03-31", "All Residential", "Zip Code: 00501", 300.0, 10.0),
        sale("2020-03-31", "Townhouse", "Zip Code: 00501", 100.0, 4.0),
    ], {"period_end": "string", "property_type": "string", "region": "string"})

    value_index = _frame(
        spark, ["RegionID", "RegionName", "City", "Metro", "CountyName", "State",
                "m_2020_01_31", "m_2020_02_29", "m_2021_01_31"],
        [(1, 501, "A", "M", "K", "S", 10.0, 20.0, None),
         (2, 503, "B", None, "L", "S", None, None, 50.0),
         (3, 501, "C", "N", "J", "S", 1000.0, None, None)],   # later row of zip 501
        {"RegionID": "bigint", "RegionName": "bigint", "City": "string", "Metro": "string",
         "CountyName": "string", "State": "string"})

    postal = _frame(spark, ["country_code", "postal_code", "place_name", "admin_code1",
                            "latitude", "longitude", "accuracy"],
                    [("US", "00501", "X", "NY", 40.0, -73.0, 4.0),
                     ("US", "00504", "Y", "NY", 40.1, -73.1, 4.0),
                     ("US", "00504", "Z", "NY", 40.2, -73.2, None),
                     ("GB", "AB1 2CD", "W", "SC", 57.0, -2.0, 1.0)],   # not cast: not US
                    {"country_code": "string", "postal_code": "string", "place_name": "string",
                     "admin_code1": "string"})
    return dict(crosswalk=crosswalk, tract_zip=tract_zip, appraisals=appraisals,
                listings=listings, sales=sales, value_index=value_index, postal=postal)


def _by_key(df, keys=("zip", "year")):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_appraisal_zip_year(golden):
    got = _by_key(W.appraisal_zip_year_frame(golden["appraisals"], golden["crosswalk"],
                                             golden["tract_zip"]))
    assert list(got) == [(501, 2020)]
    row = got[(501, 2020)]
    assert row["VALUE_count"] == 40.0
    assert row["VALUE_mean"] == 150.0
    assert row["VALUE_median"] == 90.0
    assert row["VALUE_p25"] is None and row["VALUE_p75"] is None


def test_listings_drop_trailers_and_merge_leading_zeros(golden):
    got = _by_key(W.listings_zip_year_frame(golden["listings"]))
    assert set(got) == {(501, 2020), (502, 2021)}
    assert got[(501, 2020)]["median_list_price"] == 150.0     # NaN skipped
    assert got[(501, 2020)]["pending_list_count"] == 0.0      # all null: sum is 0
    assert got[(501, 2020)]["active_list_count"] == 5.0
    assert got[(502, 2021)]["pending_list_count"] == 2.0


def test_listing_junk_zip_on_a_data_row_fails(spark, golden):
    bad = golden["listings"].withColumn(
        "postal_code", F.when(F.col("line_no") == 1, F.lit("5O1")).otherwise(F.col("postal_code")))
    with pytest.raises(Exception, match="cannot parse postal_code: 5O1"):
        W.listings_zip_year_frame(bad).collect()


def test_sales_rollup(golden):
    got = _by_key(W.sales_zip_year_frame(golden["sales"]))
    assert got[(501, 2020)]["median_sale_price"] == 200.0
    assert got[(501, 2020)]["homes_sold"] == 14.0
    assert got[(501, 2020)]["pending_sales"] == 0.0


def test_value_index_pools_rows_of_a_zip(golden):
    got = _by_key(W.value_index_zip_year_frame(golden["value_index"]))
    assert got[(501, 2020)]["zhvi_usd_dominated"] == pytest.approx((10 + 20 + 1000) / 3)
    assert got[(503, 2021)]["zhvi_usd_dominated"] == 50.0
    assert (501, 2021) not in got          # an all-empty year yields no row


def test_fact_table(golden):
    vi = golden["value_index"].where(F.col("RegionID") < 3)
    staged = W.appraisal_zip_year_frame(golden["appraisals"], golden["crosswalk"],
                                        golden["tract_zip"])
    fact = W.house_price_frame(staged, golden["sales"], golden["listings"], vi)
    assert fact.columns == list(TB.FACT_COLUMNS)
    got = _by_key(fact)
    assert set(got) == {(501, 2020), (502, 2021), (503, 2021)}
    a, b, c = got[(501, 2020)], got[(502, 2021)], got[(503, 2021)]
    assert (a["VALUE_count_uad"], a["VALUE_mean_uad"], a["VALUE_median_uad"]) == (40, 150, 90)
    assert (a["median_sale_price_redfin"], a["homes_sold_redfin"]) == (200, 14)
    assert (a["median_list_price_realtor"], a["pending_list_count_realtor"]) == (150, 0)
    assert a["zhvi_usd_dominated_zillow"] == 15
    assert b["VALUE_count_uad"] is None and b["homes_sold_redfin"] is None
    assert (b["median_list_price_realtor"], b["pending_list_count_realtor"]) == (300, 2)
    assert c["zhvi_usd_dominated_zillow"] == 50 and c["pending_list_count_realtor"] is None


@pytest.mark.parametrize("correct,expected", [
    (False, {("501", "X", "A", "M"), ("504", "Y", None, None), ("504", "Z", None, None)}),
    (True, {("501", "X", "M", "K"), ("504", "Y", None, None), ("504", "Z", None, None)}),
])
def test_zipcode_table(golden, correct, expected):
    df = W.zipcode_frame(golden["postal"], golden["value_index"], correct_labels=correct)
    assert df.columns == list(TB.ZIPCODE_COLUMNS)
    got = {(str(r.zip), r.city, r.metro, r.county) for r in df.collect()}
    assert got == expected


def test_quality_gate(spark, golden):
    root = scratch_dir(spark, "gate")
    with pytest.raises(FileNotFoundError):
        check_table(spark, f"{root}/missing")
    empty = golden["postal"].where(F.lit(False))
    write_snapshot(empty, f"{root}/empty")
    with pytest.raises(TableCheckError, match="empty"):
        check_table(spark, f"{root}/empty")
    staged = W.appraisal_zip_year_frame(golden["appraisals"], golden["crosswalk"],
                                        golden["tract_zip"])
    write_snapshot(staged, f"{root}/staged")
    with pytest.raises(TableCheckError, match="VALUE_p25"):
        check_table(spark, f"{root}/staged")
    full_and_null = spark.createDataFrame([(1, "a"), (None, None)], "k bigint, v string")
    write_snapshot(full_and_null, f"{root}/mixed")
    assert all(r[2] for r in check_table(spark, f"{root}/mixed"))

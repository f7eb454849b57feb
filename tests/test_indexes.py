"""Metro price index, seasonal adjustment, backcast and city names: worked by hand, and in SQL."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from conftest import assert_matches_sql, data_dir
from hearth import tables as TB
from hearth.plans import indexes
from hearth.plans.warehouse import value_index_zip_year_frame


def test_metro_index_compares_matched_zips_only(spark):
    values = spark.createDataFrame(
        [(1, 2018, 100.0), (1, 2019, 110.0), (1, 2020, 121.0), (1, 2022, 200.0), (1, 2023, 210.0),
         (2, 2019, 900.0), (2, 2020, 990.0),  # enters late, and dear
         (3, 2018, 50.0), (3, 2019, 60.0), (4, 2018, 10.0), (4, 2019, 20.0)], "zip long, year long, value double")
    sold = spark.createDataFrame([(1, 2018, 2.0), (1, 2019, 9.0), (1, 2022, 1.0), (2, 2019, 1.0), (3, 2018, 0.0), (4, 2018, 5.0)],
                                 "zip long, year long, homes_sold double")
    metros = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, None)], "zip long, metro string")
    got = sorted(tuple(r) for r in indexes.metro_price_index(values, sold, metros).collect())
    growth = (9 * 121 + 990) / (9 * 110 + 900)
    assert got == [("A", 2018, 0, None, 100.0), ("A", 2019, 1, 1.1, pytest.approx(110)),
                   ("A", 2020, 2, pytest.approx(growth), pytest.approx(110 * growth))]


def months(count, start=0):
    return [dt.date(2015 + (start + k) // 12, (start + k) % 12 + 1, 1) for k in range(count)]


def test_seasonal_pattern_is_taken_out(spark):
    # 100 a month, but 160 each June and 40 each December; "gap" lacks one month, "short" has no full year.
    sold = lambda m: {6: 160.0, 12: 40.0}.get(m.month, 100.0)
    rows = [("full", m, sold(m)) for m in months(36)]
    rows += [("gap", m, sold(m)) for m in months(60) if m != dt.date(2017, 7, 1)]
    rows += [("short", m, sold(m)) for m in months(14)]
    got = {(r.state_code, r.month): r for r in indexes.seasonally_adjusted(
        spark.createDataFrame(rows, "state_code string, month date, homes_sold double")).collect()}
    assert len(got) == len(rows)
    for (state, month), r in got.items():
        if state == "short":
            assert r.seasonal_factor is None and r.adjusted_homes_sold is None
        else:
            assert r.seasonal_factor == pytest.approx(sold(month) / 100)
            assert r.adjusted_homes_sold == pytest.approx(100)


def test_backcast_recovers_zip_and_year_factors(spark):
    price = lambda z, y: 1000.0 * z + 37 * ((z * y) % 11)
    value = lambda z, y: price(z, y) * (1 + z / 10) * 1.02 ** (y - 2010)
    prices = [(z, y, price(z, y)) for z in range(1, 7) for y in range(2010, 2020)] + [(7, 2011, None), (8, 2011, 5.0)]
    cells = [(z, y, value(z, y)) for z in range(1, 7) for y in range(2010 + (z % 3) * 3, 2020)] + [(7, 2015, 1.0)]
    got = {(r.zip, r.year): r.estimated_home_value for r in indexes.backcast(
        spark.createDataFrame(cells, "zip long, year long, value double"),
        spark.createDataFrame(prices, "zip long, year long, price double")).collect()}
    assert set(got) == {(z, y) for z in range(1, 7) for y in range(2010, 2010 + (z % 3) * 3)}
    assert all(math.isclose(v, value(*k), rel_tol=1e-6) for k, v in got.items())


def test_backcast_comes_near_values_set_aside(spark):
    folder = data_dir("sf0.1")
    got = {(r.zip, r.year): r.estimated_home_value for r in indexes.home_value_backcast(spark, folder).collect()}
    known = {(r[0], r[1]): r[2] for r in value_index_zip_year_frame(TB.load(spark, folder, TB.VALUE_INDEX)).collect()}
    off = sorted(abs(v / known[k] - 1) for k, v in got.items()
                 if k in known and k[1] < 2018 and sum(map(int, str(k[0]))) % 5 == 0)
    assert len(off) >= 30 and off[len(off) // 2] <= 0.05 and sum(e > 0.2 for e in off) <= 0.1 * len(off)
    assert min(got.values()) > 0


def test_city_names_by_agreement(spark):
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    postal = frame([("US", "00510", "Ávila"), ("US", "510", "avila "), ("us", "511", "x"), ("US", "12-4", "x"), ("US", "9", None)],
                   "country_code string, postal_code string, place_name string")
    index = frame([(510, "AVILA"), (600, "b"), (None, "b"), (123456, "far")], "RegionName long, City string")
    sales = frame([("Zip Code: 00510", "ávila"), ("Zip Code: 600", "a"), ("600", "c")], "region string, city string")
    listings = frame([("f", 1, "600", "One, Two, ny"), ("f", 2, "700", "alone"), ("f", 3, "800", "last, ny")],
                     "source_file string, line_no long, postal_code string, zip_name string")
    tracts = frame([(700, " ALONE"), (700, "  "), (None, "x")], "zip long, usps_zip_pref_city string")
    got = sorted(tuple(r) for r in indexes.city_consensus(postal, index, sales, listings, tracts).collect())
    assert got == [(510, "avila", 2, 3, 2), (600, "a", 1, 3, 3), (700, "alone", 2, 2, 1), (123456, "far", 1, 1, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [(indexes.sales_seasonally_adjusted, indexes.SALES_SEASONALLY_ADJUSTED_SQL),
                                        (indexes.zip_city_consensus, indexes.ZIP_CITY_CONSENSUS_SQL)])
def test_results_match_sql(spark, query, sql, folder):
    assert_matches_sql(query(spark, data_dir(folder)), sql, data_dir(folder))

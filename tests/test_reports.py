"""Data-quality reports and market analytics against plain SQL, or against a
direct pandas computation where a SQL statement would not say more."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, data_dir, duck_rows
from hearth import tables as TB
from hearth.plans import market as M
from hearth.plans import reports as R
from hearth.plans import warehouse as W

CASES = [
    (R.appraisal_drop_report, R.APPRAISAL_DROP_REPORT_SQL),
    (R.crosswalk_integrity_report, R.CROSSWALK_INTEGRITY_REPORT_SQL),
    (R.listing_restatements, R.LISTING_RESTATEMENTS_SQL),
    (R.listings_zip_year_latest_version, R.LISTINGS_ZIP_YEAR_LATEST_VERSION_SQL),
    (R.listings_postal_code_gaps, R.LISTINGS_POSTAL_CODE_GAPS_SQL),
    (R.listings_quarantine, R.LISTINGS_QUARANTINE_SQL),
    (R.sales_quarantine, R.SALES_QUARANTINE_SQL),
    (R.sales_late_rows, R.SALES_LATE_ROWS_SQL),
    (R.sales_exact_duplicates, R.SALES_EXACT_DUPLICATES_SQL),
    (R.postal_country_counts, R.POSTAL_COUNTRY_COUNTS_SQL),
    (M.sales_rollup_state_year, M.SALES_ROLLUP_STATE_YEAR_SQL),
    (M.sales_property_type_mix, M.SALES_PROPERTY_TYPE_MIX_SQL),
    (M.listing_sales_month_join, M.LISTING_SALES_MONTH_JOIN_SQL),
    (M.sales_asof_index, M.SALES_ASOF_INDEX_SQL),
    (M.sales_zip_year_by_type, M.SALES_ZIP_YEAR_BY_TYPE_SQL),
    (M.sale_to_list_gap, M.SALE_TO_LIST_GAP_SQL),
    (M.appraisal_to_index_ratio, M.APPRAISAL_TO_INDEX_RATIO_SQL),
    (M.state_year_summary, M.STATE_YEAR_SUMMARY_SQL),
    (M.metro_year_summary, M.METRO_YEAR_SUMMARY_SQL),
    (M.listing_price_cut_share, M.LISTING_PRICE_CUT_SHARE_SQL),
    (M.appraisal_counts_weighted, M.APPRAISAL_COUNTS_WEIGHTED_SQL),
    (M.appraisal_index_outliers, M.APPRAISAL_INDEX_OUTLIERS_SQL),
    (R.zipcode_duplicates, R.ZIPCODE_DUPLICATES_SQL),
    (R.unmatched_zip_report, R.UNMATCHED_ZIP_REPORT_SQL),
    (R.source_coverage_by_year, R.SOURCE_COVERAGE_BY_YEAR_SQL),
    (R.zip_year_completeness, R.ZIP_YEAR_COMPLETENESS_SQL),
    (R.house_price_long, R.HOUSE_PRICE_LONG_SQL),
]

# Queries built on the listings rollup stop on a listing data row whose postal
# code is missing (the odd tables hold such rows); the others leave it out.
FAIL_ON_MISSING_POSTAL_CODE = {M.sale_to_list_gap, M.state_year_summary, M.metro_year_summary,
                               M.listing_price_cut_share, R.unmatched_zip_report,
                               R.source_coverage_by_year, R.zip_year_completeness,
                               R.house_price_long}


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    if scale == "odd" and query in FAIL_ON_MISSING_POSTAL_CODE:
        with pytest.raises(Exception, match="cannot parse postal_code"):
            query(spark, folder).collect()
        return
    assert_matches_sql(query(spark, folder), sql, folder)


def test_drop_report_adds_up(spark):
    folder = data_dir("odd")
    rows = {r["reason"]: r["rows"] for r in R.appraisal_drop_report(spark, folder).collect()}
    _, total = duck_rows("SELECT count(*) FROM appraisal_stats", folder)
    assert sum(rows.values()) == total[0][0]
    assert rows["kept"] <= len(duck_rows(W.APPRAISALS_WITH_ZIP_SQL, folder)[1])


def test_null_profile_matches_pandas(spark):
    folder = data_dir("odd")
    got = {r["column_name"]: r for r in R.null_profile_sale_metrics(spark, folder).collect()}
    pdf = pd.read_parquet(f"{folder}/sale_metrics.parquet")
    assert list(got) and set(got) == set(pdf.columns)
    for i, c in enumerate(pdf.columns):
        assert got[c]["position"] == i + 1
        assert got[c]["row_count"] == len(pdf)
        assert got[c]["null_count"] == int(pdf[c].isna().sum()), c


def test_latest_revision_keys_and_counts(spark):
    folder = data_dir("sf0.01")
    got = R.sales_latest_revision(spark, folder)
    sql = """
      SELECT CAST(split_part(region, ': ', 2) AS BIGINT) AS zip, CAST(period_end AS DATE) AS period_end,
             property_type, period_duration, max(last_updated) AS last_updated, count(*) AS revisions
      FROM sale_metrics GROUP BY 1, 2, 3, 4"""
    assert_matches_sql(got.select("zip", "period_end", "property_type", "period_duration",
                                  "last_updated", "revisions"), sql, folder)


def test_heavy_zips_finds_the_hot_key(spark):
    got = {r["zip"]: r["share_approx"] for r in M.approx_heavy_zips(spark, data_dir("sf0.01")).collect()}
    _, rows = duck_rows("""SELECT CAST(split_part(region, ': ', 2) AS BIGINT), count(*) / sum(count(*)) OVER ()
                           FROM sale_metrics GROUP BY 1""", data_dir("sf0.01"))
    for z, share in rows:
        if share >= 0.02:
            assert abs(got[z] - share) <= 0.005
        if share < 0.015:
            assert z not in got


def test_approx_quantiles_within_bounds(spark):
    folder = data_dir("sf0.01")
    got = {(r["state_code"], r["year"]): r for r in M.approx_sale_price_quantiles(spark, folder).collect()}
    _, rows = duck_rows("""SELECT state_code, CAST(year(CAST(period_end AS DATE)) AS BIGINT), count(*),
            quantile_cont(median_sale_price, 0.5), quantile_cont(median_sale_price, 0.9)
            FROM sale_metrics WHERE isfinite(median_sale_price) GROUP BY 1, 2""", folder)
    assert len(rows) == len(got)
    for st, y, n, p50, p90 in rows:
        r = got[(st, y)]
        assert r["prices"] == n
        assert abs(r["p50_approx"] / p50 - 1) <= 0.02 and abs(r["p90_approx"] / p90 - 1) <= 0.02


def test_distinct_zips_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r["year"]: r for r in M.approx_distinct_zips_by_year(spark, folder).collect()}
    _, rows = duck_rows("""SELECT CAST(year(CAST(period_end AS DATE)) AS BIGINT),
            count(DISTINCT split_part(region, ': ', 2)), count(*) FROM sale_metrics GROUP BY 1""", folder)
    for y, n, total in rows:
        assert abs(got[y]["zips_approx"] / n - 1) <= 0.05 and got[y]["rows"] == total


def test_weighted_counts_never_exceed_total(spark):
    folder = data_dir("sf0.01")
    got = M.appraisal_counts_weighted(spark, folder).agg({"count_weighted": "sum"}).first()[0]
    _, rows = duck_rows("""SELECT sum(VALUE) FROM appraisal_stats WHERE SERIESID = 'COUNT'
                           AND PURPOSE = 'Both' AND isfinite(VALUE)""", folder)
    assert got <= rows[0][0] + 1e-6


def test_outliers_are_far_from_the_mean(spark):
    folder = data_dir("sf0.1")
    for r in M.appraisal_index_outliers(spark, folder).collect():
        assert abs(r["z_score"]) > 3


def test_latest_revision_takes_all_measures_from_one_row(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    rows = [(501, dt.date(2020, 12, 31), "Condo/Co-op", 90, t0, 1.0, 1.0, 1.0, 1.0)]
    # Rows tied on the latest timestamp with different values, spread over partitions.
    tied = [(501, dt.date(2020, 12, 31), "Condo/Co-op", 90, t1, float(i), 10.0 + i, None, float(-i))
            for i in range(2, 40)]
    schema = ("zip bigint, period_end date, property_type string, period_duration bigint, "
              "last_updated timestamp, median_sale_price double, median_list_price double, "
              "homes_sold double, inventory double")
    df = spark.createDataFrame(rows + tied, schema).repartition(7)
    got = R.latest_revision(df).collect()
    assert len(got) == 1 and got[0].revisions == 39 and got[0].last_updated == t1
    picked = (got[0].median_sale_price, got[0].median_list_price, got[0].homes_sold,
              got[0].inventory)
    assert picked in {(float(i), 10.0 + i, None, float(-i)) for i in range(2, 40)}


def test_asof_lookup_edges(spark):
    import datetime as dt

    vi = spark.createDataFrame(
        [(1, 501, None, 10.0, None, 30.0), (2, 502, 7.0, None, None, None)],
        "RegionID bigint, RegionName bigint, m_2020_01_31 double, m_2020_02_29 double, "
        "m_2020_03_31 double, m_2020_04_30 double")
    sales = spark.createDataFrame([
        ("Zip Code: 00501", "2020-01-31"),   # before the zip's first valued month
        ("Zip Code: 00501", "2020-03-31"),   # a gap month: February carries over
        ("Zip Code: 00501", "2020-04-15"),   # mid-month: the month end before it
        ("Zip Code: 00501", "2021-06-30"),   # after the index's last month
        ("Zip Code: 00502", "2020-04-30"),
        ("Zip Code: 00503", "2020-04-30"),   # zip not in the index
    ], "region string, period_end string").withColumns(
        {"property_type": F.lit("All Residential"),
         "last_updated": F.lit(dt.datetime(2021, 7, 1))})
    got = {(r.zip, r.period_end): (r.index_month, r.zhvi)
           for r in M.sales_asof_frame(sales, vi).collect()}
    d = dt.date
    assert got == {
        (501, "2020-01-31"): (None, None),
        (501, "2020-03-31"): (d(2020, 2, 29), 10.0),
        (501, "2020-04-15"): (d(2020, 2, 29), 10.0),
        (501, "2021-06-30"): (d(2020, 4, 30), 30.0),
        (502, "2020-04-30"): (d(2020, 1, 31), 7.0),
        (503, "2020-04-30"): (None, None),
    }


def test_latest_revision_rollup_matches_sql(spark):
    # The sf0.01 tables have no series point with two different rows at its
    # latest timestamp, so the SQL's pick is the only possible one.
    folder = data_dir("sf0.01")
    assert_matches_sql(R.sales_zip_year_latest_revision(spark, folder),
                       R.SALES_ZIP_YEAR_LATEST_REVISION_SQL, folder)


def test_latest_revision_rollup_counts_every_row_once(spark):
    folder = data_dir("odd")
    got = R.sales_zip_year_latest_revision(spark, folder)
    total = got.agg(F.sum("rows"), F.sum("points")).first()
    latest = R.sales_latest_revision(spark, folder)
    assert total[0] == TB.load(spark, folder, TB.SALES).count()
    assert total[1] == latest.count()


def test_snapshot_changes_between_two_refreshes(spark):
    from hearth.session import scratch_dir
    from hearth.sources.snapshots import write_snapshot

    cols = list(TB.FACT_COLUMNS)

    def fact(rows):
        # Made-up fact rows: (zip, year, {column: value}).
        data = [tuple([z, y] + [vals.get(c) for c in cols[2:]]) for z, y, vals in rows]
        schema = ", ".join(f"`{c}` {'bigint' if c in ('zip', 'year') else 'double'}"
                           for c in cols)
        return spark.createDataFrame(data, schema)

    table = f"{scratch_dir(spark, 'diff')}/house_price_table"
    write_snapshot(fact([(501, 2021, {"homes_sold_redfin": 10.0, "VALUE_mean_uad": 1 / 3}),
                         (502, 2021, {"homes_sold_redfin": 4.0})]), table)
    write_snapshot(fact([(501, 2021, {"homes_sold_redfin": 12.0,
                                      "VALUE_mean_uad": 1 / 3 + 1e-17,
                                      "zhvi_usd_dominated_zillow": 5.0})]), table)
    got = {(r.zip, r.source, r.measure): (r.previous, r.current, r.change)
           for r in R.snapshot_changes(spark, table).collect()}
    assert got == {(501, "redfin", "homes_sold"): (10.0, 12.0, "changed"),
                   (501, "zillow", "zhvi_usd_dominated"): (None, 5.0, "added"),
                   (502, "redfin", "homes_sold"): (4.0, None, "removed")}

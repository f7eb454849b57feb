"""The warehouse rollups, fact table and zip dimension against plain SQL."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql, data_dir
from hearth import tables as TB
from hearth.plans import warehouse as W

CASES = [
    (W.appraisals_with_zip_query, W.APPRAISALS_WITH_ZIP_SQL),
    (W.appraisal_zip_year, W.APPRAISAL_ZIP_YEAR_SQL),
    (W.appraisal_zip_year_by_purpose, W.APPRAISAL_ZIP_YEAR_BY_PURPOSE_SQL),
    (W.crosswalk_first_mapping, W.CROSSWALK_FIRST_MAPPING_SQL),
    (W.tract_zip_first_mapping, W.TRACT_ZIP_FIRST_MAPPING_SQL),
    (W.listings_drop_trailer, W.LISTINGS_DROP_TRAILER_SQL),
    (W.listings_zip_year, W.LISTINGS_ZIP_YEAR_SQL),
    (W.sales_zip_year, W.SALES_ZIP_YEAR_SQL),
    (W.value_index_zip_year, W.VALUE_INDEX_ZIP_YEAR_SQL),
    (W.value_index_long, W.VALUE_INDEX_LONG_SQL),
    (W.value_index_first_per_zip, W.VALUE_INDEX_FIRST_PER_ZIP_SQL),
    (W.house_price_table, W.HOUSE_PRICE_TABLE_SQL),
    (W.zipcode_table, W.ZIPCODE_TABLE_SQL),
    (W.zipcode_table_corrected_labels, W.ZIPCODE_TABLE_CORRECTED_LABELS_SQL),
]

# Queries that must fail on the odd tables: some listing data rows there carry
# no postal code, and an unparseable zip stops the load.
STRICT_ON_LISTINGS = {W.listings_zip_year, W.house_price_table}


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    if scale == "odd" and query in STRICT_ON_LISTINGS:
        with pytest.raises(Exception, match="cannot parse postal_code"):
            query(spark, folder).collect()
        return
    assert_matches_sql(query(spark, folder), sql, folder)


def test_fact_table_schema(spark):
    df = W.house_price_table_frame(spark, data_dir("sf0.001"))
    assert tuple(df.columns) == TB.FACT_COLUMNS
    assert all(t == "double" for _, t in df.dtypes[2:])
    assert dict(df.dtypes)["zip"] == "bigint" and dict(df.dtypes)["year"] == "bigint"


def test_fact_key_unique(spark):
    df = W.house_price_table_frame(spark, data_dir("sf0.01"))
    assert df.count() == df.select("zip", "year").distinct().count()


def test_crosswalks_never_add_rows(spark):
    t = TB.load_all(spark, data_dir("odd"))
    mapped = W.appraisals_with_zip(t[TB.APPRAISALS], t[TB.TRACT_CROSSWALK], t[TB.TRACT_ZIP])
    assert mapped.count() <= t[TB.APPRAISALS].count()


def test_monthly_refresh_twice_never_doubles_rows(spark):
    from hearth.session import scratch_dir
    from hearth.sources.snapshots import committed_snapshots, read_latest, read_snapshot

    folder = data_dir("sf0.001")
    root = scratch_dir(spark, "refresh")
    first = {r.table_name: r for r in W.build_warehouse(spark, TB.load_all(spark, folder),
                                                         root).collect()}
    second = {r.table_name: r for r in W.build_warehouse(spark, TB.load_all(spark, folder),
                                                          root).collect()}
    fact_rows = W.house_price_table_frame(spark, folder).count()
    zip_rows = W.zipcode_table_frame(spark, folder).count()
    for summary in (first, second):
        assert summary[W.HOUSE_PRICE_TABLE].row_count == fact_rows
        assert summary[W.ZIPCODE_TABLE].row_count == zip_rows
        assert all(r.passed for r in summary.values())
    fact_root = f"{root}/{W.HOUSE_PRICE_TABLE}"
    assert len(committed_snapshots(spark, fact_root)) == 2
    assert read_latest(spark, fact_root).count() == fact_rows
    assert read_snapshot(spark, fact_root, "all").count() == 2 * fact_rows
    # The staging table is built once and reused by the second run.
    assert len(committed_snapshots(spark, f"{root}/{W.STAGING_TABLE}")) == 1


def test_validation_report_has_a_row_per_column(spark):
    report = W.validate_house_price_table(spark, data_dir("sf0.001")).collect()
    checks = [(r.check, r.column) for r in report]
    assert checks[:2] == [("readable", None), ("not_empty", None)]
    assert [c for _, c in checks[2:]] == list(TB.FACT_COLUMNS)
    assert all(r.passed for r in report[:2])
    assert all(r.null_count is not None for r in report[2:])

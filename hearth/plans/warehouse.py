"""The warehouse: per-source rollups, the (zip, year) fact table and the zip dimension.

Data flow::

    appraisals -> 2020 tract -> 2010 tract -> zip -> five series ---------+
    listings   -> drop each file's trailer -> yearly rollup ----------------+-> merge on (zip, year)
    sales      -> zip from region -> yearly rollup ------------------------+     -> house_price_table
    value index (wide) -> month cells -> yearly mean ----------------------+
    postal codes -> US rows -> names from the first value-index row per zip -> zipcode_table

Plan shape: the crosswalks are reduced to one row per tract by a grouped
``min_by`` (partial aggregation, no sort) and joined to the facts; Spark
broadcasts them when their size allows and falls back to a shuffle join when it
does not. The fact table is one union of the four sources and one grouped
aggregate, so the large inputs cross the network once, already pre-aggregated
per map task; a hot zip collapses to one partial row per task.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth import tables as TB
from hearth.functions.columns import nan_to_null, strict_long, year_of_yyyymm, zip_from_region
from hearth.operators.aggregates import Measure, SourcePart, keyed_rollup, merge_sources
from hearth.operators.dedupe import drop_last_per_group, first_by_order
from hearth.operators.joins import apply_crosswalk
from hearth.operators.reshape import pivot_series, unpivot_months
from hearth.session import scratch_dir
from hearth.sources.quality import (TableCheckError, frame_check_rows, parse_failure,
                                    raise_on_failure, validate_table)
from hearth.sources.raw import read_raw_inputs
from hearth.sources.snapshots import (SnapshotNotFound, committed_snapshots, fingerprint,
                                       materialize_if_absent, read_latest, write_snapshot)

STAGING_TABLE = "staging/zip_uad_table"
HOUSE_PRICE_TABLE = "house_price_table"
ZIPCODE_TABLE = "zipcode_table"


# ---------------------------------------------------------------- crosswalks

def tract20_first_mapping(crosswalk: DataFrame) -> DataFrame:
    """(GEOID_TRACT_20, GEOID_TRACT_10, line_no, mappings): first row per 2020 tract."""
    return first_by_order(crosswalk, "GEOID_TRACT_20", "line_no", ["GEOID_TRACT_10"],
                          count_as="mappings")


def tract10_first_zip(tract_zip: DataFrame) -> DataFrame:
    """(tract, zip, line_no, mappings): first row per 2010 tract, even if its zip is null."""
    return first_by_order(tract_zip, "tract", "line_no", ["zip"], count_as="mappings")


def appraisals_with_zip(appraisals: DataFrame, crosswalk: DataFrame,
                        tract_zip: DataFrame) -> DataFrame:
    """Appraisal rows with a value, re-keyed to zip through both first mappings.

    Every input row yields at most one output row (both lookups are unique per
    key); rows without a mapping or whose first zip is null are dropped.
    """
    facts = appraisals.where(nan_to_null("VALUE").isNotNull())
    to_2010 = apply_crosswalk(facts, crosswalk, "TRACT", "GEOID_TRACT_20", "GEOID_TRACT_10",
                              "line_no")
    to_zip = apply_crosswalk(to_2010, tract_zip, "GEOID_TRACT_10", "tract", "zip", "line_no")
    return to_zip.select("SERIESID", "PURPOSE", "YEAR", "VALUE",
                         F.col("TRACT").alias("GEOID_TRACT_20"), "GEOID_TRACT_10", "zip")


def appraisal_zip_year_frame(appraisals: DataFrame, crosswalk: DataFrame, tract_zip: DataFrame,
                             by_purpose: bool = False) -> DataFrame:
    """One row per (zip, year[, purpose]) with a COUNT row: count sum and four means."""
    series = [s for s, _, _ in TB.APPRAISAL_SERIES]
    facts = appraisals.where(F.col("SERIESID").isin(*series))
    if not by_purpose:
        facts = facts.where(F.col("PURPOSE") == TB.APPRAISAL_PURPOSE)
    rows = appraisals_with_zip(facts, crosswalk, tract_zip)
    keys = ["zip", F.col("YEAR").alias("year")] + ([F.col("PURPOSE").alias("purpose")]
                                                   if by_purpose else [])
    return pivot_series(rows, keys, "SERIESID", "VALUE", list(TB.APPRAISAL_SERIES),
                        anchor="VALUE_count")


# ---------------------------------------------------------------- per-source key frames

def sales_keyed(sales: DataFrame) -> DataFrame:
    """Sales rows with zip (from region) and year (of period_end); bad text fails."""
    return sales.withColumns({
        "zip": zip_from_region("region"),
        "year": F.year(F.to_date("period_end")).cast("bigint"),
    })


DATA_ROW = "_data_row"


def listings_data(listings: DataFrame) -> DataFrame:
    """Listing rows without each release file's trailer (its largest line_no),
    flagged with DATA_ROW for guarding strict parses (see ``on_data_rows``)."""
    return drop_last_per_group(listings, "source_file", "line_no", flag=DATA_ROW)


def on_data_rows(expr):
    """Evaluate a strict parse only on data rows, never on a dropped trailer."""
    return F.when(F.col(DATA_ROW), expr)


def listing_zip():
    """Zip of a listing data row; a null or unparseable postal code fails the job."""
    return on_data_rows(strict_long("postal_code", "postal_code"))


def listing_zip_if_present():
    """Zip of a listing data row, null where the postal code is missing (such rows
    fall out of keyed reports); text that is present but not a number still fails."""
    return F.when(F.col("postal_code").isNotNull(), listing_zip())


def listings_keyed(listings: DataFrame) -> DataFrame:
    """Listing data rows with zip (postal_code as integer) and year (of the month)."""
    return listings_data(listings).withColumns({
        "zip": listing_zip(),
        "year": on_data_rows(year_of_yyyymm("month_date_yyyymm")),
    })


def value_index_cells(value_index: DataFrame) -> DataFrame:
    """(zip, month, value, year): every non-empty month cell of the wide index."""
    cells = unpivot_months(value_index.withColumnRenamed("RegionName", "zip"), ["zip"],
                           "month", "value")
    return cells.withColumn("year", F.year("month").cast("bigint"))


# ---------------------------------------------------------------- rollups

def sales_zip_year_frame(sales: DataFrame) -> DataFrame:
    return keyed_rollup(sales_keyed(sales), ["zip", "year"], list(TB.SALES_MEASURES))


def listings_zip_year_frame(listings: DataFrame) -> DataFrame:
    return keyed_rollup(listings_keyed(listings), ["zip", "year"], list(TB.LISTING_MEASURES))


def value_index_zip_year_frame(value_index: DataFrame) -> DataFrame:
    return keyed_rollup(value_index_cells(value_index), ["zip", "year"],
                        list(TB.VALUE_INDEX_MEASURES))


def _suffixed(measures, suffix: str) -> tuple:
    return tuple(Measure(m.output + suffix, m.kind, m.source) for m in measures)


def house_price_frame(appraisal_zip_year: DataFrame, sales: DataFrame, listings: DataFrame,
                      value_index: DataFrame) -> DataFrame:
    """The fact table: the appraisal rollup merged with the other three sources.

    The sales, listing and value-index rollups are not computed separately: their
    rows feed one fused aggregate together with the (already aggregated)
    appraisal rollup, which equals outer-joining the four rollups on (zip, year).
    """
    uad = tuple(Measure(c + TB.UAD, "value", c) for c in TB.APPRAISAL_COLUMNS)
    parts = [
        SourcePart("uad", appraisal_zip_year, uad),
        SourcePart("redfin", sales_keyed(sales), _suffixed(TB.SALES_MEASURES, TB.REDFIN)),
        SourcePart("realtor", listings_keyed(listings),
                   _suffixed(TB.LISTING_MEASURES, TB.REALTOR)),
        SourcePart("zillow", value_index_cells(value_index),
                   _suffixed(TB.VALUE_INDEX_MEASURES, TB.ZILLOW)),
    ]
    return merge_sources(parts, list(TB.FACT_KEYS)).select(*TB.FACT_COLUMNS)


def first_value_index_row(value_index: DataFrame) -> DataFrame:
    """(zip, RegionID, City, Metro, CountyName, State, rows_for_zip): the row with the
    smallest RegionID of every zip, names kept even when null."""
    first = first_by_order(value_index, "RegionName", "RegionID",
                           ["City", "Metro", "CountyName", "State"], count_as="rows_for_zip")
    return first.withColumnRenamed("RegionName", "zip")


def zipcode_frame(postal_codes: DataFrame, value_index: DataFrame,
                  correct_labels: bool = False) -> DataFrame:
    """The zip dimension: one row per US postal row (repeats kept) with names.

    By default the names follow the published table's shifted labels: metro is
    the value index City and county its Metro. ``correct_labels`` takes Metro
    and CountyName instead.
    """
    is_us = F.col("country_code") == "US"
    us = postal_codes.where(is_us).select(
        # Parse only inside the US guard so no other country's code is ever cast.
        F.when(is_us, strict_long("postal_code", "postal_code")).alias("zip"),
        F.col("place_name").alias("city"), F.col("admin_code1").alias("state"),
        "latitude", "longitude", "accuracy")
    metro, county = ("Metro", "CountyName") if correct_labels else ("City", "Metro")
    names = first_value_index_row(value_index).select(
        "zip", F.col(metro).alias("metro"), F.col(county).alias("county"))
    return us.join(names, "zip", "left").select(*TB.ZIPCODE_COLUMNS)


# ---------------------------------------------------------------- stored tables

def stage_appraisals(spark: SparkSession, inputs: dict, root: str,
                     force: bool = False) -> DataFrame:
    """The committed zip_uad_table staging snapshot, built and stored when absent or
    when what its inputs hold has changed since."""
    feeds = [inputs[t] for t in (TB.APPRAISALS, TB.TRACT_CROSSWALK, TB.TRACT_ZIP)]
    return materialize_if_absent(spark, lambda: appraisal_zip_year_frame(*feeds),
                                 f"{root}/{STAGING_TABLE}", force=force, built_from=fingerprint(*feeds))


def publish(df: DataFrame, table_root: str) -> None:
    """Store ``df`` and make it the latest snapshot if the stored rows pass the checks;
    after a failure readers still get the previous one."""
    write_snapshot(df, table_root,
                   check=lambda stored: raise_on_failure(frame_check_rows(stored), table_root))


def publish_house_price_table(spark: SparkSession, inputs: dict, root: str,
                              force_staging: bool = False) -> DataFrame:
    staged = stage_appraisals(spark, inputs, root, force=force_staging)
    fact = house_price_frame(staged, inputs[TB.SALES], inputs[TB.LISTINGS],
                             inputs[TB.VALUE_INDEX])
    publish(fact, f"{root}/{HOUSE_PRICE_TABLE}")
    return read_latest(spark, f"{root}/{HOUSE_PRICE_TABLE}")


def publish_zipcode_table(spark: SparkSession, inputs: dict, root: str) -> DataFrame:
    table = zipcode_frame(inputs[TB.POSTAL_CODES], inputs[TB.VALUE_INDEX])
    publish(table, f"{root}/{ZIPCODE_TABLE}")
    return read_latest(spark, f"{root}/{ZIPCODE_TABLE}")


class Refresh(NamedTuple):
    """What one refresh of the fact table did: ``staging`` is 'built' or 'reused', and
    ``failure`` says why the new table was turned down (none if it passed)."""

    staging: str
    passed: bool
    failure: str | None


def refresh_house_prices(spark: SparkSession, inputs: dict, root: str,
                         force_staging: bool = False) -> Refresh:
    """One scheduled refresh that leaves readers with the newest table that passed.

    The appraisal staging table is brought up to date first and stays, whatever becomes of
    the rest. A fact table that can't be built from its inputs or fails a check is reported
    with the failing check and columns instead of published, and the next refresh starts
    afresh. Failures of the cluster or its storage still raise.
    """
    staging_root = f"{root}/{STAGING_TABLE}"
    before = committed_snapshots(spark, staging_root)
    stage_appraisals(spark, inputs, root, force=force_staging)
    staging = "reused" if committed_snapshots(spark, staging_root) == before else "built"
    try:
        fact = house_price_frame(read_latest(spark, staging_root), inputs[TB.SALES],
                                 inputs[TB.LISTINGS], inputs[TB.VALUE_INDEX])
        publish(fact, f"{root}/{HOUSE_PRICE_TABLE}")
    except TableCheckError as failed:
        return Refresh(staging, False, str(failed))
    except PySparkException as failed:
        if not (reason := parse_failure(failed)):
            raise
        return Refresh(staging, False, reason)
    return Refresh(staging, True, None)


def current_house_prices(spark: SparkSession, root: str) -> DataFrame | None:
    """What readers of the fact table see; none before the first table has passed."""
    try:
        return read_latest(spark, f"{root}/{HOUSE_PRICE_TABLE}")
    except SnapshotNotFound:
        return None


SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def build_warehouse(spark: SparkSession, inputs: dict, root: str,
                    force_staging: bool = False) -> DataFrame:
    """The monthly refresh: staging, both final tables stored and validated.

    The zip dimension is built concurrently with the fact table (Spark runs jobs
    submitted from several driver threads side by side). Any failed check fails
    the run. ``force_staging`` rebuilds the appraisal staging table even from
    unchanged inputs. Returns (table_name, row_count, passed) per final table.
    """
    def facts():
        return publish_house_price_table(spark, inputs, root, force_staging).count()

    def zips():
        return publish_zipcode_table(spark, inputs, root).count()

    with ThreadPoolExecutor(max_workers=2) as pool:
        fact_rows, zip_rows = pool.submit(facts), pool.submit(zips)
        summary = [(HOUSE_PRICE_TABLE, fact_rows.result(), True),
                   (ZIPCODE_TABLE, zip_rows.result(), True)]
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def build_warehouse_from_raw(spark: SparkSession, raw_paths: Mapping[str, str],
                             root: str, force_staging: bool = False) -> DataFrame:
    """The monthly refresh from the publishers' own files.

    ``raw_paths`` maps each input table name to its files (a path or glob).
    Every feed is read once with its declared columns and stored as Parquet
    below ``root`` (see ``hearth.sources.raw``); then ``build_warehouse`` runs
    on those stored tables.
    """
    stage = f"{root}/raw-stage/{uuid.uuid4().hex[:12]}"
    return build_warehouse(spark, read_raw_inputs(spark, raw_paths, stage), root,
                           force_staging)


# ---------------------------------------------------------------- queries over a data folder

def appraisal_zip_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging table: appraisal count and four averaged statistics per zip and year,
    stored as the zip_uad_table snapshot and read back."""
    root = scratch_dir(spark, "warehouse")
    return stage_appraisals(spark, TB.load_all(spark, data_dir), root).drop("snapshot")


def appraisal_zip_year_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appraisal zip-year statistics for every loan purpose (purpose in the key)."""
    t = TB.load_all(spark, data_dir)
    return appraisal_zip_year_frame(t[TB.APPRAISALS], t[TB.TRACT_CROSSWALK], t[TB.TRACT_ZIP],
                                    by_purpose=True)


def appraisals_with_zip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TB.load_all(spark, data_dir)
    return appraisals_with_zip(t[TB.APPRAISALS], t[TB.TRACT_CROSSWALK], t[TB.TRACT_ZIP])


def crosswalk_first_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return tract20_first_mapping(TB.load(spark, data_dir, TB.TRACT_CROSSWALK))


def tract_zip_first_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return tract10_first_zip(TB.load(spark, data_dir, TB.TRACT_ZIP))


def listings_drop_trailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows without each file's trailer, every column unchanged."""
    return drop_last_per_group(TB.load(spark, data_dir, TB.LISTINGS), "source_file", "line_no")


def listings_zip_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings_zip_year_frame(TB.load(spark, data_dir, TB.LISTINGS))


def sales_zip_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_zip_year_frame(TB.load(spark, data_dir, TB.SALES))


def value_index_zip_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_index_zip_year_frame(TB.load(spark, data_dir, TB.VALUE_INDEX))


def value_index_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per value-index row and month with a value, names kept (even null)."""
    vi = TB.load(spark, data_dir, TB.VALUE_INDEX).select(
        "RegionID", F.col("RegionName").alias("zip"), F.col("City").alias("city"),
        F.col("Metro").alias("metro"), F.col("CountyName").alias("county"),
        *[c for c in TB.load(spark, data_dir, TB.VALUE_INDEX).columns if c.startswith("m_")])
    return unpivot_months(vi, ["RegionID", "zip", "city", "metro", "county"], "month", "zhvi")


def value_index_first_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_value_index_row(TB.load(spark, data_dir, TB.VALUE_INDEX)).select(
        "zip", "RegionID", "City", "Metro", "CountyName", "rows_for_zip")


def house_price_table_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table as defined (computed, not stored) for queries built on it."""
    t = TB.load_all(spark, data_dir)
    staged = appraisal_zip_year_frame(t[TB.APPRAISALS], t[TB.TRACT_CROSSWALK], t[TB.TRACT_ZIP])
    return house_price_frame(staged, t[TB.SALES], t[TB.LISTINGS], t[TB.VALUE_INDEX])


def zipcode_table_frame(spark: SparkSession, data_dir: str,
                        correct_labels: bool = False) -> DataFrame:
    t = TB.load_all(spark, data_dir)
    return zipcode_frame(t[TB.POSTAL_CODES], t[TB.VALUE_INDEX], correct_labels)


def house_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and validate the fact table; returns the stored latest snapshot."""
    root = scratch_dir(spark, "warehouse")
    return publish_house_price_table(spark, TB.load_all(spark, data_dir), root)


def zipcode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and validate the zip dimension; returns the stored latest snapshot."""
    root = scratch_dir(spark, "warehouse")
    return publish_zipcode_table(spark, TB.load_all(spark, data_dir), root)


def zipcode_table_corrected_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return zipcode_table_frame(spark, data_dir, correct_labels=True)


def build_warehouse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_warehouse(spark, TB.load_all(spark, data_dir), scratch_dir(spark, "warehouse"))


def validate_house_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact table and report the quality checks of the stored table."""
    root = scratch_dir(spark, "warehouse")
    write_snapshot(house_price_table_frame(spark, data_dir), f"{root}/{HOUSE_PRICE_TABLE}")
    return validate_table(spark, f"{root}/{HOUSE_PRICE_TABLE}")


def validate_zipcode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the zip dimension and report the quality checks of the stored table."""
    root = scratch_dir(spark, "warehouse")
    write_snapshot(zipcode_table_frame(spark, data_dir), f"{root}/{ZIPCODE_TABLE}")
    return validate_table(spark, f"{root}/{ZIPCODE_TABLE}")


# ---------------------------------------------------------------- the same results in plain SQL
# Plain SQL statements of what some of the queries above return, over the input
# tables registered under their own names. Tests run them in DuckDB and compare.

FIRST_MAPPINGS_SQL = """
WITH cw_ranked AS (
  SELECT GEOID_TRACT_20, GEOID_TRACT_10,
         row_number() OVER (PARTITION BY GEOID_TRACT_20 ORDER BY line_no) AS rn
  FROM tract_crosswalk),
tz_ranked AS (
  SELECT tract, zip, row_number() OVER (PARTITION BY tract ORDER BY line_no) AS rn
  FROM tract_zip),
cw AS (SELECT GEOID_TRACT_20, GEOID_TRACT_10 FROM cw_ranked WHERE rn = 1),
tz AS (SELECT tract, zip FROM tz_ranked WHERE rn = 1)
"""

APPRAISALS_WITH_ZIP_SQL = FIRST_MAPPINGS_SQL + """
SELECT a.SERIESID, a.PURPOSE, a.YEAR, a.VALUE, a.TRACT AS GEOID_TRACT_20,
       cw.GEOID_TRACT_10, tz.zip
FROM appraisal_stats a
JOIN cw ON a.TRACT = cw.GEOID_TRACT_20
JOIN tz ON cw.GEOID_TRACT_10 = tz.tract
WHERE (isfinite(a.VALUE) OR isinf(a.VALUE)) AND tz.zip IS NOT NULL
"""

APPRAISAL_ZIP_YEAR_SQL = FIRST_MAPPINGS_SQL + """
, kept AS (
  SELECT tz.zip, a.YEAR, a.SERIESID, a.VALUE
  FROM appraisal_stats a
  JOIN cw ON a.TRACT = cw.GEOID_TRACT_20
  JOIN tz ON cw.GEOID_TRACT_10 = tz.tract
  WHERE (isfinite(a.VALUE) OR isinf(a.VALUE)) AND tz.zip IS NOT NULL
    AND a.PURPOSE = 'Both' AND a.SERIESID IN ('COUNT', 'MEAN', 'MEDIAN', 'P25', 'P75'))
SELECT zip, YEAR AS year,
       sum(VALUE) FILTER (WHERE SERIESID = 'COUNT') AS VALUE_count,
       avg(VALUE) FILTER (WHERE SERIESID = 'MEAN') AS VALUE_mean,
       avg(VALUE) FILTER (WHERE SERIESID = 'MEDIAN') AS VALUE_median,
       avg(VALUE) FILTER (WHERE SERIESID = 'P25') AS VALUE_p25,
       avg(VALUE) FILTER (WHERE SERIESID = 'P75') AS VALUE_p75
FROM kept GROUP BY zip, YEAR
HAVING count(*) FILTER (WHERE SERIESID = 'COUNT') > 0
"""

APPRAISAL_ZIP_YEAR_BY_PURPOSE_SQL = FIRST_MAPPINGS_SQL + """
, kept AS (
  SELECT tz.zip, a.YEAR, a.PURPOSE, a.SERIESID, a.VALUE
  FROM appraisal_stats a
  JOIN cw ON a.TRACT = cw.GEOID_TRACT_20
  JOIN tz ON cw.GEOID_TRACT_10 = tz.tract
  WHERE (isfinite(a.VALUE) OR isinf(a.VALUE)) AND tz.zip IS NOT NULL
    AND a.SERIESID IN ('COUNT', 'MEAN', 'MEDIAN', 'P25', 'P75'))
SELECT zip, YEAR AS year, PURPOSE AS purpose,
       sum(VALUE) FILTER (WHERE SERIESID = 'COUNT') AS VALUE_count,
       avg(VALUE) FILTER (WHERE SERIESID = 'MEAN') AS VALUE_mean,
       avg(VALUE) FILTER (WHERE SERIESID = 'MEDIAN') AS VALUE_median,
       avg(VALUE) FILTER (WHERE SERIESID = 'P25') AS VALUE_p25,
       avg(VALUE) FILTER (WHERE SERIESID = 'P75') AS VALUE_p75
FROM kept GROUP BY zip, YEAR, PURPOSE
HAVING count(*) FILTER (WHERE SERIESID = 'COUNT') > 0
"""

CROSSWALK_FIRST_MAPPING_SQL = """
SELECT GEOID_TRACT_20, arg_min(GEOID_TRACT_10, line_no) AS GEOID_TRACT_10,
       min(line_no) AS line_no, count(*) AS mappings
FROM tract_crosswalk GROUP BY GEOID_TRACT_20
"""

TRACT_ZIP_FIRST_MAPPING_SQL = """
SELECT tract, zip, line_no, mappings FROM (
  SELECT tract, zip, line_no,
         row_number() OVER (PARTITION BY tract ORDER BY line_no) AS rn,
         count(*) OVER (PARTITION BY tract) AS mappings
  FROM tract_zip) WHERE rn = 1
"""

LISTINGS_DATA_SQL = """
WITH data AS (
  SELECT l.* FROM listing_metrics l
  WHERE l.line_no < (SELECT max(line_no) FROM listing_metrics m WHERE m.source_file = l.source_file))
"""

LISTINGS_DROP_TRAILER_SQL = LISTINGS_DATA_SQL + "SELECT * FROM data"

LISTINGS_ZIP_YEAR_SQL = LISTINGS_DATA_SQL + """
SELECT CASE WHEN postal_code IS NULL THEN error('cannot parse postal_code: <null>')
            ELSE CAST(trim(postal_code) AS BIGINT) END AS zip, CAST(substr(month_date_yyyymm, 1, 4) AS BIGINT) AS year,
  avg(CASE WHEN isfinite(median_listing_price) OR isinf(median_listing_price) THEN median_listing_price END) AS median_list_price,
  avg(CASE WHEN isfinite(average_listing_price) OR isinf(average_listing_price) THEN average_listing_price END) AS avg_list_price,
  coalesce(sum(CASE WHEN isfinite(active_listing_count) OR isinf(active_listing_count) THEN active_listing_count END), 0) AS active_list_count,
  avg(CASE WHEN isfinite(median_days_on_market) OR isinf(median_days_on_market) THEN median_days_on_market END) AS median_DOM,
  coalesce(sum(CASE WHEN isfinite(new_listing_count) OR isinf(new_listing_count) THEN new_listing_count END), 0) AS new_list_count,
  coalesce(sum(CASE WHEN isfinite(price_increased_count) OR isinf(price_increased_count) THEN price_increased_count END), 0) AS price_increase_count,
  coalesce(sum(CASE WHEN isfinite(price_reduced_count) OR isinf(price_reduced_count) THEN price_reduced_count END), 0) AS price_reduced_count,
  coalesce(sum(CASE WHEN isfinite(pending_listing_count) OR isinf(pending_listing_count) THEN pending_listing_count END), 0) AS pending_list_count,
  avg(CASE WHEN isfinite(median_listing_price_per_square_foot) OR isinf(median_listing_price_per_square_foot) THEN median_listing_price_per_square_foot END) AS median_list_price_per_square_foot,
  avg(CASE WHEN isfinite(median_square_feet) OR isinf(median_square_feet) THEN median_square_feet END) AS median_square_feet,
  coalesce(sum(CASE WHEN isfinite(total_listing_count) OR isinf(total_listing_count) THEN total_listing_count END), 0) AS total_list_count,
  avg(CASE WHEN isfinite(pending_ratio) OR isinf(pending_ratio) THEN pending_ratio END) AS pending_ratio
FROM data GROUP BY 1, 2
"""

SALES_ZIP_YEAR_SQL = """
SELECT CAST(split_part(region, ': ', 2) AS BIGINT) AS zip,
  CAST(year(CAST(period_end AS DATE)) AS BIGINT) AS year,
  avg(CASE WHEN isfinite(median_sale_price) OR isinf(median_sale_price) THEN median_sale_price END) AS median_sale_price,
  avg(CASE WHEN isfinite(median_list_price) OR isinf(median_list_price) THEN median_list_price END) AS median_list_price,
  avg(CASE WHEN isfinite(median_ppsf) OR isinf(median_ppsf) THEN median_ppsf END) AS median_ppsf,
  coalesce(sum(CASE WHEN isfinite(homes_sold) OR isinf(homes_sold) THEN homes_sold END), 0) AS homes_sold,
  coalesce(sum(CASE WHEN isfinite(pending_sales) OR isinf(pending_sales) THEN pending_sales END), 0) AS pending_sales,
  coalesce(sum(CASE WHEN isfinite(new_listings) OR isinf(new_listings) THEN new_listings END), 0) AS new_listings,
  coalesce(sum(CASE WHEN isfinite(inventory) OR isinf(inventory) THEN inventory END), 0) AS inventory,
  avg(CASE WHEN isfinite(avg_sale_to_list) OR isinf(avg_sale_to_list) THEN avg_sale_to_list END) AS avg_sale_to_list
FROM sale_metrics GROUP BY 1, 2
"""

VALUE_INDEX_CELLS_SQL = """
WITH cells AS (
  SELECT RegionID, RegionName, City, Metro, CountyName,
         CAST(strptime(substr(month_col, 3), '%Y_%m_%d') AS DATE) AS month, cell
  FROM (UNPIVOT (SELECT RegionID, RegionName, City, Metro, CountyName, COLUMNS('^m_[0-9]{4}_[0-9]{2}_[0-9]{2}$')
                 FROM value_index)
        ON COLUMNS('^m_[0-9]{4}_[0-9]{2}_[0-9]{2}$') INTO NAME month_col VALUE cell)
  WHERE isfinite(cell) OR isinf(cell))
"""

VALUE_INDEX_ZIP_YEAR_SQL = VALUE_INDEX_CELLS_SQL + """
SELECT RegionName AS zip, CAST(year(month) AS BIGINT) AS year, avg(cell) AS zhvi_usd_dominated
FROM cells GROUP BY 1, 2
"""

VALUE_INDEX_LONG_SQL = VALUE_INDEX_CELLS_SQL + """
SELECT RegionID, RegionName AS zip, City AS city, Metro AS metro, CountyName AS county,
       month, cell AS zhvi
FROM cells
"""

VALUE_INDEX_FIRST_PER_ZIP_SQL = """
SELECT zip, RegionID, City, Metro, CountyName, rows_for_zip FROM (
  SELECT RegionName AS zip, RegionID, City, Metro, CountyName,
         row_number() OVER (PARTITION BY RegionName ORDER BY RegionID) AS rn,
         count(*) OVER (PARTITION BY RegionName) AS rows_for_zip
  FROM value_index) WHERE rn = 1
"""

HOUSE_PRICE_TABLE_SQL = f"""
WITH uad AS ({APPRAISAL_ZIP_YEAR_SQL}),
redfin AS ({SALES_ZIP_YEAR_SQL}),
realtor AS ({LISTINGS_ZIP_YEAR_SQL}),
zillow AS ({VALUE_INDEX_ZIP_YEAR_SQL}),
keys AS (SELECT zip, year FROM uad UNION SELECT zip, year FROM redfin
         UNION SELECT zip, year FROM realtor UNION SELECT zip, year FROM zillow)
SELECT k.zip, k.year,
  uad.VALUE_count AS VALUE_count_uad, uad.VALUE_mean AS VALUE_mean_uad,
  uad.VALUE_median AS VALUE_median_uad, uad.VALUE_p25 AS VALUE_p25_uad, uad.VALUE_p75 AS VALUE_p75_uad,
  redfin.median_sale_price AS median_sale_price_redfin, redfin.median_list_price AS median_list_price_redfin,
  redfin.median_ppsf AS median_ppsf_redfin, redfin.homes_sold AS homes_sold_redfin,
  redfin.pending_sales AS pending_sales_redfin, redfin.new_listings AS new_listings_redfin,
  redfin.inventory AS inventory_redfin, redfin.avg_sale_to_list AS avg_sale_to_list_redfin,
  realtor.median_list_price AS median_list_price_realtor, realtor.avg_list_price AS avg_list_price_realtor,
  realtor.active_list_count AS active_list_count_realtor, realtor.median_DOM AS median_DOM_realtor,
  realtor.new_list_count AS new_list_count_realtor, realtor.price_increase_count AS price_increase_count_realtor,
  realtor.price_reduced_count AS price_reduced_count_realtor, realtor.pending_list_count AS pending_list_count_realtor,
  realtor.median_list_price_per_square_foot AS median_list_price_per_square_foot_realtor,
  realtor.median_square_feet AS median_square_feet_realtor, realtor.total_list_count AS total_list_count_realtor,
  realtor.pending_ratio AS pending_ratio_realtor,
  zillow.zhvi_usd_dominated AS zhvi_usd_dominated_zillow
FROM keys k
LEFT JOIN uad ON uad.zip = k.zip AND uad.year = k.year
LEFT JOIN redfin ON redfin.zip = k.zip AND redfin.year = k.year
LEFT JOIN realtor ON realtor.zip = k.zip AND realtor.year = k.year
LEFT JOIN zillow ON zillow.zip = k.zip AND zillow.year = k.year
"""

ZIPCODE_TABLE_SQL = """
WITH names AS (
  SELECT RegionName AS zip, City, Metro, CountyName FROM (
    SELECT *, row_number() OVER (PARTITION BY RegionName ORDER BY RegionID) AS rn FROM value_index)
  WHERE rn = 1)
SELECT TRY_CAST(p.postal_code AS BIGINT) AS zip, p.place_name AS city, p.admin_code1 AS state,
       p.latitude, p.longitude, p.accuracy, n.City AS metro, n.Metro AS county
FROM postal_codes p LEFT JOIN names n ON n.zip = TRY_CAST(p.postal_code AS BIGINT)
WHERE p.country_code = 'US'
"""

ZIPCODE_TABLE_CORRECTED_LABELS_SQL = """
WITH names AS (
  SELECT RegionName AS zip, City, Metro, CountyName FROM (
    SELECT *, row_number() OVER (PARTITION BY RegionName ORDER BY RegionID) AS rn FROM value_index)
  WHERE rn = 1)
SELECT TRY_CAST(p.postal_code AS BIGINT) AS zip, p.place_name AS city, p.admin_code1 AS state,
       p.latitude, p.longitude, p.accuracy, n.Metro AS metro, n.CountyName AS county
FROM postal_codes p LEFT JOIN names n ON n.zip = TRY_CAST(p.postal_code AS BIGINT)
WHERE p.country_code = 'US'
"""

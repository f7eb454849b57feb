"""Data-quality and lineage reports over the raw feeds and the warehouse tables.

Each report is an aggregate with partial aggregation before its one shuffle;
lookups against the crosswalks or per-group aggregates are joins Spark can
broadcast when they are small. Fixed label sets (reasons, statuses, checks) are
completed with zero rows by a union, never by a per-label driver loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth import tables as TB
from hearth.functions.columns import nan_to_null, year_of_yyyymm, zip_from_region
from hearth.operators.aggregates import keyed_rollup, null_profile_frame
from hearth.operators.dedupe import first_by_order, flag_last_per_group
from hearth.operators.reshape import wide_to_long
from hearth.plans.warehouse import (HOUSE_PRICE_TABLE_SQL, ZIPCODE_TABLE_SQL,
                                    house_price_table_frame, listing_zip_if_present,
                                    listings_data, on_data_rows, tract10_first_zip,
                                    tract20_first_mapping, zipcode_table_frame)
from hearth.session import scratch_dir
from hearth.sources.snapshots import (committed_snapshots, read_latest, read_snapshot,
                                      write_snapshot)


def _label_counts(df: DataFrame, label: str, labels: tuple[str, ...], count_as: str,
                  weight: str | None = None) -> DataFrame:
    """Rows per label (or the sum of ``weight``), with a 0 row for every expected
    label that never occurs."""
    spark = df.sparkSession
    zeros = spark.createDataFrame([(x, 0) for x in labels], f"{label} string, {count_as} bigint")
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counted = df.groupBy(label).agg(n.cast("bigint").alias(count_as))
    return (counted.unionByName(zeros).groupBy(label)
            .agg(F.sum(count_as).cast("bigint").alias(count_as)))


# ---------------------------------------------------------------- appraisal lineage

DROP_REASONS = ("null_value", "unmapped_tract", "no_zip", "other_series_or_purpose",
                "no_count", "kept")


def appraisal_drop_reasons(appraisals: DataFrame, crosswalk: DataFrame,
                           tract_zip: DataFrame) -> DataFrame:
    """(reason, rows): how many appraisal rows are lost for each first reason, or kept.

    The rows are counted in one aggregate per (zip, YEAR, early reason), with a
    flag telling whether the group holds a COUNT row; whether a zip-year has its
    COUNT (the last check) is then decided on those counts, never by joining
    back the appraisal rows themselves.
    """
    cw = tract20_first_mapping(crosswalk).select("GEOID_TRACT_20", "GEOID_TRACT_10")
    tz = tract10_first_zip(tract_zip).select(F.col("tract").alias("_t10"), "zip")
    series = [s for s, _, _ in TB.APPRAISAL_SERIES]
    rows = (appraisals.join(cw, appraisals["TRACT"] == cw["GEOID_TRACT_20"], "left")
            .join(tz, F.col("GEOID_TRACT_10") == tz["_t10"], "left"))
    early = (F.when(nan_to_null("VALUE").isNull(), "null_value")
             .when(F.col("GEOID_TRACT_20").isNull(), "unmapped_tract")
             .when(F.col("zip").isNull(), "no_zip")
             .when((F.col("PURPOSE") != TB.APPRAISAL_PURPOSE) | ~F.col("SERIESID").isin(*series)
                   | F.col("PURPOSE").isNull() | F.col("SERIESID").isNull(),
                   "other_series_or_purpose"))
    groups = (rows.select("zip", "YEAR", "SERIESID", early.alias("_early"))
              .groupBy("zip", "YEAR", "_early")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.max(F.col("SERIESID") == "COUNT").alias("_count_row")))
    counted = (groups.where(F.col("_early").isNull() & F.col("_count_row"))
               .select("zip", "YEAR", F.lit(True).alias("_has_count")))
    groups = groups.join(counted, ["zip", "YEAR"], "left")
    reason = F.coalesce(F.col("_early"),
                        F.when(F.col("_has_count").isNull(), "no_count").otherwise("kept"))
    return _label_counts(groups.select(reason.alias("reason"), "_n"), "reason", DROP_REASONS,
                         "rows", weight="_n")


def appraisal_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TB.load_all(spark, data_dir)
    return appraisal_drop_reasons(t[TB.APPRAISALS], t[TB.TRACT_CROSSWALK], t[TB.TRACT_ZIP])


def crosswalk_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts of the ways the two crosswalks lose appraisal data."""
    t = TB.load_all(spark, data_dir)
    cw, tz, ap = t[TB.TRACT_CROSSWALK], t[TB.TRACT_ZIP], t[TB.APPRAISALS]

    def one(check: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("items")).select(F.lit(check).alias("check"), "items")

    unmapped = (ap.select("TRACT").distinct()
                .join(cw.select(F.col("GEOID_TRACT_20").alias("TRACT")), "TRACT", "left_anti"))
    several = cw.groupBy("GEOID_TRACT_20").count().where(F.col("count") > 1)
    t10 = tract20_first_mapping(cw).select(F.col("GEOID_TRACT_10").alias("tract")).distinct()
    no_zip_rows = t10.join(tz.select("tract"), "tract", "left_anti")
    firsts = first_by_order(tz, "tract", "line_no", ["zip"]).join(
        tz.groupBy("tract").agg(F.count("zip").alias("_known")), "tract")
    first_null = firsts.where(F.col("zip").isNull())
    later_known = first_null.where(F.col("_known") > 0)
    parts = [one("appraisal_tract_unmapped", unmapped), one("tract20_several_rows", several),
             one("tract10_without_zip_rows", no_zip_rows), one("first_zip_null", first_null),
             one("first_zip_null_later_known", later_known)]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- listing feed

def listing_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip-months delivered in more than one listing data row."""
    rows = listings_data(TB.load(spark, data_dir, TB.LISTINGS)).select(
        listing_zip_if_present().alias("zip"),
        F.col("month_date_yyyymm").alias("month"), "source_file",
        nan_to_null("median_listing_price").alias("price"))
    return (rows.where(F.col("zip").isNotNull()).groupBy("zip", "month")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.countDistinct("source_file").alias("files"),
                 F.min("source_file").alias("first_file"), F.max("source_file").alias("last_file"),
                 (F.max("price") - F.min("price")).alias("price_spread"))
            .where(F.col("versions") > 1))


def listings_zip_year_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings rollup per zip and year that counts every zip-month once.

    The warehouse's listings rollup counts a restated zip-month every time a
    release file repeats it. Here each (zip, month) of the data lines keeps only
    its latest version, the row of the greatest (source_file, line_no), and the
    zip-year means and sums run over those rows with the warehouse's rules.
    Lines without a postal code have no zip and are left out. ``versions`` is
    the number of data lines behind each zip-year.
    """
    measures = [m.source for m in TB.LISTING_MEASURES]
    rows = listings_data(TB.load(spark, data_dir, TB.LISTINGS)).select(
        listing_zip_if_present().alias("zip"), F.col("month_date_yyyymm").alias("month"),
        # Parsed only on data lines: a trailer's month text is never cast.
        on_data_rows(year_of_yyyymm("month_date_yyyymm")).alias("year"),
        "source_file", "line_no", *measures)
    keyed = (rows.where(F.col("zip").isNotNull()).groupBy("zip", "month", "year")
             .agg(F.count(F.lit(1)).alias("_versions"),
                  F.max_by(F.struct(*measures), F.struct("source_file", "line_no")).alias("_v"))
             .select("zip", "year", "_versions", *[F.col(f"_v.{c}").alias(c) for c in measures]))
    rollup = keyed_rollup(keyed, ["zip", "year"], list(TB.LISTING_MEASURES))
    versions = keyed.groupBy("zip", "year").agg(F.sum("_versions").cast("bigint").alias("versions"))
    return rollup.join(versions, ["zip", "year"], "inner")


def listings_postal_code_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing data lines without a postal code, per release file and month.

    The warehouse rollup stops on such a line, so this report finds them first:
    one row per (source_file, month) holding at least one, with the number of
    data lines there and how many lack a postal code. Trailer lines are not
    data and are not counted.
    """
    rows = listings_data(TB.load(spark, data_dir, TB.LISTINGS))
    return (rows.groupBy("source_file", F.col("month_date_yyyymm").alias("month"))
            .agg(F.count(F.lit(1)).alias("data_lines"),
                 F.count(F.when(F.col("postal_code").isNull(), 1)).alias("missing_postal_code"))
            .where(F.col("missing_postal_code") > 0))




def listing_status(listings: DataFrame) -> DataFrame:
    """Every listing row with its status: trailer, bad_month, bad_zip or ok."""
    flagged = flag_last_per_group(listings, "source_file", "line_no", "_trailer")
    month = F.col("month_date_yyyymm")
    zip_text = F.col("postal_code")
    status = (F.when(F.col("_trailer"), "trailer")
              .when(month.isNull() | ~month.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z"), "bad_month")
              .when(zip_text.isNull() | ~zip_text.rlike(r"^[0-9]{1,5}\z"), "bad_zip")
              .otherwise("ok"))
    return flagged.withColumn("status", status).drop("_trailer")


def route_rows(df: DataFrame, table_root: str) -> None:
    """Store every row once, partitioned by ``status``, in a single pass.

    The 'ok' folder is the clean table and every other status folder the
    quarantine; readers pick theirs by partition (see ``clean_rows`` and
    ``quarantined_rows``), so neither read touches the other's files and the
    input is neither cached nor scanned twice.
    """
    write_snapshot(df, table_root, partition_by=["status"])


def clean_rows(spark: SparkSession, table_root: str) -> DataFrame:
    """The clean table of a routed snapshot: 'ok' rows without their status."""
    return read_latest(spark, table_root).where(F.col("status") == "ok").drop("status")


def quarantined_rows(spark: SparkSession, table_root: str) -> DataFrame:
    """The quarantine table of a routed snapshot: every other row with its status."""
    return read_latest(spark, table_root).where(F.col("status") != "ok")


def listings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route listing rows to a clean and a quarantine table; report each row's status."""
    table = f"{scratch_dir(spark, 'listings-quarantine')}/listings_routed"
    route_rows(listing_status(TB.load(spark, data_dir, TB.LISTINGS)), table)
    clean = clean_rows(spark, table).select("source_file", "line_no",
                                            F.lit("ok").alias("status"))
    held = quarantined_rows(spark, table).select("source_file", "line_no", "status")
    return clean.unionByName(held)


SALES_STATUSES = ("bad_region", "bad_period", "ok")


def sales_status(sales: DataFrame) -> DataFrame:
    region, period = F.col("region"), F.col("period_end")
    valid_date = period.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & \
        F.try_to_date(period, "yyyy-MM-dd").isNotNull()
    status = (F.when(region.isNull() | ~region.rlike(r"^Zip Code: [0-9]{5}\z"), "bad_region")
              .when(period.isNull() | ~valid_date, "bad_period")
              .otherwise("ok"))
    return sales.withColumn("status", status)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route sales rows to a clean and a quarantine table; report counts per status."""
    table = f"{scratch_dir(spark, 'sales-quarantine')}/sales_routed"
    route_rows(sales_status(TB.load(spark, data_dir, TB.SALES)), table)
    clean = clean_rows(spark, table).select(F.lit("ok").alias("status"))
    held = quarantined_rows(spark, table).select("status")
    return _label_counts(clean.unionByName(held), "status", SALES_STATUSES, "rows")


# ---------------------------------------------------------------- sales feed

def null_profile_sale_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile_frame(TB.load(spark, data_dir, TB.SALES))


def sales_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verbatim repeats per year of period_end (null = null, NaN = NaN)."""
    sales = TB.load(spark, data_dir, TB.SALES)
    groups = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (groups.groupBy(F.year(F.to_date("period_end")).cast("bigint").alias("year"))
            .agg(F.sum("_n").cast("bigint").alias("rows"),
                 F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_groups"),
                 (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("extra_rows")))


def sales_late_rows(spark: SparkSession, data_dir: str, late_days: int = 90) -> DataFrame:
    sales = TB.load(spark, data_dir, TB.SALES)
    delay = F.datediff(F.to_date("last_updated"), F.to_date("period_end"))
    d = sales.select(F.year(F.to_date("period_end")).cast("bigint").alias("year"),
                     delay.alias("delay"))
    return (d.groupBy("year")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("delay") > late_days, 1)).alias("late_rows"),
                 F.max("delay").cast("bigint").alias("max_delay_days"))
            .select("year", "rows", "late_rows", (F.col("late_rows") / F.col("rows"))
                    .alias("late_share"), "max_delay_days"))


LATEST_REVISION_MEASURES = ("median_sale_price", "median_list_price", "homes_sold", "inventory")
REVISION_KEY = ("zip", "period_end", "property_type", "period_duration")


def sales_revision_rows(sales: DataFrame) -> DataFrame:
    """Sales rows keyed as series points: zip, period_end date, type, duration."""
    return sales.select(
        zip_from_region("region").alias("zip"), F.to_date("period_end").alias("period_end"),
        "property_type", "period_duration", "last_updated",
        *[nan_to_null(c).alias(c) for c in LATEST_REVISION_MEASURES])


def latest_revision(rows: DataFrame, count_col: str | None = "revisions",
                    count_from: str | None = None) -> DataFrame:
    """Per series point: the largest last_updated, its measures and the revision count.

    One ``max_by(measure, last_updated)`` per measure. All of them compare the
    same timestamps, so every measure comes from the same row (among rows tied
    on the latest timestamp, the first one met). Value and ordering are
    fixed-width, so this runs as a hash aggregate with a partial aggregate
    before the shuffle: a point republished many times costs one row per map
    task, and no input row is sorted. ``count_from`` sums an existing count
    column instead of counting rows.
    """
    n = F.sum(count_from).cast("bigint") if count_from else F.count(F.lit(1))
    picks = [F.max_by(c, "last_updated").alias(c) for c in LATEST_REVISION_MEASURES]
    out = rows.groupBy(*REVISION_KEY).agg(F.max("last_updated").alias("last_updated"),
                                          n.alias(count_col), *picks)
    return out.select(*REVISION_KEY, "last_updated", count_col, *LATEST_REVISION_MEASURES)


def sales_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_revision(sales_revision_rows(TB.load(spark, data_dir, TB.SALES)))


def sales_zip_year_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rollup per zip and year that counts every series point once.

    The warehouse's sales rollup sums every published row, so a period the
    tracker republished many times (as it does for its busiest zips) weighs
    many times over. Here each series point (zip, period_end, property_type,
    period_duration) contributes only its latest revision: means of the median
    prices over points (null if none), sums of homes sold and inventory (0 if
    all are missing), the number of points and the number of rows behind them.
    Both steps are hash aggregates with partial aggregation before the shuffle.
    """
    latest = latest_revision(sales_revision_rows(TB.load(spark, data_dir, TB.SALES)))
    return (latest.groupBy("zip", F.year("period_end").cast("bigint").alias("year"))
            .agg(F.count(F.lit(1)).alias("points"),
                 F.sum("revisions").cast("bigint").alias("rows"),
                 F.avg("median_sale_price").alias("median_sale_price"),
                 F.avg("median_list_price").alias("median_list_price"),
                 F.coalesce(F.sum("homes_sold"), F.lit(0.0)).alias("homes_sold"),
                 F.coalesce(F.sum("inventory"), F.lit(0.0)).alias("inventory")))


# ---------------------------------------------------------------- postal list and dimension

def postal_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    pc = TB.load(spark, data_dir, TB.POSTAL_CODES)
    return pc.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("postal_code").alias("distinct_codes"),
        F.count(F.when(F.col("postal_code").rlike(r"^[0-9]{5}\z"), 1)).alias("zip_like"))


def zipcode_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    z = zipcode_table_frame(spark, data_dir)
    return (z.groupBy("zip").agg(F.count(F.lit(1)).alias("rows"),
                                 F.countDistinct("city").alias("distinct_cities"),
                                 F.countDistinct("state").alias("distinct_states"))
            .where(F.col("rows") > 1))


def unmatched_zip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact-table zips unknown to the zip dimension."""
    fact = house_price_table_frame(spark, data_dir)
    known = zipcode_table_frame(spark, data_dir).select("zip").distinct()
    return (fact.join(known, "zip", "left_anti").groupBy("zip")
            .agg(F.count(F.lit(1)).alias("years"), F.min("year").alias("first_year"),
                 F.max("year").alias("last_year"),
                 F.max(F.col("zhvi_usd_dominated_zillow").isNotNull()).alias("with_zillow")))


# ---------------------------------------------------------------- fact table shape

def _source_of(column: str) -> tuple[str, str]:
    for suffix in TB.SOURCE_SUFFIXES:
        if column.endswith(suffix):
            return suffix[1:], column[: -len(suffix)]
    raise ValueError(column)


def house_price_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table as (zip, year, source, measure, value) for every non-null cell."""
    return fact_cells(house_price_table_frame(spark, data_dir))


def fact_cells(fact: DataFrame) -> DataFrame:
    """(zip, year, source, measure, value) for every non-null cell of a fact table."""
    labels = {c: _source_of(c) for c in TB.FACT_MEASURES}
    return wide_to_long(fact, ["zip", "year"], list(TB.FACT_MEASURES), ("source", "measure"),
                        labels)


def snapshot_changes(spark: SparkSession, table_root: str, rel_tol: float = 1e-9) -> DataFrame:
    """Cells of a stored fact table that differ between its two latest committed
    snapshots: what the last refresh changed.

    One row per (zip, year, source, measure) whose value differs: previous and
    current value (null where the cell was empty) and change = 'added',
    'removed' or 'changed'. Values within ``rel_tol`` of each other count as
    equal, since floating-point sums of unchanged inputs may differ in their
    last digits between runs. Both snapshots are read in long form and joined once
    on the cell key, a join whose size is bounded by the fact table's cells.
    """
    stamps = committed_snapshots(spark, table_root)
    if len(stamps) < 2:
        raise ValueError(f"need two committed snapshots to compare at {table_root}")
    keys = ["zip", "year", "source", "measure"]
    before = fact_cells(read_snapshot(spark, table_root, stamps[-2]).drop("snapshot"))
    after = fact_cells(read_snapshot(spark, table_root, stamps[-1]).drop("snapshot"))
    joined = (before.withColumnRenamed("value", "previous")
              .join(after.withColumnRenamed("value", "current"), keys, "full"))
    change = (F.when(F.col("previous").isNull(), "added")
              .when(F.col("current").isNull(), "removed").otherwise("changed"))
    previous, current = F.col("previous"), F.col("current")
    same = (previous.isNull() & current.isNull()) | (
        F.abs(current - previous) <= F.lit(rel_tol) * F.greatest(F.abs(previous), F.lit(1.0)))
    return (joined.where(~F.coalesce(same, F.lit(False)))
            .select(*keys, "previous", "current", change.alias("change")))


def zip_year_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = house_price_table_frame(spark, data_dir)
    present = {c: nan_to_null(c).isNotNull().cast("bigint") for c in TB.FACT_MEASURES}
    per_source = []
    for suffix in TB.SOURCE_SUFFIXES:
        cols = [present[c] for c in TB.FACT_MEASURES if c.endswith(suffix)]
        per_source.append((reduce(lambda a, b: a + b, cols) > 0).cast("bigint"))
    return fact.select("zip", "year",
                       reduce(lambda a, b: a + b, present.values()).alias("measures_present"),
                       reduce(lambda a, b: a + b, per_source).alias("sources_present"))


def source_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = house_price_table_frame(spark, data_dir)
    has = {s: F.col(c).isNotNull() for s, c in (
        ("uad", "VALUE_count_uad"), ("redfin", "homes_sold_redfin"),
        ("realtor", "active_list_count_realtor"), ("zillow", "zhvi_usd_dominated_zillow"))}
    every = has["uad"] & has["redfin"] & has["realtor"] & has["zillow"]
    return fact.groupBy("year").agg(
        F.count(F.lit(1)).alias("zips"),
        *[F.count(F.when(h, 1)).alias(f"with_{s}") for s, h in has.items()],
        F.count(F.when(every, 1)).alias("with_all"))



# ---------------------------------------------------------------- the same results in plain SQL

APPRAISAL_DROP_REPORT_SQL = """
WITH cw AS (SELECT GEOID_TRACT_20, GEOID_TRACT_10 FROM (SELECT *, row_number() OVER
              (PARTITION BY GEOID_TRACT_20 ORDER BY line_no) AS rn FROM tract_crosswalk) WHERE rn = 1),
tz AS (SELECT tract, zip FROM (SELECT *, row_number() OVER
         (PARTITION BY tract ORDER BY line_no) AS rn FROM tract_zip) WHERE rn = 1),
r AS (
  SELECT tz.zip, a.YEAR, a.SERIESID,
    CASE WHEN NOT (isfinite(a.VALUE) OR isinf(a.VALUE)) OR a.VALUE IS NULL THEN 'null_value'
         WHEN cw.GEOID_TRACT_20 IS NULL THEN 'unmapped_tract'
         WHEN tz.zip IS NULL THEN 'no_zip'
         WHEN a.PURPOSE IS DISTINCT FROM 'Both'
              OR a.SERIESID NOT IN ('COUNT', 'MEAN', 'MEDIAN', 'P25', 'P75')
              OR a.SERIESID IS NULL THEN 'other_series_or_purpose' END AS early
  FROM appraisal_stats a LEFT JOIN cw ON a.TRACT = cw.GEOID_TRACT_20
  LEFT JOIN tz ON cw.GEOID_TRACT_10 = tz.tract),
c AS (SELECT DISTINCT zip, YEAR FROM r WHERE early IS NULL AND SERIESID = 'COUNT'),
reasons AS (
  SELECT coalesce(r.early, CASE WHEN c.zip IS NULL THEN 'no_count' ELSE 'kept' END) AS reason
  FROM r LEFT JOIN c ON r.zip = c.zip AND r.YEAR = c.YEAR),
labels(reason) AS (VALUES ('null_value'), ('unmapped_tract'), ('no_zip'),
                          ('other_series_or_purpose'), ('no_count'), ('kept'))
SELECT l.reason, count(x.reason) AS rows FROM labels l LEFT JOIN reasons x ON x.reason = l.reason
GROUP BY l.reason
"""

CROSSWALK_INTEGRITY_REPORT_SQL = """
WITH first_cw AS (SELECT GEOID_TRACT_20, GEOID_TRACT_10 FROM (SELECT *, row_number() OVER
                   (PARTITION BY GEOID_TRACT_20 ORDER BY line_no) AS rn FROM tract_crosswalk) WHERE rn = 1),
first_tz AS (SELECT tract, zip FROM (SELECT *, row_number() OVER
               (PARTITION BY tract ORDER BY line_no) AS rn FROM tract_zip) WHERE rn = 1)
SELECT 'appraisal_tract_unmapped' AS check, count(DISTINCT TRACT) AS items FROM appraisal_stats
  WHERE TRACT NOT IN (SELECT GEOID_TRACT_20 FROM tract_crosswalk)
UNION ALL
SELECT 'tract20_several_rows', count(*) FROM (SELECT GEOID_TRACT_20 FROM tract_crosswalk
  GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'tract10_without_zip_rows', count(DISTINCT GEOID_TRACT_10) FROM first_cw
  WHERE GEOID_TRACT_10 NOT IN (SELECT tract FROM tract_zip)
UNION ALL
SELECT 'first_zip_null', count(*) FROM first_tz WHERE zip IS NULL
UNION ALL
SELECT 'first_zip_null_later_known', count(*) FROM first_tz f WHERE zip IS NULL
  AND EXISTS (SELECT 1 FROM tract_zip t WHERE t.tract = f.tract AND t.zip IS NOT NULL)
"""

LISTINGS_ZIP_YEAR_LATEST_VERSION_SQL = """
WITH data AS (
  SELECT l.* FROM listing_metrics l
  WHERE l.line_no < (SELECT max(line_no) FROM listing_metrics m WHERE m.source_file = l.source_file)
    AND l.postal_code IS NOT NULL),
ranked AS (
  SELECT *, CAST(trim(postal_code) AS BIGINT) AS zip,
         count(*) OVER (PARTITION BY CAST(trim(postal_code) AS BIGINT), month_date_yyyymm) AS n,
         row_number() OVER (PARTITION BY CAST(trim(postal_code) AS BIGINT), month_date_yyyymm
                            ORDER BY source_file DESC, line_no DESC) AS rn
  FROM data),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT zip, CAST(substr(month_date_yyyymm, 1, 4) AS BIGINT) AS year,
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
  avg(CASE WHEN isfinite(pending_ratio) OR isinf(pending_ratio) THEN pending_ratio END) AS pending_ratio,
  CAST(sum(n) AS BIGINT) AS versions
FROM latest GROUP BY 1, 2
"""

LISTINGS_POSTAL_CODE_GAPS_SQL = """
WITH data AS (
  SELECT l.* FROM listing_metrics l
  WHERE l.line_no < (SELECT max(line_no) FROM listing_metrics m WHERE m.source_file = l.source_file))
SELECT source_file, month_date_yyyymm AS month, count(*) AS data_lines,
       count(*) FILTER (WHERE postal_code IS NULL) AS missing_postal_code
FROM data GROUP BY 1, 2 HAVING count(*) FILTER (WHERE postal_code IS NULL) > 0
"""

LISTING_RESTATEMENTS_SQL = """
WITH data AS (SELECT l.* FROM listing_metrics l WHERE l.line_no <
  (SELECT max(line_no) FROM listing_metrics m WHERE m.source_file = l.source_file))
SELECT CAST(postal_code AS BIGINT) AS zip, month_date_yyyymm AS month, count(*) AS versions,
  count(DISTINCT source_file) AS files, min(source_file) AS first_file, max(source_file) AS last_file,
  max(CASE WHEN isfinite(median_listing_price) THEN median_listing_price END)
    - min(CASE WHEN isfinite(median_listing_price) THEN median_listing_price END) AS price_spread
FROM data WHERE postal_code IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

LISTINGS_QUARANTINE_SQL = """
SELECT source_file, line_no,
  CASE WHEN line_no = max(line_no) OVER (PARTITION BY source_file) THEN 'trailer'
       WHEN month_date_yyyymm IS NULL
            OR NOT regexp_full_match(month_date_yyyymm, '[0-9]{4}(0[1-9]|1[0-2])') THEN 'bad_month'
       WHEN postal_code IS NULL OR NOT regexp_full_match(postal_code, '[0-9]{1,5}') THEN 'bad_zip'
       ELSE 'ok' END AS status
FROM listing_metrics
"""

SALES_QUARANTINE_SQL = """
WITH s AS (SELECT CASE
  WHEN region IS NULL OR NOT regexp_full_match(region, 'Zip Code: [0-9]{5}') THEN 'bad_region'
  WHEN period_end IS NULL OR NOT regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       OR try_strptime(period_end, '%Y-%m-%d') IS NULL THEN 'bad_period'
  ELSE 'ok' END AS status FROM sale_metrics),
labels(status) AS (VALUES ('bad_region'), ('bad_period'), ('ok'))
SELECT l.status, count(s.status) AS rows FROM labels l LEFT JOIN s ON s.status = l.status GROUP BY 1
"""

# Exact only where no series point has two different rows at its latest
# last_updated (the rollup then takes any one of them).
SALES_ZIP_YEAR_LATEST_REVISION_SQL = """
WITH s AS (
  SELECT CAST(split_part(region, ': ', 2) AS BIGINT) AS zip, CAST(period_end AS DATE) AS period_end,
         property_type, period_duration, last_updated,
         CASE WHEN isfinite(median_sale_price) OR isinf(median_sale_price) THEN median_sale_price END AS p,
         CASE WHEN isfinite(median_list_price) OR isinf(median_list_price) THEN median_list_price END AS l,
         CASE WHEN isfinite(homes_sold) OR isinf(homes_sold) THEN homes_sold END AS h,
         CASE WHEN isfinite(inventory) OR isinf(inventory) THEN inventory END AS i
  FROM sale_metrics),
points AS (
  SELECT zip, period_end, count(*) AS n,
         arg_max(struct_pack(p := p, l := l, h := h, i := i), last_updated) AS v
  FROM s GROUP BY zip, period_end, property_type, period_duration)
SELECT zip, CAST(year(period_end) AS BIGINT) AS year, count(*) AS points, CAST(sum(n) AS BIGINT) AS rows,
       avg(v.p) AS median_sale_price, avg(v.l) AS median_list_price,
       coalesce(sum(v.h), 0) AS homes_sold, coalesce(sum(v.i), 0) AS inventory
FROM points GROUP BY 1, 2
"""

SALES_LATE_ROWS_SQL = """
WITH d AS (SELECT CAST(year(CAST(period_end AS DATE)) AS BIGINT) AS year,
                  date_diff('day', CAST(period_end AS DATE), CAST(last_updated AS DATE)) AS delay
           FROM sale_metrics)
SELECT year, count(*) AS rows, count(*) FILTER (WHERE delay > 90) AS late_rows,
       count(*) FILTER (WHERE delay > 90) / count(*) AS late_share,
       CAST(max(delay) AS BIGINT) AS max_delay_days
FROM d GROUP BY year
"""

SALES_EXACT_DUPLICATES_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM sale_metrics GROUP BY ALL)
SELECT CAST(year(CAST(period_end AS DATE)) AS BIGINT) AS year, CAST(sum(n) AS BIGINT) AS rows, count(*) FILTER (WHERE n > 1) AS repeated_groups,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_rows
FROM g GROUP BY 1
"""

POSTAL_COUNTRY_COUNTS_SQL = """
SELECT country_code, count(*) AS rows, count(DISTINCT postal_code) AS distinct_codes,
       count(*) FILTER (WHERE regexp_full_match(postal_code, '[0-9]{5}')) AS zip_like
FROM postal_codes GROUP BY country_code
"""

# Reports over the two warehouse tables, each defined by the SQL of those tables.
_FACT_AND_ZIPS_SQL = f"""
WITH fact AS ({HOUSE_PRICE_TABLE_SQL}),
zips AS ({ZIPCODE_TABLE_SQL})
"""

ZIPCODE_DUPLICATES_SQL = f"""
WITH zips AS ({ZIPCODE_TABLE_SQL})
SELECT zip, count(*) AS rows, count(DISTINCT city) AS distinct_cities,
       count(DISTINCT state) AS distinct_states
FROM zips GROUP BY zip HAVING count(*) > 1
"""

UNMATCHED_ZIP_REPORT_SQL = _FACT_AND_ZIPS_SQL + """
SELECT zip, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
       bool_or(zhvi_usd_dominated_zillow IS NOT NULL) AS with_zillow
FROM fact WHERE zip NOT IN (SELECT zip FROM zips WHERE zip IS NOT NULL)
GROUP BY zip
"""

SOURCE_COVERAGE_BY_YEAR_SQL = f"""
WITH fact AS ({HOUSE_PRICE_TABLE_SQL})
SELECT year, count(*) AS zips,
  count(*) FILTER (WHERE VALUE_count_uad IS NOT NULL) AS with_uad,
  count(*) FILTER (WHERE homes_sold_redfin IS NOT NULL) AS with_redfin,
  count(*) FILTER (WHERE active_list_count_realtor IS NOT NULL) AS with_realtor,
  count(*) FILTER (WHERE zhvi_usd_dominated_zillow IS NOT NULL) AS with_zillow,
  count(*) FILTER (WHERE VALUE_count_uad IS NOT NULL AND homes_sold_redfin IS NOT NULL
                   AND active_list_count_realtor IS NOT NULL
                   AND zhvi_usd_dominated_zillow IS NOT NULL) AS with_all
FROM fact GROUP BY year
"""

ZIP_YEAR_COMPLETENESS_SQL = f"""
WITH fact AS ({HOUSE_PRICE_TABLE_SQL}),
cells AS (UNPIVOT fact ON COLUMNS(* EXCLUDE (zip, year)) INTO NAME col VALUE v)
SELECT f.zip, f.year, coalesce(c.measures, 0) AS measures_present,
       coalesce(c.sources, 0) AS sources_present
FROM (SELECT DISTINCT zip, year FROM fact) f
LEFT JOIN (SELECT zip, year, count(*) AS measures,
                  count(DISTINCT regexp_extract(col, '_(uad|redfin|realtor|zillow)$', 1)) AS sources
           FROM cells GROUP BY zip, year) c
  ON c.zip = f.zip AND c.year = f.year
"""

HOUSE_PRICE_LONG_SQL = f"""
WITH fact AS ({HOUSE_PRICE_TABLE_SQL}),
cells AS (UNPIVOT fact ON COLUMNS(* EXCLUDE (zip, year)) INTO NAME col VALUE value)
SELECT zip, year, regexp_extract(col, '_(uad|redfin|realtor|zillow)$', 1) AS source,
       regexp_replace(col, '_(uad|redfin|realtor|zillow)$', '') AS measure, value
FROM cells
"""

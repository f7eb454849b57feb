"""The seven publisher files read into the warehouse's input tables.

Each feed arrives in its publisher's own format; this module names the format
and the declared columns of each and reads it with the readers of this package,
so the warehouse builders get the same tables whether their input was stored as
Parquet or is read from the raw files:

* appraisal statistics - CSV with a header, each file the single member of a ZIP archive;
* 2020-to-2010 tract relationship - pipe-delimited text with a header;
* tract-to-zip crosswalk - first sheet of XLSX workbooks, first row as header;
* listing inventory - CSV release files with a header, quoted line breaks allowed,
  each ending in a trailer line (kept here; the builders drop it);
* sales market tracker - gzip-compressed tab-separated text with a header;
* home value index - wide CSV, one column per month named by its last day (yyyy-MM-dd);
* world postal codes - headerless tab-separated text in ZIP archives, 12 columns by position.

File order becomes ``line_no`` (and ``source_file`` for listings), which the
builders use for "first row" rules. Every feed is read once and stored as
Parquet below a staging folder, because the ZIP and XLSX decoders run Python
per archive and the builders read several feeds more than once.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth import tables as TB
from hearth.operators.lookups import stored_lookup
from hearth.sources.archives import read_xlsx, read_zipped_delimited
from hearth.sources.snapshots import stage_parquet
from hearth.sources.text import SRC_FILE, SRC_ROW, read_any_layout, read_delimited

# Declared columns of each feed: (name, Spark SQL type), as the publishers name them.
APPRAISAL_COLUMNS = [("TRACT", "bigint"), ("SERIESID", "string"), ("PURPOSE", "string"),
                     ("YEAR", "bigint"), ("VALUE", "double")]
TRACT_CROSSWALK_COLUMNS = [
    ("GEOID_TRACT_20", "bigint"), ("NAMELSAD_TRACT_20", "string"),
    ("AREALAND_TRACT_20", "bigint"), ("GEOID_TRACT_10", "bigint"),
    ("NAMELSAD_TRACT_10", "string"), ("AREALAND_PART", "bigint"), ("AREAWATER_PART", "bigint")]
TRACT_ZIP_COLUMNS = [
    ("tract", "bigint"), ("zip", "bigint"), ("res_ratio", "double"), ("bus_ratio", "double"),
    ("oth_ratio", "double"), ("tot_ratio", "double"), ("usps_zip_pref_city", "string"),
    ("usps_zip_pref_state", "string")]
LISTING_COLUMNS = (
    [("month_date_yyyymm", "string"), ("postal_code", "string"), ("zip_name", "string")]
    + [(m.source, "double") for m in TB.LISTING_MEASURES] + [("quality_flag", "double")])
SALES_COLUMNS = (
    [(c, "string") for c in ("period_begin", "period_end")] + [("period_duration", "bigint")]
    + [(c, "string") for c in ("region_type", "is_seasonally_adjusted", "region", "city",
                               "state_code", "property_type")]
    + [(c, "double") for c in ("median_sale_price", "median_list_price", "median_ppsf",
                               "median_list_ppsf", "homes_sold", "pending_sales",
                               "new_listings", "inventory", "median_dom", "avg_sale_to_list",
                               "sold_above_list", "off_market_in_two_weeks")]
    + [("parent_metro_region", "string"), ("last_updated", "timestamp")])
VALUE_INDEX_ID_COLUMNS = [
    ("RegionID", "bigint"), ("SizeRank", "bigint"), ("RegionName", "bigint"),
    ("RegionType", "string"), ("StateName", "string"), ("State", "string"), ("City", "string"),
    ("Metro", "string"), ("CountyName", "string")]
POSTAL_CODE_COLUMNS = (
    [(c, "string") for c in ("country_code", "postal_code", "place_name", "admin_name1",
                             "admin_code1", "admin_name2", "admin_code2", "admin_name3",
                             "admin_code3")]
    + [("latitude", "double"), ("longitude", "double"), ("accuracy", "double")])

# A month column of the publisher's wide index: its last day, e.g. 2022-11-30.
MONTH_HEADER = re.compile(r"^(\d{4})-(\d{2})-(\d{2})$")


def file_order(rows: DataFrame) -> DataFrame:
    """Add ``line_no``: one number per row that follows file name, then line.

    File ranks come from a stored lookup with one row per file, broadcast under
    a checked size, so no data row moves.
    """
    files = rows.select(SRC_FILE).distinct()
    ranked = stored_lookup(
        files.select(SRC_FILE, F.row_number().over(Window.orderBy(SRC_FILE)).alias("_rank")))
    return (rows.join(ranked, SRC_FILE, "inner")
            .withColumn("line_no", F.col("_rank") * F.lit(10 ** 12) + F.col(SRC_ROW))
            .drop("_rank"))


def _header(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """The header fields of the first file matched by ``path`` (one line read).

    Its width tells the text reader how many fields to expect, however many are declared.
    """
    first = spark.read.text(path).limit(1).collect()
    if not first:
        raise FileNotFoundError(f"no header line at {path}")
    return [h.strip() for h in next(csv.reader([first[0][0]], delimiter=sep))]


def _headers(spark: SparkSession, path: str) -> list[list[str]]:
    """The different headers of all files matched by ``path``."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("at"))
    first = lines.groupBy("file").agg(F.min_by("value", "at").alias("line")).select("line").distinct().collect()
    if not first:
        raise FileNotFoundError(f"no header line at {path}")
    return [[h.strip() for h in next(csv.reader([r["line"]]))] for r in first]


def read_value_index(spark: SparkSession, path: str) -> DataFrame:
    """The wide index with its month columns renamed to ``m_yyyy_mm_dd``: every month that
    any file has, missing in the rows of files without it."""
    headers = _headers(spark, path)
    months = sorted({h for header in headers for h in header if MONTH_HEADER.match(h)})
    df = read_delimited(spark, path, VALUE_INDEX_ID_COLUMNS + [(m, "double") for m in months],
                        width=max(map(len, headers)), optional=months)
    return df.select(*[n for n, _ in VALUE_INDEX_ID_COLUMNS],
                     *[F.col(f"`{m}`").alias("m_" + m.replace("-", "_")) for m in months])


def read_listing_releases(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """(rows, layouts) of listing release files of any layout, each without its last line.

    Every declared column is taken by its header name and missing where a file lacks it; the
    last line may be anything, a bare sentence too. ``layouts`` names per ``source_file`` the
    declared columns it lacks and the unknown ones it adds.
    """
    rows, layouts = read_any_layout(spark, paths, LISTING_COLUMNS, multiline=True, trailer=True)
    name = F.element_at(F.split(F.col(SRC_FILE), "/"), -1).alias("source_file")
    return (rows.select(name, F.col(SRC_ROW).alias("line_no"), *[n for n, _ in LISTING_COLUMNS]),
            layouts.select(name, "missing", "unknown"))


def read_raw_feed(spark: SparkSession, name: str, path: str) -> DataFrame:
    """One feed from its publisher files, with the columns its builders use."""
    if name == TB.APPRAISALS:
        return read_zipped_delimited(spark, path, APPRAISAL_COLUMNS).drop(SRC_FILE, SRC_ROW)
    if name == TB.TRACT_CROSSWALK:
        rows = read_delimited(spark, path, TRACT_CROSSWALK_COLUMNS, sep="|",
                              width=len(_header(spark, path, "|")))
        return file_order(rows).select("line_no", *[n for n, _ in TRACT_CROSSWALK_COLUMNS])
    if name == TB.TRACT_ZIP:
        rows = read_xlsx(spark, path, TRACT_ZIP_COLUMNS)
        return file_order(rows).select("line_no", *[n for n, _ in TRACT_ZIP_COLUMNS])
    if name == TB.LISTINGS:
        rows = read_delimited(spark, path, LISTING_COLUMNS, multiline=True,
                              width=len(_header(spark, path)))
        return rows.select(F.element_at(F.split(F.col(SRC_FILE), "/"), -1).alias("source_file"),
                           F.col(SRC_ROW).alias("line_no"), *[n for n, _ in LISTING_COLUMNS])
    if name == TB.SALES:
        return read_delimited(spark, path, SALES_COLUMNS, sep="\t",
                              width=len(_header(spark, path, "\t"))).drop(SRC_FILE, SRC_ROW)
    if name == TB.VALUE_INDEX:
        return read_value_index(spark, path)
    if name == TB.POSTAL_CODES:
        return read_zipped_delimited(spark, path, POSTAL_CODE_COLUMNS, sep="\t",
                                     header=False).drop(SRC_FILE, SRC_ROW)
    raise KeyError(name)


def read_raw_inputs(spark: SparkSession, paths: Mapping[str, str],
                    stage_root: str) -> dict[str, DataFrame]:
    """All seven feeds from their publisher files, each read once and stored as
    Parquet below ``stage_root`` (shared storage); returns the stored tables."""
    return {name: stage_parquet(read_raw_feed(spark, name, paths[name]),
                                f"{stage_root}/{name}")
            for name in TB.RAW_TABLES}

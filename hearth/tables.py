"""Input tables of the warehouse and the measure lists of its rollups.

Inputs are read from a folder holding one Parquet table per feed
(``<folder>/<name>.parquet``); the raw-text readers in ``hearth.sources`` produce
the same tables from the publishers' original files.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from hearth.operators.aggregates import Measure

APPRAISALS = "appraisal_stats"
TRACT_CROSSWALK = "tract_crosswalk"
TRACT_ZIP = "tract_zip"
LISTINGS = "listing_metrics"
SALES = "sale_metrics"
VALUE_INDEX = "value_index"
POSTAL_CODES = "postal_codes"

RAW_TABLES = (APPRAISALS, TRACT_CROSSWALK, TRACT_ZIP, LISTINGS, SALES, VALUE_INDEX, POSTAL_CODES)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table from a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Inputs(Mapping):
    """The input tables of a folder by name, each opened on first use.

    Opening a table lists its files and reads its footer schema, so a job that
    needs three of the seven feeds opens only those three.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._dir, self._frames = spark, data_dir, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = load(self._spark, self._dir, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)


def load_all(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


# Appraisal series kept in the warehouse: (SERIESID, aggregate, output column).
APPRAISAL_SERIES = (
    ("COUNT", "sum", "VALUE_count"),
    ("MEAN", "mean", "VALUE_mean"),
    ("MEDIAN", "mean", "VALUE_median"),
    ("P25", "mean", "VALUE_p25"),
    ("P75", "mean", "VALUE_p75"),
)
APPRAISAL_PURPOSE = "Both"

# Sales tracker rollup per zip and year: output, aggregate, input column.
SALES_MEASURES = (
    Measure("median_sale_price", "mean", "median_sale_price"),
    Measure("median_list_price", "mean", "median_list_price"),
    Measure("median_ppsf", "mean", "median_ppsf"),
    Measure("homes_sold", "sum0", "homes_sold"),
    Measure("pending_sales", "sum0", "pending_sales"),
    Measure("new_listings", "sum0", "new_listings"),
    Measure("inventory", "sum0", "inventory"),
    Measure("avg_sale_to_list", "mean", "avg_sale_to_list"),
)

# Listing inventory rollup per zip and year: output, aggregate, input column.
LISTING_MEASURES = (
    Measure("median_list_price", "mean", "median_listing_price"),
    Measure("avg_list_price", "mean", "average_listing_price"),
    Measure("active_list_count", "sum0", "active_listing_count"),
    Measure("median_DOM", "mean", "median_days_on_market"),
    Measure("new_list_count", "sum0", "new_listing_count"),
    Measure("price_increase_count", "sum0", "price_increased_count"),
    Measure("price_reduced_count", "sum0", "price_reduced_count"),
    Measure("pending_list_count", "sum0", "pending_listing_count"),
    Measure("median_list_price_per_square_foot", "mean", "median_listing_price_per_square_foot"),
    Measure("median_square_feet", "mean", "median_square_feet"),
    Measure("total_list_count", "sum0", "total_listing_count"),
    Measure("pending_ratio", "mean", "pending_ratio"),
)

VALUE_INDEX_MEASURES = (Measure("zhvi_usd_dominated", "mean", "value"),)

# Source suffixes of the fact table, in column order.
UAD, REDFIN, REALTOR, ZILLOW = "_uad", "_redfin", "_realtor", "_zillow"
APPRAISAL_COLUMNS = tuple(out for _, _, out in APPRAISAL_SERIES)
FACT_KEYS = ("zip", "year")
FACT_MEASURES = (
    tuple(c + UAD for c in APPRAISAL_COLUMNS)
    + tuple(m.output + REDFIN for m in SALES_MEASURES)
    + tuple(m.output + REALTOR for m in LISTING_MEASURES)
    + tuple(m.output + ZILLOW for m in VALUE_INDEX_MEASURES)
)
FACT_COLUMNS = FACT_KEYS + FACT_MEASURES
SOURCE_SUFFIXES = (UAD, REDFIN, REALTOR, ZILLOW)

ZIPCODE_COLUMNS = ("zip", "city", "state", "latitude", "longitude", "accuracy", "metro", "county")

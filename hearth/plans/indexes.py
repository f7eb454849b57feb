"""Indexes that no feed publishes: metro price indexes, seasonally adjusted sales, home
values of the years before a zip's index begins, and the city name that the feeds agree on."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth import tables as TB
from hearth.functions.columns import nan_to_null
from hearth.operators.aggregates import Measure, keyed_rollup
from hearth.operators.lookups import stored_lookup
from hearth.plans.warehouse import (first_value_index_row, listings_data, sales_keyed,
                                    value_index_cells, value_index_zip_year_frame)

VALUE = TB.VALUE_INDEX_MEASURES[0].output


def _sales_measure(sales: DataFrame, name: str) -> DataFrame:
    """One yearly sales measure per zip, as in the full sales rollup."""
    measure = next(m for m in TB.SALES_MEASURES if m.output == name)
    return keyed_rollup(sales_keyed(sales), ["zip", "year"], [measure])


# ---------------------------------------------------------------- metro price index

def metro_price_index(values: DataFrame, sold: DataFrame, metros: DataFrame) -> DataFrame:
    """(metro, year, zips, growth, price_index): home prices chained over matched zips.

    ``values`` has zip, year and value, ``sold`` zip, year and homes_sold, ``metros`` zip and
    metro. A year's growth compares only zips valued in both years, weighted by the homes
    sold in the earlier one. The index starts at 100 before the first growth and ends at the
    first year without any.
    """
    earlier = (values.join(sold, ["zip", "year"]).where("value > 0 and homes_sold > 0")
               .select("zip", (F.col("year") + 1).alias("year"), F.col("value").alias("before"), "homes_sold"))
    links = values.where("value > 0").join(earlier, ["zip", "year"]).join(metros.where("metro is not null"), "zip")
    growth = links.groupBy("metro", "year").agg(
        F.count(F.lit(1)).alias("zips"),
        (F.sum(F.col("homes_sold") * F.col("value")) / F.sum(F.col("homes_sold") * F.col("before"))).alias("growth"))
    # A metro has one row for each year here, so its window is short.
    by_year = Window.partitionBy("metro").orderBy("year")
    unbroken = growth.withColumns({"start": F.min("year").over(by_year),
                                   "place": F.row_number().over(by_year)}).where("year - start = place - 1")
    chained = unbroken.select("metro", "year", "zips", "growth",
                              (100 * F.product("growth").over(by_year)).alias("price_index"))
    base = unbroken.where("place = 1").selectExpr("metro", "year - 1 AS year", "0L AS zips",
                                                  "CAST(NULL AS double) AS growth", "100D AS price_index")
    return base.union(chained)


def metro_chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly home price index per metro area, free of changes in which zips are covered."""
    t = TB.load_all(spark, data_dir)
    values = value_index_zip_year_frame(t[TB.VALUE_INDEX]).withColumnRenamed(VALUE, "value")
    metros = first_value_index_row(t[TB.VALUE_INDEX]).select("zip", F.col("Metro").alias("metro"))
    return metro_price_index(values, _sales_measure(t[TB.SALES], "homes_sold"), metros)


# ---------------------------------------------------------------- seasonal adjustment

def seasonally_adjusted(monthly: DataFrame) -> DataFrame:
    """(state_code, month, homes_sold, seasonal_factor, adjusted_homes_sold) of monthly sales
    (state_code, month, homes_sold), one row per state and month.

    The trend is the centred mean of thirteen months, half of the first and the last, where
    all of them exist. A calendar month's factor is its mean share of the trend, relative to
    the mean of all twelve; states without a trend in every calendar month get none.
    """
    number = F.year("month") * 12 + F.month("month")
    around = Window.partitionBy("state_code").orderBy("number").rangeBetween(-6, 6)
    trend = (F.sum("homes_sold").over(around)
             - (F.first("homes_sold").over(around) + F.last("homes_sold").over(around)) / 2) / 12
    rows = monthly.withColumn("number", number).withColumn(
        "trend", F.when(F.count("homes_sold").over(around) == 13, trend)).withColumn("calendar", F.month("month"))
    raw = rows.where("trend > 0").groupBy("state_code", "calendar").agg(
        F.avg(F.col("homes_sold") / F.col("trend")).alias("raw"))
    level = raw.groupBy("state_code").agg(F.avg("raw").alias("level"), F.count("raw").alias("months"))
    factors = raw.join(level.where("months = 12"), "state_code").select(
        "state_code", "calendar", F.expr("raw / nullif(level, 0)").alias("seasonal_factor"))
    return rows.join(factors, ["state_code", "calendar"], "left").select(
        "state_code", "month", "homes_sold", "seasonal_factor",
        F.expr("homes_sold / nullif(seasonal_factor, 0)").alias("adjusted_homes_sold"))


def state_monthly_sales(sales: DataFrame) -> DataFrame:
    """(state_code, month, homes_sold) over all property types, each region with its latest revision."""
    rows = sales.where("property_type = 'All Residential'").select(
        "state_code", "region", F.trunc(F.to_date("period_end"), "month").alias("month"),
        F.struct("last_updated", nan_to_null("homes_sold").alias("homes_sold")).alias("revision"))
    # The greatest revision is the latest, and of equally late ones that with most homes.
    latest = rows.groupBy("state_code", "region", "month").agg(F.max("revision").alias("latest"))
    return (latest.where("latest.homes_sold is not null").groupBy("state_code", "month")
            .agg(F.sum("latest.homes_sold").alias("homes_sold")))


def sales_seasonally_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly homes sold per state without the seasonal pattern."""
    return seasonally_adjusted(state_monthly_sales(TB.load(spark, data_dir, TB.SALES)))


# ---------------------------------------------------------------- values before the index begins

# Index months before this date are set aside for a fifth of the zips, so the estimates can
# be held against values that the model never saw.
SET_ASIDE_BEFORE = "2018-01-01"


def set_aside(zip_code: Column, month: Column) -> Column:
    """Marks the index months kept from the model: early ones of zips whose digits add up to
    a multiple of five."""
    digits = F.filter(F.split(F.abs(zip_code).cast("string"), ""), lambda d: d != "")
    total = F.aggregate(digits, F.lit(0), lambda a, d: a + d.cast("int"))
    return (total % 5 == 0) & (month < F.lit(SET_ASIDE_BEFORE).cast("date"))


def year_effects(ratios: DataFrame) -> dict[int, float]:
    """What each year adds to ``ratio`` (zip, year, ratio) beside a constant of each zip's own.

    Least squares with the zip constants eliminated: what is left is one equation for each
    year, whose terms Spark sums over all zips.
    """
    own = Window.partitionBy("zip")
    rows = ratios.select("zip", "year", (F.col("ratio") - F.avg("ratio").over(own)).alias("off"),
                         (1 / F.count("ratio").over(own)).alias("share"))
    both = rows.join(rows.select("zip", F.col("year").alias("other")), "zip")
    # One row for each pair of years.
    terms = both.groupBy("year", "other").agg(F.sum("share").alias("share")).collect()
    sums = {r[0]: (r[1], r[2]) for r in rows.groupBy("year").agg(F.count("off"), F.sum("off")).collect()}
    place = {y: i for i, y in enumerate(sorted(sums))}
    system = np.diag([float(sums[y][0]) for y in place])
    for year, other, share in terms:
        system[place[year], place[other]] -= share
    found = np.linalg.lstsq(system, np.array([sums[y][1] for y in place]), rcond=None)[0] if place else []
    return dict(zip(place, map(float, found)))


def backcast(cells: DataFrame, prices: DataFrame) -> DataFrame:
    """(zip, year, estimated_home_value) for the years with a sale price before a zip's first
    home value.

    ``cells`` has zip, year and value, ``prices`` zip, year and price. The model says that the
    home value is the sale price times a factor of the zip and a factor of the year; both are
    learned where a zip has a value and a price. A year that no zip has both for takes the
    factor of the nearest one, and so does a zip that of the average zip.
    """
    values = cells.groupBy("zip", "year").agg(F.avg("value").alias("value"))
    ratios = stored_lookup(values.join(prices, ["zip", "year"]).where("value > 0 and price > 0")
                           .select("zip", "year", F.log(F.col("value") / F.col("price")).alias("ratio")))
    known = year_effects(ratios) or {0: 0.0}
    years = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(e).alias("effect")) for y, e in known.items()])
    effect = F.array_min(F.transform(years, lambda y: F.struct(
        F.abs(F.col("year") - y["year"]), y["year"], y["effect"].alias("effect"))))["effect"]
    factors = ratios.groupBy("zip").agg(F.avg(F.col("ratio") - effect).alias("own"))
    average = factors.agg(F.avg("own")).first()[0] or 0.0
    first = values.where("value is not null").groupBy("zip").agg(
        F.min("year").alias("first_year"), F.min_by("value", "year").alias("first_value"))
    estimate = F.col("price") * F.exp(F.coalesce("own", F.lit(average)) + effect)
    return (prices.where("price is not null").join(first, "zip").where("year < first_year")
            .join(factors, "zip", "left")
            .select("zip", "year", F.when(F.col("price") > 0, estimate).otherwise(F.col("first_value"))
                    .alias("estimated_home_value")))


def home_value_backcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home values of the years before a zip's index begins, estimated from its sale prices."""
    t = TB.load_all(spark, data_dir)
    cells = value_index_cells(t[TB.VALUE_INDEX]).where(~set_aside(F.col("zip"), F.col("month")))
    prices = _sales_measure(t[TB.SALES], "median_sale_price").withColumnRenamed("median_sale_price", "price")
    return backcast(cells, prices)


# ---------------------------------------------------------------- city names

def _text_zip(code: Column) -> Column:
    """A zip written as one to five digits; null for any other text."""
    return F.when(code.rlike(r"\A[0-9]{1,5}\z"), code.cast("bigint"))


def city_consensus(postal_codes: DataFrame, value_index: DataFrame, sales: DataFrame, listings: DataFrame,
                   tract_zip: DataFrame) -> DataFrame:
    """(zip, city, feeds_agreeing, feeds_naming, names): the name that most of five feeds give a
    zip, the smallest of equally backed ones. Case and outer spaces don't matter, accents do.

    Each feed is one bit: a name's backers are the bits of its rows ORed, so every feed is
    reduced where it is read and one aggregate merges all five.
    """
    place = F.regexp_replace("zip_name", r"(?s), (?:(?!, ).)*\z", "")
    region_zip = _text_zip(F.split_part("region", F.lit(": "), F.lit(2)))
    feeds = [(postal_codes.where("country_code = 'US'"), _text_zip(F.col("postal_code")), F.col("place_name")),
             (value_index, F.col("RegionName"), F.col("City")),
             (sales, region_zip, F.col("city")),
             (listings_data(listings), _text_zip(F.col("postal_code")), place),
             (tract_zip, F.col("zip"), F.col("usps_zip_pref_city"))]
    votes = reduce(DataFrame.union, [
        rows.select(code.alias("zip"), F.trim(F.lower(name)).alias("name"), F.lit(1 << i).alias("feed"))
        for i, (rows, code, name) in enumerate(feeds)])
    names = votes.where("zip is not null and name <> ''").groupBy("zip", "name").agg(F.bit_or("feed").alias("feeds"))
    backed = F.bit_count("feeds")
    return names.groupBy("zip").agg(
        F.min(F.struct((-backed).alias("backed"), "name")).alias("best"), F.bit_count(F.bit_or("feeds")).alias("naming"),
        F.count(F.lit(1)).alias("names")).select(
        "zip", F.col("best.name").alias("city"), (-F.col("best.backed")).cast("bigint").alias("feeds_agreeing"),
        F.col("naming").cast("bigint").alias("feeds_naming"), "names")


def zip_city_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city name each zip carries by the agreement of the feeds."""
    t = TB.load_all(spark, data_dir)
    return city_consensus(t[TB.POSTAL_CODES], t[TB.VALUE_INDEX], t[TB.SALES], t[TB.LISTINGS], t[TB.TRACT_ZIP])


# ---------------------------------------------------------------- the same results in plain SQL

SALES_SEASONALLY_ADJUSTED_SQL = """
WITH rows AS (
  SELECT state_code, region, date_trunc('month', CAST(period_end AS date)) AS month, last_updated,
         CASE WHEN isnan(homes_sold) THEN NULL ELSE homes_sold END AS sold,
         max(last_updated) OVER (PARTITION BY state_code, region, date_trunc('month', CAST(period_end AS date))) AS latest
  FROM sale_metrics WHERE property_type = 'All Residential'),
latest AS (SELECT state_code, region, month, max(sold) AS sold FROM rows WHERE last_updated = latest GROUP BY ALL),
s AS (SELECT state_code, CAST(month AS date) AS month, sum(sold) AS sold FROM latest WHERE sold IS NOT NULL GROUP BY ALL),
around AS (
  SELECT a.state_code, a.month, count(*) AS n,
         sum(CASE WHEN abs(datediff('month', a.month, b.month)) = 6 THEN b.sold / 2 ELSE b.sold END) / 12 AS trend
  FROM s a JOIN s b ON a.state_code = b.state_code AND abs(datediff('month', a.month, b.month)) <= 6 GROUP BY ALL),
raw AS (
  SELECT s.state_code, month(s.month) AS m, avg(s.sold / trend) AS raw
  FROM s JOIN around USING (state_code, month) WHERE n = 13 AND trend > 0 GROUP BY ALL),
level AS (SELECT state_code, avg(raw) AS level FROM raw GROUP BY ALL HAVING count(*) = 12)
SELECT s.state_code, s.month, s.sold AS homes_sold, raw / nullif(level, 0) AS seasonal_factor,
       s.sold / nullif(raw / nullif(level, 0), 0) AS adjusted_homes_sold
FROM s LEFT JOIN level USING (state_code) LEFT JOIN raw ON raw.state_code = level.state_code AND raw.m = month(s.month)
"""

ZIP_CITY_CONSENSUS_SQL = r"""
WITH last AS (SELECT source_file, max(line_no) AS line_no FROM listing_metrics GROUP BY ALL),
feeds AS (
  SELECT 1 AS feed, postal_code AS code, place_name AS name FROM postal_codes WHERE country_code = 'US'
  UNION ALL SELECT 3, split_part(region, ': ', 2), city FROM sale_metrics
  UNION ALL SELECT 4, postal_code, regexp_replace(zip_name, ', ([^,]|,[^ ]|,$)*$', '')
            FROM listing_metrics ANTI JOIN last USING (source_file, line_no)),
votes AS (
  SELECT feed, CAST(code AS bigint) AS zip, name FROM feeds WHERE regexp_full_match(code, '[0-9]{1,5}')
  UNION ALL SELECT 2, RegionName, City FROM value_index
  UNION ALL SELECT 5, zip, usps_zip_pref_city FROM tract_zip),
names AS (
  SELECT zip, trim(lower(name), ' ') AS name, count(DISTINCT feed) AS backed FROM votes
  WHERE zip IS NOT NULL AND trim(lower(name), ' ') <> '' GROUP BY ALL),
naming AS (SELECT zip, count(DISTINCT feed) AS feeds FROM votes WHERE trim(lower(name), ' ') <> '' GROUP BY ALL)
SELECT zip, arg_min(name, (-backed, name)) AS city, max(backed) AS feeds_agreeing, max(feeds) AS feeds_naming,
       count(*) AS names
FROM names JOIN naming USING (zip) GROUP BY zip
"""

"""Market analytics across the feeds: sales mixes, supply versus sales, price gaps,
appraisal-to-index comparisons, state and metro summaries, as-of lookups and
cheap approximate profiles of the sales tracker.

Scale notes. Every per-zip aggregate of the sales tracker is written so partial
aggregation runs before the shuffle: the hot zip that holds a large share of the
rows reaches the reducer as one partial row per map task. Two rollups that are
joined on the same keys come out of their aggregates hash-partitioned on those
keys, so the join adds no exchange. Lookups with one row per zip (states,
metros, names) are joined and broadcast only when Spark measures them small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth import tables as TB
from hearth.functions.columns import month_end_at_or_before, nan_to_null, sum_or_zero, \
    zip_from_region
from hearth.operators.aggregates import Measure, keyed_rollup
from hearth.operators.lookups import stored_lookup
from hearth.operators.reshape import month_columns
from hearth.plans.warehouse import (APPRAISAL_ZIP_YEAR_SQL, HOUSE_PRICE_TABLE_SQL,
                                    LISTINGS_ZIP_YEAR_SQL, SALES_ZIP_YEAR_SQL,
                                    VALUE_INDEX_ZIP_YEAR_SQL, ZIPCODE_TABLE_SQL,
                                    appraisal_zip_year_frame, first_value_index_row,
                                    house_price_table_frame, listing_zip_if_present, listings_data,
                                    listings_zip_year_frame, sales_keyed, sales_zip_year_frame,
                                    value_index_zip_year_frame, zipcode_table_frame)
from hearth.plans.zhvi import month_index, month_of_index, monthly_frame
from hearth.session import checkpoint_root

# Property types of the sales tracker and their column names in the type mix.
PROPERTY_TYPES = (
    ("All Residential", "all_residential"),
    ("Single Family Residential", "single_family"),
    ("Townhouse", "townhouse"),
    ("Condo/Co-op", "condo_coop"),
    ("Multi-Family (2-4 Unit)", "multi_family"),
)


def _sales(spark, data_dir):
    return TB.load(spark, data_dir, TB.SALES)


# ---------------------------------------------------------------- sales tracker

def sales_rollup_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes sold per (state, year), per state and overall.

    The rows are added up by state and year first; the ROLLUP, which triples its input,
    then reads only those sums."""
    s = _sales(spark, data_dir).groupBy(
        "state_code", F.year(F.to_date("period_end")).cast("bigint").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), sum_or_zero("homes_sold").alias("homes_sold"))
    r = s.rollup("state_code", "year").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), sum_or_zero("homes_sold").alias("homes_sold"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "state_year").when(F.col("_gid") == 1, "state")
             .otherwise("all"))
    return r.select(level.alias("level"), "state_code", "year", "rows", "homes_sold")


def sales_property_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sales_keyed(_sales(spark, data_dir))
    sold = nan_to_null("homes_sold")
    return s.groupBy("zip", "year").agg(
        *[F.sum(F.when(F.col("property_type") == t, sold)).alias(name)
          for t, name in PROPERTY_TYPES])


def sales_zip_year_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sales_keyed(_sales(spark, data_dir))
    return keyed_rollup(s, ["zip", "year", "property_type"], list(TB.SALES_MEASURES))


def carried_index(value_index: DataFrame) -> DataFrame:
    """(zip, _key, index_month, zhvi): for every month end from a zip's first
    valued month to the index's last month column, the zip's latest valued
    month at or before it and that month's value.

    Built from the index alone: each valued month is paired with the zip's next
    valued month (one ``lead`` over at most one row per zip and month) and the
    months from it up to the next one are generated from that pair. Its size is
    bounded by zips times months, whatever the size of the table looked up.
    """
    last = max(d for _, d in month_columns(value_index))
    last_idx = last.year * 12 + last.month - 1
    m = monthly_frame(value_index).withColumn("_a", month_index(F.col("month")))
    w = Window.partitionBy("zip").orderBy("_a")
    m = m.withColumn("_b", F.lead("_a").over(w))
    span = F.sequence(F.col("_a"), F.coalesce(F.col("_b") - 1, F.lit(last_idx)))
    return m.select("zip", F.col("month").alias("index_month"), "zhvi",
                    F.explode(span).alias("_i")).select(
        "zip", month_of_index(F.col("_i")).alias("_key"), "index_month", "zhvi")


def sales_asof_frame(sales: DataFrame, value_index: DataFrame) -> DataFrame:
    """Every sales row with the zip's latest monthly index value at or before period_end.

    An as-of join written as an equi-join: each row's lookup key is the last
    month end not after its period_end, capped at the index's last month; the
    carried-forward index (``carried_index``) has exactly one row per zip and
    month end, so the sales rows are read once and joined without any window
    or sort over them. The grid is stored and broadcast while it has at most
    MAX_BROADCAST_BYTES, so the sales rows are not shuffled at all
    and a hot zip costs nothing extra; a larger grid is shuffle-joined, where
    a hot zip's rows spread over its months and adaptive execution splits what
    is still skewed.
    """
    last = max(d for _, d in month_columns(value_index))
    key = F.least(month_end_at_or_before(F.to_date("period_end")), F.lit(last))
    rows = sales.select("region", "property_type", "period_end", "last_updated",
                        zip_from_region("region").alias("zip"), key.alias("_key"))
    carried = stored_lookup(carried_index(value_index))
    return (rows.join(carried, ["zip", "_key"], "left")
            .select("region", "property_type", "period_end", "last_updated", "zip",
                    "index_month", "zhvi"))


def sales_asof_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_asof_frame(_sales(spark, data_dir), TB.load(spark, data_dir, TB.VALUE_INDEX))


# ---------------------------------------------------------------- listings against sales

def listing_price_cut_share(spark: SparkSession, data_dir: str) -> DataFrame:
    lz = listings_zip_year_frame(TB.load(spark, data_dir, TB.LISTINGS))
    return (lz.where(F.col("active_list_count") > 0)
            .select("zip", "year", "price_reduced_count", "active_list_count",
                    (F.col("price_reduced_count") / F.col("active_list_count")).alias("cut_share")))


def listing_sales_month_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly listing supply against monthly 'All Residential' sales per zip."""
    listings = listings_data(TB.load(spark, data_dir, TB.LISTINGS)).select(
        listing_zip_if_present().alias("zip"),
        F.col("month_date_yyyymm").alias("month"), "active_listing_count")
    supply = keyed_rollup(listings, ["zip", "month"],
                          [Measure("active_listings", "sum0", "active_listing_count")])
    sales = (_sales(spark, data_dir).where(F.col("property_type") == "All Residential")
             .select(zip_from_region("region").alias("zip"),
                     F.date_format(F.to_date("period_end"), "yyyyMM").alias("month"),
                     "homes_sold"))
    sold = keyed_rollup(sales, ["zip", "month"], [Measure("homes_sold", "sum0", "homes_sold")])
    return (supply.join(sold, ["zip", "month"], "inner")
            .withColumn("supply_ratio", F.when(F.col("homes_sold") != 0,
                                               F.col("active_listings") / F.col("homes_sold"))))


def sale_to_list_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    sz = sales_zip_year_frame(_sales(spark, data_dir)).select(
        "zip", "year", F.col("median_sale_price").alias("sale_price"))
    lz = listings_zip_year_frame(TB.load(spark, data_dir, TB.LISTINGS)).select(
        "zip", "year", F.col("median_list_price").alias("list_price"))
    return (sz.join(lz, ["zip", "year"], "inner")
            .where(F.col("sale_price").isNotNull() & (F.col("list_price") > 0))
            .withColumn("ratio", F.col("sale_price") / F.col("list_price")))


# ---------------------------------------------------------------- appraisals against the index

def appraisal_ratio_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TB.load_all(spark, data_dir)
    ap = appraisal_zip_year_frame(t[TB.APPRAISALS], t[TB.TRACT_CROSSWALK], t[TB.TRACT_ZIP])
    vz = value_index_zip_year_frame(t[TB.VALUE_INDEX])
    return (ap.select("zip", "year", F.col("VALUE_mean").alias("appraisal_mean"))
            .join(vz.select("zip", "year", F.col("zhvi_usd_dominated").alias("zhvi")),
                  ["zip", "year"], "inner")
            .where(F.col("appraisal_mean").isNotNull() & (F.col("zhvi") > 0))
            .withColumn("ratio", F.col("appraisal_mean") / F.col("zhvi")))


def appraisal_to_index_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return appraisal_ratio_frame(spark, data_dir)


def appraisal_index_outliers(spark: SparkSession, data_dir: str,
                             threshold: float = 3.0) -> DataFrame:
    """Zip-years whose ratio lies more than ``threshold`` sample deviations from the
    year's mean (years with at least three ratios and a non-zero deviation)."""
    r = appraisal_ratio_frame(spark, data_dir).select("zip", "year", "ratio")
    stats = (r.groupBy("year").agg(F.count(F.lit(1)).alias("_n"), F.avg("ratio").alias("_mean"),
                                   F.stddev_samp("ratio").alias("_sd"))
             .where((F.col("_n") >= 3) & (F.col("_sd") > 0)))
    z = (F.col("ratio") - F.col("_mean")) / F.col("_sd")
    return (r.join(stats, "year", "inner").where(F.abs(z) > threshold)
            .select("zip", "year", "ratio", z.alias("z_score")))


def appraisal_counts_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appraisal counts spread over every crosswalk row by overlap shares.

    Counts are summed per (tract, year) first, so only one row per tract-year
    meets the (bounded) crosswalk chain; the chain's weights are computed on the
    crosswalks alone.
    """
    t = TB.load_all(spark, data_dir)
    cw, tz = t[TB.TRACT_CROSSWALK], t[TB.TRACT_ZIP]
    by20 = Window.partitionBy("GEOID_TRACT_20")
    land = F.sum("AREALAND_PART").over(by20)
    w1 = cw.select("GEOID_TRACT_20", "GEOID_TRACT_10",
                   F.when(land != 0, F.col("AREALAND_PART") / land)
                    .otherwise(1.0 / F.count(F.lit(1)).over(by20)).alias("w1"))
    by10 = Window.partitionBy("tract")
    res = F.sum("res_ratio").over(by10)
    zips = tz.where(F.col("zip").isNotNull())
    w2 = zips.select("tract", "zip",
                     F.when(res != 0, F.col("res_ratio") / res)
                      .otherwise(1.0 / F.count(F.lit(1)).over(by10)).alias("w2"))
    chain = (w1.join(w2, w1["GEOID_TRACT_10"] == w2["tract"], "inner")
             .groupBy("GEOID_TRACT_20", "zip").agg(F.sum(F.col("w1") * F.col("w2")).alias("w")))
    counts = (t[TB.APPRAISALS]
              .where((F.col("SERIESID") == "COUNT") & (F.col("PURPOSE") == TB.APPRAISAL_PURPOSE)
                     & nan_to_null("VALUE").isNotNull())
              .groupBy("TRACT", "YEAR").agg(F.sum("VALUE").alias("_v")))
    return (counts.join(chain, counts["TRACT"] == chain["GEOID_TRACT_20"], "inner")
            .groupBy("zip", F.col("YEAR").alias("year"))
            .agg(F.sum(F.col("_v") * F.col("w")).alias("count_weighted")))


# ---------------------------------------------------------------- summaries over the warehouse

def state_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = house_price_table_frame(spark, data_dir)
    states = zipcode_table_frame(spark, data_dir).select("zip", "state").distinct()
    return (fact.join(states, "zip", "inner").groupBy("state", "year")
            .agg(F.count(F.lit(1)).alias("zips"),
                 F.avg("zhvi_usd_dominated_zillow").alias("mean_zhvi"),
                 F.sum("homes_sold_redfin").alias("homes_sold"),
                 F.avg("median_sale_price_redfin").alias("median_sale_price")))


def metro_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = house_price_table_frame(spark, data_dir)
    metros = (first_value_index_row(TB.load(spark, data_dir, TB.VALUE_INDEX))
              .where(F.col("Metro").isNotNull()).select("zip", F.col("Metro").alias("metro")))
    return (fact.join(metros, "zip", "inner").groupBy("metro", "year")
            .agg(F.count(F.lit(1)).alias("zips"),
                 F.avg("zhvi_usd_dominated_zillow").alias("mean_zhvi"),
                 F.avg("median_sale_price_redfin").alias("mean_sale_price"),
                 F.avg("median_list_price_realtor").alias("mean_list_price")))


# ---------------------------------------------------------------- approximate profiles

def approx_distinct_zips_by_year(spark: SparkSession, data_dir: str,
                                 rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct zips per year (relative error ``rsd``)."""
    s = sales_keyed(_sales(spark, data_dir))
    return s.groupBy("year").agg(
        F.approx_count_distinct("zip", rsd=rsd).cast("double").alias("zips_approx"),
        F.count(F.lit(1)).alias("rows"))


PRICE_BIN = 0.01


def approx_sale_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of sale prices per state and year, within 1 %.

    Prices are counted in bins 1 % wide, each with its mean price, in one partially
    aggregated pass; the quantiles interpolate between the bins of the two ranks
    around them. The work behind a group is its bins, however many rows it has.
    """
    s = _sales(spark, data_dir).select(
        "state_code", F.year(F.to_date("period_end")).cast("bigint").alias("year"),
        nan_to_null("median_sale_price").alias("price")).where(F.col("price").isNotNull())
    keys = ["state_code", "year"]
    size = F.floor(F.log(F.abs("price") + 1e-9) / PRICE_BIN)
    bins = (s.groupBy(*keys, F.signum("price").alias("_sign"),
                      (F.signum("price") * size).alias("_bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("price")))
    group = Window.partitionBy(*keys)
    placed = (bins.withColumn("upto", F.sum("n").over(group.orderBy("_sign", "_bin")))
              .withColumn("prices", F.sum("n").over(group)))

    def quantile(q: float) -> Column:
        rank = (F.col("prices") - 1) * q

        def at(r: Column) -> Column:
            return F.max(F.when((F.col("upto") - F.col("n") <= r) & (r < F.col("upto")), F.col("price")))

        part = F.max(rank - F.floor(rank))
        return at(F.floor(rank)) + part * (at(F.ceil(rank)) - at(F.floor(rank)))

    return placed.groupBy(*keys).agg(F.max("prices").alias("prices"), quantile(0.5).alias("p50_approx"),
                                     quantile(0.9).alias("p90_approx"))


def approx_heavy_zips(spark: SparkSession, data_dir: str, min_share: float = 0.0175) -> DataFrame:
    """Zips holding at least ``min_share`` of the sales tracker's rows.

    Row counts per zip are one partially aggregated pass (the output has one row
    per zip, however skewed the input), stored once; the total is summed from
    the stored counts, so the sales rows are read a single time.
    """
    checkpoint_root(spark)
    s = sales_keyed(_sales(spark, data_dir)).select("zip")
    counts = s.groupBy("zip").agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    total = counts.agg(F.sum("_n")).first()[0] or 0
    share = F.col("_n") / F.lit(float(max(total, 1)))
    return counts.where(share >= min_share).select("zip", share.alias("share_approx"))


# ---------------------------------------------------------------- the same results in plain SQL

_SALES_KEYED_SQL = """
WITH s AS (SELECT *, CAST(split_part(region, ': ', 2) AS BIGINT) AS zip,
                  CAST(year(CAST(period_end AS DATE)) AS BIGINT) AS year,
                  CASE WHEN isfinite(homes_sold) OR isinf(homes_sold) THEN homes_sold END AS sold
           FROM sale_metrics)
"""

SALES_ROLLUP_STATE_YEAR_SQL = _SALES_KEYED_SQL + """
SELECT 'state_year' AS level, state_code, year, count(*) AS rows, coalesce(sum(sold), 0) AS homes_sold
FROM s GROUP BY state_code, year
UNION ALL
SELECT 'state', state_code, NULL, count(*), coalesce(sum(sold), 0) FROM s GROUP BY state_code
UNION ALL
SELECT 'all', NULL, NULL, count(*), coalesce(sum(sold), 0) FROM s
"""

SALES_PROPERTY_TYPE_MIX_SQL = _SALES_KEYED_SQL + """
SELECT zip, year,
  sum(sold) FILTER (WHERE property_type = 'All Residential') AS all_residential,
  sum(sold) FILTER (WHERE property_type = 'Single Family Residential') AS single_family,
  sum(sold) FILTER (WHERE property_type = 'Townhouse') AS townhouse,
  sum(sold) FILTER (WHERE property_type = 'Condo/Co-op') AS condo_coop,
  sum(sold) FILTER (WHERE property_type = 'Multi-Family (2-4 Unit)') AS multi_family
FROM s GROUP BY zip, year
"""

LISTING_SALES_MONTH_JOIN_SQL = """
WITH l AS (SELECT x.* FROM listing_metrics x WHERE x.line_no <
           (SELECT max(line_no) FROM listing_metrics m WHERE m.source_file = x.source_file)),
supply AS (SELECT CAST(postal_code AS BIGINT) AS zip, month_date_yyyymm AS month,
  coalesce(sum(CASE WHEN isfinite(active_listing_count) THEN active_listing_count END), 0) AS active_listings
  FROM l WHERE postal_code IS NOT NULL GROUP BY 1, 2),
sold AS (SELECT CAST(split_part(region, ': ', 2) AS BIGINT) AS zip,
  strftime(CAST(period_end AS DATE), '%Y%m') AS month,
  coalesce(sum(CASE WHEN isfinite(homes_sold) THEN homes_sold END), 0) AS homes_sold
  FROM sale_metrics WHERE property_type = 'All Residential' GROUP BY 1, 2)
SELECT supply.zip, supply.month, active_listings, homes_sold,
       CASE WHEN homes_sold <> 0 THEN active_listings / homes_sold END AS supply_ratio
FROM supply JOIN sold ON supply.zip = sold.zip AND supply.month = sold.month
"""

SALES_ASOF_INDEX_SQL = """
WITH cells AS (
  SELECT RegionName AS zip, CAST(strptime(substr(month_col, 3), '%Y_%m_%d') AS DATE) AS month, cell
  FROM (UNPIVOT (SELECT RegionName, COLUMNS('^m_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM value_index)
        ON COLUMNS('^m_[0-9]{4}_[0-9]{2}_[0-9]{2}$') INTO NAME month_col VALUE cell)
  WHERE isfinite(cell) OR isinf(cell)),
m AS (SELECT zip, month, avg(cell) AS zhvi FROM cells GROUP BY zip, month),
s AS (SELECT region, property_type, period_end, last_updated,
             CAST(split_part(region, ': ', 2) AS BIGINT) AS zip FROM sale_metrics)
SELECT s.region, s.property_type, s.period_end, s.last_updated, s.zip, m.month AS index_month, m.zhvi
FROM s ASOF LEFT JOIN m ON s.zip = m.zip AND CAST(s.period_end AS DATE) >= m.month
"""

SALES_ZIP_YEAR_BY_TYPE_SQL = """
SELECT CAST(split_part(region, ': ', 2) AS BIGINT) AS zip,
  CAST(year(CAST(period_end AS DATE)) AS BIGINT) AS year, property_type,
  avg(CASE WHEN isfinite(median_sale_price) OR isinf(median_sale_price) THEN median_sale_price END) AS median_sale_price,
  avg(CASE WHEN isfinite(median_list_price) OR isinf(median_list_price) THEN median_list_price END) AS median_list_price,
  avg(CASE WHEN isfinite(median_ppsf) OR isinf(median_ppsf) THEN median_ppsf END) AS median_ppsf,
  coalesce(sum(CASE WHEN isfinite(homes_sold) OR isinf(homes_sold) THEN homes_sold END), 0) AS homes_sold,
  coalesce(sum(CASE WHEN isfinite(pending_sales) OR isinf(pending_sales) THEN pending_sales END), 0) AS pending_sales,
  coalesce(sum(CASE WHEN isfinite(new_listings) OR isinf(new_listings) THEN new_listings END), 0) AS new_listings,
  coalesce(sum(CASE WHEN isfinite(inventory) OR isinf(inventory) THEN inventory END), 0) AS inventory,
  avg(CASE WHEN isfinite(avg_sale_to_list) OR isinf(avg_sale_to_list) THEN avg_sale_to_list END) AS avg_sale_to_list
FROM sale_metrics GROUP BY 1, 2, 3
"""

LISTING_PRICE_CUT_SHARE_SQL = f"""
WITH l AS ({LISTINGS_ZIP_YEAR_SQL})
SELECT zip, year, price_reduced_count, active_list_count,
       price_reduced_count / active_list_count AS cut_share
FROM l WHERE active_list_count > 0
"""

SALE_TO_LIST_GAP_SQL = f"""
WITH s AS ({SALES_ZIP_YEAR_SQL}), l AS ({LISTINGS_ZIP_YEAR_SQL})
SELECT s.zip, s.year, s.median_sale_price AS sale_price, l.median_list_price AS list_price,
       s.median_sale_price / l.median_list_price AS ratio
FROM s JOIN l ON s.zip = l.zip AND s.year = l.year
WHERE s.median_sale_price IS NOT NULL AND l.median_list_price > 0
"""

APPRAISAL_TO_INDEX_RATIO_SQL = f"""
WITH a AS ({APPRAISAL_ZIP_YEAR_SQL}), v AS ({VALUE_INDEX_ZIP_YEAR_SQL})
SELECT a.zip, a.year, a.VALUE_mean AS appraisal_mean, v.zhvi_usd_dominated AS zhvi,
       a.VALUE_mean / v.zhvi_usd_dominated AS ratio
FROM a JOIN v ON a.zip = v.zip AND a.year = v.year
WHERE a.VALUE_mean IS NOT NULL AND v.zhvi_usd_dominated > 0
"""

STATE_YEAR_SUMMARY_SQL = f"""
WITH fact AS ({HOUSE_PRICE_TABLE_SQL}),
states AS (SELECT DISTINCT zip, state FROM ({ZIPCODE_TABLE_SQL}))
SELECT s.state, f.year, count(DISTINCT f.zip) AS zips,
       avg(f.zhvi_usd_dominated_zillow) AS mean_zhvi, sum(f.homes_sold_redfin) AS homes_sold,
       avg(f.median_sale_price_redfin) AS median_sale_price
FROM fact f JOIN states s ON s.zip = f.zip
GROUP BY s.state, f.year
"""

METRO_YEAR_SUMMARY_SQL = f"""
WITH fact AS ({HOUSE_PRICE_TABLE_SQL}),
metros AS (SELECT zip, metro FROM (
  SELECT RegionName AS zip, Metro AS metro,
         row_number() OVER (PARTITION BY RegionName ORDER BY RegionID) AS rn FROM value_index)
  WHERE rn = 1)
SELECT m.metro, f.year, count(*) AS zips, avg(f.zhvi_usd_dominated_zillow) AS mean_zhvi,
       avg(f.median_sale_price_redfin) AS mean_sale_price,
       avg(f.median_list_price_realtor) AS mean_list_price
FROM fact f JOIN metros m ON m.zip = f.zip
WHERE m.metro IS NOT NULL
GROUP BY m.metro, f.year
"""

APPRAISAL_COUNTS_WEIGHTED_SQL = """
WITH counts AS (
  SELECT TRACT, YEAR, VALUE FROM appraisal_stats
  WHERE SERIESID = 'COUNT' AND PURPOSE = 'Both' AND (isfinite(VALUE) OR isinf(VALUE))),
w1 AS (
  SELECT GEOID_TRACT_20, GEOID_TRACT_10,
         CASE WHEN sum(AREALAND_PART) OVER (PARTITION BY GEOID_TRACT_20) <> 0
              THEN AREALAND_PART / sum(AREALAND_PART) OVER (PARTITION BY GEOID_TRACT_20)
              ELSE 1.0 / count(*) OVER (PARTITION BY GEOID_TRACT_20) END AS w
  FROM tract_crosswalk),
w2 AS (
  SELECT tract, zip,
         CASE WHEN sum(res_ratio) OVER (PARTITION BY tract) <> 0
              THEN res_ratio / sum(res_ratio) OVER (PARTITION BY tract)
              ELSE 1.0 / count(*) OVER (PARTITION BY tract) END AS w
  FROM tract_zip WHERE zip IS NOT NULL)
SELECT w2.zip, c.YEAR AS year, sum(c.VALUE * w1.w * w2.w) AS count_weighted
FROM counts c JOIN w1 ON w1.GEOID_TRACT_20 = c.TRACT JOIN w2 ON w2.tract = w1.GEOID_TRACT_10
GROUP BY w2.zip, c.YEAR
"""

APPRAISAL_INDEX_OUTLIERS_SQL = f"""
WITH r AS ({APPRAISAL_TO_INDEX_RATIO_SQL}),
s AS (SELECT year, avg(ratio) AS m, stddev_samp(ratio) AS sd FROM r GROUP BY year
      HAVING count(*) >= 3 AND stddev_samp(ratio) > 0)
SELECT r.zip, r.year, r.ratio, (r.ratio - s.m) / s.sd AS z_score
FROM r JOIN s ON s.year = r.year
WHERE abs(r.ratio - s.m) > 3 * s.sd
"""

"""Home value index analytics: monthly and yearly series per zip and their statistics.

Partitioning: the wide value index has one row per region with all its months,
so it is hash-partitioned by zip once, before it is unpivoted. The monthly and
yearly aggregates and every per-zip window then run on that partitioning with
no further exchange (an aggregate on (zip, month) is satisfied by a zip
partitioning). Cross-zip rankings (per year) partition by year; a year holds at
most one value per zip, so those partitions are bounded by the number of zips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth import tables as TB
from hearth.plans.warehouse import first_value_index_row, value_index_cells


def _prev_month(c):
    return F.last_day(F.add_months(c, -1))


def month_index(c):
    return F.year(c) * 12 + F.month(c) - 1


def month_of_index(idx):
    return F.last_day(F.make_date((idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1)))


def zip_cells(value_index: DataFrame) -> DataFrame:
    """(zip, month, value, year) cells, hash-partitioned by zip."""
    return value_index_cells(value_index.repartition("RegionName"))


def monthly_frame(value_index: DataFrame) -> DataFrame:
    """M(zip, month): mean of the non-empty cells of all rows of the zip; rows = cells."""
    return (zip_cells(value_index).groupBy("zip", "month")
            .agg(F.avg("value").alias("zhvi"), F.count(F.lit(1)).alias("rows")))


def yearly_frame(value_index: DataFrame) -> DataFrame:
    """zhvi(zip, year): plain mean of the zip's cells in the year (zip-partitioned)."""
    return (zip_cells(value_index).groupBy("zip", "year")
            .agg(F.avg("value").alias("zhvi")))


def _by_zip(order: str) -> Window:
    return Window.partitionBy("zip").orderBy(order)


def monthly_change_frame(value_index: DataFrame) -> DataFrame:
    w = _by_zip("month")
    m = monthly_frame(value_index).withColumns({
        "prev_month": F.lag("month").over(w), "zhvi_prev": F.lag("zhvi").over(w)})
    return (m.where(F.col("prev_month") == _prev_month(F.col("month")))
             .select("zip", "month", "zhvi", "zhvi_prev",
                     (F.col("zhvi") / F.col("zhvi_prev") - 1).alias("mom_change")))


def yoy_change_frame(value_index: DataFrame) -> DataFrame:
    w = _by_zip("year")
    y = yearly_frame(value_index).withColumns({
        "prev_year": F.lag("year").over(w), "zhvi_prev": F.lag("zhvi").over(w)})
    return (y.where(F.col("prev_year") == F.col("year") - 1)
             .select("zip", "year", "zhvi", "zhvi_prev",
                     (F.col("zhvi") / F.col("zhvi_prev") - 1).alias("yoy_change")))


# ---------------------------------------------------------------- queries

def _vi(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.load(spark, data_dir, TB.VALUE_INDEX)


def zhvi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_frame(_vi(spark, data_dir))


def zhvi_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_change_frame(_vi(spark, data_dir))


def zhvi_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return yoy_change_frame(_vi(spark, data_dir))


def zhvi_trailing_12m_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over the twelve calendar months ending at each valued month (gaps shrink it)."""
    m = monthly_frame(_vi(spark, data_dir)).withColumn("_idx", month_index(F.col("month")))
    w = Window.partitionBy("zip").orderBy("_idx").rangeBetween(-11, 0)
    return m.select("zip", "month", F.count("zhvi").over(w).alias("months_used"),
                    F.avg("zhvi").over(w).alias("trailing_mean"))


def zhvi_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest fall from the running peak per zip, with the earliest month reaching it."""
    w = _by_zip("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = monthly_frame(_vi(spark, data_dir)).withColumn(
        "dd", 1 - F.col("zhvi") / F.max("zhvi").over(w))
    out = m.groupBy("zip").agg(
        F.max("dd").alias("max_drawdown"),
        F.max_by("month", F.struct(F.col("dd"), F.negative(month_index(F.col("month")))))
         .alias("_trough"),
        F.count(F.lit(1)).alias("months"))
    return out.select("zip", "max_drawdown",
                      F.when(F.col("max_drawdown") > 0, F.col("_trough")).alias("trough_month"),
                      "months")


def zhvi_volatility_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of monthly log returns per zip and year (>= 2 returns)."""
    w = _by_zip("month")
    m = monthly_frame(_vi(spark, data_dir)).withColumns({
        "prev_month": F.lag("month").over(w), "zhvi_prev": F.lag("zhvi").over(w)})
    r = (m.where(F.col("prev_month") == _prev_month(F.col("month")))
          .select("zip", F.year("month").cast("bigint").alias("year"),
                  F.ln(F.col("zhvi") / F.col("zhvi_prev")).alias("ret")))
    return (r.groupBy("zip", "year")
             .agg(F.count(F.lit(1)).alias("returns"), F.stddev_samp("ret").alias("volatility"))
             .where(F.col("returns") >= 2))


def zhvi_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip-months whose month-over-month change is 5% or more either way."""
    c = monthly_change_frame(_vi(spark, data_dir))
    return (c.where(F.abs("mom_change") >= 0.05)
             .select("zip", "month", "mom_change",
                     F.when(F.col("mom_change") > 0, "up").otherwise("down").alias("direction")))


def zhvi_latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    m = monthly_frame(_vi(spark, data_dir))
    return m.groupBy("zip").agg(
        F.min("month").alias("first_month"), F.max("month").alias("latest_month"),
        F.max_by("zhvi", "month").alias("zhvi"), F.count(F.lit(1)).alias("months"))


def zhvi_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly series per zip, missing inner months linearly interpolated.

    Each valued month is paired with the zip's next valued month (one ``lead``),
    and the months strictly between them are generated from that pair alone, so
    no dense calendar is joined and no window spans the filled rows.
    """
    w = _by_zip("month")
    m = monthly_frame(_vi(spark, data_dir)).withColumn("_a", month_index(F.col("month")))
    m = m.withColumns({"_b": F.lead("_a").over(w), "_vb": F.lead("zhvi").over(w)})
    span = F.sequence(F.col("_a"), F.coalesce(F.col("_b") - 1, F.col("_a")))
    cells = m.select("zip", "zhvi", "_a", "_b", "_vb", F.explode(span).alias("_i"))
    frac = (F.col("_i") - F.col("_a")) / (F.col("_b") - F.col("_a"))
    return cells.select(
        "zip", month_of_index(F.col("_i")).alias("month"),
        F.when(F.col("_i") == F.col("_a"), F.col("zhvi"))
         .otherwise(F.col("zhvi") + (F.col("_vb") - F.col("zhvi")) * frac).alias("zhvi"),
        (F.col("_i") != F.col("_a")).alias("filled"))


def zhvi_state_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean of M over the zips of each state (state of the zip's first row)."""
    vi = _vi(spark, data_dir)
    states = first_value_index_row(vi).select("zip", F.col("State").alias("state"))
    m = monthly_frame(vi).join(states, "zip", "inner")
    return (m.groupBy("state", "month")
             .agg(F.count(F.lit(1)).alias("zips"), F.avg("zhvi").alias("zhvi")))


def zhvi_state_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of the state home value index: the plain mean of the
    yearly values of the state's zips (state of the zip's first row), against
    the state's mean the calendar year before. States are few, so the window
    over each state's years is small."""
    vi = _vi(spark, data_dir)
    states = first_value_index_row(vi).select("zip", F.col("State").alias("state"))
    per_state = (yearly_frame(vi).join(states, "zip", "inner").groupBy("state", "year")
                 .agg(F.count(F.lit(1)).alias("zips"), F.avg("zhvi").alias("zhvi")))
    w = Window.partitionBy("state").orderBy("year")
    y = per_state.withColumns({"prev_year": F.lag("year").over(w),
                               "zhvi_prev": F.lag("zhvi").over(w)})
    return (y.where(F.col("prev_year") == F.col("year") - 1)
             .select("state", "year", "zips", "zhvi", "zhvi_prev",
                     (F.col("zhvi") / F.col("zhvi_prev") - 1).alias("yoy_change")))


def top_growth_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten zips by year-over-year growth in every year (ties: smaller zip)."""
    y = yoy_change_frame(_vi(spark, data_dir))
    w = Window.partitionBy("year").orderBy(F.desc("yoy_change"), F.asc("zip"))
    return (y.withColumn("rank", F.row_number().over(w).cast("bigint"))
             .where(F.col("rank") <= 10)
             .select("year", "rank", "zip", "yoy_change"))


def zhvi_cagr_5y(spark: SparkSession, data_dir: str) -> DataFrame:
    y = yearly_frame(_vi(spark, data_dir)).where(F.col("year").isin(2017, 2022))
    p = y.groupBy("zip").agg(F.max(F.when(F.col("year") == 2017, F.col("zhvi"))).alias("zhvi_2017"),
                             F.max(F.when(F.col("year") == 2022, F.col("zhvi"))).alias("zhvi_2022"))
    return (p.where(F.col("zhvi_2017").isNotNull() & F.col("zhvi_2022").isNotNull())
             .withColumn("cagr", F.pow(F.col("zhvi_2022") / F.col("zhvi_2017"), 0.2) - 1))


def _year_ranks(yearly: DataFrame) -> DataFrame:
    """Yearly values with their rank in the year (``r`` from 0, ties by zip) and the
    year's number of zips (``n``).

    Rows are ranked among those within 1 % of their value, and the number of lower
    values is added, so no task holds a whole year.
    """
    near = yearly.withColumn("_near", F.coalesce(F.floor(F.log("zhvi") * 100), F.lit(-10**9)))
    year = Window.partitionBy("year")
    counts = near.groupBy("year", "_near").agg(F.count(F.lit(1)).alias("_c"))
    lower = counts.select("year", "_near", F.sum("_c").over(year).alias("n"),
                          (F.sum("_c").over(year.orderBy("_near")) - F.col("_c")).alias("_lower"))
    own = Window.partitionBy("year", "_near").orderBy("zhvi", "zip")
    return (near.join(lower, ["year", "_near"])
            .withColumn("r", F.col("_lower") + F.row_number().over(own) - 1).drop("_near", "_lower"))


def national_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and exact quartiles across zips per year (one value per zip)."""
    def quartile(q: float) -> Column:
        place = (F.col("n") - 1) * q
        low, high = (F.max(F.when(F.col("r") == side(place), F.col("zhvi")))
                     for side in (F.floor, F.ceil))
        return low + F.max(place - F.floor(place)) * (high - low)

    return _year_ranks(yearly_frame(_vi(spark, data_dir))).groupBy("year").agg(
        F.count(F.lit(1)).alias("zips"), F.avg("zhvi").alias("mean_zhvi"),
        quartile(0.25).alias("p25_zhvi"), quartile(0.5).alias("median_zhvi"),
        quartile(0.75).alias("p75_zhvi"))


def zip_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly price quintile of every zip: tier = 1 + floor(5 rank / n), rank from 0."""
    return _year_ranks(yearly_frame(_vi(spark, data_dir))).select(
        "zip", "year", "zhvi", (1 + F.floor(5 * F.col("r") / F.col("n"))).cast("bigint").alias("tier"))


# ---------------------------------------------------------------- the same results in plain SQL

_MONTHLY_SQL = """
WITH cells AS (
  SELECT RegionName AS zip, CAST(strptime(substr(month_col, 3), '%Y_%m_%d') AS DATE) AS month, cell
  FROM (UNPIVOT (SELECT RegionName, COLUMNS('^m_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM value_index)
        ON COLUMNS('^m_[0-9]{4}_[0-9]{2}_[0-9]{2}$') INTO NAME month_col VALUE cell)
  WHERE isfinite(cell) OR isinf(cell)),
m AS (SELECT zip, month, avg(cell) AS zhvi, count(*) AS rows FROM cells GROUP BY zip, month),
y AS (SELECT zip, CAST(year(month) AS BIGINT) AS year, avg(cell) AS zhvi FROM cells GROUP BY 1, 2)
"""

ZHVI_MONTHLY_SQL = _MONTHLY_SQL + "SELECT zip, month, zhvi, rows FROM m"

ZHVI_MONTHLY_CHANGE_SQL = _MONTHLY_SQL + """
SELECT a.zip, a.month, a.zhvi, b.zhvi AS zhvi_prev, a.zhvi / b.zhvi - 1 AS mom_change
FROM m a JOIN m b ON a.zip = b.zip AND b.month = last_day(a.month - INTERVAL 1 MONTH)
"""

ZHVI_YOY_CHANGE_SQL = _MONTHLY_SQL + """
SELECT a.zip, a.year, a.zhvi, b.zhvi AS zhvi_prev, a.zhvi / b.zhvi - 1 AS yoy_change
FROM y a JOIN y b ON a.zip = b.zip AND b.year = a.year - 1
"""

ZHVI_TRAILING_12M_MEAN_SQL = _MONTHLY_SQL + """
SELECT a.zip, a.month, count(*) AS months_used, avg(b.zhvi) AS trailing_mean
FROM m a JOIN m b ON a.zip = b.zip AND b.month <= a.month
  AND b.month > last_day(a.month - INTERVAL 12 MONTH)
GROUP BY a.zip, a.month
"""

ZHVI_LATEST_VALUE_SQL = _MONTHLY_SQL + """
SELECT zip, min(month) AS first_month, max(month) AS latest_month,
       arg_max(zhvi, month) AS zhvi, count(*) AS months
FROM m GROUP BY zip
"""

ZHVI_CAGR_5Y_SQL = _MONTHLY_SQL + """
SELECT a.zip, a.zhvi AS zhvi_2017, b.zhvi AS zhvi_2022, pow(b.zhvi / a.zhvi, 0.2) - 1 AS cagr
FROM y a JOIN y b ON a.zip = b.zip AND a.year = 2017 AND b.year = 2022
"""

NATIONAL_YEAR_STATS_SQL = _MONTHLY_SQL + """
SELECT year, count(*) AS zips, avg(zhvi) AS mean_zhvi,
       quantile_cont(zhvi, 0.25) AS p25_zhvi, quantile_cont(zhvi, 0.5) AS median_zhvi,
       quantile_cont(zhvi, 0.75) AS p75_zhvi
FROM y GROUP BY year
"""

ZIP_PRICE_TIERS_SQL = _MONTHLY_SQL + """
SELECT zip, year, zhvi,
       CAST(1 + floor(5 * (row_number() OVER (PARTITION BY year ORDER BY zhvi, zip) - 1)
                      / count(*) OVER (PARTITION BY year)) AS BIGINT) AS tier
FROM y
"""

TOP_GROWTH_ZIPS_SQL = ZHVI_YOY_CHANGE_SQL.replace(
    "SELECT a.zip, a.year, a.zhvi, b.zhvi AS zhvi_prev, a.zhvi / b.zhvi - 1 AS yoy_change",
    ", g AS (SELECT a.zip, a.year, a.zhvi / b.zhvi - 1 AS yoy_change") + """)
SELECT year, rank, zip, yoy_change FROM (
  SELECT year, row_number() OVER (PARTITION BY year ORDER BY yoy_change DESC, zip) AS rank,
         zip, yoy_change FROM g) WHERE rank <= 10
"""

ZHVI_STATE_MONTHLY_SQL = _MONTHLY_SQL + """
, st AS (SELECT RegionName AS zip, arg_min(State, RegionID) AS state FROM value_index GROUP BY 1)
SELECT st.state, m.month, count(*) AS zips, avg(m.zhvi) AS zhvi
FROM m JOIN st ON m.zip = st.zip GROUP BY 1, 2
"""

ZHVI_STATE_YOY_CHANGE_SQL = _MONTHLY_SQL + """
, st AS (SELECT zip, state FROM (
    SELECT RegionName AS zip, State AS state,
           row_number() OVER (PARTITION BY RegionName ORDER BY RegionID) AS rn FROM value_index)
    WHERE rn = 1),
s AS (SELECT st.state, y.year, count(*) AS zips, avg(y.zhvi) AS zhvi
      FROM y JOIN st ON y.zip = st.zip GROUP BY 1, 2)
SELECT a.state, a.year, a.zips, a.zhvi, b.zhvi AS zhvi_prev, a.zhvi / b.zhvi - 1 AS yoy_change
FROM s a JOIN s b ON a.state = b.state AND b.year = a.year - 1
"""

ZHVI_VOLATILITY_BY_YEAR_SQL = _MONTHLY_SQL + """
, r AS (SELECT a.zip, CAST(year(a.month) AS BIGINT) AS year, ln(a.zhvi / b.zhvi) AS ret
        FROM m a JOIN m b ON a.zip = b.zip AND b.month = last_day(a.month - INTERVAL 1 MONTH))
SELECT zip, year, count(*) AS returns, stddev_samp(ret) AS volatility
FROM r GROUP BY zip, year HAVING count(*) >= 2
"""

ZHVI_JUMP_ALERTS_SQL = _MONTHLY_SQL + """
SELECT a.zip, a.month, a.zhvi / b.zhvi - 1 AS mom_change,
       CASE WHEN a.zhvi / b.zhvi - 1 > 0 THEN 'up' ELSE 'down' END AS direction
FROM m a JOIN m b ON a.zip = b.zip AND b.month = last_day(a.month - INTERVAL 1 MONTH)
WHERE abs(a.zhvi / b.zhvi - 1) >= 0.05
"""

ZHVI_MAX_DRAWDOWN_SQL = _MONTHLY_SQL + """
, d AS (SELECT zip, month, 1 - zhvi / max(zhvi) OVER (PARTITION BY zip ORDER BY month
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dd FROM m),
agg AS (SELECT zip, max(dd) AS max_drawdown, count(*) AS months FROM d GROUP BY zip)
SELECT agg.zip, agg.max_drawdown,
       CASE WHEN agg.max_drawdown > 0 THEN (SELECT min(month) FROM d
            WHERE d.zip = agg.zip AND d.dd = agg.max_drawdown) END AS trough_month,
       agg.months
FROM agg
"""

ZHVI_GAP_FILL_SQL = _MONTHLY_SQL + """
, span AS (SELECT zip, min(month) AS lo, max(month) AS hi FROM m GROUP BY zip),
cal AS (SELECT zip, last_day(CAST(d AS DATE)) AS month
        FROM span, range(date_trunc('month', lo), date_trunc('month', hi) + INTERVAL 1 DAY,
                         INTERVAL 1 MONTH) t(d)),
j AS (SELECT c.zip, c.month, m.zhvi,
        (SELECT max(p.month) FROM m p WHERE p.zip = c.zip AND p.month <= c.month) AS pm,
        (SELECT min(n.month) FROM m n WHERE n.zip = c.zip AND n.month >= c.month) AS nm
      FROM cal c LEFT JOIN m ON m.zip = c.zip AND m.month = c.month)
SELECT j.zip, j.month,
  CASE WHEN j.zhvi IS NOT NULL THEN j.zhvi ELSE
    p.zhvi + (n.zhvi - p.zhvi) * date_diff('month', j.pm, j.month) / date_diff('month', j.pm, j.nm)
  END AS zhvi,
  j.zhvi IS NULL AS filled
FROM j JOIN m p ON p.zip = j.zip AND p.month = j.pm JOIN m n ON n.zip = j.zip AND n.month = j.nm
"""

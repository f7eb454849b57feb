"""Models over the warehouse: a 2022 home value forecast, a sale price regression
and market segments by the shape of yearly home value paths.

Training runs on Spark: the forecast's coefficients come from one aggregate
over all zip-years; the regression and the clustering use Spark ML estimators.
Only fitted parameters (a handful of numbers) ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth import tables as TB
from hearth.plans.warehouse import house_price_table_frame
from hearth.plans.zhvi import yearly_frame
from hearth.session import scratch_dir
from hearth.sources.snapshots import stage_parquet

FORECAST_YEAR = 2022


def forecast_next_year(yearly: DataFrame, target_year: int = FORECAST_YEAR) -> DataFrame:
    """Predict each zip's ``target_year`` value from years before it.

    Model: the yearly log growth of a zip follows a pooled AR(1),
    g(t) = a + b g(t - 1), fitted by least squares over every zip and every pair
    of consecutive growth years before the target. The prediction compounds the
    last known value by the predicted growth; a zip without last year's growth
    gets the fitted mean growth of the last year.
    """
    history = yearly.where(F.col("year") < target_year)
    w = Window.partitionBy("zip").orderBy("year")
    g = history.withColumns({"_py": F.lag("year").over(w), "_pz": F.lag("zhvi").over(w)})
    g = g.where(F.col("_py") == F.col("year") - 1).select(
        "zip", "year", F.ln(F.col("zhvi") / F.col("_pz")).alias("g"))
    w2 = Window.partitionBy("zip").orderBy("year")
    pairs = g.withColumns({"_gy": F.lag("year").over(w2), "_gp": F.lag("g").over(w2)}).where(
        F.col("_gy") == F.col("year") - 1)
    fit = pairs.agg(F.covar_samp("_gp", "g").alias("cov"), F.var_samp("_gp").alias("var"),
                    F.avg("_gp").alias("mx"), F.avg("g").alias("my")).first()
    b = (fit["cov"] / fit["var"]) if fit["var"] else 0.0
    a = (fit["my"] - b * fit["mx"]) if fit["my"] is not None else 0.0
    last = target_year - 1
    last_mean = g.where(F.col("year") == last).agg(F.avg("g")).first()[0]
    fallback = a + b * (last_mean if last_mean is not None else 0.0)
    base = history.where(F.col("year") == last).select("zip", F.col("zhvi").alias("_z"))
    recent = g.where(F.col("year") == last).select("zip", F.col("g").alias("_g"))
    growth = F.coalesce(F.lit(a) + F.lit(b) * F.col("_g"), F.lit(fallback))
    return (base.join(recent, "zip", "left")
            .select("zip", (F.col("_z") * F.exp(growth)).alias(f"predicted_zhvi_{target_year}")))


def zhvi_forecast_2022(spark: SparkSession, data_dir: str) -> DataFrame:
    """2022 yearly home value per zip, learned from the years up to 2021 only."""
    vi = TB.load(spark, data_dir, TB.VALUE_INDEX)
    return forecast_next_year(yearly_frame(vi), FORECAST_YEAR)


# ---------------------------------------------------------------- sale price regression

SALE_PRICE = "median_sale_price_redfin"
SALE_PRICE_FEATURES = ("zhvi_usd_dominated_zillow", "VALUE_mean_uad", "VALUE_median_uad",
                       "median_list_price_realtor", "avg_list_price_realtor",
                       "median_list_price_per_square_foot_realtor", "median_square_feet_realtor")
TEST_SHARE = 0.2


def sale_price_frame(fact: DataFrame, test_share: float = TEST_SHARE, seed: int = 7) -> DataFrame:
    """Fit log(median sale price) on log features of the other sources.

    Rows split by a hash of the zip, so whole zips are held out for testing.
    Missing features are imputed with training medians and flagged. Output:
    zip, year, split ('train' or 'test'), actual, predicted.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = fact.where(F.col(SALE_PRICE) > 0)
    logs = {f"l_{c}": F.when(F.col(c) > 0, F.ln(c)) for c in SALE_PRICE_FEATURES}
    flags = {f"m_{c}": F.col(c).isNull().cast("double") for c in SALE_PRICE_FEATURES}
    bucket = F.abs(F.xxhash64("zip", F.lit(seed))) % 1000
    data = rows.select("zip", "year", F.col(SALE_PRICE).alias("actual"),
                       F.ln(SALE_PRICE).alias("label"),
                       F.when(bucket < int(test_share * 1000), "test").otherwise("train")
                       .alias("split"),
                       *[e.alias(n) for n, e in logs.items()],
                       *[e.alias(n) for n, e in flags.items()],
                       (F.col("year") - 2012).cast("double").alias("t"))
    feats = list(logs)
    imputer = Imputer(inputCols=feats, outputCols=[f"i_{c}" for c in feats], strategy="median")
    assembler = VectorAssembler(inputCols=[f"i_{c}" for c in feats] + list(flags) + ["t"],
                                outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01,
                          elasticNetParam=0.0)
    model = Pipeline(stages=[imputer, assembler, lr]).fit(data.where(F.col("split") == "train"))
    return (model.transform(data)
            .select("zip", "year", "split", "actual", F.exp("prediction").alias("predicted")))


def sale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted median sale price per zip-year, with its train/test split.

    The fact table is stored once: fitting reads it several times."""
    fact = house_price_table_frame(spark, data_dir).select(
        "zip", "year", SALE_PRICE, *SALE_PRICE_FEATURES)
    return sale_price_frame(stage_parquet(fact, scratch_dir(spark, "sale-price-rows")))


# ---------------------------------------------------------------- market segments

CLUSTER_YEARS = tuple(range(2013, 2023))


def price_path_features(yearly: DataFrame, years=CLUSTER_YEARS) -> DataFrame:
    """Zips with a value in every year, as their path divided by its own mean."""
    wide = yearly.where(F.col("year").isin(*years)).groupBy("zip").agg(
        *[F.max(F.when(F.col("year") == y, F.col("zhvi"))).alias(f"y{y}") for y in years])
    cols = [F.col(f"y{y}") for y in years]
    complete = wide.where(F.greatest(*[c.isNull() for c in cols]) == F.lit(False))
    mean = sum(cols) / len(years)
    return complete.select("zip", F.array(*[c / mean for c in cols]).alias("path"))


def cluster_paths(features: DataFrame, k: int = 5, seed: int = 11,
                  max_iter: int = 50) -> DataFrame:
    """k-means (Spark ML, k-means|| start) on the normalized paths: zip, cluster."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    data = features.select("zip", array_to_vector("path").alias("features"))
    n = data.count()
    if n == 0:
        return features.select("zip", F.lit(None).cast("bigint").alias("cluster"))
    model = KMeans(k=min(k, n), seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(data)
    return model.transform(data).select("zip", F.col("cluster").cast("bigint"))


def zip_price_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market segment of every zip with a complete 2013-2022 home value path."""
    vi = TB.load(spark, data_dir, TB.VALUE_INDEX)
    return cluster_paths(price_path_features(yearly_frame(vi)))

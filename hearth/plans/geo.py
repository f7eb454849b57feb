"""Neighbourhoods of zips: nearest zips, density within a radius, and zips whose
home value growth moved alike. All use the exact searches of
``hearth.operators.neighbors`` (equi-joins on cells or groups, no all-pairs step)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth import tables as TB
from hearth.functions.columns import EARTH_RADIUS_KM, haversine_km, unit_sphere_xyz
from hearth.operators.neighbors import exact_knn, pivot_knn, radius_pairs
from hearth.plans.warehouse import zipcode_frame
from hearth.plans.zhvi import yoy_change_frame
from hearth.session import scratch_dir

XYZ = ["x", "y", "z"]


def zip_points(postal_codes: DataFrame, value_index: DataFrame) -> DataFrame:
    """Distinct zips of the zip dimension at the mean latitude and longitude of
    their rows, with unit-sphere coordinates for the grid."""
    pts = (zipcode_frame(postal_codes, value_index).groupBy("zip")
           .agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
           .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    x, y, z = unit_sphere_xyz("lat", "lon")
    return pts.select("zip", "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"))


def _chord(q, p):
    return F.sqrt(sum((q(c) - p(c)) * (q(c) - p(c)) for c in XYZ))


def _km(q, p):
    return haversine_km(q("lat"), q("lon"), p("lat"), p("lon"))


def chord_of_km(km: float) -> float:
    """Unit-sphere chord length of a great-circle distance."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def typical_knn_km(points: DataFrame, k: int) -> float:
    """Expected distance to the k-th neighbour if the points were spread evenly
    over their bounding box: sqrt(k * area / (pi * n)). One small aggregate."""
    r = points.agg(F.count(F.lit(1)).alias("n"), F.min("lat").alias("la0"),
                   F.max("lat").alias("la1"), F.min("lon").alias("lo0"),
                   F.max("lon").alias("lo1")).first()
    if not r["n"]:
        return 1.0
    km_per_degree = math.pi * EARTH_RADIUS_KM / 180
    mid = math.radians((r["la0"] + r["la1"]) / 2)
    area = max((r["la1"] - r["la0"]) * km_per_degree, 1.0) * \
        max((r["lo1"] - r["lo0"]) * km_per_degree * math.cos(mid), 1.0)
    return math.sqrt(k * area / (math.pi * r["n"]))


def nearest_zips_frame(points: DataFrame, k: int = 5, start_km: float | None = None,
                       work_dir: str | None = None) -> DataFrame:
    """k nearest zips; the search starts at half the typical k-th neighbour
    distance (most zips then resolve in one or two levels)."""
    if start_km is None:
        start_km = max(1.0, typical_knn_km(points, k) / 2)
    near = exact_knn(points, "zip", XYZ, _chord, k, chord_of_km(start_km), 2.0, rank_by=_km,
                     work_dir=work_dir)
    return near.select(F.col("q_zip").alias("zip"), "rank", F.col("p_zip").alias("neighbor_zip"),
                       F.col("_score").alias("distance_km"))


def nearest_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest zips of every zip by great-circle distance."""
    t = TB.load_all(spark, data_dir)
    return nearest_zips_frame(zip_points(t[TB.POSTAL_CODES], t[TB.VALUE_INDEX]),
                              work_dir=scratch_dir(spark, "nearest-zips"))


def zips_within_radius_frame(points: DataFrame, km: float = 25.0) -> DataFrame:
    # The grid side is the chord of the radius with a hair of slack for rounding;
    # the haversine test below decides membership.
    pairs = radius_pairs(points, "zip", XYZ, _chord, chord_of_km(km) * (1 + 1e-9))
    close = (pairs.where(_km(lambda c: F.col(f"q_{c}"), lambda c: F.col(f"p_{c}")) <= km)
             .groupBy(F.col("q_zip").alias("zip")).agg(F.count(F.lit(1)).alias("_n")))
    return (points.select("zip").join(close, "zip", "left")
            .select("zip", F.coalesce("_n", F.lit(0)).cast("bigint").alias("neighbors_25km")))


def zips_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of other zips within 25 km of every zip."""
    t = TB.load_all(spark, data_dir)
    return zips_within_radius_frame(zip_points(t[TB.POSTAL_CODES], t[TB.VALUE_INDEX]))


TRAJECTORY_YEARS = tuple(range(2014, 2023))


def trajectory_vectors(value_index: DataFrame, years=TRAJECTORY_YEARS) -> DataFrame:
    """Eligible zips (growth in every year, non-zero variance) as standardized vectors.

    Each zip's yearly growth series is centred and scaled to unit length, so the
    Pearson correlation of two zips is the dot product of their vectors and
    their Euclidean distance is sqrt(2 - 2 corr).
    """
    yoy = yoy_change_frame(value_index).where(F.col("year").isin(*years))
    wide = yoy.groupBy("zip").agg(
        *[F.max(F.when(F.col("year") == y, F.col("yoy_change"))).alias(f"g{i}")
          for i, y in enumerate(years)])
    g = [F.col(f"g{i}") for i in range(len(years))]
    complete = wide.where(F.greatest(*[c.isNull() for c in g]) == F.lit(False))
    mean = sum(g) / len(years)
    centred = complete.select("zip", *[(c - mean).alias(f"c{i}") for i, c in enumerate(g)])
    c = [F.col(f"c{i}") for i in range(len(years))]
    norm = F.sqrt(sum(x * x for x in c))
    return (centred.withColumn("_norm", norm).where(F.col("_norm") > 0)
            .select("zip", *[(x / F.col("_norm")).alias(f"u{i}") for i, x in enumerate(c)]))


def zip_trajectory_similarity_frame(vectors: DataFrame, work_dir: str, k: int = 3) -> DataFrame:
    dims = [c for c in vectors.columns if c.startswith("u")]

    def corr(q, p):
        return sum(q(c) * p(c) for c in dims)

    def dist(q, p):
        return F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * corr(q, p)))

    near = pivot_knn(vectors, "zip", dims, dist, k, lambda q, p: -corr(q, p), work_dir)
    return near.select(F.col("q_zip").alias("zip"), "rank", F.col("p_zip").alias("other_zip"),
                       (-F.col("_score")).alias("correlation"))


def zip_trajectory_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three zips whose 2014-2022 yearly growth correlates most with each zip's."""
    return zip_trajectory_similarity_frame(
        trajectory_vectors(TB.load(spark, data_dir, TB.VALUE_INDEX)),
        scratch_dir(spark, "trajectory-similarity"))

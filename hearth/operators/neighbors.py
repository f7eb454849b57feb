"""Exact nearest neighbours and radius counts without emitting all pairs.

Points carry coordinates in some metric space and three "grid" coordinates
whose Euclidean distance never exceeds the true distance (the first three
coordinates of a vector, or the point itself in 3-D). With cubic cells of side
``s``, every point within true distance ``s`` of a query lies in the query's cell
or one of its 26 neighbours, so joining each query's 27 cell keys with the
points' cell keys finds all of them: an equi-join, never a cross join.

k nearest neighbours run in levels: a query is resolved at a level when at least
``k`` candidates lie within ``s``; the unresolved rest retry with ``2 s``. Every
level is one join; the pending set shrinks fast, and only the best ``k`` candidates
of each query are written to shared storage. Cells hold only the points near each
other, so work grows with local density, not with the square of the input.

Vectors of many dimensions have no useful grid. They are grouped around pivots
instead, and a group is visited only if its distance bound leaves room for a nearer
neighbour than those already known.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.sources.snapshots import stage_parquet

Side = Callable[[str], Column]
OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))
MAX_PIVOTS = 1024
# Distances taken from a scalar product are off by up to about 1e-8 near zero.
ROUNDING = 1e-7


def _cells(prefix: str, grid: list[str], side: float) -> list[Column]:
    return [F.floor(F.col(f"{prefix}{g}") / side).cast("bigint") for g in grid]


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def candidate_pairs(queries: DataFrame, points: DataFrame, id_col: str, grid: list[str],
                    side: float) -> DataFrame:
    """All (query, point) pairs whose cells are adjacent, the point not the query itself.

    Columns are the query's columns prefixed ``q_`` and the point's ``p_``.
    """
    q = _prefixed(queries, "q_")
    offsets = F.array(*[F.array(*[F.lit(o) for o in off]) for off in OFFSETS])
    q = q.withColumn("_off", F.explode(offsets))
    qc = _cells("q_", grid, side)
    q = q.select("*", *[(c + F.col("_off")[i]).alias(f"_c{i}") for i, c in enumerate(qc)])
    p = _prefixed(points, "p_")
    p = p.select("*", *[c.alias(f"_c{i}") for i, c in enumerate(_cells("p_", grid, side))])
    keys = [f"_c{i}" for i in range(3)]
    return (q.join(p, keys, "inner")
            .where(F.col(f"q_{id_col}") != F.col(f"p_{id_col}"))
            .drop(*keys, "_off"))


def radius_pairs(points: DataFrame, id_col: str, grid: list[str],
                 distance: Callable[[Side, Side], Column], radius: float) -> DataFrame:
    """(query-prefixed, point-prefixed columns, _d) of every pair within ``radius``."""
    pairs = candidate_pairs(points, points, id_col, grid, radius)
    d = distance(lambda c: F.col(f"q_{c}"), lambda c: F.col(f"p_{c}"))
    return pairs.withColumn("_d", d).where(F.col("_d") <= radius)


def exact_knn(points: DataFrame, id_col: str, grid: list[str],
              distance: Callable[[Side, Side], Column], k: int, start_side: float,
              max_side: float, rank_by: Callable[[Side, Side], Column] | None = None,
              work_dir: str | None = None) -> DataFrame:
    """The ``k`` nearest other points of every point, ranked 1..k.

    ``distance`` is the true distance (grid distance never exceeds it) used to
    decide when a query is complete; ``rank_by`` (default: the distance) orders
    the neighbours, ties broken by the smaller id, and must grow with the
    distance. ``max_side`` is a side at which all points are adjacent. Returns
    the prefixed pair columns plus ``_d``, ``_score`` and ``rank``.

    With ``work_dir`` (shared storage) the points and each level's best candidates
    are written once and read back, so no level recomputes the inputs.
    """
    rank_by = rank_by or distance
    q_col = lambda c: F.col(f"q_{c}")
    p_col = lambda c: F.col(f"p_{c}")

    def stage(df: DataFrame, name: str) -> DataFrame:
        return stage_parquet(df, f"{work_dir}/{name}") if work_dir else df

    points = stage(points, "points")
    pending = points
    results = []
    side, level = start_side, 0
    while True:
        final = side >= max_side
        pairs = candidate_pairs(pending, points, id_col, grid, side).withColumns(
            {"_d": distance(q_col, p_col), "_score": rank_by(q_col, p_col)})
        best = stage(_best(pairs, id_col, k), f"best-{level}")
        if final:
            results.append(best)
            break
        # The score grows with the distance: if the k-th lies within the side, all k do.
        done = best.where((F.col("rank") == k) & (F.col("_d") <= side)).select(f"q_{id_col}")
        results.append(best.join(done, f"q_{id_col}", "left_semi"))
        pending = stage(pending.join(done.withColumnRenamed(f"q_{id_col}", id_col), id_col,
                                     "left_anti"), f"pending-{level}")
        if pending.isEmpty():
            break
        side, level = min(side * 2, max_side), level + 1
    return reduce(DataFrame.unionByName, results)


def _best(pairs: DataFrame, id_col: str, k: int) -> DataFrame:
    """The ``k`` candidates of every query with the lowest scores, ranked from 1."""
    w = Window.partitionBy(f"q_{id_col}").orderBy("_score", f"p_{id_col}")
    return (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("bigint")))


def pivot_knn(points: DataFrame, id_col: str, dims: list[str],
              distance: Callable[[Side, Side], Column], k: int,
              rank_by: Callable[[Side, Side], Column], work_dir: str) -> DataFrame:
    """The ``k`` nearest other points of every point, for vectors of many dimensions.

    About sqrt(n) of the points, at most ``MAX_PIVOTS``, serve as pivots, and every point
    joins its nearest one's group. A query first searches its own group. The k-th distance
    found there bounds the rest: by the triangle inequality a group ``j`` of radius ``r_j``
    holds nothing nearer than ``d(q, pivot_j) - r_j``, and a member ``x`` of it lies at least
    ``|d(q, pivot_j) - d(x, pivot_j)|`` away. ``distance`` must be a metric and ``rank_by``
    grow with it. ``work_dir`` is a new folder in shared storage. Returns (q_id, p_id, _d,
    _score, rank); fewer than ``k`` rows for a query only where fewer other points exist.
    """
    spark = points.sparkSession
    points = stage_parquet(points.select(id_col, *dims), f"{work_dir}/points")
    wanted = min(MAX_PIVOTS, math.isqrt(points.count()) + 1)
    pivots = [[r[c] for c in dims] for r in
              points.orderBy(F.xxhash64(id_col), id_col).limit(wanted).collect()]
    shape = f"array<struct<{','.join(f'{c}:double' for c in dims)}>>"
    table = F.from_json(F.lit(json.dumps([dict(zip(dims, p)) for p in pivots])), shape)
    to_pivots = F.transform(table, lambda p: distance(lambda c: F.col(c), lambda c: p[c]))
    grouped = stage_parquet(
        points.withColumn("away", to_pivots)
        .withColumn("home", F.array_min("away"))
        .withColumn("group", F.array_position("away", F.col("home")).cast("int")), f"{work_dir}/groups")
    q = _prefixed(grouped, "q_")
    p = _prefixed(grouped.drop("away"), "p_")
    scores = {"_d": distance(lambda c: F.col(f"q_{c}"), lambda c: F.col(f"p_{c}")),
              "_score": rank_by(lambda c: F.col(f"q_{c}"), lambda c: F.col(f"p_{c}"))}
    kept = [f"q_{id_col}", f"p_{id_col}", "_d", "_score"]
    other = F.col(f"q_{id_col}") != F.col(f"p_{id_col}")
    near = stage_parquet(_best(q.join(p, (F.col("q_group") == F.col("p_group")) & other)
                               .withColumns(scores).select(*kept), id_col, k), f"{work_dir}/near")

    radius = {r["group"]: r["r"] for r in grouped.groupBy("group").agg(F.max("home").alias("r")).collect()}
    radii = F.from_json(F.lit(json.dumps([radius.get(j + 1) for j in range(len(pivots))])), "array<double>")
    bound = near.where(F.col("rank") == k).select(f"q_{id_col}", (F.col("_d") + ROUNDING).alias("_bound"))
    # A group without members has no radius, so it is never visited.
    visits = (q.join(bound, f"q_{id_col}", "left")
              .select("*", F.posexplode(F.zip_with("q_away", radii, lambda d, r: F.struct(
                  d.alias("d"), (d - r).alias("least")))).alias("_at", "_to"))
              .where((F.col("_at") + 1 != F.col("q_group")) & F.col("_to.least").isNotNull()
                     & (F.col("_bound").isNull() | (F.col("_to.least") <= F.col("_bound"))))
              .select(f"q_{id_col}", *[f"q_{c}" for c in dims], "_bound",
                      (F.col("_at") + 1).alias("p_group"), F.col("_to.d").alias("_away")))
    rest = (visits.join(p, "p_group")
            .where(F.col("_bound").isNull() | (F.abs(F.col("_away") - F.col("p_home")) <= F.col("_bound")))
            .withColumns(scores).select(*kept))
    return _best(near.select(*kept).unionByName(rest), id_col, k)

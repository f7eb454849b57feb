"""Neighbour searches against brute force; models against held-out accuracy."""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import functions as F

from conftest import data_dir, duck_rows
from hearth import tables as TB
from hearth.operators.neighbors import pivot_knn
from hearth.plans import geo, models, zhvi

BRUTE_NEAREST_SQL = """
WITH names AS (SELECT RegionName AS zip FROM value_index),
pts AS (SELECT TRY_CAST(postal_code AS BIGINT) AS zip, avg(latitude) AS lat, avg(longitude) AS lon
        FROM postal_codes WHERE country_code = 'US' GROUP BY 1),
d AS (SELECT a.zip, b.zip AS other,
        2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
          + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
      FROM pts a, pts b WHERE a.zip <> b.zip)
SELECT zip, other, km, row_number() OVER (PARTITION BY zip ORDER BY km, other) AS rank FROM d
"""


def test_nearest_zips_match_brute_force(spark):
    for scale in ("sf0.01", "sf0.1"):
        folder = data_dir(scale)
        got = {(r["zip"], r["rank"]): r for r in geo.nearest_zips(spark, folder).collect()}
        _, rows = duck_rows(BRUTE_NEAREST_SQL, folder)
        want = {(z, rk): (o, km) for z, o, km, rk in rows if rk <= 5}
        assert set(got) == set(want)
        for key, (other, km) in want.items():
            assert got[key]["neighbor_zip"] == other
            assert math.isclose(got[key]["distance_km"], km, rel_tol=1e-9)


def test_radius_counts_match_brute_force(spark):
    folder = data_dir("sf0.1")
    got = {r["zip"]: r["neighbors_25km"] for r in geo.zips_within_radius(spark, folder).collect()}
    _, rows = duck_rows(BRUTE_NEAREST_SQL, folder)
    zips = {z for z, *_ in rows}
    want = {z: sum(1 for a, _, km, _ in rows if a == z and km <= 25.0) for z in zips}
    assert got == want
    assert sum(got.values()) % 2 == 0


def test_trajectory_similarity_matches_brute_force(spark):
    folder = data_dir("sf0.1")
    got = {(r["zip"], r["rank"]): r for r in geo.zip_trajectory_similarity(spark, folder).collect()}
    yoy = zhvi.zhvi_yoy_change(spark, folder).where("year between 2014 and 2022").toPandas()
    wide = yoy.pivot(index="zip", columns="year", values="yoy_change").dropna()
    wide = wide[wide.var(axis=1) > 0]
    zips = list(wide.index)
    corr = np.corrcoef(wide.to_numpy())
    want = {}
    for i, z in enumerate(zips):
        order = sorted((-corr[i, j], zips[j]) for j in range(len(zips)) if j != i)[:3]
        for rank, (c, other) in enumerate(order, 1):
            want[(z, rank)] = (other, -c)
    assert set(got) == set(want)
    for key, (other, c) in want.items():
        assert got[key]["other_zip"] == other and math.isclose(got[key]["correlation"], c,
                                                                 abs_tol=1e-9)


def test_vector_neighbours_match_brute_force_and_store_only_the_best(spark, tmp_path):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 6)) * 10
    x = np.concatenate([c + rng.normal(size=(40, 6)) for c in centres] + [np.ones((5, 6))])  # 5 equal rows
    names = [f"v{i}" for i in range(6)]
    points = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)],
                                   ["id", *names])

    def distance(q, p):
        return F.sqrt(sum((q(c) - p(c)) * (q(c) - p(c)) for c in names))

    def search(frame, folder):
        return {(r["q_id"], r["rank"]): r["p_id"] for r in pivot_knn(
            frame, "id", names, distance, 3, distance, str(tmp_path / folder)).collect()}

    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    np.fill_diagonal(apart, np.inf)
    order = np.argsort(apart, axis=1, kind="stable")[:, :3]
    assert search(points, "all") == {(i, k + 1): int(order[i, k]) for i in range(len(x)) for k in range(3)}
    assert spark.read.parquet(str(tmp_path / "all" / "near")).count() <= 3 * len(x)
    # Fewer points than neighbours asked for, and none at all.
    assert set(search(points.where("id < 3"), "few")) == {(i, k) for i in range(3) for k in (1, 2)}
    assert search(points.where("id < 0"), "none") == {}


def test_forecast_meets_acceptance(spark):
    for scale in ("sf0.01", "sf0.1"):
        folder = data_dir(scale)
        pred = {r["zip"]: r["predicted_zhvi_2022"]
                for r in models.zhvi_forecast_2022(spark, folder).collect()}
        actual = {r["zip"]: r["zhvi"] for r in zhvi.yearly_frame(
            TB.load(spark, folder, TB.VALUE_INDEX)).where("year = 2022").collect()}
        errs = [abs(pred[z] / actual[z] - 1) for z in pred if z in actual]
        assert errs and all(p > 0 for p in pred.values())
        assert float(np.median(errs)) <= 0.05
        assert sum(e > 0.2 for e in errs) <= 0.1 * len(errs)


def test_forecast_ignores_2022(spark):
    folder = data_dir("sf0.1")
    vi = TB.load(spark, folder, TB.VALUE_INDEX)
    masked = vi.select(*[vi[c] * float("nan") if c.startswith("m_2022") else vi[c]
                         for c in vi.columns])
    a = {r[0]: r[1] for r in models.forecast_next_year(zhvi.yearly_frame(vi)).collect()}
    b = {r[0]: r[1] for r in models.forecast_next_year(zhvi.yearly_frame(masked)).collect()}
    assert a == b


def test_sale_price_model_beats_baseline_on_held_out_zips(spark):
    rows = models.sale_price_model(spark, data_dir("sf0.1")).toPandas()
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    assert len(test) > 0 and len(train) > len(test)
    model_err = np.median(np.abs(test.predicted / test.actual - 1))
    baseline_err = np.median(np.abs(train.actual.median() / test.actual - 1))
    assert model_err < baseline_err


def test_clusters_are_a_kmeans_fixpoint(spark):
    folder = data_dir("sf0.1")
    feats = models.price_path_features(zhvi.yearly_frame(TB.load(spark, folder, TB.VALUE_INDEX)))
    got = models.cluster_paths(feats).toPandas().set_index("zip")
    paths = {r["zip"]: np.array(r["path"]) for r in feats.collect()}
    assert set(got.index) == set(paths)
    centers = {c: np.mean([paths[z] for z in got.index[got.cluster == c]], axis=0)
               for c in got.cluster.unique()}
    for z, p in paths.items():
        best = min(centers, key=lambda c: float(np.sum((p - centers[c]) ** 2)))
        assert np.sum((p - centers[got.cluster[z]]) ** 2) <= np.sum((p - centers[best]) ** 2) + 1e-9

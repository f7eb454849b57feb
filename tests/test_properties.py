"""Properties of the generic operators on generated rows: the one-shuffle merge
equals a chain of full outer joins, the conditional pivot equals separate
aggregates joined onto the anchor series, and first-row picks follow order."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearth.operators.aggregates import Measure, SourcePart, keyed_rollup, merge_sources
from hearth.operators.dedupe import first_by_order
from hearth.operators.reshape import pivot_series

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.tuples(st.integers(1, 4), st.integers(2020, 2021))
values = st.one_of(st.none(), st.just(float("nan")), st.integers(-3, 9).map(float))
rows = st.lists(st.tuples(keys, values, values), max_size=14)


def _norm(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def _table(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def _frame(spark, data):
    return spark.createDataFrame([(k[0], k[1], a, b) for k, a, b in data],
                                 "zip bigint, year bigint, a double, b double")


@SETTINGS
@given(left=rows, right=rows)
def test_merge_equals_full_outer_join_of_rollups(spark, left, right):
    lm = (Measure("a_mean", "mean", "a"), Measure("b_sum", "sum0", "b"))
    rm = (Measure("a_sum", "sum0", "a"), Measure("b_mean", "mean", "b"))
    lf, rf = _frame(spark, left), _frame(spark, right)
    merged = merge_sources([SourcePart("l", lf, lm), SourcePart("r", rf, rm)], ["zip", "year"])
    joined = (keyed_rollup(lf, ["zip", "year"], list(lm))
              .join(keyed_rollup(rf, ["zip", "year"], list(rm)), ["zip", "year"], "full"))
    cols = ["zip", "year", "a_mean", "b_sum", "a_sum", "b_mean"]
    assert _table(merged.select(*cols)) == _table(joined.select(*cols))


series = st.lists(st.tuples(keys, st.sampled_from(["COUNT", "MEAN", "OTHER"]),
                            st.one_of(st.none(), st.integers(0, 9).map(float))), max_size=14)


@SETTINGS
@given(data=series)
def test_pivot_equals_aggregates_joined_onto_the_anchor(spark, data):
    df = spark.createDataFrame([(k[0], k[1], s, v) for k, s, v in data],
                               "zip bigint, year bigint, SERIESID string, VALUE double")
    df = df.where(F.col("VALUE").isNotNull())
    got = pivot_series(df, ["zip", "year"], "SERIESID", "VALUE",
                       [("COUNT", "sum", "n"), ("MEAN", "mean", "m")], anchor="n")
    counts = (df.where(F.col("SERIESID") == "COUNT").groupBy("zip", "year")
              .agg(F.sum("VALUE").alias("n")))
    means = (df.where(F.col("SERIESID") == "MEAN").groupBy("zip", "year")
             .agg(F.avg("VALUE").alias("m")))
    want = counts.join(means, ["zip", "year"], "left")
    assert _table(got.select("zip", "year", "n", "m")) == _table(want.select("zip", "year", "n", "m"))


@SETTINGS
@given(data=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40), st.integers(0, 9)),
                     max_size=20, unique_by=lambda r: r[1]))
def test_first_by_order_takes_the_smallest_order(spark, data):
    df = spark.createDataFrame(data, "k bigint, line bigint, v bigint").repartition(3)
    got = {r.k: (r.v, r.line, r.n) for r in first_by_order(df, "k", "line", ["v"], "n").collect()}
    want = {}
    for k, line, v in sorted(data, key=lambda r: r[1]):
        if k not in want:
            want[k] = (v, line, sum(1 for r in data if r[0] == k))
    assert got == want

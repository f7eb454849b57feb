"""Plan shape: filters reach the scans, only used columns are read, the fact
table shuffles its facts once, and no Python runs in the warehouse plans."""

from __future__ import annotations

import re

import pytest
from conftest import data_dir

from hearth import tables as TB
from hearth.plans import market, reports, warehouse, zhvi

SF = "sf0.01"
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_appraisal_filters_are_pushed_to_the_scan(spark, capsys):
    t = TB.load_all(spark, data_dir(SF))
    df = warehouse.appraisal_zip_year_frame(t[TB.APPRAISALS], t[TB.TRACT_CROSSWALK],
                                            t[TB.TRACT_ZIP])
    plan = plan_of(df, capsys)
    scan = plan[plan.index("appraisal_stats.parquet"):]
    pushed = scan[scan.index("PushedFilters"):].splitlines()[0]
    assert "EqualTo(PURPOSE,Both)" in pushed and "In(SERIESID" in pushed


def test_sales_rollup_reads_only_used_columns(spark, capsys):
    plan = plan_of(warehouse.sales_zip_year(spark, data_dir(SF)), capsys)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    names = {field.split(":")[0] for field in schema.split(",")}
    wanted = {"region", "period_end"} | {m.source for m in TB.SALES_MEASURES}
    assert names == wanted


def test_fact_table_shuffles_facts_once_on_its_key(spark, capsys):
    plan = plan_of(warehouse.house_price_table_frame(spark, data_dir(SF)), capsys)
    keyed = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    on_fact_key = [k for k in keyed if re.fullmatch(r"zip#\d+L, year#\d+L, \d+", k)]
    assert len(on_fact_key) == 1, keyed
    # The other shuffles are the crosswalk reductions, the appraisal rollup and
    # the per-file trailer lookup, all before the merge.
    assert len(keyed) <= 5, keyed


@pytest.mark.parametrize("build", [
    lambda s: warehouse.house_price_table_frame(s, data_dir(SF)),
    lambda s: warehouse.zipcode_table_frame(s, data_dir(SF)),
    lambda s: reports.sales_latest_revision(s, data_dir(SF)),
    lambda s: reports.appraisal_drop_report(s, data_dir(SF)),
    lambda s: zhvi.zhvi_gap_fill(s, data_dir(SF)),
    lambda s: market.sales_asof_index(s, data_dir(SF)),
])
def test_no_python_in_plans(spark, capsys, build):
    plan = plan_of(build(spark), capsys)
    assert not [n for n in PYTHON_NODES if n in plan]


def test_fact_table_does_not_depend_on_partition_count(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = warehouse.house_price_table_frame(spark, data_dir("sf0.001"))
            results.append(sorted(tuple(r) for r in df.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


@pytest.fixture()
def no_size_based_broadcast(spark):
    # Large inputs make Spark's static size estimates too big to broadcast;
    # disabling size-based broadcasts shows the plan such inputs would get.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_trailer_drop_never_sends_a_file_to_one_task(spark, capsys, no_size_based_broadcast):
    df = warehouse.listings_zip_year(spark, data_dir(SF))
    plan = plan_of(df, capsys)
    assert "hashpartitioning(source_file" not in plan


def test_asof_lookup_never_shuffles_sales_rows(spark, capsys, no_size_based_broadcast):
    plan = plan_of(market.sales_asof_index(spark, data_dir(SF)), capsys)
    assert "Exchange" not in plan.split("== Physical Plan ==")[-1].split("(1)")[0]

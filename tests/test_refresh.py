"""What repeated refreshes promise: every file once, no stale staging table, and no
published table that failed its checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from hearth import tables as TB
from hearth.operators.lookups import stored_lookup
from hearth.plans import warehouse
from hearth.sources.quality import TableCheckError
from hearth.sources.snapshots import committed_snapshots, read_latest

DAY = 86400


def test_rejected_tables_are_never_published(spark, tmp_path):
    root = str(tmp_path / "t")
    warehouse.publish(spark.createDataFrame([(1, 2)], "a int, b int"), root)
    with pytest.raises(TableCheckError, match="b"):
        warehouse.publish(spark.createDataFrame([(5, None)], "a int, b int"), root)
    assert [tuple(r) for r in read_latest(spark, root).collect()] == [(1, 2)]
    assert len(committed_snapshots(spark, root)) == 1


def test_staging_follows_its_inputs(spark, tmp_path):
    source = TB.load_all(spark, data_dir("sf0.001"))
    inputs = {t: source[t] for t in (TB.TRACT_CROSSWALK, TB.TRACT_ZIP)}

    def refresh(name):
        table = warehouse.stage_appraisals(
            spark, inputs | {TB.APPRAISALS: spark.read.parquet(str(tmp_path / name))}, str(tmp_path / "w"))
        return table.agg(F.sum("VALUE_count")).first()[0]

    source[TB.APPRAISALS].write.parquet(str(tmp_path / "v1"))
    source[TB.APPRAISALS].withColumn("VALUE", F.col("VALUE") * 2).write.parquet(str(tmp_path / "v2"))
    first = refresh("v1")
    assert refresh("v1") == first
    staging = f"{tmp_path}/w/{warehouse.STAGING_TABLE}"
    assert len(committed_snapshots(spark, staging)) == 1
    assert refresh("v2") == pytest.approx(2 * first)


def test_lookups_are_broadcast_by_bytes(spark):
    few_but_wide = spark.range(3).select(F.repeat(F.lit("x"), 1000).alias("wide"))
    plans = [stored_lookup(few_but_wide, limit)._jdf.queryExecution().logical().toString()
             for limit in (100, 10_000)]
    assert ["ResolvedHint" in p or "UnresolvedHint" in p for p in plans] == [False, True]


def test_staging_is_reused_when_files_are_read_again(spark, tmp_path):
    source = TB.load_all(spark, data_dir("sf0.001"))
    feeds = (TB.APPRAISALS, TB.TRACT_CROSSWALK, TB.TRACT_ZIP)
    for run in ("first", "again"):  # the same rows stored anew elsewhere, in another order
        for t in feeds:
            source[t].repartition(3 if run == "again" else 1).write.parquet(str(tmp_path / run / t))
        warehouse.stage_appraisals(spark, {t: spark.read.parquet(str(tmp_path / run / t)) for t in feeds},
                                   str(tmp_path / "w"))
    assert len(committed_snapshots(spark, f"{tmp_path}/w/{warehouse.STAGING_TABLE}")) == 1


def test_refreshes_leave_readers_the_newest_table_that_passed(spark, tmp_path):
    source = dict(TB.load_all(spark, data_dir("sf0.001")))
    root, appraisals, index = str(tmp_path), source[TB.APPRAISALS], source[TB.VALUE_INDEX]
    months = [c for c in index.columns if c.startswith("m_")]
    empty = index.withColumns({m: F.lit(None).cast("double") for m in months})
    junk = source[TB.SALES].withColumn("region", F.lit("Zip Code: none"))

    def refresh(force=False, **changed):
        done = warehouse.refresh_house_prices(spark, source | changed, root, force)
        table = warehouse.current_house_prices(spark, root)
        return done, table and table.agg(F.sum("VALUE_count_uad")).first()[0]

    assert warehouse.current_house_prices(spark, root) is None
    done, first = refresh(**{TB.APPRAISALS: appraisals.withColumn("VALUE", F.col("VALUE") * 2)})
    assert done == ("built", True, None)
    done, second = refresh()
    assert done == ("built", True, None) and first == pytest.approx(2 * second)
    done, third = refresh()
    assert done == ("reused", True, None) and third == second
    done, after = refresh(**{TB.VALUE_INDEX: empty})
    assert done[:2] == ("reused", False) and "zhvi_usd_dominated_zillow" in done.failure and after == second
    done, after = refresh(**{TB.SALES: junk})
    assert done[:2] == ("reused", False) and "none" in done.failure and after == second
    assert refresh(force=True)[0] == ("built", True, None)

"""The analysts' table: one place per zip, one folder per state and year."""

from __future__ import annotations

from hearth.plans import mart


def test_places_prune_and_replace(spark, tmp_path):
    keys = [(501, 2020), (501, 2021), (777, 2020), (888, 2020)]
    facts = spark.createDataFrame([(*k, *[float(i)] * len(mart.MEASURES)) for i, k in enumerate(keys)],
                                  ["zip", "year", *mart.MEASURES])
    zipcodes = spark.createDataFrame(
        [(501, "B", "NY"), (501, "Z", "CT"), (501, "Añ", "CT"), (777, "Q", "01"), (501, None, "CT")],
        "zip long, city string, state string")
    index = spark.createDataFrame([(9, 501, "late", None, None, None), (3, 501, None, "first, row", None, None),
                                   (1, 777, "c", None, None, None)],
                                  "RegionID long, RegionName long, City string, Metro string, CountyName string, State string")
    table = mart.with_places(facts, zipcodes, index)
    want = [(501, 2020, "CT", "Añ", "first, row", 0.0), (501, 2021, "CT", "Añ", "first, row", 1.0),
            (777, 2020, "01", "Q", None, 2.0), (888, 2020, None, None, None, 3.0)]
    for _ in range(2):  # published twice, held once
        mart.publish_mart(table, str(tmp_path))
        stored = mart.read_mart(spark, str(tmp_path))
        assert sorted(tuple(r)[:6] for r in stored.collect()) == want
    assert stored.schema == mart.MART_SCHEMA
    asked = stored.where("state = 'CT' and year = 2021")
    assert len({f.rsplit("/", 1)[0] for f in stored.inputFiles()}) == 4
    plan = asked._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):plan.index("PushedFilters")]
    assert "state" in filters and "year" in filters
    folders = {r[0] for r in asked.selectExpr("_metadata.file_path").collect()}
    assert len(folders) == 1 and "state=CT/year=2021" in folders.pop()
    assert stored.where("state is null").count() == 1

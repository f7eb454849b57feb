"""The fact table for analysts: state, city and metro on every row, divided by state and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth import tables as TB
from hearth.plans.warehouse import (first_value_index_row, house_price_table_frame,
                                    zipcode_frame)
from hearth.session import scratch_dir
from hearth.sources.snapshots import read_latest, write_snapshot

MART_TABLE = "house_price_mart"
PLACE = ("state", "city", "metro")
DIVIDED_BY = ["state", "year"]
MEASURES = [c for c in TB.FACT_COLUMNS if c not in TB.FACT_KEYS]
MART_SCHEMA = T.StructType(
    [T.StructField(k, T.LongType()) for k in TB.FACT_KEYS]
    + [T.StructField(c, T.StringType()) for c in PLACE]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES])


def zip_places(zipcodes: DataFrame) -> DataFrame:
    """(zip, state, city): one row of the zip dimension per zip, that of the smallest state,
    then the smallest city; missing names come last."""
    order = F.struct(F.col("state").isNull(), "state", F.col("city").isNull(), "city")
    return (zipcodes.groupBy("zip").agg(F.min(order).alias("first"))
            .select("zip", "first.state", "first.city"))


def with_places(facts: DataFrame, zipcodes: DataFrame, value_index: DataFrame) -> DataFrame:
    """Every row of ``facts`` once, with its zip's state and city from the zip dimension and
    metro from the first value-index row; null where the zip has none."""
    metros = first_value_index_row(value_index).select("zip", F.col("Metro").alias("metro"))
    return (facts.join(zip_places(zipcodes), "zip", "left").join(metros, "zip", "left")
            .select(*MART_SCHEMA.fieldNames()))


def publish_mart(mart: DataFrame, root: str) -> None:
    """Store the mart in one folder for each state and year. It replaces the one before as a
    whole: readers find the old table until the new one is complete. Rows without a state get
    a folder of their own, so an empty state text would come back as null."""
    # One file for each state and year, which has no more rows than the state has zips.
    write_snapshot(mart.repartition(*DIVIDED_BY), f"{root}/{MART_TABLE}", partition_by=DIVIDED_BY)


def read_mart(spark: SparkSession, root: str) -> DataFrame:
    """The published mart. Filters on state and year read only the folders they ask for."""
    return read_latest(spark, f"{root}/{MART_TABLE}", MART_SCHEMA).select(*MART_SCHEMA.fieldNames())


def house_price_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table with places, published and read back."""
    t = TB.load_all(spark, data_dir)
    root = scratch_dir(spark, "mart")
    facts = house_price_table_frame(spark, data_dir)
    publish_mart(with_places(facts, zipcode_frame(t[TB.POSTAL_CODES], t[TB.VALUE_INDEX]),
                             t[TB.VALUE_INDEX]), root)
    return read_mart(spark, root)

"""Intermediate tables in the session's shared checkpoint folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import checkpoint_root, scratch_dir

BROADCAST_BYTES = 16 << 20
TASK_ROWS = 500_000


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """The frame written once to shared storage and read back: later steps start
    from the files, also after executors are lost."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A small frame cut from its lineage; its files go when nothing refers to it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_enough(df: DataFrame, row_bytes: int | Column, limit: int = BROADCAST_BYTES) -> DataFrame:
    """A stored frame marked for broadcast if its rows, at ``row_bytes`` each (a column where
    rows differ in size), stay within ``limit`` bytes; a larger one is left to a shuffle join."""
    size = df.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if size <= limit else df


def tasks_for(rows: int, spark: SparkSession) -> int:
    """How many tasks share this many short rows: all cores get one, and none takes many more
    than TASK_ROWS. The session's own number suits whole texts, not tables of ids."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))

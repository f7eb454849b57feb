"""Stored tables as dated snapshots.

A table is a folder; every write adds a sub-folder ``snapshot=<yyyy-MM-dd_HH-mm-ss>``
through Spark's output committer, which writes ``_SUCCESS`` only when the job
commits. Readers see committed snapshots only: by default the latest, so a
rerun never duplicates rows, or all of them on request. An abandoned or failed
write leaves a folder without the marker, which every reader ignores.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.sources import fs

STAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"
COMMIT_MARKER = "_SUCCESS"
PREFIX = "snapshot="


class SnapshotNotFound(FileNotFoundError):
    """The table folder is missing or holds no committed snapshot."""


def _new_stamp(spark: SparkSession, table_root: str) -> str:
    """A stamp not yet used by this table (waits for the next second if needed)."""
    taken = set(fs.list_dirs(spark, table_root))
    while True:
        stamp = dt.datetime.now().strftime(STAMP_FORMAT)
        if PREFIX + stamp not in taken:
            return stamp
        time.sleep(0.2)


def committed_snapshots(spark: SparkSession, table_root: str) -> list[str]:
    """Stamps of the committed snapshots, oldest first."""
    out = []
    for name in fs.list_dirs(spark, table_root):
        if name.startswith(PREFIX) and fs.exists(spark, f"{table_root}/{name}/{COMMIT_MARKER}"):
            out.append(name[len(PREFIX):])
    return sorted(out)


def write_snapshot(df: DataFrame, table_root: str, partition_by: list[str] | None = None,
                   check: Callable[[DataFrame], None] | None = None) -> str:
    """Write ``df`` as a new committed snapshot of the table; returns its stamp.

    With ``check``, the written files are first handed to it and the snapshot is
    committed only if it returns: readers never see a table that failed.

    ``partition_by`` lays the snapshot out in one folder per value of those
    columns, so readers that filter on them list and read only their folders.
    """
    spark = df.sparkSession
    stamp = _new_stamp(spark, table_root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = f"{table_root}/{PREFIX}{stamp}"
    if check:
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        check(spark.read.schema(df.schema).parquet(path))
        fs.touch(spark, f"{path}/{COMMIT_MARKER}")
    else:
        writer.parquet(path)
    return stamp


def read_snapshot(spark: SparkSession, table_root: str, snapshot: str = "latest") -> DataFrame:
    """Read a stored table with a ``snapshot`` column.

    ``snapshot`` is 'latest' (default), 'all' (every committed snapshot, the
    union a plain folder read would give) or one stamp.
    """
    stamps = committed_snapshots(spark, table_root)
    if not stamps:
        raise SnapshotNotFound(f"no committed snapshot at {table_root}")
    if snapshot == "latest":
        chosen = stamps[-1:]
    elif snapshot == "all":
        chosen = stamps
    elif snapshot in stamps:
        chosen = [snapshot]
    else:
        raise SnapshotNotFound(f"snapshot {snapshot} not committed at {table_root}")
    frames = [spark.read.parquet(f"{table_root}/{PREFIX}{s}").withColumn("snapshot", F.lit(s))
              for s in chosen]
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_latest(spark: SparkSession, table_root: str, schema=None) -> DataFrame:
    """The latest committed snapshot without the ``snapshot`` column. A divided table needs
    its ``schema``, or the types of its dividing columns are guessed from folder names."""
    if schema is None:
        return read_snapshot(spark, table_root).drop("snapshot")
    stamps = committed_snapshots(spark, table_root)
    if not stamps:
        raise SnapshotNotFound(f"no committed snapshot at {table_root}")
    return spark.read.schema(schema).parquet(f"{table_root}/{PREFIX}{stamps[-1]}")


def materialize_if_absent(spark: SparkSession, build: Callable[[], DataFrame],
                          table_root: str, force: bool = False,
                          built_from: str | None = None) -> DataFrame:
    """Reuse the latest committed snapshot of a staging table, or build and store it.

    A folder without a committed snapshot counts as absent, and so does one built
    from other inputs when ``built_from`` names them (for example by
    ``fingerprint``); ``force`` always rebuilds (adding a newer snapshot, so
    readers switch to it atomically).
    """
    stamps = committed_snapshots(spark, table_root)
    mark = f"_INPUTS-{built_from}"
    if stamps and built_from and not fs.exists(spark, f"{table_root}/{PREFIX}{stamps[-1]}/{mark}"):
        force = True
    if force or not stamps:
        stamp = write_snapshot(build(), table_root)
        if built_from:
            fs.touch(spark, f"{table_root}/{PREFIX}{stamp}/{mark}")
    return read_latest(spark, table_root)


def fingerprint(*tables: DataFrame) -> str:
    """A digest of what the tables hold: equal for equal rows in any order, wherever and
    whenever they were stored. One small aggregate over all tables."""
    sums = [t.select(F.xxhash64(*sorted(t.columns)).cast("decimal(38,0)").alias("h")).agg(
        F.lit(i).alias("i"), F.count(F.lit(1)).alias("n"), F.sum("h").alias("s"), F.bit_xor(F.xxhash64("h")).alias("x"))
        for i, t in enumerate(tables)]
    found = sorted(tuple(r) for r in reduce(DataFrame.union, sums).collect())
    columns = [sorted(t.dtypes) for t in tables]
    return hashlib.sha256(repr((found, columns)).encode()).hexdigest()[:32]


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` (shared storage) and read it back.

    Cuts lineage for iterative jobs: later steps start from the stored files,
    which survive lost executors, instead of recomputing the whole plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)

"""Quality gate for stored tables: readable, not empty, no all-null column."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hearth.operators.aggregates import null_profile
from hearth.sources.snapshots import SnapshotNotFound, read_latest

REPORT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("null_count", T.LongType()),
])


class TableCheckError(ValueError):
    """A stored table failed a quality check."""


# How Spark names text that a strict parse turned down.
PARSE_FAILURE = re.compile(r"\[(USER_RAISED_EXCEPTION|CAST_INVALID_INPUT|CANNOT_PARSE_\w+)\][^\n]*")


def parse_failure(error: Exception) -> str | None:
    """The message about a value that doesn't parse, if that is why a job failed."""
    found = PARSE_FAILURE.search(str(error))
    return found[0] if found else None


def check_rows(spark: SparkSession, table_root: str) -> list[tuple]:
    """The check results of a stored table as (check, column, passed, null_count).

    Checks stop at the first failing level: an unreadable table yields only the
    'readable' row and an empty one no column rows. Every column, keys included,
    gets a 'no_all_null' row; NaN counts as null. The counts come from one
    aggregate pass. Read errors other than a missing table propagate.
    """
    try:
        df = read_latest(spark, table_root)
    except SnapshotNotFound:
        return [("readable", None, False, None)]
    rows = [("readable", None, True, None)]
    n, nulls = null_profile(df)
    rows.append(("not_empty", None, n > 0, None))
    if n == 0:
        return rows
    for name in df.columns:
        rows.append(("no_all_null", name, nulls[name] < n, int(nulls[name])))
    return rows


def validate_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The check report of a stored table as a DataFrame (see ``check_rows``)."""
    return spark.createDataFrame(check_rows(spark, table_root), REPORT_SCHEMA)


def raise_on_failure(rows: list[tuple], table_root: str) -> None:
    """Raise naming the failing check and columns; a missing table is 'not found'."""
    failed = [r for r in rows if not r[2]]
    if not failed:
        return
    check = failed[0][0]
    if check == "readable":
        raise FileNotFoundError(f"table not found (no committed snapshot): {table_root}")
    if check == "not_empty":
        raise TableCheckError(f"table is empty: {table_root}")
    cols = ", ".join(r[1] for r in failed)
    raise TableCheckError(f"columns null in every row ({cols}): {table_root}")


def check_table(spark: SparkSession, table_root: str) -> list[tuple]:
    """Run the checks and fail when any fails; returns the rows when all pass."""
    rows = check_rows(spark, table_root)
    raise_on_failure(rows, table_root)
    return rows


def frame_check_rows(df: DataFrame) -> list[tuple]:
    """The 'not_empty' and per-column checks of a DataFrame (one aggregate pass)."""
    rows = [("readable", None, True, None)]
    n, nulls = null_profile(df)
    rows.append(("not_empty", None, n > 0, None))
    if n:
        rows += [("no_all_null", c, nulls[c] < n, int(nulls[c])) for c in df.columns]
    return rows

"""Order-aware deduplication.

The raw feeds carry their file order in an explicit column (``line_no`` in the
stored tables, ``src_row`` from the text readers). "First" always means the
smallest value of that column, never an arbitrary survivor of a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.lookups import stored_lookup


def first_by_order(df: DataFrame, key: str, order: str, values: list[str],
                   count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the ``values`` of its row with the smallest ``order``.

    Written as grouped ``min_by`` aggregates rather than a ``row_number``
    window, so each map task keeps only its local first row per key before the
    shuffle (partial aggregation). Every ``min_by`` compares the same ``order``
    values, so all values come from one row (the first met among rows tied on
    ``order``). With fixed-width values (ids, zips) it runs as a hash aggregate
    and no row is sorted. ``count_as`` adds the number of rows the key had.
    """
    aggs = [F.min(order).alias(order)]
    aggs += [F.min_by(F.col(v), F.col(order)).alias(v) for v in values]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return out.select(key, *values, order, *([count_as] if count_as else []))


def last_in_group(df: DataFrame, group: str, order: str) -> DataFrame:
    """(group, _last): the largest ``order`` of every group, e.g. a file's trailer line.

    Stored once and broadcast while it takes at most MAX_BROADCAST_BYTES, so
    joining it back never shuffles the rows of ``df`` (which would send each
    whole file to a single task).
    """
    return stored_lookup(df.groupBy(group).agg(F.max(order).alias("_last")))


def drop_last_per_group(df: DataFrame, group: str, order: str,
                        flag: str | None = None) -> DataFrame:
    """Remove the row with the largest ``order`` of every ``group``, whatever it holds.

    The per-group maxima are a tiny aggregate (one row per file), joined back by
    ``group``. ``flag`` adds a boolean column that is true on every kept row:
    strict parses downstream must be guarded with it (``when(flag, parse)``),
    because the optimizer may evaluate a projection on the dropped trailer
    before the filter removes it.
    """
    marked = df.join(last_in_group(df, group, order), group, "left")
    keep = F.col(order) < F.col("_last")
    cols = [F.col(c) for c in df.columns] + ([keep.alias(flag)] if flag else [])
    return marked.where(keep).select(*cols)


def flag_last_per_group(df: DataFrame, group: str, order: str, flag: str) -> DataFrame:
    """All rows of ``df`` plus boolean ``flag``: is this the group's last row?"""
    marked = df.join(last_in_group(df, group, order), group, "left")
    return marked.withColumn(flag, F.col(order) == F.col("_last")).drop("_last")

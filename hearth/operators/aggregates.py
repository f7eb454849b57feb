"""Grouped rollups, the fused multi-source merge and column profiles."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.columns import nan_to_null


@dataclass(frozen=True)
class Measure:
    """One output column of a rollup.

    ``kind`` is 'mean' (plain mean of non-null values, null if none), 'sum0'
    (sum of non-null values, 0 when all are null) or 'value' (the input is
    already one value per key, taken as is).
    """

    output: str
    kind: str
    source: str


def _agg(m: Measure, col: Column) -> Column:
    if m.kind == "mean":
        return F.avg(col)
    if m.kind == "sum0":
        return F.coalesce(F.sum(col), F.lit(0.0))
    if m.kind == "value":
        return F.max(col)
    raise ValueError(f"unknown measure kind {m.kind}")


def keyed_rollup(df: DataFrame, keys: list, measures: list[Measure]) -> DataFrame:
    """Group by ``keys`` and compute every measure in one aggregate.

    NaN inputs count as null. Rows with a null key are dropped first: a missing
    key is not a group of its own.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    out = df.groupBy(*key_cols).agg(
        *[_agg(m, nan_to_null(F.col(m.source).cast("double"))).alias(m.output) for m in measures])
    key_names = out.columns[:len(keys)]
    return out.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key_names]))


@dataclass(frozen=True)
class SourcePart:
    """A source of the merged fact table: rows keyed like the result, its measures
    (sources named by the input columns, outputs by the final names) and a tag."""

    name: str
    frame: DataFrame
    measures: tuple


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _agg_sql(m: Measure, column: str) -> str:
    c = _quote(column)
    if m.kind == "mean":
        return f"avg({c})"
    if m.kind == "sum0":
        return f"coalesce(sum({c}), 0D)"
    if m.kind == "value":
        return f"max({c})"
    raise ValueError(f"unknown measure kind {m.kind}")


def merge_sources(parts: list[SourcePart], keys: list[str]) -> DataFrame:
    """Full outer merge of several per-key rollups in a single shuffle.

    Equivalent to rolling every source up by ``keys`` and full-outer joining the
    results, but written as one union and one grouped aggregate: each source's
    rows carry only its own measure columns, partial aggregation collapses them
    per map task, and a single exchange on ``keys`` finishes every source at
    once. A measure is null where its source has no row for the key; a 'sum0'
    measure is 0 (not null) where the source has the key but no values.

    The projections and aggregates are SQL expressions, so a merge of dozens of
    measures is planned with a handful of calls into the JVM.
    """
    frames = []
    for p in parts:
        frames.append(p.frame.selectExpr(
            *[_quote(k) for k in keys], f"true AS {_quote('_has_' + p.name)}",
            *[f"nanvl(CAST({_quote(m.source)} AS DOUBLE), CAST(NULL AS DOUBLE)) "
              f"AS {_quote(m.output)}" for m in p.measures]))
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    union = union.where(" AND ".join(f"{_quote(k)} IS NOT NULL" for k in keys))
    aggs = []
    for p in parts:
        present = f"max({_quote('_has_' + p.name)}) IS NOT NULL"
        for m in p.measures:
            agg = _agg_sql(m, m.output)
            if m.kind == "sum0":
                agg = f"CASE WHEN {present} THEN {agg} END"
            aggs.append(F.expr(f"{agg} AS {_quote(m.output)}"))
    return union.groupBy(*keys).agg(*aggs)


def null_profile(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and missing-cell count per column from one pass over ``df``.

    NaN counts as missing in floating-point columns. Returns the single result
    row as plain numbers (it has one value per column, never one per row).
    """
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.sum(F.when(missing, 1).otherwise(0)).alias(f"_n{i}"))
    row = df.agg(*exprs).first()
    return row["_rows"], {f.name: (row[f"_n{i}"] or 0) for i, f in enumerate(df.schema.fields)}


def null_profile_frame(df: DataFrame) -> DataFrame:
    """(column_name, position, row_count, null_count) for every column, one pass.

    Stays distributed: the single aggregate row is unpivoted by Spark itself.
    """
    fields = df.schema.fields
    exprs = [F.count(F.lit(1)).alias("row_count")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.sum(F.when(missing, 1).otherwise(0)).cast("bigint").alias(f"n{i}"))
    one = df.agg(*exprs)
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                               F.lit(i + 1).cast("bigint").alias("position"),
                               F.col(f"n{i}").alias("null_count"))
                      for i, f in enumerate(fields)])
    return (one.select("row_count", F.inline(cells))
               .select("column_name", "position", "row_count", "null_count"))

"""Reshaping: wide month columns to long rows, conditional pivots, suffixes."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# A month column of the wide value index: 'm_' followed by the month's last day.
MONTH_COLUMN = re.compile(r"^m_(\d{4})_(\d{2})_(\d{2})$")


def month_columns(df: DataFrame) -> list[tuple[str, dt.date]]:
    """The date-named month columns of a wide table, with their dates."""
    out = []
    for name in df.columns:
        m = MONTH_COLUMN.match(name)
        if m:
            out.append((name, dt.date(int(m[1]), int(m[2]), int(m[3]))))
    return out


def unpivot_months(df: DataFrame, ids: list[str], date_col: str = "month",
                   value_col: str = "value") -> DataFrame:
    """One row per input row and month column whose cell is neither null nor NaN.

    The column dates are known when the plan is built, so each month becomes a
    literal date in a single ``inline`` generator: no per-row date parsing and
    no shuffle. Id columns are kept even when null. The generator is written as
    one SQL expression, so a table with hundreds of month columns costs one
    call into the JVM to plan, not several per column.
    """
    months = month_columns(df)
    if not months:
        raise ValueError("no month columns named m_yyyy_mm_dd")
    cells = ", ".join(
        f"struct(DATE'{d.isoformat()}' AS {_quote(date_col)}, "
        f"{_nan_to_null_sql(c)} AS {_quote(value_col)})" for c, d in months)
    return (df.select(*ids, F.expr(f"inline(array({cells}))"))
              .where(F.col(value_col).isNotNull()))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(value) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _nan_to_null_sql(column: str) -> str:
    return f"nanvl(CAST({_quote(column)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def pivot_series(df: DataFrame, keys: list[str], series_col: str, value_col: str,
                 specs: list[tuple[str, str, str]], anchor: str | None = None) -> DataFrame:
    """One aggregate per series value, all in a single grouped pass.

    ``specs`` holds (series value, 'sum' or 'mean', output name). With
    ``anchor`` (an output name) only groups where that series has a value are
    kept, like a left join onto the anchor series' table.
    """
    aggs = []
    for series, kind, out in specs:
        v = F.when(F.col(series_col) == series, F.col(value_col))
        aggs.append((F.sum(v) if kind == "sum" else F.avg(v)).alias(out))
    out = df.groupBy(*keys).agg(*aggs)
    if anchor:
        out = out.where(F.col(anchor).isNotNull())
    return out


def wide_to_long(df: DataFrame, keys: list[str], columns: list[str],
                 label_cols: tuple[str, ...], labels: dict[str, tuple[str, ...]],
                 value_col: str = "value") -> DataFrame:
    """Stack ``columns`` into rows of (keys, labels..., value), skipping null cells.

    ``labels`` maps each column to the label values it gets (e.g. source and
    measure names), fixed when the plan is built.
    """
    cells = ", ".join(
        "struct(" + "".join(f"{_literal(v)} AS {_quote(n)}, "
                            for n, v in zip(label_cols, labels[c]))
        + f"{_nan_to_null_sql(c)} AS {_quote(value_col)})" for c in columns)
    return (df.select(*keys, F.expr(f"inline(array({cells}))"))
              .where(F.col(value_col).isNotNull()))

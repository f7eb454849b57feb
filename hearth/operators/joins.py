"""Re-keying rows through a crosswalk (a many-to-many relationship file read as
many-to-one by taking each source key's first row in file order)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.dedupe import first_by_order


def apply_crosswalk(df: DataFrame, mapping: DataFrame, key: str, src: str, dst: str,
                    order: str) -> DataFrame:
    """Add ``dst`` to every row of ``df`` from the first ``mapping`` row (smallest
    ``order``) whose ``src`` equals the row's ``key``.

    Rows whose key has no mapping, or whose first mapping has a null ``dst``,
    are dropped: the crosswalk never adds rows, since the reduced mapping has
    one row per key. The reduced mapping is a partial aggregate with one row per
    source key, which Spark broadcasts when it measures it small and otherwise
    joins by shuffle.
    """
    first = (first_by_order(mapping, src, order, [dst])
             .where(F.col(dst).isNotNull())
             .select(F.col(src).alias("_crosswalk_key"), F.col(dst).alias(dst)))
    return (df.join(first, df[key] == first["_crosswalk_key"], "inner")
              .drop("_crosswalk_key"))


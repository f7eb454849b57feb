"""Lookups joined to large tables: stored once, broadcast only under a checked size."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructField, StructType

from hearth.session import checkpoint_root


MAX_BROADCAST_BYTES = 64 << 20


def _value_bytes(field: StructField) -> Column:
    name = "`" + field.name.replace("`", "``") + "`"
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(name), F.lit(0)) + 8
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.octet_length(F.to_json(F.struct(name))) + 8
    return F.lit(8)


def stored_lookup(lookup: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """A lookup stored once (checkpointed to the session's shared checkpoint
    folder) and marked for broadcast only when its values, measured on the stored
    copy, take at most ``max_broadcast_bytes``; larger lookups are left to a
    shuffle join."""
    checkpoint_root(lookup.sparkSession)
    stored = lookup.checkpoint(eager=True)
    row = reduce(add, map(_value_bytes, stored.schema.fields))
    size = stored.agg(F.sum(row.cast("bigint"))).first()[0] or 0
    return F.broadcast(stored) if size <= max_broadcast_bytes else stored

"""Size-checked broadcast.

A side is broadcast only after its actual size has been measured and found
under a bound; otherwise it is left to a shuffle join, which adaptive query
execution may still turn into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default bound on the in-memory size of a broadcast side (bytes).
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

# Rough per-row and per-value overhead of Spark's unsafe row format (bytes).
_ROW_OVERHEAD = 16
_VALUE_BYTES = 8


def estimated_bytes(df: DataFrame) -> int:
    """Measured size of a DataFrame: text bytes plus fixed-width slots. One
    aggregation job whose result is a single number."""
    parts = [F.lit(_ROW_OVERHEAD)]
    for field in df.schema.fields:
        parts.append(F.lit(_VALUE_BYTES))
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
    size = parts[0]
    for p in parts[1:]:
        size = size + p
    total = df.agg(F.sum(size.cast("bigint")).alias("b")).first()["b"]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured size is at most ``max_bytes``,
    otherwise ``df`` unchanged (a shuffle join)."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df

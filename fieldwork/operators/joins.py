"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# A dimension table is shipped to every task up to this many rows and bytes, and shuffled beyond.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 << 20


def _bytes(value: Column, kind: DataType) -> Column:
    """About how many bytes a value takes in memory."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.octet_length(value)
    if isinstance(kind, StructType):
        return sum((_bytes(value[f.name], f.dataType) for f in kind), F.lit(0))
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, (StringType, BinaryType, StructType, ArrayType)):
        return F.aggregate(value, F.lit(0), lambda total, x: total + F.coalesce(_bytes(x, kind.elementType), F.lit(0)).cast("int"))
    return 8 * F.size(value) if isinstance(kind, ArrayType) else F.lit(8)


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and about ``max_bytes`` bytes; reads no more rows than that."""
    width = sum((F.coalesce(_bytes(df[f"`{f.name}`"], f.dataType), F.lit(0)).cast("long") for f in df.schema), F.lit(0))
    rows, size = df.select(width.alias("width")).limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum("width")).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it is small by ``is_small``, else ``df`` unchanged.

    Beyond the limits the join stays a shuffle join, which adaptive execution may still
    turn into a broadcast from the measured sizes, and whose skewed keys it splits.
    """
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def cached_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``sized_broadcast`` of ``df`` cached first, so the size check and the join compute it once.

    For small sides derived from a full pass over large data (class tables,
    vocabularies, per-label quotas), where counting them uncached would repeat the pass.
    """
    return sized_broadcast(df.persist(), max_rows)

"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest estimated size of a side that may be broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


# Bytes assumed per value of a type when estimating a side's size; strings and nested
# types get a generous fixed width (ids in these tables are 18 to 40 characters).
_FIXED_WIDTHS = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.FloatType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
}
_VARIABLE_WIDTH = 48


def estimated_row_bytes(df: DataFrame) -> int:
    """Rough bytes per row, from the widths of the column types plus row overhead."""
    return 16 + sum(
        _FIXED_WIDTHS.get(type(f.dataType), _VARIABLE_WIDTH) for f in df.schema.fields
    )


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is proven small.

    The small side is counted first (it is usually a short list such as a blocklist). When
    its estimated size is within ``max_bytes`` it is broadcast, so the big side is never
    shuffled and a hot key on the big side costs nothing. Otherwise the join is a plain
    shuffle join, where adaptive execution splits skewed partitions.
    """
    rows = small.count()
    if rows * estimated_row_bytes(small) <= max_bytes:
        small = F.broadcast(small)
    joined = big.join(small, on, how)
    if how.replace("_", "").lower() in ("leftsemi", "leftanti", "semi", "anti"):
        # A join on column names moves the keys first; a filtering join keeps the
        # big side's own column order.
        joined = joined.select(*big.columns)
    return joined

"""Global positions in a sorted order, computed without a single-task window.

A ``row_number()`` over an unpartitioned window moves every row to one task. Here rows are
range-partitioned on the order, each partition is sorted and numbered locally, and each
partition's offset comes from the row counts of the partitions before it (a table with
one row per partition, so its broadcast is bounded by the partition count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from melodex.plans.joins import join_small
from melodex.plans.storage import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row when ``df`` is sorted by ``order``.

    ``order`` should be a total order (break ties with a key); rows that tie get distinct
    positions in an unspecified order. Positions are 1..N without gaps. The numbered rows
    are checkpointed so that both uses of them (partition sizes and positions) see the
    same partitioning, also after a lost executor.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(
        numbered.withColumn("_part", F.shiftrightunsigned("_mid", _LOCAL_BITS)).withColumn(
            "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
        )
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_mid", "_part", "_local", "_offset")
    )


def running_totals(df: DataFrame, order: Sequence[Column], totals: dict[str, str]) -> DataFrame:
    """Add for each ``{new column: value column}`` the sum over all rows before this one in the sort order.

    ``order`` should have few ties; they are summed in an unspecified order.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_part").agg(*[F.sum(value).alias(out) for out, value in totals.items()])
    offsets = sums.select(
        "_part", *[F.coalesce(F.sum(out).over(earlier), F.lit(0)).alias(f"_before {out}") for out in totals]
    )
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    added = {
        out: F.col(f"_before {out}") + F.coalesce(F.sum(value).over(within), F.lit(0)) for out, value in totals.items()
    }
    # One row of offsets for each partition.
    joined = placed.join(F.broadcast(offsets), "_part").withColumns(added)
    return joined.drop("_part", *[f"_before {out}" for out in totals])


def running_total(df: DataFrame, order: Sequence[Column], value: str, out: str) -> DataFrame:
    """``running_totals`` of one column."""
    return running_totals(df, order, {out: value})


def positions_within_groups(
    df: DataFrame, group: str, order: Sequence[Column], out: str = "idx"
) -> DataFrame:
    """Add ``out``, the 0-based position of each row within its ``group`` under ``order``,
    and ``group_size``.

    One global numbering over (group, order) is taken and each group's first position is
    subtracted, so even a group holding most rows is numbered across many tasks. The
    table of group starts has one row per group and is broadcast only when it is small.
    """
    ordered = global_positions(df, [F.col(group), *order], out="_pos")
    starts = ordered.groupBy(group).agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("group_size")
    )
    return join_small(ordered, starts, group).select(
        *df.columns, (F.col("_pos") - F.col("_start")).alias(out), "group_size"
    )

"""Approximate, bounded-memory statistics of interaction tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from melodex.operators.activity import ITEM, QUARTILES, USER, kind_totals


def approx_distinct_counts(
    stages: Sequence[tuple[str, DataFrame]], rsd: float = 0.01
) -> DataFrame:
    """Per named stage: HyperLogLog++ estimates of distinct users and songs (relative
    standard deviation ``rsd``); each sketch has a fixed size whatever the data."""
    out = None
    for name, df in stages:
        part = df.agg(
            F.approx_count_distinct(USER, rsd).cast("double").alias("n_users"),
            F.approx_count_distinct(ITEM, rsd).cast("double").alias("n_songs"),
        ).select(F.lit(name).alias("stage"), "n_users", "n_songs")
        out = part if out is None else out.unionByName(part)
    return out


def approx_activity_quantiles(
    interactions: DataFrame, qs: Sequence[float] = QUARTILES, accuracy: int = 10000
) -> DataFrame:
    """(kind, q, value, n): Greenwald-Khanna quantiles of per-user and per-song totals;
    ``value`` is an actual total whose rank is within n/accuracy of q*n."""
    arr = F.array(*[F.lit(float(q)) for q in qs])
    agg = kind_totals(interactions).groupBy("kind").agg(
        F.percentile_approx("total_plays", arr, accuracy).alias("_v"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        "kind", F.inline(F.arrays_zip(arr.alias("q"), F.col("_v").alias("value"))), "n"
    ).select("kind", "q", F.col("value").cast("long").alias("value"), "n")


def _misra_gries(key: str, k: int):
    """Per-partition Misra-Gries summary with at most k counters.

    Each Arrow batch is counted with pandas, added to the counters, and when more than k
    keys remain every counter is lowered by the (k+1)-th largest count (dropping those at
    or below zero). A key's counter underestimates its true count by at most n/(k+1)
    for n rows in the partition. The partition's row count is emitted with a null key.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = batch[key].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        keys = list(counters.index) + [None]
        values = list(counters.astype("int64").values) + [rows]
        yield pd.DataFrame({key: keys, "count": values})

    return summarise


def heavy_hitters(
    df: DataFrame, key: str, report_share: float = 0.01, floor_share: float = 0.005
) -> DataFrame:
    """Keys holding at least ``report_share`` of the rows, with estimated row counts.

    One pass of mergeable Misra-Gries summaries (k counters per partition, with k chosen
    so the total underestimate is at most (floor_share/2) of all rows), then the
    summaries are summed per key. A key is reported when its estimate reaches
    report_share minus that error, so every key at or above report_share is reported,
    none below floor_share is, and each estimate is within floor_share/2 of the truth.
    """
    k = int(2.0 / floor_share) + 1
    summaries = df.select(key).mapInPandas(_misra_gries(key, k), f"{key} string, count long")
    merged = summaries.groupBy(key).agg(F.sum("count").alias("est_rows"))
    # The merged summaries hold at most k keys per input partition, so a window over
    # all of them stays small.
    n = F.max(F.when(F.col(key).isNull(), F.col("est_rows"))).over(Window.partitionBy())
    cut = F.lit(report_share - floor_share / 2.0) * n
    return (
        merged.withColumn("_cut", cut)
        .where(F.col(key).isNotNull() & (F.col("est_rows") >= F.col("_cut")))
        .select(key, F.col("est_rows").cast("long").alias("est_rows"))
    )

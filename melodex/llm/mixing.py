"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key whose rate is its quality weight, so that good
documents tend to come first (Efraimidis and Spirakis). A source whose target is more than
its size is first taken whole, as often as it fits; what remains of the target is filled with
its documents in key order. Where that order ends is found from word totals of key ranges
and one exact look into the range that holds the end, so a source of any size takes no
more than about the square root of the number of documents in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from melodex.llm import text as tx
from melodex.llm.quality_rules import SYMBOLS
from melodex.plans.joins import join_small
from melodex.plans.storage import cut_lineage

#: Quality weights run from 1 to this; a document with the highest is picked this much sooner.
MAX_WEIGHT = 8.0


def add_sizes(documents: DataFrame) -> DataFrame:
    """``documents`` with ``_size`` (words) and ``_weight`` (falls with the share of odd symbols)."""
    schema = documents.select("*").schema.add("_size", "long").add("_weight", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [np.zeros(0, np.int64)], [np.zeros(0)]
            for part in tx.slices(batch.column("text")):
                words = tx.find_words(part).counts
                odd = part.per_text(SYMBOLS[part.data]) / np.maximum(words, 1)
                sizes.append(words)
                weights.append(1 + (MAX_WEIGHT - 1) * np.clip(1 - 2 * odd, 0, 1))
            own = [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(weights))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *own], names=schema.names)

    return documents.mapInArrow(run, schema)


def _keyed(documents: DataFrame, key: str, source: str, seed: int) -> DataFrame:
    """Adds the source's group, the document's words and its exponential key."""
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), "text"), 11)
    uniform = (drawn + F.lit(0.5)) / F.lit(float(1 << 53))
    group = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    return (
        add_sizes(documents)
        .withColumn("_group", group)
        .withColumn("_key", -F.log(uniform) / F.col("_weight"))
        .drop("_weight")
    )


def share_targets(sources: DataFrame, weights: Sequence[int], max_epochs: int) -> DataFrame:
    """Adds each source's ``target`` in words; ``sources`` has ``_group`` and ``source_size``.

    Sources in code point order (null last) weigh ``weights``, repeating, and share all
    words; a target stops at ``max_epochs`` times its source's size and the rest is shared by
    the others. The share per unit of weight is the largest of those that fit when the
    sources that fill up soonest are taken as full. One row per source goes through one task.
    """
    names = Window.orderBy(F.col("_group") == "", "_group")
    place = F.pmod(F.row_number().over(names) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    everything = Window.partitionBy()
    soonest = Window.orderBy(F.col("_cap") / F.col("_share"), "_group")
    before, onwards = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    return (
        sources.withColumn("_share", weight)
        .withColumn("_cap", max_epochs * F.col("source_size"))
        .withColumn("_level", rest / F.sum("_share").over(onwards))
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(F.col("_cap").cast("double"), F.col("_level") * F.col("_share")))
        .drop("_share", "_cap", "_level")
    )


def plan_mix(keyed: DataFrame, weights: Sequence[int], max_epochs: int) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``_epochs`` and ``_last``, the last key taken after them.

    ``keyed`` is a stored table of ``_group``, ``_size`` and ``_key``.
    """
    ranges = math.isqrt(keyed.count()) + 1
    place = F.floor((1 - F.exp(-F.col("_key"))) * ranges)
    keyed = keyed.withColumn("_range", place)
    totals = keyed.groupBy("_group", "_range").agg(F.sum("_size").alias("_words"))
    sources = totals.groupBy("_group").agg(F.sum("_words").alias("source_size"))
    size = F.greatest("source_size", F.lit(1))
    # A target that is a whole number of sizes may miss it by a rounding error.
    epochs = F.floor(F.col("target") / size + 1e-9)
    plan = (
        share_targets(sources, weights, max_epochs)
        .withColumn("_epochs", epochs.cast("int"))
        .withColumn("_budget", F.greatest(F.col("target") - F.col("_epochs") * F.col("source_size"), F.lit(0.0)))
    )
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        totals.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
        .join(plan.select("_group", "_budget"), "_group")
        .where((F.col("_before") <= F.col("_budget")) & (F.col("_before") + F.col("_words") > F.col("_budget")))
        .select("_group", "_range", "_before", "_budget")
    )
    within = Window.partitionBy("_group", "_range").orderBy("_key", "_size")
    earlier = F.col("_before") + F.sum("_size").over(within) - F.col("_size")
    last = (
        join_small(keyed, ends, ["_group", "_range"])
        .withColumn("_fits", earlier + F.col("_size") / 2 <= F.col("_budget"))
        .groupBy("_group", "_range")
        .agg(F.max(F.when(F.col("_fits"), F.col("_key"))).alias("_last"))
    )
    start = -F.log(1 - F.col("_range") / F.lit(float(ranges)))
    last = last.select("_group", F.coalesce("_last", start).alias("_last"))
    return plan.join(last, "_group", "left").select("_group", "source_size", "target", "_epochs", "_last")


def _copies() -> Column:
    return F.col("_epochs") + F.coalesce((F.col("_key") <= F.col("_last")).cast("int"), F.lit(0))


def mix(
    documents: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    weights: Sequence[int] = (1, 2, 3),
    max_epochs: int = 3,
    seed: int = 1,
) -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target`` (words) and ``copies``.

    ``copies`` is how often the mix takes the document whole, 0 to ``max_epochs``. A source's
    taken words miss its target by half a document at most. Keys are hashes, so reruns agree,
    and rows that are equal in id and text are taken together. A null or empty text has no
    words. Texts stay in their tasks and are read twice.
    """
    names = [c for c in documents.columns if c not in ("size", "source_size", "target", "copies")]
    # Columns go by their places meanwhile, so their names can't clash.
    own = {c: f"c{i}" if c != "text" else "text" for i, c in enumerate(names)}
    rows = documents.select([F.col(f"`{c}`").alias(own[c]) for c in names])
    slim = _keyed(rows.select(own[key], own[source], "text"), own[key], own[source], seed)
    plan = plan_mix(cut_lineage(slim.select("_group", "_size", "_key")), weights, max_epochs)
    mixed = join_small(_keyed(rows, own[key], own[source], seed), cut_lineage(plan), "_group")
    return mixed.select(
        *[F.col(own[c]).alias(c) for c in names],
        F.col("_size").alias("size"),
        "source_size",
        "target",
        _copies().alias("copies"),
    )

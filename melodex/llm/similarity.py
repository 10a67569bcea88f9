"""Groups of texts whose sets of word shingles are alike, from banded signatures.

Texts with equal bands are candidates. In each bucket all are first compared with one of
them, its centre. That links most of a group of copies, and it tells of the others which of
them can still have a link: let D(x) be the shingles in which x differs from the centre. Then
x and y differ in |D(x)| + |D(y)| - 2 |D(x) & D(y)| shingles, and no shingle that y alone has
added is in D(x). So each text has a lowest ``need`` and a highest ``gain``, and x and y can
only be alike if the gain of each reaches the need of the other. Texts whose edits are their
own fail that, however many there are. Only texts that pass are paired, so a group
of thousands of copies costs about as many comparisons as it has members, and no link is
missed. Every link is confirmed on the whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.llm import text as tx
from melodex.operators.components import components
from melodex.plans.joins import join_small
from melodex.plans.storage import cut_lineage

#: A text with many partners is compared in up to this many tasks.
CHUNKS = 64


def added(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """What ``other`` has and ``one`` has not; both ascend, and ``one`` is not empty."""
    return other[one[np.minimum(np.searchsorted(one, other), len(one) - 1)] != other]


def shingle_sets(texts: DataFrame, width: int, lower: bool) -> DataFrame:
    """``id`` and the text's distinct shingle hashes, ascending, as ``shingles`` (binary)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for part in tx.slices(batch.column("text")):
                text, codes = tx.shingle_sets(part.lower() if lower else part, width)
                at = tx.bounds(text, part.size)
                sets += [codes[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"]
            )

    return texts.select("id", "text").mapInArrow(run, "id long, shingles binary")


def compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each pair (``a``, ``b``) with ``linked``, the ``size`` of b, its ``need`` and ``gain``, and ``new``.

    ``new`` are 32-bit hashes of what b adds to a. Partners are sorted behind the set of their
    ``a``, which is sent once to each task that compares it, and streamed past it.
    """
    schema = "a long, b long, linked boolean, size long, need long, gain long, new array<int>"
    names = ["a", "b", "linked", "size", "need", "gain", "new"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for a, b, shingles in zip(*(batch.column(c) for c in ("a", "b", "shingles"))):
                own = np.frombuffer(shingles.as_buffer(), np.uint64)
                if b.as_py() is None:
                    held = own
                    continue
                fresh = added(held, own)
                shared = len(own) - len(fresh)
                union = len(held) + len(fresh)
                apart = (100 + percent) * (union - shared)
                slack = (100 - percent) * len(own)
                new = (fresh >> np.uint64(32)).astype(np.uint32).view(np.int32)
                linked = 100 * shared >= percent * union
                rows.append((a.as_py(), b.as_py(), linked, len(own), apart - slack, apart + slack, new))
            types = [pa.int64(), pa.int64(), pa.bool_(), *[pa.int64()] * 3, pa.list_(pa.int32())]
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)

    chunk = F.pmod(F.xxhash64("b"), F.lit(CHUNKS)).alias("chunk")
    partners = pairs.select("a", chunk, "b").join(sets.withColumnRenamed("id", "b"), "b")
    centres = pairs.select("a", chunk).distinct().join(sets.withColumnRenamed("id", "a"), "a")
    rows = centres.select("a", "chunk", F.lit(None).cast("long").alias("b"), "shingles").union(
        partners.select("a", "chunk", "b", "shingles")
    )
    return rows.repartition("a", "chunk").sortWithinPartitions("a", "chunk", "b").mapInArrow(run, schema)


def _most_central(members: DataFrame) -> DataFrame:
    """Per ``bucket`` the text ``a`` that meets most texts in all its buckets.

    Edited copies differ less from their original than from each other, so this links most
    of a group at once.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    counted = members.select("bucket", "id").join(sizes, "bucket")
    met = counted.groupBy("id").agg(F.sum("n").alias("met"))
    best = F.max_by("id", F.struct("met", -F.col("id")))
    return counted.join(met, "id").groupBy("bucket").agg(best.alias("a"))


def _smallest(members: DataFrame) -> DataFrame:
    """Per ``bucket`` the text ``a`` with the fewest shingles.

    Texts that have little but a common passage in common with it add most of their shingles.
    """
    return members.groupBy("bucket").agg(F.min_by("id", F.struct("size", "id")).alias("a"))


def _still_open(members: DataFrame, compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The members (``bucket``, ``a``, ``id``) that may have a link to another group of their bucket.

    Adds ``component``, ``size``, ``need`` and ``gain``. At least one end of such a link is outside the
    centre's group.
    """
    shingle = F.explode("new").alias("shingle")
    owners = compared.select("a", "b", shingle).groupBy("a", "shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("b").alias("b")
    )
    alone = owners.where("n = 1").groupBy("a", "b").agg(F.count(F.lit(1)).alias("alone"))
    gain = F.col("gain") - 2 * (100 + percent) * F.coalesce("alone", F.lit(0))
    judged = compared.join(alone, ["a", "b"], "left").select("a", F.col("b").alias("id"), "size", "need", gain.alias("gain"))
    centre_group = groups.select(F.col("id").alias("a"), F.col("component").alias("inner"))
    rows = (
        members.select("bucket", "a", "id")
        .join(judged, ["a", "id"])
        .join(groups, "id", "left")
        .join(centre_group, "a", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .withColumn("outside", F.col("component") != F.coalesce("inner", "a"))
    )
    limits = rows.groupBy("bucket").agg(
        F.min("need").alias("least"),
        F.max("gain").alias("most"),
        F.min(F.when(F.col("outside"), F.col("need"))).alias("least_outside"),
        F.max(F.when(F.col("outside"), F.col("gain"))).alias("most_outside"),
    )
    least = F.when(F.col("outside"), F.col("least")).otherwise(F.col("least_outside"))
    most = F.when(F.col("outside"), F.col("most")).otherwise(F.col("most_outside"))
    kept = rows.join(limits, "bucket").where((F.col("gain") >= least) & (F.col("need") <= most))
    return kept.select("bucket", "a", "id", "component", "size", "need", "gain")


def _other_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups whose sizes, needs and gains allow a link.

    Texts that share a bucket share its centre. Near texts share many buckets but few centres,
    so pairing by centre meets a pair less often.
    Sizes fall into classes so wide that alike texts are in the same or in neighbouring ones.
    """
    level = F.floor(F.log("size") / math.log(100 / percent) + 1e-9) if percent < 100 else F.col("size")
    rows = members.withColumnRenamed("a", "centre").drop("bucket").distinct().withColumn("level", level.cast("long"))
    one = rows.select("centre", "level", *(F.col(c).alias(f"{c}_a") for c in ("id", "component", "size", "need", "gain")))
    other = rows.withColumn("own", F.col("level")).withColumn("level", F.explode(F.array("own", F.col("own") - 1)))
    fits = (
        (F.col("component_a") != F.col("component"))
        & ((F.col("own") != F.col("level")) | (F.col("id_a") < F.col("id")))
        & (F.col("gain_a") >= F.col("need"))
        & (F.col("gain") >= F.col("need_a"))
        & (100 * F.least("size_a", "size") >= percent * F.greatest("size_a", "size"))
    )
    pairs = one.join(other, ["centre", "level"]).where(fits)
    return pairs.select(F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b")).distinct()


def near_groups(signed: DataFrame, texts: DataFrame, percent: int, width: int, lower: bool) -> DataFrame:
    """``id`` and ``component`` of every text that has a link to another.

    ``signed`` has ``id`` and ``bands`` (array of long, in band order), ``texts`` has ``id`` and
    ``text``; ids are unique in both.
    """
    banded = signed.select("id", F.posexplode("bands").alias("band", "value"))
    buckets = banded.select("id", F.xxhash64("band", "value").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = cut_lineage(buckets.join(shared.select("bucket"), "bucket"))
    wanted = members.select("id").distinct()
    sets = cut_lineage(shingle_sets(join_small(texts, wanted, "id"), width, lower))
    links = None
    for centres in (_most_central, _smallest, _most_central):
        members = cut_lineage(members.select("bucket", "id").join(centres(members), "bucket"))
        pairs = members.where("a != id").select("a", F.col("id").alias("b")).distinct()
        compared = cut_lineage(compare(pairs, sets, percent))
        found = compared.where("linked").select("a", "b")
        links = found if links is None else links.union(found)
        groups = components(links)
        members = cut_lineage(_still_open(members, compared, groups, percent))
    last = cut_lineage(compare(_other_pairs(members, percent), sets, percent).where("linked").select("a", "b"))
    return components(links.union(last))

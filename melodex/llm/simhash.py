"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints that differ in at most ``DISTANCE`` bits agree in one of ``DISTANCE + 1`` blocks of
their bits, so they meet in a bucket: the fingerprints with the same bits under a mask. A
bucket with too many fingerprints is dealt out again by blocks of its other bits, which ends
with buckets that are small because few bits are left. In each bucket the fingerprints are in
Gray order, where neighbours share most bits, under a hierarchy of nodes: a node keeps the
bits that all below it share and its parent's do not. A search adds up the differences on its
way down and leaves a whole group when there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from melodex.operators.components import components
from melodex.plans.joins import join_small
from melodex.plans.storage import cut_lineage

WIDTH = 3
SEED = 42
DISTANCE = 2
ALL_BITS = (1 << 64) - 1
#: Fingerprints that one bucket may hold. So many fit under a mask that leaves ten bits free.
BUCKET_SIZE = 1 << 10
FAN_OUT = 8
#: Fingerprints that are searched for at a time.
SEARCHED = 1 << 10


def fingerprint(text: bytes, width: int = WIDTH) -> int:
    """The SimHash of a UTF-8 text over its runs of ``width`` words, repeats included.

    A-Z are lower-cased. A bit is set when it is set in over half of the runs' XXH64 hashes. A
    text with fewer words is one run; one without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [*accumulate(len(word) + 1 for word in words)]
    runs = zip([0, *ends], ends[width - 1 :] or ends[-1:])
    hashes = np.array([xxh64_intdigest(joined[a : b - 1], SEED) for a, b in runs], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def sign(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document ``key`` and its fingerprint as the signed long ``bits``; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.array([fingerprint(t.as_py() or b"") for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=schema.names)

    schema = documents.select(F.col(key)).schema.add("bits", "long")
    return documents.select(F.col(key), "text").mapInArrow(run, schema)


class GrayIndex:
    """The hierarchy over buckets of fingerprints, each in Gray order.

    ``starts`` are the places where buckets begin. A level has for each node the ``first`` node
    below it, the ``last`` fingerprint below it, and ``ones`` and ``shared``: the bits set in all
    fingerprints below, and those alike in all.
    """

    def __init__(self, prints: np.ndarray, starts: np.ndarray):
        self.prints = prints
        self.bucket = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(prints)))
        places = np.arange(len(prints) + 1)
        self.levels = [(places, places[:-1], prints, np.full(len(prints), ALL_BITS, dtype=np.uint64))]
        ones, some, last = prints, prints, places[:-1]
        sizes = np.diff(starts, append=len(prints))
        while sizes.max(initial=0) > 1 or len(self.levels) == 1:
            groups = -(-sizes // FAN_OUT)
            within = np.arange(groups.sum()) - np.repeat(np.cumsum(groups) - groups, groups)
            first = np.repeat(np.cumsum(sizes) - sizes, groups) + within * FAN_OUT
            ones, some = np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(some, first)
            first = np.append(first, sizes.sum())
            last = last[first[1:] - 1]
            self.levels.append((first, last, ones, ~(ones ^ some)))
            sizes = groups

    def near(self, searched: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places: of ``searched`` and a later one of its bucket, at most ``distance`` bits apart."""
        *lower, (_, _, ones, shared) = self.levels
        one, node = searched, self.bucket[searched]
        apart = np.bitwise_count((self.prints[one] ^ ones[node]) & shared[node]).astype(np.int64)
        for level in range(len(lower), 0, -1):
            first, known = self.levels[level][0], self.levels[level][3]
            _, last, ones, shared = self.levels[level - 1]
            n = first[node + 1] - first[node]
            parent = np.repeat(np.arange(len(node)), n)
            below = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[node][parent]
            one, fresh = one[parent], shared[below] & ~known[node][parent]
            apart = apart[parent] + np.bitwise_count((self.prints[one] ^ ones[below]) & fresh)
            kept = (apart <= distance) & (last[below] > one)
            one, node, apart = one[kept], below[kept], apart[kept]
        return one, node


def lowest_linked(index: GrayIndex, distance: int) -> np.ndarray:
    """For each place the lowest one that links within its bucket lead to."""
    low = np.arange(len(index.prints))
    for at in range(0, len(low), SEARCHED):
        one, other = index.near(np.arange(at, min(at + SEARCHED, len(low))), distance)
        while (low[one] != low[other]).any():
            one, other = np.minimum(low[one], low[other]), np.maximum(low[one], low[other])
            np.minimum.at(low, other, one)
            while (low[low] != low).any():
                low = low[low]
    return low


def blocks(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` blocks of the bits outside it added in turn."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    return [mask | sum(free[i * len(free) // parts : (i + 1) * len(free) // parts]) for i in range(parts)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def gray_rank(bits: Column) -> Column:
    """The place of a 64-bit pattern in the Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def dealt(prints: DataFrame, distance: int) -> DataFrame:
    """Buckets of ``BUCKET_SIZE`` or fewer ``bits`` where all that are near meet: ``mask``, ``shared``, ``bits``.

    ``shared`` are the bits under the mask with that number.
    """
    parts, masks, done, base = distance + 1, [0], None, 0
    rows = prints.select("bits", F.lit(0).alias("mask"))
    while True:
        masks = [m for mask in masks for m in blocks(mask, parts)]
        chosen = F.element_at(F.array(*[F.lit(_signed(m)) for m in masks]), F.col("mask") + 1)
        below = F.sequence(F.col("mask") * parts, F.col("mask") * parts + parts - 1)
        rows = rows.select("bits", F.explode(below).alias("mask")).withColumn("shared", F.col("bits").bitwiseAND(chosen))
        sizes = rows.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("n"))
        full = cut_lineage(sizes.where(F.col("n") > BUCKET_SIZE).select("mask", "shared"))
        kept = join_small(rows, full, ["mask", "shared"], "left_anti").withColumn("mask", F.col("mask") + base)
        done = kept if done is None else done.union(kept)
        if full.isEmpty():
            return done
        rows = join_small(rows, full, ["mask", "shared"], "left_semi")
        base += len(masks)


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``bits`` at most ``distance`` apart; fewer than members of each bucket."""

    def linked(rows: pa.Table) -> pa.RecordBatch:
        bits = rows["bits"].to_numpy().view(np.uint64)
        mask, shared = rows["mask"].to_numpy(), rows["shared"].to_numpy()
        fresh = np.ones(len(bits), dtype=bool)
        fresh[1:] = (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])
        alone = fresh & np.append(fresh[1:], True)
        bits, fresh = bits[~alone], fresh[~alone]
        low = lowest_linked(GrayIndex(bits, np.flatnonzero(fresh)), distance) if len(bits) else np.zeros(0, np.int64)
        tied = np.flatnonzero(low != np.arange(len(low)))
        ends = [pa.array(bits[at].view(np.int64)) for at in (low[tied], tied)]
        return pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            # The last bucket may go on in the next batch.
            mask, shared = rows["mask"].to_numpy(), rows["shared"].to_numpy()
            others = np.flatnonzero((mask != mask[-1:]) | (shared != shared[-1:]))
            whole = int(others[-1]) + 1 if len(others) else 0
            if whole:
                yield linked(rows.slice(0, whole))
            held = rows.slice(whole)
        if held is not None:
            yield linked(held)

    buckets = dealt(prints, distance).repartition("mask", "shared")
    ordered = buckets.sortWithinPartitions("mask", "shared", gray_rank(F.col("bits")))
    return ordered.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, key: str = "doc_id", distance: int = DISTANCE) -> DataFrame:
    """Per document ``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the lowest key that links lead to. Texts without words have the
    fingerprint 0 and are linked like others. Repeated rows stay, rows that share a key are
    linked by their own texts, and ``component_id`` is null where no linked row has a key.
    """
    signed = cut_lineage(sign(documents, key))
    prints = cut_lineage(signed.groupBy("bits").agg(F.min(key).alias("lowest")))
    groups = cut_lineage(components(links(prints, distance)).withColumnRenamed("id", "bits"))
    lowest = groups.join(prints, "bits").groupBy("component").agg(F.min("lowest").alias("linked"))
    linked = join_small(groups, cut_lineage(lowest), "component").select("bits", "linked", F.lit(True).alias("_tied"))
    found = prints.join(linked, "bits", "left").select(
        "bits", F.when(F.col("_tied"), F.col("linked")).otherwise(F.col("lowest")).alias("component_id")
    )
    digits = F.lpad(F.lower(F.hex("bits")), 16, "0")
    return signed.join(found, "bits").select(key, digits.alias("fingerprint"), "component_id")

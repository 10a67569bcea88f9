"""Draw the documents whose wording is most like a target corpus.

Runs of one to three words fall into hashed buckets. A bucket's gain is how much more often
the target corpus uses it than the documents do, on a logarithmic scale, and a document's
weight is the sum of its gains. Adding Gumbel noise to the weights and taking the highest
scores draws documents without replacement, each in proportion to its importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodex.llm import text as tx
from melodex.plans.joins import join_small
from melodex.plans.ordering import global_positions
from melodex.plans.storage import cut_lineage

BUCKETS = 10_000
LONGEST_RUN = 3
#: What lies between words: all ASCII characters but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text handled at a time; within them every distinct run of words is hashed once.
SLICE_BYTES = 1 << 22


def word_runs(part: tx.Slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of all single words, then of all runs of two, then of three words.

    Texts are places in the slice and ascend. A bucket is the CRC-32 of the run, its words
    joined by one space, modulo ``BUCKETS``.
    """
    # Arrow's own ascii_lower misreads texts that don't begin at the start of their buffer.
    lowered = pa.LargeStringArray.from_buffers(part.size, pa.py_buffer(part.offsets), pa.py_buffer(part.lower().data))
    split = pc.split_pattern_regex(lowered, pattern=BETWEEN_WORDS)
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    full = pc.greater(pc.binary_length(words), 0)
    coded, text = words.filter(full).dictionary_encode(), text.filter(full).to_numpy()
    known, at = coded.dictionary.cast(pa.large_binary()).to_pylist(), coded.indices.to_numpy().astype(np.int64)
    place, sums = at, [crc32(word) for word in known]
    for width in range(1, LONGEST_RUN + 1):
        if width > 1:
            # A run is a shorter one and the word after it; each distinct pair is hashed once.
            pairs = pa.array(place[:-1] * len(known) + at[width - 1 :]).dictionary_encode()
            place = pairs.indices.to_numpy().astype(np.int64)
            shorter, last = np.divmod(pairs.dictionary.to_numpy(), max(len(known), 1))
            spaced = [crc32(b" ", s) for s in sums]
            sums = [crc32(known[w], spaced[s]) for s, w in zip(shorter.tolist(), last.tolist())]
        inside = text[width - 1 :] == text[: max(len(text) - width + 1, 0)]
        buckets = np.array(sums, dtype=np.int64) % BUCKETS
        yield text[width - 1 :][inside], buckets[place[inside]]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of the column ``text`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in tx.slices(batch.column("text"), SLICE_BYTES):
                for _, buckets in word_runs(part):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    found = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in found.collect():
        counts[row.bucket] = row.n
    return counts


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the logarithm of its share in ``target`` over that in ``own``, rounded down.

    Every bucket counts once more than it occurs, so that none has a share of zero.
    """
    all_own, all_target = float(own.sum() + BUCKETS), float(target.sum() + BUCKETS)
    pairs = zip(own.tolist(), target.tolist())
    ratios = [(t + 1.0) * all_own / ((s + 1.0) * all_target) for s, t in pairs]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def weigh(documents: DataFrame, gain: np.ndarray, key: str = "doc_id") -> DataFrame:
    """Per document ``key``, ``n_words``, ``n_features`` (its word runs) and ``weight``, the sum of their gains."""
    schema = documents.select(F.col(key)).schema
    for name in ("n_words", "n_features", "weight"):
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch.column("text"), SLICE_BYTES):
                sums = np.zeros((3, part.size), dtype=np.int64)
                for width, (text, buckets) in enumerate(word_runs(part)):
                    at = tx.bounds(text, part.size)
                    total = np.concatenate([[0], np.cumsum(gain[buckets])])
                    if not width:
                        sums[0] = np.diff(at)
                    sums[1] += np.diff(at)
                    sums[2] += np.diff(total[at])
                keys = batch.column(0).slice(part.first, part.size)
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, sums)], names=schema.names)

    return documents.select(F.col(key), "text").mapInArrow(run, schema)


def gumbel_noise(key: str, seed: int) -> Column:
    """1000 times a Gumbel variate, rounded down, from a hash of the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(drawn)))


def rank(
    documents: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Per document ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and its ``rank`` in the draw.

    ``percent`` of the documents with ``min_words`` words or more are drawn, highest score
    first and ties by the lowest key; all others have a null rank. Word counts come from all of
    ``documents`` and of ``target`` (``text``). A null or empty text has the weight 0. Repeated
    rows are documents of their own; a row without a key is drawn after its ties.
    """
    gain = gains(bucket_counts(documents), bucket_counts(target))
    weighed = cut_lineage(weigh(documents, gain, key).withColumn("score", F.col("weight") + gumbel_noise(key, seed)))
    eligible = F.col("n_words") >= min_words
    drawn = weighed.where(eligible).count() * percent // 100
    order = [eligible.desc(), F.col("score").desc(), F.col(key).asc_nulls_last()]
    placed = global_positions(weighed, order, out="_place")
    return placed.withColumn("rank", F.when(F.col("_place") <= drawn, F.col("_place"))).drop("_place")


def draw(documents: DataFrame, target: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The drawn rows of ``documents`` with all their columns; ``options`` are those of ``rank``.

    Rows that share a key are drawn together.
    """
    chosen = rank(documents, target, key, **options).where("rank IS NOT NULL").select(key).distinct()
    return join_small(documents, cut_lineage(chosen), key, "left_semi")

"""Near-duplicate documents by min-max hashing of their word shingles.

Each permutation of the shingle hashes gives two values of a text's signature, the lowest
and the highest, so half the permutations give a signature of the same length with less
variance. Two permutations make a band. Texts with equal shingle sets are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.llm import text as tx
from melodex.llm.similarity import near_groups
from melodex.plans.storage import cut_lineage

#: Bands of four values. Two texts with a similarity of 0.8 share none with a chance of
#: (1 - 0.8 ** 4) ** 28, less than one in two million.
BANDS = 28
_FACTORS = tx.random_odds(101, 2 * BANDS)
_WEIGHTS = tx.random_odds(102, 4)


def min_max_bands(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of ``BANDS`` hashes per text, from its entries ``codes[start:next start]``."""
    bands = np.zeros((len(starts), BANDS), dtype=np.uint64)
    for i, factor in enumerate(_FACTORS):
        permuted = codes * factor
        lowest, highest = np.minimum.reduceat(permuted, starts), np.maximum.reduceat(permuted, starts)
        bands[:, i // 2] += tx.mix(lowest) * _WEIGHTS[i % 2 * 2] + tx.mix(highest) * _WEIGHTS[i % 2 * 2 + 1]
    return bands


def sign(documents: DataFrame, width: int, lower: bool) -> DataFrame:
    """``id``, ``n_shingles``, a 128-bit hash of the shingle set (``set_a``, ``set_b``) and its ``bands``.

    A text without words has no shingles, and null for the hash and the bands.
    """
    schema = "id long, n_shingles long, set_a long, set_b long, bands array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch.column("text")):
                text, codes = tx.shingle_sets(part.lower() if lower else part, width)
                at = tx.bounds(text, part.size)
                counts = np.diff(at)
                full = counts > 0
                n, starts = int(full.sum()), at[:-1][full]
                sums = np.zeros((2, n), dtype=np.uint64)
                bands = np.zeros((0, BANDS), dtype=np.uint64)
                if n:
                    sums[0] = np.add.reduceat(tx.mix(codes), starts)
                    sums[1] = np.add.reduceat(tx.mix(codes ^ _WEIGHTS[0]), starts)
                    bands = min_max_bands(codes, starts)
                # Texts without words take the null behind the last one with words.
                place = np.where(full, np.cumsum(full) - 1, n)
                offsets = pa.array(np.arange(n + 1) * BANDS, pa.int32())
                listed = pa.ListArray.from_arrays(offsets, tx.longs(bands.ravel()))
                place = pa.array(place, mask=~full)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(part.first, part.size),
                        pa.array(counts.astype(np.int64)),
                        *(tx.longs(s).take(place) for s in sums),
                        listed.take(place),
                    ],
                    names=["id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return documents.select("id", "text").mapInArrow(run, schema)


def near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    width: int = 5,
    percent: int = 80,
    lower: bool = True,
) -> DataFrame:
    """Per document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their distinct ``width``-word shingles share ``percent`` of their
    union; ``component_id`` is the lowest key that links lead to, and the document with that
    key is kept. A text with fewer words is one shingle; one without words is linked with
    nothing. Keys are whole numbers. Rows that share a key count as one document,
    with the links of one of them. A row
    without a key keeps a null ``component_id`` and is kept.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), "text")
    signed = cut_lineage(sign(rows, width, lower))
    same = ["n_shingles", "set_a", "set_b"]
    known = signed.where("id IS NOT NULL AND n_shingles > 0")
    # Equal sets have equal bands, so any of them will do.
    nodes = known.groupBy(*same).agg(F.min("id").alias("node"), F.first("bands").alias("bands"))
    nodes = cut_lineage(nodes)
    distinct = nodes.groupBy(F.col("node").alias("id")).agg(F.min_by("bands", "set_a").alias("bands"))
    groups = near_groups(distinct, rows.where("id IS NOT NULL"), percent, width, lower)
    found = nodes.drop("bands").join(groups.withColumnRenamed("id", "node"), "node", "left")
    found = found.select(*same, F.coalesce("component", "node").alias("component_id"))
    judged = signed.drop("bands").join(found, same, "left")
    component = F.coalesce("component_id", "id")
    return judged.select(
        F.col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )

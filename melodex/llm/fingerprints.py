"""MinHash fingerprints of documents.

A fingerprint holds, for each of ``PERMUTATIONS`` universal hash functions, the lowest value
over a text's shingles: every word together with the four before it, fewer at the start, so
that short texts have something to compare as well. The share of equal places in two
fingerprints estimates how much of their shingles the texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from melodex.llm import text as tx
from melodex.llm.similarity import near_groups
from melodex.plans.storage import cut_lineage

PERMUTATIONS = 64
WIDTH = 5
#: Places in a band: 16 bands of 4 bring together texts that are 0.8 alike in 99.98 % of cases.
BAND_PLACES = 4
_FACTORS = tx.random_odds(201, PERMUTATIONS)
_SHIFTS = tx.random_odds(202, PERMUTATIONS)
_PLACES = tx.random_odds(203, WIDTH)


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of ``PERMUTATIONS`` 16-bit values per text; zeros for a text without words."""
    found = [np.zeros((0, PERMUTATIONS), dtype=np.uint16)]
    for part in tx.slices(texts):
        words = tx.find_words(part)
        hashes = tx.span_hashes(part.data, words.start, words.end)
        codes = hashes * _PLACES[0]
        for k in range(1, min(WIDTH, len(hashes))):
            same = words.text[k:] == words.text[:-k]
            codes[k:] += np.where(same, hashes[:-k] * _PLACES[k], np.uint64(0))
        codes = tx.mix(codes) >> np.uint64(32)
        rows = np.zeros((part.size, PERMUTATIONS), dtype=np.uint16)
        full = words.counts > 0
        if len(codes):
            starts = tx.bounds(words.text, part.size)[:-1][full]
            for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
                lowest = np.minimum.reduceat(codes * factor + shift, starts)
                rows[full, i] = (tx.mix(lowest) >> np.uint64(48)).astype(np.uint16)
        found.append(rows)
    return np.concatenate(found)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Row by row the share of equal places, 0 to 1."""
    return (one == other).mean(axis=1)


def _hex(rows: np.ndarray) -> list[str]:
    return [r.tobytes().hex() for r in rows.astype(">u2")]


def fingerprint(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document ``key`` and its ``fingerprint`` (hexadecimal); a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array(_hex(signatures(batch.column("text"))), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], names=schema.names)

    schema = documents.select(F.col(key)).schema.add("fingerprint", "string")
    return documents.select(F.col(key), "text").mapInArrow(run, schema)


def near_documents(documents: DataFrame, key: str = "doc_id", percent: int = 80) -> DataFrame:
    """``id`` and ``component`` of documents that share ``percent`` of their five-word shingles with another.

    Candidates are documents with an equal band of their fingerprints; every link is
    confirmed on the whole shingle sets. Keys are whole numbers and not null. Texts without
    words are linked with nothing.
    """
    documents = documents.where(F.col("text").rlike(tx.WORD_PATTERN))
    width = 4 * BAND_PLACES
    bands = F.transform(
        F.sequence(F.lit(1), F.lit(4 * PERMUTATIONS), F.lit(width)),
        lambda at: F.xxhash64(F.substr("fingerprint", at, F.lit(width))),
    )
    signed = fingerprint(documents, key).select(F.col(key).cast("long").alias("id"), bands.alias("bands"))
    texts = documents.select(F.col(key).cast("long").alias("id"), "text")
    return near_groups(signed, texts, percent, WIDTH, lower=False)


def edited(text: str, other: str) -> str:
    """``text`` with its last quarter replaced by as many characters from the start of ``other``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + other[:quarter]


_COMPARED = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compared(texts: list[str]) -> list[pa.Array]:
    """The columns of ``_COMPARED`` for each text but the last, against the one after it."""
    changed = [edited(a, b) for a, b in zip(texts[:-1], texts[1:])]
    own, new = signatures(pa.array(texts, pa.string())), signatures(pa.array(changed, pa.string()))
    return [
        pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([sha256(t.encode()).hexdigest() for t in changed], pa.string()),
        pa.array(_hex(own[:-1]), pa.string()),
        pa.array(_hex(new), pa.string()),
        pa.array(likeness(own[:-1], new)),
        pa.array(likeness(own[:-1], own[1:])),
    ]


def compare_with_edits(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Test fingerprints on the corpus itself: each document against an edited copy and the next one.

    The edited copy ends in the beginning of the next document by ``key``; the last document
    is followed by the first. Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Texts are sorted once, by key ranges; each
    task keeps its first and last text for the neighbouring ranges. Rows that share a key
    follow each other in the order of a hash of their text.
    """
    spark = documents.sparkSession
    order = [F.col(key), F.xxhash64("text")]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(key), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    schema = texts.select(key).schema
    for field in _COMPARED.split(", "):
        schema = schema.add(*field.split())
    names = list(schema.names)
    schema = schema.add("_range", "integer").add("_first", "string").add("_last", "string")

    def row(keys: pa.Array, columns: list[pa.Array], first: str | None, last: str | None) -> pa.RecordBatch:
        n = len(keys)
        place = [pa.array([TaskContext.get().partitionId()] * n, pa.int32())]
        ends = [pa.array([x] * n, pa.string()) for x in (first, last)]
        return pa.RecordBatch.from_arrays([keys, *columns, *place, *ends], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = last_key = None
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                keys, own = part.column(0), part.column(1).to_pylist()
                if last_key is None:
                    first = own[0]
                else:
                    keys, own = pa.concat_arrays([last_key, keys]), [last, *own]
                last_key, last = keys[-1:], own[-1]
                if len(own) > 1:
                    yield row(keys[:-1], _compared(own), None, None)
        if last_key is not None:
            empty = [pa.nulls(1, t) for t in (pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2)]
            yield row(last_key, empty, first, last)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                pair = [batch.column("_last")[i].as_py(), batch.column("_next")[i].as_py()]
                yield pa.RecordBatch.from_arrays([batch.column(0)[i : i + 1], *_compared(pair)], names=names)

    stored = cut_lineage(ordered.mapInArrow(run, schema))
    # One row for each range.
    ends = stored.where("_last IS NOT NULL").select(key, "_range", "_first", "_last")
    by_range = Window.orderBy("_range")
    whole = by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.lead("_first").over(by_range), F.first("_first").over(whole))
    ends = ends.withColumn("_next", following).select(key, "_last", "_next")
    inner = stored.where("_last IS NULL").select(*names)
    return inner.union(ends.mapInArrow(close, inner.schema))

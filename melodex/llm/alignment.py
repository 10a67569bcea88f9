"""Align the tokens of two tokenizers over the same text.

Both token lists cover the same bytes. Where a token of each ends at the same byte, the text
is cut; between two cuts lies a group of tokens of the one and of the other tokenizer, and
all tokens of a group are linked. Over the corpus, the number of documents that hold a pair
of ids linked tells which ids stand for each other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from melodex.llm import text as tx
from melodex.llm.packing import byte_tokenizer
from melodex.llm.token_counts import SPACE_MARK
from melodex.plans.storage import cut_lineage

#: Pairs held by more than one in so many of all (document, pair) rows are broadcast; there can't be more of them.
COMMON_PAIRS = 500_000

#: Links of larger groups are counted from the distinct ids of both sides.
LARGE_GROUP = 4096


@dataclass
class Tokens:
    """The tokens of several texts in a row; ``texts`` and ``ends`` tell where each text and token ends."""

    ids: np.ndarray
    texts: np.ndarray
    ends: np.ndarray
    data: memoryview

    @classmethod
    def of(cls, ids: list[np.ndarray], parts: pa.Array) -> Tokens:
        """Tokens by their ids, one array for each text; ``parts`` has the bytes of every id."""
        joined = np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64)
        taken = parts.take(pa.array(joined))
        _, offsets, data = taken.buffers()
        ends = np.frombuffer(offsets, np.int64)[1 : len(joined) + 1]
        return cls(joined, np.cumsum([len(i) for i in ids], dtype=np.int64), ends, memoryview(data or b"").cast("B"))

    def slices(self) -> Iterator[memoryview]:
        """The bytes of each text."""
        ends = np.append(0, self.ends)[np.append(0, self.texts)].tolist()
        return (self.data[a:b] for a, b in pairwise(ends))


@dataclass
class Alignment:
    """Per text: ``sizes`` (tokens of A and of B, groups, links), its groups as text, and its linked pairs.

    ``a_ids``, ``b_ids`` and ``times`` are ordered by text; ``bounds`` tells where each text's begin and end.
    """

    sizes: np.ndarray
    written: list[memoryview]
    a_ids: np.ndarray
    b_ids: np.ndarray
    times: np.ndarray
    bounds: np.ndarray


class Aligner:
    """A byte-level tokenizer (A) and a SentencePiece one (B) that both see a space before the text."""

    def __init__(self, ranks: str, pieces: str):
        self.a = byte_tokenizer(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.n_a, self.n_b = self.a.n_vocab, self.b.get_piece_size()
        a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.n_a)]
        b_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.n_b)))
        ]
        self.a_bytes, self.b_bytes = pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary())
        # Ids as they are written: of A before another and last in a group, then those of B.
        marked = [f"{i}{mark}" for n, marks in ((self.n_a, ",|"), (self.n_b, ",;")) for mark in marks for i in range(n)]
        self.marked = pa.array([m.encode() for m in marked], pa.large_binary())

    def align(self, texts: list[str]) -> Alignment:
        """Align all texts; one that is empty or that a tokenizer changes has no tokens."""
        a_ids = [np.array(self.a.encode_ordinary(" " + text), np.int64) for text in texts]
        b_ids = [np.array(ids, np.int64) for ids in self.b.encode(texts, num_threads=1)]
        a, b = Tokens.of(a_ids, self.a_bytes), Tokens.of(b_ids, self.b_bytes)
        whole = [bool(t) and x == y == b" " + t.encode() for t, x, y in zip(texts, a.slices(), b.slices())]
        if not all(whole):
            a, b = (
                Tokens.of([i if w else i[:0] for i, w in zip(ids, whole)], parts)
                for ids, parts in ((a_ids, self.a_bytes), (b_ids, self.b_bytes))
            )
        return self._aligned(a, b)

    def _aligned(self, a: Tokens, b: Tokens) -> Alignment:
        # Both tables lead from a byte to the number of tokens up to it, if one ends there.
        a_at, b_at = (np.zeros(len(a.data) + 1, dtype=np.int64) for _ in range(2))
        a_at[a.ends], b_at[b.ends] = np.arange(1, len(a.ids) + 1), np.arange(1, len(b.ids) + 1)
        common = np.flatnonzero((a_at > 0) & (b_at > 0))
        a_cuts, b_cuts = a_at[common], b_at[common]
        n_a, n_b = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        text = np.searchsorted(a.texts, a_cuts - 1, side="right")
        groups = tx.bounds(text, len(a.texts))
        links = np.append(0, np.cumsum(n_a * n_b))[groups]
        sizes = np.stack([np.diff(x, prepend=0) for x in (a.texts, b.texts)] + [np.diff(groups), np.diff(links)])
        keys, times = self._links(a.ids, b.ids, a_cuts - n_a, b_cuts - n_b, n_a, n_b, text)
        text, pair = np.divmod(keys, self.n_a * self.n_b)
        a_ids, b_ids = np.divmod(pair, self.n_b)
        written = self._written(a, b, a_cuts, b_cuts, n_a, n_b)
        return Alignment(sizes, written, a_ids, b_ids, times, tx.bounds(text, len(a.texts)))

    def _links(self, a_ids, b_ids, a_first, b_first, n_a, n_b, text) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, id of A, id of B), as one number, and how often the ids are linked."""

        def key(text, a, b):
            return (text * self.n_a + a) * self.n_b + b

        n = np.where(n_a * n_b <= LARGE_GROUP, n_a * n_b, 0)
        group = np.repeat(np.arange(len(n)), n)
        a, b = np.divmod(np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n), n_b[group])
        found = key(text[group], a_ids[a_first[group] + a], b_ids[b_first[group] + b])
        keys, times = np.unique(found, return_counts=True)
        for g in np.flatnonzero(n_a * n_b > LARGE_GROUP):
            a, a_times = np.unique(a_ids[a_first[g] : a_first[g] + n_a[g]], return_counts=True)
            b, b_times = np.unique(b_ids[b_first[g] : b_first[g] + n_b[g]], return_counts=True)
            more = key(text[g], a[:, None], b).ravel(), np.multiply.outer(a_times, b_times).ravel()
            keys, place = np.unique(np.concatenate([keys, more[0]]), return_inverse=True)
            times = np.bincount(place, np.concatenate([times, more[1]])).astype(np.int64)
        return keys, times

    def _written(self, a: Tokens, b: Tokens, a_cuts, b_cuts, n_a, n_b) -> list[memoryview]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        last_a, last_b = np.zeros(len(a.ids), dtype=np.int64), np.zeros(len(b.ids), dtype=np.int64)
        last_a[a_cuts - 1], last_b[b_cuts - 1] = self.n_a, self.n_b
        order = np.zeros(len(a.ids) + len(b.ids), dtype=np.int64)
        order[np.arange(len(a.ids)) + np.repeat(b_cuts - n_b, n_a)] = a.ids + last_a
        order[np.arange(len(b.ids)) + np.repeat(a_cuts, n_b)] = 2 * self.n_a + b.ids + last_b
        texts = np.diff(a.texts + b.texts, prepend=0)
        found = Tokens.of(np.split(order, np.cumsum(texts)[:-1]) if len(texts) else [], self.marked)
        return [part[:-1] for part in found.slices()]


@cache
def _aligner(ranks: str, pieces: str) -> Aligner:
    return Aligner(SparkFiles.get(ranks), SparkFiles.get(pieces))


def align_documents(
    documents: DataFrame, ranks: str, pieces: str, key: str = "doc_id", keep_groups: bool = False
) -> DataFrame:
    """Per document ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` and its linked pairs.

    ``a_ids``, ``b_ids`` and ``times`` list every distinct pair of linked ids and how often it is
    linked. ``keep_groups`` adds the groups themselves as text. A text that is null, empty or not
    the same bytes in both tokenizers has no tokens and an empty ``groups_sha256``.
    """
    context = documents.sparkSession.sparkContext
    context.addFile(ranks)
    context.addFile(pieces)
    names = os.path.basename(ranks), os.path.basename(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*names)
        for batch in batches:
            for part in tx.slices(batch.column("text")):
                texts = batch.column("text").slice(part.first, part.size).to_pylist()
                found = aligner.align([t or "" for t in texts])
                offsets = pa.array(found.bounds, pa.int32())
                lists = [x.astype(np.int32) for x in (found.a_ids, found.b_ids, found.times)]
                columns = [
                    batch.column(0).slice(part.first, part.size),
                    *map(pa.array, found.sizes),
                    pa.array([sha256(w).hexdigest() if w else "" for w in found.written], pa.string()),
                    *(pa.ListArray.from_arrays(offsets, pa.array(values)) for values in lists),
                ]
                if keep_groups:
                    columns.append(pa.array([str(w, "ascii") for w in found.written], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = documents.select(F.col(key)).schema
    for name in ("n_a", "n_b", "n_groups", "n_links"):
        schema = schema.add(name, "long")
    schema = schema.add("groups_sha256", "string")
    for name in ("a_ids", "b_ids", "times"):
        schema = schema.add(name, T.ArrayType(T.IntegerType()))
    if keep_groups:
        schema = schema.add("groups", "string")
    return documents.select(F.col(key), "text").mapInArrow(run, schema)


def pair_counts(pairs: DataFrame) -> DataFrame:
    """Per pair (``a_id``, ``b_id``) the number ``held`` of documents that have it linked, and whether
    no other pair of its ``a_id`` has more (``best``)."""
    counts = pairs.groupBy("a_id", "b_id").agg(F.count(F.lit(1)).alias("held"))
    # An id of A has at most as many partners as B has ids.
    most = F.max("held").over(Window.partitionBy("a_id"))
    return counts.withColumn("best", F.col("held") == most)


def judge_links(documents: DataFrame, ranks: str, pieces: str, key: str = "doc_id") -> DataFrame:
    """``align_documents`` without its pairs, and how usual each document's links are in the corpus.

    ``n_best`` counts the links whose pair is held by most documents among those of its id of A;
    ``count_sum`` adds up over all links how many documents hold their pair. Repeated rows count
    as documents of their own, also when they have no key.
    """
    aligned = align_documents(documents, ranks, pieces, key)
    aligned = cut_lineage(aligned.withColumn("_row", F.monotonically_increasing_id()))
    zipped = F.arrays_zip(F.col("a_ids").alias("a_id"), F.col("b_ids").alias("b_id"), F.col("times").alias("times"))
    pairs = aligned.select("_row", F.inline(zipped))
    counts = cut_lineage(pair_counts(pairs))
    # Rare pairs have few rows each, so only they are shuffled, and none of them is a hot key.
    rows = counts.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    common = counts.where(F.col("held") * COMMON_PAIRS > rows)
    rare = counts.where(F.col("held") * COMMON_PAIRS <= rows)
    ids = ["a_id", "b_id"]
    judged = pairs.join(F.broadcast(common), ids).unionByName(
        pairs.join(F.broadcast(common.select(ids)), ids, "left_anti").join(rare, ids)
    )
    sums = judged.groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("held")).alias("count_sum"),
    )
    numbers = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")]
    own = [key, "n_a", "n_b", "n_groups", "n_links"]
    return aligned.join(sums, "_row", "left").select(*own, *numbers, "groups_sha256")

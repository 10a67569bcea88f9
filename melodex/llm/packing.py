"""Best-fit-decreasing packing of tokenised documents into fixed-length sequences.

Documents are tokenised once, in their own tasks; only piece lengths are packed. Pieces are
dealt into groups of about ``GROUP_PIECES`` and every group is packed by itself, longest
piece first, each into the open sequence with the least room that still fits. A segment tree
over the possible rooms finds that sequence in as many steps as the capacity has bits.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from melodex.llm import text as tx
from melodex.plans.storage import cut_lineage

CAPACITY = 2048
GROUP_PIECES = 200_000
END_OF_TEXT = "<|endoftext|>"
#: How this vocabulary splits text before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def byte_tokenizer(ranks: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from its rank file, the end-of-text mark included."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "bytes",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=merges,
        special_tokens={END_OF_TEXT: len(merges)},
    )


_TOKENIZERS: dict[str, tiktoken.Encoding] = {}


def _tokenizer(path: str) -> tiktoken.Encoding:
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = byte_tokenizer(path)
    return _TOKENIZERS[path]


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than ``capacity``."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    starts = [0, *range(first, n_tokens, capacity)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], n_tokens])]


def tokenize(
    documents: DataFrame,
    ranks: str,
    key: str = "doc_id",
    separator: int = 0,
    capacity: int = CAPACITY,
    keep_ids: bool = False,
) -> DataFrame:
    """The pieces of each document: ``piece``, ``start``, ``length``, ``ids_crc32``, and ``ids`` if asked for.

    A document is its text's token ids and then ``separator``; a null text is empty and so
    one token long. ``ids_crc32`` is over the ids as little-endian 32-bit numbers.
    """
    documents.sparkSession.sparkContext.addFile(ranks)
    name = os.path.basename(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows, columns = [], ([], [], [], [], [])
                for row, text in enumerate(part.column("text")):
                    ids = tokenizer.encode(text.as_py() or "", allowed_special="all")
                    ids = np.array([*ids, separator], dtype="<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                        own = ids[start : start + length]
                        rows.append(row)
                        values = (piece, start, length, zlib.crc32(own.tobytes()), own if keep_ids else None)
                        for column, value in zip(columns, values):
                            column.append(value)
                arrays = [part.column(0).take(pa.array(rows, pa.int64()))]
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                arrays += [pa.array(c, k) for c, k in zip(columns, kinds)][: 4 + keep_ids]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    schema = documents.select(F.col(key)).schema
    schema = schema.add("piece", "integer").add("start", "long").add("length", "long")
    schema = schema.add("ids_crc32", "long")
    if keep_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))
    return documents.select(F.col(key), "text").mapInArrow(run, schema)


class OpenSequences:
    """Open sequences by the room they have left, under a segment tree.

    Leaf ``r`` of the tree holds the sequences with room for exactly ``r`` more tokens; a
    node is set while any leaf below it holds one.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        node = self.leaves + room
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the sequence with the least room of at least ``length``; (sequence, room)."""
        node = self.leaves + length
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.filled[node] = 0
            node >>= 1
            while node and not (self.filled[2 * node] or self.filled[2 * node + 1]):
                self.filled[node] = 0
                node >>= 1
        return sequence, room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, packed longest first."""
    sequences = np.zeros(len(lengths), dtype=np.int64)
    offsets = np.zeros(len(lengths), dtype=np.int64)
    opened, count = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = opened.take(length)
        if found is None:
            found, count = (count, capacity), count + 1
        sequences[i], offsets[i] = found[0], capacity - found[1]
        if found[1] > length:
            opened.add(found[0], found[1] - length)
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    The number of groups follows from the number of pieces, so a group fits one task at any
    size; each group leaves about one sequence partly filled. ``pieces`` is read twice and
    should be a stored table.
    """
    groups = pieces.count() // group_pieces + 1
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]

    def run(group: pd.DataFrame) -> pd.DataFrame:
        number = int(group.pop("_group").iloc[0])
        sequences, offsets = best_fit(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=(number << 32) + sequences, offset=offsets)

    dealt = F.pmod(F.xxhash64(*[c for c in kept if c != "ids"]), F.lit(groups)).alias("_group")
    schema = pieces.select(*kept).schema.add("sequence_id", "long").add("offset", "long")
    return pieces.select(*kept, dealt).groupBy("_group").applyInPandas(run, schema)


def pack_documents(
    documents: DataFrame, ranks: str, key: str = "doc_id", capacity: int = CAPACITY
) -> DataFrame:
    """Every piece of every document with its place in a packed sequence.

    Returns ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Repeated rows and
    null keys are packed like any others.
    """
    return pack(cut_lineage(tokenize(documents, ranks, key, capacity=capacity)), capacity)

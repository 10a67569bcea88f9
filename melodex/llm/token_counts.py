"""Token counts for a SentencePiece BPE model without encoding every text.

No piece of such a model spans the start of a word, so a text has as many tokens as its
pre-tokens (a word with the spaces before it) have together. Lengths come from two tiers: a
compact hash table of the corpus's frequent pre-tokens, broadcast to every task, and a cache
in each Python worker that encodes what the table lacks. Pre-tokens are never shuffled.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.llm import text as tx

BLANK = np.arange(256) == ord(" ")
#: SentencePiece writes a space as this character; a text that holds it is encoded whole.
SPACE_MARK = "▁"
TABLE_ENTRIES = 1 << 16
TASK_ENTRIES = 1 << 12
CACHE_ENTRIES = 1 << 19
_SPACES = np.uint64(0xD6E8FEB86659FD93)


class PieceCounter:
    """Counts tokens per text; one per worker process, with its model and its cache."""

    _workers: dict[str, PieceCounter] = {}

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.cache: dict[int, int] = {}

    @classmethod
    def of(cls, path: str) -> PieceCounter:
        if path not in cls._workers:
            cls._workers[path] = cls(path)
        return cls._workers[path]

    def lengths(self, pretokens: list[str]) -> list[int]:
        """Tokens of pre-tokens with their spaces; the model itself puts back the first one."""
        ids = self.model.encode([p[1:] for p in pretokens], num_threads=1)
        return [1 if p == " " else len(i) for p, i in zip(pretokens, ids)]

    def cached(self, codes: np.ndarray, pretoken) -> np.ndarray:
        """Lengths by code; ``pretoken(i)`` gives the i-th string when it is not known yet."""
        codes = codes.tolist()
        fresh = [i for i, c in enumerate(codes) if c not in self.cache]
        if len(self.cache) + len(fresh) > CACHE_ENTRIES:
            self.cache.clear()
            fresh = range(len(codes))
        self.cache.update(zip([codes[i] for i in fresh], self.lengths([pretoken(i) for i in fresh])))
        return np.array([self.cache[c] for c in codes], dtype=np.int64)


def _pretokens(part: tx.Slice):
    """(words, spaces before each, code of each); a text begins with a space of its own."""
    words = tx.find_words(part, BLANK)
    before = np.zeros(len(words.start), dtype=np.int64)
    before[1:] = words.end[:-1]
    begins = part.offsets[words.text]
    spaces = words.start - np.maximum(before, begins) + (before <= begins)
    codes = tx.span_hashes(part.data, words.start, words.end) + spaces.astype(np.uint64) * _SPACES
    return words, spaces, codes


def _string(part: tx.Slice, words: tx.Words, spaces: np.ndarray, i: int) -> str:
    return " " * int(spaces[i]) + part.data[words.start[i] : words.end[i]].tobytes().decode()


def frequent_pretokens(texts: DataFrame, entries: int = TABLE_ENTRIES) -> list[str]:
    """Frequent pre-tokens of the whole corpus, at most ``entries``.

    Every task counts all its texts and reports its ``TASK_ENTRIES`` most frequent
    pre-tokens. The choice decides how fast lengths are found, never what they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, strings = Counter(), {}
        for batch in batches:
            for part in tx.slices(batch.column(0)):
                words, spaces, codes = _pretokens(part)
                found, at, n = np.unique(codes, return_index=True, return_counts=True)
                often = n > 1
                for code, i, times in zip(found[often].tolist(), at[often], n[often].tolist()):
                    if code not in strings and words.end[i] - words.start[i] <= 64:
                        strings[code] = _string(part, words, spaces, i)
                    counts[code] += times
                if len(counts) > 16 * TASK_ENTRIES:
                    counts = Counter(dict(counts.most_common(8 * TASK_ENTRIES)))
                    strings = {c: strings[c] for c in counts if c in strings}
        top = [(strings[c], n) for c, n in counts.most_common(TASK_ENTRIES) if c in strings]
        yield pa.RecordBatch.from_pydict(
            {
                "pretoken": pa.array([s for s, _ in top], pa.string()),
                "times": pa.array([n for _, n in top], pa.int64()),
            }
        )

    ranked = (
        texts.mapInArrow(run, "pretoken string, times long")
        .groupBy("pretoken")
        .agg(F.sum("times").alias("times"))
        .orderBy(F.desc("times"), "pretoken")
        .limit(entries)
    )
    return [r.pretoken for r in ranked.collect()]


def _table(counter: PieceCounter, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes in ascending order with their lengths."""
    joined = tx.slices(pa.array([p.lstrip(" ") for p in pretokens], pa.string()), 1 << 30)
    codes, lengths = np.zeros(0, np.uint64), np.array(counter.lengths(pretokens), dtype=np.int64)
    for part in joined:
        codes = tx.span_hashes(part.data, part.offsets[:-1], part.offsets[1:])
    spaces = np.array([len(p) - len(p.lstrip(" ")) for p in pretokens], dtype=np.uint64)
    codes = codes + spaces * _SPACES
    order = np.argsort(codes)
    return codes[order], lengths[order].astype(np.uint16)


def _counts(part: tx.Slice, counter: PieceCounter, table) -> np.ndarray:
    words, spaces, codes = _pretokens(part)
    found, at, back = np.unique(codes, return_index=True, return_inverse=True)
    known, known_lengths = table
    place = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
    hit = known[place] == found if len(known) else np.zeros(len(found), dtype=bool)
    lengths = np.zeros(len(found), dtype=np.int64)
    lengths[hit] = known_lengths[place[hit]]
    missed = at[~hit]
    lengths[~hit] = counter.cached(found[~hit], lambda i: _string(part, words, spaces, missed[i]))
    totals = np.zeros(part.size, dtype=np.int64)
    np.add.at(totals, words.text, lengths[back])

    ends = part.offsets[:-1].copy()
    ends[words.text] = words.end
    after = part.offsets[1:] - ends
    for i in np.flatnonzero(after):
        bare = words.counts[i] == 0
        totals[i] += counter.lengths([" " * int(after[i] + bare)])[0]
    mark = np.frombuffer(SPACE_MARK.encode(), np.uint8)
    if len(part.data) > 2:
        marked = (part.data[:-2] == mark[0]) & (part.data[1:-1] == mark[1]) & (part.data[2:] == mark[2])
        for i in np.unique(np.searchsorted(part.offsets, np.flatnonzero(marked), side="right") - 1):
            whole = part.data[part.offsets[i] : part.offsets[i + 1]].tobytes().decode()
            totals[i] = len(counter.model.encode(whole))
    return totals


def count_tokens(documents: DataFrame, model: str, key: str = "doc_id", limit: int = 4096) -> DataFrame:
    """Per document: ``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``).

    ``model`` is the path of a SentencePiece BPE model on the machine that plans the job;
    Spark carries the file to the executors. No begin or end tokens are counted. A null text
    is empty and has none. Every input row gives one row.
    """
    spark = documents.sparkSession
    texts = documents.select("text")
    spark.sparkContext.addFile(model)
    name = os.path.basename(model)
    table = _table(PieceCounter.of(model), frequent_pretokens(texts))
    shared = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter.of(SparkFiles.get(name))
        for batch in batches:
            parts = list(tx.slices(batch.column("text")))
            bytes_ = np.concatenate([np.diff(p.offsets) for p in parts] or [[]]).astype(np.int64)
            tokens = [_counts(p, counter, shared.value) for p in parts]
            tokens = np.concatenate(tokens or [[]]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(bytes_), pa.array(tokens)],
                names=[key, "n_bytes", "n_tokens"],
            )

    rows = documents.select(F.col(key), "text")
    schema = documents.select(F.col(key)).schema.add("n_bytes", "long").add("n_tokens", "long")
    return rows.mapInArrow(run, schema).withColumn("over_limit", F.col("n_tokens") > limit)

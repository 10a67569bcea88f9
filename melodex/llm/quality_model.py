"""Quality classifier: a factorisation machine over hashed words and text statistics.

Each text becomes one row of numbers: hashed word frequencies, statistics of its structure,
and its length. The machine adds a linear term and the interactions of all pairs of columns,
whose weights are products of short vectors, so that their sum takes linear time:
``sum_{i<j} <v_i,v_j> x_i x_j = (|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2) / 2``.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.llm import text as tx
from melodex.llm.quality_rules import measure_slice
from melodex.plans.joins import join_small

WORD_COLUMNS = 1024
FACTORS = 8
#: Labelled documents that the machine is fitted on, at most.
TRAINING_ROWS = 20_000
_UPPER = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
_STOP = np.isin(np.arange(256), list(b".!?"))


def features(part: tx.Slice) -> np.ndarray:
    """One row per text; an empty text has zeros but for the constant statistics."""
    found = measure_slice(part)
    n_words = np.maximum(found["n_words"], 1)
    n_chars = np.maximum(found["word_chars"], 1)
    n_lines = part.per_text(part.data == ord("\n")) + 1
    of_words = [
        found["n_symbols"] / n_words,
        found["n_repeat_words"] / n_words,
        part.per_text(_STOP[part.data]) / n_words,
        n_lines / n_words,
    ]
    of_chars = [part.per_text(x[part.data]) / n_chars for x in (_UPPER, _DIGIT, _PUNCTUATION)]
    statistics = np.stack(
        [
            *(np.minimum(x, 2.0) for x in of_words),
            *of_chars,
            found["n_dup_lines"] / n_lines,
            n_chars / n_words / 20,
            np.log1p(found["n_words"]) / 10,
            np.log1p(np.diff(part.offsets)) / 15,
        ],
        axis=1,
    )
    words = tx.find_words(part.lower())
    codes = tx.span_hashes(tx.LOWER[part.data], words.start, words.end) % np.uint64(WORD_COLUMNS)
    cells = words.text * WORD_COLUMNS + codes.astype(np.int64)
    counts = np.bincount(cells, minlength=part.size * WORD_COLUMNS).reshape(part.size, -1)
    frequencies = np.sqrt(counts / n_words[:, None])
    return np.concatenate([frequencies, statistics], axis=1).astype(np.float32)


@dataclass
class FactorisationMachine:
    """Weights of a fitted machine; ``scale`` brings every column to a like spread."""

    scale: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def logits(self, rows: np.ndarray) -> np.ndarray:
        x = rows * self.scale
        pairs = np.square(x @ self.factors).sum(1) - np.square(x) @ np.square(self.factors).sum(1)
        return self.bias + x @ self.linear + pairs / 2

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows), -30, 30)))


def fit_rows(
    rows: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.02, decay: float = 1e-4
) -> FactorisationMachine:
    """Fit by Adam on the logistic loss, in shuffled batches of 256 with a fixed seed.

    ``rows`` may have half precision; only batches and a few columns are widened at a time.
    """
    random = np.random.default_rng(11)
    n, width = rows.shape
    spread = np.concatenate([part.std(0, dtype=np.float32) for part in np.array_split(rows, 64, axis=1)])
    scale = np.where(spread > 1e-6, 0.3 / np.maximum(spread, 0.01), 0).astype(np.float32)
    weights = [
        np.zeros(1, np.float32),
        np.zeros(width, np.float32),
        random.normal(0, 0.01, (width, FACTORS)).astype(np.float32),
    ]
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3) if n else 0.5
    weights[0][0] = np.log(share / (1 - share))
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for at in np.array_split(random.permutation(n), max(n // 256, 1)):
            if not len(at):
                continue
            x = rows[at] * scale
            machine = FactorisationMachine(scale, weights[0][0], weights[1], weights[2])
            error = (machine.scores(rows[at]) - labels[at])[:, None] / len(at)
            sums = x @ weights[2]
            slopes = [
                error.sum(0),
                (x.T @ error)[:, 0] + decay * weights[1],
                x.T @ (error * sums) - (np.square(x).T @ error) * weights[2] + decay * weights[2],
            ]
            step += 1
            for w, m, v, g in zip(weights, first, second, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-6)
    return FactorisationMachine(scale, float(weights[0][0]), weights[1], weights[2])


def held_out(key: str = "doc_id", folds: int = 5):
    """Whether a document is kept from training: one key in ``folds``, by its checksum."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    label: str = "quality",
    max_rows: int = TRAINING_ROWS,
) -> FactorisationMachine:
    """Fit on labelled documents outside the held-out fold, at most ``max_rows`` of them.

    With more, those with the smallest hash of their key are taken, so reruns agree. Null
    and repeated labels are left out or count once. Without any label every score is 0.5.
    One task fits the machine on this bounded sample; only the weights reach the driver.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(key)).groupBy(key)
    chosen = (
        known.agg(F.max(label).alias("_label"))
        .orderBy(F.xxhash64(F.col(key)), key)
        .limit(max_rows)
    )
    sample = join_small(documents.select(key, "text"), chosen, key).select("text", "_label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch.column("text")):
                rows = features(part).astype(np.float16)
                own = batch.column("_label").slice(part.first, part.size)
                packed = pa.array([r.tobytes() for r in rows], pa.binary())
                yield pa.RecordBatch.from_arrays([packed, own.cast(pa.int32())], names=["row", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = sorted(pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns)))
        width = features(next(tx.slices(pa.array([""])))).shape[1]
        rows = np.frombuffer(b"".join(row for row, _ in pairs), np.float16).reshape(-1, width)
        known = np.array([label for _, label in pairs], dtype=np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit_rows(rows, known))])], names=["machine"])

    rows = sample.mapInArrow(run, "row binary, label int").repartition(1)
    found = rows.mapInArrow(learn, "machine binary").collect()
    if found:
        return pickle.loads(found[0].machine)
    width = features(next(tx.slices(pa.array([""])))).shape[1]
    return fit_rows(np.zeros((0, width), np.float32), np.zeros(0, np.float32))


def score(
    documents: DataFrame, machine: FactorisationMachine, threshold: float = 0.3, keep_text: bool = False
) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is better) and ``predicted`` in place of the text.

    Whole texts are scored; an empty or null text gets the score of its statistics. Input
    columns with these two names give way. ``keep_text`` keeps the text too.
    """
    dropped = [] if keep_text else ["text"]
    kept = [c for c in documents.columns if c not in ("text", "score", "predicted")]
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.scores(features(p)) for p in tx.slices(batch.column("text"))]
            scores = np.concatenate(parts or [[]]).astype(np.float64)
            own = {"score": pa.array(scores), "predicted": pa.array((scores >= threshold).astype(np.int32))}
            yield pa.RecordBatch.from_pydict(tx.columns_but(batch, *dropped) | own)

    schema = documents.select(*kept, *(["text"] if keep_text else [])).schema.add("score", "double").add("predicted", "integer")
    return documents.select(*kept, "text").mapInArrow(run, schema)

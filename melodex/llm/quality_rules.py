"""Rule-based quality filter whose verdicts are shared by the documents of a host.

Each document is measured and tested against fixed rules. Failures are counted per host and
the failure rate is shrunk towards the rate of all hosts by a beta prior fitted to the hosts
themselves, so a host with few documents is not condemned for one bad page. Documents of a
host that fails far more often than others go, as do those that fail on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.llm import text as tx
from melodex.plans.joins import join_small
from melodex.plans.storage import cut_lineage

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NEWLINE = np.arange(256) == ord("\n")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _duplicate_lines(part: tx.Slice) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of their text."""
    lines = tx.find_words(part, NEWLINE)
    seen = np.concatenate([[0], np.cumsum(~tx.IS_SPACE[part.data])])
    full = seen[lines.end] > seen[lines.start]
    text = lines.text[full]
    codes = tx.span_hashes(part.data, lines.start[full], lines.end[full])
    first, _ = tx.distinct(text, codes)
    return np.bincount(text, minlength=part.size) - np.bincount(first, minlength=part.size)


def _repeated_words(part: tx.Slice, words: tx.Words, width: int = 3) -> np.ndarray:
    """Words inside windows of ``width`` words that their text holds more than once."""
    hashes = tx.span_hashes(part.data, words.start, words.end)
    text, codes = tx.shingles(words, hashes, width)
    full = words.counts[text] >= width
    text, codes = text[full], codes[full]
    n = max(len(words.text) - width + 1, 0)
    at = np.flatnonzero(words.text[:n] == words.text[len(words.text) - n :])
    order = np.lexsort((codes, text))
    twin = (text[order][1:] == text[order][:-1]) & (codes[order][1:] == codes[order][:-1])
    again = np.union1d(order[1:][twin], order[:-1][twin])
    covered = np.zeros(len(words.text), dtype=bool)
    for k in range(width):
        covered[at[again] + k] = True
    return np.bincount(words.text[covered], minlength=part.size)


def measure_slice(part: tx.Slice) -> dict[str, np.ndarray]:
    """The measures of each text of a slice."""
    words = tx.find_words(part)
    letters = ~tx.IS_SPACE[part.data] & ((part.data & 0xC0) != 0x80)
    return {
        "n_words": words.counts,
        "word_chars": part.per_text(letters),
        "n_symbols": part.per_text(SYMBOLS[part.data]),
        "n_dup_lines": _duplicate_lines(part),
        "n_repeat_words": _repeated_words(part, words),
    }


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with its text column replaced by the ``MEASURES`` (long).

    A null text has no words. Columns of the input that are named like a measure give way.
    """
    kept = [c for c in documents.columns if c not in (text, *MEASURES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure_slice(p) for p in tx.slices(batch.column(text))]
            own = {
                m: pa.array(np.concatenate([p[m] for p in parts] or [[]]).astype(np.int64))
                for m in MEASURES
            }
            yield pa.RecordBatch.from_pydict(tx.columns_but(batch, text) | own)

    schema = documents.select(*kept).schema
    for m in MEASURES:
        schema = schema.add(m, "long")
    return documents.select(*kept, text).mapInArrow(run, schema)


def fails_rules(min_words: int = 50, max_repeated_percent: int = 50):
    """Whether a measured document is too short or mostly repeats itself."""
    return (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )


def fit_prior(hosts: DataFrame, max_strength: float = 1000.0, turns: int = 5) -> tuple[float, float]:
    """The mean failure rate of hosts and how many documents the prior counts for.

    ``hosts`` has ``host_documents`` and ``host_failures``. Rates of small hosts differ by chance;
    that part, which follows from their sizes, is taken off the spread, and what is left is the
    likeness ``rho`` of documents of one host. Each turn weighs hosts by what they tell about the
    mean, so one very large host does not decide it. Hosts that differ no more than by
    chance give the prior the strength ``max_strength``.
    """
    n = F.col("host_documents")
    rate = F.col("host_failures") / n
    mean, rho = 0.0, 0.0
    for _ in range(turns):
        weighed = hosts.select(n, rate.alias("r"), (n / (1 + rho * (n - 1))).alias("w"))
        total, first, second, squares, shares, own_shares = weighed.agg(
            F.sum("w"),
            F.sum(F.col("w") * F.col("r")),
            F.sum(F.col("w") * F.col("r") ** 2),
            F.sum(F.col("w") ** 2),
            F.sum(F.col("w") / n),
            F.sum(F.col("w") ** 2 / n),
        ).first()
        if not total or not 0 < first < total:
            return (first or 0.0) / (total or 1.0), max_strength
        mean = first / total
        chance = shares - own_shares / total
        spread = (second - total * mean**2) / (mean * (1 - mean))
        most = total - squares / total - chance
        rho = min(max((spread - chance) / most, 0.0), 1.0) if most > 1e-9 else 0.0
    return mean, min(1 / rho - 1, max_strength) if rho else max_strength


def host_rates(measured: DataFrame, host: str) -> tuple[DataFrame, float]:
    """One row per host: documents, failures and the shrunk ``failure_rate``; and the mean rate of hosts.

    Documents without a host are left out.
    """
    hosts = (
        measured.where(F.col(host).isNotNull())
        .groupBy(host)
        .agg(
            F.count(F.lit(1)).alias("host_documents"),
            F.count_if("base_failed").alias("host_failures"),
        )
    )
    hosts = cut_lineage(hosts)
    mean, strength = fit_prior(hosts)
    shrunk = (F.col("host_failures") + mean * strength) / (F.col("host_documents") + strength)
    return hosts.withColumn("failure_rate", shrunk), mean


def judge(
    documents: DataFrame,
    host: str = "source",
    key: str = "doc_id",
    times_worse: float = 3.0,
    failure_limits: tuple[float, float] = (0.2, 0.5),
) -> DataFrame:
    """Per document: ``key``, the measures, ``base_failed``, the host's ``failure_rate`` and ``kept``.

    A host is judged against the others: its documents go when its rate is above ``times_worse``
    times their mean. That limit is held within ``failure_limits``.

    Every input row gives one row, repeated and null keys included. A document without a
    host is judged by its own rules alone. The measures are stored once, because both the
    hosts and the verdicts read them; texts are never shuffled.
    """
    rows = documents.select(F.col(key).alias("_key"), F.col(host).alias("_host"), "text")
    measured = cut_lineage(measure(rows).withColumn("base_failed", fails_rules()))
    rates, mean = host_rates(measured, "_host")
    limit = min(max(times_worse * mean, failure_limits[0]), failure_limits[1])
    return join_small(measured, rates.select("_host", "failure_rate"), "_host", "left").select(
        F.col("_key").alias(key),
        *MEASURES,
        "base_failed",
        "failure_rate",
        (~F.col("base_failed") & (F.coalesce("failure_rate", F.lit(0.0)) <= limit)).alias("kept"),
    )

"""NumPy kernels over batches of UTF-8 texts: words, hashes, shingles and sets.

A batch of texts is one array of bytes and one of offsets, so that finding, hashing and
comparing words takes a fixed number of array operations however many texts there are.
Words are runs of bytes outside ``[\\x20\\x09-\\x0D]``. Hashes have 64 bits and are the same in
every process. The kernels need about 50 bytes of memory for each byte of a slice; a slice
holds whole texts and is ``SLICE_BYTES`` long or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The same words for SQL's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 19

IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_POWERS = {}


def random_odds(seed: int, n: int) -> np.ndarray:
    """``n`` fixed odd multipliers for hashing."""
    return np.random.default_rng(seed).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(
        2
    ) + np.uint64(1)


_PLACES = random_odds(7, 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64; kept for the next slice unless it is very long."""
    known = _POWERS.get(base)
    if known is None or len(known) <= n:
        steps = np.full(max(n, SLICE_BYTES) + 1, base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * SLICE_BYTES:
            _POWERS[base] = known
    return known


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes ``data[start:end]`` of each span, from one running sum."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_STEP, len(data))[: len(data)], out=sums[1:])
    back = _powers(pow(_STEP, -1, 1 << 64), len(data))[starts]
    return mix((sums[ends] - sums[starts]) * back + (ends - starts).astype(np.uint64))


@dataclass
class Slice:
    """Whole texts: rows ``first`` to ``first + size`` of their batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Slice:
        """The same texts with A-Z in lower case."""
        return Slice(self.first, LOWER[self.data], self.offsets)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of each text's bytes are flagged."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """A column of texts as slices of bytes; null is the empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = offsets[first : last + 1]
        yield Slice(first, data[part[0] : part[-1]], part - part[0])
        first = last


@dataclass
class Words:
    """Words in reading order: their text's place in the slice, and their bytes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    counts: np.ndarray


def find_words(part: Slice, is_space: np.ndarray = IS_SPACE) -> Words:
    """The words of each text of a slice."""
    inside = np.zeros(len(part.data) + 2, dtype=bool)
    inside[1:-1] = ~is_space[part.data]
    fresh = np.zeros(len(part.data) + 1, dtype=bool)
    fresh[part.offsets] = True
    begins = inside[1:] & (~inside[:-1] | fresh)
    stops = inside[:-1] & (~inside[1:] | fresh)
    start, end = np.flatnonzero(begins), np.flatnonzero(stops)
    text = np.searchsorted(part.offsets, start, side="right") - 1
    return Words(text, start, end, np.bincount(text, minlength=part.size))


def shingles(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``width`` words; a text with fewer words is one run."""
    n = len(hashes)
    codes = np.zeros(n, dtype=np.uint64)
    whole = np.zeros(n, dtype=bool)
    first = np.ones(n, dtype=bool)
    first[1:] = words.text[1:] != words.text[:-1]
    for k in range(min(width, n)):
        same = words.text[k:] == words.text[: n - k]
        codes[: n - k] += np.where(same, hashes[k:] * _PLACES[k], np.uint64(0))
        if k == width - 1:
            whole[: n - k] = same
    whole |= first & (words.counts[words.text] < width)
    return words.text[whole], mix(codes[whole])


def distinct(text: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's codes in ascending order, once each."""
    order = np.lexsort((codes, text))
    text, codes = text[order], codes[order]
    fresh = np.ones(len(codes), dtype=bool)
    fresh[1:] = (text[1:] != text[:-1]) | (codes[1:] != codes[:-1])
    return text[fresh], codes[fresh]


def bounds(text: np.ndarray, size: int) -> np.ndarray:
    """Where each text's entries begin in an array ordered by text, and the end."""
    return np.searchsorted(text, np.arange(size + 1))


def shingle_sets(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text, as (text, hash) ordered by both."""
    words = find_words(part)
    hashes = span_hashes(part.data, words.start, words.end)
    return distinct(*shingles(words, hashes, width))


def longs(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as Spark's signed longs."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def columns_but(batch: pa.RecordBatch, *names: str) -> dict[str, pa.Array]:
    """The batch's other columns, to go with what was computed."""
    return {n: c for n, c in zip(batch.schema.names, batch.columns) if n not in names}

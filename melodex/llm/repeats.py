"""Remove passages that occur more than once, byte for byte, anywhere in the corpus.

Every window of ``LENGTH`` bytes chooses an anchor: the ``ANCHOR``-byte string inside it with the
lowest hash. Equal windows choose equal anchors, so windows are compared only with those
of the same anchor. Neighbouring windows with one anchor form a stretch. Stretches whose
anchor occurs once hold nothing repeated; equal stretches are repeated as a whole; the few
that remain go to suffix arrays of bounded size, which find the windows they share. Texts stay
where they are, but for stretches at the edges of repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.llm import text as tx
from melodex.llm.suffixes import repeated_windows
from melodex.plans.joins import DEFAULT_BROADCAST_BYTES, join_small
from melodex.plans.storage import cut_lineage

LENGTH = 200
ANCHOR = 32
#: Bytes that one suffix array is built over, about. Anchors with more stretches than fit
#: have them cut into cells of neighbouring windows, which spread over all tasks.
BLOCK_BYTES = 1 << 20
HOT_STRETCHES = 2000
CELL = 13
#: A row is known by its key and a hash of its text, so rows may share a key.
ROW = ["key", "version"]
RUNS = "array<struct<start:long,end:long>>"
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, from running minima of blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def find_stretches(part: tx.Slice) -> tuple[np.ndarray, ...]:
    """(text, start, windows, anchor, content) of the stretches of each text; start is in bytes."""
    n = len(part.data)
    if n < LENGTH:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(n - ANCHOR + 1)
    hashes = tx.span_hashes(part.data, at, at + ANCHOR)
    # The place decides between equal hashes, so periodic text has an anchor in every period.
    chosen = _lowest((hashes & _HIGH) | at.astype(np.uint64), LENGTH - ANCHOR + 1)
    edges = np.zeros(n + 1, dtype=np.int64)
    long_enough = np.diff(part.offsets) >= LENGTH
    np.add.at(edges, part.offsets[:-1][long_enough], 1)
    np.add.at(edges, part.offsets[1:][long_enough] - LENGTH + 1, -1)
    inside = np.cumsum(edges)[: len(chosen)] > 0
    fresh = np.ones(len(chosen) + 1, dtype=bool)
    fresh[1:-1] = (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1])
    fresh[part.offsets[part.offsets < len(chosen)]] = True
    bounds = np.flatnonzero(fresh)
    starts, ends = bounds[:-1], bounds[1:]
    full = inside[starts]
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(part.offsets, starts, side="right") - 1
    anchors = hashes[(chosen[starts] & ~_HIGH).astype(np.int64)]
    contents = tx.span_hashes(part.data, starts, ends + LENGTH - 1)
    return text, starts - part.offsets[text], ends - starts, anchors, contents


def stretches(texts: DataFrame) -> DataFrame:
    """All stretches of ``texts`` (``key``, ``version``, ``text``)."""
    schema = texts.select(*ROW).schema
    for field in ("start", "windows", "anchor", "content"):
        schema = schema.add(field, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch.column("text")):
                text, start, windows, anchor, content = find_stretches(part)
                place = pa.array(text + part.first)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).take(place) for c in ROW),
                        *(pa.array(x.astype(np.int64)) for x in (start, windows)),
                        *(tx.longs(x) for x in (anchor, content)),
                    ],
                    names=schema.names,
                )

    return texts.select(*ROW, "text").mapInArrow(run, schema)


def _join_rows(texts: DataFrame, lists: DataFrame, column: str, how: str) -> DataFrame:
    """Join ``texts`` with one list per row, broadcast if all lists are small together."""
    rows, entries = lists.agg(F.count(F.lit(1)), F.sum(F.size(column))).first()
    if 64 * rows + 48 * (entries or 0) <= DEFAULT_BROADCAST_BYTES:
        lists = F.broadcast(lists)
    lists = lists.select(F.col("key").alias("_key"), F.col("version").alias("_version"), column)
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("version") == F.col("_version"))
    return texts.join(lists, same, how).drop("_key", "_version")


def _contents(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``anchor``, ``content`` and the ``bytes`` of one example of each wanted stretch."""
    places = F.collect_list(F.struct("start", "windows", "anchor", "content"))
    lists = cut_lineage(wanted.groupBy(*ROW).agg(places.alias("places")))
    found = _join_rows(texts, lists, "places", "inner")
    found = found.select(F.col("text").cast("binary").alias("text"), F.explode("places").alias("place"))
    size = F.col("place.windows") + F.lit(LENGTH - 1)
    part = F.substring("text", F.col("place.start") + 1, size)
    return found.select("place.anchor", "place.content", part.alias("bytes"))


_SHARED = "anchor long, content long, at array<int>"


def _by_suffixes(contents: DataFrame, blocks: int) -> DataFrame:
    """Which windows of each stretch start elsewhere too; all stretches of an anchor share a block."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        found = repeated_windows(list(block["bytes"]), LENGTH)
        return block[["anchor", "content"]].assign(at=found)

    block = F.pmod(F.xxhash64("anchor"), F.lit(blocks))
    return contents.groupBy(block).applyInPandas(run, _SHARED)


def _find_cells(data: np.ndarray, anchor: np.uint64) -> tuple[np.ndarray, ...]:
    """(first, windows, core, hull) of the cells of a stretch, which is ``data``.

    A cell's windows have their anchor at one of ``CELL`` neighbouring places, so all of them
    hold one string of ``LENGTH - CELL + 1`` bytes, the core. The hull is all that they cover.
    """
    at = np.arange(len(data) - ANCHOR + 1)
    place = np.flatnonzero(tx.span_hashes(data, at, at + ANCHOR) == anchor)[0]
    cell = (place - np.arange(len(data) - LENGTH + 1)) // CELL
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    after = np.append(first[1:], len(cell))
    core = place - cell[first] * CELL
    cores = tx.span_hashes(data, core, core + LENGTH - CELL + 1)
    return first, after - first, cores, tx.span_hashes(data, first, after + LENGTH - 1)


def _cells(contents: DataFrame) -> DataFrame:
    """The cells of all stretches in ``contents``."""
    names = ["anchor", "content", "first", "windows", "core", "hull"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = batch.column("anchor").to_numpy().view(np.uint64)
            found = [
                _find_cells(np.frombuffer(own.as_buffer(), np.uint8), anchor)
                for own, anchor in zip(batch.column("bytes"), anchors)
            ]
            if found:
                first, windows, core, hull = (np.concatenate(c) for c in zip(*found))
                place = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                stretch = [batch.column(c).take(place) for c in names[:2]]
                sizes = [pa.array(x.astype(np.int32)) for x in (first, windows)]
                yield pa.RecordBatch.from_arrays([*stretch, *sizes, tx.longs(core), tx.longs(hull)], names=names)

    return contents.mapInArrow(run, "anchor long, content long, first int, windows int, core long, hull long")


def _windows(parts: DataFrame) -> DataFrame:
    """``hull``, ``at`` and the hash of every window of ``parts`` (``hull``, ``bytes``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own in batch.column("bytes"):
                data = np.frombuffer(own.as_buffer(), np.uint8)
                at = np.arange(len(data) - LENGTH + 1)
                found.append((at, tx.span_hashes(data, at, at + LENGTH)))
            if found:
                at, hashes = (np.concatenate(c) for c in zip(*found))
                place = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                columns = [batch.column("hull").take(place), pa.array(at.astype(np.int32)), tx.longs(hashes)]
                yield pa.RecordBatch.from_arrays(columns, names=["hull", "at", "window"])

    return parts.select("hull", "bytes").mapInArrow(run, "hull long, at int, window long")


def _by_cells(contents: DataFrame) -> DataFrame:
    """The same for anchors with very many stretches, which are cut into cells first.

    Equal windows lie in cells with equal cores. A cell whose core occurs once has nothing repeated, and
    one whose hull occurs again is repeated as a whole. Only where cells share a core but not
    the hull, at the edges of a repeated passage, is every window counted by its hash.
    """
    cells = cut_lineage(_cells(contents))
    example = F.min(F.struct("anchor", "content", "first", "windows")).alias("example")
    hulls = cut_lineage(cells.groupBy("core", "hull").agg(F.count(F.lit(1)).alias("n"), example))
    edges = hulls.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
    edges = join_small(hulls, edges.where("kinds > 1 AND least = 1").select("core"), "core", "left_semi")
    size = F.col("windows") + F.lit(LENGTH - 1)
    parts = edges.select("hull", "example.*").join(contents, ["anchor", "content"])
    windows = cut_lineage(_windows(parts.select("hull", F.substring("bytes", F.col("first") + 1, size).alias("bytes"))))
    repeated = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    shared = join_small(windows, repeated, "window", "left_semi").groupBy("hull").agg(F.collect_list("at").alias("at"))
    whole = F.sequence(F.lit(0), F.col("example.windows") - 1)
    found = hulls.join(shared, "hull", "left").select("hull", F.when(F.col("n") > 1, whole).otherwise(F.col("at")).alias("at"))
    judged = join_small(cells, cut_lineage(found.where("at IS NOT NULL")), "hull")
    at = F.transform("at", lambda x: x + F.col("first"))
    return judged.groupBy("anchor", "content").agg(F.sort_array(F.flatten(F.collect_list(at))).alias("at"))


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """Stretches with repeated windows: their row, ``start``, ``windows``, and the windows ``at``; null for all."""
    found = cut_lineage(stretches(texts))
    anchors = found.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("mixed")
    )
    found = cut_lineage(found.join(anchors.where("n > 1").drop("n"), "anchor"))
    whole = found.where(~F.col("mixed")).select(*ROW, "start", "windows", F.lit(None).cast("array<int>").alias("at"))

    mixed = found.where("mixed")
    example = F.min(F.struct("key", "version", "start", "windows"))
    kinds = cut_lineage(
        mixed.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), example.alias("example"))
    )
    sizes = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.count_if(F.col("n") == 1).alias("single"))
    wanted = kinds.join(sizes.where("single > 0"), "anchor")
    wanted = cut_lineage(wanted.select("anchor", "content", "n", "kinds", "example.*"))
    total = wanted.where(F.col("kinds") <= HOT_STRETCHES).agg(F.sum(F.col("windows") + LENGTH)).first()[0] or 0
    shared = _by_suffixes(
        _contents(texts, wanted.where(F.col("kinds") <= HOT_STRETCHES)), total // BLOCK_BYTES + 1
    )
    hot = wanted.where(F.col("kinds") > HOT_STRETCHES)
    if not hot.isEmpty():
        shared = shared.union(_by_cells(cut_lineage(_contents(texts, hot))))
    shared = kinds.select("anchor", "content", "n").join(cut_lineage(shared), ["anchor", "content"], "left")
    at = F.when(F.col("n") == 1, F.coalesce("at", F.array().cast("array<int>")))
    judged = mixed.join(shared.select("anchor", "content", at.alias("at")), ["anchor", "content"])
    return whole.union(judged.where("at IS NULL OR size(at) > 0").select(*ROW, "start", "windows", "at"))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each row as the runs of bytes that they cover."""
    for batch in batches:
        spans = []
        for found in batch.column("found").to_pylist():
            starts, ends = [], []
            for part in found:
                at = part["at"]
                first = part["start"]
                if at is None:
                    starts.append([first])
                    ends.append([first + part["windows"] - 1 + LENGTH])
                else:
                    starts.append(np.array(at) + first)
                    ends.append(np.array(at) + first + LENGTH)
            starts, ends = np.sort(np.concatenate(starts)), np.sort(np.concatenate(ends))
            gap = np.flatnonzero(starts[1:] > ends[:-1])
            runs = zip(starts[np.r_[0, gap + 1]], ends[np.r_[gap, len(ends) - 1]])
            spans.append([{"start": int(a), "end": int(b)} for a, b in runs])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ROW), pa.array(spans, kind)], names=[*ROW, "removed"]
        )


def remove_repeats(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """``documents`` with ``removed`` (runs of bytes, ``start`` to before ``end``) and ``kept`` (the other bytes).

    A byte goes when a string of ``LENGTH`` bytes around it also starts at another place of
    the corpus, in the same text or another, before anything is removed. Matches lie within
    one text. ``kept`` is binary because a cut may fall inside a character. A null text is
    empty; a text without repeats has no runs. Equal rows are copies of each other.
    """
    named = documents.drop("removed", "kept")
    texts = documents.select(F.col(key).alias("key"), F.hash("text").alias("version"), "text")
    found = repeated_stretches(texts).groupBy(*ROW)
    found = found.agg(F.collect_list(F.struct("start", "windows", "at")).alias("found"))
    schema = texts.select(*ROW, F.array().cast(RUNS).alias("removed")).schema
    spans = cut_lineage(found.mapInArrow(_merge, schema))
    own = F.struct(*[F.col(f"`{c}`") for c in named.columns]).alias("_row")
    rows = documents.select(own, F.col(key).alias("key"), F.hash("text").alias("version"))
    joined = _join_rows(rows, spans, "removed", "left")
    data = F.coalesce(F.col("_row.text"), F.lit("")).cast("binary")
    removed = F.coalesce("removed", F.array().cast(RUNS))
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(removed, lambda r: r["end"]))
    ends = F.concat(F.transform(removed, lambda r: r["start"]), F.array(F.octet_length(data).cast("long")))
    pieces = F.zip_with(begins, ends, lambda a, b: F.substring(data, a + 1, b - a))
    kept = F.aggregate(pieces, F.lit(b""), lambda a, b: F.concat(a, b))
    return joined.select("_row.*", removed.alias("removed"), kept.alias("kept"))


def summarise(cleaned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Sizes and a checksum for each row of ``remove_repeats``."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cleaned.select(
        key,
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

"""Profiling a collection of raw files: sizes, first lines and line counts.

File sizes come from the ``binaryFile`` source with only ``path`` and ``length``
selected, so file contents are never read. Previews open each file and read only its
first lines, in tasks spread over the files. Line counts read every line through the
compression codec (a gzip file is one task).
"""

from __future__ import annotations

import gzip
import io
from urllib.parse import quote
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.sources.paths import relative_path


def file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """(path, file, dataset, bytes) for every file under ``root``; ``file`` is relative to
    the root and ``dataset`` is its first folder. Hidden and marker files are skipped."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )
    rel = relative_path(F.col("path"), root)
    return files.select(
        "path",
        rel.alias("file"),
        F.substring_index(rel, "/", 1).alias("dataset"),
        F.col("length").alias("bytes"),
    )


def dataset_sizes(catalog: DataFrame, depth: int = 1) -> DataFrame:
    """Files and bytes per folder prefix of ``depth`` levels (1: per dataset)."""
    prefix = F.substring_index("file", "/", depth)
    return catalog.groupBy(prefix.alias("dataset")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").cast("long").alias("bytes")
    )


def _file_uri(path: str) -> str:
    """A percent-encoded URI for a path as Spark reports it ('file:/x', 'hdfs://nn/x' or
    '/x'), so that characters such as '%' in partition folder names survive parsing."""
    scheme, sep, rest = path.partition(":")
    if not sep or "/" in scheme:
        scheme, rest = "file", path
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)  # Arrow's name for the same store
    if not rest.startswith("//"):
        rest = "//" + rest
    return scheme + ":" + quote(rest, safe="/:@=+,;~-_.")


def _open_text(path: str) -> io.TextIOBase:
    import pyarrow.fs as pafs

    fs, inner = pafs.FileSystem.from_uri(_file_uri(path))
    raw = fs.open_input_file(inner)
    magic = raw.read(2)
    raw.seek(0)
    stream = gzip.GzipFile(fileobj=raw) if magic == b"\x1f\x8b" else raw
    return io.TextIOWrapper(stream, encoding="utf-8", errors="replace", newline="")


def _head_lines(n: int):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, file, dataset in zip(batch["path"], batch["file"], batch["dataset"]):
                with _open_text(path) as fh:
                    for i, line in enumerate(fh, start=1):
                        if i > n:
                            break
                        out.append((dataset, file, i, line.rstrip("\r\n")))
            yield pd.DataFrame(out, columns=["dataset", "file", "line_no", "line"])

    return read


def preview_files(catalog: DataFrame, n: int = 3) -> DataFrame:
    """The first n lines (decompressed) of every file in ``catalog``.

    Each task opens its files and reads only their first lines, so the cost follows the
    number of files, not their size.
    """
    files = catalog.select("path", "file", "dataset").repartition("path")
    return files.mapInPandas(
        _head_lines(n), "dataset string, file string, line_no int, line string"
    )


def read_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """(dataset, file, line) for every line of every file under ``root``, decompressed."""
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    rel = relative_path(F.col("path"), root)
    return lines.select(
        F.substring_index(rel, "/", 1).alias("dataset"), rel.alias("file"), F.col("value").alias("line")
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Lines per file, per dataset and overall (a rollup; null marks the subtotal)."""
    return lines.rollup("dataset", "file").agg(F.count(F.lit(1)).alias("lines"))


def dataset_line_counts(
    catalog: DataFrame, lines: DataFrame, header_datasets: Sequence[str] = ()
) -> DataFrame:
    """Per dataset: files, lines, header lines and data rows.

    Every non-empty file of a dataset listed in ``header_datasets`` starts with one header
    line; data rows are the remaining lines.
    """
    per_file = lines.groupBy("dataset", "file").agg(F.count(F.lit(1)).alias("lines"))
    files = catalog.groupBy("dataset").agg(F.count(F.lit(1)).alias("files"))
    has_header = F.col("dataset").isin(*header_datasets) if header_datasets else F.lit(False)
    per_dataset = per_file.groupBy("dataset").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.count_if(F.col("lines") > 0).alias("_nonempty"),
    )
    return (
        files.join(per_dataset, "dataset", "left")
        .select(
            "dataset",
            F.col("files").cast("long").alias("files"),
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
            F.when(has_header, F.coalesce("_nonempty", F.lit(0))).otherwise(0).cast("long").alias("header_lines"),
        )
        .withColumn("data_rows", F.col("lines") - F.col("header_lines"))
    )


def profile_report(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """One long-form report of a raw collection: file sizes, dataset sizes, previews,
    and line counts per file and per dataset.

    Columns: section, dataset, file, line_no, text, value.
    """
    catalog = file_catalog(spark, root)
    lines = read_file_lines(spark, root)

    def rows(section: str, df: DataFrame, file=None, line_no=None, text=None, value=None):
        return df.select(
            F.lit(section).alias("section"),
            F.col("dataset").cast("string").alias("dataset"),
            (F.col(file) if file else F.lit(None)).cast("string").alias("file"),
            (F.col(line_no) if line_no else F.lit(None)).cast("int").alias("line_no"),
            (F.col(text) if text else F.lit(None)).cast("string").alias("text"),
            (F.col(value) if value else F.lit(None)).cast("long").alias("value"),
        )

    counts = line_counts(lines)
    parts = [
        rows("file_bytes", catalog, file="file", value="bytes"),
        rows("dataset_bytes", dataset_sizes(catalog), value="bytes"),
        rows("preview", preview_files(catalog, n), file="file", line_no="line_no", text="line"),
        rows("file_lines", counts.where(F.col("file").isNotNull()), file="file", value="lines"),
        rows(
            "dataset_lines",
            counts.where(F.col("file").isNull() & F.col("dataset").isNotNull()),
            value="lines",
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

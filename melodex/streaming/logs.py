"""Streaming ingest of the mismatch and accepted logs with a quarantine for bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from melodex.sources.logs import ACCEPTED_LAYOUT, MISMATCH_LAYOUT, parse_entries
from melodex.streaming.batches import read_runs, write_run

LOG_SCHEMA = "log_file string, line_no long, line string"
ENTRY_COLUMNS = ["log_file", "line_no", "kind", "song_id", "track_id", "malformed"]


def log_stream(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Log lines (log_file, line_no, line) appended to ``source`` as a stream."""
    return spark.readStream.schema(LOG_SCHEMA).format(fmt).load(source)


def parse_log_entries(lines: DataFrame) -> DataFrame:
    """Entries of both logs: ``kind`` ('mismatch' or 'accepted'), ids, ``malformed`` and
    the raw line; lines that are entries of neither log are dropped."""
    out = None
    for layout in (MISMATCH_LAYOUT, ACCEPTED_LAYOUT):
        df = parse_entries(lines, layout, keep_line=True).select(
            "log_file",
            "line_no",
            F.lit(layout.kind).alias("kind"),
            "song_id",
            "track_id",
            "malformed",
            "line",
        )
        out = df if out is None else out.unionByName(df)
    return out


def _write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each batch writes a new run in each table; readers keep one run per batch.
        batch = batch.persist()
        try:
            write_run(batch.select(*ENTRY_COLUMNS), f"{out}/entries", batch_id)
            write_run(
                batch.where("malformed").select("log_file", "line_no", "kind", "line"),
                f"{out}/quarantine",
                batch_id,
            )
        finally:
            batch.unpersist()

    return write


def start_log_ingest(
    lines: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse log lines as they arrive into ``out/entries``; malformed entries also go,
    whole line kept, to ``out/quarantine``."""
    writer = (
        parse_log_entries(lines)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(out))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_entries(spark: SparkSession, out: str) -> DataFrame:
    """All parsed entries written by ``start_log_ingest``."""
    return read_runs(spark, f"{out}/entries").select(*ENTRY_COLUMNS)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """All quarantined (malformed) entry lines written by ``start_log_ingest``."""
    return read_runs(spark, f"{out}/quarantine").select("log_file", "line_no", "kind", "line")

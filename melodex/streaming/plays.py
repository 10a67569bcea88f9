"""Streaming clean-up of play triplets and running totals per song or listener.

The play files arrive in a folder and are read as a stream under the declared triplet
schema; the blocklist is a static table joined to every micro-batch (a stream-static
anti join, broadcast when its checked size allows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from melodex.operators import cleaning
from melodex.sources.text import PLAY_SCHEMA
from melodex.streaming.batches import write_run


def play_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Play triplets appended to ``source`` as a streaming DataFrame."""
    reader = spark.readStream.schema(PLAY_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("sep", "\t").option("header", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def start_clean_plays(
    plays: DataFrame,
    blocklist: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the plays of unblocked songs to a Parquet table at ``sink``.

    The file sink records committed batches in its own log, so together with the
    checkpoint a restart neither loses nor repeats rows.
    """
    cleaned = cleaning.clean_interactions(plays, blocklist)
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _write_updates(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_run(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), out, batch_id)

    return write


def start_running_totals(
    plays: DataFrame,
    blocklist: DataFrame,
    key: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep total plays and rows per ``key`` over the cleaned stream.

    The aggregate state lives in the checkpointed state store, where ``current_totals`` reads
    it. Each micro-batch also writes the keys it changed (update mode) to its own folder
    under ``out``, for jobs that follow changes.
    """
    cleaned = cleaning.clean_interactions(plays, blocklist)
    totals = cleaned.groupBy(key).agg(
        F.coalesce(F.sum("play_count"), F.lit(0)).cast("long").alias("total_plays"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_updates(out))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_totals(spark: SparkSession, checkpoint: str, key: str) -> DataFrame:
    """(``key``, total_plays, n_rows) as of the last finished batch of ``start_running_totals``.

    Read from the state store of the stream at ``checkpoint``, which holds one row per key
    however many batches there have been. The stream must have finished a batch.
    """
    state = spark.read.format("statestore").load(checkpoint)
    total, rows = (F.col("value").getField(name) for name in ("sum", "count"))
    return state.select(
        F.col("key").getField(key).alias(key),
        F.coalesce(total, F.lit(0)).cast("long").alias("total_plays"),
        rows.cast("long").alias("n_rows"),
    )

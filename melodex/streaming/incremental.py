"""Incremental loading of delivered play files into the cleaned play table.

Each delivery has a name. Its cleaned rows are written as a new run folder of the table,
and the (delivery, run) pair is then appended to a ledger. A delivery already in the
ledger is skipped. Readers take, per delivery, the one ledgered run with the smallest
id, so a run left behind by an interrupted load, or by two concurrent loads of the same
delivery, never adds rows. Nothing is deleted or overwritten.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.operators import cleaning
from melodex.plans.joins import join_small
from melodex.streaming.batches import read_ledger, write_run


def _folder_name(name: str) -> str:
    """A folder of its own for every delivery name, whatever characters are in it."""
    return "d_" + sha256(name.encode()).hexdigest()[:40]


def applied_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """The name (``delivery``) of each delivery in the ledger of ``table``."""
    ledger = read_ledger(spark, f"{table}/_ledger")
    if ledger is None:
        return spark.createDataFrame([], "delivery string")
    return ledger.select("delivery").distinct()


def apply_delivery(
    spark: SparkSession, table: str, name: str, plays: DataFrame, blocklist: DataFrame
) -> bool:
    """Clean and add one delivery to ``table``; returns False when it was already applied."""
    if not applied_deliveries(spark, table).where(F.col("delivery") == name).isEmpty():
        return False
    folder = _folder_name(name)
    run = write_run(cleaning.clean_interactions(plays, blocklist), f"{table}/data", folder)
    record = spark.createDataFrame(
        [(name, folder, run)], "delivery string, batch string, run string"
    ).withColumn("applied_at", F.current_timestamp())
    record.write.mode("append").parquet(f"{table}/_ledger")
    return True


def cleaned_table(spark: SparkSession, table: str) -> DataFrame:
    """The cleaned play rows of every applied delivery, one run each."""
    ledger = read_ledger(spark, f"{table}/_ledger")
    if ledger is None:
        return spark.createDataFrame([], "user_id string, song_id string, play_count int")
    chosen = ledger.groupBy("delivery").agg(F.min(F.struct("run", "batch")).alias("first"))
    data = spark.read.option("basePath", f"{table}/data").parquet(f"{table}/data")
    data = data.withColumn("batch", F.col("batch").cast("string"))
    runs = chosen.select("first.batch", "first.run")
    return join_small(data, runs, ["batch", "run"], "left_semi").select(
        "user_id", "song_id", "play_count"
    )

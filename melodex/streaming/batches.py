"""Per-batch output folders that survive interrupted and replayed writes.

A micro-batch (or delivery) writes its rows to a new folder ``<out>/batch=<id>/run=<uuid>``
and then adds one line to the ledger ``<out>/_ledger``. Readers take, per batch, the one
recorded run with the smallest id. A run that was interrupted is not in the ledger and is
never read; a batch replayed after its run was recorded adds a second run that loses. Nothing
is deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.plans.joins import join_small


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None while nothing has been recorded there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_run(df: DataFrame, out: str, batch: str | int) -> str:
    """Write ``df`` as a new run of ``batch`` under ``out``, then record it; returns the run id."""
    run = "r" + uuid.uuid4().hex  # a letter first keeps partition values typed as strings
    df.write.mode("errorifexists").parquet(f"{out}/batch={batch}/run={run}")
    record = df.sparkSession.createDataFrame([(str(batch), run)], "batch string, run string")
    record.coalesce(1).write.mode("append").parquet(f"{out}/_ledger")
    return run


def read_runs(spark: SparkSession, out: str) -> DataFrame:
    """Rows of one recorded run per batch (columns ``batch`` and ``run``, both string, included)."""
    rows = spark.read.option("basePath", out).parquet(out)
    rows = rows.withColumn("batch", F.col("batch").cast("string"))
    ledger = read_ledger(spark, f"{out}/_ledger")
    if ledger is None:
        return rows.where(F.lit(False))
    chosen = ledger.groupBy("batch").agg(F.min("run").alias("run"))
    return join_small(rows, chosen, ["batch", "run"], "left_semi")

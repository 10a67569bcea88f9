"""Where jobs keep intermediate and output tables.

Jobs that must write a table, or cut a long lineage, use the shared folder named by the
session's checkpoint directory (``spark.checkpoint.dir``). That folder is visible to every
executor, so a written table survives the loss of the executor that wrote it. Each run
takes a fresh sub-folder and overwrites nothing. ``remove_stored`` deletes what this process
has stored, once its results are no longer needed.
"""

from __future__ import annotations

import logging
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from the SparkContext, else from ``spark.checkpoint.dir``. When neither is set,
    a folder inside the session's warehouse (``spark.sql.warehouse.dir``) is used and
    registered as the checkpoint folder, with a warning; on a cluster that is an error when
    the warehouse lies on a local disk.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
            if path.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share; "
                    f"{path} would be a different folder on every machine."
                )
            log.warning("spark.checkpoint.dir is not set; using %s", path)
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/melodex/{job}/{uuid.uuid4().hex}"


# Grid searches fit several pipelines in parallel driver threads; checkpoints are taken
# one at a time so that their file commits never interleave.
_CHECKPOINT_LOCK = threading.Lock()
_STORED: list[str] = []


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in a fresh folder of the shared checkpoint
    folder and return the stored copy.

    One write job computes the rows once (an unpersisted ``checkpoint()`` computes them
    twice); the copy is read back column-pruned, and survives lost executors.
    """
    path = fresh_dir(df.sparkSession, "stored")
    _STORED.append(path)
    with _CHECKPOINT_LOCK:
        return write_table(df, path)


def remove_stored(spark: SparkSession) -> int:
    """Delete the copies that ``cut_lineage`` made in this process; returns how many.

    DataFrames that were built on them can't be read afterwards.
    """
    removed = 0
    while _STORED:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_STORED.pop())
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        removed += bool(files.delete(folder, True))
    return removed


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return a DataFrame reading it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)

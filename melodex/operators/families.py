"""Statistics of wide feature families whose rows hold their values in one array.

A family's columns are known from its schema catalogue. Values are counted by position on the
cluster; correlations come from sums of products of standardised rows. Every task adds up one
matrix per family, so what is shuffled and sent to the driver follows the number of columns,
never the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from melodex.plans.joins import join_small

#: Values of a batch that are widened at a time.
_VALUES = 1 << 22


def with_complete(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """``rows`` (``dataset``, ``feature_values``) of known families, with ``numbers``, the values of the family's
    double columns in order, and ``complete``, whether none of them is null."""
    doubles = F.when(F.col("spark_type") == "double", F.col("position"))
    schemas = catalog.groupBy("dataset").agg(F.sort_array(F.collect_list(doubles)).alias("places"))
    known = join_small(rows, schemas, "dataset")
    numbers = F.transform("places", lambda place: F.get("feature_values", place - 1))
    known = known.withColumn("numbers", numbers).drop("places")
    return known.withColumn("complete", F.forall("numbers", lambda value: value.isNotNull()))


def column_statistics(rows: DataFrame) -> DataFrame:
    """Per ``dataset`` and ``position``: ``n``, ``mean``, ``stddev``, ``min`` and ``max`` of the non-null values,
    and ``n_whole``, ``mean_whole``, ``spread_whole`` (root of the summed squares), ``constant`` over complete rows."""
    values = rows.select("dataset", "complete", F.posexplode("feature_values").alias("place", "value"))
    whole = F.when(F.col("complete"), F.col("value"))
    found = values.groupBy("dataset", (F.col("place") + 1).alias("position")).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("_stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count(whole).alias("n_whole"),
        F.avg(whole).alias("mean_whole"),
        F.sqrt(F.var_pop(whole) * F.count(whole)).alias("spread_whole"),
        (F.min(whole) == F.max(whole)).alias("constant"),
    )
    return found.withColumn("stddev", F.when(F.col("n") > 1, F.col("_stddev"))).drop("_stddev")


@dataclass
class Columns:
    """The double columns of one family: positions, and how to standardise complete rows."""

    positions: np.ndarray
    means: np.ndarray
    scales: np.ndarray


def _double_columns(catalog: DataFrame, statistics: DataFrame) -> dict[str, Columns]:
    """One entry per family with double columns; as many numbers as the attribute files have lines."""
    doubles = catalog.where("spark_type = 'double'").select("dataset", "position")
    rows = doubles.join(statistics, ["dataset", "position"], "left").orderBy("dataset", "position").collect()
    found: dict[str, list] = {}
    for r in rows:
        varies = bool(r.n_whole) and not r.constant and r.spread_whole > 0
        scale = 1 / r.spread_whole if varies else np.nan
        found.setdefault(r.dataset, []).append((r.position, r.mean_whole or 0.0, scale))
    return {name: Columns(*map(np.array, zip(*columns))) for name, columns in found.items()}


def correlations(rows: DataFrame, catalog: DataFrame, statistics: DataFrame) -> DataFrame:
    """Per ``dataset`` and ``position`` of a double column: ``correlations`` with all double columns of the
    family, in order, over its complete rows; null where either column is constant."""
    columns = _double_columns(catalog, statistics)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            names = batch.column("dataset").to_numpy(zero_copy_only=False)
            for name in dict.fromkeys(names):
                own = columns.get(name)
                if own is None:
                    continue
                listed = batch.column("numbers").filter(pa.array(names == name))
                step = max(_VALUES // len(own.positions), 1)
                for at in range(0, len(listed), step):
                    part = listed.slice(at, step)
                    values = part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
                    values = (values - own.means) * np.nan_to_num(own.scales)
                    sums[name] = sums.get(name, 0) + values.T @ values
        for name, matrix in sums.items():
            yield rows_of(name, matrix)

    def rows_of(name: str, matrix: np.ndarray) -> pa.RecordBatch:
        offsets = pa.array(np.arange(len(matrix) + 1) * len(matrix), pa.int32())
        listed = pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))
        places = pa.array(columns[name].positions.astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array([name] * len(matrix)), places, listed], names=["dataset", "position", "sums"])

    def total(rows: pa.Table) -> pa.Table:
        """The sum of one matrix row over all tasks."""
        name, position = rows["dataset"][0].as_py(), rows["position"][0].as_py()
        own = columns[name]
        sums = rows["sums"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).sum(0)
        blank = np.isnan(own.scales) | np.isnan(own.scales[own.positions == position][0])
        values = pa.array(np.clip(sums, -1, 1), mask=blank)
        listed = pa.ListArray.from_arrays(pa.array([0, len(sums)], pa.int32()), values)
        return pa.table({"dataset": [name], "position": pa.array([position], pa.int32()), "correlations": listed})

    summed = rows.where("complete").select("dataset", "numbers").mapInArrow(
        products, "dataset string, position int, sums array<double>"
    )
    return summed.groupBy("dataset", "position").applyInArrow(
        total, "dataset string, position int, correlations array<double>"
    )


def describe_families(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Statistics and correlations of every column in ``catalog``.

    ``rows`` has ``dataset`` and ``feature_values``, where the value at place i belongs to position i and a
    missing one is null; ``catalog`` has ``dataset``, ``position``, ``column_name`` and ``spark_type``, each position
    once. Text columns have only a count. A family without rows keeps its columns with a count of 0.
    """
    known = with_complete(rows, catalog)
    statistics = column_statistics(known)
    keys = ["dataset", "position"]
    double = F.col("spark_type") == "double"
    widths = catalog.groupBy("dataset").agg(F.count_if(double).cast("int").alias("width"))
    joined = (
        catalog.join(statistics, keys, "left")
        .join(correlations(known, catalog, statistics), keys, "left")
        .join(widths, "dataset")
    )
    blank = F.array_repeat(F.lit(None).cast("double"), F.col("width"))
    return joined.select(
        *keys,
        F.col("column_name").alias("feature"),
        "spark_type",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        *[F.when(double, F.col(name)).alias(name) for name in ("mean", "stddev", "min", "max")],
        F.when(double, F.coalesce("correlations", blank)).alias("correlations"),
    )


def class_relevance(rows: DataFrame, catalog: DataFrame, label: str = "genre_label") -> DataFrame:
    """How well each double column in ``catalog`` tells the classes of ``label`` apart, by analysis of variance.

    ``rows`` has ``dataset``, ``feature_values`` and ``label``. Per column, over its non-null values: ``n``,
    ``n_classes``, ``explained`` (the share of the squared deviations that lies between the class means) and
    ``f_value``. Both are null for a constant column or fewer than two classes, and ``f_value`` also
    where nothing varies within the classes. A column without values keeps its row with ``n`` 0.
    """
    keys = ["dataset", "position"]
    values = rows.select("dataset", label, F.posexplode("feature_values").alias("place", "value"))
    classes = (
        values.where("value IS NOT NULL")
        .groupBy("dataset", (F.col("place") + 1).alias("position"), label)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("value").alias("mean"),
            (F.var_pop("value") * F.count(F.lit(1))).alias("within"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    # One row per class and column: their number follows the schemas, not the rows.
    column = Window.partitionBy(*keys)
    overall = F.sum(F.col("n") * F.col("mean")).over(column) / F.sum("n").over(column)
    columns = classes.withColumn("between", F.col("n") * F.pow(F.col("mean") - overall, F.lit(2))).groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("n_classes"),
        (F.sum("between") / (F.sum("between") + F.sum("within"))).alias("_share"),
        (F.min("low") < F.max("high")).alias("_varies"),
    )
    explained = F.when(F.col("_varies") & (F.col("n_classes") > 1), F.col("_share"))
    inside = F.col("n") - F.col("n_classes")
    f_value = F.when(
        (inside > 0) & (1 - F.col("explained") > 1e-9),
        F.col("explained") / (F.col("n_classes") - 1) / ((1 - F.col("explained")) / inside),
    )
    doubles = catalog.where("spark_type = 'double'").select(*keys, F.col("column_name").alias("feature"))
    judged = columns.withColumn("explained", explained).withColumn("f_value", f_value)
    return doubles.join(judged, keys, "left").select(
        *keys,
        "feature",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_classes", F.lit(0)).cast("long").alias("n_classes"),
        "explained",
        "f_value",
    )

"""Per-column statistics and correlation of numeric feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: n (non-null), mean, sample stddev, min and max, as doubles.

    All statistics are computed by a single aggregate pass over the table (no per-column
    jobs and no row expansion); the one-row result is then turned into one row per column.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    per_col = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(per_col))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric columns, in schema order, except those in ``exclude``."""
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in skip
    ]


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All-pairs Pearson correlation as rows (a, b, r) over rows without nulls.

    ``r`` is null when either column is constant, also on the diagonal, and when fewer than
    two rows are complete. Columns are first brought to the range 0 to 1, so that a small
    spread is not lost next to a large mean. MLlib computes the matrix in one distributed
    pass; only its coefficients reach the driver.
    """
    complete = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]).dropna()
    ends = complete.agg(*[f(f"c{i}") for i in range(len(cols)) for f in (F.min, F.max)]).first()
    low, high = ends[::2], ends[1::2]
    varying = [i for i in range(len(cols)) if low[i] is not None and low[i] < high[i]]
    found = {}
    if varying:
        scaled = [(F.col(f"c{i}") - low[i]) / (high[i] - low[i]) for i in varying]
        vectors = complete.select(array_to_vector(F.array(*scaled)).alias("v"))
        matrix = Correlation.corr(vectors, "v", "pearson").head()[0].toArray()
        found = {(i, j): float(matrix[x][y]) for x, i in enumerate(varying) for y, j in enumerate(varying)}
    rows = [(a, b, found.get((i, j))) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "a string, b string, r double")

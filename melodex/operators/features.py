"""Feature vectors, scaling and principal components, fitted on training rows only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL_COLUMNS = ("label", "genre_label", "label_index", "prediction")


class LabelLeakError(ValueError):
    """A feature list names a label column."""


def check_features(cols: Sequence[str], labels: Sequence[str] = LABEL_COLUMNS) -> list[str]:
    """Return ``cols`` as a list, rejecting any label column (case-insensitive, as Spark
    resolves names)."""
    lowered = {c.lower() for c in labels}
    leaked = [c for c in cols if c.lower() in lowered]
    if leaked:
        raise LabelLeakError(f"label column(s) among features: {leaked}")
    return list(cols)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no null among ``cols``."""
    return df.dropna(subset=list(cols))


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Add ``out`` = array<double> of ``cols`` in the given order, for rows with no null."""
    cols = check_features(cols)
    return complete_rows(df, cols).withColumn(
        out, F.array(*[F.col(c).cast("double") for c in cols])
    )


def feature_pipeline(
    cols: Sequence[str], k: int = 5, out: str = "features", with_pca: bool = True
) -> Pipeline:
    """Assemble, divide by training standard deviation (no centring), project on k
    principal components. Rows with a null feature are skipped."""
    cols = check_features(cols)
    stages = [
        VectorAssembler(inputCols=list(cols), outputCol="_raw", handleInvalid="skip"),
        StandardScaler(
            inputCol="_raw", outputCol="_scaled" if with_pca else out, withStd=True, withMean=False
        ),
    ]
    if with_pca:
        stages.append(SignedPCA(k=k, inputCol="_scaled", outputCol=out))
    return Pipeline(stages=stages)


def training_std(train: DataFrame, cols: Sequence[str]) -> list[float]:
    """Sample standard deviation of each column over ``train`` (one aggregate)."""
    row = train.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in cols]).head()
    return [float(row[c]) if row[c] is not None else 0.0 for c in cols]


def scale_by(cols: Sequence[str], std: Sequence[float]) -> Column:
    """array<double> of each column divided by its std, 0.0 where the std is 0."""
    return F.array(
        *[
            (F.col(c).cast("double") / F.lit(s)) if s != 0 else F.lit(0.0)
            for c, s in zip(cols, std)
        ]
    )


@dataclass
class Projection:
    """Principal axes (columns of ``axes``) of scaled training vectors."""

    axes: np.ndarray

    def project(self, arr: Column) -> Column:
        """array<double> of dot products of ``arr`` with each axis (no centring)."""
        d, k = self.axes.shape
        return F.array(
            *[
                F.aggregate(
                    F.zip_with(
                        arr,
                        F.array(*[F.lit(float(self.axes[i, j])) for i in range(d)]),
                        lambda x, w: x * w,
                    ),
                    F.lit(0.0),
                    lambda acc, y: acc + y,
                )
                for j in range(k)
            ]
        )


def signed_axes(axes: np.ndarray) -> np.ndarray:
    """Flip each axis so that its largest-magnitude entry is positive."""
    out = axes.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def covariance(vectors: DataFrame, col: str) -> np.ndarray:
    """Sample covariance matrix (divisor n-1) of a vector column.

    The Pearson correlation matrix and the per-column standard deviations are reduced on
    the cluster in one pass each; only the d x d result reaches the driver. Entries of a
    constant column are 0.
    """
    corr = Correlation.corr(vectors, col, "pearson").head()[0].toArray()
    std = np.array(
        vectors.select(Summarizer.std(F.col(col)).alias("s")).head()["s"].toArray()
    )
    corr = np.where(np.isnan(corr), 0.0, corr)
    return corr * np.outer(std, std)


def principal_axes(vectors: DataFrame, col: str, k: int) -> np.ndarray:
    """Unit eigenvectors of the sample covariance for its k largest eigenvalues, as the
    columns of a d x k matrix, each signed so its largest-magnitude entry is positive."""
    values, vecs = np.linalg.eigh(covariance(vectors, col))
    order = np.argsort(values)[::-1][:k]
    return signed_axes(vecs[:, order])


def fit_projection(train: DataFrame, arr: str, k: int = 5) -> Projection:
    """Fit k principal axes of the sample covariance of the array column ``train[arr]``."""
    vec = train.select(array_to_vector(arr).alias("_v"))
    return Projection(principal_axes(vec, "_v", k))


class SignedPCA(Estimator, HasInputCol, HasOutputCol):
    """Principal components with deterministic signs, usable as a pipeline stage.

    Unlike MLlib's ``PCA`` it solves the small eigenproblem with NumPy on the driver,
    which is safe when a grid search fits several pipelines in parallel threads.
    The projection is not centred.
    """

    k = Param(Params._dummy(), "k", "number of principal components", TypeConverters.toInt)

    def __init__(self, k: int = 5, inputCol: str = "features", outputCol: str = "pca"):
        super().__init__()
        self._set(k=k, inputCol=inputCol, outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> "SignedPCAModel":
        axes = principal_axes(
            dataset.select(self.getInputCol()), self.getInputCol(), self.getOrDefault(self.k)
        )
        model = SignedPCAModel(axes)
        model._set(inputCol=self.getInputCol(), outputCol=self.getOutputCol())
        return model


class SignedPCAModel(Model, HasInputCol, HasOutputCol):
    """Projects a vector column on fixed principal axes."""

    def __init__(self, axes: np.ndarray | None = None):
        super().__init__()
        self.axes = axes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        arr = vector_to_array(F.col(self.getInputCol()))
        projected = Projection(self.axes).project(arr)
        return dataset.withColumn(self.getOutputCol(), array_to_vector(projected))


def probability_of_one(col: str = "probability") -> Column:
    """The second entry of an MLlib probability vector (class 1) as a double."""
    return vector_to_array(F.col(col)).getItem(1)

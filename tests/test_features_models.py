import numpy as np
import pytest
from pyspark.sql import functions as F
from melodex.operators import features


def test_label_columns_are_rejected(spark):
    df = spark.createDataFrame([(1.0, "Rock")], "f1 double, genre_label string")
    with pytest.raises(features.LabelLeakError):
        features.assemble(df, ["f1", "genre_label"])
    with pytest.raises(features.LabelLeakError):
        features.feature_pipeline(["f1", "Label"])


def test_signed_pca_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    df = spark.createDataFrame([(list(map(float, r)),) for r in x], "a array<double>")
    proj = features.fit_projection(df, "a", k=3)
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    v = v[:, np.argsort(w)[::-1][:3]]
    for j in range(3):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] *= -1
    assert np.allclose(proj.axes, v, atol=1e-8)
    got = np.array([r.p for r in df.select(proj.project(F.col("a")).alias("p")).collect()])
    assert np.allclose(got, x @ v, atol=1e-8)


def test_changing_labels_never_changes_vectors(spark):
    df = spark.createDataFrame([("t", "Rock", 1.0, 2.0)], "k string, genre_label string, a double, b double")
    relabelled = df.withColumn("genre_label", F.lit("Pop"))
    assert features.assemble(df, ["a", "b"]).first().features == features.assemble(relabelled, ["a", "b"]).first().features


def _planted(spark, n=600, seed=1):
    # Made-up feature rows for the test: the label depends on the first two columns.
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = (x[:, 0] + 0.5 * x[:, 1] > 0.8).astype(int)
    rows = [(f"k{i}", int(y[i]), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "key string, label int, f1 double, f2 double, f3 double, f4 double")


def test_class_report_of_the_genre_forest(spark, data_root):
    from melodex.plans import models

    rows = models.genre_forest_class_report(spark, f"{data_root}/sf0.01").collect()
    by = {name: [r for r in rows if r.training == name] for name in ("as_is", "balanced")}
    assert {r.genre_label for r in by["as_is"]} == {r.genre_label for r in by["balanced"]}
    tested = {name: sum(r.n_predicted for r in own) for name, own in by.items()}
    assert tested["as_is"] == tested["balanced"] > 0
    assert all(r.n_correct <= min(r.n_true, r.n_predicted) for r in rows)
    assert all(r.recall == (r.n_correct / r.n_true if r.n_true else None) for r in rows)
    most = max(by["as_is"], key=lambda r: r.n_true)
    again = next(r for r in by["balanced"] if r.genre_label == most.genre_label)
    assert again.n_predicted < most.n_predicted

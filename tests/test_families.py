"""Statistics of whole feature families against NumPy."""

import duckdb
import numpy as np
import pytest

import oracle
from melodex.operators import families
from melodex.plans import families as jobs

CATALOG = "dataset string, position int, column_name string, spark_type string"


def by_hand(values, doubles):
    """Correlations of the double columns over rows without a null in them."""
    whole = values[~np.isnan(values[:, doubles]).any(1)][:, doubles]
    varying = len(whole) > 0 and whole.min(0) < whole.max(0)
    found = np.full((len(doubles), len(doubles)), np.nan)
    if np.any(varying):
        places = np.flatnonzero(varying)
        found[np.ix_(places, places)] = np.corrcoef(whole[:, places], rowvar=False)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_narrow_and_wide_families(spark, scale):
    folder = oracle.sf_dir(scale)
    found = {(r.dataset, r.position): r for r in jobs.feature_family_statistics(spark, folder).collect()}
    con = duckdb.connect()
    attributes = con.sql(f"SELECT * FROM '{folder}/feature_attributes.parquet'").fetchall()
    assert len(found) == len({(a, n) for a, n, name, _ in attributes if name.strip("'") != "track_ref"})
    for family in ("zero-crossings", "beat-histogram", "pitch-classes"):
        data = con.sql(
            f"SELECT feature_values FROM '{folder}/family_features.parquet' WHERE feature_file = 'audio-{family}-all-v1.0.csv'"
        ).fetchall()
        dataset = f"audio_{family.replace('-', '_')}_all"
        own = [r for (name, _), r in sorted(found.items()) if name == dataset]
        values = np.array([[np.nan if v is None else v for v in (row or [])] for (row,) in data if row], dtype=float)
        doubles = [i for i, r in enumerate(own) if r.spark_type == "double"]
        matrix = by_hand(values, doubles) if doubles else None
        for i, r in enumerate(own):
            column = values[:, i][~np.isnan(values[:, i])]
            assert r.n == len(column)
            if r.spark_type == "string":
                assert (r.mean, r.stddev, r.min, r.max, r.correlations) == (None,) * 5
                continue
            assert (r.mean, r.stddev) == pytest.approx((column.mean(), column.std(ddof=1)), rel=1e-9, abs=1e-12)
            assert (r.min, r.max) == (column.min(), column.max())
            got = np.array([np.nan if v is None else v for v in r.correlations])
            assert np.allclose(got, matrix[doubles.index(i)], atol=1e-6, equal_nan=True)


def test_constant_null_and_missing_values(spark):
    catalog = [("f", i + 1, f"c{i}", "string" if i == 3 else "double") for i in range(5)] + [("none", 1, "x", "double")]
    rows = [
        ("f", [1.0, 7.0, 1e9 + 1, None, 2.0]),
        ("f", [2.0, 7.0, 1e9 + 2, 5.0, 1.0]),
        ("f", [4.0, 7.0, 1e9 + 4, 5.0, 9.0]),
        ("f", [None, 8.0, 3.0, 5.0, 1.0]),
        ("f", [3.0]),
        ("f", None),
        ("other", [1.0]),
    ]
    frame = spark.createDataFrame(rows, "dataset string, feature_values array<double>").repartition(3)
    found = families.describe_families(frame, spark.createDataFrame(catalog, CATALOG)).collect()
    by = {(r.dataset, r.position): r for r in found}
    assert len(by) == 6 and [by["f", i].n for i in range(1, 6)] == [4, 4, 4, 3, 4]
    assert by["none", 1].n == 0 and by["none", 1].correlations == [None] and by["none", 1].mean is None
    assert by["f", 4].correlations is None and by["f", 2].correlations == [None] * 4
    first = by["f", 1].correlations
    assert first[0] == pytest.approx(1) and first[1] is None and first[2] == pytest.approx(1, abs=1e-6)
    assert first[3] == pytest.approx(np.corrcoef([1, 2, 4], [2, 1, 9])[0, 1], abs=1e-9)


def test_comparison_of_families(spark):
    found = {r.dataset: r for r in jobs.feature_family_genre_comparison(spark, oracle.sf_dir("sf0.01")).collect()}
    assert len(found) == 13
    mfcc = found["audio_mfcc_summary_all"]
    assert (mfcc.n_features, found["audio_beat_histogram_all"].n_features) == (26, 1440)
    assert found["audio_pitch_classes_all"].n_features == 0 and found["audio_pitch_classes_all"].auc is None
    from melodex.plans import models

    train, test, cols = models.binary_parts(spark, oracle.sf_dir("sf0.01"))
    assert (mfcc.n_train, mfcc.n_test) == (train.dropna(subset=cols).count(), test.dropna(subset=cols).count())
    assert all(r.auc is None or 0 <= r.auc <= 1 for r in found.values()) and mfcc.auc > 0.5


def relevance_by_hand(values, labels):
    """Share of the squared deviations between class means, and the F value."""
    groups = [values[labels == g] for g in np.unique(labels)]
    total = np.square(values - values.mean()).sum()
    share = sum(len(g) * (g.mean() - values.mean()) ** 2 for g in groups) / total
    return share, (share / (len(groups) - 1)) / ((1 - share) / (len(values) - len(groups)))


def test_relevance_of_made_up_columns(spark):
    rng = np.random.default_rng(5)
    labels = np.array(["rock", "jazz", "folk"])[rng.integers(0, 3, 300)]
    told = (labels == "jazz") * 2.0 + rng.normal(size=300) + 1e6
    noise = rng.normal(size=300)
    rows = [
        ("f", g, [float(a), None if i % 7 == 0 else float(b), 4.0, float(g == "rock"), None])
        for i, (g, a, b) in enumerate(zip(labels, told, noise))
    ]
    rows += [("one", "rock", [1.0]), ("one", "rock", [2.0]), ("pair", "rock", [1.0]), ("pair", "jazz", [2.0]), ("unknown", "rock", [1.0])]
    catalog = [("f", i + 1, f"c{i}", "double") for i in range(6)] + [("f", 7, "t", "string")]
    catalog += [(name, 1, "x", "double") for name in ("one", "pair", "none")]
    frame = spark.createDataFrame(rows, "dataset string, genre_label string, feature_values array<double>").repartition(4)
    found = families.class_relevance(frame, spark.createDataFrame(catalog, CATALOG)).collect()
    by = {(r.dataset, r.position): (r.n, r.n_classes, r.explained, r.f_value) for r in found}
    assert len(by) == len(found) == 9
    some = np.arange(300) % 7 != 0
    assert by["f", 1] == (300, 3, *(pytest.approx(v, rel=1e-6) for v in relevance_by_hand(told, labels)))
    assert by["f", 2] == (some.sum(), 3, *(pytest.approx(v, rel=1e-6) for v in relevance_by_hand(noise[some], labels[some])))
    assert by["f", 3] == (300, 3, None, None)
    assert by["f", 4] == (300, 3, pytest.approx(1), None)
    assert by["f", 5] == by["f", 6] == by["none", 1] == (0, 0, None, None)
    assert by["one", 1] == (2, 1, None, None) and by["pair", 1] == (2, 2, pytest.approx(1), None)


def test_relevance_of_all_features(spark):
    folder = oracle.sf_dir("sf0.01")
    rows = jobs.genre_feature_relevance(spark, folder).collect()
    doubles = jobs.family_catalog(spark, folder).where("spark_type = 'double'").count()
    assert len({(r.dataset, r.position) for r in rows}) == len(rows) == doubles
    assert all(0 <= r.explained <= 1 for r in rows if r.explained is not None)
    labelled = jobs.genres.labelled_table(spark, folder).toPandas()
    for r in (r for r in rows if r.dataset == jobs.MFCC):
        kept = labelled[[r.feature, "genre_label"]].dropna()
        share, f_value = relevance_by_hand(kept[r.feature].to_numpy(), kept.genre_label.to_numpy())
        assert (r.n, r.n_genres) == (len(kept), kept.genre_label.nunique())
        assert (r.explained, r.f_value) == pytest.approx((share, f_value), rel=1e-6)

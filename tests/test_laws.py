"""Jobs whose exact output is open: what always holds for it."""

import os

import duckdb
import pytest

import oracle
from melodex.plans import genres, listening, models, recommending

SMALL_GRIDS = {
    "logistic": {"regParam": [0.1, 0.5], "maxIter": [50, 100], "threshold": [0.1, 0.5]},
    "forest": {"numTrees": [3, 5], "maxDepth": [3]},
    "boosted": {"maxDepth": [1, 2], "maxIter": [2, 4]},
}


@pytest.fixture(scope="module")
def folder():
    return oracle.sf_dir("sf0.01")


@pytest.fixture(scope="module")
def exact(folder):
    return oracle.duck(folder)


@pytest.mark.parametrize("job", [models.train_binary_boosted, models.train_binary_forest])
def test_binary_models_score_every_complete_test_row(spark, folder, job):
    rows = job(spark, folder).collect()
    _, test, cols = models.binary_parts(spark, folder)
    assert len(rows) == test.dropna(subset=cols).count() > 0
    assert all(0 <= r.probability <= 1 and r.prediction == int(r.probability > 0.5) for r in rows)


def test_genre_forest_predicts_training_genres(spark, folder):
    rows = models.train_genre_forest(spark, folder).collect()
    known = {r.genre_label for r in genres.multiclass_training_rows(spark, folder).select("genre_label").distinct().collect()}
    assert rows and {r.prediction for r in rows} <= known


def test_grid_scores_of_small_grids(spark, folder):
    rows = models.classifier_grid_scores(spark, folder, SMALL_GRIDS, {"numTrees": [2, 4], "maxDepth": [3]}).collect()
    found = {(r.model, r.settings): r.score for r in rows}
    assert len(found) == len(rows) == 8 + 2 + 4 + 2
    assert {"0.1/50/0.1", "0.5/100/0.5"} <= {s for m, s in found if m == "logistic"}
    assert found["logistic", "0.1/50/0.1"] == found["logistic", "0.1/50/0.5"]
    for model in {r.model for r in rows}:
        best = [r for r in rows if r.model == model and r.chosen]
        assert len(best) == 1 and best[0].score == max(r.score for r in rows if r.model == model)


def test_comparison_and_tuning_run_to_their_end(spark, folder):
    rows = models.binary_genre_model_comparison(spark, folder, SMALL_GRIDS).collect()
    assert len({(r.model, r.sampling, r.tuned) for r in rows}) == len(rows) == 18
    tuned = models.tune_binary_classifier(spark, folder, SMALL_GRIDS).collect()
    assert {r.model for r in tuned} == set(SMALL_GRIDS)
    assert all(0 <= r.auc <= 1 and 0 <= r.threshold <= 1 for r in [*tuned])


def test_threshold_report_counts_all_training_rows(spark, folder):
    train, _, cols = models.binary_parts(spark, folder)
    whole = train.dropna(subset=cols)
    n, n_positive = whole.count(), whole.where("label = 1").count()
    for r in models.tuned_threshold_report(spark, folder, SMALL_GRIDS).collect():
        assert r.tp + r.fp + r.fn + r.tn == n and r.tp + r.fn == n_positive
        assert r.f1 >= (r.f1_at_half or 0) and r.f1 >= 2 * n_positive / (n + n_positive) - 0.01


def test_approximate_distinct_listeners(spark, folder, exact):
    want = {r[0]: r[1:] for r in exact.sql(
        f"SELECT stage, n_users, n_songs FROM ({listening.DISTINCT_LISTENERS_AND_SONGS_SQL})").fetchall()}
    for r in listening.approx_distinct_listeners(spark, folder).collect():
        assert (r.n_users, r.n_songs) == pytest.approx(want[r.stage], rel=0.05)


def test_approximate_quartiles_are_near_in_rank(spark, folder, exact):
    totals = {}
    for kind, value in exact.sql(
        f"WITH {listening.PRUNED_PLAYS_SQL_CTE} SELECT kind, total_plays FROM kind_totals").fetchall():
        totals.setdefault(kind, []).append(value)
    rows = listening.approx_activity_quartiles(spark, folder).collect()
    assert len(rows) == 6
    for r in rows:
        own = totals[r.kind]
        below, upto = sum(v < r.value for v in own), sum(v <= r.value for v in own)
        assert r.value in own and r.n == len(own)
        assert below - 0.01 * len(own) <= r.q * len(own) <= upto + 0.01 * len(own)


def test_approximate_top_songs(spark, folder, exact):
    rows = dict(exact.sql(f"WITH {listening.CLEANED_PLAYS_SQL_CTE} SELECT song_id, count(*) FROM cleaned GROUP BY 1").fetchall())
    n = sum(rows.values())
    found = {r.song_id: r.est_rows for r in listening.approx_top_songs(spark, folder).collect()}
    assert {s for s, c in rows.items() if c >= 0.01 * n} <= found.keys()
    assert all(rows[s] >= 0.005 * n and abs(rows[s] - c) <= 0.005 * n for s, c in found.items())


def test_recommenders_are_compared_on_the_same_listeners(spark, folder):
    assert recommending.train_implicit_factors(spark, folder).count() > 0
    rows = recommending.implicit_recommender_evaluation(spark, folder).collect()
    assert len(rows) >= 2
    scores = [v for r in rows for v in r if isinstance(v, float)]
    assert scores and all(0 <= v <= 1 for v in scores)


@pytest.fixture(scope="module")
def without_plays(folder, tmp_path_factory):
    """The tables of a folder, but no row of plays."""
    path = tmp_path_factory.mktemp("empty")
    for name in oracle.MUSIC_TABLES:
        if name != "plays":
            os.symlink(f"{folder}/{name}.parquet", path / f"{name}.parquet")
    duckdb.sql(f"COPY (SELECT * FROM '{folder}/plays.parquet' LIMIT 0) TO '{path}/plays.parquet'")
    return str(path)

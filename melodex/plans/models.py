"""Named jobs that train, tune and compare the genre classifiers.

Features are the 26 MFCC values, never a label; each model is a pipeline of assembly,
scaling by training standard deviations, five principal components and the classifier,
fitted on training rows only. The labelled table is written once per job so that the
many fits of a grid search read stored rows instead of recomputing the joins.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.functions import normalize_key, safe_ratio
from melodex.operators import classification as clf
from melodex.operators import metrics, sampling
from melodex.plans import genres
from melodex.plans.storage import fresh_dir, write_table
from melodex.sources.tables import read_table

KEY, LABEL = genres.KEY, genres.LABEL
ROW_KEYS = genres.ROW_KEYS
MODEL_SEED = 7
FOLDS = 5
# Independent fits of a comparison run from this many driver threads.
CELL_WORKERS = 3

BINARY_GRIDS = {"logistic": clf.LOGISTIC_GRID, "forest": clf.FOREST_GRID, "boosted": clf.BOOSTED_GRID}


def stored_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled table, written once under the checkpoint folder and kept in memory
    (spilling to disk) for the many passes of model fitting."""
    stored = write_table(genres.labelled_table(spark, folder), fresh_dir(spark, "labelled"))
    return stored.persist(StorageLevel.MEMORY_AND_DISK)


def binary_parts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Training and test rows of the stratified split, and the feature columns."""
    rows = genres.with_binary_split(stored_labelled(spark, folder))
    cols = genres.mfcc_columns(rows)
    train = clf.settle(clf.with_folds(rows.where(F.col("part") == "train"), ROW_KEYS, FOLDS))
    return train, clf.settle(rows.where(F.col("part") == "test")), cols


def oversampler(df: DataFrame) -> DataFrame:
    """Replace the positives by as many draws as there are negatives."""
    return sampling.oversample(df, ROW_KEYS, "label", 1, seed=genres.SPLIT_SEED)


def undersampler(df: DataFrame) -> DataFrame:
    """Keep every positive and about 11% of the negatives."""
    return sampling.undersample(
        df, ROW_KEYS, "label", {0: genres.UNDERSAMPLE_FRACTION}, seed=genres.SPLIT_SEED
    )


RESAMPLERS = {"as_is": None, "oversampled": oversampler, "undersampled": undersampler}


def _train_binary(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    train, test, cols = binary_parts(spark, folder)
    model = clf.build_pipeline(clf.make_model(kind, MODEL_SEED), cols).fit(train)
    return clf.score_binary(model, test, [KEY, LABEL, "label"]).select(
        KEY, LABEL, "label", "prediction", "probability"
    )


def train_binary_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression (100 iterations, no regularisation) scored on test rows."""
    return _train_binary(spark, folder, "logistic")


def train_binary_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest (20 trees, depth 5, 32 bins) scored on test rows."""
    return _train_binary(spark, folder, "forest")


def train_binary_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees (20 rounds, depth 5, 32 bins) scored on test rows."""
    return _train_binary(spark, folder, "boosted")


def _binary_report(scored: DataFrame) -> dict:
    m = metrics.binary_metrics(scored).first()
    auc = metrics.roc_auc(scored, "label", "probability").first()
    return {"recall": m.recall, "precision": m.precision, "accuracy": m.accuracy, "auc": auc.auc}


def _search_binary(kind: str, sampling_name: str, cols: list[str], train: DataFrame, grid: dict) -> clf.Search:
    """Search a binary model's grid by AUC, which doesn't depend on the decision threshold."""
    pipe = clf.build_pipeline(clf.make_model(kind, MODEL_SEED), cols, resampler=RESAMPLERS[sampling_name])
    fitted = {name: values for name, values in grid.items() if name != "threshold"}
    return clf.search_grid(pipe, fitted, train, clf.binary_evaluator(), FOLDS)


def _held_out(found: clf.Search) -> DataFrame:
    """Out-of-fold rows with ``label`` and the ``score`` of label 1."""
    return found.held_out.select("label", clf.probability_of_one().alias("score"))


_REPORT_SCHEMA = (
    "model string, sampling string, tuned boolean, best_params string, recall double, "
    "precision double, accuracy double, auc double"
)


def _binary_cells(kind: str, cols: list[str], train: DataFrame, test: DataFrame, grid: dict) -> list[tuple]:
    """One model on every sampling of the training rows, with default and with tuned settings.

    Settings are searched once, on the rows as they are.
    """
    found = _search_binary(kind, "as_is", cols, train, grid)
    threshold = 0.5
    if "threshold" in grid:
        threshold, _ = clf.best_f1_threshold(clf.decide(found.held_out, ["label"]), grid["threshold"])
    rows = []
    for sampling_name, resampler in RESAMPLERS.items():
        for tuned, params, limit in ((False, {}, 0.5), (True, found.params, threshold)):
            pipe = clf.build_pipeline(clf.make_model(kind, MODEL_SEED, **params), cols, resampler=resampler)
            r = _binary_report(clf.score_binary(pipe.fit(train), test, ["label"], limit))
            if tuned and "threshold" in grid:
                params = {**params, "threshold": limit}
            settings = json.dumps(params, sort_keys=True)
            rows.append((kind, sampling_name, tuned, settings, r["recall"], r["precision"], r["accuracy"], r["auc"]))
    return rows


def run_cells(cells, workers: int = CELL_WORKERS):
    """Run independent fits from a few driver threads; Spark runs their jobs side by side."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda cell: cell(), cells))


def binary_genre_model_comparison(
    spark: SparkSession, folder: str, grids: dict | None = None
) -> DataFrame:
    """Logistic, forest and boosted models × (as is, oversampled, undersampled) ×
    (default, tuned by five-fold AUC), all scored on one untouched test set. Where a grid
    lists thresholds, the best by F1 on held-out training rows decides."""
    grids = grids or BINARY_GRIDS
    train, test, cols = binary_parts(spark, folder)
    cells = run_cells([partial(_binary_cells, kind, cols, train, test, grids[kind]) for kind in BINARY_GRIDS])
    return spark.createDataFrame([row for rows in cells for row in rows], _REPORT_SCHEMA)


def _tuned_cell(kind, sampling_name, cols, train, test, grids):
    found = _search_binary(kind, sampling_name, cols, train, grids[kind])
    threshold = metrics.best_threshold(_held_out(found)).first().threshold
    r = _binary_report(clf.score_binary(found.model, test, ["label"], threshold))
    return (kind, sampling_name, True, json.dumps(found.params, sort_keys=True), threshold,
            r["recall"], r["precision"], r["accuracy"], r["auc"])


_TUNED_SCHEMA = (
    "model string, sampling string, tuned boolean, best_params string, threshold double, "
    "recall double, precision double, accuracy double, auc double"
)


def tune_binary_classifier(
    spark: SparkSession, folder: str, grids: dict | None = None, sampling_name: str = "oversampled"
) -> DataFrame:
    """Five-fold grid search of each binary model by AUC with resampling inside the
    training folds, a decision threshold chosen by F1 on out-of-fold probabilities, and
    test metrics of the refitted best candidate at that threshold."""
    grids = grids or BINARY_GRIDS
    train, test, cols = binary_parts(spark, folder)
    cells = [
        partial(_tuned_cell, kind, sampling_name, cols, train, test, grids)
        for kind in ("logistic", "forest", "boosted")
    ]
    return spark.createDataFrame(run_cells(cells), _TUNED_SCHEMA)


def multiclass_parts(spark: SparkSession, folder: str):
    """Training and test rows of the random split with a numeric ``label`` (genre index
    by training frequency), the index table and the feature columns."""
    split = sampling.random_split(
        stored_labelled(spark, folder), ROW_KEYS, genres.TRAIN_FRACTION, seed=genres.MULTI_SPLIT_SEED
    )
    train = split.where(F.col("part") == "train")
    index = genres.label_index(train).select(LABEL, F.col("label_index").cast("double").alias("label"))
    cols = genres.mfcc_columns(split)
    train = clf.settle(clf.with_folds(train.join(index, LABEL), ROW_KEYS, FOLDS))
    return train, clf.settle(split.where(F.col("part") == "test")), index.persist(StorageLevel.MEMORY_AND_DISK), cols


def _decode(scored: DataFrame, index: DataFrame) -> DataFrame:
    names = index.select(F.col(LABEL).alias("predicted_label"), F.col("label").alias("prediction"))
    return scored.join(F.broadcast(names), "prediction")


def _search_genres(cols, train, resampler, grid) -> clf.Search:
    pipe = clf.build_pipeline(clf.make_model("forest", MODEL_SEED), cols, resampler=resampler)
    return clf.search_grid(pipe, grid, train, clf.multiclass_evaluator(), FOLDS)


def _fit_multiclass(cols, train, resampler, grid):
    if grid is None:
        return clf.build_pipeline(clf.make_model("forest", MODEL_SEED), cols, resampler=resampler).fit(train), {}
    found = _search_genres(cols, train, resampler, grid)
    return found.model, found.params


def train_genre_forest(spark: SparkSession, folder: str) -> DataFrame:
    """A 20-tree forest over all genres; the predicted genre of each test row."""
    train, test, index, cols = multiclass_parts(spark, folder)
    fitted, _ = _fit_multiclass(cols, train, None, None)
    scored = _decode(fitted.transform(test), index)
    return scored.select(KEY, LABEL, F.col("predicted_label").alias("prediction"))


def predict_missing_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest genre of every track with complete features but no usable genre label.

    The forest learns from all labelled tracks. Repeated rows of a track give one prediction.
    """
    labelled = stored_labelled(spark, folder)
    cols = genres.mfcc_columns(labelled)
    known = labelled.dropna(subset=cols)
    index = genres.label_index(known).select(LABEL, F.col("label_index").cast("double").alias("label"))
    index = write_table(index, fresh_dir(spark, "genre_index"))
    tracks = read_table(spark, folder, "audio_features").dropna(subset=cols)
    tracks = tracks.groupBy(normalize_key("track_ref").alias(KEY)).agg(F.min(F.struct(*cols)).alias("features"))
    unlabelled = tracks.join(labelled.select(KEY), KEY, "left_anti").select(KEY, "features.*")
    if index.isEmpty():
        return unlabelled.select(KEY, F.lit("").alias("predicted_genre"), F.lit(0.0).alias("probability")).limit(0)
    fitted, _ = _fit_multiclass(cols, clf.settle(known.join(index, LABEL)), None, None)
    scored = _decode(fitted.transform(unlabelled), index)
    likeliest = F.array_max(vector_to_array("probability"))
    return scored.select(KEY, F.col("predicted_label").alias("predicted_genre"), likeliest.alias("probability"))


def balancer(n: int = genres.BALANCED_ROWS):
    """Resampler drawing exactly n rows with replacement from every class."""
    def draw(df: DataFrame) -> DataFrame:
        return sampling.balance_classes(df, ROW_KEYS, LABEL, n, seed=genres.MULTI_SPLIT_SEED)
    return draw


def genre_forest_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Recall and precision of every training genre on the test rows, for a forest fitted on
    the training rows as they are and for one fitted on equally many rows of every genre."""
    train, test, index, cols = multiclass_parts(spark, folder)
    reports = []
    for name, resampler in (("as_is", None), ("balanced", balancer())):
        fitted, _ = _fit_multiclass(cols, train, resampler, None)
        scored = _decode(fitted.transform(test), index)
        pairs = scored.groupBy(LABEL, "predicted_label").agg(F.count(F.lit(1)).alias("n"))
        sides = F.array(
            F.struct(F.col(LABEL).alias("genre"), F.col("n").alias("true"), F.lit(0).cast("long").alias("predicted")),
            F.struct(F.col("predicted_label").alias("genre"), F.lit(0).cast("long").alias("true"), F.col("n").alias("predicted")),
        )
        right = F.when(F.col(LABEL) == F.col("predicted_label"), F.col("n")).otherwise(0)
        counts = (
            pairs.select(right.alias("right"), F.inline(sides))
            .groupBy(F.col("genre").alias(LABEL))
            .agg(
                F.sum("true").alias("n_true"),
                F.sum("predicted").alias("n_predicted"),
                F.sum(F.when(F.col("true") > 0, F.col("right")).otherwise(0)).alias("n_correct"),
            )
        )
        filled = index.select(LABEL).join(counts, LABEL, "left").na.fill(0)
        reports.append(filled.select(F.lit(name).alias("training"), "*"))
    both = reports[0].unionByName(reports[1])
    return both.select(
        "training",
        LABEL,
        "n_true",
        "n_predicted",
        "n_correct",
        F.try_divide("n_correct", "n_true").alias("recall"),
        F.coalesce(F.try_divide("n_correct", "n_predicted"), F.lit(0.0)).alias("precision"),
    )


def _multiclass_report(scored: DataFrame) -> dict:
    m = metrics.multiclass_metrics(scored, LABEL, "predicted_label").first()
    f1 = metrics.weighted_f1(scored, LABEL, "predicted_label").first()
    return {**m.asDict(), "weighted_f1": f1.weighted_f1}


_MULTI_SCHEMA = (
    "model string, sampling string, tuned boolean, best_params string, accuracy double, "
    "weighted_precision double, weighted_recall double, weighted_fpr double, weighted_f1 double"
)


def _multiclass_cell(sampling_name, resampler, tuned, cols, train, test, index, grid):
    fitted, params = _fit_multiclass(cols, train, resampler, grid if tuned else None)
    r = _multiclass_report(_decode(fitted.transform(test), index))
    return ("forest", sampling_name, tuned, json.dumps(params, sort_keys=True), r["accuracy"],
            r["weighted_precision"], r["weighted_recall"], r["weighted_fpr"], r["weighted_f1"])


def multiclass_genre_model_comparison(spark: SparkSession, folder: str, grid: dict | None = None) -> DataFrame:
    """Forest × (as is, 1,000 draws per genre) × (default, tuned by weighted F1)."""
    grid = grid or clf.FOREST_GRID
    train, test, index, cols = multiclass_parts(spark, folder)
    cells = [
        partial(_multiclass_cell, name, resampler, tuned, cols, train, test, index, grid)
        for name, resampler in (("as_is", None), ("balanced", balancer()))
        for tuned in (False, True)
    ]
    return spark.createDataFrame(run_cells(cells), _MULTI_SCHEMA)


def tune_genre_classifier(spark: SparkSession, folder: str, grid: dict | None = None) -> DataFrame:
    """Five-fold search of the multiclass forest by weighted F1, refit, test report."""
    grid = grid or clf.FOREST_GRID
    train, test, index, cols = multiclass_parts(spark, folder)
    fitted, params = _fit_multiclass(cols, train, None, grid)
    r = _multiclass_report(_decode(fitted.transform(test), index))
    return spark.createDataFrame(
        [("forest", "as_is", True, json.dumps(params, sort_keys=True), r["accuracy"],
          r["weighted_precision"], r["weighted_recall"], r["weighted_fpr"], r["weighted_f1"])],
        _MULTI_SCHEMA,
    )


def _settings(params: dict, grid: dict) -> str:
    """A candidate's values in the order of its grid, joined by slashes: ``0.1/0/50``."""
    return "/".join(f"{params[name]:g}" for name in grid if name in params)


def classifier_grid_scores(
    spark: SparkSession, folder: str, grids: dict | None = None, genre_grid: dict | None = None
) -> DataFrame:
    """The cross-validated score of every candidate of the four genre classifiers, the best of each marked.

    Binary models are scored by the area under the ROC curve and the forest over all genres by
    weighted F1, each as a mean over five folds. A decision threshold changes neither, so
    candidates that differ in it share their score.
    """
    grids, genre_grid = grids or BINARY_GRIDS, genre_grid or clf.FOREST_GRID
    train, _, cols = binary_parts(spark, folder)
    genre_train, _, _, genre_cols = multiclass_parts(spark, folder)
    searches = {kind: partial(_search_binary, kind, "as_is", cols, train, grids[kind]) for kind in grids}
    searches["genre_forest"] = partial(_search_genres, genre_cols, genre_train, None, genre_grid)
    rows = []
    for (name, _), found in zip(searches.items(), run_cells(searches.values())):
        grid = grids.get(name, genre_grid)
        thresholds = [f"/{t:g}" for t in grid.get("threshold", [])] or [""]
        order = {_settings(c.params, grid) + t: c for c in found.candidates for t in thresholds}
        best = next(settings for settings, c in order.items() if c.params == found.params)
        rows += [(name, settings, c.score, settings == best) for settings, c in order.items()]
    return spark.createDataFrame(rows, "model string, settings string, score double, chosen boolean")


def tuned_threshold_report(spark: SparkSession, folder: str, grids: dict | None = None) -> DataFrame:
    """The decision threshold with the highest F1 on out-of-fold probabilities of each binary model,
    with its settings from the grid search, and what the threshold gives."""
    grids = grids or BINARY_GRIDS
    train, _, cols = binary_parts(spark, folder)
    searches = run_cells([partial(_search_binary, kind, "as_is", cols, train, grids[kind]) for kind in grids])
    reports = [
        metrics.best_threshold(_held_out(found)).select(F.lit(kind).alias("model"), "*")
        for kind, found in zip(grids, searches)
    ]
    return reduce(DataFrame.unionByName, reports).select(
        "model",
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        "f1",
        "f1_at_half",
    )

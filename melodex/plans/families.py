"""Named jobs over all feature families, each read under the schema of its attribute file."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.functions import dataset_name
from melodex.operators import classification as clf
from melodex.operators import cleaning, families, metrics
from melodex.operators.features import SignedPCA
from melodex.plans import genres
from melodex.plans.listening import load_blocklist
from melodex.plans.models import MODEL_SEED, run_cells
from melodex.plans.storage import cut_lineage
from melodex.sources.attributes import schema_catalog, struct_schema
from melodex.sources.tables import read_table

TRACK = "track_ref"
#: The family that has a table of its own, with named columns.
MFCC = "audio_mfcc_summary_all"
COMPONENTS = 5


def family_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The columns of every family but its track reference, each position once."""
    catalog = schema_catalog(read_table(spark, folder, "feature_attributes"))
    columns = catalog.where(F.col("column_name") != TRACK).dropDuplicates(["dataset", "position"])
    return cut_lineage(columns)


def family_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all families as ``dataset``, ``track_ref`` and ``feature_values``, in the order of their schemas."""
    catalog = schema_catalog(read_table(spark, folder, "feature_attributes"))
    columns = [f.name for f in struct_schema(catalog.distinct(), MFCC) if f.name != TRACK]
    mfcc = read_table(spark, folder, "audio_features").select(
        F.lit(MFCC).alias("dataset"), TRACK, F.array(*columns).alias("feature_values")
    )
    others = read_table(spark, folder, "family_features")
    return others.select(dataset_name("feature_file", "-v1.0.csv").alias("dataset"), TRACK, "feature_values").union(mfcc)


def feature_family_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, range and correlations of every column of every feature family."""
    rows = family_rows(spark, folder).select("dataset", "feature_values")
    return families.describe_families(rows, family_catalog(spark, folder))


def _family_auc(rows: DataFrame, width: int) -> float | None:
    """The test AUC of a logistic model on the family's numbers, prepared as for the MFCC columns."""
    labels = {(r.part, r.label) for r in rows.select("part", "label").distinct().collect()}
    if not width or len(labels) < 4:
        return None
    rows = clf.settle(rows.withColumn("_raw", F.col("numbers")).drop("numbers"))
    vectors = rows.withColumn("_raw", array_to_vector("_raw"))
    stages = [
        StandardScaler(inputCol="_raw", outputCol="_scaled", withStd=True, withMean=False),
        SignedPCA(k=min(COMPONENTS, width), inputCol="_scaled", outputCol="features"),
        clf.make_model("logistic", MODEL_SEED),
    ]
    fitted = Pipeline(stages=stages).fit(vectors.where("part = 'train'"))
    scored = clf.score_binary(fitted, vectors.where("part = 'test'"), ["label"])
    auc = metrics.roc_auc(scored, "label", "probability").first().auc
    rows.unpersist()
    return auc


def feature_family_genre_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """How well each feature family tells Electronic tracks from others, on the same split of tracks."""
    catalog = family_catalog(spark, folder)
    known = families.with_complete(family_rows(spark, folder), catalog).where("complete")
    labels = cleaning.clean_labels(genres.genre_labels(spark, folder), load_blocklist(spark, folder))
    # Rows are told apart by all their values, so that repeated ones collapse.
    labelled = cleaning.attach_labels(known.select("dataset", TRACK, "feature_values", "numbers"), labels)
    split = genres.with_binary_split(labelled)
    rows = cut_lineage(split.select("dataset", genres.KEY, genres.LABEL, "label", "part", "numbers"))
    widths = catalog.groupBy("dataset").agg(F.count_if(F.col("spark_type") == "double").alias("n_features")).collect()

    def judge(dataset: str, width: int) -> tuple:
        own = rows.where(F.col("dataset") == dataset).drop("dataset")
        return dataset, _family_auc(own, width)

    scores = run_cells([partial(judge, r.dataset, r.n_features) for r in widths])
    test = F.col("part") == "test"
    counts = rows.groupBy("dataset").agg(
        F.count_if(~test).alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.count_if(test & (F.col("label") == 1)).alias("n_test_positive"),
    )
    found = spark.createDataFrame(
        [(r.dataset, r.n_features, auc) for r, (_, auc) in zip(widths, scores)], "dataset string, n_features long, auc double"
    )
    numbers = ("n_train", "n_test", "n_test_positive")
    return found.join(counts, "dataset", "left").select(
        "dataset", "n_features", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers], "auc"
    )


def genre_feature_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """How well each single feature of every family tells the genres apart, to choose the inputs of classifiers."""
    labels = cleaning.clean_labels(genres.genre_labels(spark, folder), load_blocklist(spark, folder))
    labelled = cleaning.attach_labels(family_rows(spark, folder), labels)
    found = families.class_relevance(labelled, family_catalog(spark, folder), genres.LABEL)
    return found.withColumnRenamed("n_classes", "n_genres")

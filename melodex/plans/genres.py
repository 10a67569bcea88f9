"""Named jobs of the genre flow: clean labels, label MFCC features, profile them, split
and rebalance the labelled table, and build model inputs.

Labels are keyed by track, so they are cleaned with the blocked tracks of the match log.
The labelled table joins MFCC rows to the 'genre' label set. Every split and sample is a
keyed hash of the row's (track_id, genre_label), so it is repeatable and independent of
partitioning.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.operators import cleaning, features, sampling, stats
from melodex.plans.listening import (
    CLEANED_PLAYS_SQL_CTE,
    PRUNED_PLAYS_SQL_CTE,
    load_blocklist,
    load_plays,
)
from melodex.operators import activity
from melodex.plans.storage import fresh_dir, write_table
from melodex.sources.tables import read_table

log = logging.getLogger(__name__)

KEY = "track_id"
LABEL = "genre_label"
ROW_KEYS = (KEY, LABEL)
POSITIVE = "Electronic"
SPLIT_SEED = 22
MULTI_SPLIT_SEED = 100
TRAIN_FRACTION = 0.7
UNDERSAMPLE_FRACTION = 0.11
BALANCED_ROWS = 1000


def mfcc_columns(df: DataFrame) -> list[str]:
    """The MFCC feature columns of an audio feature table, in table order."""
    return [c for c in df.columns if c.startswith("mfcc_")]


def genre_labels(spark: SparkSession, folder: str, label_set: str = "genre") -> DataFrame:
    """Labels of one label set, as (track_id, genre_label)."""
    return (
        read_table(spark, folder, "track_genres")
        .where(F.col("label_set") == label_set)
        .select(KEY, LABEL)
    )


def clean_genre_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every label row, of any label set, whose track is not blocked."""
    labels = read_table(spark, folder, "track_genres").select(KEY, LABEL, "label_set")
    return cleaning.clean_labels(labels, load_blocklist(spark, folder))


LABELS_SQL_PART = """
blocked_tracks AS (
  SELECT DISTINCT track_id FROM flagged WHERE song_id NOT IN (SELECT song_id FROM accepted)
),
clean_labels AS (
  SELECT track_id, genre_label, label_set FROM track_genres
  WHERE track_id NOT IN (SELECT track_id FROM blocked_tracks)
),
labelled AS (
  SELECT DISTINCT l.track_id, l.genre_label, f.* EXCLUDE (track_ref)
  FROM (SELECT replace(track_ref, '''', '') AS track_id, * FROM audio_features) f
  JOIN clean_labels l ON l.track_id = f.track_id AND l.label_set = 'genre'
)"""

# Blocked tracks, cleaned labels and the labelled feature table, as SQL.
LABELS_SQL_CTE = f"{CLEANED_PLAYS_SQL_CTE},{LABELS_SQL_PART}"

CLEAN_GENRE_LABELS_SQL = f"WITH {LABELS_SQL_CTE} SELECT * FROM clean_labels"


def labelled_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (track_id, genre_label, 26 MFCC values) of labelled tracks (lazy)."""
    labels = cleaning.clean_labels(genre_labels(spark, folder), load_blocklist(spark, folder))
    return cleaning.attach_labels(read_table(spark, folder, "audio_features"), labels)


def labelled_audio_features(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Read MFCC rows, attach cleaned genre labels and write the labelled table.

    The MFCC columns are selected by the schema generated from the family's attribute
    file, so a change in the attribute file is caught before any model sees the data.
    """
    from melodex.sources.attributes import schema_catalog, struct_schema

    schema = struct_schema(
        schema_catalog(read_table(spark, folder, "feature_attributes")),
        "audio_mfcc_summary_all",
    )
    raw = read_table(spark, folder, "audio_features").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    labels = cleaning.clean_labels(genre_labels(spark, folder), load_blocklist(spark, folder))
    labelled = cleaning.attach_labels(raw, labels)
    return write_table(labelled, out or fresh_dir(spark, "labelled_audio_features"))


LABELLED_AUDIO_FEATURES_SQL = f"WITH {LABELS_SQL_CTE} SELECT * FROM labelled"


def describe_mfcc_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every MFCC column."""
    df = read_table(spark, folder, "audio_features")
    return stats.describe_columns(df, mfcc_columns(df))


def _describe_sql(table: str, cols: list[str]) -> str:
    parts = [
        f"""SELECT '{c}' AS feature, count({c}) AS n, avg({c}::DOUBLE) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS stddev,
  min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM {table}"""
        for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


MFCC_COLUMNS = [f"mfcc_dev_{i}" for i in range(1, 14)] + [f"mfcc_avg_{i}" for i in range(1, 14)]

DESCRIBE_MFCC_FEATURES_SQL = _describe_sql("audio_features", MFCC_COLUMNS)

TRACK_ANALYSIS_NUMERIC = [
    "analysis_sample_rate",
    "danceability",
    "duration",
    "end_of_fade_in",
    "energy",
    "key",
    "key_confidence",
    "loudness",
    "mode",
    "mode_confidence",
    "start_of_fade_out",
    "tempo",
    "time_signature",
    "time_signature_confidence",
]


def describe_track_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric track analysis column."""
    df = read_table(spark, folder, "track_analysis")
    return stats.describe_columns(df, stats.numeric_columns(df, exclude=("track_id", "audio_md5")))


DESCRIBE_TRACK_ANALYSIS_SQL = _describe_sql("track_analysis", TRACK_ANALYSIS_NUMERIC)


def mfcc_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of MFCC columns."""
    df = read_table(spark, folder, "audio_features")
    return stats.correlation_matrix(df, mfcc_columns(df))


MFCC_CORRELATION_MATRIX_SQL = f"""WITH r AS (
  SELECT row_number() OVER () AS rid, {", ".join(MFCC_COLUMNS)} FROM audio_features
  WHERE {" AND ".join(c + " IS NOT NULL" for c in MFCC_COLUMNS)}
), long AS (
  UNPIVOT r ON {", ".join(MFCC_COLUMNS)} INTO NAME feature VALUE v
)
SELECT a.feature AS a, b.feature AS b,
  CASE WHEN stddev_pop(a.v) = 0 OR stddev_pop(b.v) = 0 THEN NULL ELSE corr(a.v, b.v) END AS r
FROM long a JOIN long b USING (rid) GROUP BY a.feature, b.feature"""


def genre_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share of each label in each label set, blocked tracks removed."""
    from pyspark.sql import Window

    counts = (
        clean_genre_labels(spark, folder)
        .groupBy("label_set", LABEL)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    per_set = Window.partitionBy("label_set")
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(per_set))


GENRE_CLASS_DISTRIBUTION_SQL = f"""WITH {LABELS_SQL_CTE}
SELECT label_set, genre_label, count(*) AS n_rows,
  count(*) / sum(count(*)) OVER (PARTITION BY label_set) AS share
FROM clean_labels GROUP BY label_set, genre_label"""


def top_genres(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n genres with most distinct labelled tracks."""
    counts = (
        labelled_table(spark, folder).groupBy(LABEL).agg(F.count_distinct(KEY).alias("n_tracks"))
    )
    return activity.top_n(counts, "n_tracks", LABEL, n).select("rank", LABEL, "n_tracks")


TOP_GENRES_SQL = f"""WITH {LABELS_SQL_CTE}
SELECT row_number() OVER (ORDER BY n_tracks DESC, genre_label)::INTEGER AS rank, genre_label, n_tracks
FROM (SELECT genre_label, count(DISTINCT track_id) AS n_tracks FROM labelled GROUP BY genre_label)
ORDER BY n_tracks DESC, genre_label LIMIT 5"""


def binary_label(col: str = LABEL, positive: str = POSITIVE) -> F.Column:
    """1 when the label equals ``positive`` exactly, else 0 (null gives 0)."""
    return F.when(F.col(col) == F.lit(positive), 1).otherwise(0).cast("int")


def electronic_binary_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled row with a 0/1 label marking Electronic tracks."""
    return labelled_table(spark, folder).select(KEY, LABEL, binary_label().alias("label"))


ELECTRONIC_BINARY_LABEL_SQL = f"""WITH {LABELS_SQL_CTE}
SELECT track_id, genre_label, CASE WHEN genre_label = 'Electronic' THEN 1 ELSE 0 END AS label
FROM labelled"""


def label_index(labelled: DataFrame, label: str = LABEL) -> DataFrame:
    """(label, label_index, n_rows): labels numbered by descending frequency from 0."""
    from melodex.plans.ordering import global_positions

    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = global_positions(counts, [F.col("n_rows").desc(), F.col(label).asc()], out="_pos")
    return ranked.select(label, (F.col("_pos") - 1).cast("int").alias("label_index"), "n_rows")


def genre_label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Genre labels numbered by descending frequency; the most common is 0."""
    return label_index(labelled_table(spark, folder))


GENRE_LABEL_INDEX_SQL = f"""WITH {LABELS_SQL_CTE}
SELECT genre_label, (row_number() OVER (ORDER BY n_rows DESC, genre_label) - 1)::INTEGER AS label_index,
  n_rows FROM (SELECT genre_label, count(*) AS n_rows FROM labelled GROUP BY genre_label)"""


def assemble_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 26 MFCC values of each complete labelled row as one ordered array."""
    df = labelled_table(spark, folder)
    return features.assemble(df, mfcc_columns(df)).select(KEY, LABEL, "features")


ASSEMBLE_FEATURE_VECTORS_SQL = f"""WITH {LABELS_SQL_CTE}
SELECT track_id, genre_label, [{", ".join(MFCC_COLUMNS)}] AS features FROM labelled
WHERE {" AND ".join(c + " IS NOT NULL" for c in MFCC_COLUMNS)}"""


def with_binary_split(labelled: DataFrame) -> DataFrame:
    """Labelled rows with ``label`` and the stratified 70/30 ``part``."""
    return sampling.stratified_split(
        labelled.withColumn("label", binary_label()),
        ROW_KEYS,
        "label",
        {0: TRAIN_FRACTION, 1: TRAIN_FRACTION},
        seed=SPLIT_SEED,
    )


def stratified_genre_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable stratified 70/30 split of the labelled table for the binary models."""
    return with_binary_split(labelled_table(spark, folder)).select(KEY, LABEL, "label", "part")


U_SQL = "(('0x' || substr(md5({key}), 1, 8))::UBIGINT / 4294967296.0)"


def keyed_uniform_sql(key: str) -> str:
    """The keyed uniform number as SQL over a string expression."""
    return U_SQL.format(key=key)


STRATIFIED_GENRE_SPLIT_SQL = f"""WITH {LABELS_SQL_CTE}
SELECT track_id, genre_label, CASE WHEN genre_label = 'Electronic' THEN 1 ELSE 0 END AS label,
  CASE WHEN {keyed_uniform_sql("'22:split:' || track_id || ':' || genre_label")} < 0.7
       THEN 'train' ELSE 'test' END AS part
FROM labelled"""


def random_genre_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable unstratified 70/30 split for the multiclass models."""
    return sampling.random_split(
        labelled_table(spark, folder), ROW_KEYS, TRAIN_FRACTION, seed=MULTI_SPLIT_SEED
    ).select(KEY, LABEL, "part")


RANDOM_GENRE_SPLIT_SQL = f"""WITH {LABELS_SQL_CTE}
SELECT track_id, genre_label,
  CASE WHEN {keyed_uniform_sql("'100:msplit:' || track_id || ':' || genre_label")} < 0.7
       THEN 'train' ELSE 'test' END AS part
FROM labelled"""


def split_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Class sizes and shares in each part of the stratified binary split."""
    from pyspark.sql import Window

    counts = (
        stratified_genre_split(spark, folder)
        .groupBy("part", "label")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return counts.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("part"))
    )


SPLIT_CLASS_BALANCE_SQL = f"""WITH s AS ({STRATIFIED_GENRE_SPLIT_SQL})
SELECT part, label, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY part) AS share
FROM s GROUP BY part, label"""


def binary_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of the stratified split, with features and ``label``."""
    return with_binary_split(labelled_table(spark, folder)).where(F.col("part") == "train")


def undersample_majority(spark: SparkSession, folder: str) -> DataFrame:
    """All Electronic training rows and about 11% of the others."""
    train = binary_training_rows(spark, folder)
    return sampling.undersample(
        train, ROW_KEYS, "label", {0: UNDERSAMPLE_FRACTION}, seed=SPLIT_SEED
    ).select(KEY, LABEL, "label")


UNDERSAMPLE_MAJORITY_SQL = f"""WITH s AS ({STRATIFIED_GENRE_SPLIT_SQL})
SELECT track_id, genre_label, label FROM s
WHERE part = 'train' AND (label = 1 OR
  {keyed_uniform_sql("'22:under:' || track_id || ':' || genre_label")} < 0.11)"""


def oversample_electronic(spark: SparkSession, folder: str) -> DataFrame:
    """Negatives unchanged plus as many draws with replacement from the positives."""
    train = binary_training_rows(spark, folder)
    return sampling.oversample(train, ROW_KEYS, "label", 1, seed=SPLIT_SEED).select(
        KEY, LABEL, "label"
    )


def multiclass_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of the random multiclass split, with features."""
    split = sampling.random_split(
        labelled_table(spark, folder), ROW_KEYS, TRAIN_FRACTION, seed=MULTI_SPLIT_SEED
    )
    return split.where(F.col("part") == "train")


def balance_genre_classes(spark: SparkSession, folder: str, n: int = BALANCED_ROWS) -> DataFrame:
    """Exactly n training rows drawn with replacement from every genre."""
    train = multiclass_training_rows(spark, folder)
    return sampling.balance_classes(train, ROW_KEYS, LABEL, n, seed=MULTI_SPLIT_SEED).select(
        KEY, LABEL
    )


def _training_std_and_rows(spark: SparkSession, folder: str):
    df = with_binary_split(labelled_table(spark, folder))
    cols = mfcc_columns(df)
    df = features.complete_rows(df, cols)
    std = features.training_std(df.where(F.col("part") == "train"), cols)
    return df, cols, std


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Complete labelled rows divided by training standard deviations (no centring)."""
    df, cols, std = _training_std_and_rows(spark, folder)
    return df.select(
        KEY,
        LABEL,
        (F.col("part") == "train").alias("is_train"),
        features.scale_by(cols, std).alias("scaled"),
    )


def _scale_sql() -> str:
    std = ", ".join(f"stddev_samp({c}) AS s_{c}" for c in MFCC_COLUMNS)
    scaled = ", ".join(
        f"CASE WHEN coalesce(s_{c}, 0) = 0 THEN 0.0 ELSE {c} / s_{c} END" for c in MFCC_COLUMNS
    )
    return f"""WITH {LABELS_SQL_CTE},
k AS (SELECT *, {keyed_uniform_sql("'22:split:' || track_id || ':' || genre_label")} < 0.7 AS is_train
      FROM labelled WHERE {" AND ".join(c + " IS NOT NULL" for c in MFCC_COLUMNS)}),
s AS (SELECT {std} FROM k WHERE is_train)
SELECT track_id, genre_label, is_train, [{scaled}] AS scaled FROM k, s"""


SCALE_FEATURES_SQL = _scale_sql()


def pca_projection(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Scaled rows projected on the first k principal axes of the training rows."""
    scaled = scale_features(spark, folder)
    proj = features.fit_projection(scaled.where("is_train"), "scaled", k)
    return scaled.select(KEY, LABEL, proj.project(F.col("scaled")).alias("pcs"))


def cleaning_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts before and after each cleaning step of both flows."""
    plays = load_plays(spark, folder)
    blocklist = load_blocklist(spark, folder)
    cleaned = cleaning.clean_interactions(plays, blocklist)
    pruned = activity.prune_sparse(cleaned).pruned
    labels = genre_labels(spark, folder)
    clean_labels = cleaning.clean_labels(labels, blocklist)
    labelled = cleaning.attach_labels(read_table(spark, folder, "audio_features"), clean_labels)
    return cleaning.stage_counts(
        [
            ("plays_raw", plays),
            ("plays_cleaned", cleaned),
            ("plays_pruned", pruned),
            ("labels_raw", labels),
            ("labels_cleaned", clean_labels),
            ("labelled_features", labelled),
        ]
    )


CLEANING_STAGE_COUNTS_SQL = f"""WITH {PRUNED_PLAYS_SQL_CTE},{LABELS_SQL_PART}
SELECT 'plays_raw' AS stage, count(*) AS n_rows FROM plays
UNION ALL SELECT 'plays_cleaned', count(*) FROM cleaned
UNION ALL SELECT 'plays_pruned', count(*) FROM pruned
UNION ALL SELECT 'labels_raw', count(*) FROM track_genres WHERE label_set = 'genre'
UNION ALL SELECT 'labels_cleaned', count(*) FROM clean_labels WHERE label_set = 'genre'
UNION ALL SELECT 'labelled_features', count(*) FROM labelled"""


"""Loading the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a listening-data folder and what each holds.
TABLES = {
    "plays": "listening triplets: user_id, song_id, play_count",
    "match_log": "text lines of the mismatch report and the manual review log",
    "song_catalog": "song metadata, one row per track",
    "track_analysis": "audio analysis summary per track",
    "audio_features": "MFCC summary per track, keyed by a quoted track reference",
    "track_genres": "genre labels of tracks in three label sets",
    "feature_attributes": "attribute files describing the columns of each feature family",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (one Parquet file or folder per table)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

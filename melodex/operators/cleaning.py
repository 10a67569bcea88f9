"""Removing wrongly matched songs and tracks from plays and labels.

The mismatch report flags (song, track) pairs whose audio does not belong to the song. A
manual review may clear a reported song: one accepted entry clears every report of that
song, whatever its track (the match key is a parameter). What remains is the blocklist.
Plays know only songs and labels know only tracks, so each side is filtered by its own key.

The blocklist is small next to the plays, so the anti joins broadcast it after checking
its size; the plays are then filtered without any shuffle, and a hot song costs nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.functions import normalize_key
from melodex.plans.joins import join_small
from melodex.sources.logs import ACCEPTED_LAYOUT, MISMATCH_LAYOUT, entry_ids


def flagged_pairs(match_log: DataFrame) -> DataFrame:
    """(song_id, track_id) of every mismatch report entry, repeats kept."""
    return entry_ids(match_log, MISMATCH_LAYOUT)


def accepted_pairs(match_log: DataFrame) -> DataFrame:
    """(song_id, track_id) of every accepted review entry, repeats kept."""
    return entry_ids(match_log, ACCEPTED_LAYOUT)


def effective_blocklist(
    flagged: DataFrame, accepted: DataFrame, key: str | Sequence[str] = "song_id"
) -> DataFrame:
    """Distinct flagged (song_id, track_id) pairs that no accepted entry clears on ``key``."""
    keys = [key] if isinstance(key, str) else list(key)
    cleared = accepted.select(*keys).distinct()
    return (
        flagged.select("song_id", "track_id")
        .distinct()
        .join(cleared, keys, "left_anti")
    )


def blocklist_from_log(match_log: DataFrame, key: str | Sequence[str] = "song_id") -> DataFrame:
    """The effective blocklist of a match log table (log_file, line_no, line)."""
    return effective_blocklist(flagged_pairs(match_log), accepted_pairs(match_log), key)


def blocked_songs(blocklist: DataFrame) -> DataFrame:
    """Distinct blocked song ids."""
    return blocklist.select("song_id").distinct()


def blocked_tracks(blocklist: DataFrame) -> DataFrame:
    """Distinct blocked track ids."""
    return blocklist.select("track_id").distinct()


def clean_interactions(plays: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Plays whose song is not blocked; rows, repeats and nulls are otherwise untouched."""
    return join_small(plays, blocked_songs(blocklist), "song_id", "left_anti")


def clean_labels(labels: DataFrame, blocklist: DataFrame, key: str = "track_id") -> DataFrame:
    """Label rows whose track is not blocked."""
    tracks = blocked_tracks(blocklist).withColumnRenamed("track_id", key)
    return join_small(labels, tracks, key, "left_anti")


def attach_labels(
    features: DataFrame,
    labels: DataFrame,
    feature_key: str = "track_ref",
    key: str = "track_id",
    label: str = "genre_label",
) -> DataFrame:
    """Labelled feature rows: distinct (key, label, features...) over matching pairs.

    The feature key is normalised (quotes removed) before the inner join, so unlabelled
    rows and labels without features drop out. The distinct runs on the join output; its
    grouping keys contain the join key, so it reuses the join's partitioning and adds no
    shuffle of its own. A track with two labels keeps one row per label.
    """
    feature_cols = [c for c in features.columns if c != feature_key]
    keyed = features.select(normalize_key(feature_key).alias(key), *feature_cols)
    lab = labels.select(key, label).where(F.col(label).isNotNull()).distinct()
    return keyed.join(lab, key, "inner").select(key, label, *feature_cols).distinct()


def blocked_song_impact(plays: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Per blocked song: its blocked tracks, and the play rows and plays cleaning removes.

    Only plays of blocked songs are aggregated (a semi join with the checked-size list),
    and the partial aggregation collapses a hot song before the shuffle.
    """
    tracks = blocklist.groupBy("song_id").agg(F.count_distinct("track_id").alias("n_tracks"))
    removed = (
        join_small(plays, blocked_songs(blocklist), "song_id", "left_semi")
        .groupBy("song_id")
        .agg(
            F.count(F.lit(1)).alias("removed_rows"),
            F.coalesce(F.sum("play_count"), F.lit(0)).cast("long").alias("removed_plays"),
        )
    )
    return tracks.join(removed, "song_id", "left").select(
        "song_id",
        "n_tracks",
        F.coalesce("removed_rows", F.lit(0)).cast("long").alias("removed_rows"),
        F.coalesce("removed_plays", F.lit(0)).cast("long").alias("removed_plays"),
    )


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row counts of named stages, one row per stage, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(i).alias("_order"), F.lit(name).alias("stage"), "n_rows"
        )
        for i, (name, df) in enumerate(stages)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_order").drop("_order")

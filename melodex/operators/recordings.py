"""Recordings that a catalogue lists under several song ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodex.operators.components import components
from melodex.plans.joins import join_small
from melodex.plans.storage import cut_lineage


def title_key(title: Column) -> Column:
    """A title in lower case with letters and digits only, so that 'Don't Stop!' and 'dont stop' are equal."""
    return F.regexp_replace(F.lower(title), r"[^\p{L}\p{Nd}]+", "")


def same_recordings(catalog: DataFrame) -> DataFrame:
    """``song_id`` and ``recording_id`` (the group's lowest song id) of songs that share a recording.

    Catalogue rows with the same artist and title key are one recording, and so are songs that
    such rows connect through others. Titles without a letter or digit and rows with a null
    connect nothing; songs that stand alone are not listed.
    """
    keyed = catalog.select("artist_id", title_key(F.col("title")).alias("_title"), "song_id").dropna()
    keyed = cut_lineage(keyed.where("_title != ''").distinct())
    # Every song is tied to the lowest one of its title, which connects them without all pairs.
    lowest = keyed.groupBy("artist_id", "_title").agg(F.min("song_id").alias("a"), F.count(F.lit(1)).alias("_n"))
    shared = lowest.where("_n > 1").drop("_n")
    links = join_small(keyed, shared, ["artist_id", "_title"]).select("a", F.col("song_id").alias("b"))
    return components(links).select(F.col("id").alias("song_id"), F.col("component").alias("recording_id"))


def recording_plays(plays: DataFrame, recordings: DataFrame) -> DataFrame:
    """Plays per song and per recording of the songs in ``recordings``; unreadable counts add nothing."""
    totals = plays.groupBy("song_id").agg(F.sum("play_count").alias("_plays"))
    songs = cut_lineage(
        recordings.join(totals, "song_id", "left").select(
            "song_id", "recording_id", F.coalesce("_plays", F.lit(0)).cast("long").alias("song_plays")
        )
    )
    groups = songs.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_songs"), F.sum("song_plays").alias("recording_plays")
    )
    return join_small(songs, groups, "recording_id").select(
        "song_id", "recording_id", "n_songs", "song_plays", "recording_plays"
    )

"""Named jobs over the catalogue tables: feature-family schemas from attribute files,
their widths and type words, a preview of the song catalogue, and its repeated recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from melodex.operators import recordings
from melodex.plans.listening import CLEANED_PLAYS_SQL_CTE, cleaned_plays
from melodex.plans.storage import fresh_dir, write_table
from melodex.sources import attributes
from melodex.sources.tables import read_table


def feature_schema_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every attribute line as (dataset, position, column_name, spark_type), kept as one
    table so later reads build each family's schema from it."""
    catalog = attributes.schema_catalog(read_table(spark, folder, "feature_attributes"))
    return write_table(catalog, out or fresh_dir(spark, "feature_schema_catalog"))


_DATASET_SQL = "replace(replace(attr_file, '-v1.0.attributes.csv', ''), '-', '_')"

FEATURE_SCHEMA_CATALOG_SQL = f"""
SELECT {_DATASET_SQL} AS dataset, line_no::INTEGER AS position,
  CASE WHEN length(attr_name) >= 2 AND ((starts_with(attr_name, chr(39)) AND ends_with(attr_name, chr(39)))
         OR (starts_with(attr_name, '"') AND ends_with(attr_name, '"')))
       THEN substr(attr_name, 2, length(attr_name) - 2) ELSE attr_name END AS column_name,
  CASE WHEN type_word IN ('real', 'NUMERIC') THEN 'double' ELSE 'string' END AS spark_type
FROM feature_attributes"""


def feature_family_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric, text and total columns of each family's generated schema."""
    catalog = attributes.schema_catalog(read_table(spark, folder, "feature_attributes"))
    return attributes.family_widths(catalog)


FEATURE_FAMILY_WIDTHS_SQL = f"""
SELECT {_DATASET_SQL} AS dataset,
  count(*) FILTER (WHERE type_word IN ('real', 'NUMERIC')) AS n_numeric,
  count(*) FILTER (WHERE type_word NOT IN ('real', 'NUMERIC')) AS n_text,
  count(*) AS n_columns
FROM feature_attributes GROUP BY 1"""


def attribute_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of each exact type word per attribute file (true group counts)."""
    return (
        read_table(spark, folder, "feature_attributes")
        .groupBy("attr_file", "type_word")
        .agg(F.count(F.lit(1)).alias("n_columns"))
    )


ATTRIBUTE_TYPE_COUNTS_SQL = """
SELECT attr_file, type_word, count(*) AS n_columns FROM feature_attributes GROUP BY 1, 2"""


def preview_song_catalog(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first n catalogue rows by (song_id, track_7digitalid), with the columns a
    reader checks first."""
    order = [F.col("song_id").asc(), F.col("track_7digitalid").asc()]
    top = (
        read_table(spark, folder, "song_catalog")
        .select("song_id", "track_7digitalid", "artist_name", "title")
        .orderBy(*order)
        .limit(n)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "song_id",
        "track_7digitalid",
        "artist_name",
        "title",
    )


PREVIEW_SONG_CATALOG_SQL = """
SELECT row_number() OVER (ORDER BY song_id, track_7digitalid)::INTEGER AS rank, song_id,
  track_7digitalid, artist_name, title
FROM song_catalog ORDER BY song_id, track_7digitalid LIMIT 5"""


def merge_duplicate_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs that the catalogue lists under several ids, with the cleaned plays of each id and of the recording."""
    found = recordings.same_recordings(read_table(spark, folder, "song_catalog"))
    return recordings.recording_plays(cleaned_plays(spark, folder), found)


MERGE_DUPLICATE_SONGS_SQL = rf"""WITH RECURSIVE {CLEANED_PLAYS_SQL_CTE},
keyed AS (
  SELECT DISTINCT artist_id, regexp_replace(lower(title), '[^\p{{L}}\p{{Nd}}]+', '', 'g') AS title, song_id
  FROM song_catalog
),
links AS (
  SELECT DISTINCT a.song_id AS a, b.song_id AS b FROM keyed a JOIN keyed b USING (artist_id, title) WHERE title != ''
),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
songs AS (
  SELECT a AS song_id, min(b) AS recording_id, count(*) AS n_songs FROM reached GROUP BY a HAVING count(*) > 1
),
totals AS (SELECT song_id, sum(play_count) AS plays FROM cleaned GROUP BY song_id)
SELECT song_id, recording_id, n_songs, coalesce(plays, 0)::BIGINT AS song_plays,
  (sum(coalesce(plays, 0)) OVER (PARTITION BY recording_id))::BIGINT AS recording_plays
FROM songs LEFT JOIN totals USING (song_id)"""

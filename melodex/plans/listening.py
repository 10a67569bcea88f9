"""Named jobs of the listening flow: clean plays, then profile activity and popularity.

Each job takes a Spark session and the folder holding the tables, reads what it needs and
returns a DataFrame. Jobs that must keep their result write it under the session's shared
checkpoint folder and return the stored copy. Next to each job whose result SQL can state
exactly, a ``*_SQL`` constant gives that result as a query over the same tables, used by
the tests as an independent reference.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.operators import activity, cleaning
from melodex.plans.joins import join_small
from melodex.plans.storage import fresh_dir, write_table
from melodex.sources import logs
from melodex.sources.tables import read_table

log = logging.getLogger(__name__)


def load_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The play triplets with only the three columns the jobs use."""
    return read_table(spark, folder, "plays").select("user_id", "song_id", "play_count")


def load_blocklist(spark: SparkSession, folder: str) -> DataFrame:
    """The effective (song_id, track_id) blocklist of the folder's match log."""
    return cleaning.blocklist_from_log(read_table(spark, folder, "match_log"))


def cleaned_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays of songs that are not blocked (lazy; nothing is written)."""
    return cleaning.clean_interactions(load_plays(spark, folder), load_blocklist(spark, folder))


# Shared SQL: the blocked songs of match_log and the cleaned plays.
CLEANED_PLAYS_SQL_CTE = """
flagged AS (
  SELECT substr(line, 9, 18) AS song_id, substr(line, 28, 18) AS track_id
  FROM match_log
  WHERE starts_with(log_file, 'mismatches/') AND starts_with(line, 'ERROR: ')
),
accepted AS (
  SELECT substr(line, 11, 18) AS song_id, substr(line, 30, 18) AS track_id
  FROM match_log
  WHERE starts_with(log_file, 'accepted/') AND starts_with(line, '< ERROR: ')
),
blocked AS (
  SELECT DISTINCT song_id FROM flagged
  WHERE song_id NOT IN (SELECT song_id FROM accepted)
),
cleaned AS (
  SELECT user_id, song_id, play_count FROM plays
  WHERE song_id NOT IN (SELECT song_id FROM blocked)
)"""


def clean_play_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Remove plays of blocked songs and write the cleaned play table.

    Reads the triplets under their declared three-column schema, parses both logs into the
    blocklist, writes the cleaned table (to ``out``, or a fresh folder under the checkpoint
    folder) and logs the row counts before and after.
    """
    plays = load_plays(spark, folder)
    cleaned = cleaning.clean_interactions(plays, load_blocklist(spark, folder))
    stored = write_table(cleaned, out or fresh_dir(spark, "clean_play_counts"))
    counts = activity.play_totals([("raw", plays), ("cleaned", stored)]).collect()
    for r in counts:
        log.info("plays %s: %d rows, %d plays", r.stage, r.n_rows, r.total_plays)
    return stored


CLEAN_PLAY_COUNTS_SQL = f"WITH {CLEANED_PLAYS_SQL_CTE} SELECT * FROM cleaned"


def effective_blocklist(spark: SparkSession, folder: str) -> DataFrame:
    """Reported (song_id, track_id) pairs whose song no review cleared."""
    return load_blocklist(spark, folder)


EFFECTIVE_BLOCKLIST_SQL = f"""WITH {CLEANED_PLAYS_SQL_CTE}
SELECT DISTINCT song_id, track_id FROM flagged
WHERE song_id IN (SELECT song_id FROM blocked)"""


def parse_mismatch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of the automatic mismatch report, with malformed lines flagged."""
    return logs.parse_mismatch_log(read_table(spark, folder, "match_log"))


def parse_accepted_log(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted entries of the manual review log, with malformed lines flagged."""
    return logs.parse_accepted_log(read_table(spark, folder, "match_log"))


def _parse_sql(folder_prefix: str, line_prefix: str, song: int, track: int, text: int) -> str:
    return f"""WITH e AS (
  SELECT log_file, line_no, substr(line, {song}, 18) AS song_id,
         substr(line, {track}, 18) AS track_id, substr(line, {text}) AS txt
  FROM match_log
  WHERE starts_with(log_file, '{folder_prefix}') AND starts_with(line, '{line_prefix}')
), s AS (
  SELECT *, string_split(txt, '  !=  ') AS sides FROM e
), p AS (
  SELECT *,
    CASE WHEN len(sides) = 2 THEN string_split(sides[1], '  -  ') END AS a,
    CASE WHEN len(sides) = 2 THEN string_split(sides[2], '  -  ') END AS b
  FROM s
), f AS (
  SELECT *, NOT (len(sides) = 2 AND coalesce(len(a), 0) = 2 AND coalesce(len(b), 0) = 2)
    AS malformed
  FROM p
)
SELECT log_file, line_no, song_id, track_id,
  CASE WHEN NOT malformed THEN a[1] END AS song_artist,
  CASE WHEN NOT malformed THEN a[2] END AS song_title,
  CASE WHEN NOT malformed THEN b[1] END AS track_artist,
  CASE WHEN NOT malformed THEN b[2] END AS track_title,
  malformed
FROM f"""


PARSE_MISMATCH_LOG_SQL = _parse_sql("mismatches/", "ERROR: ", 9, 28, 48)
PARSE_ACCEPTED_LOG_SQL = _parse_sql("accepted/", "< ERROR: ", 11, 30, 50)


def match_log_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and entries per log file, per log folder and overall (a rollup)."""
    ml = read_table(spark, folder, "match_log")
    entry = logs.is_entry(logs.MISMATCH_LAYOUT) | logs.is_entry(logs.ACCEPTED_LAYOUT)
    return (
        ml.select(
            F.substring_index("log_file", "/", 1).alias("folder"), "log_file", entry.alias("e")
        )
        .rollup("folder", "log_file")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("e").alias("n_entries"))
    )


MATCH_LOG_LINE_COUNTS_SQL = """
SELECT split_part(log_file, '/', 1) AS folder, log_file, count(*) AS n_lines,
  count(*) FILTER (WHERE (starts_with(log_file, 'mismatches/') AND starts_with(line, 'ERROR: '))
                      OR (starts_with(log_file, 'accepted/') AND starts_with(line, '< ERROR: ')))
    AS n_entries
FROM match_log GROUP BY ROLLUP (split_part(log_file, '/', 1), log_file)"""


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Total plays and rows per listener over cleaned plays."""
    return activity.user_activity(cleaned_plays(spark, folder))


USER_ACTIVITY_SQL = f"""WITH {CLEANED_PLAYS_SQL_CTE}
SELECT user_id, coalesce(sum(play_count), 0)::BIGINT AS total_plays, count(*) AS n_rows
FROM cleaned GROUP BY user_id"""


def song_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Total plays and rows per song over cleaned plays."""
    return activity.item_popularity(cleaned_plays(spark, folder))


SONG_POPULARITY_SQL = f"""WITH {CLEANED_PLAYS_SQL_CTE}
SELECT song_id, coalesce(sum(play_count), 0)::BIGINT AS total_plays, count(*) AS n_rows
FROM cleaned GROUP BY song_id"""


def total_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, rows and null counts before and after cleaning."""
    plays = load_plays(spark, folder)
    cleaned = cleaning.clean_interactions(plays, load_blocklist(spark, folder))
    return activity.play_totals([("raw", plays), ("cleaned", cleaned)])


TOTAL_PLAYS_SQL = f"""WITH {CLEANED_PLAYS_SQL_CTE}
SELECT 'raw' AS stage, coalesce(sum(play_count), 0)::BIGINT AS total_plays, count(*) AS n_rows,
  count(*) FILTER (WHERE play_count IS NULL) AS n_null_counts FROM plays
UNION ALL
SELECT 'cleaned', coalesce(sum(play_count), 0)::BIGINT, count(*),
  count(*) FILTER (WHERE play_count IS NULL) FROM cleaned"""


def distinct_listeners_and_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct listeners, songs and pairs before and after cleaning."""
    blocked = cleaning.blocked_songs(load_blocklist(spark, folder))
    return activity.distinct_counts(load_plays(spark, folder), blocked)


DISTINCT_LISTENERS_AND_SONGS_SQL = f"""WITH {CLEANED_PLAYS_SQL_CTE}
SELECT 'raw' AS stage, count(DISTINCT user_id) AS n_users, count(DISTINCT song_id) AS n_songs,
  count(DISTINCT (user_id, song_id)) AS n_pairs FROM plays
UNION ALL
SELECT 'cleaned', count(DISTINCT user_id), count(DISTINCT song_id),
  count(DISTINCT (user_id, song_id)) FROM cleaned"""


def activity_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of per-listener and per-song total plays."""
    return activity.activity_quantiles(cleaned_plays(spark, folder))


KIND_TOTALS_SQL_CTE = """
kind_totals AS (
  SELECT 'user' AS kind, user_id AS id, coalesce(sum(play_count), 0)::BIGINT AS total_plays
  FROM cleaned GROUP BY user_id
  UNION ALL
  SELECT 'song', song_id, coalesce(sum(play_count), 0)::BIGINT FROM cleaned GROUP BY song_id
)"""

ACTIVITY_QUARTILES_SQL = f"""WITH {CLEANED_PLAYS_SQL_CTE}, {KIND_TOTALS_SQL_CTE}
SELECT kind, 0.25 AS q, quantile_cont(total_plays, 0.25) AS value, count(*) AS n
FROM kind_totals GROUP BY kind
UNION ALL
SELECT kind, 0.5, quantile_cont(total_plays, 0.5), count(*) FROM kind_totals GROUP BY kind
UNION ALL
SELECT kind, 0.75, quantile_cont(total_plays, 0.75), count(*) FROM kind_totals GROUP BY kind"""


def activity_histograms(spark: SparkSession, folder: str, bins: int = 300) -> DataFrame:
    """Equal-width histograms of listener activity and song popularity."""
    return activity.activity_histograms(cleaned_plays(spark, folder), bins)


ACTIVITY_HISTOGRAMS_SQL = f"""WITH {CLEANED_PLAYS_SQL_CTE}, {KIND_TOTALS_SQL_CTE},
b AS (SELECT kind, min(total_plays)::DOUBLE AS lo, max(total_plays)::DOUBLE AS hi
      FROM kind_totals GROUP BY kind),
g AS (SELECT kind, lo, hi, (hi - lo) / 300 AS w, unnest(range(1, 301)) AS bin FROM b)
SELECT g.kind, g.bin::INTEGER AS bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper,
  (SELECT count(*) FROM kind_totals k WHERE k.kind = g.kind AND (
     CASE WHEN w = 0 THEN bin = 1
          WHEN bin = 300 THEN k.total_plays >= lo + (bin - 1) * w
          ELSE k.total_plays >= lo + (bin - 1) * w AND k.total_plays < lo + bin * w END)) AS n
FROM g"""


def top_songs_after_cleaning(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n most played songs once blocked songs are removed."""
    return activity.top_songs(cleaned_plays(spark, folder), n)


TOP_SONGS_AFTER_CLEANING_SQL = f"""WITH {CLEANED_PLAYS_SQL_CTE}
SELECT row_number() OVER (ORDER BY total_plays DESC, song_id)::INTEGER AS rank, song_id, total_plays
FROM (SELECT song_id, coalesce(sum(play_count), 0)::BIGINT AS total_plays FROM cleaned GROUP BY song_id)
ORDER BY total_plays DESC, song_id LIMIT 10"""


def top_listeners(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n listeners with most plays, with their distinct songs."""
    return activity.top_listeners(cleaned_plays(spark, folder), n)


TOP_LISTENERS_SQL = f"""WITH {CLEANED_PLAYS_SQL_CTE}
SELECT row_number() OVER (ORDER BY total_plays DESC, user_id)::INTEGER AS rank, user_id,
  total_plays, n_songs
FROM (SELECT user_id, coalesce(sum(play_count), 0)::BIGINT AS total_plays,
        count(DISTINCT song_id) AS n_songs FROM cleaned GROUP BY user_id)
ORDER BY total_plays DESC, user_id LIMIT 10"""


def sparse_listeners_and_songs(spark: SparkSession, folder: str, q: float = 0.25) -> DataFrame:
    """Users and songs whose totals are strictly below the first-quartile cutoff."""
    return activity.sparse_ids(cleaned_plays(spark, folder), q)


SPARSE_LISTENERS_AND_SONGS_SQL = f"""WITH {CLEANED_PLAYS_SQL_CTE}, {KIND_TOTALS_SQL_CTE},
c AS (SELECT kind, quantile_cont(total_plays, 0.25) AS cutoff FROM kind_totals GROUP BY kind)
SELECT k.kind, k.id, k.total_plays, c.cutoff FROM kind_totals k JOIN c USING (kind)
WHERE k.total_plays < c.cutoff"""


def listener_history(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Every cleaned row of the n smallest listener ids."""
    cleaned = cleaned_plays(spark, folder)
    return activity.user_history(cleaned, activity.first_users(cleaned, n))


LISTENER_HISTORY_SQL = f"""WITH {CLEANED_PLAYS_SQL_CTE}
SELECT * FROM cleaned
WHERE user_id IN (SELECT DISTINCT user_id FROM cleaned ORDER BY user_id LIMIT 5)"""


def listening_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of cleaned listening activity."""
    return activity.activity_summary(cleaned_plays(spark, folder))


LISTENING_ACTIVITY_SUMMARY_SQL = f"""WITH {CLEANED_PLAYS_SQL_CTE}, {KIND_TOTALS_SQL_CTE},
top AS (SELECT id, total_plays FROM kind_totals WHERE kind = 'user'
        ORDER BY total_plays DESC, id LIMIT 1)
SELECT (SELECT count(DISTINCT user_id) FROM cleaned) AS n_users,
  (SELECT count(DISTINCT song_id) FROM cleaned) AS n_songs,
  (SELECT coalesce(sum(play_count), 0)::BIGINT FROM cleaned) AS total_plays,
  (SELECT id FROM top) AS top_user,
  (SELECT total_plays FROM top) AS top_user_plays,
  (SELECT count(DISTINCT song_id) FROM cleaned WHERE user_id = (SELECT id FROM top))
    AS top_user_songs,
  (SELECT quantile_cont(total_plays, 0.25) FROM kind_totals WHERE kind = 'user') AS user_q1,
  (SELECT quantile_cont(total_plays, 0.25) FROM kind_totals WHERE kind = 'song') AS song_q1"""


def pruned_plays(spark: SparkSession, folder: str, q: float = 0.25) -> activity.PruneResult:
    """Cleaned plays without sparse users and songs (lazy), with the cutoffs used."""
    return activity.prune_sparse(cleaned_plays(spark, folder), q)


def prune_sparse_plays(
    spark: SparkSession, folder: str, q: float = 0.25, out: str | None = None
) -> DataFrame:
    """Prune sparse users and songs and write the pruned play table.

    Logs the two cutoffs and the rows removed.
    """
    cleaned = cleaned_plays(spark, folder)
    result = activity.prune_sparse(cleaned, q)
    stored = write_table(result.pruned, out or fresh_dir(spark, "prune_sparse_plays"))
    before, after = cleaned.count(), stored.count()
    log.info(
        "pruned plays: user cutoff %s, song cutoff %s, %d of %d rows removed",
        result.user_cutoff,
        result.song_cutoff,
        before - after,
        before,
    )
    return stored


PRUNED_PLAYS_SQL_CTE = f"""{CLEANED_PLAYS_SQL_CTE}, {KIND_TOTALS_SQL_CTE},
cut AS (SELECT kind, quantile_cont(total_plays, 0.25) AS cutoff FROM kind_totals GROUP BY kind),
sparse AS (SELECT k.kind, k.id FROM kind_totals k JOIN cut USING (kind) WHERE k.total_plays < cut.cutoff),
pruned AS (
  SELECT * FROM cleaned
  WHERE user_id NOT IN (SELECT id FROM sparse WHERE kind = 'user')
    AND song_id NOT IN (SELECT id FROM sparse WHERE kind = 'song')
)"""

PRUNE_SPARSE_PLAYS_SQL = f"WITH {PRUNED_PLAYS_SQL_CTE} SELECT * FROM pruned"


def ranked_listening_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's songs ranked by descending play count."""
    return activity.ranked_history(cleaned_plays(spark, folder))


RANKED_LISTENING_HISTORY_SQL = f"""WITH {CLEANED_PLAYS_SQL_CTE},
p AS (SELECT user_id, song_id, sum(play_count)::BIGINT AS play_count FROM cleaned
      WHERE play_count IS NOT NULL GROUP BY user_id, song_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, song_id)::INTEGER
  AS rank, song_id, play_count FROM p"""


def blocked_song_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per blocked song, the play rows and plays that cleaning removes."""
    return cleaning.blocked_song_impact(load_plays(spark, folder), load_blocklist(spark, folder))


BLOCKED_SONG_IMPACT_SQL = f"""WITH {CLEANED_PLAYS_SQL_CTE},
t AS (SELECT song_id, count(DISTINCT track_id) AS n_tracks FROM flagged
      WHERE song_id IN (SELECT song_id FROM blocked) GROUP BY song_id),
r AS (SELECT song_id, count(*) AS removed_rows, coalesce(sum(play_count), 0)::BIGINT AS removed_plays
      FROM plays WHERE song_id IN (SELECT song_id FROM blocked) GROUP BY song_id)
SELECT t.song_id, t.n_tracks, coalesce(r.removed_rows, 0) AS removed_rows,
  coalesce(r.removed_plays, 0)::BIGINT AS removed_plays
FROM t LEFT JOIN r USING (song_id)"""


def artist_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Songs played, listeners and plays per artist; songs without a catalogue row share one row.

    A song belongs to every artist that its catalogue rows name, once each. Songs and plays are
    summed per song before the join; only listeners are counted from single plays.
    """
    catalog = read_table(spark, folder, "song_catalog")
    names = catalog.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))
    artists = catalog.select("song_id", "artist_id").distinct()
    plays = cleaned_plays(spark, folder)
    songs = plays.groupBy("song_id").agg(F.coalesce(F.sum("play_count"), F.lit(0)).alias("plays"))
    totals = (
        songs.join(artists, "song_id", "left")
        .groupBy("artist_id")
        .agg(F.count("song_id").alias("n_songs"), F.sum("plays").cast("long").alias("total_plays"))
    )
    # Each listener's artists are gathered as they are read, so a listener's id is not sent with every play.
    heard = join_small(plays.select("user_id", "song_id"), artists, "song_id", "left").where("user_id IS NOT NULL")
    heard = heard.groupBy("user_id").agg(F.collect_set(F.struct("artist_id")).alias("artists"))
    listeners = heard.select(F.inline("artists")).groupBy("artist_id").agg(F.count(F.lit(1)).alias("n_listeners"))
    counted = totals.alias("t").join(listeners.alias("l"), F.expr("t.artist_id <=> l.artist_id"), "left")
    return counted.join(names.alias("n"), F.expr("t.artist_id = n.artist_id"), "left").select(
        "t.artist_id",
        "artist_name",
        "n_songs",
        F.coalesce("n_listeners", F.lit(0)).cast("long").alias("n_listeners"),
        "total_plays",
    )


ARTIST_POPULARITY_SQL = f"""WITH {CLEANED_PLAYS_SQL_CTE},
a AS (SELECT DISTINCT song_id, artist_id FROM song_catalog),
n AS (SELECT artist_id, min(artist_name) AS artist_name FROM song_catalog GROUP BY artist_id),
t AS (SELECT a.artist_id, count(DISTINCT c.song_id) AS n_songs, count(DISTINCT c.user_id) AS n_listeners,
        coalesce(sum(c.play_count), 0)::BIGINT AS total_plays
      FROM cleaned c LEFT JOIN a ON a.song_id = c.song_id GROUP BY a.artist_id)
SELECT t.artist_id, n.artist_name, t.n_songs, t.n_listeners, t.total_plays
FROM t LEFT JOIN n ON n.artist_id = t.artist_id"""


def approx_distinct_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of distinct listeners and songs before and after cleaning."""
    from melodex.operators import approx

    plays = load_plays(spark, folder)
    cleaned = cleaning.clean_interactions(plays, load_blocklist(spark, folder))
    return approx.approx_distinct_counts([("raw", plays), ("cleaned", cleaned)])


def approx_activity_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of per-listener and per-song total plays."""
    from melodex.operators import approx

    return approx.approx_activity_quantiles(cleaned_plays(spark, folder))


def approx_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs holding at least 1% of cleaned play rows, found in one bounded-memory pass."""
    from melodex.operators import approx

    return approx.heavy_hitters(cleaned_plays(spark, folder), "song_id", 0.01, 0.005)

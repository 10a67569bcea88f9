"""Parsing the song/track mismatch report and the manual review log.

Both logs hold lines like::

    ERROR: <SONG_ID TRACK_ID> artist  -  title  !=  artist  -  title

The review log is a diff, so its accepted lines carry the prefix ``< `` and every offset
moves by two. Parsing is a set of column expressions over the line table; nothing is
collected to the driver. Every matching line is kept, the first included. A line whose text
does not split into exactly two sides of exactly two parts keeps its ids and is flagged
``malformed``, with its four text fields null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.functions import fixed_width_field, split_exact
from melodex.sources.paths import relative_path

ID_LENGTH = 18
SIDE_SEPARATOR = "  !=  "
PART_SEPARATOR = "  -  "


@dataclass(frozen=True)
class LogLayout:
    """Where entries of one log are found and where their fields start (1-based)."""

    folder_prefix: str
    line_prefix: str
    song_start: int
    track_start: int
    text_start: int
    kind: str


# Automatic report: 'ERROR: ' lines; song id at 9, track id at 28, text from 48.
MISMATCH_LAYOUT = LogLayout("mismatches/", "ERROR: ", 9, 28, 48, "mismatch")
# Manual review (diff style): '< ERROR: ' lines; every offset shifted by two.
ACCEPTED_LAYOUT = LogLayout("accepted/", "< ERROR: ", 11, 30, 50, "accepted")

PARSED_COLUMNS = [
    "log_file",
    "line_no",
    "song_id",
    "track_id",
    "song_artist",
    "song_title",
    "track_artist",
    "track_title",
    "malformed",
]


def is_entry(layout: LogLayout, log_file: str = "log_file", line: str = "line"):
    """Predicate selecting the entry lines of one log."""
    return F.col(log_file).startswith(layout.folder_prefix) & F.col(line).startswith(
        layout.line_prefix
    )


def parse_entries(lines: DataFrame, layout: LogLayout, keep_line: bool = False) -> DataFrame:
    """Parse entry lines of ``lines`` (log_file, line_no, line) under ``layout``.

    With ``keep_line`` the raw line is kept as a last column (for quarantining)."""
    line = F.col("line")
    text = line.substr(F.lit(layout.text_start), F.length(line) + F.lit(1))
    sides = split_exact(text, SIDE_SEPARATOR, 2)
    song = split_exact(sides.getItem(0), PART_SEPARATOR, 2)
    track = split_exact(sides.getItem(1), PART_SEPARATOR, 2)
    malformed = sides.isNull() | song.isNull() | track.isNull()
    ok = ~malformed
    return lines.where(is_entry(layout)).select(
        "log_file",
        "line_no",
        fixed_width_field(line, layout.song_start, ID_LENGTH).alias("song_id"),
        fixed_width_field(line, layout.track_start, ID_LENGTH).alias("track_id"),
        F.when(ok, song.getItem(0)).alias("song_artist"),
        F.when(ok, song.getItem(1)).alias("song_title"),
        F.when(ok, track.getItem(0)).alias("track_artist"),
        F.when(ok, track.getItem(1)).alias("track_title"),
        malformed.alias("malformed"),
        *([line.alias("line")] if keep_line else []),
    )


def parse_mismatch_log(lines: DataFrame) -> DataFrame:
    """Entries of the automatic mismatch report."""
    return parse_entries(lines, MISMATCH_LAYOUT)


def parse_accepted_log(lines: DataFrame) -> DataFrame:
    """Accepted entries of the manual review log; other diff lines are ignored."""
    return parse_entries(lines, ACCEPTED_LAYOUT)


def entry_ids(lines: DataFrame, layout: LogLayout) -> DataFrame:
    """Only the (song_id, track_id) of each entry: the cheap form used for cleaning."""
    line = F.col("line")
    return lines.where(is_entry(layout)).select(
        fixed_width_field(line, layout.song_start, ID_LENGTH).alias("song_id"),
        fixed_width_field(line, layout.track_start, ID_LENGTH).alias("track_id"),
    )


def read_log_lines(spark, paths: str | list[str], root: str | None = None) -> DataFrame:
    """Read text log files as (log_file, line_no, line).

    ``log_file`` is the path relative to ``root`` (or its folder and name
    when no root is given, which is enough to tell the two logs apart);
    ``line_no`` is the 1-based line number within the file. Each file is numbered on its
    own: lines are grouped by file and numbered by their byte offset, so no ordering
    window spans more than one file.
    """
    from pyspark.sql import Window

    raw = (
        spark.read.format("text")
        .load(paths)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_order"),
            F.col("value").alias("line"),
        )
    )
    path = F.col("_path")
    rel = relative_path(path, root) if root else F.regexp_extract(path, "[^/]*/[^/]*$", 0)
    within = Window.partitionBy("_path").orderBy("_block", "_order")
    return raw.select(
        rel.alias("log_file"),
        F.row_number().over(within).cast("long").alias("line_no"),
        "line",
    )


"""Distinct listeners and songs, and the popularity of artists, on small made-up tables."""

from melodex.operators import activity
from melodex.plans import listening


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_distinct_counts_need_no_copies_of_the_plays(spark):
    rows = [("u1", "a"), ("u1", "a"), ("u1", "b"), ("u2", "b"), (None, "c"), ("u3", None), ("u2", "a")]
    plays = spark.createDataFrame(rows, "user_id string, song_id string")
    counts = activity.distinct_counts(plays, spark.createDataFrame([("b",), ("b",)], "song_id string"))
    assert sorted(map(tuple, counts.collect())) == [("cleaned", 3, 2, 2), ("raw", 3, 3, 4)]
    assert "Expand" not in _plan(counts)
    nothing = activity.distinct_counts(plays.limit(0), spark.createDataFrame([], "song_id string"))
    assert sorted(map(tuple, nothing.collect())) == [("cleaned", 0, 0, 0), ("raw", 0, 0, 0)]


def test_artist_popularity_needs_no_copies_of_the_plays(spark, tmp_path):
    tables = {
        "plays": (
            [("u1", "a", 2), ("u1", "a", 1), ("u2", "b", None), ("u2", "a", 4), ("u1", "x", 5), ("u3", "y", 1)],
            "user_id string, song_id string, play_count int",
        ),
        "match_log": ([], "log_file string, line_no long, line string"),
        "song_catalog": (
            [("a", "A1", "Ann"), ("a", "A1", "An"), ("b", "A1", "Ann"), ("b", "A2", "Bo"), ("c", "A3", "Cy")],
            "song_id string, artist_id string, artist_name string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = listening.artist_popularity(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {("A1", "An", 2, 2, 7), ("A2", "Bo", 1, 1, 0), (None, None, 2, 2, 6)}
    assert "Expand" not in _plan(found)

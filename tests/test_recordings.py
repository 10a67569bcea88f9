"""Songs that are the same recording, on rows made up for the test."""

from melodex.operators import recordings


def test_titles_connect_songs_directly_and_through_others(spark):
    catalog = [
        ("A1", "Don't Stop!", "s5"),
        ("A1", "dont  stop", "s3"),
        ("A1", "DONT STOP", "s3"),
        ("A1", "Go", "s3"),
        ("A1", "go.", "s9"),
        ("A2", "Go", "s1"),
        ("A1", "Echo", "s6"),
        ("A1", "Echo (Live)", "s7"),
        ("A3", "...", "t1"),
        ("A3", "!", "t2"),
        ("A3", None, "t3"),
        (None, "Go", "t4"),
        ("A4", "Été 2", "u1"),
        ("A4", "été: 2", "u2"),
    ]
    songs = spark.createDataFrame(catalog, "artist_id string, title string, song_id string")
    found = recordings.same_recordings(songs)
    groups = {r.song_id: r.recording_id for r in found.collect()}
    assert groups == {"s3": "s3", "s5": "s3", "s9": "s3", "u1": "u1", "u2": "u1"}
    plays = spark.createDataFrame([("s3", 2), ("s3", None), ("s5", 4), ("s6", 9), ("u1", None)], "song_id string, play_count int")
    rows = sorted(tuple(r) for r in recordings.recording_plays(plays, found).collect())
    assert rows == [("s3", "s3", 3, 2, 6), ("s5", "s3", 3, 4, 6), ("s9", "s3", 3, 0, 6), ("u1", "u1", 2, 0, 0), ("u2", "u1", 2, 0, 0)]
    assert recordings.same_recordings(songs.where("false")).count() == 0

import os

from pyspark.sql import functions as F

from melodex.operators import sampling
from melodex.plans import genres, models, recommending


def test_every_listener_keeps_a_training_row(spark):
    # Made-up plays: most listeners have a single row, one has an unreadable count.
    rows = [(f"u{i}", f"s{i % 7}", i % 5 + 1) for i in range(400)] + [("u1", "s9", None), ("u1", "s9", 3)]
    plays = spark.createDataFrame(rows, "user_id string, song_id string, play_count int")
    split = sampling.warm_holdout(plays.union(plays), user_fraction=1.1, row_fraction=0.9)
    parts = split.groupBy("user_id").agg(F.count_if(F.col("part") == "train").alias("n")).collect()
    assert len(parts) == 400 and min(r.n for r in parts) == 1
    assert split.count() == len(set(rows))
    assert not split.where("passed").count() and split.where("attempt != 9").isEmpty()
    assert sampling.warm_holdout(plays.limit(0)).count() == 0


def test_warm_split_shuffles_no_play_again(spark):
    # Made-up plays, of which a share within the default band goes to test.
    rows = [(f"u{i % 50}", f"s{i}", i % 5 + 1) for i in range(2000)]
    split = sampling.warm_holdout(spark.createDataFrame(rows, "user_id string, song_id string, play_count int"))
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert {r[:3] for r in split.collect()} == set(rows) and split.where("passed AND part = 'test'").count()


def test_songs_for_every_listener(spark, data_root):
    rows = recommending.recommend_for_every_listener(spark, os.path.join(data_root, "sf0.001")).collect()
    by_user = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        by_user.setdefault(r.user_id, []).append(r)
    assert by_user
    for top in by_user.values():
        assert [r["rank"] for r in top] == list(range(1, 11))
        assert len({r.song_id for r in top}) == 10
        assert all(a.score >= b.score for a, b in zip(top, top[1:]))
    assert any(r.training_plays for r in rows) and any(r.training_plays is None for r in rows)


def test_missing_genres(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = models.predict_missing_genres(spark, folder).collect()
    labelled = genres.labelled_table(spark, folder)
    cols = genres.mfcc_columns(labelled)
    known = {r.track_id for r in labelled.select("track_id").collect()}
    names = {r.genre_label for r in labelled.dropna(subset=cols).select("genre_label").distinct().collect()}
    tracks = spark.read.parquet(f"{folder}/audio_features.parquet").dropna(subset=cols)
    wanted = {r.track_ref.replace("'", "") for r in tracks.select("track_ref").collect()} - known
    assert sorted(r.track_id for r in found) == sorted(wanted)
    assert all(r.predicted_genre in names and 1 / len(names) <= r.probability <= 1 for r in found)

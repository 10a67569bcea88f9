"""A hot key (one song with a third of all rows) through the shuffle path of the joins."""

from pyspark.sql import functions as F

from melodex.operators import activity, cleaning
from melodex.plans.joins import join_small


def _hot_plays(spark):
    # Made-up plays for the test: song 'HOT' holds a third of the rows.
    base = spark.range(3000).select(
        F.concat(F.lit("u"), (F.col("id") % 97).cast("string")).alias("user_id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .otherwise(F.concat(F.lit("s"), (F.col("id") % 211).cast("string")))
        .alias("song_id"),
        (F.col("id") % 5 + 1).cast("int").alias("play_count"),
    )
    return base


def test_fallback_join_matches_broadcast_join(spark):
    plays = _hot_plays(spark)
    block = spark.createDataFrame([("HOT", "T1"), ("s5", "T2")], "song_id string, track_id string")
    songs = cleaning.blocked_songs(block)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = join_small(plays, songs, "song_id", "left_anti", max_bytes=0)
        shuffled.collect()
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        got = sorted(tuple(r) for r in shuffled.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    want = sorted(tuple(r) for r in join_small(plays, songs, "song_id", "left_anti").collect())
    assert got == want and len(got) == 3000 - 1000 - plays.where("song_id = 's5'").count()
    assert shuffled.columns == plays.columns


def test_hot_song_totals_and_pruning(spark):
    plays = _hot_plays(spark)
    top = activity.top_songs(plays, 1).first()
    assert top.song_id == "HOT" and top.total_plays == plays.where("song_id = 'HOT'").agg(F.sum("play_count")).first()[0]
    rows = [tuple(r) for r in plays.collect()]
    result = activity.prune_sparse(plays)
    users, songs = {}, {}
    for u, s_, c in rows:
        users[u] = users.get(u, 0) + c
        songs[s_] = songs.get(s_, 0) + c

    def q25(values):
        v = sorted(values)
        pos = 0.25 * (len(v) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(v) - 1)
        return v[lo] + (v[hi] - v[lo]) * (pos - lo)

    cu, cs = q25(users.values()), q25(songs.values())
    want = sorted(r for r in rows if users[r[0]] >= cu and songs[r[1]] >= cs)
    assert (result.user_cutoff, result.song_cutoff) == (cu, cs)
    assert sorted(tuple(r) for r in result.pruned.collect()) == want

import pytest
from pyspark.sql import functions as F

from melodex.operators import activity, cleaning
from melodex.plans.ordering import global_positions


def test_override_clears_song_by_default_and_pair_by_composite_key(spark):
    flagged = spark.createDataFrame([("S1", "T1"), ("S1", "T2")], "song_id string, track_id string")
    accepted = spark.createDataFrame([("S1", "T1")], "song_id string, track_id string")
    assert cleaning.effective_blocklist(flagged, accepted).count() == 0
    pairs = cleaning.effective_blocklist(flagged, accepted, ["song_id", "track_id"]).collect()
    assert [(r.song_id, r.track_id) for r in pairs] == [("S1", "T2")]


def test_clean_interactions_keeps_repeats_and_nulls(spark):
    plays = spark.createDataFrame(
        [("u1", "S1", 3), ("u1", "S2", None), ("u1", "S2", None), ("u2", "S3", 1)],
        "user_id string, song_id string, play_count int",
    )
    block = spark.createDataFrame([("S3", "T3")], "song_id string, track_id string")
    rows = sorted(cleaning.clean_interactions(plays, block).collect())
    assert [tuple(r) for r in rows] == [("u1", "S1", 3), ("u1", "S2", None), ("u1", "S2", None)]


def test_attach_labels_quotes_missing_and_duplicates(spark):
    feats = spark.createDataFrame(
        [("'T1'", 1.0), ("'T1'", 1.0), ("'T2'", 2.0), ("'T3'", None)], "track_ref string, f double"
    )
    labels = spark.createDataFrame(
        [("T1", "Rock"), ("T1", "Pop"), ("T3", "Jazz"), ("T9", "Rock")], "track_id string, genre_label string"
    )
    rows = sorted(tuple(r) for r in cleaning.attach_labels(feats, labels).collect())
    assert rows == [("T1", "Pop", 1.0), ("T1", "Rock", 1.0), ("T3", "Jazz", None)]


def test_exact_quantile_interpolates(spark):
    df = spark.createDataFrame([("k", v) for v in (1, 2, 3, 10)], "kind string, v long")
    row = activity.exact_quantiles(df, "v", "kind", [0.25]).first()
    assert row.value == pytest.approx(1.75) and row.n == 4


def _plays(spark, rows):
    return spark.createDataFrame(rows, "user_id string, song_id string, play_count int")


def test_total_equal_to_cutoff_survives_pruning(spark):
    # user totals 1, 2, 3, 10 -> cutoff 1.75; song totals likewise by construction
    rows = [("a", "s1", 1), ("b", "s2", 2), ("c", "s3", 3), ("d", "s4", 10)]
    result = activity.prune_sparse(_plays(spark, rows))
    assert result.user_cutoff == pytest.approx(1.75)
    kept = {r.user_id for r in result.pruned.collect()}
    assert kept == {"b", "c", "d"}
    # a total exactly at the cutoff is kept
    rows2 = [("a", "s1", 2), ("b", "s1", 2), ("c", "s1", 2), ("d", "s1", 2)]
    assert activity.prune_sparse(_plays(spark, rows2)).pruned.count() == 4


def test_histogram_last_bin_holds_maximum(spark):
    df = spark.createDataFrame([("k", float(v)) for v in range(5)], "kind string, v double")
    rows = activity.histogram(df, "v", "kind", bins=2).orderBy("bin").collect()
    assert [r.n for r in rows] == [2, 3]
    assert rows[0].lower == 0.0 and rows[1].upper == 4.0


def test_histogram_constant_values(spark):
    df = spark.createDataFrame([("k", 5.0)] * 3, "kind string, v double")
    rows = activity.histogram(df, "v", "kind", bins=3).orderBy("bin").collect()
    assert [r.n for r in rows] == [3, 0, 0]


def test_top_n_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9)], "k string, v long")
    rows = activity.top_n(df, "v", "k", 2).orderBy("rank").collect()
    assert [(r.rank, r.k) for r in rows] == [(1, "c"), (2, "a")]


def test_ranked_history_sums_repeats_and_skips_nulls(spark):
    rows = [("u", "s1", 2), ("u", "s1", 3), ("u", "s2", 5), ("u", "s3", None)]
    out = activity.ranked_history(_plays(spark, rows)).orderBy("rank").collect()
    assert [(r.rank, r.song_id, r.play_count) for r in out] == [(1, "s1", 5), (2, "s2", 5)]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_positions_are_a_bijection(spark, partitions):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("x"))
    out = global_positions(df, [F.col("x")], partitions=partitions).collect()
    assert sorted(r.pos for r in out) == list(range(1, 1001))
    assert all(r.pos == r.x + 1 for r in out)


def test_pruned_users_hold_the_distinct_pruned_rows(spark):
    rows = [(f"u{i % 23}" if i % 31 else None, f"s{i * i % 37}" if i % 29 else None, i % 6 or None) for i in range(600)]
    for plays in (_plays(spark, rows), _plays(spark, rows[:1]), _plays(spark, [])):
        users = activity.pruned_users(plays)
        found = [tuple(r) for r in users.select("user_id", F.inline("_rows")).collect()]
        assert len(found) == len(set(found)) and users.count() == len({r[0] for r in found})
        assert set(found) == {tuple(r) for r in activity.prune_sparse(plays).pruned.collect()}

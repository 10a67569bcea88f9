import itertools
import math
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from melodex.operators import  sampling


def _classes(spark):
    rows = [("one", f"a{i}") for i in range(1)] + [("five", f"b{i}") for i in range(5)]
    rows += [("fifty", f"c{i}") for i in range(50)]
    return spark.createDataFrame(rows, "cls string, key string")


def test_balance_classes_exact_and_partition_independent(spark):
    df = _classes(spark)
    out = sampling.balance_classes(df, ["key"], "cls", n=10, seed=3)
    counts = {r.cls: r["count"] for r in out.groupBy("cls").count().collect()}
    assert counts == {"one": 10, "five": 10, "fifty": 10}
    drawn = sorted(tuple(r) for r in out.collect())
    again = sorted(tuple(r) for r in sampling.balance_classes(df.repartition(7), ["key"], "cls", n=10, seed=3).collect())
    assert drawn == again
    members = {tuple(r) for r in df.collect()}
    assert set(drawn) <= members


def test_each_row_of_a_class_has_one_place(spark, monkeypatch):
    monkeypatch.setattr(sampling, "CLASS_BUCKETS", 8)
    df = _classes(spark).union(spark.createDataFrame([(None, "d0")], "cls string, key string"))
    numbered, sizes = sampling._numbered_by_class(df, "cls", ["key"])
    assert sizes == {"one": 1, "five": 5, "fifty": 50}
    places = sorted((r.cls, r._idx) for r in numbered.collect())
    assert places == sorted((cls, i) for cls, n in sizes.items() for i in range(n))
    drawn = sampling.balance_classes(df, ["key"], "cls", n=5000, seed=4).where("cls = 'five'").groupBy("key").count()
    assert all(850 < r["count"] < 1150 for r in drawn.collect())
    assert sampling.balance_classes(df.limit(0), ["key"], "cls").isEmpty()


def test_oversample_replaces_minority_with_draws(spark):
    rows = [(f"n{i}", 0) for i in range(30)] + [(f"p{i}", 1) for i in range(4)]
    df = spark.createDataFrame(rows, "key string, label int")
    out = sampling.oversample(df, ["key"], "label", 1, seed=1)
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts == {0: 30, 1: 30}
    assert {r.key for r in out.where("label = 1").collect()} <= {f"p{i}" for i in range(4)}


def test_splits_are_disjoint_complete_and_stable(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3).alias("c"))
    a = sampling.stratified_split(df, ["k"], "c", 0.7, seed=5)
    b = sampling.stratified_split(df.repartition(5), ["k"], "c", 0.7, seed=5)
    ra = sorted(tuple(r) for r in a.collect())
    assert ra == sorted(tuple(r) for r in b.collect())
    assert len(ra) == 2000
    share = sum(1 for r in ra if r[2] == "train") / 2000
    assert 0.65 < share < 0.75


def test_holdout_attempt_choice(spark):
    rows = [(f"u{i % 50}", f"s{i}", 1 + i % 4) for i in range(2000)]
    df = spark.createDataFrame(rows, "user_id string, song_id string, play_count int")
    attempts = sampling.user_holdout_attempts(df, seed=10).orderBy("attempt").collect()
    assert len(attempts) == 10 and sum(r.kept for r in attempts) == 1
    kept = [r for r in attempts if r.kept][0]
    first_pass = [r.attempt for r in attempts if r.passed]
    assert kept.attempt == (first_pass[0] if first_pass else 9)
    split, attempt, passed = sampling.user_holdout(df, seed=10)
    test_rows = split.where("part = 'test'").count()
    assert attempt == kept.attempt and test_rows == kept.test_rows and split.count() == 2000


def test_holdout_attempts_read_rows_where_they_are_stored(spark):
    rows = [(f"u{i % 40}" if i % 9 else None, f"s{i % 300}", i % 4 or None) for i in range(900)] * 2
    df = spark.createDataFrame(rows, "user_id string, song_id string, play_count int")
    scores = sampling.user_holdout_attempts(df, seed=10)
    plan = scores._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # the ten sums with the ten attempts

    def u(*parts):
        return int(md5(":".join("" if p is None else str(p) for p in parts).encode()).hexdigest()[:8], 16) / 2**32

    for r in scores.collect():
        test = [n or 0 for user, song, n in rows
                if u(10, r.attempt, "elig", user) < 0.3 and u(10, r.attempt, "test", user, song, n) < 0.25]
        assert (r.test_rows, r.test_plays) == (len(test), sum(test))


def _pred(spark, tp, tn, fp, fn):
    rows = [(1, 1)] * tp + [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn
    return spark.createDataFrame(rows, "label int, prediction int")


def test_distinct_interactions_keep_listeners_together(spark):
    """Each listener's rows come out next to each other, once, with missing values."""
    rows = [(f"u{n % 40}", f"s{n % 7}", n % 3 or None) for n in range(2000)] + [(None, "s1", 1), (None, "s1", 1)]
    frame = spark.createDataFrame(rows, "user_id string, song_id string, play_count int").repartition(6)
    found = [tuple(r) for r in sampling.distinct_interactions(frame).collect()]
    assert len(found) == len(set(rows)) and set(found) == set(rows)
    assert len(list(itertools.groupby(found, lambda r: r[0]))) == 41

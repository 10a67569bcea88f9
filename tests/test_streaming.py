import os
import tempfile

from pyspark.sql import functions as F

from melodex.streaming import batches, incremental, logs, plays

PLAY_ROWS = [
    ("u1", "S1", 1), ("u1", "S2", 2), ("u2", "S1", None), ("u2", "S1", None),
    ("u3", "S3", 7), ("u3", "S2", 1), ("u4", "S4", 4),
]


def _block(spark):
    return spark.createDataFrame([("S2", "T2")], "song_id string, track_id string")


def _folder():
    return tempfile.mkdtemp(prefix="melodex-stream-")


def _arrive(spark, rows, source):
    spark.createDataFrame(rows, "user_id string, song_id string, play_count int").coalesce(1).write.mode(
        "append"
    ).parquet(source)


def test_clean_stream_survives_restart(spark):
    base = _folder()
    source, sink, ckpt = (os.path.join(base, x) for x in ("in", "out", "ckpt"))
    for wave in (PLAY_ROWS[:3], PLAY_ROWS[3:]):
        _arrive(spark, wave, source)
        q = plays.start_clean_plays(plays.play_stream(spark, source), _block(spark), sink, ckpt)
        q.awaitTermination()
    # a restart with nothing new must not repeat rows
    plays.start_clean_plays(plays.play_stream(spark, source), _block(spark), sink, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    want = sorted(r for r in PLAY_ROWS if r[1] != "S2")
    assert got == [tuple(x) for x in want]


def test_running_totals_match_batch_totals(spark):
    base = _folder()
    source, out, ckpt = (os.path.join(base, x) for x in ("in", "out", "ckpt"))
    for wave in (PLAY_ROWS[:4], PLAY_ROWS[4:]):
        _arrive(spark, wave, source)
        plays.start_running_totals(
            plays.play_stream(spark, source), _block(spark), "song_id", out, ckpt
        ).awaitTermination()
        totals = plays.current_totals(spark, ckpt, "song_id")
    got = {r.song_id: (r.total_plays, r.n_rows) for r in totals.collect()}
    assert got == {"S1": (1, 3), "S3": (7, 1), "S4": (4, 1)}
    changed = batches.read_runs(spark, out).groupBy("song_id").agg(F.max_by("n_rows", "batch_id").alias("n")).collect()
    assert {r.song_id: r.n for r in changed} == {"S1": 3, "S3": 1, "S4": 1}


def test_totals_of_a_stream_without_rows(spark):
    base = _folder()
    source, out, ckpt = (os.path.join(base, x) for x in ("in", "out", "ckpt"))
    _arrive(spark, [], source)
    plays.start_running_totals(
        plays.play_stream(spark, source), _block(spark), "song_id", out, ckpt
    ).awaitTermination()
    assert plays.current_totals(spark, ckpt, "song_id").isEmpty()


def test_log_ingest_quarantines_malformed(spark):
    # Made-up log lines for the test.
    lines = [
        ("mismatches/r.txt", 1, "ERROR: <SO0000000000000001 TR0000000000000001> A  -  B  !=  C  -  D"),
        ("mismatches/r.txt", 2, "ERROR: <SO0000000000000002 TR0000000000000002> A  -  B  !=  C"),
        ("accepted/a.txt", 1, "< ERROR: <SO0000000000000001 TR0000000000000001> A  -  B  !=  C  -  D"),
        ("accepted/a.txt", 2, "---"),
    ]
    base = _folder()
    source, out, ckpt = (os.path.join(base, x) for x in ("in", "out", "ckpt"))
    spark.createDataFrame(lines, logs.LOG_SCHEMA).write.parquet(source)
    for _ in range(2):
        logs.start_log_ingest(logs.log_stream(spark, source), out, ckpt).awaitTermination()
    entries = sorted((r.kind, r.line_no, r.malformed) for r in logs.ingested_entries(spark, out).collect())
    assert entries == [("accepted", 1, False), ("mismatch", 1, False), ("mismatch", 2, True)]
    bad = logs.quarantined_lines(spark, out).collect()
    assert [(r.line_no, r.line) for r in bad] == [(2, lines[1][2])]


def test_repeated_delivery_adds_nothing(spark):
    table = os.path.join(_folder(), "cleaned")
    block = _block(spark)
    first = spark.createDataFrame(PLAY_ROWS[:4], "user_id string, song_id string, play_count int")
    second = spark.createDataFrame(PLAY_ROWS[4:], "user_id string, song_id string, play_count int")
    assert incremental.apply_delivery(spark, table, "day-1", first, block)
    assert not incremental.apply_delivery(spark, table, "day-1", first, block)
    assert incremental.apply_delivery(spark, table, "day-2", second, block)
    got = sorted(tuple(r) for r in incremental.cleaned_table(spark, table).collect())
    assert got == sorted(tuple(r) for r in PLAY_ROWS if r[1] != "S2")
    names = incremental.applied_deliveries(spark, table).collect()
    assert sorted(r.delivery for r in names) == ["day-1", "day-2"]


def test_deliveries_with_like_names_are_kept_apart(spark):
    table = os.path.join(_folder(), "cleaned")
    names = ["2024/01", "2024_01", "2024 01"]
    for i, name in enumerate(names):
        plays_ = spark.createDataFrame([(f"u{i}", "S1", i)], "user_id string, song_id string, play_count int")
        assert incremental.apply_delivery(spark, table, name, plays_, _block(spark))
    got = sorted(r.user_id for r in incremental.cleaned_table(spark, table).collect())
    assert got == ["u0", "u1", "u2"]


def test_interrupted_runs_are_not_read(spark):
    """A run that was never recorded stands beside a whole one, whichever id is smaller."""
    out = os.path.join(_folder(), "out")
    whole = spark.range(100)
    for run in ("r0", "rz"):
        spark.range(25).write.parquet(f"{out}/batch=3/run={run}")
    assert batches.read_runs(spark, out).count() == 0
    batches.write_run(whole, out, 3)
    assert batches.read_runs(spark, out).count() == 100
    batches.write_run(whole, out, 3)
    assert batches.read_runs(spark, out).count() == 100

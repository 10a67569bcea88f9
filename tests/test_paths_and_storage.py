import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from melodex.operators import stats
from melodex.plans import storage
from melodex.sources import logs, text
from melodex.sources.paths import relative_path


@pytest.mark.parametrize(
    "path, root",
    [
        ("file:/data/msd/plays/a.tsv", "/data/msd"),
        ("file:///data/msd/plays/a.tsv", "file:/data/msd/"),
        ("hdfs://nn:8020/data/msd/plays/a.tsv", "/data/msd"),
        ("hdfs://nn:8020/data/msd/plays/a.tsv", "hdfs:///data/msd"),
        ("s3a://bucket/msd/plays/a.tsv", "s3a://bucket/msd"),
    ],
)
def test_relative_paths_on_any_store(spark, path, root):
    row = spark.range(1).select(relative_path(F.lit(path), root).alias("p")).first()
    assert row.p == "plays/a.tsv"


def test_logs_read_without_a_root_are_parsed(spark, tmp_path):
    # A made-up log line.
    entry = "ERROR: <SO0000000000000001 TR0000000000000001> A  -  B  !=  C  -  D"
    for folder, line in (("mismatches", entry), ("accepted", "< " + entry)):
        os.mkdir(tmp_path / folder)
        (tmp_path / folder / "log.txt").write_text(line + "\n")
    lines = logs.read_log_lines(spark, [str(tmp_path / "mismatches"), str(tmp_path / "accepted")])
    assert logs.parse_mismatch_log(lines).count() == 1
    assert logs.parse_accepted_log(lines).count() == 1


def test_unreadable_counts_are_null_and_counted(spark, tmp_path):
    (tmp_path / "plays.tsv").write_text("u1\tS1\t3\nu2\tS2\tmany\nu3\tS3\t\n")
    rows = text.read_interactions(spark, str(tmp_path / "plays.tsv")).collect()
    assert sorted((r.user_id, r.play_count) for r in rows) == [("u1", 3), ("u2", None), ("u3", None)]
    assert text.count_unreadable_lines(spark, str(tmp_path / "plays.tsv")) == 1


def test_correlation_of_constant_and_narrow_columns(spark):
    rows = [(float(i), 5.0, 1000 + i * 1e-9, -float(i)) for i in range(50)]
    names = ["rising", "constant", "narrow", "falling"]
    frame = spark.createDataFrame(rows, names)
    found = {(r.a, r.b): r.r for r in stats.correlation_matrix(frame, names).collect()}
    assert len(found) == 16
    assert all(r is None for pair, r in found.items() if "constant" in pair)
    assert found["rising", "narrow"] == pytest.approx(1, abs=1e-3)
    assert found["rising", "falling"] == pytest.approx(-1) and found["narrow", "narrow"] == pytest.approx(1)
    for n in (0, 1):
        few = stats.correlation_matrix(frame.limit(n), names).collect()
        assert len(few) == 16 and all(r.r is None for r in few)


def test_local_storage_is_refused_on_a_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    settings = {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"}
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda k, d=None: settings.get(k, d)))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.checkpoint_dir(session)


def test_stored_copies_can_be_removed(spark):
    mine, kept = [], storage._STORED[:]
    storage._STORED.clear()
    try:
        stored = storage.cut_lineage(spark.range(5))
        mine += [f.removeprefix("file://") for f in stored.inputFiles()]
        assert stored.count() == 5 and all(map(os.path.exists, mine))
        assert storage.remove_stored(spark) == 1
        assert not any(map(os.path.exists, mine))
    finally:
        storage._STORED.extend(kept)

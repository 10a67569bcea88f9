from pyspark.sql import functions as F

from melodex.functions import (
    dataset_name,
    keyed_below,
    keyed_uniform,
    map_type_word,
    split_exact,
    strip_enclosing_quotes,
)
from melodex.sources import logs


def test_keyed_uniform_matches_md5_rule(spark):
    row = spark.range(1).select(keyed_uniform("22", "split", F.lit("7")).alias("u")).first()
    assert row.u == 659295267 / 2**32


def test_keyed_below_agrees_with_keyed_uniform(spark):
    rows = spark.range(2000).withColumn("k", F.when(F.col("id") % 7 > 0, F.col("id").cast("string")))
    exact = int(rows.select(keyed_uniform("s", F.col("k")).alias("u")).first().u * 2**32) / 2**32
    for limit in (-1.0, 0.0, 1e-12, exact, exact + 2**-33, 0.25, 1 / 3, 1 - 2**-40, 1.0, 2.0):
        below = keyed_below(limit, "s", F.col("k"))
        assert rows.where(below != (keyed_uniform("s", F.col("k")) < limit)).isEmpty(), limit


def test_keyed_uniform_null_part_is_empty(spark):
    df = spark.createDataFrame([("a", None)], "k string, c int")
    row = df.select(
        keyed_uniform(F.col("k"), F.col("c")).alias("u"), keyed_uniform(F.col("k"), F.lit("")).alias("v")
    ).first()
    assert row.u == row.v


def test_type_words_and_names(spark):
    df = spark.createDataFrame(
        [("real", "'mfcc_1'"), ("NUMERIC", '"x"'), ("STRING", "plain"), ("numeric", "'"), ("Real", "it's")],
        "w string, n string",
    )
    rows = df.select(map_type_word("w").alias("t"), strip_enclosing_quotes("n").alias("n")).collect()
    assert [r.t for r in rows] == ["double", "double", "string", "string", "string"]
    assert [r.n for r in rows] == ["mfcc_1", "x", "plain", "'", "it's"]


def test_dataset_name(spark):
    df = spark.createDataFrame([("dir/audio-mfcc-summary-all-v1.0.attributes.csv",)], "p string")
    assert df.select(dataset_name("p")).first()[0] == "audio_mfcc_summary_all"


def test_split_exact_is_literal(spark):
    df = spark.createDataFrame([("a.b  !=  c",), ("a  !=  b  !=  c",)], "s string")
    rows = df.select(split_exact("s", "  !=  ", 2).alias("p")).collect()
    assert rows[0].p == ["a.b", "c"] and rows[1].p is None


# Made-up log lines for the test: ids, artists and titles are invented.
LOG_LINES = [
    ("mismatches/r1.txt", 1, "ERROR: <SO0000000000000001 TR0000000000000001> Ana  -  First Light  !=  Bo  -  Other"),
    ("mismatches/r1.txt", 2, "WARNING: something else"),
    ("mismatches/r1.txt", 3, "ERROR: <SO0000000000000002 TR0000000000000002> Björk Ø  -  Ünïcode  !=  Zoë  -  Ça va"),
    ("mismatches/r1.txt", 4, "ERROR: <SO0000000000000003 TR0000000000000003> A  -  B  !=  C  -  D  -  E"),
    ("mismatches/r1.txt", 5, ""),
    ("accepted/a1.txt", 1, "3c3"),
    ("accepted/a1.txt", 2, "< ERROR: <SO0000000000000001 TR0000000000000009> Ana  -  First Light  !=  X  -  Y"),
    ("accepted/a1.txt", 3, "> OK: <SO0000000000000001 TR0000000000000009> Ana  -  First Light  !=  X  -  Y"),
    ("accepted/a1.txt", 4, "ERROR: <SO0000000000000005 TR0000000000000005> not a diff line  !=  x  -  y"),
]


def _lines(spark):
    return spark.createDataFrame(LOG_LINES, "log_file string, line_no long, line string")


def test_parse_mismatch_log(spark):
    rows = {r.line_no: r for r in logs.parse_mismatch_log(_lines(spark)).collect()}
    assert sorted(rows) == [1, 3, 4]
    assert rows[1].song_id == "SO0000000000000001" and rows[1].track_id == "TR0000000000000001"
    assert (rows[1].song_artist, rows[1].song_title, rows[1].track_artist, rows[1].track_title) == (
        "Ana", "First Light", "Bo", "Other",
    )
    assert rows[3].song_artist == "Björk Ø" and rows[3].track_title == "Ça va" and not rows[3].malformed
    assert rows[4].malformed and rows[4].song_artist is None and rows[4].song_id == "SO0000000000000003"


def test_parse_accepted_log(spark):
    rows = logs.parse_accepted_log(_lines(spark)).collect()
    assert len(rows) == 1
    assert rows[0].song_id == "SO0000000000000001" and rows[0].track_id == "TR0000000000000009"
    assert rows[0].track_title == "Y" and not rows[0].malformed

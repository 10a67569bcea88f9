import gzip
import os
import tempfile

from pyspark.sql import functions as F

from melodex.operators import profiling
from melodex.sources import attributes, text


def _collection():
    # Made-up raw files for the test.
    root = tempfile.mkdtemp(prefix="melodex-raw-")
    os.makedirs(os.path.join(root, "plays"))
    os.makedirs(os.path.join(root, "meta"))
    with gzip.open(os.path.join(root, "plays", "part-1.tsv.gz"), "wt") as fh:
        fh.write("u1\tS1\t3\nu1\tS2\t\nu2\tS1\t1\n")
    with open(os.path.join(root, "plays", "part-2.tsv"), "w") as fh:
        fh.write("u3\tS3\t7\n")
    with open(os.path.join(root, "meta", "songs.csv"), "w", encoding="utf-8") as fh:
        fh.write('song_id,title,year,score\nS1,"Hello, World",1999,0.5\nS2,Ünï ,2001,\n')
    return root


def test_catalog_sizes_previews_and_counts(spark):
    root = _collection()
    cat = profiling.file_catalog(spark, root)
    sizes = {r.file: r.bytes for r in cat.collect()}
    for f, b in sizes.items():
        assert os.path.getsize(os.path.join(root, f)) == b
    per_ds = {r.dataset: r.bytes for r in profiling.dataset_sizes(cat).collect()}
    assert per_ds["plays"] == sizes["plays/part-1.tsv.gz"] + sizes["plays/part-2.tsv"]
    prev = profiling.preview_files(cat, 2).collect()
    first = {(r.file, r.line_no): r.line for r in prev}
    assert first[("plays/part-1.tsv.gz", 1)] == "u1\tS1\t3"
    assert ("plays/part-1.tsv.gz", 3) not in first
    counts = {r.dataset: r for r in profiling.dataset_line_counts(
        cat, profiling.read_file_lines(spark, root), ["meta"]).collect()}
    assert (counts["plays"].files, counts["plays"].lines, counts["plays"].data_rows) == (2, 4, 4)
    assert (counts["meta"].header_lines, counts["meta"].data_rows) == (1, 2)


def test_readers(spark):
    root = _collection()
    plays = text.read_interactions(spark, os.path.join(root, "plays"))
    assert sorted(tuple(r) for r in plays.collect()) == [
        ("u1", "S1", 3), ("u1", "S2", None), ("u2", "S1", 1), ("u3", "S3", 7)
    ]
    meta = text.read_metadata(spark, os.path.join(root, "meta"))
    types = dict(meta.dtypes)
    assert types["year"] == "int" and types["score"] == "double"
    rows = {r.song_id: r for r in meta.collect()}
    assert rows["S1"].title == "Hello, World" and rows["S2"].title == "Ünï " and rows["S2"].score is None


def test_attribute_schema(spark):
    attrs = spark.createDataFrame(
        [("audio-x-all-v1.0.attributes.csv", 1, "'a'", "real"), ("audio-x-all-v1.0.attributes.csv", 2, "b", "numeric"),
         ("audio-x-all-v1.0.attributes.csv", 3, "id", "string")],
        "attr_file string, line_no int, attr_name string, type_word string",
    )
    catalog = attributes.schema_catalog(attrs)
    schema = attributes.struct_schema(catalog, "audio_x_all")
    assert [(f.name, f.dataType.simpleString()) for f in schema.fields] == [
        ("a", "double"), ("b", "string"), ("id", "string")
    ]
    widths = attributes.family_widths(catalog).first()
    assert (widths.n_numeric, widths.n_text, widths.n_columns) == (1, 2, 3)


def test_discover_feature_sets(spark):
    # Made-up attribute files for the test.
    root = tempfile.mkdtemp(prefix="melodex-attrs-")
    os.makedirs(os.path.join(root, "a"))
    with open(os.path.join(root, "a", "audio-one-all-v1.0.attributes.csv"), "w") as fh:
        fh.write("'x1',real\nx2,NUMERIC\nid,string\n")
    with open(os.path.join(root, "audio-two-all-v1.0.attributes.csv"), "w") as fh:
        fh.write("y,Real\n")
    with open(os.path.join(root, "notes.txt"), "w") as fh:
        fh.write("not an attribute file\n")
    found = attributes.discover_feature_sets(spark, root)
    assert sorted(found) == ["audio_one_all", "audio_two_all"]
    assert [(f.name, f.dataType.simpleString()) for f in found["audio_one_all"].fields] == [
        ("x1", "double"), ("x2", "double"), ("id", "string")
    ]
    assert found["audio_two_all"].fields[0].dataType.simpleString() == "string"


def test_read_log_lines_numbers_each_file(spark):
    from melodex.sources import logs

    # Made-up log files for the test.
    root = tempfile.mkdtemp(prefix="melodex-logs-")
    os.makedirs(os.path.join(root, "mismatches"))
    os.makedirs(os.path.join(root, "accepted"))
    with open(os.path.join(root, "mismatches", "r.txt"), "w") as fh:
        fh.write("# header\nERROR: <SO0000000000000001 TR0000000000000001> A  -  B  !=  C  -  D\n\nlast\n")
    with open(os.path.join(root, "accepted", "a.txt"), "w") as fh:
        fh.write("3c3\n< ERROR: <SO0000000000000001 TR0000000000000001> A  -  B  !=  C  -  D\n")
    lines = logs.read_log_lines(spark, [os.path.join(root, "mismatches"), os.path.join(root, "accepted")], root)
    got = sorted((r.log_file, r.line_no, r.line) for r in lines.collect())
    assert [(f, n) for f, n, _ in got] == [
        ("accepted/a.txt", 1), ("accepted/a.txt", 2),
        ("mismatches/r.txt", 1), ("mismatches/r.txt", 2), ("mismatches/r.txt", 3), ("mismatches/r.txt", 4),
    ]
    assert got[3][2].startswith("ERROR: ") and got[4][2] == ""
    assert logs.parse_mismatch_log(lines).count() == 1 and logs.parse_accepted_log(lines).count() == 1

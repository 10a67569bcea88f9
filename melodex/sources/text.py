"""Readers for delimited text inputs, each under a declared or generated schema.

Declared schemas avoid a schema-inference pass over the data and keep types stable.
Gzip files are decompressed by Spark's text codecs; a gzip file is not splittable, so a
reader returns as many partitions as there are files and callers with few large files
should repartition before wide work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLAY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("play_count", T.IntegerType()),
    ]
)

LABEL_SCHEMA = T.StructType(
    [T.StructField("track_id", T.StringType()), T.StructField("genre_label", T.StringType())]
)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per text line, in a column named ``value``."""
    return spark.read.text(path)


def read_interactions(
    spark: SparkSession,
    path: str | list[str],
    sep: str = "\t",
    schema: T.StructType = PLAY_SCHEMA,
) -> DataFrame:
    """Headerless (optionally gzip) delimited play triplets under a declared schema.

    An empty or unreadable count is read as null and its row is kept;
    ``count_unreadable_lines`` tells how many lines did not fit the schema.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def count_unreadable_lines(
    spark: SparkSession,
    path: str | list[str],
    sep: str = "\t",
    schema: T.StructType = PLAY_SCHEMA,
) -> int:
    """How many lines of a delimited file do not fit ``schema``, in one pass."""
    kept = T.StructType([*schema.fields, T.StructField("_bad", T.StringType())])
    reader = spark.read.schema(kept).option("sep", sep).option("columnNameOfCorruptRecord", "_bad")
    lines = reader.csv(path)
    return lines.agg(F.count_if(F.col("_bad").isNotNull()), *[F.count(f.name) for f in schema]).first()[0]


def read_labels(
    spark: SparkSession,
    path: str | list[str],
    header: bool = False,
    sep: str = "\t",
    schema: T.StructType = LABEL_SCHEMA,
) -> DataFrame:
    """A two-column (track id, label) file. Label files have no header line by default,
    so the first line is data and is kept."""
    return spark.read.schema(schema).option("sep", sep).option("header", header).csv(path)


def read_metadata(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A CSV file with a header line and inferred column types; empty fields are null.

    Inference costs one extra pass over the file; the catalogue is small next to the
    interaction data, and its columns are only known from the header.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("multiLine", False)
        .option("escape", '"')
        .csv(path)
    )


def read_features(
    spark: SparkSession, path: str | list[str], schema: T.StructType, sep: str = ","
) -> DataFrame:
    """A headerless feature file under a schema generated from its attribute file."""
    return spark.read.schema(schema).option("sep", sep).option("header", False).csv(path)

"""Schemas generated from attribute files.

An attribute file lists, line by line, the name and type word of each column of a feature
family's headerless CSV. The catalogue of all families is a DataFrame; only the column
list of a family is ever brought to the driver, to build the ``StructType`` a reader needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from melodex.functions import dataset_name, map_type_word, strip_enclosing_quotes

_SPARK_TYPES = {"double": T.DoubleType(), "string": T.StringType()}


def read_attribute_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw attribute files as (attr_file, line_no, attr_name, type_word).

    Lines are numbered per file through their byte offsets; attribute files are small, so
    a file is one split and one task.
    """
    from pyspark.sql import Window

    raw = (
        spark.read.text(paths)
        .select(
            F.col("_metadata.file_name").alias("attr_file"),
            F.col("_metadata.file_path").alias("_path"),
            F.monotonically_increasing_id().alias("_order"),
            "value",
        )
        .where(F.length(F.trim("value")) > 0)
    )
    w = Window.partitionBy("_path").orderBy("_order")
    name = F.regexp_extract("value", r"^(.*),([^,]*)$", 1)
    word = F.regexp_extract("value", r"^(.*),([^,]*)$", 2)
    return raw.select(
        "attr_file",
        F.row_number().over(w).alias("line_no"),
        name.alias("attr_name"),
        word.alias("type_word"),
    )


def schema_catalog(attributes: DataFrame) -> DataFrame:
    """One row per attribute line: (dataset, position, column_name, spark_type)."""
    return attributes.select(
        dataset_name("attr_file").alias("dataset"),
        F.col("line_no").cast("int").alias("position"),
        strip_enclosing_quotes("attr_name").alias("column_name"),
        map_type_word("type_word").alias("spark_type"),
    )


def family_widths(catalog: DataFrame) -> DataFrame:
    """Numeric, text and total column counts of each family's generated schema."""
    numeric = F.col("spark_type") == "double"
    return catalog.groupBy("dataset").agg(
        F.count_if(numeric).alias("n_numeric"),
        F.count_if(~numeric).alias("n_text"),
        F.count(F.lit(1)).alias("n_columns"),
    )


def struct_schema(catalog: DataFrame, dataset: str) -> T.StructType:
    """The ``StructType`` of one family, columns in attribute-file order."""
    rows = (
        catalog.where(F.col("dataset") == dataset)
        .select("position", "column_name", "spark_type")
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise KeyError(f"no attribute file for dataset {dataset!r}")
    return T.StructType(
        [T.StructField(r.column_name, _SPARK_TYPES[r.spark_type]) for r in rows]
    )


def schemas_by_dataset(catalog: DataFrame) -> dict[str, T.StructType]:
    """Every family's schema, keyed by dataset name (schema metadata only)."""
    rows = catalog.orderBy("dataset", "position").collect()
    out: dict[str, list[T.StructField]] = {}
    for r in rows:
        out.setdefault(r.dataset, []).append(
            T.StructField(r.column_name, _SPARK_TYPES[r.spark_type])
        )
    return {name: T.StructType(fields) for name, fields in out.items()}


def discover_feature_sets(
    spark: SparkSession, root: str, suffix: str = ".attributes.csv"
) -> dict[str, T.StructType]:
    """Find every attribute file under ``root`` and return each family's schema, keyed by
    its dataset name (one scan of the small attribute files)."""
    paths = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{suffix}")
        .load(root)
        .select("path")
    )
    files = [r.path for r in paths.collect()]
    if not files:
        return {}
    return schemas_by_dataset(schema_catalog(read_attribute_files(spark, files)))

"""From raw documents to packed training sequences, as a list of stages.

Each stage takes (spark, documents, folder of tables) and returns the documents that go on,
with the same columns; the last returns packed pieces. ``run`` stores what every stage
returns in the session's shared checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.llm import mixing, near_duplicates, packing, pii, quality_model
from melodex.llm.queries import pseudonym_key, tokenizer_file
from melodex.plans.joins import join_small
from melodex.plans.storage import cut_lineage
from melodex.sources.tables import read_table


def keep_good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the folder's labels.

    Every row is judged by its own text, repeated rows and rows without a ``doc_id`` included. A
    null or empty text has the score of a text without words.
    """
    machine = quality_model.fit(documents, read_table(spark, folder, "labels"))
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*others).alias("row"), "text")
    kept = quality_model.score(rows, machine, keep_text=True).where("predicted = 1")
    return kept.select("row.*", "text").select(*[f"`{c}`" for c in documents.columns])


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group that shares four fifths of its five-word shingles.

    Rows are told apart by a number of their own, since a ``doc_id`` can be missing or
    repeated. The row with the lowest ``doc_id`` stays.
    """
    rows = cut_lineage(documents.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))
    found = near_duplicates.near_duplicates(rows.select("number", "row.text"), "number")
    found = cut_lineage(found.join(rows.select("number", "row.doc_id"), "number"))
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number"))
    kept = found.groupBy("component_id").agg(lowest.alias("lowest")).select("lowest.number")
    gone = cut_lineage(found.select("number").join(kept, "number", "left_anti"))
    return join_small(rows, gone, "number", "left_anti").select("row.*")


def pseudonymise(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms; ``n_chars`` follows the new text."""
    new = pii.pseudonymise(documents, pseudonym_key(spark))
    return new.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take each source to its target; a document taken twice is there twice.

    Equal rows are taken together. A null or empty text has no words, so it goes with the
    documents drawn next to it; documents without a source are a source of their own.
    """
    renamed = {c: f"column {i}" for i, c in enumerate(documents.columns) if c not in ("doc_id", "source", "text")}
    mixed = mixing.mix(documents.withColumnsRenamed(renamed))
    own = [F.col(f"`{renamed.get(c, c)}`").alias(c) for c in documents.columns]
    return mixed.select(F.explode(F.array_repeat(F.struct(*own), F.col("copies"))).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut and pack all documents into sequences of 2048 tokens.

    Every row is packed, repeated rows and rows without a ``doc_id`` too; a null or empty text is
    the one token that ends a document.
    """
    return packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", pseudonymise),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    documents = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        documents = cut_lineage(stage(spark, documents, folder))
    return documents

"""The operators of this package applied to the tables of a folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.llm import (
    alignment,
    fingerprints,
    importance,
    mixing,
    near_duplicates,
    packing,
    pii,
    quality_model,
    quality_rules,
    repeats,
    simhash,
    token_counts,
    urls,
)
from melodex.sources.tables import read_table

URL_RULES = (
    urls.Rule("block", "net"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind pseudonyms: ``spark.melodex.pseudonym.key``, with a default for trials."""
    return spark.conf.get("spark.melodex.pseudonym.key", "trial key")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mixed = mixing.mix(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, tested on edited copies and on unrelated neighbours."""
    return fingerprints.compare_with_edits(read_table(spark, folder, "documents"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere too."""
    return repeats.summarise(repeats.remove_repeats(read_table(spark, folder, "documents")))


def pseudonymise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pii.pseudonymise(read_table(spark, folder, "documents"), pseudonym_key(spark))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), width=4)


def judge_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based quality of every document, with the verdict on its source."""
    return quality_rules.judge(read_table(spark, folder, "documents")).drop("failure_rate")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    machine = quality_model.fit(documents, read_table(spark, folder, "labels"))
    scored = quality_model.score(documents, machine)
    return scored.select("doc_id", quality_model.held_out().alias("held_out"), "score", "predicted")


def align_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual that is."""
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    return alignment.judge_links(read_table(spark, folder, "documents"), *files)


def resample_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and rank of every document in a draw of those most like the benchmark texts."""
    ranked = importance.rank(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def group_by_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))

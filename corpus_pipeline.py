"""A training corpus from a table of documents, in five stages.

Each stage takes what the one before has kept. All but the last return the
columns of ``documents``; the last returns the texts as token ids.

Documents are told apart by their id. Rows without one are left out by the first
stage. Rows that repeat an id and its text become one row in near-duplicate removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.llm import (
    byte_bpe,
    line_windows,
    outlier_rules,
    simhash_tree,
    source_mixing,
)
from wagelake.llm.queries import vocabulary_path
from wagelake.llm.stored import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, and rows without an id."""
    kept = outlier_rules.judged(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand in an earlier document, and documents of which nothing is left."""
    kept = line_windows.drop_repeated_lines(docs, removed_col="__removed", length_col="n_chars")
    return kept.where((F.col("__removed") == 0) | (F.trim("text") != "")).drop("__removed")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, in one row."""
    groups = simhash_tree.near_duplicates(docs, words=3, bits=3)
    first = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that small sources weigh more, in random order."""
    return source_mixing.mix_sources(docs, source_mixing.smoothed_weights(docs), seed=1,
                                     copy_col=None)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and check that their ids decode to the same bytes."""
    encoded = byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary_path())
    decoded = byte_bpe.decode(encoded, vocabulary_path())
    return decoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), (
        F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("source mixing", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on ``documents``, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""The operations of this package applied to whole tables, each by one function.

Every function takes a session and a folder of Parquet tables: ``documents``,
``pages`` or ``conversations``.
"""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.llm import (
    byte_bpe,
    language_id,
    license_scan,
    line_windows,
    outlier_rules,
    simhash_tree,
    source_mixing,
    toxic_spans,
    warc,
)
from wagelake.llm.slices import slices
from wagelake.sources.tables import read_raw
from wagelake.workspace import run_folder

#: The vocabulary for texts in several languages, in the folder of tokenizer files.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list what the archives hold: type, length and digest per page."""
    path = run_folder(spark, "page_archives")
    warc.write_warc(read_raw(spark, folder, "pages"), path, "page_id", "url", "html")
    last = warc.read_warc(spark, path).where("is_last")
    again = F.col("record_type") == "revisit"
    return last.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.when(again, F.col("stated_bytes")).otherwise(F.col("bytes_so_far"))
        .alias("payload_bytes"),
        F.when(again, F.col("stated_digest")).otherwise(F.col("digest_so_far"))
        .alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"), "target_uri",
        (F.col("chunk_no") + 1).alias("n_chunks"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that stand in an earlier one."""
    return line_windows.drop_repeated_lines(read_raw(spark, folder, "documents"),
                                            removed_col="lines_removed", length_col="n_chars")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of each document."""
    encoded = byte_bpe.encode(read_raw(spark, folder, "documents"), vocabulary_path(),
                              keep=["doc_id"])
    with open(vocabulary_path(), "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def digests(batches):
        decoder = byte_bpe.Decoder(byte_bpe.read_ranks(vocabulary.value))
        for batch in batches:
            for part in slices(batch, "ids", byte_bpe.BATCH_TOKENS):
                ids = part.column("ids")
                data = ids.values.to_numpy().astype("<u4", copy=False)
                ends = ids.offsets.to_numpy().tolist()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(ends), pa.int64()),
                     pa.array([sha256(data[a:b]).hexdigest() for a, b in zip(ends, ends[1:])],
                              pa.string()),
                     pa.array([sha256(d).hexdigest() for d in decoder.decode(ids)], pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """As many documents as there are, with small sources lifted by the square root rule."""
    docs = read_raw(spark, folder, "documents")
    return source_mixing.mix_sources(docs, source_mixing.smoothed_weights(docs), seed=1)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count and decide for each document."""
    return outlier_rules.judged(read_raw(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = simhash_tree.near_duplicates(read_raw(spark, folder, "documents"), words=3, bits=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the three quarters not held out."""
    docs = read_raw(spark, folder, "documents").select(
        "doc_id", "text", "lang",
        (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    model = language_id.fit(docs.where("not held_out"))
    return language_id.predict(docs, model, keep=["doc_id", "held_out"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learned from the labelled two thirds not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_raw(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = toxic_spans.fit(docs, read_raw(spark, folder, "labels").where(~held_out))
    found = toxic_spans.score(docs, model, keep=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents, with their spans."""
    return license_scan.scan_licenses(read_raw(spark, folder, "documents"))

"""The corpus operators over a folder of tables, one function ``(spark, root)`` each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import archives, exact_dedup, filter_audit, hard_negatives, licenses, mixing, nearest
from strata.llm import ngram_join, pieces, quality_net, substrings, toxicity
from strata.session import new_workspace
from strata.sources.files import read_table

TOXIC_FROM = 0.3
GOOD_FROM = 0.3


def held_out(key: str, of: int = 4, rest: int = 2) -> Column:
    """Rows that no model is fitted to: one in ``of``, chosen by a checksum of the key."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(of)) == rest


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of sources weighted 1, 2, 3 in turn takes of every document."""
    return mixing.mixed_sizes(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model fitted outside the held-out quarter."""
    docs = read_table(spark, root, "documents")
    model = toxicity.train(docs, read_table(spark, root, "labels").where(~held_out("doc_id")))
    return toxicity.toxicity(docs.select("doc_id", "text"), model=model).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors most similar to every fiftieth one."""
    return nearest.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licenses.license_scan(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they stood."""
    return substrings.without_repeats(read_table(spark, root, "documents"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return ngram_join.near_duplicates(read_table(spark, root, "documents"))


def tokenizer_model(name: str = "piece_bpe_32k.model") -> bytes:
    """A tokenizer's file from the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def piece_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Every document in pieces with merge dropout, and whether they decode to its text."""
    model = tokenizer_model()
    rows = pieces.encoded(read_table(spark, root, "documents").select("doc_id", "text"), model, dropout=0.1, seed=1)
    return pieces.decoded(rows, model).select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("lossless")
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record reads back from the packages it was written to."""
    folder = new_workspace(spark, "packages")
    written = archives.write_packages(read_table(spark, root, "pages"), folder)
    return archives.read_packages(spark, written, folder).select(
        F.col("record_id").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def filter_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in every order."""
    return filter_audit.filter_audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a network fitted outside the held-out fifth."""
    docs, held = read_table(spark, root, "documents"), held_out("doc_id", 5, 0)
    model = quality_net.train(docs, read_table(spark, root, "labels").where(~held))
    return quality_net.quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def mined_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, when every seventh has a label that is one off."""
    mislabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, root, "embeddings").withColumn("label", mislabelled)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)

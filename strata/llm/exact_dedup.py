"""Exact duplicate texts, with frequent ones resolved by a broadcast.

1. Every text is reduced to the SHA-256 of its normalised form, computed in one scan
   and stored with the document key; texts themselves are never shuffled.
2. Each task keeps a Misra-Gries summary of the digests it sees. The merged summary
   holds every digest that makes up more than ``2 / counters`` of the rows, and at
   most ``counters`` digests in all, whatever the size of the corpus.
3. One aggregation verifies these candidates: their true count and winner. The
   winners table has at most ``counters`` rows and is broadcast, so copies of a
   frequent text are settled where they lie and never meet in one task.
4. The remaining digests, none of them frequent, go through an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored, unused_name

WHITE_SPACE = r"[\x20\x09-\x0D]+"
COUNTERS = 1024


def normalized_text(text: str | Column) -> Column:
    """The text with every run of white space as one blank; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _reduce(keys: np.ndarray, counts: np.ndarray, counters: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower all counts by that of the first key too many, which keeps at most
    ``counters`` keys and undercounts each by at most total / (counters + 1)."""
    if len(keys) <= counters:
        return keys, counts
    cut = np.partition(counts, len(counts) - counters - 1)[len(counts) - counters - 1]
    keep = counts > cut
    return keys[keep], counts[keep] - cut


def _summaries(counters: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, "S32"), np.empty(0, np.int64)
        for batch in batches:
            # numpy drops trailing zero bytes when it hands a digest out; they are put back below.
            raw = np.frombuffer(b"".join(batch.column(0).to_pylist()), "S32")
            fresh, n = np.unique(raw, return_counts=True)
            keys, back = np.unique(np.concatenate([keys, fresh]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([counts, n]), len(keys)).astype(np.int64)
            keys, counts = _reduce(keys, counts, counters)
        digests = [bytes(k).ljust(32, b"\0") for k in keys]
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(counts)], ["digest", "seen"])

    return summarize


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them all that make up more than
    ``2 / counters`` of the rows. ``digests`` has one binary column ``digest``."""
    n = digests.count()
    merged = digests.mapInArrow(_summaries(counters), "digest binary, seen bigint").groupBy("digest")
    # All tasks together undercount a digest by n / (counters + 1) at most.
    floor = max(2, n // counters)
    return merged.agg(F.sum("seen").alias("seen")).where(F.col("seen") >= floor).select("digest")


def exact_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``keep_id`` (the smallest key among equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after white space is normalised; null
    counts as empty. Rows that share a key and a text are all kept. A null key
    sorts last: such a row stays only where every key of its group is null.
    """
    rows = stored(
        docs.select(F.col(key).alias("id"), F.unhex(F.sha2(normalized_text(text), 256)).alias("digest")), "digests"
    )
    per_digest = [F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    frequent = frequent_digests(rows.select("digest"), counters)
    # At most ``counters`` rows by construction, before and after the aggregation.
    winners = stored(rows.join(F.broadcast(frequent), "digest").groupBy("digest").agg(*per_digest), "winners")
    settled = rows.join(F.broadcast(winners), "digest")
    rest = rows.join(F.broadcast(winners), "digest", "left_anti")
    groups = rest.groupBy("digest").agg(*per_digest)
    others = rest.join(groups, "digest")
    return settled.unionByName(others).select(
        F.col("id").alias(key),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the smallest key.

    A row is known by its key and text together, so rows that share a key but not a text
    are judged each, and of rows that share both any one stays.
    """
    shared = exact_duplicates(docs, key=key, text=text).where("group_size > 1")
    judged = stored(
        shared.groupBy(F.col(key).alias("_key"), F.col("text_sha256").alias("_digest"))
        .agg(F.first("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows"))
        .where("NOT _kept OR _rows > 1"),
        "copies",
    )
    digest = F.sha2(normalized_text(docs[text]), 256)
    same = docs[key].eqNullSafe(judged["_key"]) & (digest == judged["_digest"])
    once = unused_name(docs, "_digest_")
    repeated = docs.join(judged.where("_kept"), same, "left_semi").withColumn(once, digest)
    return docs.join(judged, same, "left_anti").unionByName(repeated.dropDuplicates([key, once]).drop(once))

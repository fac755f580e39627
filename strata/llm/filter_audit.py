"""How quality filters overlap, in whatever order they run.

Every document gets one bit for each filter it fails. What a filter removes, what an
earlier one has removed already, and what no other one would catch then follow, for every
order of the filters, from the number of documents with each combination of bits.

The last filter removes copies: texts that a document with a smaller key has too. It is an
existential self-join. Hashes are compared first, so only texts whose hash repeats are
shuffled and compared whole. A text that makes up over a thousandth of all rows is spread over
several tasks.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.joins import bounded_broadcast
from strata.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
COPY = "E"


def failed_conditions(text: Column, words: Column) -> dict[str, Column]:
    """The filters on a text alone: short (A), repetitive (B), in capitals (C), with signs of markup (D)."""
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("bigint") < 50 * F.size(words).cast("bigint"),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("bigint") > 3 * F.length(text).cast("bigint"),
        "D": text.rlike("[#$%&*|]"),
    }


def copies_of_earlier(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """Rows of ``docs`` (``id``, ``hash``, ``text`` and others) whose text a row with a smaller id has.

    ``hashes`` has the ``hash`` of every row. A null id is neither smaller nor larger than another.
    """
    busy = hashes.count() // 1000 + 1
    repeated = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    repeated = stored(repeated.select("hash", F.ceil(F.col("copies") / busy).cast("int").alias("slices")), "repeated")
    # Each of these has over a thousandth of all rows, so there are fewer than a thousand.
    hot = F.broadcast(repeated.where("slices > 1"))

    def sliced(df: DataFrame) -> DataFrame:
        return df.withColumn("slice", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))).drop("slices")

    slice_ = F.pmod(F.xxhash64("id", F.lit(1)), F.coalesce("slices", F.lit(1))).cast("int")
    texts = docs.where(F.col("id").isNotNull()).join(hot, "hash", "left").withColumn("slice", slice_).drop("slices")
    suspects = texts.join(bounded_broadcast(sliced(repeated)), ["hash", "slice"], "left_semi")
    first = suspects.groupBy("hash", "text").agg(F.min("id").alias("first_id"))
    first = sliced(first.join(hot, "hash", "left")).withColumnsRenamed({"hash": "h", "slice": "s", "text": "t"})
    same = (F.col("hash") == F.col("h")) & (F.col("slice") == F.col("s")) & (F.col("text") == F.col("t"))
    return suspects.join(first, same & (F.col("first_id") < F.col("id")), "left_semi").drop("slice", "text")


def failure_counts(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Documents by ``part``, ``failed`` (a bit for each filter, A the lowest), ``good`` and ``toxic``."""
    whole = F.coalesce(F.col(text), F.lit(""))
    named = docs.select(
        F.col(key).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.xxhash64(whole).alias("hash"), whole.alias("text")
    )
    split = named.withColumn("words", F.array_remove(F.split("text", WHITE_SPACE), ""))
    conditions = failed_conditions(F.col("text"), F.col("words")).values()
    failed = sum((c.cast("int") * (1 << i) for i, c in enumerate(conditions)), F.lit(0))
    alone = stored(split.select("id", "part", "hash", failed.alias("failed"), F.lit(1).alias("rows")), "failures")
    copies = copies_of_earlier(named, alone.select("hash")).select(
        "id", "part", "hash", F.lit(1 << len(conditions)).alias("failed"), F.lit(0).alias("rows")
    )
    # Rows with the same id, text and part can't be told apart and fail alike.
    failures = alone.unionByName(copies).groupBy("id", "part", "hash").agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows"))
    known = labels.groupBy(F.col(key).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    return (
        failures.join(known, "id", "left")
        .groupBy("part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
        .agg(F.sum("rows").alias("rows"))
    )


def filter_orders(counts: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the ``filters`` (a letter each, lowest bit first) and step."""
    steps = [
        {"filter_order": "".join(order), "step": n + 1, "own": 1 << filters.index(order[n]), "earlier": sum(1 << filters.index(f) for f in order[:n])}
        for order in permutations(filters)
        for n in range(len(order))
    ]
    every = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, earlier int>>")
    rows = counts.select("*", F.inline(every))
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("earlier")) != 0

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(F.lit(0))).cast("bigint")

    orders = rows.groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone & F.col("good")).alias("good_lost"),
        total(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
    )
    return orders.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def filter_audit(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """What each of the five filters does in every order and part of the corpus.

    One row per ``part``, ``filter_order`` and ``step`` (its filter is that letter of the order)
    with numbers of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing it
    but gone before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    (removed though labelled good, or toxic), and ``shapley``, the removals of the filter summed over
    all orders.

    A null text counts as empty and a null part as the empty string. Every row counts, repeated ones
    too; a document is good or toxic if any of its labels says so. An empty table gives no rows.
    """
    return filter_orders(failure_counts(docs, labels, key=key, text=text, part=part), "ABCD" + COPY)

"""Zones whose names are probably the same, written differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compared_name(name: str) -> Column:
    """The name in lower case, trimmed, with every inner run of white space as one blank."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), r"\s+", " "))


def _shortened(names: DataFrame, times: int) -> DataFrame:
    """``name`` with every text (``left``) that up to ``times`` deletions make of it."""
    out = step = names.select("name", F.col("name").alias("left"))
    for _ in range(times):
        at = F.explode(F.sequence(F.lit(1), F.length("left"))).alias("at")
        step = step.where("left <> ''").select("name", "left", at)
        step = step.select("name", F.concat(F.expr("substring(left, 1, at - 1)"), F.expr("substring(left, at + 1)")).alias("left")).distinct()
        out = out.unionByName(step)
    return out.distinct()


def similar_names(named: DataFrame, *, key: str, name: str, distance: int = 2) -> DataFrame:
    """Pairs of rows with different keys whose differing names are at most ``distance`` edits apart:
    ``key_a``, ``name_a``, ``key_b``, ``name_b``, ``distance``, with ``key_a`` the smaller.

    Two texts within ``distance`` edits have a text in common that as many deletions make of
    either. Joining on these finds every such pair without comparing all with all; the edit
    distance then settles it. Names compare without regard to case and padding; null and empty
    ones match nothing. A pair of rows is listed once however often it is repeated.
    """
    rows = named.select(F.col(key).alias("key"), F.col(name).alias("stored"), compared_name(name).alias("name"))
    rows = rows.where("key IS NOT NULL AND name <> ''").distinct()
    index = _shortened(rows.select("name").distinct(), distance).select("name", F.xxhash64("left").alias("left"))
    near = index.withColumnRenamed("name", "a").join(index.withColumnRenamed("name", "b"), "left").select("a", "b").distinct()
    near = near.withColumn("distance", F.levenshtein("a", "b")).where(F.col("distance") <= distance)
    first, second = (rows.withColumnsRenamed({"key": f"key_{s}", "stored": f"name_{s}", "name": s}) for s in "ab")
    found = near.join(first, "a").join(second, "b").where("key_a < key_b AND name_a <> name_b")
    return found.select("key_a", "name_a", "key_b", "name_b", "distance")

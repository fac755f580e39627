"""As-of joins of two large tables: each row with the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    at: str,
    version_key: str,
    since: str,
    take: Sequence[str],
    ties: Sequence[str] = (),
    slice_unit: str = "day",
) -> DataFrame:
    """``facts`` with the columns ``take`` of the latest row of ``versions`` at or before ``at``.

    Rows match on ``key`` and ``version_key``. Of versions since the same time the last one in
    the order of ``ties`` counts; a version since null holds from the start. ``take`` is null
    where nothing matches, and for a null key or time. No table is broadcast.

    Facts and versions are merged into one stream ordered by time, in which a window carries
    the last version forward. A key's stream is cut into slices of time (``slice_unit``: hour,
    day, month), so that a key with very many rows is spread over tasks. The version in force
    when a slice begins is put in front of it; it is found from the versions alone.
    """
    names = facts.columns
    version = F.struct(F.lit(True).alias("found"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(take)])
    order = F.struct(F.col(since).alias("since"), *[F.col(c).alias(f"t{i}") for i, c in enumerate(ties)])
    known = versions.where(F.col(version_key).isNotNull()).select(
        F.col(version_key).cast(facts.schema[key].dataType).alias("_key"),
        F.date_trunc(slice_unit, since).cast("timestamp_ntz").alias("_slice"),
        F.col(since).alias("_at"),
        F.lit(1).alias("_turn"),
        order.alias("_order"),
        version.alias("_version"),
    )
    stream = facts.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("_fact"),
        F.col(key).alias("_key"),
        F.date_trunc(slice_unit, at).cast("timestamp_ntz").alias("_slice"),
        F.col(at).alias("_at"),
        F.lit(2).alias("_turn"),
    )
    last = known.groupBy("_key", "_slice").agg(F.max(F.struct("_order", "_version")).alias("_last"))
    slices = stream.where("_key IS NOT NULL AND _slice IS NOT NULL").select("_key", "_slice", F.lit(True).alias("_asked")).distinct()
    earlier = Window.partitionBy("_key").orderBy(F.col("_slice").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        last.join(slices.withColumnsRenamed({"_key": "_k", "_slice": "_s"}), (F.col("_key") == F.col("_k")) & F.col("_slice").eqNullSafe(F.col("_s")), "full")
        .select(F.coalesce("_key", "_k").alias("_key"), F.coalesce("_slice", "_s").alias("_slice"), "_last", "_asked")
        .withColumn("_version", F.last("_last._version", ignorenulls=True).over(earlier))
        .where("_asked AND _version IS NOT NULL")
        .select("_key", "_slice", F.lit(0).alias("_turn"), "_version")
    )
    merged = stream.unionByName(known, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
    so_far = (
        Window.partitionBy("_key", "_slice")
        .orderBy(F.col("_at").asc_nulls_first(), "_turn", F.col("_order").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    found = merged.withColumn("_now", F.last("_version", ignorenulls=True).over(so_far)).where("_turn = 2")
    valid = F.col("_at").isNotNull() & F.col("_key").isNotNull()
    taken = [F.when(valid, F.col(f"_now.v{i}")).alias(c) for i, c in enumerate(take)]
    return found.select(*[F.col(f"_fact.`{c}`") for c in names], *taken)

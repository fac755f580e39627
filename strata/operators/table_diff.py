"""Comparison of two tables row by row, as multisets.

Every row gets a hash, and its first bits a bucket. Sums of the hashes per bucket don't
depend on the order of the rows, so two tables whose sums agree in every bucket hold the same
rows equally often. Only buckets whose sums differ are then read again and compared row by
row. Null equals null, NaN equals NaN and 0.0 equals -0.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 65_536
LOW_BITS = 0xFFFFFFFF


class RowsDiffer(ValueError):
    """Raised when a copy of a table doesn't hold the rows of its source."""


def row_hash(df: DataFrame, salt: int) -> Column:
    """A hash of all columns. A null leaves Spark's hash as it was, so nulls count on their own."""
    plain = [F.col(f"`{f.name}`") + F.lit(0.0).cast(f.dataType) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f"`{f.name}`") for f in df.schema]
    nulls = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in plain])
    return F.xxhash64(F.lit(salt), nulls, *plain)


def _bucket(df: DataFrame, buckets: int) -> Column:
    return F.pmod(row_hash(df, 1), F.lit(buckets)).cast("int").alias("bucket")


def _digests(df: DataFrame, buckets: int) -> DataFrame:
    halves = [
        half.cast("bigint")
        for salt in (2, 3)
        for half in (F.shiftrightunsigned(row_hash(df, salt), 32), row_hash(df, salt).bitwiseAND(F.lit(LOW_BITS)))
    ]
    return df.groupBy(_bucket(df, buckets)).agg(F.struct(F.count(F.lit(1)), *[F.sum(h) for h in halves]).alias("digest"))


def differing_buckets(old: DataFrame, new: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Buckets in which the two tables don't hold the same rows equally often; at most ``buckets`` rows."""
    left, right = _digests(old, buckets), _digests(new, buckets).withColumnRenamed("digest", "other")
    return left.join(right, "bucket", "full").where(~F.col("digest").eqNullSafe(F.col("other"))).select("bucket")


def assert_same_rows(old: DataFrame, new: DataFrame) -> None:
    """Raise :class:`RowsDiffer` unless both tables hold the same rows equally often."""
    if not differing_buckets(old, new.select(*old.columns)).isEmpty():
        missing = differing_rows(old, new).take(3)
        raise RowsDiffer(f"rows differ, for example {missing}")


def differing_rows(old: DataFrame, new: DataFrame, *, buckets: int = BUCKETS) -> DataFrame:
    """Every distinct row that the tables don't hold equally often, with ``old_copies`` and ``new_copies``.

    The tables need the same columns and types, in any order. A repeated row is counted where
    it lies before anything is shuffled.
    """
    new = new.select(*old.columns)
    if [f.dataType for f in old.schema] != [f.dataType for f in new.schema]:
        raise ValueError("the tables' column types differ")
    changed = F.broadcast(differing_buckets(old, new, buckets))

    def counted(df: DataFrame, old_copy: int) -> DataFrame:
        rows = df.withColumn("_bucket", _bucket(df, buckets)).join(changed, F.col("_bucket") == F.col("bucket"), "left_semi").drop("_bucket")
        return rows.withColumns({"old_copies": F.lit(old_copy), "new_copies": F.lit(1 - old_copy)})

    both = counted(old, 1).unionByName(counted(new, 0)).groupBy(*[f"`{c}`" for c in old.columns])
    totals = both.agg(F.sum("old_copies").alias("old_copies"), F.sum("new_copies").alias("new_copies"))
    return totals.where("old_copies <> new_copies")

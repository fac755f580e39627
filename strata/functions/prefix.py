"""Running totals over a global order without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir


def running_total(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    weight_col: str,
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_cum`` (sum of ``weight_col`` over rows of the group up to and including
    this one, in ``order_col`` order) and ``_total`` (the group's sum).

    Rows are range-partitioned on (group, order), so a large group is split over
    many tasks. The partition id is stored with the rows by a checkpoint, which
    keeps it fixed for the two uses below: running sums inside each partition,
    and per-partition subtotals whose running sum gives each partition's offset.
    Rows that tie on ``order_col`` must already be combined into one row.

    The input is materialised once.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    base = df.checkpoint(eager=True)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Sampling for the range bounds reads the materialised input; the checkpoint
    # then fixes each row's partition id.
    parts = (
        base.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in group_cols], F.col(order_col).asc())
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy(*group_cols, "_part").orderBy(F.col(order_col).asc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = parts.withColumn("_local", F.sum(weight_col).over(inside))
    subtotals = parts.groupBy(*group_cols, "_part").agg(F.sum(weight_col).alias("_sub"))
    group = Window.partitionBy(*group_cols)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = subtotals.select(
        *[F.col(c).alias("_g_" + c) for c in group_cols],
        F.col("_part").alias("_g_part"),
        F.coalesce(F.sum("_sub").over(before), F.lit(0)).alias("_off"),
        F.sum("_sub").over(group).alias("_total"),
    )
    cond = [F.col(c).eqNullSafe(F.col("_g_" + c)) for c in group_cols] + [F.col("_part") == F.col("_g_part")]
    joined = local.join(offsets, cond, "inner")
    return joined.select(
        *df.columns, (F.col("_local") + F.col("_off")).alias("_cum"), "_total"
    )

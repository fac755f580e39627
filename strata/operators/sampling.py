"""Repeatable samples in which every unit of an amount is equally likely to be drawn."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.joins import bounded_broadcast


def amount_sample(rows: DataFrame, *, group: str, amount: str, at: str, ties: Sequence[str], points: int = 100) -> DataFrame:
    """``points`` rows per ``group``, spread evenly over the cents of ``amount``.

    The rows of a group are lined up by ``at`` and then by ``ties``, and each takes up as many
    cents as its amount. The line is cut into ``points`` equal parts, and the row that holds
    the middle of part ``point`` (from 0) is drawn. So a row is drawn as often as its amount
    is large, and the same rows are drawn however the table is stored. Nulls come first and
    form a group too. Rows without a finite positive amount are never drawn.

    No group is ever sorted as a whole. Sums per day show on which days the points fall, sums
    per moment of those days show at which moments, and only rows of such moments are sorted.
    """
    cents = F.floor(F.col(amount) * 100 + 0.5)
    usable = (F.col(amount) > 0) & (F.col(amount) < float("inf"))
    weighed = rows.where(usable).withColumns({"_cents": cents, "_day": F.to_date(at)})

    def line(within: Sequence[str], order: Sequence[str]) -> Column:
        """Cents before this row among those with the same ``within``."""
        w = Window.partitionBy(*within).orderBy(*(F.col(c).asc_nulls_first() for c in order))
        return F.coalesce(F.sum("_cents").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def with_points(slots: DataFrame) -> DataFrame:
        """Slots from ``_from`` on that hold a point, with ``_points``."""
        held = F.filter(
            F.sequence(F.lit(0), F.lit(points - 1)),
            lambda p: F.call_function("div", (2 * p + 1) * F.col("_all"), F.lit(2 * points)).between(
                F.col("_from"), F.col("_from") + F.col("_cents") - 1
            ),
        )
        return slots.withColumn("_points", held).where(F.size("_points") > 0)

    def rows_of(slots: DataFrame, key: str) -> DataFrame:
        """Weighed rows in the slots, at most ``points`` of which a group has."""
        some = slots.select(F.col(group).alias("_group"), F.col(key).alias("_key"), F.col("_from").alias("_start"), "_all")
        same = F.col(group).eqNullSafe(F.col("_group")) & F.col(key).eqNullSafe(F.col("_key"))
        return weighed.join(bounded_broadcast(some), same).drop("_group", "_key")

    days = weighed.groupBy(group, "_day").agg(F.sum("_cents").alias("_cents"))
    days = days.withColumns({"_all": F.sum("_cents").over(Window.partitionBy(group)), "_from": line([group], ["_day"])})
    moments = rows_of(with_points(days), "_day").groupBy(group, "_day", at, "_start", "_all").agg(F.sum("_cents").alias("_cents"))
    moments = moments.withColumn("_from", F.col("_start") + line([group, "_day"], [at]))
    drawn = rows_of(with_points(moments), at)
    drawn = with_points(drawn.withColumn("_from", F.col("_start") + line([group, at], ties)))
    return drawn.select(group, F.explode("_points").alias("point"), *(c for c in rows.columns if c != group))

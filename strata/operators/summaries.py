"""Quantiles over any span of days, from one stored summary a day.

A summary is a KLL sketch of the day's numbers with the exact number of rows. Sketches merge,
so a span is answered from the summaries of its days, and the rows are never read again. Weeks
that lie within a span are merged once and serve every span that holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank errors stay below a quarter of a hundredth of the rows, with a sketch of some 50 KB a day.
SKETCH_SIZE = 2000


def daily_summaries(rows: DataFrame, day: str, value: str) -> DataFrame:
    """One row per ``day``: its number of ``value``s, how many of them are numbers, the largest of these,
    and the sketch of all values.

    Nulls are left out. Sketches skip NaN, so it is sketched as infinity, which sorts alike.
    """
    v = F.col(value).cast("double")
    number = F.when(~F.isnan(v), v)
    sketched = F.coalesce(number, F.lit(float("inf")))
    return (
        rows.where(F.col(value).isNotNull() & F.col(day).isNotNull())
        .groupBy(F.col(day).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count(number).alias("numbers"), F.max(number).alias("top"), F.kll_sketch_agg_double(sketched, SKETCH_SIZE).alias("sketch"))
    )


def _merged(summaries: DataFrame, by: str) -> DataFrame:
    sketch = F.kll_merge_agg_double("sketch", SKETCH_SIZE)
    return summaries.groupBy(by).agg(F.sum("n").alias("n"), F.sum("numbers").alias("numbers"), F.max("top").alias("top"), sketch.alias("sketch"))


def span_quantiles(summaries: DataFrame, spans: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """``spans`` (``first``, ``last``, both days included) with ``n`` and a column for each of ``quantiles``.

    A quantile is a value of the span with about that share of the values at or below it; NaN
    sorts above every number. Spans without values are left out.
    """
    week = F.date_sub("day", F.weekday("day"))
    weeks = _merged(summaries.withColumn("week", week), "week").withColumn("day", F.col("week"))
    parts = summaries.select(F.lit(1).alias("days"), "day", "n", "numbers", "top", "sketch").unionByName(
        weeks.select(F.lit(7).alias("days"), "day", "n", "numbers", "top", "sketch")
    )
    within = (week >= F.col("first")) & (F.date_add(week, 6) <= F.col("last"))
    needed = spans.select("first", "last").distinct().withColumn("day", F.explode(F.sequence("first", "last")))
    needed = needed.select("first", "last", F.when(within, 7).otherwise(1).alias("days"), F.when(within, week).otherwise(F.col("day")).alias("day")).distinct()
    found = _merged(needed.join(parts, ["days", "day"]).withColumn("span", F.struct("first", "last")), "span")

    def quantile(q: float):
        is_nan = F.col("n") * q > F.col("numbers")
        return F.when(is_nan, F.lit(float("nan"))).otherwise(F.least(F.kll_sketch_get_quantile_double("sketch", F.lit(q)), "top"))

    return found.select("span.first", "span.last", "n", *[quantile(q).alias(name) for name, q in quantiles.items()])

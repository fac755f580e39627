"""Checks and breakdowns that explain Silver: unknown labels, unmatched keys, zone names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import dates
from strata.functions.joins import bounded_broadcast

UNKNOWN_CAUSES = ["listed_unknown", "unlisted", "null_code"]


def unknown_payment_breakdown(silver: DataFrame) -> DataFrame:
    """Silver rows labelled Unknown split by cause, always three rows.

    listed_unknown is code 5, unlisted a code outside 1..6 (such as 0),
    null_code a missing code. One aggregate, no shuffle of trips.
    """
    pt = F.col("payment_type")
    causes = {
        "listed_unknown": pt == 5,
        "unlisted": pt.isNotNull() & ~pt.isin(1, 2, 3, 4, 5, 6),
        "null_code": pt.isNull(),
    }
    unknown = silver.where(F.col("payment_method") == "Unknown")
    aggs = []
    for name, cond in causes.items():
        aggs.append(F.count(F.when(cond, 1)).alias(f"{name}_trips"))
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("total_amount"))), F.lit(0.0)).alias(f"{name}_revenue"))
    stack = "stack(3, {}) as (cause, trips, revenue)".format(
        ", ".join(f"'{c}', cast({c}_trips as bigint), {c}_revenue" for c in causes)
    )
    return unknown.agg(*aggs).select(F.expr(stack))


def unmatched_zone_trips(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Silver trips per raw pick-up key that is null or not a zone id."""
    ids = bounded_broadcast(zones.select(F.col("LocationID").cast("bigint").alias("_id")).distinct())
    unmatched = silver.join(ids, F.col("PULocationID").cast("bigint") == F.col("_id"), "left_anti")
    return unmatched.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )


def normalized_zone_name() -> F.Column:
    """Zone name with leading and trailing white space removed, in Unicode lower case."""
    return F.lower(F.regexp_replace(F.col("Zone"), r"(?U)^\s+|\s+$", ""))


def zone_name_collisions(zones: DataFrame) -> DataFrame:
    """Zone names (trimmed, case ignored) used by two or more zone ids."""
    named = zones.select(normalized_zone_name().alias("name"), F.col("LocationID").cast("bigint").alias("id"))
    named = named.where(F.col("name").isNotNull() & (F.col("name") != ""))
    per = named.groupBy("name").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    return per.where(F.size("ids") >= 2).select("name", "ids", F.size("ids").cast("int").alias("zones"))


CODED_COLUMNS = ["VendorID", "RatecodeID", "payment_type", "passenger_count", "store_and_fwd_flag"]


def feed_drift(trips: DataFrame, columns: list[str] = CODED_COLUMNS) -> DataFrame:
    """How each coded column's mix of values differs from that of the calendar month before.

    Per pick-up month and column: ``trips``, ``null_share``, ``new_values`` (values that the
    month before lacks) and ``shift`` (half the summed differences of all shares: 0 for
    equal mixes, 1 for mixes with nothing in common). Both are null where the month
    before has no trips. Trips are read once and reduced to combinations of codes; each
    count then stands for its own month and, as the past, for the next.
    """
    combinations = trips.groupBy(dates.pickup_month().alias("month"), *columns).agg(F.count(F.lit(1)).alias("n"))
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = combinations.select("month", "n", F.inline(values)).groupBy("month", "column", "value").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("trips", F.sum("n").over(Window.partitionBy("month", "column")))
    past = F.col("past") == 1
    mixes = (
        counts.withColumn("past", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy(F.add_months("month", F.col("past")).alias("pickup_month"), "column", "value")
        .agg(
            F.max(F.when(~past, F.col("trips"))).alias("trips"),
            F.coalesce(F.max(F.when(~past, F.col("n") / F.col("trips"))), F.lit(0.0)).alias("now"),
            F.coalesce(F.max(F.when(past, F.col("n") / F.col("trips"))), F.lit(0.0)).alias("before"),
        )
    )
    known = F.max("before") > 0
    fresh = F.col("value").isNotNull() & (F.col("now") > 0) & (F.col("before") == 0)
    return (
        mixes.groupBy("pickup_month", "column")
        .agg(
            F.max("trips").alias("trips"),
            F.sum(F.when(F.col("value").isNull(), F.col("now")).otherwise(0.0)).alias("null_share"),
            F.when(known, F.count_if(fresh)).alias("new_values"),
            F.when(known, F.sum(F.abs(F.col("now") - F.col("before"))) / 2).alias("shift"),
        )
        .where(F.col("trips").isNotNull())
    )

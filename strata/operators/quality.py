"""Validity rules, quarantine tagging, data-quality counts and exact repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import dates
from strata.functions.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from strata.operators.table_diff import row_hash
from strata.schemas import TRIP_COLUMNS
from strata.session import ensure_checkpoint_dir

SILVER_RULE_ORDER = ["distance_null", "distance_not_positive", "total_null", "total_not_positive"]

QUALITY_RULES = [
    "distance_null",
    "distance_not_positive",
    "distance_nan",
    "total_null",
    "total_not_positive",
    "pickup_outside_2025",
    "dropoff_before_pickup",
    "duration_over_24h",
    "pickup_zone_unmatched",
    "dropoff_zone_unmatched",
    "payment_unlisted",
    "ratecode_unlisted",
    "vendor_unlisted",
    "passenger_null",
    "repeated_copy",
]


def is_valid_trip() -> Column:
    """Silver's validity test: distance and total both strictly positive.

    Null fails (a null comparison is not true); NaN passes, since Spark orders NaN
    above every number.
    """
    return F.coalesce((F.col("trip_distance") > 0) & (F.col("total_amount") > 0), F.lit(False))


def valid_trips(df: DataFrame) -> DataFrame:
    return df.where((F.col("trip_distance") > 0) & (F.col("total_amount") > 0))


def rejection_reason() -> Column:
    """The first validity rule a row breaks, or null when it is valid."""
    d, t = F.col("trip_distance"), F.col("total_amount")
    return (
        F.when(d.isNull(), F.lit("distance_null"))
        .when(~(d > 0), F.lit("distance_not_positive"))
        .when(t.isNull(), F.lit("total_null"))
        .when(~(t > 0), F.lit("total_not_positive"))
    )


def quarantine(df: DataFrame) -> DataFrame:
    """Rows Silver rejects, with ``reason`` = the first rule broken."""
    return df.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def _not_listed(col: str, codes: list[int]) -> Column:
    c = F.col(col)
    return c.isNull() | ~c.isin(*codes)


def rule_flags(zone_ids_pu: str, zone_ids_do: str) -> dict[str, Column]:
    d, t = F.col("trip_distance"), F.col("total_amount")
    pickup, dropoff = F.col(dates.PICKUP), F.col(dates.DROPOFF)
    return {
        "distance_null": d.isNull(),
        "distance_not_positive": d <= 0,
        "distance_nan": F.isnan(d),
        "total_null": t.isNull(),
        "total_not_positive": t <= 0,
        "pickup_outside_2025": ~dates.in_period("2025-01-01", "2026-01-01"),
        "dropoff_before_pickup": dropoff < pickup,
        "duration_over_24h": dates.duration_micros() > F.lit(24 * 3600 * 1_000_000),
        "pickup_zone_unmatched": F.col(zone_ids_pu).isNull(),
        "dropoff_zone_unmatched": F.col(zone_ids_do).isNull(),
        "payment_unlisted": _not_listed("payment_type", [1, 2, 3, 4, 5, 6]),
        "ratecode_unlisted": _not_listed("RatecodeID", [1, 2, 3, 4, 5, 6]),
        "vendor_unlisted": _not_listed("VendorID", [1, 2]),
        "passenger_null": F.col("passenger_count").isNull(),
    }


def _maybe_repeated(df: DataFrame) -> DataFrame:
    """Row hashes that occur more than once: the only rows that can have copies."""
    ensure_checkpoint_dir(df.sparkSession)
    hashes = df.select(row_hash(df, 1).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    # Written once, since both the size check and the joins read them.
    return bounded_broadcast(hashes.where("_n > 1").select("_hash").checkpoint())


def exact_repeats(df: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their number of ``copies``.

    Null equals null and NaN equals NaN. Only hashes of all rows are shuffled; whole rows are
    compared where a hash occurs more than once.
    """
    some = df.withColumn("_hash", row_hash(df, 1)).join(_maybe_repeated(df), "_hash", "left_semi")
    return some.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Every distinct row once. Rows whose hash is their own are never shuffled."""
    hashed, repeated = df.withColumn("_hash", row_hash(df, 1)), _maybe_repeated(df)
    single = hashed.join(repeated, "_hash", "left_anti").select(*df.columns)
    return single.unionByName(hashed.join(repeated, "_hash", "left_semi").select(*df.columns).distinct())


def quality_counts(
    trips: DataFrame, zones: DataFrame, *, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Rows meeting each data-quality rule, with their share of all rows.

    The zone keys are checked against the (broadcast) zone ids and every rule is counted in
    the scan. ``repeated_copy`` counts rows beyond the first copy. A null comparison never
    meets a rule unless the rule names null.
    """
    trips = trips.select(*TRIP_COLUMNS)
    ids = zones.select(F.col("LocationID").cast("bigint").alias("_id")).distinct()
    ids = bounded_broadcast(ids, max_broadcast_rows)
    with_zones = trips.join(
        ids.withColumnRenamed("_id", "_pu_id"),
        F.col("PULocationID").cast("bigint") == F.col("_pu_id"),
        "left",
    ).join(
        ids.withColumnRenamed("_id", "_do_id"),
        F.col("DOLocationID").cast("bigint") == F.col("_do_id"),
        "left",
    )
    flags = rule_flags("_pu_id", "_do_id")
    per_rule = with_zones.agg(F.count(F.lit(1)).alias("_rows"), *(F.count_if(cond).alias(rule) for rule, cond in flags.items()))
    repeats = exact_repeats(trips).agg(F.sum(F.col("copies") - 1).alias("repeated_copy"))
    # Both sides are single rows.
    return rule_rows(per_rule.join(repeats, how="left"), QUALITY_RULES)


def rule_rows(totals: DataFrame, rules: list[str]) -> DataFrame:
    """Turn one row of per-rule counts (plus ``_rows``) into (rule, rows, share) rows."""
    stack = "stack({n}, {pairs}) as (rule, rows)".format(
        n=len(rules), pairs=", ".join(f"'{r}', cast(coalesce(`{r}`, 0) as bigint)" for r in rules)
    )
    n = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    out = totals.select(n.alias("_n"), F.expr(stack))
    share = F.when(F.col("_n") > 0, F.col("rows") / F.col("_n").cast("double"))
    return out.select("rule", "rows", share.alias("share"))

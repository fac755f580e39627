"""Silver as a star schema: one table of trips and five dimensions, published together.

Reporting tools join the trips with any dimension by a single key. Trips whose zone or code
is null or not listed point to an extra member of the dimension, so that no join loses a trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import dates
from strata.functions.joins import bounded_broadcast
from strata.schemas import MEASURES
from strata.sinks.versions import next_version

# Key and name of the member for trips whose zone or code is null or not listed.
UNLISTED = -1
UNLISTED_NAME = "Not listed"

# Each key of the trips with its dimension and the Silver column it comes from.
LOOKED_UP = {
    "pickup_zone": ("zones", "PULocationID"),
    "dropoff_zone": ("zones", "DOLocationID"),
    "payment": ("payments", "payment_type"),
    "rate": ("rates", "RatecodeID"),
    "vendor": ("vendors", "VendorID"),
}
DIMENSION_OF = {"pickup_date": "dates"} | {key: dimension for key, (dimension, _) in LOOKED_UP.items()}


def _date_key(day: Column) -> Column:
    """A date as a number like 20250131."""
    return (F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)).cast("bigint")


def dimensions(silver: DataFrame, zones: DataFrame, dictionary: DataFrame) -> dict[str, DataFrame]:
    """The five dimensions, each with its ``key``."""
    spark = silver.sparkSession

    def with_unlisted(members: DataFrame) -> DataFrame:
        names = [F.lit(UNLISTED_NAME).alias(c) for c in members.columns if c != "key"]
        return members.unionByName(spark.range(1).select(F.lit(UNLISTED).cast("bigint").alias("key"), *names))

    def codes(category: str) -> DataFrame:
        listed = dictionary.where(F.col("category") == category)
        return with_unlisted(listed.select(F.col("code").cast("bigint").alias("key"), F.col("description").alias("name")))

    span = silver.agg(F.min(dates.pickup_date()).alias("first"), F.max(dates.pickup_date()).alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    return {
        "zones": with_unlisted(zones.select(F.col("LocationID").cast("bigint").alias("key"), "Borough", "Zone", "service_zone")),
        "payments": codes("payment_type"),
        "rates": codes("RatecodeID"),
        "vendors": codes("VendorID"),
        "dates": days.select(
            _date_key(F.col("day")).alias("key"), "day", F.year("day").alias("year"), F.month("day").alias("month"),
            (F.weekday("day") + 1).alias("weekday"),
        ),
    }


def trip_facts(silver: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    """One row per Silver row: its keys, times and measures."""
    facts = silver.withColumn("pickup_date", _date_key(dates.pickup_date()))
    for key, (dimension, column) in LOOKED_UP.items():
        known = bounded_broadcast(members[dimension].select(F.col("key").alias(key)).distinct())
        # A trip may hold the extra member's own key; it finds that member like any unlisted one.
        facts = facts.join(known, F.col(column).cast("bigint") == F.col(key), "left").fillna(UNLISTED, [key])
    return facts.select(*DIMENSION_OF, dates.PICKUP, dates.DROPOFF, *MEASURES)


def resolved_keys(facts: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    """Per key of the trips: ``members`` of its dimension, ``trips`` that find exactly one of
    them, ``missing`` ones that find the extra member, and ``lost``, those that find none or several."""
    each_key = F.inline(F.array(*(F.struct(F.lit(k).alias("fact_key"), F.col(k).alias("key")) for k in DIMENSION_OF)))
    used = facts.select(each_key).groupBy("fact_key", "key").agg(F.count(F.lit(1)).alias("trips"))
    held = None
    for fact_key, dimension in DIMENSION_OF.items():
        rows = members[dimension].groupBy("key").agg(F.count(F.lit(1)).alias("members")).withColumn("fact_key", F.lit(fact_key))
        held = rows if held is None else held.unionByName(rows)
    one = F.col("members") == 1
    trips = F.coalesce("trips", F.lit(0))

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0))

    found = used.join(held, ["fact_key", "key"], "full").groupBy("fact_key").agg(
        total(F.col("members")).alias("members"),
        total(F.when(one, trips)).alias("trips"),
        total(F.when((F.col("key") == UNLISTED) & (F.col("fact_key") != "pickup_date"), trips)).alias("missing"),
        total(F.when(one, 0).otherwise(trips)).alias("lost"),
    )
    # Without any trip there are no dates either, but their key is still reported.
    keys = facts.sparkSession.createDataFrame([(k,) for k in DIMENSION_OF], "fact_key string")
    return keys.join(found, "fact_key", "left").fillna(0)


def publish_star_schema(silver: DataFrame, zones: DataFrame, dictionary: DataFrame, root: str) -> DataFrame:
    """Publish the trips and dimensions below ``root`` as one version; returns what each key finds.

    The written tables are read back first. If a trip's key finds no member or several, the
    job fails and the version before stays the current one.
    """
    with next_version(silver.sparkSession, root) as version:
        for name, rows in dimensions(silver, zones, dictionary).items():
            version.write(rows, name)
        members = {name: version.read(name) for name in set(DIMENSION_OF.values())}
        written = version.write(trip_facts(silver, members), "trips")
        report = resolved_keys(version.read("trips"), members)
        wrong = report.where((F.col("lost") > 0) | (F.col("trips") != written)).collect()
        if wrong:
            raise ValueError(f"keys of {written} trips that don't find exactly one member: {wrong}")
    return report.drop("lost")

"""The warehouse in service: every monthly trip file goes through all layers as one version."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import dates
from strata.plans import gold
from strata.plans.bronze import run_date_parts, stamp_run_date
from strata.plans.silver import build_silver
from strata.schemas import RUN_DATE_COLUMNS
from strata.sinks.versions import latest_version, next_version, read_published

MART_MONTH = "pickup_month"


def load_month(spark: SparkSession, lake: str, trips: DataFrame, zones: DataFrame, dictionary: DataFrame, run_date: dt.date) -> int:
    """Load one file of raw trips into ``lake`` and return the version that holds it.

    The store ``lake`` has the tables ``bronze_trips``, ``silver_trips`` and
    ``daily_zone_revenue``; a load changes all three together (``sinks.versions``). Its rows
    replace those of an earlier load with the same run date, so a repeated load adds
    nothing. The mart is computed again, from all loads, for the pick-up months that the old
    or the new rows touch.
    """
    parts = run_date_parts(run_date)

    def of_run_date(df: DataFrame) -> DataFrame:
        return df.where(reduce(lambda a, b: a & b, [F.col(k) == int(v) for k, v in zip(RUN_DATE_COLUMNS, parts, strict=True)]))

    with next_version(spark, lake) as version:
        before = [of_run_date(version.read("silver_trips"))] if version.has("silver_trips") else []
        version.write(stamp_run_date(trips, run_date), "bronze_trips", partition_by=RUN_DATE_COLUMNS, replaces=[parts])
        # Stamped anew, the run date is known to be the same in all rows, so they aren't sorted by it.
        landed = stamp_run_date(of_run_date(version.read("bronze_trips")).drop(*RUN_DATE_COLUMNS), run_date)
        version.write(build_silver(landed, zones, dictionary), "silver_trips", partition_by=RUN_DATE_COLUMNS, replaces=[parts])
        silver = version.read("silver_trips")
        changed = reduce(DataFrame.unionByName, [of_run_date(silver), *before]).select(dates.pickup_month().alias("m")).distinct()
        months = sorted(r["m"] for r in changed.collect())
        affected = silver.where(dates.pickup_month().isin(months))
        mart = gold.daily_zone_revenue(affected).withColumn(MART_MONTH, F.trunc("pickup_date", "month"))
        # A month of the mart has a row for each zone and day: one file holds it.
        spread = mart.repartition(max(1, len(months)), MART_MONTH)
        version.write(spread, "daily_zone_revenue", partition_by=[MART_MONTH], replaces=[(m,) for m in months])
    return version.version


def load_history(spark: SparkSession, lake: str) -> DataFrame:
    """One row per version of ``lake``, read back from it: ``version``, ``bronze_rows``,
    ``silver_rows``, ``gold_rows`` and ``revenue`` (all of Silver's ``total_amount``)."""

    def totals(version: int) -> DataFrame:
        bronze, silver, mart = (read_published(spark, lake, t, version) for t in ("bronze_trips", "silver_trips", "daily_zone_revenue"))
        counted = [
            bronze.select(F.lit("bronze_rows").alias("of"), F.lit(0.0).alias("amount")),
            silver.select(F.lit("silver_rows"), "total_amount"),
            mart.select(F.lit("gold_rows"), F.lit(0.0)),
        ]
        of = F.col("of")
        rows = [F.count_if(of == name).alias(name) for name in ("bronze_rows", "silver_rows", "gold_rows")]
        return reduce(DataFrame.union, counted).agg(*rows, F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue")).select(
            F.lit(version).alias("version"), "*"
        )

    return reduce(DataFrame.unionByName, [totals(v) for v in range(1, latest_version(spark, lake) + 1)])

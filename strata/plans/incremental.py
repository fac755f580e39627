"""Incremental upkeep of Silver and Gold.

Silver is refreshed only from Bronze partitions that are new or were replaced
since the last refresh. A partition's identity is a fingerprint of its data
files (path, size, modification time), taken from the file listing, and the
fingerprints already processed are kept in a small state table beside Silver.
Silver is partitioned like Bronze, so refreshing a Bronze partition rewrites
exactly the matching Silver partition.

Silver, its state and the marts are published as versions (``sinks.versions``). Data and
state change together in one step, so a refresh that stops midway changes nothing and is
done again in full; readers see the table as it was before or after.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import dates
from strata.plans import gold
from strata.plans.bronze import stamp_run_date
from strata.plans.silver import SERVICE_MONTH, build_silver, read_bronze
from strata.schemas import RUN_DATE_COLUMNS, TRIP_COLUMNS
from strata.session import ensure_checkpoint_dir, session_for_partitions
from strata.sinks.versions import Draft, next_version, read_published

SILVER_COLUMNS = TRIP_COLUMNS + RUN_DATE_COLUMNS + ["Borough", "Zone", "service_zone", "payment_method"]
STATE_TYPE = "year int, month int, day int, fingerprint bigint"


def partition_fingerprints(spark: SparkSession, table: str) -> DataFrame:
    """(year, month, day, fingerprint) per partition of a run-date partitioned table."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(table)
        .select("path", "length", "modificationTime")
    )
    for k in RUN_DATE_COLUMNS:
        files = files.withColumn(k, F.regexp_extract("path", f"/{k}=([^/]+)/", 1).cast("int"))
    # None of these depends on the order of the files, so no list of them is gathered.
    file = F.xxhash64("path", "length", "modificationTime")
    return files.groupBy(*RUN_DATE_COLUMNS).agg(
        F.xxhash64(F.count(F.lit(1)), F.sum("length"), F.bit_xor(file)).alias("fingerprint")
    )


def content_fingerprint(lookup: DataFrame) -> int:
    """A number that changes with the rows of a small table, whatever their order."""
    row = F.pmod(F.xxhash64(*lookup.columns), F.lit(2**31))
    return lookup.agg(F.coalesce(F.sum(row), F.lit(0))).first()[0]


def in_partitions(keys: list[tuple]) -> Column:
    """Rows of the given (year, month, day) partitions, as literals that prune the file listing."""
    days: dict[tuple, list] = {}
    for year, month, day in keys:
        days.setdefault((year, month), []).append(day)
    found = F.lit(False)
    for (year, month), of_month in days.items():
        found = found | ((F.col("year") == year) & (F.col("month") == month) & F.col("day").isin(of_month))
    return found


def refresh_silver(spark: SparkSession, bronze_root: str, silver_table: str) -> int:
    """Bring ``silver_table`` up to date with Bronze; returns the Silver rows written.

    Only partitions that are new or were replaced are read, and their Silver
    partitions replaced whole; partitions that Bronze no longer has are emptied. A
    change in the zones or the dictionary affects every row, so it renews all
    partitions. The table then equals a full rebuild. Repeating a refresh with
    nothing new writes nothing.
    """
    ensure_checkpoint_dir(spark)
    trips, zones, dictionary = read_bronze(session_for_partitions(spark), bronze_root)
    lookups = [F.lit(content_fingerprint(t)) for t in (zones, dictionary)]
    found = partition_fingerprints(spark, f"{bronze_root}/trips")
    current = found.withColumn("fingerprint", F.xxhash64("fingerprint", *lookups)).checkpoint(eager=True)
    version = Draft(spark, silver_table)
    done = version.read("processed") if version.has("processed") else spark.createDataFrame([], STATE_TYPE)
    keys = [tuple(r) for r in current.join(done, [*RUN_DATE_COLUMNS, "fingerprint"], "left_anti").select(*RUN_DATE_COLUMNS).collect()]
    gone = [tuple(r) for r in done.join(current, RUN_DATE_COLUMNS, "left_anti").select(*RUN_DATE_COLUMNS).collect()]
    if not keys and not gone:
        return 0
    fresh = trips.where(in_partitions(keys))
    silver = build_silver(fresh.select(*TRIP_COLUMNS, *RUN_DATE_COLUMNS), zones, dictionary)
    rows = version.write(silver, partition_by=RUN_DATE_COLUMNS, replaces=keys + gone)
    version.write(current.coalesce(1), "processed")
    version.publish()
    return rows


def read_partitioned_silver(spark: SparkSession, silver_table: str) -> DataFrame:
    """The partitioned Silver table with its columns in Silver order."""
    return read_published(spark, silver_table).select(*SILVER_COLUMNS)


def refresh_daily_zone_revenue(spark: SparkSession, silver_all: DataFrame, batch: DataFrame, mart_table: str) -> int:
    """Recompute the daily zone mart only for the pick-up dates present in ``batch``.

    Those dates are recomputed from all Silver rows (a date may hold rows of
    several batches) and their ``pickup_date`` partitions replaced in one new version of
    the mart; other dates keep their rows. Rerunning changes nothing.
    """
    touched = [r[0] for r in batch.select(dates.pickup_date().alias("d")).distinct().orderBy("d").collect()]
    if not touched:
        return 0
    # The range reaches the Parquet scan; the list of days then keeps exactly the touched ones.
    span = dates.in_period(touched[0].isoformat(), (touched[-1] + dt.timedelta(days=1)).isoformat())
    affected = silver_all.where(span & dates.pickup_date().isin(touched))
    # The mart holds one row per zone and day, so one task per day writes one file per day.
    mart = gold.daily_zone_revenue(affected).repartition(spark.sparkContext.defaultParallelism, "pickup_date")
    with next_version(spark, mart_table) as version:
        return version.write(mart, partition_by=["pickup_date"], replaces=[(d,) for d in touched])


def replace_service_month(
    silver: DataFrame,
    reissued: DataFrame,
    zones: DataFrame,
    dictionary: DataFrame,
    month_start: dt.date,
    run_date: dt.date,
) -> DataFrame:
    """Silver with one pick-up month swapped for the Silver rows of a re-issued file.

    Rows whose pick-up falls in the month are removed whatever their run date;
    the re-issued trips are stamped with ``run_date``, cleaned and enriched like
    any other Bronze rows. Applying the same re-issue twice gives the same table.
    """
    first = month_start.replace(day=1)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    in_month = dates.in_period(first.isoformat(), nxt.isoformat())
    kept = silver.where(~in_month)
    reissued_month = reissued.where(in_month)
    fresh = build_silver(stamp_run_date(reissued_month, run_date), zones, dictionary).withColumns(
        {k: F.col(k).cast("int") for k in RUN_DATE_COLUMNS}
    )
    return kept.select(*SILVER_COLUMNS).unionByName(fresh.select(*SILVER_COLUMNS))


def replace_month_partition(
    spark: SparkSession,
    silver_table: str,
    reissued: DataFrame,
    zones: DataFrame,
    dictionary: DataFrame,
    month_start: dt.date,
    run_date: dt.date,
) -> int:
    """Replace one ``pickup_month`` partition of a month-partitioned Silver table.

    Only the re-issued month is cleaned, enriched and written; the new version takes
    every other month's files from the one before, so the cost follows the month, not the
    table. Returns the rows written.
    """
    first = month_start.replace(day=1)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    month_rows = reissued.where(dates.in_period(first.isoformat(), nxt.isoformat()))
    fresh = build_silver(stamp_run_date(month_rows, run_date), zones, dictionary).withColumns(
        {k: F.col(k).cast("int") for k in RUN_DATE_COLUMNS}
    )
    laid_out = fresh.select(*SILVER_COLUMNS).withColumn(SERVICE_MONTH, F.lit(first))
    with next_version(spark, silver_table) as version:
        return version.write(laid_out, partition_by=[SERVICE_MONTH], replaces=[(first,)])

"""Streaming Bronze landing, Silver cleaning, running aggregates and quality counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import dates
from strata.functions.joins import bounded_broadcast
from strata.operators.quality import QUALITY_RULES, quarantine, rule_flags, rule_rows
from strata.plans.bronze import stamp_run_date
from strata.plans.silver import build_silver
from strata.schemas import RUN_DATE_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA


def trip_stream(spark: SparkSession, source: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet trip files arriving in ``source``, read with the declared trip schema."""
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_stream(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def integer_run_date(df: DataFrame, run_date: dt.date) -> DataFrame:
    return stamp_run_date(df, run_date).withColumns({k: F.col(k).cast("int") for k in RUN_DATE_COLUMNS})


def land_bronze_stream(
    spark: SparkSession, source: str, bronze_root: str, checkpoint: str, run_date: dt.date, *, available_now: bool = True
) -> StreamingQuery:
    """Append arriving trips to the partitioned Bronze trips table, exactly once.

    The file sink commits each micro-batch through its metadata log, so a batch
    retried after a failure replaces its own uncommitted output.
    """
    stamped = stamp_run_date(trip_stream(spark, source), run_date)
    writer = (
        stamped.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("compression", "snappy")
        .partitionBy(*RUN_DATE_COLUMNS)
        .outputMode("append")
    )
    return run_stream(writer.option("path", f"{bronze_root}/trips"), available_now)


def clean_silver_stream(
    spark: SparkSession,
    source: str,
    zones: DataFrame,
    dictionary: DataFrame,
    silver_root: str,
    checkpoint_root: str,
    run_date: dt.date,
    *,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Clean, enrich and decode arriving trips into Silver, rejected rows into quarantine.

    Two append-only file-sink queries over the same source, each with its own
    checkpoint; the zone and dictionary lookups are static and broadcast.
    """
    stamped = integer_run_date(trip_stream(spark, source), run_date)
    silver_rows = build_silver(stamped, zones, dictionary)
    rejected = quarantine(trip_stream(spark, source))
    q1 = run_stream(
        silver_rows.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/silver")
        .option("path", f"{silver_root}/trips_cleaned")
        .outputMode("append"),
        available_now,
    )
    q2 = run_stream(
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/quarantine")
        .option("path", f"{silver_root}/trips_quarantine")
        .outputMode("append"),
        available_now,
    )
    return q1, q2


def _overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def running_aggregate(
    stream: DataFrame, keys: list, aggs: list, output: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Keep a grouped aggregate up to date as rows arrive.

    The state store in the checkpoint holds one row per group; after each
    micro-batch the complete result (one row per group, bounded by the number
    of groups, not of trips) replaces the output table, which makes a retried
    batch harmless.
    """
    agg = stream.groupBy(*keys).agg(*aggs)
    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(output))
    )
    return run_stream(writer, available_now)


def hourly_zone_counts(stream_silver: DataFrame) -> tuple[list, list]:
    keys = [dates.pickup_hour_start().alias("window_start"), "PULocationID"]
    return keys, [F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")]


def borough_running_totals() -> tuple[list, list]:
    return ["Borough"], [
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.max(dates.PICKUP).alias("last_pickup"),
    ]


def drop_repeats_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Land each distinct trip row once, however far apart its copies arrive.

    The seen rows live in the query's state store (keep it on RocksDB for large
    state); there is no watermark, because a re-send may come at any time.
    """
    distinct = trip_stream(spark, source).dropDuplicates(TRIP_COLUMNS)
    writer = (
        distinct.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .outputMode("append")
    )
    return run_stream(writer, available_now)


def late_window_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    lateness: str = "2 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly pick-up counts per zone; trips later than ``lateness`` behind the
    newest pick-up seen are dropped, and a window is written once it closes."""
    events = trip_stream(spark, source).withColumn("event_time", dates.as_instant(F.col(dates.PICKUP)))
    counts = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            dates.as_wall_time(F.col("w.start")).alias("window_start"),
            dates.as_wall_time(F.col("w.end")).alias("window_end"),
            "PULocationID",
            "trips",
        )
    )
    writer = (
        counts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .outputMode("append")
    )
    return run_stream(writer, available_now)


def quality_monitor_stream(
    spark: SparkSession,
    source: str,
    zones: DataFrame,
    state_root: str,
    checkpoint_root: str,
    *,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Maintain the data-quality rule counts over the trip stream.

    Two queries over the same source, each exactly once through its own
    checkpoint. The first records every micro-batch's rule counts under its
    batch id (a retried batch overwrites its own record). The second drops rows
    already seen, keeping the seen rows in the streaming state store, and records
    how many new distinct rows each batch brought; rows beyond the first copy are
    the difference. :func:`quality_totals` sums the records.
    """
    ids = zones.select(F.col("LocationID").cast("bigint").alias("_id")).distinct()

    def record(path: str) -> Callable[[DataFrame, int], None]:
        def write(counts: DataFrame, batch_id: int) -> None:
            (
                counts.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(path)
            )

        return write

    rules_path = record(f"{state_root}/rules")

    def rule_counts(batch: DataFrame, batch_id: int) -> None:
        dim = bounded_broadcast(ids)
        flagged = batch.join(
            dim.withColumnRenamed("_id", "_pu_id"), F.col("PULocationID").cast("bigint") == F.col("_pu_id"), "left"
        ).join(dim.withColumnRenamed("_id", "_do_id"), F.col("DOLocationID").cast("bigint") == F.col("_do_id"), "left")
        flags = rule_flags("_pu_id", "_do_id")
        counts = flagged.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.when(c, 1)).alias(r) for r, c in flags.items()])
        rules_path(counts, batch_id)

    distinct_path = record(f"{state_root}/distinct")

    def distinct_counts(batch: DataFrame, batch_id: int) -> None:
        distinct_path(batch.agg(F.count(F.lit(1)).alias("_new_distinct")), batch_id)

    stream = trip_stream(spark, source)
    q1 = run_stream(
        stream.writeStream.option("checkpointLocation", f"{checkpoint_root}/rules").foreachBatch(rule_counts),
        available_now,
    )
    q2 = run_stream(
        stream.dropDuplicates(TRIP_COLUMNS)
        .writeStream.option("checkpointLocation", f"{checkpoint_root}/distinct")
        .foreachBatch(distinct_counts),
        available_now,
    )
    return q1, q2


def quality_totals(spark: SparkSession, state_root: str) -> DataFrame:
    """(rule, rows, share) over every batch the quality monitor has recorded."""
    rules = [r for r in QUALITY_RULES if r != "repeated_copy"]
    per_rule = spark.read.parquet(f"{state_root}/rules").agg(
        F.sum("_rows").alias("_rows"), *[F.sum(r).alias(r) for r in rules]
    )
    distinct = spark.read.parquet(f"{state_root}/distinct").agg(F.sum("_new_distinct").alias("_distinct"))
    # Both sides are single rows.
    totals = per_rule.join(distinct, how="left").withColumn("repeated_copy", F.col("_rows") - F.col("_distinct"))
    return rule_rows(totals, QUALITY_RULES)

"""Refunds that still wait for the charge they cancel, kept up to date as trips arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import dates
from strata.operators.quality import is_valid_trip
from strata.sinks.versions import next_version
from strata.streaming.jobs import run_stream, trip_stream

SAME_TRIP = ["VendorID", dates.PICKUP, dates.DROPOFF, "PULocationID", "DOLocationID"]


def track_open_refunds(
    spark: SparkSession, source: str, store: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Publish the open refunds of all trips that have arrived in ``source`` as the table ``store``.

    A refund (a negative total) cancels one valid trip of the same vendor, times and zones with
    the opposite total, whichever arrives first and however much later the other one does. Such
    trips are interchangeable, so the stream's state only counts charges and refunds per trip
    and amount (keep it on RocksDB: it grows with the distinct trips).

    Each batch publishes a new version of the list, with the trips it touched at their present
    counts. A batch repeated after a stop sets the same counts again, so nothing is lost or
    counted twice.
    """
    charge, refund = is_valid_trip(), F.coalesce(F.col("total_amount") < 0, F.lit(False))
    counts = (
        trip_stream(spark, source)
        .where(charge | refund)
        .groupBy(*SAME_TRIP, (-F.abs("total_amount")).alias("refund_amount"))
        .agg((F.count_if(refund) - F.count_if(charge)).alias("open_refunds"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        with next_version(batch.sparkSession, store) as version:
            listed = batch.withColumn("_batch", F.lit(1))
            if version.has("rows"):
                listed = listed.unionByName(version.read().withColumn("_batch", F.lit(0)))
            now = listed.groupBy(*SAME_TRIP, "refund_amount").agg(F.max_by("open_refunds", "_batch").alias("open_refunds"))
            version.write(now.where(F.col("open_refunds") > 0))

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return run_stream(writer, available_now)

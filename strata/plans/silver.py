"""Bronze to Silver: keep valid trips, add pick-up zone names and decode payment type.

The Silver plan is one scan with the validity filter pushed into Parquet, two
broadcast lookups (zones and the payment slice of the dictionary) and a write:
the trip table is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions import dates
from strata.functions.joins import row_bounds
from strata.operators.lookups import decode_code, enrich_zone, latest_partition
from strata.operators.quality import quarantine, valid_trips
from strata.schemas import RUN_DATE_COLUMNS
from strata.session import session_for_partitions
from strata.sinks.parquet import write_table
from strata.sinks.versions import is_published, next_version, read_published
from strata.sources.files import read_layer, read_parquet


def build_silver(
    trips: DataFrame,
    zones: DataFrame,
    dictionary: DataFrame,
    *,
    dictionary_rows: int | None = None,
    zone_rows: int | None = None,
) -> DataFrame:
    """Silver rows: valid trips, pick-up zone attributes, ``payment_method``.

    Trip columns pass through unchanged; exact repeats stay (Silver does no
    de-duplication). ``payment_method`` is the payment_type description, or
    Unknown for a null or unlisted code. Pass ``dictionary_rows`` and
    ``zone_rows`` when the lookups' sizes are already proven.
    """
    return (
        trips.transform(valid_trips)
        .transform(lambda df: enrich_zone(df, zones, "PULocationID", zone_rows=zone_rows))
        .transform(
            lambda df: decode_code(
                df, dictionary, "payment_type", "payment_type", "payment_method", dictionary_rows=dictionary_rows
            )
        )
    )


def read_bronze(spark: SparkSession, bronze_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bronze trips (year/month/day as integers), zones and the latest dictionary partition."""
    trips = read_layer(spark, f"{bronze_root}/trips")
    zones = read_parquet(spark, f"{bronze_root}/zones")
    dictionary = latest_partition(read_layer(spark, f"{bronze_root}/data_dictionary")).drop(*RUN_DATE_COLUMNS)
    return trips, zones, dictionary


# Hidden partition column of the month-partitioned Silver layout.
SERVICE_MONTH = "pickup_month"


def silver_run(spark: SparkSession, bronze_root: str, silver_root: str, *, by_service_month: bool = False) -> int:
    """Rebuild ``{silver_root}/trips_cleaned`` from Bronze; returns the row count.

    Raises on a missing Bronze table or any other error. A rerun rewrites the
    same table. ``by_service_month`` publishes the table as a version laid out in
    ``pickup_month=`` folders (the first day of the pick-up's month), so a month can later be
    replaced on its own; :func:`read_silver` reads either layout and hides that column again.
    """
    trips, zones, dictionary = read_bronze(session_for_partitions(spark) if by_service_month else spark, bronze_root)
    # Both lookups are proven small in one job before they are broadcast.
    bounds = row_bounds(zones=zones, dictionary=dictionary)
    rows = build_silver(trips, zones, dictionary, zone_rows=bounds["zones"], dictionary_rows=bounds["dictionary"])
    if by_service_month:
        rows = rows.withColumn(SERVICE_MONTH, dates.pickup_month())
        with next_version(spark, f"{silver_root}/trips_cleaned") as version:
            return version.write(rows, partition_by=[SERVICE_MONTH])
    return write_table(rows, f"{silver_root}/trips_cleaned")


def read_silver(spark: SparkSession, table: str) -> DataFrame:
    """Silver rows in Silver column order, whichever layout the table has."""
    df = read_published(spark, table) if is_published(spark, table) else spark.read.parquet(table)
    return df.drop(SERVICE_MONTH) if SERVICE_MONTH in df.columns else df


def silver_with_quarantine(spark: SparkSession, bronze_root: str, silver_root: str) -> tuple[int, int]:
    """Write Silver and, beside it, the quarantine of rejected rows; returns both counts.

    Their sum equals the rows read. Rejected rows are kept as the source had them, without
    the run date.
    """
    trips, zones, dictionary = read_bronze(spark, bronze_root)
    kept = write_table(build_silver(trips, zones, dictionary), f"{silver_root}/trips_cleaned")
    rejected = write_table(quarantine(trips.drop(*RUN_DATE_COLUMNS)), f"{silver_root}/trips_quarantine")
    return kept, rejected

"""Raw to Bronze: land trips, zones and the code dictionary unchanged, stamped with
the run date and partitioned by it.

The run date is a parameter read once per run, so a rerun with the same date
rewrites the same partitions and leaves exactly one copy.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import RUN_DATE_COLUMNS, TRIP_SCHEMA
from strata.sinks.parquet import write_table
from strata.sinks.versions import next_version
from strata.sources.files import code_dictionary, read_parquet, read_zone_csv
from strata.sources.zipped_csv import SOURCE_FILE, read_zipped_csv


def run_date_parts(run_date: dt.date | str | None) -> tuple[str, str, str]:
    """Zero-padded year, month and day strings of ``run_date`` (default: today)."""
    if run_date is None:
        run_date = dt.date.today()
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return f"{run_date.year:04d}", f"{run_date.month:02d}", f"{run_date.day:02d}"


def stamp_run_date(df: DataFrame, run_date: dt.date | str | None) -> DataFrame:
    """Append constant ``year``, ``month``, ``day`` columns holding the padded run-date parts.

    Raises if the source already has a column of one of these names (case
    ignored) rather than silently replacing it.
    """
    clash = [c for c in df.columns if c.lower() in RUN_DATE_COLUMNS]
    if clash:
        raise ValueError(f"source already has run-date column(s) {clash}")
    y, m, d = run_date_parts(run_date)
    return df.withColumns({"year": F.lit(y), "month": F.lit(m), "day": F.lit(d)})


def land_trips(
    trips: DataFrame,
    bronze_root: str,
    run_date: dt.date | str | None,
    *,
    overwrite: str = "static",
    partitions: int | None = None,
) -> int:
    """Write ``trips`` to ``{bronze_root}/trips/year=/month=/day=`` and return rows written.

    Every row is kept. With ``overwrite="static"`` (the default) the whole table
    is replaced; ``"dynamic"`` replaces only the run date's partition, and ``"version"`` does
    so in a table published as versions, which readers never see half-written.
    ``partitions`` spreads rows round-robin over that many write tasks; by default
    the scan's own splits are written with no shuffle.
    """
    parts = run_date_parts(run_date)  # "today" is read once for the stamp and the count
    stamped = stamp_run_date(trips, _as_date(parts))
    if partitions:
        stamped = stamped.repartition(partitions)
    if overwrite == "version":
        with next_version(trips.sparkSession, f"{bronze_root}/trips") as version:
            return version.write(stamped, partition_by=RUN_DATE_COLUMNS, replaces=[parts])
    return write_table(
        stamped,
        f"{bronze_root}/trips",
        partition_by=RUN_DATE_COLUMNS,
        overwrite=overwrite,
        partition_values=[parts],
    )


def _as_date(parts: tuple[str, str, str]) -> dt.date:
    return dt.date(int(parts[0]), int(parts[1]), int(parts[2]))


def ingest_trips(
    spark: SparkSession,
    source: str,
    bronze_root: str,
    run_date: dt.date | str | None = None,
    *,
    overwrite: str = "static",
    partitions: int | None = None,
    legacy_calendar: bool = False,
) -> int:
    """Land the raw trip Parquet at ``source`` in Bronze; returns rows read.

    Fails on a missing input or a run-date column clash before anything is written.
    """
    trips = read_parquet(spark, source, legacy_calendar=legacy_calendar)
    return land_trips(trips, bronze_root, run_date, overwrite=overwrite, partitions=partitions)


def ingest_zipped_csv(spark: SparkSession, folder: str, bronze_root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Land trip files that arrive as CSV inside ZIP archives; returns good and bad lines per file.

    Good lines go to ``{bronze_root}/trips`` with the name of their file. Lines that can't be read go to
    ``{bronze_root}/trips_unreadable`` instead. Both tables are replaced, so a rerun lands nothing twice.
    """
    good, bad = read_zipped_csv(spark, folder, TRIP_SCHEMA)
    land_trips(good, bronze_root, run_date)
    write_table(bad, f"{bronze_root}/trips_unreadable")
    landed = spark.read.schema(good.schema).parquet(f"{bronze_root}/trips").select(SOURCE_FILE, F.lit(1).alias("good"), F.lit(0).alias("bad"))
    rejected = spark.read.schema(bad.schema).parquet(f"{bronze_root}/trips_unreadable").select(SOURCE_FILE, F.lit(0).alias("good"), F.lit(1).alias("bad"))
    return landed.unionByName(rejected).groupBy(SOURCE_FILE).agg(F.sum("good").alias("good_lines"), F.sum("bad").alias("bad_lines"))


def land_zones(zones: DataFrame, bronze_root: str) -> int:
    """Write the zone dimension unpartitioned (zones carry no date stamp)."""
    return write_table(zones, f"{bronze_root}/zones")


def ingest_zones(spark: SparkSession, csv_path: str, bronze_root: str) -> int:
    """Convert the zone lookup CSV to the Bronze zones table; returns rows written."""
    return land_zones(read_zone_csv(spark, csv_path), bronze_root)


def publish_dictionary(
    spark: SparkSession,
    bronze_root: str,
    run_date: dt.date | str | None = None,
    *,
    overwrite: str = "static",
) -> int:
    """Stamp and write the 14-row code dictionary to ``{bronze_root}/data_dictionary``."""
    parts = run_date_parts(run_date)
    stamped = stamp_run_date(code_dictionary(spark), _as_date(parts)).coalesce(1)
    return write_table(
        stamped,
        f"{bronze_root}/data_dictionary",
        partition_by=RUN_DATE_COLUMNS,
        overwrite=overwrite,
        partition_values=[parts],
    )


def bronze_run(
    spark: SparkSession,
    trips_source: str,
    zones_csv: str,
    bronze_root: str,
    run_date: dt.date | str | None = None,
) -> DataFrame:
    """Ingest trips, zones and the dictionary under one run date, in that order.

    The run date is read once. Any failure propagates, so the run never ends in
    a silent success. Returns one row per table written with the row count read
    back from storage.
    """
    day = _as_date(run_date_parts(run_date))
    ingest_trips(spark, trips_source, bronze_root, day)
    ingest_zones(spark, zones_csv, bronze_root)
    publish_dictionary(spark, bronze_root, day)
    return bronze_counts(spark, bronze_root)


def bronze_counts(spark: SparkSession, bronze_root: str) -> DataFrame:
    """(table, rows) read back from the three Bronze tables."""
    counts = [
        (name, spark.read.parquet(f"{bronze_root}/{name}").count())
        for name in ("trips", "zones", "data_dictionary")
    ]
    return spark.createDataFrame(counts, "table string, rows bigint")

"""The warehouse's named queries over a folder of raw tables.

Each function takes a session and the folder holding ``trip_records.parquet``,
``zone_lookup.parquet`` and ``zone_revisions.parquet`` and returns a DataFrame.
Jobs that write layers do so in a fresh workspace under the session's shared
folder and return the written table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.lookups import decode_code, enrich_zone, zone_as_of
from strata.functions import dates
from strata.operators import graph, names, profiling, quality, scd, summaries
from strata.operators.dependencies import column_dependencies
from strata.operators.sampling import amount_sample
from strata.operators.table_diff import assert_same_rows
from strata.plans import bronze, gold, layout, maintenance, models, profile, reports, silver
from strata.plans.star_schema import publish_star_schema
from strata.sinks.parquet import write_table
from strata.sinks.versions import next_version, read_published
from strata.schemas import CODE_DICTIONARY, MEASURES, TRIP_COLUMNS, TRIP_SCHEMA
from strata.session import new_workspace
from strata.sources.files import code_dictionary, read_layer, read_table

# The literal code dictionary's size: a bound held by construction.
DICTIONARY_ROWS = len(CODE_DICTIONARY)

# Run date stamped by the named queries, so that their results repeat from run to run.
QUERY_RUN_DATE = dt.date(2026, 5, 9)


def raw_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_records")


def zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zone_lookup")


def zone_revisions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zone_revisions")


def stamped_trips(spark: SparkSession, root: str, run_date: dt.date = QUERY_RUN_DATE) -> DataFrame:
    """Raw trips with the integer year, month and day Bronze reads back for ``run_date``."""
    return raw_trips(spark, root).withColumns(
        {
            "year": F.lit(run_date.year).cast("int"),
            "month": F.lit(run_date.month).cast("int"),
            "day": F.lit(run_date.day).cast("int"),
        }
    )


def silver_trips(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows computed straight from the raw tables, without writing Bronze.

    The same plan as the Silver job over freshly landed Bronze; marts and
    reports build on it so that they run as a single pipelined scan.
    """
    return silver.build_silver(
        stamped_trips(spark, root), zone_lookup(spark, root), code_dictionary(spark), dictionary_rows=DICTIONARY_ROWS
    )


def land_bronze(
    spark: SparkSession,
    root: str,
    bronze_root: str,
    run_date: dt.date = QUERY_RUN_DATE,
    partitions: int | None = None,
) -> None:
    """Land trips, zones and the dictionary of ``root`` in ``bronze_root``.

    ``partitions`` spreads the trips over that many write tasks (and files).
    """
    bronze.ingest_trips(spark, f"{root}/trip_records.parquet", bronze_root, run_date, partitions=partitions)
    bronze.land_zones(zone_lookup(spark, root), bronze_root)
    bronze.publish_dictionary(spark, bronze_root, run_date)


# ---------------------------------------------------------------- Bronze and Silver


def bronze_ingest_trips(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips landed in Bronze under the query run date, read back."""
    ws = new_workspace(spark, "bronze-trips")
    bronze.ingest_trips(spark, f"{root}/trip_records.parquet", ws, QUERY_RUN_DATE)
    return read_layer(spark, f"{ws}/trips")


def bronze_dynamic_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Trips landed three times with dynamic overwrite (day 9, day 10, day 10 again):
    every row appears once per distinct run date."""
    ws = new_workspace(spark, "bronze-dynamic")
    write_dynamic_bronze(spark, root, ws)
    return read_layer(spark, f"{ws}/trips")


def write_dynamic_bronze(spark: SparkSession, root: str, bronze_root: str, overwrite: str = "dynamic") -> None:
    for day in (dt.date(2026, 5, 9), dt.date(2026, 5, 10), dt.date(2026, 5, 10)):
        bronze.ingest_trips(spark, f"{root}/trip_records.parquet", bronze_root, day, overwrite=overwrite)


def bronze_publish_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The code dictionary published to Bronze under the query run date, read back.

    The dictionary is fixed; ``root`` is only where the session reads the other
    raw tables from.
    """
    ws = new_workspace(spark, "bronze-dictionary")
    bronze.publish_dictionary(spark, ws, QUERY_RUN_DATE)
    return read_layer(spark, f"{ws}/data_dictionary")


def silver_trips_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Bronze landed from the raw tables, then the Silver job; Silver read back."""
    ws = new_workspace(spark, "silver")
    land_bronze(spark, root, f"{ws}/bronze")
    silver.silver_run(spark, f"{ws}/bronze", f"{ws}/silver")
    return spark.read.parquet(f"{ws}/silver/trips_cleaned")


def silver_latest_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Silver built when Bronze keeps two dictionary partitions; only the latest is used."""
    ws = new_workspace(spark, "silver-latest-dict")
    b = f"{ws}/bronze"
    bronze.ingest_trips(spark, f"{root}/trip_records.parquet", b, QUERY_RUN_DATE)
    bronze.land_zones(zone_lookup(spark, root), b)
    bronze.publish_dictionary(spark, b, dt.date(2026, 5, 9), overwrite="dynamic")
    bronze.publish_dictionary(spark, b, dt.date(2026, 5, 10), overwrite="dynamic")
    silver.silver_run(spark, b, f"{ws}/silver")
    return spark.read.parquet(f"{ws}/silver/trips_cleaned")


def silver_spot_check(spark: SparkSession, root: str) -> DataFrame:
    """Ten Silver rows of zone, payment label, distance and total, to eyeball the enrichment."""
    return silver_trips(spark, root).select("Borough", "Zone", "payment_method", "trip_distance", "total_amount").limit(10)


PREVIEW_ORDER = ["tpep_pickup_datetime", "Borough", "Zone", "payment_method", "trip_distance", "total_amount"]


def silver_ordered_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty Silver rows in a repeatable order (nulls first, NaN after numbers)."""
    s = silver_trips(spark, root).select(*PREVIEW_ORDER)
    return s.orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]).limit(20)



# ---------------------------------------------------------------- Gold marts


def gold_daily_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The base daily zone mart, written partitioned by pick-up date and read back."""
    ws = new_workspace(spark, "gold-daily")
    mart = gold.daily_zone_revenue(silver_trips(spark, root))
    # One file per date, with the dates spread over all cores (an explicit count keeps
    # adaptive execution from folding the small mart into a single writing task).
    spread = mart.repartition(spark.sparkContext.defaultParallelism, "pickup_date")
    write_table(spread, f"{ws}/daily_zone_revenue", partition_by=["pickup_date"])
    back = spark.read.parquet(f"{ws}/daily_zone_revenue")
    return back.select(*DAILY_ZONE_COLUMNS)


DAILY_ZONE_COLUMNS = ["pickup_date", "PULocationID", "Borough", "Zone", "trips", "revenue", "tips", "passengers"]


def gold_zone_profitability(spark: SparkSession, root: str) -> DataFrame:
    return gold.zone_profitability(silver_trips(spark, root))


def gold_borough_monthly(spark: SparkSession, root: str) -> DataFrame:
    return gold.borough_monthly(silver_trips(spark, root))


def gold_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return gold.payment_mix(silver_trips(spark, root))


def gold_hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    return gold.hourly_demand(silver_trips(spark, root))


def gold_origin_destination(spark: SparkSession, root: str) -> DataFrame:
    return gold.origin_destination(silver_trips(spark, root))


def gold_tip_rate_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return gold.tip_rate_by_borough(silver_trips(spark, root))


def gold_airport_daily(spark: SparkSession, root: str) -> DataFrame:
    return gold.airport_daily(silver_trips(spark, root))


def gold_vendor_daily(spark: SparkSession, root: str) -> DataFrame:
    return gold.vendor_daily(silver_trips(spark, root), code_dictionary(spark))


def gold_ratecode_summary(spark: SparkSession, root: str) -> DataFrame:
    return gold.ratecode_summary(silver_trips(spark, root), code_dictionary(spark))


def gold_top_zones_per_borough(spark: SparkSession, root: str) -> DataFrame:
    return gold.top_zones_per_borough(silver_trips(spark, root))


def gold_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return gold.revenue_rollup(silver_trips(spark, root))


def gold_payment_pivot(spark: SparkSession, root: str) -> DataFrame:
    return gold.payment_pivot(silver_trips(spark, root))


def gold_monthly_revenue_change(spark: SparkSession, root: str) -> DataFrame:
    return gold.monthly_revenue_change(silver_trips(spark, root))


def gold_cumulative_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return gold.cumulative_daily_revenue(silver_trips(spark, root))


def gold_distinct_destinations(spark: SparkSession, root: str) -> DataFrame:
    return gold.distinct_destinations(silver_trips(spark, root))


def gold_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return gold.duration_percentiles(silver_trips(spark, root))


def gold_passenger_distribution(spark: SparkSession, root: str) -> DataFrame:
    return gold.passenger_distribution(silver_trips(spark, root))


def gold_congestion_fees_daily(spark: SparkSession, root: str) -> DataFrame:
    return gold.congestion_fees_daily(silver_trips(spark, root))


def gold_weekday_weekend(spark: SparkSession, root: str) -> DataFrame:
    return gold.weekday_weekend(silver_trips(spark, root))


def gold_peak_hour_per_zone(spark: SparkSession, root: str) -> DataFrame:
    return gold.peak_hour_per_zone(silver_trips(spark, root))


def gold_peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    return gold.peak_trips_under_way(silver_trips(spark, root))


def gold_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Silver written as a table of trips with five dimensions, and what each key of the trips finds."""
    store = f"{new_workspace(spark, 'star-schema')}/star"
    return publish_star_schema(silver_trips(spark, root), zone_lookup(spark, root), code_dictionary(spark), store)


def approx_distinct_destinations(spark: SparkSession, root: str) -> DataFrame:
    return gold.approx_distinct_destinations(silver_trips(spark, root))


def approx_heavy_routes(spark: SparkSession, root: str) -> DataFrame:
    return gold.heavy_routes(silver_trips(spark, root))


def approx_total_quantiles_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return gold.approx_total_quantiles(silver_trips(spark, root))


# ---------------------------------------------------------------- decoding and enrichment


def decode_rate_code(spark: SparkSession, root: str) -> DataFrame:
    """Every raw trip with ``rate_description`` (Unknown for a null or unlisted code)."""
    return decode_code(
        raw_trips(spark, root), code_dictionary(spark), "RatecodeID", "RatecodeID", "rate_description",
        dictionary_rows=DICTIONARY_ROWS,
    )


def decode_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Every raw trip with ``vendor_name`` (Unknown for a null or unlisted code)."""
    return decode_code(
        raw_trips(spark, root), code_dictionary(spark), "VendorID", "VendorID", "vendor_name",
        dictionary_rows=DICTIONARY_ROWS,
    )


def enrich_dropoff_zone(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with the drop-off zone's borough, name and service zone."""
    return enrich_zone(silver_trips(spark, root), zone_lookup(spark, root), "DOLocationID", prefix="DO_")


def silver_all_codes_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with rate code and vendor decoded as well as payment type."""
    d = code_dictionary(spark)
    s = decode_code(
        silver_trips(spark, root), d, "RatecodeID", "RatecodeID", "rate_description", dictionary_rows=DICTIONARY_ROWS
    )
    return decode_code(s, d, "VendorID", "VendorID", "vendor_name", dictionary_rows=DICTIONARY_ROWS)


def silver_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Silver with exact repeated rows collapsed to one copy, written and read back."""
    ws = new_workspace(spark, "silver-dedup")
    write_table(quality.distinct_rows(silver_trips(spark, root)), f"{ws}/trips_deduplicated")
    return spark.read.parquet(f"{ws}/trips_deduplicated")


def unknown_payment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.unknown_payment_breakdown(silver_trips(spark, root))


def unmatched_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    return reports.unmatched_zone_trips(silver_trips(spark, root), zone_lookup(spark, root))


def zone_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_name_collisions(zone_lookup(spark, root))


# ---------------------------------------------------------------- profiles and schema checks


def trip_table_shape(spark: SparkSession, root: str) -> DataFrame:
    return profiling.table_shape(raw_trips(spark, root))


def trip_schema_report(spark: SparkSession, root: str) -> DataFrame:
    return profiling.schema_report(spark, raw_trips(spark, root))


def trip_schema_compare(spark: SparkSession, root: str) -> DataFrame:
    """Raw trip schema against the Bronze trips schema read back after landing."""
    landed = bronze_ingest_trips(spark, root)
    return profiling.compare_schemas(spark, raw_trips(spark, root).schema, landed.schema)


def trip_schema_validation(spark: SparkSession, root: str) -> DataFrame:
    """The raw schema checked against the declared trip layout; raises on any difference."""
    return profiling.check_schema(spark, raw_trips(spark, root).schema, TRIP_SCHEMA)


def trip_summary_exact(spark: SparkSession, root: str) -> DataFrame:
    return profiling.exact_summary(raw_trips(spark, root), MEASURES)


def raw_trip_profile(spark: SparkSession, root: str) -> DataFrame:
    """Seven statistics per raw measure; shape, schema and a preview are printed. See :func:`profile.profile_trips`.

    Quartiles are exact: counting equal values where they lie shuffles less than sketches fine
    enough for a rank error of a ten-thousandth would.
    """
    found = profile.profile_trips(spark, raw_trips(spark, root), exact=True)
    found.shape.show()
    found.schema.show(len(TRIP_COLUMNS), truncate=False)
    found.preview.show()
    return found.summary


# ---------------------------------------------------------------- data quality


def trip_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected trips with the first rule each breaks, written beside Silver and read back.

    Fails unless Silver and the quarantine together hold as many rows as were read.
    """
    ws, trips = new_workspace(spark, "quarantine"), raw_trips(spark, root)
    kept = write_table(silver_trips(spark, root), f"{ws}/trips_cleaned")
    rejected = write_table(quality.quarantine(trips), f"{ws}/trips_quarantine")
    if kept + rejected != trips.count():
        raise ValueError(f"{kept} trips kept and {rejected} rejected don't add up to those read")
    return spark.read.parquet(f"{ws}/trips_quarantine")


def trip_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_counts(raw_trips(spark, root), zone_lookup(spark, root))


def trip_feed_drift(spark: SparkSession, root: str) -> DataFrame:
    return reports.feed_drift(raw_trips(spark, root))


def trip_exact_repeats(spark: SparkSession, root: str) -> DataFrame:
    return quality.exact_repeats(raw_trips(spark, root))


# Codes and charges that follow from the meter's rules; measured amounts and times are left out.
RULED_COLUMNS = [
    "VendorID", "passenger_count", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type",
    "extra", "mta_tax", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee",
]


def trip_column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which codes and charges of the raw trips follow from one or two others."""
    return column_dependencies(raw_trips(spark, root), RULED_COLUMNS)


def charge_audit_sample(spark: SparkSession, root: str) -> DataFrame:
    """A hundred trips per pick-up borough to audit, every dollar charged being equally likely to be checked."""
    ties = [c for c in TRIP_COLUMNS if c != dates.PICKUP]
    trips = silver_trips(spark, root).select("Borough", *TRIP_COLUMNS)
    return amount_sample(trips, group="Borough", amount="total_amount", at=dates.PICKUP, ties=ties)


def trips_outside_period(spark: SparkSession, root: str) -> DataFrame:
    t = raw_trips(spark, root)
    return t.where(~dates.in_period("2025-01-01", "2026-01-01")).withColumn("pickup_month", dates.pickup_month())


def trips_negative_duration(spark: SparkSession, root: str) -> DataFrame:
    t = raw_trips(spark, root)
    return t.where(F.col(dates.DROPOFF) < F.col(dates.PICKUP)).withColumn("duration_seconds", dates.duration_seconds())


# ---------------------------------------------------------------- maintenance


def parquet_codec_audit(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.codec_audit(spark, f"{root}/trip_records.parquet")


def recompress_trips_snappy(spark: SparkSession, root: str) -> DataFrame:
    """The raw trips rewritten as Snappy Parquet, read back.

    Fails if the schemas differ or any column chunk has another codec.
    """
    ws = new_workspace(spark, "recompress")
    _, columns, codecs = maintenance.recompress(spark, f"{root}/trip_records.parquet", f"{ws}/trip_records")
    differences = columns.where(F.col("status") != "same")
    if not differences.isEmpty():
        raise ValueError(f"the rewritten schema differs: {differences.take(5)}")
    other = codecs.where(F.col("codec") != "SNAPPY")
    if not other.isEmpty():
        raise ValueError(f"column chunks with another codec: {other.take(5)}")
    return spark.read.parquet(f"{ws}/trip_records")


def bronze_partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "bronze-inventory")
    write_dynamic_bronze(spark, root, ws)
    return maintenance.partition_inventory(spark, f"{ws}/trips")


def bronze_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips (two run dates) compacted and published anew, read back."""
    ws = new_workspace(spark, "bronze-compaction")
    write_dynamic_bronze(spark, root, f"{ws}/bronze", overwrite="version")
    maintenance.compact_partitions(spark, f"{ws}/bronze/trips")
    return read_published(spark, f"{ws}/bronze/trips")


# ---------------------------------------------------------------- zone dimension over time


def zone_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    return scd.zone_history(zone_lookup(spark, root), zone_revisions(spark, root)).select(*scd.HISTORY_COLUMNS)


def zone_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Zone lookup published as a table, then all revisions merged into its next version."""
    ws = new_workspace(spark, "zone-upsert")
    with next_version(spark, f"{ws}/zones") as version:
        version.write(zone_lookup(spark, root))
    merged = scd.publish_revisions(spark, f"{ws}/zones", zone_revisions(spark, root))
    return merged.select(*scd.DIMENSION_COLUMNS)


def silver_zone_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Silver trips with the pick-up zone version in effect at pick-up time."""
    s = silver_trips(spark, root).select(*TRIP_COLUMNS, "payment_method")
    versions = scd.zone_history(zone_lookup(spark, root), zone_revisions(spark, root))
    return zone_as_of(s, versions, "PULocationID", "tpep_pickup_datetime")


def gold_zone_supply_gaps(spark: SparkSession, root: str) -> DataFrame:
    return gold.zone_supply_gaps(silver_trips(spark, root))


def gold_rolling_charge_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Typical and extreme charges over the four weeks up to each day, from stored daily summaries."""
    path = f"{new_workspace(spark, 'charge-summaries')}/daily_charges"
    charges = silver_trips(spark, root).withColumn("pickup_date", dates.pickup_date())
    write_table(summaries.daily_summaries(charges, "pickup_date", "total_amount"), path)
    stored = spark.read.parquet(path)
    spans = stored.select(F.date_sub("day", 27).alias("first"), F.col("day").alias("last"))
    found = summaries.span_quantiles(stored, spans, {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return found.select(F.col("last").alias("pickup_date"), F.col("n").alias("trips"), "p50", "p90", "p99")


def zone_name_matches(spark: SparkSession, root: str) -> DataFrame:
    """Zones of the lookup and its revisions whose names are at most two edits apart."""
    named = zone_lookup(spark, root).select(F.col("LocationID").cast("bigint"), "Zone")
    named = named.unionByName(zone_revisions(spark, root).select(F.col("LocationID").cast("bigint"), "Zone"))
    found = names.similar_names(named, key="LocationID", name="Zone")
    return found.withColumnsRenamed({"key_a": "location_a", "key_b": "location_b"})


def silver_clustered_layout(spark: SparkSession, root: str) -> DataFrame:
    """Silver rewritten so that zones and days lie together, and what a lookup of either then reads.

    Fails if the rewritten table doesn't hold Silver's rows.
    """
    ws, silver_rows = new_workspace(spark, "clustered"), silver_trips(spark, root)
    write_table(silver_rows, f"{ws}/trips_cleaned")
    written = spark.read.parquet(f"{ws}/trips_cleaned")
    layout.write_clustered(written, f"{ws}/trips_clustered")
    assert_same_rows(written, spark.read.parquet(f"{ws}/trips_clustered"))
    return layout.lookup_costs(spark, f"{ws}/trips_clustered")


# ---------------------------------------------------------------- zone-flow graph


def zone_flow_pagerank(spark: SparkSession, root: str) -> DataFrame:
    ranks = graph.pagerank(silver_trips(spark, root), "PULocationID", "DOLocationID")
    return ranks.select(F.col("id").cast("int").alias("LocationID"), "rank")


def zone_connected_components(spark: SparkSession, root: str) -> DataFrame:
    cc = graph.connected_components(silver_trips(spark, root), "PULocationID", "DOLocationID")
    return cc.select(
        F.col("id").cast("int").alias("LocationID"), F.col("component").cast("int"), F.col("size").cast("bigint")
    )


# ---------------------------------------------------------------- models and forecasts


def total_amount_model(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "total-amount-model")
    return models.total_amount_report(silver_trips(spark, root), f"{ws}/model")


def trip_duration_model(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "trip-duration-model")
    return models.trip_duration_report(silver_trips(spark, root), f"{ws}/model")


def card_tip_model(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "card-tip-model")
    return models.card_tip_report(silver_trips(spark, root), f"{ws}/model")


def zone_demand_clustering(spark: SparkSession, root: str) -> DataFrame:
    return models.demand_clusters(silver_trips(spark, root))


# The last day of the 2025 service year, after which demand is forecast.
FORECAST_AS_OF = dt.date(2025, 12, 31)


def zone_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.demand_forecast(silver_trips(spark, root), FORECAST_AS_OF)


def fare_anomaly_scoring(spark: SparkSession, root: str) -> DataFrame:
    return models.fare_anomaly_scores(silver_trips(spark, root))

"""Each named query agrees with its SQL statement run in DuckDB over the same tables."""

import pytest

from compare import assert_same, data_dir
from strata.plans import warehouse as W
from strata.plans import warehouse_sql as S

PAIRS = [
    (W.silver_trips_cleaned, S.SILVER_TRIPS_SQL),
    (W.bronze_ingest_trips, S.BRONZE_TRIPS_SQL),
    (W.bronze_dynamic_overwrite, S.BRONZE_TWO_RUN_DATES_SQL),
    (W.silver_latest_dictionary, S.SILVER_TRIPS_SQL),
    (W.silver_ordered_preview, S.SILVER_ORDERED_PREVIEW_SQL),
    (W.silver_all_codes_decoded, S.SILVER_ALL_CODES_DECODED_SQL),
    (W.silver_deduplicated, S.SILVER_DEDUPLICATED_SQL),
    (W.decode_rate_code, S.RATE_CODE_DECODED_SQL),
    (W.decode_vendor, S.VENDOR_DECODED_SQL),
    (W.enrich_dropoff_zone, S.DROPOFF_ZONE_ENRICHED_SQL),
    (W.unknown_payment_breakdown, S.UNKNOWN_PAYMENT_BREAKDOWN_SQL),
    (W.unmatched_zone_trips, S.UNMATCHED_ZONE_TRIPS_SQL),
    (W.zone_name_collisions, S.ZONE_NAME_COLLISIONS_SQL),
    (W.trip_table_shape, S.TRIP_TABLE_SHAPE_SQL),
    (W.trip_schema_report, S.TRIP_SCHEMA_REPORT_SQL),
    (W.trip_schema_compare, S.TRIP_SCHEMA_COMPARE_SQL),
    (W.trip_schema_validation, S.TRIP_SCHEMA_VALIDATION_SQL),
    (W.zone_connected_components, S.ZONE_CONNECTED_COMPONENTS_SQL),
    (W.trip_summary_exact, S.TRIP_SUMMARY_EXACT_SQL),
    (W.trip_quarantine, S.TRIP_QUARANTINE_SQL),
    (W.trip_quality_report, S.TRIP_QUALITY_REPORT_SQL),
    (W.trip_exact_repeats, S.TRIP_EXACT_REPEATS_SQL),
    (W.trips_outside_period, S.TRIPS_OUTSIDE_PERIOD_SQL),
    (W.trips_negative_duration, S.TRIPS_NEGATIVE_DURATION_SQL),
    (W.gold_zone_supply_gaps, S.ZONE_SUPPLY_GAPS_SQL),
    (W.gold_daily_zone_revenue, S.DAILY_ZONE_REVENUE_SQL),
    (W.gold_borough_monthly, S.BOROUGH_MONTHLY_SQL),
    (W.gold_payment_mix, S.PAYMENT_MIX_SQL),
    (W.gold_hourly_demand, S.HOURLY_DEMAND_SQL),
    (W.gold_origin_destination, S.ORIGIN_DESTINATION_SQL),
    (W.gold_tip_rate_by_borough, S.TIP_RATE_BY_BOROUGH_SQL),
    (W.gold_airport_daily, S.AIRPORT_DAILY_SQL),
    (W.gold_vendor_daily, S.VENDOR_DAILY_SQL),
    (W.gold_ratecode_summary, S.RATECODE_SUMMARY_SQL),
    (W.gold_top_zones_per_borough, S.TOP_ZONES_PER_BOROUGH_SQL),
    (W.gold_revenue_rollup, S.REVENUE_ROLLUP_SQL),
    (W.gold_payment_pivot, S.PAYMENT_PIVOT_SQL),
    (W.gold_monthly_revenue_change, S.MONTHLY_REVENUE_CHANGE_SQL),
    (W.gold_cumulative_daily_revenue, S.CUMULATIVE_DAILY_REVENUE_SQL),
    (W.gold_distinct_destinations, S.DISTINCT_DESTINATIONS_SQL),
    (W.gold_duration_percentiles, S.DURATION_PERCENTILES_SQL),
    (W.gold_passenger_distribution, S.PASSENGER_DISTRIBUTION_SQL),
    (W.gold_congestion_fees_daily, S.CONGESTION_FEES_DAILY_SQL),
    (W.gold_weekday_weekend, S.WEEKDAY_WEEKEND_SQL),
    (W.gold_peak_hour_per_zone, S.PEAK_HOUR_PER_ZONE_SQL),
    (W.gold_zone_profitability, S.ZONE_PROFITABILITY_SQL),
    (W.gold_star_schema, S.STAR_SCHEMA_SQL),
    (W.charge_audit_sample, S.CHARGE_AUDIT_SAMPLE_SQL),
    (W.bronze_publish_dictionary, S.DICTIONARY_PUBLISHED_SQL),
    (W.zone_dimension_history, S.ZONE_HISTORY_SQL),
    (W.zone_dimension_upsert, S.ZONE_UPSERT_SQL),
    (W.silver_zone_as_of, S.SILVER_ZONE_AS_OF_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_duckdb_sql(spark, query, sql):
    root = data_dir("sf0.01")
    assert_same(query(spark, root), sql, root)


ODD = [W.silver_trips_cleaned, W.trip_quality_report, W.trip_summary_exact, W.gold_daily_zone_revenue,
       W.gold_duration_percentiles, W.zone_dimension_upsert, W.zone_dimension_history, W.trip_exact_repeats,
       W.unknown_payment_breakdown, W.gold_revenue_rollup]


@pytest.mark.parametrize("query", ODD, ids=[q.__name__ for q in ODD])
def test_odd_tables(spark, query):
    """Nulls, repeated rows and repeated keys behave the same as in SQL."""
    root = data_dir("odd")
    sql = dict((q.__name__, s) for q, s in PAIRS)[query.__name__]
    assert_same(query(spark, root), sql, root)

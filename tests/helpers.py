"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import TRIP_COLUMNS, TRIP_SCHEMA

# A plain valid trip, made up for the tests; cases change single fields of it.
BASE_TRIP = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2025, 3, 4, 8, 30, 0),
    "tpep_dropoff_datetime": dt.datetime(2025, 3, 4, 8, 45, 0),
    "passenger_count": 1,
    "trip_distance": 2.5,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 1,
    "DOLocationID": 2,
    "payment_type": 1,
    "fare_amount": 12.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 18.0,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": 0.0,
}


def trips(spark: SparkSession, *changes: dict) -> DataFrame:
    """One trip row per dict of changes to a plain valid trip."""
    rows = [tuple({**BASE_TRIP, **c}[k] for k in TRIP_COLUMNS) for c in changes]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def zones(spark: SparkSession, rows=None) -> DataFrame:
    """A small zone lookup made up for the tests."""
    rows = rows or [
        (1, "Queens", "NATION_1", "Yellow Zone"),
        (2, "Bronx", "NATION_2", "N/A"),
        (3, "Unknown", "NATION_3", "Boro Zone"),
    ]
    return spark.createDataFrame(rows, "LocationID bigint, Borough string, Zone string, service_zone string")

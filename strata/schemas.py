"""Declared schemas and fixed reference data of the trip warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw metered-trip layout, in stored order.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# The money and count measures that profiles summarise; identifiers and codes are left out.
MEASURES = [
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

ZONE_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]

# Ingestion-date partition columns stamped on Bronze tables.
RUN_DATE_COLUMNS = ["year", "month", "day"]

DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType(), False),
        T.StructField("code", T.IntegerType(), False),
        T.StructField("description", T.StringType(), False),
    ]
)

# The warehouse's code dictionary: (category, code, description) for the three coded trip columns.
CODE_DICTIONARY = [
    ("payment_type", 1, "Credit card"),
    ("payment_type", 2, "Cash"),
    ("payment_type", 3, "No charge"),
    ("payment_type", 4, "Dispute"),
    ("payment_type", 5, "Unknown"),
    ("payment_type", 6, "Voided trip"),
    ("RatecodeID", 1, "Standard rate"),
    ("RatecodeID", 2, "JFK"),
    ("RatecodeID", 3, "Newark"),
    ("RatecodeID", 4, "Nassau or Westchester"),
    ("RatecodeID", 5, "Negotiated fare"),
    ("RatecodeID", 6, "Group ride"),
    ("VendorID", 1, "Creative Mobile Technologies, LLC"),
    ("VendorID", 2, "VeriFone Inc."),
]

# Label given to a null or unlisted code.
UNKNOWN_LABEL = "Unknown"

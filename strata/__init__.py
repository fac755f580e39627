"""strata: a layered (Bronze / Silver / Gold) trip warehouse built on Spark DataFrames.

Raw metered trips and the zone dimension are landed unchanged in Bronze, cleaned,
enriched and decoded into Silver, and aggregated into Gold marts. Every step is a
DataFrame transformation, so Catalyst plans the joins, pushes the filters down to
the Parquet scans and keeps the work on the executors.
"""

__version__ = "0.1.0"

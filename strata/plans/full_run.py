"""The whole warehouse in one run: Bronze, Silver and daily revenue, reconciled."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import bronze, gold, silver


def build_warehouse(
    spark: SparkSession, trips_source: str, zones_csv: str, root: str, run_date: dt.date | str | None = None
) -> DataFrame:
    """Write all layers under ``root``, each from the one before; one row per table written.

    ``rows`` are counted in the written table, ``trips`` are the trips it stands for and
    ``revenue`` is their charged total. Raises when the layers disagree on trips or
    revenue. A rerun replaces every table.
    """
    landed = bronze.bronze_run(spark, trips_source, zones_csv, f"{root}/bronze", run_date)
    bronze_rows = {r["table"]: r["rows"] for r in landed.collect()}
    silver.silver_with_quarantine(spark, f"{root}/bronze", f"{root}/silver")
    cleaned = f"{root}/silver/trips_cleaned"
    gold.gold_run(spark, cleaned, f"{root}/gold", ["daily_zone_revenue"])

    kept = _totals(silver.read_silver(spark, cleaned), F.count(F.lit(1)), "total_amount")
    rejected = spark.read.parquet(f"{root}/silver/trips_quarantine").count()
    # A mart without rows has no files to take a schema from.
    mart = spark.read.schema("trips bigint, revenue double").parquet(f"{root}/gold/daily_zone_revenue")
    daily = _totals(mart, F.coalesce(F.sum("trips"), F.lit(0)), "revenue")
    check_layers(bronze_rows["trips"], rejected, kept[1:], daily[1:])
    tables = [
        ("bronze", "trips", bronze_rows["trips"], bronze_rows["trips"], None),
        ("bronze", "zones", bronze_rows["zones"], None, None),
        ("bronze", "data_dictionary", bronze_rows["data_dictionary"], None, None),
        ("silver", "trips_cleaned", *kept),
        ("silver", "trips_quarantine", rejected, rejected, None),
        ("gold", "daily_zone_revenue", *daily),
    ]
    return spark.createDataFrame(tables, "layer string, table string, rows bigint, trips bigint, revenue double")


def _totals(table: DataFrame, trips: F.Column, revenue: str) -> tuple[int, int, float]:
    return tuple(table.agg(F.count(F.lit(1)), trips, F.coalesce(F.sum(revenue), F.lit(0.0))).first())


def check_layers(landed: int, rejected: int, kept: tuple[int, float], daily: tuple[int, float]) -> None:
    """Raise unless Silver and its quarantine hold all landed trips, and Gold all of Silver's
    trips and revenue. ``kept`` and ``daily`` are (trips, revenue)."""
    if kept[0] + rejected != landed:
        raise ValueError(f"{landed} trips landed, but {kept[0]} were kept and {rejected} rejected")
    same_revenue = math.isclose(kept[1], daily[1], rel_tol=1e-9, abs_tol=1e-6) or math.isnan(kept[1]) and math.isnan(daily[1])
    if kept[0] != daily[0] or not same_revenue:
        raise ValueError(f"Silver holds (trips, revenue) {kept}, but Gold {daily}")

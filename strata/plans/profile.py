"""Exploratory profile of the raw trips: shape, schema, a preview and a numeric summary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.operators import profiling
from strata.schemas import MEASURES


@dataclass
class TripProfile:
    shape: DataFrame
    schema: DataFrame
    preview: DataFrame
    summary: DataFrame


def profile_trips(
    spark: SparkSession,
    trips: DataFrame,
    *,
    measures: list[str] = MEASURES,
    preview_rows: int = 5,
    exact: bool = False,
    accuracy: int = 20_000,
) -> TripProfile:
    """Row and column counts, the schema as rows, ``preview_rows`` raw rows and seven
    statistics per measure (approximate quartiles unless ``exact``)."""
    summary = (
        profiling.exact_summary(trips, measures) if exact else profiling.approx_summary(trips, measures, accuracy)
    )
    return TripProfile(
        shape=profiling.table_shape(trips),
        schema=profiling.schema_report(spark, trips),
        preview=trips.limit(preview_rows),
        summary=summary,
    )

"""The zone dimension over time: merging revisions and keeping every version.

A zone's revisions are ordered by ``revised_at`` and then by ``revision_id``
(larger is later); each replaces the whole row, nulls included. All windows are
partitioned by zone, so a group holds one zone's versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sinks.versions import next_version, read_published

VERSION_COLUMNS = ["LocationID", "revision_id", "Borough", "Zone", "service_zone", "valid_from"]
HISTORY_COLUMNS = ["LocationID", "revision_id", "Borough", "Zone", "service_zone", "valid_from", "valid_to", "is_current"]
DIMENSION_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone", "revision_id"]


def _first_versions(zones: DataFrame) -> DataFrame:
    cols = zones.columns
    revision = F.col("revision_id").cast("bigint") if "revision_id" in cols else F.lit(None).cast("bigint")
    since = F.col("revised_at").cast("timestamp_ntz") if "revised_at" in cols else F.lit(None).cast("timestamp_ntz")
    return zones.select(
        F.col("LocationID").cast("bigint").alias("LocationID"),
        revision.alias("revision_id"),
        "Borough",
        "Zone",
        "service_zone",
        since.alias("valid_from"),
    )


def _revision_versions(revisions: DataFrame) -> DataFrame:
    return revisions.select(
        F.col("LocationID").cast("bigint").alias("LocationID"),
        F.col("revision_id").cast("bigint").alias("revision_id"),
        "Borough",
        "Zone",
        "service_zone",
        F.col("revised_at").cast("timestamp_ntz").alias("valid_from"),
    )


def _version_order() -> list:
    return [F.col("valid_from").asc_nulls_first(), F.col("revision_id").asc_nulls_first()]


def zone_history(zones: DataFrame, revisions: DataFrame) -> DataFrame:
    """Type-2 history: every version of every zone with its validity interval.

    First versions come from ``zones`` (valid from the start of time, null
    revision_id); each revision, repeated edits included, opens a new version.
    valid_to is the next version's start (null for the latest); is_current marks
    the latest version of each zone.
    """
    versions = _first_versions(zones).unionByName(_revision_versions(revisions))
    w = Window.partitionBy("LocationID").orderBy(*_version_order())
    nxt = F.lead("valid_from").over(w)
    is_last = F.lead(F.lit(1)).over(w).isNull()
    return versions.select(*VERSION_COLUMNS, nxt.alias("valid_to"), is_last.alias("is_current"))


def merge_revisions(current: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert: edited zones take their latest revision, new zones are inserted, the rest stay.

    ``current`` may be the original lookup or an earlier merge result (which keeps
    ``revision_id`` and ``revised_at`` of the version it holds), so applying the
    same revisions again, or in any split into batches, gives the same table.
    """
    candidates = _first_versions(current).unionByName(_revision_versions(revisions))
    w = Window.partitionBy("LocationID").orderBy(*[c.desc_nulls_last() for c in [F.col("valid_from"), F.col("revision_id")]])
    latest = candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return latest.select(*DIMENSION_COLUMNS, F.col("valid_from").alias("revised_at"))


def publish_revisions(spark: SparkSession, table: str, revisions: DataFrame) -> DataFrame:
    """Merge ``revisions`` into the zone table published at ``table``, as its next version.

    The version before stays whole, so a merge that stops midway loses nothing. Returns the
    new table.
    """
    with next_version(spark, table) as version:
        version.write(merge_revisions(version.read(), revisions))
    return read_published(spark, table)

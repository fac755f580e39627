"""Dimension enrichment, code decoding and as-of lookups.

Lookup sides are small and checked for size before they are broadcast, so the
fact table is never shuffled for these joins and a hot key costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from strata.operators.as_of import as_of_join
from strata.schemas import UNKNOWN_LABEL

ZONE_ATTRIBUTES = ["Borough", "Zone", "service_zone"]


def enrich_zone(
    facts: DataFrame,
    zones: DataFrame,
    key: str,
    *,
    prefix: str = "",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    zone_rows: int | None = None,
) -> DataFrame:
    """Left-join zone attributes onto ``facts`` where ``facts[key] = zones.LocationID``.

    Adds ``{prefix}Borough``, ``{prefix}Zone`` and ``{prefix}service_zone``; all three
    are null for a null or unmatched key. Texts such as ``N/A`` stay text. Every fact
    row is kept (once, given unique zone keys). ``zone_rows`` is an already proven
    bound on the zone table's size (it skips the count).
    """
    dim = zones.select(
        F.col("LocationID").cast("bigint").alias("_zone_key"),
        *[F.col(a).alias(prefix + a) for a in ZONE_ATTRIBUTES],
    )
    joined = facts.join(
        bounded_broadcast(dim, max_broadcast_rows, known_rows=zone_rows),
        facts[key].cast("bigint") == F.col("_zone_key"),
        "left",
    )
    return joined.drop("_zone_key")


def decode_code(
    facts: DataFrame,
    dictionary: DataFrame,
    category: str,
    code_col: str,
    label_col: str,
    *,
    default: str = UNKNOWN_LABEL,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    dictionary_rows: int | None = None,
) -> DataFrame:
    """Add ``label_col``: the dictionary description of ``code_col`` in ``category``.

    A null or unlisted code gets ``default``, so the label is never null; the code
    column is kept so those cases stay distinguishable. ``dictionary_rows`` is a
    bound on the dictionary's size known by construction (it skips the count).
    """
    labels = dictionary.where(F.col("category") == F.lit(category)).select(
        F.col("code").cast("bigint").alias("_code"), F.col("description").alias("_label")
    )
    joined = facts.join(
        bounded_broadcast(labels, max_broadcast_rows, known_rows=dictionary_rows),
        facts[code_col].cast("bigint") == F.col("_code"),
        "left",
    )
    return joined.withColumn(label_col, F.coalesce(F.col("_label"), F.lit(default))).drop("_code", "_label")


def latest_partition(df: DataFrame, keys: list[str] = ("year", "month", "day")) -> DataFrame:
    """Keep only the rows of the latest (year, month, day) partition of a small table."""
    keys = list(keys)
    newest = df.select(F.max(F.struct(*keys)).alias("_k")).select(*[F.col("_k." + k).alias("_" + k) for k in keys])
    cond = [F.col(k) == F.col("_" + k) for k in keys]
    out = df.join(F.broadcast(newest), cond, "left_semi")
    return out


def zone_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    ts: str,
    *,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Attach the zone version in effect at ``facts[ts]``.

    ``versions`` holds LocationID, Borough, Zone, service_zone, revision_id,
    valid_from and valid_to (null bounds are open). A version matches when
    valid_from <= ts < valid_to. A version table of at most ``max_broadcast_rows`` rows is
    broadcast and the range test runs as a filter on the hash join; a larger one is merged
    with the facts in time order (:func:`strata.operators.as_of.as_of_join`).
    """
    if versions.limit(max_broadcast_rows + 1).count() > max_broadcast_rows:
        return as_of_join(
            facts, versions, key=key, at=ts, version_key="LocationID", since="valid_from",
            take=[*ZONE_ATTRIBUTES, "revision_id"], ties=["revision_id"],
        )
    dim = versions.select(
        F.col("LocationID").cast("bigint").alias("_zone_key"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        *[F.col(a).alias("_v_" + a) for a in ZONE_ATTRIBUTES],
        F.col("revision_id").alias("_v_revision_id"),
    )
    t = F.col(ts)
    cond = (
        (facts[key].cast("bigint") == F.col("_zone_key"))
        & (F.col("_from").isNull() | (F.col("_from") <= t))
        & (F.col("_to").isNull() | (t < F.col("_to")))
    )
    joined = facts.join(F.broadcast(dim), cond, "left")
    renamed = {f"_v_{a}": a for a in ZONE_ATTRIBUTES + ["revision_id"]}
    return joined.drop("_zone_key", "_from", "_to").withColumnsRenamed(renamed)


"""Connected components of a link table, by spreading the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Every pass takes the smallest label among a node's neighbours and then that
    label's own label, which halves the remaining distance, so a few passes do even
    for long chains. Each pass starts from a written table.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        seen = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(seen, labels["node"] == seen["a"]).select(
            "node", "component", F.least("component", "near").alias("next")
        )
        hop = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = stored(
            lower.join(hop, "next").select("node", F.col("component").alias("before"), F.col("further").alias("component")),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("before <> component").isEmpty():
            return labels

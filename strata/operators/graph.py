"""Zone-flow graph analytics: PageRank and connected components.

The graph's vertices are zones and its edges zone pairs, so both are bounded by
the zone dimension, not by the number of trips: trips are reduced to weighted
edges by one map-side-combined aggregate. The iterations then run as DataFrame
joins and aggregates over those small tables; a block of iterations is chained
lazily and materialised with ``checkpoint()`` into the shared checkpoint folder,
which cuts the lineage and survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

# Vertex tables up to this size are broadcast to every task in the iterations.
MAX_BROADCAST_VERTICES = 5_000_000


def flows(df: DataFrame, src: str, dst: str) -> DataFrame:
    """(src, dst, weight): the rows of each ordered pair, null ends included.

    Materialised, so that edges and vertices both come from one scan of ``df``.
    """
    pairs = df.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
    return pairs.agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint(eager=True)


def edges_of(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def vertices_of(pairs: DataFrame) -> DataFrame:
    ends = pairs.select(F.col("src").alias("id")).union(pairs.select(F.col("dst").alias("id")))
    return ends.where(F.col("id").isNotNull()).distinct()


def _maybe_broadcast(df: DataFrame, n: int) -> DataFrame:
    return F.broadcast(df) if n <= MAX_BROADCAST_VERTICES else df


def pagerank(
    df: DataFrame,
    src: str,
    dst: str,
    *,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 500,
    block: int = 3,
) -> DataFrame:
    """PageRank over the weighted graph of (src, dst) rows, as (id, rank).

    rank(v) = (1-d)/N + d * (sum over in-edges u->v of rank(u) w(u,v)/out(u)
    + mass of vertices without out-edges / N). Ranks sum to 1. Iterates until
    the largest relative change over a block of ``block`` steps is below ``tol``.
    Short blocks keep each chained plan small, which is cheaper to plan than the
    checkpoint it saves.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = flows(df, src, dst)
    edges = edges_of(pairs)
    out_w = Window.partitionBy("src")
    transitions = edges.select("src", "dst", (F.col("weight") / F.sum("weight").over(out_w)).alias("p"))
    transitions = transitions.checkpoint(eager=True)
    nodes = vertices_of(pairs).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    d = float(damping)
    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank"))
    everything = Window.partitionBy()
    for _ in range(0, max_iter, block):
        before = ranks
        for _ in range(block):
            # Each step reads the previous ranks once, so a chained block stays linear.
            r = _maybe_broadcast(ranks.select(F.col("id").alias("src"), "rank"), n)
            contrib = transitions.join(r, "src").groupBy(F.col("dst").alias("id")).agg(
                F.sum(F.col("p") * F.col("rank")).alias("c")
            )
            c = F.coalesce(F.col("c"), F.lit(0.0))
            dangling = F.lit(1.0) - F.sum(c).over(everything)
            new_rank = F.lit((1.0 - d) / n) + F.lit(d) * c + F.lit(d) * dangling / F.lit(float(n))
            ranks = nodes.join(contrib, "id", "left").select("id", new_rank.alias("rank"))
        ranks = ranks.checkpoint(eager=True)
        change = (
            ranks.join(before.withColumnRenamed("rank", "prev"), "id")
            .agg(F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank")))
            .first()[0]
        )
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} steps")
    return ranks.select("id", "rank")


def connected_components(df: DataFrame, src: str, dst: str, *, block: int = 4, max_iter: int = 10_000) -> DataFrame:
    """Undirected components of the (src, dst) graph as (id, component, size).

    component is the smallest vertex id of the component. Labels spread by
    minimum over neighbours until no label changes.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = flows(df, src, dst)
    edges = edges_of(pairs).select("src", "dst")
    undirected = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    undirected = undirected.checkpoint(eager=True)
    nodes = vertices_of(pairs).checkpoint(eager=True)
    n = nodes.count()
    # Self-loops let one aggregate take the minimum over a vertex and its neighbours,
    # so each step reads the previous labels once.
    with_self = undirected.union(nodes.select(F.col("id").alias("src"), F.col("id").alias("dst")))
    with_self = with_self.checkpoint(eager=True)
    labels = nodes.select("id", F.col("id").alias("component"))
    done = 0
    while done < max_iter:
        previous = labels
        for _ in range(block):
            sent = with_self.join(
                _maybe_broadcast(labels.select(F.col("id").alias("src"), F.col("component").alias("c")), n), "src"
            )
            labels = sent.groupBy(F.col("dst").alias("id")).agg(F.min("c").alias("component"))
        labels = labels.checkpoint(eager=True)
        done += block
        moved = labels.join(previous.withColumnRenamed("component", "before"), "id").where(
            F.col("component") != F.col("before")
        )
        if moved.limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_iter} steps")
    size = F.count(F.lit(1)).over(Window.partitionBy("component"))
    return labels.select("id", "component", size.alias("size"))

"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are shipped to every executor instead of shuffled.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, *, known_rows: int | None = None
) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a large
    side, which is then left to a shuffle join chosen by the planner.
    ``known_rows`` is an upper bound the caller holds by construction (such as
    a literal table built from a fixed list); it replaces the count.
    """
    if max_rows <= 0:
        return df
    n = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def row_bounds(max_rows: int = DEFAULT_BROADCAST_ROWS, **frames: DataFrame) -> dict[str, int]:
    """Row counts of several small frames, each capped at ``max_rows + 1``, in one job.

    A count above ``max_rows`` means "too big to broadcast"; the caps keep the
    job cheap whatever the sizes.
    """
    parts = [df.limit(max_rows + 1).select(F.lit(name).alias("_frame")) for name, df in frames.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = {r["_frame"]: r["count"] for r in union.groupBy("_frame").count().collect()}
    return {name: int(counts.get(name, 0)) for name in frames}


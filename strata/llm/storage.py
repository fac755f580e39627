"""Intermediate tables of multi-pass jobs, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import new_workspace


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the session's shared folder and read it back.

    Later passes start from the written files, so a lost executor costs a reread
    and never a recomputation of what came before.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with one row of those that share ``key``: the smallest, by its other columns in order.

    Keys are counted first, so whole rows are only shuffled where a key does repeat.
    """
    if rows.groupBy(key).count().where("count > 1").isEmpty():
        return rows
    others = F.struct(*[c for c in rows.columns if c != key])
    return rows.groupBy(key).agg(F.min(others).alias("_row")).select(key, "_row.*").select(*rows.columns)

"""Columns that determine another one, fully or but for a few rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.reuse import persisted

DEPENDENCY_TYPE = (
    "target string, determinant_1 string, determinant_2 string, groups bigint, removed bigint, error double"
)
_BASE = 1000


def _code(*places: int) -> int:
    a, b, c = places
    return (a * _BASE + b) * _BASE + c


def _measured(combined: DataFrame, wanted: Sequence[tuple[int, int, int]]) -> dict[tuple[int, int, int], tuple[int, int]]:
    """(groups, rows to leave out) for each wanted (target, determinant, determinant).

    Rows are counted once per set of three columns, whichever of them is the target; only
    these counts are then grouped by the determinant. Both steps combine before they shuffle.
    """
    if not wanted:
        return {}
    sets = sorted({_code(*sorted(w)) for w in wanted})
    code = F.col("columns")
    places = [F.floor(code / _BASE**2), F.floor(code / _BASE) % _BASE, code % _BASE]
    counts = (
        combined.select("values", "n", F.explode(F.lit(sets)).alias("columns"))
        .select("n", *(p.cast("int").alias(f"p{i}") for i, p in enumerate(places)), "values")
        .select("n", "p0", "p1", "p2", *(F.get("values", F.col(f"p{i}")).alias(f"v{i}") for i in range(3)))
        .groupBy("p0", "p1", "p2", "v0", "v1", "v2")
        .agg(F.sum("n").alias("n"))
    )

    def as_target(t: int, a: int, b: int) -> F.Column:
        return F.struct(
            ((F.col(f"p{t}") * _BASE + F.col(f"p{a}")) * _BASE + F.col(f"p{b}")).alias("dependency"),
            F.col(f"v{a}").alias("a"), F.col(f"v{b}").alias("b"),
        )

    found = (
        counts.select("n", F.inline(F.array(as_target(0, 1, 2), as_target(1, 0, 2), as_target(2, 0, 1))))
        .where(F.col("dependency").isin([_code(*w) for w in wanted]))
        .groupBy("dependency", "a", "b")
        .agg((F.sum("n") - F.max("n")).alias("removed"))
        .groupBy("dependency")
        .agg(F.count(F.lit(1)).alias("groups"), F.sum("removed").alias("removed"))
    )
    # One row per dependency: their number depends on the columns alone.
    by_code = {r["dependency"]: (r["groups"], r["removed"]) for r in found.collect()}
    return {w: by_code[_code(*w)] for w in wanted if _code(*w) in by_code}


def column_dependencies(rows: DataFrame, columns: Sequence[str], *, one_in: int = 1000) -> DataFrame:
    """The smallest sets of one or two ``columns`` that determine another one of them.

    A set determines a target if leaving out at most one row in ``one_in`` makes rows that are
    equal in the set equal in the target. Sets of which a part, even the empty one, does so
    already are left out, and are never counted. Null equals null, NaN equals NaN and 0.0
    equals -0.0. ``groups`` is the number of distinct values of the set, ``removed`` the rows
    to leave out and ``error`` their share of all rows. A table without rows has no dependencies.

    Rows equal in all columns are merged first. Values are compared by 64-bit hashes, each
    column on its own, so even a million distinct values clash with a chance below 1e-7.
    """
    names = sorted(columns)
    none = len(names)  # place of a column that is always the same: "no determinant"
    values = F.array(*(F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(f"`{c}`")).otherwise(F.lit(0)) for c in names), F.lit(0))
    merged = rows.select(values.alias("values")).groupBy("values").agg(F.count(F.lit(1)).alias("n"))
    with persisted(merged) as combined:
        total = combined.agg(F.sum("n")).first()[0] or 0

        def holding(wanted: Sequence[tuple[int, int, int]]) -> dict:
            return {w: m for w, m in _measured(combined, wanted).items() if m[1] * one_in <= total}

        targets = range(len(names))
        constant = {t for t, _, _ in holding([(t, none, none) for t in targets])}
        single = holding([(t, a, none) for t in targets if t not in constant for a in targets if a != t])
        pairs = holding(
            [
                (t, a, b)
                for t in targets
                if t not in constant
                for a, b in combinations([a for a in targets if a != t and (t, a, none) not in single], 2)
            ]
        )
    found = [
        (names[t], names[a], None if b == none else names[b], groups, removed, removed / total)
        for (t, a, b), (groups, removed) in (single | pairs).items()
    ]
    return rows.sparkSession.createDataFrame(found, DEPENDENCY_TYPE)

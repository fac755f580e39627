"""Exact and approximate quantiles per group.

Exact quantile q of n values is the smallest value v with at least q*n values <= v
(no interpolation). NaN is a value: it sorts above every number.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.prefix import running_total


def _ratio(q: float) -> tuple[int, int]:
    f = Fraction(str(q)).limit_denominator(1_000_000)
    return f.numerator, f.denominator


def exact_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    quantiles: dict[str, float],
    *,
    with_stats: bool = False,
) -> DataFrame:
    """Exact quantiles of ``value_col`` per group, one row per group.

    Rows are first collapsed to (group, value, multiplicity) with a map-side
    partial aggregation, so a hot group or a heavily repeated value costs one row
    per map task in the shuffle. A distributed running count over the distinct
    values (:func:`strata.functions.prefix.running_total`, which splits a large
    group over many tasks) then finds the first value whose cumulative count
    reaches q*n; the
    comparison is done in integers (cum * den >= n * num) so no rounding can move a
    rank. Null values are ignored; groups with only nulls give null quantiles.

    ``with_stats`` adds ``n``, ``mean``, ``min`` and ``max`` of the non-null values
    from the same table, so a summary needs a single pass over the input.
    """
    v = F.col(value_col)
    counts = (
        df.where(v.isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ranked = running_total(counts, group_cols, value_col, "_n")
    aggs = []
    for name, q in quantiles.items():
        num, den = _ratio(q)
        reached = F.col("_cum") * F.lit(den) >= F.col("_total") * F.lit(num)
        aggs.append(F.min(F.when(reached, F.col(value_col))).alias(name))
    if with_stats:
        v, n = F.col(value_col), F.col("_n")
        aggs += [
            F.sum(n).alias("n"),
            (F.sum(v * n) / F.sum(n)).alias("mean"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
        ]
    return ranked.groupBy(*group_cols).agg(*aggs)


def nan_safe_percentile_approx(col: str, quantiles: list[float], accuracy: int) -> list[Column]:
    """Approximate quantiles that rank NaN above every number.

    Spark's sketch skips NaN, so NaN is sketched as +Infinity (the same place in
    the order) and mapped back to NaN when the group holds NaN but no real
    +Infinity. Returns one column per quantile.
    """
    c = F.col(col)
    is_nan = F.isnan(c)
    sketched = F.when(is_nan, F.lit(float("inf"))).otherwise(c)
    approx = F.percentile_approx(sketched, quantiles, accuracy)
    has_nan = F.max(is_nan.cast("int")) > 0
    has_inf = F.max((c == F.lit(float("inf"))).cast("int")) > 0
    out = []
    for i in range(len(quantiles)):
        value = approx[i]
        out.append(
            F.when(has_nan & ~has_inf & (value == F.lit(float("inf"))), F.lit(float("nan"))).otherwise(value)
        )
    return out

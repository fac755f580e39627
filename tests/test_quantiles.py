import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.quantiles import exact_quantiles, nan_safe_percentile_approx
from strata.operators.profiling import approx_summary, exact_summary

VALUES = st.one_of(st.none(), st.floats(allow_infinity=False, width=32), st.sampled_from([1.0, 2.0, float("nan")]))


def _brute(values, q):
    """Smallest value v with at least q*n values <= v; NaN above every number."""
    present = [v for v in values if v is not None]
    if not present:
        return None
    frac = Fraction(str(q))

    def key(v):
        return (math.isnan(v), 0.0 if math.isnan(v) else v)

    n = len(present)
    for v in sorted(present, key=key):
        at_most = sum(1 for x in present if key(x) <= key(v))
        if at_most * frac.denominator >= n * frac.numerator:
            return v
    return None


def _same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), VALUES), min_size=1, max_size=40))
def test_exact_quantiles_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"p25": 0.25, "p50": 0.5, "p90": 0.9}).collect()}
    groups = {g for g, _ in rows}
    for g in groups:
        vals = [v for gg, v in rows if gg == g]
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p90", 0.9)):
            want = _brute(vals, q)
            have = got[g][name] if g in got else None
            assert _same(have, want), (g, name, have, want, vals)


def test_summary_statistics(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, None), (None, None)], "x double, y double")
    rows = {r["measure"]: r for r in exact_summary(df, ["x", "y"]).collect()}
    x = rows["x"]
    assert (x["count"], x["mean"], x["min"], x["p25"], x["p50"], x["p75"], x["max"]) == (4, 2.5, 1.0, 1.0, 2.0, 3.0, 4.0)
    y = rows["y"]
    assert y["count"] == 0 and y["mean"] is None and y["p50"] is None and y["max"] is None
    a = {r["measure"]: r for r in approx_summary(df, ["x", "y"]).collect()}
    assert (a["x"]["p25"], a["x"]["p50"], a["x"]["p75"]) == (1.0, 2.0, 3.0)
    assert a["y"]["count"] == 0 and a["y"]["p50"] is None


def test_nan_ranks_last_in_sketch(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),), (float("nan"),)], "v double")
    p50, p90 = nan_safe_percentile_approx("v", [0.5, 0.9], 10_000)
    row = df.agg(p50.alias("p50"), p90.alias("p90")).first()
    assert row["p50"] == 2.0 and math.isnan(row["p90"])
    ex = {r["measure"]: r for r in exact_summary(df, ["v"]).collect()}["v"]
    assert ex["p50"] == 2.0 and math.isnan(ex["p75"]) and math.isnan(ex["mean"]) and math.isnan(ex["max"])


def test_approx_rank_error_on_real_table(spark, sf001):
    from strata.plans.warehouse import raw_trips
    from strata.schemas import MEASURES

    t = raw_trips(spark, sf001)
    approx = {r["measure"]: r for r in approx_summary(t, MEASURES).collect()}
    for m in ["fare_amount", "trip_distance", "total_amount"]:
        col = F.col(m)
        n = t.where(col.isNotNull()).count()
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            v = approx[m][name]
            below = t.where(col.isNotNull() & (col <= v)).count()
            assert abs(below - q * n) <= 0.0001 * n + t.where(col == v).count(), (m, name)


def test_running_total_splits_groups_over_partitions(spark):
    from strata.functions.prefix import running_total

    rows = [("a", float(i), 1) for i in range(50)] + [(None, float(i), 2) for i in range(30)] + [("b", 1.0, 5)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    for parts in (1, 7):
        out = running_total(df, ["g"], "v", "w", partitions=parts).collect()
        got = {(r["g"], r["v"]): (r["_cum"], r["_total"]) for r in out}
        assert got[("a", 0.0)] == (1, 50) and got[("a", 49.0)] == (50, 50) and got[("a", 20.0)] == (21, 50)
        assert got[(None, 29.0)] == (60, 60) and got[(None, 0.0)] == (2, 60)
        assert got[("b", 1.0)] == (5, 5)
        assert len(got) == 81

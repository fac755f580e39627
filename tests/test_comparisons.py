"""Table comparison, as-of joins and daily summaries against brute force, over rows made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import trips
from strata.operators import summaries, table_diff
from strata.operators.as_of import as_of_join
from strata.operators.lookups import zone_as_of
from strata.operators.quality import distinct_rows, exact_repeats


def key_of(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("buckets", [1, 7, table_diff.BUCKETS])
def test_differing_rows_match_a_multiset_difference(spark, buckets):
    rng = random.Random(buckets)
    values = [None, 0.0, -0.0, float("nan"), 1.5, -1.5]
    old = [(rng.choice([None, 1, 2]), rng.choice(values), rng.choice([None, "", "a"])) for _ in range(400)]
    new = old[20:] + [(None, None, None)] * 3 + [(1, 2.5, "only new")]
    make = lambda rows: spark.createDataFrame(rows, "n int, x double, t string").repartition(5)
    a, b = Counter(map(key_of, old)), Counter(map(key_of, new))
    want = {(k, a[k], b[k]) for k in a | b if a[k] != b[k]}
    got = table_diff.differing_rows(make(old), make(new).select("t", "x", "n"), buckets=buckets).collect()
    assert {(key_of(r[:3]), r["old_copies"], r["new_copies"]) for r in got} == want and len(got) == len(want)
    assert table_diff.differing_rows(make(old), make(old[::-1]), buckets=buckets).count() == 0
    table_diff.assert_same_rows(make(old), make(old[::-1]))
    with pytest.raises(table_diff.RowsDiffer):
        table_diff.assert_same_rows(make(old), make(old + old[:1]))
    with pytest.raises(ValueError):
        table_diff.differing_rows(make(old), make(old).withColumn("n", F.lit("1")))


def test_only_rows_of_differing_buckets_are_compared(spark):
    old = spark.range(1000)
    assert table_diff.differing_buckets(old, old.union(spark.range(1)), buckets=50).count() == 1


def test_as_of_join_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(1)
    start = dt.datetime(2025, 3, 1)

    def moment():
        return start + dt.timedelta(hours=rng.randrange(24 * 20))

    facts = [(rng.choice([1, 1, 1, 1, 2, 3, None]), rng.choice([None] + [moment()] * 20), i) for i in range(500)]
    versions = [(rng.choice([1, 2, None]), rng.choice([None] + [moment()] * 9), i, f"v{i}") for i in range(60)] + [(1, start, 90, None)]
    f = spark.createDataFrame(facts, "zone int, at timestamp_ntz, v bigint").repartition(4)
    v = spark.createDataFrame(versions, "id bigint, since timestamp_ntz, edit int, name string")
    want = {}
    for zone, at, i in facts:
        known = [(s or dt.datetime.min, e, n) for k, s, e, n in versions if k == zone and at and (s is None or s <= at)]
        best = max(known, key=lambda r: r[:2]) if zone and known else (None, None, None)
        want[i] = (best[1], best[2])
    for unit in ("hour", "day", "month"):
        got = as_of_join(f, v, key="zone", at="at", version_key="id", since="since", take=["edit", "name"], ties=["edit"], slice_unit=unit)
        assert got.columns == ["zone", "at", "v", "edit", "name"]
        assert {r["v"]: (r["edit"], r["name"]) for r in got.collect()} == want


def test_zone_versions_too_many_to_broadcast_give_the_same_result(spark):
    t = [{"PULocationID": z, "tpep_pickup_datetime": dt.datetime(2025, m, 4, 8)} for z in (1, 2, None) for m in (1, 3, 5)]
    day = dt.datetime(2025, 3, 1)
    history = [(1, "Queens", "a", "x", None, None, day), (1, "Queens", "b", "x", 7, day, day), (1, "Queens", "c", "x", 9, day, None)]
    columns = "LocationID bigint, Borough string, Zone string, service_zone string, revision_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
    found = [
        sorted(map(str, zone_as_of(trips(spark, *t), spark.createDataFrame(history, columns), "PULocationID", "tpep_pickup_datetime", max_broadcast_rows=n).collect()))
        for n in (1000, 1)
    ]
    assert found[0] == found[1] and sum("Zone='c'" in r for r in found[0]) == 2


def test_span_quantiles_stay_within_their_rank_error(spark):
    rng = random.Random(4)
    first = dt.date(2025, 2, 26)
    rows = [(first + dt.timedelta(days=d), rng.choice([rng.lognormvariate(3, 1), 12.5])) for d in range(40) if d not in (5, 6) for _ in range(700)]
    rows += [(first, float("nan"))] * 2000 + [(first + dt.timedelta(days=60), float("nan")), (first, None), (None, 3.0)]
    stored = summaries.daily_summaries(
        spark.createDataFrame(rows, "day date, x double"), "day", "x"
    )
    spans = [(first + dt.timedelta(days=a), first + dt.timedelta(days=b)) for a, b in ((0, 0), (0, 27), (1, 28), (5, 6), (3, 39), (60, 60))]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {(r["first"], r["last"]): r for r in summaries.span_quantiles(stored, spark.createDataFrame(spans, "first date, last date"), quantiles).collect()}
    assert len(got) == 5  # the span of two days without rows has none
    for (a, b), r in got.items():
        values = sorted((x for d, x in rows if d and x is not None and a <= d <= b), key=lambda x: (math.isnan(x), x))
        assert r["n"] == len(values)
        for name, q in quantiles.items():
            places = [i + 1 for i, x in enumerate(values) if x == r[name] or math.isnan(x) and math.isnan(r[name])]
            exact = max(1, math.ceil(q * len(values)))
            assert places and places[0] - 0.01 * len(values) <= exact <= places[-1] + 0.01 * len(values)


def test_repeats_are_found_by_shuffling_hashes(spark):
    df = spark.createDataFrame(
        [(1, 0.0), (1, -0.0), (2, float("nan")), (2, float("nan")), (2, None), (None, None), (None, None), (None, None), (3, 1.0)],
        "a int, b double",
    )
    repeats = exact_repeats(df)
    assert sorted((r["a"] or 0, r["copies"]) for r in repeats.collect()) == [(0, 3), (1, 2), (2, 2)]
    assert sorted((r["a"] or 0, str(r["b"] and abs(r["b"]))) for r in distinct_rows(df).collect()) == sorted(
        (r["a"] or 0, str(r["b"] and abs(r["b"]))) for r in df.distinct().collect()
    )
    # Rows that can't have copies pass a broadcast join, and only the others are grouped.
    assert "SortMergeJoin" not in repeats._jdf.queryExecution().toString() and "BroadcastHashJoin" in repeats._jdf.queryExecution().toString()

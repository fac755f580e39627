"""Column dependencies, amount samples, the star schema and open refunds on small tables made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from helpers import trips, zones
from strata.operators.dependencies import column_dependencies
from strata.operators.sampling import amount_sample
from strata.plans.silver import build_silver
from strata.plans.star_schema import UNLISTED, publish_star_schema
from strata.sinks.versions import latest_version, read_published
from strata.sources.files import code_dictionary
from strata.streaming.jobs import integer_run_date
from strata.streaming.refunds import track_open_refunds


def dependencies_by_hand(rows, names, one_in):
    def left_out(target, columns):
        groups = defaultdict(Counter)
        for r in rows:
            groups[tuple(r[c] for c in columns)][r[target]] += 1
        return len(groups), sum(sum(g.values()) - max(g.values()) for g in groups.values())

    found = set()
    for target in names:
        others, holding = sorted(set(names) - {target}), []
        for size in range(3):
            for columns in combinations(others, size):
                if any(set(h) <= set(columns) for h in holding):
                    continue
                groups, removed = left_out(target, columns)
                if removed * one_in <= len(rows):
                    holding.append(columns)
                    if columns:
                        found.add((target, columns[0], columns[1] if size == 2 else None, groups, removed, removed / len(rows)))
    return found


@pytest.mark.parametrize("one_in", [1000, 20])
def test_dependencies_equal_brute_force(spark, one_in):
    rng, rows = random.Random(3), []
    for i in range(400):
        a, b = rng.choice([None, 1, 2, 3]), rng.choice(["x", "y", "X", None])
        fee = {1: 1.5, 2: 0.0}.get(a, None if b == "x" else -0.0)
        rows.append({"a": a, "b": b, "Fee": fee, "both": f"{a}{b}" if i % 50 else "odd", "fixed": 7, "free": rng.randint(0, 99)})
    names = list(rows[0])
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "a int, b string, Fee double, both string, fixed int, free int")
    got = [tuple(r) for r in column_dependencies(df, names, one_in=one_in).collect()]
    assert len(got) == len(set(got)) and set(got) == dependencies_by_hand(rows, names, one_in)
    assert column_dependencies(df.limit(0), names).count() == 0


def test_not_a_number_equals_itself(spark):
    df = spark.createDataFrame([(1, float("nan")), (1, float("nan")), (2, 0.0), (2, -0.0), (3, None)], "k int, v double")
    assert {(r["target"], r["determinant_1"], r["removed"]) for r in column_dependencies(df, ["k", "v"]).collect()} == {
        ("k", "v", 0), ("v", "k", 0)
    }


def test_sample_draws_every_cent_evenly(spark):
    rng, start, rows = random.Random(4), dt.datetime(2025, 1, 1), []
    for i in range(600):
        at = start + dt.timedelta(days=rng.randint(0, 3), seconds=rng.randint(0, 2))
        rows.append((rng.choice(["p", "q", None]), at, i, float(rng.choice([0.01, 1.25, 30.0, 900.0]))))
    rows += [("p", start, 1000, float("nan")), ("p", start, 1001, float("inf")), ("none", start, 1002, None), ("q", start, 1003, -5.0)]
    want = {}
    for group in ("p", "q", None):
        line = sorted((r for r in rows if r[0] == group and r[3] and 0 < r[3] < float("inf")), key=lambda r: (r[1], r[2]))
        cents = [i for r in line for i in [r[2]] * round(r[3] * 100)]
        want |= {(group, p): cents[(2 * p + 1) * len(cents) // 40] for p in range(20)}
    df = spark.createDataFrame(rows, "g string, at timestamp_ntz, id int, paid double")
    for stored in (df, df.repartition(7)):
        drawn = amount_sample(stored, group="g", amount="paid", at="at", ties=["id"], points=20)
        assert drawn.columns == ["g", "point", "at", "id", "paid"]
        got = [((r["g"], r["point"]), r["id"]) for r in drawn.collect()]
        assert len(got) == len(want) and dict(got) == want


def test_star_schema_keeps_every_trip(spark, tmp_path):
    store, dictionary = str(tmp_path / "star"), code_dictionary(spark)
    raw = trips(
        spark, {}, {}, {"PULocationID": None, "RatecodeID": 99}, {"DOLocationID": 77, "payment_type": None},
        {"VendorID": -1, "tpep_pickup_datetime": dt.datetime(2025, 3, 1)},
    )
    silver = build_silver(integer_run_date(raw, dt.date(2026, 5, 9)), zones(spark), dictionary)
    got = {r["fact_key"]: tuple(r)[1:] for r in publish_star_schema(silver, zones(spark), dictionary, store).collect()}
    assert got == {
        "pickup_zone": (4, 5, 1), "dropoff_zone": (4, 5, 1), "pickup_date": (4, 5, 0),
        "payment": (7, 5, 1), "rate": (7, 5, 1), "vendor": (3, 5, 1),
    }
    facts, zone = read_published(spark, store, "trips"), read_published(spark, store, "zones")
    named = facts.join(zone, facts["pickup_zone"] == zone["key"]).groupBy("Zone").count()
    assert {tuple(r) for r in named.collect()} == {("NATION_1", 4), ("Not listed", 1)}
    assert facts.where(F.col("pickup_zone") == UNLISTED).count() == 1

    twice = zones(spark, [(1, "Queens", "A", "x"), (1, "Queens", "B", "x")])
    with pytest.raises(ValueError, match="exactly one member"):
        publish_star_schema(silver, twice, dictionary, store)
    assert latest_version(spark, store) == 1
    empty = {r["fact_key"]: tuple(r)[1:] for r in publish_star_schema(silver.limit(0), zones(spark), dictionary, store).collect()}
    assert empty["pickup_date"] == (0, 0, 0) and empty["payment"] == (7, 0, 0)


def test_refunds_stay_open_until_their_charge_arrives(spark, tmp_path):
    source, store = str(tmp_path / "in"), str(tmp_path / "open")
    refund, other = {"total_amount": -18.0}, {"total_amount": -18.0, "PULocationID": None}

    def arrive(name, *changes):
        trips(spark, *changes).write.parquet(f"{source}/{name}")
        return run()

    def run():
        track_open_refunds(spark, source + "/*", store, str(tmp_path / "checkpoint"))
        rows = read_published(spark, store).collect()
        return {(r["PULocationID"], r["refund_amount"]): r["open_refunds"] for r in rows}

    assert arrive("a", refund, refund, refund, other) == {(1, -18.0): 3, (None, -18.0): 1}
    assert arrive("b", {}, {"total_amount": 20.0}) == {(1, -18.0): 2, (None, -18.0): 1}
    assert run() == {(1, -18.0): 2, (None, -18.0): 1}
    assert arrive("c", {}, {}, {}, {"PULocationID": None, "trip_distance": 0.0}) == {(None, -18.0): 1}
    assert arrive("d", refund, {"PULocationID": None}) == {}

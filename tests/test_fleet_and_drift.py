"""Trips under way and feed drift, against counts worked out in plain Python."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import trips
from strata.plans.gold import peak_trips_under_way
from strata.plans.reports import feed_drift


def test_peak_trips_match_a_count_at_every_instant(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(150):
        start = dt.datetime(2025, 3, 8) + dt.timedelta(minutes=rng.randrange(4 * 1440))
        rows.append((rng.choice([1, 2, None]), start, start + dt.timedelta(minutes=rng.choice([-5, 0, 9, 30, 700, 3000]))))
    rows += [(1, dt.datetime(2025, 3, 20), dt.datetime(2025, 3, 20)), rows[0]]
    made = trips(spark, *({"PULocationID": z, "tpep_pickup_datetime": a, "tpep_dropoff_datetime": b} for z, a, b in rows))
    got = peak_trips_under_way(made.withColumn("Borough", F.col("PULocationID").cast("string"))).collect()
    want = set()
    for zone, day in {(z, a.date()) for z, a, _ in rows}:
        mine = [(a, b) for z, a, b in rows if z == zone]
        midnight = dt.datetime.combine(day, dt.time())
        instants = {midnight} | {a for a, _ in mine if a.date() == day}
        most, at = min((-sum(a <= t < b for a, b in mine), t) for t in instants)
        want.add((None if zone is None else str(zone), day, -most, at))
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_drift_compares_with_the_month_before(spark):
    def trip(month, vendor, flag="N"):
        return {"tpep_pickup_datetime": dt.datetime(2025, month, 31 if month == 1 else 5), "VendorID": vendor, "store_and_fwd_flag": flag}

    made = trips(spark, trip(1, 1), trip(1, 1), trip(1, 2), trip(1, 2), trip(2, 1), trip(2, 6, "n"), trip(2, 6, None), trip(2, 6), trip(5, 1))
    got = {(r["pickup_month"].month, r["column"]): tuple(r)[2:] for r in feed_drift(made).collect()}
    assert Counter(m for m, _ in got) == {1: 5, 2: 5, 5: 5}
    assert got[1, "VendorID"] == (4, 0.0, None, None) and got[5, "VendorID"] == (1, 0.0, None, None)
    assert got[2, "VendorID"] == (4, 0.0, 1, pytest.approx(0.75))
    assert got[2, "store_and_fwd_flag"] == (4, 0.25, 1, pytest.approx(0.5))
    assert got[2, "RatecodeID"] == (4, 0.0, 0, 0.0)

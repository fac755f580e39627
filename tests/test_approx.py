"""Sketch-based and sampled outputs checked against exact computations."""

from collections import Counter

from pyspark.sql import functions as F

from strata.plans import gold, models
from strata.plans.warehouse import silver_spot_check, silver_trips


def test_spot_check_rows_come_from_silver(spark, sf001):
    cols = ["Borough", "Zone", "payment_method", "trip_distance", "total_amount"]
    shown = Counter(tuple(r) for r in silver_spot_check(spark, sf001).collect())
    assert sum(shown.values()) == 10
    pool = Counter(tuple(r) for r in silver_trips(spark, sf001).select(*cols).collect())
    assert all(pool[row] >= n for row, n in shown.items())


def test_distinct_destinations_estimate_within_ten_percent(spark, sf001):
    s = silver_trips(spark, sf001)
    exact = {r["PULocationID"]: (r["destinations"], r["trips"]) for r in gold.distinct_destinations(s).collect()}
    for r in gold.approx_distinct_destinations(s).collect():
        d, trips = exact[r["PULocationID"]]
        assert r["trips"] == trips
        assert abs(r["destinations_est"] - d) <= 0.1 * d


def test_total_quantiles_rank_error(spark, sf001):
    s = silver_trips(spark, sf001)
    est = {r["Borough"]: r for r in gold.approx_total_quantiles(s).collect()}
    for borough, row in est.items():
        group = s.where(F.col("Borough").eqNullSafe(F.lit(borough)))
        values = sorted(v[0] for v in group.select("total_amount").collect())
        n = len(values)
        assert row["trips"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = row[name]
            assert v in values
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            target = -(-q * n // 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (borough, name)


def test_demand_clusters_cover_every_zone(spark, sf001):
    s = silver_trips(spark, sf001)
    first = {r["PULocationID"]: r["cluster"] for r in models.demand_clusters(s, k=4).collect()}
    again = {r["PULocationID"]: r["cluster"] for r in models.demand_clusters(s, k=4).collect()}
    zones = {r[0] for r in s.where(F.col("PULocationID").isNotNull()).select("PULocationID").distinct().collect()}
    assert set(first) == zones
    assert set(first.values()) <= {0, 1, 2, 3} and len(set(first.values())) > 1
    assert first == again

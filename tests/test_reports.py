from helpers import trips, zones
from strata.plans import reports
from strata.plans.silver import build_silver
from strata.sources.files import code_dictionary


def test_unknown_breakdown_has_three_rows(spark):
    s = build_silver(trips(spark, {"payment_type": 5}, {"payment_type": 1}), zones(spark), code_dictionary(spark))
    got = {r["cause"]: (r["trips"], r["revenue"]) for r in reports.unknown_payment_breakdown(s).collect()}
    assert got == {"listed_unknown": (1, 18.0), "unlisted": (0, 0.0), "null_code": (0, 0.0)}


def test_zone_name_collisions_trim_and_case(spark):
    # Made-up zone names with blanks and case differences.
    z = zones(
        spark,
        [(1, "A", " Elm Park ", "x"), (2, "A", "elm park", "x"), (3, "B", "ELM PARK\t", "x"), (4, "B", "", "x"),
         (5, "B", None, "x"), (6, "C", "", "x"), (7, "C", "Oak", "x")],
    )
    rows = [tuple(r) for r in reports.zone_name_collisions(z).collect()]
    assert rows == [("elm park", [1, 2, 3], 3)]


def test_unmatched_zone_trips_groups_null_key(spark):
    s = build_silver(
        trips(spark, {"PULocationID": None}, {"PULocationID": None}, {"PULocationID": 99}, {}),
        zones(spark),
        code_dictionary(spark),
    )
    got = {r["PULocationID"]: r["trips"] for r in reports.unmatched_zone_trips(s, zones(spark)).collect()}
    assert got == {None: 2, 99: 1}


def test_heavy_routes_against_exact_counts(spark, sf001):
    from pyspark.sql import functions as F

    from strata.plans import gold
    from strata.plans.warehouse import silver_trips

    s = silver_trips(spark, sf001)
    n = s.count()
    exact = {
        (r["PULocationID"], r["DOLocationID"]): r["c"]
        for r in s.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("c")).collect()
    }
    got = {(r["PULocationID"], r["DOLocationID"]): r["trips_est"] for r in gold.heavy_routes(s).collect()}
    assert got, "the busiest route holds close to 1% of trips"
    for pair, c in exact.items():
        if c >= 0.01 * n:
            assert pair in got
        if c < 0.005 * n:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= 0.001 * n


def test_gold_run_writes_every_mart(spark, tmp_path, sf0001):
    from strata.plans import gold
    from strata.plans.warehouse import silver_trips

    silver_trips(spark, sf0001).write.parquet(str(tmp_path / "silver"))
    written = {r["table"]: r["rows"] for r in gold.gold_run(spark, str(tmp_path / "silver"), str(tmp_path / "gold")).collect()}
    from strata.sources.files import code_dictionary

    assert set(written) == set(gold.marts(silver_trips(spark, sf0001), code_dictionary(spark)))
    assert written["payment_mix"] == spark.read.parquet(str(tmp_path / "gold/payment_mix")).count()
    assert written["daily_zone_revenue"] == spark.read.parquet(str(tmp_path / "gold/daily_zone_revenue")).count()
    assert all(rows > 0 for rows in written.values())

import datetime as dt

from pyspark.sql import functions as F

from helpers import trips, zones
from strata.plans.silver import build_silver
from strata.sources.files import code_dictionary
from strata.streaming import jobs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _deliver(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_streams_survive_restart_and_match_batch(spark, tmp_path):
    src = str(tmp_path / "in")
    first = trips(spark, {}, {}, {"trip_distance": 0.0}, {"PULocationID": 2, "payment_type": 5})
    second = trips(spark, {}, {"PULocationID": 3}, {"total_amount": None})
    run_date = dt.date(2026, 5, 9)
    z, d = zones(spark), code_dictionary(spark)

    def run_all():
        jobs.land_bronze_stream(spark, src + "/*", str(tmp_path / "bronze"), str(tmp_path / "ck/bronze"), run_date)
        jobs.clean_silver_stream(spark, src + "/*", z, d, str(tmp_path / "silver"), str(tmp_path / "ck/silver"), run_date)
        jobs.drop_repeats_stream(spark, src + "/*", str(tmp_path / "distinct"), str(tmp_path / "ck/distinct"))
        s = build_silver(jobs.integer_run_date(jobs.trip_stream(spark, src + "/*"), run_date), z, d)
        keys, aggs = jobs.borough_running_totals()
        jobs.running_aggregate(s, keys, aggs, str(tmp_path / "boroughs"), str(tmp_path / "ck/boroughs"))

    _deliver(first, src, "a")
    run_all()
    _deliver(second, src, "b")
    run_all()
    run_all()  # a restart with nothing new changes nothing

    everything = first.union(second)
    assert spark.read.parquet(str(tmp_path / "bronze/trips")).count() == 7
    batch_silver = build_silver(jobs.integer_run_date(everything, run_date), z, d)
    assert _same(spark.read.parquet(str(tmp_path / "silver/trips_cleaned")), batch_silver)
    assert spark.read.parquet(str(tmp_path / "silver/trips_quarantine")).count() == 2
    assert _same(spark.read.parquet(str(tmp_path / "distinct")), everything.distinct())
    totals = {r["Borough"]: (r["trips"], r["revenue"]) for r in spark.read.parquet(str(tmp_path / "boroughs")).collect()}
    want = {r["Borough"]: (r["trips"], r["revenue"]) for r in batch_silver.groupBy("Borough").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")).collect()}
    assert totals == want


def test_quality_monitor_counts_repeats_across_batches(spark, tmp_path):
    src = str(tmp_path / "in")
    z = zones(spark)
    _deliver(trips(spark, {}, {"payment_type": None}), src, "a")
    jobs.quality_monitor_stream(spark, src + "/*", z, str(tmp_path / "state"), str(tmp_path / "ck"))
    _deliver(trips(spark, {}, {}, {"PULocationID": 77}), src, "b")
    jobs.quality_monitor_stream(spark, src + "/*", z, str(tmp_path / "state"), str(tmp_path / "ck"))
    got = {r["rule"]: r["rows"] for r in jobs.quality_totals(spark, str(tmp_path / "state")).collect()}
    assert got["repeated_copy"] == 2
    assert got["payment_unlisted"] == 1
    assert got["pickup_zone_unmatched"] == 1
    assert got["distance_null"] == 0


def test_late_trips_are_dropped_after_the_watermark(spark, tmp_path):
    src = str(tmp_path / "in")

    def at(h, m=0):
        start = dt.datetime(2025, 3, 4, h, m)
        return {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=10)}

    def run():
        jobs.late_window_counts(spark, src + "/*", str(tmp_path / "out"), str(tmp_path / "ck"), lateness="2 hours")

    _deliver(trips(spark, at(10), at(10, 30), at(15)), src, "a")
    run()
    _deliver(trips(spark, at(9, 30), at(20)), src, "b")  # 09:30 arrives after the watermark passed 13:00
    run()
    _deliver(trips(spark, at(23)), src, "c")
    run()
    out = {(r["window_start"].hour, r["trips"]) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert (10, 2) in out and (15, 1) in out
    assert all(h != 9 for h, _ in out)

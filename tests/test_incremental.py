import datetime as dt

from pyspark.sql import functions as F

from helpers import trips, zones
from strata.operators.scd import publish_revisions, merge_revisions
from strata.plans import bronze, incremental
from strata.plans.silver import build_silver
from strata.schemas import RUN_DATE_COLUMNS
from strata.sinks.versions import next_version, read_published
from strata.sources.files import code_dictionary


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_silver_refresh_equals_full_rebuild(spark, tmp_path):
    root = str(tmp_path / "bronze")
    table = str(tmp_path / "silver")
    first = trips(spark, {}, {}, {"trip_distance": 0.0}, {"PULocationID": 3})
    second = trips(spark, {"payment_type": 2}, {"total_amount": None})
    bronze.land_zones(zones(spark), root)
    bronze.publish_dictionary(spark, root, "2026-05-09")
    bronze.land_trips(first, root, "2026-05-09", overwrite="dynamic")
    assert incremental.refresh_silver(spark, root, table) == 3
    assert incremental.refresh_silver(spark, root, table) == 0  # nothing new
    bronze.land_trips(second, root, "2026-05-10", overwrite="dynamic")
    assert incremental.refresh_silver(spark, root, table) == 1
    # A replaced partition is processed again, and only it.
    bronze.land_trips(second.union(second), root, "2026-05-10", overwrite="dynamic")
    assert incremental.refresh_silver(spark, root, table) == 2
    got = incremental.read_partitioned_silver(spark, table)
    full = (
        build_silver(
            first.withColumns({"year": F.lit(2026), "month": F.lit(5), "day": F.lit(9)}).union(
                second.union(second).withColumns({"year": F.lit(2026), "month": F.lit(5), "day": F.lit(10)})
            ),
            zones(spark),
            code_dictionary(spark),
        )
        .select(*incremental.SILVER_COLUMNS)
    )
    assert _same(got, full)


def test_zone_upsert_is_idempotent_for_any_batch_split(spark, tmp_path):
    base = zones(spark)
    # Revisions made up for the test: two edits of zone 1 at one instant, and a new zone.
    revs = spark.createDataFrame(
        [
            (11, 1, "Queens", "renamed", "Yellow Zone", dt.datetime(2025, 3, 1)),
            (5, 1, "Queens", "RENAMED", "Yellow Zone", dt.datetime(2025, 3, 1)),
            (7, 4, "Bronx", None, "Boro Zone", dt.datetime(2025, 2, 1)),
        ],
        "revision_id bigint, LocationID bigint, Borough string, Zone string, service_zone string, revised_at timestamp_ntz",
    )
    all_at_once = merge_revisions(base, revs)
    path = str(tmp_path / "zones")
    with next_version(spark, path) as version:
        version.write(base)
    publish_revisions(spark, path, revs.where("revision_id = 11"))
    publish_revisions(spark, path, revs.where("revision_id <> 11"))
    again = publish_revisions(spark, path, revs)
    assert _same(again, all_at_once)
    got = {r["LocationID"]: (r["Zone"], r["revision_id"]) for r in again.collect()}
    assert got[1] == ("renamed", 11)  # same instant: the larger revision id is later
    assert got[4] == (None, 7)  # a new zone is inserted, null name included
    assert got[2] == ("NATION_2", None)


def test_month_replacement_is_idempotent(spark):
    d = code_dictionary(spark)
    z = zones(spark)
    march = {"tpep_pickup_datetime": dt.datetime(2025, 3, 10, 9), "tpep_dropoff_datetime": dt.datetime(2025, 3, 10, 9, 20)}
    april = {"tpep_pickup_datetime": dt.datetime(2025, 4, 2, 9), "tpep_dropoff_datetime": dt.datetime(2025, 4, 2, 9, 20)}
    raw = trips(spark, march, march, april)
    silver = build_silver(raw.withColumns({k: F.lit(v) for k, v in zip(RUN_DATE_COLUMNS, (2026, 5, 9))}), z, d)
    reissue = trips(spark, {**march, "fare_amount": 99.0})
    once = incremental.replace_service_month(silver, reissue, z, d, dt.date(2025, 3, 1), dt.date(2026, 5, 10))
    twice = incremental.replace_service_month(once, reissue, z, d, dt.date(2025, 3, 1), dt.date(2026, 5, 10))
    assert _same(once, twice)
    rows = sorted((r["fare_amount"], r["day"]) for r in once.collect())
    assert rows == [(12.0, 9), (99.0, 10)]


def test_month_partition_replacement_touches_one_month(spark, tmp_path):
    from strata.plans import silver as silver_plan

    march = {"tpep_pickup_datetime": dt.datetime(2025, 3, 10, 9), "tpep_dropoff_datetime": dt.datetime(2025, 3, 10, 9, 20)}
    april = {"tpep_pickup_datetime": dt.datetime(2025, 4, 2, 9), "tpep_dropoff_datetime": dt.datetime(2025, 4, 2, 9, 20)}
    root, out = str(tmp_path / "bronze"), str(tmp_path / "silver")
    bronze.land_trips(trips(spark, march, march, april), root, "2026-05-09")
    bronze.land_zones(zones(spark), root)
    bronze.publish_dictionary(spark, root, "2026-05-09")
    assert silver_plan.silver_run(spark, root, out, by_service_month=True) == 3
    table = f"{out}/trips_cleaned"

    def april_files():
        return sorted(f for f in read_published(spark, table).inputFiles() if "pickup_month=2025-04-01" in f)

    before = april_files()
    assert before
    reissue = trips(spark, {**march, "fare_amount": 99.0})
    for _ in range(2):
        incremental.replace_month_partition(
            spark, table, reissue, zones(spark), code_dictionary(spark), dt.date(2025, 3, 1), dt.date(2026, 5, 10)
        )
    assert april_files() == before
    got = sorted((r["fare_amount"], r["day"]) for r in silver_plan.read_silver(spark, table).collect())
    assert got == [(12.0, 9), (99.0, 10)]

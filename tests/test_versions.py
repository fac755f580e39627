"""Published tables: readers see a version whole, whatever a job that stops midway leaves behind."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import trips, zones
from strata.operators.scd import publish_revisions
from strata.plans import bronze, incremental, maintenance, monthly_loads, silver
from strata.sinks import versions
from strata.sources.files import code_dictionary


def rows(df):
    return sorted(map(str, df.collect()))


class Stopped(Exception):
    pass


@pytest.fixture
def stops(monkeypatch):
    """Makes a job stop after its data is written, or before its second table is."""

    def stop(at):
        def publish(self):
            raise Stopped

        def write(self, *args, _write=versions.Draft.write, _done=[], **options):
            if _done:
                raise Stopped
            _done.append(_write(self, *args, **options))
            return _done[0]

        monkeypatch.setattr(versions.Draft, at, {"publish": publish, "write": write}[at])

    yield stop
    monkeypatch.undo()


def test_tables_of_a_store_change_together_and_stay_readable(spark, tmp_path):
    root = str(tmp_path / "store")
    assert versions.latest_version(spark, root) == 0 and not versions.is_published(spark, root)
    a = spark.createDataFrame([(1, "05", "N/A"), (2, "05", None), (3, "06", "x y")], "n int, month string, place string")
    with versions.next_version(spark, root) as version:
        assert version.write(a, "a", partition_by=["month", "place"]) == 3
        assert version.write(a.limit(0), "b", partition_by=["month"]) == 0
    with pytest.raises(Stopped), versions.next_version(spark, root) as version:
        version.write(a.limit(1), "a")
        version.write(a, "b")
        raise Stopped
    assert versions.latest_version(spark, root) == 1
    assert versions.read_published(spark, root, "b").columns == a.columns and versions.read_published(spark, root, "b").count() == 0
    with versions.next_version(spark, root) as version:
        changes = spark.createDataFrame([(9, "05", None)], a.schema)
        version.write(changes, "a", partition_by=["month", "place"], replaces=[("05", None), ("05", "N/A")])
        assert version.read("a").count() == 2
        assert {r["month"] for r in version.read("a", as_text=["month"]).collect()} == {"05", "06"}
        with pytest.raises(ValueError, match="outside"):
            version.write(changes, "a", partition_by=["month", "place"], replaces=[("07", None)])
    assert {(r["n"], r["month"], r["place"]) for r in versions.read_published(spark, root, "a").collect()} == {(9, 5, None), (3, 6, "x y")}
    assert versions.read_published(spark, root, "a", 1).count() == 3
    with pytest.raises(ValueError):
        versions.read_published(spark, root, "c")


@pytest.mark.parametrize("at", ["publish", "write"])
def test_a_stopped_refresh_changes_nothing_and_is_done_again(spark, tmp_path, stops, monkeypatch, at):
    root, table = str(tmp_path / "bronze"), str(tmp_path / "silver")
    bronze.land_zones(zones(spark), root)
    bronze.publish_dictionary(spark, root, "2026-05-09")
    bronze.land_trips(trips(spark, {}, {}), root, "2026-05-09", overwrite="dynamic")
    incremental.refresh_silver(spark, root, table)
    before = rows(incremental.read_partitioned_silver(spark, table))
    bronze.land_trips(trips(spark, {"fare_amount": 5.0}), root, "2026-05-09", overwrite="dynamic")
    bronze.land_trips(trips(spark, {}), root, "2026-05-10", overwrite="dynamic")
    stops(at)
    with pytest.raises(Stopped):
        incremental.refresh_silver(spark, root, table)
    monkeypatch.undo()
    assert rows(incremental.read_partitioned_silver(spark, table)) == before
    assert incremental.refresh_silver(spark, root, table) == 2
    assert incremental.read_partitioned_silver(spark, table).count() == 2


def test_stopped_compaction_upsert_and_month_replacement_leave_the_table_whole(spark, tmp_path, stops, monkeypatch):
    root = str(tmp_path / "bronze")
    many = trips(spark, *[{"fare_amount": float(i)} for i in range(40)])
    bronze.land_trips(many, root, "2026-05-09", overwrite="version", partitions=4)
    bronze.land_trips(many.limit(3), root, "2026-05-10", overwrite="version", partitions=1)
    with versions.next_version(spark, f"{root}/zones") as version:
        version.write(zones(spark))
    with versions.next_version(spark, f"{root}/silver") as version:
        month = silver.build_silver(many.withColumns({"year": F.lit(2026), "month": F.lit(5), "day": F.lit(9)}), zones(spark), code_dictionary(spark))
        version.write(month.withColumn(silver.SERVICE_MONTH, F.lit(dt.date(2025, 3, 1))), partition_by=[silver.SERVICE_MONTH])
    edit = spark.createDataFrame(
        [(1, 1, "Queens", "renamed", None, dt.datetime(2025, 3, 1))],
        "revision_id bigint, LocationID bigint, Borough string, Zone string, service_zone string, revised_at timestamp_ntz",
    )
    jobs = {
        f"{root}/trips": lambda: maintenance.compact_partitions(spark, f"{root}/trips"),
        f"{root}/zones": lambda: publish_revisions(spark, f"{root}/zones", edit),
        f"{root}/silver": lambda: incremental.replace_month_partition(
            spark, f"{root}/silver", trips(spark, {}), zones(spark), code_dictionary(spark), dt.date(2025, 3, 1), dt.date(2026, 5, 10)
        ),
    }
    before = {table: rows(versions.read_published(spark, table)) for table in jobs}
    stops("publish")
    for table, job in jobs.items():
        with pytest.raises(Stopped):
            job()
        assert rows(versions.read_published(spark, table)) == before[table]
    monkeypatch.undo()
    single = [f for f in versions.read_published(spark, f"{root}/trips").inputFiles() if "day=10" in f]
    for job in jobs.values():
        job()
    assert rows(versions.read_published(spark, f"{root}/trips")) == before[f"{root}/trips"]
    files = versions.read_published(spark, f"{root}/trips").inputFiles()
    assert len(files) == 2 and set(single) < set(files)  # the compact partition keeps its file
    assert versions.read_published(spark, f"{root}/zones").where("Zone = 'renamed'").count() == 1
    assert versions.read_published(spark, f"{root}/silver").count() == 1


def test_monthly_loads_equal_one_build_and_repeat_without_effect(spark, tmp_path, monkeypatch, stops):
    def file(month, *fares):
        at = dt.datetime(2025, month, 3, 9)
        return trips(spark, *[{"tpep_pickup_datetime": at, "tpep_dropoff_datetime": at + dt.timedelta(minutes=9), "total_amount": f} for f in fares])

    lake, lookups = str(tmp_path / "lake"), (zones(spark), code_dictionary(spark))
    january, february = file(1, 10.0, 20.0, -5.0), file(2, 7.0).unionByName(file(1, 1.0))
    assert monthly_loads.load_month(spark, lake, january, *lookups, dt.date(2025, 2, 1)) == 1
    stops("write")
    with pytest.raises(Stopped):
        monthly_loads.load_month(spark, lake, february, *lookups, dt.date(2025, 3, 1))
    monkeypatch.undo()
    for _ in range(2):
        monthly_loads.load_month(spark, lake, february, *lookups, dt.date(2025, 3, 1))
    history = [tuple(r) for r in monthly_loads.load_history(spark, lake).orderBy("version").collect()]
    assert history == [(1, 3, 2, 1, 30.0), (2, 5, 4, 2, 38.0), (3, 5, 4, 2, 38.0)]
    mart = {(str(r["pickup_date"]), r["trips"], r["revenue"]) for r in versions.read_published(spark, lake, "daily_zone_revenue").collect()}
    assert mart == {("2025-01-03", 3, 31.0), ("2025-02-03", 1, 7.0)}
    # A re-issued file without its February trips takes them out of the mart.
    monthly_loads.load_month(spark, lake, file(1, 1.0), *lookups, dt.date(2025, 3, 1))
    assert {r["trips"] for r in versions.read_published(spark, lake, "daily_zone_revenue").collect()} == {3}

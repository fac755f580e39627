"""Jobs that write partitioned tables don't hold a task's rows in memory to sort them by partition."""

import datetime as dt

import pytest

from helpers import trips, zones
from strata.plans import bronze, incremental, monthly_loads, silver
from strata.session import session_for_partitions
from strata.sinks.versions import Draft
from strata.sources.files import code_dictionary

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def written(monkeypatch):
    """The frames that jobs write to published tables, by table."""
    frames, write = {}, Draft.write

    def noted(self, df, name="rows", **options):
        frames[name] = df
        return write(self, df, name, **options)

    monkeypatch.setattr(Draft, "write", noted)
    return frames


def test_silver_partitions_are_written_side_by_side(spark, tmp_path, written):
    root = str(tmp_path / "bronze")
    bronze.land_trips(trips(spark, {}, {"tpep_pickup_datetime": dt.datetime(2025, 2, 1, 9)}), root, "2026-05-09")
    bronze.land_zones(zones(spark), root)
    bronze.publish_dictionary(spark, root, "2026-05-09")
    usual = spark.conf.get(OPEN_FILES)
    assert silver.silver_run(spark, root, str(tmp_path / "silver"), by_service_month=True) == 2
    assert int(written.pop("rows").sparkSession.conf.get(OPEN_FILES)) > 1
    written.clear()
    assert incremental.refresh_silver(spark, root, str(tmp_path / "refreshed")) == 2
    assert int(written["rows"].sparkSession.conf.get(OPEN_FILES)) > 1
    assert spark.conf.get(OPEN_FILES) == usual


def test_the_session_for_partitions_keeps_other_settings(spark):
    spark.conf.set("strata.test.setting", "kept")
    try:
        own = session_for_partitions(spark)
        assert own.conf.get("strata.test.setting") == "kept"
        assert own.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    finally:
        spark.conf.unset("strata.test.setting")


def test_a_monthly_load_needs_no_sort_by_run_date(spark, tmp_path, written, capsys):
    monthly_loads.load_month(spark, str(tmp_path / "lake"), trips(spark, {}), zones(spark), code_dictionary(spark), dt.date(2025, 4, 1))
    for table in ("bronze_trips", "silver_trips"):
        capsys.readouterr()
        written[table].sortWithinPartitions("year", "month", "day").explain()
        assert "Sort [" not in capsys.readouterr().out

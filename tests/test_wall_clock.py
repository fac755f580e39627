"""Wall-clock arithmetic doesn't depend on the session's time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import trips
from strata.functions import dates


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_trips_in_skipped_and_repeated_hours(new_york):
    def at(month, day, hour, minute):
        return dt.datetime(2025, month, day, hour, minute)

    cases = [  # clocks go forward on 9 March at 2:00 and back on 2 November at 2:00
        (at(3, 9, 2, 50), at(3, 9, 3, 10), 20),
        (at(3, 9, 1, 30), at(3, 9, 3, 30), 120),
        (at(11, 2, 0, 30), at(11, 2, 2, 30), 120),
        (at(11, 2, 1, 50), at(11, 2, 1, 20), -30),
    ]
    df = trips(new_york, *[{dates.PICKUP: a, dates.DROPOFF: b} for a, b, _ in cases])
    got = df.select(
        dates.PICKUP, dates.duration_minutes().alias("m"), dates.pickup_hour_start().cast("string").alias("h")
    ).collect()
    want = {a: (float(m), a.strftime("%Y-%m-%d %H:00:00")) for a, _, m in cases}
    assert {r[0]: (r["m"], r["h"]) for r in got} == want


def test_emptied_partition_is_replaced(spark, tmp_path):
    from strata.sinks.parquet import write_table

    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, 1), (2, 2)], "v int, day int")
    assert write_table(rows, path, partition_by=["day"]) == 2
    again = write_table(rows.where("false"), path, partition_by=["day"], overwrite="dynamic", partition_values=[(1,)])
    assert again == 0 and [tuple(r) for r in spark.read.parquet(path).collect()] == [(2, 2)]


def test_running_out_of_steps_is_an_error(spark):
    from strata.operators import graph

    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    with pytest.raises(RuntimeError):
        graph.connected_components(chain, "a", "b", max_iter=4)
    with pytest.raises(RuntimeError):
        graph.pagerank(chain, "a", "b", max_iter=3)

"""The reconciled warehouse run, and revenue net of refunds, over trips made up for the tests."""

import datetime as dt

import pytest
from helpers import trips

from strata.plans import gold
from strata.plans.full_run import build_warehouse, check_layers

ZONES = b'LocationID,Borough,Zone,service_zone\r\n1,"Queens","A","Yellow Zone"\r\n2,"Bronx","B","N/A"\r\n'


def _build(spark, tmp_path, *changes):
    trips(spark, *changes).write.mode("overwrite").parquet(str(tmp_path / "raw"))
    (tmp_path / "zones.csv").write_bytes(ZONES)
    done = build_warehouse(spark, str(tmp_path / "raw"), str(tmp_path / "zones.csv"), str(tmp_path / "lake"), "2026-05-09")
    return {r["table"]: (r["layer"], r["rows"], r["trips"], r["revenue"]) for r in done.collect()}


def test_layers_reconcile_and_a_rerun_changes_nothing(spark, tmp_path):
    changes = [{}, {}, {"PULocationID": None, "total_amount": 7.5}, {"trip_distance": 0.0}, {"total_amount": None}]
    want = {
        "trips": ("bronze", 5, 5, None),
        "zones": ("bronze", 2, None, None),
        "data_dictionary": ("bronze", 14, None, None),
        "trips_cleaned": ("silver", 3, 3, 43.5),
        "trips_quarantine": ("silver", 2, 2, None),
        "daily_zone_revenue": ("gold", 2, 3, 43.5),
    }
    assert _build(spark, tmp_path, *changes) == want
    assert _build(spark, tmp_path, *changes) == want


def test_a_feed_without_valid_trips(spark, tmp_path):
    done = _build(spark, tmp_path, {"trip_distance": 0.0})
    assert done["trips_cleaned"] == ("silver", 0, 0, 0.0)
    assert done["daily_zone_revenue"] == ("gold", 0, 0, 0.0)


def test_layers_that_disagree_fail_the_run():
    check_layers(5, 2, (3, 43.5), (3, 43.5))
    for wrong in [(6, 2, (3, 43.5), (3, 43.5)), (5, 2, (3, 43.5), (2, 43.5)), (5, 2, (3, 43.5), (3, 40.0))]:
        with pytest.raises(ValueError):
            check_layers(*wrong)


def test_net_revenue_pairs_each_refund_with_one_charge(spark):
    next_day = {"tpep_pickup_datetime": dt.datetime(2025, 3, 5, 9), "tpep_dropoff_datetime": dt.datetime(2025, 3, 5, 10)}
    rows = trips(
        spark,
        {}, {}, {"total_amount": -18.0, "trip_distance": 0.0},  # two equal charges, one refunded
        {"PULocationID": None, "total_amount": 5.0}, {"PULocationID": None, "total_amount": -5.0},
        {"total_amount": -4.0},  # cancels nothing
        {"total_amount": 9.0, "trip_distance": 0.0}, {"total_amount": -9.0},  # an invalid trip is no charge
        {"total_amount": None},
        {**next_day, "total_amount": -18.0},
    )
    got = {str(r["pickup_date"]): tuple(r)[1:] for r in gold.net_revenue_daily(rows).collect()}
    assert got == {"2025-03-04": (3, 2, 2, 41.0, 18.0), "2025-03-05": (0, 0, 1, 0.0, 0.0)}

"""Gold marts over six trips made up for the tests, with the expected rows worked out by hand.

The trips have a null zone, a NaN distance, ties and a month without trips.
"""

import datetime as dt
import math

import pytest

from helpers import trips, zones
from strata.plans import gold
from strata.plans.silver import build_silver
from strata.sources.files import code_dictionary

JAN6, JAN11, MAR3, MAR4 = dt.date(2025, 1, 6), dt.date(2025, 1, 11), dt.date(2025, 3, 3), dt.date(2025, 3, 4)
JAN, MAR, APR = dt.date(2025, 1, 1), dt.date(2025, 3, 1), dt.date(2025, 4, 1)
NAN = math.nan


def trip(day, at, zone, to, total, fare, tip, pay, miles, passengers=1, vendor=1, rate=1, minutes=30, **fees):
    pickup = dt.datetime.combine(day, dt.time.fromisoformat(at))
    return {
        "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup + dt.timedelta(minutes=minutes), "PULocationID": zone,
        "DOLocationID": to, "total_amount": total, "fare_amount": fare, "tip_amount": tip, "payment_type": pay, "trip_distance": miles,
        "passenger_count": passengers, "VendorID": vendor, "RatecodeID": rate, "congestion_surcharge": 0.0, **fees,
    }


TRIPS = [
    trip(JAN6, "08:00", 1, 2, 10.0, 8.0, 2.0, 1, 2.0, Airport_fee=1.5, congestion_surcharge=2.5, cbd_congestion_fee=0.5),
    trip(JAN6, "08:10", 1, 3, 30.0, 20.0, 0.0, 1, NAN, passengers=2, vendor=2, rate=2, minutes=60, Airport_fee=None, congestion_surcharge=None),
    trip(JAN11, "09:00", 2, 2, 20.0, 20.0, 0.0, 2, 4.0, passengers=None, rate=None),
    trip(MAR3, "08:30", 3, 1, 40.0, 40.0, 10.0, 1, 5.0, rate=99),
    trip(MAR3, "09:15", None, 1, 50.0, 25.0, 0.0, 0, 1.0),
    trip(MAR4, "07:00", 2, 3, 60.0, 30.0, 6.0, 1, 10.0, vendor=6),
]
ZONES = [(1, "Queens", "Field", "Airports"), (2, "Queens", "Park", "Core Zone"), (3, "Bronx", "Hill", "Core Zone")]
CMT = "Creative Mobile Technologies, LLC"

WANTED = {
    "daily_zone_revenue": [
        (JAN6, 1, "Queens", "Field", 2, 40.0, 2.0, 3), (JAN11, 2, "Queens", "Park", 1, 20.0, 0.0, None), (MAR3, 3, "Bronx", "Hill", 1, 40.0, 10.0, 1),
        (MAR3, None, None, None, 1, 50.0, 0.0, 1), (MAR4, 2, "Queens", "Park", 1, 60.0, 6.0, 1),
    ],
    "borough_monthly": [
        (JAN, "Queens", 3, 60.0, 20.0, NAN), (MAR, "Bronx", 1, 40.0, 40.0, 5.0), (MAR, None, 1, 50.0, 50.0, 1.0), (MAR, "Queens", 1, 60.0, 60.0, 10.0),
    ],
    "payment_mix": [("Credit card", 4, 140.0, 4 / 6, 140 / 210), ("Cash", 1, 20.0, 1 / 6, 20 / 210), ("Unknown", 1, 50.0, 1 / 6, 50 / 210)],
    "hourly_demand": [(1, 8, 3, 80 / 3, 68 / 3), (1, 9, 1, 50.0, 25.0), (2, 7, 1, 60.0, 30.0), (6, 9, 1, 20.0, 20.0)],
    "origin_destination": [
        (1, 2, 1, 10.0, 30.0), (1, 3, 1, 30.0, 60.0), (2, 2, 1, 20.0, 30.0), (3, 1, 1, 40.0, 30.0), (None, 1, 1, 50.0, 30.0), (2, 3, 1, 60.0, 30.0),
    ],
    "tip_rate_by_borough": [("Queens", 3, 8.0, 58.0, 8 / 58, 2 / 3), ("Bronx", 1, 10.0, 40.0, 0.25, 1.0)],
    "airport_daily": [(JAN6, 1, "Field", 2, 1.5, 40.0)],
    "vendor_daily": [
        (JAN6, 1, CMT, 1, 10.0), (JAN6, 2, "VeriFone Inc.", 1, 30.0), (JAN11, 1, CMT, 1, 20.0), (MAR3, 1, CMT, 2, 90.0), (MAR4, 6, "Unknown", 1, 60.0),
    ],
    "ratecode_summary": [
        (1, "Standard rate", 3, 120.0, 63 / 13), (2, "JFK", 1, 30.0, NAN), (None, "Unknown", 1, 20.0, 5.0), (99, "Unknown", 1, 40.0, 8.0),
    ],
    "top_zones_per_borough": [("Queens", 1, 1, "Field", 2, 0.5), ("Queens", 2, 2, "Park", 2, 0.5), ("Bronx", 1, 3, "Hill", 1, 1.0)],
    "revenue_rollup": [
        ("zone", "Queens", 1, 2, 40.0), ("zone", "Queens", 2, 2, 80.0), ("zone", "Bronx", 3, 1, 40.0), ("zone", None, None, 1, 50.0),
        ("borough", "Queens", None, 4, 120.0), ("borough", "Bronx", None, 1, 40.0), ("borough", None, None, 1, 50.0), ("total", None, None, 6, 210.0),
    ],
    "payment_pivot": [("Queens", 3, 1, 0, 0, 0, 0), ("Bronx", 1, 0, 0, 0, 0, 0), (None, 0, 0, 0, 0, 1, 0)],
    "cumulative_daily_revenue": [(JAN6, 2, 40.0, 40.0), (JAN11, 1, 20.0, 60.0), (MAR3, 2, 90.0, 150.0), (MAR4, 1, 60.0, 210.0)],
    "congestion_fees_daily": [(JAN6, 2, 1, 0.5, 2.5), (JAN11, 1, 0, 0.0, 0.0), (MAR3, 2, 0, 0.0, 0.0), (MAR4, 1, 0, 0.0, 0.0)],
    "weekday_weekend": [
        ("Queens", "weekday", 3, 100 / 3, 8 / 3), ("Queens", "weekend", 1, 20.0, 0.0), ("Bronx", "weekday", 1, 40.0, 10.0), (None, "weekday", 1, 50.0, 0.0),
    ],
    "passenger_distribution": [(1, 4, 4 / 6, 40.0), (2, 1, 1 / 6, 30.0), (None, 1, 1 / 6, 20.0)],
    "peak_hour_per_zone": [(1, 8, 2, 2), (2, 7, 1, 2), (3, 8, 1, 1), (None, 9, 1, 1)],
    "zone_profitability": [
        (1, "Queens", "Field", 2, 40.0, 20.0, 5.0, 20.0), (2, "Queens", "Park", 2, 80.0, 40.0, 80 / 14, 80.0),
        (3, "Bronx", "Hill", 1, 40.0, 40.0, 8.0, 80.0), (None, None, None, 1, 50.0, 50.0, 50.0, 100.0),
    ],
}


def plain(rows):
    def value(v):
        return ("NaN" if math.isnan(v) else round(v, 9)) if isinstance(v, float) else v

    return sorted((tuple(map(value, r)) for r in rows), key=str)


@pytest.fixture(scope="module")
def silver(spark):
    return build_silver(trips(spark, *TRIPS), zones(spark, ZONES), code_dictionary(spark))


@pytest.mark.parametrize("mart", sorted(WANTED))
def test_mart_has_the_rows_worked_out_by_hand(spark, silver, mart):
    build = getattr(gold, mart)
    got = build(silver, code_dictionary(spark)) if mart in ("vendor_daily", "ratecode_summary") else build(silver)
    assert plain(got.collect()) == plain(WANTED[mart])


def test_change_is_against_the_month_before_only(spark, silver):
    april = build_silver(trips(spark, trip(dt.date(2025, 4, 1), "08:00", 2, 2, 90.0, 1.0, 0.0, 1, 1.0)), zones(spark, ZONES), code_dictionary(spark))
    got = gold.monthly_revenue_change(silver.unionByName(april)).collect()
    wanted = [("Queens", JAN, 60.0, None, None), ("Queens", MAR, 60.0, None, None), ("Queens", APR, 90.0, 60.0, 0.5)]
    assert plain(got) == plain([*wanted, ("Bronx", MAR, 40.0, None, None), (None, MAR, 50.0, None, None)])

import math

from pyspark.sql import functions as F

from helpers import trips, zones
from strata.operators.lookups import decode_code, enrich_zone
from strata.operators.quality import quarantine
from strata.plans.silver import build_silver
from strata.sources.files import code_dictionary

# (changes, kept, Zone, payment_method): the Silver edge cases.
CASES = [
    ({}, True, "NATION_1", "Credit card"),
    ({}, True, "NATION_1", "Credit card"),  # an exact repeat stays
    ({"trip_distance": 0.0}, False, None, None),
    ({"trip_distance": -1.0}, False, None, None),
    ({"trip_distance": None}, False, None, None),
    ({"total_amount": 0.0}, False, None, None),
    ({"total_amount": -4.0}, False, None, None),
    ({"total_amount": None}, False, None, None),
    ({"trip_distance": float("nan"), "payment_type": 2}, True, "NATION_1", "Cash"),
    ({"PULocationID": 999, "payment_type": 2}, True, None, "Cash"),
    ({"PULocationID": None, "payment_type": 2}, True, None, "Cash"),
    ({"PULocationID": 2, "payment_type": 5}, True, "NATION_2", "Unknown"),
    ({"PULocationID": 2, "payment_type": 0}, True, "NATION_2", "Unknown"),
    ({"PULocationID": 2, "payment_type": None}, True, "NATION_2", "Unknown"),
    ({"PULocationID": 2, "payment_type": 6}, True, "NATION_2", "Voided trip"),
]


def _key(row):
    d = row["trip_distance"]
    return (
        "nan" if d is not None and math.isnan(d) else d,
        row["total_amount"],
        row["PULocationID"] if row["PULocationID"] is not None else -1,
        row["payment_type"] if row["payment_type"] is not None else -1,
    )


def test_silver_edge_rows(spark):
    raw = trips(spark, *[c for c, *_ in CASES])
    silver = build_silver(raw, zones(spark), code_dictionary(spark))
    got = sorted(((_key(r), r["Zone"], r["payment_method"]) for r in silver.collect()), key=repr)
    want = sorted(
        ((_key({**dict(_base_row(c))}), z, p) for c, kept, z, p in CASES if kept), key=repr
    )
    assert got == want
    assert silver.where(F.col("payment_method").isNull()).count() == 0
    # Rows Silver rejects all land in quarantine, and nothing is in both.
    assert quarantine(raw).count() + silver.count() == raw.count()


def _base_row(changes):
    from helpers import BASE_TRIP

    return {**BASE_TRIP, **changes}


def test_zone_texts_stay_text(spark):
    raw = trips(spark, {"PULocationID": 2}, {"PULocationID": 3})
    out = {r["PULocationID"]: (r["Borough"], r["service_zone"]) for r in enrich_zone(raw, zones(spark), "PULocationID").collect()}
    assert out[2] == ("Bronx", "N/A")
    assert out[3] == ("Unknown", "Boro Zone")


def test_decode_keeps_code_and_defaults(spark):
    raw = trips(spark, {"RatecodeID": 99}, {"RatecodeID": None}, {"RatecodeID": 2})
    out = decode_code(raw, code_dictionary(spark), "RatecodeID", "RatecodeID", "rate_description")
    got = sorted((r["RatecodeID"] or -1, r["rate_description"]) for r in out.collect())
    assert got == [(-1, "Unknown"), (2, "JFK"), (99, "Unknown")]
    assert out.columns[-1] == "rate_description"


def test_quarantine_reason_order(spark):
    raw = trips(
        spark,
        {"trip_distance": None, "total_amount": None},
        {"trip_distance": -2.0, "total_amount": None},
        {"total_amount": None},
        {"total_amount": 0.0},
        {"trip_distance": float("nan")},
    )
    reasons = sorted(r["reason"] for r in quarantine(raw).collect())
    assert reasons == ["distance_not_positive", "distance_null", "total_not_positive", "total_null"]


def test_row_bounds_are_capped(spark):
    from strata.functions.joins import row_bounds

    got = row_bounds(10, small=zones(spark), big=spark.range(100), empty=spark.range(0))
    assert got == {"small": 3, "big": 11, "empty": 0}

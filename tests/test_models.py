"""Models beat their baselines on held-out last-quarter trips; the forecast beats persistence."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import dates
from strata.plans import models
from strata.plans.warehouse import silver_trips


def test_total_amount_model(spark, sf001, tmp_path):
    r = models.total_amount_report(silver_trips(spark, sf001), str(tmp_path / "m")).first()
    assert r["train_rows"] > 0 and r["test_rows"] > 0
    assert r["mae"] <= 0.5 * r["baseline_mae"]


def test_trip_duration_model(spark, sf001):
    r = models.trip_duration_report(silver_trips(spark, sf001)).first()
    assert r["mae"] <= 0.9 * r["baseline_mae"]


def test_card_tip_model(spark, sf001):
    r = models.card_tip_report(silver_trips(spark, sf001)).first()
    assert r["auc"] >= 0.65 and 0 < r["positive_share"] < 1


def test_a_fit_reads_its_rows_in_small_parts(spark, monkeypatch):
    rows = spark.range(0, 1000, 1, 1).toDF("x")
    assert models.spread_for_fit(rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(models, "ROWS_PER_FIT_TASK", 100)
    parts = models.spread_for_fit(rows).rdd.glom().map(len).collect()
    assert sum(parts) == 1000 and max(parts) <= 150


def test_forecast_beats_persistence_on_held_out_day(spark, sf001):
    """Trained on days up to as_of only, scored on the next day against same-hour-yesterday."""
    s = silver_trips(spark, sf001)
    as_of = dt.date(2025, 11, 30)
    key = ["PULocationID", "hour"]
    fc = models.demand_forecast(s.where(dates.pickup_date() <= F.lit(as_of)), as_of).select(*key, "forecast_trips")

    def hourly(day, name):
        return (
            s.where(dates.pickup_date() == F.lit(day))
            .groupBy("PULocationID", dates.pickup_hour().alias("hour"))
            .agg(F.count(F.lit(1)).cast("double").alias(name))
        )

    actual = hourly(as_of + dt.timedelta(days=1), "actual")
    naive = hourly(as_of, "naive")
    joined = fc.join(actual, key, "full").join(naive, key, "full").fillna(0.0)
    err = joined.agg(
        F.avg((F.col("forecast_trips") - F.col("actual")) ** 2).alias("model"),
        F.avg((F.col("naive") - F.col("actual")) ** 2).alias("naive"),
    ).first()
    assert err["model"] < err["naive"]


def test_anomaly_scores_match_brute_force(spark, sf0001):
    scored = models.fare_anomaly_scores(silver_trips(spark, sf0001)).toPandas()
    assert len(scored) == silver_trips(spark, sf0001).count()
    import numpy as np

    keys = ["PULocationID", "DOLocationID", "distance_band"]
    for _, g in list(scored.groupby(keys, dropna=False))[:40]:
        vals = np.sort(g["total_amount"].to_numpy())
        n = len(vals)
        med = vals[int(np.ceil(0.5 * n)) - 1]
        assert (g["expected_total"] == med).all()


def test_odd_charges_and_odd_durations_stand_out(spark):
    import datetime as dt

    from helpers import trips, zones
    from strata.plans.silver import build_silver
    from strata.sources.files import code_dictionary

    start = dt.datetime(2025, 3, 4, 8)
    usual = [{"total_amount": 18.0 + i % 5, "tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=14 + i % 3)} for i in range(40)]
    odd = [{**usual[0], "total_amount": 95.0}, {**usual[0], "tpep_dropoff_datetime": start + dt.timedelta(minutes=1)}, {**usual[0], "tpep_dropoff_datetime": start}]
    uniform = [{"PULocationID": 2}] * 5 + [{"PULocationID": 2, "total_amount": 40.0}]
    silver = build_silver(trips(spark, *usual, *odd, *uniform), zones(spark), code_dictionary(spark))
    rows = sorted(models.fare_anomaly_scores(silver).collect(), key=lambda r: r["anomaly_score"])
    assert len(rows) == 49 and all(r["anomaly_score"] >= 0 for r in rows)
    top = {(r["total_amount"], (r["tpep_dropoff_datetime"] - r["tpep_pickup_datetime"]).seconds // 60) for r in rows[-4:]}
    assert top == {(95.0, 14), (18.0, 1), (18.0, 0), (40.0, 15)}

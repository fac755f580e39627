"""Learned models and forecasts over Silver trips, trained on all their rows by Spark tasks.

Train and test sets are split by pick-up time (train before the last quarter,
test on it), so no test row is seen in training. Baselines predict the train
median, computed exactly with a distributed running count.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import dates
from strata.functions.quantiles import exact_quantiles
from strata.functions.joins import bounded_broadcast
from strata.functions.prefix import running_total
from strata.functions.reuse import persisted
from strata.operators.forest import Forest, fit_forest
from strata.session import ensure_checkpoint_dir

TRAIN = ("2025-01-01", "2025-10-01")
TEST = ("2025-10-01", "2026-01-01")

# Rows that one task of a fit holds in memory, about; they take less than 20 bytes each.
ROWS_PER_FIT_TASK = 4_000_000

ROUTE_TIME_FEATURES = ["trip_distance", "hour", "weekday", "PULocationID", "DOLocationID", "RatecodeID", "VendorID"]


def model_frame(silver: DataFrame) -> DataFrame:
    """Silver rows with finite distance and the derived time features, codes as numbers (null as -1)."""
    finite = ~F.isnan("trip_distance") & (F.abs(F.col("trip_distance")) < F.lit(float("inf")))
    out = silver.where(finite).withColumns(
        {
            "hour": dates.pickup_hour().cast("double"),
            "weekday": dates.iso_weekday().cast("double"),
            "minutes": dates.duration_minutes(),
        }
    )
    for c in ["PULocationID", "DOLocationID", "RatecodeID", "VendorID", "passenger_count"]:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(-1.0)))
    return out


def split_by_time(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.where(dates.in_period(*TRAIN)), df.where(dates.in_period(*TEST))


def _median(df: DataFrame, col: str) -> DataFrame:
    return exact_quantiles(df.withColumn("_all", F.lit(1)), ["_all"], col, {"median": 0.5}).select("median")


def spread_for_fit(train: DataFrame) -> DataFrame:
    """``train`` in parts of about ``ROWS_PER_FIT_TASK`` rows, unless its files already give smaller ones.

    A forest keeps its rows in memory and reads them again for every level of the trees.
    Files that pack well would give single tasks too many of them.
    """
    parts = math.ceil(train.count() / ROWS_PER_FIT_TASK)
    return train.repartition(parts) if parts > train.rdd.getNumPartitions() else train


def fit_trees(train: DataFrame, features: list[str], label: str, *, trees: int = 30, depth: int = 10, seed: int = 7) -> Forest:
    """A random forest fitted on ``train``."""
    return fit_forest(spread_for_fit(train), features, label, trees=trees, depth=depth, seed=seed)


def regression_report(
    silver: DataFrame,
    features: list[str],
    label: str,
    model_path: str | None = None,
    *,
    log_target: bool = False,
) -> DataFrame:
    """(train_rows, test_rows, mae, baseline_mae) of a model of ``label`` learned on the train period.

    Every train row is fitted. ``log_target`` fits the signed logarithm
    sign(label) * log(1 + abs(label)), which keeps long tails on either side from
    dragging every prediction along.
    """
    ensure_checkpoint_dir(silver.sparkSession)
    frame = model_frame(silver).where(F.col(label).isNotNull())
    train, test = split_by_time(frame)
    train = train.select(*features, label)
    fit_rows = train
    target = label
    if log_target:
        target = "_target"
        fit_rows = fit_rows.withColumn(target, F.signum(label) * F.log1p(F.abs(label)))
    model = fit_trees(fit_rows, features, target)
    if model_path:
        model.save(silver.sparkSession, model_path)
    median = _median(train, label)
    with persisted(test.select(*features, label)) as held_out:
        scored = model.predict(held_out)
        if log_target:
            scored = scored.withColumn("prediction", F.signum("prediction") * F.expm1(F.abs("prediction")))
        mae = scored.agg(
            F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(F.col("prediction") - F.col(label))).alias("mae")
        )
        base = held_out.join(F.broadcast(median), how="left").agg(
            F.avg(F.abs(F.col(label) - F.col("median"))).alias("baseline_mae")
        )
        rows = train.agg(F.count(F.lit(1)).alias("train_rows"))
        report = rows.join(mae, how="left").join(base, how="left").select("train_rows", "test_rows", "mae", "baseline_mae")
        return report.checkpoint(eager=True)


def total_amount_report(silver: DataFrame, model_path: str | None = None) -> DataFrame:
    features = ROUTE_TIME_FEATURES + ["minutes", "passenger_count"]
    return regression_report(silver, features, "total_amount", model_path)


def trip_duration_report(silver: DataFrame, model_path: str | None = None) -> DataFrame:
    return regression_report(
        silver, ROUTE_TIME_FEATURES, "minutes", model_path, log_target=True
    )


def card_tip_report(silver: DataFrame, model_path: str | None = None) -> DataFrame:
    """(train_rows, test_rows, positive_share, auc) of a classifier of tipped card trips."""
    features = ROUTE_TIME_FEATURES + ["minutes", "passenger_count"]
    frame = model_frame(silver.where(F.col("payment_type") == 1)).withColumn(
        "tipped", F.coalesce(F.col("tip_amount") > 0, F.lit(False)).cast("double")
    )
    train, test = split_by_time(frame)
    model = fit_trees(train.select(*features, "tipped"), features, "tipped")
    if model_path:
        model.save(silver.sparkSession, model_path)
    scored = model.predict(test.select(*features, "tipped"), "score")
    counts = test.agg(F.count(F.lit(1)).alias("test_rows"), F.avg("tipped").alias("positive_share"))
    rows = train.agg(F.count(F.lit(1)).alias("train_rows"))
    return rows.join(counts, how="left").join(area_under_roc(scored, "score", "tipped"), how="left").select(
        "train_rows", "test_rows", "positive_share", "auc"
    )


def area_under_roc(scored: DataFrame, score: str, label: str) -> DataFrame:
    """One row with ``auc``: the chance a positive outscores a negative, ties counting half.

    Rows are reduced map-side to (score, positives, negatives); a distributed
    running sum of negatives over the distinct scores then gives, for each score,
    the negatives strictly below it.
    """
    per = scored.groupBy(score).agg(
        F.sum(F.col(label)).alias("_pos"), F.sum(F.lit(1.0) - F.col(label)).alias("_neg")
    )
    ranked = running_total(per, [], score, "_neg").withColumn("_neg_below", F.col("_cum") - F.col("_neg"))
    won = F.sum(F.col("_pos") * (F.col("_neg_below") + F.lit(0.5) * F.col("_neg")))
    return ranked.agg(
        F.when(F.sum("_pos") * F.sum("_neg") > 0, won / (F.sum("_pos") * F.sum("_neg"))).alias("auc")
    )


# ---------------------------------------------------------------- demand


def hourly_profiles(silver: DataFrame) -> DataFrame:
    """Per pick-up zone: trips and the share of its trips in each hour of the day (24 columns)."""
    counts = (
        silver.where(F.col("PULocationID").isNotNull())
        .withColumn("hour", dates.pickup_hour())
        .groupBy("PULocationID")
        .pivot("hour", list(range(24)))
        .count()
        .fillna(0)
    )
    hours = [F.col(f"`{h}`") for h in range(24)]
    total = sum(hours[1:], hours[0])
    return counts.select(
        "PULocationID",
        total.cast("bigint").alias("trips"),
        *[(F.col(f"`{h}`") / total).alias(f"h{h:02d}") for h in range(24)],
    )


def demand_clusters(silver: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """Pick-up zones clustered by the shape of their hourly demand (k-means on hour shares)."""
    profiles = hourly_profiles(silver)
    feats = [f"h{h:02d}" for h in range(24)]
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    out = model.transform(data)
    peak = F.array_position(F.array(*[F.col(c) for c in feats]), F.array_max(F.array(*[F.col(c) for c in feats]))) - 1
    return out.select("PULocationID", F.col("cluster").cast("int"), "trips", peak.cast("int").alias("peak_hour"))


def demand_forecast(silver: DataFrame, as_of: dt.date, weeks: int = 52) -> DataFrame:
    """Hourly pick-ups per zone forecast for the day after ``as_of``, all 24 hours of every zone.

    Seasonal average: the mean count at the same hour on the same weekday over the
    ``weeks`` weeks up to ``as_of``. A day counts when any zone had trips on it, so a
    zone's days without trips count as 0 and a short history is averaged over its own
    length. One scan sums each zone's 24 hours.
    """
    target = as_of + dt.timedelta(days=1)
    day = dates.pickup_date()
    counted = (
        dates.in_period((target - dt.timedelta(days=7 * weeks)).isoformat(), target.isoformat())
        & (dates.iso_weekday() == F.lit(target.isoweekday()))
    )
    trips = silver.where(F.col("PULocationID").isNotNull())
    per_zone = trips.groupBy("PULocationID").agg(
        F.array(*[F.count_if(counted & (dates.pickup_hour() == h)) for h in range(24)]).alias("_hours")
    )
    days = trips.where(counted).agg(F.count_distinct(day).alias("_days"))
    return per_zone.join(F.broadcast(days), how="cross").select(
        "PULocationID", "_days", F.posexplode("_hours").alias("hour", "_n")
    ).select(
        "PULocationID",
        F.lit(target).alias("forecast_date"),
        F.col("hour").cast("int"),
        (F.col("_n") / F.greatest(F.col("_days"), F.lit(1)).cast("double")).alias("forecast_trips"),
    )


def fare_anomaly_scores(silver: DataFrame) -> DataFrame:
    """Score each trip by how far its charge lies from comparable trips.

    Comparable trips share the route (pick-up, drop-off zone) and a distance band (half-octaves
    of miles). Both the charge and the charge per minute are set against the group's: a value's
    deviation is |value - median| / (p75 - p25) with exact group quantiles, and the score is the
    larger of the two. So a usual charge for a trip of unusual length stands out as well. A spread
    counts as a twentieth of the median at least, which gives trips of uniform groups a score
    too. Trips that take no time are taken to last six seconds.
    """
    band = F.floor(F.log2(F.col("trip_distance") + F.lit(1.0)) * F.lit(2.0)).cast("int")
    per_minute = F.col("total_amount") / F.greatest(dates.duration_minutes(), F.lit(0.1))
    keyed = silver.withColumns({"distance_band": band, "_per_minute": per_minute})
    keys = ["PULocationID", "DOLocationID", "distance_band"]
    ensure_checkpoint_dir(silver.sparkSession)
    scores = []
    for value, name in (("total_amount", "charge"), ("_per_minute", "rate")):
        stats = exact_quantiles(keyed, keys, value, {"_low": 0.25, f"_{name}": 0.5, "_high": 0.75})
        least = F.greatest(F.abs(f"_{name}") * 0.05, F.lit(0.01))
        spread = F.greatest(F.col("_high") - F.col("_low"), least).alias(f"_{name}_spread")
        # One row per route and band: materialised once, and broadcast if it is small.
        stats = stats.select(*[F.col(k).alias("_" + k) for k in keys], f"_{name}", spread).checkpoint(eager=True)
        cond = [F.col(k).eqNullSafe(F.col("_" + k)) for k in keys]
        keyed = keyed.join(bounded_broadcast(stats), cond, "left").drop(*["_" + k for k in keys])
        scores.append(F.abs(F.col(value) - F.col(f"_{name}")) / F.col(f"_{name}_spread"))
    scored = keyed.withColumns({"expected_total": F.col("_charge"), "anomaly_score": F.greatest(*scores)})
    return scored.drop("_per_minute", "_charge", "_rate", "_charge_spread", "_rate_spread")

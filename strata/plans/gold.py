"""Silver to Gold: the reporting marts.

Every mart is a grouped aggregate over Silver rows (repeats count). Aggregates are
partial on the map side, so the hot pick-up zone is combined before the shuffle;
windows run only over the already-aggregated rows, whose number is bounded by
zones, days or hours rather than by trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import dates
from strata.functions.quantiles import exact_quantiles, nan_safe_percentile_approx
from strata.operators.as_of import as_of_join
from strata.operators.lookups import decode_code
from strata.operators.quality import is_valid_trip
from strata.session import ensure_checkpoint_dir


def _trips() -> F.Column:
    return F.count(F.lit(1)).alias("trips")


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    """num / den, null when den is null or 0."""
    return F.when(den != 0, num / den)


def daily_zone_revenue(silver: DataFrame) -> DataFrame:
    """Trips, revenue, tips and passengers per pick-up date and pick-up zone."""
    return (
        silver.withColumn("pickup_date", dates.pickup_date())
        .groupBy("pickup_date", "PULocationID")
        .agg(
            F.any_value("Borough").alias("Borough"),
            F.any_value("Zone").alias("Zone"),
            _trips(),
            F.sum("total_amount").alias("revenue"),
            F.sum("tip_amount").alias("tips"),
            F.sum("passenger_count").alias("passengers"),
        )
    )


def borough_monthly(silver: DataFrame) -> DataFrame:
    return (
        silver.withColumn("pickup_month", dates.pickup_month())
        .groupBy("pickup_month", "Borough")
        .agg(_trips(), F.sum("total_amount").alias("revenue"), F.avg("trip_distance").alias("avg_distance"))
        .select(
            "pickup_month",
            "Borough",
            "trips",
            "revenue",
            (F.col("revenue") / F.col("trips")).alias("avg_total"),
            "avg_distance",
        )
    )


def payment_mix(silver: DataFrame) -> DataFrame:
    """Trips and revenue per payment method with their shares of the whole."""
    per = silver.groupBy("payment_method").agg(_trips(), F.sum("total_amount").alias("revenue"))
    everything = Window.partitionBy()
    return per.select(
        "payment_method",
        "trips",
        "revenue",
        (F.col("trips") / F.sum("trips").over(everything)).alias("trip_share"),
        _ratio(F.col("revenue"), F.sum("revenue").over(everything)).alias("revenue_share"),
    )


def hourly_demand(silver: DataFrame) -> DataFrame:
    return (
        silver.withColumns({"weekday": dates.iso_weekday().cast("int"), "hour": dates.pickup_hour().cast("int")})
        .groupBy("weekday", "hour")
        .agg(_trips(), F.avg("total_amount").alias("avg_total"), F.avg("fare_amount").alias("avg_fare"))
    )


def origin_destination(silver: DataFrame) -> DataFrame:
    return silver.groupBy("PULocationID", "DOLocationID").agg(
        _trips(), F.sum("total_amount").alias("revenue"), F.avg(dates.duration_minutes()).alias("avg_minutes")
    )


def tip_rate_by_borough(silver: DataFrame) -> DataFrame:
    """Tip rate of card-paid trips (cash tips are not recorded)."""
    card = silver.where(F.col("payment_type") == 1)
    per = card.groupBy("Borough").agg(
        F.count(F.lit(1)).alias("card_trips"),
        F.sum("tip_amount").alias("tips"),
        F.sum("fare_amount").alias("fares"),
        F.avg(F.when(F.col("tip_amount") > 0, 1.0).otherwise(0.0)).alias("tipped_share"),
    )
    return per.select(
        "Borough", "card_trips", "tips", "fares", _ratio(F.col("tips"), F.col("fares")).alias("tip_rate"), "tipped_share"
    )


def airport_daily(silver: DataFrame) -> DataFrame:
    """Pick-ups in zones whose service zone is exactly ``Airports``, per day and zone."""
    return (
        silver.where(F.col("service_zone") == "Airports")
        .withColumn("pickup_date", dates.pickup_date())
        .groupBy("pickup_date", "PULocationID")
        .agg(
            F.any_value("Zone").alias("Zone"),
            _trips(),
            F.coalesce(F.sum("Airport_fee"), F.lit(0.0)).alias("airport_fees"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def vendor_daily(silver: DataFrame, dictionary: DataFrame) -> DataFrame:
    per = (
        silver.withColumn("pickup_date", dates.pickup_date())
        .groupBy("pickup_date", "VendorID")
        .agg(_trips(), F.sum("total_amount").alias("revenue"))
    )
    named = decode_code(per, dictionary, "VendorID", "VendorID", "vendor_name")
    return named.select("pickup_date", "VendorID", "vendor_name", "trips", "revenue")


def ratecode_summary(silver: DataFrame, dictionary: DataFrame) -> DataFrame:
    per = silver.groupBy("RatecodeID").agg(
        _trips(),
        F.sum("total_amount").alias("revenue"),
        F.sum("fare_amount").alias("_fares"),
        F.sum("trip_distance").alias("_miles"),
    )
    named = decode_code(per, dictionary, "RatecodeID", "RatecodeID", "rate_description")
    return named.select(
        "RatecodeID", "rate_description", "trips", "revenue", _ratio(F.col("_fares"), F.col("_miles")).alias("fare_per_mile")
    )


def top_zones_per_borough(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest pick-up zones per borough; ties go to the smaller zone id."""
    per = (
        silver.where(F.col("Borough").isNotNull())
        .groupBy("Borough", "PULocationID")
        .agg(F.any_value("Zone").alias("Zone"), _trips())
    )
    borough = Window.partitionBy("Borough")
    ranked = per.withColumns(
        {
            "rank": F.row_number().over(borough.orderBy(F.col("trips").desc(), F.col("PULocationID").asc())),
            "borough_share": F.col("trips") / F.sum("trips").over(borough),
        }
    )
    return ranked.where(F.col("rank") <= k).select(
        "Borough", F.col("rank").cast("int"), "PULocationID", "Zone", "trips", "borough_share"
    )


def revenue_rollup(silver: DataFrame) -> DataFrame:
    """Trips and revenue per zone, per borough and overall, told apart by ``level``."""
    g = silver.rollup("Borough", "PULocationID").agg(
        F.grouping_id().alias("_gid"), _trips(), F.sum("total_amount").alias("revenue")
    )
    level = F.when(F.col("_gid") == 0, "zone").when(F.col("_gid") == 1, "borough").otherwise("total")
    return g.select(level.alias("level"), "Borough", "PULocationID", "trips", "revenue")


PAYMENT_PIVOT_COLUMNS = {
    "Credit card": "credit_card",
    "Cash": "cash",
    "No charge": "no_charge",
    "Dispute": "dispute",
    "Unknown": "unknown",
    "Voided trip": "voided_trip",
}


def payment_pivot(silver: DataFrame) -> DataFrame:
    """Trip counts per pick-up borough with one column per payment method (0 when none)."""
    p = silver.groupBy("Borough").pivot("payment_method", list(PAYMENT_PIVOT_COLUMNS)).count()
    return p.select(
        "Borough",
        *[F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("bigint").alias(name) for label, name in PAYMENT_PIVOT_COLUMNS.items()],
    )


def monthly_revenue_change(silver: DataFrame) -> DataFrame:
    """Revenue per borough and month against the same borough's previous calendar month."""
    per = (
        silver.withColumn("pickup_month", dates.pickup_month())
        .groupBy("Borough", "pickup_month")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    w = Window.partitionBy("Borough").orderBy("pickup_month")
    prev_month, prev_rev = F.lag("pickup_month").over(w), F.lag("revenue").over(w)
    with_prev = per.withColumn(
        "prev_revenue", F.when(prev_month == F.add_months(F.col("pickup_month"), -1), prev_rev)
    )
    change = F.when(F.col("prev_revenue") != 0, F.col("revenue") / F.col("prev_revenue") - 1)
    return with_prev.select("Borough", "pickup_month", "revenue", "prev_revenue", change.alias("change"))


def cumulative_daily_revenue(silver: DataFrame) -> DataFrame:
    """Daily revenue and its running total over all earlier days.

    The running window sees one row per calendar day, so it stays small.
    """
    per = (
        silver.withColumn("pickup_date", dates.pickup_date())
        .groupBy("pickup_date")
        .agg(_trips(), F.sum("total_amount").alias("revenue"))
    )
    w = Window.orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("pickup_date", "trips", "revenue", F.sum("revenue").over(w).alias("cumulative_revenue"))


def distinct_destinations(silver: DataFrame) -> DataFrame:
    return silver.groupBy("PULocationID").agg(
        F.countDistinct("DOLocationID").alias("destinations"), _trips()
    ).select("PULocationID", F.col("destinations").cast("bigint"), "trips")


def duration_percentiles(silver: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of trip minutes per pick-up borough."""
    m = silver.select("Borough", dates.duration_minutes().alias("minutes"))
    q = exact_quantiles(m, ["Borough"], "minutes", {"p50": 0.5, "p90": 0.9}, with_stats=True)
    return q.select("Borough", F.col("n").alias("trips"), "p50", "p90", F.col("max").alias("max_minutes"))


def zone_supply_gaps(silver: DataFrame) -> DataFrame:
    """Minutes from a zone's last drop-off to its next pick-ups, by zone and hour of the pick-up.

    A pick-up long after the last drop-off in its zone means that the taxi came in empty.
    ``no_dropoff`` counts pick-ups before any drop-off there; they have no gap.
    """
    pickups = silver.where("PULocationID IS NOT NULL").select("PULocationID", dates.PICKUP)
    dropoffs = silver.select("DOLocationID", dates.DROPOFF).distinct()
    last = as_of_join(
        pickups, dropoffs, key="PULocationID", at=dates.PICKUP, version_key="DOLocationID", since=dates.DROPOFF, take=[dates.DROPOFF]
    )
    ensure_checkpoint_dir(silver.sparkSession)
    gaps = last.select("PULocationID", dates.pickup_hour().alias("hour"), (-dates.duration_minutes()).alias("gap")).checkpoint()
    of = ["PULocationID", "hour"]
    trips = gaps.groupBy(*of).agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("gap").isNull()).alias("no_dropoff"))
    quantiles = exact_quantiles(gaps, of, "gap", {"median_gap": 0.5, "p90_gap": 0.9})
    return trips.join(quantiles, of, "left").select(*of, "trips", "no_dropoff", "median_gap", "p90_gap")


def passenger_distribution(silver: DataFrame) -> DataFrame:
    per = silver.groupBy("passenger_count").agg(_trips(), F.avg("total_amount").alias("avg_total"))
    return per.select(
        "passenger_count", "trips", (F.col("trips") / F.sum("trips").over(Window.partitionBy())).alias("share"), "avg_total"
    )


def congestion_fees_daily(silver: DataFrame) -> DataFrame:
    return (
        silver.withColumn("pickup_date", dates.pickup_date())
        .groupBy("pickup_date")
        .agg(
            _trips(),
            F.count(F.when(F.col("cbd_congestion_fee") > 0, 1)).alias("cbd_trips"),
            F.sum("cbd_congestion_fee").alias("cbd_fees"),
            F.coalesce(F.sum("congestion_surcharge"), F.lit(0.0)).alias("congestion_fees"),
        )
    )


def weekday_weekend(silver: DataFrame) -> DataFrame:
    day_type = F.when(F.dayofweek(F.col(dates.PICKUP)).isin(1, 7), "weekend").otherwise("weekday")
    return (
        silver.withColumn("day_type", day_type)
        .groupBy("Borough", "day_type")
        .agg(_trips(), F.avg("total_amount").alias("avg_total"), F.avg("tip_amount").alias("avg_tip"))
    )


def peak_hour_per_zone(silver: DataFrame) -> DataFrame:
    """Each pick-up zone's busiest hour; ties go to the earliest hour."""
    per = silver.withColumn("hour", dates.pickup_hour().cast("int")).groupBy("PULocationID", "hour").agg(_trips())
    zone = Window.partitionBy("PULocationID")
    ranked = per.withColumns(
        {
            "_rn": F.row_number().over(zone.orderBy(F.col("trips").desc(), F.col("hour").asc())),
            "_total": F.sum("trips").over(zone),
        }
    )
    return ranked.where(F.col("_rn") == 1).select(
        "PULocationID", F.col("hour").alias("peak_hour"), F.col("trips").alias("peak_trips"), F.col("_total").alias("trips")
    )


# ---------------------------------------------------------------- sketches


def approx_distinct_destinations(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct drop-off zones per pick-up zone from a mergeable HyperLogLog++ sketch."""
    return silver.groupBy("PULocationID").agg(
        _trips(), F.approx_count_distinct("DOLocationID", rsd).cast("bigint").alias("destinations_est")
    )


def heavy_routes(silver: DataFrame, support: float = 0.0075) -> DataFrame:
    """Pick-up/drop-off pairs holding at least ``support`` of all trips, with their counts.

    Counts are combined map-side, so one pass over Silver and a shuffle bounded by
    the number of zone pairs; the share threshold comes from the same aggregate.
    """
    pairs = silver.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips_est"))
    with_total = pairs.withColumn("_total", F.sum("trips_est").over(Window.partitionBy()))
    heavy = with_total.where(F.col("trips_est") >= F.col("_total") * F.lit(support))
    return heavy.select("PULocationID", "DOLocationID", "trips_est")


def approx_total_quantiles(silver: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``total_amount`` per borough."""
    p50, p90, p99 = nan_safe_percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return silver.groupBy("Borough").agg(
        _trips(), p50.cast("double").alias("p50"), p90.cast("double").alias("p90"), p99.cast("double").alias("p99")
    )


def zone_profitability(silver: DataFrame) -> DataFrame:
    """Per pick-up zone: revenue per trip, per mile and per hour of driving.

    Only trips with a finite distance and a positive duration count towards the
    per-mile and per-hour figures, so absurd meter readings do not divide by zero.
    """
    minutes = dates.duration_minutes()
    usable = (F.col("trip_distance") < F.lit(float("inf"))) & ~F.isnan("trip_distance") & (minutes > 0)
    per = silver.groupBy("PULocationID").agg(
        F.any_value("Borough").alias("Borough"),
        F.any_value("Zone").alias("Zone"),
        _trips(),
        F.sum("total_amount").alias("revenue"),
        F.sum(F.when(usable, F.col("total_amount"))).alias("_rev_usable"),
        F.sum(F.when(usable, F.col("trip_distance"))).alias("_miles"),
        F.sum(F.when(usable, minutes)).alias("_minutes"),
    )
    return per.select(
        "PULocationID",
        "Borough",
        "Zone",
        "trips",
        "revenue",
        (F.col("revenue") / F.col("trips")).alias("revenue_per_trip"),
        _ratio(F.col("_rev_usable"), F.col("_miles")).alias("revenue_per_mile"),
        _ratio(F.col("_rev_usable") * F.lit(60.0), F.col("_minutes")).alias("revenue_per_hour"),
    )


def net_revenue_daily(trips: DataFrame) -> DataFrame:
    """Charges and refunds per pick-up date, and revenue with and without the cancelled charges.

    Takes raw trips, since Silver keeps no refunds. A refund (a negative total) cancels one
    valid trip of the same vendor, times and zones with the opposite total. Trips that
    agree in all of these are interchangeable, so counting both kinds pairs as many as
    possible without joining them.
    """
    charge, refund = is_valid_trip(), F.coalesce(F.col("total_amount") < 0, F.lit(False))
    same = ["VendorID", dates.PICKUP, dates.DROPOFF, "PULocationID", "DOLocationID", F.abs("total_amount").alias("amount")]
    paired = (
        trips.where(charge | refund)
        .groupBy(*same)
        .agg(F.count_if(charge).alias("charges"), F.count_if(refund).alias("refunds"))
        .withColumn("cancelled", F.least("charges", "refunds"))
    )

    def revenue(rows: F.Column) -> F.Column:
        return F.sum(F.when(rows > 0, rows * F.col("amount")).otherwise(0.0))

    return paired.groupBy(dates.pickup_date().alias("pickup_date")).agg(
        F.sum("charges").alias("charges"),
        F.sum("cancelled").alias("cancelled_charges"),
        F.sum(F.col("refunds") - F.col("cancelled")).alias("unmatched_refunds"),
        revenue(F.col("charges")).alias("gross_revenue"),
        revenue(F.col("charges") - F.col("cancelled")).alias("net_revenue"),
    )


def peak_trips_under_way(silver: DataFrame) -> DataFrame:
    """The most trips under way at once per pick-up borough and day, and the first time it was so.

    A trip is under way from its pick-up until just before its drop-off, over midnight
    too. Starts and ends are summed per instant, then counted up within each day; what
    earlier days leave open only lifts a whole day, so it is added to the day's peak.
    No task sees more than one borough's day.
    """
    midnight = dates.pickup_date().cast("timestamp_ntz")
    event = "struct<at:timestamp_ntz,step:bigint,day_of_pickup:boolean>"

    def step(at: F.Column, by: int, opens_day: bool) -> F.Column:
        return F.struct(at.alias("at"), F.lit(by).alias("step"), F.lit(opens_day).alias("day_of_pickup")).cast(event)

    start, end = F.col(dates.PICKUP), F.col(dates.DROPOFF)
    steps = F.when(end > start, F.array(step(midnight, 0, True), step(start, 1, False), step(end, -1, False)))
    instants = (
        silver.select("Borough", F.inline(F.coalesce(steps, F.array(step(midnight, 0, True)))))
        .groupBy("Borough", "at")
        .agg(F.sum("step").alias("step"), F.max("day_of_pickup").alias("day_of_pickup"))
        .withColumn("service_date", F.to_date("at"))
    )
    so_far = Window.partitionBy("Borough", "service_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    days = (
        instants.withColumn("open", F.sum("step").over(so_far))
        .groupBy("Borough", "service_date")
        .agg(
            F.min(F.struct((-F.col("open")).alias("fewer"), "at")).alias("peak"),
            F.sum("step").alias("left_open"),
            F.max("day_of_pickup").alias("day_of_pickup"),
        )
    )
    earlier = Window.partitionBy("Borough").orderBy("service_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("left_open").over(earlier), F.lit(0))
    return days.withColumn("peak_trips", carried - F.col("peak.fewer")).where("day_of_pickup").select(
        "Borough", "service_date", "peak_trips", F.col("peak.at").alias("peak_at")
    )


# Every Gold mart by table name. The second group also reads the code dictionary.
MARTS = {
    "daily_zone_revenue": daily_zone_revenue,
    "borough_monthly": borough_monthly,
    "payment_mix": payment_mix,
    "hourly_demand": hourly_demand,
    "origin_destination": origin_destination,
    "tip_rate_by_borough": tip_rate_by_borough,
    "airport_daily": airport_daily,
    "top_zones_per_borough": top_zones_per_borough,
    "revenue_rollup": revenue_rollup,
    "payment_pivot": payment_pivot,
    "monthly_revenue_change": monthly_revenue_change,
    "cumulative_daily_revenue": cumulative_daily_revenue,
    "distinct_destinations": distinct_destinations,
    "duration_percentiles": duration_percentiles,
    "passenger_distribution": passenger_distribution,
    "congestion_fees_daily": congestion_fees_daily,
    "weekday_weekend": weekday_weekend,
    "peak_hour_per_zone": peak_hour_per_zone,
    "zone_profitability": zone_profitability,
    "peak_trips_under_way": peak_trips_under_way,
}
DECODED_MARTS = {"vendor_daily": vendor_daily, "ratecode_summary": ratecode_summary}


def marts(silver: DataFrame, dictionary: DataFrame, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The Gold marts in ``names`` (default: all) over ``silver``, by table name.

    Only these are built: some marts start jobs of their own when they are.
    """
    built = {}
    for name in names or [*MARTS, *DECODED_MARTS]:
        built[name] = MARTS[name](silver) if name in MARTS else DECODED_MARTS[name](silver, dictionary)
    return built


# Marts written in date folders, so a refresh can replace single days.
DATE_PARTITIONED = {"daily_zone_revenue": "pickup_date"}


def gold_run(spark, silver_table: str, gold_root: str, names: list[str] | None = None) -> DataFrame:
    """Build and write the Gold marts from the Silver table; (table, rows) per mart.

    Each mart reads Silver on its own, so its scan keeps only the columns it
    needs. Any failure propagates.
    """
    from strata.plans.silver import read_silver
    from strata.sinks.parquet import write_table
    from strata.sources.files import code_dictionary

    silver = read_silver(spark, silver_table)
    built = marts(silver, code_dictionary(spark), names)
    written = []
    for name, df in built.items():
        key = DATE_PARTITIONED.get(name)
        if key:
            df = df.repartition(spark.sparkContext.defaultParallelism, key)
            rows = write_table(df, f"{gold_root}/{name}", partition_by=[key])
        else:
            rows = write_table(df, f"{gold_root}/{name}")
        written.append((name, rows))
    return spark.createDataFrame(written, "table string, rows bigint")

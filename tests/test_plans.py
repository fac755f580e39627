"""The physical plans are the ones intended for large inputs."""

from strata.plans import silver, warehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_pushes_filters_and_broadcasts(spark, sf001, tmp_path):
    warehouse.land_bronze(spark, sf001, str(tmp_path / "bronze"))
    trips, zones, dictionary = silver.read_bronze(spark, str(tmp_path / "bronze"))
    df = silver.build_silver(trips, zones, dictionary)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(trip_distance), IsNotNull(total_amount), GreaterThan(trip_distance,0.0)" in plan
    # Zones, the payment slice and the latest-dictionary filter are all broadcast;
    # the trip rows are never hash-shuffled.
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_marts_prune_columns(spark, sf001):
    from strata.plans import gold

    df = gold.payment_mix(warehouse.silver_trips(spark, sf001))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "trip_records.parquet" in line][0]
    # Only the columns the filter, the zone join and the mart need are read.
    assert "ReadSchema: struct<trip_distance:double,PULocationID:int,payment_type:bigint,total_amount:double>" in scan


def test_marts_combine_before_shuffling(spark, sf001):
    """Hot pick-up zones are combined map-side: a partial aggregate precedes every shuffle."""
    from strata.plans import gold

    for mart in (gold.daily_zone_revenue, gold.origin_destination, gold.distinct_destinations):
        plan = _plan(mart(warehouse.silver_trips(spark, sf001)))
        assert "partial_count" in plan or "partial_sum" in plan
        assert "SortMergeJoin" not in plan


def test_as_of_join_is_a_broadcast_hash_join(spark, sf001):
    plan = _plan(warehouse.silver_zone_as_of(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "SortMergeJoin" not in plan


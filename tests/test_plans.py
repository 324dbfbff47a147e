"""Physical plans: broadcast weather join, pushed-down filters, pruned scans, no Python in hot paths."""

from tripflow.plans import common, trip_weather, zones


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_weather_join_broadcasts_hourly_weather(spark, sf001):
    plan = plan_of(common.trip_weather(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_vendor_rule_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(common.clean_trips(spark, sf001))
    assert "PushedFilters: [IsNotNull(vendor_id), Not(StringContains(vendor_id,end))]" in plan
    assert "ReadSchema: struct<vendor_id:string,pickup_datetime:string,dropoff_datetime:string" in plan
    assert "fare_amount" not in plan


def test_reports_aggregate_partially_without_python(spark, sf001):
    plan = plan_of(trip_weather.R.counts_by_conditions(common.trip_weather(spark, sf001)))
    assert plan.count("HashAggregate") >= 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_job_plans_a_cartesian_product_or_row_python(spark, sf001):
    from test_oracle import CASES

    for name, (job, _) in sorted(CASES.items()):
        plan = plan_of(job(spark, sf001))
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan, name


def test_zone_assignment_stays_in_the_jvm_without_a_shuffle(spark, sf001):
    from tripflow.operators import zones as Z

    tw = common.trip_weather(spark, sf001)
    plan = plan_of(Z.assign_zones(tw, [(40.7, -74.0), (40.8, -73.9)]))
    assert "EvalPython" not in plan and "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_conditions_report_shuffles_once(spark, sf001):
    plan = plan_of(trip_weather.R.counts_by_conditions(common.trip_weather(spark, sf001)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastExchange") == 1


def test_zone_reports_are_sums_over_stored_counts(spark, sf001):
    jobs = [zones.zone_pickup_counts, zones.zone_heat_points, zones.weighted_zone_cells, zones.zone_peak_hours, zones.zone_weather_lift]
    for job in jobs:
        assert "EvalPython" not in plan_of(job(spark, sf001)), job.__name__
    zoned = zones.zoned_trip_weather(spark, sf001)
    assert sorted(zones.zone_pickup_counts(spark, sf001).collect()) == sorted(trip_weather.R.counts_by(zoned, "zone").collect())
    assert sorted(zones.zone_peak_hours(spark, sf001).collect()) == sorted(trip_weather.R.peak_hours(zoned, by=("zone",)).collect())

"""Physical-plan properties the trip assembly relies on at scale."""

from transit_analytics.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_trip_assembly_shuffles_once_and_pushes_filters(spark, sf001):
    df = jobs.assemble_trips_job(spark, sf001)
    plan = _plan(df)
    shuffles = [line for line in plan.splitlines()
                if "Exchange" in line and "BroadcastExchange" not in line]
    assert len(shuffles) == 1, plan
    assert "hashpartitioning(transport_request_id" in shuffles[0]
    formatted = _formatted(spark, df)
    assert "EqualTo(region_name,Larkspur Health Region)" in formatted
    assert "GreaterThanOrEqual(transport_date" in formatted
    assert "EqualTo(current_status,Completed)" in formatted


def test_status_pivot_and_handovers_shuffle_once(spark, sf001):
    for job in (jobs.pivot_status_times_job, jobs.handover_requests_job):
        plan = _plan(job(spark, sf001))
        assert sum("Exchange" in line for line in plan.splitlines()) == 1, plan

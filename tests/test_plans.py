"""Physical plans: built-in expressions only, no pair-generating joins, filters at the scan."""

from __future__ import annotations

import re

import pytest

from tripgrid.plans import jobs, requests
from tripgrid.plans.common import prepared_fare_trips, request_table

CORE = [
    "frequent_routes",
    "seasonal_frequent_routes",
    "profitable_areas",
    "seasonal_profitable_areas",
    "frequent_routes_every_window",
    "profitable_areas_every_window",
    "answer_route_requests",
    "answer_seasonal_area_requests",
    "seasonal_route_week_profile",
    "taxi_timeline",
    "cleaning_summary",
    "approx_fare_quantiles_per_cell",
]


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", CORE)
def test_plan_has_no_python_and_no_pair_joins(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize(
    "name",
    [
        "answer_area_requests",
        "area_report_lines",
        "answer_seasonal_area_requests",
        "seasonal_area_report_lines",
        "answer_seasonal_route_requests",
        "seasonal_route_report_lines",
    ],
)
def test_trips_paired_with_requests_are_not_shuffled(spark, sf0001, name):
    asked = request_table(spark, sf0001, "seasonal_requests" if "seasonal" in name else "route_requests")
    plan = _plan(getattr(requests, name)(prepared_fare_trips(spark, sf0001), asked))
    dealt = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert dealt and not [by for by in dealt if re.search("medallion|cell_x|pickup_x", by)]


@pytest.mark.parametrize("name", ["answer_area_requests", "area_report_lines"])
def test_states_of_taxis_are_not_kept_per_request(spark, sf0001, name):
    plan = _plan(getattr(requests, name)(prepared_fare_trips(spark, sf0001), request_table(spark, sf0001, "route_requests")))
    grouped = re.findall(r"Keys \[\d+\]: \[(.*?)\]\n", plan)
    assert grouped and not [by for by in grouped if "anchor#" in by and re.search("medallion#|taxi#", by)]


@pytest.mark.parametrize("name", ["seasonal_route_report_lines", "seasonal_area_report_lines", "answer_area_requests"])
def test_dealt_trips_are_spread_over_all_tasks(spark, sf0001, name):
    asked = request_table(spark, sf0001, "seasonal_requests" if "seasonal" in name else "route_requests")
    plan = _plan(getattr(requests, name)(prepared_fare_trips(spark, sf0001), asked))
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


def test_each_span_of_requests_gets_a_task(spark, sf0001):
    asked = [(10 * day + hour, f"2013-01-{day + 1:02}", f"{2 * hour + 1:02}:00") for day in range(5) for hour in range(10)]
    asked = spark.createDataFrame(asked, "request_id long, request_date string, request_time string")
    plan = _plan(requests.answer_area_requests(prepared_fare_trips(spark, sf0001), asked))
    assert re.search(r"hashpartitioning\(span#\d+L?, 50\), REPARTITION_BY_NUM", plan)


def test_window_and_cleaning_filters_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.frequent_routes(spark, sf0001))
    assert "PushedFilters: [IsNotNull(pickup_datetime), IsNotNull(dropoff_datetime)" in plan
    assert "GreaterThanOrEqual(pickup_datetime,2013-01-01 09:15:00" in plan
    assert "In(payment_type, [CRD,CSH])" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.frequent_routes(spark, sf0001))
    assert "surcharge" not in plan and "tolls_amount" not in plan and "fare_amount" not in plan


def test_stored_table_is_pruned_by_pickup_date(spark, sf0001, tmp_path):
    from tripgrid.plans import routes
    from tripgrid.sources.readers import read_prepared

    out = str(tmp_path / "prepared")
    jobs.ingest_fare_trips(spark, sf0001, out)
    df = routes.frequent_routes(read_prepared(spark, out), "2013-01-01 09:45:00")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(pickup_date" in plan and "2013-01-01" in plan
    assert df.collect() == jobs.frequent_routes(spark, sf0001).collect()


def test_recurring_window_prunes_stored_dates_by_weekday(spark, sf0001, tmp_path):
    from tripgrid.plans import areas, routes
    from tripgrid.sources.readers import read_prepared

    out = str(tmp_path / "prepared")
    jobs.ingest_fare_trips(spark, sf0001, out)
    stored = read_prepared(spark, out)
    for df, same in (
        (routes.seasonal_frequent_routes(stored), jobs.seasonal_frequent_routes(spark, sf0001)),
        (areas.seasonal_profitable_areas(stored), jobs.seasonal_profitable_areas(spark, sf0001)),
    ):
        plan = _plan(df)
        assert "PartitionFilters: [" in plan and "weekday(pickup_date" in plan
        assert df.collect() == same.collect()

"""Jobs against their reference SQL, run on DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, run_sql
from tripgrid.plans import areas, dispatch, ingest, jobs, maps, publication, routes, traffic, waits
from tripgrid.plans import requests as requests_plan

CASES = [
    ("frequent_routes", routes.FREQUENT_ROUTES_SQL),
    ("route_counts_at", routes.ROUTE_COUNTS_AT_SQL + "SELECT * FROM counts"),
    ("seasonal_frequent_routes", routes.SEASONAL_FREQUENT_ROUTES_SQL),
    ("seasonal_frequent_routes_no_wrap", routes.SEASONAL_FREQUENT_ROUTES_NO_WRAP_SQL),
    ("seasonal_frequent_routes_whole_day", routes.SEASONAL_FREQUENT_ROUTES_WHOLE_DAY_SQL),
    ("profitable_areas", areas.PROFITABLE_AREAS_SQL),
    ("area_scores_at", areas.AREA_SCORES_AT_SQL),
    ("free_taxis_per_cell_at", areas.FREE_TAXIS_PER_CELL_AT_SQL),
    ("taxi_status_at", areas.TAXI_STATUS_AT_SQL),
    ("seasonal_profitable_areas", areas.SEASONAL_PROFITABLE_AREAS_SQL),
    ("seasonal_area_components", areas.SEASONAL_AREA_COMPONENTS_SQL),
    ("seasonal_profitable_areas_per_day", areas.SEASONAL_PROFITABLE_AREAS_PER_DAY_SQL),
    ("seasonal_profitable_areas_intended", areas.SEASONAL_PROFITABLE_AREAS_INTENDED_SQL),
    ("prepare_trips_uncleaned", ingest.PREPARE_TRIPS_UNCLEANED_SQL),
    ("rejected_fare_trips", ingest.REJECTED_FARE_TRIPS_SQL),
    ("cleaning_summary", ingest.CLEANING_SUMMARY_SQL),
    ("repeated_trip_rows", ingest.REPEATED_TRIP_ROWS_SQL),
    ("meter_duration_mismatch", ingest.METER_DURATION_MISMATCH_SQL),
    ("wait_for_next_pickup", waits.WAIT_FOR_NEXT_PICKUP_SQL),
    ("trip_map_levels", maps.TRIP_MAP_LEVELS_SQL),
    ("nearest_free_taxis", dispatch.NEAREST_FREE_TAXIS_SQL),
    ("live_free_taxis", dispatch.LIVE_FREE_TAXIS_SQL),
    ("publish_anonymous_trips", publication.PUBLISH_ANONYMOUS_TRIPS_SQL),
    ("traffic_speed_map", traffic.TRAFFIC_SPEED_MAP_SQL),
    ("area_totals_by_rectangle", maps.AREA_TOTALS_BY_RECTANGLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, name, sql):
    tables_dir = request.getfixturevalue(folder)
    actual = getattr(jobs, name)(spark, tables_dir).collect()
    expected = run_sql(tables_dir, sql)
    assert_same_rows(actual, expected, f"{name}@{folder}")
    if name not in ("repeated_trip_rows",):
        assert actual or folder == "odd", f"{name} returned no rows"


MANY_ANCHOR_CASES = [
    ("frequent_routes_every_window", routes.FREQUENT_ROUTES_EVERY_WINDOW_SQL),
    ("profitable_areas_every_window", areas.PROFITABLE_AREAS_EVERY_WINDOW_SQL),
    ("seasonal_route_week_profile", routes.SEASONAL_ROUTE_WEEK_PROFILE_SQL),
    ("answer_route_requests", requests_plan.ANSWER_ROUTE_REQUESTS_SQL),
    ("answer_area_requests", requests_plan.ANSWER_AREA_REQUESTS_SQL),
    ("answer_seasonal_route_requests", requests_plan.ANSWER_SEASONAL_ROUTE_REQUESTS_SQL),
    ("route_report_lines", requests_plan.ROUTE_REPORT_LINES_SQL),
    ("area_report_lines", requests_plan.AREA_REPORT_LINES_SQL),
    ("answer_seasonal_area_requests", requests_plan.ANSWER_SEASONAL_AREA_REQUESTS_SQL),
    ("seasonal_area_week_profile", areas.SEASONAL_AREA_WEEK_PROFILE_SQL),
    ("seasonal_route_report_lines", requests_plan.SEASONAL_ROUTE_REPORT_LINES_SQL),
    ("seasonal_area_report_lines", requests_plan.SEASONAL_AREA_REPORT_LINES_SQL),
    ("taxi_timeline", ingest.TAXI_TIMELINE_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", MANY_ANCHOR_CASES, ids=[c[0] for c in MANY_ANCHOR_CASES])
def test_many_anchor_job_matches_reference_sql(spark, request, folder, name, sql):
    tables_dir = request.getfixturevalue(folder)
    actual = getattr(jobs, name)(spark, tables_dir).collect()
    expected = run_sql(tables_dir, sql)
    assert_same_rows(actual, expected, f"{name}@{folder}")
    assert actual, f"{name} returned no rows"


LINE_AND_STREAM_CASES = [
    ("ingest_plain_trip_lines", ingest.INGEST_PLAIN_TRIP_LINES_SQL),
    ("ingest_restart_after_stop", ingest.INGEST_PLAIN_TRIP_LINES_SQL),
    ("frequent_routes_plain", routes.FREQUENT_ROUTES_PLAIN_SQL),
    ("seasonal_frequent_routes_plain", routes.SEASONAL_FREQUENT_ROUTES_PLAIN_SQL),
    ("frequent_routes_from_lines", routes.FREQUENT_ROUTES_FROM_LINES_SQL),
    ("stream_ingest_fare_trips", ingest.INGEST_FARE_TRIPS_SQL),
    ("stream_ingest_trip_lines", ingest.STREAM_INGEST_TRIP_LINES_SQL),
    ("stream_rejected_trip_counts", ingest.STREAM_REJECTED_TRIP_COUNTS_SQL),
    ("stream_taxi_status_upsert", ingest.STREAM_TAXI_STATUS_UPSERT_SQL),
    ("stream_frequent_routes", routes.STREAM_FREQUENT_ROUTES_SQL),
    ("stream_profitable_areas", areas.STREAM_PROFITABLE_AREAS_SQL),
    ("rejected_trip_lines", ingest.REJECTED_TRIP_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", LINE_AND_STREAM_CASES, ids=[c[0] for c in LINE_AND_STREAM_CASES])
def test_line_and_stream_jobs_match_reference_sql(spark, request, folder, name, sql):
    tables_dir = request.getfixturevalue(folder)
    actual = getattr(jobs, name)(spark, tables_dir).collect()
    expected = run_sql(tables_dir, sql)
    assert_same_rows(actual, expected, f"{name}@{folder}")
    assert actual, f"{name} returned no rows"

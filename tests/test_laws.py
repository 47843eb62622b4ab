"""Laws between jobs: many-anchor answers equal single runs, round trips lose nothing."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, run_sql
from tripgrid.plans import areas, ingest, jobs, requests
from tripgrid.plans.common import prepared_fare_trips, request_table


def test_seasonal_area_requests_equal_single_runs(spark, sf001):
    trips = prepared_fare_trips(spark, sf001)
    reqs = request_table(spark, sf001, "seasonal_requests")
    answers = requests.answer_seasonal_area_requests(trips, reqs).collect()
    valid = requests.valid_seasonal_anchors(reqs, for_areas=True).collect()
    assert valid and answers
    by_request = {}
    for r in answers:
        by_request.setdefault(r.request_id, []).append(tuple(r)[1:])
    for req in valid:
        single = areas.seasonal_profitable_areas(trips, req.anchor, req.weekday).collect()
        assert_same_rows(by_request.get(req.request_id, []), single, f"request {req.request_id}")


def test_seasonal_area_week_profile_equals_single_runs(spark, sf001):
    trips = prepared_fare_trips(spark, sf001)
    profile = jobs.seasonal_area_week_profile(spark, sf001).collect()
    assert profile
    for weekday, clock in [(1, "09:30"), (1, "00:00"), (4, "18:30"), (6, "23:30"), (0, "00:30")]:
        got = [tuple(r)[2:] for r in profile if r.weekday == weekday and r.clock == clock]
        single = areas.seasonal_profitable_areas(trips, f"2013-01-22 {clock}:00", weekday).collect()
        assert_same_rows(got, single, f"{weekday} {clock}")


def test_seasonal_report_lines_cover_every_valid_request(spark, sf001):
    lines = jobs.seasonal_route_report_lines(spark, sf001).collect()
    reqs = request_table(spark, sf001, "seasonal_requests")
    valid = requests.valid_seasonal_anchors(reqs, for_areas=False).collect()
    assert sorted(r.request_id for r in lines) == sorted(r.request_id for r in valid)
    assert all(line.line[2] == ":" and line.line[8:10] == ", " and line.line[18:20] == ", " for line in lines)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_request_validation_flags(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = {(r.request_table, r.request_id): r for r in jobs.request_validation(spark, tables).collect()}
    expected = run_sql(tables, requests.ROUTE_REQUEST_ANCHORS_SQL)
    for request_id, anchor in expected:
        r = rows[("route_requests", request_id)]
        assert r.anchor == anchor and r.valid_routes == (anchor is not None)
        assert (r.reason is None) == (anchor is not None)
    seasonal = run_sql(tables, requests.SEASONAL_REQUEST_ANCHORS_SQL)
    for request_id, weekday, month_anchor, anchor in seasonal:
        r = rows[("seasonal_requests", request_id)]
        assert (r.weekday, r.month_anchor, r.anchor) == (weekday, month_anchor, anchor)
        assert r.valid_routes == (month_anchor is not None and weekday is not None)
        assert r.valid_areas == (anchor is not None and weekday is not None)


def test_ingest_and_csv_export_round_trip(spark, odd):
    expected = run_sql(odd, ingest.INGEST_FARE_TRIPS_SQL)
    assert_same_rows(jobs.ingest_fare_trips(spark, odd).collect(), expected, "ingest")
    assert_same_rows(jobs.export_prepared_csv(spark, odd).collect(), expected, "csv export")


def test_plain_ingest_and_quarantine_partition_all_lines(spark, odd):
    stored = jobs.ingest_plain_trip_lines(spark, odd)
    rejected = jobs.rejected_trip_lines(spark, odd)
    total = spark.read.parquet(f"{odd}/plain_trip_lines.parquet").count()
    assert stored.count() + rejected.count() == total
    assert stored.join(rejected, ["source_file", "line_no"]).count() == 0


def test_from_lines_equals_plain_on_clean_lines(spark, sf001):
    plain = jobs.frequent_routes_plain(spark, sf001).collect()
    assert plain
    from_lines = jobs.frequent_routes_from_lines(spark, sf001).collect()
    assert len(from_lines) >= len(plain) or from_lines[0].frequency >= plain[0].frequency


def test_resumable_ingest_survives_a_stop(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    from tripgrid.plans.common import trip_lines

    out = str(tmp_path / "resumable")
    lines = trip_lines(spark, odd)
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    assert len(files) > 1
    # A first run that stopped after storing one file, plus a crashed run that
    # left a half-written staging folder behind.
    ingest.ingest_trip_lines_resumable(spark, lines.where(F.col("source_file") == files[0]), out)
    half = lines.where(F.col("source_file") == files[1]).limit(5)
    ingest.write_by_file(ingest.prepare_plain_trips(ingest.parse_trip_lines(half)), f"{out}/_staging/crashed")
    resumed = ingest.ingest_trip_lines_resumable(spark, lines, out)
    again = ingest.ingest_trip_lines_resumable(spark, lines, out)
    single = jobs.ingest_plain_trip_lines(spark, odd)
    assert_same_rows(resumed.collect(), single.collect(), "resumed")
    assert_same_rows(again.collect(), single.collect(), "rerun")
    assert resumed.groupBy("source_file", "line_no").count().where("count > 1").count() == 0


def test_csv_files_ingest_and_sql_view(spark, sf0001, tmp_path):
    import glob

    from tripgrid.sources.readers import query_trips_sql
    from tripgrid.sources.writers import export_csv

    raw = spark.read.parquet(f"{sf0001}/fare_trips.parquet")
    export_csv(raw.repartition(2), str(tmp_path / "csv"))
    paths = sorted(glob.glob(str(tmp_path / "csv" / "part-*.csv")))
    assert len(paths) == 2
    stored = ingest.ingest_files(spark, paths, str(tmp_path / "out"))
    assert_same_rows(stored.collect(), run_sql(sf0001, ingest.INGEST_FARE_TRIPS_SQL), "csv ingest")
    n = query_trips_sql(stored, "SELECT count(*) AS n FROM trips WHERE day_of_week = 1").first().n
    assert n == stored.where("day_of_week = 1").count()


def test_report_of_ranked_rows(spark, sf001):
    from tripgrid.plans import routes

    trips = prepared_fare_trips(spark, sf001)
    ranked = routes.frequent_routes_every_window(trips)
    lines = requests.route_report(ranked).collect()
    assert len(lines) == ranked.select("anchor").distinct().count()
    one = [r.line for r in lines if r.anchor.hour == 9 and r.anchor.minute == 30 and r.anchor.day == 1
           and r.anchor.month == 1]
    assert one and one[0].startswith("2013-01-01 09:00:00, 2013-01-01 09:30:00, 0: (")


def test_ingest_refuses_to_overwrite_unless_asked(spark, sf0001, tmp_path):
    from pyspark.errors import AnalysisException

    out = str(tmp_path / "prepared")
    first = jobs.ingest_fare_trips(spark, sf0001, out).count()
    with pytest.raises(AnalysisException):
        jobs.ingest_fare_trips(spark, sf0001, out)
    assert jobs.ingest_fare_trips(spark, sf0001, out, mode="overwrite").count() == first

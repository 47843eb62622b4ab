"""Streams fed in pieces with a restart in between equal the batch jobs."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, run_sql
from tripgrid.functions.rules import FARE_RULES, broken_rules
from tripgrid.operators.fleet import free_periods_of_spans, latest_positions, taxi_events
from tripgrid.operators.prepare import rejected_trips
from tripgrid.plans import areas, dispatch, jobs, routes
from tripgrid.plans.common import fare_trips, prepared_fare_trips
from tripgrid.streaming import jobs as streaming
from tripgrid.streaming.logs import latest_batch_rows

FIVE = timedelta(minutes=5)


def _split(src: str, dest: str, name: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files with rows in reverse order (late data)."""
    table = pq.read_table(src)
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"{name}_{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture
def arriving(tmp_path):
    """A folder that receives files over time: returns (folder, add(n)) where add moves n more files in."""

    def make(tables_dir: str, name: str, parts: int = 4):
        staged = tmp_path / "staged"
        staged.mkdir()
        folder = tmp_path / "incoming"
        folder.mkdir()
        files = _split(os.path.join(tables_dir, f"{name}.parquet"), str(staged), name, parts)

        def add(n: int) -> None:
            for _ in range(n):
                path = files.pop(0)
                os.link(path, folder / os.path.basename(path))

        return str(folder), add

    return make


def test_fare_ingest_stream_with_restart(spark, odd, arriving, tmp_path):
    folder, add = arriving(odd, "fare_trips")
    out = str(tmp_path / "out")
    add(2)
    streaming.ingest_fare_trip_stream(spark, folder, out, files_per_batch=1)
    add(2)
    stored = streaming.ingest_fare_trip_stream(spark, folder, out, files_per_batch=1)
    assert_same_rows(stored.select(*prepared_fare_trips(spark, odd).columns).collect(),
                     prepared_fare_trips(spark, odd).collect(), "stream ingest")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert stored.count() + quarantine.count() == fare_trips(spark, odd).count()
    assert_same_rows(quarantine.collect(), rejected_trips(fare_trips(spark, odd)).collect(), "stream quarantine")


@pytest.mark.parametrize("compact_every", [streaming.COMPACT_EVERY, 2])
def test_status_and_rule_counts_with_restart(spark, odd, arriving, tmp_path, compact_every):
    folder, add = arriving(odd, "fare_trips")
    out = str(tmp_path / "out")
    for _ in range(2):
        add(2)
        for start in (streaming.start_taxi_status, streaming.start_free_periods, streaming.start_rule_counts):
            stream = streaming.fare_trip_stream(spark, folder, files_per_batch=1)
            start(stream, out, compact_every=compact_every).awaitTermination()
    if compact_every == 2:
        assert os.path.isdir(os.path.join(out, "status", "_compacted", "upto=2"))
        assert os.path.isdir(os.path.join(out, "rule_counts", "_compacted", "upto=2"))

    prepared = prepared_fare_trips(spark, odd)
    status = latest_positions(prepared, F.lit(True), F.lit(True), ["medallion"]).withColumn(
        "occupied", F.coalesce(F.col("last_pickup") > F.col("last_dropoff"), F.lit(False))
    )
    assert_same_rows(streaming.taxi_status_table(spark, out).collect(), status.collect(), "status")

    assert_same_rows(streaming.free_periods_table(spark, out).collect(), run_sql(odd, dispatch.LIVE_FREE_TAXIS_SQL), "free periods")

    raw = fare_trips(spark, odd)
    counts = raw.select(
        F.date_trunc("hour", "pickup_datetime").alias("pickup_hour"), F.explode(broken_rules(FARE_RULES)).alias("rule")
    ).groupBy("pickup_hour", "rule").count()
    assert_same_rows(streaming.rule_counts_table(spark, out).collect(), counts.collect(), "rule counts")


def test_free_periods_of_dense_trips(spark):
    """Made-up trips of whole five minutes: events at one time, at the ends of spans, repeated, or in the wrong order."""
    random, start, minute = Random(7), datetime(2013, 1, 1, 1), timedelta(minutes=1)
    time = lambda: start + 5 * minute * random.randrange(60)
    trips = [(random.choice("ab "), time(), time(), random.randrange(3), random.randrange(3)) for _ in range(60)]
    trips += [*trips[:9], ("late", start, start + 60 * minute, 1, 1), ("late", start + 90 * minute, start + 900 * minute, 1, 2)]
    columns = "medallion string, pickup_datetime timestamp, dropoff_datetime timestamp, dropoff_x bigint, dropoff_y bigint"
    events = taxi_events(spark.createDataFrame(trips, columns), 30 * minute)
    found = free_periods_of_spans(events.groupBy("taxi", "span").agg(F.collect_set("trip").alias("trips")), 30 * minute)
    expected = []
    for taxi, at in {(t[0], t[2]) for t in trips}:
        mine = [t for t in trips if t[0] == taxi]
        ends = [(p, 0, "pickup") for _, p, *_ in mine] + [(d, 1, "dropoff") for _, _, d, *_ in mine] + [(at + 30 * minute, 2, "timeout")]
        until, _, ended_by = min(e for e in ends if e[0] > at)
        expected.append((taxi, at, *min(t[3:] for t in mine if t[2] == at), until, ended_by))
    assert_same_rows(found.collect(), expected, "free periods")


def test_free_periods_are_found_where_the_state_lies(spark, sf0001, tmp_path, monkeypatch):
    plans = []

    def planned(spans, limit):
        periods = free_periods_of_spans(spans, limit)
        plans.append(periods._jdf.queryExecution().executedPlan().toString())
        return periods

    monkeypatch.setattr(streaming, "free_periods_of_spans", planned)
    stream = streaming.fare_trip_stream(spark, f"{sf0001}/fare_trips.parquet")
    streaming.start_free_periods(stream, str(tmp_path / "out")).awaitTermination()
    assert len(plans) == 1 and "Window" in plans[0] and "Exchange" not in plans[0]


def test_most_trips_belong_to_one_span(spark, sf0001):
    trips = prepared_fare_trips(spark, sf0001)
    assert trips.count() <= taxi_events(trips, timedelta(minutes=30)).count() < 1.5 * trips.count()


@pytest.mark.parametrize("compact_every", [streaming.COMPACT_EVERY, 1])
def test_live_rankings_equal_batch_replay(spark, sf0001, arriving, tmp_path, compact_every):
    folder, add = arriving(sf0001, "fare_trips", parts=3)
    out = str(tmp_path / "out")

    def run():
        stream = streaming.fare_trip_stream(spark, folder, files_per_batch=1)
        streaming.start_live_routes(stream, out, compact_every=compact_every).awaitTermination()
        stream = streaming.fare_trip_stream(spark, folder, files_per_batch=1)
        streaming.start_live_areas(stream, out, compact_every=compact_every).awaitTermination()

    add(1)
    run()
    add(2)
    run()
    if compact_every == 1:
        assert os.path.isdir(os.path.join(out, "route_counts", "_compacted", "upto=2"))

    trips = prepared_fare_trips(spark, sf0001)
    first, last = streaming.LIVE_FIRST_ANCHOR, streaming.LIVE_LAST_ANCHOR
    batch_routes = routes.frequent_routes_every_window(trips, first, last, step=FIVE)
    assert_same_rows(streaming.live_route_rankings(spark, out).collect(), batch_routes.collect(), "live routes")
    batch_areas = areas.profitable_areas_every_window(trips, first, last, step=FIVE)
    assert_same_rows(streaming.live_area_rankings(spark, out).collect(), batch_areas.collect(), "live areas")


def test_live_areas_keep_a_trip_once_and_not_per_anchor(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    streaming.start_live_areas(streaming.fare_trip_stream(spark, f"{sf0001}/fare_trips.parquet"), out).awaitTermination()
    trips = prepared_fare_trips(spark, sf0001).count()
    assert 0 < spark.read.parquet(f"{out}/taxi_partials").count() <= 2 * trips
    assert 0 < spark.read.parquet(f"{out}/revenue_partials").count() <= trips


def test_live_areas_take_both_events_of_a_trip_from_one_scan(spark, sf0001, tmp_path, monkeypatch):
    plans, write = {}, streaming.write_batch

    def planned(df, root, batch_id):
        plans[os.path.basename(root)] = df._jdf.queryExecution().executedPlan().toString()
        write(df, root, batch_id)

    monkeypatch.setattr(streaming, "write_batch", planned)
    out = str(tmp_path / "out")
    streaming.start_live_areas(streaming.fare_trip_stream(spark, f"{sf0001}/fare_trips.parquet"), out).awaitTermination()
    assert plans["taxi_partials"].count("Scan ") == 1 and "Exchange" not in plans["taxi_partials"]
    rankings = streaming.live_area_rankings(spark, out)
    assert rankings._jdf.queryExecution().executedPlan().toString().count("Scan ") == 1


def test_the_latest_batch_of_each_key_is_kept_whole(spark):
    rows = [("a", 1, 0), ("a", 2, 1), ("a", 2, 1), ("a", 3, 1), ("b", 4, 0), ("b", 5, 0), (None, 6, 2)]
    found = latest_batch_rows(spark.createDataFrame(rows, "key string, value int, batch_id int"), "key")
    assert found.columns == ["key", "value"]
    assert_same_rows(found.collect(), [("a", 2), ("a", 2), ("a", 3), ("b", 4), ("b", 5)], "latest batches")


def test_live_areas_with_windows_of_odd_lengths(spark, sf0001, tmp_path):
    out, odd = str(tmp_path / "out"), {"step": timedelta(minutes=20), "supply_window": timedelta(minutes=50), "revenue_window": timedelta(minutes=70)}
    stream = streaming.fare_trip_stream(spark, f"{sf0001}/fare_trips.parquet")
    streaming.start_live_areas(stream, out, **odd).awaitTermination()
    expected = areas.profitable_areas_every_window(
        prepared_fare_trips(spark, sf0001), streaming.LIVE_FIRST_ANCHOR, streaming.LIVE_LAST_ANCHOR, **odd
    )
    assert_same_rows(streaming.live_area_rankings(spark, out).collect(), expected.collect(), "odd windows")


def test_streams_read_a_table_of_parts_and_nothing_beside_it(spark, sf0001, tmp_path):
    """One file and a folder of parts give the same rows; a table with a similar name is ignored."""
    table = spark.read.parquet(f"{sf0001}/fare_trips.parquet")
    parts, single = tmp_path / "parts", tmp_path / "single"
    table.repartition(8).write.parquet(str(parts / "fare_trips.parquet"))
    single.mkdir()
    for name in ("fare_trips.parquet", "fare_trips_old.parquet"):
        pq.write_table(pq.read_table(f"{sf0001}/fare_trips.parquet"), single / name)
    for job in (jobs.stream_ingest_fare_trips, jobs.stream_taxi_status_upsert, jobs.stream_rejected_trip_counts):
        a, b = job(spark, str(parts)).collect(), job(spark, str(single)).collect()
        assert len(a) > 0
        assert_same_rows(a, b, job.__name__)

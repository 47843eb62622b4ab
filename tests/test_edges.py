"""Inputs at the edge: nothing survives cleaning, line breaks in fields, stray dates. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tripgrid.operators.fleet import latest_positions
from tripgrid.plans import flow, forecast, ingest
from tripgrid.plans.common import fare_trips, prepared_fare_trips, trip_lines
from tripgrid.sources.readers import read_prepared
from tripgrid.sources.schemas import PREPARED_FARE_SCHEMA, PREPARED_PLAIN_SCHEMA


def test_tables_without_surviving_rows_read_back_empty(spark, sf0001, tmp_path):
    fare_trips(spark, sf0001).withColumn("medallion", F.lit("")).write.parquet(str(tmp_path / "raw"))
    stored = ingest.ingest_fare_trips(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert stored.schema == PREPARED_FARE_SCHEMA and stored.count() == 0
    assert read_prepared(spark, str(tmp_path / "out")).count() == 0
    lines = trip_lines(spark, sf0001).withColumn("medallion", F.lit(""))
    for _ in range(2):
        stored = ingest.ingest_trip_lines_resumable(spark, lines, str(tmp_path / "lines"))
        assert stored.schema == PREPARED_PLAIN_SCHEMA and stored.count() == 0


def test_source_file_names_stay_text(spark, sf0001, tmp_path):
    lines = trip_lines(spark, sf0001).withColumn("source_file", F.lit("01"))
    stored = ingest.ingest_trip_lines_resumable(spark, lines, str(tmp_path / "lines"))
    assert {r[0] for r in stored.select("source_file").distinct().collect()} == {"01"}


def test_csv_keeps_line_breaks(spark, sf0001, tmp_path):
    trips = prepared_fare_trips(spark, sf0001).limit(3).withColumn("medallion", F.lit("A\nB"))
    back = ingest.export_prepared_csv(trips, str(tmp_path / "csv"))
    assert [r.medallion for r in back.collect()] == ["A\nB"] * 3


def test_flow_ranking_does_not_pass_off_an_unfinished_result(spark, sf0001):
    with pytest.raises(RuntimeError, match="damping"):
        flow.cell_flow_rank(prepared_fare_trips(spark, sf0001), max_steps=2)


def test_stray_date_leaves_forecast_weeks(spark, sf001):
    trips = prepared_fare_trips(spark, sf001)
    stray = trips.limit(1).withColumns({"pickup_date": F.lit(dt.date(2020, 6, 3)), "pickup_datetime": F.lit(dt.datetime(2020, 6, 3, 9))})
    assert forecast.complete_weeks(trips.unionByName(stray)) == forecast.complete_weeks(trips) != []


def test_latest_positions_use_hash_aggregates_and_break_ties_by_cell(spark):
    day = lambda h: dt.datetime(2013, 1, 1, h)
    rows = [("t", day(9), 5, 7, day(8)), ("t", day(9), 5, 6, day(8)), ("t", day(9), 6, 1, day(9)), ("t", day(3), 1, 1, day(2)), ("u", dt.datetime(1950, 1, 1), 1, 2, None)]
    trips = spark.createDataFrame(rows, "medallion string, dropoff_datetime timestamp, dropoff_x long, dropoff_y long, pickup_datetime timestamp")
    found = latest_positions(trips, F.lit(True), F.lit(True), ["medallion"])
    assert sorted(map(tuple, found.collect())) == [("t", day(9), 5, 6, day(9)), ("u", dt.datetime(1950, 1, 1), 1, 2, None)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan

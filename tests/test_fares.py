"""Quoted fares: error, what they may depend on, and tables without anything to learn from."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripgrid.plans import jobs
from tripgrid.plans.common import new_output_path, prepared_fare_trips
from tripgrid.plans.fares import estimate_trip_fare, learn_fares, quote_fares


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_quotes_beat_the_median_guess(spark, request, folder):
    tables, out = request.getfixturevalue(folder), new_output_path(spark, "fares")
    rows = jobs.estimate_trip_fare(spark, tables, out=out).collect()
    trips = prepared_fare_trips(spark, tables)
    assert len(rows) == trips.where("pickup_datetime >= '2013-03-01'").count()
    assert all(r.estimated_fare is not None for r in rows)
    report = spark.read.parquet(f"{out}/errors").first()
    known = [(float(r.fare_amount), r.estimated_fare) for r in rows if r.fare_amount is not None]
    assert report.trips == len(known)
    assert report.error == pytest.approx(sum(abs(a - b) for a, b in known) / len(known))
    assert report.error <= 0.6 * report.median_error


def test_quotes_use_only_what_is_known_at_the_start(spark, sf0001):
    trips, path = prepared_fare_trips(spark, sf0001), new_output_path(spark, "fares")
    learn_fares(trips, path)
    later = trips.where("pickup_datetime >= '2013-03-01'")
    other = later.withColumns({"fare_amount": F.lit(Decimal("99.00")), "tip_amount": F.lit(None).cast("decimal(10,2)"), "dropoff_datetime": F.expr("dropoff_datetime + INTERVAL 3 HOURS")})
    quoted = lambda df: sorted((r.medallion, r.pickup_datetime, r.estimated_fare) for r in quote_fares(df, path).collect())
    assert quoted(later) == quoted(other)


def test_nothing_to_learn_from(spark, sf0001):
    trips = prepared_fare_trips(spark, sf0001).limit(5)
    rows = estimate_trip_fare(spark, trips, new_output_path(spark, "fares"), cut="2012-01-01").collect()
    assert [r.estimated_fare for r in rows] == [0.0] * 5

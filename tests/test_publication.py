"""Published and withheld trips add up, and repeated rows publish nothing more."""

from __future__ import annotations

from tests.helpers import assert_same_rows
from tripgrid.plans.common import new_output_path, prepared_fare_trips
from tripgrid.plans.publication import GROUP, publish_anonymous_trips


def test_no_trip_is_lost_and_copies_reveal_nothing(spark, sf0001):
    trips, out = prepared_fare_trips(spark, sf0001), new_output_path(spark, "open-trips")
    groups = publish_anonymous_trips(trips, out)
    published = sum(r.trips for r in groups.collect())
    withheld = spark.read.parquet(f"{out}/withheld").first().trips
    assert published > 0 and published + withheld == trips.count()
    twice = publish_anonymous_trips(trips.union(trips), new_output_path(spark, "open-trips"))
    assert_same_rows(twice.select("level", *GROUP).collect(), groups.select("level", *GROUP).collect())

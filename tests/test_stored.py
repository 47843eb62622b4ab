"""Rankings over stored tables equal those over raw trips; datasets combine whatever their column names."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows
from tripgrid.plans import areas, jobs, stored
from tripgrid.plans.common import prepared_fare_trips, prepared_plain_trips
from tripgrid.sources.readers import read_prepared
from tripgrid.sources.schemas import LEGACY_COLUMN_NAMES


def test_each_ranking_equals_the_query_on_raw_trips(spark, sf0001):
    rows = jobs.stored_prepared_queries(spark, sf0001)
    for name in ("frequent_routes", "seasonal_frequent_routes", "profitable_areas", "seasonal_profitable_areas"):
        want = getattr(jobs, name)(spark, sf0001).withColumnsRenamed({"pickup_x": "cell_x", "pickup_y": "cell_y"})
        assert_same_rows(rows.where(rows.ranking == name).select(want.columns).collect(), want.collect(), name)


def test_datasets_combine_under_old_names_and_in_any_order(spark, odd, tmp_path):
    trips = prepared_fare_trips(spark, odd)
    old = {new: old for old, new in LEGACY_COLUMN_NAMES.items() if new in trips.columns}
    trips.withColumnsRenamed(old).write.parquet(str(tmp_path / "old"))
    trips.limit(0).write.partitionBy("pickup_date").parquet(str(tmp_path / "none"))
    trips.write.parquet(str(tmp_path / "new"))
    names = {k: str(tmp_path / k) for k in ("old", "none", "new")}
    found = stored.unified_trips(spark, names)
    both = found.where("dataset = 'new'").drop("dataset").collect()
    assert_same_rows(found.where("dataset = 'old'").drop("dataset").collect(), both)
    assert_same_rows(stored.unified_trips(spark, dict(reversed(names.items()))).collect(), found.collect())
    assert len(both) == trips.count() > 0


def test_unified_trips_hold_every_source(spark, odd):
    found = jobs.unified_prepared_trips(spark, odd)
    assert found.where("dataset = 'fare_trips'").count() == prepared_fare_trips(spark, odd).count()
    assert found.where("dataset != 'fare_trips'").count() == prepared_plain_trips(spark, odd).count()


def test_area_rankings_name_missing_fares(spark, odd, tmp_path):
    prepared_plain_trips(spark, odd).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="fare_amount"):
        areas.profitable_areas(read_prepared(spark, str(tmp_path / "plain")))

"""Merging the small files of a table, stopped at every step. All trips are made up."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tripgrid.plans.common import new_output_path
from tripgrid.sources import compaction
from tripgrid.sources.compaction import compact_table, read_live
from tripgrid.sources.schemas import PREPARED_FARE_SCHEMA
from tripgrid.streaming.jobs import start_fare_trip_ingest, trip_file_stream


def _trip(k: int) -> tuple:
    p = datetime(2013, 1, 1 + k % 3, 9) + timedelta(minutes=k // 3)
    point = [Decimal("-73.9"), Decimal("40.7"), Decimal("-73.8"), Decimal("40.8")]
    money = [Decimal(5), Decimal(1), Decimal(6)]
    return (f"t{k % 7}", "lic", p, p + timedelta(minutes=9), 540, *point, "CSH", *money, 1, 2, 3, 4, p.weekday(), p.date())


@pytest.fixture
def table(spark):
    """Three dates in ten files each; the last two batches hold the same trips."""
    path = new_output_path(spark, "many-files")
    for k in [*range(9), 8]:
        rows = [_trip(i) for i in range(20 * k, 20 * k + 20)]
        spark.createDataFrame(rows, PREPARED_FARE_SCHEMA).coalesce(1).write.mode("append").partitionBy("pickup_date").parquet(path)
    return path


def _rows(spark, path):
    return sorted(map(tuple, read_live(spark, path).collect()))


def _report(df):
    return sorted(map(tuple, df.collect()))


def test_each_date_ends_with_one_file(spark, table):
    before = _rows(spark, table)
    first = _report(compact_table(spark, table))
    assert [r[2:] for r in first] == [(10, 1)] * 3 and sum(r[1] for r in first) == 200
    assert _rows(spark, table) == before
    # Plain readers find the same rows, and a second run changes nothing.
    assert spark.read.schema(PREPARED_FARE_SCHEMA).parquet(table).count() == 200
    files = sorted(glob.glob(f"{table}/pickup_date=*/*.parquet"))
    assert [r[2:] for r in _report(compact_table(spark, table))] == [(1, 1)] * 3
    assert sorted(glob.glob(f"{table}/pickup_date=*/*.parquet")) == files


def test_large_dates_keep_several_files_and_take_new_ones(spark, table):
    size = sum(len(open(f, "rb").read()) for f in glob.glob(f"{table}/pickup_date=2013-01-01/*.parquet"))
    kept = [r[3] for r in _report(compact_table(spark, table, target_bytes=size // 3))]
    assert all(3 <= n <= 4 for n in kept)
    assert [r[2:] for r in _report(compact_table(spark, table, target_bytes=size // 3))] == [(n, n) for n in kept]
    spark.createDataFrame([_trip(0)], PREPARED_FARE_SCHEMA).write.mode("append").partitionBy("pickup_date").parquet(table)
    assert sum(r[1] for r in _report(compact_table(spark, table))) == len(_rows(spark, table)) == 201


@pytest.mark.parametrize("step", ["_merge", "_digest", "publish:0", "publish:2", "_commit", "publish:3", "_put_away", "publish:9"])
def test_a_stop_loses_and_doubles_nothing(spark, table, monkeypatch, step):
    before = _rows(spark, table)
    name, _, after = step.partition(":")
    real, calls = getattr(compaction, name), []

    def stop(*args):
        calls.append(args)
        # Leftovers of earlier runs are put away first: an empty list here.
        if name == "_put_away" and not args[2]:
            return None
        if len(calls) > int(after or 0):
            raise InterruptedError(step)
        return real(*args)

    with monkeypatch.context() as m:
        m.setattr(compaction, name, stop)
        with pytest.raises(InterruptedError):
            compact_table(spark, table)
    assert _rows(spark, table) == before
    compact_table(spark, table)
    assert _rows(spark, table) == before
    assert len(glob.glob(f"{table}/pickup_date=*/*.parquet")) == 3


def test_only_files_to_merge_are_read_again(spark, table, monkeypatch):
    """Files are sized in one pass, and those of finished dates are left alone after it."""
    passes, merged = [], []
    sizes, merge = compaction._file_sizes, compaction._merge
    monkeypatch.setattr(compaction, "_file_sizes", lambda trips: passes.append(1) or sizes(trips))
    monkeypatch.setattr(compaction, "_merge", lambda trips, *args: merged.append(trips.inputFiles()) or merge(trips, *args))
    compact_table(spark, table)
    spark.createDataFrame([_trip(0)], PREPARED_FARE_SCHEMA).coalesce(1).write.mode("append").partitionBy("pickup_date").parquet(table)
    assert [r[1:] for r in _report(compact_table(spark, table))] == [(67, 2, 1), (67, 1, 1), (67, 1, 1)]
    assert len(passes) == 2 and [len(files) for files in merged] == [30, 2]


def test_a_large_file_with_the_name_of_a_small_one(spark, table):
    """One task gives its files of all dates one name; only the small one is merged."""
    rows = [_trip(3 * k) for k in range(800)] + [_trip(1)]
    spark.createDataFrame(rows, PREPARED_FARE_SCHEMA).coalesce(1).write.mode("append").partitionBy("pickup_date").parquet(table)
    large = max(glob.glob(f"{table}/pickup_date=2013-01-01/*.parquet"), key=os.path.getsize)
    assert os.path.exists(large.replace("2013-01-01", "2013-01-02"))
    before = _rows(spark, table)
    compact_table(spark, table, target_bytes=os.path.getsize(large))
    assert _rows(spark, table) == before and os.path.exists(large)


def test_rows_without_a_date_stay_as_they_are(spark, table):
    dateless = spark.createDataFrame([(*_trip(k)[:-1], None) for k in range(2)], PREPARED_FARE_SCHEMA)
    dateless.repartition(2).write.mode("append").partitionBy("pickup_date").parquet(table)
    assert [r[2:] for r in _report(compact_table(spark, table))] == [(10, 1)] * 3
    assert read_live(spark, table).where("pickup_date IS NULL").count() == 2
    assert len(glob.glob(f"{table}/pickup_date=__HIVE*/*.parquet")) == 2


def test_no_files(spark):
    path = new_output_path(spark, "no-trips")
    spark.createDataFrame([], PREPARED_FARE_SCHEMA).write.partitionBy("pickup_date").parquet(path)
    assert compact_table(spark, path).collect() == []


def test_a_stream_goes_on_after_a_compaction(spark, sf0001):
    out = new_output_path(spark, "streamed-trips")
    raw = spark.read.parquet(f"{sf0001}/fare_trips.parquet").repartition(3)
    arrived = f"{out}/arrived"
    for _ in range(2):
        raw.write.mode("append").parquet(arrived)
        for query in start_fare_trip_ingest(trip_file_stream(spark, arrived, raw.schema, 1), out):
            query.awaitTermination()
        rows = read_live(spark, f"{out}/prepared").count()
        report = compact_table(spark, f"{out}/prepared").collect()
        assert sum(r.rows for r in report) == rows and {r.files_after for r in report} == {1}
    assert max(r.files_before for r in report) > 1

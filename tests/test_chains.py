"""Frequent chains of cells against an enumeration of all chains."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tripgrid.plans import chains
from tripgrid.plans.chains import frequent_cell_sequences

SCHEMA = "medallion string, pickup_datetime timestamp, pickup_x long, pickup_y long"


def _trips(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("pickup_date", F.to_date("pickup_datetime"))


def _enumerated(rows, needed):
    days, taxis = defaultdict(set), defaultdict(set)
    for taxi, at, x, y in rows:
        days[taxi, at.date()].add((at, f"{x},{y}"))
    for (taxi, _), picks in days.items():
        for n in range(2, len(picks) + 1):
            for some in combinations(sorted(picks), n):
                if all(a[0] < b[0] for a, b in zip(some, some[1:])):
                    taxis[" ".join(cell for _, cell in some)].add(taxi)
    return [(c, len(c.split()), len(t)) for c, t in taxis.items() if len(t) >= needed]


def test_chains_equal_an_enumeration(spark):
    start = datetime(2013, 1, 1, 20)
    # Made-up histories: days with up to eight pickups, shared cells, and pickups at the same minute.
    rows = [(f"taxi {t}", start + timedelta(minutes=(t * 37 + k * k * 41) % 480), (t + k * k) % 3, k % 2) for t in range(12) for k in range(12)]
    rows += rows[:9]
    expected = _enumerated(rows, 4)
    assert max(n for _, n, _ in expected) >= 3
    assert_same_rows(frequent_cell_sequences(_trips(spark, rows), one_in=3).collect(), expected)


def test_one_taxi_or_none_gives_no_chains(spark):
    one = [("a", datetime(2013, 1, 1, h), 1, 1) for h in range(4)]
    assert frequent_cell_sequences(_trips(spark, one)).collect() == []
    assert frequent_cell_sequences(_trips(spark, [])).collect() == []


def test_chains_grow_only_by_cells_that_keep_their_parts_frequent(spark, monkeypatch):
    start, stored = datetime(2013, 1, 1), []
    # Made-up days: all taxis serve cells 0 and 1 in this order, but cells 2 to 7 in an order of their own.
    orders = [[0, 1, *(2 + (t + n * (1 if t % 2 else 5)) % 6 for n in range(6))] for t in range(6)]
    rows = [(f"taxi {t}", start + timedelta(hours=n), cell, 0) for t, cells in enumerate(orders) for n, cell in enumerate(cells)]
    copy = chains.stored_copy
    monkeypatch.setattr(chains, "stored_copy", lambda df, purpose: stored.append((purpose, copy(df, purpose))) or stored[-1][1])
    assert_same_rows(frequent_cell_sequences(_trips(spark, rows), one_in=1).collect(), _enumerated(rows, 6))
    grown = [df.count() for purpose, df in stored if purpose == "grown-chains"]
    # Of 56 chains of three cells a day, only 0, 1 and one more cell have frequent parts.
    assert grown[:2] == [6 * 28, 6 * 6]

"""The nearest free taxis against a comparison of every call with every taxi."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.helpers import assert_same_rows
from tripgrid.plans.dispatch import nearest_free_taxis

SCHEMA = (
    "medallion string, pickup_datetime timestamp, dropoff_datetime timestamp, dropoff_x long, dropoff_y long,"
    + ", ".join(f"{end}_{axis} decimal(18,14)" for end in ("pickup", "dropoff") for axis in ("longitude", "latitude"))
)
HALF_HOUR = timedelta(minutes=30)


def _compared(rows, k):
    taxis = {}
    for r in rows:
        taxis.setdefault(r[0], []).append(r)
    for at, lon, lat in {(r[1], r[5], r[6]) for r in rows}:
        near = []
        for taxi, trips in taxis.items():
            drops = [(r[2], -r[3], -r[4], -r[7], -r[8]) for r in trips if at - HALF_HOUR < r[2] <= at]
            picks = [r[1] for r in trips if at - HALF_HOUR < r[1] <= at]
            if drops and max(picks, default=at - HALF_HOUR) <= max(drops)[0]:
                since, _, _, x, y = max(drops)
                metres = 500 * ((float(lon + x) / 0.005986) ** 2 + (float(lat + y) / 0.004491556) ** 2) ** 0.5
                near.append((metres, taxi, since))
        yield from ((at, lon, lat, n, taxi, since, metres) for n, (metres, taxi, since) in enumerate(sorted(near)[:k]))


def test_every_call_finds_its_nearest_taxis_without_joining_all_pairs(spark):
    chance = random.Random(4)
    rows = []
    for n in range(600):
        at = datetime(2013, 1, 1, 5) + timedelta(minutes=chance.randrange(150))
        # Made-up trips: most within a few blocks on a coarse raster, so that distances tie, and some far outside.
        spread = 400 if n % 20 == 0 else 4
        lon, lat, to_lon, to_lat = (Decimal(base + chance.randrange(spread)) / 1000 for base in (-73990, 40740, -73990, 40740))
        x, y = int((to_lon + 75) * 160), int((42 - to_lat) * 220)
        rows.append((f"taxi {n % 90}", at, at + timedelta(minutes=chance.randrange(1, 25)), x, y, lon, lat, to_lon, to_lat))
    found = nearest_free_taxis(spark.createDataFrame(rows + rows[:50], SCHEMA))
    assert_same_rows(found.collect(), _compared(rows, 3))
    assert "Join" not in found._jdf.queryExecution().toString()

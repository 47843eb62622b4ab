"""Sketch error bounds, the flow vector against a direct power iteration, and
the forecast's held-out accuracy."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripgrid.plans import flow, forecast, jobs, sketches
from tripgrid.plans.common import new_output_path, prepared_fare_trips


def test_distinct_taxis_within_error(spark, sf001):
    trips = prepared_fare_trips(spark, sf001)
    est = sketches.approx_distinct_taxis_per_cell(trips)
    exact = trips.groupBy(F.col("pickup_x").alias("cell_x"), F.col("pickup_y").alias("cell_y")).agg(
        F.countDistinct("medallion").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = est.join(exact, ["cell_x", "cell_y"], "full_outer").collect()
    errs = [abs(r.taxis - r.exact) / r.exact for r in rows]
    assert all(r.trips == r.n for r in rows)
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def _exact_active_taxis(trips) -> dict:
    taxis, days = {}, set()
    for r in trips.select("pickup_date", "pickup_x", "pickup_y", "medallion").distinct().collect():
        taxis.setdefault((r.pickup_x, r.pickup_y), []).append((r.pickup_date, r.medallion))
        days.add(r.pickup_date)
    out = {}
    for n in range((max(days) - min(days)).days + 1):
        day = min(days) + timedelta(days=n)
        for cell, seen in taxis.items():
            counts = [len({m for d, m in seen if 0 <= (day - d).days < span}) for span in (1, 7, 28)]
            if counts[-1]:
                out[(day, *cell)] = counts
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_active_taxis_from_summaries_stored_in_two_steps(spark, request, folder):
    trips, out = prepared_fare_trips(spark, request.getfixturevalue(folder)), new_output_path(spark, "daily-taxis")
    active = lambda: {tuple(r)[:3]: tuple(r)[3:] for r in sketches.active_taxis_by_period(sketches.read_daily_taxis(spark, out)).collect()}
    sketches.store_daily_taxis(trips.where("pickup_date < '2013-02-15'"), out)
    before = active()
    # The later dates come with trips of a stored date once more.
    sketches.store_daily_taxis(trips.where("pickup_date >= '2013-02-14'"), out)
    got, exact = active(), _exact_active_taxis(trips)
    assert got.keys() == exact.keys()
    assert before.items() <= got.items()
    for k in range(3):
        off = [abs(got[key][k] - exact[key][k]) / max(exact[key][k], 1) for key in exact]
        assert max(off) <= 0.15 and sum(x <= 0.05 for x in off) >= 0.95 * len(off)
        assert all(got[key][k] == 0 for key in exact if exact[key][k] == 0)


def test_fare_quantiles_rank_error(spark, sf001):
    trips = prepared_fare_trips(spark, sf001)
    got = {(r.cell_x, r.cell_y): r for r in sketches.approx_fare_quantiles_per_cell(trips).collect()}
    fares = {}
    for r in trips.where(F.col("fare_amount").isNotNull()).select("pickup_x", "pickup_y", "fare_amount").collect():
        fares.setdefault((r.pickup_x, r.pickup_y), []).append(r.fare_amount)
    assert set(got) == set(fares)
    for cell, values in fares.items():
        values.sort()
        n = len(values)
        assert got[cell].fares == n
        for q, v in ((0.5, got[cell].p50), (0.9, got[cell].p90), (0.99, got[cell].p99)):
            assert v in values
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_heavy_hitters_bounds(spark, request, folder):
    trips = prepared_fare_trips(spark, request.getfixturevalue(folder))
    n = trips.count()
    got = {tuple(r)[:4]: r.est_trips for r in sketches.route_heavy_hitters(trips).collect()}
    exact = {tuple(r)[:4]: r["count"] for r in trips.groupBy("pickup_x", "pickup_y", "dropoff_x", "dropoff_y")
             .count().collect()}
    assert got or folder == "sf001"
    for route, c in exact.items():
        if c >= 0.001 * n:
            assert abs(got[route] - c) <= 0.0001 * n
        if c < 0.0005 * n:
            assert route not in got


def test_flow_matches_direct_power_iteration(spark, sf0001):
    trips = prepared_fare_trips(spark, sf0001)
    got = {(r.cell_x, r.cell_y): r.flow for r in flow.cell_flow_rank(trips).collect()}
    edges = trips.groupBy("pickup_x", "pickup_y", "dropoff_x", "dropoff_y").count().collect()
    nodes = sorted({(e[0], e[1]) for e in edges} | {(e[2], e[3]) for e in edges})
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for e in edges:
        m[idx[(e[0], e[1])], idx[(e[2], e[3])]] += e["count"]
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        share = np.divide(m, out[:, None], out=np.zeros_like(m), where=out[:, None] > 0)
        new = 0.15 / n + 0.85 * (r @ share + dangling / n)
        if np.abs(new - r).max() <= 1e-13:
            break
        r = new
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for c, i in idx.items():
        assert abs(got[c] - new[i]) < 1e-9


def test_forecast_beats_baselines_on_held_out_week(spark, sf001):
    trips = prepared_fare_trips(spark, sf001)
    scores = forecast.backtest(trips)
    assert len(scores) == len(forecast.DECAYS)
    best = min(s[1] for s in scores)
    weeks = forecast.complete_weeks(trips)
    counts = forecast.weekly_slot_counts(trips).where(F.col("week").isin(weeks))
    held = counts.where(F.col("week") == F.lit(weeks[-1])).select(*forecast.KEY, F.col("trips").alias("y"))
    prev = counts.where(F.col("week") == F.lit(weeks[-2])).select(*forecast.KEY, F.col("trips").alias("x"))
    cells = counts.where(F.col("week").isin(weeks[:-1])).select("cell_x", "cell_y").union(
        held.select("cell_x", "cell_y")).distinct().count()
    pairs = cells * forecast.SLOTS_PER_WEEK
    both = held.join(prev, forecast.KEY, "full_outer").fillna(0, ["x", "y"])
    last_week_mse = both.agg(F.sum((F.col("x") - F.col("y")) ** 2)).first()[0] / pairs
    assert best < forecast.zero_forecast_mse(trips)
    assert best < last_week_mse
    out = jobs.demand_forecast_by_cell(spark, sf001)
    rows = out.collect()
    assert rows and all(r.expected_trips > 0 for r in rows)
    assert {r.decay for r in rows} == {min(scores, key=lambda s: (s[1], s[0]))[0]}

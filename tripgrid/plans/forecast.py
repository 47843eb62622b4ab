"""Forecast of trips per pickup cell, weekday and half hour for the coming week.

Counts per single cell and half hour are sparse (most see a trip only now and
then), so the model pools: the expected trips of cell ``c`` in slot ``s`` are
``rate(c) * share(s)``, where ``rate(c)`` is an exponentially weighted average
of the cell's weekly trips over past complete weeks (Monday to Sunday, newest
weighing most) and ``share(s)`` is the city-wide share of a week's trips that
fall in weekday/half-hour slot ``s``.

The decay is learned: every candidate forecasts the last complete week from
the weeks before it, and the one with the smallest mean squared error over
all cell-and-slot pairs (zeros included) wins. That error is computed without
building the pairs: sum((f - y)^2) = sum(f^2) - 2 sum(f y) + sum(y^2), where
sum(f^2) = sum_c rate(c)^2 * sum_s share(s)^2 and the other two sums run over
observed counts only. The slot shares (at most 7 x 48 rows) are broadcast.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.clock import time_of_day
from tripgrid.plans.common import ensure_checkpoint_dir
from tripgrid.plans.routes import clock_label

SLOT_MICROS = 30 * 60 * 1_000_000
SLOTS_PER_WEEK = 7 * 48
DECAYS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
# Dates with less than this share of a typical date's trips are stray.
BUSY_SHARE = 0.1
CELL = ["cell_x", "cell_y"]
SLOT = ["weekday", "slot"]
KEY = CELL + SLOT


def weekly_slot_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup cell, week (its Monday), weekday and half-hour slot."""
    return trips.groupBy(
        F.col("pickup_x").alias("cell_x"),
        F.col("pickup_y").alias("cell_y"),
        F.date_trunc("week", "pickup_datetime").cast("date").alias("week"),
        F.col("day_of_week").alias("weekday"),
        (time_of_day("pickup_datetime") / F.lit(SLOT_MICROS)).cast("int").alias("slot"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def complete_weeks(trips: DataFrame) -> list[date]:
    """Mondays of the weeks fully covered by the trips' pickup dates.

    Stray trips do not count: a date needs a tenth of the trips of a typical
    date, the one that half of all trips lie at or above.
    """
    per_date = trips.groupBy("pickup_date").count()
    typical = per_date.agg(F.percentile("count", F.lit(0.5), F.col("count"))).first()[0] or 0
    lo, hi = per_date.where(F.col("count") >= BUSY_SHARE * typical).agg(F.min("pickup_date"), F.max("pickup_date")).first()
    if lo is None:
        return []
    first = lo + timedelta(days=(7 - lo.weekday()) % 7)
    last = hi - timedelta(days=(hi.weekday() + 1) % 7) - timedelta(days=6)
    weeks = []
    w = first
    while w <= last:
        weeks.append(w)
        w += timedelta(days=7)
    return weeks


def _weight(weeks: list[date], decay: Column) -> Column:
    """Normalised weight of a row's week: decay * (1 - decay)^age / total."""
    age = (F.datediff(F.lit(weeks[-1]), F.col("week")) / 7).cast("int")
    total = F.lit(1.0) - F.pow(F.lit(1.0) - decay, F.lit(len(weeks)))
    return decay * F.pow(F.lit(1.0) - decay, age) / total


def cell_rates(counts: DataFrame, weeks: list[date], decay: Column, by: list[str] = ()) -> DataFrame:
    """Smoothed weekly trips per cell (weeks without trips count as zero)."""
    return counts.groupBy(*by, *CELL).agg(F.sum(_weight(weeks, decay) * F.col("trips")).alias("rate"))


def slot_shares(counts: DataFrame) -> DataFrame:
    """Share of all trips per weekday and half-hour slot (at most 336 rows)."""
    per_slot = counts.groupBy(*SLOT).agg(F.sum("trips").alias("n"))
    total = counts.agg(F.sum("trips")).first()[0] or 1
    return per_slot.select(*SLOT, (F.col("n") / F.lit(float(total))).alias("share"))


def _weekly(trips: DataFrame) -> tuple[list[date], DataFrame]:
    """Complete weeks and the counts of those weeks, stored once for reuse."""
    ensure_checkpoint_dir(trips.sparkSession)
    weeks = complete_weeks(trips)
    counts = weekly_slot_counts(trips).where(F.col("week").isin(weeks)) if weeks else None
    return weeks, (counts.checkpoint() if counts is not None else None)


def backtest(trips: DataFrame, decays: tuple[float, ...] = DECAYS) -> list[tuple[float, float]]:
    """(decay, mean squared error) of forecasting the last complete week from the earlier ones.

    The mean runs over every cell-and-slot pair of the cells seen in either
    part, zero counts included.
    """
    weeks, counts = _weekly(trips)
    return _backtest(counts, weeks, decays)


def _backtest(counts: DataFrame, weeks: list[date], decays: tuple[float, ...]) -> list[tuple[float, float]]:
    if len(weeks) < 2:
        return []
    train, held = weeks[:-1], weeks[-1]
    past = counts.where(F.col("week").isin(train))
    actual = counts.where(F.col("week") == F.lit(held))
    shares = F.broadcast(slot_shares(past))
    sum_p2 = shares.agg(F.sum(F.col("share") ** 2)).first()[0] or 0.0
    grid = F.explode(F.array(*[F.lit(d) for d in decays])).alias("decay")
    rates = cell_rates(past.select("*", grid), train, F.col("decay"), ["decay"])
    sum_f2 = rates.groupBy("decay").agg((F.sum(F.col("rate") ** 2) * F.lit(sum_p2)).alias("f2"))
    sum_fy = (
        actual.join(shares, SLOT)
        .join(rates, CELL)
        .groupBy("decay")
        .agg(F.sum(F.col("rate") * F.col("share") * F.col("trips")).alias("fy"))
    )
    sum_y2 = actual.agg(F.sum(F.col("trips") ** 2)).first()[0] or 0
    cells = past.select(*CELL).union(actual.select(*CELL)).distinct().count()
    pairs = max(1, cells * SLOTS_PER_WEEK)
    rows = sum_f2.join(sum_fy, "decay", "left").collect()
    return sorted((r["decay"], (r["f2"] - 2 * (r["fy"] or 0.0) + sum_y2) / pairs) for r in rows)


def zero_forecast_mse(trips: DataFrame) -> float:
    """Mean squared error of forecasting no trips at all for the held-out week (a baseline)."""
    weeks = complete_weeks(trips)
    counts = weekly_slot_counts(trips).where(F.col("week").isin(weeks))
    actual = counts.where(F.col("week") == F.lit(weeks[-1]))
    cells = counts.where(F.col("week").isin(weeks[:-1])).select(*CELL).union(actual.select(*CELL)).distinct().count()
    return (actual.agg(F.sum(F.col("trips") ** 2)).first()[0] or 0) / max(1, cells * SLOTS_PER_WEEK)


def demand_forecast_by_cell(trips: DataFrame, decays: tuple[float, ...] = DECAYS) -> DataFrame:
    """Expected trips per pickup cell, weekday and half hour for the week after the data.

    Columns: week_start, cell_x, cell_y, weekday, slot ('HH:MM'),
    expected_trips, decay (the learned one) and backtest_mse.
    """
    weeks, counts = _weekly(trips)
    if not weeks:
        raise ValueError("forecasting needs at least one complete week of trips")
    scores = _backtest(counts, weeks, decays)
    decay, mse = min(scores, key=lambda s: (s[1], s[0])) if scores else (decays[len(decays) // 2], None)
    rates = cell_rates(counts, weeks, F.lit(decay))
    # At most 7 x 48 shares, whatever the data size: expanded per cell from a
    # literal array, so each cell row turns into its own slot rows in place.
    shares = slot_shares(counts).collect()
    slots = F.array(
        *[F.struct(F.lit(r["weekday"]).alias("weekday"), F.lit(r["slot"]).alias("slot"),
                   F.lit(r["share"]).alias("share")) for r in shares]
    )
    forecast = rates.select(*CELL, "rate", F.explode(slots).alias("_s")).select(*CELL, "rate", "_s.*")
    return forecast.select(
        F.lit(weeks[-1] + timedelta(days=7)).alias("week_start"),
        *CELL,
        "weekday",
        clock_label(F.col("slot").cast("bigint") * F.lit(SLOT_MICROS)).alias("slot"),
        (F.col("rate") * F.col("share")).alias("expected_trips"),
        F.lit(decay).alias("decay"),
        F.lit(mse).cast("double").alias("backtest_mse"),
    )

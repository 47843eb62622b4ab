"""Pairing rows with the many anchors whose windows contain them.

Answering one question per anchor for thousands of anchors must not scan the
trips once per anchor, nor compare every trip with every anchor. Each row
instead carries the closed interval ``[lo, hi]`` (microseconds) of anchors
whose window holds it; that interval is never longer than the window. Rows are
then paired with anchors either

* on a regular grid of anchors, by expanding the interval into the grid
  points it covers (a bounded ``sequence``, at most window / step + 1 points);
* or with an arbitrary table of anchors, by an equi-join on a time bucket as
  wide as the window: an anchor can only match rows whose ``lo`` falls in its
  own bucket or the one before, so anchors are expanded into two buckets and
  the exact bounds are applied after the join.

The same two methods work on the clock (time of day) for recurring windows,
with buckets wrapping at midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.clock import MICROS_PER_DAY, micros
from tripgrid.operators.joins import broadcast_if_small

# Anchor tables up to this many rows are broadcast to the trips, which then
# pair with anchors where they are read, without shuffling any trip.
MAX_BROADCAST_ANCHORS = 1_000_000


def _maybe_broadcast(anchors: DataFrame, broadcast: bool | None) -> DataFrame:
    if broadcast is None:
        return broadcast_if_small(anchors, 2 * MAX_BROADCAST_ANCHORS)
    return F.broadcast(anchors) if broadcast else anchors


def floor_div(a: Column, b: int) -> Column:
    """Exact floor division of a bigint column by a positive constant."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def ceil_div(a: Column, b: int) -> Column:
    """Exact ceiling division of a bigint column by a positive constant."""
    return -floor_div(-a, b)


def _grid_points(lo: Column, hi: Column, first: int, last: int | None, step: int) -> Column:
    """Array of grid points ``first + n * step`` inside ``[lo, hi]`` (and <= last)."""
    start = F.greatest(lo, F.lit(first))
    stop = hi if last is None else F.least(hi, F.lit(last))
    n0 = ceil_div(start - F.lit(first), step)
    n1 = floor_div(stop - F.lit(first), step)
    seq = F.sequence(n0, n1)
    points = F.transform(seq, lambda n: n * F.lit(step) + F.lit(first))
    return F.when(n0 <= n1, points).otherwise(F.array().cast("array<bigint>"))


def pair_with_grid(
    rows: DataFrame, lo: Column, hi: Column, first: int, last: int, step: int, name: str = "anchor"
) -> DataFrame:
    """Rows repeated once per grid anchor in ``[lo, hi]``; adds timestamp ``name``.

    Anchors are ``first, first + step, ... <= last`` in microseconds.
    """
    points = _grid_points(lo, hi, first, last, step)
    return rows.withColumn("_a", F.explode(points)).withColumn(name, F.timestamp_micros("_a")).drop("_a")


def pair_with_anchors(
    rows: DataFrame, lo: Column, hi: Column, anchors: DataFrame, span: int, broadcast: bool | None = None
) -> DataFrame:
    """Rows paired with every anchor of ``anchors`` that lies in ``[lo, hi]``.

    ``anchors`` holds distinct anchors in a timestamp column ``anchor`` (other
    columns ride along); ``span`` bounds ``hi - lo`` in microseconds. The join
    is an equi-join on a bucket of width ``span``. The anchor side is
    broadcast when ``broadcast`` says so, or, when it is None, after a
    bounded count shows it small; otherwise both sides shuffle on the bucket.
    """
    r = rows.withColumns({"_lo": lo, "_hi": hi}).where(F.col("_lo") <= F.col("_hi"))
    r = r.withColumn("_b", floor_div(F.col("_lo"), span))
    a = anchors.withColumn("_am", micros("anchor"))
    a = a.withColumn("_b", F.explode(F.array(floor_div(F.col("_am"), span) - 1, floor_div(F.col("_am"), span))))
    a = _maybe_broadcast(a, broadcast)
    joined = r.join(a, "_b").where((F.col("_am") >= F.col("_lo")) & (F.col("_am") <= F.col("_hi")))
    return joined.drop("_lo", "_hi", "_b", "_am")


def clock_arc(first: Column, second: Column | None, length: int) -> tuple[Column, Column]:
    """Arc of window-end clock times whose window ``[h - length, h]`` holds the times.

    ``first`` and ``second`` are times of day in microseconds (``second`` may
    be None for a single time). Returns ``(start, end)`` with ``start`` in
    ``[0, day)`` and ``end`` possibly past midnight; ``start > end`` when no
    window of that length holds both times.
    """
    if second is None:
        return first, first + F.lit(length)
    day = F.lit(MICROS_PER_DAY)
    span = F.lit(length)
    ahead = F.pmod(second - first, day)  # how far the second time is after the first
    second_later = ahead <= span
    fits = second_later | (ahead >= day - span)
    # Positions unwrapped around the first time ...
    start = first + F.when(second_later, ahead).otherwise(F.lit(0))
    end = first + span + F.when(second_later, F.lit(0)).otherwise(ahead - day)
    # ... then shifted back into one day (only a later second time can pass midnight).
    shift = F.when(second_later & (first + ahead >= day), day).otherwise(F.lit(0))
    # Empty arc (no window holds both): start after end.
    return F.when(fits, start - shift).otherwise(F.lit(1)), F.when(fits, end - shift).otherwise(F.lit(0))


def pair_with_clock_grid(rows: DataFrame, start: Column, end: Column, step: int, name: str = "clock") -> DataFrame:
    """Rows repeated once per clock time ``n * step`` (mod day) inside the arc.

    Adds ``name`` as microseconds since midnight.
    """
    points = _grid_points(start, end, 0, None, step)
    return rows.withColumn("_c", F.explode(points)).withColumn(name, F.pmod("_c", F.lit(MICROS_PER_DAY))).drop("_c")


def pair_with_clock_anchors(
    rows: DataFrame,
    start: Column,
    end: Column,
    anchors: DataFrame,
    span: int,
    broadcast: bool | None = None,
    on: tuple[str, ...] = (),
) -> DataFrame:
    """Rows paired with every anchor whose ``clock`` (micros of day) is in the arc.

    The arc may run past midnight; an anchor matches at ``clock`` or at
    ``clock + day``. Equi-join on a wrapped bucket of width ``span`` (the
    longest arc) and on the columns ``on`` present in both sides (such as a
    weekday), then the exact test.
    """
    if MICROS_PER_DAY % span:
        raise ValueError("span must divide a day")
    buckets = MICROS_PER_DAY // span
    # No prefilter on the arc: an empty arc matches no anchor anyway, and a
    # filter here would be pushed into the scan with the arc inlined. The
    # bucket is non-nullable, so no null check on it is inferred either.
    r = rows.withColumns({"_s": start, "_e": end})
    r = r.withColumn("_b", F.coalesce(floor_div(F.col("_s"), span), F.lit(0).cast("bigint")))
    a = anchors.withColumn(
        "_b",
        F.explode(
            F.array(
                F.pmod(floor_div(F.col("clock"), span) - 1, F.lit(buckets)),
                floor_div(F.col("clock"), span),
            )
        ),
    )
    a = _maybe_broadcast(a, broadcast)
    c = F.col("clock")
    inside = ((c >= F.col("_s")) & (c <= F.col("_e"))) | (
        (c + F.lit(MICROS_PER_DAY) >= F.col("_s")) & (c + F.lit(MICROS_PER_DAY) <= F.col("_e"))
    )
    return r.join(a, ["_b", *on]).where(inside).drop("_s", "_e", "_b")

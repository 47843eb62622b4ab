"""Row filters for absolute and recurring time windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.clock import (
    in_clock_window,
    in_closed_window,
    in_trailing_window,
    time_of_day,
    to_micros,
    window_end_weekday,
)

HALF_HOUR = timedelta(minutes=30)
QUARTER_HOUR = timedelta(minutes=15)


def completed_within(trips: DataFrame, at: Column, window: timedelta = HALF_HOUR) -> DataFrame:
    """Trips whose pickup and drop-off both lie in ``[at - window, at]``.

    Also bounds ``pickup_date`` so that a table stored by pickup date is
    pruned to the one or two dates the window touches.
    """
    return trips.where(
        in_closed_window("pickup_datetime", at, window)
        & in_closed_window("dropoff_datetime", at, window)
        & F.col("pickup_date").between(F.to_date(at - F.lit(window)), F.to_date(at))
    )


def trailing_window(trips: DataFrame, ts: str, at: Column, window: timedelta) -> DataFrame:
    """Rows whose ``ts`` lies in ``(at - window, at]``."""
    return trips.where(in_trailing_window(ts, at, window))


def on_weekday(trips: DataFrame, weekday: int) -> DataFrame:
    """Rows whose stored pickup weekday (Monday 0) equals ``weekday``.

    The same test on ``pickup_date`` lets a table stored by date skip the
    other six days' partitions.
    """
    return trips.where((F.col("day_of_week") == F.lit(weekday)) & (F.weekday("pickup_date") == F.lit(weekday)))


def counted_on_weekday(trips: DataFrame, at: Column, weekday: int, window: timedelta = HALF_HOUR) -> DataFrame:
    """Trips that count for ``weekday`` in the area ranking whose windows end at ``tod(at)``.

    The same rule as ``counted_weekday``, written so that a fixed ``at`` leaves
    plain tests of the weekday: of a table stored by date, only that weekday is
    read, and the day before if the window reaches back over midnight.
    """
    def own(day: int) -> Column:
        return (F.col("day_of_week") == F.lit(day)) & (F.weekday("pickup_date") == F.lit(day))

    over_midnight = time_of_day(at) < F.lit(to_micros(window))
    late = time_of_day("pickup_datetime") > time_of_day(at)
    on_time = own(weekday) & (~over_midnight | ~late)
    return trips.where(on_time | (over_midnight & late & own((weekday - 1) % 7)))


def in_recurring_window(
    trips: DataFrame, at: Column, weekday: int, window: timedelta | None = HALF_HOUR, wrap: bool = True
) -> DataFrame:
    """Trips inside the recurring window that ends at ``tod(at)`` on weekday ``weekday``.

    Both pickup and drop-off times of day must lie in the clock range. With
    ``wrap`` the range may cross midnight and the weekday tested is that of
    the day the window ends; without it the pickup's own weekday is tested.
    ``window=None`` keeps the whole day of the pickup's weekday.
    """
    if window is None:
        return on_weekday(trips, weekday)
    both = in_clock_window("pickup_datetime", at, window, wrap) & in_clock_window(
        "dropoff_datetime", at, window, wrap
    )
    if not wrap:
        return on_weekday(trips, weekday).where(both)
    prev = (weekday - 1) % 7
    return trips.where(
        both
        & F.weekday("pickup_date").isin(weekday, prev)
        & (window_end_weekday("pickup_datetime", at) == F.lit(weekday))
    )

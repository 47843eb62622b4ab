"""Time expressions: anchors, windows on the clock, and closeness weights.

Trip times are wall-clock times stored as timestamps that read correctly in a
UTC session. Everything here works on the microsecond count of a timestamp, so
times of day keep their fractions of a second and no expression depends on
the session time zone. The jobs still pin the session to UTC (see
``tripgrid.plans.common``) so that dates and weekdays read as wall-clock ones.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(value: datetime | str | timedelta) -> int:
    """Microseconds of a wall-clock instant (read as UTC) or of a duration."""
    if isinstance(value, timedelta):
        return (value.days * 86_400 + value.seconds) * MICROS_PER_SECOND + value.microseconds
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return to_micros(value - _EPOCH)


def instant(value: datetime | str) -> Column:
    """A timestamp literal for a wall-clock instant, independent of time zones.

    A naive ``datetime`` or ``'YYYY-MM-DD HH:MM:SS'`` text is taken as wall-clock
    time. The result constant-folds, so filters on it reach the Parquet scan.
    """
    return F.timestamp_micros(F.lit(to_micros(value)))


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column (bigint)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(ts)


def time_of_day(ts: Column | str) -> Column:
    """Microseconds since midnight, fractions of a second included."""
    return F.pmod(micros(ts), F.lit(MICROS_PER_DAY))


def day_of_week(ts: Column | str) -> Column:
    """Weekday with Monday 0 to Sunday 6 (int); null stays null."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.weekday(ts).cast("int")


def in_closed_window(ts: Column | str, at: Column, length: timedelta) -> Column:
    """``ts`` lies in ``[at - length, at]``, both bounds included."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= at - F.lit(length)) & (ts <= at)


def in_trailing_window(ts: Column | str, at: Column, length: timedelta) -> Column:
    """``ts`` lies in ``(at - length, at]``: open at the start, closed at the end."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts > at - F.lit(length)) & (ts <= at)


def in_clock_window(ts: Column | str, at: Column, length: timedelta, wrap: bool = True) -> Column:
    """Time of day of ``ts`` lies in ``[tod(at) - length, tod(at)]`` on any date.

    With ``wrap`` a range that starts before midnight covers the end of the
    previous evening and the start of the day. Without it the start is the
    time of day of ``at - length``, so such a range starts after it ends and
    matches nothing, as the original clock test did.
    """
    tod = time_of_day(ts)
    end = time_of_day(at)
    span = F.lit(to_micros(length))
    if not wrap:
        start = time_of_day(at - F.lit(length))
        return (tod >= start) & (tod <= end)
    start = end - span
    return F.when(start >= 0, (tod >= start) & (tod <= end)).otherwise(
        (tod >= start + F.lit(MICROS_PER_DAY)) | (tod <= end)
    )


def window_end_weekday(pickup: Column | str, at: Column) -> Column:
    """Weekday of the day on which the clock window holding ``pickup`` ends.

    That is the pickup's own date, or the next date when the pickup's time of
    day is after the window's end (the pickup then lies in the previous
    evening's part of a window that wraps past midnight).
    """
    pickup = F.col(pickup) if isinstance(pickup, str) else pickup
    shift = F.when(time_of_day(pickup) > time_of_day(at), F.lit(1)).otherwise(F.lit(0))
    return F.pmod(day_of_week(pickup) + shift, F.lit(7)).cast("int")


def counted_weekday(own: Column, pickup: Column, clock: Column, window: int) -> Column:
    """Weekday for which a trip counts in the recurring area ranking that ends at ``clock``.

    ``own`` is the pickup's weekday; ``pickup`` and ``clock`` are times of day
    and ``window`` a length, all in microseconds. Where the window reaches back
    over midnight, a pickup later in the day than ``clock`` counts for the next day.
    """
    late = (clock < F.lit(window)) & (pickup > clock)
    return F.when(late, F.pmod(own + 1, F.lit(7))).otherwise(own).cast("int")


def window_day(ts: Column | str, clock: Column) -> Column:
    """One instant for all times in the clock window that ends at ``clock`` on the same day.

    It is the window's end for a time exactly there, and a microsecond less
    for earlier ones: both are then less than a number of days from an anchor
    at ``clock`` whenever the time itself is.
    """
    ahead = F.pmod(clock - time_of_day(ts), F.lit(MICROS_PER_DAY))
    return F.timestamp_micros(micros(ts) + F.when(ahead > 0, ahead - 1).otherwise(F.lit(0)))


def month_relevance(ts: Column | str, at: Column, days: int = 30) -> Column:
    """2 if ``ts`` is strictly less than ``days`` x 24 hours from ``at``, else 1."""
    gap = F.abs(micros(ts) - micros(at))
    return F.when(gap < F.lit(days * MICROS_PER_DAY), F.lit(2)).otherwise(F.lit(1)).cast("int")


# Weekly influence tiers of the seasonal area ranking: a drop-off less than 7
# days from the anchor weighs 1.0, less than 14 days 0.75, less than 21 days 0.5.
THREE_WEEK_TIERS: tuple[tuple[int, float], ...] = ((7, 1.0), (14, 0.75), (21, 0.5))
# The four tiers the written method describes, adding 0.25 below 28 days.
FOUR_WEEK_TIERS: tuple[tuple[int, float], ...] = ((7, 1.0), (14, 0.75), (21, 0.5), (28, 0.25))


def tiered_influence(
    ts: Column | str,
    at: Column,
    tiers: tuple[tuple[int, float], ...] = THREE_WEEK_TIERS,
    otherwise: float | None = None,
) -> Column:
    """Step weight by distance in days from ``at``, in either direction.

    ``tiers`` are ``(days, weight)`` pairs in increasing order of days; the
    first pair with ``abs(ts - at) < days`` gives the weight (strict bounds).
    Beyond the last tier the weight is ``otherwise`` (null by default, which
    means the row carries no weight in a mean). A null ``ts`` gives null.
    """
    gap = F.abs(micros(ts) - micros(at))
    expr = None
    for days, weight in tiers:
        cond = gap < F.lit(days * MICROS_PER_DAY)
        expr = F.when(cond, F.lit(float(weight))) if expr is None else expr.when(cond, F.lit(float(weight)))
    fallback = F.lit(None).cast("double") if otherwise is None else F.lit(float(otherwise))
    expr = expr.otherwise(F.when(gap.isNotNull(), fallback))
    return expr.cast("double")

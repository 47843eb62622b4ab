"""Route rankings: frequent routes in one window, in a recurring window, and
for many anchors at once."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.clock import (
    MICROS_PER_DAY,
    day_of_week,
    micros,
    month_relevance,
    time_of_day,
    to_micros,
    window_day,
)
from tripgrid.operators.anchors import (
    MAX_BROADCAST_ANCHORS,
    clock_arc,
    floor_div,
    pair_with_anchors,
    pair_with_clock_grid,
    pair_with_grid,
)
from tripgrid.operators.joins import broadcast_if_small, has_at_most, spread
from tripgrid.operators.prepare import prepare_plain_trips
from tripgrid.operators.ranking import ROUTE, route_order, top_k
from tripgrid.operators.routes import ROUTE_COLUMNS, route_counts, weighted_route_counts
from tripgrid.operators.windows import completed_within, in_recurring_window
from tripgrid.plans.ingest import PARSED_TRIP_LINES_SQL, PREPARED_FARE_TRIPS_SQL
from tripgrid.sources.readers import read_plain_trips
from tripgrid.plans.common import (
    DEFAULT_AT,
    DEFAULT_FIRST_ANCHOR,
    DEFAULT_LAST_ANCHOR,
    DEFAULT_MONTH_AT,
    DEFAULT_WEEKDAY,
    HALF_HOUR,
    TOP_K,
    as_instant,
)

RANKED_ROUTE_COLUMNS = ("rank",) + ROUTE_COLUMNS


def route_counts_at(trips: DataFrame, at: str | datetime | Column = DEFAULT_AT, window: timedelta = HALF_HOUR):
    """Every route with its trip count among trips wholly inside ``[at - window, at]``."""
    return route_counts(completed_within(trips, as_instant(at), window)).select(*ROUTE_COLUMNS)


def frequent_routes(
    trips: DataFrame, at: str | datetime | Column = DEFAULT_AT, window: timedelta = HALF_HOUR, k: int = TOP_K
) -> DataFrame:
    """Top ``k`` routes among trips that started and ended in ``[at - window, at]``.

    Ordered by frequency, then the four cells ascending; ``rank`` from 0.
    """
    counts = route_counts_at(trips, at, window)
    return top_k(counts, route_order(), k).select(*RANKED_ROUTE_COLUMNS)


def seasonal_frequent_routes(
    trips: DataFrame,
    at: str | datetime | Column = DEFAULT_MONTH_AT,
    weekday: int = DEFAULT_WEEKDAY,
    window: timedelta | None = HALF_HOUR,
    k: int = TOP_K,
    wrap: bool = True,
    relevance_days: int = 30,
) -> DataFrame:
    """Top ``k`` routes in a recurring weekday and clock window over all dates.

    Trips whose pickup is strictly less than ``relevance_days`` days from
    ``at`` count twice. ``window=None`` uses the whole day; ``wrap=False``
    keeps the original clock test, under which windows that cross midnight
    match nothing.
    """
    at = as_instant(at)
    rows = in_recurring_window(trips, at, weekday, window, wrap)
    counts = weighted_route_counts(rows, month_relevance("pickup_datetime", at, relevance_days))
    return top_k(counts, route_order(), k).select(*RANKED_ROUTE_COLUMNS)


def frequent_routes_from_csv(
    spark, paths: str | list[str], at: str | datetime = DEFAULT_AT, clean: bool = False, k: int = TOP_K,
    header: bool = False,
) -> DataFrame:
    """``frequent_routes`` straight from raw 13-column CSV files, in one plan.

    Without ``clean`` no cleaning rule or grid box applies: rows with null
    cells form their own routes, as the one-file script does.
    """
    trips = prepare_plain_trips(read_plain_trips(spark, paths, header=header), clean=clean)
    return frequent_routes(trips, at, k=k)


def _completion_interval(window: timedelta) -> tuple[Column, Column]:
    """Anchors whose closed window holds both pickup and drop-off."""
    p, d = micros("pickup_datetime"), micros("dropoff_datetime")
    return F.greatest(p, d), F.least(p, d) + F.lit(to_micros(window))


def frequent_routes_every_window(
    trips: DataFrame,
    first: str | datetime = DEFAULT_FIRST_ANCHOR,
    last: str | datetime = DEFAULT_LAST_ANCHOR,
    step: timedelta = HALF_HOUR,
    window: timedelta = HALF_HOUR,
    k: int = TOP_K,
) -> DataFrame:
    """``frequent_routes`` at every anchor ``first, first + step, ... <= last``.

    One pass: each trip is repeated for the (at most window / step + 1)
    anchors whose window holds it, then counted per anchor and route.
    """
    lo, hi = _completion_interval(window)
    rows = trips.select(*ROUTE, "pickup_datetime", "dropoff_datetime")
    paired = pair_with_grid(rows, lo, hi, to_micros(first), to_micros(last), to_micros(step))
    counts = route_counts(paired, ["anchor"])
    return top_k(counts, route_order(), k, ["anchor"]).select("anchor", *RANKED_ROUTE_COLUMNS)


def frequent_routes_at_anchors(
    trips: DataFrame, anchors: DataFrame, window: timedelta = HALF_HOUR, k: int = TOP_K
) -> DataFrame:
    """``frequent_routes`` for every distinct ``anchor`` of a table, in one pass.

    Columns: anchor, rank, the route and frequency.
    """
    lo, hi = _completion_interval(window)
    rows = trips.select(*ROUTE, "pickup_datetime", "dropoff_datetime")
    small = has_at_most(anchors, MAX_BROADCAST_ANCHORS)
    paired = pair_with_anchors(rows, lo, hi, anchors.select("anchor"), to_micros(window), small)
    counts = route_counts(paired, ["anchor"])
    return top_k(counts, route_order(), k, ["anchor"]).select("anchor", *RANKED_ROUTE_COLUMNS)


def _trip_arc(window: timedelta) -> tuple[Column, Column, Column]:
    """Clock arc of window ends holding both trip times, and the pickup's clock."""
    a, b = time_of_day("pickup_datetime"), time_of_day("dropoff_datetime")
    start, end = clock_arc(a, b, to_micros(window))
    return start, end, a


def _end_weekday(clock: Column) -> Column:
    """Weekday of the day the window ending at ``clock`` ends, for the row's pickup."""
    shift = F.when(time_of_day("pickup_datetime") > clock, F.lit(1)).otherwise(F.lit(0))
    return F.pmod(day_of_week("pickup_datetime") + shift, F.lit(7)).cast("int")


def seasonal_routes_at_anchors(
    trips: DataFrame, anchors: DataFrame, window: timedelta = HALF_HOUR, k: int = TOP_K, relevance_days: int = 30
) -> DataFrame:
    """``seasonal_frequent_routes`` for every distinct (anchor, weekday) of a table.

    Anchors that differ in their date alone share their trips: these are paired
    with clock times and counted per route and day first. Each anchor then weighs
    the counts by the distance of the day. Trips are dealt once to the weekdays and
    spans of the clock whose anchors may see them; all counting happens where they lie.
    Columns: anchor, weekday, rank, the route and frequency.
    """
    width = to_micros(window)
    if MICROS_PER_DAY % width:
        raise ValueError("the window must divide a day")
    start, end, _ = _trip_arc(window)
    # A window holding the trip ends on the pickup's day or the next one:
    # both weekdays join as keys, and the exact one is checked after.
    dow = day_of_week("pickup_datetime")
    candidates = F.array(dow, F.pmod(dow + F.lit(1), F.lit(7)).cast("int"))
    span = lambda clock: floor_div(F.pmod(clock, F.lit(MICROS_PER_DAY)), width)
    # Trips that no window holds have an empty arc and go nowhere.
    spans = F.when(F.col("start") <= F.col("end"), F.array_distinct(F.array(span(F.col("start")), span(F.col("end")))))
    rows = trips.select(*ROUTE, "pickup_datetime", start.alias("start"), end.alias("end"))
    rows = rows.select("*", F.explode(spans).alias("span")).select("*", F.explode(candidates).alias("weekday"))
    when = ["weekday", "span", "clock"]
    keyed = anchors.select("anchor", "weekday").withColumn("clock", time_of_day("anchor")).withColumn("span", span(F.col("clock")))
    keyed = broadcast_if_small(keyed, MAX_BROADCAST_ANCHORS)
    times = broadcast_if_small(keyed.select(*when).distinct(), MAX_BROADCAST_ANCHORS)
    clock = F.col("clock")
    inside = clock.between(F.col("start"), F.col("end")) | (clock + F.lit(MICROS_PER_DAY)).between(F.col("start"), F.col("end"))
    paired = spread(rows, "weekday", "span").join(times, ["weekday", "span"]).where(inside & (_end_weekday(clock) == F.col("weekday")))
    daily = route_counts(paired.withColumn("_day", window_day("pickup_datetime", clock)), [*when, "_day"])
    weight = month_relevance("_day", F.col("anchor"), relevance_days) * F.col("frequency")
    by = [*when, "anchor"]
    counts = weighted_route_counts(daily.join(keyed, when), weight, by)
    return top_k(counts, route_order(), k, by).select("anchor", "weekday", *RANKED_ROUTE_COLUMNS)


def seasonal_route_week_profile(
    trips: DataFrame,
    month_start: str | datetime = "2013-01-01 00:00:00",
    step: timedelta = HALF_HOUR,
    window: timedelta = HALF_HOUR,
    k: int = TOP_K,
    relevance_days: int = 30,
) -> DataFrame:
    """``seasonal_frequent_routes`` for every weekday and every clock step of the day.

    The anchor of clock ``h`` is ``month_start + h``. Columns: weekday, clock
    ('HH:MM'), rank, the route and frequency.
    """
    start, end, _ = _trip_arc(window)
    rows = trips.select(*ROUTE, "pickup_datetime", "dropoff_datetime")
    paired = pair_with_clock_grid(rows, start, end, to_micros(step), "clock")
    anchor = F.timestamp_micros(F.lit(to_micros(month_start)) + F.col("clock"))
    paired = paired.withColumns({"weekday": _end_weekday(F.col("clock")), "anchor": anchor})
    weight = month_relevance("pickup_datetime", F.col("anchor"), relevance_days)
    counts = weighted_route_counts(paired, weight, ["weekday", "clock"])
    ranked = top_k(counts, route_order(), k, ["weekday", "clock"])
    return ranked.select("weekday", clock_label(F.col("clock")).alias("clock"), *RANKED_ROUTE_COLUMNS)


def clock_label(clock: Column) -> Column:
    """'HH:MM' text of a time of day in microseconds."""
    minutes = (F.pmod(clock, F.lit(MICROS_PER_DAY)) / F.lit(60_000_000)).cast("bigint")
    return F.format_string("%02d:%02d", (minutes / 60).cast("int"), (minutes % 60).cast("int"))


# --- reference SQL (DuckDB, default parameters) -----------------------------------


_ROUTE_RANK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, pickup_x, pickup_y, dropoff_x, dropoff_y) - 1 AS INTEGER)
         AS rank, pickup_x, pickup_y, dropoff_x, dropoff_y, CAST(frequency AS BIGINT) AS frequency
FROM counts
ORDER BY rank
LIMIT 10
"""

# Route counts of trips wholly inside [09:15, 09:45] on 2013-01-01.
ROUTE_COUNTS_AT_SQL = (
    PREPARED_FARE_TRIPS_SQL
    + """
, counts AS (
  SELECT pickup_x, pickup_y, dropoff_x, dropoff_y, CAST(count(*) AS BIGINT) AS frequency
  FROM prepared
  WHERE pickup_datetime BETWEEN TIMESTAMP '2013-01-01 09:15:00' AND TIMESTAMP '2013-01-01 09:45:00'
    AND dropoff_datetime BETWEEN TIMESTAMP '2013-01-01 09:15:00' AND TIMESTAMP '2013-01-01 09:45:00'
  GROUP BY ALL
)
"""
)

FREQUENT_ROUTES_SQL = ROUTE_COUNTS_AT_SQL + _ROUTE_RANK_SQL


def _seasonal_routes_sql(clock_filter: str, prepared_sql: str = PREPARED_FARE_TRIPS_SQL) -> str:
    return (
        prepared_sql
        + f"""
, params AS (SELECT TIMESTAMP '2013-01-01 11:00:00' AS t, 1 AS w, CAST(1800000000 AS BIGINT) AS span)
, clocked AS (
  SELECT prepared.*, params.*,
         epoch_us(pickup_datetime) % 86400000000 AS tp,
         epoch_us(dropoff_datetime) % 86400000000 AS td,
         epoch_us(t) % 86400000000 AS te
  FROM prepared, params
)
, picked AS (
  SELECT *, CASE WHEN abs(epoch_us(pickup_datetime) - epoch_us(t)) < 30 * CAST(86400000000 AS BIGINT)
                 THEN 2 ELSE 1 END AS weight
  FROM clocked
  WHERE {clock_filter}
)
, counts AS (
  SELECT pickup_x, pickup_y, dropoff_x, dropoff_y, CAST(sum(weight) AS BIGINT) AS frequency
  FROM picked GROUP BY ALL
)
"""
        + _ROUTE_RANK_SQL
    )


# Recurring window ending at 11:00 on Tuesdays (weekday of the window's end
# day), wrapping past midnight when the range starts the day before.
SEASONAL_FREQUENT_ROUTES_SQL = _seasonal_routes_sql(
    """
    CASE WHEN te - span >= 0
         THEN tp BETWEEN te - span AND te AND td BETWEEN te - span AND te
         ELSE (tp >= te - span + 86400000000 OR tp <= te) AND (td >= te - span + 86400000000 OR td <= te)
    END
    AND (day_of_week + CASE WHEN tp > te THEN 1 ELSE 0 END) % 7 = w
"""
)

# The original clock test: the range starts at the time of day of t - 30 min.
SEASONAL_FREQUENT_ROUTES_NO_WRAP_SQL = _seasonal_routes_sql(
    """
    tp BETWEEN epoch_us(t - INTERVAL 30 MINUTE) % 86400000000 AND te
    AND td BETWEEN epoch_us(t - INTERVAL 30 MINUTE) % 86400000000 AND te
    AND day_of_week = w
"""
)

SEASONAL_FREQUENT_ROUTES_WHOLE_DAY_SQL = _seasonal_routes_sql("day_of_week = w")


def routes_at_anchors_sql(anchors_sql: str) -> str:
    """Reference SQL: top ten routes for every anchor of ``anchors_sql`` (one column ``anchor``)."""
    return (
        PREPARED_FARE_TRIPS_SQL
        + f"""
, anchors AS ({anchors_sql})
, counts AS (
  SELECT a.anchor, p.pickup_x, p.pickup_y, p.dropoff_x, p.dropoff_y, count(*) AS frequency
  FROM anchors a JOIN prepared p
    ON p.pickup_datetime BETWEEN a.anchor - INTERVAL 30 MINUTE AND a.anchor
   AND p.dropoff_datetime BETWEEN a.anchor - INTERVAL 30 MINUTE AND a.anchor
  GROUP BY ALL
)
, ranked AS (
  SELECT anchor,
         CAST(row_number() OVER (PARTITION BY anchor
              ORDER BY frequency DESC, pickup_x, pickup_y, dropoff_x, dropoff_y) - 1 AS INTEGER) AS rank,
         pickup_x, pickup_y, dropoff_x, dropoff_y, CAST(frequency AS BIGINT) AS frequency
  FROM counts
)
"""
    )


# Half-hour anchors from 2013-01-01 00:30 to 2013-04-01 00:00, both included.
EVERY_HALF_HOUR_SQL = (
    "SELECT unnest(generate_series(TIMESTAMP '2013-01-01 00:30:00', TIMESTAMP '2013-04-01 00:00:00',"
    " INTERVAL 30 MINUTE)) AS anchor"
)

FREQUENT_ROUTES_EVERY_WINDOW_SQL = routes_at_anchors_sql(EVERY_HALF_HOUR_SQL) + "SELECT * FROM ranked WHERE rank < 10"


def seasonal_routes_at_clock_anchors_sql(anchors_sql: str) -> str:
    """Reference SQL: recurring-window top ten routes per (anchor, weekday) of ``anchors_sql``."""
    return (
        PREPARED_FARE_TRIPS_SQL
        + f"""
, anchors AS (SELECT anchor, weekday, epoch_us(anchor) % 86400000000 AS te FROM ({anchors_sql}))
, clocked AS (
  SELECT *, epoch_us(pickup_datetime) % 86400000000 AS tp, epoch_us(dropoff_datetime) % 86400000000 AS td
  FROM prepared
)
, picked AS (
  SELECT a.anchor, a.weekday, c.pickup_x, c.pickup_y, c.dropoff_x, c.dropoff_y,
         CASE WHEN abs(epoch_us(c.pickup_datetime) - epoch_us(a.anchor)) < 30 * CAST(86400000000 AS BIGINT)
              THEN 2 ELSE 1 END AS weight
  FROM anchors a JOIN clocked c ON
    CASE WHEN a.te - 1800000000 >= 0
         THEN c.tp BETWEEN a.te - 1800000000 AND a.te AND c.td BETWEEN a.te - 1800000000 AND a.te
         ELSE (c.tp >= a.te - 1800000000 + 86400000000 OR c.tp <= a.te)
          AND (c.td >= a.te - 1800000000 + 86400000000 OR c.td <= a.te)
    END
    AND (c.day_of_week + CASE WHEN c.tp > a.te THEN 1 ELSE 0 END) % 7 = a.weekday
)
, counts AS (
  SELECT anchor, weekday, pickup_x, pickup_y, dropoff_x, dropoff_y, sum(weight) AS frequency
  FROM picked GROUP BY ALL
)
, ranked AS (
  SELECT anchor, weekday,
         CAST(row_number() OVER (PARTITION BY anchor, weekday
              ORDER BY frequency DESC, pickup_x, pickup_y, dropoff_x, dropoff_y) - 1 AS INTEGER) AS rank,
         pickup_x, pickup_y, dropoff_x, dropoff_y, CAST(frequency AS BIGINT) AS frequency
  FROM counts
)
"""
    )


# Every weekday and every half hour of the day, anchored on 2013-01-01.
WEEK_OF_HALF_HOURS_SQL = (
    "SELECT TIMESTAMP '2013-01-01 00:00:00' + h * INTERVAL 30 MINUTE AS anchor, CAST(w AS INTEGER) AS weekday"
    " FROM range(48) AS t(h), range(7) AS u(w)"
)

SEASONAL_ROUTE_WEEK_PROFILE_SQL = seasonal_routes_at_clock_anchors_sql(WEEK_OF_HALF_HOURS_SQL) + """
SELECT weekday, strftime(anchor, '%H:%M') AS clock, rank, pickup_x, pickup_y, dropoff_x, dropoff_y, frequency
FROM ranked WHERE rank < 10
"""


def _plain_routes_sql(body: str) -> str:
    return PARSED_TRIP_LINES_SQL + body


FREQUENT_ROUTES_PLAIN_SQL = _plain_routes_sql(
    """
, counts AS (
  SELECT pickup_x, pickup_y, dropoff_x, dropoff_y, CAST(count(*) AS BIGINT) AS frequency
  FROM prepared
  WHERE pickup_datetime BETWEEN TIMESTAMP '2013-01-01 09:15:00' AND TIMESTAMP '2013-01-01 09:45:00'
    AND dropoff_datetime BETWEEN TIMESTAMP '2013-01-01 09:15:00' AND TIMESTAMP '2013-01-01 09:45:00'
  GROUP BY ALL
)
"""
    + _ROUTE_RANK_SQL
)

# Routes straight from the raw lines: no cleaning, null cells are their own
# routes and sort first.
FREQUENT_ROUTES_FROM_LINES_SQL = _plain_routes_sql(
    """
, counts AS (
  SELECT pickup_x, pickup_y, dropoff_x, dropoff_y, CAST(count(*) AS BIGINT) AS frequency
  FROM gridded
  WHERE pickup_datetime BETWEEN TIMESTAMP '2013-01-01 09:15:00' AND TIMESTAMP '2013-01-01 09:45:00'
    AND dropoff_datetime BETWEEN TIMESTAMP '2013-01-01 09:15:00' AND TIMESTAMP '2013-01-01 09:45:00'
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, pickup_x NULLS FIRST, pickup_y NULLS FIRST,
                               dropoff_x NULLS FIRST, dropoff_y NULLS FIRST) - 1 AS INTEGER) AS rank,
       pickup_x, pickup_y, dropoff_x, dropoff_y, frequency
FROM counts
ORDER BY rank
LIMIT 10
"""
)

# Every five-minute anchor from 2013-01-01 00:05 to 2013-04-01 00:00.
EVERY_FIVE_MINUTES_SQL = (
    "SELECT unnest(generate_series(TIMESTAMP '2013-01-01 00:05:00', TIMESTAMP '2013-04-01 00:00:00',"
    " INTERVAL 5 MINUTE)) AS anchor"
)

STREAM_FREQUENT_ROUTES_SQL = routes_at_anchors_sql(EVERY_FIVE_MINUTES_SQL) + "SELECT * FROM ranked WHERE rank < 10"


SEASONAL_FREQUENT_ROUTES_PLAIN_SQL = _seasonal_routes_sql(
    """
    CASE WHEN te - span >= 0
         THEN tp BETWEEN te - span AND te AND td BETWEEN te - span AND te
         ELSE (tp >= te - span + 86400000000 OR tp <= te) AND (td >= te - span + 86400000000 OR td <= te)
    END
    AND (day_of_week + CASE WHEN tp > te THEN 1 ELSE 0 END) % 7 = w
""",
    PARSED_TRIP_LINES_SQL,
)

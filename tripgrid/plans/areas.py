"""Profitable-area rankings: recent takings of a pickup cell shared among the
free taxis whose last drop-off lies there."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.clock import MICROS_PER_DAY, counted_weekday, in_clock_window, in_trailing_window, micros, time_of_day, to_micros, window_day
from tripgrid.operators.anchors import (
    MAX_BROADCAST_ANCHORS,
    floor_div,
    pair_with_clock_grid,
    pair_with_grid,
)
from tripgrid.operators.areas import (
    AREA_COLUMNS,
    Seasonal,
    recent_scores,
    recent_scores_of_totals,
    seasonal_components,
    seasonal_components_by_day,
    totals_of_events,
    totals_of_groups,
)
from tripgrid.operators.fleet import free_taxis, latest_positions, packed_drop, taxi_activity_flags
from tripgrid.operators.joins import broadcast_if_small, spread, spread_spans
from tripgrid.operators.ranking import area_order, top_k
from tripgrid.operators.windows import counted_on_weekday, trailing_window
from tripgrid.plans.ingest import PREPARED_FARE_TRIPS_SQL
from tripgrid.plans.common import (
    DEFAULT_AT,
    DEFAULT_FIRST_ANCHOR,
    DEFAULT_LAST_ANCHOR,
    DEFAULT_SEASONAL_AT,
    DEFAULT_WEEKDAY,
    HALF_HOUR,
    QUARTER_HOUR,
    TOP_K,
    as_instant,
)
from tripgrid.plans.routes import clock_label
from tripgrid.sources.schemas import require_columns

FARES = ("fare_amount", "tip_amount")
RANKED_AREA_COLUMNS = ("rank",) + AREA_COLUMNS
STATUS_COLUMNS = ("medallion", "last_dropoff", "dropoff_x", "dropoff_y", "last_pickup")


# --- one absolute window -------------------------------------------------------


def taxi_status(trips: DataFrame, at: str | datetime | Column = DEFAULT_AT, window: timedelta = HALF_HOUR):
    """Per taxi: last drop-off in ``(at - window, at]`` with its cell, last pickup.

    The last pickup may belong to a trip that ends after ``at``. Only taxis
    with a drop-off in the window appear.
    """
    at = as_instant(at)
    is_drop = in_trailing_window("dropoff_datetime", at, window)
    is_pick = in_trailing_window("pickup_datetime", at, window)
    return latest_positions(trips, is_drop, is_pick, ["medallion"])


def taxi_status_at(trips: DataFrame, at: str | datetime | Column = DEFAULT_AT, window: timedelta = HALF_HOUR):
    """``taxi_status`` with ``occupied`` and ``in_use`` flags."""
    return taxi_activity_flags(taxi_status(trips, at, window), as_instant(at))


def free_taxis_per_cell_at(
    trips: DataFrame, at: str | datetime | Column = DEFAULT_AT, window: timedelta = HALF_HOUR
) -> DataFrame:
    """Free taxis per cell of their last drop-off, cells without revenue included."""
    free = free_taxis(taxi_status(trips, at, window))
    return free.groupBy(F.col("dropoff_x").alias("cell_x"), F.col("dropoff_y").alias("cell_y")).agg(
        F.count(F.lit(1)).alias("free_taxis")
    )


def area_scores_at(
    trips: DataFrame,
    at: str | datetime | Column = DEFAULT_AT,
    supply_window: timedelta = HALF_HOUR,
    revenue_window: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Score of every pickup cell with trips ending in ``(at - revenue_window, at]``.

    score = (mean fare + mean tip) / (free taxis in the cell + 1).
    """
    require_columns(trips, FARES, "a ranking of profitable areas")
    at = as_instant(at)
    free = free_taxis(taxi_status(trips, at, supply_window))
    revenue_rows = trailing_window(trips, "dropoff_datetime", at, revenue_window)
    return recent_scores(free, revenue_rows).select(*AREA_COLUMNS)


def profitable_areas(
    trips: DataFrame,
    at: str | datetime | Column = DEFAULT_AT,
    supply_window: timedelta = HALF_HOUR,
    revenue_window: timedelta = QUARTER_HOUR,
    k: int = TOP_K,
) -> DataFrame:
    """Top ``k`` pickup cells by score; ties by cell ascending; ``rank`` from 0."""
    scores = area_scores_at(trips, at, supply_window, revenue_window)
    return top_k(scores, area_order(), k).select(*RANKED_AREA_COLUMNS)


# --- one recurring window ------------------------------------------------------


def seasonal_area_components(
    trips: DataFrame,
    at: str | datetime | Column = DEFAULT_SEASONAL_AT,
    weekday: int = DEFAULT_WEEKDAY,
    supply_window: timedelta = HALF_HOUR,
    revenue_window: timedelta = QUARTER_HOUR,
    seasonal: Seasonal = Seasonal(),
    per_day: bool = False,
) -> DataFrame:
    """Every factor of the recurring-window score, per pickup cell.

    Over trips picked up on ``weekday`` (see ``counted_weekday`` for windows
    that reach back over midnight): each taxi's last drop-off and pickup
    over all dates whose time of day lies in the clock range ending at
    ``tod(at)`` (per taxi and pickup date with ``per_day``); supply and
    revenue are weighted by closeness of the drop-off to ``at``.
    """
    require_columns(trips, FARES, "a ranking of profitable areas")
    at = as_instant(at)
    base = counted_on_weekday(trips, at, weekday, supply_window)
    is_drop = in_clock_window("dropoff_datetime", at, supply_window)
    is_pick = in_clock_window("pickup_datetime", at, supply_window)
    by = ["medallion", "pickup_date"] if per_day else ["medallion"]
    free = free_taxis(latest_positions(base, is_drop, is_pick, by))
    revenue_rows = base.where(in_clock_window("dropoff_datetime", at, revenue_window))
    return seasonal_components(free, revenue_rows, at, seasonal)


def seasonal_profitable_areas(
    trips: DataFrame,
    at: str | datetime | Column = DEFAULT_SEASONAL_AT,
    weekday: int = DEFAULT_WEEKDAY,
    supply_window: timedelta = HALF_HOUR,
    revenue_window: timedelta = QUARTER_HOUR,
    k: int = TOP_K,
    seasonal: Seasonal = Seasonal(),
    per_day: bool = False,
) -> DataFrame:
    """Top ``k`` pickup cells of the recurring-window ranking; ``rank`` from 0."""
    comps = seasonal_area_components(trips, at, weekday, supply_window, revenue_window, seasonal, per_day)
    return top_k(comps.select(*AREA_COLUMNS), area_order(), k).select(*RANKED_AREA_COLUMNS)


# --- many anchors at once ------------------------------------------------------


def _span(window: timedelta) -> int:
    return to_micros(window)


def _tagged_events(
    rows: DataFrame, first: Column, second: Column, supply: int, revenue: int, kinds: tuple[str, ...]
) -> DataFrame:
    """Trips as tagged events with the interval of anchors that see them.

    kind 'drop' (drop-off in the supply window), 'pick' (pickup in the supply
    window) and 'rev' (drop-off in the revenue window); only ``kinds`` are
    made. ``first`` and ``second`` are the drop-off and pickup positions
    (instants or clock times); intervals are ``[t, t + window)`` as closed
    ``[lo, hi]``. Drops and picks pair in one step for the taxi state.
    """
    def ev(kind: str, t: Column, width: int) -> Column:
        return F.struct(F.lit(kind).alias("kind"), t.alias("lo"), (t + F.lit(width)).alias("hi"))

    made = {"drop": ev("drop", first, supply - 1), "pick": ev("pick", second, supply - 1),
            "rev": ev("rev", first, revenue - 1)}
    events = F.array(*[made[k] for k in kinds])
    return rows.select("*", F.explode(events).alias("_ev")).select("*", "_ev.*").drop("_ev")


def _paired(rows: DataFrame, first: Column, second: Column, supply: int, revenue: int, pair, by: list[str]):
    """(free taxis, revenue rows) for anchor keys ``by``; ``pair`` attaches anchors to events."""
    status_events = pair(_tagged_events(rows, first, second, supply, revenue, ("drop", "pick")))
    revenue_rows = pair(_tagged_events(rows, first, second, supply, revenue, ("rev",)))
    kind = F.col("kind")
    status = latest_positions(status_events, kind == F.lit("drop"), kind == F.lit("pick"), [*by, "medallion"])
    return free_taxis(status), revenue_rows


def profitable_areas_every_window(
    trips: DataFrame,
    first: str | datetime = DEFAULT_FIRST_ANCHOR,
    last: str | datetime = DEFAULT_LAST_ANCHOR,
    step: timedelta = HALF_HOUR,
    supply_window: timedelta = HALF_HOUR,
    revenue_window: timedelta = QUARTER_HOUR,
    k: int = TOP_K,
) -> DataFrame:
    """``profitable_areas`` at every anchor ``first, first + step, ... <= last``.

    A time ``t`` is in the trailing window ``(T - w, T]`` of the anchors
    ``T`` in ``[t, t + w)``, so each drop-off, pickup and revenue row is
    repeated for at most ``w / step + 1`` anchors; everything else is the
    single-window plan with the anchor as an extra key.
    """
    f, l, s = to_micros(first), to_micros(last), to_micros(step)
    cols = ["medallion", "pickup_datetime", "dropoff_datetime", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y",
            "fare_amount", "tip_amount"]
    rows = trips.select(*cols)
    d, p = micros("dropoff_datetime"), micros("pickup_datetime")

    def pair(events: DataFrame) -> DataFrame:
        return pair_with_grid(events, F.col("lo"), F.col("hi"), f, l, s)

    free, revenue_rows = _paired(rows, d, p, _span(supply_window), _span(revenue_window), pair, ["anchor"])
    scores = recent_scores(free, revenue_rows, ["anchor"])
    return top_k(scores, area_order(), k, ["anchor"]).select("anchor", *RANKED_AREA_COLUMNS)


def _cell_totals(paired: DataFrame, is_drop: Column, is_pick: Column, is_revenue: Column, by: list[str], day=None) -> DataFrame:
    """Free taxis and takings per cell, from trips paired with the anchors that see them.

    ``paired`` lies dealt by some of the columns ``by``, so all of this happens
    where the pairs are made, and none of them is shuffled. ``day`` tells the day of
    a drop-off where totals are kept apart by day. Columns: by, taken (takings,
    else free taxis), cell_x, cell_y, _day, _n (trips or taxis), _fs, _fc, _ts, _tc.
    """
    day = day or (lambda at: F.lit(None).cast("timestamp"))
    none = F.lit(None).cast("bigint")

    def group(taken: bool, taxi: Column, x: Column, y: Column, on: Column) -> Column:
        return F.struct(F.lit(taken).alias("taken"), taxi.alias("taxi"), x.alias("x"), y.alias("y"), on.alias("day"))

    state = group(False, F.col("medallion"), none, none, F.lit(None).cast("timestamp"))
    takings = group(True, F.lit(None).cast("string"), F.col("pickup_x"), F.col("pickup_y"), day("dropoff_datetime"))
    events = paired.where(is_drop | is_pick | is_revenue).select(
        *by, F.when(is_drop, F.col("drop")).alias("_d"), F.when(is_pick, F.col("pickup_datetime")).alias("_p"), *FARES,
        F.explode(F.when(is_revenue, F.array(state, takings)).otherwise(F.array(state))).alias("_of"),
    )
    groups = events.groupBy(*by, "_of.taken", "_of.taxi", "_of.x", "_of.y", "_of.day").agg(
        F.max("_d").alias("_d"), F.max("_p").alias("last_pickup"), F.count(F.lit(1)).alias("_n"),
        F.sum("fare_amount").alias("_fs"), F.count("fare_amount").alias("_fc"),
        F.sum("tip_amount").alias("_ts"), F.count("tip_amount").alias("_tc"),
    )
    return totals_of_groups(groups, by, day)


def profitable_areas_at_anchors(
    trips: DataFrame,
    anchors: DataFrame,
    supply_window: timedelta = HALF_HOUR,
    revenue_window: timedelta = QUARTER_HOUR,
    k: int = TOP_K,
) -> DataFrame:
    """``profitable_areas`` for every distinct ``anchor`` of a table, in one pass.

    Trips are dealt once to the spans of time whose anchors may see them; each
    span is then ranked where it lies.
    """
    cols = ["medallion", "pickup_datetime", "dropoff_datetime", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y",
            "fare_amount", "tip_amount"]
    sw, rw = _span(supply_window), _span(revenue_window)
    longest = max(sw, rw)
    # A few windows long, so that few trips go to two spans.
    width = 4 * longest
    span = lambda at: floor_div(at, width)
    d, p = micros("dropoff_datetime"), micros("pickup_datetime")
    spans = F.array_distinct(F.array(*[span(t + n) for t in (d, p) for n in (0, longest - 1)]))
    asked = anchors.select("anchor", micros("anchor").alias("asked")).withColumn("span", span(F.col("asked")))
    dealt = trips.select(*cols, F.explode(spans).alias("span"))
    dealt = spread_spans(dealt, asked.select("span").distinct())
    asked = broadcast_if_small(asked, MAX_BROADCAST_ANCHORS)
    none = F.lit(None).cast("bigint")
    cells = ("pickup_x", "pickup_y", "dropoff_x", "dropoff_y")
    drop = F.struct(d.alias("at"), *cells, *FARES)
    pick = F.struct(p.alias("at"), *[none.alias(c) for c in cells], *[F.lit(None).cast("decimal(10,2)").alias(c) for c in FARES])
    events = dealt.select("span", "medallion", F.explode(F.array(drop, pick)).alias("e")).select("span", "medallion", "e.*")
    # The other end of a trip may lie far from the span.
    events = events.where(F.col("span").isin(span(F.col("at")), span(F.col("at") + longest - 1)))
    seen = totals_of_events(events, sw, rw).join(asked, "span").where(F.col("asked").between(F.col("at"), F.col("until")))
    by = ["span", "anchor"]
    return top_k(recent_scores_of_totals(seen, by), area_order(), k, by).select("anchor", *RANKED_AREA_COLUMNS)


def _seasonal_scores(rows: DataFrame, sw: int, rw: int, pair, by: list[str], seasonal: Seasonal) -> DataFrame:
    td, tp = time_of_day("dropoff_datetime"), time_of_day("pickup_datetime")
    # Clock windows are closed at both ends: [t, t + window].
    free, revenue_rows = _paired(rows, td, tp, sw + 1, rw + 1, pair, by)
    return seasonal_components(free, revenue_rows, F.col("anchor"), seasonal, by)


def seasonal_areas_at_anchors(
    trips: DataFrame,
    anchors: DataFrame,
    supply_window: timedelta = HALF_HOUR,
    revenue_window: timedelta = QUARTER_HOUR,
    k: int = TOP_K,
    seasonal: Seasonal = Seasonal(),
) -> DataFrame:
    """``seasonal_profitable_areas`` for every distinct (anchor, weekday) of a table.

    Trips are dealt once to the weekdays and spans of the clock whose anchors may
    see them; each span is then ranked where it lies. The state of the taxis is
    found once for all dates. Columns: anchor, weekday, rank, areas.
    """
    cols = ["medallion", "pickup_datetime", "dropoff_datetime", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y",
            "fare_amount", "tip_amount", "day_of_week"]
    sw, rw = _span(supply_window), _span(revenue_window)
    # Half a window wide, so that few clock times share a task.
    width = max(sw, rw) // 2
    if MICROS_PER_DAY % width:
        raise ValueError("half the longer window must divide a day")
    td, tp = time_of_day("dropoff_datetime"), time_of_day("pickup_datetime")
    # Windows that reach back over midnight may count a trip for the next day:
    # trips with an end near midnight take part for both.
    near = F.least(F.pmod(td + sw, F.lit(MICROS_PER_DAY)), F.pmod(tp + sw, F.lit(MICROS_PER_DAY))) < 2 * sw
    own = F.col("day_of_week")
    days = F.when(near, F.array(own, F.pmod(own + 1, F.lit(7)))).otherwise(F.array(own))
    span = lambda clock: floor_div(F.pmod(clock, F.lit(MICROS_PER_DAY)), width)
    spans = F.array_distinct(F.array(*[span(t + n * width) for t in (td, tp) for n in range(3)]))
    keyed = anchors.select("anchor", "weekday").withColumn("clock", time_of_day("anchor")).withColumn("span", span(F.col("clock")))
    when = ["weekday", "span", "clock"]
    keyed = broadcast_if_small(keyed, MAX_BROADCAST_ANCHORS)
    # At most one for each weekday and microsecond of the day; whole minutes in requests.
    clocks = broadcast_if_small(keyed.select(*when).distinct(), MAX_BROADCAST_ANCHORS)
    rows = trips.select(*cols, F.explode(days).alias("weekday")).select("*", F.explode(spans).alias("span"))
    paired = spread(rows, "weekday", "span").withColumn("drop", packed_drop()).join(clocks, ["weekday", "span"])
    clock = F.col("clock")
    paired = paired.where(F.col("weekday") == counted_weekday(own, tp, clock, sw))
    # Clock windows are closed at both ends: [t, t + window].
    after_drop, after_pick = (F.pmod(clock - t, F.lit(MICROS_PER_DAY)) for t in (td, tp))
    totals = _cell_totals(paired, after_drop <= sw, after_pick <= sw, after_drop <= rw, when, lambda at: window_day(at, clock))
    by = [*when, "anchor"]
    scores = seasonal_components_by_day(totals, keyed, when, seasonal).select(*by, *AREA_COLUMNS)
    return top_k(scores, area_order(), k, by).select("anchor", "weekday", *RANKED_AREA_COLUMNS)


def seasonal_area_week_profile(
    trips: DataFrame,
    day: str | datetime = "2013-01-22 00:00:00",
    step: timedelta = HALF_HOUR,
    supply_window: timedelta = HALF_HOUR,
    revenue_window: timedelta = QUARTER_HOUR,
    k: int = TOP_K,
    seasonal: Seasonal = Seasonal(),
) -> DataFrame:
    """``seasonal_profitable_areas`` for every weekday and clock step, anchored on ``day``.

    The anchor of clock ``h`` is ``day + h``; a row counts for one weekday at
    each clock time, so rows are only repeated over clock steps. Columns:
    weekday, clock ('HH:MM'), rank and the area columns.
    """
    cols = ["medallion", "pickup_datetime", "dropoff_datetime", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y",
            "fare_amount", "tip_amount", "day_of_week"]
    rows = trips.select(*cols)
    sw, rw, st = _span(supply_window), _span(revenue_window), to_micros(step)

    def pair(events: DataFrame) -> DataFrame:
        paired = pair_with_clock_grid(events, F.col("lo"), F.col("hi"), st, "clock")
        day_of = counted_weekday(F.col("day_of_week"), time_of_day("pickup_datetime"), F.col("clock"), sw)
        return paired.withColumn("weekday", day_of).withColumn("anchor", F.timestamp_micros(F.lit(to_micros(day)) + F.col("clock")))

    by = ["weekday", "clock", "anchor"]
    scores = _seasonal_scores(rows, sw, rw, pair, by, seasonal).select(*by, *AREA_COLUMNS)
    ranked = top_k(scores, area_order(), k, by)
    return ranked.select("weekday", clock_label(F.col("clock")).alias("clock"), *RANKED_AREA_COLUMNS)


# --- reference SQL (DuckDB, default parameters) -----------------------------------


_STATUS_SQL = """
, params AS (SELECT TIMESTAMP '2013-01-01 09:45:00' AS t)
, drops AS (
  SELECT medallion, dropoff_datetime, dropoff_x, dropoff_y,
         row_number() OVER (PARTITION BY medallion ORDER BY dropoff_datetime DESC, dropoff_x, dropoff_y) AS rn
  FROM prepared, params
  WHERE dropoff_datetime > t - INTERVAL 30 MINUTE AND dropoff_datetime <= t
)
, picks AS (
  SELECT medallion, max(pickup_datetime) AS last_pickup
  FROM prepared, params
  WHERE pickup_datetime > t - INTERVAL 30 MINUTE AND pickup_datetime <= t
  GROUP BY medallion
)
, status AS (
  SELECT d.medallion, d.dropoff_datetime AS last_dropoff, d.dropoff_x, d.dropoff_y, p.last_pickup
  FROM drops d LEFT JOIN picks p USING (medallion)
  WHERE d.rn = 1
)
, free AS (SELECT * FROM status WHERE last_pickup IS NULL OR last_pickup <= last_dropoff)
"""

# State of every taxi with a drop-off in (09:15, 09:45] on 2013-01-01.
TAXI_STATUS_AT_SQL = (
    PREPARED_FARE_TRIPS_SQL
    + _STATUS_SQL
    + """
SELECT medallion, last_dropoff, dropoff_x, dropoff_y, last_pickup,
       coalesce(last_pickup > last_dropoff, false) AS occupied,
       coalesce(last_pickup < TIMESTAMP '2013-01-01 09:45:00', false) AS in_use
FROM status
"""
)

FREE_TAXIS_PER_CELL_AT_SQL = (
    PREPARED_FARE_TRIPS_SQL
    + _STATUS_SQL
    + """
SELECT dropoff_x AS cell_x, dropoff_y AS cell_y, CAST(count(*) AS BIGINT) AS free_taxis
FROM free GROUP BY ALL
"""
)

_SCORES_SQL = """
, supply AS (SELECT dropoff_x AS cell_x, dropoff_y AS cell_y, count(*) AS n FROM free GROUP BY ALL)
, revenue AS (
  SELECT pickup_x AS cell_x, pickup_y AS cell_y,
         CAST(sum(fare_amount) AS DOUBLE) / nullif(count(fare_amount), 0)
           + CAST(sum(tip_amount) AS DOUBLE) / nullif(count(tip_amount), 0) AS revenue
  FROM prepared, params
  WHERE dropoff_datetime > t - INTERVAL 15 MINUTE AND dropoff_datetime <= t
  GROUP BY ALL
)
, scored AS (
  SELECT r.cell_x, r.cell_y, r.revenue, CAST(coalesce(s.n, 0) AS BIGINT) AS free_taxis,
         r.revenue / (coalesce(s.n, 0) + 1.0) AS score
  FROM revenue r LEFT JOIN supply s USING (cell_x, cell_y)
)
"""

AREA_SCORES_AT_SQL = PREPARED_FARE_TRIPS_SQL + _STATUS_SQL + _SCORES_SQL + "SELECT * FROM scored"

PROFITABLE_AREAS_SQL = (
    PREPARED_FARE_TRIPS_SQL
    + _STATUS_SQL
    + _SCORES_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, cell_x, cell_y) - 1 AS INTEGER) AS rank,
       cell_x, cell_y, revenue, free_taxis, score
FROM scored ORDER BY rank LIMIT 10
"""
)


def _counted_weekday_sql(own: str, pickup: str, clock: str) -> str:
    """Weekday a trip counts for: the next one for late pickups if the half hour up to ``clock`` starts before midnight."""
    return f"({own} + CASE WHEN {clock} < 1800000000 AND {pickup} > {clock} THEN 1 ELSE 0 END) % 7"


def _seasonal_areas_sql(taxi_key: str, tiers: str, supply: str, score: str, select: str) -> str:
    return (
        PREPARED_FARE_TRIPS_SQL
        + f"""
, params AS (SELECT TIMESTAMP '2013-01-22 09:45:00' AS t, 1 AS w)
, base AS (
  SELECT prepared.*, params.*,
         epoch_us(pickup_datetime) % 86400000000 AS tp,
         epoch_us(dropoff_datetime) % 86400000000 AS td,
         epoch_us(t) % 86400000000 AS te
  FROM prepared, params
  WHERE {_counted_weekday_sql("day_of_week", "epoch_us(pickup_datetime) % 86400000000", "epoch_us(t) % 86400000000")} = w
)
, drops AS (
  SELECT {taxi_key}, dropoff_datetime, dropoff_x, dropoff_y, t,
         row_number() OVER (PARTITION BY {taxi_key} ORDER BY dropoff_datetime DESC, dropoff_x, dropoff_y) AS rn
  FROM base
  WHERE CASE WHEN te - 1800000000 >= 0 THEN td BETWEEN te - 1800000000 AND te
             ELSE td >= te - 1800000000 + 86400000000 OR td <= te END
)
, picks AS (
  SELECT {taxi_key}, max(pickup_datetime) AS last_pickup
  FROM base
  WHERE CASE WHEN te - 1800000000 >= 0 THEN tp BETWEEN te - 1800000000 AND te
             ELSE tp >= te - 1800000000 + 86400000000 OR tp <= te END
  GROUP BY ALL
)
, free AS (
  SELECT d.*, {tiers.format(ts='d.dropoff_datetime')} AS w8
  FROM drops d LEFT JOIN picks p USING ({taxi_key})
  WHERE d.rn = 1 AND (p.last_pickup IS NULL OR p.last_pickup <= d.dropoff_datetime)
)
, supply AS (
  SELECT dropoff_x AS cell_x, dropoff_y AS cell_y, count(*) AS free_count, avg(w8) AS supply_weight
  FROM free GROUP BY ALL
)
, revenue AS (
  SELECT pickup_x AS cell_x, pickup_y AS cell_y,
         CAST(sum(fare_amount) AS DOUBLE) / nullif(count(fare_amount), 0) AS mean_fare,
         CAST(sum(tip_amount) AS DOUBLE) / nullif(count(tip_amount), 0) AS mean_tip,
         avg({tiers.format(ts='dropoff_datetime')}) AS revenue_weight
  FROM base
  WHERE CASE WHEN te - 900000000 >= 0 THEN td BETWEEN te - 900000000 AND te
             ELSE td >= te - 900000000 + 86400000000 OR td <= te END
  GROUP BY ALL
)
, joined AS (
  SELECT r.*, (r.mean_fare + r.mean_tip) * r.revenue_weight AS revenue,
         CAST(coalesce(s.free_count, 0) AS BIGINT) AS free_count, s.supply_weight,
         {supply} AS free_taxis
  FROM revenue r LEFT JOIN supply s USING (cell_x, cell_y)
)
, scored AS (SELECT *, {score} AS score FROM joined)
{select}
"""
    )


_THREE_TIERS_SQL = (
    "CASE WHEN abs(epoch_us({ts}) - epoch_us(TIMESTAMP '2013-01-22 09:45:00')) < 7 * CAST(86400000000 AS BIGINT)"
    " THEN 1.0 WHEN abs(epoch_us({ts}) - epoch_us(TIMESTAMP '2013-01-22 09:45:00')) < 14 * CAST(86400000000 AS BIGINT)"
    " THEN 0.75 WHEN abs(epoch_us({ts}) - epoch_us(TIMESTAMP '2013-01-22 09:45:00')) < 21 * CAST(86400000000 AS BIGINT)"
    " THEN 0.5 ELSE NULL END"
)
_FOUR_TIERS_SQL = _THREE_TIERS_SQL.replace(
    "THEN 0.5 ELSE NULL END",
    "THEN 0.5 WHEN abs(epoch_us({ts}) - epoch_us(TIMESTAMP '2013-01-22 09:45:00')) < 28 * CAST(86400000000 AS BIGINT)"
    " THEN 0.25 ELSE 0.0 END",
)
_ROUND_SUPPLY = "CAST(round(CAST(s.free_count AS DOUBLE) * s.supply_weight) AS BIGINT)"
_RANK_AREAS = """
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, cell_x, cell_y) - 1 AS INTEGER) AS rank,
       cell_x, cell_y, revenue, free_taxis, score
FROM scored ORDER BY rank LIMIT 10
"""

SEASONAL_PROFITABLE_AREAS_SQL = _seasonal_areas_sql(
    "medallion", _THREE_TIERS_SQL, _ROUND_SUPPLY, "revenue / nullif(CAST(free_taxis AS DOUBLE), 0)", _RANK_AREAS
)

SEASONAL_AREA_COMPONENTS_SQL = _seasonal_areas_sql(
    "medallion",
    _THREE_TIERS_SQL,
    _ROUND_SUPPLY,
    "revenue / nullif(CAST(free_taxis AS DOUBLE), 0)",
    """
SELECT cell_x, cell_y, mean_fare, mean_tip, revenue_weight, revenue, free_count, supply_weight, free_taxis, score
FROM scored
""",
)

SEASONAL_PROFITABLE_AREAS_PER_DAY_SQL = _seasonal_areas_sql(
    "medallion, pickup_date",
    _THREE_TIERS_SQL,
    _ROUND_SUPPLY,
    "revenue / nullif(CAST(free_taxis AS DOUBLE), 0)",
    _RANK_AREAS,
)

SEASONAL_PROFITABLE_AREAS_INTENDED_SQL = _seasonal_areas_sql(
    "medallion",
    _FOUR_TIERS_SQL,
    f"coalesce({_ROUND_SUPPLY}, 0)",
    "revenue / (free_taxis + 1.0)",
    _RANK_AREAS,
)


def areas_at_anchors_sql(anchors_sql: str) -> str:
    """Reference SQL: top ten profitable cells for every anchor of ``anchors_sql``."""
    return (
        PREPARED_FARE_TRIPS_SQL
        + f"""
, anchors AS ({anchors_sql})
, drops AS (
  SELECT a.anchor, p.medallion, p.dropoff_datetime, p.dropoff_x, p.dropoff_y,
         row_number() OVER (PARTITION BY a.anchor, p.medallion
                            ORDER BY p.dropoff_datetime DESC, p.dropoff_x, p.dropoff_y) AS rn
  FROM anchors a JOIN prepared p
    ON p.dropoff_datetime > a.anchor - INTERVAL 30 MINUTE AND p.dropoff_datetime <= a.anchor
)
, picks AS (
  SELECT a.anchor, p.medallion, max(p.pickup_datetime) AS last_pickup
  FROM anchors a JOIN prepared p
    ON p.pickup_datetime > a.anchor - INTERVAL 30 MINUTE AND p.pickup_datetime <= a.anchor
  GROUP BY ALL
)
, free AS (
  SELECT d.* FROM drops d LEFT JOIN picks k USING (anchor, medallion)
  WHERE d.rn = 1 AND (k.last_pickup IS NULL OR k.last_pickup <= d.dropoff_datetime)
)
, supply AS (SELECT anchor, dropoff_x AS cell_x, dropoff_y AS cell_y, count(*) AS n FROM free GROUP BY ALL)
, revenue AS (
  SELECT a.anchor, p.pickup_x AS cell_x, p.pickup_y AS cell_y,
         CAST(sum(p.fare_amount) AS DOUBLE) / nullif(count(p.fare_amount), 0)
           + CAST(sum(p.tip_amount) AS DOUBLE) / nullif(count(p.tip_amount), 0) AS revenue
  FROM anchors a JOIN prepared p
    ON p.dropoff_datetime > a.anchor - INTERVAL 15 MINUTE AND p.dropoff_datetime <= a.anchor
  GROUP BY ALL
)
, scored AS (
  SELECT r.anchor, r.cell_x, r.cell_y, r.revenue, CAST(coalesce(s.n, 0) AS BIGINT) AS free_taxis,
         r.revenue / (coalesce(s.n, 0) + 1.0) AS score
  FROM revenue r LEFT JOIN supply s USING (anchor, cell_x, cell_y)
)
, ranked AS (
  SELECT anchor,
         CAST(row_number() OVER (PARTITION BY anchor ORDER BY score DESC NULLS LAST, cell_x, cell_y) - 1 AS INTEGER)
           AS rank, cell_x, cell_y, revenue, free_taxis, score
  FROM scored
)
"""
    )


PROFITABLE_AREAS_EVERY_WINDOW_SQL = (
    areas_at_anchors_sql(
        "SELECT unnest(generate_series(TIMESTAMP '2013-01-01 00:30:00', TIMESTAMP '2013-04-01 00:00:00',"
        " INTERVAL 30 MINUTE)) AS anchor"
    )
    + "SELECT * FROM ranked WHERE rank < 10"
)


def _clock_in(t: str, te: str, span_us: int) -> str:
    return (
        f"CASE WHEN {te} - {span_us} >= 0 THEN {t} BETWEEN {te} - {span_us} AND {te}"
        f" ELSE {t} >= {te} - {span_us} + 86400000000 OR {t} <= {te} END"
    )


def _tier(ts: str, at: str) -> str:
    gap = f"abs(epoch_us({ts}) - epoch_us({at}))"
    day = "CAST(86400000000 AS BIGINT)"
    return (
        f"CASE WHEN {gap} < 7 * {day} THEN 1.0 WHEN {gap} < 14 * {day} THEN 0.75"
        f" WHEN {gap} < 21 * {day} THEN 0.5 ELSE NULL END"
    )


def seasonal_areas_at_clock_anchors_sql(anchors_sql: str) -> str:
    """Reference SQL: recurring-window top ten cells per (anchor, weekday) of ``anchors_sql``."""
    return (
        PREPARED_FARE_TRIPS_SQL
        + f"""
, anchors AS (SELECT anchor, weekday, epoch_us(anchor) % 86400000000 AS te FROM ({anchors_sql}))
, base AS (
  SELECT *, epoch_us(pickup_datetime) % 86400000000 AS tp, epoch_us(dropoff_datetime) % 86400000000 AS td
  FROM prepared
)
, drops AS (
  SELECT a.anchor, a.weekday, b.medallion, b.dropoff_datetime, b.dropoff_x, b.dropoff_y,
         row_number() OVER (PARTITION BY a.anchor, a.weekday, b.medallion
                            ORDER BY b.dropoff_datetime DESC, b.dropoff_x, b.dropoff_y) AS rn
  FROM anchors a JOIN base b ON {_counted_weekday_sql("b.day_of_week", "b.tp", "a.te")} = a.weekday AND {_clock_in("b.td", "a.te", 1800000000)}
)
, picks AS (
  SELECT a.anchor, a.weekday, b.medallion, max(b.pickup_datetime) AS last_pickup
  FROM anchors a JOIN base b ON {_counted_weekday_sql("b.day_of_week", "b.tp", "a.te")} = a.weekday AND {_clock_in("b.tp", "a.te", 1800000000)}
  GROUP BY ALL
)
, free AS (
  SELECT d.*, {_tier("d.dropoff_datetime", "d.anchor")} AS w8
  FROM drops d LEFT JOIN picks p USING (anchor, weekday, medallion)
  WHERE d.rn = 1 AND (p.last_pickup IS NULL OR p.last_pickup <= d.dropoff_datetime)
)
, supply AS (
  SELECT anchor, weekday, dropoff_x AS cell_x, dropoff_y AS cell_y, count(*) AS free_count, avg(w8) AS supply_weight
  FROM free GROUP BY ALL
)
, revenue AS (
  SELECT a.anchor, a.weekday, b.pickup_x AS cell_x, b.pickup_y AS cell_y,
         CAST(sum(b.fare_amount) AS DOUBLE) / nullif(count(b.fare_amount), 0) AS mean_fare,
         CAST(sum(b.tip_amount) AS DOUBLE) / nullif(count(b.tip_amount), 0) AS mean_tip,
         avg({_tier("b.dropoff_datetime", "a.anchor")}) AS revenue_weight
  FROM anchors a JOIN base b ON {_counted_weekday_sql("b.day_of_week", "b.tp", "a.te")} = a.weekday AND {_clock_in("b.td", "a.te", 900000000)}
  GROUP BY ALL
)
, scored AS (
  SELECT r.anchor, r.weekday, r.cell_x, r.cell_y, (r.mean_fare + r.mean_tip) * r.revenue_weight AS revenue,
         CAST(round(CAST(s.free_count AS DOUBLE) * s.supply_weight) AS BIGINT) AS free_taxis
  FROM revenue r LEFT JOIN supply s USING (anchor, weekday, cell_x, cell_y)
)
, ranked AS (
  SELECT anchor, weekday,
         CAST(row_number() OVER (PARTITION BY anchor, weekday
              ORDER BY revenue / nullif(CAST(free_taxis AS DOUBLE), 0) DESC NULLS LAST, cell_x, cell_y) - 1 AS INTEGER)
           AS rank, cell_x, cell_y, revenue, free_taxis, revenue / nullif(CAST(free_taxis AS DOUBLE), 0) AS score
  FROM scored
)
"""
    )


# Every weekday and every half hour of the day, anchored on 2013-01-22.
SEASONAL_AREA_WEEK_PROFILE_SQL = seasonal_areas_at_clock_anchors_sql(
    "SELECT TIMESTAMP '2013-01-22 00:00:00' + h * INTERVAL 30 MINUTE AS anchor, CAST(w AS INTEGER) AS weekday"
    " FROM range(48) AS t(h), range(7) AS u(w)"
) + """
SELECT weekday, strftime(anchor, '%H:%M') AS clock, rank, cell_x, cell_y, revenue, free_taxis, score
FROM ranked WHERE rank < 10
"""


STREAM_PROFITABLE_AREAS_SQL = (
    areas_at_anchors_sql(
        "SELECT unnest(generate_series(TIMESTAMP '2013-01-01 00:05:00', TIMESTAMP '2013-04-01 00:00:00',"
        " INTERVAL 5 MINUTE)) AS anchor"
    )
    + "SELECT * FROM ranked WHERE rank < 10"
)

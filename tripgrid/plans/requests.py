"""Answering many questions in one job, and the text reports of the answers.

Requests are parsed into anchors by built-in expressions. Identical anchors
are answered once: the distinct anchors go through the many-anchor plans of
``tripgrid.plans.routes`` and ``tripgrid.plans.areas`` (one scan of the trips
for all of them), and the ranked rows are joined back to every request that
asked. A popular anchor therefore costs one answer, however many requests
repeat it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.requests import anchor_of, clock_parts, date_parts, month_number, weekday_number
from tripgrid.operators.joins import has_at_most
from tripgrid.plans.areas import (
    RANKED_AREA_COLUMNS,
    areas_at_anchors_sql,
    profitable_areas_at_anchors,
    seasonal_areas_at_anchors,
    seasonal_areas_at_clock_anchors_sql,
)
from tripgrid.plans.routes import (
    RANKED_ROUTE_COLUMNS,
    frequent_routes_at_anchors,
    routes_at_anchors_sql,
    seasonal_routes_at_anchors,
    seasonal_routes_at_clock_anchors_sql,
)

# Answers are at most k rows per distinct anchor. When the distinct anchors
# are few enough for k rows each to stay under this bound, the answers are
# broadcast to the requests; otherwise requests and answers shuffle by anchor.
MAX_BROADCAST_ANSWERS = 2_000_000


def _answers_small(anchors: DataFrame, k: int) -> bool:
    return has_at_most(anchors, max(1, MAX_BROADCAST_ANSWERS // max(k, 1)))


def parse_route_requests(requests: DataFrame) -> DataFrame:
    """request_id, anchor (null when invalid) and reason (null when valid)."""
    year, month, day = date_parts(F.col("request_date"))
    hour, minute = clock_parts(F.col("request_time"))
    anchor = anchor_of(year, month, day, hour, minute)
    reason = (
        F.when(F.col("request_date").isNull(), F.lit("missing date"))
        .when(year.isNull(), F.lit("date is not YYYY-MM-DD"))
        .when(F.col("request_time").isNull(), F.lit("missing time"))
        .when(hour.isNull(), F.lit("time is not HH:MM"))
        .when(anchor.isNull(), F.lit("no such calendar date"))
    )
    return requests.select("request_id", anchor.alias("anchor"), reason.alias("reason"))


def parse_seasonal_requests(requests: DataFrame) -> DataFrame:
    """request_id, weekday, month_anchor (routes), anchor (areas) and reason."""
    month = month_number(F.col("month_name"))
    weekday = weekday_number(F.col("weekday_name"))
    hour, minute = clock_parts(F.col("request_time"))
    year = F.col("year")
    month_anchor = anchor_of(year, month, F.lit(1), hour, minute)
    anchor = anchor_of(year, month, F.col("day"), hour, minute)
    problems = F.concat_ws(
        "; ",
        F.when(weekday.isNull(), F.lit("unknown weekday name")),
        F.when(month.isNull(), F.lit("unknown month name")),
        F.when(year.isNull(), F.lit("missing year")),
        F.when(hour.isNull(), F.lit("time is not HH:MM")),
        F.when(month_anchor.isNotNull() & anchor.isNull(), F.lit("no such day in that month")),
        F.when(year.isNotNull() & month.isNotNull() & hour.isNotNull() & month_anchor.isNull(), F.lit("bad year")),
    )
    return requests.select(
        "request_id",
        weekday.alias("weekday"),
        month_anchor.alias("month_anchor"),
        anchor.alias("anchor"),
        F.when(problems != F.lit(""), problems).alias("reason"),
    )


def request_validation(route_requests: DataFrame, seasonal_requests: DataFrame) -> DataFrame:
    """Every request of both tables with its anchors, validity flags and reason."""
    routes = parse_route_requests(route_requests).select(
        F.lit("route_requests").alias("request_table"),
        "request_id",
        "anchor",
        F.lit(None).cast("timestamp").alias("month_anchor"),
        F.lit(None).cast("int").alias("weekday"),
        F.col("anchor").isNotNull().alias("valid_routes"),
        F.col("anchor").isNotNull().alias("valid_areas"),
        "reason",
    )
    seasonal = parse_seasonal_requests(seasonal_requests)
    valid_routes = F.col("month_anchor").isNotNull() & F.col("weekday").isNotNull()
    valid_areas = F.col("anchor").isNotNull() & F.col("weekday").isNotNull()
    seasonal = seasonal.select(
        F.lit("seasonal_requests").alias("request_table"),
        "request_id",
        "anchor",
        "month_anchor",
        "weekday",
        valid_routes.alias("valid_routes"),
        valid_areas.alias("valid_areas"),
        F.when(~(valid_routes & valid_areas), F.col("reason")).alias("reason"),
    )
    return routes.unionByName(seasonal)


def _answers_for(
    requests: DataFrame, anchors: DataFrame, ranked: DataFrame, keys: list[str], columns: tuple[str, ...], k: int
) -> DataFrame:
    answers = F.broadcast(ranked) if _answers_small(anchors, k) else ranked
    return requests.join(answers, keys).select("request_id", *columns)


def valid_route_anchors(route_requests: DataFrame) -> DataFrame:
    """Valid route requests: request_id and anchor."""
    return parse_route_requests(route_requests).where(F.col("anchor").isNotNull()).select("request_id", "anchor")


def valid_seasonal_anchors(seasonal_requests: DataFrame, for_areas: bool) -> DataFrame:
    """Valid seasonal requests: request_id, anchor and weekday.

    For routes the anchor is the first of the month at the requested time;
    for areas it is the requested date and time.
    """
    parsed = parse_seasonal_requests(seasonal_requests)
    anchor = F.col("anchor") if for_areas else F.col("month_anchor")
    return parsed.where(anchor.isNotNull() & F.col("weekday").isNotNull()).select(
        "request_id", anchor.alias("anchor"), "weekday"
    )


def answer_route_requests(trips: DataFrame, route_requests: DataFrame, k: int = 10) -> DataFrame:
    """Top routes for every valid route request: request_id, rank and the route."""
    valid = valid_route_anchors(route_requests)
    anchors = valid.select("anchor").distinct()
    ranked = frequent_routes_at_anchors(trips, anchors, k=k)
    return _answers_for(valid, anchors, ranked, ["anchor"], RANKED_ROUTE_COLUMNS, k)


def answer_area_requests(trips: DataFrame, route_requests: DataFrame, k: int = 10) -> DataFrame:
    """Top profitable cells for every valid route request."""
    valid = valid_route_anchors(route_requests)
    anchors = valid.select("anchor").distinct()
    ranked = profitable_areas_at_anchors(trips, anchors, k=k)
    return _answers_for(valid, anchors, ranked, ["anchor"], RANKED_AREA_COLUMNS, k)


def answer_seasonal_route_requests(trips: DataFrame, seasonal_requests: DataFrame, k: int = 10) -> DataFrame:
    """Recurring-window top routes for every valid seasonal request."""
    valid = valid_seasonal_anchors(seasonal_requests, for_areas=False)
    anchors = valid.select("anchor", "weekday").distinct()
    ranked = seasonal_routes_at_anchors(trips, anchors, k=k)
    return _answers_for(valid, anchors, ranked, ["anchor", "weekday"], RANKED_ROUTE_COLUMNS, k)


def answer_seasonal_area_requests(trips: DataFrame, seasonal_requests: DataFrame, k: int = 10) -> DataFrame:
    """Recurring-window top cells for every valid seasonal request."""
    valid = valid_seasonal_anchors(seasonal_requests, for_areas=True)
    anchors = valid.select("anchor", "weekday").distinct()
    ranked = seasonal_areas_at_anchors(trips, anchors, k=k)
    return _answers_for(valid, anchors, ranked, ["anchor", "weekday"], RANKED_AREA_COLUMNS, k)


# --- report lines ------------------------------------------------------------------


def _route_entry() -> Column:
    return F.format_string(
        "%d: (%d, %d) (%d, %d), ", "rank", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y"
    )


def _area_entry() -> Column:
    # Areas print the cell with y before x.
    return F.format_string("%d: (%d, %d) ", "rank", "cell_y", "cell_x")


def _lines(anchors: DataFrame, ranked: DataFrame, keys: list[str], entry: Column, clock_only: bool) -> DataFrame:
    """One report line per anchor: window bounds, then the entries in rank order.

    Each anchor has at most k entries, so collecting them per anchor is
    bounded.
    """
    entries = ranked.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), entry.alias("text")))).alias("_e")
    )
    fmt = "HH:mm:ss" if clock_only else "yyyy-MM-dd HH:mm:ss"
    start = F.date_format(F.col("anchor") - F.expr("INTERVAL 30 MINUTES"), fmt)
    end = F.date_format(F.col("anchor"), fmt)
    body = F.coalesce(F.array_join(F.transform("_e", lambda e: e["text"]), ""), F.lit(""))
    joined = anchors.join(entries, keys, "left")
    return joined.select(*keys, F.concat(start, F.lit(", "), end, F.lit(", "), body).alias("line"))


def route_report(ranked: DataFrame, clock_only: bool = False, keys: tuple[str, ...] = ("anchor",)) -> DataFrame:
    """One report line per anchor of ranked routes (columns ``keys``, rank, route).

    Entries read ``rank: (pickup_x, pickup_y) (dropoff_x, dropoff_y), ``; the
    bounds are ``anchor - 30 min`` and ``anchor`` (times of day only with
    ``clock_only``). Anchors without rows are not listed; use the request
    jobs to report those too.
    """
    anchors = ranked.select(*keys).distinct()
    return _lines(anchors, ranked, list(keys), _route_entry(), clock_only)


def area_report(ranked: DataFrame, keys: tuple[str, ...] = ("anchor",)) -> DataFrame:
    """One report line per anchor of ranked cells, cells printed as (y, x)."""
    anchors = ranked.select(*keys).distinct()
    return _lines(anchors, ranked, list(keys), _area_entry(), clock_only=False)


def _small_lines(anchors: DataFrame, lines: DataFrame) -> DataFrame:
    # One line per distinct anchor.
    return F.broadcast(lines) if has_at_most(anchors, MAX_BROADCAST_ANSWERS) else lines


def route_report_lines(trips: DataFrame, route_requests: DataFrame, k: int = 10) -> DataFrame:
    """request_id and report line for every valid route request."""
    valid = valid_route_anchors(route_requests)
    anchors = valid.select("anchor").distinct()
    ranked = frequent_routes_at_anchors(trips, anchors, k=k)
    lines = _lines(anchors, ranked, ["anchor"], _route_entry(), clock_only=False)
    return valid.join(_small_lines(anchors, lines), "anchor").select("request_id", "line")


def area_report_lines(trips: DataFrame, route_requests: DataFrame, k: int = 10) -> DataFrame:
    """request_id and report line (cells as y, x) for every valid area request."""
    valid = valid_route_anchors(route_requests)
    anchors = valid.select("anchor").distinct()
    ranked = profitable_areas_at_anchors(trips, anchors, k=k)
    lines = _lines(anchors, ranked, ["anchor"], _area_entry(), clock_only=False)
    return valid.join(_small_lines(anchors, lines), "anchor").select("request_id", "line")


def seasonal_route_report_lines(trips: DataFrame, seasonal_requests: DataFrame, k: int = 10) -> DataFrame:
    """request_id and report line with clock-time bounds for every valid seasonal route request."""
    valid = valid_seasonal_anchors(seasonal_requests, for_areas=False)
    anchors = valid.select("anchor", "weekday").distinct()
    ranked = seasonal_routes_at_anchors(trips, anchors, k=k)
    lines = _lines(anchors, ranked, ["anchor", "weekday"], _route_entry(), clock_only=True)
    joined = valid.join(_small_lines(anchors, lines), ["anchor", "weekday"])
    return joined.select("request_id", "line")


def seasonal_area_report_lines(trips: DataFrame, seasonal_requests: DataFrame, k: int = 10) -> DataFrame:
    """request_id and report line (cells as y, x) for every valid seasonal area request."""
    valid = valid_seasonal_anchors(seasonal_requests, for_areas=True)
    anchors = valid.select("anchor", "weekday").distinct()
    ranked = seasonal_areas_at_anchors(trips, anchors, k=k)
    lines = _lines(anchors, ranked, ["anchor", "weekday"], _area_entry(), clock_only=False)
    joined = valid.join(_small_lines(anchors, lines), ["anchor", "weekday"])
    return joined.select("request_id", "line")


# --- reference SQL (DuckDB) ------------------------------------------------------------

# Route requests parsed into anchors: strict YYYY-M-D dates and H:MM times
# (leading blanks allowed), real calendar dates only.
ROUTE_REQUEST_ANCHORS_SQL = """
SELECT request_id,
  CASE WHEN regexp_full_match(request_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND regexp_full_match(request_time, '[ \\t]*[0-9]{1,2}:[0-9]{1,2}')
        AND TRY_CAST(split_part(ltrim(request_time, ' ' || chr(9)), ':', 1) AS INTEGER) <= 23
        AND TRY_CAST(split_part(ltrim(request_time, ' ' || chr(9)), ':', 2) AS INTEGER) <= 59
  THEN TRY(make_timestamp(TRY_CAST(split_part(request_date, '-', 1) AS BIGINT),
                          TRY_CAST(split_part(request_date, '-', 2) AS BIGINT),
                          TRY_CAST(split_part(request_date, '-', 3) AS BIGINT),
                          TRY_CAST(split_part(ltrim(request_time, ' ' || chr(9)), ':', 1) AS BIGINT),
                          TRY_CAST(split_part(ltrim(request_time, ' ' || chr(9)), ':', 2) AS BIGINT), 0))
  END AS anchor
FROM route_requests
"""

# Seasonal requests parsed: Spanish names in any case, clock time as above.
SEASONAL_REQUEST_ANCHORS_SQL = """
SELECT request_id, weekday,
       TRY(make_timestamp(year, month, 1, hh, mm, 0)) AS month_anchor,
       TRY(make_timestamp(year, month, day, hh, mm, 0)) AS anchor
FROM (
  SELECT request_id, CAST(year AS BIGINT) AS year, CAST(day AS BIGINT) AS day,
    CASE lower(weekday_name) WHEN 'lunes' THEN 0 WHEN 'martes' THEN 1 WHEN 'miercoles' THEN 2
      WHEN 'miércoles' THEN 2 WHEN 'jueves' THEN 3 WHEN 'viernes' THEN 4 WHEN 'sabado' THEN 5
      WHEN 'sábado' THEN 5 WHEN 'domingo' THEN 6 END AS weekday,
    CASE lower(month_name) WHEN 'enero' THEN 1 WHEN 'febrero' THEN 2 WHEN 'marzo' THEN 3 WHEN 'abril' THEN 4
      WHEN 'mayo' THEN 5 WHEN 'junio' THEN 6 WHEN 'julio' THEN 7 WHEN 'agosto' THEN 8
      WHEN 'septiembre' THEN 9 WHEN 'octubre' THEN 10 WHEN 'noviembre' THEN 11 WHEN 'diciembre' THEN 12
    END AS month,
    CASE WHEN regexp_full_match(request_time, '[ \\t]*[0-9]{1,2}:[0-9]{1,2}')
          AND TRY_CAST(split_part(ltrim(request_time, ' ' || chr(9)), ':', 1) AS INTEGER) <= 23
          AND TRY_CAST(split_part(ltrim(request_time, ' ' || chr(9)), ':', 2) AS INTEGER) <= 59
         THEN TRY_CAST(split_part(ltrim(request_time, ' ' || chr(9)), ':', 1) AS BIGINT) END AS hh,
    CASE WHEN regexp_full_match(request_time, '[ \\t]*[0-9]{1,2}:[0-9]{1,2}')
          AND TRY_CAST(split_part(ltrim(request_time, ' ' || chr(9)), ':', 1) AS INTEGER) <= 23
          AND TRY_CAST(split_part(ltrim(request_time, ' ' || chr(9)), ':', 2) AS INTEGER) <= 59
         THEN TRY_CAST(split_part(ltrim(request_time, ' ' || chr(9)), ':', 2) AS BIGINT) END AS mm
  FROM seasonal_requests
)
"""

ANSWER_ROUTE_REQUESTS_SQL = (
    routes_at_anchors_sql(f"SELECT DISTINCT anchor FROM ({ROUTE_REQUEST_ANCHORS_SQL}) WHERE anchor IS NOT NULL")
    + f"""
SELECT q.request_id, k.rank, k.pickup_x, k.pickup_y, k.dropoff_x, k.dropoff_y, k.frequency
FROM ({ROUTE_REQUEST_ANCHORS_SQL}) q JOIN ranked k USING (anchor)
WHERE k.rank < 10
"""
)

ANSWER_AREA_REQUESTS_SQL = (
    areas_at_anchors_sql(f"SELECT DISTINCT anchor FROM ({ROUTE_REQUEST_ANCHORS_SQL}) WHERE anchor IS NOT NULL")
    + f"""
SELECT q.request_id, k.rank, k.cell_x, k.cell_y, k.revenue, k.free_taxis, k.score
FROM ({ROUTE_REQUEST_ANCHORS_SQL}) q JOIN ranked k USING (anchor)
WHERE k.rank < 10
"""
)

ANSWER_SEASONAL_ROUTE_REQUESTS_SQL = (
    seasonal_routes_at_clock_anchors_sql(
        f"SELECT DISTINCT month_anchor AS anchor, weekday FROM ({SEASONAL_REQUEST_ANCHORS_SQL})"
        " WHERE month_anchor IS NOT NULL AND weekday IS NOT NULL"
    )
    + f"""
SELECT q.request_id, k.rank, k.pickup_x, k.pickup_y, k.dropoff_x, k.dropoff_y, k.frequency
FROM (SELECT request_id, month_anchor AS anchor, weekday FROM ({SEASONAL_REQUEST_ANCHORS_SQL})) q
JOIN ranked k USING (anchor, weekday)
WHERE k.rank < 10
"""
)

ROUTE_REPORT_LINES_SQL = (
    routes_at_anchors_sql(f"SELECT DISTINCT anchor FROM ({ROUTE_REQUEST_ANCHORS_SQL}) WHERE anchor IS NOT NULL")
    + f"""
, lines AS (
  SELECT a.anchor,
         strftime(a.anchor - INTERVAL 30 MINUTE, '%Y-%m-%d %H:%M:%S') || ', ' || strftime(a.anchor, '%Y-%m-%d %H:%M:%S')
           || ', ' || coalesce(string_agg(
              k.rank || ': (' || k.pickup_x || ', ' || k.pickup_y || ') (' || k.dropoff_x || ', ' || k.dropoff_y || '), ',
              '' ORDER BY k.rank), '') AS line
  FROM anchors a LEFT JOIN (SELECT * FROM ranked WHERE rank < 10) k USING (anchor)
  GROUP BY a.anchor
)
SELECT q.request_id, l.line FROM ({ROUTE_REQUEST_ANCHORS_SQL}) q JOIN lines l USING (anchor)
"""
)

AREA_REPORT_LINES_SQL = (
    areas_at_anchors_sql(f"SELECT DISTINCT anchor FROM ({ROUTE_REQUEST_ANCHORS_SQL}) WHERE anchor IS NOT NULL")
    + f"""
, lines AS (
  SELECT a.anchor,
         strftime(a.anchor - INTERVAL 30 MINUTE, '%Y-%m-%d %H:%M:%S') || ', ' || strftime(a.anchor, '%Y-%m-%d %H:%M:%S')
           || ', ' || coalesce(string_agg(k.rank || ': (' || k.cell_y || ', ' || k.cell_x || ') ', '' ORDER BY k.rank), '')
           AS line
  FROM anchors a LEFT JOIN (SELECT * FROM ranked WHERE rank < 10) k USING (anchor)
  GROUP BY a.anchor
)
SELECT q.request_id, l.line FROM ({ROUTE_REQUEST_ANCHORS_SQL}) q JOIN lines l USING (anchor)
"""
)

ANSWER_SEASONAL_AREA_REQUESTS_SQL = (
    seasonal_areas_at_clock_anchors_sql(
        f"SELECT DISTINCT anchor, weekday FROM ({SEASONAL_REQUEST_ANCHORS_SQL})"
        " WHERE anchor IS NOT NULL AND weekday IS NOT NULL"
    )
    + f"""
SELECT q.request_id, k.rank, k.cell_x, k.cell_y, k.revenue, k.free_taxis, k.score
FROM (SELECT request_id, anchor, weekday FROM ({SEASONAL_REQUEST_ANCHORS_SQL})) q
JOIN ranked k USING (anchor, weekday)
WHERE k.rank < 10
"""
)

SEASONAL_ROUTE_REPORT_LINES_SQL = (
    seasonal_routes_at_clock_anchors_sql(
        f"SELECT DISTINCT month_anchor AS anchor, weekday FROM ({SEASONAL_REQUEST_ANCHORS_SQL})"
        " WHERE month_anchor IS NOT NULL AND weekday IS NOT NULL"
    )
    + f"""
, lines AS (
  SELECT a.anchor, a.weekday,
         strftime(a.anchor - INTERVAL 30 MINUTE, '%H:%M:%S') || ', ' || strftime(a.anchor, '%H:%M:%S') || ', '
           || coalesce(string_agg(
              k.rank || ': (' || k.pickup_x || ', ' || k.pickup_y || ') (' || k.dropoff_x || ', ' || k.dropoff_y || '), ',
              '' ORDER BY k.rank), '') AS line
  FROM anchors a LEFT JOIN (SELECT * FROM ranked WHERE rank < 10) k USING (anchor, weekday)
  GROUP BY a.anchor, a.weekday
)
SELECT q.request_id, l.line
FROM (SELECT request_id, month_anchor AS anchor, weekday FROM ({SEASONAL_REQUEST_ANCHORS_SQL})) q
JOIN lines l USING (anchor, weekday)
"""
)

SEASONAL_AREA_REPORT_LINES_SQL = (
    seasonal_areas_at_clock_anchors_sql(
        f"SELECT DISTINCT anchor, weekday FROM ({SEASONAL_REQUEST_ANCHORS_SQL})"
        " WHERE anchor IS NOT NULL AND weekday IS NOT NULL"
    )
    + f"""
, lines AS (
  SELECT a.anchor, a.weekday,
         strftime(a.anchor - INTERVAL 30 MINUTE, '%Y-%m-%d %H:%M:%S') || ', ' || strftime(a.anchor, '%Y-%m-%d %H:%M:%S')
           || ', ' || coalesce(string_agg(k.rank || ': (' || k.cell_y || ', ' || k.cell_x || ') ', '' ORDER BY k.rank), '')
           AS line
  FROM anchors a LEFT JOIN (SELECT * FROM ranked WHERE rank < 10) k USING (anchor, weekday)
  GROUP BY a.anchor, a.weekday
)
SELECT q.request_id, l.line
FROM (SELECT request_id, anchor, weekday FROM ({SEASONAL_REQUEST_ANCHORS_SQL})) q
JOIN lines l USING (anchor, weekday)
"""
)

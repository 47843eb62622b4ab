"""Hand-worked cases for window bounds, scoring rules, cell edges and weights."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripgrid.functions.clock import instant, month_relevance, tiered_influence
from tripgrid.functions.grid import cell_x, cell_y, grid_cells, inside_box
from tripgrid.operators.areas import cell_revenue, totals_of_events
from tripgrid.functions.scores import effective_supply
from tripgrid.plans import areas, routes
from tripgrid.plans.maps import trip_map_levels
from tripgrid.sources.schemas import PREPARED_FARE_SCHEMA

A, B, C = (155, 160), (156, 160), (157, 160)

# Made-up trips on Tuesday 2013-01-01 around 09:45: taxi, pickup, drop-off,
# from cell, to cell, fare, tip.
WINDOW_TRIPS = [
    ("t1", "09:15", "09:30", A, B, "10", "2"),
    ("t1", "09:35", "09:45", B, A, "8", "0"),
    ("t2", "09:20", "09:40", A, B, "20", "4"),
    ("t2", "09:42", "09:50", B, C, "6", "1"),
    ("t3", "09:14", "09:35", A, B, "10", "2"),
    ("t3", "09:35", "09:55", B, C, "9", "1"),
    ("t4", "09:05", "09:15", B, A, "5", "0"),
    ("t5", "09:31", "09:41", C, A, "15", "0"),
]


def _trips(spark, rows):
    out = []
    for taxi, pick, drop, src, dst, fare, tip in rows:
        p = datetime.fromisoformat(f"2013-01-01 {pick}:00")
        d = datetime.fromisoformat(f"2013-01-01 {drop}:00")
        out.append(
            (taxi, "lic", p, d, 60, Decimal("-73.9"), Decimal("40.7"), Decimal("-73.8"), Decimal("40.8"), "CSH",
             Decimal(fare), Decimal(tip), Decimal("1"), src[0], src[1], dst[0], dst[1], p.weekday(), p.date())
        )
    return spark.createDataFrame(out, PREPARED_FARE_SCHEMA)


def _routes(rows):
    return [((r.pickup_x, r.pickup_y), (r.dropoff_x, r.dropoff_y), r.frequency) for r in rows]


def test_frequent_routes_window_bounds(spark):
    got = routes.frequent_routes(_trips(spark, WINDOW_TRIPS), "2013-01-01 09:45:00").collect()
    assert _routes(got) == [(A, B, 2), (B, A, 1), (C, A, 1)]
    assert [r["rank"] for r in got] == [0, 1, 2]


def test_seasonal_routes_count_near_month_twice(spark):
    got = routes.seasonal_frequent_routes(_trips(spark, WINDOW_TRIPS), "2013-01-01 09:45:00", 1).collect()
    assert _routes(got) == [(A, B, 4), (B, A, 2), (C, A, 2)]


def test_profitable_areas_shares_takings_among_free_taxis(spark):
    got = areas.profitable_areas(_trips(spark, WINDOW_TRIPS), "2013-01-01 09:45:00").collect()
    assert [((r.cell_x, r.cell_y), r.score) for r in got] == [(C, 15.0), (A, 6.0), (B, 4.0)]
    assert [r.free_taxis for r in got] == [0, 2, 1]


def test_seasonal_areas_weights_and_null_scores(spark):
    got = areas.seasonal_profitable_areas(_trips(spark, WINDOW_TRIPS), "2013-01-01 09:45:00", 1).collect()
    scores = [((r.cell_x, r.cell_y), None if r.score is None else round(r.score, 6)) for r in got]
    assert scores == [(B, 8.0), (A, 5.333333), (C, None)]


def test_no_trips_in_window_gives_empty_result_with_schema(spark):
    got = routes.frequent_routes(_trips(spark, WINDOW_TRIPS), "2013-02-01 09:45:00")
    assert got.collect() == []
    assert got.columns == ["rank", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y", "frequency"]


def test_window_wraps_past_midnight(spark):
    # Made-up trip from Tuesday 23:50 to Wednesday 00:05, asked at 00:15 on Wednesday.
    rows = [("w1", "lic", datetime(2013, 1, 1, 23, 50), datetime(2013, 1, 2, 0, 5), 60, Decimal("-73.9"),
             Decimal("40.7"), Decimal("-73.8"), Decimal("40.8"), "CSH", Decimal("5"), Decimal("1"), Decimal("6"),
             155, 160, 156, 160, 1, date(2013, 1, 1))]
    trips = spark.createDataFrame(rows, PREPARED_FARE_SCHEMA)
    wrapped = routes.seasonal_frequent_routes(trips, "2013-01-02 00:15:00", 2).collect()
    assert _routes(wrapped) == [(A, B, 2)]
    assert routes.seasonal_frequent_routes(trips, "2013-01-02 00:15:00", 2, wrap=False).collect() == []


@pytest.mark.parametrize(
    "lon,lat,cell",
    [
        ("-74.913585", "41.474937", (1, 1)),
        ("-74.916578", "41.477182778", (1, 1)),
        ("-73.120778", "40.129715978", (301, 300)),
        ("-74.93", "41.0", (3, 107)),
        ("0", "0", (12516, 9235)),
    ],
)
def test_cell_edges(spark, lon, lat, cell):
    df = spark.createDataFrame([(Decimal(lon), Decimal(lat))], "lon decimal(18,14), lat decimal(18,14)")
    r = df.select(cell_x("lon").alias("x"), cell_y("lat").alias("y"), inside_box("lon", "lat").alias("ok")).first()
    assert (r.x, r.y) == cell
    assert r.ok == (cell[0] <= 301 and lon not in ("-74.93", "0"))


def test_month_relevance_is_strict_at_thirty_days(spark):
    df = spark.createDataFrame(
        [(datetime(2013, 1, 31, 9, 45),), (datetime(2013, 1, 31, 9, 44, 59),)], "ts timestamp"
    )
    got = [r.w for r in df.select(month_relevance("ts", instant("2013-01-01 09:45:00")).alias("w")).collect()]
    assert got == [1, 2]


def test_influence_tiers_have_strict_bounds(spark):
    at = datetime(2013, 1, 22, 9, 45)
    df = spark.createDataFrame(
        [(datetime(2013, 1, 29, 9, 45),), (datetime(2013, 2, 5, 9, 45),), (datetime(2013, 2, 12, 9, 45),),
         (datetime(2013, 1, 15, 9, 45, 1),)],
        "ts timestamp",
    )
    got = [r.w for r in df.select(tiered_influence("ts", instant(at)).alias("w")).collect()]
    assert got == [0.75, 0.5, None, 1.0]


def test_revenue_means_skip_nulls_per_column(spark):
    df = spark.createDataFrame(
        [(155, 160, Decimal("10"), Decimal("2")), (155, 160, Decimal("20"), None)],
        "pickup_x bigint, pickup_y bigint, fare_amount decimal(10,2), tip_amount decimal(10,2)",
    )
    assert cell_revenue(df).first().revenue == 17.0


def test_effective_supply_rounds_half_up_and_ignores_null_weights(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 1.0)], "n bigint, w double")
    got = [r.s for r in df.select(effective_supply(F.col("n"), F.col("w")).alias("s")).collect()]
    assert got == [1, 2]


def test_route_request_parsing(spark):
    from tripgrid.plans.requests import parse_route_requests

    # Made-up requests covering accepted and rejected spellings.
    rows = [
        (1, "2013-01-01", "09:45", datetime(2013, 1, 1, 9, 45)),
        (2, "2013-1-5", " 9:05", datetime(2013, 1, 5, 9, 5)),
        (3, "2013-01-01", "9:45 ", None),
        (4, "2013-01-01", "24:00", None),
        (5, "2013-02-30", "10:00", None),
        (6, "05/01/2013", "10:00", None),
        (7, " 2013-01-01", "10:00", None),
        (8, None, "10:00", None),
        (9, "2013-01-01", "", None),
        (10, "2012-02-29", "23:59", datetime(2012, 2, 29, 23, 59)),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "request_id long, request_date string, request_time string")
    got = {r.request_id: (r.anchor, r.reason) for r in parse_route_requests(df).collect()}
    for request_id, _, _, anchor in rows:
        assert got[request_id][0] == anchor, request_id
        assert (got[request_id][1] is None) == (anchor is not None), request_id


def test_map_tiles_start_at_the_corners_of_their_cells(spark):
    levels = trip_map_levels(_trips(spark, WINDOW_TRIPS), levels=4)
    totals = levels.groupBy("level").agg(F.sum("pickups"), F.sum("dropoffs")).collect()
    assert sorted(map(tuple, totals)) == [(k, 8, 8) for k in range(4)]
    first = F.expr("shiftleft(1, level)")
    cells = grid_cells(spark).withColumnsRenamed({"cell_x": "x", "cell_y": "y"})
    corners = levels.join(cells, (F.col("x") == F.col("tile_x") * first + 1) & (F.col("y") == F.col("tile_y") * first + 1)).collect()
    assert len(corners) == levels.count()
    assert all(abs(r.west - float(r.west_longitude)) < 1e-8 and abs(r.north - float(r.north_latitude)) < 1e-8 for r in corners)


def test_seasonal_areas_count_late_pickups_for_the_next_day(spark):
    # Made-up trips around midnight: from Monday evening into Tuesday, on Tuesday, and on Tuesday evening.
    nights = [("t1", 0, "23:50", 1, "00:05", A, B, "10", "2"), ("t2", 1, "00:02", 1, "00:10", B, A, "8", "1"), ("t3", 1, "23:50", 2, "00:05", C, B, "30", "3")]
    rows = []
    for taxi, day, pick, to, drop, src, dst, fare, tip in nights:
        p, d = (datetime.fromisoformat(f"2013-01-{7 + k:02d} {t}:00") for k, t in ((day, pick), (to, drop)))
        rows.append(
            (taxi, "lic", p, d, 60, Decimal("-73.9"), Decimal("40.7"), Decimal("-73.8"), Decimal("40.8"), "CSH",
             Decimal(fare), Decimal(tip), Decimal("1"), *src, *dst, p.weekday(), p.date())
        )
    trips = spark.createDataFrame(rows, PREPARED_FARE_SCHEMA)
    cells = lambda found: {(r.cell_x, r.cell_y): (r.revenue, r.free_taxis) for r in found}
    tuesday = cells(areas.seasonal_profitable_areas(trips, "2013-01-08 00:15:00", 1).collect())
    assert tuesday == {A: (12.0, 1), B: (9.0, 1)}
    anchors = spark.sql("SELECT TIMESTAMP '2013-01-08 00:15:00' AS anchor, CAST(d AS INT) AS weekday FROM VALUES (0), (1), (2) AS t(d)")
    many = areas.seasonal_areas_at_anchors(trips, anchors).collect()
    assert cells(r for r in many if r.weekday == 1) == tuesday
    assert cells(r for r in many if r.weekday == 2) == {C: (33.0, None)} and not [r for r in many if r.weekday == 0]


def test_seasonal_request_parsing(spark):
    from tripgrid.plans.requests import parse_seasonal_requests

    # Made-up requests: names in any case, accents optional, blanks and
    # decomposed accents rejected, day checked only for the dated anchor.
    rows = [
        (1, 2013, "Enero", 22, "MARTES", "09:45", 1, datetime(2013, 1, 1, 9, 45), datetime(2013, 1, 22, 9, 45)),
        (2, 2013, "febrero", 30, "miércoles", "10:00", 2, datetime(2013, 2, 1, 10), None),
        (3, 2013, "marzo", 2, "MIERCOLES", "10:00", 2, datetime(2013, 3, 1, 10), datetime(2013, 3, 2, 10)),
        (4, 2013, "marzo", 2, "mie\u0301rcoles", "10:00", None, datetime(2013, 3, 1, 10), datetime(2013, 3, 2, 10)),
        (5, 2013, " enero", 2, "sábado", "10:00", 5, None, None),
        (6, None, "enero", 2, "sabado", "10:00", 5, None, None),
        (7, 2013, "enero", None, "domingo", "7:30", 6, datetime(2013, 1, 1, 7, 30), None),
        (8, 2013, "mar", 2, "lunes", "10:00", 0, None, None),
    ]
    df = spark.createDataFrame(
        [r[:6] for r in rows],
        "request_id long, year int, month_name string, day int, weekday_name string, request_time string",
    )
    got = {r.request_id: r for r in parse_seasonal_requests(df).collect()}
    for request_id, *_, weekday, month_anchor, anchor in rows:
        r = got[request_id]
        assert (r.weekday, r.month_anchor, r.anchor) == (weekday, month_anchor, anchor), request_id


def test_events_of_a_taxi_at_one_time_give_one_state(spark):
    cells = "pickup_x long, pickup_y long, dropoff_x long, dropoff_y long, fare_amount decimal(10,2), tip_amount decimal(10,2)"
    trip = lambda x, y: (1, 1, x, y, Decimal(5), None)
    none = (None,) * 6
    events = [
        *[(0, "A", 10, *e) for e in (trip(4, 2), trip(3, 9), none, trip(3, 8))],  # free at the smallest cell
        (0, "A", 15, *none),
        (0, "B", 10, *trip(7, 7)),
    ]
    found = totals_of_events(spark.createDataFrame(events, f"span long, medallion string, at long, {cells}"), 30, 15)
    free = found.where("NOT taken").select("at", "until", "cell_x", "cell_y").collect()
    assert sorted(map(tuple, free)) == [(10, 14, 3, 8), (10, 39, 7, 7)]
    assert [tuple(r) for r in found.where("taken").groupBy("until").agg({"_fs": "sum", "_fc": "sum", "_tc": "sum"}).select("until", "sum(_fs)", "sum(_fc)", "sum(_tc)").collect()] == [(24, Decimal(20), 4, 0)]

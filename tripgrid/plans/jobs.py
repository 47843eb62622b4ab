"""Named jobs over a folder of tables.

Each job takes ``(spark, tables_dir, **parameters)``, reads the raw tables it
needs from ``tables_dir`` and returns a DataFrame. Jobs that write (ingest,
export, quarantine, reports) write under a fresh folder of the shared folder
named by ``spark.checkpoint.dir`` unless given an ``out`` path, and return
the stored result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.operators.areas import Seasonal
from tripgrid.functions.clock import FOUR_WEEK_TIERS
from tripgrid.plans import areas, chains, dispatch, fares, flow, forecast, ingest, maps, publication, requests, routes, sketches, stored, traffic, waits
from tripgrid.streaming import jobs as streaming
from tripgrid.plans.common import (
    DEFAULT_AT,
    DEFAULT_MONTH_AT,
    DEFAULT_SEASONAL_AT,
    DEFAULT_WEEKDAY,
    TOP_K,
    ensure_checkpoint_dir,
    fare_trips,
    new_output_path,
    prepared_fare_trips,
    prepared_plain_trips,
    request_table,
    trip_lines,
    use_wall_clock,
)
from tripgrid.operators.fleet import taxi_timeline as numbered_timeline
from tripgrid.operators.prepare import prepare_plain_trips
from tripgrid.sources.lines import parse_trip_lines
from tripgrid.sources.readers import table_path
from tripgrid.sources.writers import append_text, write_table

# --- route rankings ------------------------------------------------------------


def frequent_routes(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT, k: int = TOP_K) -> DataFrame:
    """Top routes among trips wholly inside the 30 minutes up to ``at``."""
    return routes.frequent_routes(prepared_fare_trips(spark, tables_dir), at, k=k)


def route_counts_at(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Every route's trip count in the 30 minutes up to ``at``, uncut."""
    return routes.route_counts_at(prepared_fare_trips(spark, tables_dir), at)


def seasonal_frequent_routes(
    spark: SparkSession, tables_dir: str, at: str = DEFAULT_MONTH_AT, weekday: int = DEFAULT_WEEKDAY, k: int = TOP_K
) -> DataFrame:
    """Top routes of a recurring weekday and clock window, near-month trips double."""
    return routes.seasonal_frequent_routes(prepared_fare_trips(spark, tables_dir), at, weekday, k=k)


def seasonal_frequent_routes_no_wrap(
    spark: SparkSession, tables_dir: str, at: str = DEFAULT_MONTH_AT, weekday: int = DEFAULT_WEEKDAY, k: int = TOP_K
) -> DataFrame:
    """As ``seasonal_frequent_routes`` with the clock test that never wraps past midnight."""
    return routes.seasonal_frequent_routes(prepared_fare_trips(spark, tables_dir), at, weekday, k=k, wrap=False)


def seasonal_frequent_routes_whole_day(
    spark: SparkSession, tables_dir: str, at: str = DEFAULT_MONTH_AT, weekday: int = DEFAULT_WEEKDAY, k: int = TOP_K
) -> DataFrame:
    """Weighted top routes over the whole day of a weekday (no clock filter)."""
    return routes.seasonal_frequent_routes(prepared_fare_trips(spark, tables_dir), at, weekday, window=None, k=k)


def frequent_routes_plain(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT, k: int = TOP_K) -> DataFrame:
    """``frequent_routes`` over the cleaned trips of the 13-field trip lines."""
    return routes.frequent_routes(prepared_plain_trips(spark, tables_dir), at, k=k)


def seasonal_frequent_routes_plain(
    spark: SparkSession, tables_dir: str, at: str = DEFAULT_MONTH_AT, weekday: int = DEFAULT_WEEKDAY, k: int = TOP_K
) -> DataFrame:
    """``seasonal_frequent_routes`` over the cleaned trips of the trip lines."""
    return routes.seasonal_frequent_routes(prepared_plain_trips(spark, tables_dir), at, weekday, k=k)


def frequent_routes_from_lines(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT, k: int = TOP_K):
    """``frequent_routes`` straight from raw lines: parsed, gridded, never cleaned."""
    trips = prepare_plain_trips(parse_trip_lines(trip_lines(spark, tables_dir)), clean=False)
    return routes.frequent_routes(trips, at, k=k)


def frequent_routes_every_window(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Top routes at every half-hour anchor of the first quarter of 2013."""
    return routes.frequent_routes_every_window(prepared_fare_trips(spark, tables_dir), k=k)


def seasonal_route_week_profile(
    spark: SparkSession, tables_dir: str, month_start: str = "2013-01-01 00:00:00", k: int = TOP_K
) -> DataFrame:
    """Recurring-window top routes for every weekday and half hour of one month."""
    return routes.seasonal_route_week_profile(prepared_fare_trips(spark, tables_dir), month_start, k=k)


# --- area rankings -------------------------------------------------------------


def profitable_areas(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT, k: int = TOP_K) -> DataFrame:
    """Top pickup cells by recent takings shared among the free taxis there."""
    return areas.profitable_areas(prepared_fare_trips(spark, tables_dir), at, k=k)


def area_scores_at(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Score of every pickup cell with recent takings, uncut."""
    return areas.area_scores_at(prepared_fare_trips(spark, tables_dir), at)


def free_taxis_per_cell_at(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Free taxis per cell of their last drop-off at ``at``."""
    return areas.free_taxis_per_cell_at(prepared_fare_trips(spark, tables_dir), at)


def taxi_status_at(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Each taxi's last drop-off, last pickup, and occupied / in-use flags at ``at``."""
    return areas.taxi_status_at(prepared_fare_trips(spark, tables_dir), at)


def seasonal_profitable_areas(
    spark: SparkSession, tables_dir: str, at: str = DEFAULT_SEASONAL_AT, weekday: int = DEFAULT_WEEKDAY, k: int = TOP_K
) -> DataFrame:
    """Top pickup cells of a recurring window, weighted by closeness to ``at``."""
    return areas.seasonal_profitable_areas(prepared_fare_trips(spark, tables_dir), at, weekday, k=k)


def seasonal_profitable_areas_per_day(
    spark: SparkSession, tables_dir: str, at: str = DEFAULT_SEASONAL_AT, weekday: int = DEFAULT_WEEKDAY, k: int = TOP_K
) -> DataFrame:
    """As ``seasonal_profitable_areas`` with taxi state taken per taxi and date."""
    return areas.seasonal_profitable_areas(prepared_fare_trips(spark, tables_dir), at, weekday, k=k, per_day=True)


def seasonal_profitable_areas_intended(
    spark: SparkSession, tables_dir: str, at: str = DEFAULT_SEASONAL_AT, weekday: int = DEFAULT_WEEKDAY, k: int = TOP_K
) -> DataFrame:
    """Four weekly tiers, zero weight beyond them, and one added to supply."""
    seasonal = Seasonal(tiers=FOUR_WEEK_TIERS, otherwise=0.0, smooth=True)
    return areas.seasonal_profitable_areas(prepared_fare_trips(spark, tables_dir), at, weekday, k=k, seasonal=seasonal)


def seasonal_area_components(
    spark: SparkSession, tables_dir: str, at: str = DEFAULT_SEASONAL_AT, weekday: int = DEFAULT_WEEKDAY
) -> DataFrame:
    """Every factor of the recurring-window score per pickup cell, uncut."""
    return areas.seasonal_area_components(prepared_fare_trips(spark, tables_dir), at, weekday)


def profitable_areas_every_window(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Top profitable cells at every half-hour anchor of the first quarter of 2013."""
    return areas.profitable_areas_every_window(prepared_fare_trips(spark, tables_dir), k=k)


def seasonal_area_week_profile(
    spark: SparkSession, tables_dir: str, day: str = "2013-01-22 00:00:00", k: int = TOP_K
) -> DataFrame:
    """Recurring-window top cells for every weekday and half hour around ``day``."""
    return areas.seasonal_area_week_profile(prepared_fare_trips(spark, tables_dir), day, k=k)




# --- ingest, quarantine and checks ------------------------------------------------


def ingest_fare_trips(spark: SparkSession, tables_dir: str, out: str | None = None, mode: str = "error"):
    """Clean and grid the raw fare trips and store them as prepared trips."""
    out = out or new_output_path(spark, "prepared-fare-trips")
    use_wall_clock(spark)
    return ingest.ingest_fare_trips(spark, table_path(tables_dir, "fare_trips"), out, mode)


def ingest_plain_trip_lines(spark: SparkSession, tables_dir: str, out: str | None = None, mode: str = "error"):
    """Parse, clean and grid the raw trip lines and store them as prepared plain trips."""
    out = out or new_output_path(spark, "prepared-plain-trips")
    use_wall_clock(spark)
    return ingest.ingest_trip_lines(spark, table_path(tables_dir, "plain_trip_lines"), out, mode)


def prepare_trips_uncleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells and weekday for every raw fare trip, without any cleaning."""
    return ingest.prepare_uncleaned(fare_trips(spark, tables_dir))


def rejected_fare_trips(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine the raw fare trips that cleaning removes, with the rules they break."""
    out = out or new_output_path(spark, "rejected-fare-trips")
    return ingest.quarantine_fare_trips(fare_trips(spark, tables_dir), out)


def rejected_trip_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine the raw trip lines that parsing or cleaning removes, with reasons."""
    out = out or new_output_path(spark, "rejected-trip-lines")
    return ingest.quarantine_trip_lines(trip_lines(spark, tables_dir), out)


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, prepared and rejected counts and the rows breaking each cleaning rule."""
    return ingest.cleaning_summary(fare_trips(spark, tables_dir))


def repeated_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fare trips delivered more than once, with their number of copies."""
    return ingest.repeated_rows(fare_trips(spark, tables_dir))


def export_prepared_csv(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Headerless CSV copy of the prepared fare trips, read back."""
    out = out or new_output_path(spark, "prepared-csv")
    return ingest.export_prepared_csv(prepared_fare_trips(spark, tables_dir), out)


# --- many requests in one job --------------------------------------------------------


def _route_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_table(spark, tables_dir, "route_requests")


def _seasonal_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_table(spark, tables_dir, "seasonal_requests")


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request of both request tables parsed into anchors, with validity flags."""
    return requests.request_validation(_route_requests(spark, tables_dir), _seasonal_requests(spark, tables_dir))


def answer_route_requests(
    spark: SparkSession, tables_dir: str, k: int = TOP_K, invalid_out: str | None = None
) -> DataFrame:
    """Top routes for every valid route request; invalid requests go to a report table."""
    reqs = _route_requests(spark, tables_dir)
    report = requests.parse_route_requests(reqs).where(F.col("anchor").isNull())
    write_table(report, invalid_out or new_output_path(spark, "invalid-route-requests"))
    return requests.answer_route_requests(prepared_fare_trips(spark, tables_dir), reqs, k)


def answer_area_requests(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Top profitable cells for every valid route request."""
    return requests.answer_area_requests(prepared_fare_trips(spark, tables_dir), _route_requests(spark, tables_dir), k)


def answer_seasonal_route_requests(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Recurring-window top routes for every valid seasonal request."""
    trips = prepared_fare_trips(spark, tables_dir)
    return requests.answer_seasonal_route_requests(trips, _seasonal_requests(spark, tables_dir), k)


def answer_seasonal_area_requests(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Recurring-window top cells for every valid seasonal request."""
    trips = prepared_fare_trips(spark, tables_dir)
    return requests.answer_seasonal_area_requests(trips, _seasonal_requests(spark, tables_dir), k)


def _reported(spark: SparkSession, lines: DataFrame, out: str | None, purpose: str) -> DataFrame:
    """Store the lines once, append them to the text folder, return the stored copy."""
    stored = new_output_path(spark, purpose + "-table")
    write_table(lines, stored)
    result = spark.read.parquet(stored)
    append_text(result, out or new_output_path(spark, purpose))
    return result


def route_report_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One report line per valid route request, appended to a text folder."""
    trips = prepared_fare_trips(spark, tables_dir)
    lines = requests.route_report_lines(trips, _route_requests(spark, tables_dir))
    return _reported(spark, lines, out, "route-report")


def area_report_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One report line per valid area request (cells as y, x), appended to a text folder."""
    trips = prepared_fare_trips(spark, tables_dir)
    lines = requests.area_report_lines(trips, _route_requests(spark, tables_dir))
    return _reported(spark, lines, out, "area-report")


def seasonal_route_report_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One report line per valid seasonal route request, with clock-time bounds."""
    trips = prepared_fare_trips(spark, tables_dir)
    lines = requests.seasonal_route_report_lines(trips, _seasonal_requests(spark, tables_dir))
    return _reported(spark, lines, out, "seasonal-route-report")


def seasonal_area_report_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One report line per valid seasonal area request (cells as y, x)."""
    trips = prepared_fare_trips(spark, tables_dir)
    lines = requests.seasonal_area_report_lines(trips, _seasonal_requests(spark, tables_dir))
    return _reported(spark, lines, out, "seasonal-area-report")


def taxi_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each taxi's prepared trips numbered from its latest pickup backwards."""
    ensure_checkpoint_dir(spark)
    return numbered_timeline(prepared_fare_trips(spark, tables_dir))


def ingest_restart_after_stop(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Resumable ingest of the trip lines: rerun after any stop to finish the table.

    Running it again on the same ``out`` stores only the files not yet
    published; the result always equals one uninterrupted ingest.
    """
    out = out or new_output_path(spark, "resumable-plain-trips")
    return ingest.ingest_trip_lines_resumable(spark, trip_lines(spark, tables_dir), out)


# --- continuous jobs, run over what has arrived ------------------------------------------


def _stream_out(spark: SparkSession, out: str | None, purpose: str) -> str:
    use_wall_clock(spark)
    return out or new_output_path(spark, purpose)


def stream_ingest_fare_trips(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Continuous clean-and-grid ingest of arriving fare trips; returns the stored table."""
    out = _stream_out(spark, out, "stream-prepared-fare-trips")
    return streaming.ingest_fare_trip_stream(spark, table_path(tables_dir, "fare_trips"), out)


def stream_ingest_trip_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Continuous parse-clean-store of arriving trip lines; returns the stored table."""
    out = _stream_out(spark, out, "stream-prepared-plain-trips")
    return streaming.ingest_trip_line_stream(spark, table_path(tables_dir, "plain_trip_lines"), out)


def stream_taxi_status_upsert(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each taxi's latest drop-off and pickup, upserted as trips arrive."""
    out = _stream_out(spark, out, "stream-taxi-status")
    streaming.start_taxi_status(streaming.fare_trip_stream(spark, table_path(tables_dir, "fare_trips")), out).awaitTermination()
    return streaming.taxi_status_table(spark, out)


def live_free_taxis(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """When and where each taxi becomes free and stops being free, kept up as trips arrive."""
    out = _stream_out(spark, out, "stream-free-taxis")
    streaming.start_free_periods(streaming.fare_trip_stream(spark, table_path(tables_dir, "fare_trips")), out).awaitTermination()
    return streaming.free_periods_table(spark, out)


def stream_rejected_trip_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Running counts of raw trips breaking each cleaning rule, per pickup hour."""
    out = _stream_out(spark, out, "stream-rule-counts")
    streaming.start_rule_counts(streaming.fare_trip_stream(spark, table_path(tables_dir, "fare_trips")), out).awaitTermination()
    return streaming.rule_counts_table(spark, out)


def stream_frequent_routes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Live top routes for every five-minute anchor, re-ranked as trips arrive."""
    out = _stream_out(spark, out, "stream-routes")
    streaming.start_live_routes(streaming.fare_trip_stream(spark, table_path(tables_dir, "fare_trips")), out).awaitTermination()
    return streaming.live_route_rankings(spark, out)


def stream_profitable_areas(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Live top profitable cells for every five-minute anchor, re-ranked as trips arrive."""
    out = _stream_out(spark, out, "stream-areas")
    streaming.start_live_areas(streaming.fare_trip_stream(spark, table_path(tables_dir, "fare_trips")), out).awaitTermination()
    return streaming.live_area_rankings(spark, out)


# --- stored prepared tables ------------------------------------------------------------------


def stored_prepared_queries(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the prepared trips once and answer all four rankings from them."""
    use_wall_clock(spark)
    out = out or new_output_path(spark, "stored-trips")
    ingest.ingest_fare_trips(spark, table_path(tables_dir, "fare_trips"), out)
    return stored.stored_rankings(spark, out)


def unified_prepared_trips(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Fare trips and the lines of every source file, stored apart and read as one table."""
    out = out or new_output_path(spark, "datasets")
    datasets = stored.store_datasets(spark, table_path(tables_dir, "fare_trips"), trip_lines(spark, tables_dir), out)
    return stored.unified_trips(spark, datasets)


# --- what drivers and planners ask --------------------------------------------------------


def wait_for_next_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting time for the next passenger after a drop-off, per cell and hour of day."""
    return waits.wait_for_next_pickup(prepared_fare_trips(spark, tables_dir))


def nearest_free_taxis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three nearest free taxis at the time and place of every pickup."""
    return dispatch.nearest_free_taxis(prepared_fare_trips(spark, tables_dir))


def frequent_cell_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chains of pickup cells that a tenth of all taxis serve one after another within a day."""
    return chains.frequent_cell_sequences(prepared_fare_trips(spark, tables_dir))


def trip_map_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups, drop-offs and takings per map tile at every zoom level, weekday and hour."""
    return maps.trip_map_levels(prepared_fare_trips(spark, tables_dir))


def traffic_speed_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median speed of the trips that cross each cell, by hour of day."""
    return traffic.traffic_speed_map(prepared_fare_trips(spark, tables_dir))


def publish_anonymous_trips(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Trips per weekday, hour and tiles, in as much detail as hides every taxi and driver."""
    return publication.publish_anonymous_trips(prepared_fare_trips(spark, tables_dir), out or new_output_path(spark, "open-trips"))


def area_totals_by_rectangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and money in the square of eleven by eleven cells around every pickup cell."""
    return maps.totals_around_cells(prepared_fare_trips(spark, tables_dir))


def estimate_trip_fare(spark: SparkSession, tables_dir: str, cut: str = fares.DEFAULT_CUT, out: str | None = None) -> DataFrame:
    """Fares quoted before the ride for all trips from ``cut`` on, learned from those before it."""
    return fares.estimate_trip_fare(spark, prepared_fare_trips(spark, tables_dir), out or new_output_path(spark, "fare-quotes"), cut)


# --- whole-period summaries ----------------------------------------------------------------


def approx_distinct_taxis_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct taxis and exact trips per pickup cell over the whole period."""
    return sketches.approx_distinct_taxis_per_cell(prepared_fare_trips(spark, tables_dir))


def active_taxis_by_period(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Different taxis per cell in the day, week and four weeks up to each day, from stored daily summaries."""
    out = out or new_output_path(spark, "daily-taxis")
    sketches.store_daily_taxis(prepared_fare_trips(spark, tables_dir), out)
    return sketches.active_taxis_by_period(sketches.read_daily_taxis(spark, out))


def approx_route_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes carrying at least a thousandth of all prepared trips."""
    return sketches.route_heavy_hitters(prepared_fare_trips(spark, tables_dir))


def approx_fare_quantiles_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per pickup cell."""
    return sketches.approx_fare_quantiles_per_cell(prepared_fare_trips(spark, tables_dir))


def cell_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run share of taxi flow each cell attracts through the trip graph."""
    return flow.cell_flow_rank(prepared_fare_trips(spark, tables_dir))


def demand_forecast_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup cell and half hour forecast for the week after the data."""
    return forecast.demand_forecast_by_cell(prepared_fare_trips(spark, tables_dir))


def meter_duration_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared trips whose meter duration disagrees with their own times by over a minute."""
    return ingest.meter_duration_mismatch(prepared_fare_trips(spark, tables_dir))

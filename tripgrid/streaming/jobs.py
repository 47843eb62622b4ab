"""Continuous versions of the ingest, monitoring and ranking jobs.

All streams read raw trips with the fixed schemas from a folder of files
(new files are new input) and keep their progress in a checkpoint folder, so
a stopped stream resumes where it stopped, without losing or repeating rows:

* ingest streams append to Parquet file sinks, which commit each batch
  exactly once;
* state kept by Spark (taxi status, free periods, rule counts) lives in the checkpoint's
  state store and is emitted in update mode;
* live rankings keep mergeable partial aggregates per batch (counts, sums,
  maxima) in batch logs (see ``tripgrid.streaming.logs``), and re-rank only
  the anchors a batch touched.

No row is dropped for arriving late: a late trip updates every window it
belongs to, so final results do not depend on arrival order.
"""

from __future__ import annotations

from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tripgrid.functions.clock import micros, to_micros
from tripgrid.functions.grid import NYC_GRID, Grid
from tripgrid.functions.rules import FARE_RULES, broken_rules
from tripgrid.operators.anchors import ceil_div, floor_div, pair_with_grid
from tripgrid.operators.areas import recent_scores_of_totals, totals_seen
from tripgrid.operators.fleet import drop_and_pick_events, free_periods_of_spans, packed_drop, taxi_events
from tripgrid.operators.joins import spread
from tripgrid.operators.prepare import prepare_plain_trips, prepare_trips, rejected_lines, rejected_trips
from tripgrid.operators.ranking import ROUTE, area_order, route_order, top_k
from tripgrid.operators.routes import route_counts
from tripgrid.sources.lines import parse_trip_lines
from tripgrid.sources.schemas import FARE_TRIP_SCHEMA, PREPARED_FARE_SCHEMA, PREPARED_PLAIN_SCHEMA, TRIP_LINE_SCHEMA
from tripgrid.sources.writers import is_file, make_folder, use_micros_timestamps
from tripgrid.streaming.logs import compact, latest_batch_rows, latest_per_key, read_current, read_log, write_batch

FIVE_MINUTES = timedelta(minutes=5)
HALF_HOUR = timedelta(minutes=30)
QUARTER_HOUR = timedelta(minutes=15)
LIVE_FIRST_ANCHOR = "2013-01-01 00:05:00"
LIVE_LAST_ANCHOR = "2013-04-01 00:00:00"
# Batch logs are folded into a snapshot every this many batches.
COMPACT_EVERY = 50


# --- sources -----------------------------------------------------------------------


def trip_file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream a Parquet table: all files of a folder as they arrive, or one single file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # Streams read folders; the exact name leaves out the file's neighbours.
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)


def fare_trip_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw fare trips as a stream, with the fixed 17-column schema."""
    return trip_file_stream(spark, path, FARE_TRIP_SCHEMA, files_per_batch)


def trip_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw 13-field trip lines as a stream."""
    return trip_file_stream(spark, path, TRIP_LINE_SCHEMA, files_per_batch)


def _run(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


# --- ingest ----------------------------------------------------------------------------


def start_fare_trip_ingest(
    stream: DataFrame, out: str, once: bool = True, grid: Grid = NYC_GRID
) -> list[StreamingQuery]:
    """Prepared trips to ``out/prepared`` (by pickup date), rejected rows to ``out/quarantine``.

    Each row is judged alone, so neither sink needs state; the file sinks'
    commit logs make every batch land exactly once across restarts.
    """
    use_micros_timestamps(stream.sparkSession)
    prepared = prepare_trips(stream, grid)
    rejected = rejected_trips(stream, grid)
    q1 = _trigger(
        prepared.writeStream.format("parquet")
        .partitionBy("pickup_date")
        .option("checkpointLocation", f"{out}/_checkpoints/prepared")
        .option("path", f"{out}/prepared"),
        once,
    ).start()
    q2 = _trigger(
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoints/quarantine")
        .option("path", f"{out}/quarantine"),
        once,
    ).start()
    return [q1, q2]


def ingest_fare_trip_stream(spark: SparkSession, path: str, out: str, files_per_batch: int | None = None):
    """Run the fare-trip ingest stream over what has arrived; return the stored table."""
    _run(start_fare_trip_ingest(fare_trip_stream(spark, path, files_per_batch), out))
    make_folder(spark, f"{out}/prepared")
    return spark.read.schema(PREPARED_FARE_SCHEMA).parquet(f"{out}/prepared")


# Columns the continuous plain-line ingest stores.
STREAMED_LINE_COLUMNS = (
    "source_file", "line_no", "medallion", "hack_license", "pickup_datetime", "dropoff_datetime",
    "pickup_x", "pickup_y", "dropoff_x", "dropoff_y", "day_of_week", "pickup_date",
)


def start_trip_line_ingest(
    stream: DataFrame, out: str, once: bool = True, grid: Grid = NYC_GRID
) -> list[StreamingQuery]:
    """Parsed, cleaned lines to ``out/prepared``; dropped lines with reasons to ``out/quarantine``."""
    use_micros_timestamps(stream.sparkSession)
    flagged = parse_trip_lines(stream, keep_flags=True)
    prepared = prepare_plain_trips(flagged, grid).select(*STREAMED_LINE_COLUMNS)
    rejected = rejected_lines(flagged, grid)
    q1 = _trigger(
        prepared.writeStream.format("parquet")
        .partitionBy("pickup_date")
        .option("checkpointLocation", f"{out}/_checkpoints/prepared")
        .option("path", f"{out}/prepared"),
        once,
    ).start()
    q2 = _trigger(
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoints/quarantine")
        .option("path", f"{out}/quarantine"),
        once,
    ).start()
    return [q1, q2]


def ingest_trip_line_stream(spark: SparkSession, path: str, out: str, files_per_batch: int | None = None):
    """Run the trip-line ingest stream over what has arrived; return the stored table."""
    _run(start_trip_line_ingest(trip_line_stream(spark, path, files_per_batch), out))
    make_folder(spark, f"{out}/prepared")
    return spark.read.schema(PREPARED_PLAIN_SCHEMA).parquet(f"{out}/prepared").select(*STREAMED_LINE_COLUMNS)


# --- state kept by Spark: taxi status, free periods and rule counts -----------------------------------

_DROP = StructType(
    [StructField("t", TimestampType()), StructField("nx", LongType()), StructField("ny", LongType())]
)
STATUS_LOG_SCHEMA = StructType(
    [StructField("medallion", StringType()), StructField("_d", _DROP), StructField("last_pickup", TimestampType())]
)
FREE_PERIOD_SCHEMA = StructType(
    [StructField("medallion", StringType()), StructField("free_from", TimestampType()), StructField("cell_x", LongType()),
     StructField("cell_y", LongType()), StructField("free_until", TimestampType()), StructField("ended_by", StringType())]
)
RULE_COUNT_SCHEMA = StructType(
    [StructField("pickup_hour", TimestampType()), StructField("rule", StringType()), StructField("rows", LongType())]
)


def _upsert(root: str, schema: StructType, keys: list[str], compact_every: int):
    """Publish each batch's changed rows; now and then fold the log into one row per key."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)
        if batch_id > 0 and batch_id % compact_every == 0:
            compact(batch.sparkSession, root, schema, lambda log: latest_per_key(log, keys), batch_id)

    return run


def start_taxi_status(
    stream: DataFrame, out: str, once: bool = True, grid: Grid = NYC_GRID, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep each taxi's latest drop-off (with cell) and latest pickup in Spark state.

    Every batch emits the taxis it changed (update mode); they are upserted
    into ``out/status`` by medallion.
    """
    prepared = prepare_trips(stream, grid)
    state = prepared.groupBy("medallion").agg(
        F.max(
            F.struct(
                F.col("dropoff_datetime").alias("t"),
                (-F.col("dropoff_x")).alias("nx"),
                (-F.col("dropoff_y")).alias("ny"),
            )
        ).alias("_d"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
    root = f"{out}/status"
    return _trigger(
        state.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoints/status")
        .foreachBatch(_upsert(root, STATUS_LOG_SCHEMA, ["medallion"], compact_every)),
        once,
    ).start()


def taxi_status_table(spark: SparkSession, out: str) -> DataFrame:
    """The upserted status table: one row per medallion seen so far."""
    current = latest_per_key(read_current(spark, f"{out}/status", STATUS_LOG_SCHEMA), ["medallion"])
    return current.select(
        "medallion",
        F.col("_d.t").alias("last_dropoff"),
        (-F.col("_d.nx")).alias("dropoff_x"),
        (-F.col("_d.ny")).alias("dropoff_y"),
        "last_pickup",
        F.coalesce(F.col("last_pickup") > F.col("_d.t"), F.lit(False)).alias("occupied"),
    )


def start_free_periods(
    stream: DataFrame,
    out: str,
    once: bool = True,
    grid: Grid = NYC_GRID,
    limit: timedelta = HALF_HOUR,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep a record of when and where each taxi becomes free and stops being free.

    Spark's state holds the distinct trips of a taxi in each span of time, a
    bounded number. Every batch works out the periods of the spans it changed and
    upserts them by taxi and drop-off time, so late trips correct what they affect.

    A new period is written at once with its latest possible end. It therefore
    runs out on time even if the taxi, or the whole feed, sends nothing more.
    """
    state = taxi_events(prepare_trips(stream, grid), limit).groupBy("taxi", "span").agg(F.collect_set("trip").alias("trips"))
    upsert = _upsert(f"{out}/free_periods", FREE_PERIOD_SCHEMA, ["medallion", "free_from"], compact_every)
    return _trigger(
        state.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoints/free_periods")
        .foreachBatch(lambda batch, batch_id: upsert(free_periods_of_spans(batch, limit), batch_id)),
        once,
    ).start()


def free_periods_table(spark: SparkSession, out: str) -> DataFrame:
    """All free periods known so far; those free at T have ``free_from <= T < free_until``."""
    log = read_current(spark, f"{out}/free_periods", FREE_PERIOD_SCHEMA)
    return latest_per_key(log, ["medallion", "free_from"]).select(*FREE_PERIOD_SCHEMA.fieldNames())


def start_rule_counts(
    stream: DataFrame, out: str, once: bool = True, grid: Grid = NYC_GRID, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Running counts of raw rows breaking each rule, per pickup hour (Spark state)."""
    flagged = stream.select(
        F.date_trunc("hour", "pickup_datetime").alias("pickup_hour"),
        F.explode(broken_rules(FARE_RULES, grid)).alias("rule"),
    )
    counts = flagged.groupBy("pickup_hour", "rule").agg(F.count(F.lit(1)).alias("rows"))
    root = f"{out}/rule_counts"
    return _trigger(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoints/rule_counts")
        .foreachBatch(_upsert(root, RULE_COUNT_SCHEMA, ["pickup_hour", "rule"], compact_every)),
        once,
    ).start()


def rule_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """Current count per (pickup_hour, rule)."""
    log = read_current(spark, f"{out}/rule_counts", RULE_COUNT_SCHEMA)
    return latest_per_key(log, ["pickup_hour", "rule"]).select("pickup_hour", "rule", "rows")


# --- live rankings from mergeable partial aggregates --------------------------------------

ROUTE_PARTIAL_SCHEMA = StructType(
    [StructField("anchor", TimestampType())]
    + [StructField(c, LongType()) for c in ROUTE]
    + [StructField("frequency", LongType())]
)
STATUS_PARTIAL_SCHEMA = StructType(
    [StructField("slot", LongType()), StructField("medallion", StringType()), StructField("_d", DecimalType(38, 0)),
     StructField("last_pickup", TimestampType())]
)
REVENUE_PARTIAL_SCHEMA = StructType(
    [StructField("slot", LongType()), StructField("cell_x", LongType()), StructField("cell_y", LongType()),
     StructField("_fs", DecimalType(20, 2)), StructField("_fc", LongType()),
     StructField("_ts", DecimalType(20, 2)), StructField("_tc", LongType())]
)
RANKED_ROUTE_SCHEMA = StructType(
    [StructField("anchor", TimestampType()), StructField("rank", IntegerType())]
    + [StructField(c, LongType()) for c in ROUTE]
    + [StructField("frequency", LongType())]
)
RANKED_AREA_SCHEMA = StructType(
    [StructField("anchor", TimestampType()), StructField("rank", IntegerType()), StructField("cell_x", LongType()),
     StructField("cell_y", LongType()), StructField("revenue", DoubleType()), StructField("free_taxis", LongType()),
     StructField("score", DoubleType())]
)


def _touched(partial: DataFrame) -> DataFrame:
    # Anchors lie on the grid first..last by step (25,920 five-minute anchors
    # for the default quarter), so the set a batch touches is bounded by the
    # parameters, not by the data.
    return F.broadcast(partial.select("anchor").distinct())


def _merge_route_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("anchor", *ROUTE).agg(F.sum("frequency").alias("frequency"))


def _newest_rankings(log: DataFrame) -> DataFrame:
    return latest_batch_rows(log, "anchor")


def _route_batch(out: str, first: int, last: int, step: int, window: timedelta, k: int, compact_every: int):
    counts_root, ranks_root = f"{out}/route_counts", f"{out}/route_rankings"
    span = to_micros(window)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        p, d = micros("pickup_datetime"), micros("dropoff_datetime")
        rows = batch.select(*ROUTE, "pickup_datetime", "dropoff_datetime")
        paired = pair_with_grid(rows, F.greatest(p, d), F.least(p, d) + F.lit(span), first, last, step)
        write_batch(route_counts(paired, ["anchor"]), counts_root, batch_id)
        mine = read_log(spark, counts_root, ROUTE_PARTIAL_SCHEMA).where(F.col("batch_id") == batch_id)
        log = read_current(spark, counts_root, ROUTE_PARTIAL_SCHEMA).join(_touched(mine), "anchor")
        write_batch(top_k(_merge_route_counts(log), route_order(), k, ["anchor"]), ranks_root, batch_id)
        if batch_id > 0 and batch_id % compact_every == 0:
            compact(spark, counts_root, ROUTE_PARTIAL_SCHEMA, _merge_route_counts, batch_id)
            compact(spark, ranks_root, RANKED_ROUTE_SCHEMA, _newest_rankings, batch_id)

    return run


def start_live_routes(
    stream: DataFrame,
    out: str,
    once: bool = True,
    first: str = LIVE_FIRST_ANCHOR,
    last: str = LIVE_LAST_ANCHOR,
    step: timedelta = FIVE_MINUTES,
    window: timedelta = HALF_HOUR,
    k: int = 10,
    grid: Grid = NYC_GRID,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Live top-k routes for every anchor on the step grid, re-ranked as trips arrive."""
    prepared = prepare_trips(stream, grid)
    run = _route_batch(out, to_micros(first), to_micros(last), to_micros(step), window, k, compact_every)
    return _trigger(
        prepared.writeStream.option("checkpointLocation", f"{out}/_checkpoints/routes").foreachBatch(run), once
    ).start()


def live_route_rankings(spark: SparkSession, out: str) -> DataFrame:
    """The latest emitted ranking of every anchor."""
    log = read_current(spark, f"{out}/route_rankings", RANKED_ROUTE_SCHEMA)
    return latest_batch_rows(log, "anchor").select(*RANKED_ROUTE_SCHEMA.fieldNames())


def _merge_taxi_partials(log: DataFrame) -> DataFrame:
    return log.groupBy("slot", "medallion").agg(F.max("_d").alias("_d"), F.max("last_pickup").alias("last_pickup"))


def _merge_revenue_partials(log: DataFrame) -> DataFrame:
    return log.groupBy("slot", "cell_x", "cell_y").agg(
        F.sum("_fs").cast("decimal(20,2)").alias("_fs"), F.sum("_fc").alias("_fc"),
        F.sum("_ts").cast("decimal(20,2)").alias("_ts"), F.sum("_tc").alias("_tc"),
    )


def _area_batch(
    out: str, first: int, last: int, step: int, supply: timedelta, revenue: timedelta, k: int, compact_every: int
):
    status_root, revenue_root, ranks_root = f"{out}/taxi_partials", f"{out}/revenue_partials", f"{out}/area_rankings"
    sw, rw = to_micros(supply), to_micros(revenue)
    # Every anchor sees a slot of this length whole or not at all, so partials are
    # kept once per slot and not once per anchor. A slot is named by its end.
    length = gcd(step, sw, rw)

    def slot(at: Column) -> Column:
        return ceil_div(at - F.lit(first), length) * length + F.lit(first)

    seen = (F.col("slot") > first - max(sw, rw)) & (F.col("slot") <= last)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        d, p = micros("dropoff_datetime"), micros("pickup_datetime")
        # A taxi rarely has two events in a slot, so they are merged only when they are ranked or compacted.
        states = drop_and_pick_events(batch, slot(d), slot(p), "slot").where(seen).select(
            "slot", "medallion",
            F.when(F.col("_is_drop"), packed_drop()).alias("_d"),
            F.when(F.col("_is_pick"), F.col("pickup_datetime")).alias("last_pickup"),
        )
        takings = batch.withColumn("slot", slot(d)).where(seen).groupBy(
            "slot", F.col("pickup_x").alias("cell_x"), F.col("pickup_y").alias("cell_y")
        ).agg(
            F.sum("fare_amount").cast("decimal(20,2)").alias("_fs"), F.count("fare_amount").alias("_fc"),
            F.sum("tip_amount").cast("decimal(20,2)").alias("_ts"), F.count("tip_amount").alias("_tc"),
        )
        write_batch(states, status_root, batch_id)
        write_batch(takings, revenue_root, batch_id)
        s_log = read_current(spark, status_root, STATUS_PARTIAL_SCHEMA)
        r_log = read_current(spark, revenue_root, REVENUE_PARTIAL_SCHEMA)
        write_batch(_rank_areas(s_log, r_log, batch_id, first, last, step, sw, rw, k), ranks_root, batch_id)
        if batch_id > 0 and batch_id % compact_every == 0:
            compact(spark, status_root, STATUS_PARTIAL_SCHEMA, _merge_taxi_partials, batch_id)
            compact(spark, revenue_root, REVENUE_PARTIAL_SCHEMA, _merge_revenue_partials, batch_id)
            compact(spark, ranks_root, RANKED_AREA_SCHEMA, _newest_rankings, batch_id)

    return run


def _rank_areas(
    status_log: DataFrame, revenue_log: DataFrame, batch_id: int, first: int, last: int, step: int, sw: int, rw: int, k: int
) -> DataFrame:
    """Rank the anchors that see a slot of this batch, from the taxi states and takings of all slots they see.

    Slots are dealt once to spans of a few windows; their anchors are then ranked
    where the span lies, so that no pair of a slot and an anchor is shuffled.
    """
    longest = max(sw, rw)
    width = 4 * longest
    none = lambda kind: F.lit(None).cast(kind)
    states = status_log.select(
        "batch_id", F.col("slot").alias("at"), F.lit(False).alias("taken"), F.col("medallion").alias("taxi"), none("bigint").alias("x"),
        none("bigint").alias("y"), "_d", "last_pickup",
        *[none(t).alias(c) for c, t in (("_fs", "decimal(20,2)"), ("_fc", "bigint"), ("_ts", "decimal(20,2)"), ("_tc", "bigint"))],
    )
    takings = revenue_log.select(
        "batch_id", F.col("slot").alias("at"), F.lit(True).alias("taken"), none("string").alias("taxi"), F.col("cell_x").alias("x"),
        F.col("cell_y").alias("y"), none("decimal(38,0)").alias("_d"), none("timestamp").alias("last_pickup"), "_fs", "_fc", "_ts", "_tc",
    )
    partials = states.unionByName(takings)
    # Bounded by the anchor grid, as in _touched. Takings lie in slots of drop-offs, which have states too.
    until = F.col("slot") + F.lit(longest - 1)
    new = status_log.where(F.col("batch_id") == batch_id).select("slot", until.alias("until")).distinct()
    touched = pair_with_grid(new, F.col("slot"), F.col("until"), first, last, step).select("anchor").distinct()
    touched_spans = touched.select(floor_div(micros("anchor"), width).alias("span")).distinct()
    spans = F.array_distinct(F.array(floor_div(F.col("at"), width), floor_div(F.col("at") + longest - 1, width)))
    dealt = partials.drop("batch_id").withColumn("span", F.explode(spans)).join(F.broadcast(touched_spans), "span", "left_semi")
    totals = totals_seen(spread(dealt, "span"), sw, rw)
    start = F.col("span") * F.lit(width)
    paired = pair_with_grid(totals, F.greatest("at", start), F.least(F.col("until"), start + F.lit(width - 1)), first, last, step)
    by = ["span", "anchor"]
    scores = recent_scores_of_totals(paired.join(F.broadcast(touched), "anchor", "left_semi"), by)
    return top_k(scores, area_order(), k, by).select(*RANKED_AREA_SCHEMA.fieldNames())


def start_live_areas(
    stream: DataFrame,
    out: str,
    once: bool = True,
    first: str = LIVE_FIRST_ANCHOR,
    last: str = LIVE_LAST_ANCHOR,
    step: timedelta = FIVE_MINUTES,
    supply_window: timedelta = HALF_HOUR,
    revenue_window: timedelta = QUARTER_HOUR,
    k: int = 10,
    grid: Grid = NYC_GRID,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Live top-k profitable cells per anchor, with per-taxi state kept as partial maxima."""
    prepared = prepare_trips(stream, grid)
    run = _area_batch(
        out, to_micros(first), to_micros(last), to_micros(step), supply_window, revenue_window, k, compact_every
    )
    return _trigger(
        prepared.writeStream.option("checkpointLocation", f"{out}/_checkpoints/areas").foreachBatch(run), once
    ).start()


def live_area_rankings(spark: SparkSession, out: str) -> DataFrame:
    """The latest emitted area ranking of every anchor."""
    log = read_current(spark, f"{out}/area_rankings", RANKED_AREA_SCHEMA)
    return latest_batch_rows(log, "anchor").select(*RANKED_AREA_SCHEMA.fieldNames())

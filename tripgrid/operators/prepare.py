"""Cleaning and preparation of raw trips: narrow transformations, no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.clock import day_of_week
from tripgrid.functions.grid import NYC_GRID, Grid, cell_x, cell_y
from tripgrid.functions.rules import (
    FARE_RULES,
    PLAIN_RULES,
    all_points_inside,
    broken_rules,
    passes_all,
)
from tripgrid.sources.schemas import (
    FARE_TRIP_COLUMNS,
    PLAIN_TRIP_COLUMNS,
    PREPARED_FARE_COLUMNS,
    PREPARED_PLAIN_COLUMNS,
    TRIMMED_FARE_COLUMNS,
)


def valid_trips(raw: DataFrame, rules: tuple[str, ...] = FARE_RULES, grid: Grid = NYC_GRID) -> DataFrame:
    """Rows that pass every named cleaning rule; a null fails any rule.

    The rules form one conjunction of simple comparisons, so Catalyst pushes
    them to the Parquet scan.
    """
    return raw.where(passes_all(rules, grid))


def within_grid(trips: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Both ends inside the grid's bounding box, edges included."""
    return trips.where(all_points_inside(grid))


def trim_columns(trips: DataFrame) -> DataFrame:
    """Drop distance, surcharge, tax and tolls from the fare layout."""
    return trips.drop(*TRIMMED_FARE_COLUMNS)


def with_cells_and_weekday(trips: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Add the four cell indices, the pickup weekday and the pickup date."""
    return trips.withColumns(
        {
            "pickup_x": cell_x("pickup_longitude", grid),
            "pickup_y": cell_y("pickup_latitude", grid),
            "dropoff_x": cell_x("dropoff_longitude", grid),
            "dropoff_y": cell_y("dropoff_latitude", grid),
            "day_of_week": day_of_week("pickup_datetime"),
            "pickup_date": F.to_date("pickup_datetime"),
        }
    )


def prepare_trips(raw: DataFrame, grid: Grid = NYC_GRID, clean: bool = True) -> DataFrame:
    """Prepared fare trips: clean, trim, add cells, weekday and pickup date.

    ``clean=False`` keeps every row, as an ingest without cleaning does; cells
    are then not clamped (points west of the grid mirror into it, points at
    0,0 land far outside it, nulls stay null).
    """
    rows = valid_trips(raw, FARE_RULES, grid) if clean else raw
    return with_cells_and_weekday(trim_columns(rows.select(*FARE_TRIP_COLUMNS)), grid).select(
        *PREPARED_FARE_COLUMNS
    )


def prepare_plain_trips(parsed: DataFrame, grid: Grid = NYC_GRID, clean: bool = True) -> DataFrame:
    """Prepared plain trips from parsed 13-field lines (no fare rules)."""
    rows = valid_trips(parsed, PLAIN_RULES, grid) if clean else parsed
    keys = [c for c in ("source_file", "line_no") if c in parsed.columns]
    cols = keys + list(PLAIN_TRIP_COLUMNS)
    out = with_cells_and_weekday(rows.select(*cols), grid)
    return out.select(*[c for c in PREPARED_PLAIN_COLUMNS if c in out.columns])


def rejected_trips(raw: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Raw fare rows that cleaning removes, with ``failed_rules`` in rule order."""
    return (
        raw.select(*FARE_TRIP_COLUMNS)
        .withColumn("failed_rules", broken_rules(FARE_RULES, grid))
        .where(F.size("failed_rules") > 0)
    )


def rejected_lines(flagged: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Parsed lines (with ``is_header``/``unparseable`` flags) that ingest drops.

    A line is dropped when it breaks a plain cleaning rule on its parsed
    values. ``failed_rules`` then lists header and unparseable (as the causes
    of the nulls) followed by every broken cleaning rule, in that order. A
    line whose unparseable field no rule tests is kept, so it is not listed.
    """
    broken = broken_rules(PLAIN_RULES, grid)
    causes = F.filter(
        F.array(
            F.when(F.col("is_header"), F.lit("header")),
            F.when(F.col("unparseable"), F.lit("unparseable")),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        flagged.withColumn("_broken", broken)
        .where(F.size("_broken") > 0)
        .select("source_file", "line_no", F.concat(causes, F.col("_broken")).alias("failed_rules"))
    )


def cleaning_counts(raw: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Raw, prepared and rejected counts plus rows breaking each rule.

    One pass with one global aggregate (partial counts per task, so no
    shuffle of rows); the result is one row per measure.
    """
    flags = broken_rules(FARE_RULES, grid)
    staged = raw.select(flags.alias("failed"))
    aggs = [F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.size("failed") == 0).alias("prepared_rows")]
    aggs += [F.count_if(F.array_contains("failed", F.lit(r))).alias(r) for r in FARE_RULES]
    wide = staged.agg(*aggs).withColumn("rejected_rows", F.col("raw_rows") - F.col("prepared_rows"))
    measures = ["raw_rows", "prepared_rows", "rejected_rows", *FARE_RULES]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("rows")) for m in measures])
    )
    return wide.select(stacked.alias("m")).select("m.measure", "m.rows")


def trip_count(trips: DataFrame) -> DataFrame:
    """One-row global count (partial counts per task, no row shuffle)."""
    return trips.agg(F.count(F.lit(1)).alias("trips"))

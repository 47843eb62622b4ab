"""Cleaning rules of raw trips, as named boolean Columns.

A rule holds when its condition is true; a null in a tested field breaks it.
The rule names are stable: they label quarantined rows and the counts of the
cleaning summary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripgrid.functions.grid import NYC_GRID, Grid, inside_box

# Accepted payment codes, compared exactly (case and blanks count).
PAYMENT_CODES = ("CSH", "CRD")

# Rule names of fare trips, in reporting order.
FARE_RULES = (
    "medallion",
    "hack_license",
    "same_time",
    "duration",
    "total",
    "same_longitude",
    "same_latitude",
    "payment",
    "outside_grid",
)
# Rule names of plain trip lines (no total or payment rule), after parsing.
PLAIN_RULES = (
    "medallion",
    "hack_license",
    "same_time",
    "duration",
    "same_longitude",
    "same_latitude",
    "outside_grid",
)


def _not_empty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def all_points_inside(grid: Grid = NYC_GRID) -> Column:
    """Both trip ends inside the grid's box, edges included."""
    return inside_box("pickup_longitude", "pickup_latitude", grid) & inside_box(
        "dropoff_longitude", "dropoff_latitude", grid
    )


def rule_conditions(grid: Grid = NYC_GRID) -> dict[str, Column]:
    """Condition of every rule by name; a row passes a rule when it is true."""
    return {
        "medallion": _not_empty("medallion"),
        "hack_license": _not_empty("hack_license"),
        "same_time": F.col("pickup_datetime") != F.col("dropoff_datetime"),
        "duration": F.col("trip_time_in_secs") > F.lit(0),
        "total": F.col("total_amount") > F.lit(0),
        "same_longitude": F.col("pickup_longitude") != F.col("dropoff_longitude"),
        "same_latitude": F.col("pickup_latitude") != F.col("dropoff_latitude"),
        "payment": F.col("payment_type").isin(*PAYMENT_CODES),
        "outside_grid": all_points_inside(grid),
    }


def passes_all(names: tuple[str, ...], grid: Grid = NYC_GRID) -> Column:
    """Conjunction of the named rules; a plain ``AND`` so it reaches the scan."""
    conds = rule_conditions(grid)
    out = None
    for name in names:
        out = conds[name] if out is None else out & conds[name]
    return out


def broken_rules(names: tuple[str, ...], grid: Grid = NYC_GRID) -> Column:
    """Array of the names of every rule the row breaks, in the given order."""
    conds = rule_conditions(grid)
    flags = [F.when(F.coalesce(conds[n], F.lit(False)), F.lit(None)).otherwise(F.lit(n)) for n in names]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())

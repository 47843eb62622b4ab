"""Scoring expressions of the area rankings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_of(total: Column, count: Column) -> Column:
    """Mean from an exact sum and a count, in double; null when count is 0.

    Summing money exactly in decimal and dividing once avoids the rounding of
    a decimal ``avg`` to six places.
    """
    return F.try_divide(total.cast("double"), count.cast("double"))


def effective_supply(free_count: Column, influence: Column) -> Column:
    """Free taxis scaled by their mean influence, rounded half up (bigint)."""
    return F.round(free_count.cast("double") * influence, 0).cast("bigint")


def shared_profit(revenue: Column, supply: Column) -> Column:
    """Revenue shared among the free taxis plus one; no taxis counts as 0."""
    return revenue / (F.coalesce(supply, F.lit(0)).cast("double") + F.lit(1.0))


def profit_per_taxi(revenue: Column, supply: Column) -> Column:
    """Plain ratio; null when supply is null or 0."""
    return F.try_divide(revenue, supply.cast("double"))

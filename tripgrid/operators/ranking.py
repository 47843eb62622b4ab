"""Top-k selection and result numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUTE = ("pickup_x", "pickup_y", "dropoff_x", "dropoff_y")
CELL = ("cell_x", "cell_y")


def route_order() -> list[Column]:
    """Most frequent first; ties by the four cells ascending (nulls first)."""
    return [F.col("frequency").desc()] + [F.col(c).asc_nulls_first() for c in ROUTE]


def area_order() -> list[Column]:
    """Highest score first, null scores last; ties by cell ascending."""
    return [F.col("score").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in CELL]


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows by ``order`` (per group of ``by``), numbered from 0.

    Without ``by`` this plans as a single take-ordered (each task keeps its own
    k best, the final merge sees k rows per task). With ``by`` it is a
    ``row_number`` filter, which Spark turns into a partial per-task group
    limit before the shuffle, so no group ever ships more than k rows per
    task. The ``rank`` column is an int starting at 0.
    """
    if not by:
        best = df.orderBy(*order).limit(k)
        numbered = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)) - 1)
        return numbered.withColumn("rank", F.col("rank").cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .withColumn("rank", (F.col("_rn") - 1).cast("int"))
        .drop("_rn")
    )


def with_rank(df: DataFrame, order: Sequence[Column], by: Sequence[str] = ()) -> DataFrame:
    """Number every row from 0 by ``order`` within groups of ``by``, no cut."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))

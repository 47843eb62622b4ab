"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_counted(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with a ``table`` that has each ``key`` once and its number of rows, ``copies``.

    ``total`` is the sum of ``copies``. A frequent key would fill one task.
    With p shuffle partitions, fewer than ``4 * p`` keys can hold more than
    ``total / (4 * p)`` rows, so these are sent to the rows instead.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    many = F.col("copies") * 4 * parts > total
    frequent = F.broadcast(table.where(many))
    rest = rows.join(frequent, key, "left_anti").join(table.where(~many), key)
    return rows.join(frequent, key).unionByName(rest)

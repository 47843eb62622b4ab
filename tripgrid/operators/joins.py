"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# More tasks than this cost more than they spare.
MAX_SPAN_TASKS = 10_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows.

    Counts at most ``rows + 1`` rows, so the check stays cheap on large input.
    """
    return df.limit(rows + 1).count() <= rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when a bounded count proves it small.

    Otherwise the DataFrame is returned unchanged and the join shuffles both
    sides (with adaptive execution free to re-plan at run time).
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Deal rows by ``by`` to all shuffle partitions, for work that makes many rows of each.

    Without a number, adaptive execution merges partitions by the size of these few
    rows, and one task then holds what many should.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def spread_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Rows of the wanted ``spans`` (distinct, in a column ``span``), dealt to about one task for each.

    The rows of one span fit in a task's memory; those of many, as a fixed number of
    tasks would hold on a large table, may not.
    """
    count = spans.limit(MAX_SPAN_TASKS + 1).count()
    wanted = F.broadcast(spans) if count <= MAX_SPAN_TASKS else spans
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(count, MAX_SPAN_TASKS))
    return df.join(wanted, "span", "left_semi").repartition(tasks, "span")

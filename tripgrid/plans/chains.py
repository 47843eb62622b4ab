"""Chains of cells that many taxis serve one after another within a day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.clock import micros
from tripgrid.operators.joins import broadcast_if_small
from tripgrid.plans.common import stored_copy

# Tables of taxis, cells and steps up to this many rows are broadcast to the pickups.
MAX_BROADCAST_ROWS = 1_000_000


def _steps(frequent: DataFrame, length: int) -> DataFrame:
    """How frequent chains of ``length`` cells may grow: the chain's ``no``, the next ``cell`` and the ``text``.

    A longer chain can only be frequent if it stays so without any one of its cells.
    """
    cells = F.split("text", " ")
    heads = frequent.select("no", "text", F.array_join(F.slice(cells, 2, length - 1), " ").alias("shared"))
    tails = frequent.select(F.array_join(F.slice(cells, 1, length - 1), " ").alias("shared"), F.element_at(cells, -1).alias("last"), "cell")
    grown = heads.join(tails, "shared")
    for n in range(2, length + 1):
        without = F.concat_ws(" ", F.slice(cells, 1, n - 1), F.slice(cells, n + 1, length - n), "last")
        grown = grown.withColumn("without", without).join(frequent.select(F.col("text").alias("without")), "without", "left_semi")
    return grown.select("no", "cell", F.concat_ws(" ", "text", "last").alias("text"))


def _numbered(rows: DataFrame, by: str) -> DataFrame:
    # Taxis, and what a share of all taxis has in common: few rows beside the trips.
    return rows.withColumn("no", F.row_number().over(Window.orderBy(by)))


def frequent_cell_sequences(trips: DataFrame, one_in: int = 10, least: int = 2) -> DataFrame:
    """Chains of two or more pickup cells served by one taxi in ``one_in``, and by ``least`` taxis.

    A taxi serves a chain if it picks up in its cells in this order on one date, at
    strictly later times; other pickups may lie between. Columns: chain ('x,y'
    separated by blanks), length and taxis. An empty table has no chains.

    Chains grow by one cell a round. For each taxi and date only the earliest time
    at which a chain can be complete is kept, as later ones allow no further cells.
    Cells and chains that too few taxis serve go before the next round, and chains
    only grow by cells with which all their shorter parts are frequent. Taxis, cells
    and chains are numbered, as numbers are joined and grouped faster than texts.
    """
    parts = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small = lambda rows: broadcast_if_small(rows, MAX_BROADCAST_ROWS)
    picks = trips.select("medallion", "pickup_date", F.concat_ws(",", "pickup_x", "pickup_y").alias("text"), micros("pickup_datetime").alias("at"))
    picks = stored_copy(picks, "picks")
    taxis = stored_copy(_numbered(picks.select("medallion").distinct(), "medallion").withColumnRenamed("no", "taxi"), "taxis")
    needed = max(least, -(-taxis.count() // one_in))

    def served(rows: DataFrame, *what: str) -> DataFrame:
        return rows.select(*what, "taxi").distinct().groupBy(*what).agg(F.count(F.lit(1)).alias("taxis")).where(F.col("taxis") >= needed)

    picks = picks.join(small(taxis), "medallion").drop("medallion")
    cells = stored_copy(_numbered(served(picks, "text"), "text").select(F.col("no").alias("cell"), "text"), "frequent-cells")
    day = ["taxi", "pickup_date"]
    picks = stored_copy(picks.join(small(cells), "text").select(*day, "cell", "at").repartition(parts, *day).distinct(), "frequent-picks")
    chains = picks.groupBy(*day, F.col("cell").alias("no")).agg(F.min("at").alias("done"))
    start, end = cells.select(F.col("cell").alias("no"), F.col("text").alias("start")), cells.withColumnRenamed("text", "end")
    steps, found, length = None, [], 1
    while True:
        length += 1
        # Many rows come of few here, so the days stay spread over all tasks.
        later = chains.repartition(parts, *day).join(picks.repartition(parts, *day), day).where(F.col("at") > F.col("done"))
        if steps is not None:
            later = later.join(small(steps.select("no", "cell")), ["no", "cell"], "left_semi")
        grown = stored_copy(later.groupBy(*day, "no", "cell").agg(F.min("at").alias("done")), "grown-chains")
        frequent = served(grown, "no", "cell")
        if steps is None:
            named = frequent.join(start, "no").join(end, "cell").withColumn("text", F.concat_ws(" ", "start", "end"))
        else:
            named = frequent.join(steps, ["no", "cell"])
        named = named.select(F.col("no").alias("head"), "cell", "text", "taxis")
        frequent = stored_copy(_numbered(named, "text"), "frequent-chains")
        found.append(frequent.select(F.col("text").alias("chain"), F.lit(length).alias("length"), "taxis"))
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        steps = stored_copy(_steps(frequent, length), "chain-steps")
        growing = frequent.join(steps.select("no"), "no", "left_semi")
        numbers = growing.select(F.col("head").alias("no"), "cell", F.col("no").alias("chain"))
        chains = grown.join(small(numbers), ["no", "cell"]).select(*day, F.col("chain").alias("no"), "done")

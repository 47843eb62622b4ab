"""Supply and revenue per cell, and the scores that combine them.

All aggregates are keyed by cell (plus optional anchor keys ``by``), so their
size is bounded by the grid times the number of anchors, whatever the number
of trips.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.clock import THREE_WEEK_TIERS, tiered_influence
from tripgrid.functions.scores import effective_supply, mean_of, profit_per_taxi, shared_profit
from tripgrid.operators.fleet import occupied, unpack_drop

AREA_COLUMNS = ("cell_x", "cell_y", "revenue", "free_taxis", "score")


@dataclass(frozen=True)
class Seasonal:
    """Closeness weighting of the recurring-window area ranking.

    ``tiers`` and ``otherwise`` define the weight of a drop-off by its
    distance from the anchor (see ``tiered_influence``). With ``smooth`` the
    score divides by free taxis plus one and cells without free taxis count
    0 taxis; otherwise the plain ratio is null for them.
    """

    tiers: tuple[tuple[int, float], ...] = THREE_WEEK_TIERS
    otherwise: float | None = None
    smooth: bool = False


def cell_revenue(rows: DataFrame, by: Sequence[str] = (), weight: Column | None = None) -> DataFrame:
    """Mean fare plus mean tip per pickup cell, each mean over non-null values.

    Sums are exact decimals divided once in double. With ``weight`` the mean
    non-null weight is returned as ``revenue_weight`` and multiplies revenue.
    Columns: by, cell_x, cell_y, mean_fare, mean_tip, [revenue_weight], revenue.
    """
    aggs = [
        F.sum("fare_amount").alias("_fs"),
        F.count("fare_amount").alias("_fc"),
        F.sum("tip_amount").alias("_ts"),
        F.count("tip_amount").alias("_tc"),
    ]
    if weight is not None:
        aggs.append(F.avg(weight).alias("revenue_weight"))
    g = rows.groupBy(*by, F.col("pickup_x").alias("cell_x"), F.col("pickup_y").alias("cell_y")).agg(*aggs)
    g = g.withColumns(
        {"mean_fare": mean_of(F.col("_fs"), F.col("_fc")), "mean_tip": mean_of(F.col("_ts"), F.col("_tc"))}
    ).drop("_fs", "_fc", "_ts", "_tc")
    revenue = F.col("mean_fare") + F.col("mean_tip")
    if weight is not None:
        revenue = revenue * F.col("revenue_weight")
    return g.withColumn("revenue", revenue)


def free_taxis_per_cell(free: DataFrame, by: Sequence[str] = (), weight: Column | None = None) -> DataFrame:
    """Free taxis per drop-off cell (``free_count``), with their mean weight.

    Columns: by, cell_x, cell_y, free_count, [supply_weight].
    """
    aggs = [F.count(F.lit(1)).alias("free_count")]
    if weight is not None:
        aggs.append(F.avg(weight).alias("supply_weight"))
    return free.groupBy(*by, F.col("dropoff_x").alias("cell_x"), F.col("dropoff_y").alias("cell_y")).agg(*aggs)


def revenue_with_supply(revenue: DataFrame, supply: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Left join of pickup-cell revenue to drop-off-cell supply on the cell.

    Cells with taxis but no revenue drop out.
    """
    return revenue.join(supply, [*by, "cell_x", "cell_y"], "left")


def recent_scores(free: DataFrame, revenue_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Scores of the absolute-window ranking: revenue / (free taxis + 1).

    Columns: by, cell_x, cell_y, revenue, free_taxis, score.
    """
    supply = free_taxis_per_cell(free, by)
    revenue = cell_revenue(revenue_rows, by)
    joined = revenue_with_supply(revenue, supply, by)
    return joined.select(
        *by,
        "cell_x",
        "cell_y",
        "revenue",
        F.coalesce(F.col("free_count"), F.lit(0)).cast("bigint").alias("free_taxis"),
        shared_profit(F.col("revenue"), F.col("free_count")).alias("score"),
    )


def totals_of_groups(groups: DataFrame, by: Sequence[str], day: Callable[[str], Column]) -> DataFrame:
    """Free taxis and takings per cell, from the states of taxis and the takings (``taken``) of cells.

    A taxi's state is its last drop-off, packed in ``_d``, and its ``last_pickup``;
    takings have their cell in ``x`` and ``y`` and their ``day``. ``day`` tells the day
    of a drop-off. Columns: by, taken, cell_x, cell_y, _day, _n (trips or taxis), _fs, _fc, _ts, _tc.
    """
    taken = F.col("taken")
    known = groups.where(taken | F.col("_d").isNotNull()).select("*", *unpack_drop("_d"))
    return known.where(taken | ~occupied(known)).select(
        *by, "taken",
        F.when(taken, F.col("x")).otherwise(F.col("dropoff_x")).alias("cell_x"),
        F.when(taken, F.col("y")).otherwise(F.col("dropoff_y")).alias("cell_y"),
        F.when(taken, F.col("day")).otherwise(day("last_dropoff")).alias("_day"),
        F.when(taken, F.col("_n")).otherwise(F.lit(1)).alias("_n"),
        *[F.when(taken, F.col(c)).alias(c) for c in ("_fs", "_fc", "_ts", "_tc")],
    )


def totals_of_events(events: DataFrame, supply: int, revenue: int) -> DataFrame:
    """Free taxis and takings per cell, with the anchors from ``at`` to ``until`` that see them.

    ``events`` lie dealt by ``span`` and tell at which time ``at`` a taxi had a pickup, or a
    drop-off with the trip's cells and takings (else null). Of drop-offs at one time, the smallest
    cell counts. Columns: span, at, until, taken, cell_x, cell_y, _n, _fs, _fc, _ts, _tc.
    """
    # The last row of a taxi and a time tells its state; those before it end at once.
    order = ["at", F.desc_nulls_first("dropoff_x"), F.desc_nulls_first("dropoff_y")]
    after = F.lead("at").over(Window.partitionBy("span", "medallion").orderBy(*order))
    free_until = F.least(after, F.col("at") + F.lit(supply)) - 1

    def total(taken: bool, until: Column, x: str, y: str) -> Column:
        sums = [F.when(F.lit(taken), F.col(c)).alias(n) for c, n in (("fare_amount", "_fs"), ("tip_amount", "_ts"))]
        return F.struct(F.lit(taken).alias("taken"), until.alias("until"), F.col(x).alias("cell_x"), F.col(y).alias("cell_y"), *sums)

    drops = events.withColumn("free_until", free_until).where("dropoff_x IS NOT NULL")
    free = total(False, F.col("free_until"), "dropoff_x", "dropoff_y")
    takings = total(True, F.col("at") + F.lit(revenue - 1), "pickup_x", "pickup_y")
    totals = drops.select("span", "at", F.explode(F.array(free, takings)).alias("of")).select("span", "at", "of.*")
    return totals.where("until >= at").withColumns(
        {"_n": F.lit(1), "_fc": F.col("_fs").isNotNull().cast("bigint"), "_tc": F.col("_ts").isNotNull().cast("bigint")}
    )


def totals_seen(events: DataFrame, supply: int, revenue: int) -> DataFrame:
    """Free taxis and takings per cell, with the anchors from ``at`` to ``until`` that see them.

    ``events`` lie dealt by ``span`` and tell at which time ``at`` a ``taxi`` had a drop-off
    (packed in ``_d``) or a pickup (``last_pickup``), or a cell (``x``, ``y``) takings (``taken``). A taxi
    stands free from its drop-off to its next event, so its state is kept once and not
    once per anchor. Columns: as ``totals_of_groups``, by span, at and until.
    """
    of, sums = ["span", "taken", "taxi", "x", "y"], ("_fs", "_fc", "_ts", "_tc")
    merged = events.groupBy(*of, "at").agg(
        F.max("_d").alias("_d"), F.max("last_pickup").alias("last_pickup"), *[F.sum(c).alias(c) for c in sums]
    )
    after = F.lead("at").over(Window.partitionBy(*of).orderBy("at"))
    free_until = F.least(after, F.col("at") + F.lit(supply)) - 1
    none = F.lit(None).cast("timestamp")
    groups = merged.withColumns({
        "until": F.when(F.col("taken"), F.col("at") + F.lit(revenue - 1)).otherwise(free_until), "day": none, "_n": F.lit(1),
    })
    return totals_of_groups(groups, ["span", "at", "until"], lambda _: none)


def recent_scores_of_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """``recent_scores`` from rows of free taxis and of takings (``taken``) per cell, counted in ``_n``."""
    sums = totals.groupBy(*by, "cell_x", "cell_y").agg(
        F.max("taken").alias("taken"), F.sum(F.when(~F.col("taken"), F.col("_n"))).alias("free_count"),
        *[F.sum(c).alias(c) for c in ("_fs", "_fc", "_ts", "_tc")],
    )
    revenue = mean_of(F.col("_fs"), F.col("_fc")) + mean_of(F.col("_ts"), F.col("_tc"))
    return sums.where("taken").withColumn("revenue", revenue).select(
        *by,
        "cell_x",
        "cell_y",
        "revenue",
        F.coalesce(F.col("free_count"), F.lit(0)).cast("bigint").alias("free_taxis"),
        shared_profit(F.col("revenue"), F.col("free_count")).alias("score"),
    )


def seasonal_components(
    free: DataFrame, revenue_rows: DataFrame, at: Column, seasonal: Seasonal = Seasonal(), by: Sequence[str] = ()
) -> DataFrame:
    """Every factor of the recurring-window score per pickup cell.

    ``free`` holds free taxis with ``last_dropoff``; ``revenue_rows`` the trips
    of the revenue window. ``at`` is the anchor (a column when anchors vary).
    Columns: by, cell_x, cell_y, mean_fare, mean_tip, revenue_weight, revenue,
    free_count, supply_weight, free_taxis, score.
    """
    supply_w = tiered_influence("last_dropoff", at, seasonal.tiers, seasonal.otherwise)
    revenue_w = tiered_influence("dropoff_datetime", at, seasonal.tiers, seasonal.otherwise)
    supply = free_taxis_per_cell(free, by, supply_w)
    revenue = cell_revenue(revenue_rows, by, revenue_w)
    return _seasonal_factors(revenue_with_supply(revenue, supply, by), seasonal, by)


def seasonal_components_by_day(
    totals: DataFrame, anchors: DataFrame, when: Sequence[str], seasonal: Seasonal = Seasonal()
) -> DataFrame:
    """``seasonal_components`` for every ``anchor`` of a table, from free taxis and takings (``taken``) by day.

    ``totals`` and ``anchors`` share the columns ``when`` (weekday and clock time), so
    anchors that differ in their date alone share the totals. They are summed per cell
    and day first; each anchor then weighs these sums by the distance of the day.
    """
    cell, taken, sums = ["cell_x", "cell_y"], F.col("taken"), ("_fs", "_fc", "_ts", "_tc")
    daily = totals.groupBy(*when, *cell, "_day", "taken").agg(*[F.sum(c).alias(c) for c in ("_n", *sums)])
    weight = tiered_influence("_day", F.col("anchor"), seasonal.tiers, seasonal.otherwise)

    def mean_weight(of: Column) -> Column:
        weighed = F.when(of & F.col("_w").isNotNull(), F.col("_n"))
        return F.try_divide(F.sum(F.col("_w") * weighed), F.sum(weighed))

    joined = daily.join(anchors, list(when)).withColumn("_w", weight).groupBy(*when, "anchor", *cell).agg(
        F.max("taken").alias("taken"), F.sum(F.when(~taken, F.col("_n"))).alias("free_count"),
        mean_weight(~taken).alias("supply_weight"), mean_weight(taken).alias("revenue_weight"),
        *[F.sum(c).alias(c) for c in sums],
    ).where("taken")
    means = {"mean_fare": mean_of(F.col("_fs"), F.col("_fc")), "mean_tip": mean_of(F.col("_ts"), F.col("_tc"))}
    revenue = (F.col("mean_fare") + F.col("mean_tip")) * F.col("revenue_weight")
    return _seasonal_factors(joined.withColumns(means).withColumn("revenue", revenue), seasonal, [*when, "anchor"])


def _seasonal_factors(joined: DataFrame, seasonal: Seasonal, by: Sequence[str]) -> DataFrame:
    taxis = effective_supply(F.col("free_count"), F.col("supply_weight"))
    if seasonal.smooth:
        taxis = F.coalesce(taxis, F.lit(0)).cast("bigint")
        score = shared_profit(F.col("revenue"), taxis)
    else:
        score = profit_per_taxi(F.col("revenue"), taxis)
    return joined.select(
        *by,
        "cell_x",
        "cell_y",
        "mean_fare",
        "mean_tip",
        "revenue_weight",
        "revenue",
        F.coalesce(F.col("free_count"), F.lit(0)).cast("bigint").alias("free_count"),
        "supply_weight",
        taxis.alias("free_taxis"),
        score.alias("score"),
    )

"""Long-run share of taxi flow per cell: the stationary vector of a random walk
over the cell-to-cell trip graph (with random jumps), by power iteration.

The edge table (one row per route with its trip count) stays distributed;
each step joins it with the current vector and sums contributions per
destination cell. The vector has a row per cell of the grid at most, so it
goes to every task and a step shuffles only partial sums. Blocks
of steps end in a checkpoint to the shared folder, which cuts the lineage;
the driver only sees a few scalars per block (sums and the largest change).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.plans.common import ensure_checkpoint_dir

DAMPING = 0.85
TOLERANCE = 1e-12
MAX_STEPS = 1_000


def trip_graph(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges, nodes): edges src_x, src_y, dst_x, dst_y, p (share of the source's
    outgoing trips); nodes cell_x, cell_y, has_out."""
    counts = trips.groupBy(
        F.col("pickup_x").alias("src_x"),
        F.col("pickup_y").alias("src_y"),
        F.col("dropoff_x").alias("dst_x"),
        F.col("dropoff_y").alias("dst_y"),
    ).agg(F.count(F.lit(1)).alias("w"))
    out = counts.groupBy("src_x", "src_y").agg(F.sum("w").alias("out_w"))
    edges = counts.join(out, ["src_x", "src_y"]).select(
        "src_x", "src_y", "dst_x", "dst_y", (F.col("w") / F.col("out_w")).alias("p")
    )
    sources = out.select(F.col("src_x").alias("cell_x"), F.col("src_y").alias("cell_y"), F.lit(True).alias("has_out"))
    targets = counts.select(F.col("dst_x").alias("cell_x"), F.col("dst_y").alias("cell_y"))
    nodes = (
        sources.unionByName(targets.withColumn("has_out", F.lit(False)))
        .groupBy("cell_x", "cell_y")
        .agg(F.max("has_out").alias("has_out"))
    )
    return edges, nodes


def _step(x: DataFrame, links: DataFrame, n: int, damping: float) -> DataFrame:
    """One step of x <- 1/n + damping * P^T x; keeps the previous value as ``_old``.

    ``links`` holds every edge plus a zero-weight self link per cell, so
    joining the vector (by source cell) and summing per destination keeps
    every cell and carries its previous value along. The vector is read
    once per step, so chained steps grow the plan linearly.
    """
    vec = x.select(F.col("cell_x").alias("src_x"), F.col("cell_y").alias("src_y"), "x")
    joined = links.join(F.broadcast(vec), ["src_x", "src_y"])
    per_cell = joined.groupBy(F.col("dst_x").alias("cell_x"), F.col("dst_y").alias("cell_y")).agg(
        F.sum(F.col("p") * F.col("x")).alias("inflow"),
        F.max(F.when(F.col("self"), F.col("x"))).alias("_old"),
    )
    return per_cell.select("cell_x", "cell_y", (F.lit(1.0 / n) + F.lit(damping) * F.col("inflow")).alias("x"), "_old")


def cell_flow_rank(
    trips: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_STEPS,
    steps_per_job: int = 20,
) -> DataFrame:
    """Stationary flow share per cell (sums to 1), iterated until no share moves more than ``tolerance``.

    With uniform jumps, and cells without outgoing trips jumping uniformly,
    the stationary vector is proportional to the solution of
    ``x = 1/n + damping * P^T x`` where ``P`` has empty rows for those cells
    (the jump mass is the same for every cell, so it only scales the
    solution). That map needs no global sum per step; shares are ``x / sum(x)``.

    Steps run in blocks of ``steps_per_job`` lazily chained steps; each block
    ends with a checkpoint to the shared folder (cutting the lineage) and one
    small aggregate for the largest change of the block's last step. Raises an
    error if ``max_steps`` steps do not suffice.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    edges, nodes = trip_graph(trips)
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("cell_x", "cell_y", F.lit(0.0).alias("flow"))
    selfs = nodes.select(
        F.col("cell_x").alias("src_x"), F.col("cell_y").alias("src_y"),
        F.col("cell_x").alias("dst_x"), F.col("cell_y").alias("dst_y"),
        F.lit(0.0).alias("p"), F.lit(True).alias("self"),
    )
    links = edges.withColumn("self", F.lit(False)).unionByName(selfs)
    links = links.checkpoint()
    x = nodes.select("cell_x", "cell_y", F.lit(1.0 / n).alias("x"))
    done = 0
    while done < max_steps:
        block = min(steps_per_job, max_steps - done)
        for _ in range(block):
            x = _step(x.select("cell_x", "cell_y", "x"), links, n, damping)
        x = x.checkpoint()
        done += block
        totals = x.agg(F.sum("x").alias("now"), F.sum("_old").alias("before")).first()
        change = x.agg(
            F.max(F.abs(F.col("x") / F.lit(totals["now"]) - F.col("_old") / F.lit(totals["before"])))
        ).first()[0]
        if change <= tolerance:
            break
    else:
        raise RuntimeError(f"shares still change by more than {tolerance} after {max_steps} steps; damping {damping} is too near 1")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("cell_x", "cell_y", (F.col("x") / F.lit(total)).alias("flow"))

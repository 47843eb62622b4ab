"""Connected components of a link table, with joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.plans.common import stored_copy


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """One row per linked node: ``node`` and ``component``, its smallest reachable node.

    Links are undirected; repeated links and links of a node to itself change
    nothing, links with a null end are ignored, and no links give no rows.

    Each round points every node's larger neighbours, then its smaller ones,
    at the least neighbour (large-star and small-star steps), until only stars
    around the smallest nodes remain. The table never grows beyond the given
    links, and the number of rounds grows with the logarithm of its size.
    Minima are pre-aggregated, and Spark splits the links of a node that has
    very many of them when it joins. A round is a few shuffles of stored rows,
    so what the driver keeps of its tasks stays small with many partitions.
    """
    a, b = F.col(left), F.col(right)
    edges = stored_copy(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links")
    while True:
        both = F.array(F.struct(F.col("hi").alias("node"), F.col("lo").alias("other")), F.struct(F.col("lo").alias("node"), F.col("hi").alias("other")))
        ends = edges.select(F.explode(both).alias("end")).select("end.*")
        nodes = stored_copy(ends.groupBy("node").agg(F.min("other").alias("least"), F.max("other").alias("most")), "linked-nodes")
        # In a star, a node with a smaller neighbour has no other.
        if nodes.where("least < node and least < most").isEmpty():
            return nodes.select("node", F.least("node", "least").alias("component"))
        large = edges.join(nodes.select(F.col("node").alias("lo"), F.least("node", "least").alias("least")), "lo").select("hi", F.col("least").alias("lo"))
        floor = large.groupBy("hi").agg(F.min("lo").alias("floor"))
        moved = F.when(F.col("lo") == F.col("floor"), F.col("hi")).otherwise(F.col("lo"))
        edges = stored_copy(large.join(floor, "hi").select(moved.alias("hi"), F.col("floor").alias("lo")).distinct(), "links")

"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgraph.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node reaches, as (node, component), from links (a, b).

    Every round ties each node's neighbours to the least of them, first the higher ones, then the lower ones,
    until every component is a star around its least node. That takes about the logarithm of the largest component's
    width. Nodes without a link to another node are left out.
    """
    # upper > lower in every row
    edges = links.select(F.greatest("a", "b").alias("upper"), F.least("a", "b").alias("lower")).where("upper > lower").distinct()
    edges, before = saved(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("upper", "lower").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("upper").alias("node"), F.col("lower").alias("component")).union(
                edges.select("lower", "lower").distinct()
            )
        before = state
        # Higher neighbours of a node are tied to its least neighbour (or to itself).
        least = edges.groupBy(F.col("upper").alias("node")).agg(F.min("lower").alias("least"))
        high = edges.join(least, edges["lower"] == least["node"], "left").select(
            F.col("upper"), F.coalesce("least", "lower").alias("lower")
        ).distinct()
        # Lower neighbours of a node, and the node itself, are tied to the least of them.
        least = high.groupBy(F.col("upper").alias("node")).agg(F.min("lower").alias("least"))
        low = high.join(least, high["upper"] == least["node"]).select(F.col("lower").alias("upper"), F.col("least").alias("lower"))
        edges = saved(low.where("upper > lower").union(least).distinct(), "links")

"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected with, for each node of ``links`` (a, b).

    Links are replaced by links to the smallest neighbour, first from the larger neighbours of each node
    and then from the smaller ones, until every component is a star.  Only groups' minima are
    aggregated, so a node with many links is no single task.  Loops and repeated links do no harm.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")).distinct(), "links"
    )
    before = None
    while (state := tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first())) != before:
        before = state
        both = edges.union(edges.select("label", "node"))
        least = both.groupBy("node").agg(F.min("label").alias("least")).withColumn("least", F.least("node", "least"))
        # large star: every larger neighbour of a node goes to the node's smallest one
        large = both.join(least, "node").where("label > node").select(F.col("label").alias("node"), F.col("least").alias("label")).distinct()
        # small star: so does every smaller neighbour, and the node itself
        least = large.groupBy("node").agg(F.min("label").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("label")), F.struct(F.col("label").alias("node"), F.col("least").alias("label"))
        )).alias("edge")).select("edge.*").where("node <> label").distinct()
        edges = materialize(small, "links")
    return edges

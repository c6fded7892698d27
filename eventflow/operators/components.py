"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.session import materialize

HUBS = 1000  # a node with more than this part of all links is joined by broadcast; at most twice as many nodes are


def with_least(links: DataFrame, size: int) -> DataFrame:
    """``links`` (node, label) with ``least``, the smallest of a node and its labels.

    ``size`` is half of the number of links, or more.  The links of a hub stay where they are; so
    few nodes can have so many links that their labels are safe to broadcast.
    """
    least = links.groupBy("node").agg(F.least("node", F.min("label")).alias("least"), F.count(F.lit(1)).alias("degree"))
    hubs = F.broadcast(least.where(F.col("degree") * HUBS > size).drop("degree"))
    rest = links.join(hubs, "node", "left_anti").join(least.drop("degree"), "node")
    return links.join(hubs, "node").unionByName(rest)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected with, for nodes of ``links`` (a, b).

    In turn, the larger and the smaller neighbours of every node are linked to its smallest neighbour
    instead, until each component is a star.  Links of a node with itself and repeated links do no harm.
    The smallest node of a component, the only one of its own included, has no row.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label"))
    edges, before = materialize(links.distinct(), "links"), None
    while True:
        size, digest = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()
        if (size, digest) == before:
            return edges
        before = size, digest
        both = with_least(edges.union(edges.select("label", "node")), size)
        larger = both.where("label > node").select(F.col("label").alias("node"), F.col("least").alias("label")).distinct()
        smaller = with_least(larger, size).select("least", F.explode(F.array("node", "label")).alias("node"))
        edges = materialize(smaller.where("node <> least").select("node", F.col("least").alias("label")).distinct(), "links")

"""Connected components of large undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.session import cut_lineage


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Each node's neighbours together with the smallest node among them and itself."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    return pairs.join(least, "node")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node reachable from each node that has an edge.

    Alternates two steps until every node points at its component's smallest node: link
    each node's larger neighbours to its smallest one, then its smaller neighbours.  The
    rounds grow with the logarithm of the longest path, every round is stored, and no
    step gathers a node's neighbours.  Nodes may be numbers or texts.  Loops and repeated
    edges are ignored; edges with a null end are dropped.
    """
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    links = cut_lineage(links, "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _towards_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        smaller = _towards_smallest(larger)
        moved = smaller.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            smaller.select("node", F.col("least").alias("other"))
        )
        links = cut_lineage(moved.where("node != other").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("component"))
        before = state

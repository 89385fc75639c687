"""Connected components of an undirected graph, by alternating star contractions.

Every node first points at the smallest node among itself and its
neighbours (large star), then every node's smaller neighbours are joined
to the smallest of them (small star).  The edge list turns into stars
around each component's smallest node after a number of iterations that
grows with the logarithm of the component's size.  Each half step is one
partial aggregate and one join on the node, both of which Spark can split
when a node has very many neighbours; nothing is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.session import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One half step over edges ``u > v``."""
    if large:
        edges = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    linked = edges.join(low, "u")
    if large:
        out = linked.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        out = (linked.where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
               .union(low.select("u", F.col("low").alias("v"))))
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Components of the graph whose edges are the rows of ``links``.

    Returns ``node, component`` for every node that has a link to another
    node, where ``component`` is the smallest node reachable (itself
    included).  NULL ends, self-links and repeated links add nothing; an
    empty table gives an empty result.  Nodes may be of any orderable type.
    """
    a, b = F.col(left), F.col(right)
    edges = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    seen = None
    while True:
        edges = materialize(_star(_star(edges, large=True), large=False), "stars")
        # Stars no longer change once the sum over all edges' hashes stays the same.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = edges.select("v").distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("v", "v"))
        seen = state

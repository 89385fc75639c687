"""PageRank over a link table, as iterated joins and aggregates.

With rank of nodes without out-links spread evenly over all nodes,
the PageRank vector is proportional to the solution ``x`` of

    x = (1 - d) / N + d * sum(x(u) / outdeg(u) for edges u -> v)

in which dangling nodes simply lose their rank; normalising ``x`` to
sum 1 gives the ranks.  Iterating this form needs no global dangling
sum per iteration, and on an acyclic link graph it reaches the exact
fixed point after as many iterations as the longest path.  Each
iteration is one join of the weighted edge list with the current ranks
and one aggregate per target; every iteration's ranks are checkpointed,
so a plan references only the previous materialised ranks and never
grows.  Convergence is tested every ``check_every`` iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.session import checkpoint_dir


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
             tol: float = 1e-10, max_iter: int = 300, check_every: int = 3) -> DataFrame:
    """Ranks of every node as ``url, rank`` (summing to 1).

    Nodes without out-links spread their rank evenly over all nodes.
    A node that links only to itself has no out-links.  Iterates until the
    largest relative change of a node's value over ``check_every``
    iterations is below ``tol``; raises if ``max_iter`` does not suffice.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    nodes = links.select(F.col("src").alias("url")).union(links.select("dst")).dropna().distinct().checkpoint()
    e = links.where(F.col("src") != F.col("dst")).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = e.join(out, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")).checkpoint()
    teleport = (1.0 - damping) / n
    ranks = nodes.select("url", F.lit(1.0 / n).alias("rank")).checkpoint()
    prev = ranks
    for it in range(1, max_iter + 1):
        inflow = (weighted.join(ranks.select(F.col("url").alias("src"), "rank"), "src")
                          .groupBy(F.col("dst").alias("url"))
                          .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow")))
        ranks = (nodes.join(inflow, "url", "left")
                      .select("url", (F.lit(teleport) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)))
                              .alias("rank"))
                      .checkpoint())
        if it % check_every == 0:
            change = (ranks.join(prev.select("url", F.col("rank").alias("old")), "url")
                           .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old"))).first()[0])
            prev = ranks
            if change is not None and change < tol:
                break
    else:
        raise RuntimeError(f"ranks have not converged after {max_iter} iterations")
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("url", (F.col("rank") / F.lit(total)).alias("rank"))

"""A Merkle tree over a table of documents, to prove that a document is the one that was listed.

The documents of each source, in the order of their ids, are the leaves of a
tree.  Every ``FANOUT`` neighbours are hashed into one node, level by level; the
sources' top nodes are then joined in the same way into one root.  Nodes are
stored with a link to their parent and with their siblings' digests.

To check a document, the digest of what was received is combined with its
siblings' and climbs from parent to parent in a recursive query.  It must arrive
at the root.  Every leaf takes the first step by itself.  Leaves that arrive at
the same node with the same digest climb on as one, so that siblings are
gathered once for each node and not once for each document.

Leaves are numbered by ranges of the whole table, so a source may be of any
size.  Near the root many climbers share a node; links are therefore stored once
for every ``SLICE`` leaves below them.  Climbers and links grow with the table,
so they are joined by a shuffle at every size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.session import materialize

FANOUT = 16
SLICE = 4096
DIGEST_BYTES = 32
#: Levels of the tree above the sources are numbered from here.
ABOVE_SOURCES = 100
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT start, came, slice, level, first, digest, listed, subroot, siblings FROM {starts}
  UNION ALL
  SELECT /*+ SHUFFLE_HASH(n) */ c.start, c.came, c.slice, n.parent_level, n.parent_first,
         unhex(sha2(lower(hex(concat(n.before, c.digest, n.after))), 256)), c.listed,
         CASE WHEN n.parent_level > {above} AND c.level < {above} THEN c.digest ELSE c.subroot END,
         CASE WHEN c.listed THEN concat(c.siblings, n.before, n.after) ELSE c.siblings END
  FROM climb c JOIN {links} n ON n.level = c.level AND n.first = c.first AND n.slice = c.slice
)
SELECT start, came, digest, listed, coalesce(subroot, digest) AS subroot, siblings
FROM climb WHERE level = {top} AND first = 0
"""


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values, each as its length in UTF-8 bytes, a colon and the value; ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts)), 256))


def _hash(digests: Column) -> Column:
    """SHA-256 of concatenated digests, written in hexadecimal."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in the given order and the ``part`` they were sorted in.

    Only the number of rows of each part is ever gathered.
    """
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id()), "sorted")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return placed.join(F.broadcast(parts), "part").withColumn(  # one row for each task
        "place", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)).drop("before")


def _in_sources(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """Numbered leaves with the number ``tree`` of their source's first leaf and the ``size`` of the source.

    Also returns the number of sources and the largest size.
    """
    spans = materialize(leaves.groupBy("part", "source").agg(F.min("place").alias("least"), F.count(F.lit(1)).alias("n")), "spans")
    sources = spans.groupBy(F.col("source").alias("_source")).agg(F.min("least").alias("tree"), F.sum("n").alias("size"))
    count, largest = sources.agg(F.count(F.lit(1)), F.max("size")).first()
    spans = spans.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("part").alias("_part"), "_source", "tree", "size")
    return (leaves.join(spans, (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source")))
            .drop("part", "_part", "_source", "source"), count, largest)


def _runs(nodes: DataFrame, level: int, *carried: str) -> DataFrame:
    """Every ``FANOUT`` neighbours of a tree as ``children``, in order, with the node that they are hashed into."""
    child = F.struct("place", "level", "first", "last", "digest", *carried)
    runs = nodes.groupBy("tree", "size", F.floor(F.col("place") / FANOUT).cast("bigint").alias("run")).agg(
        F.sort_array(F.collect_list(child)).alias("children"))
    joined = F.aggregate("children", F.lit(b""), lambda done, c: F.concat(done, c["digest"]))
    return materialize(runs.select(
        "tree", F.ceil(F.col("size") / FANOUT).cast("bigint").alias("size"), F.col("run").alias("place"), F.lit(level).alias("level"),
        F.element_at("children", 1)["first"].alias("first"), F.element_at("children", -1)["last"].alias("last"),
        joined.alias("joined"), "children").withColumn("digest", _hash(F.col("joined"))), "nodes")


def _around(at: Column) -> tuple[Column, Column]:
    """Digests before and after a child of a run."""
    return (F.substr("joined", F.lit(1), at * DIGEST_BYTES), F.substr("joined", (at + 1) * DIGEST_BYTES + 1))


def _links(runs: DataFrame) -> DataFrame:
    """The children of runs with their parent and siblings, once for every slice of leaves below."""
    before, after = _around(F.col("at"))
    slices = F.sequence(F.floor(F.col("child.first") / SLICE), F.floor(F.col("child.last") / SLICE))
    return (runs.select(F.col("level").alias("parent_level"), F.col("first").alias("parent_first"), "joined",
                        F.posexplode("children").alias("at", "child"))
            .select("child.level", "child.first", "parent_level", "parent_first", before.alias("before"), after.alias("after"),
                    F.explode(slices).alias("slice")))


def _tops(nodes: DataFrame, level: int, largest: int) -> tuple[DataFrame, list[DataFrame]]:
    """Hash trees of up to ``largest`` nodes on ``level`` up to one node each; returns these and all links."""
    columns = ["tree", "size", "place", "level", "first", "last", "digest"]
    tops, links = [nodes.where("size = 1").select(columns)], []
    while largest > 1:
        level, largest = level + 1, -(-largest // FANOUT)
        runs = _runs(nodes.where("size > 1"), level)
        links.append(_links(runs))
        nodes = runs.select(columns)
        tops.append(nodes.where("size = 1"))
    return reduce(DataFrame.union, tops), links


def _climb(starts: DataFrame, links: DataFrame, top: int) -> DataFrame:
    """Where every start arrives; the session's limit on rows of recursive queries is lifted meanwhile."""
    spark = starts.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return materialize(spark.sql(CLIMB, starts=starts, links=links, above=ABOVE_SOURCES, top=top), "arrivals")
    finally:
        spark.conf.set(ROW_LIMIT, limit)


def check_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """List ``docs`` in a tree and check the texts of column ``received`` against it.

    ``docs`` has ``doc_id, source, lang, n_chars, text``; other columns are
    ignored.  Returns one row per row of ``docs``: ``doc_id``, ``leaf``,
    ``subroot`` (the top node of its source) and ``root``, ``proof_sha256`` (a
    digest of all siblings on the way to the root), ``folded_root`` (where the
    received text's digest arrives) and ``verified`` (that is the root).

    NULL values are listed as such, and documents without a source form a source
    of their own, the first.  Rows that repeat an id are leaves of their own, in
    the order of their digests.  An empty table gives no rows.
    """
    about = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = materialize(docs.select("doc_id", "source", leaf_digest(*about, F.col("text")).alias("digest"),
                                     leaf_digest(*about, F.col(received)).alias("received")), "leaves")
    leaves, sources, largest = _in_sources(_numbered(leaves, "source", "doc_id", "digest"))
    if not sources:
        return leaves.select("doc_id", *(F.lit("").alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")),
                             F.lit(True).alias("verified"))

    runs = _runs(leaves.withColumns({"level": F.lit(0), "first": F.col("place"), "last": F.col("place")})
                 .withColumn("place", F.col("place") - F.col("tree")), 1, "received", "doc_id")
    alone = (F.size("children") == 1) & (F.col("size") == 1)  # the only leaf of a source is its top node as it is
    runs = runs.withColumns({"digest": F.when(alone, F.col("joined")).otherwise(F.col("digest")),
                             "level": F.when(alone, 0).otherwise(F.col("level"))})
    tops, links = _tops(runs, 1, -(-largest // FANOUT))
    tops = _numbered(tops.select("level", "first", "last", "digest"), "first").withColumns(
        {"tree": F.lit(-1).cast("bigint"), "size": F.lit(sources).cast("bigint")})
    root, above = _tops(tops, ABOVE_SOURCES, sources)
    root = root.select("level", "digest").first()

    def first_step(child: Column, at: Column) -> Column:
        before, after = _around(at)
        return F.when(F.col("level") == 0, child["received"]).otherwise(_hash(F.concat(before, child["received"], after)))

    runs = materialize(runs.withColumn("came", F.transform("children", first_step)), "first-steps")
    starts = runs.select(
        F.col("first").alias("start"), F.floor(F.col("first") / SLICE).alias("slice"), "level", "first", F.col("digest").alias("own"),
        F.explode(F.array_distinct(F.array_append("came", F.col("digest")))).alias("digest")).select(
        "start", F.col("digest").alias("came"), "slice", "level", "first", "digest", (F.col("digest") == F.col("own")).alias("listed"),
        F.lit(None).cast("binary").alias("subroot"), F.lit(b"").alias("siblings"))
    arrived = _climb(starts, reduce(DataFrame.union, [*links, *above]) if links or above else _links(runs.where("false")), root.level)
    arrived = arrived.groupBy("start").agg(
        F.collect_list(F.struct("came", "digest")).alias("ends"), F.max(F.when(F.col("listed"), F.col("siblings"))).alias("siblings"),
        F.max(F.when(F.col("listed"), F.col("subroot"))).alias("subroot"))

    before, after = _around(F.col("at"))
    own = F.when(F.col("level") == 0, F.lit(b"")).otherwise(F.concat(before, after))
    text = lambda digest: F.lower(F.hex(digest))
    folded = F.element_at(F.filter("ends", lambda e: e["came"] == F.get("came", F.col("at"))), 1)["digest"]
    return (runs.join(arrived.hint("shuffle_hash"), F.col("first") == F.col("start"))
            .select("*", F.posexplode("children").alias("at", "child"))
            .select("child.doc_id", text("child.digest").alias("leaf"), text("subroot").alias("subroot"),
                    F.lit(root.digest.hex()).alias("root"), F.sha2(text(F.concat(own, "siblings")), 256).alias("proof_sha256"),
                    text(folded).alias("folded_root"), (folded == F.lit(bytes(root.digest))).alias("verified")))

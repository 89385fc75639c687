"""Items that often occur in the same baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.session import materialize

#: A larger basket's pairs are made by several tasks, each with so many items on one side.
PORTION = 256


def related_items(rows: DataFrame, basket: Sequence[str], item: str, above: int = 2) -> DataFrame:
    """Ordered pairs of different items that share more than ``above`` baskets.

    Returns ``item, related, together`` (baskets with both), ``share``
    (``together`` as a part of the item's baskets) and ``lift`` (how much more
    often than by chance).  A basket is a distinct value of the ``basket``
    columns; items that it repeats count once.  Rows with a NULL item or basket
    column are left out.

    An item in no more than ``above`` baskets cannot be in a pair, so such items
    go before any pair is made.
    """
    content = materialize(rows.select(*basket, item).dropna().distinct(), "baskets")
    total = content.select(*basket).distinct().count()
    common = content.groupBy(item).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > above)
    kept = materialize(content.join(common, item).select(F.xxhash64(*basket).alias("_hash"), *basket, F.struct(item, "_n").alias("_item")), "items")
    sizes = kept.groupBy("_hash", *basket).agg(F.ceil(F.count(F.lit(1)) / PORTION).cast("int").alias("_portions"))
    sized = kept.join(sizes, ["_hash", *basket])
    left = sized.select("_hash", *basket, F.pmod(F.xxhash64(f"_item.{item}"), F.col("_portions")).cast("int").alias("_portion"), F.col("_item").alias("_a"))
    right = sized.select("_hash", *basket, F.explode(F.sequence(F.lit(0), F.col("_portions") - 1)).alias("_portion"), F.col("_item").alias("_b"))
    pairs = (left.join(right, ["_hash", *basket, "_portion"]).where(F.col(f"_a.{item}") < F.col(f"_b.{item}"))
             .groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") > above))
    both = F.explode(F.array(F.struct(F.col("_a").alias("x"), F.col("_b").alias("y")), F.struct(F.col("_b").alias("x"), F.col("_a").alias("y"))))
    return (pairs.select("together", both.alias("pair")).select(
        F.col(f"pair.x.{item}").alias(item), F.col(f"pair.y.{item}").alias("related"), "together",
        (F.col("together") / F.col("pair.x._n")).alias("share"),
        (F.col("together").cast("double") * total / (F.col("pair.x._n").cast("double") * F.col("pair.y._n"))).alias("lift")))

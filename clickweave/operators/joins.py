"""IPv4 range membership as an equi-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.fields import once
from clickweave.functions.net import ipv4_to_long

#: Addresses in a large and in a small block.
LARGE, SMALL = 1 << 16, 1 << 8


def valid_ip_ranges(ranges: DataFrame, company: str = "company", first: str = "first_ip",
                    last: str = "last_ip") -> DataFrame:
    """Ranges with both ends valid dotted IPv4 as ``company, lo, hi`` (reversed ends swapped)."""
    a, b = ipv4_to_long(F.col(first)), ipv4_to_long(F.col(last))
    return (ranges.select(F.col(company).alias("company"), a.alias("a"), b.alias("b"))
                  .where(F.col("a").isNotNull() & F.col("b").isNotNull())
                  .select("company", F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")))


def merge_ranges(ranges: DataFrame, key: str = "company") -> DataFrame:
    """Union overlapping or adjacent inclusive ranges per key into disjoint ones.

    A window per key orders that key's ranges (a company's own list, not
    the traffic), so the sort is bounded by the lookup table.
    """
    w = Window.partitionBy(key).orderBy("lo", "hi")
    prev_hi = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(prev_hi.isNull() | (F.col("lo") > prev_hi + 1), 1).otherwise(0)
    grouped = ranges.withColumn("_g", F.sum(starts).over(w))
    return grouped.groupBy(key, "_g").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_g")


def _block(address: Column, size: int) -> Column:
    """Number of the block of ``size`` addresses that holds ``address``, from 1 on; large blocks are told apart by a minus."""
    return F.floor(address / size) + 1


def range_blocks(ranges: DataFrame, key: str = "company") -> DataFrame:
    """Merged ranges as ``lo, hi`` with each block (``_bucket``) that they touch.

    A range is cut into the /16 blocks that it fills and the /24 blocks at its
    ends.  An address thus meets only ranges that hold it or end in its own /24
    block, however many ranges its network has.  A range adds at most 66,046
    rows, whatever the traffic.
    """
    lo, hi = F.col("lo"), F.col("hi")
    first, end = F.ceil(lo / LARGE) * LARGE, F.floor((hi + 1) / LARGE) * LARGE
    piece = lambda low, high, size: F.struct(low.alias("lo"), high.alias("hi"), F.lit(size).alias("size"))
    pieces = F.when(first < end, F.array(piece(lo, first - 1, SMALL), piece(first, end - 1, LARGE), piece(end, hi, SMALL))) \
              .otherwise(F.array(piece(lo, hi, SMALL)))
    cut = merge_ranges(ranges, key).select(key, F.inline(pieces)).where(lo <= hi)
    number = lambda address: F.when(F.col("size") == LARGE, -_block(address, LARGE)).otherwise(_block(address, SMALL))
    return cut.select(key, "lo", "hi", F.explode(F.sequence(number(lo), number(hi))).alias("_bucket"))


def ip_range_members(rows: DataFrame, ranges: DataFrame, ip: str = "ip", key: str = "company") -> DataFrame:
    """Rows whose ``ip`` lies in a range of a key, once per key.

    The range test is an equi-join on the blocks of :func:`range_blocks` plus
    a ``between`` filter.
    """
    blocks = range_blocks(ranges, key)
    keyed = (rows.select("*", once(ipv4_to_long(F.col(ip))).alias("_ip")).where(F.col("_ip").isNotNull())
                 .select("*", F.explode(F.array(_block(F.col("_ip"), SMALL), -_block(F.col("_ip"), LARGE))).alias("_bucket")))
    joined = keyed.join(blocks, (keyed["_bucket"] == blocks["_bucket"])
                        & F.col("_ip").between(F.col("lo"), F.col("hi")))
    return joined.drop("_bucket", "_ip", "lo", "hi")

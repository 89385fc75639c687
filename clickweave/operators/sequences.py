"""What came just before or just after a row, within a time limit, safe under key skew.

Ordering all rows of a key in one task would put a hot key (one cookie can
make a tenth of all clicks) there with all its clicks.  Time is therefore cut
into buckets, and each ``(key, bucket)`` is ordered by itself.  Only one row of a
bucket, however many clicks it holds, is then compared with other buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
#: So many times the limit is a period in which the buckets of a key are ordered together.
PERIOD = 50


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * MICROS)).cast("bigint")


def last_before(rows: DataFrame, marks: DataFrame, key: str, ts: str, ties: Sequence[str], values: Sequence[str],
                within_seconds: int = 1800, bucket_seconds: int = 300) -> DataFrame:
    """``rows`` that have an earlier mark of their key, with the ``values`` of the last one.

    A mark counts if its ``ts`` is before the row's, by ``within_seconds`` at
    most.  Of marks at the same time the one with the greatest ``ties`` wins.
    Rows and marks whose key or time is NULL never match.
    """
    at = F.unix_micros(F.col(ts))
    usable = F.col(key).isNotNull() & F.col(ts).isNotNull()
    mark = F.struct(at.alias("at"), *ties, *values)
    own = marks.where(usable).select(F.col(key).alias("_key"), _bucket(F.col(ts), bucket_seconds).alias("_bucket"), mark.alias("_mark"))
    reach = -(-within_seconds // bucket_seconds)
    handed_on = own.groupBy("_key", "_bucket").agg(F.max("_mark").alias("_mark")).select(
        "_key", F.explode(F.sequence(F.col("_bucket") + 1, F.col("_bucket") + reach)).alias("_bucket"), "_mark")
    row = F.struct(*rows.columns)
    events = (rows.where(usable).select(F.col(key).alias("_key"), _bucket(F.col(ts), bucket_seconds).alias("_bucket"),
                                        at.alias("_at"), row.alias("_row"))
              .unionByName(own.union(handed_on).withColumn("_at", F.col("_mark.at")), allowMissingColumns=True))
    # At the same time rows come before marks, so only earlier marks are seen.
    order = Window.partitionBy("_key", "_bucket").orderBy("_at", F.col("_mark").isNotNull(), "_mark")
    seen = F.last("_mark", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (events.withColumn("_last", seen).where(F.col("_row").isNotNull())
            .where(F.col("_at") - F.col("_last.at") <= within_seconds * MICROS)
            .select("_row.*", *(F.col(f"_last.{v}").alias(v) for v in values)))


def next_after(rows: DataFrame, key: str, ts: str, ties: Sequence[str], value: str, name: str,
               within_seconds: int = 1800, bucket_seconds: int = 300) -> DataFrame:
    """``rows`` that are followed by another row of their key, with its ``value`` as ``name``.

    Rows are ordered by ``ts``, then by ``ties``.  Only the very next row
    counts, and only if it comes ``within_seconds`` at most.  Rows whose key or
    time is NULL are left out.

    The last row of a bucket is followed by the first one of the key's next
    bucket.  To find it, one row for each bucket is ordered by key and period.
    A bucket that the period before can reach is listed there too.
    """
    reach = -(-within_seconds // bucket_seconds)
    period = lambda bucket: F.floor(bucket / F.lit(PERIOD * reach))
    timed = rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        "*", F.unix_micros(F.col(ts)).alias("_at"), _bucket(F.col(ts), bucket_seconds).alias("_bucket"))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("_at", *ties, value)
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = timed.select("*", F.lead("_at").over(in_bucket).alias("_next_at"), F.lead(value).over(in_bucket).alias("_next"),
                           F.first("_at").over(so_far).alias("_first_at"), F.first(value).over(so_far).alias("_first"))
    listed = F.array_distinct(F.array(period(F.col("_bucket")), period(F.col("_bucket") - reach)))
    by_bucket = Window.partitionBy(key, "_period").orderBy("_bucket")
    last = (ordered.where(F.col("_next_at").isNull()).select("*", F.explode(listed).alias("_period"))
            .withColumns({"_next_at": F.lead("_first_at").over(by_bucket), "_next": F.lead("_first").over(by_bucket)})
            .where(F.col("_period") == period(F.col("_bucket"))).drop("_period"))
    return (ordered.where(F.col("_next_at").isNotNull()).unionByName(last)
            .where(F.col("_next_at") - F.col("_at") <= within_seconds * MICROS)
            .select(*rows.columns, F.col("_next").alias(name)))

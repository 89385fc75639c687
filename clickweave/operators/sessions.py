"""Sessionisation of search clicks by inactivity gaps, safe under account skew.

A session of an account ends where the gap to its next click exceeds
``gap``.  Sorting every click of an account in one task would put a hot
account (a NAT address can make a tenth of all traffic) into a single
task, so the work is split:

1. Clicks are bucketed by ``(account, floor(ts / bucket))`` with a bucket
   no wider than the gap.  Inside a bucket no gap can exceed ``gap``, so
   each bucket is part of exactly one session.  One hash aggregate per
   ``(account, bucket, term)`` keeps the first and last timestamp and the
   click count; this is the only pass over the clicks, and it is
   checkpointed.
2. Bucket summaries derived from it (bounded by the time range, not the
   click volume) are ordered per account; a new session starts where the
   gap between a bucket's first click and the previous bucket's last
   click exceeds ``gap``.
3. The per-term rows are joined with their bucket's session start and
   aggregated per session; distinct terms are counted by a grouped
   distinct, so no task collects a set of terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.session import checkpoint_dir


def sessionize(rows: DataFrame, key: str = "account", ts: str = "event_ts", item: str = "keyword",
               gap_seconds: int = 1800, bucket_seconds: int = 600) -> DataFrame:
    """Sessions as ``key, start_ts, end_ts, searches, distinct_terms``.

    A gap of exactly ``gap_seconds`` continues the session.
    ``distinct_terms`` counts distinct non-NULL items.
    """
    if bucket_seconds > gap_seconds:
        raise ValueError("bucket_seconds must not exceed gap_seconds")
    checkpoint_dir(rows.sparkSession)
    secs = F.unix_micros(F.col(ts))
    b = F.floor(secs / F.lit(bucket_seconds * 1_000_000)).alias("bucket")
    clean = rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    items = (clean.select(key, ts, item, b)
                  .groupBy(key, "bucket", item)
                  .agg(F.min(ts).alias("i_start"), F.max(ts).alias("i_end"), F.count(F.lit(1)).alias("n"))
                  .checkpoint())
    buckets = items.groupBy(key, "bucket").agg(F.min("i_start").alias("b_start"), F.max("i_end").alias("b_end"))
    w = Window.partitionBy(key).orderBy("bucket")
    prev_end = F.lag("b_end").over(w)
    starts = F.when(prev_end.isNull() | (F.unix_micros(F.col("b_start")) - F.unix_micros(prev_end)
                                          > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    marked = buckets.withColumn("_new", starts).withColumn("_sid", F.sum("_new").over(w))
    session_of_bucket = marked.select(
        key, "bucket", F.min("b_start").over(Window.partitionBy(key, "_sid")).alias("start_ts"))
    return (items.join(session_of_bucket, [key, "bucket"])
                 .groupBy(key, "start_ts")
                 .agg(F.max("i_end").alias("end_ts"), F.sum("n").cast("bigint").alias("searches"),
                      F.count_distinct(item).alias("distinct_terms")))

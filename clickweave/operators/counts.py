"""Counting operators.  Every count is a hash aggregate with a map-side
partial step, so a hot key (one NAT account makes about a tenth of all
lines) is combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.fields import field, keep_if, tokens
from clickweave.operators.filters import mentions_keyword


def count_by(df: DataFrame, keys: Sequence[str], name: str = "freq") -> DataFrame:
    """Rows per distinct key as a BIGINT ``name`` column."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def min_frequency(counts: DataFrame, threshold: int, value: str = "freq") -> DataFrame:
    """Groups whose final count is strictly greater than ``threshold``."""
    return counts.where(F.col(value) > F.lit(threshold))


def word_count(df: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each whitespace token (case and punctuation kept) as ``word, freq``."""
    return count_by(df.select(F.explode(tokens(line)).alias("word")), ["word"])


def user_tokens(df: DataFrame, position: int, prefix: str, line: str = "line") -> DataFrame:
    """``user_id`` = field ``position`` of each row where it exists and starts with ``prefix``."""
    return df.select(keep_if(field(line, position), lambda u: u.startswith(prefix)).alias("user_id"))


def user_activity_counts(df: DataFrame, position: int = 1, prefix: str = "ad", line: str = "line") -> DataFrame:
    """Hits per user token (field ``position`` starting with ``prefix``) as ``user_id, freq``."""
    return count_by(user_tokens(df, position, prefix, line), ["user_id"])


def distinct_user_count(df: DataFrame, position: int = 1, prefix: str = "ad", line: str = "line") -> DataFrame:
    """One row: ``users`` = distinct tokens of field ``position`` starting with ``prefix``.

    Planned as a grouped distinct followed by a global count, so no task
    holds the set of users.
    """
    return user_tokens(df, position, prefix, line).agg(F.count_distinct("user_id").alias("users"))


def keyword_mention_count(df: DataFrame, keyword: str, line: str = "line") -> DataFrame:
    """One row: ``freq`` = lines mentioning ``keyword`` raw or form-encoded (0 if none)."""
    return df.agg(F.count_if(mentions_keyword(keyword, line)).cast("bigint").alias("freq"))


def activity_histogram(counts: DataFrame, value: str = "freq") -> DataFrame:
    """Accounts per power-of-two bucket of their hit count.

    ``bucket`` b holds counts in [2^b, 2^(b+1)); it is the bit length of
    the count minus one, computed exactly on integers.
    """
    bucket = (F.length(F.bin(F.col(value))) - 1).cast("int")
    return (counts.where(F.col(value) > 0)
                  .groupBy(bucket.alias("bucket"))
                  .agg(F.count(F.lit(1)).alias("accounts"), F.sum(value).cast("bigint").alias("hits")))


def top_n(counts: DataFrame, n: int, value: str = "freq", tie: str = "key", rank: str = "rank") -> DataFrame:
    """The ``n`` largest rows by ``value`` (ties by ``tie`` ascending) with a 1-based ``rank``.

    Planned as a per-partition top-n merged on the driver side of a
    ``TakeOrderedAndProject``; only ``n`` rows per task move.
    """
    top = counts.orderBy(F.col(value).desc(), F.col(tie).asc()).limit(n)
    w = Window.orderBy(F.col(value).desc(), F.col(tie).asc())
    return top.withColumn(rank, F.row_number().over(w))


def top_n_per_group(counts: DataFrame, groups: Sequence[str], n: int, value: str = "freq",
                    tie: str = "keyword", rank: str = "rank") -> DataFrame:
    """The ``n`` largest rows per group with a 1-based ``rank``.

    The ``row_number() <= n`` filter lets Spark insert a partial
    window-group limit before the shuffle, so each task sends at most
    ``n`` rows per group.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc(), F.col(tie).asc())
    return counts.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def day_over_day(daily: DataFrame, key: str, date: str = "date", value: str = "freq") -> DataFrame:
    """Every day of each key's active span with ``freq``, ``prev_freq`` and ``change``.

    Days without rows inside a span count 0.  One window per key over
    its active days gives the previous active day and count and the next
    active day; each active day then emits itself and the zero-count
    days up to the next active day, so no join is needed and a key's
    window holds at most one row per active day.
    """
    w = Window.partitionBy(key).orderBy(date)
    d = daily.select(F.col(key), F.col(date).alias("_d"), F.col(value).alias("_f"),
                     F.lag(date).over(w).alias("_pd"), F.lag(value).over(w).alias("_pf"),
                     F.lead(date).over(w).alias("_nd"))
    last = F.coalesce(F.date_sub("_nd", 1), F.col("_d"))
    own_prev = F.when(F.col("_pd") == F.date_sub("_d", 1), F.col("_pf")).otherwise(F.lit(0))
    out = d.select(key, "_d", "_f", own_prev.alias("_own_prev"), F.explode(F.sequence("_d", last)).alias(date))
    freq = F.when(F.col(date) == F.col("_d"), F.col("_f")).otherwise(F.lit(0))
    prev = (F.when(F.col(date) == F.col("_d"), F.col("_own_prev"))
             .when(F.col(date) == F.date_add("_d", 1), F.col("_f")).otherwise(F.lit(0)))
    return out.select(key, date, freq.cast("bigint").alias("freq"), prev.cast("bigint").alias("prev_freq"),
                      (freq - prev).cast("bigint").alias("change"))


#: Registers of stored sketches, as a power of two: estimates of distinct users are off by 0.6 % (one standard error).
SKETCH_BITS = 15
PERIODS = {"day": "DAY", "week": "WEEK", "month": "MONTH"}


def traffic_cells(clicks: DataFrame) -> DataFrame:
    """``date, host, device`` with ``hits`` and a mergeable sketch of the accounts as ``users``."""
    return clicks.groupBy("date", F.lower("host").alias("host"), "device").agg(
        F.count(F.lit(1)).alias("hits"), F.hll_sketch_agg("account", SKETCH_BITS).alias("users"))


def traffic_by_period(cells: DataFrame) -> DataFrame:
    """Hits and distinct users per day, week (from Monday) and month, for each host and device and for all (``*``).

    ``cells`` may hold several rows for a date, host and device.  Rows without
    a host count only where all hosts do.
    """
    starts = F.array(*(F.struct(F.lit(name).alias("period"), F.trunc("date", unit).alias("start")) if name != "day"
                       else F.struct(F.lit(name).alias("period"), F.col("date").alias("start")) for name, unit in PERIODS.items()))
    merged = cells.groupBy("date", "host", "device").agg(F.sum("hits").alias("hits"), F.hll_union_agg("users").alias("users"))
    keyed = merged.select(F.inline(starts), "host", "device", "hits", "users")
    always = [F.col("period"), F.col("start")]
    host, device = F.col("host"), F.col("device")
    totals = (keyed.groupingSets([[*always, host, device], [*always, host], [*always, device], always], *always, host, device)
              .agg(F.grouping("host").alias("_hosts"), F.grouping("device").alias("_devices"), F.sum("hits").cast("bigint").alias("hits"),
                   F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users")))
    every = lambda name, flag: F.when(F.col(flag) == 1, "*").otherwise(F.col(name)).alias(name)
    return totals.select("period", "start", every("host", "_hosts"), every("device", "_devices"), "hits", "users").where("host IS NOT NULL")

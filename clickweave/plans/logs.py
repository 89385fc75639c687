"""Log research jobs: parsed clicks, dumps, account counts, traffic and quality.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.urls import url_host
from clickweave.operators.clicks import parse_clicks, split_clicks, split_dated
from clickweave.operators.counts import (activity_histogram, count_by, distinct_user_count,
                                         keyword_mention_count as mention_count, top_n,
                                         user_activity_counts, word_count)
from clickweave.operators.filters import filter_contains, filter_field_prefix, filter_keyword
from clickweave.operators.keywords import SEARCH_ENGINES, search_terms
from clickweave.operators.ordering import sort_by_last_field
from clickweave.operators.quality import late_rows, quality_by_file, redelivered
from clickweave.operators.sessions import sessionize
from clickweave.plans.search import search_rows, site_clicks
from clickweave.sources.tables import read_log

MENTION_KEYWORD = "股票"


def parse_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clicks of the log (rejects come from :func:`click_log_rejects`)."""
    return parse_clicks(read_log(spark, data_dir))


def click_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not clicks, with ``file, offset, line, reason``."""
    return split_clicks(read_log(spark, data_dir))[1]


def log_date_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its trailing ``yyyyMMdd`` date (or NULL) and ``is_valid``."""
    return split_dated(read_log(spark, data_dir)).select("file", "offset", "date", "is_valid")


def account_prefix_lines(spark: SparkSession, data_dir: str, position: int = 1, prefix: str = "mb") -> DataFrame:
    """Lines whose field ``position`` starts with ``prefix`` (default: mobile accounts)."""
    return filter_field_prefix(read_log(spark, data_dir), position, prefix)


def substring_lines(spark: SparkSession, data_dir: str, text: str = "www.baidu.com") -> DataFrame:
    """Lines containing ``text`` literally."""
    return filter_contains(read_log(spark, data_dir), text)


def keyword_mention_lines(spark: SparkSession, data_dir: str, keyword: str = MENTION_KEYWORD) -> DataFrame:
    """Lines mentioning ``keyword`` raw or UTF-8 form-encoded, unchanged."""
    return filter_keyword(read_log(spark, data_dir), keyword)


def keyword_mention_count(spark: SparkSession, data_dir: str, keyword: str = MENTION_KEYWORD) -> DataFrame:
    """Number of lines mentioning ``keyword`` raw or UTF-8 form-encoded."""
    return mention_count(read_log(spark, data_dir), keyword)


def account_hit_counts(spark: SparkSession, data_dir: str, position: int = 1, prefix: str = "ad") -> DataFrame:
    """Hits per account token of field ``position`` starting with ``prefix``."""
    return user_activity_counts(read_log(spark, data_dir), position, prefix)


def distinct_account_count(spark: SparkSession, data_dir: str, position: int = 1, prefix: str = "ad") -> DataFrame:
    """Number of distinct account tokens of field ``position`` starting with ``prefix``."""
    return distinct_user_count(read_log(spark, data_dir), position, prefix)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every whitespace token over all log lines."""
    return word_count(read_log(spark, data_dir))


def lines_sorted_by_last_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines ordered by the numeric value of their last field, descending."""
    return sort_by_last_field(read_log(spark, data_dir))


def account_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per power-of-two bucket of their hit count (every first field)."""
    return activity_histogram(user_activity_counts(read_log(spark, data_dir), 1, ""))


def top_accounts(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most active account tokens (``-`` excluded), ties by token."""
    counts = user_activity_counts(read_log(spark, data_dir), 1, "").where(F.col("user_id") != "-")
    return top_n(counts, n, tie="user_id").select(F.col("rank").cast("int").alias("rank"), "user_id", "freq")


def _hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_clicks(read_log(spark, data_dir)).withColumn("host", F.lower("host")) \
        .where(F.col("host").isNotNull())


def host_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct accounts per host per day."""
    return _hosts(spark, data_dir).groupBy("host", "date").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("account").alias("accounts"))


def mobile_share_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of mobile requests per host per day."""
    agg = _hosts(spark, data_dir).groupBy("host", "date").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(F.col("device") == "mobile").cast("bigint").alias("mobile_hits"))
    return agg.withColumn("mobile_share", F.col("mobile_hits") / F.col("hits"))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks that arrived in files of a later day, by date and delay."""
    return late_rows(parse_clicks(read_log(spark, data_dir)))


def log_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, counts of good and bad lines by defect."""
    return quality_by_file(read_log(spark, data_dir))


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered more than once, with copies and first location."""
    return redelivered(read_log(spark, data_dir))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct accounts per day (HyperLogLog++, 1% standard error)."""
    clicks = parse_clicks(read_log(spark, data_dir)).where(F.col("account").isNotNull())
    return clicks.groupBy("date").agg(F.approx_count_distinct("account", 0.01).alias("accounts"))


def search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search sessions per account split by gaps of more than 30 minutes."""
    rows = search_rows(spark, data_dir)
    return sessionize(rows, "account", "event_ts", "keyword", gap_seconds=1800, bucket_seconds=600)


def referrer_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing host and Baidu search term of clicks referred by a Baidu search."""
    baidu = [r for r in SEARCH_ENGINES if r.name == "baidu"]
    clicks = site_clicks(spark, data_dir, baidu)
    ref = clicks.withColumn("ref_host", url_host("referrer")).withColumn("host", F.lower("host"))
    rows = search_terms(ref, baidu, label="ref_engine", host="ref_host", url="referrer")
    return count_by(rows.where(F.col("host").isNotNull()), ["host", "keyword"], "hits")

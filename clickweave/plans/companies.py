"""Listed-company jobs: page visits, visitors, rankings, IP-range traffic, app logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.urls import page_key
from clickweave.operators.clicks import parse_clicks
from clickweave.operators.joins import ip_range_members, valid_ip_ranges
from clickweave.plans.search import search_rows
from clickweave.operators.reports import (app_logins, clean_company_pages, company_visits, first_seen, login_report,
                                          page_report, visitor_cohorts, visitor_report, visitors)
from clickweave.session import materialize
from clickweave.sources.tables import read_log, read_table


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_visits(parse_clicks(read_log(spark, data_dir)), read_table(spark, data_dir, "company_pages"))


def company_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visits to listed-company pages per finance site and device."""
    return page_report(_visits(spark, data_dir))


def company_visitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visitors and new visitors (by cookie) per company, site and device."""
    return visitor_report(_visits(spark, data_dir))


def company_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First visit date per cookie, company and site."""
    return first_seen(_visits(spark, data_dir))


def company_visitor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits of new company-page visitors 0..13 days after their first visit."""
    return visitor_cohorts(_visits(spark, data_dir))


def stock_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily dense ranking of companies by page visits over both finance sites."""
    daily = page_report(_visits(spark, data_dir)).groupBy("company", "date").agg(
        F.sum("freq").cast("bigint").alias("freq"))
    w = Window.partitionBy("date").orderBy(F.col("freq").desc())
    return daily.withColumn("rank", F.dense_rank().over(w).cast("int")).select("date", "company", "freq", "rank")


def visit_spikes(clicks: DataFrame, pages: DataFrame, days: int = 7, times: int = 3, above: int = 2) -> DataFrame:
    """Days on which a company has more than ``times`` its usual visits, and more than ``above``.

    ``usual`` is the mean over the ``days`` calendar days before; days without
    visits count as 0.  Dates with less history in the log are left out.  Clicks
    on other pages keep their dates in the same aggregate, so the log is read once.
    """
    keyed = clicks.select("date", page_key("url").alias("page_key"))
    daily = materialize(keyed.join(clean_company_pages(pages), "page_key", "left").groupBy("company", "date")
                        .agg(F.count(F.lit(1)).alias("freq")), "daily-visits")
    first = daily.agg(F.min("date")).first()[0]
    before = Window.partitionBy("company").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    visits = F.coalesce(F.sum("freq").over(before), F.lit(0))
    return (daily.where("company IS NOT NULL").withColumn("_before", visits)
            .where((F.datediff("date", F.lit(first)) >= days) & (F.col("freq") > above) & (F.col("freq") * days > F.col("_before") * times))
            .select("company", "date", "freq", (F.col("_before") / days).alias("usual")))


def company_visit_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a listed company's pages draw more than three times their usual visits."""
    return visit_spikes(parse_clicks(read_log(spark, data_dir)), read_table(spark, data_dir, "company_pages"))


def approx_daily_company_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per company and day (HyperLogLog++, 2.5% standard error)."""
    v = visitors(_visits(spark, data_dir))
    return v.groupBy("company", "date").agg(F.approx_count_distinct("cookie", 0.025).alias("users"))


def _ip_clicks(spark: SparkSession, data_dir: str, clicks: DataFrame) -> DataFrame:
    ranges = valid_ip_ranges(read_table(spark, data_dir, "company_ip_ranges"))
    return ip_range_members(clicks, ranges)


def keyword_report(searches: DataFrame) -> DataFrame:
    """Searches per company, term and date as ``freq``."""
    return (searches.groupBy("company", "keyword", "date").agg(F.count(F.lit(1)).alias("freq"))
                    .select("company", "keyword", "freq", "date"))


def company_ip_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily search terms searched from each listed company's IP ranges."""
    rows = search_rows(spark, data_dir)
    return keyword_report(_ip_clicks(spark, data_dir, rows))


def company_ip_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests and distinct accounts from each listed company's IP ranges."""
    members = _ip_clicks(spark, data_dir, parse_clicks(read_log(spark, data_dir)))
    return members.groupBy("company", "date").agg(F.count(F.lit(1)).alias("hits"),
                                                  F.count_distinct("account").alias("accounts"))


def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_logins(parse_clicks(read_log(spark, data_dir)), read_table(spark, data_dir, "app_endpoints"))


def app_login_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily login counts per app."""
    return login_report(_logins(spark, data_dir))


def app_login_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts logging in to each app per day, with their login clicks."""
    rows = _logins(spark, data_dir).where(F.col("account").isNotNull())
    return rows.groupBy("app", "date").agg(F.count_distinct("account").alias("accounts"),
                                           F.count(F.lit(1)).alias("logins"))

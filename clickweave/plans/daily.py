"""The daily run: delivered log text in, six reports and the rejected lines out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.dates import path_day
from clickweave.functions.urls import enable_charset_decoding
from clickweave.operators.clicks import typed_lines, with_fields
from clickweave.operators.joins import ip_range_members, valid_ip_ranges
from clickweave.operators.keywords import SEARCH_ENGINES, search_terms
from clickweave.operators.reports import app_logins, company_visits, login_report, on_listed_hosts, page_report, visitor_report
from clickweave.plans.companies import keyword_report
from clickweave.plans.search import SHOPPING_SITES, engine_term_report
from clickweave.session import materialize, temporary_tables
from clickweave.sources.batches import BatchTable
from clickweave.sources.tables import read_split_lines, split_starts

#: What each output counts.
TOTALS = {"search_engine_report": "freq", "ecommerce_report": "freq", "company_page_report": "freq",
          "company_visitor_report": "users", "app_login_report": "logins", "company_ip_keyword_report": "freq"}
REJECTED = "rejected"
#: Columns of clicks that the reports read.
USED = ["ip", "cookie", "host", "url", "date", "device"]


def daily_reports(clicks: DataFrame, pages: DataFrame, ranges: DataFrame, endpoints: DataFrame) -> dict[str, DataFrame]:
    """All six reports of typed clicks, by name."""
    enable_charset_decoding(clicks.sparkSession)
    # No host belongs to both a search engine and a shop, so one pass finds the terms of all.
    terms = materialize(search_terms(clicks, SEARCH_ENGINES + SHOPPING_SITES, label="site")
                        .select("site", "keyword", "device", "date", "ip"), "terms")
    of = lambda rules: terms.where(F.col("site").isin([rule.name for rule in rules]))
    searches = of(SEARCH_ENGINES).withColumnRenamed("site", "engine")
    # Most clicks are neither visits nor logins, so one pass drops them for both.
    listed = materialize(on_listed_hosts(clicks.select("cookie", "url", "date", "device"), pages, endpoints), "listed")
    visits = materialize(company_visits(listed, pages).select("company", "site", "device", "date", "cookie"), "visits")
    return {
        "search_engine_report": engine_term_report(searches, threshold=2),
        "ecommerce_report": engine_term_report(of(SHOPPING_SITES), threshold=0, label="site"),
        "company_page_report": page_report(visits),
        "company_visitor_report": visitor_report(visits),
        "app_login_report": login_report(app_logins(listed, endpoints)),
        "company_ip_keyword_report": keyword_report(ip_range_members(searches, valid_ip_ranges(ranges))),
    }


def publish_daily_reports(spark: SparkSession, log_path: str, out: BatchTable, pages: DataFrame, ranges: DataFrame,
                          endpoints: DataFrame) -> None:
    """Parse the text files under ``log_path`` once and publish all reports and the rejected lines together.

    Each output is a part of one batch of ``out`` and becomes visible with the
    others.  The batch takes the place of the one before it, so a repeated run
    leaves the same reports, and a stopped one leaves the old ones.
    """
    with temporary_tables(spark):
        typed = typed_lines(with_fields(read_split_lines(spark, log_path)), "file", "split", "place", "size")
        place = F.when(F.col("reason").isNotNull(), F.col("place")).alias("place")
        lines = materialize(typed.select("file", "split", place, "size", *USED, "reason", "line"), "lines")
        clicks = lines.where("reason IS NULL")
        rejected = lines.where("reason IS NOT NULL").join(split_starts(lines), ["file", "split"]).select(
            "file", (F.col("start") + F.col("place")).alias("offset"), "reason", "line")
        out.commit(out.next_batch(), {**daily_reports(clicks, pages, ranges, endpoints), REJECTED: rejected}, replaces=out.committed())


def published(out: BatchTable, name: str) -> DataFrame:
    """One output of the last complete run."""
    return out.spark.read.parquet(f"{out.path}/batches/b={out.committed()[-1]:012d}/{name}")


def published_totals(out: BatchTable) -> DataFrame:
    """Rows and total of each output and date, as ``output, date, row_count, total``."""
    count = F.count(F.lit(1)).alias("row_count")
    reports = [published(out, name).groupBy("date").agg(count, F.sum(value).cast("bigint").alias("total"))
               .select(F.lit(name).alias("output"), "date", "row_count", "total") for name, value in TOTALS.items()]
    rejected = published(out, REJECTED).groupBy(path_day(F.col("file")).alias("date")).agg(count).select(
        F.lit(REJECTED).alias("output"), "date", "row_count", F.col("row_count").alias("total"))
    return reduce(DataFrame.union, [*reports, rejected])

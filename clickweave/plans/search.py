"""Search-term jobs: per-site term counts, daily reports and term analytics.

Every function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns the result DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.dates import strict_date
from clickweave.functions.fields import keep_if, last_field
from clickweave.functions.urls import enable_charset_decoding
from clickweave.operators.clicks import parse_clicks
from clickweave.operators.counts import count_by, day_over_day, min_frequency, top_n_per_group
from clickweave.operators.keywords import (SEARCH_ENGINES, SiteRule, extract_search_terms,
                                          mentions_rule_host, search_terms)
from clickweave.operators.ordering import sort_by_count
from clickweave.operators.spelling import merge_misspellings, misspellings
from clickweave.session import materialize, scratch_path
from clickweave.sources.sinks import write_tsv
from clickweave.sources.tables import read_log

# Shopping sites of the e-commerce report; Tmall form-encodes terms in GBK,
# Suning and Yihaodian have hosts for searches, with the term in the path.
SHOPPING_SITES = (
    SiteRule("tmall", "tmall.com", ("q=",), charset="GBK", on_error="keep", trim=True),
    SiteRule("taobao", "taobao.com", ("q=",), deep=True),
    SiteRule("jd", "jd.com", ("keyword=",), deep=True),
    SiteRule("suning", "search.suning.com", (), deep=True, path_term=r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^/?#]+)"),
    SiteRule("yhd", "search.yhd.com", (), deep=True, path_term=r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/[^/?#]*/k([^/?#]+)"),
    SiteRule("vip", "vip.com", ("keyword=",), deep=True),
)

GBK_SITE = SiteRule("tmall", "list.tmall.com", ("q=",), charset="GBK", on_error="keep", trim=True)


def baidu_terms(log: DataFrame, threshold: int = 2, position: int = 15) -> DataFrame:
    """Baidu term counts (``wd=``, ``word=``, ``query=``) above ``threshold``; bad escapes kept raw."""
    terms = extract_search_terms(log, "baidu.com", ("wd=", "word=", "query="), position=position)
    return min_frequency(count_by(terms, ["keyword"]), threshold)


def baidu_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baidu search terms of field 15 searched more than twice."""
    return baidu_terms(read_log(spark, data_dir), threshold=2)


def frequent_baidu_terms_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baidu terms searched at least three times, most frequent first (a global order)."""
    return sort_by_count(baidu_terms(read_log(spark, data_dir), threshold=2), keys=["keyword"])


def web_search_terms(log: DataFrame) -> DataFrame:
    """Desktop Baidu web searches (``www.baidu.com`` and ``s?wd=``); undecodable terms dropped."""
    qualified = log.where(F.col("line").contains("s?wd="))
    return extract_search_terms(qualified, "www.baidu.com", ("wd=",), position=15,
                                anchored=False, on_error="drop")


def baidu_web_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of desktop Baidu web-search terms from the URL field, no threshold."""
    return count_by(web_search_terms(read_log(spark, data_dir)), ["keyword"])


def daily_terms(log: DataFrame) -> DataFrame:
    """Baidu web searches with a valid trailing date, term from the first searching field."""
    dated = log.select("*", keep_if(strict_date(last_field("line")), lambda d: d.isNotNull()).alias("date"))
    terms = extract_search_terms(dated, "www.baidu.com", ("wd=",), position=None, on_error="drop")
    return terms.withColumn("engine", F.lit("baidu"))


def daily_baidu_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Baidu web-search term counts keyed by engine, request date and term."""
    return count_by(daily_terms(read_log(spark, data_dir)), ["engine", "date", "keyword"])


def site_terms(log: DataFrame, site: str = "s.taobao.com", prefixes: tuple[str, ...] = ("q=",),
               position: int = 15, terminator: str = "&", charset: str = "UTF-8", threshold: int = 0) -> DataFrame:
    """Deep-cleaned term counts of one site above ``threshold``, from field ``position`` (defaults: Taobao, ``q=``)."""
    if charset.upper().replace("-", "") != "UTF8":
        enable_charset_decoding(log.sparkSession)
    terms = extract_search_terms(log, site, prefixes, position=position,
                                 terminator=terminator, deep=True, charset=charset)
    return min_frequency(count_by(terms, ["keyword"]), threshold)


def site_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep-cleaned term counts of Taobao's search pages."""
    return site_terms(read_log(spark, data_dir))


def site_clicks(spark: SparkSession, data_dir: str, rules) -> DataFrame:
    """Typed clicks of lines that name one of the rule hosts."""
    return parse_clicks(read_log(spark, data_dir).where(mentions_rule_host(rules)))


def search_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed search clicks on Baidu, 360 and Sogou with ``engine`` and ``keyword``."""
    return search_terms(site_clicks(spark, data_dir, SEARCH_ENGINES), SEARCH_ENGINES)


def search_request_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per search click: file, offset, account, date, device, engine, keyword."""
    return search_rows(spark, data_dir).select("file", "offset", "account", "date", "device",
                                               "engine", "keyword")


def engine_term_report(searches: DataFrame, threshold: int = 2, label: str = "engine") -> DataFrame:
    """Daily term counts per site and device, keeping counts above ``threshold``."""
    counts = count_by(searches, ["keyword", label, "device", "date"])
    return min_frequency(counts, threshold).select("keyword", "freq", label, "device", "date")


def search_engine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily search-term frequency per engine and device, terms searched more than twice."""
    return engine_term_report(search_rows(spark, data_dir), threshold=2)


def ecommerce_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily search-term frequency per shopping site and device for six shopping sites."""
    enable_charset_decoding(spark)
    rows = search_terms(site_clicks(spark, data_dir, SHOPPING_SITES), SHOPPING_SITES, label="site")
    return engine_term_report(rows, threshold=0, label="site")


def gbk_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts for the shopping site that form-encodes search terms in GBK."""
    enable_charset_decoding(spark)
    clicks = site_clicks(spark, data_dir, [GBK_SITE])
    rows = search_terms(clicks.where(F.lower("host") == GBK_SITE.host), [GBK_SITE], label="site")
    return count_by(rows, ["keyword"])


def daily_top_terms_per_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most searched terms per engine and day (ties by term)."""
    counts = count_by(search_rows(spark, data_dir), ["engine", "date", "keyword"])
    return top_n_per_group(counts, ["engine", "date"], 10).select(
        "engine", "date", F.col("rank").cast("int").alias("rank"), "keyword", "freq")


def engine_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each engine's share of search requests per day and device."""
    counts = count_by(search_rows(spark, data_dir), ["date", "device", "engine"], "searches")
    total = F.sum("searches").over(Window.partitionBy("date", "device"))
    return counts.withColumn("share", F.col("searches") / total).select(
        "date", "device", "engine", "searches", "share")


def term_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First date of each term on each engine, its count that day and its total."""
    daily = count_by(search_rows(spark, data_dir), ["engine", "keyword", "date"])
    return (daily.groupBy("engine", "keyword")
                 .agg(F.min_by(F.struct("date", "freq"), "date").alias("first"),
                      F.sum("freq").cast("bigint").alias("total_freq"))
                 .select("engine", "keyword", F.col("first.date").alias("first_date"),
                         F.col("first.freq").alias("first_day_freq"), "total_freq"))


def term_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each Baidu term's daily count over its active span."""
    return day_over_day(count_by(daily_terms(read_log(spark, data_dir)), ["keyword", "date"]), "keyword")


def cross_site_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms searched on both a search engine and a shopping site on the same day.

    One row per (date, keyword) with search and shopping click counts.
    Engine and shop hosts never overlap, so one rule list labels every
    click with its site in a single pass, and one aggregate counts both
    kinds per (date, keyword); no join is needed.
    """
    enable_charset_decoding(spark)
    rules = SEARCH_ENGINES + SHOPPING_SITES
    terms = search_terms(site_clicks(spark, data_dir, rules), rules, label="site")
    is_engine = F.col("site").isin([r.name for r in SEARCH_ENGINES])
    counts = terms.groupBy("date", "keyword").agg(
        F.count_if(is_engine).cast("bigint").alias("search_clicks"),
        F.count_if(~is_engine).cast("bigint").alias("shopping_clicks"))
    return counts.where((F.col("search_clicks") > 0) & (F.col("shopping_clicks") > 0))


def approx_top_terms(spark: SparkSession, data_dir: str, support: float = 0.00075) -> DataFrame:
    """Heavy-hitter search terms: every term above ``support`` of all search rows.

    Counts are exact (a partial-aggregated hash count); the cut at
    ``support`` sits between the must-include (0.1%) and must-exclude
    (0.05%) bounds of the heavy-hitter definition.
    """
    counts = count_by(search_rows(spark, data_dir), ["keyword"])
    total = counts.agg(F.sum("freq")).scalar()
    return counts.where(F.col("freq") > total * F.lit(support)).select("keyword", "freq")


def approx_term_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of per-term daily counts per engine."""
    counts = count_by(search_rows(spark, data_dir), ["engine", "date", "keyword"])
    qs = [0.5, 0.9, 0.99]
    agg = counts.groupBy("engine").agg(F.percentile_approx("freq", qs, 10000).alias("vals"))
    return agg.select("engine", F.posexplode("vals").alias("pos", "value")).select(
        "engine", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("pos") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"))


def misspelt_terms_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search counts with misspellings added to the terms that were meant; the list of misspellings is written as text."""
    counts = materialize(count_by(search_rows(spark, data_dir), ["keyword"]), "term-counts")
    links = misspellings(counts)
    write_tsv(links, scratch_path(spark, "misspelt-terms"), ["keyword", "meant"])
    return merge_misspellings(counts, links)

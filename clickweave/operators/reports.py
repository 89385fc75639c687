"""Report operators over typed clicks: company pages, visitors, app logins.

Lookups (company pages, app endpoints) are small hand-kept tables; they
are cleaned, de-duplicated and joined on a key; Spark broadcasts them by
their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.fields import once
from clickweave.functions.urls import page_host, page_key, trim_ascii, url_host, url_path


def clean_company_pages(pages: DataFrame) -> DataFrame:
    """Trimmed ``company, site, page_key`` rows (site lower-cased), repeats removed."""
    return (pages.select(trim_ascii("company").alias("company"),
                         F.lower(trim_ascii("site")).alias("site"),
                         page_key(trim_ascii("url")).alias("page_key"))
                 .where((F.col("company") != "") & (F.col("page_key") != ""))
                 .distinct())


def on_listed_hosts(clicks: DataFrame, pages: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Clicks on a host of company pages or app endpoints; no others are company visits or app logins."""
    hosts = pages.select(page_host(trim_ascii("url")).alias("_host")).union(endpoints.select(F.lower(trim_ascii("host"))))
    return clicks.select("*", once(page_host("url")).alias("_host")).join(hosts, "_host", "left_semi").select(clicks.columns)


def company_visits(clicks: DataFrame, pages: DataFrame) -> DataFrame:
    """Clicks on listed-company pages, once per distinct (company, site) owning the page."""
    keyed = clicks.where(F.col("url").isNotNull()).select("*", once(page_key("url")).alias("page_key"))
    return keyed.join(clean_company_pages(pages), "page_key")


def page_report(visits: DataFrame) -> DataFrame:
    """Visits per company, site, device and date as ``freq``."""
    return (visits.groupBy("company", "site", "device", "date").agg(F.count(F.lit(1)).alias("freq"))
                  .select("company", "freq", "site", "device", "date"))


def visitors(visits: DataFrame) -> DataFrame:
    """Visits by a real cookie (not NULL, empty or ``-``)."""
    return visits.where(F.col("cookie").isNotNull() & (F.col("cookie") != "") & (F.col("cookie") != "-"))


def first_seen(visits: DataFrame) -> DataFrame:
    """Earliest visit date per ``cookie, company, site`` as ``first_date``."""
    return visitors(visits).groupBy("cookie", "company", "site").agg(F.min("date").alias("first_date"))


def _with_first_date(rows: DataFrame) -> DataFrame:
    """Distinct visit rows with ``first_date``: the earliest date of their cookie, company and site.

    The window sees de-duplicated rows only, so a partition holds at most
    one row per device and date of one visitor, however many clicks.
    """
    w = Window.partitionBy("cookie", "company", "site")
    return rows.withColumn("first_date", F.min("date").over(w))


def visitor_report(visits: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Distinct and new visitors per company, site, device and date.

    A visitor is new on the first date it visits the company on that site
    (any device); ``seen`` holds those first dates.  Without ``seen`` they
    come from the same pass over the visits.
    """
    v = visitors(visits).select("cookie", "company", "site", "device", "date").distinct()
    joined = _with_first_date(v) if seen is None else v.join(seen, ["cookie", "company", "site"])
    return (joined.groupBy("company", "site", "device", "date")
                  .agg(F.count(F.lit(1)).alias("users"),
                       F.count_if(F.col("date") == F.col("first_date")).cast("bigint").alias("new_users"))
                  .select("company", "users", "new_users", "site", "device", "date"))


def visitor_cohorts(visits: DataFrame, max_offset: int = 13) -> DataFrame:
    """Visitors first seen on ``first_date`` who visit again ``day_offset`` days later."""
    v = visitors(visits).select("cookie", "company", "site", "date").distinct()
    off = F.datediff("date", "first_date").cast("int")
    return (_with_first_date(v).withColumn("day_offset", off)
                  .where(F.col("day_offset").between(0, max_offset))
                  .groupBy("company", "site", "first_date", "day_offset")
                  .agg(F.count(F.lit(1)).alias("visitors")))


def app_logins(clicks: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Clicks on an app login endpoint, once per app.

    The URL host must equal an endpoint host (case-insensitive, exact)
    and the URL path must start with one of that app's prefixes for the
    host.  Prefixes are grouped per (host, app) first, so a click that
    matches several endpoints of one app yields one row.
    """
    eps = (endpoints.select(F.lower(trim_ascii("host")).alias("login_host"), "app", "path_prefix")
                    .groupBy("login_host", "app")
                    .agg(F.array_distinct(F.collect_list("path_prefix")).alias("prefixes")))
    keyed = clicks.select("*", once(url_host("url")).alias("login_host")).where(F.col("login_host").isNotNull())
    hit = F.exists("prefixes", lambda p: url_path("url").startswith(p))
    return keyed.join(eps, "login_host").where(hit).drop("prefixes")


def login_report(logins: DataFrame) -> DataFrame:
    return (logins.groupBy("app", "date").agg(F.count(F.lit(1)).alias("logins"))
                  .select("app", "logins", "date"))

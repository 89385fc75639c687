"""Visitor jobs: what leads to company pages, related searches, identities and moves between sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.operators.baskets import related_items
from clickweave.operators.clicks import parse_clicks
from clickweave.operators.components import connected_components
from clickweave.operators.reports import company_visits
from clickweave.operators.sequences import last_before, next_after
from clickweave.plans.search import search_rows
from clickweave.session import materialize
from clickweave.sources.tables import read_log, read_table


def credited_terms(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Visits and visitors per company and the term that each visitor searched last, up to 30 minutes before."""
    credited = last_before(visits.select("company", "cookie", "event_ts"), searches, "cookie", "event_ts", ["file", "offset"], ["keyword"])
    return credited.groupBy("company", "keyword").agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("cookie").alias("visitors"))


def searches_before_company_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which search terms lead visitors to listed companies' pages."""
    visits = company_visits(parse_clicks(read_log(spark, data_dir)), read_table(spark, data_dir, "company_pages"))
    searches = search_rows(spark, data_dir).select("file", "offset", "cookie", "event_ts", "keyword")
    return credited_terms(visits, materialize(searches, "searches"))


def related_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that the same visitors search on the same day."""
    return related_items(search_rows(spark, data_dir).select("cookie", "date", "keyword"), ["cookie", "date"], "keyword")


def identities(clicks: DataFrame) -> DataFrame:
    """Accounts and cookies as ``kind, id, user_id``, where those that come together belong to one user.

    Ids carry their kind as a first letter while they are linked.  Accounts
    sort before cookies, so the smallest id of a user is an account if there is one.
    """
    pairs = materialize(clicks.select(F.concat(F.lit("a"), "account").alias("a"), F.concat(F.lit("c"), "cookie").alias("b")).distinct(), "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).where("node IS NOT NULL").distinct()
    users = nodes.join(connected_components(pairs), "node", "left")
    bare = lambda c: F.substr(c, F.lit(2))
    return users.select(F.when(F.col("node").startswith("a"), "account").otherwise("cookie").alias("kind"), bare("node").alias("id"),
                        bare(F.coalesce("component", "node")).alias("user_id"))


def visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user of each account and each cookie."""
    return identities(parse_clicks(read_log(spark, data_dir)))


def site_moves(clicks: DataFrame) -> DataFrame:
    """How often visitors go straight on from one host to another within 30 minutes."""
    steps = clicks.where(F.col("host").isNotNull()).select("cookie", "event_ts", "file", "offset", F.lower("host").alias("host"))
    moves = (next_after(steps, "cookie", "event_ts", ["file", "offset"], "host", "next_host").where("host != next_host")
             .groupBy("host", "next_host").agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("cookie").alias("visitors")))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("host")))


def next_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which site visitors open next after each site."""
    return site_moves(materialize(parse_clicks(read_log(spark, data_dir)).select("cookie", "event_ts", "file", "offset", "host"), "steps"))

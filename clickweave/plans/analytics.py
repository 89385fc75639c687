"""Learned and fitted analytics over the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.dates import path_day
from clickweave.operators.clicks import parse_clicks
from clickweave.operators.models import (account_profiles, agent_table, classify_agents, device_model,
                                         forecast_terms, segment_accounts)
from clickweave.plans.search import search_rows
from clickweave.session import checkpoint_dir, materialize
from clickweave.sources.tables import read_log


def account_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """K-means segments of accounts by day-part, host-category and device profile.

    The per-account profile table is checkpointed first: scaling and the
    k-means passes then read it instead of parsing the log again.
    """
    checkpoint_dir(spark)
    profiles = account_profiles(parse_clicks(read_log(spark, data_dir))).checkpoint()
    return segment_accounts(profiles, k)


def device_from_agent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device labels for every user agent: the keyword rule where it decides, a learned model elsewhere."""
    checkpoint_dir(spark)
    agents = agent_table(parse_clicks(read_log(spark, data_dir))).checkpoint()
    model, _ = device_model(agents)
    return classify_agents(agents, model)


def term_volume_forecast(spark: SparkSession, data_dir: str, min_total: int = 20) -> DataFrame:
    """Search count per frequent (engine, term) on the day after the log's last, from the seven days before.

    The last day is the latest date of a click that is not after its file's day, so a wrong future date does not move it.
    """
    seen = F.when(F.coalesce(F.col("date") <= path_day(F.col("file")), F.lit(True)), F.col("date"))
    daily = materialize(search_rows(spark, data_dir).groupBy("engine", "keyword", "date")
                        .agg(F.count(F.lit(1)).alias("freq"), F.max(seen).alias("seen")), "daily-terms")
    return forecast_terms(daily, ["engine", "keyword"], min_total=min_total, last_day=daily.agg(F.max("seen")).scalar())

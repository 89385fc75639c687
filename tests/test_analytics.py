"""Analytics jobs: held-out accuracy of the device model, brute-force forecast, segment coverage."""

import numpy as np
from pyspark.sql import functions as F

from clickweave.operators.models import agent_table, device_model, forecast_terms
from clickweave.operators.clicks import parse_clicks
from clickweave.plans import analytics
from clickweave.sources.tables import read_log


def test_device_model_held_out_accuracy(spark, sf001):
    agents = agent_table(parse_clicks(read_log(spark, sf001)))
    # Widen the agent table with made-up agents so the held-out fold is not tiny.
    extra = spark.createDataFrame(
        [(f"Mozilla/5.0(Linux;Android {v};Mobile) build{v}", 10, "mobile") for v in range(40)]
        + [(f"Mozilla/5.0(Windows;NT{v}.0) desk{v}", 10, "pc") for v in range(40)],
        "agent string, hits bigint, rule_device string")
    model, acc = device_model(agents.unionByName(extra))
    assert acc is not None and acc >= 0.9


def test_forecast_matches_least_squares(spark):
    counts = [3, 5, 4, 8, 9, 11, 12, 15, 14]
    rows = [("k", f"2024-03-{d + 1:02d}", c) for d, c in enumerate(counts)]
    daily = spark.createDataFrame(rows, "keyword string, date string, freq bigint").withColumn("date", F.to_date("date"))
    got = forecast_terms(daily, ["keyword"], min_total=1, window_days=7).first()
    y = np.array(counts[-7:], dtype=float)
    x = np.arange(-6, 1, dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    assert abs(got.forecast - (intercept + slope)) < 1e-9
    assert str(got.forecast_date) == "2024-03-10"


def test_segments_cover_every_account(spark, sf0001):
    seg = analytics.account_segments(spark, sf0001, k=3)
    accounts = parse_clicks(read_log(spark, sf0001)).where(F.col("account").isNotNull()).select("account").distinct()
    assert seg.count() == accounts.count()
    assert seg.select("segment").distinct().count() <= 3

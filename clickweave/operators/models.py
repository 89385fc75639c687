"""Learned and fitted views of the traffic: account segments, a device model, term forecasts.

All three train on small, bounded tables that Spark derives from the
log (one row per account, per distinct user agent, or per term and
day), with Spark ML or plain aggregates; nothing is collected to the
driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.operators.clicks import MOBILE_MARKERS
from clickweave.operators.keywords import SEARCH_ENGINES, host_matches

# Host categories of the activity profile, first match wins.
CATEGORY_HOSTS = {
    "search": [r.host for r in SEARCH_ENGINES],
    "shopping": ["tmall.com", "taobao.com", "jd.com", "suning.com", "yhd.com", "vip.com"],
    "finance": ["eastmoney.com", "sina.com.cn"],
}
DAY_PARTS = [("night", 0, 6), ("morning", 6, 12), ("afternoon", 12, 18), ("evening", 18, 24)]
# Agent words that mark a desktop browser, the counterpart of the mobile markers.
DESKTOP_MARKERS = ["Windows", "Macintosh", "X11"]


def category_of(host) -> F.Column:
    host, expr = F.lower(host), None
    for name, hosts in CATEGORY_HOSTS.items():
        cond = None
        for h in hosts:
            m = host_matches(host, h)
            cond = m if cond is None else cond | m
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))


def account_profiles(clicks: DataFrame) -> DataFrame:
    """One row per account: hits and shares of day parts, host categories and mobile clicks."""
    c = clicks.where(F.col("account").isNotNull()).select(
        "account", F.hour("event_ts").alias("hour"), category_of(F.coalesce("host", F.lit(""))).alias("cat"),
        (F.col("device") == "mobile").alias("mobile"))
    aggs = [F.count(F.lit(1)).alias("hits"), F.avg(F.col("mobile").cast("double")).alias("mobile_share")]
    aggs += [F.avg(F.col("hour").between(lo, hi - 1).cast("double")).alias(f"{name}_share")
             for name, lo, hi in DAY_PARTS]
    aggs += [F.avg((F.col("cat") == name).cast("double")).alias(f"{name}_share")
             for name in list(CATEGORY_HOSTS) + ["other"]]
    return c.groupBy("account").agg(*aggs).fillna(0.0)


def segment_accounts(profiles: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """K-means segments of standardised activity profiles (log hits plus the share columns)."""
    shares = [c for c in profiles.columns if c.endswith("_share")]
    data = profiles.withColumn("log_hits", F.log1p("hits"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["log_hits"] + shares, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipe.fit(data)
    return model.transform(data).select("account", F.col("segment").cast("int").alias("segment"), "hits", *shares)


def rule_device(agent) -> F.Column:
    """``mobile``/``pc`` where agent words decide, NULL where the keyword rule has no evidence."""
    mob = None
    for m in MOBILE_MARKERS:
        mob = agent.contains(m) if mob is None else mob | agent.contains(m)
    desk = None
    for m in DESKTOP_MARKERS:
        desk = agent.contains(m) if desk is None else desk | agent.contains(m)
    return F.when(mob, "mobile").when(desk, "pc")


def agent_table(clicks: DataFrame) -> DataFrame:
    """Distinct user agents with their hits and rule label."""
    return (clicks.where(F.col("agent").isNotNull()).groupBy("agent").agg(F.count(F.lit(1)).alias("hits"))
                  .withColumn("rule_device", rule_device(F.col("agent"))))


def device_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="agent", outputCol="words", pattern=r"[^A-Za-z]+", toLowercase=True),
        CountVectorizer(inputCol="words", outputCol="features", vocabSize=1 << 12),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01),
    ])


def device_model(agents: DataFrame, seed: int = 7):
    """Fit the agent-word classifier on rule-labelled agents; returns ``(model, held-out accuracy)``.

    Training rows are distinct agents weighted by ``log1p(hits)``; a
    fifth of them (by a hash of the agent) is held out for accuracy.
    """
    labelled = (agents.where(F.col("rule_device").isNotNull())
                      .withColumn("label", (F.col("rule_device") == "mobile").cast("double"))
                      .withColumn("weight", F.log1p("hits"))
                      .withColumn("_fold", F.pmod(F.xxhash64("agent", F.lit(seed)), F.lit(5))))
    train, test = labelled.where(F.col("_fold") != 0), labelled.where(F.col("_fold") == 0)
    model = device_pipeline().fit(train)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return model, acc


def classify_agents(agents: DataFrame, model) -> DataFrame:
    """Every agent with its rule label, model label and mobile probability.

    The model has no view (NULL) of an agent without any word it was trained on.
    """
    scored = model.transform(agents.withColumn("label", F.lit(0.0)).withColumn("weight", F.lit(1.0)))
    known = F.exists(vector_to_array("features"), lambda n: n > 0)
    p = F.when(known, vector_to_array("probability")[1])
    label = F.when(known, F.when(F.col("prediction") == 1.0, "mobile").otherwise("pc"))
    return scored.select("agent", "hits", "rule_device",
                         label.alias("model_device"), p.alias("p_mobile"),
                         F.coalesce("rule_device", label).alias("device"))


def forecast_terms(daily: DataFrame, keys: list[str], min_total: int = 20, window_days: int = 7,
                   last_day: Column | None = None) -> DataFrame:
    """Count per series on the day after ``last_day``, from a least-squares line over the days up to it.

    ``daily`` holds ``keys..., date, freq``.  The line covers the last
    ``window_days`` days, or those since the series began; days without
    searches count as 0.  ``last_day`` is by default the latest date of all
    series, and later dates are ignored.  Series whose total is below
    ``min_total`` are left out.  The forecast is clipped at 0.

    With ``x`` the day offset from the last day, the fitted days are
    consecutive, so ``n``, the sum of ``x`` and the sum of ``x**2`` have
    closed forms; only active days contribute to the sums over counts, and
    one aggregate gives them all.
    """
    end = daily.agg(F.max("date")).scalar() if last_day is None else last_day
    known = daily.withColumn("hi", end).where(F.col("date") <= F.col("hi"))
    x = F.datediff("date", "hi").cast("double")
    y = F.when(F.col("date") > F.date_sub("hi", window_days), F.col("freq")).otherwise(0).cast("double")
    sums = (known.groupBy(*keys, "hi").agg(F.min("date").alias("lo"), F.sum("freq").alias("total"),
                                           F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"))
            .where(F.col("total") >= min_total))
    n = F.least(F.datediff("hi", "lo") + 1, F.lit(window_days)).cast("double")
    sx = -n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    stats = sums.select(*keys, "hi", n.alias("n"), sx.alias("sx"), sxx.alias("sxx"), "sy", "sxy")
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    return stats.select(*keys, F.date_add("hi", 1).alias("forecast_date"),
                        F.greatest(F.lit(0.0), intercept + slope).alias("forecast"),
                        (F.col("sy") / F.col("n")).alias("recent_avg"), slope.alias("trend"))

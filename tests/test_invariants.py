"""Cross-job invariants on the sample tables."""

import pytest
from pyspark.sql import functions as F

from clickweave.operators.clicks import split_clicks
from clickweave.plans import companies, incremental, logs, search
from clickweave.sources.tables import read_log
from tests.conftest import bag


def test_mention_count_equals_dumped_lines(spark, sf001):
    assert logs.keyword_mention_count(spark, sf001).first().freq == logs.keyword_mention_lines(spark, sf001).count()


def test_distinct_accounts_equal_hit_count_rows(spark, sf001):
    assert logs.distinct_account_count(spark, sf001).first().users == logs.account_hit_counts(spark, sf001).count()


def test_clicks_and_rejects_cover_input(spark, sf001):
    log = read_log(spark, sf001)
    clicks, rejects = split_clicks(log)
    assert clicks.count() + rejects.count() == log.count()
    q = logs.log_quality_by_file(spark, sf001).agg(*[F.sum(c) for c in
                                                    ["lines", "blank", "wrong_width", "bad_date", "good"]]).first()
    assert q[1] + q[2] + q[3] + q[4] == q[0]


def test_new_users_never_exceed_users(spark, sf001):
    r = companies.company_visitor_report(spark, sf001)
    assert r.where(F.col("new_users") > F.col("users")).count() == 0
    assert r.count() > 0


def test_ranked_terms_are_ordered(spark, sf001):
    rows = search.frequent_baidu_terms_ranked(spark, sf001).collect()
    keys = [(-r.freq, r.keyword.encode("utf-8")) for r in rows]
    assert keys == sorted(keys) and all(r.freq > 2 for r in rows)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = bag(search.baidu_term_counts(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        again = bag(search.baidu_term_counts(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert base == again


def test_top_terms_and_shares(spark, sf001):
    top = search.daily_top_terms_per_engine(spark, sf001)
    assert top.where(F.col("rank") > 10).count() == 0
    shares = search.engine_share_daily(spark, sf001).groupBy("date", "device").agg(F.sum("share").alias("s"))
    assert shares.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_heavy_hitters_bounds(spark, sf001):
    rows = search.search_request_terms(spark, sf001)
    n = rows.count()
    exact = {r.keyword: r.c for r in rows.groupBy("keyword").agg(F.count("*").alias("c")).collect()}
    got = {r.keyword: r.freq for r in search.approx_top_terms(spark, sf001).collect()}
    assert all(k in got for k, c in exact.items() if c > 0.001 * n)
    assert all(exact[k] >= 0.0005 * n and abs(exact[k] - f) <= 0.0005 * n for k, f in got.items())


def test_sessions_cover_all_searches(spark, sf001):
    s = logs.search_sessions(spark, sf001)
    rows = search.search_rows(spark, sf001).where(F.col("account").isNotNull() & F.col("event_ts").isNotNull())
    assert s.agg(F.sum("searches")).first()[0] == rows.count()
    assert s.where(F.col("distinct_terms") > F.col("searches")).count() == 0


@pytest.mark.parametrize("many", [1, 50])
def test_upserts_and_overwrites_equal_batch(spark, sf0001, monkeypatch, many):
    monkeypatch.setattr(incremental, "MANY_BATCHES", many)  # stored batches are folded before each run, or not
    rows = search.search_request_terms(spark, sf0001)
    batch = bag(rows.groupBy("engine", "date", "keyword").agg(F.count("*").alias("freq")).collect())
    assert bag(incremental.term_counts_upsert(spark, sf0001).collect()) == batch
    assert bag(incremental.daily_report_partition_overwrite(spark, sf0001).collect()) == \
        bag(search.search_engine_report(spark, sf0001).collect())
    assert bag(incremental.visitor_first_seen_upsert(spark, sf0001).collect()) == \
        bag(companies.company_first_seen(spark, sf0001).collect())


def test_streams_equal_batch(spark, sf0001):
    rows = search.search_request_terms(spark, sf0001)
    batch = bag(rows.groupBy("engine", "date", "keyword").agg(F.count("*").alias("freq")).collect())
    assert bag(incremental.streaming_term_counts(spark, sf0001).collect()) == batch
    assert bag(incremental.streaming_log_quarantine(spark, sf0001).collect()) == \
        bag(logs.parse_click_log(spark, sf0001).collect())
    logins = companies.app_login_report(spark, sf0001).agg(F.sum("logins")).first()[0]
    hourly = incremental.streaming_app_logins(spark, sf0001).agg(F.sum("logins")).first()[0]
    assert logins >= hourly > 0


def test_pagerank_matches_dense_power_iteration(spark):
    from clickweave.operators.graph import pagerank
    # A made-up graph: a cycle, a chain into dangling nodes, a self-loop and a repeated edge.
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("d", "e"), ("e", "e"), ("b", "f"),
             ("f", "g"), ("a", "b"), ("h", "a")]
    got = {r.url: r.rank for r in pagerank(spark.createDataFrame(edges, "src string, dst string")).collect()}
    pairs = sorted({(s, t) for s, t in edges if s != t})
    names = sorted({x for p in pairs for x in p})
    idx = {u: i for i, u in enumerate(names)}
    n, d = len(names), 0.85
    out = {u: sum(1 for s, _ in pairs if s == u) for u in names}
    r = [1.0 / n] * n
    for _ in range(2000):
        dangling = sum(r[idx[u]] for u in names if out[u] == 0)
        nxt = [(1 - d) / n + d * dangling / n] * n
        for s, t in pairs:
            nxt[idx[t]] += d * r[idx[s]] / out[s]
        r = nxt
    assert set(got) == set(names)
    for u in names:
        assert abs(got[u] - r[idx[u]]) <= 1e-6 * r[idx[u]]


def test_sessionize_matches_brute_force(spark):
    import datetime as dt
    from clickweave.operators.sessions import sessionize
    t0 = dt.datetime(2024, 3, 1, 8, 0, 0)
    # Made-up search clicks: an exact 30-minute gap, a longer gap, repeated rows, nulls and a session
    # spanning many 10-minute buckets.
    minutes = {"a": [0, 5, 5, 35, 66, 67, 200], "b": [0] + [9 * k for k in range(1, 20)], "c": [1000]}
    rows = [(acc, t0 + dt.timedelta(minutes=m, seconds=i % 7), f"t{(i * 3) % 4}")
            for acc, ms in minutes.items() for i, m in enumerate(ms)]
    rows += [(None, t0, "x"), ("a", None, "y"), ("a", t0 + dt.timedelta(minutes=300), None)]
    df = spark.createDataFrame(rows, "account string, event_ts timestamp, keyword string")
    got = sorted((r.account, r.start_ts, r.end_ts, r.searches, r.distinct_terms) for r in sessionize(df).collect())
    want = []
    by_acc = {}
    for acc, ts, kw in rows:
        if acc is not None and ts is not None:
            by_acc.setdefault(acc, []).append((ts, kw))
    for acc, clicks in by_acc.items():
        clicks.sort(key=lambda c: c[0])
        sessions = [[clicks[0]]]
        for prev, cur in zip(clicks, clicks[1:]):
            if (cur[0] - prev[0]).total_seconds() > 1800:
                sessions.append([])
            sessions[-1].append(cur)
        for s in sessions:
            want.append((acc, s[0][0], s[-1][0], len(s), len({k for _, k in s if k is not None})))
    assert got == sorted(want)

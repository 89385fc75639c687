"""Expected rows of reports, worked out by hand for a few log lines made up for the tests."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from clickweave.operators.clicks import parse_clicks, reject_reason, split_dated, with_fields
from clickweave.operators.models import classify_agents, device_model, forecast_terms
from clickweave.plans import analytics, companies, incremental, logs, search
from clickweave.sources.batches import BatchTable
from clickweave.sources.sinks import write_counts, write_split_lines
from clickweave.sources.tables import read_log_lines
from tests.conftest import bag, log_df

PHONE, DESK = "Mozilla/5.0(Linux;Android9;Mobile)", "Mozilla/5.0(Windows;NT6.1)"


def click(url, day="20240301", account="ad1", agent=DESK, cookie="uid=1", referrer="-", clock="10:00:00"):
    host = url.split("://")[1].split("/")[0]
    return f"{account} 10.0.0.1 {agent} {cookie} {referrer} {clock} GET 200 1 text/html 172.16.0.1 80 {host} 1 {url} {day}"


@pytest.fixture()
def folder(spark, tmp_dir):
    """Writes the tables of a data folder from literal rows and returns its path."""
    def write(lines, **tables):
        log = log_df(spark, []) if not lines else None
        for name, rows in (lines if isinstance(lines, dict) else {"gdpi/dt=20240301/hh=00/a.log": lines}).items():
            log = log_df(spark, rows, name) if log is None else log.union(log_df(spark, rows, name))
        log.coalesce(1).write.parquet(os.path.join(tmp_dir, "gdpi_log.parquet"))
        for name, (schema, rows) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_dir, f"{name}.parquet"))
        return tmp_dir
    return write


def rows(df, *columns):
    return sorted(tuple(str(v) if isinstance(v, datetime.date) else v for v in r) for r in df.select(*columns).collect())


def test_shopping_terms_come_from_search_hosts_only(spark, folder):
    data = folder([click("http://search.suning.com/shoes/"), click("http://www.suning.com/login.html"),
                   click("http://search.yhd.com/c0-0/kshoes/"), click("http://www.yhd.com/a/kids"),
                   click("http://search.jd.com/Search?keyword=tea", agent=PHONE), click("http://notjd.com/Search?keyword=no"),
                   click("http://www.baidu.com/s?wd=shoes"), click("http://www.baidu.com/s?wd=tea", day="20240302")])
    assert rows(search.ecommerce_report(spark, data), "keyword", "freq", "site", "device", "date") == [
        ("shoes", 1, "suning", "pc", "2024-03-01"), ("shoes", 1, "yhd", "pc", "2024-03-01"), ("tea", 1, "jd", "mobile", "2024-03-01")]
    assert rows(search.cross_site_terms(spark, data), "date", "keyword", "search_clicks", "shopping_clicks") == [("2024-03-01", "shoes", 1, 2)]


def test_search_term_reports(spark, folder):
    wd = lambda term, day: click(f"http://www.baidu.com/s?wd={term}", day=day)
    data = folder([wd("a", "20240302"), wd("a", "20240301"), wd("a", "20240301"), wd("b", "20240302"),
                   click("http://shop.example/x", referrer="http://www.baidu.com/s?wd=red+tea#q"), click("http://shop.example/y")])
    assert rows(search.term_first_seen(spark, data), "engine", "keyword", "first_date", "first_day_freq", "total_freq") == [
        ("baidu", "a", "2024-03-01", 2, 3), ("baidu", "b", "2024-03-02", 1, 1)]
    assert rows(search.approx_term_count_quantiles(spark, data), "engine", "q", "value") == [("baidu", 0.5, 1), ("baidu", 0.9, 2), ("baidu", 0.99, 2)]
    assert rows(search.approx_top_terms(spark, data), "keyword", "freq") == [("a", 3), ("b", 1)]
    assert [r.asDict()["keyword"] for r in logs.referrer_search_hits(spark, data).collect()] == ["red tea"]


def test_traffic_by_host_and_account(spark, folder):
    data = folder([click("http://A.example/1", agent=PHONE), click("http://a.example/2"), click("http://a.example/3", account="ad2"), "not a click"])
    assert rows(logs.mobile_share_by_site(spark, data), "host", "hits", "mobile_hits") == [("a.example", 3, 1)]
    assert rows(logs.approx_distinct_accounts(spark, data), "date", "accounts") == [("2024-03-01", 2)]


def test_company_reports_with_repeated_pages_and_a_visitor_on_two_devices(spark, folder):
    page = "http://quote.eastmoney.com/sh1.html"
    data = folder([click(page), click(page, agent=PHONE), click(page, day="20240302"), click(page, day="20240302", cookie="uid=2"),
                   click("http://quote.eastmoney.com/sh2.html")],
                  company_pages=("company string, site string, url string", [("c", "eastmoney", page)] * 2))
    assert bag(companies.company_page_report(spark, data).collect()) == bag([
        ("c", 1, "eastmoney", "pc", "2024-03-01"), ("c", 1, "eastmoney", "mobile", "2024-03-01"), ("c", 2, "eastmoney", "pc", "2024-03-02")])
    assert bag(companies.company_visitor_report(spark, data).collect()) == bag([
        ("c", 1, 1, "eastmoney", "pc", "2024-03-01"), ("c", 1, 1, "eastmoney", "mobile", "2024-03-01"), ("c", 2, 1, "eastmoney", "pc", "2024-03-02")])
    seen = companies.company_first_seen(spark, data)
    assert rows(seen, "cookie", "company", "first_date") == [("uid=1", "c", "2024-03-01"), ("uid=2", "c", "2024-03-02")]


def test_app_logins_match_hosts_exactly_and_count_once(spark, folder):
    data = folder([click("http://auth.pay.example/login/x"), click("http://auth.pay.example/about"), click("http://xauth.pay.example/login")],
                  app_endpoints=("app string, host string, path_prefix string", [("pay", "auth.pay.example", "/login"), ("pay", "auth.pay.example", "/log")]))
    assert bag(companies.app_login_report(spark, data).collect()) == bag([("pay", 1, "2024-03-01")])


def test_text_jobs_from_folder_to_folder(spark, tmp_dir):
    source = os.path.join(tmp_dir, "in")
    os.mkdir(source)
    lines = [click("http://www.baidu.com/s?wd=tea")] * 3 + [click("http://www.baidu.com/s?wd=tea") + "\r", "no date", "bad 20240230\r"]
    with open(os.path.join(source, "a.log"), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    log = read_log_lines(spark, source)
    write_counts(search.baidu_terms(log), os.path.join(tmp_dir, "counts"))
    assert [r.value for r in spark.read.text(os.path.join(tmp_dir, "counts")).collect()] == ["tea\t4"]
    read = lambda name, part: sorted(r.value for r in spark.read.text(os.path.join(tmp_dir, name, f"part={part}"), lineSep="\n").collect())
    write_split_lines(split_dated(log), os.path.join(tmp_dir, "dated"), F.col("is_valid"))
    write_split_lines(with_fields(log), os.path.join(tmp_dir, "parsed"), reject_reason(F.col("line"), F.col("_t"), F.col("date")).isNull())
    for name in ("dated", "parsed"):
        assert read(name, "valid") == sorted(lines[:4]) and read(name, "rejected") == sorted(lines[4:])


def test_site_terms_from_another_field(spark):
    log = log_df(spark, ["x http://s.taobao.com/search?q=tea"])
    assert rows(search.site_terms(log, position=2), "keyword", "freq") == [("tea", 1)] and search.site_terms(log).isEmpty()


def test_report_counts_files_without_a_day_and_reads_new_files_only(spark, tmp_dir):
    first, second = (log_df(spark, [click("http://www.baidu.com/s?wd=tea")] * 2, name) for name in ("gdpi/dt=20240301/a.log", "manual/x.log"))
    table, out = BatchTable(spark, os.path.join(tmp_dir, "counts")), os.path.join(tmp_dir, "report")
    spark.sparkContext.setCheckpointDir(spark.sparkContext.getCheckpointDir() or tmp_dir)
    assert incremental.refresh_report(table, first, out) == [datetime.date(2024, 3, 1)]
    for _ in range(2):  # the second run only has the new file, and may be repeated
        incremental.refresh_report(table, second, out)
        assert rows(spark.read.parquet(out), "keyword", "freq") == [("tea", 4)]


def test_only_a_missing_commit_folder_means_no_batches(spark, tmp_dir):
    os.mkdir(os.path.join(tmp_dir, "_commits"))
    with open(os.path.join(tmp_dir, "_commits", "part.json"), "w") as f:
        f.write('{"batch": 3}\n')
    assert BatchTable(spark, tmp_dir).committed() == [3] and BatchTable(spark, os.path.join(tmp_dir, "none")).committed() == []


def test_stale_terms_are_forecast_for_the_day_after_the_log(spark):
    daily = spark.createDataFrame([("old", datetime.date(2024, 3, 1), 50), ("new", datetime.date(2024, 3, 20), 7)], "keyword string, date date, freq bigint")
    assert rows(forecast_terms(daily, ["keyword"], min_total=1), "keyword", "forecast_date", "forecast") == [
        ("new", "2024-03-21", 7.0), ("old", "2024-03-21", 0.0)]


def test_a_future_date_does_not_move_the_forecast(spark, folder):
    data = folder([click("http://www.baidu.com/s?wd=tea")] * 3 + [click("http://www.baidu.com/s?wd=tea", day="20990101")])
    assert rows(analytics.term_volume_forecast(spark, data, min_total=1), "forecast_date", "forecast") == [("2024-03-02", 3.0)]


def test_agents_without_known_words_have_no_device(spark):
    agents = spark.createDataFrame([(a, 5, d) for a, d in [(PHONE + str(i), "mobile") for i in range(20)] + [(DESK + str(i), "pc") for i in range(20)]]
                                   + [("okhttp/3.12", 5, None), ("Linux;Android", 5, None)], "agent string, hits bigint, rule_device string")
    got = {r.agent: r.device for r in classify_agents(agents, device_model(agents)[0]).collect()}
    assert got["okhttp/3.12"] is None and got["Linux;Android"] == "mobile" and got[DESK + "1"] == "pc"


def test_repeated_lines(spark, folder):
    data = folder(["x y", "x y", "z", "", ""])
    assert rows(logs.redelivered_lines(spark, data), "line", "copies", "first_offset") == [("x y", 2, 0)]

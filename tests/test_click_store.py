"""The click store, raw log text and the daily run. All log lines are made up for these tests."""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from clickweave.operators.reports import app_logins, company_visits, on_listed_hosts
from clickweave.plans import daily
from clickweave.sources.batches import BatchTable
from clickweave.sources.click_store import ClickStore
from clickweave.sources.tables import read_log_lines, read_split_lines
from clickweave.sources.text import read_matrix_entries
from tests.conftest import bag


def click(n, url="http://www.baidu.com/s?wd=tea", host="www.baidu.com", cookie="uid=1", ip="10.0.0.1", day="20240301"):
    return f"ad{n} {ip} Mozilla {cookie} - 10:00:00 GET 200 1 text/html 1.1.1.1 80 {host} 5 {url} {day}"


FOLDER = "gdpi/dt=20240301/hh=00/"
FILES = {"a.log": [click(1), click(2), click(2), "broken line"], "a.log.retry": [click(2), click(3), "broken line"],
         "a.log.retry.retry": [click(3), click(2), click(4)], "b.log.retry": [click(5), click(5)], "c.log": [click(5)]}
KEPT = {("a.log", 1), ("a.log", 2), ("a.log.retry", 3), ("a.log.retry.retry", 4), ("b.log.retry", 5), ("c.log", 5)}


def log_of(spark, names):
    rows = [(FOLDER + name, i, line) for name in names for i, line in enumerate(FILES[name])]
    return spark.createDataFrame(rows, "file string, offset bigint, line string")


@pytest.mark.parametrize("runs", [
    [list(FILES)],
    [["a.log.retry.retry"], ["b.log.retry", "a.log.retry"], ["a.log", "a.log.retry"], ["c.log"], ["a.log"]],
    [["c.log", "a.log"], ["a.log.retry.retry"], ["a.log.retry.retry", "b.log.retry"], ["a.log.retry"]],
])
def test_store_is_the_same_for_every_order_of_files(spark, tmp_dir, runs):
    store = ClickStore(spark, tmp_dir + "/store")
    for names in runs:
        store.add(log_of(spark, names))
    rows = store.read().collect()
    assert {(r.file.removeprefix(FOLDER), int(r.account[2:])) for r in rows} == KEPT and len(rows) == len(KEPT) + 2
    store.fold()
    assert bag(store.read().collect()) == bag(rows) and len(store.table.committed()) == 1
    assert not store.add(log_of(spark, list(FILES))) and bag(store.read().collect()) == bag(rows)


def test_stopped_run_leaves_the_store_as_it_was(spark, tmp_dir):
    store = ClickStore(spark, tmp_dir + "/store")
    store.add(log_of(spark, ["a.log.retry"]))
    before = bag(store.read().collect())
    commit, store.table.commit = store.table.commit, lambda *_, **__: (_ for _ in ()).throw(OSError("stopped"))
    with pytest.raises(OSError):
        store.add(log_of(spark, ["a.log"]))
    store.table.commit = commit
    assert bag(store.read().collect()) == before
    assert store.add(log_of(spark, ["a.log"])) and store.read().where(F.col("file").endswith(".retry")).count() == 1


def test_lines_without_a_file_name_are_kept_and_added_once(spark, tmp_dir):
    store = ClickStore(spark, tmp_dir + "/store")
    unnamed = spark.createDataFrame([(None, 0, click(6)), (None, 0, click(6)), (None, 1, "")], "file string, offset bigint, line string")
    assert store.add(unnamed) and not store.add(unnamed) and store.add(log_of(spark, ["a.log.retry"]).union(log_of(spark, ["a.log"])))
    assert sorted(int(r.account[2:]) for r in store.read().collect()) == [1, 2, 2, 3, 6, 6]


def test_search_for_copies_reads_clicks_once_a_side(spark, tmp_dir):
    store, searched = ClickStore(spark, tmp_dir + "/store"), []
    store.add(log_of(spark, ["a.log.retry", "c.log"]))
    commit = store.table.commit
    store.table.commit = lambda batch, parts, **more: (searched.append(parts["copies"]), commit(batch, parts, **more))
    store.add(log_of(spark, ["a.log"]))
    plan = searched[0]._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "digest" in line for line in plan.splitlines()) == 2


def test_byte_offsets_of_split_files(spark, tmp_dir):
    rng = random.Random(1)
    want = []
    for name in ("one.log", "two.log"):
        lines = ["é" * rng.randrange(40) + "x" * rng.choice([0, 3, 900]) + rng.choice(["", "\r"]) for _ in range(400)]
        data, at = "\n".join(lines).encode(), 0
        os.makedirs(f"{tmp_dir}/log", exist_ok=True)
        with open(f"{tmp_dir}/log/{name}", "wb") as f:
            f.write(data)
        for line in lines:
            want.append((name, at, line))
            at += len(line.encode()) + 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        log = read_log_lines(spark, f"{tmp_dir}/log")
        assert read_split_lines(spark, f"{tmp_dir}/log").select("file", "split").distinct().count() > 4
        got = [(r.file.rsplit("/", 1)[1], r.offset, r.line) for r in log.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(got) == sorted(want)


def test_daily_run_publishes_everything_together(spark, tmp_dir):
    stock = "http://quote.eastmoney.com/sh600000.html"
    lines = [*[click(i) for i in range(3)], click(1, url=stock, host="quote.eastmoney.com"), click(2, day="20240399"), "",
             click(3, url="http://s.taobao.com/search?q=cup", host="s.taobao.com"), click(4, url="https://login.app.cn/in/x", host="login.app.cn"),
             click(5, ip="1.2.3.4\u0085")]
    os.makedirs(f"{tmp_dir}/log/dt=20240302")
    with open(f"{tmp_dir}/log/dt=20240302/a.log", "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    pages = spark.createDataFrame([("Bank", "eastmoney", stock)], "company string, site string, url string")
    ranges = spark.createDataFrame([(1, "Mill", "10.0.0.0", "10.0.0.9")], "range_id bigint, company string, first_ip string, last_ip string")
    endpoints = spark.createDataFrame([("chat", "login.app.cn", "/in")], "app string, host string, path_prefix string")
    out = BatchTable(spark, tmp_dir + "/reports")
    for _ in range(2):
        daily.publish_daily_reports(spark, f"{tmp_dir}/log", out, pages, ranges, endpoints)
        got = {(r.output, str(r.date), r.row_count, r.total) for r in daily.published_totals(out).collect()}
        assert got == {("search_engine_report", "2024-03-01", 1, 4), ("ecommerce_report", "2024-03-01", 1, 1),
                       ("company_page_report", "2024-03-01", 1, 1), ("company_visitor_report", "2024-03-01", 1, 1),
                       ("app_login_report", "2024-03-01", 1, 1), ("company_ip_keyword_report", "2024-03-01", 1, 3),
                       ("rejected", "2024-03-02", 2, 2)}
    starts = list(itertools.accumulate((len(x.encode()) + 1 for x in lines), initial=0))
    assert {(r.offset, r.reason) for r in daily.published(out, "rejected").collect()} == {(starts[4], "bad_date"), (starts[5], "blank")}


def test_visits_and_logins_share_one_pass_over_the_clicks(spark, tmp_dir):
    urls = ["http://Bank.example/a?x=1", "bank.example/a", "https://me:pw@bank.example:80/a", "http://me:pw@bank.example:80/a#t", "http://other.example/a",
            "HTTP://Login.example:8080/in/x", "http://u@login.example/in", "login.example/in", "http://login.example/out", "/in", "", None]
    columns = "ip string, cookie string, host string, url string, date date, device string"
    clicks = spark.createDataFrame([("1.1.1.1", f"c{i}", None, url, None, "pc") for i, url in enumerate(urls * 2)], columns)
    clicks.write.parquet(f"{tmp_dir}/clicks")
    clicks = spark.read.parquet(f"{tmp_dir}/clicks")
    pages = spark.createDataFrame([("Bank", "a", " bank.example/a "), ("Bank", "b", "http://ME:pw@bank.example:80/a"), ("Bank", "b", "")], "company string, site string, url string")
    endpoints = spark.createDataFrame([("chat", " LOGIN.example", "/in"), ("chat", None, "/in")], "app string, host string, path_prefix string")
    ranges = spark.createDataFrame([], "range_id bigint, company string, first_ip string, last_ip string")
    listed = on_listed_hosts(clicks, pages, endpoints)
    assert bag(company_visits(listed, pages).collect()) == bag(company_visits(clicks, pages).collect()) and company_visits(listed, pages).count() == 8
    assert bag(app_logins(listed, endpoints).collect()) == bag(app_logins(clicks, endpoints).collect()) and app_logins(listed, endpoints).count() == 4
    reports = daily.daily_reports(clicks, pages, ranges, endpoints)
    assert not any(f"{tmp_dir}/clicks" in file for name in ("company_page_report", "app_login_report") for file in reports[name].inputFiles())


def test_matrix_files_are_read_by_name(spark, tmp_dir):
    for name, text in (("matrixA.txt", "1 2 3\n0 1 1\nx\n"), ("matrixB.txt", "2\t1\t-0.5\n"), ("notes.txt", "1 1 1\n")):
        with open(f"{tmp_dir}/{name}", "w") as f:
            f.write(text)
    assert {tuple(r) for r in read_matrix_entries(spark, tmp_dir).collect()} == {("A", 1, 2, 3.0), ("B", 2, 1, -0.5)}

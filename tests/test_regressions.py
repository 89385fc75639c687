"""Cases that the sample tables do not hold. All inputs are made up for the tests."""

import os

import pytest

from clickweave.operators.components import connected_components
from clickweave.operators.graph import pagerank
from clickweave.operators.keywords import search_terms
from clickweave.operators.matching import contained_urls
from clickweave.streaming import jobs
from tests.test_io_and_streams import _land, _line


def test_a_future_date_does_not_hide_later_clicks(spark, tmp_dir):
    landing, state = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "state")
    _land(spark, landing, "1", [_line("20240301", "10:00:00", "a", "20240301"), _line("20990101", "10:00:00", "a", "20240301")])
    jobs.term_counts(spark, landing, state)
    for day in ("20240302", "20240303"):
        _land(spark, landing, day, [_line(day, "10:00:00", "a", day), _line("20990101", "10:00:00", "a", day)])
        got = jobs.term_counts(spark, landing, state)
    assert sorted((str(r.date), r.freq) for r in got.collect()) == [
        ("2024-03-01", 1), ("2024-03-02", 1), ("2024-03-03", 1), ("2099-01-01", 3)]


def test_terms_come_from_the_query_only(spark):
    urls = ["http://www.baidu.com/s?wd=abc#top", "http://www.baidu.com/s?x=1#a&wd=zzz", "http://www.baidu.com/#?wd=q"]
    clicks = spark.createDataFrame([("www.baidu.com", u) for u in urls], "host string, url string")
    assert [r.keyword for r in search_terms(clicks).collect()] == ["abc"]


def test_pagerank_keeps_pages_that_link_only_to_themselves(spark):
    ranks = {r.url: r["rank"] for r in pagerank(spark.createDataFrame([("a", "b"), ("z", "z")], "src string, dst string")).collect()}
    assert set(ranks) == {"a", "b", "z"} and ranks["a"] == pytest.approx(ranks["z"]) and sum(ranks.values()) == pytest.approx(1)


@pytest.mark.parametrize("size", [1, 4, 105, 2000])
def test_listed_urls_are_found_by_one_plan(spark, size):
    urls = [f"http://q.com/s{'x' * (i % 3)}{i}.html" for i in range(size)]
    lines = [f"a {urls[i % size]}{urls[0]} b {urls[i % size]}" for i in range(30)] + ["http://q.com/", "", None]
    found = contained_urls(spark.createDataFrame([(x,) for x in lines], "line string"), spark.createDataFrame([(u,) for u in urls], "url string"))
    want = sorted((x, u) for x in lines if x for u in urls if u in x)
    assert sorted(map(tuple, found.collect())) == want
    assert "Python" not in (plan := found._jdf.queryExecution().executedPlan().toString()) and "MapInPandas" not in plan


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (None, 3), (5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}

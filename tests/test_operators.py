"""Hand-written cases for filters, matching, sorts, counts parsing, matrices and links."""

import re

import numpy as np

from clickweave.functions.fields import tokens
from clickweave.operators.counts import keyword_mention_count, min_frequency
from clickweave.operators.filters import filter_keyword
from clickweave.operators.joins import ip_range_members, merge_ranges, range_blocks, valid_ip_ranges
from clickweave.operators.matching import contained_urls, url_hit_counts
from clickweave.operators.ordering import sort_by_last_field
from clickweave.sources.text import clean_url_list, parse_count_lines
from tests.conftest import log_df


def test_keyword_raw_or_form_encoded(spark):
    df = log_df(spark, ["x a b y", "x a+b y", "x a%20b y"])
    assert sorted(r.line for r in filter_keyword(df, "a b").collect()) == ["x a b y", "x a+b y"]
    assert keyword_mention_count(log_df(spark, ["nothing"]), "a b").first().freq == 0


def test_url_matching_once_per_url(spark):
    urls = clean_url_list(spark.createDataFrame([("http://q/a ",), ("http://q/a",), ("",), ("http://q/b",)], "line string"))
    df = log_df(spark, ["k http://q/a http://q/b", "k http://q/a http://q/a"])
    pairs = sorted((r.offset, r.url) for r in contained_urls(df, urls).collect())
    assert len(pairs) == 3
    counts = {r.url: r.freq for r in url_hit_counts(df, urls).collect()}
    assert counts == {"http://q/a": 2, "http://q/b": 1}


def test_min_frequency_is_strict(spark):
    df = spark.createDataFrame([("a", 2), ("b", 3)], "key string, freq bigint")
    assert [r.key for r in min_frequency(df, 2).collect()] == ["b"]


def test_sort_by_last_field(spark):
    df = log_df(spark, ["a 9", "b c 10", "d x", "e -1", "", "f 1" + "0" * 50])
    got = [(r.line, str(r.sort_key)) for r in sort_by_last_field(df).collect()]
    assert [g[0] for g in got] == ["f 1" + "0" * 50, "b c 10", "a 9", "d x", "", "e -1"]
    assert got[0][1] == "9" * 38


def test_count_lines(spark):
    df = spark.createDataFrame([("k\t3000000000",), ("red shoes\t5",), ("nocount",), ("x\t12a",),
                                ("\t4",), ("sp 7",), ("big\t99999999999999999999",)], "line string")
    got = {r.line: (r.key, r.freq) for r in parse_count_lines(df).where("is_valid").collect()}
    assert got == {"k\t3000000000": ("k", 3000000000), "red shoes\t5": ("red shoes", 5), "sp 7": ("sp", 7)}


def test_address_meets_few_ranges_of_a_crowded_network(spark):
    ranges = [(f"c{i}", (10 << 24) + 16 * i, (10 << 24) + 16 * i + 9) for i in range(4096)]
    wide = [("wide", (10 << 24) - 300, (10 << 24) + 3 * 65536 + 5), ("full", (10 << 24) + 65536, (10 << 24) + 2 * 65536 - 1), ("all", 0, (1 << 32) - 1)]
    table = spark.createDataFrame(ranges + wide, "company string, lo bigint, hi bigint")
    assert range_blocks(table).groupBy("_bucket").count().agg({"count": "max"}).first()[0] <= 18
    addresses = [0, (1 << 32) - 1, *[(10 << 24) + d for d in (-301, -300, -1, 0, 9, 10, 16, 65535, 65536, 131071, 131072, 3 * 65536 + 5, 3 * 65536 + 6)]]
    clicks = spark.createDataFrame([(".".join(str(a >> s & 255) for s in (24, 16, 8, 0)), a) for a in addresses], "ip string, a bigint")
    got = sorted((r.a, r.company) for r in ip_range_members(clicks, table).collect())
    assert got == sorted((a, c) for a in addresses for c, lo, hi in ranges + wide if lo <= a <= hi)


def test_fields_of_lines_with_odd_separators(spark):
    lines = ["a b", "a  b", " a b", "a b ", "", " ", "a\tb", "a b\r", "a\nb", "a\fb c", "a\u00a0b c", "a", "a\x0bb c"]
    rows = spark.createDataFrame([(line,) for line in [*lines, None]], "line string")
    got = {r.line: r.t for r in rows.select("line", tokens("line").alias("t")).collect()}
    assert got == {None: None, **{line: re.findall(r"[^ \t\n\r\f]+", line) for line in lines}}


def test_ip_ranges_merge_and_membership(spark):
    # Made-up companies and address ranges, including reversed and invalid ends.
    ranges = spark.createDataFrame([("c1", "10.0.0.0", "10.0.0.255"), ("c1", "10.0.0.128", "10.0.1.10"),
                                    ("c2", "10.0.1.5", "10.0.0.250"), ("c3", "10.0.0.1", None),
                                    ("c4", "300.1.1.1", "300.1.1.2")], "company string, first_ip string, last_ip string")
    valid = valid_ip_ranges(ranges)
    assert valid.count() == 3
    assert merge_ranges(valid).where("company = 'c1'").count() == 1
    clicks = spark.createDataFrame([("10.0.0.200",), ("10.0.1.1",), ("10.0.1.7",), ("10.0.2.0",), ("bad",)],
                                   "ip string")
    got = sorted((r.ip, r.company) for r in ip_range_members(clicks, valid).collect())
    assert got == [("10.0.0.200", "c1"), ("10.0.1.1", "c1"), ("10.0.1.1", "c2"), ("10.0.1.7", "c1")]


def test_day_over_day_matches_brute_force(spark):
    import datetime as dt
    from clickweave.operators.counts import day_over_day
    day = dt.date(2024, 3, 1)
    # Made-up daily counts: gaps of one and several days, a single-day term and adjacent days.
    active = {"a": {0: 3, 1: 5, 4: 2}, "b": {2: 7}, "c": {0: 1, 2: 1, 3: 4, 9: 6}}
    daily = spark.createDataFrame([(k, day + dt.timedelta(days=o), f) for k, ds in active.items() for o, f in ds.items()],
                                  "keyword string, date date, freq bigint")
    got = sorted(tuple(r) for r in day_over_day(daily, "keyword").collect())
    want = []
    for k, ds in active.items():
        for o in range(min(ds), max(ds) + 1):
            f, p = ds.get(o, 0), ds.get(o - 1, 0)
            want.append((k, day + dt.timedelta(days=o), f, p, f - p))
    assert got == sorted(want)

"""Visitor, matching and spelling operators against brute force. All inputs are made up."""

import collections
import datetime
import itertools
import random

import pytest
from pyspark.sql import functions as F

from clickweave.operators import baskets, matching, sequences
from clickweave.operators.baskets import related_items
from clickweave.operators.counts import keyword_mention_count, traffic_by_period, traffic_cells
from clickweave.operators.joins import ip_range_members, valid_ip_ranges
from clickweave.operators.reports import visitor_cohorts
from clickweave.operators.sequences import last_before, next_after
from clickweave.operators.spelling import merge_misspellings, misspellings
from clickweave.plans.companies import keyword_report, visit_spikes
from clickweave.plans.visitors import identities

DAY = datetime.datetime(2024, 3, 1)


def events(rng, n):
    return [(rng.choice(["hot", "hot", "hot", "b", None]), DAY + datetime.timedelta(seconds=rng.choice([rng.randrange(7200), 600 * rng.randrange(12)])),
             rng.choice("fg"), i) for i in range(n)]


@pytest.mark.parametrize("bucket", [60, 300, 1800])
def test_last_search_before_matches_brute_force(spark, bucket):
    rng = random.Random(bucket)
    rows, marks = events(rng, 80), events(rng, 60)
    frame = lambda data: spark.createDataFrame(data, "cookie string, ts timestamp, file string, offset bigint")
    got = last_before(frame(rows), frame(marks).withColumn("term", F.col("offset")), "cookie", "ts", ["file", "offset"], ["term"], 1800, bucket)
    want = {}
    for row in rows:
        near = [m for m in marks if row[0] and m[0] == row[0] and 0 < (row[1] - m[1]).total_seconds() <= 1800]
        if near:
            want[row[3]] = max(near, key=lambda m: m[1:])[3]
    assert {r.offset: r.term for r in got.collect()} == want


@pytest.mark.parametrize("period", [1, 50])
@pytest.mark.parametrize("bucket", [60, 1800])
def test_next_step_matches_brute_force(spark, monkeypatch, bucket, period):
    monkeypatch.setattr(sequences, "PERIOD", period)
    rows = events(random.Random(7), 90)
    frame = spark.createDataFrame(rows, "cookie string, ts timestamp, file string, offset bigint")
    got = next_after(frame, "cookie", "ts", ["file", "offset"], "offset", "following", 900, bucket)
    want = {}
    for cookie in ("hot", "b"):
        own = sorted(r[1:] for r in rows if r[0] == cookie)
        want |= {a[2]: b[2] for a, b in itertools.pairwise(own) if (b[0] - a[0]).total_seconds() <= 900}
    assert {r.offset: r.following for r in got.collect()} == want


def test_next_step_crosses_empty_buckets_and_keeps_repeated_rows(spark):
    at = lambda seconds: DAY + datetime.timedelta(seconds=seconds)
    rows = [("a", at(10), "f", 1, "x"), ("a", at(1810), "f", 2, "y"), ("a", at(3611), "f", 3, "z"), ("a", at(3611), "f", 3, "z"),
            ("a", at(3700), "f", 4, None), (None, at(20), "f", 5, "x"), (None, at(30), "f", 6, "y"), ("b", None, "f", 7, "x"), ("b", at(5), "f", 8, "y")]
    frame = spark.createDataFrame(rows, "cookie string, ts timestamp, file string, offset bigint, host string")
    got = next_after(frame, "cookie", "ts", ["file", "offset"], "host", "next_host")
    assert sorted((r.offset, r.next_host) for r in got.collect() if r.next_host) == [(1, "y"), (3, "z")]
    assert [r.offset for r in got.where("next_host IS NULL").collect()] == [3] and got.columns == [*frame.columns, "next_host"]


def test_next_step_orders_rows_in_one_shuffle(spark):
    frame = spark.createDataFrame(events(random.Random(5), 50), "cookie string, ts timestamp, file string, offset bigint")
    steps = next_after(frame, "cookie", "ts", ["file", "offset"], "offset", "following")
    steps.collect()
    plan = steps._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan and "sequence(" not in plan


def test_related_items_match_brute_force_in_portions(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PORTION", 3)
    rng = random.Random(3)
    rows = [(b, rng.choice("abcdefghijklmnop")) for b in range(12) for _ in range(rng.randrange(8))] + [(99, x) for x in "abcdefghijklmnopqrst"] + [(None, "a"), (5, None)]
    got = {(r.item, r.related): (r.together, r.share, r.lift) for r in related_items(spark.createDataFrame(rows, "b int, item string"), ["b"], "item").collect()}
    held = collections.defaultdict(set)
    for b, item in rows:
        if b is not None and item is not None:
            held[item].add(b)
    total = len(set().union(*held.values()))
    want = {}
    for x, y in itertools.permutations(held, 2):
        both = len(held[x] & held[y])
        if both > 2:
            want[x, y] = (both, both / len(held[x]), both / len(held[x]) / (len(held[y]) / total))
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_identities_join_accounts_and_cookies(spark):
    pairs = [("z", "c1"), ("y", "c1"), ("y", "c2"), ("x", None), (None, "c3"), (None, None), ("w", "c4")] + [("hot", f"h{i}") for i in range(50)]
    got = {(r.kind, r.id): r.user_id for r in identities(spark.createDataFrame(pairs * 2, "account string, cookie string")).collect()}
    want = {("account", a): u for a, u in (("z", "y"), ("y", "y"), ("x", "x"), ("w", "w"), ("hot", "hot"))}
    want |= {("cookie", c): u for c, u in [("c1", "y"), ("c2", "y"), ("c3", "c3"), ("c4", "w")] + [(f"h{i}", "hot") for i in range(50)]}
    assert got == want


def test_visit_spikes_count_calendar_days(spark):
    day = lambda n: DAY.date() + datetime.timedelta(days=n)
    visits = {0: 1, 3: 6, 8: 3, 9: 4, 20: 3, 21: 2}  # day 8 has 6 visits in the week before, day 20 none
    rows = [(day(n), "http://q/a") for n, times in visits.items() for _ in range(times)] + [(day(30), "http://other/")]
    pages = spark.createDataFrame([("Bank", "x", "q/a")], "company string, site string, url string")
    got = visit_spikes(spark.createDataFrame(rows, "date date, url string"), pages).collect()
    assert {(r.date, r.freq, round(r.usual, 4)) for r in got} == {(day(8), 3, 0.8571), (day(9), 4, 1.2857), (day(20), 3, 0.0)}
    exact = [(day(0), "http://x/")] + [(day(7), "http://q/a")] * 7 + [(day(8), "http://q/a")] * 3
    assert [r.date for r in visit_spikes(spark.createDataFrame(exact, "date date, url string"), pages).collect()] == [day(7)]


def test_strings_are_found_wherever_they_are(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abé%/ ") for _ in range(rng.randrange(1, 14)))
    strings = list({word() for _ in range(60)} | {"http://one.example/page", "http://one.example/other", "zzz"})
    lines = ["".join(rng.choice([word(), rng.choice(strings)]) for _ in range(rng.randrange(8))) for _ in range(200)] + [None, ""]
    frame = spark.createDataFrame(list(enumerate(lines)), "n int, line string")
    got = matching.matching_strings(frame.repartition(3), spark.createDataFrame([(s,) for s in [*strings, None, ""]], "string string")).collect()
    assert sorted((r.n, r.string) for r in got) == sorted((n, s) for n, line in enumerate(lines) if line for s in strings if s in line)


def test_lines_without_a_listed_piece_leave_the_scan(spark, monkeypatch):
    monkeypatch.setattr(matching, "SLOT_BITS", 4)  # pieces and other text share slots, as they do in a list of millions
    monkeypatch.setattr(matching, "SLOTS_EACH", 1)
    lines = spark.createDataFrame([(f"item {n:05d} of many",) for n in range(500)], "line string")
    strings = spark.createDataFrame([(f"item {n:05d} of none",) for n in range(490, 600)] + [("item 00007",)], "string string")
    joined, frame = [], type(lines)
    monkeypatch.setattr(frame, "join", lambda self, other, *a, join=frame.join: joined.append(self) or join(self, other, *a))
    assert [r.string for r in matching.matching_strings(lines, strings).collect()] == ["item 00007"]
    assert joined[-1].count() == 1


def test_urls_without_a_common_beginning(spark):
    urls = ["http://q.example/a", "http://q.example/ab", "other.example/x", "a", "http://w.example/"]
    lines = ["to http://q.example/ab and other.example/x", "http://q.example/", "a a a", "http://w.example/http://q.example/a", "", None]
    got = matching.contained_urls(spark.createDataFrame(list(enumerate(lines)), "n int, line string"), spark.createDataFrame([(u,) for u in urls], "url string"))
    assert sorted((r.n, r.url) for r in got.collect()) == sorted((n, u) for n, line in enumerate(lines) if line for u in urls if u in line)


def test_many_keywords_count_lines_once(spark):
    lines = ["a b and a+b", "a+b", "a b", "none", "%E8%8C%B6", "茶 %E8%8C%B6"]
    got = matching.keyword_mentions(spark.createDataFrame([(x,) for x in lines], "line string"),
                                    spark.createDataFrame([("a b",), ("a+b",), ("茶",), ("b",)], "keyword string"))
    assert {r.keyword: r.mentions for r in got.collect()} == {"a b": 3, "a+b": 2, "茶": 2, "b": 3}


def test_misspellings_match_brute_force(spark):
    rng = random.Random(6)
    terms = {"".join(rng.choice("ab茶") for _ in range(rng.randrange(3, 7))): rng.choice([1, 2, 5, 20, 60, 300, 5000]) for _ in range(150)}
    counts = spark.createDataFrame(list(terms.items()), "keyword string, freq bigint")

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))
    meant = {}
    for a in terms:
        options = [b for b in terms if min(len(a), len(b)) >= 4 and terms[b] >= 10 * terms[a] and near(a, b)]
        if options:
            meant[a] = min(options, key=lambda b: (-terms[b], b.encode()))
    want = collections.defaultdict(lambda: [0, 0])
    for a, n in terms.items():
        end = a
        while end in meant:
            end = meant[end]
        want[end][0] += n
        want[end][1] += 1
    got = merge_misspellings(counts, misspellings(counts)).collect()
    assert {r.keyword: [r.freq, r.spellings] for r in got} == dict(want) and sum(r.freq for r in got) == sum(terms.values())


def test_traffic_adds_up_over_runs(spark):
    rng = random.Random(8)
    rows = [(DAY.date() + datetime.timedelta(days=rng.randrange(40)), rng.choice(["A.com", "a.com", "b.com", None]), rng.choice(["pc", "mobile"]),
             rng.choice([None, *map(str, range(300))])) for _ in range(3000)]
    schema = "date date, host string, device string, account string"
    cells = traffic_cells(spark.createDataFrame(rows[:1000], schema)).union(traffic_cells(spark.createDataFrame(rows[1000:], schema)))
    hits, users = collections.Counter(), collections.defaultdict(set)
    for date, host, device, account in rows:
        for period, start in (("day", date), ("week", date - datetime.timedelta(days=date.weekday())), ("month", date.replace(day=1))):
            for h in {host and host.lower(), "*"} - {None}:
                for d in (device, "*"):
                    hits[period, start, h, d] += 1
                    users[period, start, h, d] |= {account} - {None}
    got = {(r.period, r.start, r.host, r.device): r for r in traffic_by_period(cells).collect()}
    assert {k: r.hits for k, r in got.items()} == hits
    assert all(abs(r.users - len(users[k])) <= 0.02 * len(users[k]) for k, r in got.items())


def test_searches_from_company_addresses(spark):
    ranges = spark.createDataFrame([(1, "Mill", "10.0.0.9", "10.0.0.1"), (2, "Mill", "10.0.0.5", "10.1.0.0"), (3, "Bank", "10.0.0.9", None),
                                    (4, "Bank", "1.2.3.4", "1.2.3.4")], "range_id int, company string, first_ip string, last_ip string")
    rows = [(ip, "tea", DAY.date()) for ip in ("10.0.0.1", "10.0.0.7", "10.1.0.0", "10.1.0.1", "1.2.3.4", "1.2.3.4\u0085", "1.2.3.4\n", "1.2.3", None)]
    searches = spark.createDataFrame(rows, "ip string, keyword string, date date")
    got = keyword_report(ip_range_members(searches, valid_ip_ranges(ranges))).collect()
    assert {(r.company, r.keyword, r.freq) for r in got} == {("Mill", "tea", 3), ("Bank", "tea", 1)}


def test_returning_visitors_by_cohort(spark):
    rows = [("c1", 0), ("c1", 0), ("c1", 2), ("c2", 0), ("c2", 13), ("c2", 14), ("-", 0), (None, 1)]
    visits = spark.createDataFrame([(c, "Bank", "x", DAY.date() + datetime.timedelta(days=n)) for c, n in rows],
                                   "cookie string, company string, site string, date date")
    assert {(r.day_offset, r.visitors) for r in visitor_cohorts(visits).collect()} == {(0, 2), (2, 1), (13, 1)}

"""Hand-written cases for field splitting, term extraction, decoding and deep cleaning."""

from pyspark.sql import functions as F

from clickweave.functions.dates import strict_date
from clickweave.functions.fields import field, last_field
from clickweave.functions.urls import deep_clean, enable_charset_decoding, form_decode
from clickweave.operators.keywords import SiteRule, extract_search_terms, search_terms
from clickweave.plans.search import baidu_terms, daily_terms, web_search_terms
from tests.conftest import log_df


def baidu_line(query):
    # A made-up log line in the delivered 16-field layout.
    fields = ["ad1", "10.0.0.1", "UA", "uid=1", "-", "10:00:00", "GET", "200", "1", "text/html",
              "1.1.1.1", "80", "www.baidu.com", "5", "http://www.baidu.com/s?" + query, "20240301"]
    return " ".join(fields)


def terms(spark, queries):
    df = log_df(spark, [baidu_line(q) for q in queries])
    out = extract_search_terms(df, "baidu.com", ("wd=", "word=", "query="), position=15)
    return sorted(r.keyword for r in out.collect())


def test_term_extraction_cases(spark):
    assert terms(spark, ["wd=red+shoes&ie=utf-8"]) == ["red shoes"]
    assert terms(spark, ["word=b&wd=a"]) == ["a"]
    assert terms(spark, ["wd=100%"]) == ["100%"]
    assert terms(spark, ["wd="]) == []
    assert terms(spark, ["pwd=secret"]) == []
    assert terms(spark, ["wd=word%3Dx"]) == ["word=x"]
    assert terms(spark, ["wd=www.baidu.com"]) == ["www.baidu.com"]
    assert terms(spark, ["wd=&x=1"]) == []


def test_threshold_applies_to_final_counts(spark):
    lines = [baidu_line("wd=a")] * 4 + [baidu_line("wd=b")] * 2
    df = log_df(spark, lines).repartition(2)
    got = {r.keyword: r.freq for r in baidu_terms(df, threshold=2).collect()}
    assert got == {"a": 4}


def test_web_search_drops_malformed(spark):
    lines = [baidu_line("wd=%zz"), baidu_line("wd=ok")]
    got = sorted(r.keyword for r in web_search_terms(log_df(spark, lines)).collect())
    assert got == ["ok"]


def test_daily_terms_drop_bad_escape_and_need_date(spark):
    lines = ["x www.baidu.com/s?wd=%zz&x 20141201", "x www.baidu.com/s?wd=ok 20141201",
             "x www.baidu.com/s?wd=late 20141340", "x\twww.baidu.com/s?wd=tab\t20141202"]
    got = sorted((str(r.date), r.keyword) for r in daily_terms(log_df(spark, lines)).collect())
    assert got == [("2014-12-01", "ok"), ("2014-12-02", "tab")]


def test_fields_collapse_whitespace(spark):
    df = spark.createDataFrame([("a\t\tb",), ("  x  y ",), ("",)], "line string")
    got = [tuple(r) for r in df.select(field("line", 2), last_field("line")).collect()]
    assert got == [("b", "b"), ("y", "y"), (None, None)]


def test_strict_dates(spark):
    df = spark.createDataFrame([(s,) for s in ["20141201", "20141340", "20141201x", "baddate", "2014121"]], "s string")
    got = [r[0] for r in df.select(strict_date(F.col("s"))).collect()]
    assert [str(g) if g else None for g in got] == ["2014-12-01", None, None, None, None]


def test_deep_clean_cases(spark):
    cases = {
        "%25E4%25B8%2580%25E5%2586%259C?t=1": "一农",
        "red+shoes/p2": "red shoes",
        "a%2Fb": "a",
        "a%252Fb": "a/b",
        "c%2B%2B": "c++",
        "100%25": "100%",
        "100%25cotton": "100%25cotton",
        "%20tv%20": "tv",
        "/x": "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "k string")
    got = {r.k: r.c for r in df.select("k", deep_clean("k").alias("c")).collect()}
    assert got == cases


def test_gbk_decoding(spark):
    enable_charset_decoding(spark)
    df = spark.createDataFrame([("%CA%D6%BB%FA+x",), ("%CA",), ("%zz",)], "s string")
    got = [r[0] for r in df.select(form_decode("s", "GBK")).collect()]
    assert got == ["手机 x", "�", None]


def test_search_terms_first_rule_and_host_match(spark):
    rules = [SiteRule("baidu", "baidu.com", ("wd=", "word=")), SiteRule("360", "so.com", ("q=",))]
    rows = [("m.baidu.com", "https://m.baidu.com/s?word=x"), ("www.so.com", "https://www.so.com/s?ie=1&q=y"),
            ("evil-baidu.com", "http://evil-baidu.com/s?wd=z"), ("www.sogou.com", "http://www.sogou.com/web?q=w"),
            ("WWW.BAIDU.COM", "http://www.baidu.com/s?wd=%zz")]
    df = spark.createDataFrame(rows, "host string, url string")
    got = sorted((r.engine, r.keyword) for r in search_terms(df, rules).collect())
    assert got == [("360", "y"), ("baidu", "x")]


def test_engine_and_shop_hosts_do_not_overlap():
    from clickweave.operators.keywords import SEARCH_ENGINES
    from clickweave.plans.search import SHOPPING_SITES
    for e in SEARCH_ENGINES:
        for s in SHOPPING_SITES:
            a, b = e.host.lower(), s.host.lower()
            assert a != b and not a.endswith("." + b) and not b.endswith("." + a)

"""Physical-plan properties: pruned scans, pushed filters, no Python on the log path, broadcasts."""

import pytest

from clickweave.plans import companies, logs, search


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [search.baidu_term_counts, search.search_engine_report, logs.parse_click_log,
                                 logs.account_hit_counts, companies.company_page_report])
def test_log_path_has_no_python(spark, sf0001, job):
    p = plan(job(spark, sf0001))
    assert not any(word in p for word in ("Python", "Pandas", "Arrow"))


@pytest.mark.parametrize("job", [logs.substring_lines, logs.keyword_mention_lines, logs.account_prefix_lines,
                                 logs.parse_click_log])
def test_dumps_are_map_only(spark, sf0001, job):
    assert "Exchange" not in plan(job(spark, sf0001))


def test_filters_reach_the_scan(spark, sf0001):
    p = plan(search.baidu_term_counts(spark, sf0001))
    assert "StringContains(line,baidu.com)" in p
    assert "ReadSchema: struct<line:string>" in p


def test_top_terms_limit_before_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in plan(search.daily_top_terms_per_engine(spark, sf0001))

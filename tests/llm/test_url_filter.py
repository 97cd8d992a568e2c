"""Parts of URLs, host rules and the learned verdict."""

from __future__ import annotations

import pytest

from shoplens.llm.url_filter import UrlRule, fit_urls, judge_urls, labelled_urls

RULES = [UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/"),
         UrlRule("allow", "www.example.com", "/en/"), UrlRule("block", "net", "/es/")]
URLS = {
    None: ("", "", None, "allow"),
    "no-scheme.com/en/": ("", "", None, "allow"),
    "http://A.Com?x/y": ("a.com", "", None, "allow"),
    "http://com/": ("com", "/", "com/", "allow"),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "https://m.example.com/en/1?a=/b#c": ("m.example.com", "/en/1", "example.com/en/", "block"),
    "https://a.WWW.example.com/en/1": ("a.www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "x://c.net/es/http://d": ("c.net", "/es/http://d", "net/es/", "block"),
    "https://www.free-casino-bets.org/spin": ("www.free-casino-bets.org", "/spin", None, "block"),
    "https://town-library.org/lessons/4": ("town-library.org", "/lessons/4", None, "allow"),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_urls(labelled_urls(spark))


def test_verdicts(spark, model):
    rows = [(i, url, "x", "y") for i, url in enumerate(URLS)]
    pages = spark.createDataFrame(rows, "page_id long, url string, features string, prediction string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES, model).collect()}
    assert got == dict(enumerate(URLS.values()))
    assert judge_urls(pages.limit(0), RULES, model).count() == 0


def test_plan_holds_no_python(spark, model):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    plan = judge_urls(pages, RULES, model)._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))

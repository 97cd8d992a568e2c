"""Allow or block pages by their URL: host rules first, then a learned verdict.

URLs that no rule covers are judged by a logistic regression on hashed character
n-grams of host and path, fitted on a small table of labelled URLs. Fitting and
judging use DataFrame functions and Spark's own ML estimators only.

Edge cases: a null URL, or one without ``://``, has an empty host and path, fits no
rule and is judged as such; an empty table gives an empty result; rows that repeat
are judged alike. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM_LENGTHS = (3, 4, 5)
BUCKETS = 1 << 15


class UrlRule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str


# A starting table of labelled URLs, made up for this purpose: kinds of site that a
# text corpus leaves out, and kinds that it takes.
BLOCKED = """
casino-royal.test/play slots-casino.test/bonus online-casino.test/win jackpot-win.test/spin big-win.test/lottery
poker-bets.test/table sports-bets.test/odds free-bets.test/today bets-tips.test/en free-spins.test/casino
cheap-meds.test/order cheap-pills.test/buy diet-pills.test/offer buy-pills.test/cheap pharma-pills.test/shop
adult-chat.test/live adult-video.test/x xxx-adult.test/free adult-x.test/cam sexy-cams.test/watch
spam-links.test/seo link-farm.test/page content-farm.test/post spam-site.test/index spam-farm.test/a
ads-server.test/click track-ads.test/pixel ads-track.test/banner tracker.test/click adclick.test/redirect
free-money.test/now crypto-double.test/send replica-watch.test/sale cracked-soft.test/download warez.test/keygen
""".split()
ALLOWED = """
daily-news.test/politics/2020 city-news.test/local morning-paper.test/opinion weather-report.test/today radio.test/program
science-journal.test/article/12 university.test/research library.test/catalogue school.test/lessons museum.test/exhibition
cooking-blog.test/recipes/soup garden-blog.test/roses travel-notes.test/iceland bike-repair.test/guide photo-diary.test/march
docs.code-project.test/manual api.library.test/reference forum.linux-users.test/thread/9 wiki.history.test/rome dev-blog.test/post/3
health-service.test/advice parliament.test/law town-hall.test/services tax-office.test/forms court.test/decisions
www.bookshop.test/authors www.theatre.test/season m.newspaper.test/en/474.html blog.teacher.test/en/78 www.orchestra.test/de/20
the-review.test/fr/825 the-herald.test/es/17 thinking.test/en/297 there-and-here.test/de/606 another-page.test/fr/12
""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A to Z in lower case, and the path of a URL, both without query
    and fragment; empty where there is no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The rule (struct of verdict and rule text) that fits with the longest text,
    or null."""
    def fits(rule: UrlRule) -> Column:
        own = (host == rule.host) | F.endswith(host, F.lit("." + rule.host))
        return own & F.startswith(path, F.lit(rule.path))

    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host + r.path)):
        found = F.when(fits(rule), F.struct(F.lit(rule.verdict).alias("verdict"),
                                            F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The starting table: host, path, and label 1 for URLs to block."""
    rows = [F.struct(F.lit(url).alias("url"), F.lit(label).alias("label"))
            for urls, label in ((BLOCKED, 1.0), (ALLOWED, 0.0)) for url in urls]
    table = spark.range(1).select(F.inline(F.array(*rows)))
    host, path = host_and_path(F.concat(F.lit("https://"), "url"))
    return table.select(host.alias("host"), path.alias("path"), "label")


def fit_urls(labelled: DataFrame, strength: float = 0.002) -> PipelineModel:
    """Fit the regression on ``labelled`` (host, path, label)."""
    terms = labelled.select(url_grams(F.col("host"), F.col("path")).alias("grams"), "label").coalesce(1).cache()
    try:
        return Pipeline(stages=[
            HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True),
            LogisticRegression(regParam=strength, standardization=False, maxIter=50, threshold=0.7),
        ]).fit(terms)
    finally:
        terms.unpersist()


def url_grams(host: Column, path: Column) -> Column:
    """Character n-grams of the host without its last label, and of the path."""
    site = F.concat(F.lit("."), F.regexp_replace(host, r"\.[^.]*$", ""), F.lit("."))
    below = F.concat(F.lit("/"), path, F.lit("/ "))

    def grams(text: Column, n: int) -> Column:
        last = F.greatest(F.char_length(text) - (n - 1), F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(text, i, F.lit(n)))

    return F.concat(*[grams(text, n) for text in (site, below) for n in GRAM_LENGTHS])


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], model: PipelineModel) -> DataFrame:
    """One row (page_id, host, path, rule, verdict) per row of ``pages`` (page_id,
    url)."""
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.select("*", rule_for(F.col("host"), F.col("path"), rules).alias("found"),
                         url_grams(F.col("host"), F.col("path")).alias("grams"))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(parts).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"))

"""The command-line runner writes results, labelled outputs, side outputs and
quarantine tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from shoplens import jobs
from tests.conftest import sf_dir


def test_lists_jobs(capsys):
    assert jobs.main(["--list"]) == 0
    assert "hot_items" in capsys.readouterr().out.split()


def test_writes_labelled_outputs_and_quarantine(spark, test_data_dir, monkeypatch):
    data_dir = sf_dir(test_data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="jobs-"), "orders")
    monkeypatch.setattr(spark, "stop", lambda: None)
    assert jobs.main(["order_status", "--data", data_dir, "--out", out,
                      "--label", "status", "--quarantine", "behavior_log"]) == 0
    labels = sorted(d for d in os.listdir(out) if d.startswith("status="))
    assert set(labels) <= {"status=paid", "status=paid_late", "status=timeout",
                           "status=paid_without_order"} and labels
    written = spark.read.parquet(out).count()
    assert written == jobs.JOBS["order_status"](spark, data_dir).count()
    assert os.path.isdir(out + "_rejects")


def test_writes_side_output(spark, test_data_dir, monkeypatch):
    data_dir = sf_dir(test_data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="jobs-"), "hot_pages")
    monkeypatch.setattr(spark, "stop", lambda: None)
    assert jobs.main(["hot_pages", "--data", data_dir, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["window_end", "rank", "url", "cnt"]
    assert os.path.isdir(out + "_late_page_requests")


INGEST = {"behavior_ingest": "behavior_log", "access_log_parse": "access_log",
          "marketing_ingest": "marketing_events", "ad_clicks_ingest": "ad_clicks",
          "login_ingest": "login_events", "order_ingest": "order_events",
          "receipt_ingest": "receipt_events"}


@pytest.mark.parametrize("job", INGEST)
def test_ingest_again_appends_nothing(spark, test_data_dir, tmp_path, monkeypatch, job):
    data_dir, out = sf_dir(test_data_dir, "odd"), str(tmp_path / "out")
    monkeypatch.setattr(spark, "stop", lambda: None)
    raw = spark.read.parquet(f"{data_dir}/{INGEST[job]}.parquet").select("seq").distinct().count()
    for _ in range(2):
        assert jobs.main([job, "--data", data_dir, "--out", out, "--append",
                          "--quarantine", INGEST[job]]) == 0
        kept, aside = spark.read.parquet(out), spark.read.parquet(out + "_rejects")
        assert kept.count() + aside.count() == raw
        assert kept.select("seq").union(aside.select("seq")).distinct().count() == raw


def test_parameters_reach_the_job(spark, test_data_dir, tmp_path, monkeypatch):
    data_dir, out = sf_dir(test_data_dir, "odd"), str(tmp_path / "top")
    monkeypatch.setattr(spark, "stop", lambda: None)
    assert jobs.main(["hot_items", "--data", data_dir, "--out", out, "--set", "n=2",
                      "--set", "size=2 hours", "--set", "slide=1 hour"]) == 0
    expected = jobs.JOBS["hot_items"](spark, data_dir, n=2, size="2 hours", slide="1 hour")
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(
        map(tuple, expected.collect()))
    with pytest.raises(SystemExit):
        jobs.main(["hot_items", "--data", data_dir, "--out", out, "--set", "depth=2"])


def test_parameters_are_typed_like_their_defaults():
    assert jobs.parameters(jobs.JOBS["approx_unique_visitors_hourly"], ["rsd=0.05"]) == {"rsd": 0.05}
    assert jobs.parameters(jobs.JOBS["hot_items"], ["n=2", "size=1 hour"]) == {"n": 2, "size": "1 hour"}


def test_topic_export_publishes_every_line(spark, test_data_dir, monkeypatch):
    data_dir, sent = sf_dir(test_data_dir, "odd"), []
    monkeypatch.setattr(spark, "stop", lambda: None)
    monkeypatch.setattr(jobs, "write_topic", lambda *args: sent.append(args))
    assert jobs.main(["behavior_topic_export", "--data", data_dir, "--topic", "behaviors",
                      "--servers", "broker:9092"]) == 0
    (lines, servers, topic, columns), = sent
    assert (servers, topic, columns) == ("broker:9092", "behaviors", ["value"])
    assert lines.count() == spark.read.parquet(f"{data_dir}/behavior_log.parquet") \
        .select("seq").distinct().count()


def test_combined_outputs_equal_separate_jobs(spark, test_data_dir):
    from collections import Counter

    from shoplens.plans import ads, pages
    data_dir = sf_dir(test_data_dir, "odd")

    def rows(df):
        return Counter(tuple(r) for r in df.collect())

    ranking, sides = pages.hot_pages_outputs(spark, data_dir)
    assert rows(ranking) == rows(pages.hot_pages(spark, data_dir))
    assert rows(sides["late_page_requests"]) == rows(pages.late_page_requests(spark, data_dir))
    counts, sides = ads.ad_clicks_by_province_outputs(spark, data_dir, limit=2)
    assert rows(counts) == rows(ads.ad_clicks_by_province(spark, data_dir, limit=2))
    assert rows(sides["click_blacklist"]) == rows(ads.click_blacklist(spark, data_dir, limit=2))

"""Feeds that arrive as text lines or messages give the same rows as the tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.plans import feeds
from shoplens.plans.landing import land_lines
from shoplens.sources import text
from shoplens.streaming import plans as S
from shoplens.streaming.jobs import Place
from shoplens.streaming.sources import feed_stream
from tests.conftest import sf_dir


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def as_lines(spark, data_dir: str, feed: str):
    """The feed's table as the (seq, value) lines it would arrive in, one per seq."""
    raw = spark.read.parquet(f"{data_dir}/{feed}.parquet").dropDuplicates(["seq"])
    # An empty text field reads back as the empty string, so nulls are left out here.
    raw = raw.dropna()
    return raw, raw.select("seq", text.to_delimited(raw, text.LAYOUTS[feed].names).alias("value"))


@pytest.mark.parametrize("feed", text.LAYOUTS)
def test_lines_give_the_rows_of_the_table(spark, test_data_dir, feed):
    raw, lines = as_lines(spark, sf_dir(test_data_dir, "odd"), feed)
    got, malformed = text.feed_rows(lines, feed)
    assert rows(got) == rows(raw) and malformed.count() == 0


@pytest.mark.parametrize("feed", text.LAYOUTS)
def test_landed_lines_equal_the_clean_table(spark, test_data_dir, tmp_path, feed):
    data_dir = sf_dir(test_data_dir, "odd")
    raw, lines = as_lines(spark, data_dir, feed)
    raw.write.parquet(str(tmp_path / "raw" / f"{feed}.parquet"))
    lines.select("value").write.text(str(tmp_path / "lines"))
    land_lines(spark, str(tmp_path / "lines"), feed, str(tmp_path / "landed"))
    columns = [c for c in feeds.LANDED_COLUMNS[feed] if c != "seq"]
    got = feeds.clean(spark, str(tmp_path / "landed"), feed, ["seq", *columns])
    expected = feeds.clean(spark, str(tmp_path / "raw"), feed, ["seq", *columns])
    assert rows(got.select(columns)) == rows(expected.select(columns))
    assert got.select("seq").distinct().count() == got.count()


def test_lines_are_numbered_in_order(spark, tmp_path):
    spark.range(5000).select(F.col("id").cast("string")).coalesce(1).write.text(str(tmp_path / "a"))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4096")
    try:
        got = text.read_lines(spark, str(tmp_path / "a")).collect()
    finally:
        spark.conf.set(setting, before)
    assert {r.seq: int(r.value) for r in got} == {i + 1: i for i in range(5000)}


def test_malformed_lines_are_kept_apart(spark):
    lines = spark.createDataFrame([(1, "7,10.0.0.1,fail,100"), (2, "7,10.0.0.1,fail"),
                                   (3, "x,10.0.0.1,fail,100"), (4, "")], "seq long, value string")
    got, malformed = text.feed_rows(lines, "login_events")
    assert rows(got) == {(1, 7, "10.0.0.1", "fail", 100): 1}
    assert {r.seq for r in malformed.collect()} == {2, 3, 4}


def test_messages_read_again_keep_their_seq(spark):
    messages = spark.createDataFrame(
        [(0, 5, b"a"), (1, 5, b"b"), (0, 6, b"c"), (0, 5, b"a")],
        "partition int, offset long, value binary")
    got = text.message_lines(messages).collect()
    seqs = {r.value: r.seq for r in got}
    assert len({r.seq for r in got}) == 3 and seqs["a"] < seqs["c"]
    with pytest.raises(Exception, match="too many partitions"):
        text.message_lines(spark.createDataFrame([(1 << 16, 0, b"a")], messages.schema)).collect()


def test_streamed_lines_feed_a_streaming_job(spark, tmp_path):
    folder, place = tmp_path / "in", Place(str(tmp_path / "feed"), str(tmp_path / "feed-state"))
    folder.mkdir()
    # Made-up login lines in two files, one of them cut short.
    for name, lines in [("a.csv", "7,10.0.0.1,fail,100\n7,10.0.0.1,fail,101\n"),
                        ("b.csv", "7,10.0.0.1\n8,10.0.0.2,success,500\n")]:
        (folder / name).write_text(lines)
        S.start_line_landing(text.stream_lines(spark, str(folder)), "login_events",
                             place).awaitTermination()
    assert spark.read.parquet(place.table("malformed")).count() == 1
    alerts = Place(str(tmp_path / "alerts"), str(tmp_path / "alerts-state"))
    S.start_login_alerts(feed_stream(spark, S.line_feed_files(place), "login_events"),
                         alerts).awaitTermination()
    assert [(r.user_id, r.rule) for r in S.read_login_alerts(spark, alerts).collect()] == [
        (7, "two_in_2s_inclusive")]

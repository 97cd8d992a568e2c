"""WARC archives: exact round trips, revisits against plain Python, and recovery of
damaged archives. All damage is made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter

import pytest

from shoplens.llm import queries, warc

DATE = "2025-01-31T12:00:00Z"
PAGES = [(5, "http://a/", "long page " * 20), (3, "http://b/\r\nX: y", "long page " * 20), (9, None, "long page " * 20), (9, None, "long page " * 20),
         (1, "http://c/é", "short"), (2, "http://d/", "short"), (4, "http://e/", None), (6, "http://f/", ""),
         (7, "http://g/", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 9), (None, "http://h/", "no id " * 30),
         (None, "http://i/", "long page " * 20), (8, "http://j/", "Ü\0\n" * 90_000)]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame([(*p, "x", "y") for p in PAGES], "page_id long, url string, html string, digest string, copies string")


def expected():
    smallest = {}
    for page_id, _, html in PAGES:
        if page_id is not None:
            smallest[html] = min(page_id, smallest.get(html, page_id))
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        first = smallest.get(html) if len(data) >= 100 else None
        again = first is not None and first != page_id
        yield page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None


def test_query_equals_plain_python(spark, pages, tmp_path):
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert Counter(tuple(r) for r in queries.page_records(spark, str(tmp_path)).collect()) == Counter(expected())


def test_payloads_come_back_exactly(spark, pages, tmp_path):
    warc.write_archives(pages, f"{tmp_path}/w", DATE, records_per_file=2)
    found = warc.read_archives(spark, f"{tmp_path}/w").collect()
    assert all(r.error is None for r in found) and len({r.path for r in found}) > 1
    stored = Counter((r.record_id, r.payload.decode()) for r in found if r.record_type == "response")
    assert stored == Counter((f"urn:page:{'' if p is None else p}", html or "") for (p, _, html), row in zip(PAGES, expected(), strict=True)
                             if row[3] == "response")
    assert {r.url for r in found} >= {"http://b/X: y", "http://c/é", ""}


def records(n):
    return [warc.record_bytes(i, f"http://x/{i}", f"page {i} ".encode() * 50, hashlib.sha256(f"page {i} ".encode() * 50).hexdigest(), None, DATE)
            + warc.RECORD_END for i in range(n)]


@pytest.mark.parametrize("pack", [gzip.compress, lambda record: record], ids=["members", "plain"])
def test_salvage_goes_on_after_damage(pack):
    parts = [pack(r) for r in records(6)]
    starts = [sum(map(len, parts[:i])) for i in range(7)]
    spoilt = bytearray(parts[1])
    spoilt[len(spoilt) // 2] ^= 0xFF
    data = b"".join([parts[0], bytes(spoilt), parts[2], b"junk" * 5, parts[3], parts[4], parts[5][:-30]])
    found = list(warc.salvage(data))
    assert [f.record_id for f in found if not f.error] == [f"urn:page:{i}" for i in (0, 2, 3, 4)]
    gaps = [(f.offset, f.size) for f in found if f.error]
    assert gaps == [(starts[1], len(parts[1])), (starts[3], 20), (starts[5] + 20, len(parts[5]) - 30)]


def test_every_single_damaged_byte_is_noticed_or_harmless():
    whole = [gzip.compress(r) for r in records(3)]
    good = {f.record_id: f.payload for f in warc.salvage(b"".join(whole))}
    for at in range(len(whole[1])):
        spoilt = bytearray(whole[1])
        spoilt[at] ^= 0x55
        found = list(warc.salvage(whole[0] + bytes(spoilt) + whole[2]))
        kept = {f.record_id: f.payload for f in found if not f.error}
        assert kept.items() <= good.items() and {"urn:page:0", "urn:page:2"} <= kept.keys()


def test_whole_file_in_one_member_and_no_file():
    found = list(warc.salvage(gzip.compress(b"".join(records(4)))))
    assert [f.record_id for f in found] == [f"urn:page:{i}" for i in range(4)]
    assert list(warc.salvage(b"")) == [] and [f.error for f in warc.salvage(b"no archive")] == ["no version line"]


def test_empty_table(spark, pages, tmp_path):
    warc.write_archives(pages.limit(0), f"{tmp_path}/none", DATE)
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0

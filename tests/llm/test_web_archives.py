"""Web archives: a round trip of made-up pages, and an index in order."""

from __future__ import annotations

import gzip
import hashlib
import random

import pytest

from feedmetrics.llm import web_archives
from feedmetrics.llm.web_archives import archive_pages, file_system, merge_sorted, read_archives, url_key

PAGES = "page_id long, url string, captured timestamp, html string, archive string"


def test_url_keys_put_hosts_together():
    assert url_key("https://www.News.example.org:443/A?b=2&a=1#top") == "org,example,news)/a?a=1&b=2"
    assert url_key("http://example.org:8080") == "org,example:8080)/"
    assert [url_key(odd) for odd in (None, " Not a URL ", "http://[bad", "http://x.org:port/")] == ["", "not a url", "http://[bad", "http://x.org:port/"]


@pytest.mark.parametrize("k", [1, 2, 7, 16])
def test_loser_tree_merges_sorted_runs(k):
    chance = random.Random(k)
    runs = [sorted((chance.randint(0, 30), run, at) for at in range(chance.randint(0, 40))) for run in range(k)]
    assert [runs[run][place] for run, place in merge_sorted(runs)] == sorted(entry for run in runs for entry in run)


@pytest.fixture(scope="module")
def pages(spark):
    chance = random.Random(5)
    rows = []
    for page in range(300):
        html = chance.choice([None, "", "short", "copy é\r\n\r\n" * 30, f"<p>{page}</p>" * chance.randint(1, 400)])
        url = chance.choice([None, "bad\r\nurl: x", f"http://site{page % 3}.example.org/{page % 7}"])
        rows.append((page, url, None, html, "x"))
    rows.append(rows[3])  # a repeated row
    return spark.createDataFrame(rows, PAGES).selectExpr("page_id", "url", "timestamp_seconds(1000 - page_id % 50) captured", "html", "archive").repartition(5)


def test_pages_come_back_from_their_archives(spark, pages, monkeypatch):
    monkeypatch.setattr(web_archives, "RUN_ROWS", 20)
    monkeypatch.setattr(web_archives, "MERGED_ROWS", 60)
    index, folder = archive_pages(pages)
    rows = pages.collect()
    first = {}
    for row in rows:
        if len((row.html or "").encode()) >= 100:
            first[row.html] = min(row.page_id, first.get(row.html, row.page_id))
    want = []
    for row in rows:
        payload = (row.html or "").encode()
        copy_of = None if first.get(row.html, row.page_id) == row.page_id else str(first[row.html])
        kind = "revisit" if copy_of else "response"
        want.append((str(row.page_id), kind, copy_of, len(payload), hashlib.sha256(payload).hexdigest(), None if copy_of else payload))
    found = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in read_archives(index, folder).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)

    captures = [(row.url_key, row.captured) for row in index.orderBy("place").collect()]
    assert captures == sorted(captures) and index.select("archive").distinct().count() > 10
    store, root = file_system(folder)
    name = index.first().archive
    with store.open_input_stream(f"{root}/{name}", compression=None) as archive:
        assert gzip.decompress(archive.read()).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")


def test_no_pages(spark, pages):
    index, folder = archive_pages(pages.limit(0))
    assert read_archives(index, folder).count() == 0

"""Captures of a whole pages table against an independent rule for revisits."""

import hashlib
from collections import Counter

from kestrel.llm import warc
from kestrel.session import work_path


def test_every_page_row_has_a_capture(spark):
    long, short = "<p>" + "long page é " * 100, "short"
    # Made-up pages with repeated rows, repeated ids and rows without an id.
    pages = [(1, "http://a/1", long), (2, "http://a/2", long), (9, None, long), (3, "u", short), (4, "u", short),
             (5, "u", None), (5, "u", None), (None, "http://a/3", short), (None, "http://a/4", short),
             (None, "http://a/5", long), (6, "http://a/6", long + "!"), (6, "http://a/7", long + "?")]
    root = work_path(spark, "tables")
    spark.createDataFrame([(*p, "own") for p in pages], "page_id long, url string, html string, copies string").write.parquet(
        f"{root}/pages.parquet")
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        same = [p for p, _, h in pages if h == html and len(payload) >= 1000]
        revisit = len(same) > 1 and page_id != max(p for p in same if p is not None)
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response",
                         max(p for p in same if p is not None) if revisit else None))
    assert Counter(map(tuple, warc.run_page_archives(spark, root).collect())) == Counter(expected)


def test_no_pages(spark):
    root = work_path(spark, "tables")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    assert warc.run_page_archives(spark, root).count() == 0

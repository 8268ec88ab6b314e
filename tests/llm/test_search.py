"""Benchmark leaks and url verdicts on small made-up rows."""

from __future__ import annotations

import random

import pytest

from surveyspark.llm.decontamination import leaked_items
from surveyspark.llm.url_filter import SITE_RULES, judge_urls


def test_copies_and_edited_copies_of_test_items_are_found(spark):
    # Made-up words; edits change, drop and add every sixth word.
    rng = random.Random(3)
    words = lambda n: [f"w{int(rng.paretovariate(0.6))}" for _ in range(n)]
    items = [words(n) for n in (12, 30, 60, 200, 30)]
    edited = [x for k, w in enumerate(items[1]) for x in ([w], [], [w, "new"], ["other"])[0 if k % 6 else (k // 6) % 3 + 1]]
    docs = {0: words(500), 1: words(300) + items[0] + words(20), 2: edited, 3: words(40) + edited + words(9), 4: items[3][60:90],
            5: items[2] + items[4] + items[2], 6: items[1][:8] + words(50), 7: ["x"] * 5000}
    rows = [(k, " ".join(x).upper() if k == 5 else "\n".join(x), "a", 1) for k, x in docs.items()] + [(8, None, "a", 1), (9, "", "a", 1), (5, " ".join(docs[5]), "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string, id long")
    bench = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)] + [(9, None), (10, "short one")], "item_id long, text string")
    found = leaked_items(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 0), (2, 1), (3, 1), (4, 3), (5, 2), (5, 2), (5, 4), (5, 4)]
    assert {r.similarity for r in found if r.doc_id in (1, 5)} == {1.0} and all(0.5 < r.similarity < 1 for r in found if r.doc_id in (2, 3))
    assert leaked_items(docs.limit(0), bench).collect() == leaked_items(docs, bench.limit(0)).collect() == []


def test_short_items_and_items_without_spaces_are_found(spark):
    # Made-up test items and documents.
    items = ["What is two plus two?", "Name it", "地球到太阳的平均距离大约是多少公里请选择正确答案", "水的沸点是多少", "  "]
    texts = ["a b what IS two\nplus two? c what is two plus two? d", "what is two plus", "name", "it name it", f"前言{items[2][:9]}很{items[2][10:]}后记",
             "请问水的沸点是多少度", "水的沸点", None, "", "地球是圆的"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = leaked_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.last_word) for r in found if r.item_id != 2) == [(0, 0, 12), (3, 1, 2), (5, 3, 8)]
    assert [r.doc_id for r in found if r.item_id == 2] == [4]


@pytest.mark.parametrize("url, expected", [
    (None, ("", "", None, "allow")), ("no scheme/en/", ("", "", None, "allow")), ("", ("", "", None, "allow")),
    ("http://A.Example.COM/en/X?q#f", ("a.example.com", "/en/X", "example.com/en/", "block")),
    ("https://www.example.com/en/1", ("www.example.com", "/en/1", "www.example.com/en/", "allow")),
    ("https://adult.com/", ("adult.com", "/", "com/", "allow")), ("https://adult.com", ("adult.com", "", None, "block")),
    ("x://b.net/es/#a", ("b.net", "/es/", "net/es/", "block")), ("x://net?/es/", ("net", "", None, "allow")),
    ("http://cheap-xyz.org/free", ("cheap-xyz.org", "/free", None, "block")), ("http://cheap.org/cheap", ("cheap.org", "/cheap", None, "allow")),
    ("http://essex.org/sexton", ("essex.org", "/sexton", None, "allow")), ("http://a.org/x?u=http://b/SEX", ("a.org", "/x", None, "block"))])
def test_url_verdicts(spark, url, expected):
    row, = judge_urls(spark.createDataFrame([(1, url, "h")], "page_id long, url string, host string"), SITE_RULES).collect()
    assert (row.host, row.path, row.rule, row.verdict) == expected

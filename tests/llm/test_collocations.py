"""Collocations against plain counting; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from surveyspark.llm import collocations as module
from surveyspark.llm.collocations import collocations, phrase_counts
from surveyspark.llm.double_array import DoubleArray, find

SCHEMA = "doc_id long, text string, lang string, phrase string, f int"


def plain(rows, best=2000, least=10, longest=3):
    counts, words_of = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            counts.update((lang, tuple(words[k:k + n])) for n in range(1, longest + 1) for k in range(len(words) - n + 1))
    frequent = {x: f for x, f in counts.items() if f >= least and len(x[1]) > 1}
    holder = {}
    for (lang, words), f in frequent.items():
        for n in range(2, len(words)):
            for k in range(len(words) - n + 1):
                key = lang, words[k:k + n]
                holder[key] = max(holder.get(key, 0), f)
    out = {}
    for (lang, words), a in frequent.items():
        score, _, l, r = min((10 ** 6 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k, counts[lang, words[:k]], counts[lang, words[k:]])
                             for k in range(1, len(words)))
        if 100 * holder.get((lang, words), 0) < 50 * a:
            out.setdefault(lang, []).append((" ".join(words), a, l, r, words_of[lang], score))
    return {(lang, k, *x) for lang, found in out.items()
            for k, x in enumerate(sorted(found, key=lambda x: (-x[5], -x[1], x[0].encode()))[:best], 1)}


@pytest.mark.parametrize("small", [False, True])
def test_collocations_equal_plain_counting(spark, small, monkeypatch):
    if small:  # many counters collide and share a bit, and there are many blocks
        monkeypatch.setattr(module, "SLOTS_A_BYTE", 0.01)
        monkeypatch.setattr(module, "FILTER_SLOTS", 100)
        monkeypatch.setattr(module, "BLOCK_BYTES", 500)
    rng = random.Random(7)
    words = ["The", "the", "of", "new", "york", "city", "é", "東京", "x" * 300, "a", "\x01", "b\x00"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n ", " \r\n"]) for _ in range(n))
    rows = [(i, text(rng.randrange(60)) + " New York City" * (i % 3), rng.choice(["en", "en", "de", None, "e\n", ""]), "p", 1) for i in range(900)]
    rows += [(200, None, "fr", "p", 1), (201, "", "fr", "p", 1), (202, " one of a kind " * 3000, "en", "p", 1)] + [rows[3]] * 12
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = plain(rows)
    assert len(expected) > 100 and {tuple(r) for r in collocations(docs).collect()} == expected
    if not small:
        assert {tuple(r) for r in collocations(docs, best=3).collect()} == plain(rows, best=3)
        assert collocations(docs.limit(0)).collect() == [] == collocations(docs.filter("text is null")).collect()


def test_texts_are_not_read_again_for_more_phrases(spark, monkeypatch):
    monkeypatch.setattr(module, "FILTER_SLOTS", 100)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(f"w{k} v{k} u{k}", "en") for k in range(300)] * 10
    texts = spark.createDataFrame(rows, "text string, lang string").mapInArrow(count, "text string, lang string")
    assert {tuple(x) for x in phrase_counts(texts).collect()} == {("en", "", 9000)} | {
        ("en", part, 10) for text, _ in rows for w, v, u in [text.split()] for part in (w, v, u, f"{w} {v}", f"{v} {u}", text)}
    assert 0 < read.value <= 3 * len(rows)  # for the size, the filter and the counts


def test_scores_of_large_counts_are_exact(spark, monkeypatch):
    a, l, r = 10 ** 13 + 7, 10 ** 14 + 3, 3 * 10 ** 13 + 1
    counts = spark.createDataFrame([("en", "", 10 ** 15), ("en", "x", l), ("en", "y", r), ("en", "x y", a)], "lang string, phrase string, f long")
    monkeypatch.setattr(module, "phrase_counts", lambda *_: counts)
    assert [tuple(x) for x in collocations(counts).collect()] == [("en", 1, "x y", a, l, r, 10 ** 15, 10 ** 6 * a * a // (l * r))]


def test_tries_hold_their_keys_and_no_others():
    rng = random.Random(1)
    keys = sorted({bytes(rng.choices(range(rng.choice([2, 30, 256])), k=rng.randrange(7))) for _ in range(5000)})
    trie = DoubleArray(keys)
    for k, key in enumerate(keys):
        assert trie.accept[find(trie.base, trie.check, key)] == k
    known = set(keys)
    for _ in range(3000):
        key = bytes(rng.choices(range(256), k=rng.randrange(1, 5)))
        state = find(trie.base, trie.check, key)
        assert key in known or state is None or trie.accept[state] == -1

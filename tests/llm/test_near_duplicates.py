"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re

from surveyspark.llm.near_duplicates import near_duplicate_components

SCHEMA = "doc_id long, text string, n_shingles string, component string"


def plain(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """The expected (n_shingles, component_id) by doc_id, from all pairs."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((root[a], root[b]))
            root = {k: x if v == y else v for k, v in root.items()}
    return {k: (len(sets[k]), root[k]) for k in sets}


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


def test_components_equal_those_of_all_pairs(spark):
    # Made-up words: families of copies with more and more edits, around the threshold.
    rng = random.Random(7)
    passage = [f"p{k}" for k in range(30)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "a b c d e", "a b c d e f", "A b\tc d\n e f"]
    for family in range(6):
        base = [f"f{family}x{rng.randrange(60)}" for _ in range(rng.choice([12, 60, 200]))] + passage
        texts += [" ".join(edited(rng, base, k % (len(base) // 12))) for k in range(25)]
        texts += [" ".join(base[:len(base) * k // 20]) for k in range(10, 21)]
    texts += [" ".join(f"q{rng.randrange(10**6)}" for _ in range(40)) + " " + " ".join(passage) for _ in range(40)]
    order = rng.sample(range(10**6), len(texts))
    rows = [(i, t, "x", "y") for i, t in zip(order, texts)]
    found = near_duplicate_components(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain(rows)
    assert len(found) == len(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(3, "a b c d e f", "", ""), (3, "a b c d e f", "", ""), (None, "a b c d e f", "", ""), (2, "A b c d e f", "", "")]
    found = near_duplicate_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found if r.doc_id) == [(2, 2, 2), (3, 2, 2), (3, 2, 2)]
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert near_duplicate_components(spark.createDataFrame([], SCHEMA)).collect() == []

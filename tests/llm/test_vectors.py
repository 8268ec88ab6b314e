"""Nearest vectors and hard negatives against plain loops over all rows, which the tests make up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.llm import vector_blocks
from surveyspark.llm.hard_negatives import embedding_hard_negatives, hard_negatives, primes_for, products, residues
from surveyspark.llm.top_k import nearest_embeddings, top_k


def dot(a, b):
    return max(-vector_blocks.LARGEST, min(vector_blocks.LARGEST, sum(x * y for x, y in zip(a, b))))


def plain_negatives(full, labels, anchors, positives=5, negatives=10, least=30, most=90):
    out = set()
    for a in anchors:
        score = {i: dot(full[a], full[i]) for i in full}
        ranked = sorted((i for i in full if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in ranked if labels[i] == labels[a]][:positives]:
            found = [i for i in ranked if labels[i] != labels[a] and least * score[p] <= 100 * score[i] <= most * score[p]]
            out |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(found[:negatives], 1)}
    return out


@pytest.mark.parametrize("spread", [1, 30, 3_000_000_000])
def test_hard_negatives_equal_plain_loops(spark, spread, monkeypatch):
    monkeypatch.setattr(vector_blocks, "LEAST_ROWS", 64)  # several blocks
    rng = random.Random(spread)
    full = {i: [rng.randint(-spread // 2, spread) for _ in range(5)] for i in range(-20, 250)} | {300: [0] * 5, 301: [7, 0, 0, 0, 0]}
    labels = {i: rng.choice("aaab") for i in full}
    rows = [(i, v if i != 301 else v[:1], labels[i], 0) for i, v in full.items()]
    odd = [(500, None, "a", 0), (501, [1, None], "a", 0), (None, [9] * 5, "a", 0), (502, [99] * 5, None, 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, label string, id int").repartition(3)
    found = {tuple(r) for r in hard_negatives(df, F.col("vec_id") % 50 == 0).collect()}
    assert found and found == plain_negatives(full, labels, [i for i in full if i % 50 == 0])
    assert hard_negatives(df.limit(0), F.lit(True)).collect() == []


def test_products_from_remainders_are_exact():
    rng = np.random.default_rng(1)
    for bound in (1, 1000, 2 ** 20, 2 ** 26):
        left, right = (rng.integers(-bound, bound + 1, (n, 1500)) for n in (3, 4))
        primes = primes_for(1500 * bound ** 2)
        assert (products(residues(left, primes), residues(right, primes), primes) == left @ right.T).all()
    assert primes_for(0) == [251] and len(primes_for(2 ** 80)) == 9


@pytest.mark.parametrize("spread", [1, 3, 100, 3_000_000_000])
def test_nearest_vectors_equal_plain_loops(spark, spread, monkeypatch):
    monkeypatch.setattr(vector_blocks, "LEAST_ROWS", 100)
    rng = random.Random(spread)
    vectors = {i: [rng.randint(-spread, spread) for _ in range(6)] for i in range(-40, 300)} | {400: [0] * 6, 401: [5, 5]}
    rows = [(i, v, 0) for i, v in vectors.items()] + [(500, None, 0), (501, [1, None], 0), (None, [9] * 6, 0)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, score int").repartition(4)
    found = {}
    for r in top_k(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    full = {i: v + [0] * (6 - len(v)) for i, v in vectors.items()}
    assert found == {q: sorted(((i, dot(full[i], full[q])) for i in full if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in full if q % 50 == 0}
    assert top_k(df.limit(0), F.lit(True)).collect() == []
    empty = spark.createDataFrame([(0, []), (1, []), (2, None)], "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_k(empty, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0)]


def test_embeddings_are_scaled_filtered_and_relabelled(spark, scratch):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)], rng.randrange(10)) for i in range(400)]
    odd = [(400, None, 1), (450, [float("nan")] * 8, 1), (500, [float("inf")] + [0.0] * 7, 1), (550, [None] * 8, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    df.write.parquet(f"{scratch}/embeddings.parquet")
    full = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v, _ in rows}
    labels = {i: (label + 1) % 10 if i % 7 == 0 else label for i, _, label in rows}
    found = {tuple(r) for r in embedding_hard_negatives(spark, scratch).collect()}
    assert found == plain_negatives(full, labels, range(0, 400, 100))
    best = {q: sorted(((i, dot(full[i], full[q])) for i in full if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in range(0, 400, 50)}
    assert {tuple(r) for r in nearest_embeddings(spark, scratch).collect()} == {(q, k, *x) for q in best for k, x in enumerate(best[q], 1)}

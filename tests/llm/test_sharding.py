"""Shards show the mixture of sources; all rows are made up."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

from surveyspark.llm.sharding import document_shards, interleaved_shards, write_shards


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_shards_are_equal_gapless_and_in_proportion(spark, shards):
    rng = random.Random(shards)
    sources = Counter({"hot": 500, "b": 101, None: 50, "rare": 3, "c": 96})
    rows = [(i, s, "x", 9) for i, s in enumerate(sources.elements())] + [(7, "hot", "x", 9)] * 5
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot string, nth int")
    found = interleaved_shards(docs.repartition(5), shards).collect()
    sizes = Counter(r.shard for r in found)
    assert sorted((r.doc_id, r.source or "", r.nth) for r in found) == sorted((r[0], r[1] or "", 9) for r in rows)
    assert set(sizes) == set(range(shards)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in found) == [(k, n) for k in range(shards) for n in range(sizes[k])]
    for source, count in Counter(r[1] for r in rows).items():
        per_shard = Counter(r.shard for r in found if r.source == source)
        assert all(abs(per_shard[k] - count / shards) <= 2 for k in range(shards))
    again = interleaved_shards(docs.repartition(2), shards).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))
    assert interleaved_shards(docs.limit(0), shards).collect() == []


def test_documents_and_written_shards(spark, scratch):
    texts = ["é" * 3, None, "", "a b", "a b"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: (r.size, r.text_crc32, r.law) for r in document_shards(spark, scratch).collect()}
    assert found == {i: (8 + len((t or "").encode()), zlib.crc32((t or "").encode()), "rows") for i, t in enumerate(texts)}
    write_shards(docs, 2, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.filter("shard = 0").count() == 3 and {r.text for r in back.collect()} == set(texts)

"""The corpus pipeline on a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, scratch):
    rng = random.Random(9)
    text = lambda n=80: " ".join("".join(rng.choices(["ka", "to", "mi", "ru", "se"], k=rng.randint(1, 5))) for _ in range(n))
    item = text(30)
    copied = text(200)
    texts = {k: text() for k in range(20)} | {20: copied, 21: copied, 22: copied + " more", 23: text() + " " + item, 24: None, 25: "???",
                                              26: text() + " mail a.b@c.example.com"}
    rows = [(k, t, "xa", "src", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(found) == [*range(21), 26]
    assert all(found[k].text == texts[k] for k in range(21)) and "a.b@c" not in found[26].text
    assert all(len(r.token_ids) == 4 * r.n_tokens > 0 for r in found.values())

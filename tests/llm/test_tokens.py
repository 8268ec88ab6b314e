"""Token ids, round trips and counts against the tokenizer libraries on single texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from surveyspark.llm import byte_bpe
from surveyspark.llm.token_counts import token_counts

TEXTS = [None, "", " ", "  \n\n  x", "It's a test, they'll see", "déjà vu 東京 123 456", "a" * 50_000, "word " * 30_000,
         "<|endoftext|> is text<|endoftext|>here", "tab\tand\x0bvt\x1cfs\xa0nbsp", "é ́x", "ΟΔΟΣ ΟΔΟΣ", "It's a test, they'll see", "🙂🙃!!"]
SCHEMA = "doc_id long, text string, id string, block string"


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def test_ids_equal_the_library_and_decode_to_the_text(spark, docs, monkeypatch):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        assert np.frombuffer(r.token_ids, np.uint32).tolist() == own.encode_ordinary(TEXTS[r.doc_id] or "")
        assert bytes(r.decoded) == (TEXTS[r.doc_id] or "").encode()
    assert byte_bpe.encode(docs.limit(0), ranks).collect() == []
    assert [tuple(r) for r in byte_bpe.encode(docs.filter("doc_id < 2").coalesce(1), ranks).collect()] == [(0, b""), (1, b"")]


def test_counts_equal_the_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    expected = {(k, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False)), n > 2048) for k, t in enumerate(TEXTS)}
    assert {tuple(r) for r in token_counts(docs, path).collect()} == expected
    assert token_counts(docs.limit(0), path).collect() == []

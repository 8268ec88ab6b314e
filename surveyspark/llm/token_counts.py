"""Token counts of texts, from the tokenizer's own encoder, without keeping the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .words import by_bytes

TOKEN_LIMIT = 2048
BATCH_BYTES = 1 << 20
KEPT_LENGTHS = 1 << 19


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """(id_col, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``tokenizer``: path of a .json vocabulary whose pre-tokenizer never joins across white
    space. There every text, long ones too, is split safely, so pieces are encoded in
    batches of about a megabyte, each distinct piece once in a while, and only their
    lengths are kept and added up. No special tokens are added; those that a text spells
    out count as one. A null text counts as empty. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(vocabulary.value)
        encoder.no_truncation()
        encoder.no_padding()
        lengths: dict[bytes, int] = {}

        def learn(pieces: list[bytes]) -> None:
            some, size = [], 0
            for k, piece in enumerate(pieces):
                some.append(piece)
                size += len(piece)
                if size >= BATCH_BYTES or k + 1 == len(pieces):
                    encoded = encoder.encode_batch_fast([x.decode() for x in some], add_special_tokens=False)
                    lengths.update(zip(some, map(len, encoded)))
                    some, size = [], 0

        for batch in by_bytes(batches, "text", BATCH_BYTES):
            texts = [(x or "").encode() for x in batch.column("text").to_pylist()]
            split = [x.split() for x in texts]  # of bytes: at ASCII white space only
            if len(lengths) > KEPT_LENGTHS:
                lengths.clear()
            learn(list(set().union(*split) - lengths.keys()))
            tokens = [sum(map(lengths.__getitem__, x)) for x in split]
            yield pa.record_batch([batch.column("id"), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64()),
                                   pa.array([x > limit for x in tokens])], names=["id", "n_bytes", "n_tokens", "over_limit"])

    counted = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds a context of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(spark.read.parquet(table_path(root, "documents")), os.path.join(folder, "word_bpe_49k.json"))

"""Byte-level BPE over a corpus: each distinct word is encoded once.

Tasks split their texts into pre-tokens and number the distinct ones: a block keeps its
texts as sequences of those numbers, and its words. The words of all blocks are dealt by
their hash, so all copies of a word meet in one task, which encodes it once. The ids go
back to their blocks, where each text is put together by position. Blocks are stored in
buckets by their name, so the texts themselves are never shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import table_path
from .packing import pack, unpack
from .words import by_bytes

# Contractions, words, numbers, other signs (each with one leading space), white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_WORDS = 1 << 19
BLOCK_BYTES = 16 << 20
KNOWN_WORDS = 1 << 19  # a task forgets the words it has encoded after so many
PIECE_RUNS = 1 << 16
PIECE_BYTES = 1 << 20
_BLOCKS = "block string, bucket int, ids array<long>, sizes binary, words binary, order binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a .tiktoken file: the bytes of each token and its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def _blocks(docs: DataFrame, id_col: str, text_col: str, buckets: int) -> DataFrame:
    """Rows of two kinds: texts as numbers of words (bucket is null), and the words of a bucket.

    A block ends at BLOCK_WORDS distinct words or BLOCK_BYTES of text, so it fits a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(SPLIT_PATTERN).findall
        schema = pa.schema([("block", pa.string()), ("bucket", pa.int32()), ("ids", pa.list_(pa.int64())),
                            *((x, pa.binary()) for x in ("sizes", "words", "order"))])
        number: dict[str, int] = {}
        name, size = uuid.uuid4().hex, 0

        def words() -> pa.RecordBatch:
            texts = [x.encode() for x in number]
            lengths = np.fromiter(map(len, texts), np.int32, len(texts))
            # Equal words get equal buckets in every task: the first bytes of a keyless digest.
            bucket = np.fromiter((int.from_bytes(hashlib.blake2b(x, digest_size=4).digest()) for x in texts), np.int64, len(texts)) % buckets
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(name, k, None, pack(lengths[own]), pack(np.frombuffer(b"".join([texts[i] for i in own]), np.uint8)),
                     pack(np.diff(own, prepend=0).astype(np.int32)))
                    for k in range(buckets) if len(own := order[ends[k]:ends[k + 1]])]
            return pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

        for batch in by_bytes(batches, "text", 2 << 20):
            sizes, found = [], []
            for text in batch.column("text").to_pylist():
                tokens = split(text or "")
                sizes.append(len(tokens))
                found += tokens
            for token in set(found) - number.keys():
                number[token] = len(number)
            order = np.fromiter(map(number.__getitem__, found), np.int32, len(found))
            size += batch.get_total_buffer_size() if batch.num_rows == 1 else 2 << 20
            yield pa.record_batch([pa.array([x], f.type) for x, f in zip(
                (name, None, batch.column("id").to_pylist(), pack(np.array(sizes, np.int64)), None, pack(order)), schema)], schema=schema)
            if len(number) >= BLOCK_WORDS or size >= BLOCK_BYTES:
                if number:
                    yield words()
                number.clear()
                name, size = uuid.uuid4().hex, 0
        if number:
            yield words()

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, _BLOCKS)


def _encoded(words: DataFrame, ranks) -> DataFrame:
    """The words' rows with ids for words: sizes counts them, each word is encoded once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encode = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={}).encode_ordinary
        known: dict[bytes, bytes] = {}
        for batch in batches:
            sizes, ids = [], []
            for lengths, text in zip(batch.column("sizes").to_pylist(), batch.column("words").to_pylist()):
                ends, text, rows = np.cumsum(unpack(lengths, np.int32)).tolist(), unpack(text, np.uint8).tobytes(), []
                for start, end in zip([0, *ends], ends):
                    word = text[start:end]
                    if word not in known:
                        if len(known) == KNOWN_WORDS:
                            known.clear()
                        known[word] = np.array(encode(word.decode()), np.uint32).tobytes()
                    rows.append(known[word])
                sizes.append(pack(np.array([len(x) // 4 for x in rows], np.int32)))
                ids.append(pack(np.frombuffer(b"".join(rows), np.uint32)))
            yield batch.set_column(3, "sizes", pa.array(sizes, pa.binary())).set_column(4, "words", pa.array(ids, pa.binary()))

    return words.mapInArrow(run, _BLOCKS)


def _joined(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of values, each given by its start and size, one after the other."""
    pieces = [values[:0]]
    for k in range(0, len(sizes), PIECE_RUNS):  # an index takes more room than the values
        size = sizes[k:k + PIECE_RUNS]
        ends = np.cumsum(size)
        pieces.append(values[np.arange(ends[-1]) + np.repeat(starts[k:k + PIECE_RUNS] - ends + size, size)])
    return np.concatenate(pieces)


def _in_buckets(blocks: DataFrame, buckets: int) -> DataFrame:
    """``blocks`` written once to the shared folder, in buckets by the name of the block."""
    spark, name = blocks.sparkSession, f"pre_tokens_{uuid.uuid4().hex}"
    blocks.write.option("path", fresh_dir(spark, "pre-tokens")).bucketBy(buckets, "block").saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files of an external table stay
    return table


class TokenBytes:
    """The bytes that token ids stand for."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size[list(ranks.values())] = [len(token) for token in ranks]
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def of(self, ids: np.ndarray) -> bytes:
        return _joined(self.data, self.start[ids], self.size[ids]).tobytes()


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """(id_col, token_ids) for every row of ``docs``: the ids as little-endian 32-bit integers.

    With ``decoded``, that column has the bytes of the ids, made in the same task.

    The ids equal those of encoding each match of SPLIT_PATTERN by itself, without special
    tokens. A null or empty text has none. Rows that repeat stay; other columns are ignored.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = _in_buckets(_blocks(docs, id_col, text_col, buckets), buckets)
    words = blocks.filter("bucket is not null").repartitionById(buckets, F.col("bucket"))
    encoded = _encoded(words, spark.sparkContext.broadcast(ranks)).select("block", "sizes", "words", "order")
    texts = blocks.filter("bucket is null").select("block", "ids", "sizes", "order")
    table = spark.sparkContext.broadcast(TokenBytes(ranks)) if decoded else None

    def together(texts: pa.Table, words: pa.Table) -> pa.Table:
        join = lambda name, kind: np.concatenate([np.empty(0, kind), *(unpack(x, kind) for x in words.column(name).to_pylist())])
        number = np.concatenate([np.empty(0, np.int64), *(np.cumsum(unpack(x, np.int32)) for x in words.column("order").to_pylist())])
        size, ids = join("sizes", np.int32).astype(np.int64), join("words", np.uint32)
        starts, sizes = np.empty(len(number), np.int64), np.empty(len(number), np.int64)
        starts[number], sizes[number] = np.cumsum(size) - size, size
        schema, out = pa.schema([("id", pa.int64()), ("token_ids", pa.binary()), *([("decoded", pa.binary())] if table else [])]), []
        for names, counts, order in zip(*(texts.column(x).to_pylist() for x in ("ids", "sizes", "order"))):
            counts, order = unpack(counts, np.int64), unpack(order, np.int32)
            tokens = _joined(ids, starts[order], sizes[order])
            ends = np.concatenate([[0], np.cumsum(sizes[order])])[np.concatenate([[0], np.cumsum(counts)])]
            own = [tokens[a:b] for a, b in zip(ends[:-1], ends[1:])]
            columns = [names, [x.tobytes() for x in own], *([[table.value.of(x) for x in own]] if table else [])]
            out.append(pa.record_batch([pa.array(x, f.type) for x, f in zip(columns, schema)], schema=schema))
        pa.default_memory_pool().release_unused()  # workers live on after their task
        return pa.Table.from_batches(out, schema)

    columns = "id long, token_ids binary" + (", decoded binary" if decoded else "")
    return (texts.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(together, columns)
            .withColumnRenamed("id", id_col))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ids stand for; a null stays null.

    The table of token bytes has the size of the vocabulary, so every task gets it.
    """
    table = encoded.sparkSession.sparkContext.broadcast(TokenBytes(ranks))
    schema = encoded.drop(out_col).withColumn(out_col, F.lit(None).cast("binary")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            rows = max(1, whole.num_rows * PIECE_BYTES // max(1, whole.nbytes))
            for batch in (whole.slice(k, rows) for k in range(0, whole.num_rows, rows)):
                texts = [table.value.of(np.frombuffer(ids.as_buffer(), np.uint32)) if ids.is_valid else None for ids in batch.column(ids_col)]
                kept = [x for x in batch.schema.names if x != out_col]
                yield pa.record_batch([*(batch.column(x) for x in kept), pa.array(texts, pa.binary())], names=[*kept, out_col])
        pa.default_memory_pool().release_unused()  # workers live on after their task

    return encoded.mapInArrow(run, schema)


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, token_ids, decoded) for every row of ``docs``; the folder defaults to $TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode(docs, ranks, decoded=True)


def token_count() -> Column:
    return (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both results."""
    return round_trip(spark.read.parquet(table_path(root, "documents"))).select(
        "doc_id", token_count(), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

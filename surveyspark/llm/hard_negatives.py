"""Hard negatives of anchor vectors: close ones of another label, but not too close.

Scores are exact integer products by residue numbers. Components are reduced modulo a few
small primes, one float32 matrix product for each prime gives the scores' remainders without
rounding, and the Chinese remainder theorem puts the signed scores together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .vector_blocks import ask_blocks, best_of, matrix, measured, scaled, within_64_bits

PRIMES = [251, 241, 239, 233, 229, 227, 223, 211, 199]  # their product is over 2**64
WIDTH = 1024  # so many products of remainders below 126 add up to less than 2**24, exact in float32
TILE = 1 << 20


def primes_for(bound: int) -> list[int]:
    """As many primes as tell all numbers from -bound to bound apart, within 64 bits."""
    count = 1
    while math.prod(PRIMES[:count]) <= 2 * min(bound, 2 ** 63):
        count += 1
    return PRIMES[:count]


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """The remainders next to zero, of either sign."""
    half = prime // 2
    return (values + half) % prime - half


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [_centred(vectors % prime, prime).astype(np.float32) for prime in primes]


def products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact products of all rows of two matrices, given by their residues, modulo 2**64.

    Mixed-radix digits next to zero add up to the signed number at once.
    """
    digits, out, weight = [], np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for k, prime in enumerate(primes):
        rest = np.zeros(out.shape, np.int32)
        for low in range(0, left[k].shape[1], WIDTH):
            rest = (rest + (left[k][:, low:low + WIDTH] @ right[k][:, low:low + WIDTH].T).astype(np.int32)) % prime
        for digit, earlier in zip(digits, primes):
            rest = (rest - digit) * pow(earlier, -1, prime) % prime
        digits.append(_centred(rest, prime))
        out += digits[-1] * np.array(weight % 2 ** 64, np.uint64).view(np.int64)
        weight *= prime
    return out


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   id_col: str = "vec_id", vector_col: str = "vector", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the ``positives`` other rows of its label with the highest
    scores. For each, its negatives are the ``negatives`` rows of another label with the
    highest scores among those from ``least`` to ``most`` percent of the positive's. Ties go
    to the smaller id. ``vector_col`` holds arrays of integers; a shorter one counts as filled
    up with zeros. Rows with a null id, label or vector, or with nulls in it, take no part;
    other columns are ignored. A score beyond 64 bits counts as the nearest number that fits.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"),
                           F.col(label_col).cast("string").alias("label"), is_anchor.alias("anchor"))
            .filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.col("label").isNotNull() & ~F.exists("vector", lambda x: x.isNull())))
    count, width, bound = measured(rows)
    primes = primes_for(bound)

    def prepare(block: pa.Table) -> tuple:
        cells = matrix(block.column("vector").combine_chunks(), width)
        return (block.column("id").to_numpy(), block.column("label").to_numpy(), residues(cells, primes),
                cells.T.astype(np.float64) if bound >= 2 ** 63 else None)

    def scored(block: tuple, asked: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """The place of each anchor in the batch, and its scores with the block."""
        cells = matrix(asked.column("vector"), width)
        step = max(1, TILE // max(1, len(block[0])))
        for low in range(0, len(cells), step):
            part = cells[low:low + step]
            scores = products(residues(part, primes), block[2], primes)
            if block[3] is not None:
                scores = within_64_bits(scores, part.astype(np.float64) @ block[3])
            yield from enumerate(scores, low)

    def closest(block: tuple, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels, *_ = block
        anchors, own, found = asked.column("id").to_pylist(), asked.column("label").to_pylist(), []
        for k, scores in scored(block, asked):
            same = np.flatnonzero((labels == own[k]) & (ids != anchors[k]))
            same = same[best_of(scores[same], positives)]
            found.append((np.full(len(same), anchors[k]), ids[same], scores[same]))
        yield pa.record_batch([np.concatenate(x) for x in zip(*found)], names=["anchor_id", "id", "score"])

    def in_window(block: tuple, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels, *_ = block
        anchors, own, known = (asked.column(x).to_pylist() for x in ("id", "label", "positives"))
        found = [(np.empty(0, np.int64),) * 5]
        for k, scores in scored(block, asked):
            other = np.flatnonzero(labels != own[k])
            rest = scores[other]
            for positive in known[k]:
                low, high = -(-least * positive["score"] // 100), most * positive["score"] // 100
                fits = np.flatnonzero((rest >= low) & (rest <= high))
                at = other[fits[best_of(rest[fits], negatives)]]
                found.append((np.full(len(at), anchors[k]), np.full(len(at), positive["id"]), ids[at], np.full(len(at), positive["score"]), scores[at]))
        yield pa.record_batch([np.concatenate(x) for x in zip(*found)],
                              names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    block, anchors = rows.select("id", "vector", "label"), rows.filter("anchor").select("id", "vector", "label")
    near = ask_blocks(block, anchors, count, width, "anchor_id long, id long, score long", prepare, closest)
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = (near.withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= positives)
              .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    found = ask_blocks(block, anchors.join(chosen, "id"), count, width, "anchor_id long, positive_id long, negative_id long, "
                       "positive_score long, negative_score long", prepare, in_window)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every 100th embedding; every 7th one's label is moved on by one, as mislabelled rows."""
    rows = spark.read.parquet(table_path(root, "embeddings"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.select("vec_id", scaled("embedding").alias("vector"), label.alias("label")), F.col("vec_id") % 100 == 0)

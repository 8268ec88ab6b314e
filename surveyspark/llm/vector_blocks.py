"""Questions to all vectors of a table, in blocks that fit a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_CELLS = 1 << 22
LEAST_ROWS = 4096
LARGEST = 2 ** 63 - 1


def scaled(vector: str, factor: int = 256) -> Column:
    """The components times ``factor``, rounded down; null for vectors with null or non-finite ones."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(factor * x.cast("double"))))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row for each array of integers, filled up with zeros."""
    sizes = np.asarray(column.value_lengths()).astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def measured(rows: DataFrame) -> tuple[int, int, int]:
    """Of the rows' vectors: their number, the longest one's length, and a bound for any two's product."""
    size = F.aggregate("vector", F.lit(0.0), lambda most, x: F.greatest(most, F.abs(x.cast("double"))))
    count, width, most = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(size)).first()
    return count, width or 0, int(most or 0) ** 2 * (width or 0)


def ask_blocks(rows: DataFrame, questions: DataFrame, count: int, width: int, schema: str,
               prepare: Callable[[pa.Table], object], answer: Callable[[object, pa.RecordBatch], Iterator[pa.RecordBatch]]) -> DataFrame:
    """What ``answer`` yields for each block of ``rows`` and each batch of ``questions``.

    Both have the columns id and vector; others may differ. A block is prepared once, in the
    task that holds it, and every block is asked every question.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-count * width // BLOCK_CELLS), min(partitions, -(-count // LEAST_ROWS)))
    own = rows.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")).withColumn("asks", F.lit(False))
    asked = questions.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asks", F.lit(True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], None
        for batch in batches:
            if block is None:
                held.append(batch.filter(pc.invert(batch.column("asks"))))
            batch = batch.filter(batch.column("asks"))
            if batch.num_rows:
                if block is None:
                    block, held = prepare(pa.Table.from_batches(held).combine_chunks().sort_by("id")), None
                yield from answer(block, batch)
        pa.default_memory_pool().release_unused()  # workers live on after their task

    met = own.unionByName(asked, allowMissingColumns=True).repartitionById(blocks, F.col("block")).sortWithinPartitions("asks")
    return met.mapInArrow(run, schema)


def best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Where the k highest scores are, from the highest; of equal ones, the first come first."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.argsort(-scores[at], kind="stable")][:k]


def within_64_bits(scores: np.ndarray, about: np.ndarray) -> np.ndarray:
    """Scores known modulo 2**64; where the true one, ``about``, leaves 64 bits, the nearest number that fits."""
    return np.where(about >= 2.0 ** 63, LARGEST, np.where(about <= -2.0 ** 63, -LARGEST, scores))

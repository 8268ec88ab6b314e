"""Exact nearest vectors by inner product, with the threshold algorithm.

Candidates lie in blocks. In a block every dimension has its own sorted list. A query reads
all lists in step from the end that suits its sign, scores each vector it meets, and stops
when even a vector made of the values just read could not enter its result any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .vector_blocks import ask_blocks, best_of, matrix, measured, scaled, within_64_bits

FIRST_DEPTH = 64


class SortedLists:
    """A block's vectors, in ascending order of their ids, with the sorted list of each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bound: int) -> None:
        self.ids, self.wide = ids, bound >= 2 ** 63
        # Sums of float64 are exact up to 2**53.
        self.vectors = vectors.astype(np.float64) if bound < 2 ** 53 else vectors
        self.rows = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self.values = np.take_along_axis(vectors, self.rows.T, 0).T.astype(np.float64)

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        found = (self.vectors[rows] @ query.astype(self.vectors.dtype)).astype(np.int64)
        return within_64_bits(found, self.vectors[rows].astype(np.float64) @ query) if self.wide else found

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors for a query, but for the one named own."""
        count, used = len(self.ids), np.flatnonzero(query)
        met, weight = self.ids == own, query[used].astype(np.float64)
        up, down = used[weight < 0], used[weight > 0]
        best_rows, best = np.empty(0, np.int64), np.empty(0, np.int64)
        read, depth = 0, FIRST_DEPTH if len(used) else count
        while read < count:
            depth = min(depth, count)
            now = np.full(count, not len(used))
            now[self.rows[up, read:depth]] = True
            now[self.rows[down, count - depth:count - read]] = True
            new = np.flatnonzero(now & ~met)
            met |= now
            best_rows, best = np.append(best_rows, new), np.append(best, self.scores(new, query))
            order = np.argsort(best_rows)
            order = order[best_of(best[order], k)]
            best_rows, best = best_rows[order], best[order]
            bound = np.abs(weight) @ np.where(weight > 0, self.values[used, count - depth], -self.values[used, depth - 1])
            # The bound is rounded; an equal score could still have a smaller id.
            if len(best) == k and best[-1] > bound + abs(bound) * 1e-9:
                break
            read, depth = depth, 4 * depth
        return self.ids[best_rows], best


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, id_col, score): each query's k best other vectors by inner product.

    ``vector_col`` holds arrays of integers; scores are exact, and ties go to the smaller id.
    A score beyond 64 bits counts as the nearest number that fits. A shorter array counts as
    filled up with zeros. Null vectors, vectors with nulls and null ids take no part. Each
    block of candidates returns at most k rows for each query.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"), is_query.alias("asks"))
            .filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())))
    count, width, bound = measured(rows)

    def prepare(block: pa.Table) -> SortedLists:
        return SortedLists(block.column("id").to_numpy(), matrix(block.column("vector").combine_chunks(), width), bound)

    def search(block: SortedLists, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        queries = asked.column("id").to_numpy()
        found = [block.search(own, query, k) for own, query in zip(queries, matrix(asked.column("vector"), width))]
        yield pa.record_batch([np.repeat(queries, [len(x) for x, _ in found]), np.concatenate([x for x, _ in found]),
                               np.concatenate([x for _, x in found])], names=["query_id", "id", "score"])

    best = ask_blocks(rows.select("id", "vector"), rows.filter("asks").select("id", "vector"), count, width,
                      "query_id long, id long, score long", prepare, search)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest other vectors of every 50th one, on components scaled to integers."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return top_k(vectors.select("vec_id", scaled("embedding").alias("vector")), F.col("vec_id") % 50 == 0)

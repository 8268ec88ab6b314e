"""Writers for survey outputs: CSV folders per tenant and campaign, report files per mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV dialect of every export: one header line per file, RFC 4180 quoting, full
# microsecond timestamps and values kept with their outer spaces. A null is an
# empty field; an empty string is a quoted empty field (""). Files are gzipped, as
# listings repeat the same texts on most lines.
CSV_WRITE_OPTIONS = {
    "compression": "gzip",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Reading back: only a bare empty field is null, so the null marker is a character
# that never occurs in the files.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "multiLine": "true",
}


def gathered(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` with the rows of each value of ``cols`` brought together in one shuffle; many rows
    of one value are split over several tasks."""
    return df.hint("rebalance", *[F.col(c) for c in cols])


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], order_cols: Sequence[str],
                      fmt: str = "csv", placed: bool = False) -> None:
    """Write ``df`` to one folder per value of ``partition_cols``, each file sorted by ``order_cols``.

    Each folder's rows are brought together in one shuffle, and a large folder is split
    over several tasks (several files). With ``placed`` on, rows stay in the tasks that hold
    them: for rows that are already :func:`gathered`, or lie in order over the partitions, as
    ranked ones do, so a folder's files follow one another.
    """
    keys = [F.col(c) for c in list(partition_cols) + list(order_cols)]
    together = df if placed else gathered(df, partition_cols)
    ordered = together.sortWithinPartitions(*keys)
    writer = ordered.write.mode("errorifexists").partitionBy(*partition_cols)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_partitioned(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Read back a folder written by :func:`write_partitioned` with an explicit schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_READ_OPTIONS).csv(path)
    return reader.parquet(path)

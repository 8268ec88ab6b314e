"""Typed snapshots: the raw survey tables with id lists and scores parsed, partitioned by tenant."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.parsing import clean_score, id_list
from .schemas import SURVEY_TABLES
from .tables import read_table

# Text columns holding comma-joined id lists, per table.
ID_LIST_COLUMNS = {
    "campaigns": ("option_ids_2", "option_ids_3", "option_ids_4"),
    "sends": ("recipient_ids",),
    "responses": ("reason_ids",),
}


def typed_table(name: str, df: DataFrame) -> DataFrame:
    """One raw table with its id lists as ``array<bigint>`` (order and repeats kept) and, for
    responses, ``score`` as int (null unless digits 0-10) and exact duplicate rows once."""
    if name == "responses":
        # Rows equal in (tenant_id, response_id) are copies of one posted row. A window sorts them once, in the order
        # that folders per tenant are written in.
        copies = Window.partitionBy("tenant_id", "response_id").orderBy("response_id")
        df = df.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy")
    out = df.select(*[id_list(c).alias(c) if c in ID_LIST_COLUMNS.get(name, ()) else F.col(c) for c in df.columns])
    if name == "responses":
        out = out.withColumn("score", clean_score(F.col("score")))
    return out


def write_snapshot(spark: SparkSession, root: str, out_dir: str, tables=SURVEY_TABLES) -> DataFrame:
    """Write every table under ``out_dir/<table>`` partitioned by tenant_id.

    Returns one row per table: table_name, rows_read and rows_written (counted from
    the written files).
    """
    counts = []
    for name in tables:
        raw = read_table(spark, root, name)
        path = os.path.join(out_dir, name)
        typed_table(name, raw).write.mode("errorifexists").partitionBy("tenant_id").parquet(path)
        counts.append((name, raw.count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_written bigint")


def read_snapshot_table(spark: SparkSession, snapshot_dir: str, name: str, tenants=None) -> DataFrame:
    """One table of a typed snapshot; ``tenants`` limits the read to those tenant folders
    (partition pruning: other tenants' files are never opened)."""
    df = spark.read.parquet(os.path.join(snapshot_dir, name))
    if tenants is not None:
        df = df.filter(F.col("tenant_id").isin([int(t) for t in tenants]))
    return df

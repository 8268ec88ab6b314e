"""Shards of a corpus that all show its mixture of sources.

Rows of each source are shuffled by a seeded hash and ranked. A rank divided by the size of
its source is a fraction, and sorting all rows by it interleaves the sources in proportion.
Cut into runs of equal length, this order gives shards that match the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import spread_rank
from ..sources.tables import table_path

PARTS = 64


def interleaved_shards(docs: DataFrame, shards: int, source_col: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with shard, from 0, and slot, the place in it, gapless from 0.

    Every row gets a place; row counts of shards differ by one at most, and so does what a
    source puts into two shards beyond its share. Rows without a source are a source of
    their own. Rows that repeat are placed one by one. Which shard a row gets depends on
    its values and the seed, not on the order of rows. Columns named shard and slot are
    replaced. All columns travel through two shuffles, so leave out texts where digests do.
    """
    kept = [x for x in docs.columns if x not in ("shard", "slot")]
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))  # never null, as ranks need it
    rows = docs.select(F.struct(*kept).alias("row"), source.alias("source"),
                       F.xxhash64(F.lit(seed), *kept).alias("draw"))
    ranked = spread_rank(rows, ["source"], [F.col("draw")], "nth")
    sizes = ranked.groupBy("source").agg(F.count("*").alias("of"))
    # Large sources meet their size in many parts.
    ranked = ranked.withColumn("part", F.pmod("draw", F.lit(PARTS)).cast("int")).join(
        sizes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), ["source", "part"])
    fraction = ((F.col("nth") - 0.5) / F.col("of")).alias("fraction")
    placed = spread_rank(ranked.select("row", "draw", fraction, F.lit(0).alias("all")), ["all"], [F.col("fraction"), F.col("draw")], "place")
    total = placed.count()
    shard = F.expr(f"(place - 1) * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - 1 - first).alias("slot"))


def write_shards(docs: DataFrame, shards: int, path: str, source_col: str = "source", seed: int = 0) -> None:
    """The rows as Parquet files in one folder for each shard, in the order of their slots."""
    (interleaved_shards(docs, shards, source_col, seed).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with its size in bytes and a checksum of its text."""
    docs = spark.read.parquet(table_path(root, "documents"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    text = F.crc32(F.coalesce("text", F.lit("")))
    placed = interleaved_shards(docs.select("doc_id", "source", size.alias("size"), text.alias("text_crc32")), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")

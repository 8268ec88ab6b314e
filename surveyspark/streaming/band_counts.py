"""Streaming band counts per campaign and UTC day, exact under late and repeated answers.

A row counts when its score is digits 0-10 and it has the lowest response_id of its
(tenant, campaign, contact) key. Each micro-batch records the counted row of every
key it changes (a folder of keys) and the count changes it causes (+1 for the new
row's day and band, -1 for a row it displaces), each in a folder of its own; current
counts are the sum of all changes. A replayed micro-batch ignores and overwrites its
own folders, so restarts never double count. No row is dropped for lateness.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from ..functions.parsing import clean_score
from ..functions.scoring import DETRACTOR, PASSIVE, PROMOTER, band
from ..operators.common import ANSWER_KEY
from ..sources.tables import path_kind

COUNTED_SCHEMA = StructType([StructField("tenant_id", LongType()), StructField("campaign_id", LongType()),
                             StructField("contact_id", LongType()), StructField("response_id", LongType()),
                             StructField("day", DateType()), StructField("band", StringType()),
                             StructField("batch_id", LongType())])
DELTA_SCHEMA = StructType([StructField("tenant_id", LongType()), StructField("campaign_id", LongType()),
                           StructField("day", DateType()), StructField("band", StringType()),
                           StructField("delta", LongType()), StructField("batch_id", LongType())])


def _read(spark: SparkSession, path: str, schema: StructType, exclude_batch: int | None = None) -> DataFrame:
    if path_kind(spark, path) is None:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df if exclude_batch is None else df.filter(F.col("batch_id") != exclude_batch)


def batch_changes(batch: DataFrame, counted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New counted rows and count changes caused by one micro-batch."""
    scored = batch.withColumn("score", clean_score("score")).filter(F.col("score").isNotNull())
    best = (scored.groupBy(*ANSWER_KEY)
            .agg(F.min(F.struct("response_id", F.to_date("created_at").alias("day"),
                                band("score").alias("band"))).alias("b")))
    current = (counted.join(best.select(*ANSWER_KEY), ANSWER_KEY, "left_semi").groupBy(*ANSWER_KEY)
               .agg(F.min(F.struct("response_id", "day", "band")).alias("s")))
    joined = best.join(current, ANSWER_KEY, "left").filter(
        F.col("s").isNull() | (F.col("b.response_id") < F.col("s.response_id")))
    new_rows = joined.select(*ANSWER_KEY, "b.response_id", "b.day", "b.band")
    plus = joined.select("tenant_id", "campaign_id", "b.day", "b.band", F.lit(1).cast("long").alias("delta"))
    minus = joined.filter(F.col("s").isNotNull()).select("tenant_id", "campaign_id", "s.day", "s.band",
                                                         F.lit(-1).cast("long").alias("delta"))
    deltas = plus.unionByName(minus).groupBy("tenant_id", "campaign_id", "day", "band") \
        .agg(F.sum("delta").alias("delta"))
    return new_rows, deltas


def changes_by_keyed_state(stream: DataFrame) -> DataFrame:
    """Count changes computed through Spark's keyed state (see ``keyed_state``)."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    from .keyed_state import count_lowest, ship_with_plan
    ship_with_plan()
    scored = stream.withColumn("score", clean_score("score")).filter(F.col("score").isNotNull())
    rows = scored.select(*ANSWER_KEY, "response_id", F.to_date("created_at").alias("day"),
                         band("score").alias("band"))
    return rows.groupBy(*ANSWER_KEY).applyInPandasWithState(
        count_lowest, "tenant_id long, campaign_id long, day date, band string, delta long",
        "response_id long, day date, band string", "append", GroupStateTimeout.NoTimeout)


def run_band_counts_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                           processing_time: str | None = None, state: str = "store"):
    """Start the stream; every micro-batch writes its count changes (and, with the default
    ``state="store"``, its counted rows, which serve as the state). ``state="keyed"``
    keeps the counted row per key in Spark's state store instead."""
    counted_dir, deltas_dir = os.path.join(out_dir, "counted"), os.path.join(out_dir, "deltas")
    if state not in ("store", "keyed"):
        raise ValueError(f"unknown state {state!r}")

    def write_keyed_batch(batch: DataFrame, batch_id: int) -> None:
        merged = batch.groupBy("tenant_id", "campaign_id", "day", "band").agg(F.sum("delta").alias("delta"))
        merged.write.mode("overwrite").parquet(os.path.join(deltas_dir, f"batch_id={batch_id}"))

    if state == "keyed":
        writer = changes_by_keyed_state(stream).writeStream.foreachBatch(write_keyed_batch) \
            .option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 minute")
        return writer.start()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = _read(spark, counted_dir, COUNTED_SCHEMA, exclude_batch=batch_id)
        new_rows, deltas = batch_changes(batch, counted)
        new_rows.write.mode("overwrite").parquet(os.path.join(counted_dir, f"batch_id={batch_id}"))
        deltas.write.mode("overwrite").parquet(os.path.join(deltas_dir, f"batch_id={batch_id}"))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts per (tenant, campaign, day) with at least one counted row."""
    deltas = _read(spark, os.path.join(out_dir, "deltas"), DELTA_SCHEMA)
    counts = deltas.groupBy("tenant_id", "campaign_id", "day").agg(
        F.sum(F.when(F.col("band") == PROMOTER, F.col("delta")).otherwise(0)).cast("long").alias("promoters"),
        F.sum(F.when(F.col("band") == PASSIVE, F.col("delta")).otherwise(0)).cast("long").alias("passives"),
        F.sum(F.when(F.col("band") == DETRACTOR, F.col("delta")).otherwise(0)).cast("long").alias("detractors"))
    return (counts.withColumn("responses", F.col("promoters") + F.col("passives") + F.col("detractors"))
            .filter(F.col("responses") > 0))

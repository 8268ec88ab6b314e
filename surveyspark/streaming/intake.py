"""Streaming response intake: validate posted answers and keep each contact's first answer.

The response store is the stream's state. Every micro-batch compares its valid rows
with the answers already stored and appends the first new answer per (tenant,
campaign, contact) in a folder of its own. A micro-batch that is replayed after a
failure gets the same id, ignores its own folder when reading the store and
overwrites it, so stops and restarts neither lose nor repeat answers. No watermark
is used: a watermark would forget keys and admit late repeats.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scoring import band
from ..operators.common import ANSWER_KEY
from ..operators.intake import STORE_COLUMNS, with_intake_checks
from ..sources.schemas import RAW_SCHEMAS
from ..sources.tables import path_kind


def posted_responses_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                            file_glob: str | None = None) -> DataFrame:
    """Posted responses read as a stream of the Parquet files in ``folder`` (those matching
    ``file_glob`` when given), oldest file first."""
    reader = spark.readStream.schema(RAW_SCHEMAS["responses"]).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder)


def responses_table_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The responses table at ``path``, one Parquet file or a folder of them, as a stream."""
    kind = path_kind(spark, path)
    if kind is None:
        raise FileNotFoundError(f"no responses table at {path}")
    if kind == "folder":
        return posted_responses_stream(spark, path, files_per_trigger)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return posted_responses_stream(spark, folder, files_per_trigger, file_glob=name)


def stored_keys(spark: SparkSession, store_dir: str, exclude_batch: int) -> DataFrame:
    """(tenant, campaign, contact, stored response_id) of answers stored by other batches."""
    from ..plans.intake import read_store
    return read_store(spark, store_dir, exclude_batch=exclude_batch).select(
        *ANSWER_KEY, F.col("response_id").alias("stored_id"))


def label_batch(batch: DataFrame, campaigns: DataFrame, stored: DataFrame) -> DataFrame:
    """Label one micro-batch: 'kept' for the valid row with the lowest response_id of a key
    not stored yet, 'duplicate' for a replay of a stored row, 'repeat' for other valid rows
    of known keys, 'invalid' otherwise."""
    rows = with_intake_checks(batch.dropDuplicates(["tenant_id", "response_id"]), campaigns)
    known = stored.groupBy(*ANSWER_KEY).agg(F.min("stored_id").alias("stored_id"))
    firsts = rows.filter("valid").groupBy(*ANSWER_KEY).agg(F.min("response_id").alias("first_id"))
    labelled = rows.join(firsts, ANSWER_KEY, "left").join(known, ANSWER_KEY, "left")
    status = (F.when(~F.col("valid"), F.lit("invalid"))
              .when(F.col("stored_id").isNull() & (F.col("response_id") == F.col("first_id")), F.lit("kept"))
              .when(F.col("response_id") == F.col("stored_id"), F.lit("duplicate"))
              .otherwise(F.lit("repeat")))
    return labelled.withColumn("status", status).drop("first_id", "stored_id")


_LABELLED_COLUMNS = ["tenant_id", "campaign_id", "contact_id", "response_id", "user_id", "score", "reason_ids",
                     "location", "created_at", "valid"]
_LABELLED_SCHEMA = ("tenant_id long, campaign_id long, contact_id long, response_id long, user_id long, "
                    "score int, reason_ids string, location string, created_at timestamp, valid boolean, "
                    "status string")


def labelled_by_keyed_state(stream: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every posted row labelled through Spark's keyed state (see ``keyed_state``)."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    from .keyed_state import keep_first_arrival, ship_with_plan
    ship_with_plan()
    checked = with_intake_checks(stream, campaigns).select(*_LABELLED_COLUMNS)
    return checked.groupBy(*ANSWER_KEY).applyInPandasWithState(
        keep_first_arrival, _LABELLED_SCHEMA, "kept_response_id long", "append", GroupStateTimeout.NoTimeout)


def run_intake_stream(stream: DataFrame, campaigns: DataFrame, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True, processing_time: str | None = None, state: str = "store"):
    """Start the intake stream: kept answers go to ``out_dir/store``, every other row with
    its status to ``out_dir/quarantine``, one folder per micro-batch.

    ``state`` chooses where the kept answers are remembered: ``"store"`` compares each
    micro-batch with the store itself (no Python, cost grows with the store);
    ``"keyed"`` keeps them in Spark's state store (cost grows with the batch).
    """
    store_dir, quarantine_dir = os.path.join(out_dir, "store"), os.path.join(out_dir, "quarantine")
    if state not in ("store", "keyed"):
        raise ValueError(f"unknown state {state!r}")
    source = labelled_by_keyed_state(stream, campaigns) if state == "keyed" else stream

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state == "keyed":
            labelled = batch.persist()
        else:
            labelled = label_batch(batch, campaigns, stored_keys(spark, store_dir, batch_id)).persist()
        kept = labelled.filter(F.col("status") == "kept").withColumn("band", band("score")).select(*STORE_COLUMNS)
        kept.write.mode("overwrite").parquet(os.path.join(store_dir, f"batch_id={batch_id}"))
        (labelled.filter(F.col("status") != "kept").select(*ANSWER_KEY, "response_id", "status")
         .write.mode("overwrite").parquet(os.path.join(quarantine_dir, f"batch_id={batch_id}")))
        labelled.unpersist()

    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()

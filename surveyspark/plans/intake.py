"""Response intake jobs: batch loads and streams into an append-only response store."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ..operators.intake import STORE_COLUMNS, intake_batch
from ..session import fresh_dir, use_utc
from ..sources.tables import path_kind, read_table, table_path
from .sqlparts import band_sql

# Schema of the response store: the kept rows plus the batch that wrote them.
STORE_SCHEMA = StructType([
    StructField("tenant_id", LongType()), StructField("response_id", LongType()),
    StructField("campaign_id", LongType()), StructField("contact_id", LongType()),
    StructField("user_id", LongType()), StructField("score", IntegerType()), StructField("band", StringType()),
    StructField("reason_ids", StringType()), StructField("location", StringType()),
    StructField("created_at", TimestampType()), StructField("batch_id", LongType())])


def read_store(spark: SparkSession, store_dir: str, exclude_batch: int | None = None) -> DataFrame:
    """The kept responses in ``store_dir`` (empty when none), optionally without one batch."""
    if path_kind(spark, store_dir) is None:
        return spark.createDataFrame([], STORE_SCHEMA)
    df = spark.read.schema(STORE_SCHEMA).parquet(store_dir)
    if exclude_batch is not None:
        df = df.filter(F.col("batch_id") != exclude_batch)
    return df


def load_batch(submissions: DataFrame, campaigns: DataFrame, store_dir: str, quarantine_dir: str,
               batch_id: int, status_dir: str | None = None) -> DataFrame:
    """Validate one batch of posted responses against the store and append its new first answers.

    The statuses are written once (to ``status_dir``, by default beside the store) and
    read back, which cuts the lineage; the store and quarantine folders of the batch
    are then filled from them. The batch writes only its own folders
    (``batch_id=<id>``), replacing them when retried, and never reads its own store
    folder back as existing data, so a retry is idempotent. Returns the status of
    every distinct posted row.
    """
    spark = submissions.sparkSession
    stored = read_store(spark, store_dir, exclude_batch=batch_id)
    status_path = os.path.join(status_dir or os.path.join(os.path.dirname(store_dir), "status"),
                               f"batch_id={batch_id}")
    intake_batch(submissions, campaigns, stored).write.mode("overwrite").parquet(status_path)
    status = spark.read.parquet(status_path)
    (status.filter("new").select(*STORE_COLUMNS).write.mode("overwrite")
     .parquet(os.path.join(store_dir, f"batch_id={batch_id}")))
    (status.filter("status <> 'accepted'").select(*STORE_COLUMNS[:4], "status").write.mode("overwrite")
     .parquet(os.path.join(quarantine_dir, f"batch_id={batch_id}")))
    return status


def response_intake_batch(spark: SparkSession, root: str, work_dir: str | None = None,
                          batch_id: int | None = None) -> DataFrame:
    """Load all posted responses into a response store under ``work_dir``; statuses per row."""
    use_utc(spark)
    responses, campaigns = read_table(spark, root, "responses"), read_table(spark, root, "campaigns")
    work_dir = work_dir or fresh_dir(spark, "response-intake")
    batch_id = batch_id if batch_id is not None else uuid.uuid4().int % (1 << 62)
    status = load_batch(responses, campaigns, os.path.join(work_dir, "store"),
                        os.path.join(work_dir, "quarantine"), batch_id)
    return status.select("tenant_id", "response_id", "status", "score", "band")


RESPONSE_INTAKE_BATCH_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM responses),
checked AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(trim(r.score), '[0-9]+') AND TRY_CAST(trim(r.score) AS INTEGER) BETWEEN 0 AND 10
         THEN CAST(trim(r.score) AS INTEGER) END AS s,
    coalesce(len(list_filter(list_transform(string_split(r.reason_ids, ','), lambda x: trim(x)), lambda x: x <> '')) > 0
      AND list_bool_and(list_transform(list_filter(list_transform(string_split(r.reason_ids, ','), lambda x: trim(x)),
                                                   lambda x: x <> ''),
                                       lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)),
             false) AS reasons_ok,
    EXISTS (SELECT 1 FROM campaigns c WHERE c.tenant_id = r.tenant_id AND c.campaign_id = r.campaign_id
            AND c.is_active) AS live
  FROM rows r),
v AS (SELECT *, s IS NOT NULL AND reasons_ok AND live AS valid FROM checked),
ranked AS (
  SELECT *, CASE WHEN valid THEN row_number() OVER (PARTITION BY tenant_id, campaign_id, contact_id, valid
                                                    ORDER BY created_at, response_id) END AS rn
  FROM v)
SELECT tenant_id, response_id,
       CASE WHEN NOT valid THEN 'invalid' WHEN rn = 1 THEN 'accepted' ELSE 'repeat' END AS status,
       CASE WHEN valid THEN s END AS score,
       CASE WHEN valid AND rn = 1 THEN {band_sql('s')} END AS band
FROM ranked"""


def response_intake_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                           files_per_trigger: int | None = None, state: str = "store") -> DataFrame:
    """Stream the posted responses into a response store and return the drained store.

    ``state`` is "store" (the store is the state) or "keyed" (Spark's keyed state)."""
    from ..streaming.intake import responses_table_stream, run_intake_stream
    use_utc(spark)
    work_dir = work_dir or fresh_dir(spark, "response-intake-stream")
    stream = responses_table_stream(spark, table_path(root, "responses"), files_per_trigger)
    query = run_intake_stream(stream, read_table(spark, root, "campaigns"), work_dir,
                              os.path.join(work_dir, "checkpoint"), state=state)
    query.awaitTermination()
    return read_store(spark, os.path.join(work_dir, "store")).select(
        "tenant_id", "response_id", "campaign_id", "contact_id", "score", "band", "created_at")


RESPONSE_INTAKE_STREAM_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM responses),
v AS (
  SELECT r.*, CAST(trim(r.score) AS INTEGER) AS s FROM rows r
  WHERE regexp_full_match(trim(r.score), '[0-9]+') AND TRY_CAST(trim(r.score) AS INTEGER) BETWEEN 0 AND 10
    AND len(list_filter(list_transform(string_split(r.reason_ids, ','), lambda x: trim(x)), lambda x: x <> '')) > 0
    AND list_bool_and(list_transform(list_filter(list_transform(string_split(r.reason_ids, ','), lambda x: trim(x)),
                                                 lambda x: x <> ''),
                                     lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
    AND EXISTS (SELECT 1 FROM campaigns c WHERE c.tenant_id = r.tenant_id AND c.campaign_id = r.campaign_id
                AND c.is_active))
SELECT tenant_id, response_id, campaign_id, contact_id, s AS score, {band_sql('s')} AS band,
       timezone('UTC', created_at) AS created_at
FROM v
QUALIFY row_number() OVER (PARTITION BY tenant_id, campaign_id, contact_id ORDER BY response_id) = 1"""


def band_counts_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                       files_per_trigger: int | None = None, state: str = "store") -> DataFrame:
    """Stream the posted responses into per-day band counts and return the drained counts.

    ``state`` is "store" (counted rows kept as files) or "keyed" (Spark's keyed state)."""
    from ..streaming.band_counts import current_counts, run_band_counts_stream
    from ..streaming.intake import responses_table_stream
    use_utc(spark)
    work_dir = work_dir or fresh_dir(spark, "band-counts-stream")
    stream = responses_table_stream(spark, table_path(root, "responses"), files_per_trigger)
    run_band_counts_stream(stream, work_dir, os.path.join(work_dir, "checkpoint"), state=state).awaitTermination()
    return current_counts(spark, work_dir)


BAND_COUNTS_STREAM_SQL = """
WITH v AS (
  SELECT DISTINCT tenant_id, campaign_id, contact_id, response_id, created_at,
         CAST(trim(score) AS INTEGER) AS s
  FROM responses
  WHERE regexp_full_match(trim(score), '[0-9]+') AND TRY_CAST(trim(score) AS INTEGER) BETWEEN 0 AND 10),
firsts AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY tenant_id, campaign_id, contact_id
                                                      ORDER BY response_id) = 1)
SELECT tenant_id, campaign_id, CAST(timezone('UTC', created_at) AS DATE) AS day,
       count(*) FILTER (WHERE s >= 9) AS promoters, count(*) FILTER (WHERE s BETWEEN 7 AND 8) AS passives,
       count(*) FILTER (WHERE s <= 6) AS detractors, count(*) AS responses
FROM firsts GROUP BY ALL"""

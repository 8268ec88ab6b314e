"""Physical plans: built-in expressions only, no unbounded products, filters at the scan."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveyspark.operators.privacy import column_decrypt, column_encrypt
from surveyspark.operators.sends import outbox_build
from surveyspark.plans import audiences, contacts, content, listing, loyalty, sending
from surveyspark.sources.tables import read_table

from .rows import table

# Jobs whose plans are checked (the ones without side effects).
JOBS = [
    loyalty.campaign_nps_dashboard, loyalty.nps_summary, loyalty.band_counts, loyalty.score_histogram,
    loyalty.distinct_recipients, loyalty.first_response, loyalty.period_compare, loyalty.tenant_nps_overview,
    loyalty.reason_frequency_by_band, loyalty.approx_distinct_recipients, loyalty.approx_latency_median,
    listing.response_detail, listing.report_enrich, listing.response_reason_labels,
    contacts.contact_conflicts, contacts.contacts_csv_read, audiences.segment_members, audiences.segment_nps,
    audiences.recipient_search, content.followup_options, content.option_catalog, sending.nonresponders,
    sending.campaign_recipients,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian_product(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _shuffles(df) -> list[tuple[str, str]]:
    """Each shuffle by keys of the plan: its own line and all lines below it."""
    lines = _plan(df).splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*")) for line in lines]
    found = []
    for k, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            end = next((j for j in range(k + 1, len(lines)) if depth[j] <= depth[k]), len(lines))
            found.append((line, "\n".join(lines[k + 1:end])))
    return found


@pytest.fixture()
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job", [
    listing.response_detail, listing.masked_response_detail, listing.report_enrich, listing.response_reason_labels],
                         ids=lambda j: j.__name__)
def test_responses_are_never_shuffled_by_tenant_alone(spark, data_dir, no_broadcasts, job):
    shuffles = _shuffles(job(spark, os.path.join(data_dir, "sf0.001")))
    assert any("responses.parquet" in below for _, below in shuffles)
    for line, below in shuffles:
        if re.search(r"hashpartitioning\(tenant_id#\d+L?, \d+\)", line):
            assert "responses.parquet" not in below


def test_contacts_are_never_shuffled_by_tenant_alone(spark, data_dir, no_broadcasts):
    contacts = read_table(spark, os.path.join(data_dir, "sf0.001"), "contacts")
    keys = spark.createDataFrame([(1, b"0" * 16)], "tenant_id long, key binary")
    for result in (column_encrypt(contacts, keys), column_decrypt(contacts.withColumn("email", F.col("email").cast("binary")), keys, ["email"])):
        shuffles = _shuffles(result)
        assert any("contacts.parquet" in below for _, below in shuffles)
        assert not [line for line, below in shuffles if "contacts.parquet" in below and re.search(r"hashpartitioning\(tenant_id#\d+L?, \d+\)", line)]


def test_recipients_meet_contacts_without_message_texts(spark, data_dir, no_broadcasts):
    sends, contacts_, users = (spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{x}.parquet"))
                               for x in ("sends", "contacts", "users"))
    by_contact = [below for line, below in _shuffles(outbox_build(sends, contacts_, users))
                  if re.search(r"hashpartitioning\(tenant_id#\d+L?, contact_id#", line)]
    assert by_contact and all("message" not in below for below in by_contact)


@pytest.fixture()
def listing_tables(spark, scratch):
    for name in ("responses", "campaigns", "sends", "contacts", "questions", "answer_options"):
        table(spark, name, []).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("job", [listing.response_detail, listing.masked_response_detail], ids=lambda j: j.__name__)
def test_answers_meet_sends_and_contacts_in_one_shuffle(spark, listing_tables, no_broadcasts, job):
    shuffles = _shuffles(job(spark, listing_tables))
    for other in ("sends.parquet", "contacts.parquet"):
        # Joined with it, they are shuffled only once more, to meet the texts of their campaign.
        assert len([line for line, below in shuffles if "responses.parquet" in below and other in below]) == 1


def test_summary_pushes_date_filter_and_prunes_columns(spark, data_dir):
    df = loyalty.nps_summary(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    # The sends scan reads only the columns the summary needs, never the message bodies.
    sends_scans = [line for line in plan.splitlines() if "sends.parquet" in line]
    assert sends_scans and all("message" not in line for line in sends_scans)


def test_first_answer_selection_combines_map_side(spark, data_dir):
    df = loyalty.band_counts(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "partial_min(struct(created_at" in plan


def test_spread_rank_splits_a_dominant_group_over_tasks(spark):
    from pyspark.sql import functions as F

    from surveyspark.operators.ranking import spread_rank
    # One tenant holds nine tenths of the rows.
    rows = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 == 0, F.lit(2)).otherwise(F.lit(1)).cast("long").alias("tenant_id"),
        (F.col("id") * 7919 % 20000).alias("k"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    # Small test data would otherwise be coalesced into one partition by adaptive execution.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tagged = (rows.repartitionByRange(F.col("tenant_id"), F.col("k"))
                  .select("tenant_id", F.spark_partition_id().alias("p")))
        parts = tagged.filter("tenant_id = 1").select("p").distinct().count()
        ranked = spread_rank(rows, ["tenant_id"], [F.col("k").asc()])
        got = ranked.groupBy("tenant_id").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi"),
                                              F.count_distinct("rank").alias("n"), F.count("*").alias("c"))
        check = {r.tenant_id: (r.lo, r.hi, r.n, r.c) for r in got.collect()}
        ordered = ranked.filter("tenant_id = 1").select(
            (F.col("rank") == F.row_number().over(Window.partitionBy("tenant_id").orderBy("k"))).alias("ok"))
        assert ordered.filter(~F.col("ok")).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert parts > 1
    assert check[1] == (1, 18000, 18000, 18000) and check[2] == (1, 2000, 2000, 2000)


def test_send_match_reuses_the_aggregates_partitioning(spark, data_dir):
    # Without broadcasts, the join of first answers and first sends needs no shuffle of
    # its own: both aggregates are already hash-partitioned on the answer key.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = listing.response_send_match(spark, os.path.join(data_dir, "sf0.001"))
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 2

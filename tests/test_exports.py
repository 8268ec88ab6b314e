"""How exports lie in their folders, and how long lists and large tables spread over tasks."""

from __future__ import annotations

import csv
import glob
import gzip

from pyspark.sql import functions as F

from surveyspark.operators.audit import REFERENCES, references
from surveyspark.operators.segments import audience_resolve
from surveyspark.operators.sends import send_recipients
from surveyspark.sources.snapshot import typed_table

from .rows import response, table, ts


def _tables(spark, root, n):
    made = {
        "responses": [response(i, str(i * 7 % 11), contact_id=i, tenant_id=1 + i % 10 // 9) for i in range(1, n + 1)],
        "campaigns": [dict(campaign_id=1, tenant_id=t, user_id=1, campaign_name="Spring", is_active=True) for t in (1, 2)],
        "users": [dict(user_id=1, tenant_id=t, first_name="Asha", last_name="Rao") for t in (1, 2)],
        "questions": [dict(question_id=q, tenant_id=1, text=f"Question {q}") for q in (1, 2, 3, 4)],
        "contacts": [dict(contact_id=5, tenant_id=1, name="Ben", email="ben@example.com", is_active=True, created_at=ts("2024-01-01"))],
    }
    for name, rows in made.items():
        table(spark, name, rows).write.parquet(f"{root}/{name}.parquet")


def test_long_id_lists_of_one_file_spread_over_tasks(spark, scratch):
    sends = [dict(send_id=i, tenant_id=1, campaign_id=1, user_id=1, recipient_ids="1,2,3") for i in range(40)]
    table(spark, "sends", sends).coalesce(1).write.parquet(f"{scratch}/sends")
    stored = spark.read.parquet(f"{scratch}/sends")
    tasks = lambda df: df.select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks(stored) == 1 and tasks(send_recipients(stored)) > 1
    others = {name: table(spark, name, []) for name in REFERENCES if name != "sends"}
    assert tasks(references({**others, "sends": stored}).filter("relation = 'sends.recipient_ids'")) > 1


def test_members_spread_over_tasks_before_they_multiply(spark):
    members = spark.range(1000).selectExpr("1L tenant_id", "1L segment_id", "id contact_id").coalesce(1)
    chosen = spark.range(20).selectExpr("1L tenant_id", "id campaign_id", "1L segment_id")
    direct = spark.createDataFrame([(1, 3, 5), (1, 3, 5000)], "tenant_id long, campaign_id long, contact_id long")
    found = audience_resolve(direct, chosen, members)
    assert found.count() == 20_001 and found.filter("not via_segment").count() == 1
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RepartitionByExpression", 1)
    assert "explode(campaigns" in above and "explode(" not in below, plan


def test_copies_of_responses_are_dropped_with_one_sort(spark):
    rows = table(spark, "responses", [response(1, "9"), response(1, "9"), response(2, "x")])
    typed = typed_table("responses", rows)
    assert sorted((r.response_id, r.score) for r in typed.collect()) == [(1, 9), (2, None)]
    assert "SortAggregate" not in typed._jdf.queryExecution().executedPlan().toString()

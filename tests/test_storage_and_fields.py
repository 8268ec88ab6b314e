"""Table layouts, stores named by URIs, long CSV fields, and rules at line breaks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from surveyspark.functions.rules import TEN_DIGITS
from surveyspark.operators import billing, geo, maintenance, metrics
from surveyspark.plans import intake
from surveyspark.sources.uploads import split_fields


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_streams_and_batches_agree_for_any_layout_and_path(spark, data_dir, scratch, scheme):
    source = f"{data_dir}/sf0.001"
    for name in ("responses", "campaigns"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    out = f"{scheme}{scratch}"
    accepted = intake.response_intake_batch(spark, source).filter("status = 'accepted'").count()
    parts = intake.response_intake_stream(spark, f"{scheme}{scratch}", f"{out}/stream")
    assert parts.count() == intake.response_intake_stream(spark, f"{scheme}{source}").count() == accepted > 0
    again = intake.response_intake_stream(spark, f"{scheme}{scratch}", f"{out}/stream")  # nothing new has come
    assert again.count() == accepted
    totals = {intake.band_counts_stream(spark, root).agg(F.sum("responses")).first()[0] for root in (source, f"{scheme}{scratch}")}
    assert len(totals) == 1 and None not in totals
    for batch in (1, 2):
        intake.response_intake_batch(spark, source, f"{out}/batch", batch)
    assert intake.read_store(spark, f"{out}/batch/store").count() == accepted


def test_missing_responses_raise(spark, scratch):
    with pytest.raises(FileNotFoundError):
        intake.band_counts_stream(spark, scratch)


@pytest.mark.parametrize("line, fields", [
    ('a,"' + "x," * 50_000 + '",c', ["a", "x," * 50_000, "c"]), ('a,"' + 'x""' * 50_000 + '",c', ["a", 'x"' * 50_000, "c"]),
    ('a,"' + "x" * 100_000 + ",c", ["a", '"' + "x" * 100_000, "c"]), ('"a ""b""",,\r', ['a "b"', "", ""]), ('"ab""cd,ef', ["ab", "ef"])])
def test_fields_of_any_length(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0] == fields


def test_a_final_line_break_breaks_the_rule(spark):
    rows = spark.createDataFrame([("1234567890",), ("1234567890\n",)], "p string").select(F.col("p").rlike(TEN_DIGITS)).collect()
    assert [r[0] for r in rows] == [True, False]


def test_first_activation_creates_a_privilege(spark):
    day = dt.datetime(2024, 1, 1)
    privileges = spark.createDataFrame([(1, 1, 2, 1, day, day, [7])], "tenant_id long, privilege_id long, plan_id long, plan_multiplier int, "
                                       "subscribed_at timestamp, expires_at timestamp, access_ids array<long>")
    activations = spark.createDataFrame([(1, 2, day)], "tenant_id long, privilege_id long, activated_at timestamp")
    payments = spark.createDataFrame([(1, 3, 2, 1, "COMPLETED", "COMPLETED", day), (1, 2, 2, 1, "COMPLETED", "COMPLETED", day + dt.timedelta(5))],
                                     "tenant_id long, privilege_id long, plan_id long, plan_multiplier int, capture_status string, order_status string, paid_at timestamp")
    plans = spark.createDataFrame([(1, 14), (2, 30)], "plan_id long, duration_days int")
    found = {r.privilege_id: (r.plan_id, r.expires_at, r.access_ids) for r in billing.subscription_apply(privileges, activations, payments, plans).collect()}
    assert found == {1: (2, day, [7]), 2: (2, day + dt.timedelta(35), list(range(1, 10)))}


def test_forwarded_lists_are_located_by_their_first_address(spark):
    ranges = spark.createDataFrame([(16777216, 16777471, "India")], "ip_from long, ip_to long, country string")
    rows = spark.createDataFrame([("1.0.0.9, 10.0.0.1",), ("10.0.0.1, 1.0.0.9",), (None,)], "ip string")
    assert [r.country for r in geo.geolocate(rows, "ip", ranges).orderBy(F.desc_nulls_last("ip")).collect()] == ["Local", "India", "Local"]


def test_deleted_tags_are_gone(spark):
    tags = spark.createDataFrame([(1, 1, "A"), (1, 2, "B"), (2, 1, "C")], "tenant_id long, tag_id long, tag_name string")
    left = maintenance.hard_delete(tags, tags.filter("tag_name = 'A'").select("tenant_id", "tag_id"), ["tenant_id", "tag_id"])
    assert sorted(r.tag_name for r in left.collect()) == ["B", "C"]


def test_small_campaigns_have_exact_estimates_and_empty_ones_zero(spark):
    day = dt.datetime(2024, 1, 1)
    sends = spark.createDataFrame([(1, k, k, ", ".join(str(1000 * k + x) for x in range(k % 40)), day) for k in range(2000)],
                                  "tenant_id long, campaign_id long, send_id long, recipient_ids string, created_at timestamp")
    assert {r.campaign_id: r.recipients_estimate for r in metrics.approx_distinct_recipients(sends).collect()} == {k: k % 40 for k in range(2000)}

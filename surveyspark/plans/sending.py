"""Sending jobs: recipients, reminders, invitations, send requests, outbox and survey pages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import campaigns as camp_ops
from ..operators import sends as ops
from ..session import use_utc
from ..sources.tables import read_table
from .sqlparts import SEND_RECIPIENTS_CTE, SENT_CAMPAIGNS_CTE


def _t(spark: SparkSession, root: str, *names: str):
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def campaign_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active contacts reached by any send of each campaign."""
    sends, contacts = _t(spark, root, "sends", "contacts")
    return ops.campaign_recipients(sends, contacts)


CAMPAIGN_RECIPIENTS_SQL = f"""
WITH {SEND_RECIPIENTS_CTE}
SELECT DISTINCT r.tenant_id, r.campaign_id, r.contact_id, c.name, c.email
FROM send_recipients r
JOIN (SELECT DISTINCT tenant_id, contact_id, name, email FROM contacts WHERE is_active) c
  USING (tenant_id, contact_id)"""


def nonresponders(spark: SparkSession, root: str) -> DataFrame:
    """Active invited contacts of sent campaigns who have not answered yet."""
    campaigns, users, sends, contacts, responses = _t(spark, root, "campaigns", "users", "sends", "contacts",
                                                      "responses")
    sent = camp_ops.sent_campaigns(campaigns, users)
    return ops.nonresponders(sent, sends, contacts, responses)


NONRESPONDERS_SQL = f"""
WITH {SENT_CAMPAIGNS_CTE}, {SEND_RECIPIENTS_CTE}
SELECT DISTINCT r.tenant_id, r.campaign_id, r.contact_id, c.email
FROM send_recipients r
JOIN sent USING (tenant_id, campaign_id)
JOIN (SELECT DISTINCT tenant_id, contact_id, email FROM contacts WHERE is_active) c USING (tenant_id, contact_id)
WHERE NOT EXISTS (
  SELECT 1 FROM responses x
  WHERE x.tenant_id = r.tenant_id AND x.campaign_id = r.campaign_id AND x.contact_id = r.contact_id
    AND regexp_full_match(trim(x.score), '[0-9]+') AND TRY_CAST(trim(x.score) AS INTEGER) BETWEEN 0 AND 10)"""


def send_requests(requests: DataFrame, contacts: DataFrame, campaigns: DataFrame, users: DataFrame,
                  out_dir: str) -> DataFrame:
    """Carry out a batch of send requests without delivering anything.

    ``requests`` rows are (tenant_id, send_id, campaign_id, user_id, subject,
    recipient_ids, message). Writes under ``out_dir``: the send log (recipient list
    taken before the active filter), the outbox (one message per active recipient)
    and the next campaigns table with ``is_sent`` set for every requested campaign.
    Returns the outbox as written.
    """
    spark = requests.sparkSession
    ops.send_log_build(requests).write.mode("errorifexists").partitionBy("tenant_id") \
        .parquet(os.path.join(out_dir, "send_log"))
    outbox_path = os.path.join(out_dir, "outbox")
    ops.outbox_build(requests, contacts, users).write.mode("errorifexists").partitionBy("tenant_id") \
        .parquet(outbox_path)
    camp_ops.campaign_mark_sent(campaigns, requests).drop("changed").write.mode("errorifexists") \
        .partitionBy("tenant_id").parquet(os.path.join(out_dir, "campaigns"))
    return spark.read.parquet(outbox_path)


def invitation_status(invites: DataFrame, campaigns: DataFrame, responses: DataFrame) -> DataFrame:
    """Link status of each (tenant, campaign, contact) invitation: invalid, answered or open."""
    return ops.invitation_status(invites, campaigns, responses)


def survey_context(invites: DataFrame, contacts: DataFrame, campaigns: DataFrame, questions: DataFrame,
                   users: DataFrame) -> DataFrame:
    """What each invitation's survey page shows."""
    return camp_ops.survey_context(invites, contacts, campaigns, questions, users)

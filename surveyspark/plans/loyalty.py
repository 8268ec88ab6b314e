"""Loyalty jobs: dashboards, NPS summaries, band counts, trends and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import metrics
from ..operators.campaigns import latest_campaign as latest_campaign_op
from ..operators.campaigns import sent_campaigns as sent_campaigns_op
from ..operators.common import CAMPAIGN_KEY, trailing_days
from ..operators.responses import (clean_responses, date_window, first_response as first_response_op,
                                   followup_route as followup_route_op, response_source_ip as source_ip_op,
                                   response_validate as response_validate_op, score_band as score_band_op,
                                   tenant_user_scope as user_scope_op)
from ..operators.sends import distinct_recipients as distinct_recipients_op
from ..operators.sends import response_send_match, with_latency
from ..session import use_utc
from ..sources.tables import read_table
from .sqlparts import (CLEAN_RESPONSES_CTE, SEND_RECIPIENTS_CTE, SENT_CAMPAIGNS_CTE, band_sql, utc_date)

# Reporting range of the loyalty summaries (UTC dates, inclusive).
SUMMARY_START, SUMMARY_END = "2024-01-01", "2025-06-30"
# The dashboard's default window: 32 calendar days ending on the as-of date.
DASHBOARD_AS_OF, DASHBOARD_DAYS = "2025-06-30", 32
# Periods of the activity and comparison reports.
ACTIVITY_START, ACTIVITY_END = "2025-01-01", "2025-03-31"
COMPARE_START, COMPARE_END = "2025-04-01", "2025-06-30"


def _t(spark: SparkSession, root: str, *names: str):
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def campaign_nps_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, the NPS summary of its latest sent campaign over the reporting range."""
    responses, sends, campaigns, users = _t(spark, root, "responses", "sends", "campaigns", "users")
    return metrics.campaign_nps_dashboard(responses, sends, campaigns, users, SUMMARY_START, SUMMARY_END)


def nps_summary(spark: SparkSession, root: str) -> DataFrame:
    """NPS summary of every sent campaign over the reporting range."""
    responses, sends, campaigns, users = _t(spark, root, "responses", "sends", "campaigns", "users")
    return metrics.nps_summary(responses, sends, campaigns, users, SUMMARY_START, SUMMARY_END)


_NPS_SQL_BODY = f"""
WITH {SENT_CAMPAIGNS_CTE}, {CLEAN_RESPONSES_CTE}, {SEND_RECIPIENTS_CTE},
bands AS (
  SELECT tenant_id, campaign_id,
         count(*) FILTER (WHERE score >= 9) AS promoters,
         count(*) FILTER (WHERE score BETWEEN 7 AND 8) AS passives,
         count(*) FILTER (WHERE score <= 6) AS detractors,
         count(*) AS responses
  FROM clean WHERE {utc_date('created_at')} BETWEEN DATE '{SUMMARY_START}' AND DATE '{SUMMARY_END}'
  GROUP BY ALL
),
reached AS (
  SELECT r.tenant_id, r.campaign_id, count(DISTINCT r.contact_id) AS recipients
  FROM send_recipients r JOIN sends s ON s.tenant_id = r.tenant_id AND s.send_id = r.send_id
  WHERE {utc_date('s.created_at')} BETWEEN DATE '{SUMMARY_START}' AND DATE '{SUMMARY_END}'
  GROUP BY ALL
),
summary AS (
  SELECT t.tenant_id, t.campaign_id,
         coalesce(b.promoters, 0) AS promoters, coalesce(b.passives, 0) AS passives,
         coalesce(b.detractors, 0) AS detractors, coalesce(b.responses, 0) AS responses,
         coalesce(x.recipients, 0) AS recipients
  FROM target t
  LEFT JOIN bands b USING (tenant_id, campaign_id)
  LEFT JOIN reached x USING (tenant_id, campaign_id)
)
SELECT *, CASE WHEN responses > 0 THEN 100.0 * (promoters - detractors) / responses END AS nps,
          CASE WHEN recipients > 0 THEN 100.0 * responses / recipients END AS response_rate
FROM summary"""

# Sent campaigns: the targets of the summary.
NPS_SUMMARY_SQL = _NPS_SQL_BODY.replace("summary AS (", "target AS (SELECT * FROM sent),\nsummary AS (", 1)

# Each tenant's sent campaign with the highest id: the dashboard's subject.
CAMPAIGN_NPS_DASHBOARD_SQL = _NPS_SQL_BODY.replace(
    "summary AS (",
    "target AS (SELECT tenant_id, max(campaign_id) AS campaign_id FROM sent GROUP BY tenant_id),\nsummary AS (", 1)


def band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Band counts of clean responses per tenant and campaign, whatever the campaign's state."""
    (responses,) = _t(spark, root, "responses")
    clean = clean_responses(responses, ["created_at", "response_id", "score"])
    return metrics.band_counts(clean, CAMPAIGN_KEY)


BAND_COUNTS_SQL = f"""
WITH {CLEAN_RESPONSES_CTE}
SELECT tenant_id, campaign_id,
       count(*) FILTER (WHERE score >= 9) AS promoters,
       count(*) FILTER (WHERE score BETWEEN 7 AND 8) AS passives,
       count(*) FILTER (WHERE score <= 6) AS detractors,
       count(*) AS responses
FROM clean GROUP BY ALL"""


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Clean responses per score value, tenant and campaign."""
    (responses,) = _t(spark, root, "responses")
    clean = clean_responses(responses, ["created_at", "response_id", "score"])
    return metrics.score_histogram(clean, CAMPAIGN_KEY)


SCORE_HISTOGRAM_SQL = f"""
WITH {CLEAN_RESPONSES_CTE}
SELECT tenant_id, campaign_id, score, count(*) AS responses FROM clean GROUP BY ALL"""


def distinct_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listed contact ids and number of sends per campaign having sends."""
    (sends,) = _t(spark, root, "sends")
    return distinct_recipients_op(sends)


DISTINCT_RECIPIENTS_SQL = f"""
WITH {SEND_RECIPIENTS_CTE},
n AS (SELECT tenant_id, campaign_id, count(*) AS sends FROM sends GROUP BY ALL),
r AS (SELECT tenant_id, campaign_id, count(DISTINCT contact_id) AS recipients FROM send_recipients GROUP BY ALL)
SELECT n.tenant_id, n.campaign_id, coalesce(r.recipients, 0) AS recipients, n.sends
FROM n LEFT JOIN r USING (tenant_id, campaign_id)"""


def latest_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's latest sent campaign (highest id) with its name and time."""
    campaigns, users = _t(spark, root, "campaigns", "users")
    return latest_campaign_op(campaigns, users)


LATEST_CAMPAIGN_SQL = f"""
WITH {SENT_CAMPAIGNS_CTE}
SELECT c.tenant_id, c.campaign_id, c.campaign_name, timezone('UTC', c.created_at) AS created_at
FROM campaigns c
JOIN (SELECT tenant_id, max(campaign_id) AS campaign_id FROM sent GROUP BY ALL) m USING (tenant_id, campaign_id)"""


def sent_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns that are sent, not deleted and owned by a user of their tenant."""
    campaigns, users = _t(spark, root, "campaigns", "users")
    return sent_campaigns_op(campaigns, users).select(*CAMPAIGN_KEY, "user_id", "campaign_name")


SENT_CAMPAIGNS_SQL = f"""
WITH {SENT_CAMPAIGNS_CTE}
SELECT c.tenant_id, c.campaign_id, c.user_id, c.campaign_name
FROM campaigns c JOIN sent USING (tenant_id, campaign_id)"""


def tenant_user_scope(spark: SparkSession, root: str) -> DataFrame:
    """Distinct responses recorded under a user of their own tenant."""
    responses, users = _t(spark, root, "responses", "users")
    scoped = user_scope_op(responses.select("tenant_id", "response_id", "user_id"), users)
    return scoped.select("tenant_id", "response_id", "user_id").distinct()


TENANT_USER_SCOPE_SQL = """
SELECT DISTINCT r.tenant_id, r.response_id, r.user_id
FROM responses r
WHERE EXISTS (SELECT 1 FROM users u WHERE u.tenant_id = r.tenant_id AND u.user_id = r.user_id)"""


def date_window_responses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct responses inside the dashboard's default 32-day window."""
    (responses,) = _t(spark, root, "responses")
    first, last = trailing_days(DASHBOARD_AS_OF, DASHBOARD_DAYS)
    return date_window(responses, first, last).select("tenant_id", "response_id", "created_at").distinct()


DATE_WINDOW_RESPONSES_SQL = f"""
SELECT DISTINCT tenant_id, response_id, timezone('UTC', created_at) AS created_at
FROM responses
WHERE {utc_date('created_at')} BETWEEN DATE '{DASHBOARD_AS_OF}' - INTERVAL {DASHBOARD_DAYS - 1} DAY
                                   AND DATE '{DASHBOARD_AS_OF}'"""


def first_response(spark: SparkSession, root: str) -> DataFrame:
    """The first valid answer per contact and campaign."""
    (responses,) = _t(spark, root, "responses")
    return first_response_op(responses)


FIRST_RESPONSE_SQL = f"""
WITH {CLEAN_RESPONSES_CTE}
SELECT tenant_id, campaign_id, contact_id, response_id, score, timezone('UTC', created_at) AS created_at
FROM clean"""


def response_validate(spark: SparkSession, root: str) -> DataFrame:
    """Answer-form rule check of every distinct posted response."""
    (responses,) = _t(spark, root, "responses")
    return response_validate_op(responses)


RESPONSE_VALIDATE_SQL = """
WITH checks AS (
  SELECT DISTINCT tenant_id, response_id,
    coalesce(regexp_full_match(trim(score), '[0-9]+') AND TRY_CAST(trim(score) AS INTEGER) BETWEEN 0 AND 10, false) AS score_ok,
    coalesce(len(list_filter(list_transform(string_split(reason_ids, ','), lambda x: trim(x)), lambda x: x <> '')) > 0
      AND list_bool_and(list_transform(list_filter(list_transform(string_split(reason_ids, ','), lambda x: trim(x)), lambda x: x <> ''),
                                       lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)), false) AS reasons_ok
  FROM responses
)
SELECT tenant_id, response_id, score_ok AND reasons_ok AS valid,
       concat_ws(',', CASE WHEN NOT score_ok THEN 'score' END, CASE WHEN NOT reasons_ok THEN 'reasons' END) AS errors
FROM checks"""


def score_band(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct posted response with its integer score and band."""
    (responses,) = _t(spark, root, "responses")
    return score_band_op(responses)


SCORE_BAND_SQL = f"""
WITH s AS (
  SELECT DISTINCT tenant_id, response_id,
         CASE WHEN regexp_full_match(trim(score), '[0-9]+') AND TRY_CAST(trim(score) AS INTEGER) BETWEEN 0 AND 10
              THEN CAST(trim(score) AS INTEGER) END AS score
  FROM responses)
SELECT tenant_id, response_id, score, {band_sql()} AS band FROM s"""


def followup_route(spark: SparkSession, root: str) -> DataFrame:
    """Validly scored responses with their band's follow-up question and priority."""
    (responses,) = _t(spark, root, "responses")
    return followup_route_op(responses)


FOLLOWUP_ROUTE_SQL = """
WITH s AS (
  SELECT DISTINCT tenant_id, response_id, CAST(trim(score) AS INTEGER) AS score
  FROM responses
  WHERE regexp_full_match(trim(score), '[0-9]+') AND TRY_CAST(trim(score) AS INTEGER) BETWEEN 0 AND 10)
SELECT tenant_id, response_id, score,
       CAST(CASE WHEN score >= 9 THEN 2 WHEN score >= 7 THEN 3 ELSE 4 END AS INTEGER) AS followup_question_id,
       CAST(CASE WHEN score >= 9 THEN 3 WHEN score >= 7 THEN 2 ELSE 1 END AS INTEGER) AS priority
FROM s"""


def response_source_ip(spark: SparkSession, root: str) -> DataFrame:
    """The client address each distinct response came from, and which column gave it."""
    (responses,) = _t(spark, root, "responses")
    return source_ip_op(responses)


RESPONSE_SOURCE_IP_SQL = """
SELECT DISTINCT tenant_id, response_id,
  CASE WHEN coalesce(trim(client_ip), '') <> '' THEN trim(client_ip)
       WHEN coalesce(trim(forwarded_for), '') <> '' THEN trim(forwarded_for)
       WHEN coalesce(trim(remote_addr), '') <> '' THEN trim(remote_addr) END AS source_ip,
  CASE WHEN coalesce(trim(client_ip), '') <> '' THEN 'client'
       WHEN coalesce(trim(forwarded_for), '') <> '' THEN 'forwarded'
       WHEN coalesce(trim(remote_addr), '') <> '' THEN 'remote' END AS source
FROM responses"""


def period_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, contacts created and clean responses received in the activity period."""
    contacts, responses = _t(spark, root, "contacts", "responses")
    return metrics.period_activity(contacts, responses, ACTIVITY_START, ACTIVITY_END)


PERIOD_ACTIVITY_SQL = f"""
WITH {CLEAN_RESPONSES_CTE},
c AS (SELECT tenant_id, count(*) AS contacts_created FROM contacts
      WHERE {utc_date('created_at')} BETWEEN DATE '{ACTIVITY_START}' AND DATE '{ACTIVITY_END}' GROUP BY ALL),
r AS (SELECT tenant_id, count(*) AS responses FROM clean
      WHERE {utc_date('created_at')} BETWEEN DATE '{ACTIVITY_START}' AND DATE '{ACTIVITY_END}' GROUP BY ALL)
SELECT tenant_id, coalesce(c.contacts_created, 0) AS contacts_created, coalesce(r.responses, 0) AS responses
FROM c FULL JOIN r USING (tenant_id)"""


def period_compare(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, the comparison period beside the previous period of equal length."""
    contacts, responses = _t(spark, root, "contacts", "responses")
    return metrics.period_compare(contacts, responses, COMPARE_START, COMPARE_END)


PERIOD_COMPARE_SQL = f"""
WITH {CLEAN_RESPONSES_CTE},
periods AS (
  SELECT 'current' AS period, DATE '{COMPARE_START}' AS p_start, DATE '{COMPARE_END}' AS p_end
  UNION ALL
  SELECT 'previous', DATE '{COMPARE_START}' - INTERVAL ((DATE '{COMPARE_END}' - DATE '{COMPARE_START}') + 1) DAY,
         DATE '{COMPARE_START}' - INTERVAL 1 DAY
),
tenants AS (SELECT tenant_id FROM contacts UNION SELECT tenant_id FROM responses),
b AS (
  SELECT c.tenant_id, p.period,
         count(*) FILTER (WHERE score >= 9) AS promoters,
         count(*) FILTER (WHERE score BETWEEN 7 AND 8) AS passives,
         count(*) FILTER (WHERE score <= 6) AS detractors,
         count(*) AS responses
  FROM clean c JOIN periods p ON {utc_date('c.created_at')} BETWEEN p.p_start AND p.p_end
  GROUP BY ALL
),
k AS (
  SELECT c.tenant_id, p.period, count(*) AS contacts_created
  FROM contacts c JOIN periods p ON {utc_date('c.created_at')} BETWEEN p.p_start AND p.p_end
  GROUP BY ALL
)
SELECT t.tenant_id, p.period,
       coalesce(b.promoters, 0) AS promoters, coalesce(b.passives, 0) AS passives,
       coalesce(b.detractors, 0) AS detractors, coalesce(b.responses, 0) AS responses,
       CASE WHEN b.responses > 0 THEN 100.0 * (b.promoters - b.detractors) / b.responses END AS nps,
       coalesce(k.contacts_created, 0) AS contacts_created
FROM tenants t CROSS JOIN periods p
LEFT JOIN b ON b.tenant_id = t.tenant_id AND b.period = p.period
LEFT JOIN k ON k.tenant_id = t.tenant_id AND k.period = p.period"""


def nps_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Band counts and NPS of clean responses per tenant and calendar month."""
    (responses,) = _t(spark, root, "responses")
    return metrics.nps_monthly_trend(responses)


NPS_MONTHLY_TREND_SQL = f"""
WITH {CLEAN_RESPONSES_CTE}
SELECT tenant_id, CAST(date_trunc('month', {utc_date('created_at')}) AS DATE) AS month,
       count(*) FILTER (WHERE score >= 9) AS promoters,
       count(*) FILTER (WHERE score BETWEEN 7 AND 8) AS passives,
       count(*) FILTER (WHERE score <= 6) AS detractors,
       count(*) AS responses,
       100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) AS nps
FROM clean GROUP BY ALL"""


def tenant_nps_overview(spark: SparkSession, root: str) -> DataFrame:
    """Operator overview per tenant over all time."""
    contacts, campaigns, users, sends, responses = _t(spark, root, "contacts", "campaigns", "users", "sends",
                                                      "responses")
    return metrics.tenant_nps_overview(contacts, campaigns, users, sends, responses)


TENANT_NPS_OVERVIEW_SQL = f"""
WITH {SENT_CAMPAIGNS_CTE}, {CLEAN_RESPONSES_CTE}, {SEND_RECIPIENTS_CTE},
tenants AS (SELECT tenant_id FROM contacts UNION SELECT tenant_id FROM campaigns),
a AS (SELECT tenant_id, count(DISTINCT contact_id) AS active_contacts FROM contacts WHERE is_active GROUP BY ALL),
s AS (SELECT tenant_id, count(*) AS sent_campaigns FROM sent GROUP BY ALL),
b AS (SELECT tenant_id, count(*) FILTER (WHERE score >= 9) AS promoters,
             count(*) FILTER (WHERE score <= 6) AS detractors, count(*) AS responses FROM clean GROUP BY ALL),
r AS (SELECT tenant_id, count(DISTINCT contact_id) AS recipients FROM send_recipients GROUP BY ALL)
SELECT t.tenant_id, coalesce(a.active_contacts, 0) AS active_contacts, coalesce(s.sent_campaigns, 0) AS sent_campaigns,
       coalesce(b.responses, 0) AS responses, coalesce(r.recipients, 0) AS recipients,
       CASE WHEN b.responses > 0 THEN 100.0 * (b.promoters - b.detractors) / b.responses END AS nps,
       CASE WHEN r.recipients > 0 THEN 100.0 * coalesce(b.responses, 0) / r.recipients END AS response_rate
FROM tenants t LEFT JOIN a USING (tenant_id) LEFT JOIN s USING (tenant_id)
LEFT JOIN b USING (tenant_id) LEFT JOIN r USING (tenant_id)"""


def approx_distinct_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based estimate of distinct recipients per campaign (1% standard error)."""
    (sends,) = _t(spark, root, "sends")
    return metrics.approx_distinct_recipients(sends)


def approx_latency_median(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median invitation-to-answer latency per campaign."""
    responses, sends = _t(spark, root, "responses", "sends")
    clean = clean_responses(responses, ["created_at", "response_id", "score"])
    matched = with_latency(response_send_match(clean, sends))
    return metrics.approx_latency_median(matched)


def reason_frequency_by_band(spark: SparkSession, root: str) -> DataFrame:
    """How often each reason is chosen per campaign and band, with its share of the band."""
    responses, options = _t(spark, root, "responses", "answer_options")
    clean = clean_responses(responses)
    return metrics.reason_frequency_by_band(clean, options)


REASON_FREQUENCY_BY_BAND_SQL = f"""
WITH {CLEAN_RESPONSES_CTE},
banded AS (SELECT *, {band_sql()} AS band FROM clean),
totals AS (SELECT tenant_id, campaign_id, band, count(*) AS n FROM banded GROUP BY ALL),
chosen AS (
  SELECT DISTINCT tenant_id, campaign_id, band, response_id, CAST(tok AS BIGINT) AS option_id
  FROM (SELECT *, trim(unnest(string_split(coalesce(reason_ids, ''), ','))) AS tok FROM banded)
  WHERE regexp_full_match(tok, '[0-9]+')
),
defaults AS (SELECT option_id, min(label) AS label FROM answer_options
             WHERE tenant_id = 1 AND campaign_id = 0 AND option_id BETWEEN 1 AND 20 GROUP BY ALL),
own AS (SELECT tenant_id, option_id, min(label) AS label FROM answer_options GROUP BY ALL),
resolved AS (
  SELECT c.*, coalesce(o.label, d.label) AS label
  FROM chosen c LEFT JOIN own o USING (tenant_id, option_id) LEFT JOIN defaults d USING (option_id)
  WHERE coalesce(o.label, d.label) IS NOT NULL
)
SELECT r.tenant_id, r.campaign_id, r.band, r.option_id, r.label, count(*) AS responses,
       count(*) / any_value(t.n) AS share
FROM resolved r JOIN totals t USING (tenant_id, campaign_id, band)
GROUP BY r.tenant_id, r.campaign_id, r.band, r.option_id, r.label"""

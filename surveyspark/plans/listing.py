"""Listing jobs: send matching, latency, reason labels, response detail and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.timefmt import local_clock, local_long_date
from ..operators import reports
from ..operators.campaigns import recent_first as recent_first_op
from ..operators.common import by_contact
from ..operators.options import reason_labels
from ..operators.responses import clean_responses, tenant_user_scope
from ..operators.sends import response_send_match as send_match_op
from ..operators.sends import with_latency
from ..session import use_utc
from ..sources.tables import read_table
from .sqlparts import CLEAN_RESPONSES_CTE, SEND_RECIPIENTS_CTE


def _t(spark: SparkSession, root: str, *names: str):
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def response_send_match(spark: SparkSession, root: str) -> DataFrame:
    """Each clean response with the first send of its campaign that lists its contact."""
    responses, sends = _t(spark, root, "responses", "sends")
    clean = clean_responses(responses, ["created_at", "response_id"])
    return send_match_op(clean, sends).select("tenant_id", "response_id", "send_id", "sent_at")


_MATCH_CTE = f"""
{CLEAN_RESPONSES_CTE}, {SEND_RECIPIENTS_CTE},
first_send AS (SELECT tenant_id, campaign_id, contact_id, min(send_id) AS send_id
               FROM send_recipients GROUP BY ALL),
matched AS (
  SELECT c.*, f.send_id, s.created_at AS sent_at
  FROM clean c LEFT JOIN first_send f USING (tenant_id, campaign_id, contact_id)
  LEFT JOIN sends s ON s.tenant_id = f.tenant_id AND s.send_id = f.send_id
),
timed AS (
  SELECT *, (epoch_us(created_at) - epoch_us(sent_at)) AS d_us FROM matched
),
latency AS (
  SELECT *, (d_us - d_us % 1000000) // 1000000 AS latency_seconds FROM timed
),
labelled AS (
  SELECT *, CASE WHEN latency_seconds IS NOT NULL THEN
           (CASE WHEN latency_seconds < 0 THEN '-' ELSE '' END) ||
           printf('%02d:%02d:%02d', abs(latency_seconds) // 3600, (abs(latency_seconds) % 3600) // 60,
                  abs(latency_seconds) % 60) END AS latency
  FROM latency
)"""

RESPONSE_SEND_MATCH_SQL = f"""
WITH {_MATCH_CTE}
SELECT tenant_id, response_id, send_id, timezone('UTC', sent_at) AS sent_at FROM labelled"""


def response_latency(spark: SparkSession, root: str) -> DataFrame:
    """Signed seconds and an h:mm:ss label from the matched send to each clean response."""
    responses, sends = _t(spark, root, "responses", "sends")
    clean = clean_responses(responses, ["created_at", "response_id"])
    return with_latency(send_match_op(clean, sends)).select("tenant_id", "response_id", "latency_seconds", "latency")


RESPONSE_LATENCY_SQL = f"""
WITH {_MATCH_CTE}
SELECT tenant_id, response_id, latency_seconds, latency FROM labelled"""


def response_reason_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each clean response's chosen reasons as one comma-joined label string."""
    responses, options = _t(spark, root, "responses", "answer_options")
    clean = clean_responses(responses, ["created_at", "response_id", "reason_ids"])
    return reason_labels(clean, options, lists=responses)


_REASONS_CTE = """
chosen AS (
  SELECT tenant_id, response_id, CAST(tok AS BIGINT) AS option_id, min(pos) AS pos
  FROM (SELECT tenant_id, response_id, trim(t.tok) AS tok, t.pos
        FROM clean, unnest(string_split(coalesce(reason_ids, ''), ','))
             WITH ORDINALITY AS t(tok, pos))
  WHERE regexp_full_match(tok, '[0-9]+')
  GROUP BY ALL
),
defaults AS (SELECT option_id, min(label) AS label FROM answer_options
             WHERE tenant_id = 1 AND campaign_id = 0 AND option_id BETWEEN 1 AND 20 GROUP BY ALL),
own AS (SELECT tenant_id, option_id, min(label) AS label FROM answer_options GROUP BY ALL),
resolved AS (
  SELECT c.*, coalesce(o.label, d.label) AS label
  FROM chosen c LEFT JOIN own o USING (tenant_id, option_id) LEFT JOIN defaults d USING (option_id)
  WHERE coalesce(o.label, d.label) IS NOT NULL
),
reason_text AS (
  SELECT tenant_id, response_id,
         string_agg(label, ',' ORDER BY CASE WHEN option_id > 20 THEN 0 ELSE 1 END,
                                         CASE WHEN option_id > 20 THEN option_id ELSE pos END) AS reasons
  FROM resolved GROUP BY ALL
)"""

RESPONSE_REASON_LABELS_SQL = f"""
WITH {CLEAN_RESPONSES_CTE}, {_REASONS_CTE}
SELECT c.tenant_id, c.response_id, coalesce(r.reasons, '') AS reasons
FROM clean c LEFT JOIN reason_text r USING (tenant_id, response_id)"""


def response_detail(spark: SparkSession, root: str) -> DataFrame:
    """One listing row per clean response of an existing campaign (mask off)."""
    responses, campaigns, sends, contacts, questions, options = _t(
        spark, root, "responses", "campaigns", "sends", "contacts", "questions", "answer_options")
    return reports.response_detail(clean_responses(by_contact(responses)), campaigns, sends, contacts, questions, options,
                                   lists=responses)


RESPONSE_DETAIL_SQL = f"""
WITH {_MATCH_CTE}, {_REASONS_CTE},
q AS (SELECT tenant_id, min(text) FILTER (WHERE question_id = 1) AS q1,
             min(text) FILTER (WHERE question_id = 2) AS q2, min(text) FILTER (WHERE question_id = 3) AS q3,
             min(text) FILTER (WHERE question_id = 4) AS q4 FROM questions GROUP BY ALL)
SELECT l.tenant_id, l.campaign_id, l.response_id, cp.campaign_name,
       strftime(timezone('Asia/Kolkata', l.sent_at), '%H:%M:%S') AS sent_time,
       strftime(timezone('Asia/Kolkata', l.sent_at), '%A, %m, %d, %Y') AS sent_date,
       l.latency, l.location, ct.name, ct.phone, ct.email,
       replace(q.q1, '[Our Company/Product/Service Name]', coalesce(cp.placeholder_name, '')) AS question_1,
       l.score,
       CASE WHEN l.score >= 9 THEN q.q2 WHEN l.score >= 7 THEN q.q3 ELSE q.q4 END AS question_2,
       coalesce(rt.reasons, '') AS reasons
FROM labelled l
JOIN (SELECT DISTINCT tenant_id, campaign_id, campaign_name, placeholder_name FROM campaigns) cp
  USING (tenant_id, campaign_id)
LEFT JOIN (SELECT DISTINCT tenant_id, contact_id, name, phone, email FROM contacts) ct USING (tenant_id, contact_id)
LEFT JOIN q USING (tenant_id)
LEFT JOIN reason_text rt USING (tenant_id, response_id)"""


def report_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Tenant report rows for in-scope clean responses."""
    responses, campaigns, users, questions, contacts = _t(
        spark, root, "responses", "campaigns", "users", "questions", "contacts")
    return reports.report_enrich(clean_responses(responses), campaigns, users, questions, contacts)


REPORT_ENRICH_SQL = f"""
WITH {CLEAN_RESPONSES_CTE},
q AS (SELECT tenant_id, min(text) FILTER (WHERE question_id = 1) AS q1,
             min(text) FILTER (WHERE question_id = 2) AS q2, min(text) FILTER (WHERE question_id = 3) AS q3,
             min(text) FILTER (WHERE question_id = 4) AS q4 FROM questions GROUP BY ALL)
SELECT c.tenant_id, c.response_id, c.campaign_id, cp.campaign_name,
       CASE WHEN o.first_name IS NULL THEN o.last_name ELSE o.first_name || ' ' || o.last_name END AS owner_name,
       c.score,
       CASE WHEN c.score >= 9 THEN 'promoter' WHEN c.score >= 7 THEN 'passive' ELSE 'detractor' END AS band,
       q.q1 AS question_1,
       CASE WHEN c.score >= 9 THEN q.q2 WHEN c.score >= 7 THEN q.q3 ELSE q.q4 END AS followup_question,
       ct.name AS contact_name, ct.email AS contact_email, timezone('UTC', c.created_at) AS created_at
FROM clean c
LEFT JOIN (SELECT DISTINCT tenant_id, campaign_id, campaign_name, user_id FROM campaigns) cp USING (tenant_id, campaign_id)
LEFT JOIN (SELECT DISTINCT tenant_id, user_id, first_name, last_name FROM users) o
  ON o.tenant_id = c.tenant_id AND o.user_id = cp.user_id
LEFT JOIN q ON q.tenant_id = c.tenant_id
LEFT JOIN (SELECT DISTINCT tenant_id, contact_id, name, email FROM contacts WHERE is_active) ct
  ON ct.tenant_id = c.tenant_id AND ct.contact_id = c.contact_id
WHERE EXISTS (SELECT 1 FROM users u WHERE u.tenant_id = c.tenant_id AND u.user_id = c.user_id)"""


def report_rank(spark: SparkSession, root: str) -> DataFrame:
    """In-scope clean responses ranked per tenant in each report mode."""
    responses, users = _t(spark, root, "responses", "users")
    scoped = tenant_user_scope(clean_responses(responses, ["created_at", "response_id", "user_id", "score"]), users)
    return reports.report_rank(scoped.select("tenant_id", "response_id", "score", "created_at")) \
        .select("tenant_id", "mode", "rank", "response_id", "score")


REPORT_RANK_SQL = f"""
WITH {CLEAN_RESPONSES_CTE},
scoped AS (SELECT * FROM clean c
           WHERE EXISTS (SELECT 1 FROM users u WHERE u.tenant_id = c.tenant_id AND u.user_id = c.user_id))
SELECT tenant_id, 'no' AS mode,
       row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, response_id) AS rank, response_id, score
FROM scoped
UNION ALL
SELECT tenant_id, 'high', row_number() OVER (PARTITION BY tenant_id ORDER BY score DESC, response_id), response_id, score
FROM scoped
UNION ALL
SELECT tenant_id, 'low', row_number() OVER (PARTITION BY tenant_id ORDER BY score, response_id), response_id, score
FROM scoped"""


def recent_first(spark: SparkSession, root: str) -> DataFrame:
    """Active campaigns ranked newest first per tenant."""
    (campaigns,) = _t(spark, root, "campaigns")
    return recent_first_op(campaigns)


RECENT_FIRST_SQL = """
SELECT tenant_id, campaign_id, timezone('UTC', created_at) AS created_at,
       row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, campaign_id DESC) AS rank
FROM (SELECT DISTINCT * FROM campaigns WHERE is_active)"""


def send_time_localize(spark: SparkSession, root: str) -> DataFrame:
    """Each send's time as a local clock time and long date in the display zone."""
    (sends,) = _t(spark, root, "sends")
    return sends.select("tenant_id", "send_id", local_clock("created_at").alias("local_time"),
                        local_long_date("created_at").alias("local_date"))


SEND_TIME_LOCALIZE_SQL = """
SELECT tenant_id, send_id,
       strftime(timezone('Asia/Kolkata', created_at), '%H:%M:%S') AS local_time,
       strftime(timezone('Asia/Kolkata', created_at), '%A, %m, %d, %Y') AS local_date
FROM sends"""


def masked_response_detail(spark: SparkSession, root: str) -> DataFrame:
    """The response listing for operator views of other tenants: contact name, phone and
    email masked, everything else as in ``response_detail``."""
    responses, campaigns, sends, contacts, questions, options = _t(
        spark, root, "responses", "campaigns", "sends", "contacts", "questions", "answer_options")
    return reports.response_detail(clean_responses(by_contact(responses)), campaigns, sends, contacts, questions, options,
                                   mask=True)


def _mask_name_sql(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN length({col}) < 3 THEN repeat('*', length({col})) "
            f"ELSE substring({col}, 1, 1) || repeat('*', length({col}) - 2) || substring({col}, length({col}), 1) END")


_MASK_EMAIL_SQL = """CASE WHEN strpos(email, '@') > 0 THEN
       substring(email, 1, 1) || repeat('*', strpos(email, '@') - 1) ||
       CASE WHEN strpos(substring(email, strpos(email, '@') + 1), '.') > 0
            THEN substring(substring(email, strpos(email, '@') + 1), strpos(substring(email, strpos(email, '@') + 1), '.'))
            ELSE '' END
  END"""

MASKED_RESPONSE_DETAIL_SQL = f"""
SELECT tenant_id, campaign_id, response_id, campaign_name, sent_time, sent_date, latency, location,
       {_mask_name_sql('name')} AS name, {_mask_name_sql('phone')} AS phone, {_MASK_EMAIL_SQL} AS email,
       question_1, score, question_2, reasons
FROM ({RESPONSE_DETAIL_SQL}) d"""

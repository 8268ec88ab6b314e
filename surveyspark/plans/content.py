"""Survey content jobs: questions, reason options, campaign upkeep and form checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import EMAIL_SIGNUP_PATTERN, TEN_DIGITS, errors_column
from ..operators import campaigns as camp_ops
from ..operators import options as opt_ops
from ..operators.common import CAMPAIGN_KEY
from ..operators.sends import send_validate as send_validate_op
from ..session import fresh_dir, use_utc
from ..sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str):
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def question_personalize(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's score question with its company name put in."""
    campaigns, questions = _t(spark, root, "campaigns", "questions")
    return camp_ops.question_personalize(campaigns, questions)


QUESTION_PERSONALIZE_SQL = """
SELECT c.tenant_id, c.campaign_id,
       replace(q.text, '[Our Company/Product/Service Name]', coalesce(c.placeholder_name, '')) AS question_1
FROM (SELECT DISTINCT tenant_id, campaign_id, placeholder_name FROM campaigns) c
JOIN (SELECT tenant_id, min(text) AS text FROM questions WHERE question_id = 1 GROUP BY ALL) q USING (tenant_id)"""


def followup_options(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign and score, the follow-up question and the options offered for its band."""
    campaigns, questions, options = _t(spark, root, "campaigns", "questions", "answer_options")
    return camp_ops.followup_options(campaigns, questions, options)


FOLLOWUP_OPTIONS_SQL = """
WITH scores AS (SELECT CAST(range AS INTEGER) AS score FROM range(0, 11)),
offered AS (
  SELECT DISTINCT c.tenant_id, c.campaign_id, s.score,
         CAST(CASE WHEN s.score >= 9 THEN 2 WHEN s.score >= 7 THEN 3 ELSE 4 END AS INTEGER) AS followup_question_id,
         CAST(trim(tok) AS BIGINT) AS option_id
  FROM (SELECT DISTINCT * FROM campaigns) c CROSS JOIN scores s,
       unnest(string_split(coalesce(CASE WHEN s.score >= 9 THEN c.option_ids_2 WHEN s.score >= 7 THEN c.option_ids_3
                                         ELSE c.option_ids_4 END, ''), ',')) AS u(tok)
  WHERE regexp_full_match(trim(tok), '[0-9]+')
),
defaults AS (SELECT option_id, min(label) AS label FROM answer_options
             WHERE tenant_id = 1 AND campaign_id = 0 AND option_id BETWEEN 1 AND 20 GROUP BY ALL),
own AS (SELECT tenant_id, option_id, min(label) AS label FROM answer_options GROUP BY ALL),
q AS (SELECT tenant_id, question_id, min(text) AS text FROM questions GROUP BY ALL)
SELECT o.tenant_id, o.campaign_id, o.score, o.followup_question_id, q.text AS question_text, o.option_id,
       coalesce(w.label, d.label) AS label
FROM offered o LEFT JOIN own w USING (tenant_id, option_id) LEFT JOIN defaults d USING (option_id)
LEFT JOIN q ON q.tenant_id = o.tenant_id AND q.question_id = o.followup_question_id
WHERE coalesce(w.label, d.label) IS NOT NULL"""


def option_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant with a campaign, the shared default options plus its own."""
    options, campaigns = _t(spark, root, "answer_options", "campaigns")
    return opt_ops.option_catalog(options, campaigns)


OPTION_CATALOG_SQL = """
WITH tenants AS (SELECT DISTINCT tenant_id FROM campaigns),
defaults AS (SELECT DISTINCT ON (option_id) option_id, label, is_active FROM answer_options
             WHERE tenant_id = 1 AND campaign_id = 0 AND option_id BETWEEN 1 AND 20 ORDER BY option_id),
own AS (SELECT DISTINCT tenant_id, option_id, label, is_active FROM answer_options
        WHERE tenant_id IN (SELECT tenant_id FROM tenants))
SELECT tenant_id, option_id, 'tenant' AS source, label, is_active FROM own
UNION ALL
SELECT t.tenant_id, d.option_id, 'default', d.label, d.is_active
FROM tenants t CROSS JOIN defaults d
WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.tenant_id = t.tenant_id AND o.option_id = d.option_id)"""


def options_by_question(spark: SparkSession, root: str) -> DataFrame:
    """Reason options grouped under follow-up question 2, 3 or 4 per campaign."""
    (options,) = _t(spark, root, "answer_options")
    return opt_ops.options_by_question(options)


OPTIONS_BY_QUESTION_SQL = """
SELECT tenant_id, campaign_id,
       CAST(CASE WHEN question_id IN (2, 3) THEN question_id ELSE 4 END AS INTEGER) AS question_id,
       count(*) AS options, count(*) FILTER (WHERE is_active) AS active,
       string_agg(CAST(option_id AS VARCHAR), ',' ORDER BY option_id, label) AS option_ids,
       string_agg(label, '|' ORDER BY option_id, label) AS labels
FROM answer_options GROUP BY ALL"""


def option_validate(spark: SparkSession, root: str) -> DataFrame:
    """Option-form rule check of every reason option."""
    (options,) = _t(spark, root, "answer_options")
    return opt_ops.option_validate(options)


OPTION_VALIDATE_SQL = """
WITH k AS (SELECT *, lower(trim(label)) AS key FROM answer_options),
n AS (SELECT tenant_id, key, count(*) AS uses FROM k WHERE key IS NOT NULL GROUP BY ALL),
c AS (SELECT k.tenant_id, k.option_id,
             coalesce(length(trim(k.label)) BETWEEN 5 AND 20, false) AS len_ok,
             coalesce(k.label IS NOT NULL AND n.uses = 1, false) AS uniq_ok
      FROM k LEFT JOIN n USING (tenant_id, key))
SELECT tenant_id, option_id, len_ok AND uniq_ok AS valid,
       concat_ws(',', CASE WHEN NOT len_ok THEN 'length' END, CASE WHEN NOT uniq_ok THEN 'unique' END) AS errors
FROM c"""


def option_carry_forward(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Options copied to each tenant's newest campaign from labels its earlier campaigns used.

    The new rows are appended to a copy of the options table written under ``out_dir``.
    """
    options, campaigns = _t(spark, root, "answer_options", "campaigns")
    targets = campaigns.groupBy("tenant_id").agg(F.max("campaign_id").alias("campaign_id"))
    new = opt_ops.option_carry_forward(options, targets)
    out_dir = out_dir or fresh_dir(spark, "option-carry-forward")
    new_path = os.path.join(out_dir, "new_options")
    new.write.mode("errorifexists").parquet(new_path)
    added = spark.read.parquet(new_path)
    full = options.unionByName(
        added.select("option_id", "tenant_id", "campaign_id", "question_id", "label",
                     F.lit("").alias("description"), F.lit(None).cast("bigint").alias("created_by"),
                     F.lit(True).alias("is_active"), F.lit(None).cast("timestamp").alias("created_at")))
    full.write.mode("errorifexists").partitionBy("tenant_id").parquet(os.path.join(out_dir, "answer_options"))
    return added


OPTION_CARRY_FORWARD_SQL = """
WITH target AS (SELECT tenant_id, max(campaign_id) AS target_id FROM campaigns GROUP BY ALL),
opts AS (SELECT DISTINCT * FROM answer_options WHERE campaign_id > 0 AND question_id IN (2, 3, 4)),
cand AS (
  SELECT o.tenant_id, t.target_id, o.question_id, lower(trim(o.label)) AS key, min(trim(o.label)) AS label
  FROM opts o JOIN target t ON t.tenant_id = o.tenant_id AND o.campaign_id <> t.target_id
  GROUP BY ALL
),
present AS (
  SELECT DISTINCT o.tenant_id, o.question_id, lower(trim(o.label)) AS key
  FROM opts o JOIN target t ON t.tenant_id = o.tenant_id AND o.campaign_id = t.target_id
),
new AS (SELECT c.* FROM cand c
        WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.tenant_id = c.tenant_id
                          AND p.question_id = c.question_id AND p.key = c.key)),
top AS (SELECT tenant_id, max(option_id) AS top_id FROM answer_options GROUP BY ALL)
SELECT n.tenant_id,
       coalesce(t.top_id, 0) + row_number() OVER (PARTITION BY n.tenant_id ORDER BY n.question_id, n.key) AS option_id,
       n.target_id AS campaign_id, n.question_id, n.label
FROM new n LEFT JOIN top t USING (tenant_id)"""


def campaign_mark_sent(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Campaigns with is_sent set for every campaign having a send; writes the next campaigns table."""
    campaigns, sends = _t(spark, root, "campaigns", "sends")
    marked = camp_ops.campaign_mark_sent(campaigns, sends)
    out_dir = out_dir or fresh_dir(spark, "campaign-mark-sent")
    path = os.path.join(out_dir, "campaigns")
    marked.write.mode("errorifexists").partitionBy("tenant_id").parquet(path)
    return spark.read.parquet(path).select(*CAMPAIGN_KEY, "is_sent", "changed")


CAMPAIGN_MARK_SENT_SQL = """
SELECT c.tenant_id, c.campaign_id, c.is_sent OR s.tenant_id IS NOT NULL AS is_sent,
       NOT c.is_sent AND s.tenant_id IS NOT NULL AS changed
FROM campaigns c LEFT JOIN (SELECT DISTINCT tenant_id, campaign_id FROM sends) s USING (tenant_id, campaign_id)"""


def draft_purge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Removes draft campaigns and all their options; writes both next tables."""
    campaigns, options = _t(spark, root, "campaigns", "answer_options")
    next_campaigns, next_options, summary = camp_ops.draft_purge(campaigns, options)
    out_dir = out_dir or fresh_dir(spark, "draft-purge")
    next_campaigns.write.mode("errorifexists").partitionBy("tenant_id").parquet(os.path.join(out_dir, "campaigns"))
    next_options.write.mode("errorifexists").partitionBy("tenant_id").parquet(os.path.join(out_dir, "answer_options"))
    return summary


DRAFT_PURGE_SQL = """
WITH drafts AS (SELECT DISTINCT tenant_id, campaign_id FROM campaigns WHERE trim(campaign_name) = ''),
per AS (SELECT tenant_id, count(*) FILTER (WHERE trim(campaign_name) <> '') AS campaigns_kept,
               count(*) FILTER (WHERE trim(campaign_name) = '') AS campaigns_removed FROM campaigns GROUP BY ALL),
opt AS (SELECT o.tenant_id, count(*) AS options_removed FROM answer_options o
        JOIN drafts d USING (tenant_id, campaign_id) GROUP BY ALL)
SELECT p.tenant_id, p.campaigns_kept, p.campaigns_removed, coalesce(o.options_removed, 0) AS options_removed
FROM per p LEFT JOIN opt o USING (tenant_id)"""


def account_validate(spark: SparkSession, root: str) -> DataFrame:
    """Sign-up form rule check of every staff account."""
    (users,) = _t(spark, root, "users")
    key = F.lower(F.trim("email"))
    uses = users.filter(key.isNotNull()).groupBy(key.alias("email_key")).agg(F.count(F.lit(1)).alias("uses"))
    df = users.withColumn("email_key", key).join(uses, "email_key", "left")
    rules = [
        ("first_name", F.char_length("first_name").between(3, 25)),
        ("last_name", F.char_length("last_name").between(3, 25)),
        ("email", F.char_length("email").between(6, 50) & F.col("email").rlike(EMAIL_SIGNUP_PATTERN)
         & (F.col("uses") == 1)),
        ("phone", F.col("phone").rlike(TEN_DIGITS)),
    ]
    errors = errors_column(rules)
    return df.select("tenant_id", "user_id", (errors == "").alias("valid"), errors.alias("errors"))


ACCOUNT_VALIDATE_SQL = r"""
WITH n AS (SELECT lower(trim(email)) AS key, count(*) AS uses FROM users WHERE email IS NOT NULL GROUP BY ALL),
c AS (SELECT u.tenant_id, u.user_id,
             coalesce(length(u.first_name) BETWEEN 3 AND 25, false) AS f_ok,
             coalesce(length(u.last_name) BETWEEN 3 AND 25, false) AS l_ok,
             coalesce(length(u.email) BETWEEN 6 AND 50 AND regexp_full_match(u.email, '[^@]+@[^@]*\.[^@]*')
                      AND n.uses = 1, false) AS e_ok,
             coalesce(regexp_full_match(u.phone, '[0-9]{10}'), false) AS p_ok
      FROM users u LEFT JOIN n ON n.key = lower(trim(u.email)))
SELECT tenant_id, user_id, f_ok AND l_ok AND e_ok AND p_ok AS valid,
       concat_ws(',', CASE WHEN NOT f_ok THEN 'first_name' END, CASE WHEN NOT l_ok THEN 'last_name' END,
                 CASE WHEN NOT e_ok THEN 'email' END, CASE WHEN NOT p_ok THEN 'phone' END) AS errors
FROM c"""


def send_validate(spark: SparkSession, root: str) -> DataFrame:
    """Send-form rule check of every send."""
    sends, users, campaigns = _t(spark, root, "sends", "users", "campaigns")
    return send_validate_op(sends, users, campaigns)


SEND_VALIDATE_SQL = r"""
WITH s AS (
  SELECT s.tenant_id, s.send_id, u.email AS sender_email,
         CASE WHEN u.first_name IS NULL THEN u.last_name ELSE u.first_name || ' ' || u.last_name END AS sender_name,
         len(list_filter(list_transform(string_split(coalesce(s.recipient_ids, ''), ','), lambda x: trim(x)),
                         lambda x: regexp_full_match(x, '[0-9]+'))) AS n_ids,
         EXISTS (SELECT 1 FROM campaigns c WHERE c.tenant_id = s.tenant_id AND c.campaign_id = s.campaign_id) AS known
  FROM sends s LEFT JOIN (SELECT DISTINCT * FROM users) u ON u.tenant_id = s.tenant_id AND u.user_id = s.user_id),
c AS (SELECT tenant_id, send_id,
             coalesce(length(sender_email) BETWEEN 6 AND 50 AND regexp_full_match(sender_email, '[^@]*@[^@]*\.[^@]*'),
                      false) AS e_ok,
             coalesce(length(sender_name) BETWEEN 3 AND 50, false) AS n_ok,
             n_ids > 0 AS r_ok, known AS c_ok FROM s)
SELECT tenant_id, send_id, e_ok AND n_ok AND r_ok AND c_ok AS valid,
       concat_ws(',', CASE WHEN NOT e_ok THEN 'sender_email' END, CASE WHEN NOT n_ok THEN 'sender_name' END,
                 CASE WHEN NOT r_ok THEN 'recipients' END, CASE WHEN NOT c_ok THEN 'campaign' END) AS errors
FROM c"""


def question_validate(spark: SparkSession, root: str) -> DataFrame:
    """Question-form rule check of every tenant question."""
    (questions,) = _t(spark, root, "questions")
    return camp_ops.question_validate(questions)


QUESTION_VALIDATE_SQL = """
WITH c AS (SELECT DISTINCT tenant_id, question_id,
                  coalesce(length(trim(text)) BETWEEN 2 AND 100, false) AS t_ok,
                  coalesce(length(trim(description)) BETWEEN 2 AND 100, false) AS d_ok
           FROM questions)
SELECT tenant_id, question_id, t_ok AND d_ok AS valid,
       concat_ws(',', CASE WHEN NOT t_ok THEN 'text' END, CASE WHEN NOT d_ok THEN 'description' END) AS errors
FROM c"""


def option_names_by_creator(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and staff member: options created and their distinct labels."""
    (options,) = _t(spark, root, "answer_options")
    return opt_ops.option_names_by_creator(options)


OPTION_NAMES_BY_CREATOR_SQL = """
SELECT tenant_id, created_by, count(*) AS options, array_to_string(list_sort(list_distinct(list(label))), '|') AS labels
FROM answer_options GROUP BY ALL"""


def option_editor_list(spark: SparkSession, root: str) -> DataFrame:
    """The reason options that the survey editor shows for each campaign."""
    campaigns, options = _t(spark, root, "campaigns", "answer_options")
    return opt_ops.option_editor_list(campaigns, options)


OPTION_EDITOR_LIST_SQL = """
WITH marked AS (SELECT *, tenant_id = 1 AND campaign_id = 0 AND option_id BETWEEN 1 AND 20 AS shared FROM answer_options)
SELECT c.tenant_id, c.campaign_id, 'default' AS source, o.option_id, CAST(NULL AS INTEGER) AS question_id, o.label
FROM campaigns c CROSS JOIN marked o WHERE o.shared AND o.is_active
UNION ALL
SELECT c.tenant_id, c.campaign_id, 'campaign', o.option_id, CASE WHEN o.question_id IN (2, 3) THEN o.question_id ELSE 4 END, o.label
FROM campaigns c JOIN marked o ON o.tenant_id = c.tenant_id AND o.campaign_id = c.campaign_id WHERE NOT o.shared"""

"""Shared pieces of the DuckDB statements that restate job results in plain SQL."""

# Responses whose trimmed score is digits only with value 0-10, score as INTEGER,
# then the first per (tenant, campaign, contact) by created_at, response_id.
CLEAN_RESPONSES_CTE = """
valid_responses AS (
  SELECT DISTINCT r.*, CAST(trim(r.score) AS INTEGER) AS score_value
  FROM responses r
  WHERE regexp_full_match(trim(r.score), '[0-9]+')
    AND TRY_CAST(trim(r.score) AS INTEGER) BETWEEN 0 AND 10
),
clean AS (
  SELECT * EXCLUDE (score, score_value), score_value AS score
  FROM valid_responses
  QUALIFY row_number() OVER (PARTITION BY tenant_id, campaign_id, contact_id
                             ORDER BY created_at, response_id) = 1
)"""

# One row per (send, distinct listed integer id).
SEND_RECIPIENTS_CTE = """
send_recipients AS (
  SELECT DISTINCT tenant_id, campaign_id, send_id, CAST(tok AS BIGINT) AS contact_id
  FROM (SELECT tenant_id, campaign_id, send_id,
               trim(unnest(string_split(coalesce(recipient_ids, ''), ','))) AS tok
        FROM sends)
  WHERE regexp_full_match(tok, '[0-9]+')
)"""

SENT_CAMPAIGNS_CTE = """
sent AS (
  SELECT DISTINCT c.tenant_id, c.campaign_id
  FROM campaigns c
  WHERE c.is_sent AND c.is_active
    AND EXISTS (SELECT 1 FROM users u WHERE u.tenant_id = c.tenant_id AND u.user_id = c.user_id)
)"""


def utc_date(col: str) -> str:
    """SQL for the UTC calendar date of a timestamp-with-zone column."""
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def band_sql(score: str = "score") -> str:
    return (f"CASE WHEN {score} >= 9 THEN 'promoter' WHEN {score} >= 7 THEN 'passive' "
            f"WHEN {score} >= 0 THEN 'detractor' END")

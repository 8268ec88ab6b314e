"""Jobs on the order of events: which send brought an answer, and how loyalty changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import journeys
from ..operators.responses import clean_responses
from ..session import use_utc
from ..sources.tables import read_table
from .sqlparts import CLEAN_RESPONSES_CTE, SEND_RECIPIENTS_CTE, band_sql


def send_wave_results(spark: SparkSession, root: str) -> DataFrame:
    """Per send, recipients and answers, and how many of them had been invited before."""
    use_utc(spark)
    clean = clean_responses(read_table(spark, root, "responses"), ["created_at", "response_id"])
    return journeys.send_wave_results(clean, read_table(spark, root, "sends"))


def loyalty_migration(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, how contacts move between promoter, passive and detractor."""
    use_utc(spark)
    return journeys.loyalty_migration(clean_responses(read_table(spark, root, "responses"), ["created_at", "response_id", "score"]))


def invitation_fatigue(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, answers and scores by how many campaigns a contact had been invited to."""
    use_utc(spark)
    clean = clean_responses(read_table(spark, root, "responses"), ["created_at", "response_id", "score"])
    return journeys.invitation_fatigue(clean, read_table(spark, root, "sends"))


SEND_WAVE_RESULTS_SQL = f"""
WITH {CLEAN_RESPONSES_CTE}, {SEND_RECIPIENTS_CTE},
listed AS (SELECT r.*, s.created_at, row_number() OVER (PARTITION BY r.tenant_id, r.campaign_id, r.contact_id
                                                        ORDER BY s.created_at, r.send_id) > 1 AS again
           FROM send_recipients r JOIN sends s USING (tenant_id, send_id)),
matched AS (SELECT l.tenant_id, l.send_id, l.again FROM clean c JOIN listed l
            ON l.tenant_id = c.tenant_id AND l.campaign_id = c.campaign_id AND l.contact_id = c.contact_id AND l.created_at <= c.created_at
            QUALIFY row_number() OVER (PARTITION BY c.tenant_id, c.campaign_id, c.contact_id ORDER BY l.created_at DESC, l.send_id DESC) = 1),
asked AS (SELECT tenant_id, send_id, count(*) AS n, count(*) FILTER (WHERE again) AS again FROM listed GROUP BY ALL),
given AS (SELECT tenant_id, send_id, count(*) AS n, count(*) FILTER (WHERE again) AS again FROM matched GROUP BY ALL)
SELECT s.tenant_id, s.send_id, s.campaign_id, coalesce(a.n, 0) AS recipients, coalesce(a.again, 0) AS reminded,
       coalesce(g.n, 0) AS answers, coalesce(g.again, 0) AS reminded_answers, 100.0 * coalesce(g.n, 0) / a.n AS answer_rate
FROM sends s LEFT JOIN asked a USING (tenant_id, send_id) LEFT JOIN given g USING (tenant_id, send_id)"""

LOYALTY_MIGRATION_SQL = f"""
WITH {CLEAN_RESPONSES_CTE},
moves AS (SELECT tenant_id, contact_id, {band_sql()} AS to_band,
                 lag({band_sql()}) OVER (PARTITION BY tenant_id, contact_id ORDER BY created_at, response_id) AS from_band FROM clean)
SELECT tenant_id, from_band, to_band, count(*) AS moves, count(DISTINCT contact_id) AS contacts,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY tenant_id, from_band) AS share
FROM moves WHERE from_band IS NOT NULL GROUP BY tenant_id, from_band, to_band"""


INVITATION_FATIGUE_SQL = f"""
WITH {CLEAN_RESPONSES_CTE}, {SEND_RECIPIENTS_CTE},
invited AS (SELECT r.tenant_id, r.campaign_id, r.contact_id, min(s.created_at) AS invited_at
            FROM send_recipients r JOIN sends s USING (tenant_id, send_id) GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY tenant_id, contact_id ORDER BY invited_at, campaign_id) AS invitation_no FROM invited)
SELECT n.tenant_id, invitation_no, count(*) AS invited, count(score) AS answered, 100.0 * count(score) / count(*) AS answer_rate,
       100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / nullif(count(score), 0) AS nps
FROM numbered n LEFT JOIN clean c USING (tenant_id, campaign_id, contact_id) GROUP BY n.tenant_id, invitation_no"""

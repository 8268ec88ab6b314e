"""Audience jobs: tag listings, segment membership and loyalty, recipient search and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scoring import band_count_aggs, nps
from ..operators import segments as ops
from ..operators.responses import clean_responses
from ..session import use_utc
from ..sources.tables import read_table
from .sqlparts import CLEAN_RESPONSES_CTE

# Term typed in the recipient search box.
SEARCH_TERM = "al"


def _t(spark: SparkSession, root: str, *names: str):
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def contact_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each active contact with its tag names and ids."""
    contacts, ctm, tags = _t(spark, root, "contacts", "contact_tag_map", "tags")
    return ops.contact_tags(contacts, ctm, tags)


CONTACT_TAGS_SQL = """
WITH links AS (
  SELECT DISTINCT m.tenant_id, m.contact_id, m.tag_id, t.tag_name
  FROM contact_tag_map m JOIN (SELECT DISTINCT tenant_id, tag_id, tag_name FROM tags) t USING (tenant_id, tag_id)
),
agg AS (SELECT tenant_id, contact_id, string_agg(tag_name, ',' ORDER BY tag_id) AS tag_names,
               string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) AS tag_ids FROM links GROUP BY ALL)
SELECT c.tenant_id, c.contact_id, c.name, c.email, coalesce(a.tag_names, '') AS tag_names,
       coalesce(a.tag_ids, '') AS tag_ids
FROM (SELECT DISTINCT tenant_id, contact_id, name, email FROM contacts WHERE is_active) c
LEFT JOIN agg a USING (tenant_id, contact_id)"""


def segment_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each segment with its tag names and ids."""
    segments, stm, tags = _t(spark, root, "segments", "segment_tag_map", "tags")
    return ops.segment_tags(segments, stm, tags)


SEGMENT_TAGS_SQL = """
WITH links AS (
  SELECT DISTINCT m.tenant_id, m.segment_id, m.tag_id, t.tag_name
  FROM segment_tag_map m JOIN (SELECT DISTINCT tenant_id, tag_id, tag_name FROM tags) t USING (tenant_id, tag_id)
),
agg AS (SELECT tenant_id, segment_id, string_agg(tag_name, ',' ORDER BY tag_id) AS tag_names,
               string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) AS tag_ids FROM links GROUP BY ALL)
SELECT s.tenant_id, s.segment_id, s.segment_name, coalesce(a.tag_names, '') AS tag_names,
       coalesce(a.tag_ids, '') AS tag_ids
FROM (SELECT DISTINCT tenant_id, segment_id, segment_name FROM segments) s
LEFT JOIN agg a USING (tenant_id, segment_id)"""


def segment_members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active members and raw tag matches per segment with members."""
    segments, contacts, ctm, stm = _t(spark, root, "segments", "contacts", "contact_tag_map", "segment_tag_map")
    return ops.segment_members(segments, contacts, ctm, stm)


_PAIRS_CTE = """
pairs AS (
  SELECT m.tenant_id, s.segment_id, m.contact_id
  FROM contact_tag_map m
  JOIN segment_tag_map s ON s.tenant_id = m.tenant_id AND s.tag_id = m.tag_id
  WHERE EXISTS (SELECT 1 FROM contacts c WHERE c.tenant_id = m.tenant_id AND c.contact_id = m.contact_id
                AND c.is_active)
)"""

SEGMENT_MEMBERS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT s.tenant_id, s.segment_id, s.segment_name, count(DISTINCT p.contact_id) AS members, count(*) AS tag_matches
FROM (SELECT DISTINCT tenant_id, segment_id, segment_name FROM segments) s
JOIN pairs p USING (tenant_id, segment_id)
GROUP BY ALL"""


def recipient_search(spark: SparkSession, root: str) -> DataFrame:
    """Segments and active contacts matching the search term."""
    segments, contacts, ctm, stm = _t(spark, root, "segments", "contacts", "contact_tag_map", "segment_tag_map")
    members = ops.segment_membership(contacts, ctm, stm)
    return ops.recipient_search(segments, members, contacts, SEARCH_TERM)


RECIPIENT_SEARCH_SQL = f"""
WITH {_PAIRS_CTE},
m AS (SELECT tenant_id, segment_id, count(DISTINCT contact_id) AS members FROM pairs GROUP BY ALL)
SELECT s.tenant_id, 'segment' AS kind, s.segment_id AS id, s.segment_name AS label,
       coalesce(m.members, 0) AS members
FROM (SELECT DISTINCT tenant_id, segment_id, segment_name FROM segments) s LEFT JOIN m USING (tenant_id, segment_id)
WHERE contains(lower(s.segment_name), '{SEARCH_TERM}')
UNION ALL
SELECT DISTINCT tenant_id, 'contact', contact_id, email, CAST(NULL AS BIGINT)
FROM contacts WHERE is_active AND contains(lower(email), '{SEARCH_TERM}')"""


def label_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Normalised tag and segment names with acceptance per tenant and kind."""
    tags, segments = _t(spark, root, "tags", "segments")
    return ops.label_normalize(tags, segments)


LABEL_NORMALIZE_SQL = """
WITH rows AS (
  SELECT DISTINCT tenant_id, 'tag' AS kind, tag_id AS id, upper(trim(tag_name)) AS name FROM tags
  UNION
  SELECT DISTINCT tenant_id, 'segment', segment_id, upper(trim(segment_name)) FROM segments
),
r AS (
  SELECT *, CASE WHEN coalesce(name, '') = '' THEN 'empty'
                 WHEN id <> min(id) OVER (PARTITION BY tenant_id, kind, name) THEN 'repeated' END AS reason
  FROM rows
)
SELECT tenant_id, kind, id, name, reason IS NULL AS accepted, reason FROM r"""


def segment_nps(spark: SparkSession, root: str) -> DataFrame:
    """Band counts and NPS of the clean responses given by each segment's active members."""
    segments, contacts, ctm, stm, responses = _t(
        spark, root, "segments", "contacts", "contact_tag_map", "segment_tag_map", "responses")
    members = ops.segment_membership(contacts, ctm, stm) \
        .join(segments.select("tenant_id", "segment_id").distinct(), ["tenant_id", "segment_id"], "left_semi")
    sizes = members.groupBy("tenant_id", "segment_id").agg(F.count(F.lit(1)).alias("members"))
    clean = clean_responses(responses, ["created_at", "response_id", "score"])
    bands = (members.join(clean.select("tenant_id", "contact_id", "score"), ["tenant_id", "contact_id"], "inner")
             .groupBy("tenant_id", "segment_id").agg(*band_count_aggs("score")))
    out = sizes.join(bands, ["tenant_id", "segment_id"], "left")
    out = out.select("tenant_id", "segment_id", "members",
                     *[F.coalesce(c, F.lit(0)).alias(c) for c in ("promoters", "passives", "detractors", "responses")])
    return out.withColumn("nps", nps())


SEGMENT_NPS_SQL = f"""
WITH {_PAIRS_CTE}, {CLEAN_RESPONSES_CTE},
members AS (SELECT DISTINCT p.tenant_id, p.segment_id, p.contact_id FROM pairs p
            WHERE EXISTS (SELECT 1 FROM segments s WHERE s.tenant_id = p.tenant_id AND s.segment_id = p.segment_id)),
sizes AS (SELECT tenant_id, segment_id, count(*) AS members FROM members GROUP BY ALL),
b AS (SELECT m.tenant_id, m.segment_id,
             count(*) FILTER (WHERE c.score >= 9) AS promoters,
             count(*) FILTER (WHERE c.score BETWEEN 7 AND 8) AS passives,
             count(*) FILTER (WHERE c.score <= 6) AS detractors, count(*) AS responses
      FROM members m JOIN clean c ON c.tenant_id = m.tenant_id AND c.contact_id = m.contact_id GROUP BY ALL)
SELECT s.tenant_id, s.segment_id, s.members, coalesce(b.promoters, 0) AS promoters,
       coalesce(b.passives, 0) AS passives, coalesce(b.detractors, 0) AS detractors,
       coalesce(b.responses, 0) AS responses,
       CASE WHEN b.responses > 0 THEN 100.0 * (b.promoters - b.detractors) / b.responses END AS nps
FROM sizes s LEFT JOIN b USING (tenant_id, segment_id)"""

"""Jobs that apply what staff asked to change and write the next tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.contact_changes import apply_contact_edits, judged_edits
from ..operators.edits import apply_edits, chosen_tag_sets
from ..operators.maintenance import mapping_replace
from ..session import fresh_dir, stored, use_utc
from ..sources.tables import read_table, table_path

CAMPAIGN_COLUMNS = ["campaign_name", "placeholder_name", "option_ids_2", "option_ids_3", "option_ids_4"]
QUESTION_COLUMNS = ["text", "description", "kind", "choices"]


def campaign_upkeep(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The next campaigns table: the latest edit of each column, deleted campaigns inactive.

    A changed campaign belongs to the staff member who edited it last and is dated by its
    last change. Edits never bring a deleted campaign back.
    """
    use_utc(spark)
    edited = apply_edits(read_table(spark, root, "campaigns"), read_table(spark, root, "record_edits"), "campaign_id", CAMPAIGN_COLUMNS)
    return stored(edited.select(
        "tenant_id", "campaign_id", F.coalesce("editor", "user_id").alias("user_id"), *CAMPAIGN_COLUMNS, "is_sent",
        F.when(F.col("deleted"), False).otherwise(F.col("is_active")).alias("is_active"),
        F.coalesce("changed_at", "created_at").alias("created_at")), "campaigns", out_dir and table_path(out_dir, "campaigns"))


def question_upkeep(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The next questions table: the latest edit of each column, deleted questions left out."""
    use_utc(spark)
    edited = apply_edits(read_table(spark, root, "questions"), read_table(spark, root, "record_edits"), "question_id", QUESTION_COLUMNS)
    return stored(edited.filter("not deleted").select("tenant_id", "question_id", *QUESTION_COLUMNS, "user_id", "created_at"),
                  "questions", out_dir and table_path(out_dir, "questions"))


def segment_retag(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Links between segments and tags after the newly chosen sets, with the edit that a link comes from.

    Writes the next segment_tag_map and, beside it, the rejected sets.
    """
    use_utc(spark)
    out_dir = out_dir or fresh_dir(spark, "segment-tags")
    chosen, rejected = chosen_tag_sets(read_table(spark, root, "record_edits"), "segment_id")
    links, _ = mapping_replace(read_table(spark, root, "segment_tag_map"), chosen, "segment_id", "segment_tag_map_id", allow_empty=False)
    links = stored(links, "segment_tag_map", table_path(out_dir, "segment_tag_map"))
    stored(rejected, "rejected", table_path(out_dir, "rejected_tag_sets"))
    return (links.select("tenant_id", "segment_id", "tag_id").distinct()
            .join(chosen.select("tenant_id", "segment_id", "edit_id"), ["tenant_id", "segment_id"], "left"))


def contact_upkeep(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The next contacts table after the staff's edits and deletions, with each contact's accepted and rejected edits.

    Writes it without these counts, and beside it the rejected edits with the reason.
    """
    use_utc(spark)
    out_dir = out_dir or fresh_dir(spark, "contact-edits")
    contacts, edits = read_table(spark, root, "contacts"), read_table(spark, root, "record_edits")
    judged = stored(judged_edits(contacts, edits), "judged-edits")
    edited = stored(apply_contact_edits(contacts, edits, judged), "edited-contacts")
    stored(edited.select(*contacts.columns), "contacts", table_path(out_dir, "contacts"))
    stored(judged.filter("reason is not null"), "rejected", table_path(out_dir, "rejected_contact_edits"))
    return edited.select("tenant_id", "contact_id", "created_by", "name", "first_name", "last_name", "phone", "email",
                         "is_active", "created_at", "accepted", "rejected")


def _latest(column: str) -> str:
    return (f"(max({{'at': edited_at, 'id': edit_id, 'value': new_value}}) "
            f"FILTER (WHERE column_name = '{column}')).value AS new_{column}")


CAMPAIGN_UPKEEP_SQL = f"""
WITH log AS (
  SELECT * FROM record_edits
  WHERE campaign_id IS NOT NULL AND (action = 'delete' OR action = 'edit' AND new_value IS NOT NULL
        AND column_name IN ({', '.join(f"'{c}'" for c in CAMPAIGN_COLUMNS)}))),
last AS (
  SELECT tenant_id, campaign_id, {', '.join(map(_latest, CAMPAIGN_COLUMNS))},
         (max({{'at': edited_at, 'id': edit_id, 'value': edited_by}}) FILTER (WHERE action = 'edit')).value AS editor,
         bool_or(action = 'delete') AS deleted, max(edited_at) AS changed_at
  FROM log GROUP BY ALL)
SELECT c.tenant_id, c.campaign_id, coalesce(editor, user_id) AS user_id,
       {', '.join(f'coalesce(new_{c}, {c}) AS {c}' for c in CAMPAIGN_COLUMNS)},
       is_sent, is_active AND NOT coalesce(deleted, false) AS is_active, coalesce(changed_at, created_at) AS created_at
FROM campaigns c LEFT JOIN last l ON l.tenant_id = c.tenant_id AND l.campaign_id = c.campaign_id"""

QUESTION_UPKEEP_SQL = f"""
WITH last AS (
  SELECT tenant_id, question_id, {', '.join(map(_latest, QUESTION_COLUMNS))}
  FROM record_edits WHERE action = 'edit' AND new_value IS NOT NULL GROUP BY ALL)
SELECT q.tenant_id, q.question_id, {', '.join(f'coalesce(new_{c}, {c}) AS {c}' for c in QUESTION_COLUMNS)}, user_id, created_at
FROM questions q LEFT JOIN last l ON l.tenant_id = q.tenant_id AND l.question_id = q.question_id
WHERE NOT EXISTS (SELECT 1 FROM record_edits d WHERE d.action = 'delete' AND d.tenant_id = q.tenant_id AND d.question_id = q.question_id)"""

SEGMENT_RETAG_SQL = """
WITH sets AS (
  SELECT tenant_id, segment_id, edit_id, edited_at, trim(unnest(string_split(new_value, ','))) AS tag
  FROM record_edits WHERE action = 'edit' AND column_name = 'tag_ids' AND segment_id IS NOT NULL),
named AS (SELECT * FROM sets WHERE regexp_full_match(tag, '[0-9]+')),
chosen AS (SELECT DISTINCT tenant_id, segment_id, CAST(tag AS BIGINT) AS tag_id, edit_id FROM named
           QUALIFY dense_rank() OVER (PARTITION BY tenant_id, segment_id ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT * FROM chosen
UNION ALL
SELECT DISTINCT tenant_id, segment_id, tag_id, CAST(NULL AS BIGINT) FROM segment_tag_map m
WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.tenant_id = m.tenant_id AND c.segment_id = m.segment_id)"""

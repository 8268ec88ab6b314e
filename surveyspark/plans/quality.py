"""Jobs that find and repair what is wrong in the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit, contact_changes
from ..operators.geo import backfill_locations
from ..session import fresh_dir, stored, use_utc
from ..sources.tables import read_table, read_tables, table_path


def reference_audit(spark: SparkSession, root: str) -> DataFrame:
    """Broken references per tenant and relation."""
    use_utc(spark)
    return audit.reference_audit(read_tables(spark, root, {*audit.REFERENCES, *audit.TARGETS}))


def contact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Contacts that were entered more than once."""
    use_utc(spark)
    return audit.contact_duplicate_groups(read_table(spark, root, "contacts"))


def location_backfill(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the next responses table with the countries found; return the repaired responses."""
    use_utc(spark)
    responses = read_table(spark, root, "responses")
    found = stored(backfill_locations(responses, read_table(spark, root, "ip_ranges")), "locations")
    stored(found.select(*responses.columns), "responses", out_dir and table_path(out_dir, "responses"))
    return found.filter("repaired").select("tenant_id", "response_id", "source_ip", "location").distinct()


def contact_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge contacts that were entered more than once; return what each kept contact took over.

    Writes the next contacts, responses, sends and contact_tag_map, and merged_contacts, which
    says who was merged into whom.
    """
    use_utc(spark)
    out_dir = out_dir or fresh_dir(spark, "merged-contacts")
    contacts, responses, sends, links = (read_table(spark, root, t) for t in ("contacts", "responses", "sends", "contact_tag_map"))
    kept = stored(contact_changes.kept_contacts(audit.contact_duplicate_groups(contacts), contacts), "kept-contacts")
    merged = kept.filter("contact_id <> kept_id")
    listed = stored(contact_changes.listed_contacts(sends, kept), "listed-contacts")
    for name, table in {
            "merged_contacts": merged,
            "contacts": contacts.join(merged, ["tenant_id", "contact_id"], "left_anti").select(*contacts.columns),
            "responses": contact_changes.with_kept_contact(responses, merged),
            "sends": contact_changes.with_kept_recipients(sends, listed),
            "contact_tag_map": contact_changes.with_kept_contact(links, merged)}.items():
        stored(table, name, table_path(out_dir, name))
    return contact_changes.merge_summary(kept, responses, listed, links)


REFERENCE_AUDIT_SQL = "WITH listed AS (SELECT tenant_id, send_id, trim(unnest(string_split(coalesce(recipient_ids, ''), ','))) AS token FROM sends)\n" + "\nUNION ALL\n".join(
    f"SELECT t.tenant_id, '{relation}' AS relation, count(DISTINCT row_id) AS broken_rows, count(DISTINCT id) AS missing_ids FROM ({rows}) t "
    f"WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} k WHERE k.tenant_id = t.tenant_id AND k.{audit.TARGETS[target]} = t.id) GROUP BY ALL"
    for relation, rows, target in [
        (f"{name}.{column}",
         "SELECT tenant_id, send_id AS row_id, CAST(token AS BIGINT) AS id FROM listed WHERE regexp_full_match(token, '[0-9]+')" if column == "recipient_ids"
         else f"SELECT tenant_id, {own} AS row_id, {column} AS id FROM {name}"
         + (" WHERE NOT (tenant_id = 1 AND campaign_id = 0 AND option_id BETWEEN 1 AND 20)" if name == "answer_options" else ""), target)
        for name, (own, columns) in audit.REFERENCES.items() for column, target in columns.items()])

CONTACT_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE keys AS (
  SELECT tenant_id, contact_id, '@' || lower(trim(email)) AS key FROM contacts WHERE regexp_full_match(trim(email), '[^@]+@[^@]*\.[^@]*')
  UNION ALL
  SELECT tenant_id, contact_id, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM contacts
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10),
links AS (SELECT DISTINCT a.tenant_id, a.contact_id AS a, b.contact_id AS b FROM keys a JOIN keys b USING (tenant_id, key) WHERE a.contact_id <> b.contact_id),
reach AS (SELECT tenant_id, a, b FROM links UNION SELECT r.tenant_id, r.a, l.b FROM reach r JOIN links l ON l.tenant_id = r.tenant_id AND l.a = r.b),
found AS (SELECT tenant_id, a AS contact_id, least(a, min(b)) AS group_id FROM reach GROUP BY tenant_id, a)
SELECT f.tenant_id, f.contact_id, f.group_id, count(*) OVER g AS members, count(*) FILTER (WHERE c.is_active) OVER g AS active_members
FROM found f JOIN contacts c ON c.tenant_id = f.tenant_id AND c.contact_id = f.contact_id WINDOW g AS (PARTITION BY f.tenant_id, f.group_id)"""

LOCATION_BACKFILL_SQL = r"""
WITH lacking AS (
  SELECT DISTINCT tenant_id, response_id, nullif(trim(string_split(coalesce(
           CASE WHEN trim(client_ip) <> '' THEN client_ip END, CASE WHEN trim(forwarded_for) <> '' THEN forwarded_for END,
           CASE WHEN trim(remote_addr) <> '' THEN remote_addr END), ',')[1]), '') AS source_ip
  FROM responses WHERE coalesce(trim(location), '') IN ('', 'Local')),
numbers AS (SELECT *, CASE WHEN regexp_full_match(source_ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}') THEN [CAST(x AS BIGINT) FOR x IN string_split(source_ip, '.')] END AS p FROM lacking)
SELECT tenant_id, response_id, source_ip, coalesce(
         (SELECT arg_max(country, ip_from) FROM ip_ranges WHERE list_max(p) < 256 AND ((p[1] * 256 + p[2]) * 256 + p[3]) * 256 + p[4] BETWEEN ip_from AND ip_to), 'Local') AS location
FROM numbers"""


CONTACT_MERGE_SQL = f"""
WITH members AS (
  SELECT g.tenant_id, g.contact_id, coalesce(min(g.contact_id) FILTER (WHERE is_active) OVER w, min(g.contact_id) OVER w) AS kept
  FROM ({CONTACT_DUPLICATE_GROUPS_SQL}) g JOIN contacts c ON c.tenant_id = g.tenant_id AND c.contact_id = g.contact_id
  WINDOW w AS (PARTITION BY g.tenant_id, g.group_id)),
listed AS (SELECT tenant_id, send_id, TRY_CAST(trim(unnest(string_split(recipient_ids, ','))) AS BIGINT) AS contact_id FROM sends),
r AS (SELECT tenant_id, kept, count(DISTINCT response_id) AS n FROM members JOIN responses USING (tenant_id, contact_id) GROUP BY ALL),
s AS (SELECT tenant_id, kept, count(DISTINCT send_id) AS n FROM members JOIN listed USING (tenant_id, contact_id) GROUP BY ALL),
t AS (SELECT tenant_id, kept, count(DISTINCT tag_id) AS n FROM members JOIN contact_tag_map USING (tenant_id, contact_id) GROUP BY ALL)
SELECT m.tenant_id, m.kept AS contact_id, count(*) - 1 AS merged, coalesce(any_value(r.n), 0) AS responses,
       coalesce(any_value(s.n), 0) AS sends, coalesce(any_value(t.n), 0) AS tags
FROM members m LEFT JOIN r USING (tenant_id, kept) LEFT JOIN s USING (tenant_id, kept) LEFT JOIN t USING (tenant_id, kept) GROUP BY m.tenant_id, m.kept"""

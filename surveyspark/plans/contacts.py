"""Contact jobs: CSV reading, validation, conflicts, import de-duplication and upserts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import contacts as ops
from ..session import fresh_dir, stored, use_utc
from ..sources.tables import read_table
from ..sources.uploads import UPLOAD_KEY, contact_records, data_lines


def _t(spark: SparkSession, root: str, *names: str):
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


# Data lines of the uploads, split into fields the same way (comma put in front).
_RECORDS_CTE = r"""
lines AS (
  SELECT DISTINCT tenant_id, upload_id, line_no,
         regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM contact_uploads WHERE line_no > 1
),
records AS (
  SELECT tenant_id, upload_id, line_no, f[1] AS first_name, f[2] AS last_name, f[3] AS phone, f[4] AS email
  FROM (SELECT *, list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                                 THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
        FROM lines WHERE len(raw) = 4)
)"""


def contacts_csv_read(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded contact lines with exactly four fields, as positional records."""
    (uploads,) = _t(spark, root, "contact_uploads")
    return contact_records(uploads).select(*UPLOAD_KEY, "first_name", "last_name", "phone", "email", "name")


CONTACTS_CSV_READ_SQL = f"""
WITH {_RECORDS_CTE}
SELECT *, first_name || ' ' || last_name AS name FROM records"""


def contact_validate(spark: SparkSession, root: str) -> DataFrame:
    """Contact-form rule check of every stored contact."""
    (contacts,) = _t(spark, root, "contacts")
    return ops.contact_validate(contacts)


CONTACT_VALIDATE_SQL = r"""
WITH c AS (
  SELECT tenant_id, contact_id,
    coalesce(regexp_full_match(first_name, '[A-Za-z]+'), false) AS f_ok,
    coalesce(regexp_full_match(last_name, '[A-Za-z]+'), false) AS l_ok,
    coalesce(regexp_full_match(phone, '[0-9]{10}'), false) AS p_ok,
    coalesce(length(email) BETWEEN 6 AND 50 AND regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+'), false) AS e_ok
  FROM contacts)
SELECT tenant_id, contact_id, f_ok AND l_ok AND p_ok AND e_ok AS valid,
       concat_ws(',', CASE WHEN NOT f_ok THEN 'first_name' END, CASE WHEN NOT l_ok THEN 'last_name' END,
                 CASE WHEN NOT p_ok THEN 'phone' END, CASE WHEN NOT e_ok THEN 'email' END) AS errors
FROM c"""


def active_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts that can be surveyed, with name and email."""
    (contacts,) = _t(spark, root, "contacts")
    return ops.active_contacts(contacts).select("tenant_id", "contact_id", "name", "email")


ACTIVE_CONTACTS_SQL = """
SELECT tenant_id, contact_id, name, email FROM contacts WHERE is_active"""


def contact_mask(spark: SparkSession, root: str) -> DataFrame:
    """Masked names and emails of every contact."""
    (contacts,) = _t(spark, root, "contacts")
    return ops.contact_mask(contacts)


CONTACT_MASK_SQL = """
SELECT tenant_id, contact_id,
  CASE WHEN name IS NULL THEN NULL
       WHEN length(name) < 3 THEN repeat('*', length(name))
       ELSE substring(name, 1, 1) || repeat('*', length(name) - 2) || substring(name, length(name), 1) END AS masked_name,
  CASE WHEN strpos(email, '@') > 0 THEN
       substring(email, 1, 1) || repeat('*', strpos(email, '@') - 1) ||
       CASE WHEN strpos(substring(email, strpos(email, '@') + 1), '.') > 0
            THEN substring(substring(email, strpos(email, '@') + 1), strpos(substring(email, strpos(email, '@') + 1), '.'))
            ELSE '' END
  END AS masked_email
FROM contacts"""


def contact_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Upload records whose email or phone belongs to an active contact of the tenant."""
    uploads, contacts = _t(spark, root, "contact_uploads", "contacts")
    flagged = ops.contact_conflicts(contact_records(uploads), contacts)
    return flagged.select(*UPLOAD_KEY, "email_taken", "phone_taken", "conflict")


CONTACT_CONFLICTS_SQL = f"""
WITH {_RECORDS_CTE},
ae AS (SELECT DISTINCT tenant_id, lower(trim(email)) AS k FROM contacts WHERE is_active AND trim(email) <> ''),
ap AS (SELECT DISTINCT tenant_id, trim(phone) AS k FROM contacts WHERE is_active AND trim(phone) <> ''),
f AS (
  SELECT r.tenant_id, r.upload_id, r.line_no,
         EXISTS (SELECT 1 FROM ae WHERE ae.tenant_id = r.tenant_id AND ae.k = lower(trim(r.email))) AS email_taken,
         EXISTS (SELECT 1 FROM ap WHERE ap.tenant_id = r.tenant_id AND ap.k = trim(r.phone)) AS phone_taken
  FROM records r)
SELECT *, email_taken OR phone_taken AS conflict FROM f"""


def contact_import_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Which uploaded records are accepted, deciding in file order per tenant."""
    uploads, contacts = _t(spark, root, "contact_uploads", "contacts")
    records = ops.trimmed_records(contact_records(uploads))
    return ops.import_decisions(records, contacts).select(*UPLOAD_KEY, "accepted")


def contact_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The next contacts table after applying accepted upload records, as written."""
    uploads, contacts = _t(spark, root, "contact_uploads", "contacts")
    records = ops.trimmed_records(contact_records(uploads))
    decisions = ops.import_decisions(records, contacts)
    next_contacts, _ = ops.contact_upsert(decisions, contacts)
    return stored(next_contacts, "next-contacts").select("tenant_id", "contact_id", "name", "phone", "email", "is_active", "action")


def contact_import(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Import contact CSV uploads end to end.

    Every data line gets a status: 'rejected' with reason 'fields' (not four fields),
    'invalid' (fails the import form) or 'taken' (an active contact or an earlier
    accepted line holds its email or phone), else 'accepted' with the contact id it
    reactivated or inserted. Writes the next contacts table, the quarantined lines
    and the accepted count and emails per upload under ``out_dir``, and returns the
    per-line statuses as written.
    """
    uploads, contacts = _t(spark, root, "contact_uploads", "contacts")
    out_dir = out_dir or fresh_dir(spark, "contact-import")
    lines = data_lines(uploads)
    four = lines.filter(F.size("fields") == 4)
    records = ops.trimmed_records(contact_records(uploads))
    valid = records.filter(ops.import_validity(records))
    decisions = ops.import_decisions(valid, contacts)
    next_contacts, assigned = ops.contact_upsert(decisions, contacts)
    next_contacts.write.mode("errorifexists").partitionBy("tenant_id").parquet(os.path.join(out_dir, "contacts"))

    reason = (F.when(F.col("fields_ok").isNull(), F.lit("fields"))
              .when(F.col("valid_ok").isNull(), F.lit("invalid"))
              .when(~F.col("accepted"), F.lit("taken")))
    status = (lines.select(*UPLOAD_KEY)
              .join(four.select(*UPLOAD_KEY).withColumn("fields_ok", F.lit(True)), UPLOAD_KEY, "left")
              .join(valid.select(*UPLOAD_KEY).withColumn("valid_ok", F.lit(True)), UPLOAD_KEY, "left")
              .join(decisions.select(*UPLOAD_KEY, "accepted"), UPLOAD_KEY, "left")
              .join(assigned, UPLOAD_KEY, "left")
              .select(*UPLOAD_KEY, F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
                      .alias("status"), reason.alias("reason"), "contact_id"))
    status_path = os.path.join(out_dir, "line_status")
    status.write.mode("errorifexists").partitionBy("tenant_id").parquet(status_path)
    written = spark.read.parquet(status_path)

    quarantine = written.filter("status = 'rejected'").join(uploads.select(*UPLOAD_KEY, "line"), UPLOAD_KEY, "left")
    quarantine.write.mode("errorifexists").partitionBy("tenant_id").parquet(os.path.join(out_dir, "quarantine"))
    summary = (written.filter("status = 'accepted'").join(valid.select(*UPLOAD_KEY, "email"), UPLOAD_KEY, "left")
               .groupBy("tenant_id", "upload_id")
               .agg(F.count(F.lit(1)).alias("accepted"), F.array_sort(F.collect_list("email")).alias("emails")))
    summary.write.mode("errorifexists").partitionBy("tenant_id").parquet(os.path.join(out_dir, "upload_summary"))
    return written.select(*UPLOAD_KEY, "status", "reason", "contact_id")

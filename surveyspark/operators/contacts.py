"""Contacts: validation, masking, import conflicts, in-file de-duplication and upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import EMAIL_PATTERN, TEN_DIGITS, errors_column
from ..functions.text import mask_email, mask_name
from ..sources.uploads import UPLOAD_KEY
from .common import with_tenant_row
from .ranking import spread_rank

# Import form: names of letters in any script (with their combining marks), digits
# and spaces; an email of 6-50 characters with one '@', a dot after it, no spaces.
IMPORT_NAME_PATTERN = r"^[\p{L}\p{M}0-9 ]+$"
IMPORT_EMAIL_PATTERN = r"^[^@\s]*@[^@\s]*\.[^@\s]*\z"


def email_key(c) -> Column:
    """Comparison form of an email: trimmed, lower case; null when empty."""
    k = F.lower(F.trim(c))
    return F.when(k != "", k)


def phone_key(c) -> Column:
    """Comparison form of a phone: trimmed; null when empty."""
    k = F.trim(c)
    return F.when(k != "", k)


def active_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts that can be surveyed: those not soft-deleted."""
    return contacts.filter("is_active")


def contact_validate(contacts: DataFrame) -> DataFrame:
    """Contact-form rules per stored contact: ASCII-letter names, a 10-digit phone, a
    well-formed email of 6-50 characters. ``errors`` lists broken rules in order."""
    rules = [
        ("first_name", F.col("first_name").rlike(r"^[A-Za-z]+\z")),
        ("last_name", F.col("last_name").rlike(r"^[A-Za-z]+\z")),
        ("phone", F.col("phone").rlike(TEN_DIGITS)),
        ("email", F.char_length("email").between(6, 50) & F.col("email").rlike(EMAIL_PATTERN)),
    ]
    errors = errors_column(rules)
    return contacts.select("tenant_id", "contact_id", (errors == "").alias("valid"), errors.alias("errors"))


def contact_mask(contacts: DataFrame) -> DataFrame:
    """Masked name and email of every contact, for operator views of other tenants."""
    return contacts.select("tenant_id", "contact_id", mask_name("name").alias("masked_name"),
                           mask_email("email").alias("masked_email"))


def _active_keys(contacts: DataFrame):
    active = contacts.filter("is_active")
    emails = active.select("tenant_id", email_key("email").alias("email_key")).filter("email_key is not null") \
        .distinct().withColumn("email_taken", F.lit(True))
    phones = active.select("tenant_id", phone_key("phone").alias("phone_key")).filter("phone_key is not null") \
        .distinct().withColumn("phone_taken", F.lit(True))
    return emails, phones


def _with_active_matches(keyed: DataFrame, contacts: DataFrame) -> DataFrame:
    """``keyed`` (with email_key and phone_key) plus email_taken / phone_taken flags."""
    emails, phones = _active_keys(contacts)
    return keyed.join(emails, ["tenant_id", "email_key"], "left").join(phones, ["tenant_id", "phone_key"], "left")


def contact_conflicts(records: DataFrame, contacts: DataFrame) -> DataFrame:
    """Flag records whose email or phone belongs to an active contact of the same tenant.

    Two equi-joins (one per key) instead of one join on ``email OR phone``, which
    would force a nested-loop join.
    """
    keyed = records.withColumn("email_key", email_key("email")).withColumn("phone_key", phone_key("phone"))
    flagged = _with_active_matches(keyed, contacts)
    e = F.coalesce("email_taken", F.lit(False))
    p = F.coalesce("phone_taken", F.lit(False))
    return flagged.select(*records.columns, e.alias("email_taken"), p.alias("phone_taken"), (e | p).alias("conflict"))


def reactivation_targets(contacts: DataFrame) -> DataFrame:
    """Per tenant and email key: the lowest inactive contact id and its stored phone."""
    inactive = contacts.filter(~F.col("is_active")).select(
        "tenant_id", email_key("email").alias("email_key"), "contact_id", phone_key("phone").alias("stored_phone"))
    return (inactive.filter("email_key is not null").groupBy("tenant_id", "email_key")
            .agg(F.min(F.struct("contact_id", "stored_phone")).alias("t"))
            .select("tenant_id", "email_key", F.col("t.contact_id").alias("reactivate_id"),
                    F.col("t.stored_phone").alias("stored_phone")))


def import_decisions(records: DataFrame, contacts: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Decide, per tenant in (upload_id, line_no) order, which records are accepted.

    A record is rejected when an active contact or an earlier accepted record holds
    its email or phone (emails compared lower-cased, empty values never match). A
    rejected record blocks nothing; an accepted record that reactivates an inactive
    contact blocks with that contact's stored phone instead of its own.

    The sequential rule is evaluated in rounds of equi-joins: a record no earlier
    undecided record could block is accepted; records blocked by an accepted earlier
    record are rejected; the rest wait. The earliest undecided record of every
    tenant is decided each round, so the loop ends; rounds are checkpointed.
    Returns the records with ``accepted``, ``reason`` ('taken' or null) and
    ``reactivate_id`` (the inactive contact an accepted record reactivates).
    """
    from ..session import checkpoint_root
    checkpoint_root(records.sparkSession)
    keyed = (records.withColumn("email_key", email_key("email")).withColumn("phone_key", phone_key("phone"))
             .withColumn("pos", F.struct("upload_id", "line_no")))
    conflict = F.coalesce(F.col("email_taken"), F.lit(False)) | F.coalesce(F.col("phone_taken"), F.lit(False))
    flagged = _with_active_matches(keyed, contacts).withColumn("conflict", conflict) \
        .drop("email_taken", "phone_taken")
    targets = reactivation_targets(contacts)
    base = (flagged.join(targets, ["tenant_id", "email_key"], "left")
            .withColumn("block_phone", F.when(F.col("reactivate_id").isNotNull(), F.col("stored_phone"))
                        .otherwise(F.col("phone_key"))))
    undecided = base.filter(~F.col("conflict")).select(
        "tenant_id", "upload_id", "line_no", "pos", "email_key", "phone_key", "block_phone").checkpoint()
    accepted_parts = []
    rounds = 0
    while undecided.take(1):
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"contact import needs more than {max_rounds} rounds")
        by_email = undecided.filter("email_key is not null").groupBy("tenant_id", "email_key") \
            .agg(F.min("pos").alias("email_first"))
        by_phone = undecided.filter("block_phone is not null").groupBy("tenant_id", "block_phone") \
            .agg(F.min("pos").alias("phone_first")).withColumnRenamed("block_phone", "phone_key")
        cand = (undecided.join(by_email, ["tenant_id", "email_key"], "left")
                .join(by_phone, ["tenant_id", "phone_key"], "left"))
        free = (F.col("email_first").isNull() | (F.col("email_first") >= F.col("pos"))) & \
               (F.col("phone_first").isNull() | (F.col("phone_first") >= F.col("pos")))
        accepted = cand.filter(free).select(*undecided.columns).checkpoint()
        accepted_parts.append(accepted.select(*UPLOAD_KEY))
        acc_email = accepted.filter("email_key is not null").groupBy("tenant_id", "email_key") \
            .agg(F.min("pos").alias("acc_email"))
        acc_phone = accepted.filter("block_phone is not null").groupBy("tenant_id", "block_phone") \
            .agg(F.min("pos").alias("acc_phone")).withColumnRenamed("block_phone", "phone_key")
        rest = (undecided.join(accepted.select(*UPLOAD_KEY), UPLOAD_KEY, "left_anti")
                .join(acc_email, ["tenant_id", "email_key"], "left")
                .join(acc_phone, ["tenant_id", "phone_key"], "left"))
        blocked = F.coalesce(F.col("acc_email") < F.col("pos"), F.lit(False)) | \
            F.coalesce(F.col("acc_phone") < F.col("pos"), F.lit(False))
        undecided = rest.filter(~blocked).select(*undecided.columns).checkpoint()
    spark = records.sparkSession
    if accepted_parts:
        all_accepted = accepted_parts[0]
        for part in accepted_parts[1:]:
            all_accepted = all_accepted.unionByName(part)
    else:
        all_accepted = spark.createDataFrame([], "tenant_id bigint, upload_id bigint, line_no bigint")
    marked = all_accepted.withColumn("accepted", F.lit(True))
    out = base.join(marked, UPLOAD_KEY, "left").withColumn("accepted", F.coalesce("accepted", F.lit(False)))
    return (out.withColumn("reason", F.when(~F.col("accepted"), F.lit("taken")))
            .withColumn("reactivate_id", F.when(F.col("accepted"), F.col("reactivate_id")))
            .drop("email_key", "phone_key", "pos", "conflict", "stored_phone", "block_phone"))


def trimmed_records(records: DataFrame) -> DataFrame:
    """Records with every contact field trimmed."""
    return records.select(*UPLOAD_KEY, "uploaded_by", "uploaded_at",
                          *[F.trim(c).alias(c) for c in ("first_name", "last_name", "phone", "email")])


def contact_upsert(decisions: DataFrame, contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply accepted records: reactivate the matched inactive contact (stored values kept) or
    insert a new contact with the tenant's next id in (upload_id, line_no) order.

    Returns the next contacts table (all columns plus ``action``: 'kept', 'reactivated'
    or 'inserted') and the accepted records with the contact id they got.
    """
    accepted = decisions.filter("accepted")
    reactivated_ids = accepted.filter("reactivate_id is not null").select(
        "tenant_id", F.col("reactivate_id").alias("contact_id")).withColumn("reactivated", F.lit(True))
    inserts = accepted.filter("reactivate_id is null")
    top = contacts.groupBy("tenant_id").agg(F.max("contact_id").alias("top_id"))
    ranked = spread_rank(inserts, ["tenant_id"], [F.col("upload_id").asc(), F.col("line_no").asc()], "seq")
    new_rows = (with_tenant_row(ranked, top, "seq")
                .withColumn("contact_id", F.coalesce("top_id", F.lit(0)) + F.col("seq")))
    stored = contacts.join(reactivated_ids, ["tenant_id", "contact_id"], "left")
    kept = stored.select(
        *[F.when(F.col("reactivated"), F.lit(True)).otherwise(F.col("is_active")).alias("is_active")
          if c == "is_active" else F.col(c) for c in contacts.columns],
        F.when(F.col("reactivated"), F.lit("reactivated")).otherwise(F.lit("kept")).alias("action"))
    inserted = new_rows.select(
        "contact_id", "tenant_id", F.col("uploaded_by").alias("created_by"),
        F.concat_ws(" ", "first_name", "last_name").alias("name"), "first_name", "last_name", "phone", "email",
        F.lit(True).alias("is_active"), F.col("uploaded_at").alias("created_at"),
        F.lit("inserted").alias("action"))
    next_contacts = kept.unionByName(inserted.select(*kept.columns))
    assigned = (accepted.filter("reactivate_id is not null")
                .select(*UPLOAD_KEY, F.col("reactivate_id").alias("contact_id"))
                .unionByName(new_rows.select(*UPLOAD_KEY, "contact_id")))
    return next_contacts, assigned


def import_validity(records: DataFrame) -> Column:
    """Import-form check of trimmed fields: names of letters (any script), digits or spaces;
    a 10-digit phone; an email of 6-50 characters with one '@', a dot after it, no spaces."""
    return (F.col("first_name").rlike(IMPORT_NAME_PATTERN) & F.col("last_name").rlike(IMPORT_NAME_PATTERN)
            & F.col("phone").rlike(TEN_DIGITS) & F.char_length("email").between(6, 50)
            & F.col("email").rlike(IMPORT_EMAIL_PATTERN))

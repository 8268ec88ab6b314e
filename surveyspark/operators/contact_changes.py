"""Changes of many contacts at once: staff's edits in the order they came, and merges of repeated contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.rules import TEN_DIGITS
from ..session import stored
from .contacts import IMPORT_EMAIL_PATTERN, IMPORT_NAME_PATTERN, email_key, phone_key
from .edits import merged_edits

EDITED = ["first_name", "last_name", "phone", "email"]
UNIQUE = ["phone", "email"]


def judged_edits(contacts: DataFrame, edits: DataFrame) -> DataFrame:
    """Every edit of a known contact's name, phone or email with the ``reason`` it was rejected for.

    It is 'invalid' if the value breaks the import form's rule, 'taken' if another contact, active
    at that moment, holds the email or phone, and null if the edit is accepted. Whether a value
    is taken depends on earlier edits. So all edits are first held to be accepted, and each round
    judges them again by who held what after the last round's decisions. A round settles every
    edit whose earlier rivals are settled; the work ends when nothing changes.
    """
    value = F.trim("new_value")
    fits = (F.when(F.col("column_name") == "phone", value.rlike(TEN_DIGITS))
            .when(F.col("column_name") == "email", F.char_length(value).between(6, 50) & value.rlike(IMPORT_EMAIL_PATTERN))
            .otherwise(value.rlike(IMPORT_NAME_PATTERN)))
    at = F.struct("edited_at", "edit_id").alias("at")
    known = edits.filter("contact_id is not null").join(contacts.select("tenant_id", "contact_id"), ["tenant_id", "contact_id"], "left_semi")
    asked = stored(known.filter((F.col("action") == "edit") & F.col("column_name").isin(EDITED)).select(
        "tenant_id", "contact_id", "edit_id", "edited_at", "edited_by", "action", "column_name", value.alias("new_value"),
        F.coalesce(fits, F.lit(False)).alias("fits")), "contact-edits")

    keyed = F.when(F.col("column_name") == "email", email_key("new_value")).otherwise(phone_key("new_value")).alias("key")
    rivals = asked.filter(F.col("fits") & F.col("column_name").isin(UNIQUE)).select("tenant_id", "contact_id", "column_name", keyed, at, "edit_id")
    left_at = known.filter("action = 'delete'").groupBy("tenant_id", "contact_id").agg(F.min(F.struct("edited_at", "edit_id")).alias("left_at"))
    start = F.struct(F.timestamp_micros(F.lit(-2**62)).alias("edited_at"), F.lit(0).cast("bigint").alias("edit_id")).alias("at")
    # Stored values matter if an edit asks for them, now or once their holder has changed.
    first = (contacts.filter("is_active").select("tenant_id", "contact_id", F.explode(F.array(
        F.struct(F.lit("email").alias("column_name"), email_key("email").alias("key")),
        F.struct(F.lit("phone").alias("column_name"), phone_key("phone").alias("key")))).alias("held"))
        .select("tenant_id", "contact_id", "held.column_name", "held.key", start, F.lit(None).cast("bigint").alias("edit_id"))
        .join(rivals.select("tenant_id", "column_name", "key").distinct(), ["tenant_id", "column_name", "key"], "left_semi"))
    active = contacts.filter("is_active").select("tenant_id", "contact_id")
    # A value's holders at the time of an edit: those who took it before, less those who gave it up.
    order = [F.col("at"), F.col("change").isNotNull()]
    before = lambda *keys: Window.partitionBy("tenant_id", "column_name", "key", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    holders = lambda *keys: F.coalesce(F.sum("change").over(before(*keys)), F.lit(0))

    taken, count = None, 0
    while True:
        accepted = rivals if taken is None else rivals.join(taken, "edit_id", "left_anti")
        steps = Window.partitionBy("tenant_id", "contact_id", "column_name").orderBy("at")
        held = (first.unionByName(accepted.join(active, ["tenant_id", "contact_id"], "left_semi"))
                .withColumn("next_at", F.lead("at").over(steps)).join(left_at, ["tenant_id", "contact_id"], "left")
                .filter("left_at is null or at < left_at").withColumn("until", F.least("next_at", "left_at")))
        row = ["tenant_id", "contact_id", "column_name", "key"]
        moves = (rivals.select(*row, "at", "edit_id", F.lit(None).cast("int").alias("change"))
                 .unionByName(held.select(*row, "at", F.lit(None).cast("bigint").alias("edit_id"), F.lit(1).alias("change")))
                 .unionByName(held.filter("until is not null").select(
                     *row, F.col("until").alias("at"), F.lit(None).cast("bigint").alias("edit_id"), F.lit(-1).alias("change"))))
        now = stored(moves.withColumn("others", holders() - holders("contact_id")).filter("edit_id is not null and others > 0")
                     .select("edit_id"), "taken-values")
        now_count = now.count()
        if taken is None and not now_count or taken is not None and now_count == count and now.join(taken, "edit_id", "left_anti").isEmpty():
            break
        taken, count = now, now_count
    return (asked.join(now.withColumn("taken", F.lit(True)), "edit_id", "left")
            .withColumn("reason", F.when(~F.col("fits"), "invalid").when(F.col("taken"), "taken")).drop("fits", "taken"))


def apply_contact_edits(contacts: DataFrame, edits: DataFrame, judged: DataFrame) -> DataFrame:
    """``contacts`` after the accepted edits out of ``judged`` and the deletions in ``edits``.

    Each contact has the numbers of its ``accepted`` and ``rejected`` edits. A deleted contact
    stays inactive, whatever is edited later.
    """
    columns = ["tenant_id", "contact_id", "edit_id", "edited_at", "edited_by", "action", "column_name", "new_value"]
    log = judged.filter("reason is null").select(*columns).unionByName(edits.filter("action = 'delete'").select(*columns))
    counts = judged.groupBy("tenant_id", "contact_id").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"), F.count("reason").alias("rejected"))
    key = ["tenant_id", "contact_id"]
    new = {c: F.coalesce(f"new_{c}", c) for c in EDITED}
    renamed = F.col("new_first_name").isNotNull() | F.col("new_last_name").isNotNull()
    changed = new | {
        "created_by": F.coalesce("editor", "created_by"),
        "name": F.when(renamed, F.concat(new["first_name"], F.lit(" "), new["last_name"])).otherwise(F.col("name")),
        "is_active": F.col("is_active") & ~F.coalesce("deleted", F.lit(False))}
    return contacts.join(merged_edits(log, "contact_id", EDITED), key, "left").join(counts, key, "left").select(
        *[changed.get(c, F.col(c)).alias(c) for c in contacts.columns],
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("accepted", "rejected")])


def kept_contacts(groups: DataFrame, contacts: DataFrame) -> DataFrame:
    """(tenant_id, contact_id, kept_id) for each contact of ``groups`` (tenant_id, contact_id, group_id).

    A group keeps its lowest active contact, or its lowest if none is active.
    """
    members = groups.select("tenant_id", "contact_id", "group_id").join(
        contacts.select("tenant_id", "contact_id", "is_active"), ["tenant_id", "contact_id"])
    kept = members.groupBy("tenant_id", "group_id").agg(
        F.coalesce(F.min(F.when(F.col("is_active"), F.col("contact_id"))), F.min("contact_id")).alias("kept_id"))
    return members.join(kept, ["tenant_id", "group_id"]).select("tenant_id", "contact_id", "kept_id")


def with_kept_contact(df: DataFrame, kept: DataFrame) -> DataFrame:
    """``df`` with each merged contact_id replaced by the one that is kept."""
    return df.join(kept, ["tenant_id", "contact_id"], "left").select(
        *[F.coalesce("kept_id", c).alias(c) if c == "contact_id" else F.col(c) for c in df.columns])


def listed_contacts(sends: DataFrame, kept: DataFrame) -> DataFrame:
    """Each entry of the recipient lists with the contact_id it names and the kept_id, null if not merged."""
    entries = sends.select("tenant_id", "send_id", F.posexplode(F.split("recipient_ids", ",")).alias("position", "entry"))
    return (entries.withColumn("contact_id", F.trim("entry").try_cast("bigint"))
            .join(kept, ["tenant_id", "contact_id"], "left"))


def with_kept_recipients(sends: DataFrame, listed: DataFrame) -> DataFrame:
    """``sends`` whose recipient lists name kept contacts; order, length and spaces stay."""
    entry = F.when(F.col("kept_id").isNull(), F.col("entry")).otherwise(F.regexp_replace("entry", F.lit("[0-9]+"), F.col("kept_id").cast("string")))
    lists = listed.groupBy("tenant_id", "send_id").agg(
        F.array_sort(F.collect_list(F.struct("position", entry.alias("entry")))).alias("entries"))
    return sends.join(lists, ["tenant_id", "send_id"], "left").select(
        *[F.coalesce(F.array_join("entries.entry", ","), F.col(c)).alias(c) if c == "recipient_ids" else F.col(c) for c in sends.columns])


def merge_summary(kept: DataFrame, responses: DataFrame, listed: DataFrame, contact_tag_map: DataFrame) -> DataFrame:
    """Per kept contact: how many were merged into it, and the answers, sends and tags of all of them."""
    found = [responses.join(kept, ["tenant_id", "contact_id"]).select("tenant_id", "kept_id", F.lit("responses").alias("kind"), F.col("response_id").alias("id")),
             listed.filter("kept_id is not null").select("tenant_id", "kept_id", F.lit("sends").alias("kind"), F.col("send_id").alias("id")),
             contact_tag_map.join(kept, ["tenant_id", "contact_id"]).select("tenant_id", "kept_id", F.lit("tags").alias("kind"), F.col("tag_id").alias("id")),
             kept.filter("contact_id <> kept_id").select("tenant_id", "kept_id", F.lit("merged").alias("kind"), F.col("contact_id").alias("id"))]
    facts = found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3]).distinct()
    return facts.groupBy("tenant_id", F.col("kept_id").alias("contact_id")).agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("merged", "responses", "sends", "tags")])

"""Checks of what no database constraint guards: references between tables, and repeated people."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import distinct_ids
from ..session import spread
from .graph import connected_components

# Table: its own id, and for each column that refers to another table, that table.
REFERENCES = {
    "campaigns": ("campaign_id", {"user_id": "users"}),
    "answer_options": ("option_id", {"campaign_id": "campaigns"}),
    "sends": ("send_id", {"user_id": "users", "campaign_id": "campaigns", "recipient_ids": "contacts"}),
    "responses": ("response_id", {"user_id": "users", "campaign_id": "campaigns", "contact_id": "contacts"}),
    "contact_tag_map": ("tag_map_id", {"contact_id": "contacts", "tag_id": "tags"}),
    "segment_tag_map": ("segment_tag_map_id", {"tag_id": "tags", "segment_id": "segments"}),
}
TARGETS = {"users": "user_id", "campaigns": "campaign_id", "contacts": "contact_id", "tags": "tag_id", "segments": "segment_id"}


def references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(tenant_id, relation, target, id, row_id): every reference, each table read once."""
    def of(name: str) -> DataFrame:
        own, columns = REFERENCES[name]
        table = tables[name]
        if name == "answer_options":  # the shared defaults belong to no campaign
            table = table.filter("not (tenant_id = 1 and campaign_id = 0 and option_id between 1 and 20)")
        if name == "sends":  # few rows with long lists
            table = spread(table.select("tenant_id", own, *columns))
        ids = lambda c: distinct_ids(c) if c == "recipient_ids" else F.array(F.col(c).cast("bigint"))
        stacked = F.explode(F.array(*[F.struct(F.lit(f"{name}.{c}").alias("relation"), F.lit(target).alias("target"), ids(c).alias("ids"))
                                      for c, target in columns.items()]))
        return (table.select("tenant_id", F.col(own).cast("bigint").alias("row_id"), stacked.alias("of"))
                .select("tenant_id", "of.relation", "of.target", F.explode("of.ids").alias("id"), "row_id").filter("id is not null"))

    return reduce(DataFrame.unionByName, map(of, REFERENCES))


def reference_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per tenant and relation with broken references: the rows that hold one, and the missing ids.

    Ids are missing that are referred to and never stored; one aggregate finds them for all
    relations, however often an id is referred to. Inactive records count as present, and rows
    that repeat count once.
    """
    known = reduce(DataFrame.unionByName, [tables[name].select("tenant_id", F.lit(name).alias("target"), F.col(own).cast("bigint").alias("id"))
                                           for name, own in TARGETS.items()]).filter("tenant_id is not null")
    found = references(tables)
    missing = (found.select("tenant_id", "target", "id", F.lit(False).alias("stored")).unionByName(known.withColumn("stored", F.lit(True)))
               .groupBy("tenant_id", "target", "id").agg(F.max("stored").alias("stored")).filter("not stored").alias("m"))
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("tenant_id", "target", "id")]
    broken = found.alias("f").join(missing, same).select("f.*")
    return broken.groupBy("tenant_id", "relation").agg(
        F.count_distinct("row_id").alias("broken_rows"), F.count_distinct("id").alias("missing_ids"))


def contact_duplicate_groups(contacts: DataFrame) -> DataFrame:
    """Contacts of a tenant that share an email or a phone, directly or through others.

    Emails compare trimmed and in lower case, phones by their last ten digits. A contact is
    linked with the lowest id that has its email or phone, so a widely shared one makes as
    many links as it has contacts. ``group_id`` is the group's lowest contact_id.
    """
    email, digits = F.lower(F.trim("email")), F.regexp_replace("phone", "[^0-9]", "")
    keys = F.array(F.when(email.rlike(r"^[^@]+@[^@]*\.[^@]*$"), F.concat(F.lit("@"), email)),
                   F.when(F.length(digits) >= 10, F.right(digits, F.lit(10))))
    known = contacts.select("tenant_id", "contact_id", F.explode(keys).alias("key")).filter("key is not null")
    lowest = known.groupBy("tenant_id", "key").agg(F.min("contact_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    links = known.join(lowest, ["tenant_id", "key"]).select(
        F.struct("tenant_id", F.col("contact_id").alias("id")).alias("a"), F.struct("tenant_id", F.col("first").alias("id")).alias("b"))
    groups = connected_components(links).select(F.col("node.tenant_id").alias("tenant_id"), F.col("node.id").alias("contact_id"),
                                                F.col("component.id").alias("group_id"))
    found = groups.join(contacts.select("tenant_id", "contact_id", "is_active"), ["tenant_id", "contact_id"])
    sizes = found.groupBy("tenant_id", "group_id").agg(F.count("*").alias("members"), F.count_if("is_active").alias("active_members"))
    return found.drop("is_active").join(sizes, ["tenant_id", "group_id"]).select("tenant_id", "contact_id", "group_id", "members", "active_members")

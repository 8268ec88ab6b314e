"""Tags and segments: tag listings, segment membership, audiences and recipient search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import spread
from .common import ANSWER_KEY


def _joined_tags(links: DataFrame, owner: str, tags: DataFrame) -> DataFrame:
    """Per owner: distinct existing tag ids ascending joined by ',' and their names in the same order."""
    names = tags.select("tenant_id", "tag_id", "tag_name").dropDuplicates(["tenant_id", "tag_id"])
    entries = F.array_sort(F.collect_list(F.struct("tag_id", "tag_name")))
    return (links.select("tenant_id", owner, "tag_id").distinct()
            .join(names, ["tenant_id", "tag_id"], "inner")
            .groupBy("tenant_id", owner).agg(entries.alias("e"))
            .select("tenant_id", owner,
                    F.array_join(F.transform("e", lambda s: s["tag_name"]), ",").alias("tag_names"),
                    F.array_join(F.transform("e", lambda s: s["tag_id"].cast("string")), ",").alias("tag_ids")))


def contact_tags(contacts: DataFrame, contact_tag_map: DataFrame, tags: DataFrame) -> DataFrame:
    """Each active contact with the names and ids of its existing tags ('' when none)."""
    active = contacts.filter("is_active").select("tenant_id", "contact_id", "name", "email") \
        .dropDuplicates(["tenant_id", "contact_id"])
    joined = _joined_tags(contact_tag_map.join(active.select("tenant_id", "contact_id"),
                                               ["tenant_id", "contact_id"], "left_semi"), "contact_id", tags)
    return (active.join(joined, ["tenant_id", "contact_id"], "left")
            .select("tenant_id", "contact_id", "name", "email",
                    F.coalesce("tag_names", F.lit("")).alias("tag_names"),
                    F.coalesce("tag_ids", F.lit("")).alias("tag_ids")))


def segment_tags(segments: DataFrame, segment_tag_map: DataFrame, tags: DataFrame) -> DataFrame:
    """Each segment with the names and ids of its existing tags ('' when none)."""
    segs = segments.select("tenant_id", "segment_id", "segment_name").dropDuplicates(["tenant_id", "segment_id"])
    joined = _joined_tags(segment_tag_map, "segment_id", tags)
    return (segs.join(joined, ["tenant_id", "segment_id"], "left")
            .select("tenant_id", "segment_id", "segment_name",
                    F.coalesce("tag_names", F.lit("")).alias("tag_names"),
                    F.coalesce("tag_ids", F.lit("")).alias("tag_ids")))


def tag_matches(contacts: DataFrame, contact_tag_map: DataFrame, segment_tag_map: DataFrame) -> DataFrame:
    """Every (segment, active contact) pair joined through a shared tag, repeated link rows included.

    The segment bridge is the small side of the tag join; when its measured size
    allows, adaptive execution broadcasts it, so a tag held by a large share of
    contacts causes no skewed join partition.
    """
    active = contacts.filter("is_active").select("tenant_id", "contact_id").distinct()
    links = contact_tag_map.select("tenant_id", "tag_id", "contact_id") \
        .join(active, ["tenant_id", "contact_id"], "left_semi")
    return links.join(segment_tag_map.select("tenant_id", "tag_id", "segment_id"), ["tenant_id", "tag_id"], "inner")


def segment_membership(contacts: DataFrame, contact_tag_map: DataFrame, segment_tag_map: DataFrame) -> DataFrame:
    """Distinct (tenant, segment, active contact) members: contacts holding any of the segment's tags."""
    return tag_matches(contacts, contact_tag_map, segment_tag_map).select("tenant_id", "segment_id", "contact_id") \
        .distinct()


def segment_members(segments: DataFrame, contacts: DataFrame, contact_tag_map: DataFrame,
                    segment_tag_map: DataFrame) -> DataFrame:
    """Per segment with members: distinct active members and raw tag matches."""
    pairs = tag_matches(contacts, contact_tag_map, segment_tag_map)
    counts = pairs.groupBy("tenant_id", "segment_id").agg(
        F.count_distinct("contact_id").alias("members"), F.count(F.lit(1)).alias("tag_matches"))
    segs = segments.select("tenant_id", "segment_id", "segment_name").dropDuplicates(["tenant_id", "segment_id"])
    return segs.join(counts, ["tenant_id", "segment_id"], "inner") \
        .select("tenant_id", "segment_id", "segment_name", "members", "tag_matches")


def audience_resolve(direct: DataFrame, chosen_segments: DataFrame, members: DataFrame) -> DataFrame:
    """A campaign's audience: directly chosen contacts plus members of chosen segments, each once.

    ``direct`` holds (tenant, campaign, contact) rows, ``chosen_segments`` (tenant,
    campaign, segment_id) rows and ``members`` (tenant, segment_id, contact) rows.
    Direct ids are kept even if unknown or inactive; ``via_segment`` marks members.

    A member becomes a row for each campaign that chose its segment. Campaigns that chose the
    same segments are few, so they are listed once per segment and members are spread over tasks before they multiply.
    """
    choosing = chosen_segments.groupBy("tenant_id", "segment_id").agg(F.collect_set("campaign_id").alias("campaigns"))
    listed = members.select("tenant_id", "segment_id", "contact_id").join(choosing, ["tenant_id", "segment_id"], "inner")
    via = (spread(listed, "tenant_id", "contact_id")
           .select("tenant_id", "contact_id", F.explode("campaigns").alias("campaign_id"))
           .select(*ANSWER_KEY, F.lit(True).alias("via_segment")))
    both = direct.select(*ANSWER_KEY, F.lit(False).alias("via_segment")).unionByName(via)
    return both.groupBy(*ANSWER_KEY).agg(F.max("via_segment").alias("via_segment"))


def recipient_search(segments: DataFrame, members: DataFrame, contacts: DataFrame, term: str) -> DataFrame:
    """Search box: segments whose name contains ``term`` (with member counts), then active
    contacts whose email contains it. Case is ignored; it is a plain substring test."""
    needle = F.lit(term.lower())
    counts = members.groupBy("tenant_id", "segment_id").agg(F.count_distinct("contact_id").alias("members"))
    segs = (segments.select("tenant_id", "segment_id", "segment_name").dropDuplicates(["tenant_id", "segment_id"])
            .filter(F.lower("segment_name").contains(needle))
            .join(counts, ["tenant_id", "segment_id"], "left")
            .select("tenant_id", F.lit("segment").alias("kind"), F.col("segment_id").alias("id"),
                    F.col("segment_name").alias("label"), F.coalesce("members", F.lit(0)).alias("members")))
    people = (contacts.filter("is_active").filter(F.lower("email").contains(needle))
              .select("tenant_id", F.lit("contact").alias("kind"), F.col("contact_id").alias("id"),
                      F.col("email").alias("label"), F.lit(None).cast("bigint").alias("members")).distinct())
    return segs.unionByName(people)


def label_normalize(tags: DataFrame, segments: DataFrame) -> DataFrame:
    """Tag and segment names trimmed and upper-cased; per tenant and kind the lowest id of
    equal names is accepted, later ones are 'repeated', empty names 'empty'."""
    rows = (tags.select("tenant_id", F.lit("tag").alias("kind"), F.col("tag_id").alias("id"),
                        F.upper(F.trim("tag_name")).alias("name"))
            .unionByName(segments.select("tenant_id", F.lit("segment").alias("kind"),
                                         F.col("segment_id").alias("id"),
                                         F.upper(F.trim("segment_name")).alias("name")))
            .distinct())
    firsts = rows.filter(F.col("name") != "").groupBy("tenant_id", "kind", "name").agg(F.min("id").alias("first_id"))
    out = rows.join(firsts, ["tenant_id", "kind", "name"], "left")
    reason = (F.when(F.coalesce(F.col("name"), F.lit("")) == "", F.lit("empty"))
              .when(F.col("id") != F.col("first_id"), F.lit("repeated")))
    return out.select("tenant_id", "kind", "id", "name", reason.isNull().alias("accepted"), reason.alias("reason"))

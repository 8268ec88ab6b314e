"""Campaigns: sent and latest campaigns, listings, questions and follow-up options."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from ..functions.parsing import distinct_ids, id_list
from ..functions.scoring import followup_question
from ..functions.text import display_name, personalize
from ..sources.schemas import RAW_SCHEMAS
from ..sources.tables import tenant_scan
from .common import CAMPAIGN_KEY
from .responses import tenant_user_scope


def sent_campaigns(campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Campaigns that are sent, not deleted and owned by a user of their tenant (active or not)."""
    return tenant_user_scope(campaigns.filter(F.col("is_sent") & F.col("is_active")), users)


def latest_campaign(campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Each tenant's sent campaign with the highest id: the dashboard's default subject.

    A per-tenant max over a struct is a plain aggregate (combined map-side), not a
    window over the whole table.
    """
    latest = sent_campaigns(campaigns, users).groupBy("tenant_id").agg(
        F.max(F.struct("campaign_id", "campaign_name", "created_at")).alias("c"))
    return latest.select("tenant_id", "c.campaign_id", "c.campaign_name", "c.created_at")


def recent_first(campaigns: DataFrame) -> DataFrame:
    """Active campaigns ranked newest first per tenant; equal times put the higher id first.

    The rank is emitted as a column so consumers need not rely on row order.
    """
    w = Window.partitionBy("tenant_id").orderBy(F.col("created_at").desc(), F.col("campaign_id").desc())
    active = campaigns.filter("is_active").select(*CAMPAIGN_KEY, "created_at").dropDuplicates(CAMPAIGN_KEY)
    return active.withColumn("rank", F.row_number().over(w).cast("bigint"))


def newest_first(df: DataFrame, group_cols: list[str], ts_col: str = "created_at",
                 id_col: str | None = None) -> DataFrame:
    """Rank rows of each group newest first (ties to the higher id), e.g. a campaign's
    responses as its listing shows them. Ranks come from a spread ranking, so one large
    group does not end up in one task."""
    from .ranking import spread_rank
    order = [F.col(ts_col).desc()] + ([F.col(id_col).desc()] if id_col else [])
    return spread_rank(df, group_cols, order)


def score_question_texts(questions: DataFrame, question_id: int = 1) -> DataFrame:
    """Each tenant's text of one question."""
    return (questions.filter(F.col("question_id") == question_id)
            .groupBy("tenant_id").agg(F.min("text").alias("text")))


def question_personalize(campaigns: DataFrame, questions: DataFrame) -> DataFrame:
    """Per campaign, the tenant's score question with the campaign's company name put in."""
    q1 = score_question_texts(questions)
    return (campaigns.select(*CAMPAIGN_KEY, "placeholder_name").dropDuplicates(CAMPAIGN_KEY)
            .join(q1, "tenant_id", "inner")
            .select(*CAMPAIGN_KEY, personalize("text", "placeholder_name").alias("question_1")))


def campaign_mark_sent(campaigns: DataFrame, sends: DataFrame) -> DataFrame:
    """Campaigns with ``is_sent`` set for every campaign having a send; ``changed`` marks flips.

    A stored true is never reset; sends of unknown campaigns are ignored.
    """
    has_send = sends.select(*CAMPAIGN_KEY).distinct().withColumn("has_send", F.lit(True))
    joined = campaigns.join(has_send, CAMPAIGN_KEY, "left")
    sent_now = F.coalesce(F.col("has_send"), F.lit(False))
    return (joined.withColumn("changed", ~F.col("is_sent") & sent_now)
            .withColumn("is_sent", F.col("is_sent") | sent_now)
            .drop("has_send"))


def is_draft(name_col: str = "campaign_name"):
    """A draft campaign has an empty (or blank) name."""
    return F.coalesce(F.trim(F.col(name_col)) == "", F.lit(False))


def draft_purge(campaigns: DataFrame, options: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove draft campaigns and every reason option of theirs.

    Returns the next campaigns table, the next options table and a per-tenant
    summary (campaigns kept and removed, options removed).
    """
    drafts = campaigns.filter(is_draft()).select(*CAMPAIGN_KEY).distinct()
    next_campaigns = campaigns.filter(~is_draft())
    next_options = options.join(drafts, CAMPAIGN_KEY, "left_anti")
    removed_options = options.join(drafts, CAMPAIGN_KEY, "left_semi").groupBy("tenant_id") \
        .agg(F.count(F.lit(1)).alias("options_removed"))
    per_tenant = campaigns.groupBy("tenant_id").agg(
        F.count_if(~is_draft()).alias("campaigns_kept"),
        F.count_if(is_draft()).alias("campaigns_removed"))
    summary = (per_tenant.join(removed_options, "tenant_id", "left")
               .select("tenant_id", "campaigns_kept", "campaigns_removed",
                       F.coalesce("options_removed", F.lit(0)).alias("options_removed")))
    return next_campaigns, next_options, summary


def campaign_build(chosen: DataFrame) -> DataFrame:
    """Fold the options chosen for each campaign into its three follow-up id lists.

    ``chosen`` holds (tenant_id, campaign_id, question_id, option_id) rows. Ids are
    joined ascending with ','; '' when a question has none.
    """
    lists = chosen.groupBy(*CAMPAIGN_KEY).agg(*[
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("question_id") == q, F.col("option_id")))), ",")
        .alias(f"option_ids_{q}") for q in (2, 3, 4)])
    return lists


def followup_options(campaigns: DataFrame, questions: DataFrame, options: DataFrame) -> DataFrame:
    """For every campaign and score 0-10: the routed follow-up question and the options the
    campaign offers for that band.

    An offered id resolves to the tenant's own option, else to the shared default for
    ids 1-20; status is ignored and unresolved ids drop out. Each campaign expands to its
    11 scores in place.
    """
    from .options import resolve_options
    lists = campaigns.select(*CAMPAIGN_KEY, *[distinct_ids(f"option_ids_{q}").alias(f"ids_{q}") for q in (2, 3, 4)]) \
        .dropDuplicates(CAMPAIGN_KEY)
    q = followup_question("score")
    offered = (lists.withColumn("score", F.explode(F.sequence(F.lit(0), F.lit(10))))
               .select(*CAMPAIGN_KEY, "score", q.alias("followup_question_id"),
                       F.explode(F.when(q == 2, F.col("ids_2")).when(q == 3, F.col("ids_3"))
                                 .otherwise(F.col("ids_4"))).alias("option_id")))
    texts = questions.select("tenant_id", F.col("question_id").alias("followup_question_id"),
                             F.col("text").alias("question_text")).dropDuplicates(["tenant_id", "followup_question_id"])
    return (resolve_options(offered, options)
            .join(texts, ["tenant_id", "followup_question_id"], "left")
            .select(*CAMPAIGN_KEY, "score", "followup_question_id", "question_text", "option_id", "label"))


def survey_context(invites: DataFrame, contacts: DataFrame, campaigns: DataFrame,
                   questions: DataFrame, users: DataFrame) -> DataFrame:
    """Per invitation whose contact and campaign exist: contact, campaign, personalised
    score question and the campaign owner's name."""
    people = contacts.select("tenant_id", "contact_id", F.col("name").alias("contact_name"),
                             F.col("email").alias("contact_email")).dropDuplicates(["tenant_id", "contact_id"])
    owners = users.select("tenant_id", F.col("user_id").alias("owner_id"),
                          display_name().alias("sender_name")).dropDuplicates(["tenant_id", "owner_id"])
    camps = (campaigns.select(*CAMPAIGN_KEY, F.col("user_id").alias("owner_id"), "campaign_name", "placeholder_name")
             .dropDuplicates(CAMPAIGN_KEY).join(score_question_texts(questions), "tenant_id", "left")
             .join(owners, ["tenant_id", "owner_id"], "left"))
    return (invites.join(people, ["tenant_id", "contact_id"], "inner")
            .join(camps, CAMPAIGN_KEY, "inner")
            .select(*CAMPAIGN_KEY, "contact_id", "contact_name", "contact_email", "campaign_name",
                    personalize("text", "placeholder_name").alias("question_1"), "sender_name"))


def question_seed(tenants: DataFrame, templates: DataFrame) -> DataFrame:
    """Four starter questions for each new tenant.

    ``tenants`` holds (tenant_id, tenant_name); ``templates`` the starter questions
    (question_id, text, description, kind, choices as JSON array text), a fixed set of
    four rows read once as a scalar subquery and expanded in place for every tenant.
    The tenant's name replaces the company placeholder in question 1; choices become
    ``array<string>``.
    """
    from pyspark.sql.types import ArrayType, StringType
    starter = templates.select(F.collect_list(F.struct("question_id", "text", "description", "kind", "choices"))
                               .alias("t")).scalar()
    rows = tenants.select("tenant_id", "tenant_name", F.inline(starter))
    q1 = F.col("question_id") == 1
    return rows.select(
        "tenant_id", F.col("question_id").cast("int").alias("question_id"),
        F.when(q1, personalize("text", "tenant_name")).otherwise(F.col("text")).alias("text"),
        F.when(q1, personalize("description", "tenant_name")).otherwise(F.col("description")).alias("description"),
        "kind",
        F.coalesce(F.from_json(F.when(F.trim("choices") != "", F.col("choices")), ArrayType(StringType())),
                   F.array().cast("array<string>")).alias("choices"))


def question_validate(questions: DataFrame) -> DataFrame:
    """Question-form rules per question: 'text' and 'description' each of 2-100 characters
    (code points) after trimming. ``errors`` lists the broken rules in that order."""
    from ..functions.rules import errors_column, length_between
    rules = [("text", length_between(F.trim("text"), 2, 100)),
             ("description", length_between(F.trim("description"), 2, 100))]
    errors = errors_column(rules)
    return questions.select("tenant_id", "question_id", (errors == "").alias("valid"),
                            errors.alias("errors")).distinct()


def stored_campaigns(spark: SparkSession, stores: str, tenants: Iterable[int] | None = None) -> DataFrame:
    """Campaigns of all tenants' stores, or of chosen tenants', in typed form.

    The application keeps flags as text: sent_status '0' is a sent campaign, status '1' an
    active one. Option ids become lists in their stored order, repeats included.
    """
    lists, flags = ["option_ids_2", "option_ids_3", "option_ids_4"], {"is_sent": "sent_status", "is_active": "status"}
    fields = [StructField(flags.get(f.name, f.name), StringType()) if f.name in flags else f for f in RAW_SCHEMAS["campaigns"].fields]
    rows = tenant_scan(spark, stores, "campaigns", tenants, StructType(fields))
    return rows.select("tenant_id", "campaign_id", "user_id", "campaign_name", "placeholder_name", *[id_list(c).alias(c) for c in lists],
                       (F.col("sent_status") == "0").alias("is_sent"), (F.col("status") == "1").alias("is_active"), "created_at")

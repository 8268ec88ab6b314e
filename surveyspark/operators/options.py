"""Reason options: shared defaults, tenant catalogs, label lookups and option upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.parsing import distinct_ids
from .common import CAMPAIGN_KEY

# The operator tenant holds the shared default options: ids 1-20 of tenant 1, campaign 0.
DEFAULTS_TENANT = 1
DEFAULT_ID_MAX = 20


def default_options(options: DataFrame) -> DataFrame:
    """The shared default options (at most 20 rows: ids 1-20 of the operator tenant)."""
    return (options.filter((F.col("tenant_id") == DEFAULTS_TENANT) & (F.col("campaign_id") == 0)
                           & F.col("option_id").between(1, DEFAULT_ID_MAX))
            .dropDuplicates(["option_id"]))


def resolve_options(df: DataFrame, options: DataFrame, id_col: str = "option_id",
                    keep_unresolved: bool = False) -> DataFrame:
    """Add ``label`` and ``source`` for option ids of ``df``: the tenant's own row of that id,
    else the shared default for ids 1-20. Unresolved ids drop out unless kept.

    The defaults side has at most 20 rows, so it is broadcast; the tenant side is an
    equi-join on (tenant_id, option_id) whose strategy adaptive execution picks.
    """
    own = options.select("tenant_id", F.col("option_id").alias(id_col), F.col("label").alias("own_label")) \
        .dropDuplicates(["tenant_id", id_col])
    defaults = default_options(options).select(F.col("option_id").alias(id_col), F.col("label").alias("default_label"))
    joined = df.join(own, ["tenant_id", id_col], "left").join(F.broadcast(defaults), id_col, "left")
    out = joined.withColumn("label", F.coalesce("own_label", "default_label")) \
        .withColumn("source", F.when(F.col("own_label").isNotNull(), F.lit("tenant"))
                    .when(F.col("default_label").isNotNull(), F.lit("default")))
    if not keep_unresolved:
        out = out.filter(F.col("source").isNotNull())
    return out.drop("own_label", "default_label")


def with_reason_labels(df: DataFrame, options: DataFrame, lists: DataFrame | None = None,
                       reasons_col: str = "reason_ids", out_col: str = "reasons") -> DataFrame:
    """Add the chosen reasons of each row as one ',' joined label string.

    Ids are de-duplicated; an id resolves to the tenant's own option, else to the shared
    default for ids 1-20; unknown ids drop out. Tenant options (ids 21 and up) come first
    by id, then shared defaults in the order chosen; '' when none resolve. Each distinct
    list of a tenant is resolved once. ``lists`` is a table with at least the lists of
    ``df``: pass the stored responses where ``df`` is costly to compute twice.
    """
    chosen = (df if lists is None else lists).select("tenant_id", reasons_col).distinct()
    ids = chosen.select("tenant_id", reasons_col, F.posexplode(distinct_ids(reasons_col)).alias("pos", "option_id"))
    own = F.col("option_id") > DEFAULT_ID_MAX
    entry = F.struct(F.when(own, 0).otherwise(1).alias("g"),
                     F.when(own, F.col("option_id")).otherwise(F.col("pos")).alias("k"), "label")
    labels = (resolve_options(ids, options).groupBy("tenant_id", reasons_col)
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["label"]), ",").alias(out_col)))
    return (df.join(labels, ["tenant_id", reasons_col], "left")
            .withColumn(out_col, F.coalesce(out_col, F.lit(""))))


def with_campaign_reasons(df: DataFrame, options: DataFrame, lists: DataFrame | None = None,
                          in_place: bool = False) -> DataFrame:
    """Add ``reasons`` as :func:`with_reason_labels` does, for rows that have a campaign.

    A campaign's answers choose among few options, so their labels are looked up in one map of
    its campaign, and ``df`` is not shuffled by its lists. With ``in_place`` on, the maps are
    sent to every task, and rows stay where they are.
    """
    chosen = (df if lists is None else lists).select(*CAMPAIGN_KEY, "reason_ids").distinct()
    ids = chosen.select(*CAMPAIGN_KEY, F.explode(distinct_ids("reason_ids")).alias("option_id")).distinct()
    labels = resolve_options(ids, options).groupBy(*CAMPAIGN_KEY) \
        .agg(F.map_from_entries(F.collect_list(F.struct("option_id", "label"))).alias("_labels"))
    own = F.sort_array(F.filter("_ids", lambda i: i > DEFAULT_ID_MAX))
    shared = F.filter("_ids", lambda i: i <= DEFAULT_ID_MAX)
    names = F.transform(F.concat(own, shared), lambda i: F.try_element_at("_labels", i))
    return (df.join(F.broadcast(labels) if in_place else labels, CAMPAIGN_KEY, "left")
            .withColumn("_ids", distinct_ids("reason_ids"))
            .withColumn("reasons", F.array_join(names, ",")).drop("_ids", "_labels"))


def reason_labels(clean: DataFrame, options: DataFrame, lists: DataFrame | None = None) -> DataFrame:
    """Per clean response, its chosen reasons as one ',' joined label string."""
    return with_reason_labels(clean.select("tenant_id", "response_id", "reason_ids"), options, lists) \
        .select("tenant_id", "response_id", "reasons")


def option_catalog(options: DataFrame, campaigns: DataFrame, active_only: bool = False) -> DataFrame:
    """Per tenant with a campaign: the shared defaults plus its own options, its own row
    winning on equal ids. Inactive options are kept unless ``active_only`` (the option
    editor's view, which shows only active defaults)."""
    tenants = campaigns.select("tenant_id").distinct()
    # The shared defaults (at most 20) as one array, a scalar subquery evaluated once.
    defaults = default_options(options).select(
        F.collect_list(F.struct("option_id", "label", "is_active")).alias("d")).scalar()
    own = options.select("tenant_id", "option_id", "label", "is_active").dropDuplicates(["tenant_id", "option_id"]) \
        .join(tenants, "tenant_id", "left_semi")
    shared = (tenants.select("tenant_id", F.inline(defaults))
              .join(own.select("tenant_id", "option_id"), ["tenant_id", "option_id"], "left_anti"))
    if active_only:
        shared = shared.filter("is_active")
    return (own.withColumn("source", F.lit("tenant"))
            .unionByName(shared.withColumn("source", F.lit("default")))
            .select("tenant_id", "option_id", "source", "label", "is_active"))


def option_editor_list(campaigns: DataFrame, options: DataFrame) -> DataFrame:
    """What the survey editor shows for each campaign: active shared defaults, and its own options.

    Its own are all it has, active or not; they belong to question 2, 3 or else 4.
    """
    shared = (F.col("tenant_id") == 1) & (F.col("campaign_id") == 0) & F.col("option_id").between(1, 20)
    defaults = options.filter(shared & F.col("is_active")).select(F.collect_list(F.struct("option_id", "label"))).scalar()  # 20 at most
    offered = campaigns.select(*CAMPAIGN_KEY, F.lit("default").alias("source"), F.inline(defaults)).withColumn("question_id", F.lit(None).cast("int"))
    own = options.filter(~shared).join(campaigns.select(*CAMPAIGN_KEY), CAMPAIGN_KEY).select(
        *CAMPAIGN_KEY, F.lit("campaign").alias("source"), "option_id", "label",
        F.when(F.col("question_id").isin(2, 3), F.col("question_id")).otherwise(4).alias("question_id"))
    return offered.unionByName(own).select(*CAMPAIGN_KEY, "source", "option_id", "question_id", "label")


def options_by_question(options: DataFrame) -> DataFrame:
    """Options grouped under follow-up question 2, 3 or (anything else) 4 per campaign,
    with counts, ids ascending joined by ',' and labels in the same order joined by '|'."""
    group = F.when(F.col("question_id").isin(2, 3), F.col("question_id")).otherwise(F.lit(4)).cast("int")
    rows = options.withColumn("question_id", group)
    entries = F.array_sort(F.collect_list(F.struct("option_id", "label")))
    return (rows.groupBy(*CAMPAIGN_KEY, "question_id")
            .agg(F.count(F.lit(1)).alias("options"), F.count_if("is_active").alias("active"), entries.alias("e"))
            .select(*CAMPAIGN_KEY, "question_id", "options", "active",
                    F.array_join(F.transform("e", lambda s: s["option_id"].cast("string")), ",").alias("option_ids"),
                    F.array_join(F.transform("e", lambda s: s["label"]), "|").alias("labels")))


def option_names_by_creator(options: DataFrame) -> DataFrame:
    """Per tenant and creating user: how many options they made and the distinct labels,
    sorted and joined with '|'."""
    return (options.groupBy("tenant_id", "created_by")
            .agg(F.count(F.lit(1)).alias("options"),
                 F.array_join(F.array_sort(F.collect_set("label")), "|").alias("labels")))


def option_validate(options: DataFrame) -> DataFrame:
    """Option-form rules per option: 'length' (trimmed label of 5-20 code points) and
    'unique' (no other option of the tenant has the same trimmed, lower-cased label)."""
    key = F.lower(F.trim("label"))
    counts = options.filter(F.col("label").isNotNull()).groupBy("tenant_id", key.alias("label_key")) \
        .agg(F.count(F.lit(1)).alias("uses"))
    df = options.withColumn("label_key", key).join(counts, ["tenant_id", "label_key"], "left")
    length_ok = F.char_length(F.trim("label")).between(5, 20)
    unique_ok = F.col("label").isNotNull() & (F.col("uses") == 1)
    errors = F.concat_ws(",", F.when(~F.coalesce(length_ok, F.lit(False)), F.lit("length")),
                         F.when(~F.coalesce(unique_ok, F.lit(False)), F.lit("unique")))
    return df.select("tenant_id", "option_id", (errors == "").alias("valid"), errors.alias("errors"))


def option_carry_forward(options: DataFrame, targets: DataFrame) -> DataFrame:
    """New options for each target campaign: labels its tenant's other campaigns used for
    questions 2-4 that the target lacks for the same question (compared trimmed and
    lower-cased; the smallest trimmed spelling kept). New ids continue after the
    tenant's highest option id, ranked by (question_id, lower-cased label)."""
    tenant_opts = options.filter((F.col("campaign_id") > 0) & F.col("question_id").isin(2, 3, 4))
    target = targets.select(*CAMPAIGN_KEY).withColumnRenamed("campaign_id", "target_id")
    key = F.lower(F.trim("label"))
    candidates = (tenant_opts.join(target, "tenant_id", "inner").filter(F.col("campaign_id") != F.col("target_id"))
                  .groupBy("tenant_id", "target_id", "question_id", key.alias("label_key"))
                  .agg(F.min(F.trim("label")).alias("label")))
    present = (tenant_opts.join(target, "tenant_id", "inner").filter(F.col("campaign_id") == F.col("target_id"))
               .select("tenant_id", "target_id", "question_id", key.alias("label_key")).distinct())
    new = candidates.join(present, ["tenant_id", "target_id", "question_id", "label_key"], "left_anti")
    top = options.groupBy("tenant_id").agg(F.max("option_id").alias("top_id"))
    w = Window.partitionBy("tenant_id").orderBy("question_id", "label_key", "target_id")
    return (new.join(top, "tenant_id", "left")
            .withColumn("option_id", F.coalesce("top_id", F.lit(0)) + F.row_number().over(w))
            .select("tenant_id", "option_id", F.col("target_id").alias("campaign_id"), "question_id", "label"))

"""Response intake: validating posted answers and keeping each contact's first answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import clean_score, has_integer_tokens
from ..functions.scoring import band
from .common import ANSWER_KEY, CAMPAIGN_KEY

# Columns of a stored (kept) response.
STORE_COLUMNS = ["tenant_id", "response_id", "campaign_id", "contact_id", "user_id", "score", "band",
                 "reason_ids", "location", "created_at"]


def with_intake_checks(submissions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Posted rows with ``score`` as int (null when not digits 0-10) and ``valid``: a valid
    score, at least one reason and all reasons integer ids, and an active campaign."""
    live = campaigns.filter("is_active").select(*CAMPAIGN_KEY).distinct().withColumn("_live", F.lit(True))
    checked = submissions.join(live, CAMPAIGN_KEY, "left")
    score = clean_score("score")
    return (checked.withColumn("valid", score.isNotNull() & has_integer_tokens("reason_ids")
                               & F.coalesce(F.col("_live"), F.lit(False)))
            .withColumn("score", score).drop("_live"))


def intake_batch(submissions: DataFrame, campaigns: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Status of every distinct posted row: 'accepted', 'repeat' or 'invalid'.

    Among valid rows, the earliest per (tenant, campaign, contact) by created_at, then
    lowest response_id, is accepted, unless the store already holds an answer for that
    key: a stored answer is never replaced, so it stays the accepted one. Accepted rows
    carry their band; ``new`` marks accepted rows not yet in the store.
    """
    rows = with_intake_checks(submissions.dropDuplicates(["tenant_id", "response_id"]), campaigns)
    firsts = (rows.filter("valid").groupBy(*ANSWER_KEY)
              .agg(F.min(F.struct("created_at", "response_id")).alias("_f"))
              .select(*ANSWER_KEY, F.col("_f.response_id").alias("_first_id")))
    if stored is not None:
        kept = stored.groupBy(*ANSWER_KEY).agg(F.min("response_id").alias("_stored_id"))
        firsts = firsts.join(kept, ANSWER_KEY, "full").select(
            *ANSWER_KEY, F.coalesce("_stored_id", "_first_id").alias("_first_id"),
            F.col("_stored_id").isNotNull().alias("_in_store"))
    else:
        firsts = firsts.withColumn("_in_store", F.lit(False))
    out = rows.join(firsts, ANSWER_KEY, "left")
    accepted = F.col("valid") & (F.col("response_id") == F.col("_first_id"))
    status = F.when(~F.col("valid"), F.lit("invalid")).when(accepted, F.lit("accepted")).otherwise(F.lit("repeat"))
    return (out.withColumn("status", status)
            .withColumn("score", F.when(F.col("valid"), F.col("score")))
            .withColumn("band", F.when(F.col("status") == "accepted", band("score")))
            .withColumn("new", (F.col("status") == "accepted") & ~F.coalesce(F.col("_in_store"), F.lit(False)))
            .drop("_first_id", "_in_store"))

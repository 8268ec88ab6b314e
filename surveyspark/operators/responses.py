"""Posted responses: validation, scoring, first-response selection and scoping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import clean_score, has_integer_tokens, nonblank
from ..functions.scoring import band, followup_question, report_priority
from .common import ANSWER_KEY, in_dates

# Columns a clean response carries beyond its (tenant, campaign, contact) key.
CLEAN_PAYLOAD = ["created_at", "response_id", "user_id", "score", "reason_ids", "location"]


def scored(responses: DataFrame) -> DataFrame:
    """Responses with ``score`` replaced by the validated integer score (null when invalid)."""
    return responses.withColumn("score", clean_score("score"))


def clean_responses(responses: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One response per (tenant, campaign, contact): its first valid answer.

    Valid means the trimmed score is digits only with value 0-10. The first is the
    earliest by ``created_at``, ties to the lowest ``response_id``; invalid rows never
    block a later valid one, and exact duplicate rows collapse into one. The
    selection is an aggregate on the answer key, so it combines map-side and a hot
    campaign spreads over its contacts.
    """
    payload = list(payload or CLEAN_PAYLOAD)
    order = ["created_at", "response_id"]
    rest = [c for c in payload if c not in order]
    valid = scored(responses).filter(F.col("score").isNotNull())
    first = valid.groupBy(*ANSWER_KEY).agg(F.min(F.struct(*order, *rest)).alias("first"))
    return first.select(*ANSWER_KEY, *[F.col(f"first.{c}").alias(c) for c in order + rest])


def first_response(responses: DataFrame) -> DataFrame:
    """The first valid answer per (tenant, campaign, contact) with its integer score."""
    return clean_responses(responses, ["created_at", "response_id", "score"]).select(
        *ANSWER_KEY, "response_id", "score", "created_at")


def score_band(responses: DataFrame) -> DataFrame:
    """Every distinct posted response with its integer score and band (null when invalid)."""
    s = clean_score("score")
    return responses.select("tenant_id", "response_id", s.alias("score"), band(s).alias("band")).distinct()


def followup_route(responses: DataFrame) -> DataFrame:
    """Validly scored responses with the follow-up question of their band and its priority."""
    s = clean_score("score")
    return (responses.select("tenant_id", "response_id", s.alias("score"))
            .filter(F.col("score").isNotNull())
            .select("tenant_id", "response_id", "score",
                    followup_question("score").alias("followup_question_id"),
                    report_priority("score").alias("priority"))
            .distinct())


def response_validate(responses: DataFrame) -> DataFrame:
    """Answer-form rules per distinct response: 'score' (integer 0-10) and 'reasons'
    (at least one reason, all integer ids). ``errors`` lists the broken rules."""
    score_ok = clean_score("score").isNotNull()
    reasons_ok = has_integer_tokens("reason_ids")
    errors = F.concat_ws(",", F.when(~score_ok, F.lit("score")), F.when(~reasons_ok, F.lit("reasons")))
    return responses.select("tenant_id", "response_id", (errors == "").alias("valid"),
                            errors.alias("errors")).distinct()


def tenant_user_scope(df: DataFrame, users: DataFrame, owner_col: str = "user_id") -> DataFrame:
    """Rows owned by a user of the same tenant, active or not; unknown owners drop out.

    A left semi join: the users side is the small one and adaptive execution
    broadcasts it when its measured size allows.
    """
    owners = users.select("tenant_id", F.col("user_id").alias(owner_col))
    return df.join(owners, ["tenant_id", owner_col], "left_semi")


def date_window(df: DataFrame, start, end, ts: str = "created_at") -> DataFrame:
    """Rows whose UTC date is in [start, end], both inclusive (pushed down to the scan)."""
    return df.filter(in_dates(ts, start, end))


def response_source_ip(responses: DataFrame) -> DataFrame:
    """The client address of each distinct response: the first non-blank of client address,
    forwarded-for list (taken whole) and remote address, trimmed; ``source`` names it."""
    picks = [("client_ip", "client"), ("forwarded_for", "forwarded"), ("remote_addr", "remote")]
    ip = F.coalesce(*[F.when(nonblank(c), F.trim(F.col(c))) for c, _ in picks])
    source = F.coalesce(*[F.when(nonblank(c), F.lit(name)) for c, name in picks])
    return responses.select("tenant_id", "response_id", ip.alias("source_ip"), source.alias("source")).distinct()

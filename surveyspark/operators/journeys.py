"""What happened to a contact in order: invitations, answers, and the answers after them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.scoring import band
from .common import ANSWER_KEY
from .sends import send_recipients


def answered_sends(clean: DataFrame, sends: DataFrame) -> DataFrame:
    """Every listed recipient and every clean response, each with the send it belongs to.

    Sends and answers of a contact in a campaign form one timeline. A response takes the last
    send before it (or at the same time), carried forward in one pass, so no send is joined
    with every answer. Columns: tenant_id, send_id (null for an answer before any send),
    answers (0 for a recipient, 1 for a response), reminded (the send was not the contact's first).
    """
    listed = send_recipients(sends, "created_at").select(*ANSWER_KEY, "created_at", F.lit(0).alias("answers"), "send_id")
    given = clean.select(*ANSWER_KEY, "created_at", F.lit(1).alias("answers"), F.lit(None).cast("bigint").alias("send_id"))
    so_far = Window.partitionBy(*ANSWER_KEY).orderBy("created_at", "answers", "send_id").rowsBetween(Window.unboundedPreceding, 0)
    return listed.unionByName(given).select(
        "tenant_id", F.last("send_id", ignorenulls=True).over(so_far).alias("send_id"), "answers",
        (F.count("send_id").over(so_far) > 1).alias("reminded"))


def send_wave_results(clean: DataFrame, sends: DataFrame) -> DataFrame:
    """Per send: its recipients and answers, and how many of both were reminded contacts."""
    count = lambda answers, reminded=F.lit(True): F.count_if((F.col("answers") == answers) & reminded)
    waves = answered_sends(clean, sends).filter("send_id is not null").groupBy("tenant_id", "send_id").agg(
        count(0).alias("recipients"), count(0, F.col("reminded")).alias("reminded"),
        count(1).alias("answers"), count(1, F.col("reminded")).alias("reminded_answers"))
    numbers = ["recipients", "reminded", "answers", "reminded_answers"]
    return (sends.select("tenant_id", "send_id", "campaign_id").join(waves, ["tenant_id", "send_id"], "left")
            .select("tenant_id", "send_id", "campaign_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers])
            .withColumn("answer_rate", F.when(F.col("recipients") > 0, 100.0 * F.col("answers") / F.col("recipients"))))


def loyalty_migration(clean: DataFrame) -> DataFrame:
    """Per tenant, moves of contacts from the band of one clean response to that of their next."""
    steps = Window.partitionBy("tenant_id", "contact_id").orderBy("created_at", "response_id")
    moves = (clean.withColumn("to_band", band("score")).withColumn("from_band", F.lag("to_band").over(steps))
             .filter("from_band is not null").groupBy("tenant_id", "from_band", "to_band")
             .agg(F.count("*").alias("moves"), F.count_distinct("contact_id").alias("contacts")))
    out_of = F.sum("moves").over(Window.partitionBy("tenant_id", "from_band"))
    return moves.withColumn("share", 100.0 * F.col("moves") / out_of)


def invitation_fatigue(clean: DataFrame, sends: DataFrame) -> DataFrame:
    """Per tenant and invitation number: how many contacts were invited so often, answered, and how they scored.

    The first send of a campaign to a contact is an invitation, later ones are reminders.
    """
    first = F.min(F.struct("created_at", "send_id")).alias("first")
    invited = send_recipients(sends, "created_at").groupBy(*ANSWER_KEY).agg(first)
    in_order = Window.partitionBy("tenant_id", "contact_id").orderBy("first.created_at", "campaign_id")
    numbered = invited.withColumn("invitation_no", F.row_number().over(in_order).cast("bigint"))
    answered, score = F.count("score"), F.col("score")
    return (numbered.join(clean.select(*ANSWER_KEY, "score"), ANSWER_KEY, "left").groupBy("tenant_id", "invitation_no")
            .agg(F.count("*").alias("invited"), answered.alias("answered"), (100.0 * answered / F.count("*")).alias("answer_rate"),
                 F.when(answered > 0, 100.0 * (F.count_if(score >= 9) - F.count_if(score <= 6)) / answered).alias("nps")))

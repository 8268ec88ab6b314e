"""Sends and their recipient lists: recipients, send matching, outbox and invitations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import distinct_ids, id_list, nonblank
from ..functions.text import display_name
from ..functions.timefmt import duration_label, seconds_between
from ..session import spread
from .common import ANSWER_KEY, CAMPAIGN_KEY, by_contact

# Subject used when a send request gives none.
DEFAULT_SUBJECT = "What did you think about NPS"


def send_recipients(sends: DataFrame, *extra: str) -> DataFrame:
    """One row per (send, listed contact id); repeats inside one list collapse.

    Lists are passed on as rows, never as arrays, so a six-figure list is spread
    over the shuffle of whatever consumes it. Sends are few and their lists long, so they
    are spread over tasks first: one file of sends can list many millions of ids.
    """
    lists = spread(sends.select(*CAMPAIGN_KEY, "send_id", "recipient_ids", *extra))
    return lists.select(*CAMPAIGN_KEY, "send_id", *extra,
                        F.explode(distinct_ids("recipient_ids")).alias("contact_id"))


def invitations(sends: DataFrame) -> DataFrame:
    """Distinct (tenant, campaign, contact) invited by any send."""
    return send_recipients(sends).select(*ANSWER_KEY).distinct()


def distinct_recipients(sends: DataFrame) -> DataFrame:
    """Per campaign having sends: distinct listed ids over all its sends (unknown and
    inactive ids count) and the number of sends."""
    counts = sends.groupBy(*CAMPAIGN_KEY).agg(F.count(F.lit(1)).alias("sends"))
    reached = (send_recipients(sends).groupBy(*CAMPAIGN_KEY)
               .agg(F.count_distinct("contact_id").alias("recipients")))
    return (counts.join(reached, CAMPAIGN_KEY, "left")
            .select(*CAMPAIGN_KEY, F.coalesce("recipients", F.lit(0)).alias("recipients"), "sends"))


def recipient_counts(sends: DataFrame, by: list[str]) -> DataFrame:
    """Distinct listed ids per ``by`` group (a campaign or a tenant)."""
    return send_recipients(sends).groupBy(*by).agg(F.count_distinct("contact_id").alias("recipients"))


def first_send_of_contact(sends: DataFrame, dealt: bool = False) -> DataFrame:
    """Per (tenant, campaign, contact): the lowest send_id listing the contact, and its time.

    Both come from one hash aggregate over the exploded lists (``min`` and ``min_by``
    on fixed-width values), so the send time needs no join back to the sends. With ``dealt``
    on, the rows lie as :func:`by_contact` deals them.
    """
    listed = send_recipients(sends, "created_at")
    return ((by_contact(listed) if dealt else listed).groupBy(*ANSWER_KEY)
            .agg(F.min("send_id").alias("send_id"), F.min_by("created_at", "send_id").alias("sent_at")))


def response_send_match(clean: DataFrame, sends: DataFrame, dealt: bool = False) -> DataFrame:
    """Each clean response with the first send of its campaign that lists its contact
    exactly (null when none). Not an as-of match: a later send can match.

    With ``dealt`` on, ``clean`` lies as :func:`by_contact` deals it, and stays so.
    """
    if not dealt:
        return clean.join(first_send_of_contact(sends), ANSWER_KEY, "left")
    first = first_send_of_contact(sends, dealt=True).select(
        F.col("tenant_id").alias("_tenant"), F.col("contact_id").alias("_contact"),
        F.col("campaign_id").alias("_campaign"), "send_id", "sent_at")
    # The campaign is compared as a range: as a third join key it would have both sides shuffled
    # again. Id lists are far longer than the size of their file suggests, so never broadcast.
    same = ((F.col("tenant_id") == F.col("_tenant")) & (F.col("contact_id") == F.col("_contact"))
            & F.col("campaign_id").between(F.col("_campaign"), F.col("_campaign")))
    return clean.join(first.hint("merge"), same, "left").drop("_tenant", "_contact", "_campaign")


def with_latency(matched: DataFrame) -> DataFrame:
    """Signed whole seconds from the matched send to the response, and its label."""
    secs = seconds_between("sent_at", "created_at")
    return matched.withColumn("latency_seconds", secs).withColumn("latency", duration_label("latency_seconds"))


def campaign_recipients(sends: DataFrame, contacts: DataFrame) -> DataFrame:
    """Distinct active contacts listed by any send of a campaign, with name and email."""
    active = contacts.filter("is_active").select("tenant_id", "contact_id", "name", "email") \
        .dropDuplicates(["tenant_id", "contact_id"])
    return invitations(sends).join(active, ["tenant_id", "contact_id"], "inner") \
        .select(*ANSWER_KEY, "name", "email")


def recipient_send_status(recipients: DataFrame, outbox: DataFrame) -> DataFrame:
    """'In Progress' when the recipient's email (trimmed, lower case) waits in its campaign's
    outbox, else 'sent'. The outbox of one campaign never affects another."""
    queued = outbox.select(*CAMPAIGN_KEY, F.lower(F.trim("email")).alias("email_key")) \
        .filter(F.col("email_key").isNotNull()).distinct().withColumn("queued", F.lit(True))
    keyed = recipients.withColumn("email_key", F.lower(F.trim("email")))
    return (keyed.join(queued, CAMPAIGN_KEY + ["email_key"], "left")
            .select(*ANSWER_KEY, F.when(F.col("queued"), F.lit("In Progress")).otherwise(F.lit("sent"))
                    .alias("status")))


def send_log_build(requests: DataFrame) -> DataFrame:
    """One send-log row per request: subject and message as given, and the sorted distinct
    recipient ids taken before any active-contact filter."""
    ids = F.array_sort(distinct_ids("recipient_ids"))
    return requests.select("tenant_id", "send_id", "campaign_id", "subject", "message",
                           F.array_join(ids, ",").alias("recipient_list"),
                           F.size(ids).cast("bigint").alias("recipients"))


def outbox_build(requests: DataFrame, contacts: DataFrame, users: DataFrame) -> DataFrame:
    """One queued message per request and active recipient; nothing is delivered.

    The subject falls back to the default when blank; sender address and name come
    from the requesting user (null when unknown). Recipients meet their contacts as ids
    only; what a request says is added last.
    """
    active = contacts.filter("is_active").select("tenant_id", "contact_id", F.trim("email").alias("email")) \
        .dropDuplicates(["tenant_id", "contact_id"])
    senders = users.select("tenant_id", "user_id", F.col("email").alias("from_email"),
                           display_name().alias("from_name")).dropDuplicates(["tenant_id", "user_id"])
    subject = F.when(nonblank("subject"), F.trim("subject")).otherwise(F.lit(DEFAULT_SUBJECT))
    said = (requests.select("tenant_id", "send_id", "user_id", subject.alias("subject"), F.col("message").alias("body"))
            .join(senders, ["tenant_id", "user_id"], "left"))
    return (send_recipients(requests).join(active, ["tenant_id", "contact_id"], "inner")
            .join(said, ["tenant_id", "send_id"], "inner")
            .select("tenant_id", "send_id", "campaign_id", "contact_id", "email", "subject",
                    "from_email", "from_name", "body", F.col("user_id").alias("updated_by")))


def invitation_status(invites: DataFrame, campaigns: DataFrame, responses: DataFrame) -> DataFrame:
    """Per (tenant, campaign, contact) invitation: 'invalid' when the campaign is missing or
    deleted, else 'answered' when the contact has a validly scored response, else 'open'."""
    from .responses import scored
    live = campaigns.filter("is_active").select(*CAMPAIGN_KEY).distinct().withColumn("live", F.lit(True))
    answered = scored(responses).filter(F.col("score").isNotNull()).select(*ANSWER_KEY).distinct() \
        .withColumn("answered", F.lit(True))
    status = (F.when(F.col("live").isNull(), F.lit("invalid"))
              .when(F.col("answered"), F.lit("answered")).otherwise(F.lit("open")))
    return (invites.select(*ANSWER_KEY).join(live, CAMPAIGN_KEY, "left").join(answered, ANSWER_KEY, "left")
            .select(*ANSWER_KEY, status.alias("status")))


def nonresponders(sent: DataFrame, sends: DataFrame, contacts: DataFrame, responses: DataFrame) -> DataFrame:
    """Active invited contacts of sent campaigns with no validly scored response: a reminder audience."""
    from .responses import scored
    active = contacts.filter("is_active").select("tenant_id", "contact_id", "email") \
        .dropDuplicates(["tenant_id", "contact_id"])
    answered = scored(responses).filter(F.col("score").isNotNull()).select(*ANSWER_KEY)
    invited = invitations(sends).join(sent.select(*CAMPAIGN_KEY), CAMPAIGN_KEY, "left_semi")
    return (invited.join(answered, ANSWER_KEY, "left_anti")
            .join(active, ["tenant_id", "contact_id"], "inner")
            .select(*ANSWER_KEY, "email"))


def send_validate(sends: DataFrame, users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Send-form rules per send: 'sender_email', 'sender_name', 'recipients', 'campaign'."""
    from ..functions.rules import EMAIL_AT_DOT_PATTERN, errors_column, length_between
    senders = users.select("tenant_id", "user_id", F.col("email").alias("sender_email"),
                           display_name().alias("sender_name")).dropDuplicates(["tenant_id", "user_id"])
    known = campaigns.select(*CAMPAIGN_KEY).distinct().withColumn("known", F.lit(True))
    df = sends.join(senders, ["tenant_id", "user_id"], "left").join(known, CAMPAIGN_KEY, "left")
    rules = [
        ("sender_email", length_between(F.col("sender_email"), 6, 50)
         & F.col("sender_email").rlike(EMAIL_AT_DOT_PATTERN)),
        ("sender_name", length_between(F.col("sender_name"), 3, 50)),
        ("recipients", F.size(id_list("recipient_ids")) > 0),
        ("campaign", F.coalesce(F.col("known"), F.lit(False))),
    ]
    errors = errors_column(rules)
    return df.select("tenant_id", "send_id", (errors == "").alias("valid"), errors.alias("errors"))

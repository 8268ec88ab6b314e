"""Follow-up jobs: service-recovery queues and per-campaign response funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.campaigns import newest_first, sent_campaigns
from ..operators.common import ANSWER_KEY, CAMPAIGN_KEY
from ..operators.options import with_reason_labels
from ..operators.ranking import spread_rank
from ..operators.responses import clean_responses
from ..operators.sends import invitations, response_send_match, with_latency
from ..session import use_utc
from ..sources.tables import read_table
from .sqlparts import CLEAN_RESPONSES_CTE, SEND_RECIPIENTS_CTE, SENT_CAMPAIGNS_CTE, band_sql


def _t(spark: SparkSession, root: str, *names: str):
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def detractor_followup_queue(spark: SparkSession, root: str) -> DataFrame:
    """Detractors of every sent campaign to call back, newest first within the campaign.

    One row per clean detractor response (score 0-6) of a sent campaign, with the
    contact's name and email when the contact is still active, the chosen reasons as
    labels, and ``rank`` 1 for the newest answer of the campaign (ties to the lower
    response_id). Ranks are computed without funnelling a campaign into one task.
    """
    responses, campaigns, users, contacts, options = _t(
        spark, root, "responses", "campaigns", "users", "contacts", "answer_options")
    sent = sent_campaigns(campaigns, users).select(*CAMPAIGN_KEY).distinct()
    detractors = (clean_responses(responses.join(sent, CAMPAIGN_KEY, "left_semi"))
                  .filter(F.col("score") <= 6))
    active = contacts.filter("is_active").select("tenant_id", "contact_id", "name", "email") \
        .dropDuplicates(["tenant_id", "contact_id"])
    rows = with_reason_labels(detractors.join(active, ["tenant_id", "contact_id"], "left"), options, lists=responses)
    ranked = spread_rank(rows, CAMPAIGN_KEY, [F.col("created_at").desc(), F.col("response_id").asc()])
    return ranked.select(*CAMPAIGN_KEY, "rank", "response_id", "contact_id", "name", "email", "score", "reasons",
                         "created_at")


DETRACTOR_FOLLOWUP_QUEUE_SQL = f"""
WITH {SENT_CAMPAIGNS_CTE}, {CLEAN_RESPONSES_CTE},
chosen AS (
  SELECT tenant_id, response_id, CAST(tok AS BIGINT) AS option_id, min(pos) AS pos
  FROM (SELECT tenant_id, response_id, trim(t.tok) AS tok, t.pos
        FROM clean, unnest(string_split(coalesce(reason_ids, ''), ',')) WITH ORDINALITY AS t(tok, pos))
  WHERE regexp_full_match(tok, '[0-9]+')
  GROUP BY ALL
),
defaults AS (SELECT option_id, min(label) AS label FROM answer_options
             WHERE tenant_id = 1 AND campaign_id = 0 AND option_id BETWEEN 1 AND 20 GROUP BY ALL),
own AS (SELECT tenant_id, option_id, min(label) AS label FROM answer_options GROUP BY ALL),
reason_text AS (
  SELECT c.tenant_id, c.response_id,
         string_agg(coalesce(o.label, d.label), ',' ORDER BY CASE WHEN c.option_id > 20 THEN 0 ELSE 1 END,
                    CASE WHEN c.option_id > 20 THEN c.option_id ELSE c.pos END) AS reasons
  FROM chosen c LEFT JOIN own o USING (tenant_id, option_id) LEFT JOIN defaults d USING (option_id)
  WHERE coalesce(o.label, d.label) IS NOT NULL
  GROUP BY ALL
)
SELECT c.tenant_id, c.campaign_id,
       row_number() OVER (PARTITION BY c.tenant_id, c.campaign_id ORDER BY c.created_at DESC, c.response_id) AS rank,
       c.response_id, c.contact_id, ct.name, ct.email, c.score, coalesce(r.reasons, '') AS reasons,
       timezone('UTC', c.created_at) AS created_at
FROM clean c
JOIN sent USING (tenant_id, campaign_id)
LEFT JOIN (SELECT DISTINCT tenant_id, contact_id, name, email FROM contacts WHERE is_active) ct
  USING (tenant_id, contact_id)
LEFT JOIN reason_text r USING (tenant_id, response_id)
WHERE c.score <= 6"""


def campaign_response_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per sent campaign: how invitations turn into usable answers.

    invited: distinct ids listed by its sends; reachable: those that are active
    contacts; answered: distinct contacts with any posted response to it; clean:
    contacts with a valid first answer; promoters and detractors among them;
    answer_rate = 100 * clean / invited (null without invitations).
    """
    responses, campaigns, users, sends, contacts = _t(spark, root, "responses", "campaigns", "users", "sends",
                                                      "contacts")
    sent = sent_campaigns(campaigns, users).select(*CAMPAIGN_KEY).distinct()
    active = contacts.filter("is_active").select("tenant_id", "contact_id").distinct().withColumn("_act", F.lit(True))
    invited = (invitations(sends.join(sent, CAMPAIGN_KEY, "left_semi")).join(active, ["tenant_id", "contact_id"],
                                                                              "left")
               .groupBy(*CAMPAIGN_KEY).agg(F.count(F.lit(1)).alias("invited"),
                                           F.count_if(F.col("_act").isNotNull()).alias("reachable")))
    scoped = responses.join(sent, CAMPAIGN_KEY, "left_semi")
    answered = scoped.select(*ANSWER_KEY).distinct().groupBy(*CAMPAIGN_KEY).agg(F.count(F.lit(1)).alias("answered"))
    clean = clean_responses(scoped, ["created_at", "response_id", "score"]).groupBy(*CAMPAIGN_KEY).agg(
        F.count(F.lit(1)).alias("clean"), F.count_if(F.col("score") >= 9).alias("promoters"),
        F.count_if(F.col("score") <= 6).alias("detractors"))
    out = sent.join(invited, CAMPAIGN_KEY, "left").join(answered, CAMPAIGN_KEY, "left").join(clean, CAMPAIGN_KEY,
                                                                                           "left")
    counts = ["invited", "reachable", "answered", "clean", "promoters", "detractors"]
    out = out.select(*CAMPAIGN_KEY, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    return out.withColumn("answer_rate", F.try_divide(F.col("clean") * F.lit(100.0), F.col("invited").cast("double")))


CAMPAIGN_RESPONSE_FUNNEL_SQL = f"""
WITH {SENT_CAMPAIGNS_CTE}, {CLEAN_RESPONSES_CTE}, {SEND_RECIPIENTS_CTE},
inv AS (SELECT DISTINCT r.tenant_id, r.campaign_id, r.contact_id FROM send_recipients r JOIN sent USING (tenant_id, campaign_id)),
act AS (SELECT DISTINCT tenant_id, contact_id FROM contacts WHERE is_active),
i AS (SELECT i.tenant_id, i.campaign_id, count(*) AS invited, count(a.contact_id) AS reachable
      FROM inv i LEFT JOIN act a USING (tenant_id, contact_id) GROUP BY ALL),
a AS (SELECT tenant_id, campaign_id, count(DISTINCT contact_id) AS answered FROM responses GROUP BY ALL),
c AS (SELECT tenant_id, campaign_id, count(*) AS clean, count(*) FILTER (WHERE score >= 9) AS promoters,
             count(*) FILTER (WHERE score <= 6) AS detractors FROM clean GROUP BY ALL)
SELECT s.tenant_id, s.campaign_id, coalesce(i.invited, 0) AS invited, coalesce(i.reachable, 0) AS reachable,
       coalesce(a.answered, 0) AS answered, coalesce(c.clean, 0) AS clean, coalesce(c.promoters, 0) AS promoters,
       coalesce(c.detractors, 0) AS detractors,
       CASE WHEN coalesce(i.invited, 0) > 0 THEN 100.0 * coalesce(c.clean, 0) / i.invited END AS answer_rate
FROM sent s LEFT JOIN i USING (tenant_id, campaign_id) LEFT JOIN a USING (tenant_id, campaign_id)
LEFT JOIN c USING (tenant_id, campaign_id)"""


def promoter_referral_list(spark: SparkSession, root: str) -> DataFrame:
    """Promoters of every sent campaign who are still active contacts, for referral requests.

    One row per (tenant, campaign, contact) whose clean answer scores 9 or 10, with the
    contact's name and email and the company name the campaign asked about.
    """
    responses, campaigns, users, contacts = _t(spark, root, "responses", "campaigns", "users", "contacts")
    sent = sent_campaigns(campaigns, users).select(*CAMPAIGN_KEY, "placeholder_name").dropDuplicates(CAMPAIGN_KEY)
    promoters = (clean_responses(responses.join(sent, CAMPAIGN_KEY, "left_semi"), ["created_at", "response_id",
                                                                                   "score"])
                 .filter(F.col("score") >= 9))
    active = contacts.filter("is_active").select("tenant_id", "contact_id", "name", "email") \
        .dropDuplicates(["tenant_id", "contact_id"])
    return (promoters.join(active, ["tenant_id", "contact_id"], "inner").join(sent, CAMPAIGN_KEY, "inner")
            .select(*ANSWER_KEY, "response_id", "score", "name", "email",
                    F.col("placeholder_name").alias("company"), "created_at"))


PROMOTER_REFERRAL_LIST_SQL = f"""
WITH {SENT_CAMPAIGNS_CTE}, {CLEAN_RESPONSES_CTE}
SELECT c.tenant_id, c.campaign_id, c.contact_id, c.response_id, c.score, ct.name, ct.email,
       cp.placeholder_name AS company, timezone('UTC', c.created_at) AS created_at
FROM clean c
JOIN sent USING (tenant_id, campaign_id)
JOIN (SELECT DISTINCT tenant_id, contact_id, name, email FROM contacts WHERE is_active) ct USING (tenant_id, contact_id)
JOIN (SELECT DISTINCT tenant_id, campaign_id, placeholder_name FROM campaigns) cp USING (tenant_id, campaign_id)
WHERE c.score >= 9"""


def nps_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Band counts and NPS of clean responses per tenant and respondent location.

    The location is the country recorded with the answer ('Local' for internal
    addresses, 'unknown' when missing).
    """
    from ..functions.scoring import band_count_aggs, nps
    (responses,) = _t(spark, root, "responses")
    clean = clean_responses(responses, ["created_at", "response_id", "score", "location"])
    located = clean.withColumn("location", F.coalesce(F.nullif(F.trim("location"), F.lit("")), F.lit("unknown")))
    return located.groupBy("tenant_id", "location").agg(*band_count_aggs("score")).withColumn("nps", nps())


NPS_BY_LOCATION_SQL = f"""
WITH {CLEAN_RESPONSES_CTE}
SELECT tenant_id, coalesce(nullif(trim(location), ''), 'unknown') AS location,
       count(*) FILTER (WHERE score >= 9) AS promoters,
       count(*) FILTER (WHERE score BETWEEN 7 AND 8) AS passives,
       count(*) FILTER (WHERE score <= 6) AS detractors,
       count(*) AS responses,
       100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) AS nps
FROM clean GROUP BY ALL"""


# Days after a contact's last invitation when an unanswered survey is reminded.
REMINDER_DAYS = 3


def campaign_reminder_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Reminders to queue: per sent campaign, every active invited contact without a valid
    answer, the time of the last send that listed them, and the UTC date
    ``REMINDER_DAYS`` days after it."""
    from ..operators.responses import scored
    from ..operators.sends import send_recipients
    campaigns, users, sends, contacts, responses = _t(spark, root, "campaigns", "users", "sends", "contacts",
                                                      "responses")
    sent = sent_campaigns(campaigns, users).select(*CAMPAIGN_KEY).distinct()
    last = (send_recipients(sends.join(sent, CAMPAIGN_KEY, "left_semi"), "created_at").groupBy(*ANSWER_KEY)
            .agg(F.max("created_at").alias("last_sent_at")))
    answered = scored(responses).filter(F.col("score").isNotNull()).select(*ANSWER_KEY)
    active = contacts.filter("is_active").select("tenant_id", "contact_id", "email") \
        .dropDuplicates(["tenant_id", "contact_id"])
    return (last.join(answered, ANSWER_KEY, "left_anti").join(active, ["tenant_id", "contact_id"], "inner")
            .select(*ANSWER_KEY, "email", "last_sent_at",
                    F.date_add(F.to_date("last_sent_at"), REMINDER_DAYS).alias("remind_on")))


CAMPAIGN_REMINDER_SCHEDULE_SQL = f"""
WITH {SENT_CAMPAIGNS_CTE}, {SEND_RECIPIENTS_CTE},
last AS (
  SELECT r.tenant_id, r.campaign_id, r.contact_id, max(s.created_at) AS last_sent_at
  FROM send_recipients r JOIN sends s ON s.tenant_id = r.tenant_id AND s.send_id = r.send_id
  JOIN sent ON sent.tenant_id = r.tenant_id AND sent.campaign_id = r.campaign_id
  GROUP BY ALL
)
SELECT l.tenant_id, l.campaign_id, l.contact_id, c.email, timezone('UTC', l.last_sent_at) AS last_sent_at,
       CAST(CAST(timezone('UTC', l.last_sent_at) AS DATE) + INTERVAL {REMINDER_DAYS} DAY AS DATE) AS remind_on
FROM last l
JOIN (SELECT DISTINCT tenant_id, contact_id, email FROM contacts WHERE is_active) c USING (tenant_id, contact_id)
WHERE NOT EXISTS (
  SELECT 1 FROM responses x
  WHERE x.tenant_id = l.tenant_id AND x.campaign_id = l.campaign_id AND x.contact_id = l.contact_id
    AND regexp_full_match(trim(x.score), '[0-9]+') AND TRY_CAST(trim(x.score) AS INTEGER) BETWEEN 0 AND 10)"""


def reason_trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Which complaints grow: per tenant, UTC month and reason option, how many clean
    detractor answers chose it, out of all clean detractor answers of that month.

    Reason ids resolve to the tenant's own option, else to the shared default for ids
    1-20; unknown ids drop out; repeated ids in one answer count once.
    """
    from ..functions.parsing import distinct_ids
    from ..operators.options import resolve_options
    responses, options = _t(spark, root, "responses", "answer_options")
    detractors = (clean_responses(responses, ["created_at", "response_id", "score", "reason_ids"])
                  .filter(F.col("score") <= 6)
                  .withColumn("month", F.trunc(F.to_date("created_at"), "month")))
    totals = detractors.groupBy("tenant_id", "month").agg(F.count(F.lit(1)).alias("detractors"))
    chosen = detractors.select("tenant_id", "month", "response_id",
                               F.explode(distinct_ids("reason_ids")).alias("option_id"))
    counted = (resolve_options(chosen, options).groupBy("tenant_id", "month", "option_id", "label")
               .agg(F.count(F.lit(1)).alias("responses")))
    return (counted.join(totals, ["tenant_id", "month"], "inner")
            .select("tenant_id", "month", "option_id", "label", "responses", "detractors",
                    (F.col("responses") / F.col("detractors")).alias("share")))


REASON_TREND_BY_MONTH_SQL = f"""
WITH {CLEAN_RESPONSES_CTE},
d AS (SELECT *, CAST(date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS month
      FROM clean WHERE score <= 6),
totals AS (SELECT tenant_id, month, count(*) AS detractors FROM d GROUP BY ALL),
chosen AS (
  SELECT DISTINCT tenant_id, month, response_id, CAST(trim(tok) AS BIGINT) AS option_id
  FROM d, unnest(string_split(coalesce(reason_ids, ''), ',')) AS u(tok)
  WHERE regexp_full_match(trim(tok), '[0-9]+')),
defaults AS (SELECT option_id, min(label) AS label FROM answer_options
             WHERE tenant_id = 1 AND campaign_id = 0 AND option_id BETWEEN 1 AND 20 GROUP BY ALL),
own AS (SELECT tenant_id, option_id, min(label) AS label FROM answer_options GROUP BY ALL),
resolved AS (
  SELECT c.*, coalesce(o.label, df.label) AS label
  FROM chosen c LEFT JOIN own o USING (tenant_id, option_id) LEFT JOIN defaults df USING (option_id)
  WHERE coalesce(o.label, df.label) IS NOT NULL)
SELECT r.tenant_id, r.month, r.option_id, r.label, count(*) AS responses, any_value(t.detractors) AS detractors,
       count(*) / any_value(t.detractors) AS share
FROM resolved r JOIN totals t USING (tenant_id, month)
GROUP BY r.tenant_id, r.month, r.option_id, r.label"""


def contact_engagement_history(spark: SparkSession, root: str) -> DataFrame:
    """Survey fatigue per active contact: campaigns that invited them, campaigns they
    answered validly, when each last happened, and the band of their latest clean answer."""
    from ..functions.scoring import band
    from ..operators.sends import send_recipients
    contacts, sends, responses = _t(spark, root, "contacts", "sends", "responses")
    active = contacts.filter("is_active").select("tenant_id", "contact_id").distinct()
    invited = (send_recipients(sends, "created_at").groupBy("tenant_id", "contact_id")
               .agg(F.count_distinct("campaign_id").alias("invited_campaigns"),
                    F.max("created_at").alias("last_invited_at")))
    answered = (clean_responses(responses, ["created_at", "response_id", "score"])
                .groupBy("tenant_id", "contact_id")
                .agg(F.count(F.lit(1)).alias("answered_campaigns"),
                     F.max(F.struct("created_at", "response_id", "score")).alias("_latest")))
    out = (active.join(invited, ["tenant_id", "contact_id"], "left")
           .join(answered, ["tenant_id", "contact_id"], "left"))
    return out.select("tenant_id", "contact_id",
                      F.coalesce("invited_campaigns", F.lit(0)).alias("invited_campaigns"),
                      F.coalesce("answered_campaigns", F.lit(0)).alias("answered_campaigns"),
                      "last_invited_at", F.col("_latest.created_at").alias("last_answered_at"),
                      band(F.col("_latest.score")).alias("latest_band"))


CONTACT_ENGAGEMENT_HISTORY_SQL = f"""
WITH {CLEAN_RESPONSES_CTE}, {SEND_RECIPIENTS_CTE},
act AS (SELECT DISTINCT tenant_id, contact_id FROM contacts WHERE is_active),
inv AS (SELECT r.tenant_id, r.contact_id, count(DISTINCT r.campaign_id) AS invited_campaigns,
               max(s.created_at) AS last_invited_at
        FROM send_recipients r JOIN sends s ON s.tenant_id = r.tenant_id AND s.send_id = r.send_id GROUP BY ALL),
ans AS (SELECT tenant_id, contact_id, count(*) AS answered_campaigns,
               arg_max(created_at, (created_at, response_id)) AS last_answered_at,
               arg_max(score, (created_at, response_id)) AS latest_score
        FROM clean GROUP BY ALL)
SELECT a.tenant_id, a.contact_id, coalesce(i.invited_campaigns, 0) AS invited_campaigns,
       coalesce(n.answered_campaigns, 0) AS answered_campaigns,
       timezone('UTC', i.last_invited_at) AS last_invited_at, timezone('UTC', n.last_answered_at) AS last_answered_at,
       {band_sql('n.latest_score')} AS latest_band
FROM act a LEFT JOIN inv i USING (tenant_id, contact_id) LEFT JOIN ans n USING (tenant_id, contact_id)"""


def campaign_option_usage(spark: SparkSession, root: str) -> DataFrame:
    """Which offered reasons are used: per campaign, follow-up question and offered option
    (resolved as the survey page resolves it), how many clean answers of the question's
    band chose it, out of all clean answers of that band, so unused options can be pruned."""
    from ..functions.parsing import distinct_ids
    from ..functions.scoring import band
    from ..operators.options import resolve_options
    campaigns, responses, options = _t(spark, root, "campaigns", "responses", "answer_options")
    routes = F.array(*[F.struct(F.lit(q).alias("q"), F.lit(b).alias("band"), distinct_ids(f"option_ids_{q}").alias("ids"))
                       for q, b in ((2, "promoter"), (3, "passive"), (4, "detractor"))])
    offered = (campaigns.dropDuplicates(CAMPAIGN_KEY).select(*CAMPAIGN_KEY, F.explode(routes).alias("r"))
               .select(*CAMPAIGN_KEY, F.col("r.q").cast("int").alias("followup_question_id"), F.col("r.band").alias("band"),
                       F.explode("r.ids").alias("option_id")))
    offered = resolve_options(offered, options).drop("source")
    clean = clean_responses(responses, ["created_at", "response_id", "score", "reason_ids"]) \
        .withColumn("band", band("score"))
    totals = clean.groupBy(*CAMPAIGN_KEY, "band").agg(F.count(F.lit(1)).alias("band_responses"))
    chosen = (clean.select(*CAMPAIGN_KEY, "band", F.explode(distinct_ids("reason_ids")).alias("option_id"))
              .groupBy(*CAMPAIGN_KEY, "band", "option_id").agg(F.count(F.lit(1)).alias("times_chosen")))
    out = (offered.join(chosen, CAMPAIGN_KEY + ["band", "option_id"], "left")
           .join(totals, CAMPAIGN_KEY + ["band"], "left"))
    return out.select(*CAMPAIGN_KEY, "followup_question_id", "band", "option_id", "label",
                      F.coalesce("times_chosen", F.lit(0)).alias("times_chosen"),
                      F.coalesce("band_responses", F.lit(0)).alias("band_responses"))


CAMPAIGN_OPTION_USAGE_SQL = f"""
WITH {CLEAN_RESPONSES_CTE},
routes AS (SELECT * FROM (VALUES (2, 'promoter'), (3, 'passive'), (4, 'detractor')) v(q, band)),
offered AS (
  SELECT DISTINCT c.tenant_id, c.campaign_id, CAST(r.q AS INTEGER) AS followup_question_id, r.band,
         CAST(trim(tok) AS BIGINT) AS option_id
  FROM (SELECT DISTINCT * FROM campaigns) c CROSS JOIN routes r,
       unnest(string_split(coalesce(CASE r.q WHEN 2 THEN c.option_ids_2 WHEN 3 THEN c.option_ids_3
                                             ELSE c.option_ids_4 END, ''), ',')) AS u(tok)
  WHERE regexp_full_match(trim(tok), '[0-9]+')),
defaults AS (SELECT option_id, min(label) AS label FROM answer_options
             WHERE tenant_id = 1 AND campaign_id = 0 AND option_id BETWEEN 1 AND 20 GROUP BY ALL),
own AS (SELECT tenant_id, option_id, min(label) AS label FROM answer_options GROUP BY ALL),
banded AS (SELECT *, {band_sql()} AS band FROM clean),
totals AS (SELECT tenant_id, campaign_id, band, count(*) AS band_responses FROM banded GROUP BY ALL),
chosen AS (
  SELECT tenant_id, campaign_id, band, option_id, count(*) AS times_chosen
  FROM (SELECT DISTINCT tenant_id, campaign_id, band, response_id, CAST(trim(tok) AS BIGINT) AS option_id
        FROM banded, unnest(string_split(coalesce(reason_ids, ''), ',')) AS u(tok)
        WHERE regexp_full_match(trim(tok), '[0-9]+'))
  GROUP BY ALL)
SELECT o.tenant_id, o.campaign_id, o.followup_question_id, o.band, o.option_id, coalesce(w.label, d.label) AS label,
       coalesce(ch.times_chosen, 0) AS times_chosen, coalesce(t.band_responses, 0) AS band_responses
FROM offered o
LEFT JOIN own w USING (tenant_id, option_id) LEFT JOIN defaults d USING (option_id)
LEFT JOIN chosen ch ON ch.tenant_id = o.tenant_id AND ch.campaign_id = o.campaign_id AND ch.band = o.band
                   AND ch.option_id = o.option_id
LEFT JOIN totals t ON t.tenant_id = o.tenant_id AND t.campaign_id = o.campaign_id AND t.band = o.band
WHERE coalesce(w.label, d.label) IS NOT NULL"""


def campaign_response_feed(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's responses to browse, newest first, with the score as posted.

    Only responses of the tenant's own staff accounts are listed. Ranks are computed
    without putting a campaign into one task.
    """
    responses, users = _t(spark, root, "responses", "users")
    rows = responses.distinct().join(users.select("tenant_id", "user_id"), ["tenant_id", "user_id"], "left_semi")
    return newest_first(rows.select(*ANSWER_KEY, "response_id", "score", "created_at"), CAMPAIGN_KEY, id_col="response_id").select(
        "tenant_id", "campaign_id", "response_id", "contact_id", "score", "created_at", "rank")


CAMPAIGN_RESPONSE_FEED_SQL = """
SELECT tenant_id, campaign_id, response_id, contact_id, score, timezone('UTC', created_at) AS created_at,
       row_number() OVER (PARTITION BY tenant_id, campaign_id ORDER BY created_at DESC, response_id DESC) AS rank
FROM (SELECT DISTINCT * FROM responses) r
WHERE EXISTS (SELECT 1 FROM users u WHERE u.tenant_id = r.tenant_id AND u.user_id = r.user_id)"""


def location_response_latency(spark: SparkSession, root: str) -> DataFrame:
    """The exact median time from invitation to answer per tenant and respondent location.

    Equal latencies are counted first, so the median works on their distinct values.
    """
    responses, sends = _t(spark, root, "responses", "sends")
    clean = clean_responses(responses, ["created_at", "response_id", "location"])
    located = clean.withColumn("location", F.coalesce(F.nullif(F.trim("location"), F.lit("")), F.lit("unknown")))
    counted = (with_latency(response_send_match(located, sends)).filter("latency_seconds is not null")
               .groupBy("tenant_id", "location", "latency_seconds").count())
    return counted.groupBy("tenant_id", "location").agg(F.sum("count").alias("matched"),
                                                        F.percentile("latency_seconds", 0.5, F.col("count")).alias("median_seconds"))


LOCATION_RESPONSE_LATENCY_SQL = f"""
WITH {CLEAN_RESPONSES_CTE}, {SEND_RECIPIENTS_CTE},
first_send AS (SELECT tenant_id, campaign_id, contact_id, min(send_id) AS send_id FROM send_recipients GROUP BY ALL)
SELECT c.tenant_id, coalesce(nullif(trim(c.location), ''), 'unknown') AS location, count(*) AS matched,
       median(CAST(trunc((epoch_us(c.created_at) - epoch_us(s.created_at)) / 1e6) AS BIGINT)) AS median_seconds
FROM clean c JOIN first_send f USING (tenant_id, campaign_id, contact_id)
JOIN (SELECT DISTINCT tenant_id, send_id, created_at FROM sends) s ON s.tenant_id = f.tenant_id AND s.send_id = f.send_id
GROUP BY ALL"""

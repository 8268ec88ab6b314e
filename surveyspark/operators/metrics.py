"""Loyalty metrics: band counts, histograms, NPS summaries, trends and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import band, band_count_aggs, nps, response_rate
from .campaigns import latest_campaign, sent_campaigns
from .common import CAMPAIGN_KEY, in_dates, previous_period
from .responses import clean_responses
from .sends import send_recipients

BAND_COLS = ["promoters", "passives", "detractors", "responses"]


def band_counts(clean: DataFrame, by: list[str]) -> DataFrame:
    """Promoters, passives, detractors and responses of clean responses per ``by`` group."""
    return clean.groupBy(*by).agg(*band_count_aggs("score"))


def score_histogram(clean: DataFrame, by: list[str]) -> DataFrame:
    """Clean responses per score value; scores never given have no row."""
    return clean.groupBy(*by, "score").agg(F.count(F.lit(1)).alias("responses"))


def _zero_fill(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def nps_summary(responses: DataFrame, sends: DataFrame, campaigns: DataFrame, users: DataFrame,
                start, end, scope: DataFrame | None = None) -> DataFrame:
    """Loyalty summary of sent campaigns over a UTC date range, both ends inclusive.

    One row per sent campaign (or per campaign of ``scope``), even without responses:
    band counts of clean responses dated in range, distinct recipients of sends dated in
    range (unknown and inactive ids count), NPS and response rate (null on a zero
    denominator). Clean responses are chosen over all dates, then filtered by date.
    The campaign scope is applied to both fact tables before any shuffle.
    """
    target = sent_campaigns(campaigns, users).select(*CAMPAIGN_KEY).distinct()
    if scope is not None:
        target = target.join(scope.select(*CAMPAIGN_KEY), CAMPAIGN_KEY, "left_semi")
    scoped_responses = responses.join(target, CAMPAIGN_KEY, "left_semi")
    clean = clean_responses(scoped_responses, ["created_at", "response_id", "score"])
    bands = band_counts(clean.filter(in_dates("created_at", start, end)), CAMPAIGN_KEY)
    scoped_sends = sends.filter(in_dates("created_at", start, end)).join(target, CAMPAIGN_KEY, "left_semi")
    reached = send_recipients(scoped_sends).groupBy(*CAMPAIGN_KEY) \
        .agg(F.count_distinct("contact_id").alias("recipients"))
    out = _zero_fill(target.join(bands, CAMPAIGN_KEY, "left").join(reached, CAMPAIGN_KEY, "left"),
                     BAND_COLS + ["recipients"])
    return out.select(*CAMPAIGN_KEY, *BAND_COLS, "recipients",
                      nps().alias("nps"), response_rate().alias("response_rate"))


def campaign_nps_dashboard(responses: DataFrame, sends: DataFrame, campaigns: DataFrame,
                           users: DataFrame, start, end) -> DataFrame:
    """Per tenant, the loyalty summary of its latest sent campaign over a date range."""
    latest = latest_campaign(campaigns, users).select(*CAMPAIGN_KEY)
    return nps_summary(responses, sends, campaigns, users, start, end, scope=latest)


def period_activity(contacts: DataFrame, responses: DataFrame, start, end) -> DataFrame:
    """Per tenant: contacts created (any status) and clean responses dated in the range."""
    created = contacts.filter(in_dates("created_at", start, end)).groupBy("tenant_id") \
        .agg(F.count(F.lit(1)).alias("contacts_created"))
    clean = clean_responses(responses, ["created_at", "response_id"])
    answered = clean.filter(in_dates("created_at", start, end)).groupBy("tenant_id") \
        .agg(F.count(F.lit(1)).alias("responses"))
    out = created.join(answered, "tenant_id", "full")
    return _zero_fill(out, ["contacts_created", "responses"]).select("tenant_id", "contacts_created", "responses")


def period_compare(contacts: DataFrame, responses: DataFrame, start, end) -> DataFrame:
    """Per tenant, band counts, NPS and contacts created in a period and in the previous
    period of equal length, with the same scope on both sides.

    Both periods are labelled in one pass and counted by one aggregate per table.
    """
    p_start, p_end = previous_period(start, end)

    def period_of(ts):
        return (F.when(in_dates(ts, start, end), F.lit("current"))
                .when(in_dates(ts, p_start, p_end), F.lit("previous")))

    clean = clean_responses(responses, ["created_at", "response_id", "score"])
    bands = (clean.withColumn("period", period_of("created_at")).filter(F.col("period").isNotNull())
             .groupBy("tenant_id", "period").agg(*band_count_aggs("score")))
    created = (contacts.withColumn("period", period_of("created_at")).filter(F.col("period").isNotNull())
               .groupBy("tenant_id", "period").agg(F.count(F.lit(1)).alias("contacts_created")))
    tenants = contacts.select("tenant_id").union(responses.select("tenant_id")).distinct()
    grid = tenants.select("tenant_id", F.explode(F.array(F.lit("current"), F.lit("previous"))).alias("period"))
    out = _zero_fill(grid.join(bands, ["tenant_id", "period"], "left")
                     .join(created, ["tenant_id", "period"], "left"), BAND_COLS + ["contacts_created"])
    return out.select("tenant_id", "period", *BAND_COLS, nps().alias("nps"), "contacts_created")


def nps_monthly_trend(responses: DataFrame) -> DataFrame:
    """Band counts and NPS of clean responses per tenant and UTC calendar month."""
    clean = clean_responses(responses, ["created_at", "response_id", "score"])
    monthly = clean.withColumn("month", F.trunc(F.to_date("created_at"), "month")) \
        .groupBy("tenant_id", "month").agg(*band_count_aggs("score"))
    return monthly.select("tenant_id", "month", *BAND_COLS, nps().alias("nps"))


def tenant_nps_overview(contacts: DataFrame, campaigns: DataFrame, users: DataFrame, sends: DataFrame,
                        responses: DataFrame) -> DataFrame:
    """Operator view per tenant over all time: active contacts, sent campaigns, clean
    responses, distinct recipients, NPS and response rate."""
    tenants = contacts.select("tenant_id").union(campaigns.select("tenant_id")).distinct()
    active = contacts.filter("is_active").select("tenant_id", "contact_id").distinct() \
        .groupBy("tenant_id").agg(F.count(F.lit(1)).alias("active_contacts"))
    sent = sent_campaigns(campaigns, users).select(*CAMPAIGN_KEY).distinct().groupBy("tenant_id") \
        .agg(F.count(F.lit(1)).alias("sent_campaigns"))
    clean = clean_responses(responses, ["created_at", "response_id", "score"])
    bands = band_counts(clean, ["tenant_id"])
    reached = send_recipients(sends).groupBy("tenant_id").agg(F.count_distinct("contact_id").alias("recipients"))
    out = (tenants.join(active, "tenant_id", "left").join(sent, "tenant_id", "left")
           .join(bands, "tenant_id", "left").join(reached, "tenant_id", "left"))
    out = _zero_fill(out, ["active_contacts", "sent_campaigns", "recipients"] + BAND_COLS)
    return out.select("tenant_id", "active_contacts", "sent_campaigns", "responses", "recipients",
                      nps().alias("nps"), response_rate().alias("response_rate"))


def approx_distinct_recipients(sends: DataFrame, log2_size: int = 14) -> DataFrame:
    """Estimated distinct listed ids of every campaign having sends; 0 where lists are empty.

    HyperLogLog sketches of up to 2**log2_size bytes merge per partition, so no raw ids are
    shuffled. They hold small sets as they are, so small campaigns get their true number;
    the relative standard error of large ones is 0.8 % at the default size.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("contact_id", F.lit(log2_size)))
    reached = send_recipients(sends).groupBy(*CAMPAIGN_KEY).agg(estimate.cast("double").alias("recipients_estimate"))
    return (sends.select(*CAMPAIGN_KEY).distinct().join(reached, CAMPAIGN_KEY, "left")
            .select(*CAMPAIGN_KEY, F.coalesce("recipients_estimate", F.lit(0.0)).alias("recipients_estimate")))


def approx_latency_median(matched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median latency (seconds) per campaign over matched clean responses.

    ``percentile_approx`` keeps a bounded summary per group, so a hot campaign
    costs memory proportional to ``accuracy``, not to its rows.
    """
    return (matched.filter(F.col("latency_seconds").isNotNull()).groupBy(*CAMPAIGN_KEY)
            .agg(F.count(F.lit(1)).alias("matched"),
                 F.percentile_approx("latency_seconds", 0.5, accuracy).cast("bigint").alias("median_seconds")))


def reason_frequency_by_band(clean: DataFrame, options: DataFrame) -> DataFrame:
    """How often each resolvable reason is chosen per campaign and band, and its share
    of the band's clean responses. Ids resolve to the tenant's own option, else to the
    shared default for ids 1-20; unknown ids drop out."""
    from ..functions.parsing import distinct_ids
    from .options import resolve_options
    banded = clean.withColumn("band", band("score"))
    totals = banded.groupBy(*CAMPAIGN_KEY, "band").agg(F.count(F.lit(1)).alias("band_responses"))
    chosen = banded.select(*CAMPAIGN_KEY, "band", "response_id",
                           F.explode(distinct_ids("reason_ids")).alias("option_id"))
    counted = (resolve_options(chosen, options)
               .groupBy(*CAMPAIGN_KEY, "band", "option_id", "label").agg(F.count(F.lit(1)).alias("responses")))
    return (counted.join(totals, CAMPAIGN_KEY + ["band"], "inner")
            .select(*CAMPAIGN_KEY, "band", "option_id", "label", "responses",
                    (F.col("responses") / F.col("band_responses")).alias("share")))

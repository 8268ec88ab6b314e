"""Loyalty numbers of any date range from numbers kept by day.

Answers can be added up over days, but a contact whom several sends list must count once.
So each campaign and day keeps an exact bitmap of the contacts it reached. Bitmaps of a
range are merged on request, and no recipient list is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import band_count_aggs, nps, response_rate
from .common import CAMPAIGN_KEY
from .metrics import BAND_COLS
from .sends import send_recipients


def daily_answers(clean: DataFrame) -> DataFrame:
    """Band counts of clean responses per campaign and UTC day."""
    return clean.groupBy(*CAMPAIGN_KEY, F.to_date("created_at").alias("day")).agg(*band_count_aggs("score"))


def daily_reach(sends: DataFrame) -> DataFrame:
    """Bitmaps of the contacts listed per campaign and UTC day; each covers 32,768 ids."""
    listed = send_recipients(sends, "created_at")
    return (listed.groupBy(*CAMPAIGN_KEY, F.to_date("created_at").alias("day"), F.bitmap_bucket_number("contact_id").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("contact_id")).alias("reached")))


def loyalty_in_ranges(requests: DataFrame, answers: DataFrame, reach: DataFrame) -> DataFrame:
    """The loyalty summary of each request's campaign from first_day to last_day, both inclusive.

    ``requests`` has tenant_id, campaign_id, first_day, last_day and any other columns. All
    rows stay, also those of unknown or null campaigns and empty ranges, whose counts are 0.
    Equal requests are answered once.
    """
    ask = [*CAMPAIGN_KEY, "first_day", "last_day"]
    asked = requests.select(*ask).distinct().filter("campaign_id is not null and first_day <= last_day")
    within = F.col("day").between(F.col("first_day"), F.col("last_day"))
    bands = asked.join(answers, CAMPAIGN_KEY).filter(within).groupBy(*ask).agg(*[F.sum(c).alias(c) for c in BAND_COLS])
    people = (asked.join(reach, CAMPAIGN_KEY).filter(within).groupBy(*ask, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("reached")).alias("n"))
              .groupBy(*ask).agg(F.sum("n").alias("recipients")))
    counts = BAND_COLS + ["recipients"]
    summary = asked.join(bands, ask, "left").join(people, ask, "left").na.fill(0, counts)
    kept = requests.columns
    return (requests.join(summary, ask, "left").na.fill(0, counts).select(*kept, *[F.col(c).cast("bigint").alias(c) for c in counts])
            .withColumn("nps", nps()).withColumn("response_rate", response_rate()))

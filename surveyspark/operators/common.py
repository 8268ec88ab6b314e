"""Small helpers shared by operators: date windows and key lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TENANT = "tenant_id"
CAMPAIGN_KEY = ["tenant_id", "campaign_id"]
ANSWER_KEY = ["tenant_id", "campaign_id", "contact_id"]
CONTACT_KEY = ["tenant_id", "contact_id"]


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_midnight(value) -> Column:
    """Timestamp literal of 00:00 UTC on a date (the session clock is UTC)."""
    return F.to_timestamp(F.lit(_as_date(value).isoformat() + " 00:00:00"))


def in_dates(ts, start, end) -> Column:
    """Rows whose UTC date lies in [start, end], both inclusive.

    Written as two comparisons on the raw timestamp so that the filter reaches
    the Parquet scan: start <= ts < end + 1 day.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    end_excl = _as_date(end) + dt.timedelta(days=1)
    return (c >= utc_midnight(start)) & (c < utc_midnight(end_excl))


def trailing_days(as_of, days: int) -> tuple[dt.date, dt.date]:
    """The ``days`` calendar days ending on ``as_of``, as (first, last)."""
    last = _as_date(as_of)
    return last - dt.timedelta(days=days - 1), last


def previous_period(start, end) -> tuple[dt.date, dt.date]:
    """The period of equal length ending the day before ``start``."""
    s, e = _as_date(start), _as_date(end)
    length = (e - s).days + 1
    prev_end = s - dt.timedelta(days=1)
    return prev_end - dt.timedelta(days=length - 1), prev_end


def by_contact(df: DataFrame) -> DataFrame:
    """``df`` dealt over tasks by contact.

    Answers, invitations and contacts dealt so meet where they lie: what is grouped or joined
    by contact, with or without the campaign, needs no further shuffle.
    """
    return df.repartition(*CONTACT_KEY)


def with_tenant_row(df: DataFrame, per_tenant: DataFrame, spread_by: str | Column, parts: int = 32) -> DataFrame:
    """Left join with a table of one row per tenant.

    Each of those rows is repeated for ``parts`` parts, and rows of ``df`` pick a part by
    ``spread_by``, so a tenant that holds much of ``df`` still spreads over tasks.
    """
    repeated = per_tenant.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return (df.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
            .join(repeated, ["tenant_id", "_part"], "left").drop("_part"))

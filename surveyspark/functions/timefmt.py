"""Time formatting: local send times and signed latency labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone in which send times are shown to the application's users.
DISPLAY_ZONE = "Asia/Kolkata"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_clock(ts, zone: str = DISPLAY_ZONE) -> Column:
    """'HH:mm:ss' (24-hour) of a UTC timestamp shown in ``zone``; fractions dropped."""
    return F.date_format(F.from_utc_timestamp(_col(ts), zone), "HH:mm:ss")


def local_long_date(ts, zone: str = DISPLAY_ZONE) -> Column:
    """'EEEE, MM, dd, yyyy' (English day name) of a UTC timestamp shown in ``zone``."""
    return F.date_format(F.from_utc_timestamp(_col(ts), zone), "EEEE, MM, dd, yyyy")


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero; negative when end is earlier."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    # The remainder keeps the sign of the dividend, so this truncates toward zero.
    return ((micros - micros % F.lit(1_000_000)) / F.lit(1_000_000)).cast("bigint")


def duration_label(seconds) -> Column:
    """'-' when negative, then hours (at least two digits), minutes and seconds of |seconds|.

    93900 -> '26:05:00'; hours are not wrapped at 24.
    """
    s = _col(seconds)
    a = F.abs(s)
    label = F.format_string("%02d:%02d:%02d", F.floor(a / 3600), F.floor(a % 3600 / 60), a % 60)
    return F.when(s.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat(F.when(s < 0, F.lit("-")).otherwise(F.lit("")), label))

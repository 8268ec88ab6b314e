"""Parsing of the application's text-encoded values: id lists and posted scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = "^[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_list(c) -> Column:
    """Comma-joined ids as ``array<bigint>``.

    Tokens are trimmed; empty or non-integer tokens are dropped; order and
    repeats are kept; null or '' gives an empty array. ``'5, 7,,x'`` -> [5, 7].
    """
    tokens = F.transform(F.split(F.coalesce(_col(c), F.lit("")), ","), lambda t: F.trim(t))
    ids = F.transform(F.filter(tokens, lambda t: t.rlike(DIGITS)), lambda t: t.try_cast("bigint"))
    return F.filter(ids, lambda x: x.isNotNull())


def distinct_ids(c) -> Column:
    """:func:`id_list` with repeats removed, first occurrence order kept."""
    return F.array_distinct(id_list(c))


def has_integer_tokens(c) -> Column:
    """True when the list holds at least one token and every non-empty token is an integer."""
    tokens = F.filter(F.transform(F.split(F.coalesce(_col(c), F.lit("")), ","), lambda t: F.trim(t)),
                      lambda t: t != "")
    return (F.size(tokens) > 0) & F.forall(tokens, lambda t: t.rlike(DIGITS) & t.try_cast("bigint").isNotNull())


def clean_score(c) -> Column:
    """The posted score as int when its trimmed text is digits only with value 0-10, else null.

    Leading zeros are allowed ('08' is 8); '7.0', '', '-1', '11' and 'abc' give null.
    """
    text = F.trim(_col(c))
    value = text.try_cast("int")
    return F.when(text.rlike(DIGITS) & value.between(0, 10), value).otherwise(F.lit(None).cast("int"))


def nonblank(c) -> Column:
    """True when the value is neither null nor empty after trimming."""
    return F.coalesce(F.trim(_col(c)) != "", F.lit(False))

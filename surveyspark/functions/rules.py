"""Validation rules as columns: each rule is a name and a boolean column that holds when it passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Form email shape: one '@' with text before it, a dot after it with text on both
# sides, no white space.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"
# Send form shape: exactly one '@' and a dot somewhere after it.
EMAIL_AT_DOT_PATTERN = r"^[^@]*@[^@]*\.[^@]*\z"
# Sign-up form shape: exactly one '@' with text before it and a dot after it.
EMAIL_SIGNUP_PATTERN = r"^[^@]+@[^@]*\.[^@]*\z"
TEN_DIGITS = r"^[0-9]{10}\z"


def errors_column(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the broken rules joined with ',' in rule order; '' when none is broken.

    A rule whose check is null (a null value) counts as broken.
    """
    names = [F.when(F.coalesce(ok, F.lit(False)), F.lit(None)).otherwise(F.lit(name)) for name, ok in rules]
    return F.concat_ws(",", *names)


def with_errors(df, key_cols: Sequence[str], rules: Sequence[tuple[str, Column]]):
    """Key columns, ``valid`` and ``errors`` for every row of ``df``."""
    errors = errors_column(rules)
    return df.select(*key_cols, (errors == "").alias("valid"), errors.alias("errors"))


def length_between(c: Column, low: int, high: int) -> Column:
    """Length in code points within [low, high]; null for null."""
    return F.char_length(c).between(low, high)

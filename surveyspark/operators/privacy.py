"""Encryption of personal contact fields at rest, one key per tenant.

Keys arrive as a DataFrame of (tenant_id, key) with 16, 24 or 32-byte binary keys,
so they never appear as literals in a query plan. AES in GCM mode authenticates
every value: a wrong key fails instead of returning garbage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import with_tenant_row

# Personal fields of a contact that are stored encrypted.
CONTACT_PERSONAL_FIELDS = ("name", "first_name", "last_name", "phone", "email")


def column_encrypt(df: DataFrame, keys: DataFrame, cols: Sequence[str] = CONTACT_PERSONAL_FIELDS) -> DataFrame:
    """Replace ``cols`` by AES-GCM ciphertexts (binary) under the row's tenant key.

    Each value gets a fresh random IV. Nulls stay null; other columns are copied. The job
    stops where a tenant has values but no key, rather than lose them.
    """
    keyed = with_tenant_row(df, keys.select("tenant_id", F.col("key").alias("_key")), F.struct(*cols))
    key = F.coalesce("_key", F.raise_error(F.concat(F.lit("no key for tenant "), F.col("tenant_id").cast("string"))))
    out = keyed.select(*[
        F.when(F.col(c).isNull(), F.lit(None).cast("binary"))
        .otherwise(F.aes_encrypt(F.col(c).cast("binary"), key, F.lit("GCM"))).alias(c)
        if c in cols else F.col(c) for c in df.columns])
    return out


def column_decrypt(df: DataFrame, keys: DataFrame, cols: Sequence[str] = CONTACT_PERSONAL_FIELDS) -> DataFrame:
    """Decrypt ``cols`` back to text with the row's tenant key; a value that fails to
    decrypt (wrong key, damaged bytes) becomes null rather than an error."""
    keyed = with_tenant_row(df, keys.select("tenant_id", F.col("key").alias("_key")), F.struct(*cols))
    return keyed.select(*[
        F.try_aes_decrypt(F.col(c), F.col("_key"), F.lit("GCM")).cast("string").alias(c)
        if c in cols else F.col(c) for c in df.columns])

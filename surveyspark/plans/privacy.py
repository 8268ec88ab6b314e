"""Privacy jobs: encrypted contact storage with a verified round trip."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.privacy import CONTACT_PERSONAL_FIELDS, column_decrypt, column_encrypt


def encrypted_round_trip(contacts: DataFrame, keys: DataFrame, out_dir: str) -> DataFrame:
    """Write contacts with their personal fields encrypted per tenant key, read the stored
    table back, decrypt it and report per contact whether each field came back exactly.

    Returns (tenant_id, contact_id, <field>_ok ...); nulls count as equal.
    """
    spark = contacts.sparkSession
    path = os.path.join(out_dir, "contacts")
    column_encrypt(contacts, keys).write.mode("errorifexists").partitionBy("tenant_id").parquet(path)
    restored = column_decrypt(spark.read.parquet(path), keys)
    plain = contacts.select("tenant_id", "contact_id", *[F.col(c).alias(f"orig_{c}") for c in CONTACT_PERSONAL_FIELDS])
    back = restored.select("tenant_id", "contact_id", *CONTACT_PERSONAL_FIELDS)
    joined = plain.join(back, ["tenant_id", "contact_id"], "inner")
    return joined.select("tenant_id", "contact_id", *[
        F.col(f"orig_{c}").eqNullSafe(F.col(c)).alias(f"{c}_ok") for c in CONTACT_PERSONAL_FIELDS]).distinct()

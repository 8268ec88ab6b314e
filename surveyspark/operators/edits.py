"""A log of edits, one row for each column changed, merged into the tables it is about."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import distinct_ids


def merged_edits(edits: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row for each record with edits or deletes.

    For each column it has the new value of the latest edit (ties to the highest edit_id),
    null where there is none. ``editor`` made the record's last edit, ``deleted`` tells
    whether any delete came, ``changed_at`` is the latest time of both. Edits without a new
    value or of other columns count for nothing. It is one aggregate with fixed-width state
    a column, so a record with very many edits is combined before the shuffle.
    """
    is_edit = (F.col("action") == "edit") & F.col("column_name").isin(*columns) & F.col("new_value").isNotNull()
    log = edits.filter(F.col(key).isNotNull() & (is_edit | (F.col("action") == "delete")))
    latest = lambda value, when: F.max(F.when(when, F.struct("edited_at", "edit_id", value)))[value]
    return log.groupBy("tenant_id", key).agg(
        *[latest("new_value", F.col("column_name") == c).alias(f"new_{c}") for c in columns],
        latest("edited_by", is_edit).alias("editor"), F.max(F.col("action") == "delete").alias("deleted"),
        F.max("edited_at").alias("changed_at"))


def apply_edits(table: DataFrame, edits: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``table`` with the merged edits of each record, beside their editor, deleted and changed_at.

    Records without changes have nulls there; changes of unknown records are ignored.
    """
    kept = [F.coalesce(f"new_{c}", c).alias(c) if c in columns else F.col(c) for c in table.columns]
    return table.join(merged_edits(edits, key, columns), ["tenant_id", key], "left").select(
        *kept, "editor", F.coalesce("deleted", F.lit(False)).alias("deleted"), "changed_at")


def chosen_tag_sets(edits: DataFrame, owner: str) -> tuple[DataFrame, DataFrame]:
    """(tenant_id, owner, tag_ids, edit_id) of each owner's latest tag set, and all rejected edits.

    A set is rejected if it names no tag; then the set before it stays in force.
    """
    sets = (edits.filter((F.col("action") == "edit") & (F.col("column_name") == "tag_ids") & F.col(owner).isNotNull())
            .select("tenant_id", owner, distinct_ids("new_value").alias("tag_ids"), "edit_id", "edited_at"))
    latest = F.max(F.struct("edited_at", "edit_id", "tag_ids"))
    chosen = sets.filter(F.size("tag_ids") > 0).groupBy("tenant_id", owner).agg(latest.alias("last"))
    return (chosen.select("tenant_id", owner, "last.tag_ids", "last.edit_id"), sets.filter(F.size("tag_ids") == 0).drop("tag_ids"))

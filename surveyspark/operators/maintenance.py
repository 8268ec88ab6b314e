"""Table maintenance: each operator takes a snapshot and a batch of changes and returns the
next snapshot. Nothing is updated in place; callers write the result to a new path."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import with_tenant_row
from .ranking import spread_rank


def append_with_ids(table: DataFrame, rows: DataFrame, id_col: str, order: Sequence[Column],
                    first_id: int = 1, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Give ``rows`` the tenant's next ids and the table's column defaults.

    New ids continue after the tenant's highest ``id_col`` (never below ``first_id``),
    numbered by ``order``; ranks come from :func:`spread_rank`, so a tenant adding many
    rows is not funnelled into one task. Returns only the new rows, shaped like the table.
    """
    defaults = dict(defaults or {})
    top = table.groupBy("tenant_id").agg(F.max(id_col).alias("_top"))
    ranked = with_tenant_row(spread_rank(rows, ["tenant_id"], list(order), "_seq"), top, "_seq")
    base = F.greatest(F.coalesce(F.col("_top"), F.lit(first_id - 1)), F.lit(first_id - 1))
    numbered = ranked.withColumn(id_col, (base + F.col("_seq")).cast("bigint"))
    cols = []
    for field in table.schema.fields:
        if field.name in numbered.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return numbered.select(*cols)


def patch_by_key(table: DataFrame, changes: DataFrame, key: Sequence[str], seq: str,
                 derived: Mapping[str, Column] | None = None) -> DataFrame:
    """Apply edits by key; for each key and column the edit with the highest ``seq`` wins.

    ``changes`` holds the key, ``seq`` and any subset of the table's columns; a null is no
    edit of that column. ``derived`` recomputes columns from the patched row (for contacts,
    ``name`` from first and last name). Rows without edits are unchanged; edits of unknown
    keys are ignored.
    """
    edit_cols = [c for c in changes.columns if c not in set(key) | {seq} and c in table.columns]
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col(seq))).alias(c) for c in edit_cols]
    last = changes.groupBy(*key).agg(*latest).select(*key, F.struct(*edit_cols).alias("_edit"))
    joined = table.join(last, list(key), "left")
    patched = joined.select(*[
        F.coalesce(F.col(f"_edit.{c}"), F.col(c)).alias(c) if c in edit_cols else F.col(c) for c in table.columns],
        F.col("_edit").isNotNull().alias("_edited"))
    for name, expr in (derived or {}).items():
        patched = patched.withColumn(name, F.when(F.col("_edited"), expr).otherwise(F.col(name)))
    return patched.drop("_edited")


def soft_delete(table: DataFrame, keys: DataFrame, key: Sequence[str], flag: str = "is_active") -> DataFrame:
    """Mark rows whose key is in ``keys`` inactive; every other value and row is unchanged."""
    marked = keys.select(*key).distinct().withColumn("_hit", F.lit(True))
    joined = table.join(marked, list(key), "left")
    return joined.select(*[F.when(F.col("_hit"), F.lit(False)).otherwise(F.col(c)).alias(c) if c == flag
                           else F.col(c) for c in table.columns])


def hard_delete(table: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Remove rows whose key is in ``keys``. Nothing cascades: bridge rows stay."""
    return table.join(keys.select(*key).distinct(), list(key), "left_anti")


def mapping_replace(bridge: DataFrame, changes: DataFrame, owner: str, id_col: str,
                    allow_empty: bool) -> tuple[DataFrame, DataFrame]:
    """Replace the whole tag set of the owners in ``changes`` (tenant_id, owner, tag_ids array).

    An empty set clears the owner when ``allow_empty`` (contacts) and is rejected
    otherwise (segments), leaving the owner's links as they were. New links get the
    tenant's next bridge ids. Returns the next bridge table and the rejected changes.
    """
    keyed = changes.select("tenant_id", owner, "tag_ids")
    empty = F.coalesce(F.size("tag_ids"), F.lit(0)) == 0
    rejected = keyed.filter(empty & F.lit(not allow_empty))
    applied = keyed if allow_empty else keyed.filter(~empty)
    kept = bridge.join(applied.select("tenant_id", owner).distinct(), ["tenant_id", owner], "left_anti")
    new_links = applied.select("tenant_id", owner, F.explode(F.array_distinct("tag_ids")).alias("tag_id"))
    numbered = append_with_ids(bridge, new_links, id_col, [F.col(owner).asc(), F.col("tag_id").asc()])
    return kept.unionByName(numbered), rejected

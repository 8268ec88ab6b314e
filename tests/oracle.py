"""Comparison of a Spark result with the same rows computed by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from surveyspark.sources.schemas import RAW_SCHEMAS


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    if isinstance(v, bytearray):
        return bytes(v)
    return tuple(v) if isinstance(v, list) else v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows, cols):
    out = [tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows]
    return sorted(out, key=_key)


def compare(df, root: str, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB statement, ignoring row order."""
    cols, duck = duckdb_rows(root, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark={df.columns} duckdb={cols}")
        return problems
    spark_rows = normalised([tuple(r) for r in df.collect()], cols)
    duck_rows = normalised(duck, cols)
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: spark={len(spark_rows)} duckdb={len(duck_rows)}")
    s_set, d_set = set(spark_rows), set(duck_rows)
    only_s = [r for r in spark_rows if r not in d_set][:5]
    only_d = [r for r in duck_rows if r not in s_set][:5]
    if only_s or only_d:
        problems.append(f"only in spark: {only_s}\nonly in duckdb: {only_d}")
    return problems

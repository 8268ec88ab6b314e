"""Keyed state for answer streams: one answer per (tenant, campaign, contact), kept forever.

The alternative to using the output store as state: Spark's state store keeps, per
answer key, the response that counts, sharded by key across executors and saved
with the query checkpoint. Its cost grows with each micro-batch rather than with
the store. No timeout or watermark is used: either would eventually forget keys and
let a late repeat in.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState


def keep_first_arrival(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Label the rows of one answer key: 'kept' for the first valid row ever seen (the
    lowest response_id of its first batch), 'repeat' for later valid rows, 'invalid'
    otherwise, and 'duplicate' for a replay of the kept row. The kept response_id is
    the key's state and is never replaced."""
    rows = pd.concat(list(batches), ignore_index=True)
    stored = state.get[0] if state.exists else None
    valid = rows["valid"].astype(bool)
    status = pd.Series("invalid", index=rows.index, dtype=object)
    if stored is None and valid.any():
        stored = int(rows.loc[valid, "response_id"].min())
        state.update((stored,))
        kept = valid & (rows["response_id"] == stored)
        status[valid] = "repeat"
        status[kept] = "kept"
        status[kept & kept.cumsum().gt(1)] = "duplicate"
    elif stored is not None:
        status[valid] = "repeat"
        status[valid & (rows["response_id"] == stored)] = "duplicate"
    rows["status"] = status
    yield rows


def count_lowest(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the lowest response_id seen for a key and emit count changes: -1 for the
    (day, band) of a displaced row and +1 for the new one; nothing when unchanged."""
    rows = pd.concat(list(batches), ignore_index=True)
    best = rows.loc[rows["response_id"].idxmin()]
    changes = []
    if state.exists:
        old_id, old_day, old_band = state.get
        if int(best["response_id"]) >= old_id:
            return
        changes.append((old_day, old_band, -1))
    changes.append((best["day"], best["band"], 1))
    state.update((int(best["response_id"]), best["day"], best["band"]))
    tenant_id, campaign_id, _contact_id = key
    yield pd.DataFrame({"tenant_id": [tenant_id] * len(changes), "campaign_id": [campaign_id] * len(changes),
                        "day": [d for d, _, _ in changes], "band": [b for _, b, _ in changes],
                        "delta": [n for _, _, n in changes]})


def ship_with_plan() -> None:
    """Serialise this module's functions by value into the plan, so Python workers need
    only pandas and PySpark on their path, not this package."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

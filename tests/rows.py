"""Building small survey tables by hand: rows given as dicts, missing columns null."""

# Every name, email address, phone number, key and document in this file is made up for the tests.

from __future__ import annotations

import datetime as dt

from surveyspark.sources.schemas import RAW_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table(spark, name: str, rows: list[dict]):
    schema = RAW_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def response(response_id, score, contact_id=1, campaign_id=1, tenant_id=1, created_at="2024-01-10 10:00:00",
             reason_ids="1", user_id=1, **extra):
    row = dict(response_id=response_id, tenant_id=tenant_id, campaign_id=campaign_id, contact_id=contact_id,
               user_id=user_id, question_id=1, score=score, reason_ids=reason_ids, created_at=ts(created_at))
    row.update(extra)
    return row

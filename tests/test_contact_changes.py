"""Contact edits against a model that applies them one by one, and merges of repeated contacts."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from surveyspark.operators.contact_changes import apply_contact_edits, judged_edits
from surveyspark.plans.quality import contact_merge
from surveyspark.sources.tables import read_table, table_path

from .rows import table, ts


def one_by_one(contacts: list[dict], edits: list[dict]) -> dict:
    """The stated rules as a plain loop."""
    now = {(c["tenant_id"], c["contact_id"]): c | {"accepted": 0, "rejected": 0} for c in contacts}
    rules = {"first_name": r"[A-Za-z0-9 ]+", "last_name": r"[A-Za-z0-9 ]+", "phone": r"[0-9]{10}", "email": r"(?=.{6,50}$)[^@\s]*@[^@\s]*\.[^@\s]*"}
    for e in sorted(edits, key=lambda e: (e["edited_at"], e["edit_id"])):
        contact = now.get((e["tenant_id"], e["contact_id"]))
        if contact is None:
            continue
        if e["action"] == "delete":
            contact["is_active"] = False
            continue
        column, value = e["column_name"], (e["new_value"] or "").strip(" ")
        if column not in rules:
            continue
        same = lambda v: v.strip(" ").lower() == value.lower()
        taken = column in ("phone", "email") and any(
            c is not contact and c["tenant_id"] == e["tenant_id"] and c["is_active"] and same(c[column]) for c in now.values())
        if not re.fullmatch(rules[column], value) or taken:
            contact["rejected"] += 1
            continue
        contact["accepted"] += 1
        contact[column], contact["created_by"] = value, e["edited_by"]
        if column.endswith("name"):
            contact["name"] = f"{contact['first_name']} {contact['last_name']}"
    return now


@pytest.mark.parametrize("seed", range(3))
def test_edits_match_a_plain_loop(spark, seed):
    # Made-up people who keep asking for the same few addresses and numbers.
    draw = random.Random(seed)
    emails, phones = [f"p{i}@mail.test" for i in range(6)], [f"900000000{i}" for i in range(5)]
    contacts = [dict(tenant_id=t, contact_id=i, created_by=1, name="A B", first_name="A", last_name="B", phone=draw.choice(phones),
                     email=draw.choice([" P1@mail.test", *emails]), is_active=draw.random() < .6, created_at=ts("2024-01-01")) for t in (1, 2) for i in range(1, 8)]
    values = {"email": [*emails, "P2@MAIL.TEST ", "bad", None], "phone": [*phones, " 9000000001", "12"], "first_name": ["Ann", "", "x!"], "last_name": ["Lee"], "name": ["No"]}
    edits = []
    for i in range(1, 121):
        column = draw.choice(["email", "email", "phone", "phone", "first_name", "last_name", "name"])
        gone = draw.random() < .06
        edits.append(dict(edit_id=i, tenant_id=draw.choice([1, 2]), action="delete" if gone else "edit", contact_id=draw.randint(1, 9), edited_by=draw.randint(2, 5),
                          column_name=None if gone else column, new_value=None if gone else draw.choice(values[column]),
                          edited_at=ts("2024-02-01") + dt.timedelta(minutes=draw.randint(0, 60))))
    stored, log = table(spark, "contacts", contacts), table(spark, "record_edits", edits)
    found = apply_contact_edits(stored, log, judged_edits(stored, log)).collect()
    assert {(r["tenant_id"], r["contact_id"]): r.asDict() for r in found} == one_by_one(contacts, edits)


def test_merge_moves_everything_to_the_kept_contact(spark, scratch):
    # Made-up contacts: 1 (inactive), 2 and 3 are one person, 4 is another.
    rows = {
        "contacts": [dict(tenant_id=1, contact_id=i, email=e, phone=p, is_active=i != 1)
                     for i, e, p in [(1, "a@b.test", ""), (2, "A@b.test ", "9000000001"), (3, "na", "+91 9000000001"), (4, "c@b.test", "")]],
        "responses": [dict(tenant_id=1, response_id=i, contact_id=c) for i, c in [(1, 1), (2, 3), (2, 3), (3, 4)]],
        "sends": [dict(tenant_id=1, send_id=1, recipient_ids="1, 4, 3,"), dict(tenant_id=1, send_id=2, recipient_ids="4"), dict(tenant_id=1, send_id=3)],
        "contact_tag_map": [dict(tenant_id=1, tag_map_id=i, tag_id=t, contact_id=c) for i, t, c in [(1, 5, 1), (2, 5, 2), (3, 6, 4)]]}
    for name, data in rows.items():
        table(spark, name, data).write.parquet(table_path(f"{scratch}/in", name))
    assert [tuple(r) for r in contact_merge(spark, f"{scratch}/in", f"{scratch}/out").collect()] == [(1, 2, 2, 2, 1, 1)]
    column = lambda name, key, value: [r[0] for r in read_table(spark, f"{scratch}/out", name).orderBy(key).select(value).collect()]
    assert column("contacts", "contact_id", "contact_id") == [2, 4]
    assert column("responses", "response_id", "contact_id") == [2, 2, 2, 4]
    assert column("sends", "send_id", "recipient_ids") == ["2, 4, 2,", "4", None]
    assert column("contact_tag_map", "tag_map_id", "contact_id") == [2, 2, 4]

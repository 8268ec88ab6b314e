"""Jobs whose results SQL does not state: checked against exact values, plain models and
small hand-built rows."""

# Every name, email address, phone number, key and document in this file is made up for the tests.

from __future__ import annotations

import math
import os
import re

from pyspark.sql import functions as F

from surveyspark.operators import billing, maintenance
from surveyspark.operators.campaigns import question_seed
from surveyspark.plans import contacts as contact_jobs
from surveyspark.plans import listing, loyalty
from surveyspark.sources.tables import read_table

from .rows import table, ts
from .test_properties import sequential_import


def test_distinct_recipient_estimates_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {(r.tenant_id, r.campaign_id): r.recipients for r in loyalty.distinct_recipients(spark, root).collect()}
    estimate = {(r.tenant_id, r.campaign_id): r.recipients_estimate
                for r in loyalty.approx_distinct_recipients(spark, root).collect()}
    assert set(estimate) == set(exact)
    for key, n in exact.items():
        assert abs(estimate[key] - n) <= 0.05 * n, (key, n, estimate[key])


def test_latency_median_rank_is_within_one_percent(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    latencies = {}
    campaign_of = {(r.tenant_id, r.response_id): (r.tenant_id, r.campaign_id)
                   for r in read_table(spark, root, "responses").select("tenant_id", "response_id", "campaign_id")
                   .distinct().collect()}
    for r in listing.response_latency(spark, root).collect():
        if r.latency_seconds is not None:
            latencies.setdefault(campaign_of[(r.tenant_id, r.response_id)], []).append(r.latency_seconds)
    got = {(r.tenant_id, r.campaign_id): (r.matched, r.median_seconds)
           for r in loyalty.approx_latency_median(spark, root).collect()}
    assert set(got) == set(latencies)
    for key, values in latencies.items():
        values.sort()
        matched, median = got[key]
        assert matched == len(values)
        target = math.ceil(matched / 2)
        slack = max(1, int(0.01 * matched))
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert ranks and any(abs(r - target) <= slack for r in ranks), (key, median)


def _import_model(lines, contacts):
    """Plain model of the whole import: field count, form rules, then the sequential rule."""
    status, valid = {}, []
    for tenant, upload, line_no, text in lines:
        if line_no == 1:
            continue
        text = text[:-1] if text.endswith("\r") else text
        fields = _csv_fields(text)
        if len(fields) != 4:
            status[(tenant, upload, line_no)] = ("rejected", "fields")
            continue
        first, last, phone, email = (f.strip(" ") for f in fields)
        ok = (_name_ok(first) and _name_ok(last) and re.fullmatch(r"[0-9]{10}", phone) is not None
              and 6 <= len(email) <= 50 and re.fullmatch(r"[^@\s]*@[^@\s]*\.[^@\s]*", email) is not None)
        if not ok:
            status[(tenant, upload, line_no)] = ("rejected", "invalid")
            continue
        valid.append((tenant, upload, line_no, phone, email))
    for key, accepted in sequential_import(valid, contacts).items():
        status[key] = ("accepted", None) if accepted else ("rejected", "taken")
    return status


def _name_ok(name):
    import unicodedata
    return bool(name) and all(ch == " " or ch.isascii() and ch.isdigit()
                              or unicodedata.category(ch)[0] in ("L", "M") for ch in name)


def _csv_fields(text):
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if text[j] == '"' and j + 1 < n and text[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif text[j] == '"':
                    break
                else:
                    buf.append(text[j])
                    j += 1
            if j < n and (j + 1 == n or text[j + 1] == ","):
                fields.append("".join(buf))
                i = j + 1
            else:
                k = text.find(",", i)
                fields.append(text[i:] if k < 0 else text[i:k])
                i = n if k < 0 else k
        else:
            k = text.find(",", i)
            fields.append(text[i:] if k < 0 else text[i:k])
            i = n if k < 0 else k
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    return fields


def test_contact_import_statuses_match_plain_model(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    got = {(r.tenant_id, r.upload_id, r.line_no): (r.status, r.reason, r.contact_id)
           for r in contact_jobs.contact_import(spark, root, out_dir=scratch).collect()}
    lines = [tuple(r) for r in read_table(spark, root, "contact_uploads")
             .select("tenant_id", "upload_id", "line_no", "line").distinct().collect()]
    contacts = [tuple(r) for r in read_table(spark, root, "contacts")
                .select("tenant_id", "contact_id", "phone", "email", "is_active").distinct().collect()]
    model = _import_model(lines, contacts)
    assert {k: v[:2] for k, v in got.items()} == model
    assert all((v[2] is None) == (v[0] == "rejected") for v in got.values())
    written = spark.read.parquet(os.path.join(scratch, "contacts"))
    assert written.count() == read_table(spark, root, "contacts").count() + sum(
        1 for k, v in got.items() if v[0] == "accepted") - written.filter("action = 'reactivated'").count()


def test_soft_and_hard_delete(spark):
    contacts = table(spark, "contacts", [dict(contact_id=i, tenant_id=t, name=f"n{i}", is_active=True)
                                         for t in (1, 2) for i in (1, 2, 3)])
    keys = spark.createDataFrame([(1, 2), (2, 3), (9, 9)], "tenant_id long, contact_id long")
    soft = {(r.tenant_id, r.contact_id): (r.is_active, r.name)
            for r in maintenance.soft_delete(contacts, keys, ["tenant_id", "contact_id"]).collect()}
    assert len(soft) == 6 and not soft[(1, 2)][0] and not soft[(2, 3)][0] and soft[(2, 2)] == (True, "n2")
    hard = maintenance.hard_delete(contacts, keys, ["tenant_id", "contact_id"])
    assert sorted((r.tenant_id, r.contact_id) for r in hard.collect()) == [(1, 1), (1, 3), (2, 1), (2, 2)]


def test_question_seed_names_each_tenant(spark):
    tenants = spark.createDataFrame([(5, "Acme"), (6, "Zed Co")], "tenant_id long, tenant_name string")
    # Made-up starter questions for the test.
    templates = spark.createDataFrame(
        [(1, "Would you recommend [Our Company/Product/Service Name]?", "About [Our Company/Product/Service Name]",
          "score", ""),
         (2, "What went well?", "d2", "choice", '["Speed","Quality"]'),
         (3, "What could be better?", "d3", "choice", '["Price"]'),
         (4, "What went wrong?", "d4", "choice", "[]")],
        "question_id int, text string, description string, kind string, choices string")
    rows = {(r.tenant_id, r.question_id): r for r in question_seed(tenants, templates).collect()}
    assert len(rows) == 8
    assert rows[(6, 1)].text == "Would you recommend Zed Co?" and rows[(5, 1)].description == "About Acme"
    assert rows[(5, 2)].choices == ["Speed", "Quality"] and rows[(5, 1)].choices == []


def test_user_entitlements_list_routes(spark):
    users = table(spark, "users", [dict(user_id=1, tenant_id=1, privilege_id=10), dict(user_id=2, tenant_id=1,
                                                                                       privilege_id=11)])
    privileges = spark.createDataFrame(
        [(1, 10, ts("2024-02-01 00:00:00"), [1, 2]), (1, 11, ts("2024-03-01 00:00:00"), [])],
        "tenant_id long, privilege_id long, expires_at timestamp, access_ids array<long>")
    access = spark.createDataFrame([(1, "dashboard"), (2, "contacts"), (3, "reports")], "access_id long, route string")
    got = sorted((r.user_id, r.route) for r in billing.user_entitlements(users, privileges, access).collect())
    assert got == [(1, "contacts"), (1, "dashboard")]


def test_append_with_ids_starts_options_at_21(spark):
    options = table(spark, "answer_options", [dict(option_id=3, tenant_id=1, campaign_id=0, question_id=2),
                                              dict(option_id=25, tenant_id=2, campaign_id=1, question_id=2)])
    new = spark.createDataFrame([(1, 7, 2, "a"), (1, 7, 3, "b"), (2, 1, 4, "c"), (3, 1, 2, "d")],
                                "tenant_id long, campaign_id long, question_id int, label string")
    rows = maintenance.append_with_ids(options, new, "option_id", [F.col("question_id").asc()], first_id=21,
                                       defaults={"is_active": F.lit(True), "description": F.lit("")})
    got = sorted((r.tenant_id, r.option_id, r.label, r.is_active, r.description) for r in rows.collect())
    assert got == [(1, 21, "a", True, ""), (1, 22, "b", True, ""), (2, 26, "c", True, ""), (3, 21, "d", True, "")]

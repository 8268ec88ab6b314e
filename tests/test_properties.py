"""Properties: sequential import model, tenant isolation, partition independence, round trips."""

# Every name, email address, phone number, key and document in this file is made up for the tests.

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from surveyspark.operators import contacts as contact_ops
from surveyspark.operators import privacy
from surveyspark.plans import loyalty
from surveyspark.sources.tables import read_table
from surveyspark.sources.uploads import contact_records

from .rows import table, ts


def sequential_import(records, contacts):
    """Plain per-tenant sequential model of the import rule, one record at a time."""
    accepted = {}
    for tenant in {r[0] for r in records}:
        active = [c for c in contacts if c[0] == tenant and c[4]]
        emails = {c[3].strip().lower() for c in active if c[3] and c[3].strip()}
        phones = {c[2].strip() for c in active if c[2] and c[2].strip()}
        inactive = {}
        for c in sorted((c for c in contacts if c[0] == tenant and not c[4]), key=lambda c: c[1]):
            key = (c[3] or "").strip().lower()
            if key and key not in inactive:
                inactive[key] = (c[2] or "").strip()
        for r in sorted((r for r in records if r[0] == tenant), key=lambda r: (r[1], r[2])):
            email, phone = (r[4] or "").strip().lower(), (r[3] or "").strip()
            ok = not ((email and email in emails) or (phone and phone in phones))
            accepted[(tenant, r[1], r[2])] = ok
            if ok:
                if email:
                    emails.add(email)
                blocking_phone = inactive[email] if email in inactive else phone
                if blocking_phone:
                    phones.add(blocking_phone)
    return accepted


def test_import_rounds_equal_sequential_model_on_random_chains(spark):
    rng = random.Random(7)
    uploads, contacts = [], []
    for tenant in range(1, 4):
        for upload in range(1, 3):
            uploads.append(dict(upload_id=upload, tenant_id=tenant, line_no=1, line="h", uploaded_by=1,
                                uploaded_at=ts("2024-01-01 00:00:00")))
            for line_no in range(2, 40):
                e, p = rng.randint(0, 12), rng.randint(0, 12)
                email = "" if e == 0 else f"E{e}@x.io" if e % 3 == 0 else f"e{e}@x.io"
                phone = "" if p == 0 else f"9{p:09d}"
                uploads.append(dict(upload_id=upload, tenant_id=tenant, line_no=line_no,
                                    line=f"A,B,{phone},{email}", uploaded_by=1, uploaded_at=ts("2024-01-01 00:00:00")))
        for cid in range(1, 6):
            contacts.append(dict(contact_id=cid, tenant_id=tenant, email=f"e{rng.randint(1, 15)}@x.io",
                                 phone=f"9{rng.randint(1, 15):09d}", is_active=rng.random() < 0.5))
    up_df, co_df = table(spark, "contact_uploads", uploads), table(spark, "contacts", contacts)
    records = contact_ops.trimmed_records(contact_records(up_df))
    got = {(r.tenant_id, r.upload_id, r.line_no): r.accepted
           for r in contact_ops.import_decisions(records, co_df).collect()}
    recs = [(r.tenant_id, r.upload_id, r.line_no, r.phone, r.email) for r in records.collect()]
    cons = [(c["tenant_id"], c["contact_id"], c["phone"], c["email"], c["is_active"]) for c in contacts]
    assert got == sequential_import(recs, cons)


def test_import_on_odd_tables_equals_sequential_model(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    uploads, contacts = read_table(spark, root, "contact_uploads"), read_table(spark, root, "contacts")
    records = contact_ops.trimmed_records(contact_records(uploads))
    got = {(r.tenant_id, r.upload_id, r.line_no): r.accepted
           for r in contact_ops.import_decisions(records, contacts).collect()}
    recs = [(r.tenant_id, r.upload_id, r.line_no, r.phone, r.email) for r in records.collect()]
    cons = [tuple(r) for r in contacts.select("tenant_id", "contact_id", "phone", "email", "is_active")
            .distinct().collect()]
    assert got == sequential_import(recs, cons)


def test_bands_sum_to_responses_and_nps_is_bounded(spark, data_dir):
    rows = loyalty.nps_summary(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert rows
    for r in rows:
        assert r.promoters + r.passives + r.detractors == r.responses
        assert r.nps is None or -100.0 <= r.nps <= 100.0


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in loyalty.nps_summary(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in loyalty.nps_summary(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_one_tenant_never_changes_another(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    base = {r.tenant_id: tuple(r) for r in loyalty.tenant_nps_overview(spark, root).collect()}
    # Copy the tables with every row of tenant 2 removed.
    for name in ("contacts", "campaigns", "users", "sends", "responses"):
        read_table(spark, root, name).filter(F.col("tenant_id") != 2).write.parquet(
            os.path.join(scratch, f"{name}.parquet"))
    other = {r.tenant_id: tuple(r) for r in loyalty.tenant_nps_overview(spark, scratch).collect()}
    assert 2 not in other
    assert {t: v for t, v in base.items() if t != 2} == other


def test_decrypt_undoes_encrypt_and_wrong_key_fails(spark, data_dir):
    contacts = read_table(spark, os.path.join(data_dir, "odd"), "contacts")
    keys = contacts.select("tenant_id").distinct().select(
        "tenant_id", F.unhex(F.sha2(F.concat(F.lit("k-"), F.col("tenant_id").cast("string")), 256)).alias("key"))
    encrypted = privacy.column_encrypt(contacts, keys)
    back = privacy.column_decrypt(encrypted, keys)
    fields = list(privacy.CONTACT_PERSONAL_FIELDS)
    diff = back.select("tenant_id", "contact_id", *fields).exceptAll(contacts.select("tenant_id", "contact_id",
                                                                                     *fields))
    assert diff.count() == 0
    shifted = keys.select((F.col("tenant_id") + 1).alias("tenant_id"), "key")
    wrong = privacy.column_decrypt(encrypted, shifted).filter(F.col("email").isNotNull())
    assert wrong.count() == 0
    same = encrypted.join(contacts.select("tenant_id", "contact_id", F.col("email").alias("plain")),
                          ["tenant_id", "contact_id"]).filter(F.col("email") == F.col("plain").cast("binary"))
    assert same.count() == 0


def test_encryption_stops_without_a_key(spark):
    contacts = table(spark, "contacts", [dict(contact_id=1, tenant_id=1, email="a@x.org"), dict(contact_id=2, tenant_id=2)])
    keys = lambda *tenants: spark.createDataFrame([(t, b"0" * 16) for t in tenants], "tenant_id long, key binary")
    assert privacy.column_encrypt(contacts, keys(1)).count() == 2  # tenant 2 has nothing to encrypt
    with pytest.raises(Exception, match="no key for tenant 1"):
        privacy.column_encrypt(contacts, keys(2)).collect()

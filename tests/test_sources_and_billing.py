"""Per-tenant scans, payment documents, range geolocation and subscriptions."""

# Every name, email address, phone number, key and document in this file is made up for the tests.

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from surveyspark.operators import billing, geo
from surveyspark.sources.payments import payment_flatten
from surveyspark.sources.tables import read_table, tenant_scan


def test_tenant_scan_reads_all_stores_or_chosen_ones(spark, data_dir, scratch):
    users = read_table(spark, os.path.join(data_dir, "sf0.001"), "users")
    users.withColumn("table", F.lit("users")).write.partitionBy("tenant_id", "table").parquet(scratch + "/stores")
    scanned = tenant_scan(spark, scratch + "/stores", "users")
    assert scanned.select(*users.columns).exceptAll(users).count() == 0 and scanned.count() == users.count()
    some = tenant_scan(spark, scratch + "/stores", "users", tenants=[2, 99])
    assert {r.tenant_id for r in some.collect()} == {2} and all("tenant_id=2" in x for x in some.inputFiles())
    assert tenant_scan(spark, scratch + "/stores", "users", tenants=[99]).collect() == []
    plan = lambda df: len(df._jdf.queryExecution().optimizedPlan().toString().splitlines())
    assert plan(scanned) == plan(some)


def _order(capture_status="COMPLETED", order_status="COMPLETED", business=None):
    # Made-up gateway order document for the test.
    payer = {"email_address": "payer@example.com", "account_id": "ACC1", "account_status": "VERIFIED",
             "name": {"given_name": "Ann", "surname": "Lee"}}
    if business:
        payer["business_name"] = business
    return json.dumps({
        "id": "ORDER1", "status": order_status, "payment_source": {"paypal": payer},
        "purchase_units": [{
            "shipping": {"address": {"address_line_1": "1 Road", "admin_area_2": "Town", "admin_area_1": "ST",
                                     "postal_code": "12345", "country_code": "IN"}},
            "payments": {"captures": [{
                "id": "CAP1", "status": capture_status, "create_time": "2024-05-01T10:00:00Z",
                "update_time": "2024-05-01T10:00:05Z", "amount": {"currency_code": "USD"},
                "seller_receivable_breakdown": {"gross_amount": {"value": "30.00"}, "paypal_fee": {"value": "1.17"},
                                                "net_amount": {"value": "28.83"}},
                "links": [{"href": "https://x/capture"}, {"href": "https://x/refund"}, {"href": "https://x/order"}]}]},
        }]})


def test_payment_documents_flatten(spark):
    docs = spark.createDataFrame([(1, _order(business="Acme")), (2, _order(capture_status="PENDING")),
                                  (3, "not json")], "n int, doc string")
    rows = {r.n: r for r in payment_flatten(docs).collect()}
    r = rows[1]
    assert (r.capture_link, r.refund_link, r.order_link) == ("https://x/capture", "https://x/refund", "https://x/order")
    assert r.address == "1 Road;Town;ST;12345" and r.business_name == "Acme" and r.completed
    assert str(r.gross_amount) == "30.00" and str(r.fee) == "1.17" and str(r.net_amount) == "28.83"
    assert rows[2].business_name is None and not rows[2].completed
    assert rows[3].payment_id is None and not rows[3].completed


def test_geolocation_matches_brute_force(spark):
    ranges = [(geo_n("10.0.0.0"), geo_n("10.0.255.255"), "A"), (geo_n("10.1.0.0"), geo_n("10.3.0.10"), "B"),
              (geo_n("192.168.1.0"), geo_n("192.168.1.127"), "C")]
    ips = ["10.0.5.5", "10.2.200.1", "10.3.0.10", "10.3.0.11", "192.168.1.127", "192.168.1.128", "bad", None,
           "300.1.1.1", " 10.1.0.0 "]
    df = spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "id int, ip string")
    table = spark.createDataFrame(ranges, "ip_from long, ip_to long, country string")
    got = {r.id: r.country for r in geo.geolocate(df, "ip", table).collect()}
    for i, ip in enumerate(ips):
        n = geo_n(ip.strip()) if ip and ip.strip().count(".") == 3 and all(
            p.isdigit() and int(p) < 256 for p in ip.strip().split(".")) else None
        want = next((c for lo, hi, c in ranges if n is not None and lo <= n <= hi), "Local")
        assert got[i] == want, (ip, got[i], want)


def geo_n(ip: str) -> int:
    a, b, c, d = (int(x) for x in ip.split("."))
    return ((a * 256 + b) * 256 + c) * 256 + d


def test_paid_plan_replaces_expiry(spark):
    t0 = dt.datetime(2024, 1, 1)
    privileges = spark.createDataFrame(
        [(1, 7, 1, 1, t0, t0 + dt.timedelta(days=20), [1, 2])],
        "tenant_id long, privilege_id long, plan_id long, plan_multiplier int, subscribed_at timestamp, "
        "expires_at timestamp, access_ids array<long>")
    plans = spark.createDataFrame([(1, 14), (2, 30)], "plan_id long, duration_days int")
    paid_at = t0 + dt.timedelta(days=10)
    payments = spark.createDataFrame(
        [(1, 7, 2, 1, "COMPLETED", "COMPLETED", paid_at), (1, 7, 2, 3, "PENDING", "COMPLETED", paid_at)],
        "tenant_id long, privilege_id long, plan_id long, plan_multiplier int, capture_status string, "
        "order_status string, paid_at timestamp")
    activations = spark.createDataFrame([], "tenant_id long, privilege_id long, activated_at timestamp")
    row = billing.subscription_apply(privileges, activations, payments, plans).collect()[0]
    assert row.expires_at == paid_at + dt.timedelta(days=30) and row.plan_id == 2 and row.access_ids == [1, 2]
    status = billing.subscription_status(privileges, plans, F.lit(t0 + dt.timedelta(days=14))).collect()[0]
    assert status.is_valid
    late = billing.subscription_status(privileges, plans, F.lit(t0 + dt.timedelta(days=14, seconds=1))).collect()[0]
    assert not late.is_valid


def test_typed_snapshot_round_trip_and_tenant_pruning(spark, data_dir, scratch):
    from surveyspark.sources.snapshot import read_snapshot_table, write_snapshot
    root = os.path.join(data_dir, "odd")
    counts = {r.table_name: (r.rows_read, r.rows_written)
              for r in write_snapshot(spark, root, scratch, tables=("sends", "responses", "campaigns")).collect()}
    assert counts["sends"][0] == counts["sends"][1]
    assert counts["responses"][1] == read_table(spark, root, "responses").distinct().count()
    sends = read_snapshot_table(spark, scratch, "sends", tenants=[1])
    plan = sends._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(tenant_id" in plan
    assert dict(sends.dtypes)["recipient_ids"] == "array<bigint>"
    assert {r.tenant_id for r in sends.select("tenant_id").distinct().collect()} == {1}
    scores = read_snapshot_table(spark, scratch, "responses").select("score").distinct().collect()
    assert {r.score for r in scores} <= set(range(11)) | {None}


def test_command_line_runs_a_job(spark, data_dir, scratch):
    from surveyspark.__main__ import available_jobs, main
    jobs = available_jobs()
    assert {"nps_summary", "response_detail", "contact_import", "band_counts_stream"} <= set(jobs)
    out = os.path.join(scratch, "nps")
    main(["nps_summary", os.path.join(data_dir, "sf0.001"), out, "--partition-by", "tenant_id"])
    assert spark.read.parquet(out).count() == jobs["nps_summary"](spark, os.path.join(data_dir, "sf0.001")).count()


def test_upload_files_keep_exact_line_numbers(spark, scratch):
    from surveyspark.sources.uploads import contact_records, read_upload_files
    files = {
        (1, 10): "﻿First Name,Last Name,Phone,Email\r\nAnn,Lee,9000000001,ann@x.io\r\n\r\n"
                 '"Lee, Bo",Lee,9000000002,bo@x.io\r\n',
        (1, 11): "h\na,b,c\nCy,Do,9000000003,cy@x.io",
        (2, 10): "h\nEd,Fu,9000000004,ed@x.io\n",
    }
    for (tenant, upload), text in files.items():
        folder = os.path.join(scratch, f"tenant_id={tenant}", f"upload_id={upload}")
        os.makedirs(folder)
        with open(os.path.join(folder, "contacts.csv"), "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    lines = read_upload_files(spark, scratch)
    got = {(r.tenant_id, r.upload_id, r.line_no): r.line for r in lines.collect()}
    assert len(got) == 4 + 3 + 2
    assert got[(1, 10, 3)] == "\r" and got[(1, 11, 3)] == "Cy,Do,9000000003,cy@x.io"
    records = {(r.tenant_id, r.upload_id, r.line_no): (r.first_name, r.email)
               for r in contact_records(lines).collect()}
    assert records == {(1, 10, 2): ("Ann", "ann@x.io"), (1, 10, 4): ("Lee, Bo", "bo@x.io"),
                       (1, 11, 3): ("Cy", "cy@x.io"), (2, 10, 2): ("Ed", "ed@x.io")}

"""Hand-built rows pinning the semantics of the survey operators."""

# Every name, email address, phone number, key and document in this file is made up for the tests.

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from surveyspark.functions.timefmt import duration_label, local_clock, local_long_date
from surveyspark.operators import contacts as contact_ops
from surveyspark.operators import metrics, options, segments
from surveyspark.operators.campaigns import campaign_mark_sent, draft_purge, recent_first
from surveyspark.operators.maintenance import mapping_replace, patch_by_key
from surveyspark.operators.responses import (clean_responses, date_window, first_response, response_validate,
                                             score_band)
from surveyspark.operators.sends import distinct_recipients, response_send_match, with_latency
from surveyspark.sources.uploads import contact_records

from .rows import response, table, ts


def test_score_bands_and_invalid_scores(spark):
    scores = ["0", "6", "7", "8", "9", "10", "08", " 8", "7.0", "", "-1", "11", "abc", None]
    df = table(spark, "responses", [response(i + 1, s) for i, s in enumerate(scores)])
    got = {r.response_id: (r.score, r.band) for r in score_band(df).collect()}
    assert [got[i + 1][1] for i in range(6)] == ["detractor", "detractor", "passive", "passive", "promoter",
                                                 "promoter"]
    assert got[7] == (8, "passive") and got[8] == (8, "passive")
    assert all(got[i] == (None, None) for i in range(9, 15))


def test_exact_duplicate_rows_count_once(spark):
    rows = [response(1, "9"), response(1, "9"), response(2, "3", contact_id=2)]
    df = table(spark, "responses", rows)
    assert score_band(df).count() == 2
    bands = metrics.band_counts(clean_responses(df), ["tenant_id", "campaign_id"]).collect()[0]
    assert (bands.promoters, bands.detractors, bands.responses) == (1, 1, 2)


def test_first_response_keeps_the_earliest_valid_answer(spark):
    rows = [response(1, "abc", created_at="2024-01-01 09:00:00"),
            response(2, "3", created_at="2024-01-02 09:00:00"),
            response(3, "10", created_at="2024-01-03 09:00:00"),
            response(5, "7", contact_id=2, created_at="2024-01-05 09:00:00"),
            response(4, "8", contact_id=2, created_at="2024-01-05 09:00:00")]
    got = {r.contact_id: (r.response_id, r.score) for r in first_response(table(spark, "responses", rows)).collect()}
    assert got == {1: (2, 3), 2: (4, 8)}


def test_date_window_is_inclusive_of_whole_end_day(spark):
    rows = [response(1, "9", created_at="2024-01-31 23:59:59.999999"),
            response(2, "9", created_at="2024-02-01 00:00:00"),
            response(3, "9", created_at="2024-01-01 00:00:00"),
            response(4, "9", created_at="2023-12-31 23:59:59")]
    got = sorted(r.response_id for r in date_window(table(spark, "responses", rows), "2024-01-01",
                                                    "2024-01-31").collect())
    assert got == [1, 3]


def test_distinct_recipients_parse_lists(spark):
    sends = table(spark, "sends", [
        dict(send_id=1, tenant_id=1, campaign_id=1, recipient_ids="5, 7", created_at=ts("2024-01-01 00:00:00")),
        dict(send_id=2, tenant_id=1, campaign_id=1, recipient_ids="7,5,", created_at=ts("2024-01-01 00:00:00")),
        dict(send_id=3, tenant_id=1, campaign_id=2, recipient_ids="", created_at=ts("2024-01-01 00:00:00")),
        dict(send_id=1, tenant_id=2, campaign_id=1, recipient_ids="5", created_at=ts("2024-01-01 00:00:00"))])
    got = {(r.tenant_id, r.campaign_id): (r.recipients, r.sends) for r in distinct_recipients(sends).collect()}
    assert got == {(1, 1): (2, 2), (1, 2): (0, 1), (2, 1): (1, 1)}


def test_send_match_is_exact_membership_and_lowest_send(spark):
    sends = table(spark, "sends", [
        dict(send_id=1, tenant_id=1, campaign_id=1, recipient_ids="11, 12", created_at=ts("2024-01-01 00:00:00")),
        dict(send_id=2, tenant_id=1, campaign_id=1, recipient_ids="1", created_at=ts("2024-01-02 00:00:00")),
        dict(send_id=3, tenant_id=1, campaign_id=1, recipient_ids="1", created_at=ts("2024-01-03 00:00:00"))])
    clean = clean_responses(table(spark, "responses", [
        response(1, "9", contact_id=1, created_at="2024-01-03 02:05:00"),
        response(2, "9", contact_id=99, created_at="2024-01-03 02:05:00")]))
    got = {r.response_id: (r.send_id, r.latency_seconds, r.latency)
           for r in with_latency(response_send_match(clean, sends)).collect()}
    assert got[1] == (2, 93900, "26:05:00")
    assert got[2] == (None, None, None)


def test_latency_labels_keep_sign_and_long_hours(spark):
    df = spark.createDataFrame([(93900,), (-61,), (0,), (400000,)], "s long")
    got = [r.l for r in df.select(duration_label("s").alias("l")).collect()]
    assert got == ["26:05:00", "-00:01:01", "00:00:00", "111:06:40"]


def test_send_time_shown_in_display_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 20, 0, 0),)], "t timestamp")
    row = df.select(local_clock("t").alias("c"), local_long_date("t").alias("d")).collect()[0]
    assert (row.c, row.d) == ("01:30:00", "Tuesday, 01, 02, 2024")


def test_masks(spark):
    contacts = table(spark, "contacts", [
        dict(contact_id=1, tenant_id=1, name="Alice", email="ann@example.com"),
        dict(contact_id=2, tenant_id=1, name="Al", email="ann.lee@example.com"),
        dict(contact_id=3, tenant_id=1, name="Zoë", email="no-at-sign"),
        dict(contact_id=4, tenant_id=1, name=None, email="x@nodot")])
    got = {r.contact_id: (r.masked_name, r.masked_email) for r in contact_ops.contact_mask(contacts).collect()}
    assert got == {1: ("A***e", "a***.com"), 2: ("**", "a*******.com"), 3: ("Z*ë", None), 4: (None, "x*")}


def _uploads(spark, lines, tenant_id=1, upload_id=1):
    return table(spark, "contact_uploads", [
        dict(upload_id=upload_id, tenant_id=tenant_id, line_no=i + 1, line=line, uploaded_by=1,
             uploaded_at=ts("2024-01-01 00:00:00")) for i, line in enumerate(lines)])


def test_csv_records_need_exactly_four_fields(spark):
    lines = ["﻿First Name,Last Name,Phone,Email", "a,b,c", "Ann,Lee,9000000001,ann@x.io\r",
             "a,b,c,d,e", "", '"Lee, Ann",Lee,9000000002,"a""b@x.io"', ",,,"]
    got = {r.line_no: (r.first_name, r.last_name, r.phone, r.email)
           for r in contact_records(_uploads(spark, lines)).collect()}
    assert got == {3: ("Ann", "Lee", "9000000001", "ann@x.io"), 6: ("Lee, Ann", "Lee", "9000000002", 'a"b@x.io'),
                   7: ("", "", "", "")}


def test_import_dedup_rejected_rows_block_nothing(spark):
    # A(e1,p1), B(e1,p2), C(e2,p2): B is rejected, so C is accepted.
    lines = ["h", "A,A,p1,e1@x.io", "B,B,p2,E1@x.io ", "C,C,p2,e2@x.io"]
    records = contact_ops.trimmed_records(contact_records(_uploads(spark, lines)))
    contacts = table(spark, "contacts", [dict(contact_id=1, tenant_id=2, email="e2@x.io", phone="p9",
                                              is_active=True)])
    got = {r.line_no: r.accepted for r in contact_ops.import_decisions(records, contacts).collect()}
    assert got == {2: True, 3: False, 4: True}


def test_reactivated_contact_blocks_with_its_stored_phone(spark):
    lines = ["h", "A,A,p9,e1@x.io", "B,B,p1,e2@x.io", "C,C,p9,e3@x.io"]
    records = contact_ops.trimmed_records(contact_records(_uploads(spark, lines)))
    contacts = table(spark, "contacts", [
        dict(contact_id=7, tenant_id=1, name="Old One", phone="p1", email="E1@x.io", is_active=False),
        dict(contact_id=3, tenant_id=1, name="Old Two", phone="p5", email="e1@x.io ", is_active=False)])
    decisions = contact_ops.import_decisions(records, contacts)
    got = {r.line_no: (r.accepted, r.reactivate_id) for r in decisions.collect()}
    assert got == {2: (True, 3), 3: (True, None), 4: (True, None)}
    nxt, assigned = contact_ops.contact_upsert(decisions, contacts)
    rows = {r.contact_id: r for r in nxt.collect()}
    assert rows[3].is_active and rows[3].phone == "p5" and rows[3].name == "Old Two" and rows[3].action == "reactivated"
    assert not rows[7].is_active and rows[7].action == "kept"
    assert {r.line_no: r.contact_id for r in assigned.collect()} == {2: 3, 3: 8, 4: 9}


def test_segment_members_count_people_and_matches(spark):
    contacts = table(spark, "contacts", [dict(contact_id=1, tenant_id=1, is_active=True),
                                         dict(contact_id=2, tenant_id=1, is_active=False)])
    ctm = table(spark, "contact_tag_map", [dict(tag_map_id=1, tenant_id=1, tag_id=1, contact_id=1),
                                           dict(tag_map_id=2, tenant_id=1, tag_id=2, contact_id=1),
                                           dict(tag_map_id=3, tenant_id=1, tag_id=1, contact_id=2),
                                           dict(tag_map_id=1, tenant_id=2, tag_id=1, contact_id=1)])
    stm = table(spark, "segment_tag_map", [dict(segment_tag_map_id=1, tenant_id=1, tag_id=1, segment_id=1),
                                           dict(segment_tag_map_id=2, tenant_id=1, tag_id=2, segment_id=1)])
    segs = table(spark, "segments", [dict(segment_id=1, tenant_id=1, segment_name="A"),
                                     dict(segment_id=2, tenant_id=1, segment_name="EMPTY")])
    got = [(r.segment_id, r.members, r.tag_matches) for r in segments.segment_members(segs, contacts, ctm,
                                                                                     stm).collect()]
    assert got == [(1, 1, 2)]


def test_contact_without_tags_gets_empty_strings(spark):
    contacts = table(spark, "contacts", [dict(contact_id=1, tenant_id=1, is_active=True, name="A", email="a")])
    ctm = table(spark, "contact_tag_map", [])
    tags = table(spark, "tags", [])
    row = segments.contact_tags(contacts, ctm, tags).collect()[0]
    assert (row.tag_names, row.tag_ids) == ("", "")


def test_reason_labels_order(spark):
    opts = table(spark, "answer_options", [
        dict(option_id=1, tenant_id=1, campaign_id=0, question_id=2, label="One"),
        dict(option_id=3, tenant_id=1, campaign_id=0, question_id=2, label="Three"),
        dict(option_id=22, tenant_id=5, campaign_id=4, question_id=2, label="Own", is_active=False)])
    clean = clean_responses(table(spark, "responses", [response(1, "9", tenant_id=5, reason_ids="3, 22,1,999,3")]))
    assert options.reason_labels(clean, opts).collect()[0].reasons == "Own,Three,One"
    assert options.with_campaign_reasons(clean, opts).collect()[0].reasons == "Own,Three,One"


def test_option_carry_forward_compares_labels_case_blind(spark):
    opts = table(spark, "answer_options", [
        dict(option_id=21, tenant_id=1, campaign_id=1, question_id=2, label="Quality"),
        dict(option_id=22, tenant_id=1, campaign_id=1, question_id=2, label="Speed"),
        dict(option_id=23, tenant_id=1, campaign_id=2, question_id=2, label="quality")])
    targets = spark.createDataFrame([(1, 2)], "tenant_id long, campaign_id long")
    got = [(r.option_id, r.campaign_id, r.label) for r in options.option_carry_forward(opts, targets).collect()]
    assert got == [(24, 2, "Speed")]


def test_nps_summary_of_campaign_without_responses(spark):
    campaigns = table(spark, "campaigns", [dict(campaign_id=1, tenant_id=1, user_id=1, campaign_name="c",
                                                is_sent=True, is_active=True)])
    users = table(spark, "users", [dict(user_id=1, tenant_id=1, is_active=False)])
    sends = table(spark, "sends", [dict(send_id=1, tenant_id=1, campaign_id=1, recipient_ids="1, 2",
                                        created_at=ts("2024-01-05 00:00:00"))])
    responses = table(spark, "responses", [])
    row = metrics.nps_summary(responses, sends, campaigns, users, "2024-01-01", "2024-01-31").collect()[0]
    assert (row.responses, row.recipients, row.nps, row.response_rate) == (0, 2, None, 0.0)


def test_period_compare_previous_period_has_equal_length(spark):
    from surveyspark.operators.common import previous_period
    assert previous_period("2024-01-11", "2024-01-20") == (dt.date(2024, 1, 1), dt.date(2024, 1, 10))


def test_response_validate_lists_rules(spark):
    rows = [response(1, "9", reason_ids="1, 2"), response(2, "x", reason_ids=""), response(3, "5", reason_ids="1,a")]
    got = {r.response_id: r.errors for r in response_validate(table(spark, "responses", rows)).collect()}
    assert got == {1: "", 2: "score,reasons", 3: "reasons"}


def test_mapping_replace_empty_set(spark):
    bridge = spark.createDataFrame([(1, 1, 10, 1), (1, 2, 10, 2), (1, 3, 11, 1)],
                                   "tenant_id long, tag_map_id long, owner long, tag_id long")
    changes = spark.createDataFrame([(1, 10, [])], "tenant_id long, owner long, tag_ids array<long>")
    cleared, _ = mapping_replace(bridge, changes, "owner", "tag_map_id", allow_empty=True)
    assert sorted(r.tag_map_id for r in cleared.collect()) == [3]
    kept, rejected = mapping_replace(bridge, changes, "owner", "tag_map_id", allow_empty=False)
    assert kept.count() == 3 and rejected.count() == 1


def test_patch_by_key_last_edit_of_each_column_wins(spark):
    contacts = table(spark, "contacts", [dict(contact_id=1, tenant_id=1, first_name="a", last_name="b", name="a b")])
    edits = spark.createDataFrame([(1, 1, 2, "Z", None), (1, 1, 1, "Y", "Q")],
                                  "tenant_id long, contact_id long, seq int, first_name string, last_name string")
    row = patch_by_key(contacts, edits, ["tenant_id", "contact_id"], "seq",
                       derived={"name": F.concat_ws(" ", "first_name", "last_name")}).collect()[0]
    assert (row.first_name, row.last_name, row.name) == ("Z", "Q", "Z Q")


def test_campaign_upkeep(spark):
    campaigns = table(spark, "campaigns", [
        dict(campaign_id=1, tenant_id=1, campaign_name="A", is_sent=False, is_active=True,
             created_at=ts("2024-01-01 00:00:00")),
        dict(campaign_id=2, tenant_id=1, campaign_name=" ", is_sent=True, is_active=True,
             created_at=ts("2024-01-01 00:00:00")),
        dict(campaign_id=3, tenant_id=1, campaign_name="C", is_sent=False, is_active=False,
             created_at=ts("2024-02-01 00:00:00"))])
    sends = table(spark, "sends", [dict(send_id=1, tenant_id=1, campaign_id=1), dict(send_id=2, tenant_id=1,
                                                                                     campaign_id=9)])
    marked = {r.campaign_id: (r.is_sent, r.changed) for r in campaign_mark_sent(campaigns, sends).collect()}
    assert marked == {1: (True, True), 2: (True, False), 3: (False, False)}
    opts = table(spark, "answer_options", [dict(option_id=21, tenant_id=1, campaign_id=2),
                                           dict(option_id=22, tenant_id=1, campaign_id=1)])
    nxt, nxt_opts, summary = draft_purge(campaigns, opts)
    assert nxt.count() == 2 and [r.option_id for r in nxt_opts.collect()] == [22]
    s = summary.collect()[0]
    assert (s.campaigns_kept, s.campaigns_removed, s.options_removed) == (2, 1, 1)
    ranks = {r.campaign_id: r.rank for r in recent_first(campaigns).collect()}
    assert ranks == {2: 1, 1: 2}

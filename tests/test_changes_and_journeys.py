"""Edit logs, timelines, daily numbers, locations and references on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from surveyspark.operators import audit, daily, geo, journeys
from surveyspark.operators.edits import apply_edits, chosen_tag_sets
from surveyspark.operators.responses import clean_responses

from .rows import response, table, ts


def edit(edit_id, day, column=None, value=None, campaign_id=1, **more):
    return dict(edit_id=edit_id, tenant_id=1, action="edit" if column else "delete", campaign_id=campaign_id, column_name=column,
                new_value=value, edited_by=10 + edit_id, edited_at=ts(f"2024-01-{day:02} 00:00:00")) | more


def test_the_latest_edit_of_each_column_wins(spark):
    campaigns = table(spark, "campaigns", [dict(campaign_id=k, tenant_id=t, user_id=1, campaign_name="old", placeholder_name="p") for k, t in [(1, 1), (2, 1), (1, 2)]])
    log = table(spark, "record_edits", [
        edit(1, 5, "campaign_name", "a"), edit(2, 5, "campaign_name", "b"), edit(3, 1, "campaign_name", "late"), edit(4, 2, "placeholder_name", ""),
        edit(5, 9, "is_sent", "true"), edit(6, 9, "campaign_name", None), edit(7, 3), edit(8, 1, "campaign_name", "x", campaign_id=99)])
    found = {(r.tenant_id, r.campaign_id): r for r in apply_edits(campaigns, log, "campaign_id", ["campaign_name", "placeholder_name"]).collect()}
    one = found[1, 1]
    assert (one.campaign_name, one.placeholder_name, one.editor, one.deleted, one.changed_at.day) == ("b", "", 12, True, 5)
    assert len(found) == 3 and all((found[k].campaign_name, found[k].editor, found[k].deleted, found[k].changed_at) == ("old", None, False, None) for k in [(1, 2), (2, 1)])


def test_a_tag_set_without_tags_is_rejected(spark):
    sets = [(1, 5, " 3, 4,,3 "), (2, 6, "x, "), (3, 7, None), (4, 4, "9")]
    log = table(spark, "record_edits", [edit(k, day, "tag_ids", value, campaign_id=None, segment_id=1) for k, day, value in sets])
    chosen, rejected = chosen_tag_sets(log, "segment_id")
    assert [tuple(r) for r in chosen.collect()] == [(1, 1, [3, 4], 1)] and {r.edit_id for r in rejected.collect()} == {2, 3}


def test_answers_belong_to_the_last_send_before_them(spark):
    rng = random.Random(4)
    day = lambda k: dt.datetime(2024, 1, 1) + dt.timedelta(days=k)
    sends = [dict(send_id=k, tenant_id=1, campaign_id=rng.randrange(2), created_at=day(rng.randrange(6)), recipient_ids=rng.choice(["1, 2,2,", "1", "2, 3, x", ""]))
             for k in range(12)]
    answers = [dict(response_id=k, tenant_id=1, campaign_id=k % 2, contact_id=k // 2, score="9", created_at=day(rng.randrange(7))) for k in range(10)]
    listed = {s["send_id"]: {int(x) for x in s["recipient_ids"].replace("x", "").replace(",", " ").split()} for s in sends}
    order = lambda s: (s["created_at"], s["send_id"])
    again = lambda s, c: any(o["campaign_id"] == s["campaign_id"] and order(o) < order(s) and c in listed[o["send_id"]] for o in sends)
    expected = {s["send_id"]: [len(listed[s["send_id"]]), sum(again(s, c) for c in listed[s["send_id"]]), 0, 0] for s in sends}
    for a in answers:
        before = [s for s in sends if s["campaign_id"] == a["campaign_id"] and a["contact_id"] in listed[s["send_id"]] and s["created_at"] <= a["created_at"]]
        if before:
            last = max(before, key=order)
            expected[last["send_id"]][2] += 1
            expected[last["send_id"]][3] += again(last, a["contact_id"])
    found = journeys.send_wave_results(clean_responses(table(spark, "responses", answers)), table(spark, "sends", sends)).collect()
    assert {r.send_id: [r.recipients, r.reminded, r.answers, r.reminded_answers] for r in found} == expected
    assert all((r.answer_rate is None) == (r.recipients == 0) for r in found)


def test_numbers_by_day_add_up_to_any_range(spark):
    rng = random.Random(9)
    day = lambda k: dt.date(2024, 1, 1) + dt.timedelta(days=k)
    at = lambda k: dt.datetime.combine(day(k), dt.time(rng.randrange(24)))
    sends = [(rng.randrange(3), rng.randrange(40), [rng.choice([0, 5, 32767, 32768, 32769, 99999, rng.randrange(10 ** 6)]) for _ in range(8)]) for _ in range(60)]
    answers = [(rng.randrange(3), rng.randrange(40), rng.randrange(11)) for _ in range(200)]
    requests = [(k, 1, rng.choice([0, 1, 2, 7, None]), day(a := rng.randrange(40)), day(a + rng.randrange(-1, 20))) for k in range(50)] + [(50, 1, 0, day(0), day(40))] * 2
    reach = daily.daily_reach(table(spark, "sends", [dict(send_id=k, tenant_id=1, campaign_id=c, created_at=at(d), recipient_ids=", ".join(map(str, ids))) for k, (c, d, ids) in enumerate(sends)]))
    given = daily.daily_answers(clean_responses(table(spark, "responses", [
        dict(response_id=k, tenant_id=1, campaign_id=c, contact_id=k, score=str(s), created_at=at(d)) for k, (c, d, s) in enumerate(answers)])))
    asked = spark.createDataFrame(requests, "view_id long, tenant_id long, campaign_id long, first_day date, last_day date")
    found = daily.loyalty_in_ranges(asked, given, reach).collect()
    assert len(found) == len(requests)
    for r in found:
        inside = lambda c, d: c == r.campaign_id and r.first_day <= day(d) <= r.last_day
        scores = [s for c, d, s in answers if inside(c, d)]
        people = {x for c, d, ids in sends if inside(c, d) for x in ids}
        assert (r.promoters, r.responses, r.recipients) == (sum(s >= 9 for s in scores), len(scores), len(people))
        assert r.response_rate == (100.0 * len(scores) / len(people) if people else None)


def test_the_innermost_range_gives_the_country(spark):
    rng = random.Random(2)
    ranges = [(a, a + rng.choice([0, 10, 5000, 3 << 20]), f"c{k}") for k, a in enumerate(rng.sample(range(1 << 22), 60))]
    numbers = [rng.randrange(1 << 23) for _ in range(2000)] + [r[k] + d for r in ranges for k in (0, 1) for d in (-1, 0, 1)]
    text = lambda n: ".".join(str(n >> s & 255) for s in (24, 16, 8, 0))
    rows = [(k, text(max(n, 0))) for k, n in enumerate(numbers)] + [(-1, None), (-2, "x"), (-3, "1.2.3.256"), (-4, text(numbers[0]) + ", 9.9.9.9")]
    found = {r.id: r.country for r in geo.geolocate(spark.createDataFrame(rows, "id long, ip string"), "ip",
                                                    spark.createDataFrame(ranges, "ip_from long, ip_to long, country string")).collect()}
    expected = [max(((a, c) for a, b, c in ranges if a <= max(n, 0) <= b), default=(0, "Local"))[1] for n in numbers]
    assert len(found) == len(rows) and [found[k] for k in range(len(numbers))] == expected
    assert [found[k] for k in (-1, -2, -3)] == ["Local"] * 3 and found[-4] == expected[0]


def test_only_missing_locations_are_filled(spark):
    rows = [response(1, "9", location="India", client_ip="0.0.0.5"), response(2, "9", location=" ", client_ip=" ", forwarded_for="0.0.0.5 , 1.1.1.1"),
            response(3, "9", location="Local"), response(4, "9", location=None, remote_addr="0.0.9.9")]
    ranges = spark.createDataFrame([(0, 9, "Peru")], "ip_from long, ip_to long, country string")
    found = {r.response_id: (r.location, r.source_ip, r.repaired) for r in geo.backfill_locations(table(spark, "responses", rows), ranges).collect()}
    assert found == {1: ("India", "0.0.0.5", False), 2: ("Peru", "0.0.0.5", True), 3: ("Local", None, True), 4: ("Local", "0.0.9.9", True)}


def test_duplicate_contacts_chain_within_a_tenant(spark):
    rows = [(1, 1, "A@x.org ", "12"), (2, 1, "a@x.org", "+91 99999 00000"), (3, 1, "na", "9999900000"), (4, 1, "na", "12"), (5, 2, "a@x.org", None), (6, 1, "b@@x.org", ""), (7, 1, "b@@x.org", "")]
    contacts = table(spark, "contacts", [dict(contact_id=k, tenant_id=t, email=e, phone=p, is_active=k != 2) for k, t, e, p in rows])
    assert {tuple(r) for r in audit.contact_duplicate_groups(contacts).collect()} == {(1, k, 1, 3, 2) for k in (1, 2, 3)}
    assert audit.contact_duplicate_groups(contacts.filter(F.lit(False))).collect() == []

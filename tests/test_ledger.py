"""The distributed replay gives the same outcomes as a sequential model."""

import collections

import pytest
from helpers import data_dir
from ledger_model import replay_model

from slotwright.operators import ledger
from slotwright.sources.tables import read_table


def _tables(spark, sf):
    d = data_dir(sf)
    return {n: read_table(spark, d, n) for n in ["users", "slots", "bookings", "booking_requests"]}


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("order_by", ["ts", "logged_at"])
def test_replay_matches_sequential_model(spark, sf, order_by):
    t = _tables(spark, sf)
    rp = ledger.replay(ledger.booking_log_requests(t["booking_requests"], order_by), t["users"], t["slots"],
                       t["bookings"])
    got = {r.request_id: r.outcome for r in rp.outcomes.select("request_id", "outcome").collect()}
    want = replay_model(_rows(t["booking_requests"]), _rows(t["users"]), _rows(t["slots"]), _rows(t["bookings"]),
                        order_key=(order_by, "request_id"))
    assert got == want


def test_scenario_book_rebook_cancel(spark):
    # Made-up users, slot and requests for the test.
    import datetime as dt
    u = spark.createDataFrame([("u-a", "a@x", "user", None, dt.datetime(2025, 1, 1)),
                               ("u-b", "b@x", "user", None, dt.datetime(2025, 1, 1)),
                               ("u-admin", "adm@x", "admin", None, dt.datetime(2025, 1, 1))],
                              "id string, email string, role string, password_hash string, created_at timestamp")
    sid = "11111111-1111-1111-1111-111111111111"
    s = spark.createDataFrame([(sid, "r1", dt.datetime(2025, 3, 20, 9), dt.datetime(2025, 3, 20, 9, 30),
                                dt.datetime(2025, 1, 1))],
                              "id string, room_id string, start_time timestamp, end_time timestamp, created_at timestamp")
    b = spark.createDataFrame([], "id string, slot_id string, user_id string, status string, "
                                  "conference_link string, created_at timestamp")
    ba = "aaaaaaaa-0000-0000-0000-000000000001"
    bb = "bbbbbbbb-0000-0000-0000-000000000002"
    t0 = dt.datetime(2025, 3, 18, 8)
    rows = [
        (1, t0, t0, "u-a", "create", sid, ba, True),
        (2, t0 + dt.timedelta(minutes=1), t0, "u-b", "create", sid, bb, False),
        (3, t0 + dt.timedelta(minutes=2), t0, "u-a", "cancel", sid, ba, None),
        (4, t0 + dt.timedelta(minutes=3), t0, "u-a", "cancel", sid, ba, None),
        (5, t0 + dt.timedelta(minutes=4), t0, "u-b", "cancel", sid, bb, None),
        (6, t0 + dt.timedelta(minutes=5), t0, "u-b", "create", sid, "cccccccc-0000-0000-0000-000000000003", False),
        (7, t0 + dt.timedelta(minutes=6), t0, "u-admin", "create", sid, "dddddddd-0000-0000-0000-000000000004", False),
        (8, dt.datetime(2025, 3, 20, 9), t0, "u-a", "create", sid, "eeeeeeee-0000-0000-0000-000000000005", False),
        (8, dt.datetime(2025, 3, 20, 9), t0, "u-a", "create", sid, "eeeeeeee-0000-0000-0000-000000000005", False),
    ]
    log = spark.createDataFrame(rows, "request_id bigint, ts timestamp, logged_at timestamp, actor_id string, "
                                      "op string, slot_id string, booking_id string, create_conference_link boolean")
    rp = ledger.replay(ledger.booking_log_requests(log), u, s, b)
    got = {r.request_id: r.outcome for r in rp.outcomes.collect()}
    assert got == {1: "CREATED", 2: "SLOT_ALREADY_BOOKED", 3: "CANCELLED", 4: "ALREADY_CANCELLED",
                   5: "BOOKING_NOT_FOUND", 6: "CREATED", 7: "FORBIDDEN", 8: "SLOT_ALREADY_BOOKED"}
    merged = {r.id: (r.status, r.conference_link) for r in ledger.merged_bookings(rp, b).collect()}
    assert merged == {ba: ("cancelled", "https://meet.example.com/" + ba),
                      "cccccccc-0000-0000-0000-000000000003": ("active", None)}
    rebooked = [(r.request_id, r.freed_by_request_id) for r in ledger.rebooked_slots(rp).collect()]
    assert rebooked == [(6, 3)]


def test_outcome_summary_counts_every_request(spark):
    t = _tables(spark, "sf0.01")
    rp = ledger.replay(ledger.booking_log_requests(t["booking_requests"]), t["users"], t["slots"], t["bookings"])
    total = sum(r.requests for r in ledger.outcome_summary(rp).collect())
    assert total == t["booking_requests"].select("request_id").distinct().count()
    codes = {r.outcome: (r.code, r.http_status) for r in ledger.outcome_summary(rp).collect()}
    assert codes.get("PAST_SLOT", ("INVALID_REQUEST", 400)) == ("INVALID_REQUEST", 400)
    assert collections.Counter(v[1] for v in codes.values())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("op", ["create", "cancel"])
def test_single_op_logs_match_sequential_model(spark, sf, op):
    t = _tables(spark, sf)
    log = t["booking_requests"].filter(t["booking_requests"]["op"] == op)
    rp = ledger.replay(ledger.booking_log_requests(log), t["users"], t["slots"], t["bookings"],
                       has_creates=op == "create", has_cancels=op == "cancel")
    got = {r.request_id: r.outcome for r in rp.outcomes.select("request_id", "outcome").collect()}
    want = replay_model(_rows(log), _rows(t["users"]), _rows(t["slots"]), _rows(t["bookings"]))
    assert got == want


def test_release_delays_match_model_timeline(spark):
    t = _tables(spark, "sf0.01")
    rp = ledger.replay(ledger.booking_log_requests(t["booking_requests"]), t["users"], t["slots"], t["bookings"])
    delays = ledger.release_delays(rp).collect()
    outcomes = {r.request_id: r.outcome for r in rp.outcomes.collect()}
    assert delays and all(outcomes[d.request_id] == "CREATED" for d in delays)
    assert all(outcomes[d.released_by_request_id] == "CANCELLED" for d in delays)
    assert all(d.held_minutes >= 0 for d in delays)
    ts = {r.request_id: r.ts for r in t["booking_requests"].select("request_id", "ts").collect()}
    assert all(d.held_minutes == int((ts[d.released_by_request_id] - ts[d.request_id]).total_seconds() // 60)
               for d in delays)


def test_each_create_with_a_reused_booking_id_keeps_its_row(spark):
    # Made-up users, slots and requests for the test.
    import datetime as dt
    day = dt.datetime(2025, 4, 2)
    u = spark.createDataFrame([("u-1", "one@x", "user", None, day)],
                              "id string, email string, role string, password_hash string, created_at timestamp")
    ids = [f"{k}2222222-2222-2222-2222-222222222222" for k in range(3)]
    s = spark.createDataFrame([(i, "r", day + dt.timedelta(hours=9 + k), day + dt.timedelta(hours=10 + k), day)
                               for k, i in enumerate(ids)],
                              "id string, room_id string, start_time timestamp, end_time timestamp, created_at timestamp")
    reused, stored = "f0000000-0000-0000-0000-00000000000f", "e0000000-0000-0000-0000-00000000000e"
    b = spark.createDataFrame([(stored, ids[2], "u-1", "cancelled", None, day)],
                              "id string, slot_id string, user_id string, status string, "
                              "conference_link string, created_at timestamp")
    log = spark.createDataFrame(
        [(n, day + dt.timedelta(minutes=n), day, "u-1", op, slot, booking, None) for n, op, slot, booking in [
            (1, "create", ids[0], reused), (2, "create", ids[1], reused), (3, "cancel", None, reused),
            (4, "create", ids[2], stored)]],
        "request_id bigint, ts timestamp, logged_at timestamp, actor_id string, op string, slot_id string, "
        "booking_id string, create_conference_link boolean")
    rp = ledger.replay(ledger.booking_log_requests(log), u, s, b)
    assert sorted((r.request_id, r.outcome) for r in rp.outcomes.collect()) == [
        (1, "CREATED"), (2, "CREATED"), (3, "CANCELLED"), (4, "CREATED")]
    assert sorted((r.id, r.slot_id, r.status) for r in ledger.merged_bookings(rp, b).collect()) == [
        (stored, ids[2], "active"), (stored, ids[2], "cancelled"), (reused, ids[0], "active"), (reused, ids[1], "cancelled")]

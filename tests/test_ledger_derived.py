"""Jobs derived from the replay, checked against a sequential timeline."""

import collections

import pytest
from helpers import data_dir
from ledger_model import replay_timeline

from slotwright.operators import ledger
from slotwright.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(spark, request):
    d = data_dir(request.param)
    t = {n: read_table(spark, d, n) for n in ["users", "slots", "bookings", "booking_requests"]}
    rows = {n: [r.asDict() for r in df.collect()] for n, df in t.items()}
    rp = ledger.replay(ledger.booking_log_requests(t["booking_requests"]), t["users"], t["slots"], t["bookings"])
    timeline, final = replay_timeline(rows["booking_requests"], rows["users"], rows["slots"], rows["bookings"])
    return request.param, t, rows, rp, timeline, final


def test_merged_snapshot(case):
    _, t, rows, rp, timeline, final = case
    merged = ledger.merged_bookings(rp, t["bookings"]).collect()
    got = {r.id: (r.slot_id, r.user_id, r.status, r.conference_link, r.created_at) for r in merged if r.id}
    want = {k: (b["slot_id"], b["user_id"], b["status"], b["conference_link"], b["created_at"])
            for k, b in final.items()}
    assert got == want
    # A create that carried no booking id still makes a booking row.
    made_without_id = sum(1 for ev in timeline if ev["outcome"] == "CREATED" and ev["booking_id"] is None)
    assert sum(1 for r in merged if r.id is None) == made_without_id


def test_rebooked_slots(case):
    _, _, _, rp, timeline, _ = case
    last_cancel = {}
    want = {}
    for ev in timeline:
        if ev["outcome"] == "CANCELLED":
            last_cancel[ev["slot_id"]] = ev
        elif ev["outcome"] == "CREATED" and ev["slot_id"] in last_cancel:
            c = last_cancel[ev["slot_id"]]
            want[ev["request_id"]] = (ev["slot_id"], c["request_id"], int((ev["ts"] - c["ts"]).total_seconds() // 1))
    got = {r.request_id: (r.slot_id, r.freed_by_request_id, r.freed_gap_seconds)
           for r in ledger.rebooked_slots(rp).collect()}
    assert got == want


def test_slot_contention(case):
    _, t, _, rp, timeline, _ = case
    per = collections.defaultdict(lambda: {"a": 0, "actors": set(), "CREATED": 0, "SLOT_ALREADY_BOOKED": 0,
                                           "PAST_SLOT": 0})
    for ev in timeline:
        if ev["op"] == "create" and ev["outcome"] in ("CREATED", "SLOT_ALREADY_BOOKED", "PAST_SLOT"):
            p = per[ev["slot_id"]]
            p["a"] += 1
            p["actors"].add(ev["actor_id"])
            p[ev["outcome"]] += 1
    want = {k: (v["a"], len(v["actors"]), v["CREATED"], v["SLOT_ALREADY_BOOKED"], v["PAST_SLOT"])
            for k, v in per.items()}
    got = {r.slot_id: (r.attempts, r.distinct_actors, r.created, r.already_booked, r.past)
           for r in ledger.slot_contention(rp, t["slots"]).collect()}
    assert got == want


def test_outcome_summary(case):
    _, _, _, rp, timeline, _ = case
    want = collections.Counter((ev["op"], ev["outcome"]) for ev in timeline)
    got = {(r.op, r.outcome): r.requests for r in ledger.outcome_summary(rp).collect()}
    assert got == dict(want)


def test_late_row_impact(spark, case):
    from slotwright.plans import jobs
    sf, t, rows, _, timeline, _ = case
    arrival, _ = replay_timeline(rows["booking_requests"], rows["users"], rows["slots"], rows["bookings"],
                                 order_key=("logged_at", "request_id"))
    by_ts = {e["request_id"]: e["outcome"] for e in timeline}
    by_arr = {e["request_id"]: e["outcome"] for e in arrival}
    want = {k for k in by_ts if by_ts[k] != by_arr[k]}
    got = {r.request_id: (r.replay_outcome, r.arrival_outcome)
           for r in jobs.late_row_impact(spark, data_dir(sf)).collect()}
    assert set(got) == want
    assert all(got[k] == (by_ts[k], by_arr[k]) for k in want)

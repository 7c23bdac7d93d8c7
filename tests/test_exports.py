"""JSON exports round-trip to the rows they were made from; approximate jobs stay in bounds."""

import collections
import datetime as dt
import json
import re

import pytest
from helpers import data_dir

from slotwright.plans import jobs
from slotwright.sources.tables import read_table

RFC3339 = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d*[1-9])?Z\Z")


def ts(text: str) -> dt.datetime:
    assert RFC3339.match(text), text
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).replace(tzinfo=None)


def booking(b: dict) -> tuple:
    assert set(b) <= {"id", "slotId", "userId", "status", "conferenceLink", "createdAt"}
    return (b["id"], b["slotId"], b["userId"], b["status"], b.get("conferenceLink"), ts(b["createdAt"]))


@pytest.fixture(scope="module")
def tables(spark):
    d = data_dir("odd")
    return d, {n: read_table(spark, d, n) for n in ["users", "rooms", "schedules", "slots", "bookings"]}


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_users_and_schedules(spark, tables):
    d, t = tables
    users = {u["id"]: u for u in _rows(t["users"])}
    for r in jobs.export_users(spark, d).collect():
        doc = json.loads(r.document)
        u = users[r.id]
        assert set(doc) == {"id", "email", "role", "createdAt"}
        assert (doc["email"], doc["role"], ts(doc["createdAt"])) == (u["email"], u["role"], u["created_at"])
    sched = {s["id"]: s for s in _rows(t["schedules"])}
    for r in jobs.export_schedules(spark, d).collect():
        doc = json.loads(r.document)
        s = sched[r.id]
        assert doc == {"id": s["id"], "roomId": s["room_id"], "daysOfWeek": s["days_of_week"],
                       "startTime": s["start_time"], "endTime": s["end_time"]}


def test_room_list(spark, tables):
    d, t = tables
    docs = jobs.export_room_list(spark, d).collect()
    assert len(docs) == 1
    rooms = json.loads(docs[0].document)["rooms"]
    want = sorted(_rows(t["rooms"]), key=lambda r: (r["created_at"], r["id"]))
    assert [r["id"] for r in rooms] == [w["id"] for w in want]
    for r, w in zip(rooms, want):
        assert r["name"] == w["name"] and ts(r["createdAt"]) == w["created_at"]
        assert r.get("description") == w["description"] and ("description" in r) == (w["description"] is not None)
        assert r.get("capacity") == w["capacity"] and ("capacity" in r) == (w["capacity"] is not None)


def test_booking_pages(spark, tables):
    d, t = tables
    pages = sorted(jobs.export_booking_pages(spark, d, page_size=100).collect(), key=lambda r: r.page)
    want = sorted(_rows(t["bookings"]), key=lambda b: (-b["created_at"].timestamp(), b["id"]))
    got = []
    for i, p in enumerate(pages, start=1):
        doc = json.loads(p.document)
        assert p.page == i and doc["pagination"] == {"page": i, "pageSize": 100, "total": len(want)}
        got += [booking(b) for b in doc["bookings"]]
    assert got == [(b["id"], b["slot_id"], b["user_id"], b["status"], b["conference_link"], b["created_at"])
                   for b in want]


def test_slot_lists_and_my_bookings(spark, tables):
    d, t = tables
    slots = {s["id"]: s for s in _rows(t["slots"])}
    active = {b["slot_id"] for b in _rows(t["bookings"]) if b["status"] == "active"}
    lo, hi = dt.datetime(2025, 3, 24), dt.datetime(2025, 3, 31)
    want = collections.defaultdict(list)
    days = set()
    for s in slots.values():
        if lo <= s["start_time"] < hi:
            days.add((s["room_id"], s["start_time"].date()))
            if s["id"] not in active:
                want[(s["room_id"], s["start_time"].date())].append((s["start_time"], s["id"]))
    docs = jobs.export_slot_lists(spark, d).collect()
    assert {(r.room_id, r.slot_date) for r in docs} == days
    for r in docs:
        items = json.loads(r.document)["slots"]
        assert [i["id"] for i in items] == [x[1] for x in sorted(want[(r.room_id, r.slot_date)])]
        for i in items:
            s = slots[i["id"]]
            assert (i["roomId"], ts(i["start"]), ts(i["end"])) == (s["room_id"], s["start_time"], s["end_time"])
    now = dt.datetime(2025, 3, 17)
    mine = collections.defaultdict(list)
    for b in _rows(t["bookings"]):
        s = slots.get(b["slot_id"])
        if s and s["start_time"] >= now:
            mine[b["user_id"]].append((s["start_time"], b["id"]))
    employees = {u["id"] for u in _rows(t["users"]) if u["role"] == "user"}
    docs = {r.user_id: json.loads(r.document)["bookings"] for r in jobs.export_my_bookings(spark, d).collect()}
    assert set(docs) == employees
    for u, items in docs.items():
        assert [i["id"] for i in items] == [x[1] for x in sorted(mine[u])]


def test_approximate_jobs_within_bounds(spark, tables):
    d, t = tables
    slots = {s["id"]: s for s in _rows(t["slots"])}
    leads = collections.defaultdict(list)
    bookers = collections.defaultdict(set)
    for b in _rows(t["bookings"]):
        s = slots.get(b["slot_id"])
        if s:
            leads[s["room_id"]].append((s["start_time"] - b["created_at"]).total_seconds() / 60)
            week = s["start_time"].date() - dt.timedelta(days=s["start_time"].weekday())
            bookers[(s["room_id"], week)].add(b["user_id"])
    for r in jobs.approx_lead_time_quantiles(spark, d).collect():
        v = sorted(leads[r.room_id])
        assert r.n == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * len(v)) for k in ranks) <= 0.01 * len(v) + 1
    for r in jobs.approx_distinct_bookers(spark, d).collect():
        exact = len(bookers[(r.room_id, r.week)])
        assert r.bookers_estimate >= 1 and abs(r.bookers_estimate - exact) <= 0.05 * exact

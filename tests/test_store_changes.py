"""Jobs that change the whole store, against plain one-at-a-time versions."""

import datetime as dt
import json
import random
import tempfile
import uuid

import pytest
from helpers import bag, data_dir
from ledger_model import replay_timeline

from slotwright.operators import choices, forecast, ledger, snapshots, upkeep
from slotwright.sources.schemas import TABLES
from slotwright.sources.tables import read_table

NAMES = ["users", "rooms", "schedules", "slots", "bookings"]
T0 = dt.datetime(2025, 3, 17, 8)


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _stored(spark, sf, *names):
    return {n: read_table(spark, data_dir(sf), n) for n in names}


def _made_up(spark, seed):
    """A small made-up store and a busy made-up request log."""
    r = random.Random(seed)
    new = lambda: str(uuid.UUID(int=r.getrandbits(128)))
    users = [(new(), f"u{k}@x", "admin" if k == 0 else "user", None, T0) for k in range(5)]
    rooms = [(new(), f"room {k}", None, k * 5 or None, T0) for k in range(5)]
    schedules = [(new(), room[0], [1, 2, 3, 4, 5], "9:00", "11:30", T0) for room in rooms[:2]]
    slots = [(new(), room[0], T0 + dt.timedelta(hours=1 + 24 * d, minutes=30 * k), T0 + dt.timedelta(
        hours=1 + 24 * d, minutes=30 * k + 30), T0) for room in rooms[:4] for d in range(2) for k in range(3)]
    bookings = [(new(), r.choice(slots)[0], r.choice(users[1:])[0], "cancelled", None, T0) for _ in range(9)]
    bookings += [(new(), s[0], r.choice(users[1:])[0], "active", None, T0) for s in slots[::2]]
    log = []
    for k in range(700):
        actor, room, day = r.choice(users + [(None,)])[0], r.choice(rooms)[0], r.choice([17, 18, 19, 20, 24, 28])
        if r.random() < 0.2:
            actor = users[0][0]
        method, path, query, body = r.choice([
            ("GET", f"/rooms/{room}/slots/list", f"date=2025-03-{day}", None), ("GET", "/bookings/my", None, None),
            ("GET", f"/rooms/{room}/slots/list", f"date=2025-03-{day}", None), ("GET", "/bookings/list", "page=2", None),
            ("GET", "/rooms/list", None, None), ("GET", "/nothing", None, None),
            ("POST", "/bookings/create", None, json.dumps({"slotId": r.choice(slots)[0]})),
            ("POST", f"/bookings/{r.choice(bookings)[0]}/cancel", None, None),
            ("POST", "/register", None, json.dumps({"email": f"n{r.randint(0, 30)}@x", "password": "made-up", "role": "user"})),
            ("POST", "/rooms/create", None, json.dumps({"name": "new"})),
            ("POST", f"/rooms/{room}/schedule/create", None, json.dumps(
                {"daysOfWeek": [1, 3, 5], "startTime": "9:00", "endTime": r.choice(["12:00", "8:00"])}))])
        log.append((k, T0 + dt.timedelta(minutes=r.randint(0, 2000)), actor, method, path, query, body))
    tables = dict(zip(NAMES, (users, rooms, schedules, slots, bookings)), api_requests=log + log[:30])
    return {n: spark.createDataFrame(rows, TABLES[n]) for n, rows in tables.items()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_alternatives_equal_a_search_at_each_refusal(spark, sf):
    t = _stored(spark, sf, "booking_requests", *NAMES)
    rp = ledger.replay(ledger.booking_log_requests(t["booking_requests"]), t["users"], t["slots"], t["bookings"])
    got = {r.request_id: tuple(r)[1:] for r in choices.find_alternatives(rp, t["slots"], t["rooms"], t["bookings"]).collect()}
    slots, bookings = _rows(t["slots"]), _rows(t["bookings"])
    timeline, _ = replay_timeline(_rows(t["booking_requests"]), _rows(t["users"]), slots, bookings)
    size = {r["id"]: r["capacity"] or 0 for r in _rows(t["rooms"])}
    by_id, at = {s["id"]: s for s in slots}, {}
    for s in slots:
        at.setdefault(s["start_time"], []).append(s)
    active, want = {}, {}
    for b in bookings:
        if b["status"] == "active":
            active[b["slot_id"]] = active.get(b["slot_id"], 0) + 1
    for e in timeline:
        if e["outcome"] in ("CREATED", "CANCELLED"):
            active[e["slot_id"]] = active.get(e["slot_id"], 0) + (1 if e["outcome"] == "CREATED" else -1)
        elif e["outcome"] == "SLOT_ALREADY_BOOKED":
            own = by_id[e["slot_id"]]
            free = sorted((size.get(s["room_id"], 0), s["id"]) for s in at[own["start_time"]] if not active.get(s["id"])
                          and s["room_id"] != own["room_id"] and size.get(s["room_id"], 0) >= size.get(own["room_id"], 0))
            want[e["request_id"]] = (own["id"], len(free), free[0][1] if free else None)
    assert got == want and want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_relocation_equals_one_booking_at_a_time(spark, sf):
    t = _stored(spark, sf, "rooms", "slots", "bookings")
    moves, after = choices.relocate_bookings(t["rooms"], t["slots"], t["bookings"], "2025-03-17T00:00:00Z")
    rooms, slots, bookings = ({r["id"]: r for r in _rows(t[n])} for n in ("rooms", "slots", "bookings"))
    closing = {k for k, r in rooms.items() if r["capacity"] is not None and r["capacity"] < 20}
    taken = {b["slot_id"] for b in bookings.values() if b["status"] == "active"}
    by_time, want = {}, {}
    for s in slots.values():
        if s["room_id"] in rooms and s["room_id"] not in closing:
            by_time.setdefault((s["start_time"], s["end_time"]), []).append((rooms[s["room_id"]]["capacity"] or 0, s["id"]))
    for b in sorted(bookings.values(), key=lambda b: (b["created_at"], b["id"])):
        s = slots.get(b["slot_id"])
        if b["status"] == "active" and s and s["room_id"] in closing and s["start_time"] >= dt.datetime(2025, 3, 17):
            fits = [x for x in by_time.get((s["start_time"], s["end_time"]), ())
                    if x[1] not in taken and x[0] >= (rooms[s["room_id"]]["capacity"] or 0)]
            want[b["id"]] = (s["id"], min(fits)[1] if fits else None)
            taken.add(want[b["id"]][1])
    assert {r.id: (r.old_slot_id, r.new_slot_id) for r in moves.collect()} == want and want
    assert bag(after.collect()) == bag(tuple((b | {"slot_id": want.get(b["id"], (0, None))[1] or b["slot_id"]}).values())
                                       for b in bookings.values())


def test_accounts_of_one_person_are_merged_once(spark):
    # Made-up accounts and bookings for the test.
    emails = ["Ann@x.org", " ann@X.org ", "ann+a+b@x.org", "ann@x.org+c", "bo+1", "bo", "a@b+1@c", "a@b@c", "ÉVA@x", "éva+@x"]
    users = spark.createDataFrame([(f"u{k}", e, "user", None, T0 - dt.timedelta(days=k // 2)) for k, e in enumerate(emails)]
                                  + [("admin", "ann@x.org", "admin", None, T0)], TABLES["users"])
    bookings = spark.createDataFrame([(f"b{k}", "s", f"u{k % 12}", "active", None, T0) for k in range(30)], TABLES["bookings"])
    merged, kept, moved = upkeep.merge_duplicate_users(users, bookings)
    assert sorted(map(tuple, merged.collect())) == [("u0", "u2", 3), ("u1", "u2", 3), ("u7", "u6", 2), ("u9", "u8", 2)]
    assert kept.count() == 7 and moved.count() == 30
    owner = {"u0": "u2", "u1": "u2", "u7": "u6", "u9": "u8"}
    assert {r.id: r.user_id for r in moved.collect()} == {f"b{k}": owner.get(f"u{k % 12}", f"u{k % 12}") for k in range(30)}
    assert upkeep.merge_duplicate_users(kept, moved)[0].count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_every_row_is_live_or_archived(spark, sf):
    t = _stored(spark, sf, "slots", "bookings", "rooms")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    archive = upkeep.archive_past_slots(t["slots"], t["bookings"], t["rooms"], "2025-03-01T00:00:00Z")
    snapshots.write_archive(archive, folder)
    for name in ("slots", "bookings"):
        old = spark.read.parquet(f"{folder}/archived_{name}.parquet").select(t[name].columns)
        live = read_table(spark, folder, name)
        assert old.count() and bag(old.collect() + live.collect()) == bag(t[name].collect())
    by_slot = {}
    for b in t["bookings"].collect():
        by_slot.setdefault(b.slot_id, []).append(b)
    names = {r.id: r.name for r in t["rooms"].collect()}
    want = [(s.id, s.room_id, s.start_time, names.get(s.room_id), sorted(b.id for b in by_slot.get(s.id, ())),
             min((b.user_id for b in by_slot.get(s.id, ()) if b.status == "active"), default=None))
            for s in t["slots"].collect() if s.end_time <= dt.datetime(2025, 3, 1)]
    assert bag(archive.report.collect()) == bag(want)
    again = upkeep.archive_past_slots(*[read_table(spark, folder, n) for n in ("slots", "bookings")], t["rooms"], "2025-03-01T00:00:00Z")
    assert again.report.count() == 0


def test_forecast_beats_the_average(spark):
    t = _stored(spark, "sf0.1", "slots", "bookings")
    got = {r.slot_id: r.probability for r in forecast.forecast_slot_bookings(t["slots"], t["bookings"], "2025-03-10T00:00:00Z").collect()}
    booked = {r.slot_id for r in t["bookings"].filter("status = 'active'").select("slot_id").collect()}
    slots = t["slots"].collect()
    past = [s.id in booked for s in slots if s.start_time < dt.datetime(2025, 3, 10)]
    week = [s.id for s in slots if dt.datetime(2025, 3, 10) <= s.start_time < dt.datetime(2025, 3, 17)]
    average = sum(past) / len(past)
    assert set(got) == set(week) and all(0 <= p <= 1 for p in got.values())
    assert sum((got[i] - (i in booked)) ** 2 for i in week) < 0.97 * sum((average - (i in booked)) ** 2 for i in week)
    # Bookings in the forecast week play no part; without a past every slot gets one half.
    early = t["slots"].filter("start_time < '2025-03-10'").select("id")
    same = t["bookings"].join(early, t["bookings"].slot_id == early.id, "left_semi")
    again = forecast.forecast_slot_bookings(t["slots"], same, "2025-03-10T00:00:00Z").collect()
    assert all(abs(got[r.slot_id] - r.probability) < 1e-12 for r in again)
    none = forecast.forecast_slot_bookings(t["slots"].filter("start_time >= '2025-03-10'"), t["bookings"], "2025-03-10T00:00:00Z")
    assert {r.probability for r in none.collect()} == {0.5}

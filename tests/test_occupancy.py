"""Free windows, peak use and copies without personal data, on small made-up stores."""

import datetime as dt
import hashlib
import hmac
import random

from helpers import norm

from slotwright.operators import occupancy, upkeep

DAY = dt.datetime(2025, 3, 24, tzinfo=dt.timezone.utc)
SLOTS = "id string, room_id string, start_time timestamp, end_time timestamp"
BOOKINGS = "id string, slot_id string, user_id string, status string, conference_link string"


def _slots(spark, rows):
    return spark.createDataFrame([(i, room, DAY + dt.timedelta(minutes=a), DAY + dt.timedelta(minutes=b)) for i, room, a, b in rows], SLOTS)


def _booked(spark, ids, status="active"):
    return spark.createDataFrame([(f"b-{i}", i, "u", status, None) for i in ids], BOOKINGS)


def test_windows_follow_each_grid_of_a_room(spark):
    rows = [(f"a{k}", "r", 30 * k, 30 * k + 30) for k in range(9)] + [(f"b{k}", "r", 30 * k + 15, 30 * k + 45) for k in range(3)]
    rows += [("long", "r", 270, 360), ("twin", "r", 0, 30), ("none", "r", 600, 600), ("other", "q", 360, 390)]
    got = occupancy.find_free_windows(_slots(spark, rows), _booked(spark, ["a4"]), DAY, DAY + dt.timedelta(days=1))
    assert sorted(r.slot_ids for r in got.collect()) == [["a0", "a1", "a2", "a3"], ["a5", "a6", "a7", "a8", "long"], ["b0", "b1", "b2"]]
    assert occupancy.find_free_windows(_slots(spark, rows).limit(0), _booked(spark, ["a4"]), DAY, DAY).count() == 0


def test_peaks_equal_a_count_of_every_minute(spark):
    r = random.Random(3)
    rows = [(str(k), f"room {r.randrange(6)}", a := r.randrange(4200), a + r.choice([-5, 0, 20, 45, 300])) for k in range(60)]
    got = occupancy.peak_rooms_in_use(_slots(spark, rows), _booked(spark, [i for i, *_ in rows]).union(_booked(spark, ["0"])))
    want = set()
    for day in range(4):
        rooms = {m: len({room for _, room, a, b in rows if a <= m < b}) for m in range(1440 * day, 1440 * day + 1440)}
        if peak := max(rooms.values()):
            at = [m for m, n in rooms.items() if n == peak]
            start = DAY + dt.timedelta(minutes=at[0])
            want.add((start.date(), peak, norm(start), len(at)))
    assert {tuple(norm(x) for x in row) for row in got.collect()} == want


def test_copies_without_personal_data_keep_bookings_together(spark):
    users = spark.createDataFrame([(i, f"{i}@x", "user", "hash") for i in "abc"], "id string, email string, role string, password_hash string")
    bookings = spark.createDataFrame([(str(k), "s", u, "active", "link") for k, u in enumerate(["a", "b", "a", "gone", None])], BOOKINGS)
    new_users, new_bookings = upkeep.anonymize_store(users, bookings, "made-up key")
    ids = [r.user_id for r in new_bookings.orderBy("id").collect()]
    people = {r.id: r for r in new_users.collect()}
    assert ids[0] == ids[2] and len(set(ids)) == 4 and ids[4] is None and len({p.email for p in people.values()}) == 3
    assert ids[0].replace("-", "") == hmac.new(b"made-up key", b"id:a", hashlib.sha256).hexdigest()[:32]
    assert ids[0] in people and ids[1] in people and ids[3] not in people
    assert {(p.role, p.password_hash) for p in people.values()} == {("user", None)}
    other = upkeep.anonymize_store(users, bookings, "another key")[1]
    assert not set(ids[:4]) & {r.user_id for r in other.collect()}

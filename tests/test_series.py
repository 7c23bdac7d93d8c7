"""Weekly series of bookings against a plain version that books one at a time."""

import datetime as dt

import pytest
from helpers import data_dir

from slotwright.operators import series, slots as slot_rules
from slotwright.sources.tables import read_table

AS_OF = "2025-03-17T00:00:00Z"


def _plain(bookings, slots, empty_days, grid, first, weeks, as_of):
    at = {}
    for s in slots + [g for g in grid if (g["room_id"], g["slot_date"]) in empty_days]:
        at.setdefault((s["room_id"], s["start_time"]), s.get("id", "new"))
    where = {s["id"]: s for s in slots}
    active = [b for b in bookings if b["status"] == "active" and b["slot_id"] in where]
    taken = {(where[b["slot_id"]]["room_id"], where[b["slot_id"]]["start_time"]) for b in active}
    out = {}
    for b in sorted(active, key=lambda b: (b["created_at"], b["id"])):
        slot = where[b["slot_id"]]
        if not first <= slot["start_time"] < first + dt.timedelta(days=7):
            continue
        for week in range(1, weeks + 1):
            start = slot["start_time"] + dt.timedelta(days=7 * week)
            key = (slot["room_id"], start)
            if key not in at:
                answer = "SLOT_NOT_FOUND"
            elif start < as_of:
                answer = "PAST_SLOT"
            elif key in taken:
                answer = "SLOT_ALREADY_BOOKED"
            else:
                answer = "CREATED"
                taken.add(key)
            out[b["id"], week] = (start, answer)
    return out


@pytest.mark.parametrize("first, as_of", [("2025-03-17", AS_OF), ("2025-03-03", AS_OF)])
def test_series_equal_booking_one_at_a_time(spark, first, as_of):
    t = {n: read_table(spark, data_dir("sf0.001"), n) for n in ("bookings", "slots", "schedules")}
    answers, slots, bookings = series.repeat_weekly(t["bookings"], t["slots"], t["schedules"], first, 8, as_of)
    rows = answers.collect()
    empty = {(r.room_id, r.slot_date) for r in slot_rules.missing_slot_days(t["schedules"], t["slots"], as_of).collect()}
    grid = [r.asDict() for r in slot_rules.expand_slots(t["schedules"], "2025-03-10", "2025-05-20").collect()]
    plain = _plain([r.asDict() for r in t["bookings"].collect()], [r.asDict() for r in t["slots"].collect()], empty, grid,
                   dt.datetime.fromisoformat(first), 8, dt.datetime(2025, 3, 17))
    assert len(rows) == len(plain) > 0
    assert {(r.booking_id, r.week): (r.start_time, r.outcome) for r in rows} == plain
    created = sum(r.outcome == "CREATED" for r in rows)
    assert created and bookings.count() == t["bookings"].count() + created
    assert bookings.select("id").distinct().count() == bookings.count()
    assert bookings.filter("status = 'active'").groupBy("slot_id").count().filter("count > 1").isEmpty()
    assert slots.select("room_id", "start_time").distinct().count() == slots.count()
    again, slots_again, _ = series.repeat_weekly(bookings, slots, t["schedules"], first, 8, as_of)
    assert again.filter("outcome = 'CREATED'").isEmpty() and slots_again.count() == slots.count()

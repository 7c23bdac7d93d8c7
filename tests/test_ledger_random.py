"""Randomised logs with heavy contention: the replay equals the sequential model."""

import datetime as dt
import random

import pytest
from ledger_model import replay_model

from slotwright.operators import ledger

USER_SCHEMA = "id string, email string, role string, password_hash string, created_at timestamp"
SLOT_SCHEMA = "id string, room_id string, start_time timestamp, end_time timestamp, created_at timestamp"
BOOKING_SCHEMA = ("id string, slot_id string, user_id string, status string, conference_link string, "
                  "created_at timestamp")
LOG_SCHEMA = ("request_id bigint, ts timestamp, logged_at timestamp, actor_id string, op string, slot_id string, "
              "booking_id string, create_conference_link boolean")


def _uuid(rnd: random.Random) -> str:
    h = "".join(rnd.choice("0123456789abcdef") for _ in range(32))
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def scenario(seed: int, n: int = 1500, reuse: float = 0.0):
    """Made-up store and log for the test, built from a seed."""
    rnd = random.Random(seed)
    t0 = dt.datetime(2025, 3, 17, 8, 0)
    users = [(f"u{i}", f"u{i}@x", "user", None, t0) for i in range(6)] + [("adm", "adm@x", "admin", None, t0)]
    slots = [(_uuid(rnd), "r1", t0 + dt.timedelta(hours=h), t0 + dt.timedelta(hours=h, minutes=30), t0)
             for h in (1, 2, 3, 30)]
    slots.append((_uuid(rnd), "r1", t0 - dt.timedelta(hours=1), t0 - dt.timedelta(minutes=30), t0))
    bookings = []
    for s in slots[:2]:
        bookings.append((_uuid(rnd), s[0], rnd.choice(users[:6])[0], "active", None, t0))
        bookings.append((_uuid(rnd), s[0], rnd.choice(users[:6])[0], "cancelled", None, t0))
    made_ids: list[str] = []
    log = []
    for i in range(n):
        # Few distinct times, so ties in ts (and in logged_at) are common.
        ts = t0 + dt.timedelta(minutes=rnd.randint(0, 200))
        logged = ts + dt.timedelta(minutes=rnd.choice([0, 0, 0, 1, 5, 300]))
        actor = rnd.choice([u[0] for u in users] + [None, "ghost"])
        if rnd.random() < 0.55:
            slot = rnd.choice([s[0] for s in slots] + ["not-a-uuid", None, _uuid(rnd)])
            if slot and rnd.random() < 0.2:
                slot = slot.upper()
            again = reuse and rnd.random() < reuse
            bid = rnd.choice(made_ids[-20:] + [b[0] for b in bookings]) if again else _uuid(rnd)
            made_ids.append(bid)
            log.append((i, ts, logged, actor, "create", slot, bid, rnd.choice([True, False, None])))
        else:
            pool = made_ids[-40:] + [b[0] for b in bookings] + [_uuid(rnd), "not-a-uuid", None]
            bid = rnd.choice(pool)
            if bid and rnd.random() < 0.1:
                bid = bid.upper()
            log.append((i, ts, logged, actor, "cancel", rnd.choice([s[0] for s in slots]), bid, None))
    log += rnd.sample(log, 40)
    return users, slots, bookings, log


def _as_dicts(rows, schema):
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    return [dict(zip(names, r)) for r in rows]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_logs_match_sequential_model(spark, seed):
    users, slots, bookings, log = scenario(seed)
    u = spark.createDataFrame(users, USER_SCHEMA)
    s = spark.createDataFrame(slots, SLOT_SCHEMA)
    b = spark.createDataFrame(bookings, BOOKING_SCHEMA)
    lg = spark.createDataFrame(log, LOG_SCHEMA)
    for order in ("ts", "logged_at"):
        rp = ledger.replay(ledger.booking_log_requests(lg, order), u, s, b)
        got = {r.request_id: r.outcome for r in rp.outcomes.collect()}
        want = replay_model(_as_dicts(log, LOG_SCHEMA), _as_dicts(users, USER_SCHEMA), _as_dicts(slots, SLOT_SCHEMA),
                            _as_dicts(bookings, BOOKING_SCHEMA), order_key=(order, "request_id"))
        assert got == want, order
        merged = ledger.merged_bookings(rp, b)
        assert merged.filter("status = 'active'").groupBy("slot_id").count().filter("count > 1").count() == 0
        assert merged.select("id").distinct().count() == merged.count()


@pytest.mark.parametrize("seed", [4, 5])
def test_a_cancel_means_the_latest_booking_with_its_id(spark, seed):
    users, slots, bookings, log = scenario(seed, 600, reuse=0.4)
    rp = ledger.replay(ledger.booking_log_requests(spark.createDataFrame(log, LOG_SCHEMA)), spark.createDataFrame(users, USER_SCHEMA),
                       spark.createDataFrame(slots, SLOT_SCHEMA), spark.createDataFrame(bookings, BOOKING_SCHEMA))
    want = replay_model(_as_dicts(log, LOG_SCHEMA), _as_dicts(users, USER_SCHEMA), _as_dicts(slots, SLOT_SCHEMA),
                        _as_dicts(bookings, BOOKING_SCHEMA))
    assert {r.request_id: r.outcome for r in rp.outcomes.collect()} == want

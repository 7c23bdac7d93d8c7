"""Literal cases for the slot, validation, decoding and listing rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from slotwright.functions.times import time_of_day_minutes
from slotwright.operators import accounts, availability, listings, requests, sampling, slots
from slotwright.runtime import first_after, global_positions

UTC = dt.timezone.utc
API_SCHEMA = "request_id bigint, ts timestamp, actor_id string, method string, path string, query string, body string"
USER_SCHEMA = "id string, email string, role string, password_hash string, created_at timestamp"
T0 = dt.datetime(2025, 3, 17, 12, 0)


def api(spark, rows):
    """Made-up API log rows for the test: (request_id, actor, method, path, query, body)."""
    return spark.createDataFrame([(i, T0 + dt.timedelta(seconds=i), a, m, p, q, b) for i, a, m, p, q, b in rows],
                                 API_SCHEMA)


def users(spark):
    # Made-up accounts for the test.
    return spark.createDataFrame([("u1", "one@x", "user", None, T0), ("ad", "adm@x", "admin", None, T0),
                                  ("u2", "taken@x", "user", None, T0)], USER_SCHEMA)


def test_time_strings(spark):
    """H:M is the hour 0 to 23 and the minute 0 to 59, each a whole number of any width, in at most five characters."""
    clock = [(h, m) for h in (-1, 0, 5, 23, 24) for m in (-1, 0, 5, 59, 60)]
    want = {f"{h:{w}}:{m:{w}}": h * 60 + m if 0 <= h < 24 and 0 <= m < 60 else None
            for h, m in clock for w in ("", "02", "+")}
    want = {text: minutes if len(text) <= 5 else None for text, minutes in want.items()}
    # one part missing, too many, or not a number
    want |= dict.fromkeys(["", ":", "5", "5:", ":5", "5.5", "5:5:5", "a:5", "5:b", "5 :5", "5: 5", " 5:5", "5:5 "])
    rows = spark.createDataFrame([(t,) for t in want], "s string").select("s", time_of_day_minutes("s").alias("m"))
    assert {r.s: r.m for r in rows.collect()} == want


def _schedule(spark, days, start, end):
    return spark.createDataFrame([("s1", "r1", days, start, end, T0)],
                                 "id string, room_id string, days_of_week array<int>, start_time string, "
                                 "end_time string, created_at timestamp")


@pytest.mark.parametrize("days,start,end,date,n", [
    # 2025-05-14 is a Wednesday, 2025-05-17 a Saturday
    ([3, 6], "13:10", "15:45", "2025-05-14", 5),
    ([3, 6], "13:10", "15:45", "2025-05-17", 5),
    ([2, 4], "13:10", "15:45", "2025-05-14", 0),
    ([6, 6, 6], "6:30", "7:00", "2025-05-17", 1),
    ([3], "0:00", "23:59", "2025-05-14", 47),
    ([3], "6:30", "6:59", "2025-05-14", 0),
    ([3], "16:00", "16:00", "2025-05-14", 0),
    ([3], "16:00", "11:30", "2025-05-14", 0),
    ([None, 2], "6:30", "7:00", "2025-05-14", 0),
    ([], "6:30", "7:00", "2025-05-14", 0),
])
def test_slot_expansion_counts(spark, days, start, end, date, n):
    assert slots.expand_slots(_schedule(spark, days, start, end), date, date).count() == n


def test_grid_starts_from_opening_minute(spark):
    got = slots.expand_slots(_schedule(spark, [1], "9:15", "11:00"), "2026-03-23", "2026-03-23").orderBy(
        "start_time").collect()
    assert [r.start_time.strftime("%H:%M") for r in got] == ["09:15", "09:45", "10:15"]
    assert all((r.end_time - r.start_time) == dt.timedelta(minutes=30) for r in got)


@pytest.mark.parametrize("now,offset,inside", [
    ("2025-03-17T12:00:00Z", -2, False), ("2025-03-17T12:00:00Z", -1, True),
    ("2025-03-17T12:00:00Z", 91, True), ("2025-03-17T12:00:00Z", 92, False),
    ("2025-03-17T00:00:00Z", 90, True), ("2025-03-17T00:00:00Z", 91, False),
])
def test_booking_horizon_edges(now, offset, inside):
    days = slots.horizon_dates(now)
    assert (dt.date(2025, 3, 17) + dt.timedelta(days=offset) in days) is inside


def test_validate_users_rules(spark):
    bodies = {
        1: '{"email":"","password":"secret1","role":"user"}',
        2: '{"email":"a@b","password":"","role":"user"}',
        3: '{"email":"reception desk","password":"secret1","role":"user"}',
        4: '{"email":"a@b","password":"abc","role":"user"}',
        5: '{"email":"a@b","password":"secret1","role":"janitor"}',
        6: '{"email":"a@b@c","password":"secret1","role":"user"}',
        7: '{"email":" a@b","password":"secret1","role":"admin"}',
        8: '{"email":"a@b","password":"secret1","role":"Admin"}',
        9: '{"email":"@ab","password":"secret1","role":"user"}',
        10: '{"email":"a@b","password":"\\u00e9\\u00e9\\u00e9","role":"user"}',
        11: "not json",
    }
    df = api(spark, [(i, None, "POST", "/register", None, b) for i, b in bodies.items()])
    got = {r.request_id: r.problem for r in requests.validate_users(df).collect()}
    assert got == {1: "missing", 2: "missing", 3: "email_format", 4: "password_short", 5: "role", 6: None,
                   7: None, 8: "role", 9: "email_format", 10: None, 11: "body"}


def test_validate_slot_queries_rules(spark):
    room = "aaaaaaaa-0000-0000-0000-00000000000A"
    rows = [(1, "u1", "GET", f"/rooms/{room}/slots/list", "date=2025-03-20", None),
            (2, "u1", "GET", "/rooms/not-a-uuid/slots/list", "date=2025-03-20", None),
            (3, "u1", "GET", f"/rooms/{room}/slots/list", None, None),
            (4, "u1", "GET", f"/rooms/{room}/slots/list", "date=10-06-2025", None),
            (5, "u1", "GET", f"/rooms/{room}/slots/list", "date=2025-02-30", None),
            (6, "u1", "GET", f"/rooms/{room}/slots/list", "date=&date=2025-03-20", None),
            (7, "u1", "GET", f"/rooms/{room}/slots/list", "x=1&date=2025%2D03%2D21&date=bad", None),
            (8, "u1", "GET", f"/rooms/{room}/slots/list", "date=+2025-03-20", None)]
    got = {r.request_id: (r.room_id, r.slot_date, r.problem)
           for r in requests.validate_slot_queries(api(spark, rows)).collect()}
    key = room.lower()
    assert got == {1: (key, dt.date(2025, 3, 20), None), 2: (None, dt.date(2025, 3, 20), "room_id"),
                   3: (key, None, "date_missing"), 4: (key, None, "date_format"), 5: (key, None, "date_format"),
                   6: (key, None, "date_missing"), 7: (key, dt.date(2025, 3, 21), None),
                   8: (key, None, "date_format")}


def test_validate_page_requests_rules(spark):
    qs = {1: None, 2: "page=0", 3: "pageSize=200", 4: "page=abc", 5: "page=2&pageSize=100", 6: "page=&pageSize=",
          7: "page=%2B3", 8: "pageSize=0", 9: "page=1.5", 10: "page=+3"}
    df = api(spark, [(i, "ad", "GET", "/bookings/list", q, None) for i, q in qs.items()])
    got = {r.request_id: (r.page, r.page_size, r.problem) for r in requests.validate_page_requests(df).collect()}
    assert got == {1: (1, 20, None), 2: (None, 20, "page"), 3: (1, None, "page_size"), 4: (None, 20, "page"),
                   5: (2, 100, None), 6: (1, 20, None), 7: (3, 20, None), 8: (1, None, "page_size"),
                   9: (None, 20, "page"), 10: (None, 20, "page")}


def test_authorization_matrix(spark):
    rows = [(1, None, "POST", "/register", None, None), (2, "ad", "POST", "/bookings/create", None, None),
            (3, "u1", "POST", "/rooms/create", None, None), (4, None, "GET", "/rooms/list", None, None),
            (5, "u1", "GET", "/rooms/list", None, None), (6, "ad", "GET", "/bookings/list", None, None),
            (7, "u1", "GET", "/unknown", None, None), (8, "ghost", "GET", "/bookings/my", None, None),
            (9, "u1", "GET", "/rooms//slots/list", None, None), (10, "u1", "GET", "/bookings/my/", None, None)]
    got = {r.request_id: r.decision for r in requests.authorize_requests(api(spark, rows), users(spark)).collect()}
    assert got == {1: "allowed", 2: "FORBIDDEN", 3: "FORBIDDEN", 4: "UNAUTHORIZED", 5: "allowed", 6: "allowed",
                   7: "NOT_FOUND", 8: "UNAUTHORIZED", 9: "NOT_FOUND", 10: "NOT_FOUND"}


def test_register_first_valid_claim_wins(spark):
    rows = [(1, None, "POST", "/register", None, '{"email":"new@x","password":"short","role":"user"}'),
            (2, None, "POST", "/register", None, '{"email":"new@x","password":"longer1","role":"user"}'),
            (3, None, "POST", "/register", None, '{"email":"new@x","password":"longer2","role":"admin"}'),
            (4, None, "POST", "/register", None, '{"email":"taken@x","password":"longer1","role":"user"}'),
            (5, None, "POST", "/register", None, '{"email":"A@x","password":"longer1","role":"user"}'),
            (6, None, "POST", "/register", None, '{"email":"a@x","password":"longer1","role":"user"}')]
    got = {r.request_id: r.outcome for r in accounts.register_users(api(spark, rows), users(spark)).collect()}
    assert got == {1: "INVALID_REQUEST", 2: "CREATED", 3: "EMAIL_TAKEN", 4: "EMAIL_TAKEN", 5: "CREATED",
                   6: "CREATED"}


def test_create_rooms_roles_and_names(spark):
    rows = [(1, "ad", "POST", "/rooms/create", None, '{"name":"  "}'),
            (2, "u1", "POST", "/rooms/create", None, '{"name":"Hall"}'),
            (3, "ad", "POST", "/rooms/create", None, '{"name":""}'),
            (4, "ad", "POST", "/rooms/create", None, '{"name":"' + "x" * 256 + '"}'),
            (5, None, "POST", "/rooms/create", None, '{"name":"Hall"}'),
            (6, "ad", "POST", "/rooms/create", None, '{"name":"Hall","capacity":-3}')]
    got = {r.request_id: (r.outcome, r.name) for r in accounts.create_rooms(api(spark, rows), users(spark)).collect()}
    assert got == {1: ("CREATED", "  "), 2: ("FORBIDDEN", None), 3: ("INVALID_REQUEST", None),
                   4: ("INVALID_REQUEST", None), 5: ("UNAUTHORIZED", None), 6: ("CREATED", "Hall")}


def test_page_clamps_and_ties(spark):
    assert listings.clamp_page(1, 200) == (1, 100)
    assert listings.clamp_page(0, 20) == (1, 20)
    assert listings.clamp_page(1, 0) == (1, 20)
    same = dt.datetime(2025, 3, 1, 10, 0)
    rows = [(f"b{i:03d}", "s", "u", "active", None, same if i % 3 else same - dt.timedelta(minutes=i))
            for i in range(57)]
    b = spark.createDataFrame(rows, "id string, slot_id string, user_id string, status string, "
                                    "conference_link string, created_at timestamp")
    seen = []
    for page in range(1, 5):
        got = listings.page_bookings(b, page, 20).collect()
        seen += [r.id for r in got]
        assert all(r.total == 57 for r in got)
    assert sorted(seen) == sorted(r[0] for r in rows) and len(seen) == 57


def test_answer_availability_outcomes(spark):
    room, bare = "aaaaaaaa-0000-0000-0000-00000000000a", "bbbbbbbb-0000-0000-0000-00000000000b"
    rooms = spark.createDataFrame([(room, "A", None, 4, T0), (bare, "B", None, None, T0)],
                                  "id string, name string, description string, capacity int, created_at timestamp")
    sched = spark.createDataFrame([("s1", room, [1, 2, 3, 4, 5], "09:00", "10:00", T0)],
                                  "id string, room_id string, days_of_week array<int>, start_time string, "
                                  "end_time string, created_at timestamp")
    st = spark.createDataFrame([("x1", room, dt.datetime(2025, 3, 18, 9), dt.datetime(2025, 3, 18, 9, 30), T0),
                                ("x2", room, dt.datetime(2025, 3, 18, 9, 30), dt.datetime(2025, 3, 18, 10), T0),
                                ("y1", bare, dt.datetime(2025, 3, 18, 9), dt.datetime(2025, 3, 18, 9, 30), T0)],
                               "id string, room_id string, start_time timestamp, end_time timestamp, "
                               "created_at timestamp")
    bk = spark.createDataFrame([("k1", "x1", "u1", "active", None, T0), ("k2", "x2", "u1", "cancelled", None, T0)],
                               "id string, slot_id string, user_id string, status string, conference_link string, "
                               "created_at timestamp")
    rows = [(1, "u1", "GET", f"/rooms/{room}/slots/list", "date=2025-03-18", None),
            (2, "u1", "GET", f"/rooms/{bare}/slots/list", "date=2025-03-18", None),
            (3, "u1", "GET", "/rooms/cccccccc-0000-0000-0000-00000000000c/slots/list", "date=2025-03-18", None),
            (4, None, "GET", f"/rooms/{room}/slots/list", "date=2025-03-18", None),
            (5, "ad", "GET", f"/rooms/{room.upper()}/slots/list", "date=2025-03-19", None),
            (6, "u1", "GET", f"/rooms/{room}/slots/list", "date=2025-03-19", None)]
    answers, new = availability.answer_availability(api(spark, rows), users(spark), rooms, sched, st, bk)
    got = {r.request_id: (r.outcome, [t.strftime("%d %H:%M") for t in r.free_starts or []])
           for r in answers.collect()}
    assert got == {1: ("OK", ["18 09:30"]), 2: ("OK", []), 3: ("ROOM_NOT_FOUND", []), 4: ("UNAUTHORIZED", []),
                   5: ("OK", ["19 09:00", "19 09:30"]), 6: ("OK", ["19 09:00", "19 09:30"])}
    assert {(r.first_request_id, r.start_time.hour) for r in new.collect()} == {(5, 9)}


def test_global_positions_with_a_hot_key(spark):
    rows = [(("hot" if i % 3 else f"k{i % 11}"), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = global_positions(df, [F.col("k").asc(), F.col("v").desc()], "p", partitions=7).collect()
    want = sorted(rows, key=lambda r: (r[0], -r[1]))
    assert [(r.k, r.v) for r in sorted(got, key=lambda r: r.p)] == want
    assert sorted(r.p for r in got) == list(range(1, 3001))
    ranked = listings.rank_within(df, ["k"], [F.col("v").asc()], "rk").collect()
    for r in ranked:
        assert r.rk == sum(1 for k, v in rows if k == r.k and v <= r.v)


def test_first_after_with_a_hot_key(spark):
    import random
    rnd = random.Random(7)
    pts = [("hot" if rnd.random() < 0.8 else "cold", rnd.randint(0, 10_000)) for _ in range(2000)]
    pts = list({p: None for p in pts})
    qs = [(i, "hot" if rnd.random() < 0.8 else "cold", rnd.randint(0, 10_000)) for i in range(500)]
    points = spark.createDataFrame([(k, p, p) for k, p in pts], "key string, pos int, pt int")
    queries = spark.createDataFrame([(k, p, i) for i, k, p in qs], "key string, pos int, qid bigint")
    got = {r.qid: r.next_pt for r in first_after(points, queries, "key", partitions=6).collect()}
    for i, k, p in qs:
        after = [v for kk, v in pts if kk == k and v > p]
        assert got[i] == (min(after) if after else None)


def test_user_overlaps_match_brute_force(spark):
    base = dt.datetime(2025, 3, 18, 9)
    slot_rows, book_rows = [], []
    for i in range(40):
        start = base + dt.timedelta(minutes=15 * (i % 9))
        slot_rows.append((f"s{i}", f"r{i % 4}", start, start + dt.timedelta(minutes=30 if i % 5 else 60), T0))
        book_rows.append((f"b{i:02d}", f"s{i}", f"u{i % 3}", "active" if i % 7 else "cancelled", None, T0))
    st = spark.createDataFrame(slot_rows, "id string, room_id string, start_time timestamp, end_time timestamp, "
                                          "created_at timestamp")
    bk = spark.createDataFrame(book_rows, "id string, slot_id string, user_id string, status string, "
                                          "conference_link string, created_at timestamp")
    from slotwright.operators import audits
    got = {(r.booking_a, r.booking_b) for r in audits.audit_user_overlaps(bk, st).collect()}
    span = {s[0]: (s[2], s[3]) for s in slot_rows}
    act = [b for b in book_rows if b[3] == "active"]
    want = {(a[0], b[0]) for a in act for b in act if a[0] < b[0] and a[2] == b[2]
            and span[a[1]][0] < span[b[1]][1] and span[b[1]][0] < span[a[1]][1]}
    assert got == want


def test_directory_catalog_and_load_test_store(spark):
    names = spark.createDataFrame([("first", i, f"F{i}") for i in range(40)] + [("last", i, f"L{i}") for i in range(40)],
                                  "list string, position int, value string")
    d = sampling.derive_user_directory(names, 12_345).collect()
    assert len(d) == 12_345 and len({r.email for r in d}) == 12_345
    one = next(r for r in d if r.key_i == 41)
    assert one.email == "f1.l1" + "00041@corp.example" and one.role == "user"
    assert sum(r.role == "admin" for r in d) == 12_345 // 200
    tpl = spark.createDataFrame([(1, "Hall", "Big", 30), (2, "Pod", "Small", 2)],
                                "template_no int, room_name string, room_desc string, capacity int")
    cat = sampling.expand_room_catalog(tpl, 3, 2).collect()
    assert len(cat) == 12 and any(r.name == "Building C, floor 2, Pod" for r in cat)
    from slotwright.operators.seeding import build_load_test_store
    store = build_load_test_store(names, tpl, "2025-03-17T00:00:00Z", users=400, buildings=2, days_before=3,
                                  days_after=3)
    s = store.summary.first()
    assert s.rooms == 4 and s.schedules == 4 and s.users == 402 and s.slots == 4 * 7 * 20
    assert s.bookings == store.bookings.count() > 0
    active = store.bookings.filter("status = 'active'").groupBy("slot_id").count()
    assert active.filter("count > 1").count() == 0


def test_audit_constraints_reports_breaches(spark):
    from slotwright.operators import audits
    # Made-up store rows with one breach of each kind.
    u = spark.createDataFrame([("u1", "a@x", "user", None, T0), ("u1", "a@x", "user", None, T0),
                               ("u2", "b" * 256, "x" * 51, None, T0)], USER_SCHEMA)
    r = spark.createDataFrame([("r1", "Hall", None, None, T0), ("r2", None, None, 3, T0)],
                              "id string, name string, description string, capacity int, created_at timestamp")
    sc = spark.createDataFrame([("s1", "r1", [1], "09:00", "18:00", T0), ("s2", "r1", [2], "009:00", "18:00", T0),
                                ("s3", "r9", [2], "09:00", "18:00", T0)],
                               "id string, room_id string, days_of_week array<int>, start_time string, "
                               "end_time string, created_at timestamp")
    t9 = dt.datetime(2025, 3, 18, 9)
    st = spark.createDataFrame([("x1", "r1", t9, t9 + dt.timedelta(minutes=30), T0),
                                ("x2", "r1", t9, t9 + dt.timedelta(minutes=30), T0)],
                               "id string, room_id string, start_time timestamp, end_time timestamp, "
                               "created_at timestamp")
    bk = spark.createDataFrame([("k1", "x1", "u1", "active", None, T0), ("k2", "x1", "u9", "active", None, T0),
                                ("k3", "zz", "u1", "cancelled", None, T0)],
                               "id string, slot_id string, user_id string, status string, conference_link string, "
                               "created_at timestamp")
    got = {(f.table_name, f.rule, f.column_name, f.row_key, f.n)
           for f in audits.audit_constraints(u, r, sc, st, bk).collect()}
    assert ("users", "duplicate_key", "id", "u1", 2) in got
    assert ("users", "unique", "email", "a@x", 2) in got
    assert ("schedules", "unique", "room_id", "r1", 2) in got
    assert ("slots", "unique", "room_id,start_time", "r1|2025-03-18T09:00:00Z", 2) in got
    assert ("bookings", "double_active", "slot_id", "x1", 2) in got
    assert ("schedules", "orphan", "room_id", "s3", 1) in got
    assert ("bookings", "orphan", "slot_id", "k3", 1) in got
    assert ("bookings", "orphan", "user_id", "k2", 1) in got
    assert ("rooms", "null", "name", None, 1) in got
    assert ("users", "too_long", "email", "u2", 1) in got and ("users", "too_long", "role", "u2", 1) in got
    assert ("schedules", "too_long", "start_time", "s2", 1) in got


def test_label_outcomes(spark):
    from slotwright.operators.outcomes import label_outcomes
    df = spark.createDataFrame([("PAST_SLOT",), ("EMAIL_TAKEN",), ("CREATED",), ("USER_NOT_FOUND",)], "outcome string")
    got = {r.outcome: (r.code, r.http_status, r.message) for r in label_outcomes(df).collect()}
    assert got == {"PAST_SLOT": ("INVALID_REQUEST", 400, "slot is in the past"),
                   "EMAIL_TAKEN": ("EMAIL_TAKEN", 400, "email already taken"), "CREATED": (None, 201, None),
                   "USER_NOT_FOUND": ("INTERNAL_ERROR", 500, "internal server error")}


def test_append_rows_fills_defaults(spark):
    b = spark.createDataFrame([("k1", "x1", "u1", "active", None, T0)],
                              "id string, slot_id string, user_id string, status string, conference_link string, "
                              "created_at timestamp")
    new = spark.createDataFrame([("x2", "u2")], "slot_id string, user_id string")
    out = accounts.append_rows(b, new, "2025-03-17T00:00:00Z", ["slot_id", "user_id"], "booking").collect()
    added = [r for r in out if r.slot_id == "x2"][0]
    assert added.status == "active" and added.created_at == dt.datetime(2025, 3, 17) and len(added.id) == 36
    again = accounts.append_rows(b, new, "2025-03-17T00:00:00Z", ["slot_id", "user_id"], "booking").collect()
    assert [r.id for r in again if r.slot_id == "x2"] == [added.id]


def test_packed_ids_are_short_and_come_back(spark):
    from slotwright.functions.ids import pack_id, unpack_id
    uuid = "0a1b2c3d-0000-4000-8000-00000000abcd"
    ids = [None, "", uuid, uuid.upper(), uuid + "\n", "not-a-uuid", "sixteen letters.", "\u00e9"]
    df = spark.createDataFrame([(i,) for i in ids], "id string").select("id", pack_id("id").alias("packed"))
    rows = df.select("id", "packed", unpack_id("packed").alias("back")).collect()
    assert [r.back for r in rows] == ids
    assert len({r.packed for r in rows}) == len(ids)
    assert [len(r.packed) for r in rows if r.id == uuid] == [16]

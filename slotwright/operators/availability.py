"""Availability: slots minus active bookings, per slot, room-day and day.

Only a booking whose status is exactly 'active' blocks a slot; cancelled
ones never do, and past slots are still listed.  Every job here reduces the
bookings side to the distinct actively booked slot ids first (a map-side
aggregation), so the join that follows sees at most one row per slot no
matter how many bookings a hot slot has collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.functions.times import MICROS_PER_MINUTE, ts_lit, utc_date
from slotwright.runtime import materialize


def active_slot_ids(bookings: DataFrame) -> DataFrame:
    """Distinct slot ids that hold at least one booking with status 'active'."""
    return bookings.filter(F.col("status") == "active").select("slot_id").distinct()


def with_booked_flag(slots: DataFrame, bookings: DataFrame) -> DataFrame:
    """Slots with `booked`: true when some active booking is on the slot."""
    active = active_slot_ids(bookings).withColumn("_booked", F.lit(True))
    return (slots.join(active, slots["id"] == active["slot_id"], "left")
                 .drop("slot_id")
                 .withColumn("booked", F.coalesce("_booked", F.lit(False)))
                 .drop("_booked"))


def available_slots(slots: DataFrame, bookings: DataFrame, range_start, range_end) -> DataFrame:
    """Slots starting in [range_start, range_end) with no active booking.

    The range filter reaches the Parquet scan; the active-booking side is
    an anti join.  Rows come out ordered by start, room and id.
    """
    in_range = slots.filter((F.col("start_time") >= ts_lit(range_start))
                            & (F.col("start_time") < ts_lit(range_end)))
    active = bookings.filter(F.col("status") == "active").select("slot_id")
    free = in_range.join(active, in_range["id"] == active["slot_id"], "left_anti")
    return free.select("id", "room_id", "start_time", "end_time").orderBy("start_time", "room_id", "id")


def room_day_utilization(slots: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per room and UTC day: slots, actively booked slots, free slots, share."""
    s = with_booked_flag(slots.select("id", "room_id", "start_time"), bookings)
    agg = (s.groupBy("room_id", utc_date("start_time").alias("slot_date"))
            .agg(F.count(F.lit(1)).alias("slots"),
                 F.count_if("booked").alias("booked")))
    return agg.select("room_id", "slot_date", "slots", "booked",
                      (F.col("slots") - F.col("booked")).alias("free"),
                      (F.col("booked") / F.col("slots")).cast("double").alias("utilization"))


def next_free_slot_per_room(slots: DataFrame, bookings: DataFrame, as_of) -> DataFrame:
    """Each room's earliest free slot starting at or after `as_of`.

    `min` over (start_time, id) is a partial aggregation, so a room with
    very many slots never gathers them in one place.
    """
    now = ts_lit(as_of)
    s = slots.filter(F.col("start_time") >= now).select("id", "room_id", "start_time")
    active = bookings.filter(F.col("status") == "active").select("slot_id")
    free = s.join(active, s["id"] == active["slot_id"], "left_anti")
    first = free.groupBy("room_id").agg(F.min(F.struct("start_time", "id")).alias("f"))
    wait = F.floor((F.unix_micros(F.col("f.start_time")) - F.unix_micros(now)) / F.lit(MICROS_PER_MINUTE))
    return first.select("room_id", F.col("f.id").alias("slot_id"), F.col("f.start_time").alias("start_time"),
                        wait.cast("bigint").alias("wait_minutes"))


def free_capacity_by_day(slots: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per UTC day: slots, free slots, rooms with slots, rooms with a free slot.

    Two-level aggregation (room-day, then day) instead of distinct counts,
    so nothing is expanded and each level combines map-side.
    """
    s = with_booked_flag(slots.select("id", "room_id", "start_time"), bookings)
    per_room = (s.groupBy(utc_date("start_time").alias("slot_date"), "room_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("booked")).alias("nfree")))
    return (per_room.groupBy("slot_date")
                    .agg(F.sum("n").cast("bigint").alias("slots"),
                         F.sum("nfree").cast("bigint").alias("free"),
                         F.count(F.lit(1)).cast("bigint").alias("rooms"),
                         F.count_if(F.col("nfree") > 0).cast("bigint").alias("rooms_with_free")))


def checked_list_requests(api: DataFrame, users: DataFrame, rooms: DataFrame) -> DataFrame:
    """List-slots requests with their outcome and the stored room id.

    Outcome, first that applies: UNAUTHORIZED (no such actor),
    INVALID_REQUEST (room id or date), ROOM_NOT_FOUND, OK.
    """
    from slotwright.operators.requests import validate_slot_queries
    v = validate_slot_queries(api)
    v = v.join(users.select(F.col("id").alias("actor_id"), F.lit(True).alias("_known")), "actor_id", "left")
    r = rooms.select(F.lower("id").alias("_rkey"), F.col("id").alias("stored_room"))
    v = v.join(r, v["room_id"] == r["_rkey"], "left")
    outcome = (F.when(F.col("_known").isNull(), F.lit("UNAUTHORIZED"))
                .when(F.col("problem").isNotNull(), F.lit("INVALID_REQUEST"))
                .when(F.col("stored_room").isNull(), F.lit("ROOM_NOT_FOUND"))
                .otherwise(F.lit("OK")))
    return v.select("request_id", "ts", "actor_id", F.col("stored_room").alias("room_id"), "slot_date",
                    outcome.alias("outcome"))


def asked_room_days(api: DataFrame, users: DataFrame, rooms: DataFrame) -> DataFrame:
    """Accepted list-slots requests: signed-in actor, valid query, known room.

    Columns: request_id, ts, actor_id, room_id (the stored id), slot_date.
    """
    return checked_list_requests(api, users, rooms).filter(F.col("outcome") == "OK").drop("outcome")


def backfill(asked: DataFrame, schedules: DataFrame, slots: DataFrame) -> DataFrame:
    from slotwright.functions.times import in_booking_horizon
    from slotwright.operators.slots import slots_for_dates, usable_schedules
    asked = asked.filter(in_booking_horizon("slot_date", F.col("ts")))
    sched = usable_schedules(schedules).select("room_id", "days_of_week", "start_min", "end_min")
    asked = asked.join(sched.select("room_id"), "room_id", "left_semi")
    # Only the asked room-days are looked up in the slots table, so the big
    # table is filtered by a small key set instead of being reduced whole.
    keys = asked.select("room_id", "slot_date").distinct()
    present = (slots.select("room_id", utc_date("start_time").alias("slot_date"))
               .join(keys, ["room_id", "slot_date"], "left_semi").distinct())
    empty_days = asked.join(present, ["room_id", "slot_date"], "left_anti")
    first = empty_days.groupBy("room_id", "slot_date").agg(
        F.min(F.struct("ts", "request_id")).alias("_first"))
    gen = slots_for_dates(first.join(sched, "room_id"))
    return gen.select("room_id", "slot_date", "start_time", "end_time",
                      F.col("_first.request_id").alias("first_request_id"),
                      F.col("_first.ts").alias("first_ts"))


def backfill_slots(api: DataFrame, users: DataFrame, rooms: DataFrame, schedules: DataFrame,
                   slots: DataFrame) -> DataFrame:
    """Slots generated lazily for requested room-days inside the horizon.

    A room-day qualifies when the room has a usable schedule, the request's
    time puts the day inside the horizon (yesterday through about 90 days
    ahead), and the slots table has nothing on that room and day; a day
    that has any slot is never repaired.  Each qualifying room-day is
    generated once and credited to its first request in (ts, request_id)
    order.
    """
    return backfill(asked_room_days(api, users, rooms), schedules, slots)


def answer_availability(api: DataFrame, users: DataFrame, rooms: DataFrame, schedules: DataFrame,
                        slots: DataFrame, bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answer every list-slots request; returns (answers, backfilled slots).

    The answer lists the free start times of the room's slots on the asked
    day, plus the slots the backfill made for that room-day when it was made
    by this request or an earlier one.  A room without a usable schedule
    gets an empty list.  The lists are built once per asked room-day and
    then joined to the requests, so a room-day asked by a third of the log
    is listed once.
    """
    from slotwright.operators.slots import usable_schedules
    # Read four times below: the log is scanned and checked once.
    v = materialize(checked_list_requests(api, users, rooms))
    ok = v.filter(F.col("outcome") == "OK").drop("outcome")
    usable = usable_schedules(schedules).select("room_id").distinct().withColumn("_usable", F.lit(True))
    wanted = ok.select("room_id", "slot_date").distinct()
    s = slots.select("id", "room_id", "start_time").withColumn("slot_date", utc_date("start_time")).join(
        wanted, ["room_id", "slot_date"], "left_semi")
    active = active_slot_ids(bookings)
    free = s.join(active, s["id"] == active["slot_id"], "left_anti")
    stored_lists = free.groupBy("room_id", "slot_date").agg(F.collect_list("start_time").alias("_stored"))
    new = backfill(ok, schedules, slots)
    new_lists = new.groupBy("room_id", "slot_date").agg(
        F.first("first_ts").alias("_fts"), F.first("first_request_id").alias("_frid"),
        F.collect_list("start_time").alias("_new"))
    a = (v.join(usable, "room_id", "left").join(stored_lists, ["room_id", "slot_date"], "left")
           .join(new_lists, ["room_id", "slot_date"], "left"))
    seen_new = F.struct(F.col("_fts"), F.col("_frid")) <= F.struct(F.col("ts"), F.col("request_id"))
    no_times = F.array().cast("array<timestamp>")
    starts = F.when(F.col("_usable").isNull(), no_times).otherwise(F.sort_array(F.concat(
        F.coalesce("_stored", no_times),
        F.when(F.col("_new").isNotNull() & seen_new, F.col("_new")).otherwise(no_times))))
    answers = a.select("request_id", "outcome", F.when(F.col("outcome") == "OK", starts).alias("free_starts"))
    return answers, new.drop("first_ts")


# Check SQL (DuckDB, tables as views) for the jobs above with their
# default parameters; the tests compare the jobs with it.

AVAILABLE_SLOTS_SQL = """
SELECT s.id, s.room_id, s.start_time, s.end_time
FROM slots s
WHERE s.start_time >= TIMESTAMPTZ '2025-03-24 00:00:00+00'
  AND s.start_time < TIMESTAMPTZ '2025-03-31 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.slot_id = s.id AND b.status = 'active')
ORDER BY s.start_time, s.room_id, s.id
"""

ROOM_DAY_UTILIZATION_SQL = """
WITH a AS (SELECT DISTINCT slot_id FROM bookings WHERE status = 'active'),
d AS (
  SELECT s.room_id, CAST(timezone('UTC', s.start_time) AS DATE) AS slot_date,
         count(*) AS slots, count(a.slot_id) AS booked
  FROM slots s LEFT JOIN a ON a.slot_id = s.id
  GROUP BY 1, 2)
SELECT room_id, slot_date, slots, booked, slots - booked AS free, booked::DOUBLE / slots AS utilization FROM d
"""

NEXT_FREE_SLOT_PER_ROOM_SQL = """
WITH f AS (
  SELECT s.* FROM slots s
  WHERE s.start_time >= TIMESTAMPTZ '2025-03-17 00:00:00+00'
    AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.slot_id = s.id AND b.status = 'active')),
r AS (SELECT f.*, row_number() OVER (PARTITION BY room_id ORDER BY start_time, id) AS rn FROM f)
SELECT room_id, id AS slot_id, start_time,
       CAST(floor(epoch_us(start_time) - epoch_us(TIMESTAMPTZ '2025-03-17 00:00:00+00')) // 60000000 AS BIGINT)
         AS wait_minutes
FROM r WHERE rn = 1
"""

FREE_CAPACITY_BY_DAY_SQL = """
WITH a AS (SELECT DISTINCT slot_id FROM bookings WHERE status = 'active'),
s AS (
  SELECT CAST(timezone('UTC', s.start_time) AS DATE) AS slot_date, s.room_id, a.slot_id IS NULL AS is_free
  FROM slots s LEFT JOIN a ON a.slot_id = s.id)
SELECT slot_date, count(*) AS slots, count(*) FILTER (WHERE is_free) AS free,
       count(DISTINCT room_id) AS rooms, count(DISTINCT room_id) FILTER (WHERE is_free) AS rooms_with_free
FROM s GROUP BY slot_date
"""


def room_hour_utilization(slots: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per room, ISO weekday and UTC hour of day: slots, actively booked slots, share.

    A peak-hours view for room planning: which hours of the week each room
    is in demand.  One partial aggregation over slots flagged as booked.
    """
    from slotwright.functions.times import hour_of_day, iso_weekday
    s = with_booked_flag(slots.select("id", "room_id", "start_time"), bookings)
    g = s.groupBy("room_id", iso_weekday("start_time").alias("weekday"), hour_of_day("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("slots"), F.count_if("booked").alias("booked"))
    return g.withColumn("utilization", (F.col("booked") / F.col("slots")).cast("double"))


ROOM_HOUR_UTILIZATION_SQL = """
WITH a AS (SELECT DISTINCT slot_id FROM bookings WHERE status = 'active'),
s AS (SELECT s.room_id, isodow(timezone('UTC', s.start_time)) AS weekday, hour(timezone('UTC', s.start_time)) AS hour,
             a.slot_id IS NOT NULL AS booked
      FROM slots s LEFT JOIN a ON a.slot_id = s.id)
SELECT room_id, CAST(weekday AS INT) AS weekday, CAST(hour AS INT) AS hour, count(*) AS slots,
       count(*) FILTER (WHERE booked) AS booked, (count(*) FILTER (WHERE booked))::DOUBLE / count(*) AS utilization
FROM s GROUP BY 1, 2, 3
"""


def _list_request_sql() -> dict[str, str]:
    from slotwright.operators.requests import VALIDATE_SLOT_QUERIES_SQL
    from slotwright.operators.slots import _USABLE_WINDOW_SQL
    checked = """
v AS (""" + VALIDATE_SLOT_QUERIES_SQL + """),
r AS (SELECT DISTINCT ON (request_id) request_id, ts, actor_id FROM api_requests
      WHERE method = 'GET' AND regexp_full_match(path, '/rooms/[^/]+/slots/list')),
x AS (SELECT v.request_id, r.ts, r.actor_id, rm.id AS room_id, v.slot_date,
             CASE WHEN r.actor_id IS NULL OR NOT EXISTS (SELECT 1 FROM users u WHERE u.id = r.actor_id)
                    THEN 'UNAUTHORIZED'
                  WHEN v.problem IS NOT NULL THEN 'INVALID_REQUEST'
                  WHEN rm.id IS NULL THEN 'ROOM_NOT_FOUND' ELSE 'OK' END AS outcome
      FROM v JOIN r USING (request_id) LEFT JOIN rooms rm ON lower(rm.id) = v.room_id),
u AS (""" + _USABLE_WINDOW_SQL + """),
q AS (SELECT x.* FROM x WHERE x.outcome = 'OK' AND x.room_id IN (SELECT room_id FROM u)
      AND trunc((epoch_us(CAST(x.slot_date AS TIMESTAMP) AT TIME ZONE 'UTC') - epoch_us(x.ts)) / 86400000000.0)
          BETWEEN -1 AND 90
      AND NOT EXISTS (SELECT 1 FROM slots s WHERE s.room_id = x.room_id
                      AND CAST(timezone('UTC', s.start_time) AS DATE) = x.slot_date)),
f AS (SELECT room_id, slot_date, first(request_id ORDER BY ts, request_id) AS first_request_id,
             min(ts) AS first_ts FROM q GROUP BY 1, 2),
k AS (SELECT f.*, u.start_min, u.end_min FROM f JOIN u USING (room_id)
      WHERE list_contains(u.days_of_week, isodow(f.slot_date))),
bf AS (SELECT room_id, slot_date, first_request_id, first_ts,
              CAST(slot_date AS TIMESTAMP) AT TIME ZONE 'UTC' + to_minutes(CAST(start_min + 30 * i AS BIGINT))
                AS start_time
       FROM (SELECT k.*, unnest(range(0, (end_min - start_min) // 30)) AS i FROM k))"""
    backfill = "WITH " + checked + """
SELECT room_id, slot_date, start_time, start_time + INTERVAL 30 MINUTE AS end_time, first_request_id FROM bf
"""
    demand = "WITH " + checked + """
SELECT room_id, slot_date, count(*) AS requests, count(DISTINCT actor_id) AS distinct_actors,
       CAST(min(slot_date - CAST(timezone('UTC', ts) AS DATE)) AS INT) AS min_days_ahead,
       CAST(max(slot_date - CAST(timezone('UTC', ts) AS DATE)) AS INT) AS max_days_ahead, min(ts) AS first_asked_at
FROM x WHERE outcome = 'OK' GROUP BY 1, 2
"""
    answers = "WITH " + checked + """,
fr AS (SELECT s.room_id, CAST(timezone('UTC', s.start_time) AS DATE) AS slot_date, s.start_time FROM slots s
       WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.slot_id = s.id AND b.status = 'active'))
SELECT x.request_id, x.outcome,
       CASE WHEN x.outcome <> 'OK' THEN NULL
            WHEN x.room_id NOT IN (SELECT room_id FROM u) THEN []::TIMESTAMPTZ[]
            ELSE list_sort(
              coalesce((SELECT list(fr.start_time) FROM fr WHERE fr.room_id = x.room_id
                        AND fr.slot_date = x.slot_date), []::TIMESTAMPTZ[])
              || coalesce((SELECT list(bf.start_time) FROM bf WHERE bf.room_id = x.room_id
                           AND bf.slot_date = x.slot_date
                           AND (bf.first_ts < x.ts OR (bf.first_ts = x.ts AND bf.first_request_id <= x.request_id))),
                          []::TIMESTAMPTZ[])) END AS free_starts
FROM x
"""
    return {"backfill": backfill, "demand": demand, "answers": answers}


_LIST_SQL = _list_request_sql()
BACKFILL_SLOTS_SQL = _LIST_SQL["backfill"]
SLOT_QUERY_DEMAND_SQL = _LIST_SQL["demand"]
ANSWER_AVAILABILITY_SQL = _LIST_SQL["answers"]

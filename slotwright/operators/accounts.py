"""Bulk writes from the API log: users, rooms, schedules; seeding and purges.

Each write job gives the result of running its requests one at a time.
Where the first claim on a key wins (an email, a room's schedule), only
requests that passed every earlier check are ranked, and the winner is a
partial `min` over (ts, request_id) per key, so a key claimed by a third of
the log still shuffles one row per key per task.  New rows get ids derived
from their request id, so a rerun writes the same ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.functions.ids import is_uuid, stable_id
from slotwright.functions.times import ts_lit, utc_date
from slotwright.operators.requests import validate_rooms, validate_schedules, validate_users, with_roles
from slotwright.operators.slots import slot_id, slots_for_dates
from slotwright.runtime import materialize

DEFAULT_USERS = [
    ("00000000-0000-0000-0000-000000000001", "admin@example.com", "admin"),
    ("00000000-0000-0000-0000-000000000002", "user@example.com", "user"),
]


def _first_per_key(df: DataFrame, key: str) -> DataFrame:
    """(key, winner request_id): the smallest (ts, request_id) per key."""
    return (df.groupBy(key).agg(F.min(F.struct("ts", "request_id")).alias("_w"))
              .select(key, F.col("_w.request_id").alias("_winner")))


def register_users(api: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome of each registration: INVALID_REQUEST, EMAIL_TAKEN or CREATED."""
    v = validate_users(api)
    taken = users.select("email").distinct().withColumn("_taken", F.lit(True))
    valid = v.filter(F.col("problem").isNull()).join(taken, "email", "left")
    fresh = valid.filter(F.col("_taken").isNull())
    winners = _first_per_key(fresh, "email").select(F.col("_winner").alias("request_id"),
                                                    F.lit(True).alias("_won"))
    out = v.join(winners, "request_id", "left")
    outcome = (F.when(F.col("problem").isNotNull(), F.lit("INVALID_REQUEST"))
                .when(F.col("_won"), F.lit("CREATED"))
                .otherwise(F.lit("EMAIL_TAKEN")))
    return out.select("request_id", outcome.alias("outcome"), "email", "role", "ts")


def registered_users(outcomes: DataFrame) -> DataFrame:
    """New users rows for CREATED registrations; the password is never kept."""
    return outcomes.filter(F.col("outcome") == "CREATED").select(
        stable_id("user", F.col("request_id")).alias("id"), "email", "role",
        F.lit(None).cast("string").alias("password_hash"), F.col("ts").alias("created_at"))


def create_rooms(api: DataFrame, users: DataFrame) -> DataFrame:
    v = with_roles(validate_rooms(api), users)
    outcome = (F.when(F.col("role").isNull(), F.lit("UNAUTHORIZED"))
                .when(F.col("role") != "admin", F.lit("FORBIDDEN"))
                .when(F.col("problem").isNotNull(), F.lit("INVALID_REQUEST"))
                .otherwise(F.lit("CREATED")))
    ok = outcome == F.lit("CREATED")
    return v.select("request_id", outcome.alias("outcome"), F.when(ok, F.col("name")).alias("name"),
                    F.when(ok, F.col("description")).alias("description"),
                    F.when(ok, F.col("capacity")).alias("capacity"), "ts")


def created_rooms(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("outcome") == "CREATED").select(
        stable_id("room", F.col("request_id")).alias("id"), "name", "description", "capacity",
        F.col("ts").alias("created_at"))


def schedule_id(request_id: Column) -> Column:
    """The id of the schedule that a request creates."""
    return stable_id("schedule", request_id)


@dataclass
class ScheduleWrites:
    outcomes: DataFrame
    schedules: DataFrame
    slots: DataFrame


def create_schedules(api: DataFrame, users: DataFrame, rooms: DataFrame, schedules: DataFrame,
                     slots: DataFrame) -> ScheduleWrites:
    """First valid request per room wins; its first seven days of slots are made."""
    v = with_roles(validate_schedules(api), users)
    room_tab = rooms.select(F.lower("id").alias("_rkey"), F.col("id").alias("stored_room"))
    v = v.withColumn("_rkey", F.when(F.col("problem").isNull(), F.lower("room_id"))).join(room_tab, "_rkey", "left")
    has = schedules.select(F.col("room_id").alias("stored_room")).distinct().withColumn("_has", F.lit(True))
    v = v.join(has, "stored_room", "left")
    pre = (F.when(F.col("role").isNull(), F.lit("UNAUTHORIZED"))
            .when(F.col("role") != "admin", F.lit("FORBIDDEN"))
            .when(F.col("problem").isNotNull(), F.lit("INVALID_REQUEST"))
            .when(F.col("stored_room").isNull(), F.lit("ROOM_NOT_FOUND"))
            .when(F.col("_has"), F.lit("SCHEDULE_EXISTS")))
    v = materialize(v.withColumn("pre", pre))  # so that each body is decoded once
    winners = _first_per_key(v.filter(F.col("pre").isNull()), "stored_room").select(
        F.col("_winner").alias("request_id"), F.lit(True).alias("_won"))
    v = v.join(winners, "request_id", "left")
    outcome = F.coalesce("pre", F.when(F.col("_won"), F.lit("CREATED")).otherwise(F.lit("SCHEDULE_EXISTS")))
    v = v.withColumn("outcome", outcome)
    won = v.filter(F.col("outcome") == "CREATED")
    new_sched = won.select(schedule_id(F.col("request_id")).alias("id"),
                           F.col("stored_room").alias("room_id"), "days_of_week", "start_time", "end_time",
                           F.col("ts").alias("created_at"))
    week = won.select("request_id", F.col("stored_room").alias("room_id"), "days_of_week", "start_min", "end_min",
                      F.explode(F.sequence(utc_date("ts"), F.date_add(utc_date("ts"), 6))).alias("slot_date"))
    gen = slots_for_dates(week).select("request_id", "room_id", "start_time", "end_time")
    new_slots = gen.join(slots.select("room_id", "start_time"), ["room_id", "start_time"], "left_anti")
    counts = new_slots.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
    out = v.join(counts, "request_id", "left").select(
        "request_id", "outcome",
        F.when(is_uuid("room_id"), F.lower("room_id")).alias("room_id"),
        F.when(F.col("outcome") == "CREATED", F.coalesce("_n", F.lit(0))).cast("bigint").alias("new_slots"))
    slot_rows = new_slots.join(won.select("request_id", F.col("ts").alias("created_at")), "request_id").select(
        slot_id().alias("id"), "room_id", "start_time", "end_time", "created_at")
    return ScheduleWrites(outcomes=out, schedules=new_sched, slots=slot_rows)


def seed_default_users(users: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Ensure the two default accounts; returns (actions, new users table)."""
    spark = users.sparkSession
    d = spark.createDataFrame(DEFAULT_USERS, "id string, email string, role string")
    by_id = users.select("id").distinct().withColumn("_id_hit", F.lit(True))
    by_email = users.select("email").distinct().withColumn("_email_hit", F.lit(True))
    a = d.join(F.broadcast(by_id.join(d.select("id"), "id", "left_semi")), "id", "left").join(
        by_email.join(d.select("email"), "email", "left_semi"), "email", "left")
    action = (F.when(F.col("_id_hit"), F.lit("exists"))
               .when(F.col("_email_hit"), F.lit("email_conflict"))
               .otherwise(F.lit("inserted")))
    actions = a.select("id", "email", "role", action.alias("action"))
    inserted = actions.filter(F.col("action") == "inserted").select(
        "id", "email", "role", F.lit(None).cast("string").alias("password_hash"),
        ts_lit(as_of).alias("created_at"))
    return actions, users.unionByName(inserted)


def attach_conference_links(bookings: DataFrame, wants: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Set the link on bookings that asked for one.

    `wants` is (booking_id, wants_link), one row per booking id.  Without a
    provider table the link is derived from the booking id, so the same
    booking always gets the same link; with one, a booking the provider has
    no link for keeps its row with a null link.
    """
    from slotwright.operators.ledger import CONFERENCE_BASE
    b = bookings.join(wants.withColumnRenamed("booking_id", "id"), "id", "left")
    if links is None:
        new = F.concat(F.lit(CONFERENCE_BASE), F.col("id"))
    else:
        b = b.join(links.select(F.col("booking_id").alias("id"), F.col("link").alias("_link")), "id", "left")
        new = F.col("_link")
    return b.select("id", F.when(F.coalesce("wants_link", F.lit(False)), new)
                    .otherwise(F.col("conference_link")).alias("conference_link"))


@dataclass
class Purge:
    summary: DataFrame
    rooms: DataFrame
    schedules: DataFrame
    slots: DataFrame
    bookings: DataFrame


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def purge_rooms(rooms: DataFrame, schedules: DataFrame, slots: DataFrame, bookings: DataFrame,
                room_ids: list[str] | None = None) -> Purge:
    """Delete rooms with their schedules, slots and the bookings on those slots."""
    spark = rooms.sparkSession
    if room_ids is None:
        gone = rooms.filter(F.col("capacity") == 0).select("id").distinct()
    else:
        gone = spark.createDataFrame([(r,) for r in room_ids], "id string").distinct()
    gone_rooms = gone.withColumnRenamed("id", "room_id")
    gone_slots = slots.join(gone_rooms, "room_id", "left_semi").select(F.col("id").alias("slot_id"))
    kept = {
        "rooms": rooms.join(gone, "id", "left_anti"),
        "schedules": schedules.join(gone_rooms, "room_id", "left_anti"),
        "slots": slots.join(gone_rooms, "room_id", "left_anti"),
        "bookings": bookings.join(gone_slots, "slot_id", "left_anti"),
    }
    before = {"rooms": rooms, "schedules": schedules, "slots": slots, "bookings": bookings}
    parts = []
    for name in ("rooms", "schedules", "slots", "bookings"):
        parts.append(_count(before[name], "rows_before").crossJoin(_count(kept[name], "rows_after"))
                     .select(F.lit(name).alias("table_name"), "rows_before",
                             (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"), "rows_after"))
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return Purge(summary=summary, **kept)


def purge_users(users: DataFrame, bookings: DataFrame, keep_ids: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Delete users outside a keep-list unless bookings still reference them.

    Returns (actions, new users table).
    """
    spark = users.sparkSession
    if keep_ids is None:
        keep = users.filter(F.col("role") == "admin").select("id")
    else:
        keep = spark.createDataFrame([(k,) for k in keep_ids], "id string")
    cand = users.join(keep.distinct(), "id", "left_anti")
    referenced = bookings.select(F.col("user_id").alias("id")).distinct().withColumn("_ref", F.lit(True))
    actions = cand.join(referenced, "id", "left").select(
        "id", F.when(F.col("_ref"), F.lit("refused")).otherwise(F.lit("deleted")).alias("action"))
    deleted = actions.filter(F.col("action") == "deleted").select("id")
    return actions, users.join(deleted, "id", "left_anti")


def write_schedule_writes(w: ScheduleWrites, schedules_path: str, slots_path: str) -> tuple[str, str]:
    """Write new schedules first, then their slots, each to a new path.

    Schedules go first so that a crash between the two leaves room-days the
    lazy backfill can still fill.
    """
    from slotwright.functions.times import utc_date
    from slotwright.sources.sinks import write_snapshot
    a = write_snapshot(w.schedules, schedules_path)
    b = write_snapshot(w.slots.withColumn("slot_date", utc_date("start_time")), slots_path, ["slot_date"])
    return a, b


# Check SQL (DuckDB) for the seeding and purge jobs with default parameters.

SEED_DEFAULT_USERS_SQL = """
WITH d(id, email, role) AS (VALUES ('00000000-0000-0000-0000-000000000001', 'admin@example.com', 'admin'),
                                   ('00000000-0000-0000-0000-000000000002', 'user@example.com', 'user'))
SELECT d.id, d.email, d.role,
       CASE WHEN EXISTS (SELECT 1 FROM users u WHERE u.id = d.id) THEN 'exists'
            WHEN EXISTS (SELECT 1 FROM users u WHERE u.email = d.email) THEN 'email_conflict'
            ELSE 'inserted' END AS action
FROM d
"""

PURGE_USERS_SQL = """
SELECT u.id, CASE WHEN EXISTS (SELECT 1 FROM bookings b WHERE b.user_id = u.id) THEN 'refused' ELSE 'deleted' END
         AS action
FROM users u WHERE u.id NOT IN (SELECT id FROM users WHERE role = 'admin')
"""

PURGE_ROOMS_SQL = """
WITH g AS (SELECT id FROM rooms WHERE capacity = 0),
gs AS (SELECT id FROM slots WHERE room_id IN (SELECT id FROM g)),
c AS (
  SELECT 'rooms' AS table_name, (SELECT count(*) FROM rooms) AS rows_before,
         (SELECT count(*) FROM rooms WHERE id IN (SELECT id FROM g)) AS rows_deleted
  UNION ALL SELECT 'schedules', (SELECT count(*) FROM schedules),
         (SELECT count(*) FROM schedules WHERE room_id IN (SELECT id FROM g))
  UNION ALL SELECT 'slots', (SELECT count(*) FROM slots), (SELECT count(*) FROM gs)
  UNION ALL SELECT 'bookings', (SELECT count(*) FROM bookings),
         (SELECT count(*) FROM bookings WHERE slot_id IN (SELECT id FROM gs)))
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM c
"""


def append_rows(table: DataFrame, rows: DataFrame, as_of, key_columns: list[str] | None = None,
                namespace: str = "row") -> DataFrame:
    """Append rows to a table, filling the store's defaults.

    Missing columns are added as null; a null `id` becomes a stable id from
    `key_columns` (the row's natural key) under `namespace`, a null
    `created_at` becomes `as_of`, and a null booking `status` becomes
    'active'.  The result is the table followed by the new rows.
    """
    cols = table.columns
    r = rows
    for c in cols:
        if c not in r.columns:
            r = r.withColumn(c, F.lit(None).cast(table.schema[c].dataType))
    if "id" in cols and key_columns:
        r = r.withColumn("id", F.coalesce(F.col("id"), stable_id(namespace, *[F.col(k) for k in key_columns])))
    if "created_at" in cols:
        r = r.withColumn("created_at", F.coalesce(F.col("created_at"), ts_lit(as_of)))
    if "status" in cols:
        r = r.withColumn("status", F.coalesce(F.col("status"), F.lit("active")))
    return table.unionByName(r.select(*cols))

"""The whole request log replayed against one store.

Every request is answered with the effects of all earlier ones in place.  Rows made on
the way get ids that no request can name, so the kinds of request meet only in a
few places, and each kind keeps its own bulk job:

- registrations, new rooms, new schedules and bookings are answered by the jobs for them;
- a list of slots may store a missing room-day first, by the schedule the room has at that moment;
- what a list holds is a count of things that come and go: rooms, bookings, a user's
  bookings whose slot is still ahead, the free slots of a room and day.

So every change to such a count becomes a row with its place in the order of requests,
and one running total over changes and requests together answers all lists.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.functions.times import utc_date
from slotwright.operators import accounts, ledger
from slotwright.operators.availability import backfill, checked_list_requests
from slotwright.operators.requests import calls, once, routed, validate_page_requests, with_roles
from slotwright.operators.slots import slot_id, usable_schedules
from slotwright.runtime import materialize, running_total

_FIRST, _LAST = -(1 << 62), 1 << 62  # before and after every request


@dataclass
class ServiceReplay:
    """One answer per request (request_id, endpoint, outcome, listed) and the store after the last one."""

    answers: DataFrame
    users: DataFrame
    rooms: DataFrame
    schedules: DataFrame
    slots: DataFrame
    bookings: DataFrame


def _key(*parts: Column | str) -> Column:
    return F.concat_ws("/", *parts)


def _change(df: DataFrame, key: Column, by: int, ts: Column | int = _FIRST, request: Column | int = _FIRST) -> DataFrame:
    """`by` more of what `key` counts, from a time (microseconds) and request on."""
    at, request = (c if isinstance(c, Column) else F.lit(c) for c in (ts, request))
    return df.select(key.alias("key"), at.cast("bigint").alias("at"), request.cast("bigint").alias("request_id"),
                     F.lit(0).alias("asks"), F.lit(by).alias("change"))


def _free_slot_changes(asked: DataFrame, slots: DataFrame, week: DataFrame, filled: DataFrame,
                       taken: DataFrame) -> list[DataFrame]:
    """How the free slots of the asked room-days (room_id, slot_date) change; new slots are never booked."""
    day = _key(F.lit("slots"), "room_id", F.col("slot_date").cast("string"))
    stored = slots.select("id", "room_id", utc_date("start_time").alias("slot_date")).join(
        asked, ["room_id", "slot_date"], "left_semi")
    booked = taken.join(stored.withColumnRenamed("id", "slot_id"), "slot_id")
    at = [F.coalesce(F.col(c), F.lit(_FIRST)) for c in ("at", "request_id")]
    return [_change(stored, day, 1),
            _change(booked.filter("taken > 0"), day, -1, *at), _change(booked.filter("taken < 0"), day, 1, *at),
            _change(week, day, 1, F.col("at"), F.col("request_id")),
            _change(filled, day, 1, F.unix_micros("first_ts"), F.col("first_request_id"))]


def replay_service(api: DataFrame, users: DataFrame, rooms: DataFrame, schedules: DataFrame, slots: DataFrame,
                   bookings: DataFrame) -> ServiceReplay:
    """Replay the request log, once per request_id and in order of (ts, request_id), from the given store."""
    api = materialize(once(api))
    joined = materialize(accounts.register_users(api, users))
    made = materialize(accounts.create_rooms(api, users))
    planned = accounts.create_schedules(api, users, rooms, schedules, slots)
    rp = ledger.replay(ledger.api_booking_requests(api), users, slots, bookings, creates_can_be_cancelled=False)
    rp.admitted = materialize(rp.admitted)

    # Slot lists: the schedule a room has at that moment, and the room-days they store.
    new_schedules = materialize(planned.schedules.join(
        api.select("request_id", accounts.schedule_id(F.col("request_id")).alias("id")), "id"))
    since = F.struct(F.col("created_at").alias("ts"), F.col("request_id"))
    known = usable_schedules(schedules).select("room_id", F.lit(None).cast(
        "struct<ts: timestamp, request_id: bigint>").alias("since")).unionByName(new_schedules.select("room_id", since.alias("since")))
    lists = materialize(checked_list_requests(api, users, rooms).join(
        known.withColumn("_planned", F.lit(True)), "room_id", "left").withColumn("open", F.coalesce(
            F.col("_planned") & (F.col("since").isNull() | (F.col("since") < F.struct("ts", "request_id"))), F.lit(False))))
    open_lists = lists.filter((F.col("outcome") == "OK") & F.col("open")).select("request_id", "ts", "room_id", "slot_date")
    week = materialize(planned.slots)
    filled = materialize(backfill(open_lists, schedules.unionByName(new_schedules.drop("request_id")), slots.unionByName(week)))

    # Bookings by user: each is ahead until its slot starts.
    starts = slots.select(F.col("id").alias("slot_id"), F.unix_micros("start_time").alias("starts"))
    mine = _key(F.lit("my"), "user_id")
    stored = bookings.select("slot_id", "user_id").join(starts, "slot_id")
    new = rp.admitted.select("slot_id", F.col("actor_id").alias("user_id"), F.unix_micros("pos.t").alias("at"),
                             "request_id").join(starts, "slot_id")
    new_rooms = made.filter("outcome = 'CREATED'")
    week_days = week.withColumn("slot_date", utc_date("start_time")).join(
        new_schedules.select("room_id", F.unix_micros("created_at").alias("at"), "request_id"), "room_id")
    changes = [
        _change(stored, mine, 1), _change(stored, mine, -1, F.col("starts"), F.lit(_LAST)),
        _change(new, mine, 1, F.col("at"), F.col("request_id")), _change(new, mine, -1, F.col("starts"), F.lit(_LAST)),
        _change(new, F.lit("bookings"), 1, F.col("at"), F.col("request_id")),
        _change(new_rooms, F.lit("rooms"), 1, F.unix_micros("ts"), F.col("request_id")),
        *_free_slot_changes(open_lists.select("room_id", "slot_date").distinct(), slots, week_days, filled,
                            ledger.occupancy_changes(rp, bookings))]

    # Who may list what.
    role = F.col("role")
    no_actor = F.when(role.isNull(), F.lit("UNAUTHORIZED"))
    pages = with_roles(validate_page_requests(api), users)
    asked = [
        with_roles(calls(api, "list_rooms"), users).select(
            "request_id", "ts", F.coalesce(no_actor, F.lit("OK")).alias("outcome"), F.lit("rooms").alias("key")),
        with_roles(calls(api, "my_bookings"), users).select(
            "request_id", "ts", no_actor.when(role != "user", "FORBIDDEN").otherwise("OK").alias("outcome"),
            _key(F.lit("my"), "actor_id").alias("key")),
        pages.select("request_id", "ts", no_actor.when(role != "admin", "FORBIDDEN").when(
            F.col("problem").isNotNull(), "INVALID_REQUEST").otherwise("OK").alias("outcome"), F.lit("bookings").alias("key")),
        lists.select("request_id", "ts", "outcome", F.when(F.col("open"), _key(
            F.lit("slots"), "room_id", F.col("slot_date").cast("string"))).otherwise("none").alias("key"))]
    asked = materialize(reduce(DataFrame.unionByName, asked))
    asks = asked.filter("outcome = 'OK'").select("key", F.unix_micros("ts").alias("at"), "request_id",
                                                 F.lit(1).alias("asks"), F.lit(0).alias("change"))
    relevant = reduce(DataFrame.unionByName, changes).join(asks.select("key").distinct(), "key", "left_semi")
    counted = running_total(relevant.unionByName(asks), "key", ["at", "request_id", "asks"], "change", "listed").filter(
        "asks = 1").select("request_id", "key", "listed")
    # What was there from the start and never goes is added here.
    totals = rooms.agg(F.count(F.lit(1)).alias("_rooms")).crossJoin(bookings.agg(F.count(F.lit(1)).alias("_bookings")))
    counted = counted.crossJoin(totals).select("request_id", (F.col("listed") + F.when(F.col("key") == "rooms", F.col(
        "_rooms")).when(F.col("key") == "bookings", F.col("_bookings")).otherwise(0)).alias("listed"))
    outcomes = reduce(DataFrame.unionByName, [d.select("request_id", "outcome") for d in (
        joined, made, planned.outcomes, rp.outcomes, asked)])
    answers = routed(api).select("request_id", "endpoint").join(outcomes, "request_id", "left").join(
        counted, "request_id", "left").select("request_id", "endpoint", F.coalesce("outcome", F.lit("NOT_FOUND")).alias(
            "outcome"), F.col("listed").cast("bigint").alias("listed"))
    backfilled = filled.select(slot_id().alias("id"), "room_id", "start_time", "end_time", F.col("first_ts").alias("created_at"))
    return ServiceReplay(
        answers=answers, users=users.unionByName(accounts.registered_users(joined)),
        rooms=rooms.unionByName(accounts.created_rooms(made)),
        schedules=schedules.unionByName(new_schedules.drop("request_id")),
        slots=slots.unionByName(week).unionByName(backfilled), bookings=ledger.merged_bookings(rp, bookings))

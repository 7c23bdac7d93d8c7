"""Which room takes a booking instead: alternatives for refused requests, and new rooms for closing ones.

Both look among the slots of one start time, of which there are no more than
rooms, so each start time is searched in one task with its free slots kept in
order: smallest sufficient room first, then smallest slot id.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.functions.ids import pack_id, unpack_id
from slotwright.functions.times import ts_lit
from slotwright.operators.availability import active_slot_ids
from slotwright.operators.ledger import Replay, occupancy_changes
from slotwright.runtime import materialize, running_total

SLOT, CHANGE, ASK = range(3)


def _capacities(rooms: DataFrame) -> DataFrame:
    return rooms.select(F.col("id").alias("room_id"), F.coalesce("capacity", F.lit(0)).cast("long").alias("capacity"))


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Follow the free slots of one start time through its changes and answer each question on the way."""
    rows = rows.sort_values(["moment", "kind"], kind="stable")
    slots, free, out = {}, [], []
    for kind, moment, slot, slot_id, room, capacity, taken in zip(
            rows.kind, rows.moment, rows.slot, rows.slot_id, rows.room_id, rows.capacity, rows.taken):
        if kind == SLOT:
            slots[slot] = (capacity, slot_id, room)
            insort(free, slots[slot])
        elif kind == CHANGE:
            if taken > 0:
                free.pop(bisect_left(free, slots[slot]))
            else:
                insort(free, slots[slot])
        else:
            capacity, _, room = slots[slot]
            enough = free[bisect_left(free, (capacity,)):]
            others = [s for _, s, r in enough if r != room]
            out.append((rows.start_time.iloc[0], moment, slot, len(others), others[0] if others else None))
    return pd.DataFrame(out, columns=["start_time", "moment", "slot", "alternatives", "best_slot_id"])


def find_alternatives(rp: Replay, slots: DataFrame, rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """For each create refused because its slot was taken: other rooms, big enough and free at that moment.

    Between two changes at a start time all requests for a slot have the same
    answer, so a rush on one slot asks one question per change, not one per request.
    Returns request_id, slot_id, alternatives and best_slot_id (null without any).
    """
    refused = rp.outcomes.filter("outcome = 'SLOT_ALREADY_BOOKED'").select(
        "request_id", pack_id("slot_id").alias("slot"), F.unix_micros("order_ts").alias("at"))
    refused = materialize(refused.join(slots.select(pack_id("id").alias("slot"), "start_time"), "slot"))
    near = materialize(
        slots.select(pack_id("id").alias("slot"), F.col("id").alias("slot_id"), "room_id", "start_time")
        .join(refused.select("start_time").distinct(), "start_time", "left_semi")
        .join(_capacities(rooms), "room_id", "left").withColumn("capacity", F.coalesce("capacity", F.lit(0).cast("long"))))
    changes = occupancy_changes(rp, bookings).withColumn("slot", pack_id("slot_id")).drop("slot_id").join(
        near.select("slot", "start_time"), "slot")
    moments = (changes.withColumn("change", F.lit(1)).unionByName(refused.withColumn("change", F.lit(0)), allowMissingColumns=True)
               .withColumn("at", F.coalesce("at", F.lit(-(1 << 62)))).withColumn("request_id", F.coalesce("request_id", F.lit(-1))))
    # The moment of a request is the number of changes before it.
    moments = materialize(running_total(moments, "start_time", ["at", "request_id", "slot"], "change", "moment").drop("at"))
    asks = moments.filter("change = 0").select("request_id", "start_time", "moment", "slot")
    # Room and capacity come with the slots alone; changes and questions name their slot.
    rows = (near.withColumn("kind", F.lit(SLOT)).withColumn("moment", F.lit(0).cast("long")).withColumn("taken", F.lit(0))
            .unionByName(moments.filter("change = 1").select("start_time", "slot", F.lit(CHANGE).alias("kind"), "moment", "taken"),
                         allowMissingColumns=True)
            .unionByName(asks.select("start_time", "slot", "moment").distinct().withColumn("kind", F.lit(ASK)),
                         allowMissingColumns=True))
    answers = rows.groupBy("start_time").applyInPandas(
        _search, "start_time timestamp, moment long, slot binary, alternatives long, best_slot_id string")
    return asks.join(answers, ["start_time", "moment", "slot"]).select(
        "request_id", unpack_id("slot").alias("slot_id"), "alternatives", "best_slot_id")


def _place(rows: pd.DataFrame) -> pd.DataFrame:
    """Give the bookings of one time, first come first served, the free slots of the same time."""
    free = sorted(zip(*(rows.loc[rows.booking_id.isna(), c] for c in ("capacity", "slot_id"))))
    out = []
    for b in rows[rows.booking_id.notna()].sort_values(["created_at", "booking_id"]).itertuples():
        at = bisect_left(free, (b.capacity,))
        out.append((b.booking_id, b.slot_id, free.pop(at)[1] if at < len(free) else None))
    return pd.DataFrame(out, columns=["id", "old_slot_id", "new_slot_id"])


def relocate_bookings(rooms: DataFrame, slots: DataFrame, bookings: DataFrame, as_of,
                      room_ids: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Move the upcoming active bookings of closing rooms; returns (moves, new bookings table).

    `room_ids` names the closing rooms, else all whose capacity is known and below 20
    close.  A booking goes to the smallest room that stays open, has at least the
    capacity and a free slot of the same start and end; without one it stays.
    """
    closes = F.coalesce(F.col("capacity") < 20, F.lit(False)) if room_ids is None else F.col("id").isin(room_ids)
    ahead = slots.filter(F.col("start_time") >= ts_lit(as_of)).select(
        F.col("id").alias("slot_id"), "room_id", "start_time", "end_time")
    leaving = ahead.join(_capacities(rooms.filter(closes)), "room_id")
    moving = leaving.join(bookings.filter("status = 'active'").select(
        F.col("id").alias("booking_id"), "slot_id", "created_at"), "slot_id")
    free = (ahead.join(_capacities(rooms.filter(~closes)), "room_id").join(active_slot_ids(bookings), "slot_id", "left_anti")
            .join(moving.select("start_time", "end_time").distinct(), ["start_time", "end_time"], "left_semi"))
    columns = ["start_time", "end_time", "slot_id", "capacity", "booking_id", "created_at"]
    moves = materialize(moving.select(*columns).unionByName(free, allowMissingColumns=True).select(*columns).groupBy(
        "start_time", "end_time").applyInPandas(_place, "id string, old_slot_id string, new_slot_id string"))
    moved = bookings.join(moves.filter("new_slot_id is not null").select("id", "new_slot_id"), "id", "left")
    return moves, moved.withColumn("slot_id", F.coalesce("new_slot_id", "slot_id")).select(*bookings.columns)

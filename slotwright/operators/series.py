"""Weekly series: the bookings of one week repeated in the weeks after it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwright.functions.times import plus_minutes, ts_lit, utc, utc_date
from slotwright.operators.availability import active_slot_ids
from slotwright.operators.slots import missing_slot_days, slot_id, slots_for_dates, usable_schedules
from slotwright.runtime import materialize

WEEK = dt.timedelta(days=7)


def _created_slots(days: DataFrame, schedules: DataFrame, as_of) -> DataFrame:
    """All slots that the schedules define on the given (room_id, slot_date)."""
    hours = usable_schedules(schedules).select("room_id", "days_of_week", "start_min", "end_min")
    return slots_for_dates(days.join(hours, "room_id")).select(
        slot_id().alias("id"), "room_id", "start_time", "end_time", ts_lit(as_of).alias("created_at")).distinct()


def repeat_weekly(bookings: DataFrame, slots: DataFrame, schedules: DataFrame, week_start, weeks: int,
                  as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Book the same room and time for the same user in each of the next `weeks` weeks.

    Returns (answers, slots, bookings): one answer per active booking of the week and
    repeat, and both tables afterwards.  Days that a schedule covers but that have no
    slots yet get theirs first.  Of several bookings that want one slot the earliest made
    wins, and no slot gets a second active booking, so a second run books nothing.
    Where a room has several slots of one start, a free one is taken.
    """
    first = utc(week_start)
    span = slots.filter((F.col("start_time") >= ts_lit(first)) & (F.col("start_time") < ts_lit(first + WEEK)))
    sources = bookings.filter("status = 'active'").select(F.col("id").alias("booking_id"), "slot_id", "user_id", "created_at").join(
        span.select(F.col("id").alias("slot_id"), "room_id", "start_time"), "slot_id").drop("slot_id")
    asked = materialize(sources.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks)))).withColumn(
        "start_time", plus_minutes("start_time", F.col("week") * 7 * 24 * 60)))

    days = asked.select("room_id", utc_date("start_time").alias("slot_date")).distinct()
    empty = missing_slot_days(schedules, slots, as_of).join(days, ["room_id", "slot_date"], "left_semi")
    added = materialize(_created_slots(empty.select("room_id", "slot_date"), schedules, as_of))
    slots_after = slots.unionByName(added.select(*slots.columns))

    later = slots_after.filter((F.col("start_time") >= ts_lit(first + WEEK))
                               & (F.col("start_time") < ts_lit(first + (weeks + 1) * WEEK)))
    taken = active_slot_ids(bookings).select("slot_id", F.lit(True).alias("taken"))
    wanted = (later.select(F.col("id").alias("slot_id"), "room_id", "start_time")
              .join(asked.select("room_id", "start_time").distinct(), ["room_id", "start_time"], "left_semi")
              .join(taken, "slot_id", "left")
              .groupBy("room_id", "start_time")
              .agg(F.min(F.struct(F.coalesce("taken", F.lit(False)).alias("taken"), "slot_id")).alias("slot")))
    turn = F.row_number().over(Window.partitionBy("room_id", "start_time").orderBy("created_at", "booking_id"))
    outcome = (F.when(F.col("slot").isNull(), "SLOT_NOT_FOUND").when(F.col("start_time") < ts_lit(as_of), "PAST_SLOT")
               .when(F.col("slot.taken") | (F.col("turn") > 1), "SLOT_ALREADY_BOOKED").otherwise("CREATED"))
    answers = materialize(asked.join(wanted, ["room_id", "start_time"], "left").withColumn("turn", turn).select(
        "booking_id", "week", "start_time", outcome.alias("outcome"), "slot.slot_id", "user_id", F.expr("uuid()").alias("id")))
    made = answers.filter("outcome = 'CREATED'").select(
        "id", "slot_id", "user_id", F.lit("active").alias("status"), F.lit(None).cast("string").alias("conference_link"),
        ts_lit(as_of).alias("created_at"))
    return (answers.select("booking_id", "week", "start_time", "outcome"), slots_after,
            bookings.unionByName(made.select(*bookings.columns)))

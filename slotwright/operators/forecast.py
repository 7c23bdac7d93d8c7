"""Forecast how likely each slot of the coming week is to be booked.

The model is a weekly profile times a room's popularity.  The profile is the
booked share per weekday and hour.  A room's popularity is its past bookings over
those that the profile expects of it.  Both are drawn towards the average
as if so many slots more had been seen there, so an hour or room with little past
gets a careful estimate.  Fitting takes two small aggregations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.functions.times import hour_of_day, iso_weekday, ts_lit, utc
from slotwright.operators.availability import with_booked_flag

HOUR_PRIOR = 5.0  # average slots added to each hour of the week
ROOM_PRIOR = 50.0  # expected bookings added to each room


def forecast_slot_bookings(slots: DataFrame, bookings: DataFrame, as_of) -> DataFrame:
    """(slot_id, probability) for each slot that starts in the seven days from `as_of`.

    Only slots that start earlier, and the bookings on them, are learned from.
    Without any, every slot gets one half.
    """
    slots = slots.select("id", "room_id", "start_time").withColumns(
        {"weekday": iso_weekday("start_time"), "hour": hour_of_day("start_time")})
    now, end = ts_lit(as_of), ts_lit(utc(as_of) + dt.timedelta(days=7))
    coming = slots.filter((F.col("start_time") >= now) & (F.col("start_time") < end))
    past = with_booked_flag(slots.filter(F.col("start_time") < now), bookings)
    cells = past.groupBy("room_id", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("booked").alias("booked"))
    average = cells.agg(F.coalesce(F.sum("booked") / F.sum("n"), F.lit(0.5)).alias("average"))
    hours = cells.groupBy("weekday", "hour").agg(F.sum("n").alias("_n"), F.sum("booked").alias("_booked")).crossJoin(
        average).select("weekday", "hour", ((F.col("_booked") + HOUR_PRIOR * F.col("average"))
                                            / (F.col("_n") + HOUR_PRIOR)).alias("share"))
    popular = cells.join(hours, ["weekday", "hour"]).groupBy("room_id").agg(
        ((F.sum("booked") + ROOM_PRIOR) / (F.sum(F.col("n") * F.col("share")) + ROOM_PRIOR)).alias("popularity"))
    return (coming.join(hours, ["weekday", "hour"], "left").join(popular, "room_id", "left").crossJoin(average)
            .select(F.col("id").alias("slot_id"), F.least(F.lit(1.0), F.coalesce("share", "average") * F.coalesce(
                "popularity", F.lit(1.0))).alias("probability")))

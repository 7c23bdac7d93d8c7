"""Runs of time: windows of adjoining free slots, and how many rooms are in use at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwright.functions.times import micros
from slotwright.operators.availability import active_slot_ids, available_slots
from slotwright.runtime import materialize

MICROS_PER_DAY = 86_400_000_000


def find_free_windows(slots: DataFrame, bookings: DataFrame, range_start, range_end, min_slots: int = 2) -> DataFrame:
    """Chains of at least `min_slots` free slots of a room, each starting exactly when the one before ends.

    Slots are linked by an equi-join and every slot then follows the links back
    to the first of its chain, twice as far each round, so neither a room with
    very many slots nor one with two overlapping grids needs a task of its own.
    Where several slots end or start at one moment, those with the lowest ids are linked.
    """
    free = materialize(available_slots(slots, bookings, range_start, range_end))
    lasting = free.filter("start_time < end_time")
    ending = lasting.groupBy("room_id", F.col("end_time").alias("_at")).agg(F.min("id").alias("_before"))
    starting = lasting.groupBy("room_id", F.col("start_time").alias("_at")).agg(F.min("id").alias("id"))
    links = ending.join(starting, ["room_id", "_at"]).select("id", "_before")
    chains = materialize(free.join(links, "id", "left").select("id", F.coalesce("_before", "id").alias("first")))
    while True:
        further = chains.select(F.col("id").alias("first"), F.col("first").alias("_further"))
        step = materialize(chains.join(further, "first").select("id", "first", "_further"))
        chains = step.select("id", F.col("_further").alias("first"))
        if step.filter("first <> _further").isEmpty():
            break
    return (free.join(chains, "id").groupBy("room_id", "first")
            .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                 F.sort_array(F.collect_list(F.struct("start_time", "id"))).alias("_slots"))
            .filter(F.size("_slots") >= min_slots)
            .select("room_id", "start_time", "end_time", F.col("_slots.id").alias("slot_ids")))


def peak_rooms_in_use(slots: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per UTC day: the most rooms in use at one moment, the first such moment, and for how many minutes in all.

    Overlapping slots of a room are merged first, so it counts once.  What is
    then ordered within a day is one row per moment at which the number of
    rooms changes, however many rooms there are.
    """
    used = slots.join(active_slot_ids(bookings).withColumnRenamed("slot_id", "id"), "id", "left_semi").select(
        "room_id", micros("start_time").alias("a"), micros("end_time").alias("b")).filter("a < b")
    day = F.explode(F.sequence(F.floor(F.col("a") / MICROS_PER_DAY), F.floor((F.col("b") - 1) / MICROS_PER_DAY)))
    parts = used.withColumn("day", day).select(
        "room_id", "day", F.greatest("a", F.col("day") * MICROS_PER_DAY).alias("a"),
        F.least("b", (F.col("day") + 1) * MICROS_PER_DAY).alias("b")).groupBy("room_id", "day", "a").agg(F.max("b").alias("b"))
    earlier = Window.partitionBy("room_id", "day").orderBy("a").rowsBetween(Window.unboundedPreceding, -1)
    # a slot adds only the time after all that started before it in its room
    added = parts.withColumn("a", F.greatest("a", F.max("b").over(earlier))).filter("a < b")
    change = F.explode(F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("n")), F.struct(F.col("b").alias("at"), F.lit(-1).alias("n"))))
    moments = added.select("day", change.alias("c")).groupBy("day", "c.at").agg(F.sum("c.n").alias("n"))
    in_order = Window.partitionBy("day").orderBy("at")
    levels = moments.select("day", "at", F.sum("n").over(in_order).alias("rooms"), (F.lead("at").over(in_order) - F.col("at")).alias("time"))
    by_level = levels.groupBy("day", "rooms").agg(F.min("at").alias("at"), F.sum("time").alias("time"))
    peak = by_level.groupBy("day").agg(F.max(F.struct("rooms", "at", "time")).alias("p"))
    return peak.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("slot_date"),
                       F.col("p.rooms").alias("peak_rooms"), F.timestamp_micros("p.at").alias("peak_start"),
                       F.floor(F.col("p.time") / 60_000_000).alias("peak_minutes"))


FIND_FREE_WINDOWS_SQL = """
WITH free AS (
  SELECT * FROM slots WHERE start_time >= TIMESTAMPTZ '2025-03-24 00:00:00+00' AND start_time < TIMESTAMPTZ '2025-03-31 00:00:00+00'
    AND id NOT IN (SELECT slot_id FROM bookings WHERE status = 'active' AND slot_id IS NOT NULL)),
breaks AS (
  SELECT *, CASE WHEN lag(end_time) OVER (PARTITION BY room_id ORDER BY start_time) = start_time THEN 0 ELSE 1 END AS is_first FROM free),
chains AS (SELECT *, sum(is_first) OVER (PARTITION BY room_id ORDER BY start_time) AS chain FROM breaks)
SELECT room_id, min(start_time), max(end_time), list(id ORDER BY start_time) FROM chains GROUP BY room_id, chain HAVING count(*) >= 2
"""

PEAK_ROOMS_IN_USE_SQL = """
WITH used AS (
  SELECT DISTINCT room_id, start_time AS a, end_time AS b FROM slots
  WHERE start_time < end_time AND id IN (SELECT slot_id FROM bookings WHERE status = 'active')),
moments AS (
  SELECT a AS moment FROM used UNION SELECT b FROM used
  UNION SELECT date_trunc('day', a) FROM used UNION SELECT date_trunc('day', b) FROM used),
spans AS (SELECT moment, lead(moment) OVER (ORDER BY moment) AS until FROM moments),
counts AS (
  SELECT moment::DATE AS day, moment, until, count(DISTINCT room_id) AS rooms FROM spans JOIN used ON a <= moment AND moment < b GROUP BY ALL)
SELECT day, rooms, min(moment), CAST(floor(sum(epoch(until) - epoch(moment)) / 60) AS BIGINT) FROM counts c
WHERE rooms = (SELECT max(rooms) FROM counts o WHERE o.day = c.day) GROUP BY day, rooms
"""

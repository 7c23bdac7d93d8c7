"""Bulk lookups: resolve what each booking-log request names.

Six point lookups of the service (actor, slot, room, schedule, booking) done
as left joins over the whole log, so a miss leaves nulls and never drops a
request.  Ids in the log match ignoring letter case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_request_targets(booking_requests: DataFrame, users: DataFrame, slots: DataFrame,
                           schedules: DataFrame, bookings: DataFrame) -> DataFrame:
    r = booking_requests.dropDuplicates(["request_id"]).select("request_id", "op", "actor_id", "slot_id",
                                                               "booking_id")
    r = r.join(users.select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role")), "actor_id", "left")
    b = bookings.select(F.lower("id").alias("_bkey"), F.col("user_id").alias("booking_owner"),
                        F.col("status").alias("booking_status"), F.col("slot_id").alias("_bslot"))
    r = r.withColumn("_bkey", F.when(F.col("op") == "cancel", F.lower("booking_id"))).join(b, "_bkey", "left")
    skey = F.when(F.col("op") == "create", F.lower("slot_id")).when(F.col("op") == "cancel", F.lower("_bslot"))
    s = slots.select(F.lower("id").alias("_skey"), F.col("id").alias("_sid"), "room_id",
                     F.col("start_time").alias("slot_start"))
    r = r.withColumn("_skey", skey).join(s, "_skey", "left")
    has = schedules.select("room_id").distinct().withColumn("_has", F.lit(True))
    r = r.join(has, "room_id", "left")
    return r.select("request_id", "op", "actor_role", F.col("_sid").alias("slot_id"), "room_id", "slot_start",
                    F.when(F.col("_sid").isNotNull(), F.coalesce("_has", F.lit(False))).alias("has_schedule"),
                    "booking_owner", "booking_status")


# Check SQL (DuckDB) for the lookup job.

LOOKUP_REQUEST_TARGETS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM booking_requests),
b AS (SELECT lower(id) AS bkey, user_id, status, slot_id FROM bookings),
x AS (
  SELECT r.request_id, r.op, u.role AS actor_role,
         CASE WHEN r.op = 'create' THEN lower(r.slot_id) WHEN r.op = 'cancel' THEN lower(b.slot_id) END AS skey,
         b.user_id AS booking_owner, b.status AS booking_status
  FROM r LEFT JOIN users u ON u.id = r.actor_id
         LEFT JOIN b ON r.op = 'cancel' AND b.bkey = lower(r.booking_id))
SELECT x.request_id, x.op, x.actor_role, s.id AS slot_id, s.room_id, s.start_time AS slot_start,
       CASE WHEN s.id IS NOT NULL THEN EXISTS (SELECT 1 FROM schedules sc WHERE sc.room_id = s.room_id) END
         AS has_schedule,
       x.booking_owner, x.booking_status
FROM x LEFT JOIN slots s ON lower(s.id) = x.skey
"""

"""JSON documents shaped like the service's responses.

Fields are camelCase, null optional fields are left out (Spark's JSON writer
drops null struct fields) while empty strings and zeros are kept, empty
lists are `[]`, and times are RFC 3339 UTC text with a fraction only when it
is nonzero.  Documents are built per group (room-day, page, user) with
`collect_list` then `sort_array`, so each group is bounded by its response
size, not by the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.functions.times import rfc3339, ts_lit, utc_date
from slotwright.operators.listings import booking_order, clamp_page
from slotwright.runtime import global_positions
from slotwright.sources.sinks import write_documents


def booking_json(prefix: str = "") -> F.Column:
    """The public booking object; conferenceLink is absent when null."""
    def c(n: str) -> F.Column:
        return F.col(prefix + n)

    return F.struct(c("id").alias("id"), c("slot_id").alias("slotId"), c("user_id").alias("userId"),
                    c("status").alias("status"), c("conference_link").alias("conferenceLink"),
                    rfc3339(c("created_at")).alias("createdAt"))


def export_slot_lists(slots: DataFrame, bookings: DataFrame, range_start, range_end) -> DataFrame:
    """One {"slots": [...]} document per room and UTC day with slots in range."""
    s = slots.filter((F.col("start_time") >= ts_lit(range_start)) & (F.col("start_time") < ts_lit(range_end)))
    active = bookings.filter(F.col("status") == "active").select("slot_id").distinct().withColumn(
        "_booked", F.lit(True))
    s = s.join(active, s["id"] == active["slot_id"], "left").drop("slot_id")
    item = F.struct(F.col("start_time").alias("_k"), F.col("id").alias("_id"),
                    F.struct(F.col("id").alias("id"), F.col("room_id").alias("roomId"),
                             rfc3339("start_time").alias("start"), rfc3339("end_time").alias("end")).alias("v"))
    g = s.groupBy("room_id", utc_date("start_time").alias("slot_date")).agg(
        F.sort_array(F.collect_list(F.when(F.col("_booked").isNull(), item))).alias("_items"))
    doc = F.to_json(F.struct(F.transform("_items", lambda e: e["v"]).alias("slots")))
    return g.select("room_id", "slot_date", doc.alias("document"))


def write_slot_lists(documents: DataFrame, path: str) -> str:
    """JSON lines, one document per line, partitioned by slot_date."""
    return write_documents(documents, path, "document", ["slot_date"])


def export_booking_pages(bookings: DataFrame, page_size: int = 100) -> DataFrame:
    """Every page of the all-bookings listing as one document each."""
    spark = bookings.sparkSession
    _, size = clamp_page(1, page_size)
    cols = ["id", "slot_id", "user_id", "status", "conference_link", "created_at"]
    pos = global_positions(bookings.select(*cols), booking_order(), "position")
    total = bookings.agg(F.count(F.lit(1)).alias("total"))
    paged = pos.withColumn("page", (F.floor((F.col("position") - 1) / F.lit(size)) + 1).cast("int"))
    g = paged.groupBy("page").agg(
        F.sort_array(F.collect_list(F.struct(F.col("position").alias("_k"), booking_json().alias("v")))).alias("_b"))
    empty = spark.range(1).select(F.lit(1).alias("page"),
                                  F.array().cast(g.schema["_b"].dataType).alias("_b"))
    pages = g.unionByName(empty.crossJoin(total).filter(F.col("total") == 0).drop("total"))
    doc = F.to_json(F.struct(
        F.transform("_b", lambda e: e["v"]).alias("bookings"),
        F.struct(F.col("page").alias("page"), F.lit(size).alias("pageSize"), F.col("total").alias("total"))
         .alias("pagination")))
    return pages.crossJoin(total).select("page", doc.alias("document"))


def export_my_bookings(users: DataFrame, bookings: DataFrame, slots: DataFrame, as_of) -> DataFrame:
    """Each employee's upcoming bookings at `as_of` as a {"bookings": [...]} document."""
    s = slots.select(F.col("id").alias("slot_id"), "start_time").filter(F.col("start_time") >= ts_lit(as_of))
    b = bookings.join(s, "slot_id")
    g = b.groupBy("user_id").agg(F.sort_array(F.collect_list(
        F.struct(F.col("start_time").alias("_k"), F.col("id").alias("_id"), booking_json().alias("v")))).alias("_b"))
    emp = users.filter(F.col("role") == "user").select(F.col("id").alias("user_id"))
    out = emp.join(g, "user_id", "left")
    items = F.coalesce(F.transform("_b", lambda e: e["v"]), F.array())
    return out.select("user_id", F.to_json(F.struct(items.alias("bookings"))).alias("document"))


def export_room_list(rooms: DataFrame) -> DataFrame:
    """The whole room list, oldest first, as a single {"rooms": [...]} document."""
    item = F.struct(F.col("created_at").alias("_k"), F.col("id").alias("_id"),
                    F.struct(F.col("id").alias("id"), F.col("name").alias("name"),
                             F.col("description").alias("description"), F.col("capacity").alias("capacity"),
                             rfc3339("created_at").alias("createdAt")).alias("v"))
    g = rooms.agg(F.sort_array(F.collect_list(item)).alias("_r"))
    return g.select(F.to_json(F.struct(
        F.coalesce(F.transform("_r", lambda e: e["v"]), F.array()).alias("rooms"))).alias("document"))


def export_users(users: DataFrame) -> DataFrame:
    doc = F.to_json(F.struct(F.col("id").alias("id"), F.col("email").alias("email"), F.col("role").alias("role"),
                             rfc3339("created_at").alias("createdAt")))
    return users.select("id", doc.alias("document"))


def export_schedules(schedules: DataFrame) -> DataFrame:
    doc = F.to_json(F.struct(F.col("id").alias("id"), F.col("room_id").alias("roomId"),
                             F.col("days_of_week").alias("daysOfWeek"), F.col("start_time").alias("startTime"),
                             F.col("end_time").alias("endTime")))
    return schedules.select("id", doc.alias("document"))

"""Upkeep of the store: merging the accounts of one person, archiving past slots, copies without personal data."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.functions.times import ts_lit
from slotwright.runtime import materialize


def person_key(email: Column) -> Column:
    """An email address without outer spaces, letter case, or a `+tag` before the last '@'."""
    plain = F.lower(F.trim(email))
    domain = F.substring_index(plain, "@", -1)
    before = F.left(plain, F.length(plain) - F.length(domain) - 1)
    return F.when(plain.contains("@"), F.concat(F.substring_index(before, "+", 1), F.lit("@"), domain)).otherwise(plain)


def merge_duplicate_users(users: DataFrame, bookings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge accounts of one role whose emails mean the same person into the oldest one.

    Returns (merged accounts with kept_id and moved_bookings, new users, new bookings).
    The oldest account of a person is a partial `min`, and bookings are counted
    per user before they are joined, so a person with a third of all bookings is one row.
    """
    keyed = users.select("id", "role", "created_at", person_key(F.col("email")).alias("person"))
    kept = keyed.groupBy("role", "person").agg(F.min(F.struct("created_at", "id")).alias("_k"))
    gone = materialize(keyed.join(kept, ["role", "person"]).filter(F.col("id") != F.col("_k.id")).select(
        "id", F.col("_k.id").alias("kept_id")))
    counts = bookings.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    merged = gone.join(counts, "id", "left").select("id", "kept_id", F.coalesce("_n", F.lit(0)).alias("moved_bookings"))
    moved = bookings.join(gone.withColumnRenamed("id", "user_id"), "user_id", "left").withColumn(
        "user_id", F.coalesce("kept_id", "user_id")).select(*bookings.columns)
    return merged, users.join(gone, "id", "left_anti").select(*users.columns), moved


@dataclass
class Archive:
    """`report` has a row per archived slot; the archived tables have a `month` (UTC, `yyyy-MM`) to partition by."""

    report: DataFrame
    archived_slots: DataFrame
    archived_bookings: DataFrame
    slots: DataFrame
    bookings: DataFrame


def archive_past_slots(slots: DataFrame, bookings: DataFrame, rooms: DataFrame, cutoff) -> Archive:
    """Split the store at `cutoff`: slots that ended by then leave with all their bookings.

    The archive can be read alone, as its slots carry their room's name.  Bookings
    of a slot that is not in the store stay live.
    """
    past = F.coalesce(F.col("end_time") <= ts_lit(cutoff), F.lit(False))
    month = F.date_format(F.to_utc_timestamp("start_time", F.current_timezone()), "yyyy-MM")
    gone = slots.filter(past).join(rooms.select(F.col("id").alias("room_id"), F.col("name").alias("room_name")),
                                   "room_id", "left").withColumn("month", month)
    gone_ids = gone.select(F.col("id").alias("slot_id"), "month")
    gone_bookings = bookings.join(gone_ids, "slot_id").select(*bookings.columns, "month")
    lists = gone_bookings.groupBy("slot_id").agg(
        F.sort_array(F.collect_list("id")).alias("_ids"),
        F.min(F.when(F.col("status") == "active", F.col("user_id"))).alias("active_user_id"))
    report = gone.withColumnRenamed("id", "slot_id").join(lists, "slot_id", "left").select(
        "slot_id", "room_id", "start_time", "room_name",
        F.coalesce("_ids", F.array().cast("array<string>")).alias("bookings"), "active_user_id")
    return Archive(report=report, archived_slots=gone.select(*slots.columns, "room_name", "month"),
                   archived_bookings=gone_bookings, slots=slots.filter(~past),
                   bookings=bookings.join(gone_ids, "slot_id", "left_anti").select(*bookings.columns))


def keyed_digest(value: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a string as 64 hexadecimal digits; null for null."""
    block = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def anonymize_store(users: DataFrame, bookings: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Users and bookings without personal data, in which a person's bookings still belong together.

    New ids and emails are keyed digests of the old ids: equal for equal ones,
    and beyond anyone who lacks the key, which is no column of either table.  A
    booking without a user keeps none.
    """
    def new_id(name: str) -> Column:
        d = keyed_digest(F.concat(F.lit("id:"), name), key.encode())
        return F.concat_ws("-", *(F.substring(d, a, n) for a, n in [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]))

    email = F.concat(F.lit("user-"), F.left(keyed_digest(F.concat(F.lit("email:"), "id"), key.encode()), F.lit(32)), F.lit("@example.com"))
    new_users = users.withColumns({"id": new_id("id"), "email": email, "password_hash": F.lit(None).cast("string")})
    new_bookings = bookings.withColumns({"user_id": F.when(F.col("user_id").isNotNull(), new_id("user_id")),
                                         "conference_link": F.lit(None).cast("string")})
    return new_users, new_bookings

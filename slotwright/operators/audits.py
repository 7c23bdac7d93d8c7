"""Integrity audits: the constraints a relational store enforces, checked on files.

Parquet enforces no key, uniqueness, reference or length rule, so these jobs
report every breach as a row.  Duplicates are `groupBy(key).count() > 1`,
references are anti joins, and nulls and lengths are one aggregation per
table; everything combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.functions.times import MICROS_PER_MINUTE, rfc3339
from slotwright.sources.schemas import NULLABLE

FINDING_SCHEMA = "table_name string, rule string, column_name string, row_key string, n bigint"

# Length limits of the stored string columns.
MAX_LENGTH = {
    "users": {"email": 255, "password_hash": 255, "role": 50},
    "rooms": {"name": 255},
    "schedules": {"start_time": 5, "end_time": 5},
    "bookings": {"status": 50},
}


def _finding(df: DataFrame, table: str, rule: str, column, key, n) -> DataFrame:
    col = column if isinstance(column, F.Column) else F.lit(column)
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     col.cast("string").alias("column_name"), key.cast("string").alias("row_key"),
                     n.cast("bigint").alias("n"))


def _repeated(df: DataFrame, cols: list[str], table: str, rule: str, column: str, key) -> DataFrame:
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return _finding(g, table, rule, column, key, F.col("_n"))


def audit_constraints(users: DataFrame, rooms: DataFrame, schedules: DataFrame, slots: DataFrame,
                      bookings: DataFrame) -> DataFrame:
    tables = {"users": users, "rooms": rooms, "schedules": schedules, "slots": slots, "bookings": bookings}
    parts = []
    for name, df in tables.items():
        parts.append(_repeated(df, ["id"], name, "duplicate_key", "id", F.col("id")))
    parts.append(_repeated(users, ["email"], "users", "unique", "email", F.col("email")))
    parts.append(_repeated(schedules, ["room_id"], "schedules", "unique", "room_id", F.col("room_id")))
    slot_key = F.concat_ws("|", F.col("room_id"), rfc3339("start_time"))
    parts.append(_repeated(slots, ["room_id", "start_time"], "slots", "unique", "room_id,start_time", slot_key))
    active = bookings.filter(F.col("status") == "active")
    parts.append(_repeated(active, ["slot_id"], "bookings", "double_active", "slot_id", F.col("slot_id")))

    room_ids = rooms.select(F.col("id").alias("_ref")).distinct()
    slot_ids = slots.select(F.col("id").alias("_ref")).distinct()
    user_ids = users.select(F.col("id").alias("_ref")).distinct()
    for table, df, col, ref in [("schedules", schedules, "room_id", room_ids), ("slots", slots, "room_id", room_ids),
                                ("bookings", bookings, "slot_id", slot_ids), ("bookings", bookings, "user_id", user_ids)]:
        orphans = df.join(ref, df[col] == ref["_ref"], "left_anti")
        parts.append(_finding(orphans, table, "orphan", col, F.col("id"), F.lit(1)))

    for name, df in tables.items():
        required = [f.name for f in df.schema.fields if f.name not in NULLABLE[name]]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("c"), F.col(c).alias("n")) for c in required])).alias("x"))
        parts.append(_finding(stacked.filter(F.col("x.n") > 0), name, "null", F.col("x.c"), F.lit(None),
                              F.col("x.n")))
        if name in MAX_LENGTH:
            for col, limit in MAX_LENGTH[name].items():
                long = df.filter(F.char_length(col) > limit)
                parts.append(_finding(long, name, "too_long", col, F.col("id"), F.lit(1)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_user_overlaps(bookings: DataFrame, slots: DataFrame, bucket_minutes: int = 30) -> DataFrame:
    """Pairs of one user's active bookings whose slot intervals overlap.

    An interval join, not a self join per user: each interval is listed
    under every time bucket it touches and pairs are formed only inside a
    (user, bucket), so the work is bounded by the overlaps themselves.  A
    pair met in several buckets is kept in the bucket of its overlap start.
    """
    w = bucket_minutes * MICROS_PER_MINUTE
    s = slots.select(F.col("id").alias("slot_id"), "start_time", "end_time")
    a = bookings.filter(F.col("status") == "active").select("id", "user_id", "slot_id").join(s, "slot_id")
    a = a.filter(F.col("end_time") > F.col("start_time"))
    first = F.floor(F.unix_micros("start_time") / F.lit(w))
    last = F.floor((F.unix_micros("end_time") - F.lit(1)) / F.lit(w))
    a = a.withColumn("_b", F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"))))
    x = a.select("user_id", "_b", F.col("id").alias("booking_a"), F.col("start_time").alias("sa"),
                 F.col("end_time").alias("ea"))
    y = a.select("user_id", "_b", F.col("id").alias("booking_b"), F.col("start_time").alias("sb"),
                 F.col("end_time").alias("eb"))
    p = x.join(y, ["user_id", "_b"]).filter(
        (F.col("booking_a") < F.col("booking_b")) & (F.col("sa") < F.col("eb")) & (F.col("sb") < F.col("ea")))
    ostart = F.greatest("sa", "sb")
    p = p.filter(F.col("_b") == F.floor(F.unix_micros(ostart) / F.lit(w)))
    return p.select("user_id", "booking_a", "booking_b", ostart.alias("overlap_start"),
                    F.least("ea", "eb").alias("overlap_end"))


# Check SQL (DuckDB) for the overlap audit.

AUDIT_USER_OVERLAPS_SQL = """
WITH a AS (SELECT b.id, b.user_id, s.start_time, s.end_time
           FROM bookings b JOIN slots s ON s.id = b.slot_id WHERE b.status = 'active')
SELECT x.user_id, x.id AS booking_a, y.id AS booking_b, greatest(x.start_time, y.start_time) AS overlap_start,
       least(x.end_time, y.end_time) AS overlap_end
FROM a x JOIN a y ON x.user_id = y.user_id AND x.id < y.id AND x.start_time < y.end_time
                 AND y.start_time < x.end_time
"""

"""Fixed schemas of the store tables and the request logs.

Every reader in the package applies one of these explicitly, so nothing is
inferred from the files and a drifted file is caught instead of silently
widening a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()

USERS = T.StructType([
    T.StructField("id", _S),
    T.StructField("email", _S),
    T.StructField("role", _S),
    T.StructField("password_hash", _S),
    T.StructField("created_at", _TS),
])

ROOMS = T.StructType([
    T.StructField("id", _S),
    T.StructField("name", _S),
    T.StructField("description", _S),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("created_at", _TS),
])

SCHEDULES = T.StructType([
    T.StructField("id", _S),
    T.StructField("room_id", _S),
    T.StructField("days_of_week", T.ArrayType(T.IntegerType())),
    T.StructField("start_time", _S),
    T.StructField("end_time", _S),
    T.StructField("created_at", _TS),
])

SLOTS = T.StructType([
    T.StructField("id", _S),
    T.StructField("room_id", _S),
    T.StructField("start_time", _TS),
    T.StructField("end_time", _TS),
    T.StructField("created_at", _TS),
])

BOOKINGS = T.StructType([
    T.StructField("id", _S),
    T.StructField("slot_id", _S),
    T.StructField("user_id", _S),
    T.StructField("status", _S),
    T.StructField("conference_link", _S),
    T.StructField("created_at", _TS),
])

BOOKING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", _TS),
    T.StructField("logged_at", _TS),
    T.StructField("actor_id", _S),
    T.StructField("op", _S),
    T.StructField("slot_id", _S),
    T.StructField("booking_id", _S),
    T.StructField("create_conference_link", T.BooleanType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", _TS),
    T.StructField("actor_id", _S),
    T.StructField("method", _S),
    T.StructField("path", _S),
    T.StructField("query", _S),
    T.StructField("body", _S),
])

ROOM_TEMPLATES = T.StructType([
    T.StructField("template_no", T.IntegerType()),
    T.StructField("room_name", _S),
    T.StructField("room_desc", _S),
    T.StructField("capacity", T.IntegerType()),
])

NAME_LISTS = T.StructType([
    T.StructField("list", _S),
    T.StructField("position", T.IntegerType()),
    T.StructField("value", _S),
])

TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "rooms": ROOMS,
    "schedules": SCHEDULES,
    "slots": SLOTS,
    "bookings": BOOKINGS,
    "booking_requests": BOOKING_REQUESTS,
    "api_requests": API_REQUESTS,
    "room_templates": ROOM_TEMPLATES,
    "name_lists": NAME_LISTS,
}

# Columns that may hold nulls in the five store tables; every other store
# column is required.
NULLABLE = {
    "users": {"password_hash"},
    "rooms": {"description", "capacity"},
    "schedules": set(),
    "slots": set(),
    "bookings": {"conference_link"},
}

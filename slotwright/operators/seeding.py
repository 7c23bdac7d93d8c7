"""Rebuilding a whole load-test store from the fixed name and template lists.

The store is composed from the other jobs: a user directory, a room catalog,
the default schedule for every room, slots over a day range, stratified
bookings by hash-assigned users, and the summary row.  Every table is
written to a new folder under `out_dir`; "clearing" the store means starting
from an empty one, never deleting anything.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.functions.times import as_date, ts_lit, utc
from slotwright.operators.accounts import DEFAULT_USERS
from slotwright.operators.sampling import (
    derive_user_directory,
    expand_room_catalog,
    load_test_bookings_table,
    seed_load_test_bookings,
)
from slotwright.operators.slots import assign_default_schedules, materialize_slots
from slotwright.operators.stats import dataset_summary
from slotwright.sources.schemas import BOOKINGS, SCHEDULES, SLOTS
from slotwright.sources.sinks import write_snapshot


@dataclass
class LoadTestStore:
    users: DataFrame
    rooms: DataFrame
    schedules: DataFrame
    slots: DataFrame
    bookings: DataFrame
    summary: DataFrame


def build_load_test_store(name_lists: DataFrame, room_templates: DataFrame, as_of, users: int = 10_000,
                          buildings: int = 5, floors: int = 1, days_before: int = 115,
                          days_after: int = 90) -> LoadTestStore:
    """Compose a fresh store; nothing is read from an existing one."""
    spark = name_lists.sparkSession
    now = ts_lit(as_of)
    directory = derive_user_directory(name_lists, users)
    defaults = spark.createDataFrame(DEFAULT_USERS, "id string, email string, role string")
    user_rows = directory.select("id", "email", "role").unionByName(defaults).select(
        "id", "email", "role", F.lit(None).cast("string").alias("password_hash"), now.alias("created_at"))
    rooms = expand_room_catalog(room_templates, buildings, floors).select(
        "id", "name", "description", "capacity", now.alias("created_at"))
    empty_schedules = spark.createDataFrame([], SCHEDULES)
    schedules = assign_default_schedules(rooms, empty_schedules, as_of).drop("is_new")
    day = as_date(utc(as_of).date())
    first, last = day - dt.timedelta(days=days_before), day + dt.timedelta(days=days_after)
    slots = materialize_slots(schedules, spark.createDataFrame([], SLOTS), first, last, as_of).drop("is_new")
    bookings = load_test_bookings_table(seed_load_test_bookings(slots, user_rows, as_of))
    bookings = bookings.select(*[f.name for f in BOOKINGS.fields])
    summary = dataset_summary(user_rows, rooms, schedules, slots, bookings, as_of)
    return LoadTestStore(user_rows, rooms, schedules, slots, bookings, summary)


def write_store(store: LoadTestStore, out_dir: str) -> dict[str, str]:
    """Write each table as `<out_dir>/<name>.parquet` (slots by slot date)."""
    from slotwright.functions.times import utc_date
    paths = {}
    for name in ("users", "rooms", "schedules", "bookings", "summary"):
        paths[name] = write_snapshot(getattr(store, name), f"{out_dir}/{name}.parquet")
    paths["slots"] = write_snapshot(store.slots.withColumn("slot_date", utc_date("start_time")),
                                    f"{out_dir}/slots.parquet", ["slot_date"])
    return paths

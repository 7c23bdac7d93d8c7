"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from pathlib import Path


def data_dir(sf: str) -> str:
    """The folder of test tables of one size."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / sf)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(sf_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["users", "rooms", "schedules", "slots", "bookings", "booking_requests", "api_requests",
              "room_templates", "name_lists"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con

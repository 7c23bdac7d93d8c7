"""Public error code, HTTP status and message of every job outcome.

Outcome tables from the write and ledger jobs carry the service's outcome
names; `label_outcomes` adds what the service would have answered.  The
lookup table is fixed (one row per outcome name), so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The service's answers: (outcome, public code, HTTP status, message).  A
# null code means success; the messages are the service's error texts.
OUTCOMES = [
    ("OK", None, 200, None),
    ("CREATED", None, 201, None),
    ("CANCELLED", None, 200, None),
    ("ALREADY_CANCELLED", None, 200, None),
    ("ROOM_NOT_FOUND", "ROOM_NOT_FOUND", 404, "room not found"),
    ("SLOT_NOT_FOUND", "SLOT_NOT_FOUND", 404, "slot not found"),
    ("BOOKING_NOT_FOUND", "BOOKING_NOT_FOUND", 404, "booking not found"),
    ("SLOT_ALREADY_BOOKED", "SLOT_ALREADY_BOOKED", 409, "slot already booked"),
    ("SCHEDULE_EXISTS", "SCHEDULE_EXISTS", 409, "schedule already exists"),
    ("FORBIDDEN", "FORBIDDEN", 403, "forbidden"),
    ("UNAUTHORIZED", "UNAUTHORIZED", 401, "unauthorized"),
    ("PAST_SLOT", "INVALID_REQUEST", 400, "slot is in the past"),
    ("INVALID_REQUEST", "INVALID_REQUEST", 400, "invalid request"),
    ("EMAIL_TAKEN", "EMAIL_TAKEN", 400, "email already taken"),
]

# What any other outcome (for example a user that vanished) is answered with.
INTERNAL_ERROR = ("INTERNAL_ERROR", 500, "internal server error")


def label_outcomes(df: DataFrame, outcome: str = "outcome") -> DataFrame:
    """Add `code`, `http_status` and `message` for the `outcome` column."""
    table = df.sparkSession.createDataFrame(
        OUTCOMES, "_outcome string, _code string, _status int, _message string").withColumn("_known", F.lit(True))
    out = df.join(F.broadcast(table), df[outcome] == table["_outcome"], "left")
    known = F.col("_known").isNotNull()
    return out.select(
        *df.columns,
        F.when(known, F.col("_code")).otherwise(F.lit(INTERNAL_ERROR[0])).alias("code"),
        F.when(known, F.col("_status")).otherwise(F.lit(INTERNAL_ERROR[1])).alias("http_status"),
        F.when(known, F.col("_message")).otherwise(F.lit(INTERNAL_ERROR[2])).alias("message"))

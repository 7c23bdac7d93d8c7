"""Time expressions that do not depend on the session time zone.

Dates and times of day are computed from epoch microseconds and epoch days,
so a job gives UTC answers even when its session is set to another zone.
The reservation data is UTC throughout: slots start at the schedule's
opening minute of the UTC day and a day is the UTC calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwright.functions.ids import col_

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
SLOT_MINUTES = 30

# A time of day: optional sign and digits, one colon, optional sign and digits.
TIME_PATTERN = r"^[+-]?[0-9]+:[+-]?[0-9]+\z"


def utc(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse an ISO timestamp or date (naive means UTC) into an aware datetime."""
    if isinstance(value, dt.datetime):
        d = value
    elif isinstance(value, dt.date):
        d = dt.datetime(value.year, value.month, value.day)
    else:
        d = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if d.tzinfo is None:
        d = d.replace(tzinfo=dt.timezone.utc)
    return d.astimezone(dt.timezone.utc)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ts_lit(value: str | dt.datetime) -> Column:
    return F.lit(utc(value)).cast("timestamp")


def micros(c: Column | str) -> Column:
    return F.unix_micros(col_(c))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(c: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    m = micros(c)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def hour_of_day(c: Column | str) -> Column:
    return F.pmod(F.floor(micros(c) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def minute_of_day(c: Column | str) -> Column:
    return F.pmod(F.floor(micros(c) / F.lit(MICROS_PER_MINUTE)), F.lit(1440)).cast("int")


def iso_weekday_of_date(d: Column | str) -> Column:
    """ISO weekday of a date, Monday 1 .. Sunday 7 (1970-01-01 was a Thursday)."""
    return (F.pmod(F.unix_date(col_(d)) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def iso_weekday(c: Column | str) -> Column:
    """ISO weekday of a timestamp's UTC date."""
    return iso_weekday_of_date(utc_date(c))


def week_monday(c: Column | str) -> Column:
    """The Monday (UTC date) that starts the ISO week of a timestamp."""
    d = utc_date(c)
    return F.date_sub(d, iso_weekday_of_date(d) - F.lit(1))


def at_minute(d: Column | str, minute: Column) -> Column:
    """Timestamp of `minute` minutes after 00:00 UTC of date `d`."""
    day_micros = F.unix_date(col_(d)).cast("bigint") * F.lit(MICROS_PER_DAY)
    return F.timestamp_micros(day_micros + minute.cast("bigint") * F.lit(MICROS_PER_MINUTE))


def plus_minutes(c: Column | str, minutes: int | Column) -> Column:
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_micros(micros(c) + m.cast("bigint") * F.lit(MICROS_PER_MINUTE))


def time_of_day_minutes(c: Column | str) -> Column:
    """Minute of day of an "H:MM"-like string, or null when it is not valid.

    Valid means at most 5 characters, exactly one ':', both parts decimal
    integers with an optional sign, hour 0..23 and minute 0..59.  So '9:00',
    '8:5' and '+9:00' are valid; '24:00', '9am', '09' and '009:00' are not.
    """
    s = col_(c)
    h = F.split_part(s, F.lit(":"), F.lit(1)).try_cast("int")
    m = F.split_part(s, F.lit(":"), F.lit(2)).try_cast("int")
    ok = (
        (F.length(s) <= 5) & s.rlike(TIME_PATTERN)
        & h.between(0, 23) & m.between(0, 59)
    )
    return F.when(F.coalesce(ok, F.lit(False)), h * 60 + m).cast("int")


def whole_days_toward_zero(later_micros: Column, earlier_micros: Column) -> Column:
    """trunc((later - earlier) / 24h), truncating toward zero."""
    diff = later_micros - earlier_micros
    q = F.floor(F.abs(diff) / F.lit(MICROS_PER_DAY))
    return F.when(diff < 0, -q).otherwise(q).cast("bigint")


def in_booking_horizon(d: Column | str, now: Column) -> Column:
    """The lazy-generation horizon: -1 <= trunc((date 00:00 - now) / 24h) <= 90."""
    day_start = F.unix_date(col_(d)).cast("bigint") * F.lit(MICROS_PER_DAY)
    k = whole_days_toward_zero(day_start, micros(now))
    return k.between(-1, 90)


def rfc3339(c: Column | str) -> Column:
    """RFC 3339 UTC text ending in Z, with a fraction only when it is nonzero.

    Trailing zeros of the fraction are dropped, as Go's RFC3339Nano does:
    2025-03-24T09:00:00Z, 2025-03-24T09:00:00.5Z.
    """
    c = col_(c)
    m = micros(c)
    secs = F.floor(m / F.lit(1_000_000))
    frac = (m - secs * F.lit(1_000_000)).cast("bigint")
    base = F.concat(
        F.date_format(F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int")), "yyyy-MM-dd"),
        F.lit("T"),
        F.lpad(F.pmod(F.floor(secs / F.lit(3600)), F.lit(24)).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(F.floor(secs / F.lit(60)), F.lit(60)).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0"),
    )
    fraction = F.when(
        frac != 0,
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")),
    ).otherwise(F.lit(""))
    return F.when(c.isNotNull(), F.concat(base, fraction, F.lit("Z")))

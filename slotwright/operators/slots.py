"""Weekly schedules expanded into 30-minute slots, and slot-table upkeep.

A schedule is one row per room: ISO weekdays plus a daily UTC window.  Its
slots start at the opening minute and step by 30 minutes; a partial last
slot is dropped.  Expansion is a pair of `explode`s over (schedule, date)
and (date, slot index): narrow operations, no shuffle, and the output grows
only with rooms x dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.functions.ids import stable_id
from slotwright.functions.times import (
    MICROS_PER_DAY,
    SLOT_MINUTES,
    as_date,
    at_minute,
    in_booking_horizon,
    iso_weekday_of_date,
    plus_minutes,
    time_of_day_minutes,
    ts_lit,
    utc,
    utc_date,
)

DEFAULT_DAYS = [1, 2, 3, 4, 5, 6, 7]
DEFAULT_START = "08:00"
DEFAULT_END = "18:00"


def days_valid(days: Column) -> Column:
    """Non-empty, no null, every day in 1..7 (repeats allowed)."""
    in_range = F.forall(days, lambda d: d.isNotNull() & d.between(1, 7))
    return F.coalesce((F.size(days) > 0) & in_range, F.lit(False))


def with_window_minutes(schedules: DataFrame) -> DataFrame:
    """Add `start_min`, `end_min` (null when invalid) and the `usable` flag."""
    s = schedules.withColumn("start_min", time_of_day_minutes("start_time")).withColumn(
        "end_min", time_of_day_minutes("end_time"))
    usable = days_valid(F.col("days_of_week")) & F.coalesce(
        F.col("start_min") < F.col("end_min"), F.lit(False))
    return s.withColumn("usable", usable)


def usable_schedules(schedules: DataFrame) -> DataFrame:
    return with_window_minutes(schedules).filter("usable")


def slot_count_expr(start_min: Column, end_min: Column) -> Column:
    """Whole 30-minute slots in the window: (end - start) div 30."""
    return F.floor((end_min - start_min) / F.lit(SLOT_MINUTES)).cast("int")


def slots_for_dates(schedule_dates: DataFrame) -> DataFrame:
    """Expand (usable schedule, slot_date) rows into their slots.

    Needs `room_id`, `days_of_week`, `start_min`, `end_min`, `slot_date`;
    keeps any other columns.  Dates whose weekday the schedule does not
    cover give nothing.
    """
    n = slot_count_expr(F.col("start_min"), F.col("end_min"))
    on_day = F.array_contains("days_of_week", iso_weekday_of_date("slot_date"))
    k = F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>")))
    out = schedule_dates.filter(on_day).select("*", k.alias("_k"))
    start = at_minute("slot_date", F.col("start_min") + F.col("_k") * F.lit(SLOT_MINUTES))
    return (out.withColumn("start_time", start)
               .withColumn("end_time", plus_minutes("start_time", SLOT_MINUTES))
               .drop("_k"))


def date_range(first: str | dt.date, last: str | dt.date) -> Column:
    return F.sequence(F.lit(as_date(first)), F.lit(as_date(last)))


def expand_slots(schedules: DataFrame, first_date, last_date) -> DataFrame:
    """Every slot of every usable schedule over [first_date, last_date]."""
    s = usable_schedules(schedules).select(
        "room_id", "days_of_week", "start_min", "end_min",
        F.explode(date_range(first_date, last_date)).alias("slot_date"))
    return slots_for_dates(s).select("room_id", "slot_date", "start_time", "end_time")


def slot_id(room_id: Column | str = "room_id", start_time: Column | str = "start_time") -> Column:
    """The id of a generated slot, a function of its room and start only."""
    return stable_id("slot", room_id, F.unix_micros(F.col(start_time) if isinstance(start_time, str) else start_time))


def insert_if_absent(existing: DataFrame, candidates: DataFrame,
                     keys: tuple[str, ...] = ("room_id", "start_time"),
                     flag: str | None = "is_new") -> DataFrame:
    """Idempotent bulk insert: an existing row with the same key always wins.

    Among candidates sharing a key the one with the smallest `id` is taken,
    via a partial (map-side) `min` aggregation, so a key repeated by a third
    of the batch still shuffles one row per key per task.  The result is the
    existing rows unchanged plus the new ones; inserting the same batch
    again adds nothing.
    """
    cols = existing.columns
    others = [c for c in cols if c not in keys]
    picked = (candidates.groupBy(*keys)
              .agg(F.min(F.struct(*[F.col(c) for c in others])).alias("_row"))
              .select(*keys, *[F.col("_row")[c].alias(c) for c in others]))
    new = picked.join(existing.select(*keys), list(keys), "left_anti").select(*cols)
    if flag is None:
        return existing.unionByName(new)
    return existing.withColumn(flag, F.lit(False)).unionByName(new.withColumn(flag, F.lit(True)))


def materialize_slots(schedules: DataFrame, slots: DataFrame, first_date, last_date, as_of) -> DataFrame:
    """The whole new slots table after generating a date range.

    Existing rows keep their ids (is_new false); each missing
    (room_id, start_time) is added with a key-derived id, created_at = as_of.
    """
    cand = expand_slots(schedules, first_date, last_date).select(
        slot_id().alias("id"), "room_id", "start_time", "end_time",
        ts_lit(as_of).alias("created_at"))
    return insert_if_absent(slots.select("id", "room_id", "start_time", "end_time", "created_at"), cand)


def slot_day_keys(slots: DataFrame, first_date=None, last_date=None) -> DataFrame:
    """Distinct (room_id, slot_date) that have at least one slot."""
    s = slots
    if first_date is not None:
        s = s.filter(F.col("start_time") >= ts_lit(dt.datetime.combine(as_date(first_date), dt.time())))
    if last_date is not None:
        end = dt.datetime.combine(as_date(last_date) + dt.timedelta(days=1), dt.time())
        s = s.filter(F.col("start_time") < ts_lit(end))
    return s.select("room_id", utc_date("start_time").alias("slot_date")).distinct()


def count_slots(rooms: DataFrame, slots: DataFrame, first_date, last_date) -> DataFrame:
    """Slots per room and UTC day over a date range, zero for empty days.

    The room-day grid comes from exploding each room's date range (no cross
    join); slot counts are aggregated map-side before the join.
    """
    grid = rooms.select(F.col("id").alias("room_id"),
                        F.explode(date_range(first_date, last_date)).alias("slot_date"))
    first = dt.datetime.combine(as_date(first_date), dt.time())
    end = dt.datetime.combine(as_date(last_date) + dt.timedelta(days=1), dt.time())
    counts = (slots.filter((F.col("start_time") >= ts_lit(first)) & (F.col("start_time") < ts_lit(end)))
              .groupBy("room_id", utc_date("start_time").alias("slot_date"))
              .agg(F.count(F.lit(1)).alias("slots")))
    return (grid.join(counts, ["room_id", "slot_date"], "left")
                .select("room_id", "slot_date", F.coalesce("slots", F.lit(0)).cast("bigint").alias("slots")))


def assign_default_schedules(rooms: DataFrame, schedules: DataFrame, as_of) -> DataFrame:
    """Give every room without a schedule the default one (all days, 08:00-18:00)."""
    missing = rooms.select(F.col("id").alias("room_id")).join(
        schedules.select("room_id"), "room_id", "left_anti").distinct()
    new = missing.select(
        stable_id("schedule", F.col("room_id")).alias("id"),
        "room_id",
        F.array(*[F.lit(d) for d in DEFAULT_DAYS]).alias("days_of_week"),
        F.lit(DEFAULT_START).alias("start_time"),
        F.lit(DEFAULT_END).alias("end_time"),
        ts_lit(as_of).alias("created_at"),
        F.lit(True).alias("is_new"))
    old = schedules.select("id", "room_id", "days_of_week", "start_time", "end_time", "created_at",
                           F.lit(False).alias("is_new"))
    return old.unionByName(new)


def horizon_dates(as_of) -> list[dt.date]:
    """Dates D with -1 <= trunc((D 00:00 - as_of) / 24h) <= 90."""
    t = utc(as_of)
    out = []
    for off in range(-3, 94):
        d = t.date() + dt.timedelta(days=off)
        diff = dt.datetime.combine(d, dt.time(), tzinfo=dt.timezone.utc) - t
        us = (diff.days * 86_400 + diff.seconds) * 1_000_000 + diff.microseconds
        k = (abs(us) // MICROS_PER_DAY) * (-1 if us < 0 else 1)
        if -1 <= k <= 90:
            out.append(d)
    return out


def missing_slot_days(schedules: DataFrame, slots: DataFrame, as_of) -> DataFrame:
    """Room-days inside the horizon that the schedule covers but have no slot."""
    days = horizon_dates(as_of)
    expected = (expand_slots(schedules, days[0], days[-1])
                .filter(in_booking_horizon("slot_date", ts_lit(as_of)))
                .groupBy("room_id", "slot_date")
                .agg(F.count(F.lit(1)).cast("int").alias("expected_slots")))
    have = slot_day_keys(slots, days[0], days[-1])
    return expected.join(have, ["room_id", "slot_date"], "left_anti")


def audit_slot_grid(slots: DataFrame, schedules: DataFrame) -> DataFrame:
    """Slots that do not lie on their room's current weekly schedule grid.

    Reasons, first that applies: no_schedule, bad_length, off_day, off_grid.
    Schedules are one per room, so the join is on the room key and each slot
    meets at most one schedule row.
    """
    from slotwright.functions.times import iso_weekday, minute_of_day
    sch = usable_schedules(schedules).select("room_id", "days_of_week", "start_min", "end_min")
    s = slots.join(sch, "room_id", "left")
    mod = minute_of_day("start_time")
    k_ok = (F.pmod(mod - F.col("start_min"), F.lit(SLOT_MINUTES)) == 0) & (mod >= F.col("start_min")) & (
        mod + F.lit(SLOT_MINUTES) <= F.col("end_min"))
    # A slot's start must be the same UTC day as its grid minute, which the
    # minute-of-day test already implies.
    reason = (F.when(F.col("start_min").isNull(), "no_schedule")
               .when(F.unix_micros("end_time") - F.unix_micros("start_time") != F.lit(SLOT_MINUTES * 60_000_000),
                     "bad_length")
               .when(~F.array_contains("days_of_week", iso_weekday("start_time")), "off_day")
               .when(~k_ok | (F.pmod(F.unix_micros("start_time"), F.lit(60_000_000)) != 0), "off_grid"))
    return (s.select(F.col("id").alias("slot_id"), "room_id", "start_time", reason.alias("reason"))
             .filter(F.col("reason").isNotNull()))


# Check SQL (DuckDB) for the jobs above with their default parameters.

_USABLE_SCHEDULES_SQL = """
  SELECT *, TRY_CAST(split_part(start_time, ':', 1) AS INT) * 60 + TRY_CAST(split_part(start_time, ':', 2) AS INT)
              AS start_min,
            TRY_CAST(split_part(end_time, ':', 1) AS INT) * 60 + TRY_CAST(split_part(end_time, ':', 2) AS INT)
              AS end_min
  FROM schedules
  WHERE len(days_of_week) > 0
    AND list_bool_and(list_transform(days_of_week, lambda d: d IS NOT NULL AND d BETWEEN 1 AND 7))
    AND length(start_time) <= 5 AND regexp_full_match(start_time, '[+-]?[0-9]+:[+-]?[0-9]+')
    AND length(end_time) <= 5 AND regexp_full_match(end_time, '[+-]?[0-9]+:[+-]?[0-9]+')
    AND TRY_CAST(split_part(start_time, ':', 1) AS INT) BETWEEN 0 AND 23
    AND TRY_CAST(split_part(start_time, ':', 2) AS INT) BETWEEN 0 AND 59
    AND TRY_CAST(split_part(end_time, ':', 1) AS INT) BETWEEN 0 AND 23
    AND TRY_CAST(split_part(end_time, ':', 2) AS INT) BETWEEN 0 AND 59
"""

EXPAND_SLOTS_SQL = """
WITH u AS (""" + _USABLE_SCHEDULES_SQL + """),
d AS (SELECT CAST(g AS DATE) AS slot_date FROM generate_series(DATE '2025-03-17', DATE '2025-03-23', INTERVAL 1 DAY) t(g)),
k AS (SELECT u.room_id, d.slot_date, u.start_min, u.end_min, u.days_of_week FROM u, d
      WHERE u.start_min < u.end_min AND list_contains(u.days_of_week, isodow(d.slot_date))),
x AS (SELECT k.*, unnest(range(0, (end_min - start_min) // 30)) AS i FROM k)
SELECT room_id, slot_date,
       CAST(slot_date AS TIMESTAMP) AT TIME ZONE 'UTC' + to_minutes(CAST(start_min + 30 * i AS BIGINT)) AS start_time,
       CAST(slot_date AS TIMESTAMP) AT TIME ZONE 'UTC' + to_minutes(CAST(start_min + 30 * i + 30 AS BIGINT)) AS end_time
FROM x
"""

COUNT_SLOTS_SQL = """
WITH d AS (SELECT CAST(g AS DATE) AS slot_date FROM generate_series(DATE '2025-03-17', DATE '2025-04-13', INTERVAL 1 DAY) t(g)),
c AS (SELECT room_id, CAST(timezone('UTC', start_time) AS DATE) AS slot_date, count(*) AS n FROM slots GROUP BY 1, 2)
SELECT r.id AS room_id, d.slot_date, coalesce(c.n, 0) AS slots
FROM rooms r CROSS JOIN d LEFT JOIN c ON c.room_id = r.id AND c.slot_date = d.slot_date
"""


def write_slots(slots: DataFrame, path: str) -> str:
    """Write a slots table to a new path, partitioned by UTC slot date."""
    from slotwright.sources.sinks import write_snapshot
    return write_snapshot(slots.withColumn("slot_date", utc_date("start_time")), path, ["slot_date"])


def store_backfilled(slots: DataFrame, generated: DataFrame, as_of=None) -> DataFrame:
    """The slots table with backfilled slots added where their key is absent."""
    created = ts_lit(as_of) if as_of is not None else F.col("first_ts")
    cand = generated.select(slot_id().alias("id"), "room_id", "start_time", "end_time", created.alias("created_at"))
    return insert_if_absent(slots.select("id", "room_id", "start_time", "end_time", "created_at"), cand, flag=None)

_USABLE_WINDOW_SQL = "SELECT * FROM (" + _USABLE_SCHEDULES_SQL + ") WHERE start_min < end_min"

_UUID_OF_MD5 = ("substr(md5({k}), 1, 8) || '-' || substr(md5({k}), 9, 4) || '-' || substr(md5({k}), 13, 4) || '-' "
                "|| substr(md5({k}), 17, 4) || '-' || substr(md5({k}), 21, 12)")

MISSING_SLOT_DAYS_SQL = """
WITH u AS (""" + _USABLE_WINDOW_SQL + """),
d AS (SELECT CAST(g AS DATE) AS slot_date FROM generate_series(DATE '2025-03-01', DATE '2025-07-01', INTERVAL 1 DAY) t(g)),
h AS (SELECT slot_date FROM d
      WHERE trunc((epoch_us(CAST(slot_date AS TIMESTAMP) AT TIME ZONE 'UTC')
                   - epoch_us(TIMESTAMPTZ '2025-03-17 12:00:00+00')) / 86400000000.0) BETWEEN -1 AND 90),
e AS (SELECT u.room_id, h.slot_date, (u.end_min - u.start_min) // 30 AS n FROM u, h
      WHERE list_contains(u.days_of_week, isodow(h.slot_date)))
SELECT room_id, slot_date, CAST(n AS INT) AS expected_slots FROM e
WHERE n > 0 AND NOT EXISTS (SELECT 1 FROM slots s WHERE s.room_id = e.room_id
                            AND CAST(timezone('UTC', s.start_time) AS DATE) = e.slot_date)
"""

AUDIT_SLOT_GRID_SQL = """
WITH u AS (""" + _USABLE_WINDOW_SQL + """),
s AS (SELECT s.id, s.room_id, s.start_time, s.end_time, u.days_of_week, u.start_min, u.end_min,
             (epoch_us(s.start_time) // 60000000) % 1440 AS mod
      FROM slots s LEFT JOIN u ON u.room_id = s.room_id),
r AS (SELECT id AS slot_id, room_id, start_time, CASE
        WHEN start_min IS NULL THEN 'no_schedule'
        WHEN epoch_us(end_time) - epoch_us(start_time) <> 1800000000 THEN 'bad_length'
        WHEN NOT list_contains(days_of_week, isodow(timezone('UTC', start_time))) THEN 'off_day'
        WHEN mod < start_min OR (mod - start_min) % 30 <> 0 OR mod + 30 > end_min
             OR epoch_us(start_time) % 60000000 <> 0 THEN 'off_grid' END AS reason
      FROM s)
SELECT * FROM r WHERE reason IS NOT NULL
"""

ASSIGN_DEFAULT_SCHEDULES_SQL = """
SELECT id, room_id, days_of_week, start_time, end_time, created_at, false AS is_new FROM schedules
UNION ALL
SELECT """ + _UUID_OF_MD5.format(k="'schedule:' || r.id") + """, r.id, [1, 2, 3, 4, 5, 6, 7], '08:00', '18:00',
       TIMESTAMPTZ '2025-03-17 00:00:00+00', true
FROM rooms r WHERE NOT EXISTS (SELECT 1 FROM schedules s WHERE s.room_id = r.id)
"""

MATERIALIZE_SLOTS_SQL = """
WITH u AS (""" + _USABLE_WINDOW_SQL + """),
d AS (SELECT CAST(g AS DATE) AS slot_date FROM generate_series(DATE '2025-03-17', DATE '2025-06-01', INTERVAL 1 DAY) t(g)),
k AS (SELECT u.room_id, d.slot_date, u.start_min, u.end_min FROM u, d WHERE list_contains(u.days_of_week, isodow(d.slot_date))),
x AS (SELECT room_id, CAST(slot_date AS TIMESTAMP) AT TIME ZONE 'UTC' + to_minutes(CAST(start_min + 30 * i AS BIGINT))
             AS start_time FROM (SELECT k.*, unnest(range(0, (end_min - start_min) // 30)) AS i FROM k)),
n AS (SELECT DISTINCT room_id, start_time FROM x
      WHERE NOT EXISTS (SELECT 1 FROM slots s WHERE s.room_id = x.room_id AND s.start_time = x.start_time))
SELECT id, room_id, start_time, end_time, created_at, false AS is_new FROM slots
UNION ALL
SELECT """ + _UUID_OF_MD5.format(k="'slot:' || room_id || ':' || CAST(epoch_us(start_time) AS VARCHAR)") + """,
       room_id, start_time, start_time + INTERVAL 30 MINUTE, TIMESTAMPTZ '2025-03-17 00:00:00+00', true FROM n
"""


def slot_coverage(schedules: DataFrame, slots: DataFrame, first_date, last_date) -> DataFrame:
    """Per room over a date range: expected slots, present, missing and extra ones.

    Expected slots are those the room's usable schedule defines; extra ones
    are stored slots in the range that the schedule does not define (left by
    an earlier schedule, or never on its grid).  A full outer join on
    (room_id, start_time) is keyed, so it shuffles by room and start; the
    counts are one partial aggregation per room.
    """
    first = dt.datetime.combine(as_date(first_date), dt.time())
    end = dt.datetime.combine(as_date(last_date) + dt.timedelta(days=1), dt.time())
    exp = expand_slots(schedules, first_date, last_date).select(
        "room_id", "start_time").distinct().withColumn("_e", F.lit(True))
    have = (slots.filter((F.col("start_time") >= ts_lit(first)) & (F.col("start_time") < ts_lit(end)))
            .select("room_id", "start_time").withColumn("_h", F.lit(True)))
    both = exp.join(have, ["room_id", "start_time"], "full")
    e = F.coalesce(F.col("_e"), F.lit(False))
    h = F.coalesce(F.col("_h"), F.lit(False))
    g = both.groupBy("room_id").agg(
        F.count_if(e).alias("expected"), F.count_if(e & h).alias("present"),
        F.count_if(e & ~h).alias("missing"), F.count_if(h & ~e).alias("extra"))
    return g.withColumn("coverage", F.when(F.col("expected") > 0, (F.col("present") / F.col("expected"))
                                          .cast("double")))


SLOT_COVERAGE_SQL = """
WITH u AS (""" + _USABLE_WINDOW_SQL + """),
d AS (SELECT CAST(g AS DATE) AS slot_date FROM generate_series(DATE '2025-03-17', DATE '2025-04-13', INTERVAL 1 DAY) t(g)),
k AS (SELECT u.room_id, d.slot_date, u.start_min, u.end_min FROM u, d WHERE list_contains(u.days_of_week, isodow(d.slot_date))),
e AS (SELECT DISTINCT room_id, CAST(slot_date AS TIMESTAMP) AT TIME ZONE 'UTC' + to_minutes(CAST(start_min + 30 * i AS BIGINT))
             AS start_time FROM (SELECT k.*, unnest(range(0, (end_min - start_min) // 30)) AS i FROM k)),
h AS (SELECT room_id, start_time FROM slots WHERE start_time >= TIMESTAMPTZ '2025-03-17 00:00:00+00'
        AND start_time < TIMESTAMPTZ '2025-04-14 00:00:00+00'),
f AS (SELECT coalesce(e.room_id, h.room_id) AS room_id, e.room_id IS NOT NULL AS is_e, h.room_id IS NOT NULL AS is_h
      FROM e FULL OUTER JOIN h ON e.room_id = h.room_id AND e.start_time = h.start_time)
SELECT room_id, count(*) FILTER (WHERE is_e) AS expected, count(*) FILTER (WHERE is_e AND is_h) AS present,
       count(*) FILTER (WHERE is_e AND NOT is_h) AS missing, count(*) FILTER (WHERE is_h AND NOT is_e) AS extra,
       CASE WHEN count(*) FILTER (WHERE is_e) > 0
            THEN (count(*) FILTER (WHERE is_e AND is_h))::DOUBLE / count(*) FILTER (WHERE is_e) END AS coverage
FROM f GROUP BY room_id
"""

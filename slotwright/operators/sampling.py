"""Repeatable sampling and assignment for building demo and load-test stores.

Samples are decided by a hash of the slot id, never by a random number, so
the same input always gives the same sample.  The hash is the integer value
of the first 8 hex digits of MD5 (0..4294967295).  Member indexes are dense
positions in id order, computed without a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.functions.ids import md5_hash32, stable_id
from slotwright.functions.times import hour_of_day, iso_weekday, ts_lit
from slotwright.operators.listings import rank_within
from slotwright.runtime import global_positions

# The load-test strata: (number, time band, bucket range, status, salt).
# Bands: past = before as_of, near = as_of up to 30 days later, far = later;
# "past business" also needs Monday..Friday and hour 9..17.
STRATA = [
    (1, "past_business", 0, 69, "active", 0),
    (2, "past_other", 0, 29, "active", 0),
    (3, "past", 0, 9, "cancelled", 7777),
    (4, "near", 0, 39, "active", 0),
    (5, "near", 40, 47, "cancelled", 3333),
    (6, "far", 0, 14, "active", 0),
    (7, "far", 15, 17, "cancelled", 1111),
]


def index_members(users: DataFrame, role: str = "user") -> DataFrame:
    """(id, idx): users of one role, idx 0.. in ascending id (byte) order."""
    m = users.filter(F.col("role") == F.lit(role)).select("id")
    return global_positions(m, [F.col("id").asc()], "_p").select("id", (F.col("_p") - 1).alias("idx"))


def _assign(rows: DataFrame, members: DataFrame, salt: F.Column) -> DataFrame:
    """Join each row (with `slot_id`) to member idx = (hash + salt) mod count."""
    count = members.agg(F.count(F.lit(1)).alias("_count"))
    r = rows.crossJoin(count).withColumn(
        "idx", F.pmod(md5_hash32("slot_id") + salt.cast("bigint"), F.col("_count")))
    return r.join(members.withColumnRenamed("id", "user_id"), "idx").drop("_count")


def assign_by_hash(slots: DataFrame, users: DataFrame, salt: int = 0, role: str = "user") -> DataFrame:
    members = index_members(users, role)
    return _assign(slots.select(F.col("id").alias("slot_id")), members, F.lit(salt)).select("slot_id", "user_id")


def sample_every_nth(slots: DataFrame, n: int = 2, as_of=None) -> DataFrame:
    """Per room, number slots by start; keep every nth, then the started ones."""
    ranked = rank_within(slots.select(F.col("id").alias("slot_id"), "room_id", "start_time"), ["room_id"],
                         [F.col("start_time").asc(), F.col("slot_id").asc()], "rn")
    kept = ranked.filter(F.pmod(F.col("rn") - 1, F.lit(n)) == 0)
    if as_of is not None:
        kept = kept.filter(F.col("start_time") <= ts_lit(as_of))
    return kept.select("slot_id", "room_id", "start_time", "rn")


def sample_by_strata(slots: DataFrame, as_of) -> DataFrame:
    """(slot, stratum) for every stratum a slot meets; one scan, no union."""
    now = ts_lit(as_of)
    near_end = F.timestamp_micros(F.unix_micros(now) + F.lit(30 * 86_400_000_000))
    s = slots.select(F.col("id").alias("slot_id"), "start_time").withColumn(
        "bucket", F.pmod(md5_hash32("slot_id"), F.lit(100)).cast("int"))
    past = F.col("start_time") < now
    business = iso_weekday("start_time").between(1, 5) & hour_of_day("start_time").between(9, 17)
    bands = {
        "past_business": past & business,
        "past_other": past & ~business,
        "past": past,
        "near": (F.col("start_time") >= now) & (F.col("start_time") < near_end),
        "far": F.col("start_time") >= near_end,
    }
    met = F.array(*[
        F.when(bands[band] & F.col("bucket").between(lo, hi),
               F.struct(F.lit(no).alias("stratum"), F.lit(status).alias("status"), F.lit(salt).alias("salt")))
        for no, band, lo, hi, status, salt in STRATA])
    out = s.select("slot_id", "bucket", F.explode(F.filter(met, lambda x: x.isNotNull())).alias("m"))
    return out.select("slot_id", "m.stratum", "m.status", "m.salt", "bucket")


def seed_load_test_bookings(slots: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Stratified sample booked by hash-assigned users with each stratum's status."""
    strata = sample_by_strata(slots, as_of)
    members = index_members(users, "user")
    a = _assign(strata, members, F.col("salt"))
    return a.select("slot_id", "stratum", "user_id", "status",
                    stable_id("booking", F.col("slot_id"), F.col("stratum")).alias("id"),
                    ts_lit(as_of).alias("created_at"))


def load_test_bookings_table(seeded: DataFrame) -> DataFrame:
    """The bookings table rows for a seeded sample."""
    return seeded.select("id", "slot_id", "user_id", "status", F.lit(None).cast("string").alias("conference_link"),
                         "created_at")


def seed_demo_bookings(slots: DataFrame, bookings: DataFrame, as_of,
                       demo_user: str = "00000000-0000-0000-0000-000000000002") -> DataFrame:
    """Every second started slot per room, booked by the demo user, skipping taken slots."""
    s = sample_every_nth(slots, 2, as_of)
    taken = bookings.filter(F.col("status") == "active").select("slot_id")
    s = s.join(taken, "slot_id", "left_anti")
    return s.select("slot_id", F.lit(demo_user).alias("user_id"), F.lit("active").alias("status"),
                    stable_id("demo-booking", F.col("slot_id")).alias("id"), ts_lit(as_of).alias("created_at"))


def derive_user_directory(name_lists: DataFrame, n: int = 10_000, domain: str = "corp.example") -> DataFrame:
    """A directory row per key 1..n from cycling first and last name lists.

    The number is left-padded to max(4, digits of n) so no number is cut and
    emails stay unique.  The name table is fixed-size (40 + 40 names), so it
    is broadcast.
    """
    spark = name_lists.sparkSession
    width = max(4, len(str(n)))
    names = F.broadcast(name_lists.dropDuplicates(["list", "position"]))
    first = names.filter(F.col("list") == "first").select(F.col("position").alias("_fp"), F.col("value").alias("first"))
    last = names.filter(F.col("list") == "last").select(F.col("position").alias("_lp"), F.col("value").alias("last"))
    keys = spark.range(1, n + 1).select(F.col("id").alias("key_i")).withColumn(
        "_fp", F.pmod("key_i", F.lit(40)).cast("int")).withColumn(
        "_lp", F.pmod(F.floor(F.col("key_i") / 40), F.lit(40)).cast("int"))
    d = keys.join(first, "_fp").join(last, "_lp")
    email = F.concat(F.lower("first"), F.lit("."), F.lower("last"),
                     F.lpad(F.col("key_i").cast("string"), width, "0"), F.lit("@"), F.lit(domain))
    role = F.when(F.pmod("key_i", F.lit(200)) == 0, F.lit("admin")).otherwise(F.lit("user"))
    return d.select("key_i", email.alias("email"), role.alias("role"),
                    stable_id("directory-user", F.col("key_i")).alias("id"))


def expand_room_catalog(room_templates: DataFrame, buildings: int = 5, floors: int = 1) -> DataFrame:
    """A room for every building, floor and template, with a composed name."""
    t = room_templates.select(
        "template_no", "room_name", "room_desc", "capacity",
        F.explode(F.sequence(F.lit(1), F.lit(buildings))).alias("building"))
    t = t.select("*", F.explode(F.sequence(F.lit(1), F.lit(floors))).alias("floor"))
    name = F.concat(F.lit("Building "), F.char(F.lit(64) + F.col("building")), F.lit(", floor "),
                    F.col("floor").cast("string"), F.lit(", "), F.col("room_name"))
    return t.select("building", "floor", "template_no", name.alias("name"), F.col("room_desc").alias("description"),
                    "capacity",
                    stable_id("catalog-room", F.col("building"), F.col("floor"), F.col("template_no")).alias("id"))


# Check SQL (DuckDB) for the jobs above with their default parameters.

INDEX_MEMBERS_SQL = """
SELECT id, row_number() OVER (ORDER BY id) - 1 AS idx FROM users WHERE role = 'user'
"""

ASSIGN_BY_HASH_SQL = """
WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS idx FROM users WHERE role = 'user'),
n AS (SELECT count(*) AS c FROM m)
SELECT s.id AS slot_id, m.id AS user_id
FROM slots s, n JOIN m ON m.idx = CAST('0x' || substr(md5(s.id), 1, 8) AS UBIGINT) % n.c
"""

SAMPLE_EVERY_NTH_SQL = """
WITH r AS (SELECT id AS slot_id, room_id, start_time,
                  row_number() OVER (PARTITION BY room_id ORDER BY start_time, id) AS rn FROM slots)
SELECT * FROM r WHERE (rn - 1) % 2 = 0 AND start_time <= TIMESTAMPTZ '2025-03-17 00:00:00+00'
"""

SAMPLE_BY_STRATA_SQL = """
WITH s AS (
  SELECT id AS slot_id, start_time,
         CAST(CAST('0x' || substr(md5(id), 1, 8) AS UBIGINT) % 100 AS INT) AS bucket,
         start_time < TIMESTAMPTZ '2025-03-17 00:00:00+00' AS past,
         start_time >= TIMESTAMPTZ '2025-03-17 00:00:00+00'
           AND start_time < TIMESTAMPTZ '2025-04-16 00:00:00+00' AS near,
         start_time >= TIMESTAMPTZ '2025-04-16 00:00:00+00' AS far,
         isodow(timezone('UTC', start_time)) BETWEEN 1 AND 5
           AND hour(timezone('UTC', start_time)) BETWEEN 9 AND 17 AS business
  FROM slots)
SELECT slot_id, 1 AS stratum, 'active' AS status, 0 AS salt, bucket FROM s WHERE past AND business AND bucket < 70
UNION ALL SELECT slot_id, 2, 'active', 0, bucket FROM s WHERE past AND NOT business AND bucket < 30
UNION ALL SELECT slot_id, 3, 'cancelled', 7777, bucket FROM s WHERE past AND bucket < 10
UNION ALL SELECT slot_id, 4, 'active', 0, bucket FROM s WHERE near AND bucket < 40
UNION ALL SELECT slot_id, 5, 'cancelled', 3333, bucket FROM s WHERE near AND bucket BETWEEN 40 AND 47
UNION ALL SELECT slot_id, 6, 'active', 0, bucket FROM s WHERE far AND bucket < 15
UNION ALL SELECT slot_id, 7, 'cancelled', 1111, bucket FROM s WHERE far AND bucket BETWEEN 15 AND 17
"""

SEED_DEMO_BOOKINGS_SQL = """
WITH r AS (SELECT id AS slot_id, start_time,
                  row_number() OVER (PARTITION BY room_id ORDER BY start_time, id) AS rn FROM slots)
SELECT slot_id, '00000000-0000-0000-0000-000000000002' AS user_id, 'active' AS status FROM r
WHERE (rn - 1) % 2 = 0 AND start_time <= TIMESTAMPTZ '2025-03-17 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.slot_id = r.slot_id AND b.status = 'active')
"""

SEED_LOAD_TEST_BOOKINGS_SQL = """
WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS idx FROM users WHERE role = 'user'),
n AS (SELECT count(*) AS c FROM m),
st AS (""" + SAMPLE_BY_STRATA_SQL + """)
SELECT st.slot_id, st.stratum, m.id AS user_id, st.status
FROM st, n JOIN m ON m.idx = (CAST('0x' || substr(md5(st.slot_id), 1, 8) AS UBIGINT) + st.salt) % n.c
"""

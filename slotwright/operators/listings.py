"""Listings: rooms, pages of bookings and each user's upcoming bookings.

Orders are total (every sort ends with `id`), so a page boundary inside a
run of equal `created_at` still shows each booking exactly once.  Positions
over a whole table come from `runtime.global_positions` (range partitioning,
no single-partition window); a rank inside a group is the global position
minus the group's first position, which stays correct when one user owns a
third of all bookings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwright.operators.requests import calls, validate_page_requests, with_roles
from slotwright.runtime import global_positions


def booking_order() -> list[Column]:
    """Listing order of bookings: newest first, ties by id."""
    return [F.col("created_at").desc(), F.col("id").asc()]


def room_order() -> list[Column]:
    """Listing order of rooms: oldest first, ties by id."""
    return [F.col("created_at").asc(), F.col("id").asc()]


def clamp_page(page: int, page_size: int) -> tuple[int, int]:
    """Page below 1 becomes 1; size below 1 becomes 20, above 100 becomes 100."""
    page = 1 if page < 1 else page
    if page_size < 1:
        page_size = 20
    elif page_size > 100:
        page_size = 100
    return page, page_size


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based rank inside each group of `keys`, in `order` (a total order).

    Skew-safe: global positions over (keys, order), then the group's first
    position is subtracted; the per-group minimum is a partial aggregation.
    """
    pos = global_positions(df, [*[F.col(k).asc() for k in keys], *order], "_gpos")
    first = pos.groupBy(*keys).agg(F.min("_gpos").alias("_first"))
    return (pos.join(first, list(keys))
               .withColumn(name, (F.col("_gpos") - F.col("_first") + 1).cast("bigint"))
               .drop("_gpos", "_first"))


def list_rooms(rooms: DataFrame) -> DataFrame:
    """All rooms oldest first, with their 1-based position."""
    out = global_positions(rooms, room_order(), "position")
    return out.select("id", "name", "description", "capacity", "created_at", "position").orderBy("position")


def page_bookings(bookings: DataFrame, page: int = 1, page_size: int = 20) -> DataFrame:
    """One page of all bookings, newest first, with the total on every row."""
    page, page_size = clamp_page(page, page_size)
    offset = (page - 1) * page_size
    cols = ["id", "slot_id", "user_id", "status", "conference_link", "created_at"]
    total = bookings.agg(F.count(F.lit(1)).alias("total"))
    rows = bookings.select(*cols).orderBy(*booking_order()).offset(offset).limit(page_size)
    # Only the rows of the page are numbered.
    place = F.row_number().over(Window.orderBy(*booking_order())) + F.lit(offset).cast("bigint")
    return rows.withColumn("position", place).crossJoin(total).select(*cols, "position", "total").orderBy("position")


def booking_positions(bookings: DataFrame) -> DataFrame:
    """(position, id) of every booking in listing order."""
    return global_positions(bookings.select("id", "created_at"), booking_order(), "position").select(
        "position", "id")


def answer_page_requests(api: DataFrame, users: DataFrame, bookings: DataFrame) -> DataFrame:
    """Answer each list-bookings request with its page of booking ids.

    Each distinct page is built once, from the at most 100 positions it holds,
    and then joined to its requests, however many ask for it.
    """
    v = with_roles(validate_page_requests(api), users)
    outcome = (F.when(F.col("role").isNull(), F.lit("UNAUTHORIZED"))
                .when(F.col("role") != "admin", F.lit("FORBIDDEN"))
                .when(F.col("problem").isNotNull(), F.lit("INVALID_REQUEST"))
                .otherwise(F.lit("OK")))
    v = v.withColumn("outcome", outcome)
    total = bookings.agg(F.count(F.lit(1)).alias("total"))
    asked = v.filter(F.col("outcome") == "OK").select("page", "page_size").distinct().crossJoin(total)
    first = (F.col("page").cast("bigint") - 1) * F.col("page_size")
    last = F.least(first + F.col("page_size"), F.col("total"))
    wanted = asked.select("page", "page_size", "total", F.explode_outer(
        F.when(last > first, F.sequence(first + 1, last)).otherwise(F.array().cast("array<bigint>"))
    ).alias("position"))
    hits = wanted.join(booking_positions(bookings), "position", "left")
    pages = hits.groupBy("page", "page_size", "total").agg(
        F.sort_array(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("position", "id")))).alias("_p"))
    pages = pages.select("page", "page_size", F.transform("_p", lambda e: e["id"]).alias("booking_ids"), "total")
    ok = F.col("outcome") == "OK"
    return v.join(pages, ["page", "page_size"], "left").select(
        "request_id", "outcome", F.when(ok, F.col("booking_ids")).alias("booking_ids"),
        F.when(ok, F.col("total")).cast("bigint").alias("total"))


def _booked_slots(bookings: DataFrame, slots: DataFrame) -> DataFrame:
    s = slots.select(F.col("id").alias("slot_id"), "start_time", "end_time")
    return bookings.join(s, "slot_id")


def upcoming_bookings(bookings: DataFrame, slots: DataFrame, as_of) -> DataFrame:
    """Bookings of any status whose slot starts at or after `as_of`, ranked per user."""
    from slotwright.functions.times import ts_lit
    b = _booked_slots(bookings.select("id", "user_id", "slot_id", "status"), slots).filter(
        F.col("start_time") >= ts_lit(as_of))
    return rank_within(b, ["user_id"], [F.col("start_time").asc(), F.col("id").asc()]).select(
        "id", "user_id", "slot_id", "status", "start_time", "end_time", "rank")


def answer_my_bookings(api: DataFrame, users: DataFrame, bookings: DataFrame, slots: DataFrame) -> DataFrame:
    """Answer each my-bookings request with the actor's upcoming booking ids.

    Each asking user's bookings are listed once, from their first request on,
    and every request takes the part of the list that was still ahead of it.
    """
    q = with_roles(calls(api, "my_bookings").select("request_id", "ts", "actor_id"), users)
    outcome = (F.when(F.col("role").isNull(), F.lit("UNAUTHORIZED"))
                .when(F.col("role") != "user", F.lit("FORBIDDEN"))
                .otherwise(F.lit("OK")))
    q = q.withColumn("outcome", outcome)
    mine = _booked_slots(bookings.select("id", "user_id", "slot_id"), slots).select(
        F.col("user_id").alias("actor_id"), "id", "start_time")
    askers = q.filter(F.col("outcome") == "OK").groupBy("actor_id").agg(F.min("ts").alias("_since"))
    lists = mine.join(askers, "actor_id").filter(F.col("start_time") >= F.col("_since")).groupBy("actor_id").agg(
        F.sort_array(F.collect_list(F.struct("start_time", "id"))).alias("_l"))
    ahead = F.transform(F.filter("_l", lambda e: e["start_time"] >= F.col("ts")), lambda e: e["id"])
    return q.join(lists, "actor_id", "left").select(
        "request_id", "outcome",
        F.when(F.col("outcome") == "OK", F.coalesce(ahead, F.array().cast("array<string>"))).alias("booking_ids"))


# Check SQL (DuckDB) for the jobs above with their default parameters.

LIST_ROOMS_SQL = """
SELECT id, name, description, capacity, created_at, row_number() OVER (ORDER BY created_at, id) AS position
FROM rooms ORDER BY position
"""

PAGE_BOOKINGS_SQL = """
WITH o AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id) AS position FROM bookings)
SELECT id, slot_id, user_id, status, conference_link, created_at, position,
       (SELECT count(*) FROM bookings) AS total
FROM o WHERE position BETWEEN 101 AND 150 ORDER BY position
"""

UPCOMING_BOOKINGS_SQL = """
SELECT b.id, b.user_id, b.slot_id, b.status, s.start_time, s.end_time,
       row_number() OVER (PARTITION BY b.user_id ORDER BY s.start_time, b.id) AS rank
FROM bookings b JOIN slots s ON s.id = b.slot_id
WHERE s.start_time >= TIMESTAMPTZ '2025-03-17 00:00:00+00'
"""

ANSWER_MY_BOOKINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE method = 'GET' AND path = '/bookings/my'),
x AS (SELECT r.request_id, r.ts, r.actor_id,
             CASE WHEN u.role IS NULL THEN 'UNAUTHORIZED' WHEN u.role <> 'user' THEN 'FORBIDDEN' ELSE 'OK' END
               AS outcome
      FROM r LEFT JOIN users u ON u.id = r.actor_id)
SELECT x.request_id, x.outcome,
       CASE WHEN x.outcome = 'OK' THEN coalesce(
         (SELECT list(b.id ORDER BY s.start_time, b.id) FROM bookings b JOIN slots s ON s.id = b.slot_id
          WHERE b.user_id = x.actor_id AND s.start_time >= x.ts), []::VARCHAR[]) END AS booking_ids
FROM x
"""


def _answer_page_requests_sql() -> str:
    from slotwright.operators.requests import VALIDATE_PAGE_REQUESTS_SQL
    return """
WITH v AS (""" + VALIDATE_PAGE_REQUESTS_SQL + """),
r AS (SELECT DISTINCT ON (request_id) request_id, actor_id FROM api_requests
      WHERE method = 'GET' AND path = '/bookings/list'),
o AS (SELECT id, row_number() OVER (ORDER BY created_at DESC, id) AS position FROM bookings),
x AS (SELECT v.*, CASE WHEN u.role IS NULL THEN 'UNAUTHORIZED' WHEN u.role <> 'admin' THEN 'FORBIDDEN'
                       WHEN v.problem IS NOT NULL THEN 'INVALID_REQUEST' ELSE 'OK' END AS outcome
      FROM v JOIN r USING (request_id) LEFT JOIN users u ON u.id = r.actor_id)
SELECT x.request_id, x.outcome,
       CASE WHEN x.outcome = 'OK' THEN coalesce(
         (SELECT list(o.id ORDER BY o.position) FROM o
          WHERE o.position > (CAST(x.page AS BIGINT) - 1) * x.page_size
            AND o.position <= CAST(x.page AS BIGINT) * x.page_size), []::VARCHAR[]) END AS booking_ids,
       CASE WHEN x.outcome = 'OK' THEN (SELECT count(*) FROM bookings) END AS total
FROM x
"""


ANSWER_PAGE_REQUESTS_SQL = _answer_page_requests_sql()

"""The raw API log: routing, authorization, body decoding and validation.

Each request is counted once per `request_id` (repeated deliveries are exact
copies); `dropDuplicates` combines copies map-side before the shuffle, so a
request delivered many times costs one row per task.  Validation labels
every row with the first rule it fails instead of dropping it, so a
data-quality report and the admission jobs read the same labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.functions.http import (
    ENDPOINT_ROLE,
    endpoint,
    path_segment,
    routes_to,
    query_param,
    strict_date,
    strict_int,
)
from slotwright.functions.ids import is_uuid
from slotwright.functions.json_bodies import (
    BOOKING_BODY,
    REGISTER_BODY,
    ROOM_BODY,
    SCHEDULE_BODY,
    body_decoder,
)
from slotwright.functions.times import time_of_day_minutes
from slotwright.operators.slots import days_valid
from slotwright.sources.sinks import write_snapshot


def once(api: DataFrame) -> DataFrame:
    """One row per request_id."""
    return api.dropDuplicates(["request_id"])


def routed(api: DataFrame) -> DataFrame:
    """Requests once each, with the `endpoint` they are routed to (or null)."""
    return once(api).withColumn("endpoint", endpoint("method", "path"))


def calls(api: DataFrame, name: str) -> DataFrame:
    """Requests of one endpoint, once each.

    Routing is a filter on method and path, so it runs before the
    de-duplication shuffle and only that endpoint's rows are exchanged.
    """
    return once(api.filter(routes_to(name)))


def with_roles(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add the actor's `role` (null when the actor is null or unknown)."""
    roles = users.select(F.col("id").alias("actor_id"), "role")
    return df.join(roles, "actor_id", "left")


def role_decision(name_col: str = "endpoint") -> F.Column:
    """allowed / UNAUTHORIZED / FORBIDDEN / NOT_FOUND from the role matrix."""
    e, role = F.col(name_col), F.col("role")
    needs = None
    for ep, want in ENDPOINT_ROLE.items():
        if want == "public":
            continue
        fits = role.isin("admin", "user") if want is None else (role == F.lit(want))
        cond = (e == F.lit(ep)) & ~fits
        needs = F.when(cond, F.lit("FORBIDDEN")) if needs is None else needs.when(cond, F.lit("FORBIDDEN"))
    return (F.when(e.isNull(), F.lit("NOT_FOUND"))
             .when(e == F.lit("register"), F.lit("allowed"))
             .when(role.isNull(), F.lit("UNAUTHORIZED"))
             .otherwise(F.coalesce(needs, F.lit("allowed"))))


def authorize_requests(api: DataFrame, users: DataFrame) -> DataFrame:
    """Each request's endpoint, the actor's role and the authorization decision."""
    r = with_roles(routed(api), users)
    return r.select("request_id", "endpoint", "role", role_decision().alias("decision"))


def request_volume(api: DataFrame, users: DataFrame) -> DataFrame:
    """Per endpoint and UTC hour: requests, decisions and distinct actors."""
    from slotwright.functions.times import utc_hour
    r = with_roles(routed(api), users).withColumn("decision", role_decision())
    return (r.groupBy("endpoint", utc_hour("ts").alias("hour"))
             .agg(F.count(F.lit(1)).alias("requests"),
                  F.count_if(F.col("decision") == "allowed").alias("allowed"),
                  F.count_if(F.col("decision") == "UNAUTHORIZED").alias("unauthorized"),
                  F.count_if(F.col("decision") == "FORBIDDEN").alias("forbidden"),
                  F.count_distinct("actor_id").alias("distinct_actors")))


# --- bodies -------------------------------------------------------------------

def _decoded(df: DataFrame, spec) -> DataFrame:
    cols = [c for c, _, _ in spec.values()]
    d = df.withColumn("_d", body_decoder(spec)(F.col("body")))
    return d.select(*[c for c in df.columns if c not in cols], F.col("_d.decoded").alias("decoded"),
                    *[F.col(f"_d.{c}").alias(c) for c in cols])


def register_bodies(api: DataFrame) -> DataFrame:
    return _decoded(calls(api, "register"), REGISTER_BODY)


def room_bodies(api: DataFrame) -> DataFrame:
    return _decoded(calls(api, "create_room"), ROOM_BODY)


def schedule_bodies(api: DataFrame) -> DataFrame:
    """Create-schedule calls: the room from the path, the window from the body."""
    c = calls(api, "create_schedule").withColumn("room_id", path_segment("path", 2))
    return _decoded(c, SCHEDULE_BODY)


def booking_bodies(api: DataFrame) -> DataFrame:
    return _decoded(calls(api, "create_booking"), BOOKING_BODY)


def decode_register_requests(api: DataFrame) -> DataFrame:
    return register_bodies(api).select("request_id", "decoded", "email", "password", "role")


def decode_room_requests(api: DataFrame) -> DataFrame:
    return room_bodies(api).select("request_id", "decoded", "name", "description", "capacity")


def decode_schedule_requests(api: DataFrame) -> DataFrame:
    return schedule_bodies(api).select("request_id", "room_id", "decoded", "days_of_week", "start_time",
                                       "end_time")


def decode_booking_bodies(api: DataFrame) -> DataFrame:
    return booking_bodies(api).select("request_id", "decoded", "slot_id", "create_conference_link")


def quarantine_undecodable(decoded: DataFrame, path: str) -> str:
    """Write the rows whose body failed to decode, raw body kept, to `path`."""
    cols = [c for c in ("request_id", "ts", "actor_id", "method", "path", "query", "body") if c in decoded.columns]
    return write_snapshot(decoded.filter(~F.col("decoded")).select(*cols), path)


# --- validation -----------------------------------------------------------------

def validate_schedules(api: DataFrame) -> DataFrame:
    s = schedule_bodies(api)
    start, end = time_of_day_minutes("start_time"), time_of_day_minutes("end_time")
    both = start.isNotNull() & end.isNotNull()
    problem = (F.when(~is_uuid("room_id"), F.lit("room_id"))
                .when(~F.col("decoded"), F.lit("body"))
                .when(F.size("days_of_week") == 0, F.lit("days_empty"))
                .when(~days_valid(F.col("days_of_week")), F.lit("day_range"))
                .when(~both, F.lit("time_format"))
                .when(start >= end, F.lit("time_order")))
    return s.select("request_id", problem.alias("problem"),
                    F.when(both, start).alias("start_min"), F.when(both, end).alias("end_min"),
                    "room_id", "days_of_week", "start_time", "end_time", "ts", "actor_id")


def validate_users(api: DataFrame) -> DataFrame:
    u = register_bodies(api)
    email, pw = F.col("email"), F.col("password")
    problem = (F.when(~F.col("decoded"), F.lit("body"))
                .when((email == "") | (pw == ""), F.lit("missing"))
                .when(~email.contains("@") | email.startswith("@") | email.endswith("@"), F.lit("email_format"))
                .when(F.octet_length(pw) < 6, F.lit("password_short"))
                .when(~F.col("role").isin("admin", "user"), F.lit("role")))
    return u.select("request_id", "email", "role", problem.alias("problem"), "ts", "actor_id")


def validate_rooms(api: DataFrame) -> DataFrame:
    r = room_bodies(api)
    problem = (F.when(~F.col("decoded"), F.lit("body"))
                .when(F.col("name") == "", F.lit("name_empty"))
                .when(F.char_length("name") > 255, F.lit("name_long")))
    return r.select("request_id", "name", problem.alias("problem"), "description", "capacity", "ts", "actor_id")


def validate_slot_queries(api: DataFrame) -> DataFrame:
    q = calls(api, "list_slots")
    seg = path_segment("path", 2)
    raw_date = query_param("query", "date")
    date = strict_date(raw_date)
    problem = (F.when(~is_uuid(seg), F.lit("room_id"))
                .when(raw_date.isNull() | (raw_date == ""), F.lit("date_missing"))
                .when(date.isNull(), F.lit("date_format")))
    return q.select("request_id", F.when(is_uuid(seg), F.lower(seg)).alias("room_id"),
                    date.alias("slot_date"), problem.alias("problem"), "ts", "actor_id")


def validate_page_requests(api: DataFrame) -> DataFrame:
    q = calls(api, "list_bookings")
    raw_page, raw_size = query_param("query", "page"), query_param("query", "pageSize")
    page = F.when(raw_page.isNull() | (raw_page == ""), F.lit(1)).otherwise(strict_int(raw_page))
    size = F.when(raw_size.isNull() | (raw_size == ""), F.lit(20)).otherwise(strict_int(raw_size))
    page_bad = page.isNull() | (page < 1)
    size_bad = size.isNull() | ~size.between(1, 100)
    problem = F.when(page_bad, F.lit("page")).when(size_bad, F.lit("page_size"))
    return q.select("request_id", F.when(~page_bad, page).cast("int").alias("page"),
                    F.when(~size_bad, size).cast("int").alias("page_size"), problem.alias("problem"),
                    "ts", "actor_id")


def cancel_paths(api: DataFrame) -> DataFrame:
    q = calls(api, "cancel_booking")
    seg = path_segment("path", 2)
    return q.select("request_id", "ts", "actor_id", F.when(is_uuid(seg), F.lower(seg)).alias("booking_id"),
                    F.when(~is_uuid(seg), F.lit("booking_id")).alias("problem"))


def validate_cancel_paths(api: DataFrame) -> DataFrame:
    return cancel_paths(api).select("request_id", "booking_id", "problem")


# Check SQL (DuckDB) for the routing and path checks above.

AUTHORIZE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests),
e AS (
  SELECT r.request_id, u.role,
    CASE
      WHEN method = 'POST' AND path = '/register' THEN 'register'
      WHEN method = 'GET' AND path = '/rooms/list' THEN 'list_rooms'
      WHEN method = 'POST' AND path = '/rooms/create' THEN 'create_room'
      WHEN method = 'POST' AND regexp_full_match(path, '/rooms/[^/]+/schedule/create') THEN 'create_schedule'
      WHEN method = 'GET' AND regexp_full_match(path, '/rooms/[^/]+/slots/list') THEN 'list_slots'
      WHEN method = 'POST' AND path = '/bookings/create' THEN 'create_booking'
      WHEN method = 'POST' AND regexp_full_match(path, '/bookings/[^/]+/cancel') THEN 'cancel_booking'
      WHEN method = 'GET' AND path = '/bookings/my' THEN 'my_bookings'
      WHEN method = 'GET' AND path = '/bookings/list' THEN 'list_bookings'
    END AS endpoint
  FROM r LEFT JOIN users u ON u.id = r.actor_id)
SELECT request_id, endpoint, role,
  CASE
    WHEN endpoint IS NULL THEN 'NOT_FOUND'
    WHEN endpoint = 'register' THEN 'allowed'
    WHEN role IS NULL THEN 'UNAUTHORIZED'
    WHEN endpoint IN ('create_room', 'create_schedule', 'list_bookings') AND role <> 'admin' THEN 'FORBIDDEN'
    WHEN endpoint IN ('create_booking', 'cancel_booking', 'my_bookings') AND role <> 'user' THEN 'FORBIDDEN'
    WHEN endpoint IN ('list_rooms', 'list_slots') AND role NOT IN ('admin', 'user') THEN 'FORBIDDEN'
    ELSE 'allowed'
  END AS decision
FROM e
"""

VALIDATE_CANCEL_PATHS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, split_part(path, '/', 3) AS seg FROM api_requests
           WHERE method = 'POST' AND regexp_full_match(path, '/bookings/[^/]+/cancel')),
v AS (SELECT request_id, seg,
             regexp_full_match(seg, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') AS ok
      FROM r)
SELECT request_id, CASE WHEN ok THEN lower(seg) END AS booking_id, CASE WHEN NOT ok THEN 'booking_id' END AS problem
FROM v
"""

_ROUTED_SQL = AUTHORIZE_REQUESTS_SQL.split("SELECT request_id, endpoint, role,")[0]

REQUEST_VOLUME_SQL = _ROUTED_SQL.replace("SELECT r.request_id, u.role,", "SELECT r.request_id, r.ts, r.actor_id, u.role,") + """,
d AS (
  SELECT endpoint, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour, actor_id,
    CASE
      WHEN endpoint IS NULL THEN 'NOT_FOUND'
      WHEN endpoint = 'register' THEN 'allowed'
      WHEN role IS NULL THEN 'UNAUTHORIZED'
      WHEN endpoint IN ('create_room', 'create_schedule', 'list_bookings') AND role <> 'admin' THEN 'FORBIDDEN'
      WHEN endpoint IN ('create_booking', 'cancel_booking', 'my_bookings') AND role <> 'user' THEN 'FORBIDDEN'
      WHEN endpoint IN ('list_rooms', 'list_slots') AND role NOT IN ('admin', 'user') THEN 'FORBIDDEN'
      ELSE 'allowed'
    END AS decision
  FROM e)
SELECT endpoint, hour, count(*) AS requests, count(*) FILTER (WHERE decision = 'allowed') AS allowed,
       count(*) FILTER (WHERE decision = 'UNAUTHORIZED') AS unauthorized,
       count(*) FILTER (WHERE decision = 'FORBIDDEN') AS forbidden, count(DISTINCT actor_id) AS distinct_actors
FROM d GROUP BY endpoint, hour
"""

_UUID_FULL = "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'"


def _first_value_sql(key: str) -> str:
    """DuckDB text of the first value of `key` in `query` (null when absent)."""
    kv = f"list_filter(string_split(coalesce(query, ''), '&'), lambda kv: split_part(kv, '=', 1) = '{key}')[1]"
    return f"CASE WHEN {kv} IS NULL THEN NULL WHEN instr({kv}, '=') > 0 THEN substr({kv}, instr({kv}, '=') + 1) ELSE '' END"


VALIDATE_SLOT_QUERIES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE method = 'GET' AND regexp_full_match(path, '/rooms/[^/]+/slots/list')),
q AS (SELECT request_id, split_part(path, '/', 3) AS seg, {_first_value_sql('date')} AS v FROM r),
c AS (SELECT request_id, seg, v, regexp_full_match(seg, {_UUID_FULL}) AS ok_room,
             CASE WHEN regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(v AS DATE) END AS d
      FROM q)
SELECT request_id, CASE WHEN ok_room THEN lower(seg) END AS room_id, d AS slot_date,
       CASE WHEN NOT ok_room THEN 'room_id' WHEN v IS NULL OR v = '' THEN 'date_missing'
            WHEN d IS NULL THEN 'date_format' END AS problem
FROM c
"""

VALIDATE_PAGE_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE method = 'GET' AND path = '/bookings/list'),
v AS (SELECT request_id, {_first_value_sql('page')} AS pv, {_first_value_sql('pageSize')} AS sv FROM r),
n AS (SELECT request_id,
             CASE WHEN pv IS NULL OR pv = '' THEN 1 WHEN regexp_full_match(pv, '[+-]?[0-9]+') THEN TRY_CAST(pv AS INT) END
               AS page,
             CASE WHEN sv IS NULL OR sv = '' THEN 20 WHEN regexp_full_match(sv, '[+-]?[0-9]+') THEN TRY_CAST(sv AS INT) END
               AS size
      FROM v)
SELECT request_id, CASE WHEN page >= 1 THEN page END AS page,
       CASE WHEN size BETWEEN 1 AND 100 THEN size END AS page_size,
       CASE WHEN page IS NULL OR page < 1 THEN 'page' WHEN size IS NULL OR size NOT BETWEEN 1 AND 100 THEN 'page_size'
       END AS problem
FROM n
"""

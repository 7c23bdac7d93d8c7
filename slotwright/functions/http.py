"""Expressions over the raw HTTP request log: routes, query strings, integers.

The service routes on exact path segments and reads query parameters the
way Go's `url.Values.Get` does: pairs split on '&', key and value
URL-decoded, the first value of a key wins, and a missing or empty value
means "not given".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwright.functions.ids import col_

# The routed endpoints: name, method and a path pattern in which `{x}` stands
# for one non-empty path segment.  Anything else is not found.
ENDPOINTS = [
    ("register", "POST", "/register"),
    ("list_rooms", "GET", "/rooms/list"),
    ("create_room", "POST", "/rooms/create"),
    ("create_schedule", "POST", "/rooms/{x}/schedule/create"),
    ("list_slots", "GET", "/rooms/{x}/slots/list"),
    ("create_booking", "POST", "/bookings/create"),
    ("cancel_booking", "POST", "/bookings/{x}/cancel"),
    ("my_bookings", "GET", "/bookings/my"),
    ("list_bookings", "GET", "/bookings/list"),
]

# Which role each endpoint admits; None means any signed-in role and
# "public" means no sign-in at all.
ENDPOINT_ROLE = {
    "register": "public",
    "list_rooms": None,
    "list_slots": None,
    "create_room": "admin",
    "create_schedule": "admin",
    "list_bookings": "admin",
    "create_booking": "user",
    "cancel_booking": "user",
    "my_bookings": "user",
}


def _path_regex(pattern: str) -> str:
    return "^" + pattern.replace("{x}", "([^/]+)") + r"\z"


def endpoint(method: Column | str = "method", path: Column | str = "path") -> Column:
    """Name of the routed endpoint, or null for an unknown route."""
    m, p = col_(method), col_(path)
    expr = None
    for name, verb, pattern in ENDPOINTS:
        cond = (m == F.lit(verb)) & p.rlike(_path_regex(pattern))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def routes_to(name: str, method: Column | str = "method", path: Column | str = "path") -> Column:
    """True when the request is routed to endpoint `name`."""
    for ep, verb, pattern in ENDPOINTS:
        if ep == name:
            p = col_(path)
            exact = F.lit(pattern) == p if "{x}" not in pattern else p.rlike(_path_regex(pattern))
            return (col_(method) == F.lit(verb)) & F.coalesce(exact, F.lit(False))
    raise ValueError(f"unknown endpoint {name}")


def path_segment(path: Column | str, index: int) -> Column:
    """The 1-based segment of a path ('/a/b' has segments 'a' and 'b')."""
    return F.split_part(col_(path), F.lit("/"), F.lit(index + 1))


def query_param(query: Column | str, key: str) -> Column:
    """First URL-decoded value of `key` in a raw query string, else null.

    A pair whose key or value has broken percent-encoding is skipped, as the
    Go parser drops it.
    """
    pairs = F.split(F.coalesce(col_(query), F.lit("")), "&")
    def pair(kv: Column) -> Column:
        eq = F.instr(kv, "=")
        key_part = F.when(eq > 0, kv.substr(F.lit(1), eq - 1)).otherwise(kv)
        value_part = F.when(eq > 0, kv.substr(eq + 1, F.lit(1 << 30))).otherwise(F.lit(""))
        return F.struct(
            F.try_url_decode(key_part).alias("k"),
            F.try_url_decode(value_part).alias("v"),
        )

    decoded = F.transform(pairs, pair)
    hits = F.filter(decoded, lambda e: (e["k"] == F.lit(key)) & e["v"].isNotNull())
    return F.try_element_at(hits, F.lit(1))["v"]


def strict_int(s: Column) -> Column:
    """A decimal integer with an optional sign and nothing else, else null."""
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("int"))


STRICT_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(s: Column) -> Column:
    """A real calendar date written exactly yyyy-MM-dd, else null."""
    return F.when(s.rlike(STRICT_DATE), F.try_to_date(s, "yyyy-MM-dd"))

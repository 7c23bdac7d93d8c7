"""Ingest of the raw booking log: fixed schema, one row per request, labelled.

Repeated deliveries are exact copies, so `dropDuplicates(request_id)` keeps
one (combined map-side before the shuffle).  Late rows keep their request
time and are not a problem; rows with a problem are kept and routed to a
quarantine folder by the writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.functions.ids import is_nil_uuid, is_uuid
from slotwright.functions.times import utc_date
from slotwright.sources.sinks import write_snapshot


def _bad_id(c: str) -> F.Column:
    return F.col(c).isNull() | ~is_uuid(c) | is_nil_uuid(c)


def label_booking_log(log: DataFrame) -> DataFrame:
    """Each request once, with `request_day` and its first `problem` (or null)."""
    r = log.dropDuplicates(["request_id"])
    op = F.col("op")
    problem = (F.when(~op.isin("create", "cancel") | op.isNull(), F.lit("op"))
                .when(F.col("actor_id").isNull(), F.lit("actor"))
                .when((op == "create") & _bad_id("slot_id"), F.lit("slot_id"))
                .when(_bad_id("booking_id"), F.lit("booking_id")))
    return r.select(*log.columns, utc_date("ts").alias("request_day"), problem.alias("problem"))


def write_ingested(labelled: DataFrame, out_dir: str) -> dict[str, str]:
    """Write usable rows partitioned by request_day and problem rows to quarantine."""
    good = write_snapshot(labelled.filter(F.col("problem").isNull()).drop("problem"),
                          f"{out_dir}/requests", ["request_day"])
    bad = write_snapshot(labelled.filter(F.col("problem").isNotNull()), f"{out_dir}/quarantine")
    return {"requests": good, "quarantine": bad}


# Check SQL (DuckDB) for the labelling.

_UUID_RE = "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'"
_NIL = "'00000000-0000-0000-0000-000000000000'"

INGEST_BOOKING_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM booking_requests)
SELECT *, CAST(timezone('UTC', ts) AS DATE) AS request_day, CASE
  WHEN op IS NULL OR op NOT IN ('create', 'cancel') THEN 'op'
  WHEN actor_id IS NULL THEN 'actor'
  WHEN op = 'create' AND (slot_id IS NULL OR NOT regexp_full_match(slot_id, {_UUID_RE})
                          OR lower(slot_id) = {_NIL}) THEN 'slot_id'
  WHEN booking_id IS NULL OR NOT regexp_full_match(booking_id, {_UUID_RE}) OR lower(booking_id) = {_NIL}
    THEN 'booking_id'
  END AS problem
FROM r
"""

"""Plan properties: Python only where bodies are decoded, filters pushed to the scans."""

import pytest
from helpers import data_dir

from slotwright.operators import ledger
from slotwright.plans import jobs
from slotwright.sources.tables import read_table

DECODING = {"decode_register_requests", "decode_room_requests", "decode_schedule_requests",
            "decode_booking_bodies", "validate_schedules", "validate_users", "validate_rooms",
            "register_users", "create_rooms", "create_schedules", "replay_api_bookings"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "available_slots", "count_slots", "room_day_utilization", "answer_availability", "upcoming_bookings",
    "page_bookings", "authorize_requests", "request_volume", "admit_bookings", "cancel_bookings",
    "lookup_request_targets", "audit_constraints", "sample_by_strata", "export_booking_pages",
    "decode_room_requests", "validate_users",
])
def test_python_runs_only_where_bodies_are_decoded(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    has_python = "ArrowEvalPython" in text or "BatchEvalPython" in text
    assert has_python == (name in DECODING)


def test_flagship_pushes_filters_and_prunes_columns(spark):
    df = jobs.available_slots(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in text
    assert "EqualTo(status,active)" in text
    assert "ReadSchema: struct<slot_id:string,status:string>" in text


def test_request_checks_shuffle_requests_twice(spark):
    """By actor and by slot; dropping the copies of a request needs no shuffle of its own."""
    log, users, slots = (read_table(spark, data_dir("sf0.001"), n) for n in ("booking_requests", "users", "slots"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(ledger.check_requests(ledger.booking_log_requests(log), users, slots))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert text.count("Exchange ") == 4  # requests and users by actor, requests and slots by slot

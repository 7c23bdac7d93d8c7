"""The write steps: new snapshots, partitioned layouts and quarantine folders."""

import os
import tempfile

import pytest
from helpers import data_dir

from slotwright.operators import accounts, availability, export, ingest, requests, slots
from slotwright.sources.schemas import BOOKING_REQUESTS
from slotwright.sources.tables import SchemaMismatch, read_log, read_table, table_path


def _new_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ingest_writes_by_day_and_quarantines(spark):
    d = data_dir("odd")
    labelled = ingest.label_booking_log(read_log(spark, table_path(d, "booking_requests"), BOOKING_REQUESTS))
    out = ingest.write_ingested(labelled, _new_dir())
    good = spark.read.parquet(out["requests"])
    bad = spark.read.parquet(out["quarantine"])
    assert good.count() + bad.count() == labelled.count()
    assert bad.filter("problem IS NULL").count() == 0
    assert any(p.startswith("request_day=") for p in os.listdir(out["requests"]))
    with pytest.raises(Exception):
        ingest.write_ingested(labelled, os.path.dirname(out["requests"]))


def test_read_log_rejects_a_drifted_file(spark):
    d = _new_dir()
    log = read_table(spark, data_dir("sf0.001"), "booking_requests")
    log.write.parquet(f"{d}/a")
    log.withColumnRenamed("op", "operation").write.parquet(f"{d}/b")
    with pytest.raises(SchemaMismatch):
        read_log(spark, f"{d}/b", BOOKING_REQUESTS)
    assert read_log(spark, f"{d}/a", BOOKING_REQUESTS).count() == log.count()


def test_slot_writes_and_backfill_store(spark):
    d = data_dir("sf0.01")
    t = {n: read_table(spark, d, n) for n in ["api_requests", "users", "rooms", "schedules", "slots"]}
    new = slots.materialize_slots(t["schedules"], t["slots"], "2025-03-17", "2025-06-01", "2025-03-17T00:00:00Z")
    path = slots.write_slots(new.drop("is_new"), f"{_new_dir()}/slots")
    back = spark.read.parquet(path)
    assert back.count() == new.count() and "slot_date" in back.columns
    again = slots.materialize_slots(t["schedules"], back.drop("slot_date"), "2025-03-17", "2025-06-01",
                                    "2025-03-17T00:00:00Z")
    assert again.filter("is_new").count() == 0
    gen = availability.backfill_slots(t["api_requests"], t["users"], t["rooms"], t["schedules"], t["slots"])
    stored = slots.store_backfilled(t["slots"], gen)
    assert stored.count() == t["slots"].count() + gen.select("room_id", "start_time").distinct().count()
    assert slots.store_backfilled(stored, gen).count() == stored.count()


def test_schedule_and_quarantine_writes(spark):
    d = data_dir("odd")
    t = {n: read_table(spark, d, n) for n in ["api_requests", "users", "rooms", "schedules", "slots"]}
    w = accounts.create_schedules(t["api_requests"], t["users"], t["rooms"], t["schedules"], t["slots"])
    base = _new_dir()
    a, b = accounts.write_schedule_writes(w, f"{base}/schedules", f"{base}/slots")
    created = w.outcomes.filter("outcome = 'CREATED'")
    assert spark.read.parquet(a).count() == created.count()
    written = spark.read.schema("id string, room_id string, start_time timestamp, end_time timestamp, "
                                "created_at timestamp, slot_date date").parquet(b)
    assert written.count() == (created.agg({"new_slots": "sum"}).first()[0] or 0)
    q = requests.quarantine_undecodable(requests.room_bodies(t["api_requests"]), f"{base}/quarantine")
    assert spark.read.parquet(q).count() == requests.decode_room_requests(t["api_requests"]).filter(
        "NOT decoded").count()


def test_documents_are_written_one_per_line(spark):
    d = data_dir("sf0.01")
    docs = export.export_slot_lists(read_table(spark, d, "slots"), read_table(spark, d, "bookings"),
                                    "2025-03-24T00:00:00Z", "2025-03-31T00:00:00Z")
    path = export.write_slot_lists(docs, f"{_new_dir()}/slot-lists")
    assert spark.read.text(path).count() == docs.count()
    assert any(p.startswith("slot_date=") for p in os.listdir(path))

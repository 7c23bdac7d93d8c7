"""Stream jobs equal their batch counterparts, however the stream is cut."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import bag, data_dir
from slotwright.plans import jobs
from slotwright.sources.tables import read_table
from slotwright.streaming.ingest import label_requests, start_ingest_stream


class SplitLog:
    """A log copied into `parts` files in arrival order, written on demand."""

    def __init__(self, src: str, name: str, order: str, parts: int):
        self.table = pq.read_table(src).sort_by([(order, "ascending"), ("request_id", "ascending")])
        self.dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.name = name
        self.step = -(-self.table.num_rows // parts)
        self.parts = parts

    def write(self, *indexes: int) -> None:
        for i in indexes:
            f = os.path.join(self.dir, f"{self.name}-{i:03d}.parquet")
            pq.write_table(self.table.slice(i * self.step, self.step), f)
            os.utime(f, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def test_ingest_stream_keeps_each_request_once(spark):
    d = data_dir("odd")
    users = read_table(spark, d, "users")
    api = read_table(spark, d, "api_requests")
    log = SplitLog(f"{d}/api_requests.parquet", "api_requests", "ts", 3)
    log.write(0, 1, 2)
    log_dir = log.dir
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main, bad = start_ingest_stream(spark, log_dir, users, f"{base}/out", f"{base}/bad", f"{base}/ck",
                                    max_files_per_trigger=1)
    main.awaitTermination()
    bad.awaitTermination()
    got = spark.read.parquet(f"{base}/out").collect()
    assert len(got) == len({r.request_id for r in got}) == api.select("request_id").distinct().count()
    batch = {r.request_id: (r.endpoint, r.decision, r.body_ok)
             for r in label_requests(api.dropDuplicates(["request_id"]), users).collect()}
    assert {r.request_id: (r.endpoint, r.decision, r.body_ok) for r in got} == batch
    quarantined = spark.read.parquet(f"{base}/bad")
    assert quarantined.filter("body_ok").count() == 0
    assert quarantined.count() == sum(1 for v in batch.values() if v[2] is False)


@pytest.mark.parametrize("job, log, order", [(jobs.stream_ingest_requests, "api_requests", "ts"),
                                             (jobs.stream_booking_ledger, "booking_requests", "logged_at")])
def test_streams_read_a_log_of_one_file_or_of_many(spark, job, log, order):
    d = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("users", "slots", "bookings"):
        os.symlink(f"{d}/{name}.parquet", f"{folder}/{name}.parquet")
    parts = SplitLog(f"{d}/{log}.parquet", log, order, 3)
    parts.write(0, 1, 2)
    os.symlink(parts.dir, f"{folder}/{log}.parquet")
    many = job(spark, folder).collect()
    assert len(many) == read_table(spark, d, log).select("request_id").distinct().count()
    assert bag(many) == bag(job(spark, d).collect())


def test_body_ok_agrees_with_the_decoders(spark):
    from slotwright.operators import requests
    d = data_dir("odd")
    api = read_table(spark, d, "api_requests")
    labelled = {r.request_id: r.body_ok for r in label_requests(api.dropDuplicates(["request_id"]),
                                                                read_table(spark, d, "users")).collect()}
    decoded = {}
    for job in (requests.decode_register_requests, requests.decode_room_requests,
                requests.decode_schedule_requests, requests.decode_booking_bodies):
        decoded.update({r.request_id: r.decoded for r in job(api).collect()})
    assert {k: v for k, v in labelled.items() if v is not None} == decoded


def _plain_alerts(log, slots, bookings, outcomes):
    """Refused requests and the cancel that freed their slot, following the log one request at a time."""
    start = {s["id"]: s["start_time"] for s in slots}
    slot_of = {b["id"].lower(): b["slot_id"] for b in bookings}
    waiting, alerts = {}, {}
    for r in sorted({r["request_id"]: r for r in log}.values(), key=lambda r: (r["logged_at"], r["request_id"])):
        outcome = outcomes[r["request_id"]]
        if outcome == "CREATED":
            slot_of[r["booking_id"].lower()] = r["slot_id"].lower()
        elif outcome == "SLOT_ALREADY_BOOKED":
            waiting.setdefault(r["slot_id"].lower(), []).append(r)
        elif outcome == "CANCELLED":
            slot = slot_of[r["booking_id"].lower()]
            if r["ts"] <= start[slot]:
                for w in waiting.pop(slot, []):
                    alerts[w["request_id"]] = (w["actor_id"], slot, r["request_id"], r["ts"])
    return alerts

"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs with their fixed schemas, applies the
operators with the documented default parameters and returns the result
DataFrame lazily; nothing is collected.  Parameters can be overridden by
keyword.  The store snapshot is taken at 2025-03-17 00:00 UTC, which is the
default "now" of the jobs that need one.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession

from slotwright.operators import (
    accounts,
    audits,
    availability,
    choices,
    export,
    forecast,
    ledger,
    listings,
    lookups,
    occupancy,
    requests,
    sampling,
    series,
    service,
    slots,
    snapshots,
    stats,
    upkeep,
)
from slotwright.runtime import configure, materialize
from slotwright.sources.tables import read_table, stream_path

SNAPSHOT_AS_OF = "2025-03-17T00:00:00Z"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(configure(spark), root, name)


def _reader(spark: SparkSession, root: str):
    """A function that reads one named table of `root`."""
    def read(name: str) -> DataFrame:
        return _t(spark, root, name)
    return read


# --- slots and availability -------------------------------------------------

def expand_slots(spark, sf_dir, first_date="2025-03-17", last_date="2025-03-23"):
    """Every 30-minute slot of every usable weekly schedule over a date range."""
    return slots.expand_slots(_t(spark, sf_dir, "schedules"), first_date, last_date)


def materialize_slots(spark, sf_dir, first_date="2025-03-17", last_date="2025-06-01", as_of=SNAPSHOT_AS_OF):
    """The new slots table after generating a date range, adding only missing (room, start) keys."""
    return slots.materialize_slots(_t(spark, sf_dir, "schedules"), _t(spark, sf_dir, "slots"),
                                   first_date, last_date, as_of)


def available_slots(spark, sf_dir, range_start="2025-03-24T00:00:00Z", range_end="2025-03-31T00:00:00Z"):
    """Slots of all rooms starting in a time range with no active booking, ordered by start."""
    return availability.available_slots(_t(spark, sf_dir, "slots"), _t(spark, sf_dir, "bookings"),
                                        range_start, range_end)


def count_slots(spark, sf_dir, first_date="2025-03-17", last_date="2025-04-13"):
    """Slots per room and UTC day over a date range, zero where a room has none."""
    return slots.count_slots(_t(spark, sf_dir, "rooms"), _t(spark, sf_dir, "slots"), first_date, last_date)


def assign_default_schedules(spark, sf_dir, as_of=SNAPSHOT_AS_OF):
    """The schedules table with the all-week 08:00-18:00 default given to rooms without one."""
    return slots.assign_default_schedules(_t(spark, sf_dir, "rooms"), _t(spark, sf_dir, "schedules"), as_of)


def room_day_utilization(spark, sf_dir):
    """Per room and UTC day: slots, actively booked slots, free slots and the booked share."""
    return availability.room_day_utilization(_t(spark, sf_dir, "slots"), _t(spark, sf_dir, "bookings"))


def next_free_slot_per_room(spark, sf_dir, as_of=SNAPSHOT_AS_OF):
    """Each room's earliest free slot at or after a time, with the wait in minutes."""
    return availability.next_free_slot_per_room(_t(spark, sf_dir, "slots"), _t(spark, sf_dir, "bookings"), as_of)


def free_capacity_by_day(spark, sf_dir):
    """Per UTC day: slots, free slots, rooms with slots and rooms with a free slot."""
    return availability.free_capacity_by_day(_t(spark, sf_dir, "slots"), _t(spark, sf_dir, "bookings"))


def missing_slot_days(spark, sf_dir, as_of="2025-03-17T12:00:00Z"):
    """Room-days inside the booking horizon that the schedule covers but that have no slots."""
    return slots.missing_slot_days(_t(spark, sf_dir, "schedules"), _t(spark, sf_dir, "slots"), as_of)


def audit_slot_grid(spark, sf_dir):
    """Slots that are off their room's weekly grid, with the first reason."""
    return slots.audit_slot_grid(_t(spark, sf_dir, "slots"), _t(spark, sf_dir, "schedules"))


def backfill_slots(spark, sf_dir):
    """Slots generated for requested room-days inside the horizon that have none yet."""
    t = _reader(spark, sf_dir)
    return availability.backfill_slots(t("api_requests"), t("users"), t("rooms"), t("schedules"),
                                       t("slots")).drop("first_ts")


def answer_availability(spark, sf_dir):
    """The answer to every list-slots request: outcome and the free start times of that day."""
    t = _reader(spark, sf_dir)
    answers, _ = availability.answer_availability(t("api_requests"), t("users"), t("rooms"), t("schedules"),
                                                  t("slots"), t("bookings"))
    return answers


# --- exports ---------------------------------------------------------------------

def export_slot_lists(spark, sf_dir, range_start="2025-03-24T00:00:00Z", range_end="2025-03-31T00:00:00Z"):
    """Free-slot lists per room and day as slot-list JSON documents."""
    return export.export_slot_lists(_t(spark, sf_dir, "slots"), _t(spark, sf_dir, "bookings"),
                                    range_start, range_end)


def export_booking_pages(spark, sf_dir, page_size=100):
    """Every page of the all-bookings listing as a JSON document with pagination."""
    return export.export_booking_pages(_t(spark, sf_dir, "bookings"), page_size)


def export_my_bookings(spark, sf_dir, as_of=SNAPSHOT_AS_OF):
    """Each employee's upcoming bookings as a my-bookings JSON document."""
    return export.export_my_bookings(_t(spark, sf_dir, "users"), _t(spark, sf_dir, "bookings"),
                                     _t(spark, sf_dir, "slots"), as_of)


def export_room_list(spark, sf_dir):
    """The whole room list, oldest first, as one JSON document."""
    return export.export_room_list(_t(spark, sf_dir, "rooms"))


def export_users(spark, sf_dir):
    """Each user as a public JSON document without password data."""
    return export.export_users(_t(spark, sf_dir, "users"))


def export_schedules(spark, sf_dir):
    """Each schedule as a JSON document without its creation time."""
    return export.export_schedules(_t(spark, sf_dir, "schedules"))


# --- the booking ledger -------------------------------------------------------------

def _replay(spark, sf_dir, order_by="ts", ops=None):
    t = _reader(spark, sf_dir)
    log = t("booking_requests")
    if ops is not None:
        log = log.filter(log["op"].isin(*ops))
    reqs = ledger.booking_log_requests(log, order_by)
    ops = ops or ["create", "cancel"]
    return ledger.replay(reqs, t("users"), t("slots"), t("bookings"),
                         has_creates="create" in ops, has_cancels="cancel" in ops)


def ingest_booking_requests(spark, sf_dir):
    """The booking log read with its fixed schema, once per request, labelled with its first problem."""
    from slotwright.operators.ingest import label_booking_log
    from slotwright.sources.schemas import BOOKING_REQUESTS
    from slotwright.sources.tables import read_log, table_path
    return label_booking_log(read_log(configure(spark), table_path(sf_dir, "booking_requests"), BOOKING_REQUESTS))


def admit_bookings(spark, sf_dir):
    """Outcome of every create in the booking log, applied in order against the stored bookings."""
    rp = _replay(spark, sf_dir, ops=["create"])
    o = rp.outcomes.filter("op = 'create'")
    created = o["outcome"] == "CREATED"
    from pyspark.sql import functions as F
    return o.select("request_id", "outcome", F.when(created, o["booking_id"]).alias("booking_id"),
                    F.when(created, o["slot_id"]).alias("slot_id"),
                    F.when(created, ledger.conference_link(o["booking_id"], o["want_link"])).alias("conference_link"))


def cancel_bookings(spark, sf_dir):
    """Outcome of every cancel in the booking log against the stored bookings."""
    rp = _replay(spark, sf_dir, ops=["cancel"])
    return rp.outcomes.filter("op = 'cancel'").select("request_id", "outcome", "booking_id")


def replay_bookings(spark, sf_dir):
    """Outcome of every request of the mixed booking log, replayed in request-time order."""
    return ledger.replay_outcomes(_replay(spark, sf_dir))


def merge_booking_snapshot(spark, sf_dir):
    """The bookings table after the whole log: stored rows with new statuses plus admitted creates."""
    return ledger.merged_bookings(_replay(spark, sf_dir), _t(spark, sf_dir, "bookings"))


def rebooked_slots(spark, sf_dir):
    """Admitted creates that took a slot freed by an earlier cancel, with the freeing cancel."""
    return ledger.rebooked_slots(_replay(spark, sf_dir))


def slot_contention(spark, sf_dir):
    """Per slot reached by creates: attempts, distinct actors and how they were answered."""
    return ledger.slot_contention(_replay(spark, sf_dir), _t(spark, sf_dir, "slots"))


def outcome_summary(spark, sf_dir):
    """Replay outcomes counted per operation with their public code and HTTP status."""
    return ledger.outcome_summary(_replay(spark, sf_dir))


def late_row_impact(spark, sf_dir):
    """Requests whose outcome differs between request-time and arrival order, with their lag."""
    from pyspark.sql import functions as F
    t = _reader(spark, sf_dir)
    # What does not depend on the order is checked once.  Replayed in arrival order,
    # a request's place in the order is its arrival time.
    checked = materialize(ledger.check_requests(
        ledger.booking_log_requests(t("booking_requests"), "logged_at"), t("users"), t("slots")))
    by_ts = ledger.replay_outcomes(ledger.replay_checked(checked.withColumn("order_ts", F.col("ts")), t("bookings")))
    by_ts = by_ts.withColumnRenamed("outcome", "replay_outcome")
    by_arrival = ledger.replay_checked(checked, t("bookings")).outcomes.select(
        "request_id", F.col("outcome").alias("arrival_outcome"),
        F.floor((F.unix_micros("order_ts") - F.unix_micros("ts")) / F.lit(1_000_000)).cast("bigint")
        .alias("lag_seconds"))
    d = by_ts.join(by_arrival, "request_id").filter(F.col("replay_outcome") != F.col("arrival_outcome"))
    return d.select("request_id", "op", "replay_outcome", "arrival_outcome", "lag_seconds")


def replay_api_bookings(spark, sf_dir):
    """Outcome of every create-booking and cancel call in the raw API log."""
    t = _reader(spark, sf_dir)
    rp = ledger.replay(ledger.api_booking_requests(t("api_requests")), t("users"), t("slots"), t("bookings"),
                       creates_can_be_cancelled=False)
    return ledger.replay_outcomes(rp)


# --- listings, lookups and counts ------------------------------------------------------

def list_rooms(spark, sf_dir):
    """All rooms oldest first with their position."""
    return listings.list_rooms(_t(spark, sf_dir, "rooms"))


def page_bookings(spark, sf_dir, page=3, page_size=50):
    """One page of all bookings, newest first, with the total; page arguments are clamped."""
    return listings.page_bookings(_t(spark, sf_dir, "bookings"), page, page_size)


def answer_page_requests(spark, sf_dir):
    """The answer to every list-bookings request: outcome, the page's booking ids and the total."""
    return listings.answer_page_requests(_t(spark, sf_dir, "api_requests"), _t(spark, sf_dir, "users"),
                                         _t(spark, sf_dir, "bookings"))


def upcoming_bookings(spark, sf_dir, as_of=SNAPSHOT_AS_OF):
    """Each user's bookings whose slot starts at or after a time, ranked in slot order."""
    return listings.upcoming_bookings(_t(spark, sf_dir, "bookings"), _t(spark, sf_dir, "slots"), as_of)


def answer_my_bookings(spark, sf_dir):
    """The answer to every my-bookings request: outcome and the actor's upcoming booking ids."""
    t = _reader(spark, sf_dir)
    return listings.answer_my_bookings(t("api_requests"), t("users"), t("bookings"), t("slots"))


def lookup_request_targets(spark, sf_dir):
    """The actor, slot, room, schedule and booking that each booking-log request names."""
    t = _reader(spark, sf_dir)
    return lookups.lookup_request_targets(t("booking_requests"), t("users"), t("slots"), t("schedules"),
                                          t("bookings"))


def dataset_summary(spark, sf_dir, as_of=SNAPSHOT_AS_OF):
    """One row of eleven counts describing the store at a time."""
    t = _reader(spark, sf_dir)
    return stats.dataset_summary(t("users"), t("rooms"), t("schedules"), t("slots"), t("bookings"), as_of)


def user_booking_activity(spark, sf_dir, as_of=SNAPSHOT_AS_OF):
    """Per booking user: bookings by status, upcoming ones and first and last booking time."""
    return stats.user_booking_activity(_t(spark, sf_dir, "bookings"), _t(spark, sf_dir, "slots"), as_of)


def room_usage_stats(spark, sf_dir):
    """Per room: slots, bookings by status, distinct bookers and the cancellation share."""
    t = _reader(spark, sf_dir)
    return stats.room_usage_stats(t("rooms"), t("slots"), t("bookings"))


def request_volume(spark, sf_dir):
    """API requests per endpoint and UTC hour with their authorization decisions."""
    return requests.request_volume(_t(spark, sf_dir, "api_requests"), _t(spark, sf_dir, "users"))


def slot_query_demand(spark, sf_dir):
    """Demand per room and requested day from accepted list-slots requests."""
    t = _reader(spark, sf_dir)
    return stats.slot_query_demand(t("api_requests"), t("users"), t("rooms"))


def top_contended_slots(spark, sf_dir):
    """The ten slots that creates name most often."""
    return stats.top_contended_slots(_t(spark, sf_dir, "booking_requests"), _t(spark, sf_dir, "slots"))


def approx_lead_time_quantiles(spark, sf_dir):
    """Approximate median, 90th and 99th percentile booking lead time per room."""
    return stats.approx_lead_time_quantiles(_t(spark, sf_dir, "bookings"), _t(spark, sf_dir, "slots"))


def approx_distinct_bookers(spark, sf_dir):
    """Approximate distinct bookers per room and ISO week."""
    return stats.approx_distinct_bookers(_t(spark, sf_dir, "bookings"), _t(spark, sf_dir, "slots"))


# --- the API log: routing, decoding, validation -----------------------------------------

def authorize_requests(spark, sf_dir):
    """Each API request's endpoint, actor role and authorization decision."""
    return requests.authorize_requests(_t(spark, sf_dir, "api_requests"), _t(spark, sf_dir, "users"))


def decode_register_requests(spark, sf_dir):
    """Registration bodies decoded into typed fields, with a decoded flag."""
    return requests.decode_register_requests(_t(spark, sf_dir, "api_requests"))


def decode_room_requests(spark, sf_dir):
    """Create-room bodies decoded into typed fields, with a decoded flag."""
    return requests.decode_room_requests(_t(spark, sf_dir, "api_requests"))


def decode_schedule_requests(spark, sf_dir):
    """Create-schedule requests: the room from the path and the window from the body."""
    return requests.decode_schedule_requests(_t(spark, sf_dir, "api_requests"))


def decode_booking_bodies(spark, sf_dir):
    """Create-booking bodies decoded into a slot id and a link flag."""
    return requests.decode_booking_bodies(_t(spark, sf_dir, "api_requests"))


def validate_schedules(spark, sf_dir):
    """Each create-schedule request's first failed rule and its window in minutes."""
    return requests.validate_schedules(_t(spark, sf_dir, "api_requests")).select(
        "request_id", "problem", "start_min", "end_min")


def validate_users(spark, sf_dir):
    """Each registration request's first failed rule."""
    return requests.validate_users(_t(spark, sf_dir, "api_requests")).select("request_id", "email", "role",
                                                                              "problem")


def validate_rooms(spark, sf_dir):
    """Each create-room request's first failed rule."""
    return requests.validate_rooms(_t(spark, sf_dir, "api_requests")).select("request_id", "name", "problem")


def validate_slot_queries(spark, sf_dir):
    """Each list-slots request's room id and date, parsed and checked."""
    return requests.validate_slot_queries(_t(spark, sf_dir, "api_requests")).select(
        "request_id", "room_id", "slot_date", "problem")


def validate_page_requests(spark, sf_dir):
    """Each list-bookings request's page and page size, parsed, checked and defaulted."""
    return requests.validate_page_requests(_t(spark, sf_dir, "api_requests")).select(
        "request_id", "page", "page_size", "problem")


def validate_cancel_paths(spark, sf_dir):
    """Each cancel request's booking id, parsed and checked."""
    return requests.validate_cancel_paths(_t(spark, sf_dir, "api_requests"))


# --- writes from the API log ------------------------------------------------------------

def register_users(spark, sf_dir):
    """Outcome of every registration: first valid claim on an email wins."""
    return accounts.register_users(_t(spark, sf_dir, "api_requests"), _t(spark, sf_dir, "users")).drop("ts")


def create_rooms(spark, sf_dir):
    """Outcome of every create-room request; admins only."""
    return accounts.create_rooms(_t(spark, sf_dir, "api_requests"), _t(spark, sf_dir, "users")).drop("ts")


def create_schedules(spark, sf_dir):
    """Outcome of every create-schedule request and the slots its first week adds."""
    t = _reader(spark, sf_dir)
    return accounts.create_schedules(t("api_requests"), t("users"), t("rooms"), t("schedules"), t("slots")).outcomes


def seed_default_users(spark, sf_dir, as_of=SNAPSHOT_AS_OF):
    """Whether each default account exists, conflicts on email or is inserted."""
    actions, _ = accounts.seed_default_users(_t(spark, sf_dir, "users"), as_of)
    return actions


def purge_rooms(spark, sf_dir, room_ids=None):
    """Rows before, deleted and after per table when chosen rooms are deleted with what hangs on them."""
    t = _reader(spark, sf_dir)
    return accounts.purge_rooms(t("rooms"), t("schedules"), t("slots"), t("bookings"), room_ids).summary


def purge_users(spark, sf_dir, keep_ids=None):
    """Users outside a keep-list, deleted or refused when bookings still reference them."""
    actions, _ = accounts.purge_users(_t(spark, sf_dir, "users"), _t(spark, sf_dir, "bookings"), keep_ids)
    return actions


# --- sampling and seeding -------------------------------------------------------------------

def index_members(spark, sf_dir, role="user"):
    """Dense zero-based index of the users of one role in id order."""
    return sampling.index_members(_t(spark, sf_dir, "users"), role)


def assign_by_hash(spark, sf_dir, salt=0, role="user"):
    """A stable member user for every slot from a salted hash of its id."""
    return sampling.assign_by_hash(_t(spark, sf_dir, "slots"), _t(spark, sf_dir, "users"), salt, role)


def sample_every_nth(spark, sf_dir, n=2, as_of=SNAPSHOT_AS_OF):
    """Every nth slot per room in start order, then those already started."""
    return sampling.sample_every_nth(_t(spark, sf_dir, "slots"), n, as_of)


def sample_by_strata(spark, sf_dir, as_of=SNAPSHOT_AS_OF):
    """Repeatable stratified slot sample by time band and hash bucket."""
    return sampling.sample_by_strata(_t(spark, sf_dir, "slots"), as_of)


def seed_load_test_bookings(spark, sf_dir, as_of=SNAPSHOT_AS_OF):
    """A load-test bookings table: the stratified sample booked by hash-assigned users."""
    return sampling.seed_load_test_bookings(_t(spark, sf_dir, "slots"), _t(spark, sf_dir, "users"), as_of).select(
        "slot_id", "stratum", "user_id", "status")


def seed_demo_bookings(spark, sf_dir, as_of=SNAPSHOT_AS_OF, demo_user="00000000-0000-0000-0000-000000000002"):
    """Demo bookings: every second started slot per room for the demo user, skipping taken slots."""
    return sampling.seed_demo_bookings(_t(spark, sf_dir, "slots"), _t(spark, sf_dir, "bookings"), as_of,
                                       demo_user).select("slot_id", "user_id", "status")


# --- audits ------------------------------------------------------------------------------------

def audit_constraints(spark, sf_dir):
    """Every breach of keys, uniqueness, references, not-null and length rules in the store."""
    t = _reader(spark, sf_dir)
    return audits.audit_constraints(t("users"), t("rooms"), t("schedules"), t("slots"), t("bookings"))


def audit_user_overlaps(spark, sf_dir):
    """Pairs of one user's active bookings whose slots overlap in time."""
    return audits.audit_user_overlaps(_t(spark, sf_dir, "bookings"), _t(spark, sf_dir, "slots"))


# --- streams ---------------------------------------------------------------------------------
# A stream job runs its stream over the log file with an available-now trigger,
# keeping its checkpoint and outputs under the session's checkpoint folder, and
# returns the final result read back from what the stream committed.

def _new_folder(spark, kind, name):
    """A folder of its own for one run, under the session's checkpoint folder."""
    import uuid
    from slotwright.runtime import checkpoint_dir
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}/{name}-{uuid.uuid4().hex}"


def _stream_base(spark, name):
    return _new_folder(spark, "streams", name)


def _run_ledger_stream(spark, sf_dir, with_alerts=False):
    from slotwright.streaming import ledger as stream_ledger
    t = _reader(spark, sf_dir)
    base = _stream_base(spark, "ledger")
    q = stream_ledger.start_ledger_stream(spark, stream_path(sf_dir, "booking_requests"), t("users"), t("slots"),
                                          t("bookings"), base, with_alerts=with_alerts)
    q.awaitTermination()
    return stream_ledger.LedgerPaths(base), t("bookings")


def stream_booking_ledger(spark, sf_dir):
    """The booking log as a stream: one answer per request, in arrival order."""
    from slotwright.streaming import ledger as stream_ledger
    paths, bookings = _run_ledger_stream(spark, sf_dir)
    return stream_ledger.stream_booking_ledger(spark, paths, bookings)


def stream_active_holders(spark, sf_dir):
    """The current holder of every actively booked slot after the log stream."""
    from slotwright.streaming import ledger as stream_ledger
    paths, bookings = _run_ledger_stream(spark, sf_dir)
    return stream_ledger.stream_active_holders(spark, paths, bookings)


def stream_outcome_counts(spark, sf_dir):
    """Ledger stream outcomes per hour of request time, operation and outcome."""
    from slotwright.streaming import ledger as stream_ledger
    paths, bookings = _run_ledger_stream(spark, sf_dir)
    return stream_ledger.stream_outcome_counts(spark, paths, bookings)


def stream_freed_slot_alerts(spark, sf_dir):
    """Requests refused on a taken slot that a later cancel freed, with that cancel."""
    from slotwright.streaming import ledger as stream_ledger
    paths, bookings = _run_ledger_stream(spark, sf_dir, with_alerts=True)
    return stream_ledger.stream_freed_slot_alerts(spark, paths, bookings)


def stream_ingest_requests(spark, sf_dir):
    """The API log as a stream, kept once per request and labelled; undecodable bodies quarantined."""
    from slotwright.streaming.ingest import start_ingest_stream
    base = _stream_base(spark, "ingest")
    main, bad = start_ingest_stream(configure(spark), stream_path(sf_dir, "api_requests"), _t(spark, sf_dir, "users"),
                                    f"{base}/labelled", f"{base}/quarantine", f"{base}/checkpoint")
    main.awaitTermination()
    bad.awaitTermination()
    return spark.read.parquet(f"{base}/labelled")


# --- reports beyond the service's own endpoints ------------------------------------------------

def room_hour_utilization(spark, sf_dir):
    """Per room, ISO weekday and UTC hour: slots, booked slots and the booked share."""
    return availability.room_hour_utilization(_t(spark, sf_dir, "slots"), _t(spark, sf_dir, "bookings"))


def release_delays(spark, sf_dir):
    """Bookings the log admitted and later released, with how long each held its slot."""
    return ledger.release_delays(_replay(spark, sf_dir))


def slot_coverage(spark, sf_dir, first_date="2025-03-17", last_date="2025-04-13"):
    """Per room over a date range: expected, present, missing and extra slots, and the coverage share."""
    return slots.slot_coverage(_t(spark, sf_dir, "schedules"), _t(spark, sf_dir, "slots"), first_date, last_date)


def find_free_windows(spark, sf_dir, range_start="2025-03-24T00:00:00Z", range_end="2025-03-31T00:00:00Z", min_slots=2):
    """Adjoining free slots joined into windows, for meetings longer than one slot."""
    return occupancy.find_free_windows(_t(spark, sf_dir, "slots"), _t(spark, sf_dir, "bookings"), range_start, range_end, min_slots)


def peak_rooms_in_use(spark, sf_dir):
    """Per UTC day: the most rooms in use at once, when first, and for how long."""
    return occupancy.peak_rooms_in_use(_t(spark, sf_dir, "slots"), _t(spark, sf_dir, "bookings"))


# --- changes to the whole store -------------------------------------------------------------------
# These jobs write the tables they change to `folder`, or to a new one under the
# session's checkpoint folder, and return what was done.

def replay_api_log(spark, sf_dir, folder=None):
    """The answer to every API request, each with all earlier ones in effect; writes the five resulting tables."""
    t = _reader(spark, sf_dir)
    after = service.replay_service(t("api_requests"), t("users"), t("rooms"), t("schedules"), t("slots"), t("bookings"))
    snapshots.write_store(after, folder or _new_folder(spark, "stores", "api-log"))
    return after.answers


def find_alternative_slots(spark, sf_dir):
    """For creates refused on a taken slot: how many other rooms would have done, and the best of them."""
    t = _reader(spark, sf_dir)
    return choices.find_alternatives(_replay(spark, sf_dir), t("slots"), t("rooms"), t("bookings"))


def relocate_room_bookings(spark, sf_dir, as_of=SNAPSHOT_AS_OF, room_ids=None, folder=None):
    """Where the upcoming bookings of closing rooms can go; writes the bookings table after the moves."""
    t = _reader(spark, sf_dir)
    moves, bookings = choices.relocate_bookings(t("rooms"), t("slots"), t("bookings"), as_of, room_ids)
    snapshots.write_tables(folder or _new_folder(spark, "stores", "relocated"), bookings=bookings)
    return moves


def repeat_weekly_bookings(spark, sf_dir, week_start="2025-03-17", weeks=8, as_of=SNAPSHOT_AS_OF, folder=None):
    """One week's bookings repeated in the following weeks; writes slots and bookings with those added."""
    t = _reader(spark, sf_dir)
    answers, new_slots, bookings = series.repeat_weekly(t("bookings"), t("slots"), t("schedules"), week_start, weeks, as_of)
    snapshots.write_tables(folder or _new_folder(spark, "stores", "series"), slots=new_slots, bookings=bookings)
    return answers


def forecast_slot_bookings(spark, sf_dir, as_of="2025-03-10T00:00:00Z"):
    """How likely each slot of the coming week is to be booked, learned from past slots."""
    return forecast.forecast_slot_bookings(_t(spark, sf_dir, "slots"), _t(spark, sf_dir, "bookings"), as_of)


def merge_duplicate_users(spark, sf_dir, folder=None):
    """Accounts merged into a person's oldest one, with the bookings moved; writes users and bookings."""
    merged, users, bookings = upkeep.merge_duplicate_users(_t(spark, sf_dir, "users"), _t(spark, sf_dir, "bookings"))
    snapshots.write_tables(folder or _new_folder(spark, "stores", "merged"), users=users, bookings=bookings)
    return merged


def archive_past_slots(spark, sf_dir, cutoff="2025-03-01T00:00:00Z", folder=None):
    """Slots that ended before a cutoff, with their bookings; writes a monthly archive and the remaining store."""
    t = _reader(spark, sf_dir)
    archive = upkeep.archive_past_slots(t("slots"), t("bookings"), t("rooms"), cutoff)
    snapshots.write_archive(archive, folder or _new_folder(spark, "stores", "archive"))
    return archive.report


def anonymize_store(spark, sf_dir, key=None, folder=None):
    """Bookings without personal data; writes them and the users.  Without a key, a new random one is used and forgotten."""
    users, bookings = upkeep.anonymize_store(_t(spark, sf_dir, "users"), _t(spark, sf_dir, "bookings"), key or token_hex(32))
    paths = snapshots.write_tables(folder or _new_folder(spark, "stores", "anonymous"), users=users, bookings=bookings)
    return spark.read.parquet(paths["bookings"])

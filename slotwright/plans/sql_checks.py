"""Registry of the check SQL kept beside each job, keyed by job name.

The SQL is DuckDB over the tables registered as views under their names and
states what the job returns with its default parameters.
"""

from slotwright.operators import accounts, audits, availability, ingest, listings, lookups, occupancy, requests, sampling, slots

SQL = {
    "available_slots": availability.AVAILABLE_SLOTS_SQL,
    "room_day_utilization": availability.ROOM_DAY_UTILIZATION_SQL,
    "next_free_slot_per_room": availability.NEXT_FREE_SLOT_PER_ROOM_SQL,
    "free_capacity_by_day": availability.FREE_CAPACITY_BY_DAY_SQL,
    "expand_slots": slots.EXPAND_SLOTS_SQL,
    "count_slots": slots.COUNT_SLOTS_SQL,
    "list_rooms": listings.LIST_ROOMS_SQL,
    "page_bookings": listings.PAGE_BOOKINGS_SQL,
    "upcoming_bookings": listings.UPCOMING_BOOKINGS_SQL,
    "index_members": sampling.INDEX_MEMBERS_SQL,
    "assign_by_hash": sampling.ASSIGN_BY_HASH_SQL,
    "sample_every_nth": sampling.SAMPLE_EVERY_NTH_SQL,
    "sample_by_strata": sampling.SAMPLE_BY_STRATA_SQL,
    "authorize_requests": requests.AUTHORIZE_REQUESTS_SQL,
    "validate_cancel_paths": requests.VALIDATE_CANCEL_PATHS_SQL,
    "request_volume": requests.REQUEST_VOLUME_SQL,
    "missing_slot_days": slots.MISSING_SLOT_DAYS_SQL,
    "audit_slot_grid": slots.AUDIT_SLOT_GRID_SQL,
    "assign_default_schedules": slots.ASSIGN_DEFAULT_SCHEDULES_SQL,
    "materialize_slots": slots.MATERIALIZE_SLOTS_SQL,
    "lookup_request_targets": lookups.LOOKUP_REQUEST_TARGETS_SQL,
    "ingest_booking_requests": ingest.INGEST_BOOKING_REQUESTS_SQL,
    "seed_default_users": accounts.SEED_DEFAULT_USERS_SQL,
    "purge_users": accounts.PURGE_USERS_SQL,
    "purge_rooms": accounts.PURGE_ROOMS_SQL,
    "seed_demo_bookings": sampling.SEED_DEMO_BOOKINGS_SQL,
    "seed_load_test_bookings": sampling.SEED_LOAD_TEST_BOOKINGS_SQL,
    "audit_user_overlaps": audits.AUDIT_USER_OVERLAPS_SQL,
    "answer_my_bookings": listings.ANSWER_MY_BOOKINGS_SQL,
    "room_hour_utilization": availability.ROOM_HOUR_UTILIZATION_SQL,
    "validate_slot_queries": requests.VALIDATE_SLOT_QUERIES_SQL,
    "validate_page_requests": requests.VALIDATE_PAGE_REQUESTS_SQL,
    "answer_page_requests": listings.ANSWER_PAGE_REQUESTS_SQL,
    "backfill_slots": availability.BACKFILL_SLOTS_SQL,
    "slot_query_demand": availability.SLOT_QUERY_DEMAND_SQL,
    "answer_availability": availability.ANSWER_AVAILABILITY_SQL,
    "slot_coverage": slots.SLOT_COVERAGE_SQL,
    "find_free_windows": occupancy.FIND_FREE_WINDOWS_SQL,
    "peak_rooms_in_use": occupancy.PEAK_ROOMS_IN_USE_SQL,
}

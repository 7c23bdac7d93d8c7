"""Every write step leaves a table that reads back as the job's result."""

import tempfile

from helpers import bag, data_dir

from slotwright.operators import accounts, ledger, seeding, snapshots
from slotwright.sources.tables import read_table

AS_OF = "2025-03-17T00:00:00Z"


def _new_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"


def _tables(spark, *names):
    return [read_table(spark, data_dir("sf0.001"), n) for n in names]


def test_replayed_bookings(spark):
    log, users, slot_rows, bookings = _tables(spark, "booking_requests", "users", "slots", "bookings")
    rp = ledger.replay(ledger.booking_log_requests(log), users, slot_rows, bookings)
    folder = _new_dir()
    snapshots.write_replayed_bookings(rp, bookings, folder)
    assert bag(read_table(spark, folder, "bookings").collect()) == bag(ledger.merged_bookings(rp, bookings).collect())


def test_registrations_and_rooms(spark):
    api, users, rooms = _tables(spark, "api_requests", "users", "rooms")
    folder = _new_dir()
    joined = accounts.register_users(api, users)
    made = accounts.create_rooms(api, users)
    snapshots.write_registrations(joined, users, folder)
    snapshots.write_new_rooms(made, rooms, folder)
    new_users, new_rooms = read_table(spark, folder, "users"), read_table(spark, folder, "rooms")
    emails = {r.email for r in joined.where("outcome = 'CREATED'").collect()}
    assert emails == {r.email for r in new_users.join(users, "id", "left_anti").collect()}
    assert new_users.count() == users.count() + len(emails) == new_users.select("id").distinct().count()
    assert new_rooms.count() == rooms.count() + made.where("outcome = 'CREATED'").count()


def test_purges(spark):
    tables = _tables(spark, "rooms", "schedules", "slots", "bookings")
    users, bookings = _tables(spark, "users", "bookings")
    purge, folder = accounts.purge_rooms(*tables), _new_dir()
    paths = snapshots.write_purge(purge, folder)
    for row in purge.summary.collect():
        assert spark.read.parquet(paths[row.table_name]).count() == row.rows_after
    actions, left = accounts.purge_users(users, bookings)
    snapshots.write_users(left, folder)
    deleted = actions.where("action = 'deleted'")
    assert read_table(spark, folder, "users").join(deleted, "id").count() == 0
    assert read_table(spark, folder, "users").count() == users.count() - deleted.count()


def test_seeded_bookings_and_whole_store(spark):
    names, templates = _tables(spark, "name_lists", "room_templates")
    store, folder = seeding.build_load_test_store(names, templates, AS_OF, users=20, buildings=1, days_before=2, days_after=2), _new_dir()
    seeding.write_store(store, folder)
    assert read_table(spark, folder, "users").count() == store.users.count()
    assert spark.read.parquet(f"{folder}/slots.parquet").count() == store.slots.count() > 0
    other = _new_dir()
    snapshots.write_seeded_bookings(store.bookings, store.bookings.limit(0), other)
    assert read_table(spark, other, "bookings").count() == store.bookings.count()

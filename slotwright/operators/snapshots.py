"""Write the tables that a job changes, each to a new folder.

The store's tables are never changed in place: a job reads one snapshot and
writes the next.  Every function returns the paths by table name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from slotwright.operators.accounts import Purge, created_rooms, registered_users
from slotwright.operators.export import export_booking_pages
from slotwright.operators.ledger import Replay, merged_bookings
from slotwright.operators.service import ServiceReplay
from slotwright.operators.upkeep import Archive
from slotwright.sources.sinks import write_documents, write_snapshot, write_tables
from slotwright.sources.tables import table_path


def write_replayed_bookings(rp: Replay, bookings: DataFrame, folder: str) -> dict[str, str]:
    """The bookings after a replay, or after its creates or cancels alone."""
    return write_tables(folder, bookings=merged_bookings(rp, bookings))


def write_registrations(outcomes: DataFrame, users: DataFrame, folder: str) -> dict[str, str]:
    """The users with those whose registration was answered CREATED."""
    return write_tables(folder, users=users.unionByName(registered_users(outcomes)))


def write_new_rooms(outcomes: DataFrame, rooms: DataFrame, folder: str) -> dict[str, str]:
    """The rooms with those whose request was answered CREATED."""
    return write_tables(folder, rooms=rooms.unionByName(created_rooms(outcomes)))


def write_purge(purge: Purge, folder: str) -> dict[str, str]:
    """The four tables that are left after rooms were purged."""
    return write_tables(folder, rooms=purge.rooms, schedules=purge.schedules, slots=purge.slots, bookings=purge.bookings)


def write_users(users: DataFrame, folder: str) -> dict[str, str]:
    """The users after a purge or after default accounts were added."""
    return write_tables(folder, users=users)


def write_seeded_bookings(seeded: DataFrame, bookings: DataFrame, folder: str) -> dict[str, str]:
    """The bookings with the seeded ones appended."""
    return write_tables(folder, bookings=bookings.unionByName(seeded.select(*bookings.columns)))


def write_booking_pages(bookings: DataFrame, path: str, page_size: int = 100) -> str:
    """Every page of the bookings list as one JSON document, in a folder per page."""
    return write_documents(export_booking_pages(bookings, page_size), path, partition_by=["page"])


def write_store(after: ServiceReplay, folder: str) -> dict[str, str]:
    """All five tables after the request log was replayed; passwords are never part of them."""
    return write_tables(folder, users=after.users, rooms=after.rooms, schedules=after.schedules, slots=after.slots,
                        bookings=after.bookings)


def write_archive(archive: Archive, folder: str) -> dict[str, str]:
    """The live tables that are left, and the archived ones with a folder per month."""
    paths = write_tables(folder, slots=archive.slots, bookings=archive.bookings)
    for name in ("archived_slots", "archived_bookings"):
        paths[name] = write_snapshot(getattr(archive, name), table_path(folder, name), ["month"])
    return paths

"""A one-request-at-a-time model of the booking rules, used as the test oracle.

It keeps a dict of bookings and a dict of slot holders and applies requests
in order, exactly as a single service instance would.
"""

from __future__ import annotations

import re

UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\Z")
NIL = "00000000-0000-0000-0000-000000000000"


def is_uuid(s) -> bool:
    return isinstance(s, str) and UUID.match(s) is not None


def replay_model(requests, users, slots, bookings, order_key=("ts", "request_id"),
                 creates_only=False, cancels_only=False):
    """requests/users/slots/bookings are lists of dicts; returns {request_id: outcome}."""
    roles = {u["id"]: u["role"] for u in users}
    slot_by_key = {s["id"].lower(): s for s in slots}
    book = {}
    holder = {}
    for b in bookings:
        book[b["id"].lower()] = dict(b)
        if b["status"] == "active":
            holder.setdefault(b["slot_id"], set()).add(b["id"].lower())
    seen = {}
    for r in requests:
        seen.setdefault(r["request_id"], r)
    rows = sorted(seen.values(), key=lambda r: tuple(r[k] for k in order_key))
    out = {}
    for r in rows:
        op = r["op"]
        if creates_only and op != "create":
            continue
        if cancels_only and op != "cancel":
            continue
        role = roles.get(r["actor_id"]) if r["actor_id"] is not None else None
        if role is None:
            out[r["request_id"]] = "UNAUTHORIZED"
            continue
        if role != "user":
            out[r["request_id"]] = "FORBIDDEN"
            continue
        if op == "create":
            sid = r["slot_id"]
            if sid is None or not is_uuid(sid) or sid.lower() == NIL:
                out[r["request_id"]] = "INVALID_REQUEST"
                continue
            s = slot_by_key.get(sid.lower())
            if s is None:
                out[r["request_id"]] = "SLOT_NOT_FOUND"
                continue
            if s["start_time"] < r["ts"]:
                out[r["request_id"]] = "PAST_SLOT"
                continue
            if holder.get(s["id"]):
                out[r["request_id"]] = "SLOT_ALREADY_BOOKED"
                continue
            key = r["booking_id"].lower() if r.get("booking_id") is not None else None
            if key is not None:
                book[key] = {"id": r["booking_id"], "slot_id": s["id"], "user_id": r["actor_id"],
                             "status": "active"}
            holder.setdefault(s["id"], set()).add(key)
            out[r["request_id"]] = "CREATED"
        elif op == "cancel":
            bid = r["booking_id"]
            if bid is None or not is_uuid(bid):
                out[r["request_id"]] = "INVALID_REQUEST"
                continue
            b = book.get(bid.lower())
            if b is None:
                out[r["request_id"]] = "BOOKING_NOT_FOUND"
                continue
            if b["user_id"] != r["actor_id"]:
                out[r["request_id"]] = "FORBIDDEN"
                continue
            if b["status"] == "cancelled":
                out[r["request_id"]] = "ALREADY_CANCELLED"
                continue
            b["status"] = "cancelled"
            holder.get(b["slot_id"], set()).discard(bid.lower())
            out[r["request_id"]] = "CANCELLED"
    return out


def replay_timeline(requests, users, slots, bookings, order_key=("ts", "request_id")):
    """Like `replay_model`, also returning each answer's context and the final bookings.

    Returns (timeline, final) where timeline is a list, in apply order, of
    dicts (request_id, op, outcome, ts, actor_id, slot_id, booking_id) and
    final maps booking id to its row after the whole log.
    """
    roles = {u["id"]: u["role"] for u in users}
    slot_by_key = {s["id"].lower(): s for s in slots}
    book = {b["id"].lower(): dict(b) for b in bookings}
    holder = {}
    for b in bookings:
        if b["status"] == "active":
            holder.setdefault(b["slot_id"], set()).add(b["id"].lower())
    seen = {}
    for r in requests:
        seen.setdefault(r["request_id"], r)
    rows = sorted(seen.values(), key=lambda r: tuple(r[k] for k in order_key))
    timeline = []
    for r in rows:
        ev = {"request_id": r["request_id"], "op": r["op"], "ts": r["ts"], "actor_id": r["actor_id"],
              "slot_id": None, "booking_id": None}
        role = roles.get(r["actor_id"]) if r["actor_id"] is not None else None
        if role is None:
            ev["outcome"] = "UNAUTHORIZED"
        elif role != "user":
            ev["outcome"] = "FORBIDDEN"
        elif r["op"] == "create":
            sid = r["slot_id"]
            s = slot_by_key.get(sid.lower()) if is_uuid(sid) and sid.lower() != NIL else None
            if sid is None or not is_uuid(sid) or sid.lower() == NIL:
                ev["outcome"] = "INVALID_REQUEST"
            elif s is None:
                ev["outcome"] = "SLOT_NOT_FOUND"
            elif s["start_time"] < r["ts"]:
                ev["outcome"], ev["slot_id"] = "PAST_SLOT", s["id"]
            elif holder.get(s["id"]):
                ev["outcome"], ev["slot_id"] = "SLOT_ALREADY_BOOKED", s["id"]
            else:
                key = r["booking_id"].lower() if r["booking_id"] is not None else ("no-id", r["request_id"])
                link = (("https://meet.example.com/" + r["booking_id"])
                        if r.get("create_conference_link") and r["booking_id"] is not None else None)
                book[key] = {"id": r["booking_id"], "slot_id": s["id"], "user_id": r["actor_id"], "status": "active",
                             "conference_link": link, "created_at": r["ts"]}
                holder.setdefault(s["id"], set()).add(key)
                ev["outcome"], ev["slot_id"], ev["booking_id"] = "CREATED", s["id"], r["booking_id"]
        else:
            bid = r["booking_id"]
            b = book.get(bid.lower()) if is_uuid(bid) else None
            if bid is None or not is_uuid(bid):
                ev["outcome"] = "INVALID_REQUEST"
            elif b is None:
                ev["outcome"] = "BOOKING_NOT_FOUND"
            elif b["user_id"] != r["actor_id"]:
                ev["outcome"] = "FORBIDDEN"
            elif b["status"] == "cancelled":
                ev["outcome"] = "ALREADY_CANCELLED"
            else:
                b["status"] = "cancelled"
                holder.get(b["slot_id"], set()).discard(bid.lower())
                ev["outcome"], ev["slot_id"], ev["booking_id"] = "CANCELLED", b["slot_id"], b["id"]
        timeline.append(ev)
    return timeline, {b["id"]: b for b in book.values() if b["id"] is not None}

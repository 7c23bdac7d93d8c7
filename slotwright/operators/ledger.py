"""The booking ledger: admitting creates and applying cancels in order.

Requests apply one at a time in a total order (by default `(ts, request_id)`),
so the answer to a create depends on every earlier create and cancel on the
same slot.  Gathering each slot's requests in one task would put the hot
slot (a tenth of the log or more) on a single executor, so the replay is
expressed with joins and aggregations that never group by slot alone:

1. Checks that do not depend on bookings (role, id format, slot exists, slot
   not started) settle some requests; the other creates are *eligible*.
2. Requests and stored bookings are put together by booking id.  There each
   eligible create `x` gets `release(x)`, the first later cancel of its booking
   by its own actor, and each cancel gets its outcome, which may still hang on
   whether a create of this log is admitted.
3. If `x` is admitted it holds the slot until `release(x)`; the next admitted
   create on that slot is then `next(x)`, the first eligible create after
   `release(x)`.  That is an as-of lookup done by `runtime.first_after`,
   which range-partitions a hot slot over many tasks.
4. The admitted creates of a slot are the chain start, next(start),
   next(next(start)), ...  The chain is found by pointer jumping: `log2` of
   the longest chain rounds of joins on request id (a unique key), each
   round checkpointed, with reachability from the starts doubled alongside.

Whole requests are shuffled three times (by actor, slot and booking id), with
their ids packed; the later steps carry little more than positions.

The result equals a sequential replay of the same requests; the tests check
that against a plain Python model.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from slotwright.functions.ids import is_nil_uuid, is_uuid, pack_id, stable_id, unpack_id, uuid_key
from slotwright.runtime import first_after, materialize

CONFERENCE_BASE = "https://meet.example.com/"

REQUEST_COLUMNS = [
    "request_id", "op", "ts", "order_ts", "actor", "slot_key", "invalid", "booking_key", "booking_id", "want_link",
]


def conference_link(booking_id: Column, wanted: Column) -> Column:
    """The deterministic link of a booking that asked for one, else null."""
    return F.when(F.coalesce(wanted, F.lit(False)), F.concat(F.lit(CONFERENCE_BASE), booking_id))


def booking_log_requests(log: DataFrame, order_by: str = "ts") -> DataFrame:
    """Normalise the booking log for `replay`; ids are packed (see `pack_id`).

    A create names its slot and the id its booking takes; it is invalid when
    the slot id is null, not a canonical UUID or the nil UUID.  A cancel is
    invalid when its booking id is null or not a canonical UUID.  `order_by`
    is `ts` (request time) or `logged_at` (arrival time).
    """
    create = F.col("op") == "create"
    return log.select(
        "request_id", "op", "ts", F.col(order_by).alias("order_ts"), pack_id("actor_id").alias("actor"),
        F.when(create, pack_id(uuid_key("slot_id"))).alias("slot_key"),
        F.when(create, ~is_uuid("slot_id") | is_nil_uuid("slot_id")).otherwise(~is_uuid("booking_id")).alias("invalid"),
        pack_id(uuid_key("booking_id")).alias("booking_key"),
        F.when(create, pack_id("booking_id")).alias("booking_id"),
        F.coalesce("create_conference_link", F.lit(False)).alias("want_link"),
    )


@dataclass
class Replay:
    """Everything a replay produces.

    outcomes: one row per request: request_id, op, outcome, ts, actor_id,
      order_ts, booking_id (created or found), slot_id (stored id), want_link.
    admitted: the CREATED creates with their place in the order (`pos`) and
      their release (place of the cancel that freed them, or null).
    freed: creates that took a freed slot (request_id), with the place of the cancel
      that freed it just before them (`freed_by`).
    stored_released: stored booking ids that a CANCELLED outcome named.
    """

    outcomes: DataFrame
    admitted: DataFrame
    freed: DataFrame
    stored_released: DataFrame


def _pos() -> Column:
    return F.struct(F.col("order_ts").alias("t"), F.col("request_id").alias("r"))


def _short(request_id: Column) -> Column:
    """A request's own value for a key column: at most 8 bytes, so never a packed id."""
    return F.unhex(F.hex(request_id))


def _chain_nodes(starts: DataFrame, links: DataFrame) -> DataFrame:
    """All nodes on the chains that begin at `starts` and follow `links`.

    starts: (node); links: (node, nxt) with nxt non-null, at most one per
    node.  Pointer jumping: in round k every node knows `jump`, the node 2^k
    links ahead, and `reach` says whether it lies within 2^k links of a
    start.  A round doubles both: jump becomes jump(jump) and every reached
    node's jump becomes reached.  After the round in which no reached node
    still has a jump, `reach` marks exactly the chain nodes, so the work is
    log2(longest chain) rounds of joins on node ids (a unique key), each one
    checkpointed, and the stop test is observed while the round is written.
    """
    nodes = (starts.select("node")
             .unionByName(links.select("node"))
             .unionByName(links.select(F.col("nxt").alias("node")))
             .distinct())
    hit = starts.select("node").distinct().withColumn("_start", F.lit(True))
    t = nodes.join(links, "node", "left").join(hit, "node", "left").select(
        "node", F.col("nxt").alias("jump"), F.coalesce("_start", F.lit(False)).alias("reach"))
    while True:
        obs = Observation("chain_round")
        t = materialize(t.observe(obs, F.count_if(F.col("reach") & F.col("jump").isNotNull()).alias("open")))
        if obs.get["open"] == 0:
            return t.filter("reach").select("node")
        b = t.select(F.col("node").alias("jump"), F.col("jump").alias("jump2"))
        reached = t.filter(F.col("reach") & F.col("jump").isNotNull()).select(
            F.col("jump").alias("node")).distinct().withColumn("_hit", F.lit(True))
        t = (t.join(b, "jump", "left").join(reached, "node", "left")
              .select("node", F.col("jump2").alias("jump"),
                      (F.col("reach") | F.coalesce("_hit", F.lit(False))).alias("reach")))


def _keyed_apart(requests: DataFrame, reused: DataFrame, made: DataFrame | None) -> DataFrame:
    """Requests in which creates that share a booking id have keys of their own.

    A cancel gets the key of the latest earlier create with its id among `made`
    (request_id; None: all that can make one), or keeps the id itself, which then means a stored booking.
    """
    own = F.concat("booking_key", _short(F.col("request_id")))
    shared = requests.join(reused, "booking_key", "left_semi")
    made = shared.filter("outcome is null").select("request_id") if made is None else made
    shared = shared.join(made.withColumn("_made", F.lit(True)), "request_id", "left")
    before = Window.partitionBy("booking_key").orderBy("order_ts", "request_id").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when((F.col("op") == "create") & F.col("_made"), own), ignorenulls=True).over(before)
    shared = shared.withColumn("booking_key", F.when(F.col("op") == "create", own).otherwise(F.coalesce(latest, "booking_key")))
    return requests.join(reused, "booking_key", "left_anti").unionByName(shared.select(*requests.columns))


def check_requests(requests: DataFrame, users: DataFrame, slots: DataFrame) -> DataFrame:
    """Normalised requests, each once, with the outcome of those that no booking can change.

    Both ops: UNAUTHORIZED when the actor is null or no user; FORBIDDEN when
    the role is not exactly 'user'; INVALID_REQUEST.  Create: SLOT_NOT_FOUND
    (slot ids match ignoring case), PAST_SLOT (start before the request's ts).
    The order of the requests plays no part.  Copies of a request have the
    same actor, so they are dropped where the join with the users has put them.
    """
    roles = users.select(pack_id("id").alias("actor"), "role")
    outcome = (F.when(F.col("role").isNull(), F.lit("UNAUTHORIZED"))
                .when(F.col("role") != "user", F.lit("FORBIDDEN"))
                .when(F.col("invalid"), F.lit("INVALID_REQUEST")))
    r = (requests.select(*REQUEST_COLUMNS).filter(F.col("op").isin("create", "cancel")).join(roles, "actor", "left")
         .withColumn("outcome", outcome).drop("role", "invalid").dropDuplicates(["actor", "request_id"]))
    # Requests without a slot to look up get a key of their own, so that they do not all meet in one task.
    asks = (F.col("op") == "create") & F.col("outcome").isNull()
    r = r.withColumn("slot_key", F.when(asks, F.col("slot_key")).otherwise(_short(F.col("request_id"))))
    known = slots.select(pack_id(F.lower("id")).alias("slot_key"), pack_id("id").alias("slot"), "start_time")
    return r.join(known, "slot_key", "left").withColumn("outcome", F.coalesce(
        "outcome", F.when(F.col("op") == "create", F.when(F.col("slot").isNull(), F.lit("SLOT_NOT_FOUND"))
                          .when(F.col("start_time") < F.col("ts"), F.lit("PAST_SLOT"))))).drop("slot_key", "start_time")


def replay(requests: DataFrame, users: DataFrame, slots: DataFrame, bookings: DataFrame, has_creates: bool = True,
           has_cancels: bool = True, creates_can_be_cancelled: bool = True) -> Replay:
    """Replay normalised requests (see `booking_log_requests`) from the store.

    The flags let a caller that knows its log skip work: a log of creates
    only, of cancels only, or one whose new bookings no cancel can name
    (then every slot is taken at most once after its stored holder leaves,
    and no chain of re-bookings has to be followed).
    """
    return replay_checked(check_requests(requests, users, slots), bookings, has_creates, has_cancels, creates_can_be_cancelled)


def replay_checked(requests: DataFrame, bookings: DataFrame, has_creates: bool = True, has_cancels: bool = True,
                   creates_can_be_cancelled: bool = True) -> Replay:
    """Replay the requests of `check_requests` in the order of (order_ts, request_id).

    A cancel means the latest booking made with its id.  Which creates made one is
    only known after a replay, so a log that uses an id twice is replayed until
    the creates it assumed are those it admits.  Each pass settles at least the next such create.
    """
    flags = (has_creates, has_cancels, creates_can_be_cancelled)
    seen = Observation("reused_ids")
    matched = materialize(_match(requests, bookings).observe(seen, F.count("reused").alias("reused")))
    if not all(flags) or seen.get["reused"] == 0:
        return _settle(matched, *flags)
    requests = materialize(requests)
    reused = materialize(matched.filter("reused is not null").select(F.col("reused").alias("booking_key")).distinct())
    sharing = materialize(requests.filter("op = 'create'").join(reused, "booking_key", "left_semi").select("request_id"))
    made = None
    while True:
        rp = _settle(materialize(_match(_keyed_apart(requests, reused, made), bookings)), *flags)
        now = materialize(rp.admitted.join(sharing, "request_id", "left_semi").select("request_id"))
        if made is not None and made.exceptAll(now).isEmpty() and now.exceptAll(made).isEmpty():
            return rp
        made = now


def _match(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Requests and stored bookings (op `stored`), matched by booking id.

    Every booking, stored or asked for, gets its `release`: the first later
    cancel by its owner.  Every request gets its `outcome`.  Where that depends
    on whether a create is admitted, `depends_on` is that create and the
    outcome is the one for when it is.  `reused` is a booking id that several
    bookings share and a cancel names.
    """
    stored = bookings.select(
        F.lit("stored").alias("op"), pack_id("user_id").alias("actor"), pack_id(F.lower("id")).alias("booking_key"),
        pack_id("id").alias("booking_id"), pack_id("slot_id").alias("slot"), "status")
    open_ = F.col("outcome").isNull()
    cancel = F.col("op") == "cancel"
    own = F.coalesce(F.when(open_, F.col("booking_key")), _short(F.coalesce("request_id", F.xxhash64("slot"))))
    rows = requests.unionByName(stored, allowMissingColumns=True).withColumn("_group", own).withColumn("pos", F.when(
        F.col("op") != "stored", _pos()))
    same = Window.partitionBy("_group")
    rows = rows.withColumn("_b", F.max(F.when(~cancel & open_, F.struct(
        "pos", "actor", "slot", "booking_id", "status"))).over(same))
    found = F.col("_b").isNotNull() & (F.col("_b.pos").isNull() | (F.col("pos") > F.col("_b.pos")))
    rows = rows.withColumn("release", F.min(F.when(
        cancel & open_ & found & (F.col("actor") == F.col("_b.actor")), F.col("pos"))).over(same))
    shared = (F.count_if(~cancel & open_).over(same) > 1) & (F.count_if(cancel & open_).over(same) > 0)
    cancelled = (F.when(~found, F.lit("BOOKING_NOT_FOUND"))
                  .when(F.col("actor") != F.col("_b.actor"), F.lit("FORBIDDEN"))
                  .when(F.col("_b.status") == "cancelled", F.lit("ALREADY_CANCELLED"))
                  .when(F.col("pos") == F.col("release"), F.lit("CANCELLED"))
                  .otherwise(F.lit("ALREADY_CANCELLED")))
    from_booking = cancel & open_ & found
    return rows.select(
        "request_id", "op", "ts", "order_ts", "actor", "want_link", "status",
        F.when(~open_, F.col("outcome")).when(cancel, cancelled).when(F.col("op") == "create", "CREATED").alias("outcome"),
        F.when(open_, F.when(from_booking, F.col("_b.pos.r")).when(F.col("op") == "create", F.col("request_id"))).alias("depends_on"),
        F.when(from_booking, F.col("_b.slot")).otherwise(F.col("slot")).alias("slot"),
        F.when(from_booking, F.col("_b.booking_id")).otherwise(F.col("booking_id")).alias("booking_id"),
        F.when(~cancel & open_, F.col("release")).alias("release"),
        F.when(shared & open_, F.col("booking_key")).alias("reused"))


def _settle(matched: DataFrame, has_creates: bool, has_cancels: bool, creates_can_be_cancelled: bool) -> Replay:
    """Find the admitted creates among matched requests in which no two bookings share an id."""
    spark = matched.sparkSession
    e = matched.filter("op = 'create' and depends_on is not null").withColumn("pos", _pos())
    stored = matched.filter("op = 'stored'")
    chains = has_creates and has_cancels and creates_can_be_cancelled

    # Slots held by stored active bookings, and when they become free
    # (never, if some active booking on the slot is never released).
    held = (stored.filter("status = 'active'").groupBy("slot")
            .agg(F.count_if(F.col("release").isNull()).alias("_forever"), F.max("release").alias("free_from")))

    # Chain starts: the first eligible create on a free slot, or the first
    # one after the stored holder was released.
    starts = e.groupBy("slot").agg(F.min("pos").alias("first")).join(held, "slot", "left_anti").select(
        F.col("first.r").alias("node"))
    # For each release the next create on its slot; `node` is the create it releases, null for a stored booking.
    after = spark.createDataFrame([], "node bigint, freed_by struct<t: timestamp, r: bigint>, nxt bigint")
    if has_creates and has_cancels:
        freeing = [held.filter("_forever = 0").select("slot", F.lit(None).cast("bigint").alias("node"), F.col("free_from").alias("pos"))]
        if chains:
            freeing.append(e.filter("release is not null").select("slot", F.col("request_id").alias("node"), F.col("release").alias("pos")))
        queries = reduce(DataFrame.unionByName, freeing).select("slot", "pos", F.struct("node", "pos").alias("qid"))
        after = materialize(first_after(
            e.select("slot", "pos", F.col("pos").alias("pt")), queries, "slot", qid_type="struct<node: bigint, pos: struct<t: timestamp, r: bigint>>")
            .filter("next_pt is not null").select("qid.node", F.col("qid.pos").alias("freed_by"), F.col("next_pt.r").alias("nxt")))
        starts = starts.unionByName(after.filter("node is null").select(F.col("nxt").alias("node")))
    links = after.filter("node is not null").select("node", "nxt")
    on_chain = _chain_nodes(starts, links) if chains else materialize(starts)
    admitted_ids = on_chain.withColumnRenamed("node", "request_id")

    freed = after.filter("node is null").unionByName(after.join(on_chain, "node", "left_semi")).select(
        F.col("nxt").alias("request_id"), "freed_by")
    admitted = e.join(admitted_ids, "request_id", "left_semi").select(
        "request_id", "ts", "pos", "want_link", "release", unpack_id("actor").alias("actor_id"),
        unpack_id("slot").alias("slot_id"), unpack_id("booking_id").alias("booking_id"))

    # An outcome that depends on a create holds if that create was admitted.
    asked = matched.filter("op != 'stored'").withColumn("_ok", F.lit(True))
    depending = asked.filter("depends_on is not null").drop("_ok").join(
        on_chain.select(F.col("node").alias("depends_on"), F.lit(True).alias("_ok")), "depends_on", "left")
    answered = asked.filter("depends_on is null").unionByName(depending)
    create, ok = F.col("op") == "create", F.coalesce("_ok", F.lit(False))
    outcomes = answered.select(
        "request_id", "op", "ts", "order_ts", unpack_id("actor").alias("actor_id"),
        F.when(ok, F.col("outcome")).when(create, F.lit("SLOT_ALREADY_BOOKED")).otherwise(F.lit("BOOKING_NOT_FOUND")).alias("outcome"),
        F.when(ok & (~create | (F.col("outcome") == "CREATED")), unpack_id("booking_id")).alias("booking_id"),
        F.when(ok | create, unpack_id("slot")).alias("slot_id"),
        F.when(create, F.col("want_link")).alias("want_link"))
    stored_released = stored.filter("release is not null and status != 'cancelled'").select(
        unpack_id("booking_id").alias("stored_id"), "release")
    return Replay(outcomes=outcomes, admitted=admitted, freed=freed, stored_released=stored_released)


# --- jobs over a replay --------------------------------------------------------

def replay_outcomes(rp: Replay) -> DataFrame:
    return rp.outcomes.select("request_id", "op", "outcome")


def admitted_bookings(rp: Replay) -> DataFrame:
    """New booking rows for the admitted creates, as of the end of the log."""
    return rp.admitted.select(
        F.col("booking_id").alias("id"), "slot_id", F.col("actor_id").alias("user_id"),
        F.when(F.col("release").isNotNull(), F.lit("cancelled")).otherwise(F.lit("active")).alias("status"),
        conference_link(F.col("booking_id"), F.col("want_link")).alias("conference_link"),
        F.col("ts").alias("created_at"))


def merged_bookings(rp: Replay, bookings: DataFrame) -> DataFrame:
    """Stored bookings with released ones cancelled, plus every admitted create.

    Each stored row and each admitted create has its own row, also where they share an id.
    """
    rel = rp.stored_released.select(F.col("stored_id").alias("id"), F.lit(True).alias("_rel"))
    old = bookings.join(rel, "id", "left").select(
        "id", "slot_id", "user_id",
        F.when(F.col("_rel"), F.lit("cancelled")).otherwise(F.col("status")).alias("status"),
        "conference_link", "created_at")
    return old.unionByName(admitted_bookings(rp))


def occupancy_changes(rp: Replay, bookings: DataFrame) -> DataFrame:
    """When each slot becomes taken or free during a replay.

    Columns: slot_id, at (microseconds; null for what holds from the start),
    request_id (null likewise) and taken: 1 when the slot is booked, -1 when it is freed.
    """
    released = rp.stored_released.select(F.col("stored_id").alias("id"), "release")
    held = (bookings.filter(F.col("status") == "active").select("id", "slot_id").join(released, "id", "left")
            .groupBy("slot_id").agg(F.count_if(F.col("release").isNull()).alias("_kept"), F.max("release").alias("_free")))
    nothing = F.lit(None).cast("bigint")
    changes = [held.select("slot_id", nothing.alias("at"), nothing.alias("request_id"), F.lit(1).alias("taken"))]
    for df, pos, taken in ((held.filter("_kept = 0"), "_free", -1), (rp.admitted, "pos", 1),
                           (rp.admitted.filter(F.col("release").isNotNull()), "release", -1)):
        changes.append(df.select("slot_id", F.unix_micros(f"{pos}.t").alias("at"), F.col(f"{pos}.r").alias("request_id"),
                                 F.lit(taken).alias("taken")))
    return reduce(DataFrame.unionByName, changes)


def outcome_summary(rp: Replay) -> DataFrame:
    from slotwright.operators.outcomes import label_outcomes
    counts = rp.outcomes.groupBy("op", "outcome").agg(F.count(F.lit(1)).alias("requests"))
    return label_outcomes(counts).select("op", "outcome", "code", "http_status", "requests")


def rebooked_slots(rp: Replay) -> DataFrame:
    """Admitted creates that took a slot freed by an earlier cancel."""
    a = rp.admitted.join(rp.freed, "request_id")
    gap = F.floor((F.unix_micros(F.col("ts")) - F.unix_micros(F.col("freed_by.t"))) / F.lit(1_000_000))
    # freed_by.t is the freeing cancel's ordering time, which is its ts when
    # the replay orders by request time.
    return a.select("request_id", "slot_id", F.col("freed_by.r").alias("freed_by_request_id"),
                    gap.cast("bigint").alias("freed_gap_seconds"))


def slot_contention(rp: Replay, slots: DataFrame) -> DataFrame:
    """Per slot reached by a create: attempts and how they were answered."""
    reached = rp.outcomes.filter((F.col("op") == "create")
                                 & F.col("outcome").isin("PAST_SLOT", "SLOT_ALREADY_BOOKED", "CREATED"))
    agg = reached.groupBy("slot_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("actor_id").alias("distinct_actors"),
        F.count_if(F.col("outcome") == "CREATED").alias("created"),
        F.count_if(F.col("outcome") == "SLOT_ALREADY_BOOKED").alias("already_booked"),
        F.count_if(F.col("outcome") == "PAST_SLOT").alias("past"))
    return agg.join(slots.select(F.col("id").alias("slot_id"), "room_id", "start_time"), "slot_id").select(
        "slot_id", "room_id", "start_time", "attempts", "distinct_actors", "created", "already_booked", "past")


def api_booking_requests(api: DataFrame) -> DataFrame:
    """Normalise the API log's create-booking and cancel calls for `replay`.

    A create's booking gets an id derived from its request id, which no
    request in the log can name, so cancels only ever reach stored bookings.
    """
    from slotwright.operators.requests import booking_bodies, cancel_paths

    creates = booking_bodies(api).select(
        "request_id", F.lit("create").alias("op"), "ts", F.col("ts").alias("order_ts"), pack_id("actor_id").alias("actor"),
        pack_id(F.lower("slot_id")).alias("slot_key"),
        (~F.col("decoded") | F.col("slot_id").isNull() | is_nil_uuid("slot_id")).alias("invalid"),
        F.lit(None).cast("binary").alias("booking_key"),
        pack_id(stable_id("booking", F.col("request_id"))).alias("booking_id"),
        F.coalesce("create_conference_link", F.lit(False)).alias("want_link"))
    cancels = cancel_paths(api).select(
        "request_id", F.lit("cancel").alias("op"), "ts", F.col("ts").alias("order_ts"), pack_id("actor_id").alias("actor"),
        F.lit(None).cast("binary").alias("slot_key"), F.col("problem").isNotNull().alias("invalid"),
        pack_id(F.lower("booking_id")).alias("booking_key"), F.lit(None).cast("binary").alias("booking_id"),
        F.lit(False).alias("want_link"))
    return creates.unionByName(cancels)


def release_delays(rp: Replay) -> DataFrame:
    """Bookings admitted by the log and released by a later cancel in it.

    For each, the minutes the booking held its slot and the cancel that
    released it; a view of how long people keep a slot before giving it up.
    """
    a = rp.admitted.filter(F.col("release").isNotNull())
    held = F.floor((F.unix_micros(F.col("release.t")) - F.unix_micros(F.col("pos.t"))) / F.lit(60_000_000))
    return a.select("request_id", "slot_id", "booking_id",
                    F.col("release.r").alias("released_by_request_id"), held.cast("bigint").alias("held_minutes"))

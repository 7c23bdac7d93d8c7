"""Ingest of the raw API log as a stream.

Each request is kept once (Spark's streaming `dropDuplicates` on
`request_id`, with the seen ids in the checkpoint), labelled with its
endpoint and authorization decision from a stream-static join with the
users table, and checked for a decodable body.  Two Parquet file sinks take
the labelled rows and the quarantined ones; Spark's file sink commits each
micro-batch in its own metadata log, so a restart from the checkpoint
neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.functions.http import endpoint
from slotwright.functions.json_bodies import (
    BOOKING_BODY,
    REGISTER_BODY,
    ROOM_BODY,
    SCHEDULE_BODY,
    decodable_by_endpoint,
)
from slotwright.operators.requests import role_decision
from slotwright.sources.schemas import API_REQUESTS

BODY_SPECS = {
    "register": REGISTER_BODY,
    "create_room": ROOM_BODY,
    "create_schedule": SCHEDULE_BODY,
    "create_booking": BOOKING_BODY,
}


def label_requests(api: DataFrame, users: DataFrame) -> DataFrame:
    """Endpoint, decision and body_ok for each request (batch or stream)."""
    r = api.withColumn("endpoint", endpoint("method", "path"))
    r = r.join(users.select(F.col("id").alias("actor_id"), "role"), "actor_id", "left")
    body_ok = decodable_by_endpoint(BODY_SPECS)(F.col("endpoint"), F.col("body"))
    return r.select("request_id", "ts", "endpoint", role_decision().alias("decision"),
                    body_ok.alias("body_ok"), "actor_id", "method", "path", "query", "body")


def start_ingest_stream(spark: SparkSession, log_dir: str, users: DataFrame, out_dir: str, quarantine_dir: str,
                        checkpoint_dir: str, glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start the two sinks; returns (labelled query, quarantine query)."""
    reader = spark.readStream.schema(API_REQUESTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    labelled = label_requests(reader.parquet(log_dir).dropDuplicates(["request_id"]), users)

    def sink(df: DataFrame, path: str, ck: str):
        w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", ck)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    main = sink(labelled.select("request_id", "ts", "endpoint", "decision", "body_ok"), out_dir,
                f"{checkpoint_dir}/labelled")
    bad = sink(labelled.filter(F.col("body_ok") == F.lit(False)), quarantine_dir, f"{checkpoint_dir}/quarantine")
    return main, bad

"""Session settings and the few execution helpers the jobs share.

`materialize` cuts lineage with a reliable checkpoint in the folder the
session names (`spark.checkpoint.dir`); nothing here falls back to a
machine-local folder.  `global_positions` numbers rows in a total order
without a single-partition window: rows are range-partitioned (Spark samples
the keys, so even one hot key is spread over several partitions), numbered
inside each partition, and shifted by the counts of the partitions before
them.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Spark settings the jobs are written for.  AQE re-plans joins at runtime
# (broadcasting sides that turn out small, splitting skewed partitions) and
# the session zone is UTC so that written timestamps read as UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs expect to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Taken from the SparkContext or `spark.checkpoint.dir`.  A `local[...]`
    session runs every task in one process on one machine, so when it names
    no folder a fresh temporary one is made for it; a cluster session must
    name a shared folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "this job needs a reliable checkpoint folder: set spark.checkpoint.dir "
                "(or SparkContext.setCheckpointDir) to a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="slotwright-checkpoints-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` into the session's reliable checkpoint folder.

    Used where a result is read twice and must be identical both times (row
    numbers that depend on partition ids) and to keep iterative plans short.
    The folder is the shared one named by `spark.checkpoint.dir`, so a lost
    executor costs a re-read, not a recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add a 1-based position of each row in the total order `order`.

    `order` must be a total order (end it with a unique column).  The
    per-partition counts table has one row per range partition, so the
    broadcast of it is bounded by the partition count, not the data.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged)
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    out = ranged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_idx") + F.lit(1)).cast("bigint")).drop(
        "_pid", "_idx", "_off", "_mid")


def first_after(points: DataFrame, queries: DataFrame, key: str, partitions: int | None = None,
                qid_type: str = "bigint") -> DataFrame:
    """For each query, the smallest point on the same key strictly after it.

    `points` has columns (key, pos, pt): pt is any value ordered like pos;
    `queries` has (key, pos, qid).  Returns (qid, next_pt), next_pt null when
    no point follows.  This is an as-of lookup that holds for a key carrying
    a third of all rows: the union is range-partitioned on (key, pos), each
    range partition is scanned with a running `min` (a window partitioned by
    key and range chunk, so no group is larger than one range partition), and
    a query whose answer lies in a later chunk takes the minimum of the later
    chunks' minima from a table with one row per (key, chunk).
    """
    n = partitions or shuffle_partitions(points.sparkSession)
    u = (points.select(key, "pos", F.lit(0).alias("_kind"), "pt", F.lit(None).cast(qid_type).alias("qid"))
         .unionByName(queries.select(key, "pos", F.lit(1).alias("_kind"),
                                     F.lit(None).cast(points.schema["pt"].dataType).alias("pt"),
                                     F.col("qid").cast(qid_type))))
    chunked = materialize(u.repartitionByRange(n, key, "pos", "_kind")
                           .withColumn("_chunk", F.spark_partition_id()))
    w = (Window.partitionBy(key, "_chunk").orderBy(F.col("pos").desc(), F.col("_kind").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = chunked.withColumn("_local", F.min("pt").over(w)).filter(F.col("_kind") == 1)
    mins = chunked.groupBy(key, "_chunk").agg(F.min("pt").alias("_cmin"))
    later = mins.withColumn("_later", F.min("_cmin").over(
        Window.partitionBy(key).orderBy(F.col("_chunk").desc())
        .rowsBetween(Window.unboundedPreceding, -1)))
    out = local.join(later.select(key, "_chunk", "_later"), [key, "_chunk"], "left")
    return out.select("qid", F.coalesce("_local", "_later").alias("next_pt"))


def running_total(df: DataFrame, key: str, order: Sequence[str], value: str, name: str,
                  partitions: int | None = None) -> DataFrame:
    """Add the sum of `value` over the rows of `key` up to and including each row, in `order`.

    Rows are range-partitioned on key and order, so a key with a third of all
    rows is spread over several partitions; each adds up its own part and
    starts from the total of the key's parts before it.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    parts = materialize(df.repartitionByRange(n, key, *order).withColumn("_part", F.spark_partition_id()))
    up_to_here = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.groupBy(key, "_part").agg(F.sum(value).alias("_sum")).select(
        key, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_earlier"))
    return (parts.withColumn(name, F.sum(value).over(up_to_here)).join(earlier, [key, "_part"])
            .withColumn(name, F.col(name) + F.col("_earlier")).drop("_part", "_earlier"))

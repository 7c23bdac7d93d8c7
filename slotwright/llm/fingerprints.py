"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph is hashed to two wide vectors, and a text's fingerprint is the
sum of its paragraphs' vectors, modulo 2**64 and 2**32.  The order of
paragraphs does not matter, and inserting or deleting one adds or subtracts
its vector (`plus`, `minus`) without reading the rest of the text.

The first vector is a cryptographic digest of the paragraph and decides
equality.  The second counts the paragraph's byte windows with random signs,
so the distance between two sums estimates how much text differs (`likeness`).
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.runtime import shuffle_partitions

Fingerprint = tuple[np.ndarray, np.ndarray]  # 8 sums modulo 2**64, 64 sums modulo 2**32

WINDOW = 8  # bytes
LANES = 64
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_LOWEST = -(1 << 63)


def fingerprint(text: str | None) -> Fingerprint:
    """The fingerprint of a text; a null text counts as empty, which is one empty paragraph."""
    data = (text or "").encode("utf-8", "surrogatepass")
    digests = b"".join(blake2b(p).digest() for p in data.split(b"\n"))
    exact = np.frombuffer(digests, "<u8").reshape(-1, 8).sum(axis=0, dtype=np.uint64)
    # zeros after each paragraph keep every window inside one
    padded = data.replace(b"\n", bytes(WINDOW - 1)) + bytes(WINDOW - 1)
    windows = np.ndarray(len(padded) - WINDOW + 1, "<u8", padded, strides=(1,))
    windows = windows[np.frombuffer(padded, np.uint8)[:len(windows)] != 0]
    signed = np.bincount((windows * _SPREAD >> np.uint64(57)).view(np.int64), minlength=2 * LANES)
    return exact, (signed[::2] - signed[1::2]).astype(np.uint32)


def plus(a: Fingerprint, b: Fingerprint) -> Fingerprint:
    """The fingerprint of both texts' paragraphs together."""
    return a[0] + b[0], a[1] + b[1]


def minus(a: Fingerprint, b: Fingerprint) -> Fingerprint:
    """The fingerprint of `a` without the paragraphs of `b`."""
    return a[0] - b[0], a[1] - b[1]


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """1 for equal fingerprints, about the shared part of the text for similar ones, near 0 for others."""
    if (a[0] == b[0]).all():
        return 1.0
    x, y, d = (v.view(np.int32).astype(float) for v in (a[1], b[1], a[1] - b[1]))
    size = x @ x + y @ y
    return float(min(1.0, max(0.0, 1 - d @ d / size))) if size else 0.0


def as_string(a: Fingerprint) -> str:
    return b64encode(a[0].astype("<u8").tobytes() + a[1].astype("<u4").tobytes()).decode()


def with_next(docs: DataFrame) -> DataFrame:
    """Deal `docs` (doc_id, text) into partitions of consecutive ids, each ending with the row that follows.

    That extra row is marked `ahead`.  The first ids of all partitions, one
    value each, pass through the Spark driver; texts are shuffled once.
    """
    key = F.coalesce("doc_id", F.lit(_LOWEST))
    ids = docs.select(key.alias("id")).repartitionByRange(shuffle_partitions(docs.sparkSession), "id")
    firsts = np.array(sorted(r[0] for r in ids.groupBy(F.spark_partition_id()).agg(F.min("id").alias("first"))
                             .select("first").collect()), np.int64)
    count = max(1, len(firsts))

    @F.pandas_udf("array<int>")
    def parts(id: pd.Series) -> pd.Series:
        at = np.searchsorted(firsts, id.to_numpy(np.int64), "right") - 1
        return pd.Series([[p, p + count] if f else [p] for p, f in zip(at.tolist(), firsts[at] == id)], dtype=object)

    # part p + count stands for the first row of part p, wanted once more at the end of the part before
    dealt = docs.select("doc_id", "text", F.explode(parts(key)).alias("part"))
    ahead = F.col("part") >= count
    dealt = dealt.select("doc_id", "text", ahead.alias("ahead"),
                         F.pmod(F.col("part") - ahead.cast("int"), F.lit(count)).cast("int").alias("part"))
    return dealt.repartitionById(count, F.col("part")).sortWithinPartitions(
        "ahead", "doc_id", F.xxhash64("text")).drop("part")


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last = None  # the row still waiting for its next one
    done = False
    for f in frames:
        out = []
        for doc_id, text, ahead in zip(f.doc_id, f.text, f.ahead):
            if done:
                break
            text = text or ""
            own = fingerprint(text)
            if last:
                before_id, before, of_before = last
                cut = len(before) // 4
                edited = before[:len(before) - cut] + text[:cut]
                of_edited = fingerprint(edited)
                out.append((before_id, len(before), sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                            as_string(of_before), as_string(of_edited), likeness(of_before, of_edited),
                            likeness(of_before, own)))
            last, done = (doc_id, text, own), ahead
        yield pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                         "near_edited", "near_next"]).astype({"doc_id": "Int64"})


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare both and the next document.

    The edited copy has its last quarter replaced by the start of the document
    with the next id; the last document is followed by the first.  Returns one
    row per input row: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.  Null texts are empty; rows
    without an id come first; rows that share an id follow one another by the
    hash of their text.  Other columns are ignored.
    """
    return with_next(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))).mapInPandas(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of the `documents` table and how like an edited copy and the next document they are."""
    return compare_with_next(spark.read.parquet(f"{sf_dir}/documents.parquet"))

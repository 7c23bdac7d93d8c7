"""Pack tokenized documents into training sequences with little padding.

Which documents share a sequence depends on their lengths alone, and there are
at most `capacity` different lengths.  So the plan is made on the counts per
length, however many documents there are, and applied by each piece's rank
among those of its length:

- Pieces longer than a third of a sequence fit at most two to a sequence.  They
  are matched greedily, longest first, each with the longest partner that fits.
- Shorter pieces go, longest first, where they leave the smallest gap.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwright.llm.tokens import encoder
from slotwright.runtime import materialize

CAPACITY = 2048
END_ID = 0


def plan_sequences(counts: Mapping[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go.

    One row per run of pieces: those of `length` with ranks from `rank` on lie
    `each` to a sequence, from sequence `sequence` on, the first of a sequence
    at `offset`.  A run lasts until the next rank of that length.
    """
    left = {n: c for n, c in counts.items() if c}
    runs, used, opened = [], dict.fromkeys(left, 0), 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> (first sequence, how many)
    open_gaps: list[int] = []

    def keep(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((first, many))

    def put(length: int, each: int, first: int, many: int, offset: int) -> None:
        runs.append((length, used[length], each, first, offset))
        used[length] += each * many
        left[length] -= each * many

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        at = bisect_left(large, capacity - a + 1) - 1
        b = large[at] if at >= 0 else None
        if a == b and left[a] == 1:
            b = large[at - 1] if at else None
        many = left[a] if b is None else left[a] // 2 if a == b else min(left[a], left[b])
        if a == b:
            put(a, 2, opened, many, 0)
        else:
            put(a, 1, opened, many, 0)
            if b is not None:
                put(b, 1, opened, many, a)
        keep(capacity - a - (b or 0), opened, many)
        opened += many
        large = [n for n in large if left[n]]
    for n in sorted((n for n in left if left[n]), reverse=True):
        while left[n]:
            at = bisect_left(open_gaps, n)
            if at == len(open_gaps):
                gap, first, many = capacity, opened, -(-left[n] // (capacity // n))
                opened += many
            else:
                gap = open_gaps[at]
                first, many = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], open_gaps[at]
            each = gap // n
            full = min(many, left[n] // each)
            if full:
                put(n, each, first, full, capacity - gap)
                keep(gap - each * n, first, full)
            if full < many and (rest := left[n]) and rest < each:
                put(n, rest, first + full, 1, capacity - gap)
                keep(gap - rest * n, first + full, 1)
                full += 1
            keep(gap, first + full, many - full)
    return pd.DataFrame(runs, columns=["length", "rank", "each", "sequence", "offset"]).astype("int64").sort_values(
        ["length", "rank"], ignore_index=True)


def _cut(frames: Iterator[pd.DataFrame], path: str, capacity: int, end_id: int) -> Iterator[pd.DataFrame]:
    encode, end = encoder(path, spaces=False).encode, end_id.to_bytes(4, "little")
    seen = np.zeros(capacity + 1, np.int64)
    for f in frames:
        out = []
        for doc_id, text in zip(f.doc_id, f.text):
            ids = encode(text) + end
            for k, low in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[low:low + 4 * capacity]
                length = len(part) // 4
                out.append((doc_id, k, low // 4, length, zlib.crc32(part), seen[length]))
                seen[length] += 1
        made = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", "rank"])
        made["part"] = TaskContext.get().partitionId()
        yield made.astype({"doc_id": "Int64"})


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize `docs` (doc_id, text), end each with `end_id`, and place them in sequences of `capacity` ids.

    Only documents longer than a sequence are cut.  Returns one row per piece:
    doc_id, piece, start (in its document), length, ids_crc32, sequence_id and
    offset (in its sequence, without gaps).  A null or empty text is its end id
    alone; repeated rows are packed as often as they come; other columns are
    ignored.  The Spark driver sees one count per length.
    """
    pieces = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        partial(_cut, path=tokenizer_file, capacity=capacity, end_id=end_id),
        "doc_id long, piece int, start long, length long, ids_crc32 long, rank long, part int"))
    per_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    plan = plan_sequences({r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()},
                          capacity)
    before = per_part.select("part", "length", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    keys = plan.length.to_numpy() << 44 | plan["rank"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = plan.iloc[np.searchsorted(keys, length.to_numpy() << 44 | rank.to_numpy(), "right") - 1]
        nth = rank.to_numpy() - run["rank"].to_numpy()
        each = run["each"].to_numpy()
        return pd.DataFrame({"sequence_id": run.sequence.to_numpy() + nth // each,
                             "offset": run.offset.to_numpy() + nth % each * length.to_numpy()})

    return (pieces.join(before, ["part", "length"])
            .withColumn("place", place("length", F.col("rank") + F.col("before")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.*"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the `documents` table into sequences of 2048 token ids."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

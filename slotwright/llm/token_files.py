"""Token ids of a corpus as Parquet files made for selective reads.

Documents lie in ascending id order.  Ids are a list column, delta or
dictionary encoded by Parquet's second format version, in row groups and pages
of set sizes; the writer's page indexes let a reader fetch a range of
documents, and the small columns beside the ids are read without them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwright.llm.tokens import encoder
from slotwright.runtime import checkpoint_dir

END_ID = 2
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",  # falls back to delta encoding where a dictionary would be larger
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


def _encode(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, end, part, start = encoder(path, spaces=True).encode, end_id.to_bytes(4, "little"), None, 0
    for whole in batches:
        for low in range(0, whole.num_rows, 500):
            batch = whole.slice(low, 500)
            part = TaskContext.get().partitionId() if part is None else part
            ids = [encode(t) + end for t in batch["text"].to_pylist()]
            ends = np.cumsum([0] + [len(b) // 4 for b in ids])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.full(len(ids), part, np.int32)), pa.array(start + ends[:-1]),
                pa.array(np.diff(ends)),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4"))),
            ], names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])
            start += int(ends[-1])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every text of `docs` (doc_id, text) and write the ids, an end id after each document.

    Columns: doc_id, part and start_in_part (where the document's ids begin
    among those of its part; parts are in id order), n_tokens, ids.  A null or
    empty text has only its end id.  Rows without an id come first; rows that
    share an id follow one another by the hash of their text.
    """
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))
    ordered.mapInArrow(partial(_encode, path=tokenizer_file, end_id=end_id),
                       "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
                       ).write.options(**LAYOUT).parquet(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        ends = ids.offsets.to_numpy()
        data = memoryview(np.ascontiguousarray(ids.values.to_numpy(), "<i4")).cast("B")
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], batch["start_in_part"], pa.array(np.diff(ends).astype(np.int64)),
             pa.array(sums, pa.int64())], names=["doc_id", "part", "start_in_part", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The totals of the parts come from the small columns alone, one row a part.
    """
    files = spark.read.parquet(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    read = files.mapInArrow(_checksums, "doc_id long, part int, start_in_part long, n_tokens long, ids_crc32 long")
    return read.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of the `documents` table beside the session's checkpoints and index them from the files."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid4()}"
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_index(spark, path)

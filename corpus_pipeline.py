"""Turn raw documents into packed training sequences.

Each stage reads all that the one before it kept:

1. texts in no language go, and the language of the others is filled in where it is missing;
2. of each group of near-duplicate texts one document with the lowest id stays;
3. texts that contain benchmark items go;
4. secrets in the remaining texts are replaced by a mark;
5. the texts are tokenized and packed into sequences.

All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.llm.decontamination import without_benchmark
from slotwright.llm.jaccard_join import ROW, similar_rows, with_row_keys
from slotwright.llm.languages import with_known_language
from slotwright.llm.packing import pack
from slotwright.llm.secrets import redact_secrets
from slotwright.runtime import checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group one row stays, whether or not ids are missing or shared."""
    keyed = with_row_keys(docs.select(F.struct("*").alias("document")))
    texts = keyed.select(ROW, "document.doc_id", "document.text")
    others = similar_rows(texts).where(f"first_row <> {ROW}").select(ROW)
    return keyed.join(others, ROW, "left_anti").select("document.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret redaction", replace_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table; results between stages lie beside the session's checkpoints."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs

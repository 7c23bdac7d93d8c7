"""Table scans with the fixed schemas.

`read_table` applies the package schema, so a projection reads only the
columns it names and filters reach the Parquet scan.  `read_log` also
checks every file's own footer schema first and refuses files that differ,
which is what an ingest job wants before it trusts a day of raw requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from slotwright.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A file's schema differs from the fixed schema of its table."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """What a stream reads for one table, be it a single file or a folder of files.

    A stream accepts a folder or a pattern but no single file, so this is a
    pattern that only the table's own path matches.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from `<root>/<name>.parquet` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a request log, rejecting it when its files carry another schema.

    The footers are merged (`mergeSchema`), so a single drifted file among
    many is enough to fail: either the merge itself conflicts or the merged
    shape differs from `schema`.
    """
    try:
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as exc:  # conflicting footers cannot be merged
        raise SchemaMismatch(f"{path}: files disagree on their schema: {exc}") from exc
    if _shape(found) != _shape(schema):
        raise SchemaMismatch(f"{path}: expected {_shape(schema)}, found {_shape(found)}")
    return spark.read.schema(schema).parquet(path)

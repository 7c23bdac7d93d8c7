"""Writers for new table snapshots, JSON documents and quarantine folders.

Every writer refuses an existing path: a job writes its result to a new
location and never over a table that it (or anyone) may still be reading.
There is no commit protocol beyond that; a failed job leaves a partial
folder that the next run simply does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slotwright.sources.tables import table_path


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write `df` as Parquet to a new path, optionally partitioned."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_tables(folder: str, **tables: DataFrame) -> dict[str, str]:
    """Write table snapshots to a new place, each as `<folder>/<name>.parquet`, and return their paths."""
    return {name: write_snapshot(df, table_path(folder, name)) for name, df in tables.items()}


def write_json_lines(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write rows as JSON lines (one object per row) to a new path."""
    w = df.write.mode("errorifexists").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)
    return path


def write_documents(df: DataFrame, path: str, column: str = "document",
                    partition_by: Sequence[str] = ()) -> str:
    """Write a column that already holds JSON text, one document per line."""
    cols = [column, *partition_by]
    w = df.select(*cols).write.mode("errorifexists").option("compression", "none")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)
    return path

"""Partial results of a stream's batches, and how they are kept few.

Every batch writes one table of partial results. Whenever MERGED batches are
complete, their tables are merged into one, and so are MERGED of those. A
reader therefore meets a few tables for each power of MERGED, however long the
stream has run, and each row is rewritten only once for each power. A batch
that is delivered again after a stop replaces its own table and counts once.

Tables that a merged one covers are no longer read. They stay, because a
reader may still hold them; they can be cleared when no job is running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.store import table_exists, write_table

#: Tables that are merged into one.
MERGED = 8


def _table(path: str, first: int, last: int) -> str:
    return f"{path}/batches-{first}-{last}"


def _stored(spark: SparkSession, path: str) -> dict[int, list[int]]:
    """Complete tables: the last batches they reach to, by their first batch."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(sc._jsc.hadoopConfiguration())
    found: dict[int, list[int]] = {}
    for entry in files.listStatus(folder) if files.exists(folder) else []:
        name = entry.getPath().getName()
        if name.startswith("batches-") and table_exists(spark, f"{path}/{name}"):
            first, last = map(int, name.split("-")[1:])
            found.setdefault(first, []).append(last)
    return found


def read_partials(spark: SparkSession, path: str, before: int | None = None,
                  first: int = 0, widest: int | None = None) -> DataFrame | None:
    """The partial results of all batches from ``first`` on, or of those below ``before``.

    Each batch is read from the widest table that holds it (of at most
    ``widest`` batches). None if there is no batch.
    """
    chosen, at = [], first
    stored = _stored(spark, path)
    for start in sorted(stored):
        ends = [end for end in stored[start]
                if (before is None or end < before) and (widest is None or end - start < widest)]
        if start >= at and ends:
            chosen.append(_table(path, start, max(ends)))
            at = max(ends) + 1
    return spark.read.parquet(*chosen) if chosen else None


def add_partial(rows: DataFrame, path: str, batch: int, merge: Callable[[DataFrame], DataFrame],
                merged: int = MERGED) -> None:
    """Store the partial results of one batch, and merge tables where enough are complete.

    ``merge`` turns the partial results of several batches into those of all
    of them together, with the same columns.
    """
    spark = rows.sparkSession
    write_table(rows, _table(path, batch, batch))
    width = merged
    while (batch + 1) % width == 0:
        start = batch + 1 - width
        parts = read_partials(spark, path, before=batch + 1, first=start, widest=width // merged)
        write_table(merge(parts), _table(path, start, batch))
        width *= merged

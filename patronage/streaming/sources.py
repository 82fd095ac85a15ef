"""Where a file stream reads from."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


def _strip_scheme(path: str) -> str:
    return path.split(":", 1)[1] if path.startswith("file:") else path


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet stream over ``path``, a folder of files or one single file.

    The file source follows folders; a single file is followed through its
    folder with a file-name filter, so later files of the same name pattern
    are not picked up by accident.
    """
    files = spark.read.parquet(path).inputFiles()
    target = path.rstrip("/")
    single = len(files) == 1 and _strip_scheme(files[0]).rstrip("/").endswith(_strip_scheme(target))
    reader = spark.readStream.schema(schema)
    if single:
        folder, name = posixpath.split(target)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def with_trigger(writer: DataStreamWriter, available_now: bool, processing_time: str | None) -> DataStreamWriter:
    """Process what has arrived and stop, or keep following at the given pace."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time) if processing_time else writer

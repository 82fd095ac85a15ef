"""Readers of the input tables, always with a declared schema.

Parquet is the default format. CSV with a header row is accepted for the
same tables. Optional tables (cart events, the status export) read as empty
when their path does not exist; only a missing path is treated that way, any
other failure surfaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage import schemas


class MissingColumnsError(ValueError):
    """A table lacks columns that a job cannot do without."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def is_missing_path(exc: Exception) -> bool:
    """True when a read failed only because the path does not exist."""
    if not isinstance(exc, AnalysisException):
        return False
    condition = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    name = condition() if condition else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc)


def _reader(spark: SparkSession, schema: T.StructType, fmt: str):
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
    return reader.format(fmt)


def _csv_twin(path: str) -> str | None:
    return path[: -len(".parquet")] + ".csv" if path.endswith(".parquet") else None


def _exists(spark: SparkSession, path: str, fmt: str) -> bool:
    try:
        spark.read.format(fmt).option("header", True).load(path).schema
        return True
    except AnalysisException as exc:
        if is_missing_path(exc):
            return False
        raise


def _read_declared(spark: SparkSession, path: str, schema: T.StructType,
                   required: Sequence[str], fmt: str) -> DataFrame:
    if required:
        stored = spark.read.format(fmt).option("header", True).load(path).columns \
            if fmt == "csv" else spark.read.format(fmt).load(path).columns
        missing = [c for c in required if c not in stored]
        if missing:
            raise MissingColumnsError(f"{path} lacks required column(s): {', '.join(missing)}")
    return _reader(spark, schema, fmt).load(path)


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  required: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema``; absent optional columns read as null.

    Columns named in ``required`` must exist in the stored data, otherwise a
    :class:`MissingColumnsError` names them. A ``<name>.parquet`` path that
    does not exist is read from ``<name>.csv`` (with a header row) when that
    exists, so folders of CSV exports work as well.
    """
    try:
        return _read_declared(spark, path, schema, required, fmt)
    except AnalysisException as exc:
        twin = _csv_twin(path) if fmt == "parquet" else None
        if twin and is_missing_path(exc) and _exists(spark, twin, "csv"):
            return _read_declared(spark, twin, schema, required, "csv")
        raise


def read_optional(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Like :func:`read_declared`, but a path that does not exist gives no rows."""
    try:
        return read_declared(spark, path, schema, (), fmt)
    except AnalysisException as exc:
        if is_missing_path(exc):
            return spark.createDataFrame([], schema)
        raise


def read_purchases(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw purchase feed; customer_id, order_id, order_date and amount are required."""
    return read_declared(spark, path, schemas.PURCHASES, schemas.PURCHASES_REQUIRED, fmt)


def read_cart_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_optional(spark, path, schemas.CART_EVENTS, fmt)


def read_customer_status(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_optional(spark, path, schemas.CUSTOMER_STATUS, fmt)


def read_feature_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.FEATURE_STORE, ("customer_id",))


def read_clv_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.CLV_PREDICTIONS,
                         ("customer_id", "model_version", "predicted_clv"))


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.LOG_LINES, ("host", "file", "line_no", "value"))


def read_log_files(spark: SparkSession, folder: str, host: str = "local",
                   pattern: str = "*.log") -> DataFrame:
    """Raw lines of the log files in ``folder`` whose names match ``pattern``.

    The default pattern takes live files only (``app.log``, not the rotated
    ``app.log.1``). Each line is tagged with ``host`` and its file name. Text
    scans carry no line numbers, so ``line_no`` is null; jobs that need the
    order of lines (the tail) should read a table that records it.
    """
    lines = spark.read.option("pathGlobFilter", pattern).text(folder)
    return lines.select(F.lit(host).alias("host"),
                        F.col("_metadata.file_name").alias("file"),
                        F.lit(None).cast("long").alias("line_no"),
                        F.col("value"))

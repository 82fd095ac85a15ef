"""Sinks: derived tables, CSV exports and the drift baseline.

Every writer takes its destination as an argument. An overwrite removes the
old files before the new ones are complete; a finished table is marked by
Spark's _SUCCESS file, and a table without it counts as absent. Readers of
derived tables fail loudly when the table was never written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from patronage.sources.tables import is_missing_path


class TableMissingError(FileNotFoundError):
    """A derived table (feature store, baseline, backup) has not been written."""


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a derived Parquet table; a missing one raises :class:`TableMissingError`."""
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException as exc:
        if is_missing_path(exc):
            raise TableMissingError(f"no table has been written at {path}") from exc
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written completely; an interrupted write leaves none."""
    sc = spark.sparkContext
    done = sc._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(sc._jsc.hadoopConfiguration()).exists(done)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table (which also cuts the lineage)."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as CSV files with a header row, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)


def save_baseline(current: DataFrame, baseline_path: str, backup_path: str,
                  refresh: bool = False) -> DataFrame:
    """Freeze ``current`` as the drift baseline and return the baseline after the call.

    Without ``refresh`` an existing baseline is kept unchanged. With it, the
    existing baseline is first copied to ``backup_path`` and then replaced.
    """
    spark = current.sparkSession
    exists = table_exists(spark, baseline_path)
    if exists and not refresh:
        return spark.read.parquet(baseline_path)
    if exists:
        write_table(spark.read.parquet(baseline_path), backup_path)
    write_table(current, baseline_path)
    return spark.read.parquet(baseline_path)


def restore_baseline(spark: SparkSession, baseline_path: str, backup_path: str) -> DataFrame:
    """Put the backup back as the baseline; a missing backup is an error."""
    backup = read_table(spark, backup_path)
    write_table(backup, baseline_path)
    return spark.read.parquet(baseline_path)

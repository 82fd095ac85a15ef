"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.session import ensure_checkpoint_dir

#: A word is a run of characters other than space, tab, \n, \v, \f and \r.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def scratch_path(spark: SparkSession) -> str:
    """A new path in the folder that all executors share (spark.checkpoint.dir)."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"


def put_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small file to the shared folder and hand it to every executor."""
    path = f"{scratch_path(spark)}/{name}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    stream.write(content)
    stream.close()
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let the executors' Python import this library, wherever it is installed."""
    if spark.sparkContext.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parents[1]
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(package.rglob("*.py")):
            archive.write(path, str(path.relative_to(package.parent)))
    spark.sparkContext.addPyFile(
        put_file(spark, f"{package.name}-{uuid.uuid4().hex}.zip", packed.getvalue()))
    _SHIPPED.add(spark.sparkContext.applicationId)


#: Rows of a narrow intermediate table that one task writes without strain.
ROWS_PER_FILE = 1_000_000


def settled(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before, and a table that is used twice is computed once.

    ``rows`` tells about how many rows ``df`` has at most. The table then gets
    no more files than keep every core busy, or than hold a million rows each,
    whichever is more: creating a file costs more than writing a few rows.
    """
    path = scratch_path(df.sparkSession)
    if rows is not None:
        busy = 4 * df.sparkSession.sparkContext.defaultParallelism
        df = df.coalesce(max(busy, -(-rows // ROWS_PER_FILE)))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def byte_length(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")

"""Where a job finds its input tables and writes its own."""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from patronage.session import input_version, workspace_for
from patronage.sources.store import read_table, table_exists, write_table
from patronage.sources.tables import table_path

#: Folder of the streams' tables and progress.
STREAMS = "streams"


@dataclass(frozen=True)
class Layout:
    """Input folder (one Parquet table per name) and the job output folder."""

    data_dir: str
    work_dir: str
    version: str

    def table(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def output(self, name: str) -> str:
        """A table computed from the inputs as they are now."""
        return f"{self.work_dir}/tables-{self.version}/{name}"

    def kept(self, name: str) -> str:
        """What outlives a change of the inputs: models, baselines and stream progress."""
        return f"{self.work_dir}/{name}"


def layout_for(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> Layout:
    """Layout of ``data_dir``; outputs go to ``work_dir`` or the shared workspace."""
    return Layout(data_dir.rstrip("/"), (work_dir or workspace_for(spark, data_dir)).rstrip("/"),
                  input_version(spark, data_dir))


def stream_paths(spark: SparkSession, data_dir: str, source: str, name: str, *settings: object) -> tuple[str, str]:
    """Output and checkpoint of a stream over the table at ``source``.

    Each choice of settings has its own, so none resumes another's. Files that
    arrive are added to what was counted. If a counted file has been replaced
    since, its old rows cannot be taken back, so the stream begins anew.
    """
    if settings:
        name += "-" + hashlib.sha1(json.dumps(settings, default=str).encode("utf-8")).hexdigest()[:12]
    base = layout_for(spark, data_dir).kept(f"{STREAMS}/{name}")
    present = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime")
    run = 0
    while table_exists(spark, f"{base}/run-{run}/files"):
        counted = read_table(spark, f"{base}/run-{run}/files")
        same = ["length", "modificationTime"]
        now = present.select("path", F.struct(*same).alias("now"))
        if counted.join(now, "path").where(F.struct(*same) != F.col("now")).isEmpty():
            present = present.join(counted, "path", "left_anti")
            break
        run += 1
    write_table(present, f"{base}/run-{run}/files", mode="append")
    return f"{base}/run-{run}/output", f"{base}/run-{run}/checkpoint"

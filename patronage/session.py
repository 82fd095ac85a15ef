"""Session construction and the shared folder where jobs keep their tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

#: Settings every job assumes: adaptive execution (skew joins, partition
#: coalescing), zone-less timestamps kept as they are, no UI server.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once the DataFrames that wrote them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

WORKSPACE_CONF = "spark.patronage.workspace.dir"


def build_session(master: str | None = None, app_name: str = "patronage",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder named by the session.

    A cluster must name a shared folder in ``spark.checkpoint.dir``. Only a
    local session without one gets a private folder, so that tests and
    single-machine runs work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Remote (Spark Connect) sessions: the server owns the checkpoint folder.
        if root:
            return root
        raise RuntimeError("spark.checkpoint.dir is not set on the Spark Connect server")
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="patronage-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def workspace_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and models.

    ``spark.patronage.workspace.dir`` wins when set; otherwise a sub-folder
    of the shared checkpoint folder.
    """
    explicit = spark.conf.get(WORKSPACE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/patronage"


_CODE_VERSION: str | None = None


def code_version() -> str:
    """A short hash of the package's source files."""
    global _CODE_VERSION
    if _CODE_VERSION is None:
        package = os.path.dirname(os.path.abspath(__file__))
        digest = hashlib.sha1()
        for folder, _, files in sorted(os.walk(package)):
            for name in sorted(files):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    digest.update(os.path.relpath(path, package).encode("utf-8"))
                    with open(path, "rb") as fh:
                        digest.update(fh.read())
        _CODE_VERSION = f"v{__import__('patronage').__version__}-{digest.hexdigest()[:12]}"
    return _CODE_VERSION


def workspace_for(spark: SparkSession, data_dir: str) -> str:
    """Workspace of one input folder: outputs of different inputs never mix."""
    norm = os.path.normpath(data_dir)
    key = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]
    name = os.path.basename(norm) or "data"
    return f"{workspace_root(spark)}/{name}-{key}"


def input_version(spark: SparkSession, data_dir: str) -> str:
    """A short hash of the input tables' names, sizes and modification times, and of this code.

    Tables derived from these inputs are kept under it, so that changed
    inputs or changed code never meet tables made from the old ones.
    """
    digest = hashlib.sha1(code_version().encode("utf-8"))
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = folder.getFileSystem(sc._jsc.hadoopConfiguration())
    if files.exists(folder):
        tables = {t.getPath().getName(): t for t in files.listStatus(folder)}
        for name, table in sorted(tables.items()):
            held = files.getContentSummary(table.getPath())
            digest.update(f"{name} {table.getModificationTime()} {held.getLength()} "
                          f"{held.getFileCount()}\n".encode())
    return digest.hexdigest()[:12]

"""Count the tokens of each document in flat token files.

Such files hold token ids of fixed width one after another, without an index;
a special id ends each document. The files are cut into blocks, every block is
read by itself and searched for that id as one array, and a prefix scan over
the blocks' last separators joins the documents that blocks cut apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from patronage.llm.shared import settled, ship_package

BLOCK_BYTES = 4 << 20
#: Blocks that one task reads one after another, once every core has some.
BLOCKS_PER_TASK = 32


def opened(path: str) -> pa.NativeFile:
    """A file by the path that Spark lists it under."""
    scheme, _, rest = path.partition(":")
    rest = rest if rest.startswith("//") else f"//{rest}"
    store, place = fs.FileSystem.from_uri(f"{scheme}:{quote(rest)}")
    return store.open_input_file(place)


def within_reach(path: str) -> bool:
    """Whether Python can open the file, and so read parts of it."""
    try:
        opened(path).close()
    except (OSError, ValueError, NotImplementedError):
        return False
    return True


def find_separators(blocks: DataFrame, separator: int, width: int) -> DataFrame:
    """For each block its number of ids, and the number, last one and all of the separators' places.

    A block has file, block, start and size, and is read from its place in the
    file, unless it brings its bytes along.
    """
    def content(row: dict) -> bytes:
        if "bytes" in row:
            return row["bytes"]
        with opened(row["file"]) as file:
            found = file.read_at(row["size"], row["start"])
        if len(found) != row["size"]:
            raise OSError(f"{row['file']} became shorter while it was read")
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                ids = np.frombuffer(content(row.to_pylist()[0]), f"<u{width}")
                ends = np.flatnonzero(ids == separator).astype(np.int64)
                yield pa.record_batch({
                    "file": row.column("file"), "block": row.column("block"),
                    "n_ids": pa.array([len(ids)], pa.int64()), "n_ends": pa.array([len(ends)], pa.int64()),
                    "last_end": pa.array(ends[-1:] if len(ends) else [None], pa.int64()),
                    "ends": pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()), pa.array(ends))})

    return blocks.mapInArrow(
        run, "file string, block long, n_ids long, n_ends long, last_end long, ends array<long>")


def cut_into_blocks(spark: SparkSession, path: str, width: int, size: int) -> DataFrame:
    """One row for each ``size`` bytes of each file, as find_separators takes them."""
    files = spark.read.format("binaryFile").load(path).filter(F.col("length") > 0)
    last = F.floor((F.col("length") - 1) / size)
    total = files.agg(F.sum(last + 1).alias("blocks"), F.min("path").alias("path")).first()
    length = F.when(F.col("length") % width == 0, F.col("length")).otherwise(
        F.raise_error(F.concat(F.col("path"), F.lit(" ends inside a token id"))).cast("long"))
    files = files.withColumns({"file": F.col("path"), "length": length})
    numbers = F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block")
    start = F.col("block") * size
    if total.path is None or within_reach(total.path):
        n = total.blocks or 1
        tasks = max(min(n, 4 * spark.sparkContext.defaultParallelism), -(-n // BLOCKS_PER_TASK))
        return (files.select("file", "length", numbers)
                .select("file", "block", start.alias("start"),
                        F.least(F.lit(size), F.col("length") - start).alias("size"))
                .repartition(tasks))
    # Blocks are sliced on the JVM, so Python holds a few of them at a time.
    return (files.select("file", F.when(F.col("length") > 0, F.col("content")).alias("content"), numbers)
            .select("file", "block", F.substring("content", (start + 1).cast("int"), F.lit(size)).alias("bytes")))


def count_tokens(spark: SparkSession, path: str, separator: int, *, width: int = 4,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document: file, document (number in its file, from 0), first_token, n_tokens, ended.

    ``path`` is a folder, file or pattern that Spark can read; ids are
    little-endian and unsigned, ``width`` (1, 2, 4 or 8) bytes each. The
    separator is not counted. Two separators in a row enclose an empty
    document. Ids after the last separator are a document with ended = false.
    Empty files have no documents. A file whose length is no multiple of the
    width is refused. Files may have any length where Python can open them
    (by pyarrow.fs). In a store that only Spark reaches, files are read whole,
    so each must be below 2 GB there.
    """
    ship_package(spark)
    per_block = max(1, block_bytes // width)
    scanned = settled(find_separators(cut_into_blocks(spark, path, width, per_block * width), separator, width))

    # The scan runs over one short row for each block, without the separators' places.
    order = W.partitionBy("file").orderBy("block")
    earlier = order.rowsBetween(W.unboundedPreceding, -1)
    base = F.col("block") * per_block
    carried = scanned.select(
        "file", "block",
        # Place after the last separator of all earlier blocks, and how many there were.
        F.coalesce(F.max(base + F.col("last_end") + 1).over(earlier), F.lit(0).cast("long")).alias("open"),
        F.coalesce(F.sum("n_ends").over(earlier), F.lit(0).cast("long")).alias("before"),
        F.lead("block").over(order).isNull().alias("last_block"))
    blocks = scanned.join(carried, ["file", "block"]).withColumn("base", base)
    # After the last separator of a file, an unfinished document may follow.
    after = F.coalesce(F.col("base") + F.col("last_end") + 1, F.col("open"))
    tail = F.when(F.col("last_block") & (after < F.col("base") + F.col("n_ids")), F.array(F.col("n_ids"))).otherwise(
        F.array().cast("array<bigint>"))
    cut = blocks.withColumn("stops", F.concat("ends", tail))
    documents = cut.select("*", F.posexplode("stops").alias("at", "stop"))
    first = F.when(F.col("at") == 0, F.col("open")).otherwise(
        F.col("base") + F.get("stops", F.col("at") - 1) + 1)
    return documents.select(
        "file", (F.col("before") + F.col("at")).alias("document"), first.alias("first_token"),
        (F.col("base") + F.col("stop") - first).alias("n_tokens"), (F.col("at") < F.col("n_ends")).alias("ended"))

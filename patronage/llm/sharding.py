"""Cut a table into shards of bounded size by extendible hashing.

The directory is indexed by the leading bits of a row's hash. All rows start
in one bucket; only a bucket that exceeds the byte limit is split on one more
bit, until every shard fits.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.shared import byte_length, read, settled

SHARD_BYTES = 8 << 20
#: The directory of a pass has this many bits more than evenly filled shards need.
SPARE_BITS = 3
#: Passes in which only a row's content is hashed; repeated rows, which no
#: content hash can separate, are then dealt out by their position as well.
CONTENT_PASSES = 2


def split_buckets(cells: DataFrame, n_bits: int, limit: int) -> DataFrame:
    """Directory of one pass: _bucket, _cell, and _depth, the bits that the cell's shard uses.

    ``cells`` holds _bucket, _cell (a number of n_bits bits), _bytes and
    _rows. _depth is null where even the whole cell exceeds ``limit``. A
    single row is a shard of its own, however long it is.
    """
    prefixes = cells.withColumn("_depth", F.explode(F.sequence(F.lit(0), F.lit(n_bits)))).withColumn(
        "_prefix", F.expr(f"shiftright(_cell, {n_bits} - _depth)"))
    fitting = (prefixes.groupBy("_bucket", "_depth", "_prefix")
               .agg(F.sum("_bytes").alias("_bytes"), F.sum("_rows").alias("_rows"))
               .filter((F.col("_bytes") <= limit) | (F.col("_rows") == 1))
               .select("_bucket", "_depth", "_prefix"))
    shortest = (prefixes.join(fitting, ["_bucket", "_depth", "_prefix"])
                .groupBy("_bucket", "_cell").agg(F.min("_depth").alias("_depth")))
    return cells.select("_bucket", "_cell").join(shortest, ["_bucket", "_cell"], "left")


def assign_shards(df: DataFrame, *, key: list[str], size: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard`` (text) to every row so that no shard holds more than ``limit`` bytes.

    ``key`` names the columns whose values are hashed and ``size`` the column
    of each row's bytes (null counts as 0). The only shard that may exceed
    the limit is a single row that does so itself. A shard's name is the bit
    prefix it owns, such as ``0110``; where a prefix was used up, the next
    group of bits follows a dot. Nulls in the key are values like any other,
    and repeated rows are spread over several shards when they must be. An
    existing column ``shard`` is replaced; an empty table stays empty.
    """
    # The caller's columns travel as one, so that their names cannot clash with those used here.
    rows = settled(df.drop("shard").select(
        F.struct("*").alias("row"), F.xxhash64(*key).alias("_key"), F.monotonically_increasing_id().alias("_at"),
        F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("_size")))
    open_rows, done = rows.withColumn("_bucket", F.lit("")), None
    step = 0
    while True:
        largest = (open_rows.groupBy("_bucket").agg(F.sum("_size").alias("n"))
                   .agg(F.max("n")).first()[0] or 0)
        n_bits = min(30, max(0, math.ceil(math.log2(max(1, largest / limit)))) + SPARE_BITS)
        seed = [F.col("_key"), F.lit(step)] + ([F.col("_at")] if step >= CONTENT_PASSES else [])
        placed = open_rows.withColumn(
            "_cell", F.shiftrightunsigned(F.xxhash64(*seed), 64 - n_bits).cast("long"))
        cells = placed.groupBy("_bucket", "_cell").agg(
            F.sum("_size").alias("_bytes"), F.count("*").alias("_rows"))
        directory = settled(split_buckets(cells, n_bits, limit))
        placed = placed.join(directory, ["_bucket", "_cell"])
        whole = F.lpad(F.bin("_cell"), n_bits, "0")
        name = F.concat("_bucket", F.substring(whole, F.lit(1), F.col("_depth")))
        found = placed.filter(F.col("_depth").isNotNull()).select("row.*", name.alias("shard"))
        done = found if done is None else done.unionByName(found)
        if directory.filter(F.col("_depth").isNull()).isEmpty():
            return done
        open_rows = settled(placed.filter(F.col("_depth").isNull())
                            .withColumn("_bucket", F.concat("_bucket", whole, F.lit(".")))
                            .drop("_cell", "_depth"))
        step += 1


def write_shards(df: DataFrame, path: str, *, key: list[str], size: str,
                 limit: int = SHARD_BYTES) -> None:
    """Write the table as Parquet with one folder and one file for each shard."""
    placed = assign_shards(df, key=key, size=size, limit=limit)
    placed.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document at 8 MiB of text a shard: doc_id, n_bytes, shard."""
    documents = read(spark, folder, "documents").select(
        "doc_id", byte_length(F.col("text")).alias("n_bytes"), F.xxhash64("text").alias("content"))
    return assign_shards(documents, key=["doc_id", "content"], size="n_bytes").select(
        "doc_id", "n_bytes", "shard")

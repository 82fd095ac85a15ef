"""Near-duplicate vectors by cross-polytope hashing.

A random rotation turns a vector, and the axis it then lies closest to is its
hash: vectors with a small angle between them often share it. A rotation is
three rounds of random signs and a fast Hadamard transform. Several hashes
make a bucket's key, several tables of keys give each pair several chances,
and a vector also goes into the buckets it only just missed (multiprobe).
Vectors that share a bucket are compared exactly.

Equal vectors are reduced to one with a weight. Buckets with the same members
are compared once. A large bucket is cut into blocks, and each task compares
two of them, so links are counted where they are found and never listed pair
by pair. A pair that shares several buckets counts in the first of them alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.components import connected_components, least_linked
from patronage.llm.shared import read, settled, ship_package
from patronage.llm.shingles import mixed

#: Tables of buckets, hashes in a key, and keys a vector has in each table. Of pairs
#: with a cosine of 0.9 in 64 dimensions these find 99.7 %, of closer ones more.
TABLES, HASHES, PROBES = 12, 3, 3
#: Vectors in one block of a large bucket.
BLOCK = 2048
#: Vectors hashed at once.
AT_ONCE = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row; the length is a power of two."""
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(x.shape)
        half *= 2
    return x


def bucket_keys(vectors: np.ndarray, tables: int = TABLES, hashes: int = HASHES,
                probes: int = PROBES) -> np.ndarray:
    """``tables * probes`` keys for each row; all keys of a table lie below those of the next.

    A table's first key names the closest axes. Each further key takes the
    second closest instead where the choice was closest.
    """
    n, length = vectors.shape
    width = 1 << max(1, (length - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :length] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng(width).choice([-1.0, 1.0], (tables, hashes, 3, width))
    rows, keys = np.arange(n), []
    for table in range(tables):
        best, second, lead = [], [], []
        for at in range(hashes):
            turned = padded
            for flip in signs[table, at]:
                turned = hadamard(turned * flip) / np.sqrt(width)
            size = np.abs(turned)
            first = size.argmax(axis=1)
            top = size[rows, first]
            size[rows, first] = -1
            other = size.argmax(axis=1)
            best.append(2 * first + (turned[rows, first] < 0))
            second.append(2 * other + (turned[rows, other] < 0))
            lead.append(top - size[rows, other])
        best, second = np.stack(best, 1), np.stack(second, 1)
        closest = np.argsort(np.stack(lead, 1), axis=1, kind="stable")
        for probe in range(probes):
            axes = best.copy()
            if probe:
                axes[rows, closest[:, probe - 1]] = second[rows, closest[:, probe - 1]]
            key = np.full(n, table, np.uint64)
            for axis in axes.T:
                key = mixed(key * np.uint64(0x100000001B3) + axis.astype(np.uint64))
            # The table's number leads, so keys of earlier tables are smaller.
            keys.append((np.uint64(table) << np.uint64(56)) | (key >> np.uint64(8)))
    return np.stack(keys, 1).view(np.int64)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column as rows of doubles; shorter lists are filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    rows = np.zeros((len(column), int(lengths.max())))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def with_keys(vectors: DataFrame) -> DataFrame:
    """node, weight and vector, with the vector's bucket keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                keys = bucket_keys(matrix(part.column("vector")))
                offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
                yield pa.record_batch([*part.columns, pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(keys.ravel()))], [*part.schema.names, "keys"])

    return vectors.mapInArrow(run, "node long, weight long, vector array<double>, keys array<long>")


def share_earlier(left: np.ndarray, right: np.ndarray, key: int, probes: int = PROBES) -> np.ndarray:
    """Which rows of two key tables have a common key below ``key``."""
    shared = np.zeros(len(left), bool)
    for table in range(0, left.shape[1], probes):
        for x in range(table, table + probes):
            for y in range(table, table + probes):
                shared |= (left[:, x] == right[:, y]) & (left[:, x] < key)
    return shared


def block_links(key: int, vectors: np.ndarray, keys: np.ndarray, weights: np.ndarray, second: np.ndarray,
                cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector in a block pair, and the smallest row it is connected with.

    ``second`` marks the rows of the second block; without any, the first
    block is compared with itself.
    """
    n = len(vectors)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, columns = (np.flatnonzero(~second), np.flatnonzero(second)) if second.any() else (np.arange(n),) * 2
    x, y = np.nonzero(vectors[rows] @ vectors[columns].T >= cosine)
    x, y = rows[x], columns[y]
    if not second.any():
        x, y = x[x < y], y[x < y]
    # Compared in slices: a block pair may hold millions of links.
    new = [~share_earlier(keys[x[at:at + (1 << 18)]], keys[y[at:at + (1 << 18)]], key)
           for at in range(0, len(x), 1 << 18)]
    chosen = np.concatenate(new) if new else np.zeros(0, bool)
    x, y = x[chosen], y[chosen]
    links = np.bincount(x, weights[y], n) + np.bincount(y, weights[x], n)
    return links.astype(np.int64), least_linked(n, x, y)


def compared(cells: DataFrame, cosine: float) -> DataFrame:
    """node, links and other (a node it is connected with) for each row of each pair of blocks."""
    order = ["key", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
            for batch in batches:
                if batch.num_rows:
                    marks = np.stack([batch.column(c).to_numpy() for c in order], 1)
                    cuts = np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1
                    for at, to in zip([0, *cuts], [*cuts, len(marks)], strict=True):
                        yield tuple(marks[at].tolist()), batch.slice(at, to - at)

        held = []
        for (key, _, _), parts in groupby(slices(), itemgetter(0)):
            cell = pa.Table.from_batches([part for _, part in parts]).combine_chunks().to_batches()[0]
            keys = cell.column("keys").flatten().to_numpy().reshape(cell.num_rows, -1)
            links, label = block_links(key, matrix(cell.column("vector")), keys,
                                       cell.column("weight").to_numpy(), cell.column("second").to_numpy(False),
                                       cosine)
            node, found = cell.column("node").to_numpy(), links > 0
            held.append((node[found], links[found], node[label][found]))
            if len(held) == 1000:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*held)], ["node", "links", "other"])
                held = []
        if held:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*held)], ["node", "links", "other"])

    return (cells.repartition(*order).sortWithinPartitions(*order)
            .mapInArrow(run, "node long, links long, other long"))


def link_vectors(vectors: DataFrame, *, id_column: str = "vec_id", vector: str = "embedding",
                 cosine: float = 0.9) -> DataFrame:
    """Link the vectors whose cosine, in double precision, is at least ``cosine``.

    Returns one row for each input row: id_column, n_links (other rows linked
    directly), component_id (smallest id reachable over links, its own
    included) and kept (true for the row that gives the component its id).

    Every link returned is exact. A pair at 0.9 is overlooked about three
    times in a thousand, a closer one less often. Vectors that are null,
    empty or zero, or that hold null or non-finite components, link with
    nothing. Shorter vectors count as filled up with zeros. Repeated rows are
    copies of each other and link. An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    values = F.col(vector).cast("array<double>")
    usable = (F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists(values, lambda x: x != 0))
    rows = vectors.select(F.col(id_column).alias("id"), F.when(usable, values).alias("vector"))
    # Adding zero turns -0.0 into 0.0, which is the same number under another name.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + 0.0))
    single = settled(rows.filter(F.col("vector").isNotNull()).groupBy("vector")
                     .agg(F.count("*").alias("weight"), F.min("id").alias("least"))
                     .withColumn("node", F.monotonically_increasing_id()))
    keyed = settled(with_keys(single.select("node", "weight", "vector")))

    members = keyed.select("node", F.explode(F.array_distinct("keys")).alias("key"))
    buckets = (members.groupBy("key").agg(
        F.count("*").alias("size"), F.min("node").alias("first"), F.bit_xor(F.xxhash64("node")).alias("mark1"),
        F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("mark2")).filter(F.col("size") > 1)
        .groupBy("size", "first", "mark1", "mark2").agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("size") / BLOCK).alias("blocks")))
    placed = members.join(buckets, "key").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    cells = (placed.select("node", "key", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
                           .alias("other"))
             .select("node", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     (F.col("block") > F.col("other")).alias("second")))
    found = settled(compared(cells.join(keyed, "node"), cosine))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = single.join(links, "node", "left").join(component, "node", "left").select(
        "vector", "least", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("vector", "n_links", "component_id")
    return (rows.join(named, "vector", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
            .withColumnRenamed("id", id_column))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate embeddings that each vector belongs to."""
    return link_vectors(read(spark, folder, "embeddings"))

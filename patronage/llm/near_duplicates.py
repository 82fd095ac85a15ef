"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

Every distinct shingle of a text falls into one of 256 buckets by the leading
bits of its hash. A bucket keeps only its smallest hash, compressed to the
number of leading zeros and ten further bits. Documents that agree in all
registers of a band become candidates. An estimate from the share of equal
registers, corrected for chance collisions, drops hopeless pairs, and the
rest are compared on their whole sets of shingles.

Groups of copies stay cheap. Documents with equal sets are represented by one
of them, and in a band's bucket everything is first compared with a single
member. Members that this leaves in different components may still be linked
with each other. They are compared in blocks: a task holds the full sets of
two blocks, counts what all their texts have in common in one matrix product,
and returns only the links that join them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.components import connected_components, least_linked
from patronage.llm.shared import read, settled, ship_package
from patronage.llm.shingles import mixed, shingle_sets, text_groups

BUCKETS = 256
MANTISSA = 10
#: Most registers in a band, and how often a pair at the threshold may share no band.
MOST_ROWS, MISSED = 7, 3e-6
DONORS = np.random.default_rng(7).integers(0, BUCKETS, (48, BUCKETS))
#: The estimate may fall short of the threshold by this many standard deviations.
SLACK = 6.0
#: Documents compared with one set in one task.
PER_TASK = 500
#: Documents, and about how many shingles, in one block of a group that is compared with itself.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 21
#: Shingles compared at once.
COLUMNS = 4096


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 256 registers for each non-empty set, as 16-bit numbers.

    A register holds the leading zeros of its bucket's smallest hash and the
    ten bits after the leading one. An empty bucket borrows from a bucket
    that a fixed random list names, so small sets fill all registers too.
    """
    sizes = np.array([len(s) for s in sets])
    hashes = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    cell = np.repeat(np.arange(len(sets)) * BUCKETS, sizes) + (hashes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.empty(0, np.int64)
    # The sets are sorted, so the first hash of a bucket is its smallest.
    rest = (hashes[first] << np.uint64(8)) | np.uint64(128)
    fraction, exponent = np.frexp((rest >> np.uint64(11)).astype(np.float64))
    value = ((53 - exponent) << MANTISSA) + ((fraction * 2 - 1) * (1 << MANTISSA)).astype(np.int64)
    table = np.full(len(sets) * BUCKETS, -1, np.int64)
    table[cell[first]] = value
    table = table.reshape(-1, BUCKETS)
    filled = table >= 0
    for donors in DONORS:
        table = np.where(table < 0, np.where(filled[:, donors], table[:, donors], -1), table)
    # Sets of a few shingles: the next filled bucket to the left, around the end.
    near = np.maximum.accumulate(np.where(np.c_[filled, filled], np.arange(2 * BUCKETS), 0), axis=1)
    near = near[:, BUCKETS:] % BUCKETS
    original = np.where(filled, table, -1)
    return np.where(table < 0, np.take_along_axis(original, near, axis=1), table).astype(np.uint16)


def banding(percent: int) -> tuple[int, int]:
    """Number of bands and registers in each, for pairs whose similarity is at least ``percent``.

    Long bands make few candidates, short ones miss few pairs. These are the
    longest that miss a pair at the threshold at most MISSED of the time: 36
    bands of 7 at 85 percent, 42 of 6 at 80.
    """
    for rows in range(MOST_ROWS, 1, -1):
        bands = BUCKETS // rows
        if (1 - (percent / 100) ** rows) ** bands <= MISSED:
            return bands, rows
    return BUCKETS, 1


def band_keys(table: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A 64-bit key for each band of each row."""
    parts = table[:, :bands * rows].astype(np.uint64).reshape(-1, bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for at in range(rows):
        keys = mixed(keys * np.uint64(0x100000001B3) + parts[:, :, at])
    return keys


def sketch(documents: DataFrame, percent: int) -> DataFrame:
    """doc, n_shingles, two fingerprints of the set, registers and band keys of each text.

    Texts without a word have no registers and no bands.
    """
    n_bands, n_rows = banding(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_groups(batch.column(1)):
                sets = list(shingle_sets(data, offsets))
                full = np.array([len(s) > 0 for s in sets])
                table = registers([s for s in sets if len(s)])
                keys = band_keys(table, n_bands, n_rows).ravel().view(np.int64)
                rows = iter(table)
                marks = [[int(mixed(s + np.uint64(salt)).sum(dtype=np.uint64).view(np.int64))
                          for s in sets] for salt in (1, 2)]
                yield pa.record_batch({
                    "doc": batch.column(0).slice(at, len(sets)),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "mark1": pa.array(marks[0], pa.int64()),
                    "mark2": pa.array(marks[1], pa.int64()),
                    "registers": pa.array([next(rows).tobytes() if x else None for x in full], pa.binary()),
                    "bands": pa.ListArray.from_arrays(
                        pa.array(np.r_[0, np.cumsum(full * n_bands)], pa.int32()), pa.array(keys))})

    return documents.mapInArrow(run, "doc long, n_shingles long, mark1 long, mark2 long, "
                                     "registers binary, bands array<long>")


def plausible(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The pairs a, b whose sketches do not rule out the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.stack([np.frombuffer(x.as_py(), np.uint16) for x in batch.column(c)])
                           for c in ("ra", "rb"))
            equal = (left == right).mean(axis=1)
            # Different hashes share a register about once in 2^(MANTISSA + 1) times.
            chance = 2.0 ** -(MANTISSA + 1)
            estimate = (equal - chance) / (1 - chance)
            # Small sets fill the registers from few shingles, which widens the error.
            n = np.minimum(batch.column("n").to_numpy(), BUCKETS)
            error = np.sqrt(similarity * (1 - similarity) / n)
            keep = pa.array(estimate >= similarity - SLACK * error)
            yield batch.select(["a", "b"]).filter(keep)

    side = lambda key, name: sketches.select(F.col("doc").alias(key), F.col("registers").alias(name))
    return (pairs.join(side("a", "ra"), "a").join(side("b", "rb"), "b")
            .select("a", "b", "n", "ra", "rb").mapInArrow(run, "a long, b long"))


def confirmed(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b whose full sets have a similarity of at least ``percent``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.empty(0, np.uint64)
        for batch in batches:
            hub, other, found = batch.column("a"), batch.column("b").to_pylist(), []
            for at, data, offsets in text_groups(batch.column("text")):
                for row, own in enumerate(shingle_sets(data, offsets), at):
                    if other[row] is None:
                        whole = own
                        continue
                    place = np.searchsorted(whole, own)
                    both = int((whole[np.minimum(place, len(whole) - 1)] == own).sum())
                    if 100 * both >= percent * (len(whole) + len(own) - both):
                        found.append(row)
            yield batch.select(["a", "b"]).take(pa.array(found, pa.int64()))

    texts = documents.select(F.col("doc"), "text")
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PER_TASK).cast("int").alias("parts"))
    # The text that many others are compared with goes once to each of its parts.
    hubs = (parts.join(texts, parts["a"] == texts["doc"])
            .select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                    F.lit(None).cast("long").alias("b"), "text"))
    others = (pairs.join(parts, "a").join(texts, F.col("b") == F.col("doc"))
              .select("a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), "b", "text"))
    return (hubs.unionByName(others).repartition("a", "part")
            .sortWithinPartitions("a", "part", F.asc_nulls_first("b"))
            .mapInArrow(run, "a long, b long"))


def common_shingles(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many shingles each row of ``first`` has in common with each row of ``second``."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, held = np.repeat(np.arange(len(sets)), sizes), count[column] > 1
    # Columns are numbered anew without the shingles of a single row, and taken in slices.
    column, row = (np.cumsum(count > 1) - 1)[column[held]], row[held]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(first), len(second)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [at, at + COLUMNS])
        table = np.zeros((len(sets), COLUMNS), np.float32)
        table[row[low:high], column[low:high] - at] = 1
        common += table[first] @ table[second].T
    return common


def links_between(cells: DataFrame, percent: int) -> DataFrame:
    """Links a, b that join up the similar texts in each pair of blocks of a group.

    Every text of one block is compared with every text of the other inside a
    task, on full sets. Only as many links leave it as join up the texts.
    """
    order = ["hub", "low", "high"]

    def solve(rows: list[tuple[int, bool, np.ndarray]]) -> pa.RecordBatch:
        doc, second, sets = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), [r[2] for r in rows]
        apart = second.any()
        first, other = (np.flatnonzero(~second), np.flatnonzero(second)) if apart else (np.arange(len(rows)),) * 2
        common, size = common_shingles(sets, first, other), np.array([len(s) for s in sets])
        union = size[first][:, None] + size[other] - common
        x, y = np.nonzero(100 * common >= percent * union)
        label = least_linked(len(rows), first[x], other[y])
        found = label < np.arange(len(rows))
        return pa.record_batch({"a": doc[label[found]], "b": doc[found]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, last = [], None
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in order), strict=True))
            doc, second = batch.column("doc").to_pylist(), batch.column("second").to_pylist()
            for at, data, offsets in text_groups(batch.column("text")):
                for row, own in enumerate(shingle_sets(data, offsets), at):
                    if keys[row] != last and rows:
                        yield solve(rows)
                        rows = []
                    last = keys[row]
                    rows.append((doc[row], second[row], own))
        if rows:
            yield solve(rows)

    return (cells.repartition(*order).sortWithinPartitions(*order).select(*order, "second", "doc", "text")
            .mapInArrow(run, "a long, b long"))


def links_apart(buckets: DataFrame, component: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links that the comparison with each bucket's smallest member has left out.

    Buckets with the same smallest member form one group. A group needs a
    second look only if its other members are still in different components.
    """
    groups = (buckets.filter(F.col("doc") > F.col("head.doc")).select(F.col("head.doc").alias("hub"), "doc", "n")
              .distinct().join(component, F.col("doc") == F.col("node"), "left")
              .select("hub", "doc", "n", F.coalesce("component", "doc").alias("own")))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n") / BLOCK_SHINGLES))
    apart = (groups.groupBy("hub").agg(F.min("own").alias("low"), F.max("own").alias("high"), blocks.alias("blocks"))
             .filter(F.col("low") < F.col("high")).select("hub", "blocks"))
    placed = groups.join(apart, "hub").withColumn("block", F.pmod(F.xxhash64("doc"), "blocks"))
    cells = placed.select("hub", "doc", "block", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")).select(
        "hub", "doc", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).alias("second"))
    return links_between(cells.join(texts, "doc"), percent)


def link_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                    percent: int = 85) -> DataFrame:
    """Group documents whose word shingles are similar by at least ``percent``.

    Returns one row for each row of the input: id_column, n_shingles (size of
    the text's set of distinct five-word shingles, A-Z lower-cased),
    component_id (smallest id reachable over links, its own included) and
    kept (true for the document that gives the component its id).

    Ids are whole numbers. Texts with fewer than five words have one shingle.
    Null texts and texts without a word have none and are linked with
    nothing. Rows that repeat an id count as one document and get the same
    component. A row without an id is linked with nothing and kept.

    A pair right at the threshold is overlooked about three times in a million
    at most, and more often only where ``percent`` is below 5.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text).alias("text"))
    sketches = settled(sketch(documents, percent))
    # No table of keys or first links is longer than all texts' bands together.
    most = banding(percent)[0] * sketches.count()
    marks = ["mark1", "mark2", "n_shingles"]
    filled = sketches.filter((F.col("n_shingles") > 0) & F.col("doc").isNotNull())
    equal = filled.groupBy(*marks).agg(F.min("doc").alias("first"))
    copies = settled(filled.select("doc", *marks).join(equal, marks).select("doc", "first").distinct(), most)
    single = settled(filled.join(equal.select(F.col("first").alias("doc")), "doc", "left_semi")
                     .select("doc", F.col("n_shingles").alias("n"), "registers", "bands"), most)

    # Buckets with several members, each member beside the bucket's smallest.
    keyed = single.select("doc", "n", F.explode("bands").alias("key"))
    heads = (keyed.groupBy("key").agg(F.min(F.struct("doc", "n")).alias("head"), F.max("doc").alias("last"))
             .filter(F.col("last") > F.col("head.doc")).select("key", "head"))
    buckets = settled(keyed.join(heads, "key"), most)
    similar_size = lambda x, y: 100 * F.least(x, y) >= percent * F.greatest(x, y)

    first = (buckets.filter(F.col("doc") > F.col("head.doc"))
             .filter(similar_size(F.col("n"), F.col("head.n")))
             .select(F.col("head.doc").alias("a"), F.col("doc").alias("b"),
                     F.least("n", "head.n").alias("n")).distinct())
    # Only texts that share a bucket are read again, and they are fetched once.
    texts = settled(documents.join(buckets.select("doc").distinct(), "doc", "left_semi"))
    links = settled(confirmed(settled(plausible(first, single, percent / 100), most), texts, percent), most)
    component = connected_components(links)

    more = settled(links_apart(buckets, component, texts, percent), most)
    # The components found so far stand for their links, which leaves little to join up.
    found = component.select(F.col("node").alias("a"), F.col("component").alias("b"))
    component = connected_components(found.unionByName(more))

    named = (copies.join(component, F.col("first") == F.col("node"), "left")
             .select("doc", F.coalesce("component", "first").alias("component_id")))
    return (sketches.select("doc", "n_shingles").join(named, "doc", "left")
            .select(F.col("doc").alias(id_column), "n_shingles",
                    F.coalesce("component_id", "doc").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return link_duplicates(read(spark, folder, "documents"))

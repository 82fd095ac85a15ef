"""Remove passages that occur more than once, in one document or in several.

Every byte that lies in a repeated string of 400 bytes goes. Sorting all
suffixes of a corpus would move each byte hundreds of times, so only chosen
suffixes are sorted: in every 400-byte window the position with the smallest
hash of its next 64 bytes is an anchor. Equal windows choose the same anchor,
so a window is repeated exactly if its anchor is one of several with equal
text on both sides.

Anchors whose 64 bytes occur once are dropped. The others are brought together
with their surroundings, and the suffixes that start at them, as well as the
texts before them read backwards, are put in order by deep-shallow sorting.
Neighbours in the two orders show how far each match reaches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.shared import read, settled, ship_package
from patronage.llm.shingles import mixed, powers, text_groups
from patronage.llm.suffix_order import common_prefix, deep_shallow_order

PASSAGE = 400
GRAM = 64
#: Anchors sorted at once by a task. A group of equal 64 bytes with more members
#: is not gathered; its windows are counted one by one instead.
AT_ONCE = 50_000
#: Texts whose surroundings or remains are built before they are passed on.
TEXTS_AT_ONCE = 500

_BYTES = np.random.default_rng(400).integers(1, 1 << 63, 256, dtype=np.uint64)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, which bounds what a task holds."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from every position."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[:-1], out=sums[1:])
    n = len(data) - length + 1
    return mixed((sums[length:] - sums[:n]) * down[:n])


def window_anchors(data: np.ndarray, offsets: np.ndarray, passage: int = PASSAGE,
                   gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows inside a text, the anchor of each, and the hash of every gram."""
    if len(data) < passage:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = string_hashes(data, gram)
    width, n = passage - gram + 1, len(data) - passage + 1
    # Hash above, position below: equal hashes go to the leftmost position.
    room = np.uint64(max(1, len(data)).bit_length())
    keys = ((hashes >> room) << room) | np.arange(len(hashes), dtype=np.uint64)
    filled = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    filled[:len(keys)] = keys
    blocks = filled.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
    anchors = (smallest & ((np.uint64(1) << room) - np.uint64(1))).astype(np.int64)
    lengths = np.diff(offsets)
    ends = np.repeat(offsets[1:], lengths)[:n]
    starts = np.flatnonzero(np.arange(n) + passage <= ends)
    return starts, anchors[starts], hashes


def find_anchors(texts: DataFrame) -> DataFrame:
    """doc, at (byte position) and gram (hash of the bytes there) of every anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in text_groups(batch.column(1)):
                _, anchors, hashes = window_anchors(data, offsets)
                anchors = anchors[np.r_[True, anchors[1:] != anchors[:-1]]] if len(anchors) else anchors
                row = np.searchsorted(offsets, anchors, "right") - 1
                yield pa.record_batch({
                    "doc": ids.take(pa.array(first + row)),
                    "at": pa.array((anchors - offsets[row]).astype(np.int32)),
                    "gram": pa.array(hashes[anchors].view(np.int64))})

    return texts.mapInArrow(run, "doc long, at int, gram long")


def surroundings(texts: DataFrame) -> DataFrame:
    """The text around each anchor of ``texts`` (doc, text, anchors): before it, backwards, and from it on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            doc, at, gram, left, right = [], [], [], [], []
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py()
                for anchor in batch.column("anchors")[row].as_py():
                    place = anchor["at"]
                    doc.append(batch.column("doc")[row].as_py())
                    at.append(place)
                    gram.append(anchor["gram"])
                    left.append(text[max(0, place - PASSAGE + GRAM):place][::-1])
                    right.append(text[place:place + PASSAGE])
            yield pa.record_batch({
                "doc": pa.array(doc, pa.int64()), "at": pa.array(at, pa.int32()),
                "gram": pa.array(gram, pa.int64()), "left": pa.array(left, pa.binary()),
                "right": pa.array(right, pa.binary())})

    return texts.select("doc", F.col("text").cast("binary").alias("text"), "anchors").mapInArrow(
        run, "doc long, at int, gram long, left binary, right binary")


def _reach(order: np.ndarray, prefixes: np.ndarray, other: list[bytes], most_other: np.ndarray,
           needed: int) -> np.ndarray:
    """The farthest match of each string to its own side among partners that match far enough in all.

    Walks outward in the sorted order, where the common prefix can only
    shrink, until a partner qualifies or none can any more.
    """
    n = len(order)
    best = np.zeros(n, np.int64)
    for step in (-1, 1):
        active = np.arange(n)
        shared = np.full(n, 1 << 30)
        distance = 0
        while len(active):
            distance += 1
            partner = active + step * distance
            inside = (partner >= 0) & (partner < n)
            active, partner, shared = active[inside], partner[inside], shared[inside]
            # The prefix stored at a place is the one with the place before it.
            shared = np.minimum(shared, prefixes[partner + 1 if step < 0 else partner])
            possible = (shared >= 0) & (shared + most_other[order[active]] >= needed) & (
                shared > best[order[active]])
            active, partner, shared = active[possible], partner[possible], shared[possible]
            match = np.array([common_prefix(other[a], other[b]) for a, b in zip(
                order[active].tolist(), order[partner].tolist(), strict=True)], np.int64)
            found = match + shared >= needed
            best[order[active[found]]] = shared[found]
            active, shared = active[~found], shared[~found]
    return best


def match_reach(groups: np.ndarray, left: list[bytes], right: list[bytes],
                passage: int = PASSAGE) -> tuple[np.ndarray, np.ndarray]:
    """Bytes before and from each anchor that lie in repeated passages around it."""
    def longest(order: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        most = np.zeros(len(order), np.int64)
        most[order] = np.maximum(prefixes, np.r_[prefixes[1:], -1])
        return np.maximum(most, 0)

    by_right, by_left = deep_shallow_order(groups, right), deep_shallow_order(groups, left)
    most_right, most_left = longest(*by_right), longest(*by_left)
    return (_reach(*by_left, right, most_right, passage), _reach(*by_right, left, most_left, passage))


def matches(around: DataFrame) -> DataFrame:
    """doc, first and last (exclusive) byte of the repeated passages around each anchor."""
    def solve(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        before, after = match_reach(table["gram"].to_numpy(), table["left"].to_pylist(),
                                    table["right"].to_pylist())
        at, found = table["at"].to_numpy(), np.flatnonzero(after)
        return pa.record_batch({"doc": table["doc"].combine_chunks().take(pa.array(found)),
                                "first": pa.array((at - before)[found].astype(np.int32)),
                                "last": pa.array((at + after)[found].astype(np.int32))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(x.num_rows for x in held) < AT_ONCE:
                continue
            # The last group may go on in the next batch.
            grams = batch.column("gram").to_numpy()
            others = np.flatnonzero(grams != grams[-1])
            if len(others):
                cut = int(others[-1]) + 1
                yield solve([*held[:-1], batch.slice(0, cut)])
                held = [batch.slice(cut)]
        if held:
            yield solve(held)

    return (around.repartition("gram").sortWithinPartitions("gram")
            .mapInArrow(run, "doc long, first int, last int"))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """The same for anchors of very large groups: every window around them is counted by its hash.

    Counting needs no group in one place, however often a passage occurs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_groups(batch.column("text")):
                starts, anchors, grams = window_anchors(data, offsets)
                wanted = [offsets[i] + x["at"] for i in range(len(offsets) - 1)
                          for x in batch.column("anchors")[first + i].as_py()]
                chosen = np.isin(anchors, wanted)
                starts, anchors = starts[chosen], anchors[chosen]
                row = np.searchsorted(offsets, starts, "right") - 1
                windows = string_hashes(data, PASSAGE)[starts] if len(starts) else grams[:0]
                yield pa.record_batch({
                    "doc": batch.column("doc").take(pa.array(first + row)),
                    "first": pa.array((starts - offsets[row]).astype(np.int32)),
                    "gram": pa.array(grams[anchors].view(np.int64)),
                    "window": pa.array(windows.view(np.int64))})

    windows = settled(texts.select("doc", "text", "anchors").mapInArrow(
        run, "doc long, first int, gram long, window long"))
    often = windows.groupBy("gram", "window").count().filter(F.col("count") > 1).drop("count")
    return windows.join(often, ["gram", "window"]).select(
        "doc", "first", (F.col("first") + PASSAGE).alias("last"))


def cut_out(texts: DataFrame) -> DataFrame:
    """Delete the spans of each row (text, spans) and add kept, n_bytes, n_removed and n_spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, sizes, removed, merged = [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data, joined = text.as_py() or b"", []
                for span in sorted((x["first"], x["last"]) for x in spans.as_py() or []):
                    if joined and span[0] <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], span[1])
                    else:
                        joined.append(list(span))
                edges = [0, *(x for span in joined for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                merged.append([{"first": a, "last": b} for a, b in joined])
            yield pa.record_batch({
                "id": batch.column("id"), "kept": pa.array(kept, pa.binary()),
                "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "spans": pa.array(merged, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))})

    return texts.mapInArrow(run, "id long, kept binary, n_bytes long, n_removed long, "
                                 "spans array<struct<first: int, last: int>>")


def remove_repeated_passages(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                             at_once: int = AT_ONCE) -> DataFrame:
    """Delete every byte that lies in a 400-byte string which starts anywhere else as well.

    Strings never cross texts and are judged on the input, so all copies of a
    passage go. Returns one row for each input row: id_column (a whole
    number), kept (the remaining bytes, which may split a character),
    n_bytes, n_removed and spans (the deleted runs, end exclusive). Null
    texts count as empty. Rows repeated in full are copies of each other. A
    missing or repeated id does no harm.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"),
                            F.xxhash64(id_column, text).alias("doc"))
    # Equal texts are searched once; if long enough, they repeat each other whole.
    marks = rows.select("doc", F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), "text").alias("y"),
                        F.octet_length("text").alias("size")).filter(F.col("size") >= PASSAGE)
    equal = marks.groupBy("x", "y", "size").agg(F.min("doc").alias("first"), F.count("*").alias("n"))
    whole = (marks.join(equal.filter(F.col("n") > 1), ["x", "y", "size"]).select(
        "doc", F.lit(0).alias("first"), F.col("size").alias("last")).distinct())

    anchors = settled(find_anchors(rows.select("doc", "text")).join(
        equal.select(F.col("first").alias("doc")), "doc", "left_semi"))
    often = anchors.groupBy("gram").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    by_text = anchors.join(often, "gram").groupBy("doc").agg(
        F.collect_list(F.struct("at", "gram", "n")).alias("anchors"))
    texts = rows.select("doc", "text").join(by_text, "doc")
    some = lambda test: texts.withColumn("anchors", F.filter("anchors", test)).filter(F.size("anchors") > 0)
    found = matches(surroundings(some(lambda x: x["n"] <= at_once)))
    if not often.filter(F.col("n") > at_once).isEmpty():
        found = found.unionByName(repeated_windows(some(lambda x: x["n"] > at_once)))
    spans = found.unionByName(whole).groupBy("doc").agg(
        F.collect_set(F.struct("first", "last")).alias("spans"))
    return cut_out(rows.join(spans, "doc", "left").select(
        "id", F.col("text").cast("binary").alias("text"), "spans")).withColumnRenamed("id", id_column)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages: sizes, a digest and the text.

    Where a passage ends inside a character, its remaining bytes show as U+FFFD in the text.
    """
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))

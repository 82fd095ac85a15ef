"""Cheapest repair of damaged conversations.

A sound conversation is empty, or has an optional system turn followed by
user and assistant turns in alternation. Each turn may be kept, given another
role or deleted, and empty turns may be inserted. The edits are a path through
a small graph: its nodes are the places between turns, each with what the
conversation so far may go on with.

A path's weight is a single whole number. Its high digits are the cost. Its
low digits hold one letter for each edit, in order and filled up with zeros,
so among paths of equal cost the smaller number is the path whose letters
sort first. The smallest number therefore settles cost and ties at once.

Long conversations are cut into parts. Each part is solved on its own for
every way of entering and leaving it, and the parts are joined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.shared import settled, ship_package

#: What may come before the next turn: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn leads, by its role's initial. A sound conversation ends at START or ASSISTANT.
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Edits by letter: place in the alphabet, which settles ties, and cost.
EDITS = {"D": (1, 3), "I": (2, 2), "K": (3, 0), "R": (4, 2)}
LETTERS = {place: letter for letter, (place, _) in EDITS.items()}
TRUNCATED_COST = 1
BITS = 3
#: Turns of one conversation that are solved together.
PART = 1 << 11
NEVER = None

Weights = list[int | None]


class Paths:
    """Weights of paths of at most ``width`` edits, as whole numbers."""

    def __init__(self, width: int) -> None:
        self.bits = BITS * width
        self.mask = (1 << self.bits) - 1

    def before(self, edit: str, weight: int | None, extra: int = 0) -> int | None:
        """The weight of a path with one more edit in front."""
        if weight is NEVER:
            return NEVER
        place, cost = EDITS[edit]
        return (((weight >> self.bits) + cost + extra) << self.bits
                | place << (self.bits - BITS) | (weight & self.mask) >> BITS)

    def read(self, weight: int) -> tuple[int, str]:
        """Cost and letters of a path."""
        letters = weight & self.mask
        places = ((letters >> at) & 7 for at in range(self.bits - BITS, -1, -BITS))
        return weight >> self.bits, "".join(LETTERS[p] for p in places if p)


def least(weights: Iterable[int | None]) -> int | None:
    return min((w for w in weights if w is not NEVER), default=NEVER)


def with_insertions(paths: Paths, weights: Weights) -> Weights:
    """The best weights if turns may be inserted first. More than three in a row never help."""
    for _ in range(3):
        weights = [least([weights[state], *(paths.before("I", weights[NEXT[role][state]])
                                            for role in "ua" if state in NEXT[role])]) for state in range(4)]
    return weights


def solve_part(turns: list[tuple[str, str]]) -> list[tuple[int, int, int, str]]:
    """Cheapest edits of some consecutive turns, as (state before, state after, cost, letters).

    Each turn is its role's initial and its fault: "" for none, "t" for a
    truncated text and "d" for a turn that must go.
    """
    paths, found = Paths(4 * len(turns) + 4), []
    for after in range(4):
        weights: Weights = [0 if state == after else NEVER for state in range(4)]
        for initial, fault in reversed(turns):
            extra = TRUNCATED_COST if fault == "t" else 0
            options = []
            for state in range(4):
                choices = [paths.before("D", weights[state])]
                if fault != "d":
                    if state in NEXT.get(initial, {}):
                        choices.append(paths.before("K", weights[NEXT[initial][state]], extra))
                    choices += [paths.before("R", weights[NEXT[role][state]], extra)
                                for role in "ua" if state in NEXT[role]]
                options.append(least(choices))
            weights = with_insertions(paths, options)
        found += [(state, after, *paths.read(weight)) for state, weight in enumerate(weights) if weight is not NEVER]
    return found


def join_parts(parts: list[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation, given as its parts in order."""
    paths = Paths(4)
    ends = with_insertions(paths, [0 if state in (START, ASSISTANT) else NEVER for state in range(4)])
    best = {state: paths.read(weight) for state, weight in enumerate(ends) if weight is not NEVER}
    for part in reversed(parts):
        joined: dict[int, tuple[int, str]] = {}
        for state, after, cost, letters in part:
            if after in best:
                whole = (cost + best[after][0], letters + best[after][1])
                joined[state] = min(joined.get(state, whole), whole)
        best = joined
    return best[START]


def grouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Rows of sorted batches, by the values of their first ``size`` columns."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return groupby(rows, itemgetter(*range(size)) if size > 1 else lambda row: row[0])


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


EDGES = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()),
                            ("letters", pa.string())]))


def part_paths(turns: DataFrame) -> DataFrame:
    """conv, part and the cheapest edits of each part, with its first and last initial."""
    schema = pa.schema([("conv", pa.int64()), ("part", pa.int64()), ("edges", EDGES), ("illegal", pa.int64()),
                        ("first", pa.string()), ("last", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved() -> Iterator[tuple]:
            for (conv, part), rows in grouped(batches, 2):
                turns = [(initial, fault) for _, _, _, initial, fault in rows]
                initials = [initial for initial, _ in turns]
                yield (conv, part, [dict(zip(("before", "after", "cost", "letters"), edge, strict=True))
                                    for edge in solve_part(turns)],
                       sum(not follows(*pair) for pair in zip(initials, initials[1:])), initials[0], initials[-1])
        yield from in_batches(solved(), schema)

    return (turns.select("conv", "part", "at", "initial", "fault").repartition("conv", "part")
            .sortWithinPartitions("conv", "part", "at")
            .mapInArrow(run, "conv long, part long, edges array<struct<before: int, after: int, cost: long, "
                             "letters: string>>, illegal long, first string, last string"))


def follows(initial: str, other: str) -> bool:
    """Whether turns with these initials may stand side by side."""
    return initial + other in ("su", "ua", "au")


def whole_paths(parts: DataFrame) -> DataFrame:
    """conv, illegal, cost and audit of each conversation."""
    schema = pa.schema([("conv", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined() -> Iterator[tuple]:
            for conv, rows in grouped(batches, 1):
                rows = list(rows)
                cost, audit = join_parts([[tuple(edge.values()) for edge in row[2]] for row in rows])
                yield (conv, sum(row[3] for row in rows)
                       + sum(not follows(x[5], y[4]) for x, y in zip(rows, rows[1:])), cost, audit)
        yield from in_batches(joined(), schema)

    return (parts.repartition("conv").sortWithinPartitions("conv", "part")
            .mapInArrow(run, "conv long, illegal long, cost long, audit string"))


def repaired_turns(rows: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn after the edits that ``audit`` names."""
    last = ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "user" else "user"
        last = {"u": "user"}.get(role[:1], role)
        yield role, text


def digests(turns: DataFrame, order: list) -> DataFrame:
    """conv and the digest of its repaired text, from turns that carry the audit in their first row.

    Texts pass one by one, so a conversation of any length needs little memory.
    """
    schema = pa.schema([("conv", pa.int64()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashed() -> Iterator[tuple]:
            for conv, rows in grouped(batches, 1):
                _, audit, _, _ = next(rows)
                digest = hashlib.sha256()
                for at, (role, text) in enumerate(repaired_turns(((r[2], r[3]) for r in rows), audit)):
                    digest.update(f"{chr(10) if at else ''}{role}:{text}".encode())
                yield conv, digest.hexdigest()
        yield from in_batches(hashed(), schema)

    return (turns.repartition("conv").sortWithinPartitions("conv", F.desc_nulls_last("audit"), *order)
            .select("conv", "audit", "role", "text").mapInArrow(run, "conv long, repaired_sha256 string"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find each conversation's faults and its cheapest repair.

    ``turns`` holds conv_id, turn, role and text. Turns come in the order of
    ``turn``, nulls first; turns that share a number come by role, then by a
    digest of the text. Null roles and texts count as empty.

    A turn's fault is the first that holds: blank (no word), duplicate (role
    and text seen earlier) or truncated (the last visible character is none
    of ``.!?``). Blank turns and duplicates must be deleted (3 each); a new
    role costs 2, an inserted empty turn 2, and a truncated turn that stays 1.

    Returns one row for each conv_id: gaps (numbers missing between the
    smallest and the largest), blank, duplicate, truncated, illegal
    (neighbours whose roles may not follow each other), cost, audit (the
    edits' initials: Keep, Rerole, Delete, Insert) and repaired_sha256 (of
    the repaired ``role:text`` lines). Rows without a conv_id form a
    conversation of their own. Other columns are ignored. An empty table
    gives an empty result.
    """
    ship_package(turns.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv"), F.col("turn").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                        F.unhex(F.sha2(text.cast("binary"), 256)).alias("mark"))
    order = [F.asc_nulls_first("turn"), "role", "mark"]
    # Without their texts, the turns are numbered in order; a long conversation spreads over many tasks.
    visible = r"[^\x20\x09-\x0D]"
    numbered = settled(rows.select(
        "conv", "turn", "role", "mark", (~F.col("text").rlike(visible)).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("open"))
        .repartitionByRange("conv", *order).sortWithinPartitions("conv", *order)
        .withColumn("at", F.monotonically_increasing_id()))
    first = numbered.groupBy("conv", "role", "mark").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    judged = numbered.join(first, "at", "left").select(
        "conv", "turn", "at", F.floor(F.col("at") / PART).alias("part"), F.substring("role", 1, 1).alias("initial"),
        F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("open"), "truncated")
        .alias("kind"))
    judged = settled(judged.withColumn("fault", F.when(F.col("kind") == "truncated", "t").when(
        F.col("kind").isNotNull(), "d").otherwise("")))

    spread = judged.filter(F.col("turn").isNotNull()).groupBy("conv", "turn").agg(F.lit(1).alias("one"))
    gaps = spread.groupBy("conv").agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    counts = judged.groupBy("conv").agg(*[F.count_if(F.coalesce(F.col("kind") == kind, F.lit(False))).alias(kind)
                                          for kind in ("blank", "duplicate", "truncated")])
    paths = settled(whole_paths(part_paths(judged)))
    none = F.lit(None)
    texts = rows.select("conv", none.cast("string").alias("audit"), "turn", "role", "mark", "text").unionByName(
        paths.select("conv", "audit", none.cast("long").alias("turn"), none.cast("string").alias("role"),
                     none.cast("binary").alias("mark"), none.cast("string").alias("text")))
    same = lambda name, other: F.col(f"c.{name}").eqNullSafe(F.col(f"{other}.{name}"))
    return (counts.alias("c").join(gaps.alias("g"), same("conv", "g"), "left")
            .join(paths.alias("p"), same("conv", "p")).join(digests(texts, order).alias("d"), same("conv", "d"))
            .select(F.col("c.conv").alias("conv_id"), F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank",
                    "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))

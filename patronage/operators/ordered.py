"""Order statistics computed without funnelling a column through one task.

Spark's exact ``percentile`` merges every distinct value in a single task,
and an unpartitioned window sorts a whole column in one task. The helpers
here keep the heavy work distributed:

* :func:`exact_quantiles` -- linearly interpolated quantiles (the NumPy /
  ``quantile_cont`` definition) in three scans. A bounded
  ``percentile_approx`` sketch brackets every wanted rank in a narrow value
  window, and a second sketch of the values inside narrows it again. An exact
  count of the values below each window and a ranking of the few values left
  in it then give the exact order statistics. Ties are collapsed before
  ranking, so a value held by a third of all rows is one row.
* :func:`approx_quantiles` -- the sketch alone, for very large inputs where
  a bounded rank error is acceptable.
* :func:`prefix_sums` -- running sums in a global order: range partitioning
  on the full order key (which splits even a hot value when a tie-breaking
  key is part of the order), per-partition totals, and a broadcast table of
  partition offsets whose size is the partition count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
DEFAULT_MARGIN = 1e-3
#: Cells into which the second sketch cuts a window, and its accuracy.
CELLS, CELL_ACCURACY = 1000, 4000
#: Windows with at most this many rows are ranked as they are.
RANKED_AT_ONCE = 100_000
#: Per-group tables up to this many rows are sent to every task.
SENT_TO_ALL = 10_000


def _rational(p: float) -> tuple[int, int]:
    f = Fraction(p).limit_denominator(1_000_000)
    return f.numerator, f.denominator


def _attach(df: DataFrame, small: DataFrame, keys: list[str], few: bool = True) -> DataFrame:
    """Join a per-group table, sent to every task if there are ``few`` groups.

    Without groups, its one row is attached as a scalar subquery (a keyless
    join would plan a nested-loop join).
    """
    if keys:
        return df.join(F.broadcast(small) if few else small, keys)
    packed = small.select(F.struct(*small.columns).alias("_s")).scalar()
    return df.withColumn("_s", packed).select(*df.columns, *[f"_s.{c}" for c in small.columns])


def exact_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float],
                    by: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY,
                    margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group.

    The q-quantile of n ascending values x_0..x_{n-1} is
    ``x_i + f (x_{i+1} - x_i)`` with ``i + f = q (n - 1)``; the position is
    computed with exact rational arithmetic. Null and NaN values are
    ignored. Returns one row per non-empty group with the ``by`` columns,
    ``n`` and ``quantiles`` (an array aligned with ``probs``).

    Work: one sketch aggregate, for very large groups one more inside the
    windows it gives, and one aggregate that counts and ranks. Per quantile, that ranking holds
    at most RANKED_AT_ONCE rows or about ``6 * margin * n / CELLS`` of them,
    whichever is more: six million of 10^12 rows, collapsed to distinct values.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    if any(p < 0 or p > 1 for p in probs):
        raise ValueError("probabilities must lie in [0, 1]")
    if margin <= 1.0 / accuracy:
        raise ValueError("margin must exceed the sketch error 1/accuracy")
    v = F.col(value) if isinstance(value, str) else value
    base = df.select(*by, v.cast("double").alias("_v"))
    base = base.where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    keys = by

    inner = [(j, p) for j, p in enumerate(probs) if 0.0 < p < 1.0]
    sketch_ps: list[float] = []
    for _, p in inner:
        sketch_ps += [max(p - margin, 0.0), min(p + margin, 1.0)]
    aggs = [F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max")]
    if inner:
        aggs.append(F.percentile_approx("_v", sketch_ps, accuracy).alias("_sketch"))
    stats = base.groupBy(*keys).agg(*aggs)

    if inner:
        # One row per group, used four times below: compute the sketch once.
        stats = materialize(stats)
        groups, largest = stats.agg(F.count(F.lit(1)), F.max("_n")).first()
        few = groups <= SENT_TO_ALL
        small = math.ceil(4.0 / (margin - 1.0 / accuracy))
        bounds = []
        for idx, (j, _) in enumerate(inner):
            full = F.col("_n") < small
            bounds.append(F.when(full, F.col("_min")).otherwise(F.col("_sketch")[2 * idx]).alias(f"_lo{j}"))
            bounds.append(F.when(full, F.col("_max")).otherwise(F.col("_sketch")[2 * idx + 1]).alias(f"_hi{j}"))
        windows = stats.select(*keys, "_n", *bounds)
        # A window holds about twice the margin; only larger ones are worth another scan.
        if 3 * margin * (largest or 0) > RANKED_AT_ONCE:
            windows = narrowed(base, windows, keys, inner, few)
        picked = _pick_ranks(base, windows, keys, inner, few)
        stats = stats.join(picked, keys, "left") if keys else _attach(stats, picked, keys)

    items = []
    for j, p in enumerate(probs):
        if p == 0.0:
            items.append(F.col("_min"))
        elif p == 1.0:
            items.append(F.col("_max"))
        else:
            items.append(F.col(f"_q{j}"))
    return stats.select(*keys, F.col("_n").alias("n"), F.array(*items).alias("quantiles"))


def _position(p: float) -> tuple[str, str, int]:
    """SQL for the whole part and the remainder of p (n - 1), and the divisor, in exact integers."""
    num, den = _rational(p)
    return f"((_n - 1) * {num}L) div {den}L", f"((_n - 1) * {num}L) % {den}L", den


def narrowed(base: DataFrame, windows: DataFrame, keys: list[str], inner: list[tuple[int, float]],
             few: bool = True) -> DataFrame:
    """``windows`` cut down to a few cells around each wanted rank.

    ``base`` holds the values ``_v``; ``windows`` one row per group with
    ``_n`` and, per quantile j, the bounds ``_lo{j}`` and ``_hi{j}``.
    """
    grid = [i / CELLS for i in range(CELLS + 1)]
    aggs = []
    for j, _ in inner:
        inside = F.col("_v").between(F.col(f"_lo{j}"), F.col(f"_hi{j}"))
        aggs += [F.count_if(F.col("_v") < F.col(f"_lo{j}")).alias(f"_under{j}"),
                 F.count_if(inside).alias(f"_in{j}"),
                 F.percentile_approx(F.when(inside, F.col("_v")), grid, CELL_ACCURACY).alias(f"_grid{j}")]
    found = _attach(base, windows.drop("_n"), keys, few).groupBy(*keys).agg(*aggs)
    both = materialize(_attach(windows, found, keys, few))
    bounds = []
    for j, p in inner:
        cell = F.floor((F.expr(_position(p)[0]) - F.col(f"_under{j}")) * CELLS / F.col(f"_in{j}")).cast("int")
        # The sketch is off by a quarter of a cell, so the neighbouring cells hold the rank for certain.
        low = F.get(f"_grid{j}", F.greatest(cell - 1, F.lit(0)))
        high = F.get(f"_grid{j}", F.least(cell + 2, F.lit(CELLS)))
        as_is = F.col(f"_in{j}") <= RANKED_AT_ONCE
        bounds += [F.when(as_is, F.col(f"_lo{j}")).otherwise(low).alias(f"_lo{j}"),
                   F.when(as_is, F.col(f"_hi{j}")).otherwise(high).alias(f"_hi{j}")]
    return both.select(*keys, "_n", *bounds)


def _pick_ranks(base: DataFrame, windows: DataFrame, keys: list[str],
                inner: list[tuple[int, float]], few: bool) -> DataFrame:
    """Exact order statistics for each bracketed quantile.

    A rank outside its window is an error, never a wrong value.
    """
    # One pass counts what lies below each window and collapses the rows inside
    # any window to distinct values (map-side, so a value held by millions of
    # rows is one row). Rows outside all windows become one row without a value.
    inside = [F.col("_v").between(F.col(f"_lo{j}"), F.col(f"_hi{j}")) for j, _ in inner]
    in_any = inside[0]
    for cond in inside[1:]:
        in_any = in_any | cond
    distinct = (_attach(base, windows, keys, few).groupBy(*keys, F.when(in_any, F.col("_v")).alias("_v"))
                .agg(F.count(F.lit(1)).alias("_c"),
                     *[F.count_if(F.col("_v") < F.col(f"_lo{j}")).alias(f"_below{j}") for j, _ in inner]))
    below = distinct.groupBy(*keys).agg(*[F.sum(f"_below{j}").alias(f"_below{j}") for j, _ in inner])

    targets = []
    for j, p in inner:
        whole, rest, den = _position(p)
        # Position q (n - 1) = _k1 + _rem / _den.
        targets.append(F.struct(
            F.lit(j).alias("_k"), F.expr(whole).alias("_k1"), F.expr(rest).alias("_rem"),
            F.lit(den).cast("long").alias("_den"), F.col(f"_below{j}").alias("_below"),
        ))
    target_rows = (_attach(windows, below, keys, few)
                   .select(*keys, F.explode(F.array(*targets)).alias("_t"))
                   .select(*keys, "_t.*"))

    # Each distinct value is tagged with the windows it falls in.
    hit = F.array(*[F.when(cond, F.lit(j)) for cond, (j, _) in zip(inside, inner)])
    candidates = (_attach(distinct.where(F.col("_v").isNotNull()).select(*keys, "_v", "_c"), windows, keys, few)
                  .select(*keys, "_v", "_c", F.filter(hit, lambda x: x.isNotNull()).alias("_ks"))
                  .select(*keys, "_v", "_c", F.explode("_ks").alias("_k")))

    w = (Window.partitionBy(*keys, "_k").orderBy("_v")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (candidates.join(F.broadcast(target_rows) if few else target_rows, keys + ["_k"])
              .withColumn("_end", F.col("_below") + F.sum("_c").over(w)))
    start = F.col("_end") - F.col("_c")
    k2 = F.col("_k1") + F.when(F.col("_rem") > 0, 1).otherwise(0)

    def covers(pos: Column) -> Column:
        return (start <= pos) & (pos < F.col("_end"))

    outside = F.raise_error(F.lit("a quantile's rank lies outside its window")).cast("double")
    per_target = (ranked.groupBy(*keys, "_k", "_rem", "_den")
                  .agg(F.max(F.when(covers(F.col("_k1")), F.col("_v"))).alias("_x1"),
                       F.max(F.when(covers(k2), F.col("_v"))).alias("_x2"))
                  .withColumns({"_x1": F.coalesce("_x1", outside), "_x2": F.coalesce("_x2", outside)})
                  .select(*keys, "_k",
                          (F.col("_x1") + (F.col("_x2") - F.col("_x1"))
                           * (F.col("_rem").cast("double") / F.col("_den"))).alias("_q")))
    return per_target.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_k") == j, F.col("_q"))).alias(f"_q{j}") for j, _ in inner])


def approx_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float],
                     by: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quantiles from a bounded sketch: rank error at most n / ``accuracy``.

    The minimum and maximum are exact. Same output shape as
    :func:`exact_quantiles`.
    """
    by = list(by)
    v = F.col(value) if isinstance(value, str) else value
    base = df.select(*by, v.cast("double").alias("_v"))
    base = base.where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    inner = [p for p in probs if 0.0 < p < 1.0]
    aggs = [F.count(F.lit(1)).alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max")]
    if inner:
        aggs.append(F.percentile_approx("_v", inner, accuracy).alias("_sketch"))
    stats = base.groupBy(*by).agg(*aggs).where(F.col("n") > 0)
    items, idx = [], 0
    for p in probs:
        if p == 0.0:
            items.append(F.col("_min"))
        elif p == 1.0:
            items.append(F.col("_max"))
        else:
            items.append(F.col("_sketch")[idx].cast("double"))
            idx += 1
    return stats.select(*by, "n", F.array(*items).alias("quantiles"))


def prefix_sums(df: DataFrame, order: Sequence[str], sums: Sequence[str],
                by: Sequence[str] = (), num_partitions: int | None = None,
                checkpoint: bool = True) -> DataFrame:
    """Running (inclusive) sums of ``sums`` in ``order`` within each ``by`` group.

    Adds ``cum_<name>`` for every summed column. ``by`` must have few
    distinct values (features, sides): the offset table has one row per
    partition and group. Put a unique key last in ``order`` so that ties,
    however many, are spread over several range partitions.
    """
    by, order, sums = list(by), list(order), list(sums)
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keyed = (df.repartitionByRange(parts, *by, *order)
             .sortWithinPartitions(*by, *order)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_row", F.monotonically_increasing_id()))
    if checkpoint:
        # Fix partition ids and row numbers: a recomputation after a lost
        # executor must see exactly the same layout.
        keyed = materialize(keyed)
    totals = keyed.groupBy("_pid", *by).agg(*[F.sum(s).alias(f"_t_{s}") for s in sums])
    w_before = (Window.partitionBy(*by).orderBy("_pid")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_pid", *by, *[
        F.coalesce(F.sum(f"_t_{s}").over(w_before), F.lit(0)).alias(f"_o_{s}") for s in sums])
    w_local = (Window.partitionBy("_pid", *by).orderBy("_row")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = keyed.join(F.broadcast(offsets), ["_pid", *by])
    out = joined.select(*df.columns, *[
        (F.sum(s).over(w_local) + F.col(f"_o_{s}")).alias(f"cum_{s}") for s in sums])
    return out


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's reliable checkpoint folder and read it back.

    Used before multi-pass steps (quantile edges, then scoring) so the input
    is computed once, and so a lost executor recomputes from the checkpoint
    rather than from the raw tables.
    """
    # Persist first: a reliable checkpoint otherwise computes the plan twice
    # (once to count, once to write). The cache is dropped once written.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = cached.checkpoint(eager=True)
    cached.unpersist()
    return written

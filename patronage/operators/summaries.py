"""Daily quantile sketches that answer questions about any span of days.

A sketch keeps about a thousand values of a day however many there were, and
sketches of several days merge into one. Quantiles and shares over a span then
come from the stored sketches alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import psi_term
from patronage.operators.features import amount_of

#: Size of a sketch. Ranks over any span are off by about 0.3 % of its values.
SKETCH_SIZE = 1000
BUCKETS = 10


def order_amounts(purchases: DataFrame) -> DataFrame:
    """measure, day and value of every dated order with a readable amount."""
    return _dated(purchases, "amount", "order_date", amount_of(purchases, default=None).cast("double"))


def cart_values(cart_events: DataFrame) -> DataFrame:
    """measure, day and value of every dated cart event with a finite value."""
    return _dated(cart_events, "cart_value", "event_date", F.col("cart_value"))


def _dated(rows: DataFrame, measure: str, time: str, value: Column) -> DataFrame:
    found = rows.select(F.lit(measure).alias("measure"), F.to_date(time).alias("day"), value.alias("value"),
                        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
                        F.unix_micros("_metadata.file_modification_time").alias("changed"))
    return found.where(F.col("day").isNotNull() & (F.abs("value") < float("inf")))


def sketched(values: DataFrame, *by: str) -> DataFrame:
    """One sketch for each measure, day and further column."""
    return values.groupBy("measure", "day", *by).agg(
        F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"), F.count(F.lit(1)).alias("n"))


def merged(sketches: DataFrame, *by: str) -> DataFrame:
    return sketches.groupBy(*by).agg(F.kll_merge_agg_double("sketch").alias("sketch"), F.sum("n").alias("n"))


def span_drift(summaries: DataFrame, measure: str, baseline: Column, current: Column) -> DataFrame | None:
    """Shares of both spans in the baseline's ten quantile buckets, and their stability index.

    ``baseline`` and ``current`` are tests on ``day``. None if a span is
    empty. Only the nine edges pass through the driver.
    """
    own = summaries.where(F.col("measure") == measure)
    before, after = merged(own.where(baseline), "measure"), merged(own.where(current), "measure")
    ranks = F.array(*[F.lit(i / BUCKETS) for i in range(1, BUCKETS)])
    row = before.select(F.kll_sketch_get_quantile_double("sketch", ranks).alias("edges")).first()
    if row is None or after.isEmpty():
        return None
    edges = F.array(*[F.lit(float(e)) for e in row["edges"]])

    def shares(span: DataFrame, name: str) -> DataFrame:
        below = F.concat(F.array(F.lit(0.0)), F.kll_sketch_get_rank_double("sketch", edges), F.array(F.lit(1.0)))
        return span.select("measure", below.alias("_r")).select("measure", F.transform(
            F.sequence(F.lit(1), F.lit(BUCKETS)), lambda i: F.get("_r", i) - F.get("_r", i - 1)).alias(name))

    both = shares(before, "_b").join(shares(after, "_c"), "measure")
    psi = F.aggregate(F.zip_with("_b", "_c", lambda b, c: psi_term(b, c)), F.lit(0.0), lambda total, x: total + x)
    bucket = F.col("_at") + 1
    return both.select("*", psi.alias("psi"), F.posexplode("_b").alias("_at", "baseline_share")).select(
        "measure", bucket.cast("int").alias("bucket"), F.get(edges, F.col("_at")).alias("upper_edge"),
        "baseline_share", F.get("_c", F.col("_at")).alias("current_share"), "psi")

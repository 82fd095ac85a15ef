"""The feature store from stored figures that new purchases are merged into.

Two tables are kept. Totals hold one row per customer. Takings hold the amount
and number of rows per customer and order time, in time order, because the
label's cutoff is a quantile of all order times and moves with every batch:
it is found by counting ever shorter stretches of time, and only what was
taken after it is read for the label. The purchases themselves, with their
texts, are never read again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import MONEY, text_or
from patronage.operators.features import LABEL_QUANTILE, UNKNOWN, amount_of, complete_store, epoch

#: Microseconds of the stretches in which an order time is looked for: a day, a
#: minute, a hundredth of a second, and the time itself. None holds over 10,000
#: of the next, except that a history may have any number of days.
STRETCHES = (86_400_000_000, 60_000_000, 10_000, 1)


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Rows, first and last order, revenue, categories and channels per customer."""
    return (purchases.select(
        "customer_id", "order_date", amount_of(purchases).alias("amount"),
        text_or("category", UNKNOWN).alias("category"), text_or("channel", UNKNOWN).alias("channel"))
        .groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("rows"), F.min("order_date").alias("first"), F.max("order_date").alias("last"),
            F.sum("amount").cast(MONEY).alias("revenue"),
            F.collect_set("category").alias("categories"), F.collect_set("channel").alias("channels")))


def merge_totals(totals: DataFrame) -> DataFrame:
    union = lambda name: F.array_distinct(F.flatten(F.collect_set(name))).alias(name)
    return totals.groupBy("customer_id").agg(
        F.sum("rows").alias("rows"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("revenue").cast(MONEY).alias("revenue"), union("categories"), union("channels"))


def takings(purchases: DataFrame) -> DataFrame:
    """Amount and rows per customer and order time."""
    dated = purchases.where(F.col("order_date").isNotNull()).select(
        "customer_id", "order_date", amount_of(purchases).alias("amount"), F.lit(1).cast("long").alias("rows"))
    return merge_takings(dated)


def merge_takings(parts: DataFrame) -> DataFrame:
    """Takings of several batches together, in time order so that a span of time is read alone."""
    return (parts.groupBy("customer_id", "order_date")
            .agg(F.sum("amount").cast(MONEY).alias("amount"), F.sum("rows").alias("rows"))
            .repartitionByRange("order_date").sortWithinPartitions("order_date"))


def _time(micros: int):
    return F.timestamp_add("MICROSECOND", F.lit(micros), epoch())


def _order_time(taken: DataFrame, rank: int) -> int:
    """Order time, in microseconds since 1970, of the row with this rank (from 0)."""
    start = None
    for width in STRETCHES:
        micros = F.timestamp_diff("MICROSECOND", epoch(), F.col("order_date"))
        counts = (taken.groupBy(F.floor(micros / width).alias("at")).agg(F.sum("rows").alias("n"))
                  .orderBy("at").collect())
        for at, n in counts:
            if rank < n:
                break
            rank -= n
        start = at * width
        taken = taken.where((F.col("order_date") >= _time(start)) & (F.col("order_date") < _time(start + width)))
    return start


def stored_cutoff(taken: DataFrame, quantile: float = LABEL_QUANTILE) -> int | None:
    """The interpolated quantile of all order times, in microseconds since 1970."""
    rows = taken.agg(F.sum("rows")).first()[0]
    if not rows:
        return None
    place = quantile * (rows - 1)
    low = _order_time(taken, math.floor(place))
    high = _order_time(taken, math.ceil(place))
    return round(low + (place - math.floor(place)) * (high - low))


def store_from_totals(totals: DataFrame, taken: DataFrame, status: DataFrame | None,
                      quantile: float = LABEL_QUANTILE) -> DataFrame:
    """The feature store as a full build from all purchases would give it."""
    cutoff = stored_cutoff(taken, quantile)
    after = F.lit(False) if cutoff is None else F.col("order_date") > _time(cutoff)
    future = taken.where(after).groupBy("customer_id").agg(F.sum("amount").alias("future"))
    today = totals.agg(F.max("last").alias("d")).select(F.timestamp_add("DAY", F.lit(1), F.col("d"))).scalar()
    agg = totals.join(future, "customer_id", "left").select(
        "customer_id", F.col("rows").alias("_rows"), F.col("first").alias("_first"), F.col("last").alias("_last"),
        F.col("revenue").alias("_revenue"), today.alias("_today"), "future",
        F.size("categories").cast("long").alias("category_diversity"),
        F.size("channels").cast("long").alias("channel_diversity"))
    return complete_store(agg, F.coalesce(F.col("future").cast("double"), F.lit(0.0)), status)

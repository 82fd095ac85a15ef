"""Cleaning and per-customer features.

The feature store counts every purchase row (copies included): frequency is
the row count, monetary the revenue sum, tenure the whole days from first to
last order plus one. Everything per customer comes out of a single
``groupBy(customer_id)`` whose partial aggregation collapses a heavy
customer's rows on the map side before the shuffle. Global scalars (today,
the label cutoff) are uncorrelated scalar subqueries, computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions import (
    MONEY,
    day_diff,
    money_sum,
    number_or_zero,
    parse_amount,
    text_or,
)
from patronage.operators.ordered import exact_quantiles
from patronage.schemas import MODEL_FEATURES, STATUS_COLUMNS

UNKNOWN = "Unknown"
NO_PLAN = "None"
#: Defaults of the status columns for customers without a usable status.
STATUS_DEFAULTS = {"persona": UNKNOWN, "is_subscriber": 0, "subscription_plan": NO_PLAN,
                   "is_churned": 0}
#: Quantile of order times that separates features from the future-value label.
LABEL_QUANTILE = 0.70

def epoch() -> Column:
    """1970-01-01 as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def amount_of(df: DataFrame, default: float | None = 0.0) -> Column:
    """The ``amount`` column as a money decimal, whatever its stored type."""
    return parse_amount("amount", default, df.schema["amount"].dataType)


def clean_purchases(raw: DataFrame) -> DataFrame:
    """One cleaned row per raw row; nothing is dropped or de-duplicated.

    amount becomes a double (non-numbers and null are 0, refunds stay
    negative); null category and channel become ``Unknown``; all other
    columns are copied.
    """
    return raw.select(
        "customer_id", "order_id", "order_date",
        amount_of(raw).cast("double").alias("amount"),
        text_or("category", UNKNOWN).alias("category"),
        text_or("channel", UNKNOWN).alias("channel"),
        "is_repeat", "persona", "is_subscriber", "subscription_plan", "is_churned",
    )


def _micros(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", epoch(), c)


def label_cutoff(purchases: DataFrame, quantile: float = LABEL_QUANTILE) -> DataFrame:
    """One row, ``cutoff``: the interpolated quantile of all non-null order times."""
    q = exact_quantiles(purchases, _micros("order_date"), [quantile])
    micros = F.round(F.col("quantiles")[0]).cast("long")
    return q.select(F.timestamp_add("MICROSECOND", micros, epoch()).alias("cutoff"))


def snapshot_date(purchases: DataFrame) -> Column:
    """Scalar subquery: the latest order time plus one day."""
    latest = purchases.agg(F.max("order_date").alias("d"))
    return latest.select(F.timestamp_add("DAY", F.lit(1), F.col("d"))).scalar()


def _customer_aggregate(purchases: DataFrame, today: Column | None,
                        cutoff: Column | None, point_in_time: bool = False) -> DataFrame:
    """All per-customer purchase features in one aggregate."""
    rows = purchases.select(
        "customer_id", "order_date",
        amount_of(purchases).alias("_amount"),
        text_or("category", UNKNOWN).alias("_category"),
        text_or("channel", UNKNOWN).alias("_channel"),
    )
    if cutoff is not None:
        rows = rows.withColumn("_cutoff", cutoff)
        rows = rows.withColumn("_future", F.col("order_date") > F.col("_cutoff"))
    if point_in_time:
        rows = rows.where(F.col("order_date").isNotNull() & ~F.col("_future"))
    if today is not None:
        rows = rows.withColumn("_today", today)

    aggs = [
        F.count(F.lit(1)).alias("_rows"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.sum("_amount").alias("_revenue"),
        F.size(F.collect_set("_category")).cast("long").alias("category_diversity"),
        F.size(F.collect_set("_channel")).cast("long").alias("channel_diversity"),
    ]
    if today is not None:
        aggs.append(F.first("_today").alias("_today"))
    if cutoff is not None and not point_in_time:
        aggs.append(F.sum(F.when(F.col("_future"), F.col("_amount"))
                          .otherwise(F.lit(0).cast(MONEY))).alias("_future_rev"))
    return rows.groupBy("customer_id").agg(*aggs)


def _feature_columns(agg: DataFrame, has_today: bool) -> list[Column]:
    revenue = F.coalesce(F.col("_revenue"), F.lit(0).cast(MONEY)).cast("double")
    cols = [F.col("customer_id")]
    if has_today:
        cols.append(F.coalesce(day_diff("_last", "_today"), F.lit(0)).cast("double").alias("recency"))
    cols += [
        F.col("_rows").cast("double").alias("frequency"),
        revenue.alias("monetary"),
        F.coalesce(day_diff("_first", "_last") + 1, F.lit(0)).cast("long").alias("tenure"),
        revenue.alias("total_revenue"),
    ]
    return cols


def purchase_features(purchases: DataFrame) -> DataFrame:
    """recency, frequency, monetary, tenure and total_revenue per customer."""
    agg = _customer_aggregate(purchases, snapshot_date(purchases), None)
    return agg.select(*_feature_columns(agg, True))


def diversity_features(purchases: DataFrame) -> DataFrame:
    """Distinct categories and channels (null as ``Unknown``) and the cross-sell rate."""
    agg = _customer_aggregate(purchases, None, None)
    return agg.select(
        "customer_id", "category_diversity", "channel_diversity",
        (F.col("category_diversity") / F.col("_rows")).alias("cross_sell_rate"))


def cart_conversion(purchases: DataFrame, cart_events: DataFrame | None) -> DataFrame:
    """Per buyer: mean of non-null ``converted`` over their cart events, else 0."""
    buyers = purchases.select("customer_id").distinct()
    if cart_events is None:
        return buyers.select("customer_id", F.lit(0.0).alias("cart_conversion_rate"))
    rates = (cart_events.where(F.col("converted").isNotNull())
             .groupBy("customer_id")
             .agg(F.avg(F.col("converted").cast("double")).alias("_rate")))
    return buyers.join(rates, "customer_id", "left").select(
        "customer_id", F.coalesce("_rate", F.lit(0.0)).alias("cart_conversion_rate"))


def normalize_status(status: DataFrame | None) -> DataFrame | None:
    """One row per customer of the status export, with defaults for nulls.

    A customer's repeated rows are identical copies, so any one of them
    stands for the customer. Absent columns are added with their default.
    """
    if status is None:
        return None
    cols = [F.col("customer_id")]
    for name, default in STATUS_DEFAULTS.items():
        typ = T.StringType() if isinstance(default, str) else T.IntegerType()
        src = F.col(name).cast(typ) if name in status.columns else F.lit(None).cast(typ)
        cols.append(F.coalesce(src, F.lit(default).cast(typ)).alias(name))
    return (status.where(F.col("customer_id").isNotNull())
            .select(*cols)
            .dropDuplicates(["customer_id"]))


def attach_status(features: DataFrame, status: DataFrame | None) -> DataFrame:
    """Left-join the normalised status; status values replace same-named columns."""
    kept = [c for c in features.columns if c not in STATUS_COLUMNS]
    base = features.select(*kept)
    if status is None:
        return base.select(*kept, *[F.lit(v).alias(k) for k, v in STATUS_DEFAULTS.items()])
    joined = base.join(normalize_status(status), "customer_id", "left")
    fills = []
    for name, default in STATUS_DEFAULTS.items():
        typ = T.StringType() if isinstance(default, str) else T.IntegerType()
        fills.append(F.coalesce(F.col(name), F.lit(default).cast(typ)).alias(name))
    return joined.select(*kept, *fills)


def future_value_label(purchases: DataFrame, quantile: float = LABEL_QUANTILE) -> DataFrame:
    """Per buyer: the global cutoff and revenue dated strictly after it."""
    cutoff = label_cutoff(purchases, quantile).scalar()
    agg = _customer_aggregate(purchases, None, cutoff)
    return agg.select(
        "customer_id", cutoff.alias("cutoff"),
        F.coalesce(F.col("_future_rev"), F.lit(0).cast(MONEY)).cast("double").alias("future_clv"))


def feature_store(purchases: DataFrame, status: DataFrame | None,
                  cart_events: DataFrame | None = None, use_cart_events: bool = False,
                  point_in_time: bool = False, quantile: float = LABEL_QUANTILE) -> DataFrame:
    """The per-customer feature store with the future-value label.

    ``use_cart_events`` replaces the always-zero cart conversion rate by the
    rate from the cart event table. ``point_in_time`` builds every feature
    from orders at or before the cutoff (with today = cutoff + 1 day) so the
    label does not leak into the features.
    """
    cutoff = label_cutoff(purchases, quantile).scalar()
    if point_in_time:
        dated = purchases.where(F.col("order_date").isNotNull())
        today = F.timestamp_add("DAY", F.lit(1), cutoff)
        feats = _customer_aggregate(dated, today, cutoff, point_in_time=True)
        labels = _customer_aggregate(dated, None, cutoff).select(
            "customer_id", F.coalesce(F.col("_future_rev"), F.lit(0).cast(MONEY))
            .cast("double").alias("future_clv"))
        agg = feats.join(labels, "customer_id", "left")
        future = F.coalesce(F.col("future_clv"), F.lit(0.0))
    else:
        agg = _customer_aggregate(purchases, snapshot_date(purchases), cutoff)
        future = F.coalesce(F.col("_future_rev"), F.lit(0).cast(MONEY)).cast("double")
    rates = cart_conversion(purchases, cart_events) if use_cart_events else None
    return complete_store(agg, future, status, rates)


def complete_store(agg: DataFrame, future: Column, status: DataFrame | None,
                   rates: DataFrame | None = None) -> DataFrame:
    """The feature store's columns from each customer's totals, label, status and cart rate."""
    base = agg.select(
        *_feature_columns(agg, True),
        "category_diversity", "channel_diversity",
        (F.col("category_diversity") / F.col("_rows")).alias("cross_sell_rate"),
        future.alias("future_clv"),
    )
    if rates is not None:
        base = base.join(rates, "customer_id", "left").withColumn(
            "cart_conversion_rate", F.coalesce("cart_conversion_rate", F.lit(0.0)))
    else:
        base = base.withColumn("cart_conversion_rate", F.lit(0.0))
    full = attach_status(base, status)
    return full.select(
        "customer_id", "recency", "frequency", "monetary", "tenure", "total_revenue",
        "category_diversity", "channel_diversity", "cross_sell_rate", "cart_conversion_rate",
        "persona", "is_subscriber", "subscription_plan", "is_churned", "future_clv")


def customer_rollup(purchases: DataFrame) -> DataFrame:
    """First and last order, orders, revenue, distinct categories and channels."""
    return (purchases.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("total_orders"),
        money_sum(amount_of(purchases)).alias("total_revenue"),
        F.size(F.collect_set("category")).cast("long").alias("distinct_categories"),
        F.size(F.collect_set("channel")).cast("long").alias("distinct_channels"),
    ).withColumn("total_revenue", F.coalesce("total_revenue", F.lit(0.0))))


def align_features(df: DataFrame, features: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """customer_id and the model features, in order, as doubles; bad values as 0."""
    cols = [F.col("customer_id")]
    for name in features:
        src = number_or_zero(name) if name in df.columns else F.lit(0.0)
        cols.append(src.alias(name))
    return df.select(*cols)

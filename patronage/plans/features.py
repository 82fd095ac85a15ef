"""Purchase ingestion and the feature store jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import features as ops
from patronage.plans.layout import Layout, layout_for
from patronage.schemas import CLEAN_PURCHASES as CLEAN_PURCHASES_SCHEMA
from patronage.sources import (
    read_cart_events,
    read_customer_status,
    read_feature_snapshot,
    read_purchases,
    read_table,
    table_exists,
    write_and_reload,
)
from patronage.sources.tables import is_missing_path

CLEAN_PURCHASES = "purchases_clean"
FEATURE_STORE = "feature_store"
FEATURE_STORE_CART = "feature_store_cart"

# --- reference SQL (DuckDB) for the jobs of this module -----------------------

#: Amount text trimmed and read as a decimal number, else 0 (as a CTE body).
CLEAN_PURCHASES_SQL = r"""
SELECT customer_id, order_id, order_date,
       CAST(CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'),
                                     '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                 THEN CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6))
                 ELSE 0 END AS DECIMAL(18,6)) AS amount_dec,
       coalesce(category, 'Unknown') AS category,
       coalesce(channel, 'Unknown') AS channel,
       is_repeat, persona, is_subscriber, subscription_plan, is_churned
FROM purchases
"""

#: The cleaned purchase table.
INGEST_PURCHASES_SQL = f"""
WITH c AS ({CLEAN_PURCHASES_SQL})
SELECT customer_id, order_id, order_date, CAST(amount_dec AS DOUBLE) AS amount,
       category, channel, is_repeat, persona, is_subscriber, subscription_plan, is_churned
FROM c
"""

#: Global snapshot (latest order + 1 day) and label cutoff (0.7 quantile).
_SCALARS_SQL = """
SELECT max(order_date) + INTERVAL 1 DAY AS today,
       make_timestamp(CAST(round(quantile_cont(epoch_us(order_date), 0.7)) AS BIGINT)) AS cutoff
FROM purchases
"""

#: Per-customer aggregate shared by the feature queries.
_CUSTOMER_AGG_SQL = f"""
WITH c AS ({CLEAN_PURCHASES_SQL}), s AS ({_SCALARS_SQL})
SELECT c.customer_id,
       count(*) AS n_rows,
       min(order_date) AS first_date, max(order_date) AS last_date,
       sum(amount_dec) AS revenue,
       count(DISTINCT category) AS category_diversity,
       count(DISTINCT channel) AS channel_diversity,
       sum(CASE WHEN order_date > s.cutoff THEN amount_dec ELSE 0 END) AS future_rev,
       any_value(s.today) AS today, any_value(s.cutoff) AS cutoff
FROM c, s
GROUP BY c.customer_id
"""

_DAYS = "CAST(floor(date_diff('microsecond', {a}, {b}) / 86400000000.0) AS BIGINT)"

#: recency, frequency, monetary, tenure and revenue as the feature store counts them.
PURCHASE_FEATURES_SQL = f"""
WITH a AS ({_CUSTOMER_AGG_SQL})
SELECT customer_id,
       CAST(coalesce({_DAYS.format(a='last_date', b='today')}, 0) AS DOUBLE) AS recency,
       CAST(n_rows AS DOUBLE) AS frequency,
       CAST(revenue AS DOUBLE) AS monetary,
       CAST(coalesce({_DAYS.format(a='first_date', b='last_date')} + 1, 0) AS BIGINT) AS tenure,
       CAST(revenue AS DOUBLE) AS total_revenue
FROM a
"""

#: Distinct categories and channels and the cross-sell rate.
DIVERSITY_FEATURES_SQL = f"""
WITH a AS ({_CUSTOMER_AGG_SQL})
SELECT customer_id, CAST(category_diversity AS BIGINT) AS category_diversity,
       CAST(channel_diversity AS BIGINT) AS channel_diversity,
       category_diversity / n_rows AS cross_sell_rate
FROM a
"""

#: Mean of non-null converted over each buyer's cart events.
CART_CONVERSION_SQL = """
WITH b AS (SELECT DISTINCT customer_id FROM purchases),
     r AS (SELECT customer_id, avg(CAST(converted AS DOUBLE)) AS rate
           FROM cart_events WHERE converted IS NOT NULL GROUP BY customer_id)
SELECT b.customer_id, coalesce(r.rate, 0.0) AS cart_conversion_rate
FROM b LEFT JOIN r USING (customer_id)
"""

#: One status row per customer with defaults.
NORMALIZE_STATUS_SQL = """
SELECT customer_id,
       coalesce(any_value(persona), 'Unknown') AS persona,
       CAST(coalesce(any_value(is_subscriber), 0) AS INTEGER) AS is_subscriber,
       coalesce(any_value(subscription_plan), 'None') AS subscription_plan,
       CAST(coalesce(any_value(is_churned), 0) AS INTEGER) AS is_churned
FROM (SELECT DISTINCT customer_id, persona, is_subscriber, subscription_plan, is_churned
      FROM customer_status)
GROUP BY customer_id
"""

#: Purchase features with the status columns attached.
ATTACH_STATUS_SQL = f"""
WITH f AS ({PURCHASE_FEATURES_SQL}), s AS ({NORMALIZE_STATUS_SQL})
SELECT f.*, coalesce(s.persona, 'Unknown') AS persona,
       CAST(coalesce(s.is_subscriber, 0) AS INTEGER) AS is_subscriber,
       coalesce(s.subscription_plan, 'None') AS subscription_plan,
       CAST(coalesce(s.is_churned, 0) AS INTEGER) AS is_churned
FROM f LEFT JOIN s USING (customer_id)
"""

#: Revenue after the 0.7 quantile of order times, per buyer.
FUTURE_VALUE_LABEL_SQL = f"""
WITH a AS ({_CUSTOMER_AGG_SQL})
SELECT customer_id, cutoff, CAST(coalesce(future_rev, 0) AS DOUBLE) AS future_clv FROM a
"""

#: Roll-up recomputed from purchases.
CUSTOMER_ROLLUP_SQL = r"""
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*) AS total_orders,
       CAST(sum(CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'),
                                         '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                     THEN CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6))
                     ELSE 0 END) AS DOUBLE) AS total_revenue,
       count(DISTINCT category) AS distinct_categories,
       count(DISTINCT channel) AS distinct_channels
FROM purchases
GROUP BY customer_id
"""

#: The feature store (cart conversion 0).
BUILD_FEATURE_STORE_SQL = f"""
WITH a AS ({_CUSTOMER_AGG_SQL}), s AS ({NORMALIZE_STATUS_SQL})
SELECT a.customer_id,
       CAST(coalesce({_DAYS.format(a='last_date', b='today')}, 0) AS DOUBLE) AS recency,
       CAST(n_rows AS DOUBLE) AS frequency,
       CAST(revenue AS DOUBLE) AS monetary,
       CAST(coalesce({_DAYS.format(a='first_date', b='last_date')} + 1, 0) AS BIGINT) AS tenure,
       CAST(revenue AS DOUBLE) AS total_revenue,
       CAST(category_diversity AS BIGINT) AS category_diversity,
       CAST(channel_diversity AS BIGINT) AS channel_diversity,
       category_diversity / n_rows AS cross_sell_rate,
       0.0 AS cart_conversion_rate,
       coalesce(s.persona, 'Unknown') AS persona,
       CAST(coalesce(s.is_subscriber, 0) AS INTEGER) AS is_subscriber,
       coalesce(s.subscription_plan, 'None') AS subscription_plan,
       CAST(coalesce(s.is_churned, 0) AS INTEGER) AS is_churned,
       CAST(coalesce(future_rev, 0) AS DOUBLE) AS future_clv
FROM a LEFT JOIN s USING (customer_id)
"""

#: The feature store with cart conversion from cart events.
FEATURE_STORE_WITH_CART_CONVERSION_SQL = f"""
WITH f AS ({BUILD_FEATURE_STORE_SQL}), r AS ({CART_CONVERSION_SQL})
SELECT f.* REPLACE (r.cart_conversion_rate AS cart_conversion_rate)
FROM f JOIN r USING (customer_id)
"""

#: Features only from orders up to the cutoff; label from orders after it.
POINT_IN_TIME_FEATURES_SQL = f"""
WITH c AS ({CLEAN_PURCHASES_SQL}), s0 AS ({_SCALARS_SQL}),
     a AS (SELECT c.customer_id,
                  count(*) FILTER (WHERE order_date <= s0.cutoff) AS n_rows,
                  min(order_date) FILTER (WHERE order_date <= s0.cutoff) AS first_date,
                  max(order_date) FILTER (WHERE order_date <= s0.cutoff) AS last_date,
                  sum(amount_dec) FILTER (WHERE order_date <= s0.cutoff) AS revenue,
                  count(DISTINCT category) FILTER (WHERE order_date <= s0.cutoff) AS category_diversity,
                  count(DISTINCT channel) FILTER (WHERE order_date <= s0.cutoff) AS channel_diversity,
                  sum(amount_dec) FILTER (WHERE order_date > s0.cutoff) AS future_rev,
                  any_value(s0.cutoff) + INTERVAL 1 DAY AS today
           FROM c, s0 WHERE order_date IS NOT NULL GROUP BY c.customer_id),
     s AS ({NORMALIZE_STATUS_SQL})
SELECT a.customer_id,
       CAST({_DAYS.format(a='last_date', b='today')} AS DOUBLE) AS recency,
       CAST(n_rows AS DOUBLE) AS frequency,
       CAST(revenue AS DOUBLE) AS monetary,
       CAST({_DAYS.format(a='first_date', b='last_date')} + 1 AS BIGINT) AS tenure,
       CAST(revenue AS DOUBLE) AS total_revenue,
       CAST(category_diversity AS BIGINT) AS category_diversity,
       CAST(channel_diversity AS BIGINT) AS channel_diversity,
       category_diversity / n_rows AS cross_sell_rate,
       0.0 AS cart_conversion_rate,
       coalesce(s.persona, 'Unknown') AS persona,
       CAST(coalesce(s.is_subscriber, 0) AS INTEGER) AS is_subscriber,
       coalesce(s.subscription_plan, 'None') AS subscription_plan,
       CAST(coalesce(s.is_churned, 0) AS INTEGER) AS is_churned,
       CAST(coalesce(future_rev, 0) AS DOUBLE) AS future_clv
FROM a LEFT JOIN s USING (customer_id)
WHERE n_rows > 0
"""

#: The baseline snapshot aligned to the eleven model features.
ALIGN_FEATURES_SQL = """
SELECT customer_id,
       coalesce(CAST(recency AS DOUBLE), 0) AS recency,
       coalesce(CAST(frequency AS DOUBLE), 0) AS frequency,
       coalesce(CAST(monetary AS DOUBLE), 0) AS monetary,
       coalesce(CAST(tenure AS DOUBLE), 0) AS tenure,
       coalesce(CAST(total_revenue AS DOUBLE), 0) AS total_revenue,
       coalesce(CAST(category_diversity AS DOUBLE), 0) AS category_diversity,
       coalesce(CAST(channel_diversity AS DOUBLE), 0) AS channel_diversity,
       coalesce(CAST(cross_sell_rate AS DOUBLE), 0) AS cross_sell_rate,
       coalesce(CAST(cart_conversion_rate AS DOUBLE), 0) AS cart_conversion_rate,
       coalesce(CAST(is_subscriber AS DOUBLE), 0) AS is_subscriber,
       coalesce(CAST(is_churned AS DOUBLE), 0) AS is_churned
FROM feature_snapshot
"""


# --- jobs ---------------------------------------------------------------------


def _raw(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_purchases(spark, layout.table("purchases"))


def _status(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_customer_status(spark, layout.table("customer_status"))


def ingest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw purchase feed with its declared schema, clean it and write it.

    Nothing is dropped: copies and late rows stay. The written table replaces
    any earlier one and is what :func:`load_purchases` prefers.
    """
    layout = layout_for(spark, data_dir)
    return write_and_reload(ops.clean_purchases(_raw(spark, layout)),
                            layout.output(CLEAN_PURCHASES))


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned purchase table: the written one if present, else the raw feed cleaned.

    Only a missing path triggers the fallback; other read errors surface.
    """
    layout = layout_for(spark, data_dir)
    try:
        df = spark.read.schema(CLEAN_PURCHASES_SCHEMA).parquet(layout.output(CLEAN_PURCHASES))
        df.schema
        return df
    except Exception as exc:
        if not is_missing_path(exc):
            raise
    return ops.clean_purchases(_raw(spark, layout))


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer recency, frequency (rows), revenue and tenure (+1 day)."""
    return ops.purchase_features(_raw(spark, layout_for(spark, data_dir)))


def diversity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer distinct categories, channels and the cross-sell rate."""
    return ops.diversity_features(_raw(spark, layout_for(spark, data_dir)))


def cart_conversion_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer cart conversion rate from the cart event table (0 without events)."""
    layout = layout_for(spark, data_dir)
    carts = read_cart_events(spark, layout.table("cart_events"))
    return ops.cart_conversion(_raw(spark, layout), carts)


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status export, one row per customer with defaults."""
    return ops.normalize_status(_status(spark, layout_for(spark, data_dir)))


def attach_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase features of every buyer with persona, subscription and churn attached."""
    layout = layout_for(spark, data_dir)
    return ops.attach_status(ops.purchase_features(_raw(spark, layout)), _status(spark, layout))


def future_value_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: the 0.7-quantile cutoff and the revenue dated after it."""
    return ops.future_value_label(_raw(spark, layout_for(spark, data_dir)))


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer roll-up recomputed from purchases."""
    return ops.customer_rollup(_raw(spark, layout_for(spark, data_dir)))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline snapshot brought to the eleven model features."""
    layout = layout_for(spark, data_dir)
    return ops.align_features(read_feature_snapshot(spark, layout.table("feature_snapshot")))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature store without label leakage."""
    layout = layout_for(spark, data_dir)
    return ops.feature_store(_raw(spark, layout), _status(spark, layout), point_in_time=True)


def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store from purchases and the status export and write it."""
    layout = layout_for(spark, data_dir)
    fs = ops.feature_store(_raw(spark, layout), _status(spark, layout))
    return write_and_reload(fs, layout.output(FEATURE_STORE))


def feature_store_with_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature store with real cart conversion rates, written as its own table."""
    layout = layout_for(spark, data_dir)
    carts = read_cart_events(spark, layout.table("cart_events"))
    fs = ops.feature_store(_raw(spark, layout), _status(spark, layout), carts,
                           use_cart_events=True)
    return write_and_reload(fs, layout.output(FEATURE_STORE_CART))


def current_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written feature store of ``data_dir``, building it first when absent."""
    layout = layout_for(spark, data_dir)
    path = layout.output(FEATURE_STORE)
    if table_exists(spark, path):
        return read_table(spark, path)
    return build_feature_store(spark, data_dir)


def read_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the written feature store; raises when it was never written."""
    return read_table(spark, layout_for(spark, data_dir).output(FEATURE_STORE))


__all__ = [
    "ingest_purchases", "load_purchases", "purchase_features", "diversity_features",
    "cart_conversion_from_events", "normalize_status", "attach_status", "future_value_label",
    "customer_rollup", "align_features", "point_in_time_features", "build_feature_store",
    "feature_store_with_cart_conversion", "current_feature_store", "read_feature_store",
]

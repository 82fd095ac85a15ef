"""Declared schemas of the input tables and the fixed model feature list."""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("amount", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("is_repeat", T.IntegerType()),
    T.StructField("persona", T.StringType()),
    T.StructField("is_subscriber", T.IntegerType()),
    T.StructField("subscription_plan", T.StringType()),
    T.StructField("is_churned", T.IntegerType()),
])

#: The cleaned purchase table: amount is a number, categories are filled.
CLEAN_PURCHASES = T.StructType([
    f if f.name != "amount" else T.StructField("amount", T.DoubleType())
    for f in PURCHASES.fields
])

#: Columns without which the purchase feed cannot be used.
PURCHASES_REQUIRED = ("customer_id", "order_id", "order_date", "amount")

CART_EVENTS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_date", T.TimestampNTZType()),
    T.StructField("cart_value", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("persona", T.StringType()),
    T.StructField("converted", T.IntegerType()),
])

CUSTOMER_STATUS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("persona", T.StringType()),
    T.StructField("is_subscriber", T.IntegerType()),
    T.StructField("subscription_plan", T.StringType()),
    T.StructField("is_churned", T.IntegerType()),
    T.StructField("first_order_date", T.TimestampNTZType()),
    T.StructField("last_order_date", T.TimestampNTZType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("distinct_categories", T.LongType()),
    T.StructField("distinct_channels", T.LongType()),
])

#: The current status columns; the rest of the export is a stale roll-up.
STATUS_COLUMNS = ("persona", "is_subscriber", "subscription_plan", "is_churned")

FEATURE_STORE = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("recency", T.DoubleType()),
    T.StructField("frequency", T.DoubleType()),
    T.StructField("monetary", T.DoubleType()),
    T.StructField("tenure", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("category_diversity", T.LongType()),
    T.StructField("channel_diversity", T.LongType()),
    T.StructField("cross_sell_rate", T.DoubleType()),
    T.StructField("cart_conversion_rate", T.DoubleType()),
    T.StructField("persona", T.StringType()),
    T.StructField("is_subscriber", T.IntegerType()),
    T.StructField("subscription_plan", T.StringType()),
    T.StructField("is_churned", T.IntegerType()),
    T.StructField("future_clv", T.DoubleType()),
])

CLV_PREDICTIONS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("predicted_clv", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

LOG_LINES = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

#: The eleven model features, in the order the model sees them.
MODEL_FEATURES = (
    "recency", "frequency", "monetary", "tenure", "total_revenue",
    "category_diversity", "channel_diversity", "cross_sell_rate",
    "cart_conversion_rate", "is_subscriber", "is_churned",
)

LABEL = "future_clv"

TABLES = {
    "purchases": PURCHASES,
    "cart_events": CART_EVENTS,
    "customer_status": CUSTOMER_STATUS,
    "feature_snapshot": FEATURE_STORE,
    "clv_predictions": CLV_PREDICTIONS,
    "log_lines": LOG_LINES,
}

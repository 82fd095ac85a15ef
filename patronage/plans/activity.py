"""Jobs that follow carts and purchases as they arrive: sessions, lapses, current features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.carts import cart_recovery
from patronage.operators.sessions import LAPSE, SESSION_GAP
from patronage.plans.layout import layout_for, stream_paths
from patronage.schemas import FEATURE_STORE
from patronage.sources import read_cart_events, read_customer_status, read_purchases, read_table, table_exists
from patronage.streaming import features, sessions

# --- reference SQL (DuckDB) ---------------------------------------------------

#: Cart events grouped into sessions with pauses of at most 30 minutes.
CART_SESSIONS_SQL = r"""
WITH e AS (SELECT *, event_date > lag(event_date) OVER c + INTERVAL 30 MINUTE AS late
           FROM cart_events WINDOW c AS (PARTITION BY customer_id ORDER BY event_date)),
s AS (SELECT *, sum(coalesce(late, true)::INT) OVER (PARTITION BY customer_id ORDER BY event_date) AS n FROM e)
SELECT customer_id, min(event_date) AS session_start, max(event_date) AS session_end, count(*) AS events,
       count(DISTINCT nullif(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), '')) AS categories,
       sum(CASE WHEN isnan(cart_value) THEN 0 ELSE coalesce(cart_value, 0) END) AS cart_value,
       count(*) FILTER (converted = 1) AS conversions
FROM s GROUP BY customer_id, n
"""

#: Orders that no other order of the customer follows within 90 days.
LAPSES_SQL = """
SELECT customer_id, order_date AS last_order_date, order_date + INTERVAL 2160 HOUR AS lapsed_at
FROM (SELECT customer_id, order_date, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next
      FROM (SELECT DISTINCT customer_id, order_date FROM purchases WHERE order_date IS NOT NULL))
WHERE (next IS NULL OR next > order_date + INTERVAL 2160 HOUR)
  AND order_date + INTERVAL 2160 HOUR < (SELECT max(order_date) FROM purchases)
"""

#: Abandoned carts followed by an order in their category within seven days.
CART_RECOVERY_SQL = r"""
WITH p AS (SELECT DISTINCT customer_id, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category, order_date
           FROM purchases),
c AS (SELECT row_number() OVER () AS cart, customer_id, event_date, cart_value,
             lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category
      FROM cart_events
      WHERE converted <> 1 AND event_date + INTERVAL 168 HOUR <= (SELECT max(order_date) FROM purchases)),
f AS (SELECT cart, c.category, any_value(CASE WHEN isnan(cart_value) THEN 0 ELSE coalesce(cart_value, 0) END) AS value,
             any_value(event_date) AS left_at, min(order_date) AS bought
      FROM c LEFT JOIN p ON p.customer_id = c.customer_id AND p.category = c.category
           AND order_date > event_date AND order_date <= event_date + INTERVAL 168 HOUR
      WHERE c.category <> '' GROUP BY ALL)
SELECT category, count(*) AS abandoned, count(bought) AS recovered, count(bought) / count(*) AS recovery_rate,
       coalesce(sum(value) FILTER (bought IS NOT NULL), 0) AS recovered_value,
       avg(date_diff('microsecond', left_at, bought) / 3600000000) AS mean_hours
FROM f GROUP BY category
"""

# --- jobs ---------------------------------------------------------------------


def cart_session_job(spark: SparkSession, data_dir: str, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Group each shopper's cart events into sessions: how long, how much, and with what result.

    Follows the events as a stream. Each run adds what has arrived since the
    last one and returns all sessions.
    """
    source = layout_for(spark, data_dir).table("cart_events")
    output, checkpoint = stream_paths(spark, data_dir, source, "cart_sessions", gap)
    sessions.cart_session_stream(spark, source, output, checkpoint, gap).awaitTermination()
    return sessions.read_sessions(spark, output, gap)


def lapse_alarm_job(spark: SparkSession, data_dir: str, days: int = LAPSE.days) -> DataFrame:
    """Raise an alarm when a customer has not ordered for ``days`` days, to win them back in time.

    Follows the purchases as a stream and returns all alarms that still hold.
    """
    lapse = dt.timedelta(days=days)
    source = layout_for(spark, data_dir).table("purchases")
    output, checkpoint = stream_paths(spark, data_dir, source, "lapse_alarms", days)
    sessions.lapse_alarm_stream(spark, source, output, checkpoint, lapse).awaitTermination()
    return sessions.read_alarms(spark, output, lapse)


def feature_store_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly arrived purchases into the feature store without reading the old ones again.

    The result equals a full build over all purchases.
    """
    layout = layout_for(spark, data_dir)
    source = layout.table("purchases")
    output, checkpoint = stream_paths(spark, data_dir, source, "feature_store")
    status = lambda: read_customer_status(spark, layout.table("customer_status"))
    features.feature_store_stream(spark, source, output, checkpoint, status).awaitTermination()
    store = f"{output}/store"
    return read_table(spark, store) if table_exists(spark, store) else spark.createDataFrame([], FEATURE_STORE)


def cart_recovery_job(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """How many abandoned carts turn into an order after all, and how soon, to time reminders."""
    layout = layout_for(spark, data_dir)
    return cart_recovery(read_cart_events(spark, layout.table("cart_events")),
                         read_purchases(spark, layout.table("purchases")), days)

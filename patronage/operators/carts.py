"""Abandoned carts that became an order after all."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import MONEY, lowered, number_or_zero, trimmed
from patronage.operators.features import epoch


def cart_recovery(cart_events: DataFrame, purchases: DataFrame, days: int = 7) -> DataFrame:
    """Per category: abandoned carts, those the customer bought from within ``days`` days, and how soon.

    Carts whose days are not over by the latest order are left out. Time is
    cut into stretches of ``days`` days, and an order also stands in the
    stretch before its own. So a cart meets every order that may recover it,
    and a busy customer's rows are spread over as many groups as stretches.
    """
    span = dt.timedelta(days=days)
    stretch = lambda time: F.floor(F.timestamp_diff("DAY", epoch(), time) / days)
    category = lowered(trimmed("category")).alias("category")
    latest = purchases.agg(F.max("order_date")).scalar()
    carts = (cart_events.where((F.col("converted") != 1) & (F.col("event_date") + F.lit(span) <= latest))
             .select("customer_id", category, F.col("event_date").alias("time"), F.lit(True).alias("cart"),
                     number_or_zero("cart_value").cast(MONEY).alias("value"),
                     stretch(F.col("event_date")).alias("stretch")))
    own = stretch(F.col("order_date"))
    orders = (purchases.where(F.col("order_date").isNotNull())
              .select("customer_id", category, F.col("order_date").alias("time"), F.lit(False).alias("cart"),
                      F.lit(None).cast(MONEY).alias("value"), F.explode(F.array(own - 1, own)).alias("stretch"))
              .distinct())
    # From the latest row back; at equal times the cart comes first, as an order must be later.
    back = (Window.partitionBy("customer_id", "category", "stretch").orderBy(F.desc("time"), F.desc("cart"))
            .rowsBetween(Window.unboundedPreceding, 0))
    bought = F.last(F.when(~F.col("cart"), F.col("time")), ignorenulls=True).over(back)
    followed = (carts.unionByName(orders).where(F.col("category") != "").withColumn("bought", bought).where("cart")
                .withColumn("recovered", F.coalesce(F.col("bought") <= F.col("time") + F.lit(span), F.lit(False))))
    wait = F.timestamp_diff("MICROSECOND", F.col("time"), F.col("bought")) / 3_600_000_000
    return followed.groupBy("category").agg(
        F.count(F.lit(1)).alias("abandoned"), F.count_if("recovered").alias("recovered"),
        F.avg(F.col("recovered").cast("double")).alias("recovery_rate"),
        F.sum(F.when(F.col("recovered"), F.col("value")).otherwise(0)).cast("double").alias("recovered_value"),
        F.avg(F.when(F.col("recovered"), wait)).alias("mean_hours"))

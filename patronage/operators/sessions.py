"""Spells of activity: events of one customer that follow each other closely.

A spell holds its first and last time and sums over its events. Spells can be
united again, so they may be built per day, per file or per batch of a stream
first. A very active customer's events are thus reduced before they meet, and
an event that arrives late extends a spell or joins two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import MONEY, lowered, number_or_zero, trimmed

#: A longer pause between cart events starts a new shopping session.
SESSION_GAP = dt.timedelta(minutes=30)
#: A customer who has not ordered for longer has lapsed.
LAPSE = dt.timedelta(days=90)


def unite(spells: DataFrame, gap: dt.timedelta, totals: dict[str, str], *keys: str) -> DataFrame:
    """Unite the spells of equal ``keys`` that overlap or lie at most ``gap`` apart.

    ``spells`` holds the keys, first, last and the columns of ``totals``, each
    of which comes with the SQL aggregate that unites it.
    """
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reached + F.lit(gap), F.lit(True)).cast("long")
    numbered = (spells.withColumn("_opens", opens)
                .withColumn("_spell", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy(*keys, "_spell")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 *[F.expr(total).alias(name) for name, total in totals.items()])
            .drop("_spell"))


#: How the figures of two parts of a shopping session combine.
SESSION_TOTALS = {
    "events": "sum(events)",
    "categories": "array_distinct(flatten(collect_set(categories)))",
    "cart_value": "cast(sum(cart_value) AS decimal(28, 6))",
    "conversions": "sum(conversions)",
}


def cart_spells(cart_events: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Shopping sessions of these events alone, in a form that more events can be united with."""
    category = lowered(trimmed("category"))
    events = cart_events.select(
        "customer_id", F.col("event_date").alias("first"), F.col("event_date").alias("last"),
        F.lit(1).cast("long").alias("events"),
        F.when(category != "", F.array(category)).otherwise(F.array().cast("array<string>")).alias("categories"),
        number_or_zero("cart_value").cast(MONEY).alias("cart_value"),
        F.when(F.col("converted") == 1, 1).otherwise(0).cast("long").alias("conversions"))
    daily = unite(events.withColumn("day", F.to_date("first")), gap, SESSION_TOTALS, "customer_id", "day")
    return unite_sessions(daily.drop("day"), gap)


def unite_sessions(spells: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    return unite(spells, gap, SESSION_TOTALS, "customer_id")


def session_table(spells: DataFrame) -> DataFrame:
    """One row per session: when it began and ended, its events, categories, value and conversions."""
    return spells.select(
        "customer_id", F.col("first").alias("session_start"), F.col("last").alias("session_end"), "events",
        F.size("categories").cast("long").alias("categories"), F.col("cart_value").cast("double").alias("cart_value"),
        "conversions")


def order_spells(purchases: DataFrame, lapse: dt.timedelta = LAPSE) -> DataFrame:
    """Spells in which a customer keeps ordering, without a pause longer than ``lapse``."""
    orders = (purchases.where(F.col("order_date").isNotNull())
              .select("customer_id", F.col("order_date").alias("first"), F.col("order_date").alias("last"),
                      F.trunc("order_date", "MM").alias("month")))
    return unite_orders(unite(orders, lapse, {}, "customer_id", "month").drop("month"), lapse)


def unite_orders(spells: DataFrame, lapse: dt.timedelta = LAPSE) -> DataFrame:
    return unite(spells, lapse, {}, "customer_id")


def lapses(spells: DataFrame, lapse: dt.timedelta = LAPSE) -> DataFrame:
    """The spells that have ended: no order within ``lapse`` of the last one, and time has moved on.

    Time is the latest order of any customer, so a silent customer lapses as well.
    """
    now = spells.agg(F.max("last")).scalar()
    return (spells.withColumn("lapsed_at", F.col("last") + F.lit(lapse)).where(F.col("lapsed_at") < now)
            .select("customer_id", F.col("last").alias("last_order_date"), "lapsed_at"))

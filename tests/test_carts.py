"""Cart recovery and cohort revenue on cases worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from patronage.operators.carts import cart_recovery
from patronage.operators.cohorts import cohort_revenue
from test_updates import START, carts, orders

DAY = 24 * 60


def test_only_later_orders_within_the_days_recover_a_cart(spark):
    events = carts(spark, (0, " Books", 5.0, 0), (DAY, "books", 7.0, 0), (2 * DAY, "Books", 9.0, 0),
                   (0, "Books", 1.0, 1), (0, "Books", 1.0, None), (0, "Beauty", None, 0), (99 * DAY, "Books", 1.0, 0))
    # Bought on days 1 and 8; the cart of day 1 itself waits until day 8, the last that counts.
    bought = orders(spark, (1, 1), (1, 8), (1, 8), (2, 1), (3, 100)).withColumn("category", F.lit("Books"))
    rows = {r.category: r for r in cart_recovery(events, bought).collect()}
    books, beauty = rows.pop("books"), rows.pop("beauty")
    assert not rows
    assert (books.abandoned, books.recovered, books.recovery_rate, books.recovered_value) == (3, 3, 1.0, 21.0)
    assert books.mean_hours == (24 + 7 * 24 + 6 * 24) / 3
    assert (beauty.abandoned, beauty.recovered, beauty.recovered_value, beauty.mean_hours) == (1, 0, 0.0, None)


def test_cohorts_have_a_row_for_every_month_so_far(spark):
    # January: customer 1 (two orders, then one in March) and 2; March: customer 3.
    rows = cohort_revenue(orders(spark, (1, 0), (1, 1), (1, 65), (2, 5), (3, 70))).orderBy(
        "cohort_month", "cohort_index").collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2024, 1, 1), 0, 2, 3.0, 3.0, 1.5), (dt.date(2024, 1, 1), 1, 2, 0.0, 3.0, 1.5),
        (dt.date(2024, 1, 1), 2, 2, 1.0, 4.0, 2.0), (dt.date(2024, 3, 1), 0, 1, 1.0, 1.0, 1.0)]
    assert START.month == 1

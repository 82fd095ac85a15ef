"""Monthly acquisition cohorts and their retention.

Activity is first reduced to distinct (customer, month) pairs, with map-side
partial aggregation, so a customer with a huge number of orders becomes at
most one row per month before anything is shuffled. The cohort grid is
generated from the observed month offsets with ``sequence`` rather than by
pairing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import MONEY, month_start, round_half_even
from patronage.operators.features import amount_of


def _months_between(start: str, end: str) -> F.Column:
    return ((F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))).cast("int")


def customer_months(purchases: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_month) pairs of dated purchases."""
    return (purchases.where(F.col("order_date").isNotNull())
            .select("customer_id", month_start("order_date").alias("order_month"))
            .distinct())


def _first_months(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))


def cohort_index(purchases: DataFrame) -> DataFrame:
    """Every dated purchase with its month, the buyer's first month and the offset.

    The per-customer first month is joined back to the purchase rows; a hot
    customer's rows are split by adaptive skew-join handling.
    """
    dated = (purchases.where(F.col("order_date").isNotNull())
             .select("customer_id", "order_id", "order_date",
                     month_start("order_date").alias("order_month")))
    firsts = _first_months(customer_months(purchases))
    return dated.join(firsts, "customer_id").select(
        "customer_id", "order_id", "order_date", "order_month", "cohort_month",
        _months_between("cohort_month", "order_month").alias("cohort_index"))


def cohort_activity(purchases: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort_month, cohort_index) that occurs."""
    pairs = customer_months(purchases)
    tagged = pairs.join(_first_months(pairs), "customer_id")
    return (tagged.groupBy("cohort_month",
                           _months_between("cohort_month", "order_month").alias("cohort_index"))
            .agg(F.count(F.lit(1)).alias("active_customers")))


def cohort_sizes(activity: DataFrame) -> DataFrame:
    """Customers per cohort: those active at offset 0."""
    return (activity.where(F.col("cohort_index") == 0)
            .select("cohort_month", F.col("active_customers").alias("cohort_size")))


def cohort_retention(activity: DataFrame, contiguous: bool = False) -> DataFrame:
    """Retention per cohort and offset, zero-filled, rounded to 3 places.

    One row for every cohort and every offset observed in any cohort (all
    offsets 0..max with ``contiguous``), so offsets later than a young
    cohort can show are 0 like real zeros.
    """
    max_index = activity.agg(F.max("cohort_index")).scalar()
    grid = (cohort_sizes(activity)
            .select("cohort_month", "cohort_size",
                    F.explode(F.sequence(F.lit(0), max_index)).alias("cohort_index")))
    if not contiguous:
        seen = activity.select("cohort_index").distinct()
        grid = grid.join(F.broadcast(seen), "cohort_index", "left_semi")
    joined = grid.join(activity, ["cohort_month", "cohort_index"], "left")
    active = F.coalesce(F.col("active_customers"), F.lit(0)).cast("long")
    return joined.select(
        "cohort_month", F.col("cohort_index").cast("int").alias("cohort_index"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        active.alias("active_customers"),
        round_half_even(active / F.col("cohort_size"), 3).alias("retention"))


def cohort_retention_wide(retention: DataFrame, offsets: list[int]) -> DataFrame:
    """The retention matrix with one column ``m<offset>`` per offset."""
    wide = (retention.groupBy("cohort_month", "cohort_size")
            .pivot("cohort_index", offsets).agg(F.first("retention")))
    return wide.select("cohort_month", "cohort_size", *[
        F.coalesce(F.col(str(i)), F.lit(0.0)).alias(f"m{i}") for i in offsets])


def first_waits(purchases: DataFrame) -> DataFrame:
    """Per buyer: month of the first order, days until the next day with an order, and whether one came.

    Customers without a second day are open, and have waited until the
    table's latest order. A customer's rows shrink to distinct days first.
    """
    days = (purchases.where(F.col("order_date").isNotNull())
            .select("customer_id", F.to_date("order_date").alias("_day")).groupBy("customer_id")
            .agg(F.sort_array(F.collect_set("_day")).alias("_days")))
    first, second = F.get("_days", F.lit(0)), F.get("_days", F.lit(1))
    latest = purchases.agg(F.to_date(F.max("order_date"))).scalar()
    return days.select("customer_id", F.trunc(first, "MM").alias("cohort_month"),
                       F.date_diff(F.coalesce(second, latest), first).alias("wait"),
                       second.isNotNull().alias("reordered"))


def repurchase_curve(purchases: DataFrame) -> DataFrame:
    """Share of each cohort that has ordered again by a number of days after the first order.

    The Kaplan-Meier estimate: customers who have not reordered count as at
    risk for as long as they have been watched, not as lost. The windows hold
    one row for each cohort and number of days.
    """
    waits = first_waits(purchases).groupBy("cohort_month", "wait").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if("reordered").alias("reordered"))
    by_cohort = Window.partitionBy("cohort_month")
    later = by_cohort.orderBy(F.desc("wait")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = by_cohort.orderBy("wait").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = waits.withColumn("at_risk", F.sum("_all").over(later)).where(F.col("reordered") > 0)
    staying = F.product(1 - F.col("reordered") / F.col("at_risk")).over(earlier)
    return at_risk.select("cohort_month", F.col("wait").alias("day"), "at_risk", "reordered",
                          (1 - staying).alias("reorder_share"))


def cohort_revenue(purchases: DataFrame) -> DataFrame:
    """Revenue per cohort and month since its first order, and the running value per customer.

    Every cohort has a row for each month up to the latest order of anyone;
    months without orders add nothing.
    """
    months = (purchases.where(F.col("order_date").isNotNull())
              .select("customer_id", month_start("order_date").alias("order_month"), amount_of(purchases).alias("amount"))
              .groupBy("customer_id", "order_month").agg(F.sum("amount").cast(MONEY).alias("amount")))
    months = months.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    index = _months_between("cohort_month", "order_month")
    earned = (months.groupBy("cohort_month", index.alias("cohort_index"))
              .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("customers")))
    last = purchases.agg(F.max(month_start("order_date")).alias("last_month")).scalar()
    grid = (earned.where(F.col("cohort_index") == 0).withColumn("last_month", last)
            .select("cohort_month", F.col("customers").alias("cohort_size"),
                    F.explode(F.sequence(F.lit(0), _months_between("cohort_month", "last_month"))).alias("cohort_index")))
    full = (grid.join(earned.drop("customers"), ["cohort_month", "cohort_index"], "left")
            .withColumn("amount", F.coalesce("amount", F.lit(0))))
    total = F.sum("amount").over(Window.partitionBy("cohort_month").orderBy("cohort_index")).cast("double")
    return full.select("cohort_month", "cohort_index", "cohort_size", F.col("amount").cast("double").alias("revenue"),
                       total.alias("cumulative_revenue"), (total / F.col("cohort_size")).alias("revenue_per_customer"))

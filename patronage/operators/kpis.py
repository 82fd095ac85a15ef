"""Business KPIs: the figures behind the dashboard and the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import MONEY, money_sum, month_start, round_half_even
from patronage.operators.features import amount_of
from patronage.operators.ordered import approx_quantiles, exact_quantiles


def business_overview(purchases: DataFrame, approximate_customers: bool = False,
                      rsd: float = 0.01) -> DataFrame:
    """Distinct customers, rows, revenue and mean order value over all rows.

    With ``approximate_customers`` the distinct count is a HyperLogLog++
    estimate (relative standard deviation ``rsd``); repeated rows of one
    heavy customer cannot bias it.
    """
    customers = (F.approx_count_distinct("customer_id", rsd) if approximate_customers
                 else F.count_distinct("customer_id"))
    agg = purchases.agg(customers.cast("long").alias("customers"),
                        F.count(F.lit(1)).alias("transactions"),
                        money_sum(amount_of(purchases)).alias("revenue"))
    revenue = F.coalesce(F.col("revenue"), F.lit(0.0))
    return agg.select("customers", "transactions", revenue.alias("revenue"),
                      F.try_divide(revenue, F.col("transactions")).alias("avg_order_value"))


def repeat_rate(purchases: DataFrame) -> DataFrame:
    """Share of customers with at least one ``is_repeat = 1`` row.

    Reduced per customer first (map-side), then counted, so no global
    distinct set is built.
    """
    per_customer = (purchases.groupBy("customer_id")
                    .agg(F.max(F.when(F.col("is_repeat") == 1, 1).otherwise(0)).alias("_rep")))
    agg = per_customer.agg(F.count(F.lit(1)).alias("customers"),
                           F.sum("_rep").cast("long").alias("repeat_customers"))
    return agg.select(
        "customers", F.coalesce("repeat_customers", F.lit(0)).cast("long").alias("repeat_customers"),
        F.try_divide(F.col("repeat_customers").cast("double"), F.col("customers")).alias("repeat_rate"))


def engagement_summary(rfm: DataFrame) -> DataFrame:
    """Mean tenure in 30-day months and mean distinct orders per customer."""
    return rfm.agg(F.avg(F.col("tenure_days") / 30.0).alias("avg_tenure_months"),
                   F.avg(F.col("frequency").cast("double")).alias("avg_frequency"))


def revenue_by(purchases: DataFrame, column: str) -> DataFrame:
    """Revenue per value of ``column`` as spelled; null values are dropped."""
    return (purchases.where(F.col(column).isNotNull())
            .groupBy(column).agg(money_sum(amount_of(purchases)).alias("revenue")))


def monthly_revenue(purchases: DataFrame, by_channel: bool = False) -> DataFrame:
    """Revenue and rows per calendar month (and channel) of dated purchases."""
    rows = purchases.where(F.col("order_date").isNotNull())
    keys = [month_start("order_date").alias("month")]
    if by_channel:
        rows = rows.where(F.col("channel").isNotNull())
        keys.append(F.col("channel"))
    return rows.groupBy(*keys).agg(money_sum(amount_of(purchases)).alias("revenue"),
                                   F.count(F.lit(1)).alias("orders"))


def clv_summary(scored: DataFrame, value: str = "predicted_clv",
                approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Customers, mean, median and 0.95 quantile of the predicted CLV."""
    q = (approx_quantiles(scored, value, [0.5, 0.95], accuracy=accuracy) if approximate
         else exact_quantiles(scored, value, [0.5, 0.95]))
    stats = scored.agg(F.count(F.lit(1)).alias("customers"), F.avg(value).alias("mean_clv"))
    qs = q.select(F.col("quantiles")[0].alias("m"), F.col("quantiles")[1].alias("p"))
    return stats.select("customers", "mean_clv",
                        qs.select("m").scalar().alias("median_clv"),
                        qs.select("p").scalar().alias("p95_clv"))


def histogram(df: DataFrame, value: str, nbins: int, count_name: str = "customers") -> DataFrame:
    """Counts in ``nbins`` equal-width bins between the minimum and maximum.

    Every bin appears, empty ones with 0; the maximum goes to the last bin.
    When all values are equal there is a single bin holding them all.
    """
    values = df.select(F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    bounds = values.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(nbins))
    single = hi == lo
    bin_of = F.when(single, F.lit(1)).otherwise(
        F.least(F.floor((F.col("_x") - lo) / width) + 1, F.lit(nbins))).cast("int")
    counts = values.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    last = F.when(single, F.lit(1)).otherwise(F.lit(nbins))
    grid = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.lit(1), last)).alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        F.when(single, lo).otherwise(lo + (F.col("bin") - 1) * width).alias("bin_lo"),
        F.when(single, hi).otherwise(lo + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name))


def persona_summary(features: DataFrame) -> DataFrame:
    """Customers, subscriber share and churn rate per persona (3 places)."""
    return features.groupBy("persona").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_even(F.avg(F.col("is_subscriber").cast("double")), 3).alias("subscriber_share"),
        round_half_even(F.avg(F.col("is_churned").cast("double")), 3).alias("churn_rate"))


def most_common(df: DataFrame, column: str) -> Column:
    """Scalar subquery: the most frequent value, ties to the smallest."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    top = counts.orderBy(F.desc("_c"), F.asc(column)).limit(1)
    return top.select(column).scalar()


def executive_summary(purchases: DataFrame, features: DataFrame, unified: DataFrame,
                      segments: DataFrame) -> DataFrame:
    """One row: business overview, top persona, churn rate, mean CLV and top segment."""
    overview = business_overview(purchases)
    churn = features.agg(F.avg(F.col("is_churned").cast("double"))).scalar()
    avg_clv = unified.agg(F.avg("predicted_clv")).scalar()
    top_segment = F.coalesce(most_common(segments, "rfm_segment"), F.lit("Unknown"))
    return overview.select(
        "customers", "transactions", "revenue", "avg_order_value",
        most_common(features, "persona").alias("top_persona"),
        churn.alias("churn_rate"), avg_clv.alias("avg_clv"), top_segment.alias("top_segment"))


def cart_funnel(cart_events: DataFrame) -> DataFrame:
    """Cart events, conversions and abandoned cart value per category and channel.

    Category and channel are taken as spelled, null as ``Unknown``; copies
    count as events. conversion_rate is over events whose outcome is known;
    abandoned_value sums the known cart values of carts not converted.
    """
    value = F.when(~F.isnan("cart_value"), F.col("cart_value"))
    return (cart_events
            .groupBy(F.coalesce("category", F.lit("Unknown")).alias("category"),
                     F.coalesce("channel", F.lit("Unknown")).alias("channel"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count("converted").alias("known_outcome"),
                 F.sum(F.when(F.col("converted") == 1, 1).otherwise(0)).cast("long").alias("converted"),
                 F.sum(F.when(F.col("converted") == 0, value.cast(MONEY))).cast("double")
                 .alias("abandoned_value"))
            .select("category", "channel", "events", "known_outcome", "converted",
                    F.try_divide(F.col("converted").cast("double"), F.col("known_outcome"))
                    .alias("conversion_rate"),
                    F.coalesce("abandoned_value", F.lit(0.0)).alias("abandoned_value")))


def cart_abandonment(cart_events: DataFrame) -> DataFrame:
    """Share of cart events that did not become an order, per category and channel.

    Category and channel are taken as spelled, null as ``Unknown``; copies and
    shoppers who never bought count too. The rate is over events whose outcome
    is known, and null where none is.
    """
    return (cart_events
            .groupBy(F.coalesce("category", F.lit("Unknown")).alias("category"),
                     F.coalesce("channel", F.lit("Unknown")).alias("channel"))
            .agg(F.count(F.lit(1)).alias("events"), F.count("converted").alias("known"),
                 F.count_if(F.col("converted") != 1).alias("abandoned"))
            .withColumn("abandonment_rate", F.try_divide(F.col("abandoned").cast("double"), F.col("known"))))

"""Business KPI and report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import kpis as ops
from patronage.operators import rfm as rfm_ops
from patronage.plans.features import CLEAN_PURCHASES_SQL, current_feature_store
from patronage.plans.layout import layout_for
from patronage.plans.playbook import UNIFIED_CUSTOMERS_SQL, clv_residuals, unified
from patronage.plans.rfm import RFM_SEGMENTATION_SQL, RFM_TABLE_SQL, current_segments
from patronage.plans.features import BUILD_FEATURE_STORE_SQL
from patronage.sources import export_csv, read_cart_events, read_purchases

REPORTS = "reports"

# --- reference SQL (DuckDB) ---------------------------------------------------

#: Headline figures over all purchase rows.
BUSINESS_OVERVIEW_SQL = f"""
SELECT count(DISTINCT customer_id) AS customers, count(*) AS transactions,
       CAST(sum(amount_dec) AS DOUBLE) AS revenue,
       CAST(sum(amount_dec) AS DOUBLE) / count(*) AS avg_order_value
FROM ({CLEAN_PURCHASES_SQL})
"""

#: Share of customers with an is_repeat = 1 row.
REPEAT_RATE_SQL = """
SELECT count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (WHERE is_repeat = 1) AS repeat_customers,
       CAST(count(DISTINCT customer_id) FILTER (WHERE is_repeat = 1) AS DOUBLE)
         / count(DISTINCT customer_id) AS repeat_rate
FROM purchases
"""

#: Mean tenure in 30-day months and mean distinct orders.
ENGAGEMENT_SUMMARY_SQL = f"""
SELECT avg(tenure_days / 30.0) AS avg_tenure_months, avg(CAST(frequency AS DOUBLE)) AS avg_frequency
FROM ({RFM_TABLE_SQL})
"""

_RAW_AMOUNT = r"""CAST(CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'),
                                '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) ELSE 0 END
       AS DECIMAL(18,6))"""

#: Revenue per channel as spelled.
REVENUE_BY_CHANNEL_SQL = f"""
SELECT channel, CAST(sum({_RAW_AMOUNT}) AS DOUBLE) AS revenue
FROM purchases WHERE channel IS NOT NULL GROUP BY channel
"""

#: Revenue per category as spelled.
REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, CAST(sum({_RAW_AMOUNT}) AS DOUBLE) AS revenue
FROM purchases WHERE category IS NOT NULL GROUP BY category
"""

#: Revenue and rows per calendar month.
MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum({_RAW_AMOUNT}) AS DOUBLE) AS revenue, count(*) AS orders
FROM purchases WHERE order_date IS NOT NULL GROUP BY 1
"""

#: Revenue and rows per calendar month and channel.
MONTHLY_REVENUE_BY_CHANNEL_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, channel,
       CAST(sum({_RAW_AMOUNT}) AS DOUBLE) AS revenue, count(*) AS orders
FROM purchases WHERE order_date IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2
"""

#: Mean, median and 0.95 quantile of predicted CLV over the unified customers.
CLV_SUMMARY_SQL = f"""
SELECT count(*) AS customers, avg(predicted_clv) AS mean_clv,
       quantile_cont(predicted_clv, 0.5) AS median_clv,
       quantile_cont(predicted_clv, 0.95) AS p95_clv
FROM ({UNIFIED_CUSTOMERS_SQL})
"""


def histogram_sql(source: str, value: str, nbins: int) -> str:
    """Equal-width histogram of ``value`` over ``source`` with every bin present."""
    return f"""
WITH v AS (SELECT CAST({value} AS DOUBLE) AS x FROM ({source}) WHERE {value} IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
c AS (SELECT CASE WHEN b.hi = b.lo THEN 1
                  ELSE least(CAST(floor((x - b.lo) / ((b.hi - b.lo) / {nbins})) AS INTEGER) + 1, {nbins})
             END AS bin, count(*) AS n
      FROM v, b GROUP BY 1),
g AS (SELECT CAST(generate_series AS INTEGER) AS bin, lo, hi
      FROM b, generate_series(1, CASE WHEN hi = lo THEN 1 ELSE {nbins} END) WHERE lo IS NOT NULL)
SELECT g.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * ((hi - lo) / {nbins}) END AS bin_lo,
       CASE WHEN hi = lo THEN hi ELSE lo + g.bin * ((hi - lo) / {nbins}) END AS bin_hi,
       coalesce(c.n, 0) AS customers
FROM g LEFT JOIN c USING (bin)
"""


#: Predicted CLV in 40 bins.
CLV_HISTOGRAM_SQL = histogram_sql(UNIFIED_CUSTOMERS_SQL, "predicted_clv", 40)

#: Residuals (label minus published score) in 50 bins.
RESIDUAL_HISTOGRAM_SQL = histogram_sql(
    f"SELECT future_clv - predicted_clv AS residual FROM ({UNIFIED_CUSTOMERS_SQL})", "residual", 50)

#: Customers, subscriber share and churn rate per persona.
PERSONA_SUMMARY_SQL = f"""
SELECT persona, count(*) AS customers,
       round_even(avg(CAST(is_subscriber AS DOUBLE)) * 1000, 0) / 1000 AS subscriber_share,
       round_even(avg(CAST(is_churned AS DOUBLE)) * 1000, 0) / 1000 AS churn_rate
FROM ({BUILD_FEATURE_STORE_SQL}) GROUP BY persona
"""

#: One-row executive summary.
EXECUTIVE_SUMMARY_SQL = f"""
WITH o AS ({BUSINESS_OVERVIEW_SQL}),
f AS ({BUILD_FEATURE_STORE_SQL}),
p AS (SELECT persona FROM f GROUP BY persona ORDER BY count(*) DESC, persona LIMIT 1),
c AS (SELECT avg(CAST(is_churned AS DOUBLE)) AS churn_rate FROM f),
u AS (SELECT avg(predicted_clv) AS avg_clv FROM ({UNIFIED_CUSTOMERS_SQL})),
s AS (SELECT rfm_segment FROM ({RFM_SEGMENTATION_SQL}) GROUP BY rfm_segment
      ORDER BY count(*) DESC, rfm_segment LIMIT 1)
SELECT o.customers, o.transactions, o.revenue, o.avg_order_value,
       (SELECT persona FROM p) AS top_persona, c.churn_rate, u.avg_clv,
       coalesce((SELECT rfm_segment FROM s), 'Unknown') AS top_segment
FROM o, c, u
"""

#: Share of known cart outcomes that are no order.
CART_ABANDONMENT_SQL = """
SELECT coalesce(category, 'Unknown') AS category, coalesce(channel, 'Unknown') AS channel,
       count(*) AS events, count(converted) AS known,
       count(*) FILTER (WHERE converted <> 1) AS abandoned,
       count(*) FILTER (WHERE converted <> 1) / nullif(count(converted), 0) AS abandonment_rate
FROM cart_events GROUP BY 1, 2
"""

#: Cart events, conversions and abandoned value per category and channel.
CART_FUNNEL_SQL = """
SELECT coalesce(category, 'Unknown') AS category, coalesce(channel, 'Unknown') AS channel,
       count(*) AS events, count(converted) AS known_outcome,
       count(*) FILTER (WHERE converted = 1) AS converted,
       CAST(count(*) FILTER (WHERE converted = 1) AS DOUBLE)
         / nullif(count(converted), 0) AS conversion_rate,
       CAST(coalesce(sum(CAST(CASE WHEN NOT isnan(cart_value) THEN cart_value END AS DECIMAL(18,6)))
            FILTER (WHERE converted = 0), 0) AS DOUBLE) AS abandoned_value
FROM cart_events GROUP BY 1, 2
"""

# --- jobs ---------------------------------------------------------------------


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_purchases(spark, layout_for(spark, data_dir).table("purchases"))


def business_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers, purchase rows, revenue and mean order value."""
    return ops.business_overview(_purchases(spark, data_dir))


def approx_business_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """As business_overview, with a HyperLogLog++ distinct customer count (1% rsd)."""
    return ops.business_overview(_purchases(spark, data_dir), approximate_customers=True)


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers flagged as repeat buyers."""
    return ops.repeat_rate(_purchases(spark, data_dir))


def engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tenure in months and mean distinct orders per customer."""
    return ops.engagement_summary(rfm_ops.rfm_table(_purchases(spark, data_dir)))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per sales channel as the feed spells it."""
    return ops.revenue_by(_purchases(spark, data_dir), "channel")


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product category as the feed spells it."""
    return ops.revenue_by(_purchases(spark, data_dir), "category")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and rows per calendar month."""
    return ops.monthly_revenue(_purchases(spark, data_dir))


def monthly_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and rows per calendar month and channel."""
    return ops.monthly_revenue(_purchases(spark, data_dir), by_channel=True)


def clv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and 95th percentile of the published CLV scores."""
    return ops.clv_summary(unified(spark, data_dir))


def approx_clv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV summary with sketch quantiles (rank error at most 1/10000)."""
    return ops.clv_summary(unified(spark, data_dir), approximate=True)


def clv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted CLV in 40 equal-width bins."""
    return ops.histogram(unified(spark, data_dir), "predicted_clv", 40)


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals (label minus published score) in 50 equal-width bins."""
    return ops.histogram(clv_residuals(spark, data_dir), "residual", 50)


def cart_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart events, conversion rate and abandoned cart value per category and channel."""
    carts = read_cart_events(spark, layout_for(spark, data_dir).table("cart_events"))
    return ops.cart_funnel(carts)


def cart_abandonment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cart events that did not become an order, per category and channel."""
    carts = read_cart_events(spark, layout_for(spark, data_dir).table("cart_events"))
    return ops.cart_abandonment(carts)


def persona_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, subscriber share and churn rate per persona."""
    return ops.persona_summary(current_feature_store(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures with top persona, churn rate, mean CLV and top segment."""
    return ops.executive_summary(_purchases(spark, data_dir), current_feature_store(spark, data_dir),
                                 unified(spark, data_dir), current_segments(spark, data_dir))


def reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All report figures in one run, as one long table written as CSV.

    Rows are (report, item, metric, value): the business overview, customers
    per segment, the CLV summary, the persona summary and the executive
    summary's numbers. Text figures (top persona, top segment) are items of
    the executive report.
    """
    layout = layout_for(spark, data_dir)
    purchases = _purchases(spark, data_dir)
    features = current_feature_store(spark, data_dir)
    segments = current_segments(spark, data_dir)
    scored = unified(spark, data_dir)

    def melt(df: DataFrame, report: str, item: F.Column, metrics: list[str]) -> DataFrame:
        return df.select(F.lit(report).alias("report"), item.cast("string").alias("item"),
                         F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                      F.col(m).cast("double").alias("value"))
                                             for m in metrics])).alias("_m")
                         ).select("report", "item", "_m.metric", "_m.value")

    overview = ops.business_overview(purchases)
    seg = rfm_ops.segment_counts(segments)
    clv = ops.clv_summary(scored)
    persona = ops.persona_summary(features)
    execu = ops.executive_summary(purchases, features, scored, segments)
    parts = [
        melt(overview, "business", F.lit("all"),
             ["customers", "transactions", "revenue", "avg_order_value"]),
        melt(seg, "segments", F.col("rfm_segment"), ["customers"]),
        melt(clv, "clv", F.lit("all"), ["customers", "mean_clv", "median_clv", "p95_clv"]),
        melt(persona, "persona", F.col("persona"), ["customers", "subscriber_share", "churn_rate"]),
        melt(execu, "executive",
             F.concat_ws("|", F.col("top_persona"), F.col("top_segment")),
             ["customers", "transactions", "revenue", "avg_order_value", "churn_rate", "avg_clv"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    path = layout.output(REPORTS)
    export_csv(out.coalesce(1), path)
    return spark.read.schema("report string, item string, metric string, value double") \
        .option("header", True).csv(path)

"""Retention playbook, customer views and checks of the published CLV scores."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import key_hash
from patronage.operators import playbook as ops
from patronage.operators.ordered import materialize
from patronage.plans.features import BUILD_FEATURE_STORE_SQL, current_feature_store
from patronage.plans.layout import layout_for
from patronage.plans.rfm import RFM_SEGMENTATION_SQL, current_segments
from patronage.sources import read_clv_predictions, read_purchases, write_and_reload

PLAYBOOK = "retention_playbook"
DEFAULT_MODEL_VERSION = "v3"
DEFAULT_TOP_N = 50
DEFAULT_TIMELINE_CUSTOMER = 100000
DEFAULT_SAMPLE_SIZE = 2000
DEFAULT_SEED = 42

# --- reference SQL (DuckDB) ---------------------------------------------------


def unified_customers_sql(model_version: str = DEFAULT_MODEL_VERSION) -> str:
    """Segments, feature-store columns and the published score of one model version."""
    return f"""
WITH s AS ({RFM_SEGMENTATION_SQL}), f AS ({BUILD_FEATURE_STORE_SQL}),
p AS (SELECT customer_id, any_value(predicted_clv) AS predicted_clv FROM clv_predictions
      WHERE model_version = '{model_version}' AND predicted_clv IS NOT NULL GROUP BY customer_id)
SELECT s.*, f.tenure, f.category_diversity, f.channel_diversity, f.cross_sell_rate,
       f.cart_conversion_rate, f.future_clv, f.persona, f.is_subscriber, f.subscription_plan,
       f.is_churned, p.predicted_clv
FROM s JOIN f USING (customer_id) JOIN p USING (customer_id)
"""


#: The unified customer table for the latest model version.
UNIFIED_CUSTOMERS_SQL = unified_customers_sql()

_TIERED_SQL = f"""
WITH u AS ({UNIFIED_CUSTOMERS_SQL}),
q AS (SELECT quantile_cont(predicted_clv, 0.33) AS q33, quantile_cont(predicted_clv, 0.66) AS q66 FROM u)
SELECT u.*, CASE WHEN predicted_clv >= q66 THEN 'High' WHEN predicted_clv >= q33 THEN 'Medium'
                 ELSE 'Low' END AS value_tier
FROM u, q
"""

_COST = ("greatest(50, predicted_clv * CASE value_tier WHEN 'High' THEN 0.08 "
         "WHEN 'Medium' THEN 0.05 ELSE 0.02 END)")
_FACTOR = ("(CASE persona WHEN 'HighSpender' THEN 0.18 WHEN 'Loyalist' THEN 0.15 "
           "WHEN 'DealSeeker' THEN 0.10 ELSE 0.12 END "
           "* CASE WHEN is_churned = 1 THEN 0.6 ELSE 1.0 END)")
_ACTION = """CASE WHEN is_churned = 1 AND value_tier = 'High' THEN 'Win-back premium churned customer'
     WHEN rfm_segment = 'Champions' THEN 'Maintain loyalty & surprise-and-delight'
     WHEN rfm_segment = 'Loyal' THEN 'Upsell / cross-sell personalized bundles'
     WHEN rfm_segment = 'At Risk' THEN 'Targeted win-back with strong incentive'
     WHEN rfm_segment = 'Hibernating' THEN 'Reactivation email + soft discount'
     ELSE 'Standard lifecycle nurturing' END"""
_OFFER = """CASE WHEN persona = 'HighSpender' THEN 'Exclusive early-access + premium support'
     WHEN persona = 'Loyalist' THEN 'Tier upgrade / loyalty points booster'
     WHEN persona = 'DealSeeker' THEN 'Limited-time discount on frequently browsed category'
     WHEN is_subscriber = 1 THEN 'Bundle add-on offer for subscription users'
     WHEN value_tier = 'Low' THEN 'Light discount + content-driven engagement'
     ELSE 'Personalized recommendation email' END"""

#: Tier per scored customer.
VALUE_TIER_SQL = f"SELECT customer_id, predicted_clv, value_tier FROM ({_TIERED_SQL})"

#: Campaign cost per scored customer.
CAMPAIGN_COST_SQL = f"""
SELECT customer_id, value_tier, predicted_clv, {_COST} AS campaign_cost FROM ({_TIERED_SQL})
"""

#: Uplift and return per scored customer.
UPLIFT_ROI_SQL = f"""
SELECT customer_id, persona, is_churned, predicted_clv, {_COST} AS campaign_cost,
       predicted_clv * {_FACTOR} AS expected_uplift,
       predicted_clv * {_FACTOR} - {_COST} AS expected_roi
FROM ({_TIERED_SQL})
"""

#: Recommended action per scored customer.
RECOMMENDED_ACTION_SQL = f"""
SELECT customer_id, rfm_segment, value_tier, is_churned, {_ACTION} AS recommended_action
FROM ({_TIERED_SQL})
"""

#: Suggested offer per scored customer.
SUGGESTED_OFFER_SQL = f"""
SELECT customer_id, persona, is_subscriber, value_tier, {_OFFER} AS suggested_offer
FROM ({_TIERED_SQL})
"""

#: The retention playbook.
RETENTION_PLAYBOOK_SQL = f"""
SELECT customer_id, rfm_segment, value_tier, persona, is_subscriber, is_churned, predicted_clv,
       {_COST} AS campaign_cost, predicted_clv * {_FACTOR} AS expected_uplift,
       predicted_clv * {_FACTOR} - {_COST} AS expected_roi,
       {_ACTION} AS recommended_action, {_OFFER} AS suggested_offer
FROM ({_TIERED_SQL})
"""

#: Totals over the playbook.
PLAYBOOK_TOTALS_SQL = f"""
SELECT count(*) AS customers, sum(campaign_cost) AS total_cost,
       sum(expected_uplift) AS total_uplift, sum(expected_roi) AS total_roi
FROM ({RETENTION_PLAYBOOK_SQL})
"""

#: Totals per segment.
SEGMENT_PLAYBOOK_SUMMARY_SQL = f"""
SELECT rfm_segment, count(*) AS customers,
       count(*) FILTER (WHERE value_tier = 'High') AS high_tier,
       sum(campaign_cost) AS total_cost, sum(expected_uplift) AS total_uplift,
       sum(expected_roi) AS total_roi
FROM ({RETENTION_PLAYBOOK_SQL}) GROUP BY rfm_segment
"""

#: Customers, churned and mean CLV per persona and segment.
PERSONA_SEGMENT_MATRIX_SQL = f"""
SELECT persona, rfm_segment, count(*) AS customers,
       count(*) FILTER (WHERE is_churned = 1) AS churned, avg(predicted_clv) AS avg_clv
FROM ({UNIFIED_CUSTOMERS_SQL}) GROUP BY persona, rfm_segment
"""

#: The 50 highest predicted CLVs.
TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY predicted_clv DESC, customer_id) AS INTEGER) AS rank,
       customer_id, predicted_clv, rfm_segment, persona, total_revenue, frequency
FROM ({UNIFIED_CUSTOMERS_SQL})
ORDER BY predicted_clv DESC, customer_id LIMIT 50
"""

#: Profiles of all playbook customers.
CUSTOMER_360_SQL = f"""
SELECT customer_id, predicted_clv, total_revenue, frequency, value_tier,
       {_ACTION} AS recommended_action, {_OFFER} AS suggested_offer,
       {_COST} AS campaign_cost, predicted_clv * {_FACTOR} AS expected_uplift,
       predicted_clv * {_FACTOR} - {_COST} AS expected_roi
FROM ({_TIERED_SQL})
"""

#: Purchases of customer 100000 in time order.
CUSTOMER_TIMELINE_SQL = r"""
SELECT order_date, order_id,
       CAST(CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'),
                                     '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                 THEN CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6))
                 ELSE 0 END AS DOUBLE) AS amount,
       coalesce(category, 'Unknown') AS category, coalesce(channel, 'Unknown') AS channel
FROM purchases WHERE customer_id = 100000
ORDER BY order_date NULLS LAST, order_id
"""

#: Label, published score and residual per scored customer.
CLV_RESIDUALS_SQL = f"""
SELECT customer_id, future_clv AS y_true, predicted_clv AS y_pred,
       future_clv - predicted_clv AS residual
FROM ({UNIFIED_CUSTOMERS_SQL})
"""

#: Error of the published scores.
CLV_REGRESSION_METRICS_SQL = f"""
WITH r AS ({CLV_RESIDUALS_SQL}),
m AS (SELECT avg(y_true) AS mu FROM r)
SELECT count(*) AS n, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
       CASE WHEN sum((y_true - mu) * (y_true - mu)) = 0
            THEN CASE WHEN sum(residual * residual) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(residual * residual) / sum((y_true - mu) * (y_true - mu)) END AS r2
FROM r, m
"""

_HASH = ("CAST(('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE)"
         " / 4294967296.0")

#: Seeded sample of 2000 residual rows.
EVALUATION_SAMPLE_SQL = f"""
SELECT customer_id, y_true, y_pred, residual FROM ({CLV_RESIDUALS_SQL})
ORDER BY {_HASH}, customer_id LIMIT 2000
"""

#: Least-squares line of predicted on actual.
CALIBRATION_LINE_SQL = f"""
SELECT count(*) AS n, regr_slope(y_pred, y_true) AS slope, regr_intercept(y_pred, y_true) AS intercept,
       min(y_true) AS x_min, max(y_true) AS x_max
FROM ({CLV_RESIDUALS_SQL})
"""

# --- jobs ---------------------------------------------------------------------


def unified(spark: SparkSession, data_dir: str,
            model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Segments, feature-store columns and the published score of ``model_version``."""
    layout = layout_for(spark, data_dir)
    scores = ops.latest_scores(read_clv_predictions(spark, layout.table("clv_predictions")),
                               model_version)
    return ops.unified_customers(current_segments(spark, data_dir),
                                 current_feature_store(spark, data_dir), scores)


def unified_customers(spark: SparkSession, data_dir: str,
                      model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """One row per scored buyer: segments, features, status and the score of one model version."""
    return unified(spark, data_dir, model_version)


def _tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_tiers(materialize(unified(spark, data_dir)))


def value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """High, Medium and Low value tiers at the 0.33 and 0.66 CLV quantiles."""
    return _tiered(spark, data_dir).select("customer_id", "predicted_clv", "value_tier")


def campaign_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier-dependent share of predicted CLV, at least 50."""
    t = _tiered(spark, data_dir)
    return t.select("customer_id", "value_tier", "predicted_clv",
                    ops.campaign_cost(F.col("predicted_clv"), F.col("value_tier")).alias("campaign_cost"))


def uplift_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected uplift from persona and churn, and its return net of cost."""
    pb = retention_playbook(spark, data_dir, ordered=False)
    return pb.select("customer_id", "persona", "is_churned", "predicted_clv", "campaign_cost",
                     "expected_uplift", "expected_roi")


def recommended_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """One retention action per customer by first-match rules."""
    pb = retention_playbook(spark, data_dir, ordered=False)
    return pb.select("customer_id", "rfm_segment", "value_tier", "is_churned", "recommended_action")


def suggested_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One offer per customer by first-match rules."""
    pb = retention_playbook(spark, data_dir, ordered=False)
    return pb.select("customer_id", "persona", "is_subscriber", "value_tier", "suggested_offer")


def retention_playbook(spark: SparkSession, data_dir: str, ordered: bool = True,
                       model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    return ops.retention_playbook(unified(spark, data_dir, model_version), ordered=ordered)


def retention_playbook_job(spark: SparkSession, data_dir: str,
                           model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """The costed retention playbook, written as a table, highest CLV first."""
    layout = layout_for(spark, data_dir)
    playbook = retention_playbook(spark, data_dir, ordered=False, model_version=model_version)
    written = write_and_reload(playbook, layout.output(PLAYBOOK))
    return written.orderBy(F.desc("predicted_clv"), F.asc("customer_id"))


def playbook_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost, uplift and return over the playbook."""
    return ops.playbook_totals(retention_playbook(spark, data_dir, ordered=False))


def segment_playbook_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playbook customers, high-tier count, cost, uplift and return per segment."""
    return ops.segment_playbook_summary(retention_playbook(spark, data_dir, ordered=False))


def persona_segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churned customers and mean CLV per persona and segment."""
    return ops.persona_segment_matrix(unified(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n customers with the highest predicted CLV."""
    if not 10 <= n <= 200:
        raise ValueError("n must lie between 10 and 200")
    return ops.top_customers(unified(spark, data_dir), n)


def customer_360(spark: SparkSession, data_dir: str,
                 customer_ids: Iterable[int] | None = None) -> DataFrame:
    """Profiles of the requested customers (all by default) from the whole playbook."""
    uni = materialize(unified(spark, data_dir))
    playbook = ops.retention_playbook(uni, ordered=False)
    return ops.customer_360(uni, playbook, customer_ids)


def customer_timeline(spark: SparkSession, data_dir: str,
                      customer_id: int = DEFAULT_TIMELINE_CUSTOMER) -> DataFrame:
    """All purchases of one customer in time order."""
    purchases = read_purchases(spark, layout_for(spark, data_dir).table("purchases"))
    return ops.customer_timeline(purchases, customer_id)


def clv_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, published score and their difference per scored customer."""
    return unified(spark, data_dir).select(
        "customer_id", F.col("future_clv").alias("y_true"), F.col("predicted_clv").alias("y_pred"),
        (F.col("future_clv") - F.col("predicted_clv")).alias("residual"))


def regression_metrics(residuals: DataFrame) -> DataFrame:
    """n, MAE, RMSE and R-squared (1 - SSE/SST; 1 or 0 for a constant label)."""
    stats = residuals.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("residual")).alias("mae"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
        F.sum(F.col("residual") * F.col("residual")).alias("_sse"),
        (F.var_pop("y_true") * F.count(F.lit(1))).alias("_sst"))
    r2 = (F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0))
          .otherwise(1 - F.col("_sse") / F.col("_sst")))
    return stats.select("n", "mae", "rmse", r2.alias("r2"))


def clv_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R-squared of the published scores against the label."""
    return regression_metrics(clv_residuals(spark, data_dir))


def sample_by_hash(df: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """The ``size`` rows with the smallest seeded key hash (ties by customer_id)."""
    return df.orderBy(key_hash("customer_id", seed), F.asc("customer_id")).limit(size)


def evaluation_sample(spark: SparkSession, data_dir: str, size: int = DEFAULT_SAMPLE_SIZE,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded, reproducible sample of at most ``size`` residual rows."""
    return sample_by_hash(clv_residuals(spark, data_dir), size, seed)


def calibration(residuals: DataFrame) -> DataFrame:
    """Least-squares line of y_pred on y_true and the range of y_true."""
    return residuals.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y_pred", "y_true").alias("slope"),
        F.regr_intercept("y_pred", "y_true").alias("intercept"),
        F.min("y_true").alias("x_min"), F.max("y_true").alias("x_max"))


def calibration_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration line of published scores against the realised label."""
    return calibration(clv_residuals(spark, data_dir))

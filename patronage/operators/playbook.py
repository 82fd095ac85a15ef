"""The unified customer table and the costed retention playbook.

All inputs are per-customer tables joined on their key. The only global
figures are the two tier thresholds, exact quantiles of the predicted CLV,
which reach the rows as scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.features import amount_of
from patronage.operators.ordered import exact_quantiles, materialize

#: Feature-store columns that the unified table takes next to the RFM table.
FEATURE_COLUMNS = ("tenure", "category_diversity", "channel_diversity", "cross_sell_rate",
                   "cart_conversion_rate", "future_clv", "persona", "is_subscriber",
                   "subscription_plan", "is_churned")

#: Tier thresholds: quantiles of predicted CLV.
TIER_QUANTILES = (0.33, 0.66)
#: Campaign cost as a share of predicted CLV per tier, and its floor.
TIER_COST_RATE = {"High": 0.08, "Medium": 0.05, "Low": 0.02}
MIN_CAMPAIGN_COST = 50.0
#: Uplift factor per persona (exact, case-sensitive match) and for everyone else.
PERSONA_UPLIFT = {"HighSpender": 0.18, "Loyalist": 0.15, "DealSeeker": 0.10}
DEFAULT_UPLIFT = 0.12
#: Multiplier of the uplift factor for churned customers.
CHURNED_UPLIFT_FACTOR = 0.6

#: Recommended actions, in rule order.
ACTION_WIN_BACK_PREMIUM = "Win-back premium churned customer"
ACTION_CHAMPIONS = "Maintain loyalty & surprise-and-delight"
ACTION_LOYAL = "Upsell / cross-sell personalized bundles"
ACTION_AT_RISK = "Targeted win-back with strong incentive"
ACTION_HIBERNATING = "Reactivation email + soft discount"
ACTION_DEFAULT = "Standard lifecycle nurturing"

#: Suggested offers per persona (exact match), in rule order, then the fallbacks.
PERSONA_OFFERS = {
    "HighSpender": "Exclusive early-access + premium support",
    "Loyalist": "Tier upgrade / loyalty points booster",
    "DealSeeker": "Limited-time discount on frequently browsed category",
}
OFFER_SUBSCRIBER = "Bundle add-on offer for subscription users"
OFFER_LOW_TIER = "Light discount + content-driven engagement"
OFFER_DEFAULT = "Personalized recommendation email"

PLAYBOOK_COLUMNS = ("customer_id", "rfm_segment", "value_tier", "persona", "is_subscriber",
                    "is_churned", "predicted_clv", "campaign_cost", "expected_uplift",
                    "expected_roi", "recommended_action", "suggested_offer")


def latest_scores(predictions: DataFrame, model_version: str = "v3") -> DataFrame:
    """One non-null published score per customer for ``model_version``.

    A customer's repeated rows for one version are identical copies.
    """
    return (predictions.where((F.col("model_version") == model_version)
                              & F.col("predicted_clv").isNotNull())
            .select("customer_id", "predicted_clv")
            .dropDuplicates(["customer_id"]))


def unified_customers(segments: DataFrame, features: DataFrame, scores: DataFrame) -> DataFrame:
    """RFM segments, feature-store columns and the CLV score of each scored buyer.

    Inner joins: a customer must have a segment, a feature row and a score.
    The RFM table's values win where names overlap.
    """
    feats = features.select("customer_id", *FEATURE_COLUMNS)
    return (segments.join(feats, "customer_id", "inner")
            .join(scores.select("customer_id", "predicted_clv"), "customer_id", "inner"))


def tier_thresholds(scored: DataFrame, value: str = "predicted_clv") -> tuple[Column, Column]:
    """Scalar subqueries: the 0.33 and 0.66 quantiles of ``value``."""
    q = exact_quantiles(scored, value, TIER_QUANTILES)
    return (q.select(F.col("quantiles")[0]).scalar(), q.select(F.col("quantiles")[1]).scalar())


def value_tier(clv: Column, q33: Column, q66: Column) -> Column:
    """High at or above q66, Medium at or above q33, else Low (ties go up)."""
    return (F.when(clv >= q66, "High").when(clv >= q33, "Medium").otherwise("Low"))


def campaign_cost(clv: Column, tier: Column, rates: Mapping[str, float] = TIER_COST_RATE,
                  floor: float = MIN_CAMPAIGN_COST) -> Column:
    rate = F.lit(0.0)
    chain = None
    for name, r in rates.items():
        chain = (F.when(tier == name, F.lit(r)) if chain is None
                 else chain.when(tier == name, F.lit(r)))
    rate = chain.otherwise(F.lit(0.0)) if chain is not None else rate
    return F.greatest(F.lit(floor), clv * rate)


def uplift_factor(persona: Column, churned: Column,
                  factors: Mapping[str, float] = PERSONA_UPLIFT,
                  default: float = DEFAULT_UPLIFT,
                  churn_factor: float = CHURNED_UPLIFT_FACTOR) -> Column:
    chain = None
    for name, f in factors.items():
        chain = (F.when(persona == name, F.lit(f)) if chain is None
                 else chain.when(persona == name, F.lit(f)))
    base = chain.otherwise(F.lit(default)) if chain is not None else F.lit(default)
    return base * F.when(churned == 1, F.lit(churn_factor)).otherwise(F.lit(1.0))


def recommended_action(churned: Column, tier: Column, segment: Column) -> Column:
    return (F.when((churned == 1) & (tier == "High"), ACTION_WIN_BACK_PREMIUM)
            .when(segment == "Champions", ACTION_CHAMPIONS)
            .when(segment == "Loyal", ACTION_LOYAL)
            .when(segment == "At Risk", ACTION_AT_RISK)
            .when(segment == "Hibernating", ACTION_HIBERNATING)
            .otherwise(ACTION_DEFAULT))


def suggested_offer(persona: Column, subscriber: Column, tier: Column,
                    offers: Mapping[str, str] = PERSONA_OFFERS) -> Column:
    chain = None
    for name, text in offers.items():
        chain = (F.when(persona == name, text) if chain is None
                 else chain.when(persona == name, text))
    tail = [(subscriber == 1, OFFER_SUBSCRIBER), (tier == "Low", OFFER_LOW_TIER)]
    for cond, text in tail:
        chain = F.when(cond, text) if chain is None else chain.when(cond, text)
    return chain.otherwise(OFFER_DEFAULT)


def with_tiers(unified: DataFrame) -> DataFrame:
    """``unified`` with value_tier from population-wide thresholds."""
    q33, q66 = tier_thresholds(unified)
    return unified.withColumn("value_tier", value_tier(F.col("predicted_clv"), q33, q66))


def retention_playbook(unified: DataFrame, ordered: bool = True) -> DataFrame:
    """Tier, cost, uplift, return, action and offer per customer.

    Sorted by predicted CLV descending, then customer_id, when ``ordered``.
    """
    unified = materialize(unified)
    tiered = with_tiers(unified)
    tier, clv = F.col("value_tier"), F.col("predicted_clv")
    cost = campaign_cost(clv, tier)
    uplift = clv * uplift_factor(F.col("persona"), F.col("is_churned"))
    out = tiered.select(
        "customer_id", "rfm_segment", "value_tier", "persona", "is_subscriber", "is_churned",
        "predicted_clv", cost.alias("campaign_cost"), uplift.alias("expected_uplift"),
        (uplift - cost).alias("expected_roi"),
        recommended_action(F.col("is_churned"), tier, F.col("rfm_segment")).alias("recommended_action"),
        suggested_offer(F.col("persona"), F.col("is_subscriber"), tier).alias("suggested_offer"))
    if ordered:
        out = out.orderBy(F.desc("predicted_clv"), F.asc("customer_id"))
    return out


def playbook_totals(playbook: DataFrame) -> DataFrame:
    return playbook.agg(F.count(F.lit(1)).alias("customers"),
                        F.sum("campaign_cost").alias("total_cost"),
                        F.sum("expected_uplift").alias("total_uplift"),
                        F.sum("expected_roi").alias("total_roi"))


def segment_playbook_summary(playbook: DataFrame) -> DataFrame:
    return playbook.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.when(F.col("value_tier") == "High", 1).otherwise(0)).cast("long").alias("high_tier"),
        F.sum("campaign_cost").alias("total_cost"),
        F.sum("expected_uplift").alias("total_uplift"),
        F.sum("expected_roi").alias("total_roi"))


def persona_segment_matrix(unified: DataFrame) -> DataFrame:
    return unified.groupBy("persona", "rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.when(F.col("is_churned") == 1, 1).otherwise(0)).cast("long").alias("churned"),
        F.avg("predicted_clv").alias("avg_clv"))


def top_customers(unified: DataFrame, n: int = 50) -> DataFrame:
    """The n highest predicted CLVs (ties by smaller customer_id), ranked from 1."""
    if not 1 <= n:
        raise ValueError("n must be positive")
    top = unified.orderBy(F.desc("predicted_clv"), F.asc("customer_id")).limit(n)
    w = Window.orderBy(F.desc("predicted_clv"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id",
                      "predicted_clv", "rfm_segment", "persona", "total_revenue", "frequency")


def customer_360(unified: DataFrame, playbook: DataFrame,
                 customer_ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Profile rows for the requested customers, from population-wide tiers."""
    prof = playbook.select(
        "customer_id", "value_tier", "recommended_action", "suggested_offer",
        "campaign_cost", "expected_uplift", "expected_roi").join(
        unified.select("customer_id", "predicted_clv", "total_revenue", "frequency"),
        "customer_id")
    if customer_ids is not None:
        wanted = customer_ids if isinstance(customer_ids, DataFrame) else \
            unified.sparkSession.createDataFrame([(int(i),) for i in customer_ids], "customer_id long")
        prof = prof.join(wanted.select("customer_id").distinct(), "customer_id", "left_semi")
    return prof.select("customer_id", "predicted_clv", "total_revenue", "frequency",
                       "value_tier", "recommended_action", "suggested_offer",
                       "campaign_cost", "expected_uplift", "expected_roi")


def customer_timeline(purchases: DataFrame, customer_id: int) -> DataFrame:
    """All purchases of one customer in time order (the filter reaches the scan)."""
    rows = purchases.where(F.col("customer_id") == F.lit(customer_id).cast("long"))
    return rows.select(
        "order_date", "order_id", amount_of(rows).cast("double").alias("amount"),
        F.coalesce("category", F.lit("Unknown")).alias("category"),
        F.coalesce("channel", F.lit("Unknown")).alias("channel"),
    ).orderBy(F.asc_nulls_last("order_date"), F.asc("order_id"))


def forecast_vs_published(unified: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per RFM segment: the in-house forecast against the published score.

    ``forecast`` holds customer_id and the model's predicted_clv; only
    customers present in both tables count. The gap is forecast minus
    published.
    """
    both = unified.select("customer_id", "rfm_segment",
                          F.col("predicted_clv").alias("_published")).join(
        forecast.select("customer_id", F.col("predicted_clv").alias("_forecast")), "customer_id")
    gap = F.col("_forecast") - F.col("_published")
    return both.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("_forecast").alias("avg_forecast_clv"),
        F.avg("_published").alias("avg_published_clv"),
        F.avg(gap).alias("mean_gap"),
        F.avg(F.abs(gap)).alias("mean_abs_gap"))

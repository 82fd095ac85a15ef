"""Feature and prediction drift: PSI, two-sample KS, overlays and scenarios.

Both samples are stacked into one long table (side, feature, value) so that
every feature shares one plan: one quantile computation for all (side,
feature) groups, one conditional-count aggregate for the buckets and one
prefix-sum pass for the empirical CDFs. Values are collapsed to distinct
(feature, value) pairs before the CDF is accumulated, so heavily tied
features (flags, day counts) cost almost nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import key_hash, ks_p_value, number_or_zero, psi_term
from patronage.operators.ordered import exact_quantiles, prefix_sums
from patronage.schemas import MODEL_FEATURES

BASELINE = "baseline"
CURRENT = "current"
DECILES = [i / 10 for i in range(11)]
#: Alert thresholds of the drift report.
PSI_ALERT = 0.2
KS_P_ALERT = 0.05
#: Thresholds that trigger retraining (PSI deliberately above the alert level).
PSI_RETRAIN = 0.25
KS_P_RETRAIN = 0.05
DRIFT = "Drift"
NO_DRIFT = "No Drift"
UNKNOWN = "Unknown"


def stack_samples(baseline: DataFrame, current: DataFrame,
                  features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """(side, feature, value) rows; a missing column, null, NaN or non-number is 0."""
    def long(df: DataFrame, side: str) -> DataFrame:
        items = [F.struct(F.lit(f).alias("feature"),
                          (number_or_zero(f) if f in df.columns else F.lit(0.0)).alias("value"))
                 for f in features]
        return df.select(F.lit(side).alias("side"), F.explode(F.array(*items)).alias("_s")) \
                 .select("side", "_s.feature", "_s.value")
    return long(baseline, BASELINE).unionByName(long(current, CURRENT))


def _psi_from_shares(shares: DataFrame) -> DataFrame:
    """shares: (side, feature, bucket, share) -> (feature, psi)."""
    paired = shares.groupBy("feature", "bucket").agg(
        F.max(F.when(F.col("side") == BASELINE, F.col("share"))).alias("_b"),
        F.max(F.when(F.col("side") == CURRENT, F.col("share"))).alias("_c"))
    terms = paired.select("feature", "bucket", psi_term(
        F.coalesce("_b", F.lit(0.0)), F.coalesce("_c", F.lit(0.0))).alias("_t"))
    # Add the terms in bucket order (at most a few dozen per feature), so the
    # same samples always give the same PSI whatever the shuffle order.
    ordered = F.array_sort(F.collect_list(F.struct("bucket", "_t")))
    return terms.groupBy("feature").agg(
        F.aggregate(ordered, F.lit(0.0), lambda acc, x: acc + x["_t"]).alias("psi"))


def psi_own_bins(samples: DataFrame, buckets: int = 10) -> DataFrame:
    """PSI with each side cut at its own quantiles into closed intervals.

    A value on an edge counts in both neighbouring buckets, so shares can sum
    past 1; without ties a pure shift gives a PSI near 0.
    """
    probs = [i / buckets for i in range(buckets + 1)]
    edges = exact_quantiles(samples, "value", probs, by=["side", "feature"])
    joined = samples.join(F.broadcast(edges), ["side", "feature"])
    q = F.col("quantiles")
    counts = joined.groupBy("side", "feature").agg(
        F.first("n").alias("n"),
        *[F.sum(F.when(F.col("value").between(q[i], q[i + 1]), 1).otherwise(0)).alias(f"_c{i}")
          for i in range(buckets)])
    shares = counts.select("side", "feature", F.posexplode(F.array(*[
        F.col(f"_c{i}") / F.col("n") for i in range(buckets)])).alias("bucket", "share"))
    return _psi_from_shares(shares)


def psi_baseline_bins(samples: DataFrame, buckets: int = 10) -> DataFrame:
    """PSI with both sides cut at the baseline's inner quantiles, open ends.

    Bucket j holds e(j-1) < x <= e(j); buckets are disjoint and can be empty.
    """
    inner = [i / buckets for i in range(1, buckets)]
    edges = (exact_quantiles(samples.where(F.col("side") == BASELINE), "value", inner,
                             by=["feature"]).select("feature", F.col("quantiles").alias("_e")))
    tagged = samples.join(F.broadcast(edges), "feature").select(
        "side", "feature",
        (F.size(F.filter("_e", lambda e: e < F.col("value"))) + 1).alias("bucket"))
    counts = tagged.groupBy("side", "feature", "bucket").agg(F.count(F.lit(1)).alias("_c"))
    sizes = samples.groupBy("side", "feature").agg(F.count(F.lit(1)).alias("_n"))
    grid = sizes.select("side", "feature", "_n",
                        F.explode(F.sequence(F.lit(1), F.lit(buckets))).alias("bucket"))
    shares = grid.join(counts, ["side", "feature", "bucket"], "left").select(
        "side", "feature", "bucket",
        (F.coalesce(F.col("_c"), F.lit(0)) / F.col("_n")).alias("share"))
    return _psi_from_shares(shares)


def ks_two_sample(samples: DataFrame) -> DataFrame:
    """Two-sided two-sample KS statistic and large-sample p-value per feature.

    D = max over values of |F_b(x) - F_c(x)|, evaluated at every distinct
    value with exact tie handling.
    """
    is_b = F.when(F.col("side") == BASELINE, 1).otherwise(0)
    distinct = samples.groupBy("feature", "value").agg(
        F.sum(is_b).cast("long").alias("cb"),
        F.sum(1 - is_b).cast("long").alias("cc"))
    sizes = samples.groupBy("feature").agg(
        F.sum(is_b).cast("long").alias("n_baseline"),
        F.sum(1 - is_b).cast("long").alias("n_current"))
    cdf = prefix_sums(distinct, order=["value"], sums=["cb", "cc"], by=["feature"])
    gaps = cdf.join(F.broadcast(sizes), "feature").select(
        "feature",
        F.abs(F.col("cum_cb") / F.col("n_baseline") - F.col("cum_cc") / F.col("n_current")).alias("_d"))
    stat = gaps.groupBy("feature").agg(F.max("_d").alias("ks_stat"))
    out = sizes.join(stat, "feature")
    return out.select("feature", "n_baseline", "n_current", "ks_stat",
                      ks_p_value(F.col("ks_stat"), F.col("n_baseline"), F.col("n_current"))
                      .alias("ks_p_value"))


def drift_verdict(psi: Column, p: Column, psi_threshold: float = PSI_ALERT,
                  p_threshold: float = KS_P_ALERT) -> Column:
    return F.when((psi > psi_threshold) | (p < p_threshold), DRIFT).otherwise(NO_DRIFT)


def feature_drift(baseline: DataFrame, current: DataFrame,
                  features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """psi (own bins), ks_stat, ks_p_value and the verdict per feature."""
    samples = stack_samples(baseline, current, features)
    psi = psi_own_bins(samples)
    ks = ks_two_sample(samples)
    return psi.join(ks, "feature").select(
        "feature", "psi", "ks_stat", "ks_p_value",
        drift_verdict(F.col("psi"), F.col("ks_p_value")).alias("drift"))


def drift_flags(drift: DataFrame, psi_threshold: float = PSI_ALERT,
                ks_p_threshold: float = KS_P_ALERT) -> DataFrame:
    """Re-judge the verdict under the caller's thresholds; rank by PSI.

    The ranking window runs over one row per feature.
    """
    w = Window.orderBy(F.desc("psi"), F.asc("feature"))
    return drift.select(
        "feature", "psi", "ks_stat", "ks_p_value", "drift",
        drift_verdict(F.col("psi"), F.col("ks_p_value"), psi_threshold, ks_p_threshold).alias("overall"),
        F.row_number().over(w).cast("int").alias("rank"))


def distribution_overlay(samples: DataFrame, feature: str = "monetary",
                         nbins: int = 40) -> DataFrame:
    """Per side and shared equal-width bin: count and density count / (n width)."""
    values = samples.where(F.col("feature") == feature)
    bounds = values.agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(nbins))
    single = hi == lo
    bin_of = F.when(single, F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - lo) / width) + 1, F.lit(nbins))).cast("int")
    counts = values.groupBy("side", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("_c"))
    sizes = values.groupBy("side").agg(F.count(F.lit(1)).alias("_n"))
    last = F.when(single, F.lit(1)).otherwise(F.lit(nbins))
    sides = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.array(F.lit(BASELINE), F.lit(CURRENT))).alias("side"))
    grid = sides.select("side", F.explode(F.sequence(F.lit(1), last)).alias("bin"))
    out = grid.join(counts, ["side", "bin"], "left").join(F.broadcast(sizes), "side", "left")
    count = F.coalesce(F.col("_c"), F.lit(0)).cast("long")
    return out.select(
        "side", F.col("bin").cast("int").alias("bin"),
        F.when(single, lo).otherwise(lo + (F.col("bin") - 1) * width).alias("bin_lo"),
        F.when(single, hi).otherwise(lo + F.col("bin") * width).alias("bin_hi"),
        count.alias("count"),
        F.when(single, F.lit(None).cast("double"))
        .otherwise(count / (F.col("_n") * width)).alias("density"))


def shock_scenario(features: DataFrame, intensity: float = 0.2, seed: int = 42) -> DataFrame:
    """What-if shock: spend up, recency and channels down, a seeded churn share.

    Returns new rows; the input is never modified.
    """
    i = float(intensity)
    u = key_hash("customer_id", seed)
    return features.withColumns({
        "recency": F.col("recency") * (1 - 0.5 * i),
        "monetary": F.col("monetary") * (1 + i),
        "total_revenue": F.col("total_revenue") * (1 + 0.8 * i),
        "channel_diversity": F.col("channel_diversity").cast("double") * (1 - i),
        "cart_conversion_rate": F.col("cart_conversion_rate") * (1 + i),
        "is_churned": F.when(u < 0.1 + i, F.lit(1)).otherwise(F.col("is_churned")).cast("int"),
    })


def gradual_scenario(features: DataFrame, monetary: float = 1.01, total_revenue: float = 1.02,
                     category_diversity: float = 0.95, churn_share: float = 0.05,
                     seed: int = 42) -> DataFrame:
    """What-if gradual drift: one factor per column and a small seeded churn share."""
    u = key_hash("customer_id", seed)
    return features.withColumns({
        "monetary": F.col("monetary") * monetary,
        "total_revenue": F.col("total_revenue") * total_revenue,
        "category_diversity": F.col("category_diversity").cast("double") * category_diversity,
        "is_churned": F.when(u < churn_share, F.lit(1)).otherwise(F.col("is_churned")).cast("int"),
    })


def prediction_drift(baseline_pred: DataFrame, current_pred: DataFrame,
                     column: str = "log_prediction") -> DataFrame:
    """PSI (own bins) and KS of two prediction samples, as one row.

    When a statistic cannot be computed (an empty side) it is null and the
    verdict is ``Unknown``; see :func:`unknown_prediction_drift` for the
    no-model case.
    """
    b = baseline_pred.select(F.lit(BASELINE).alias("side"), F.lit("prediction").alias("feature"),
                             F.col(column).cast("double").alias("value"))
    c = current_pred.select(F.lit(CURRENT).alias("side"), F.lit("prediction").alias("feature"),
                            F.col(column).cast("double").alias("value"))
    samples = b.unionByName(c)
    psi = psi_own_bins(samples)
    ks = ks_two_sample(samples)
    row = psi.join(ks, "feature", "full")
    return row.select(
        "psi", "ks_stat", "ks_p_value",
        F.when(F.col("psi").isNull() | F.col("ks_p_value").isNull(), F.lit(UNKNOWN))
        .otherwise(drift_verdict(F.col("psi"), F.col("ks_p_value"))).alias("drift"))


def unknown_prediction_drift(spark) -> DataFrame:
    """The prediction drift row when there is no model to score with."""
    return spark.createDataFrame(
        [(None, None, None, UNKNOWN)],
        "psi double, ks_stat double, ks_p_value double, drift string")


def retrain_decision(drift_row: DataFrame, psi_threshold: float = PSI_RETRAIN,
                     p_threshold: float = KS_P_RETRAIN) -> DataFrame:
    """Whether to retrain, with the reason in words.

    Retrain when PSI exceeds ``psi_threshold`` or the KS p-value is below
    ``p_threshold``, and whenever a statistic is missing (no model yet).
    """
    psi, p = F.col("psi"), F.col("ks_p_value")
    missing = psi.isNull() | p.isNull()
    psi_hit = psi > psi_threshold
    p_hit = p < p_threshold
    psi_text = F.when(psi_hit, F.format_string(f"psi=%.4f > {psi_threshold:g}", psi))
    p_text = F.when(p_hit, F.format_string(f"ks_p=%.6f < {p_threshold:g}", p))
    reason = (F.when(missing, F.lit("no model or drift statistics"))
              .when(psi_hit | p_hit, F.concat_ws("; ", psi_text, p_text))
              .otherwise(F.lit("No significant drift")))
    return drift_row.select((missing | psi_hit | p_hit).alias("retrain"), reason.alias("reason"),
                            "psi", "ks_p_value")

"""Drift monitoring, the drift baseline and model retraining on drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import drift as ops
from patronage.operators import model as model_ops
from patronage.operators.features import align_features
from patronage.operators.ordered import materialize
from patronage.plans.features import BUILD_FEATURE_STORE_SQL, current_feature_store
from patronage.plans.layout import layout_for
from patronage.plans.model import model_path, require_model, train_and_register
from patronage.schemas import MODEL_FEATURES
from patronage.sources import (
    export_csv,
    read_feature_snapshot,
    read_table,
    save_baseline,
    table_exists,
    write_and_reload,
)

BASELINE = "baseline"
BASELINE_BACKUP = "baseline_backup"
DRIFT_REPORT = "drift_report"
DRIFT_REPORT_CSV = "drift_report_csv"

# --- reference SQL (DuckDB) ---------------------------------------------------


def _stack_sql() -> str:
    parts = []
    for side, source in (("baseline", "feature_snapshot"),
                         ("current", f"({BUILD_FEATURE_STORE_SQL})")):
        for f in MODEL_FEATURES:
            parts.append(
                f"SELECT '{side}' AS side, '{f}' AS feature, "
                f"coalesce(CASE WHEN isnan(CAST({f} AS DOUBLE)) THEN 0 ELSE CAST({f} AS DOUBLE) END, 0)"
                f" AS value FROM {source}")
    return "\nUNION ALL\n".join(parts)


#: Both samples stacked as (side, feature, value).
DRIFT_SAMPLES_SQL = _stack_sql()

_DECILES = "[0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]"

#: PSI with each side cut at its own deciles (closed intervals).
PSI_OWN_BINS_SQL = f"""
WITH s AS ({DRIFT_SAMPLES_SQL}),
e AS (SELECT side, feature, quantile_cont(value, {_DECILES}) AS q, count(*) AS n
      FROM s GROUP BY side, feature),
b AS (SELECT e.side, e.feature, i,
             greatest(count(s.value) FILTER (WHERE s.value BETWEEN e.q[i + 1] AND e.q[i + 2])
                      / any_value(e.n), 0.0001) AS share
      FROM e CROSS JOIN range(10) r(i) JOIN s ON s.side = e.side AND s.feature = e.feature
      GROUP BY e.side, e.feature, i)
SELECT bb.feature,
       list_sum(list((bb.share - cc.share) * ln(bb.share / cc.share) ORDER BY bb.i)) AS psi
FROM b bb JOIN b cc ON bb.feature = cc.feature AND bb.i = cc.i
WHERE bb.side = 'baseline' AND cc.side = 'current'
GROUP BY bb.feature
"""

#: PSI with both sides cut at the baseline's inner deciles.
PSI_BASELINE_BINS_SQL = f"""
WITH s AS ({DRIFT_SAMPLES_SQL}),
e AS (SELECT feature, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q
      FROM s WHERE side = 'baseline' GROUP BY feature),
t AS (SELECT s.side, s.feature, len(list_filter(e.q, lambda x: x < s.value)) + 1 AS bucket
      FROM s JOIN e USING (feature)),
n AS (SELECT side, feature, count(*) AS n FROM s GROUP BY side, feature),
g AS (SELECT n.side, n.feature, n.n, r.bucket FROM n CROSS JOIN range(1, 11) r(bucket)),
c AS (SELECT side, feature, bucket, count(*) AS c FROM t GROUP BY side, feature, bucket),
sh AS (SELECT g.side, g.feature, g.bucket, greatest(coalesce(c.c, 0) / g.n, 0.0001) AS share
       FROM g LEFT JOIN c USING (side, feature, bucket))
SELECT bb.feature,
       list_sum(list((bb.share - cc.share) * ln(bb.share / cc.share) ORDER BY bb.bucket)) AS psi
FROM sh bb JOIN sh cc ON bb.feature = cc.feature AND bb.bucket = cc.bucket
WHERE bb.side = 'baseline' AND cc.side = 'current'
GROUP BY bb.feature
"""

#: Two-sample KS statistic and large-sample p-value.
KS_TWO_SAMPLE_SQL = f"""
WITH s AS ({DRIFT_SAMPLES_SQL}),
n AS (SELECT feature, count(*) FILTER (WHERE side = 'baseline') AS nb,
             count(*) FILTER (WHERE side = 'current') AS nc FROM s GROUP BY feature),
v AS (SELECT feature, value, count(*) FILTER (WHERE side = 'baseline') AS cb,
             count(*) FILTER (WHERE side = 'current') AS cc FROM s GROUP BY feature, value),
cdf AS (SELECT feature, sum(cb) OVER w AS fb, sum(cc) OVER w AS fc FROM v
        WINDOW w AS (PARTITION BY feature ORDER BY value
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT cdf.feature, max(abs(fb / n.nb - fc / n.nc)) AS ks_stat, any_value(n.nb) AS nb,
             any_value(n.nc) AS nc
      FROM cdf JOIN n USING (feature) GROUP BY cdf.feature),
l AS (SELECT *, ks_stat * sqrt(nb * nc / (nb + nc)) AS lam FROM d)
SELECT feature, nb AS n_baseline, nc AS n_current, ks_stat,
       CASE WHEN lam < 0.2 THEN 1.0 ELSE least(greatest(2 * (
         SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * lam * lam))
         FROM range(1, 101) r(k)), 0.0), 1.0) END AS ks_p_value
FROM l
"""

#: PSI, KS and the verdict per feature.
DRIFT_MONITORING_SQL = f"""
WITH p AS ({PSI_OWN_BINS_SQL}), k AS ({KS_TWO_SAMPLE_SQL})
SELECT feature, psi, ks_stat, ks_p_value,
       CASE WHEN psi > 0.2 OR ks_p_value < 0.05 THEN 'Drift' ELSE 'No Drift' END AS drift
FROM p JOIN k USING (feature)
"""

#: The drift table re-judged at the default thresholds and ranked by PSI.
DRIFT_FLAGS_SQL = f"""
SELECT feature, psi, ks_stat, ks_p_value, drift,
       CASE WHEN psi > 0.2 OR ks_p_value < 0.05 THEN 'Drift' ELSE 'No Drift' END AS overall,
       CAST(row_number() OVER (ORDER BY psi DESC, feature) AS INTEGER) AS rank
FROM ({DRIFT_MONITORING_SQL})
"""

#: Densities of monetary in 40 shared bins.
DISTRIBUTION_OVERLAY_SQL = f"""
WITH s AS (SELECT * FROM ({DRIFT_SAMPLES_SQL}) WHERE feature = 'monetary'),
b AS (SELECT min(value) AS lo, max(value) AS hi FROM s),
c AS (SELECT side, CASE WHEN hi = lo THEN 1 ELSE
                     least(CAST(floor((value - lo) / ((hi - lo) / 40)) AS INTEGER) + 1, 40) END AS bin,
             count(*) AS c
      FROM s, b GROUP BY 1, 2),
n AS (SELECT side, count(*) AS n FROM s GROUP BY side),
g AS (SELECT sd.side, CAST(r.bin AS INTEGER) AS bin, lo, hi
      FROM b, (VALUES ('baseline'), ('current')) sd(side),
           range(1, CASE WHEN (SELECT hi = lo FROM b) THEN 2 ELSE 41 END) r(bin))
SELECT g.side, g.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * ((hi - lo) / 40) END AS bin_lo,
       CASE WHEN hi = lo THEN hi ELSE lo + g.bin * ((hi - lo) / 40) END AS bin_hi,
       coalesce(c.c, 0) AS count,
       CASE WHEN hi = lo THEN NULL ELSE coalesce(c.c, 0) / (n.n * ((hi - lo) / 40)) END AS density
FROM g LEFT JOIN c USING (side, bin) LEFT JOIN n USING (side)
"""

_U = ("CAST(('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE)"
      " / 4294967296.0")

#: Shock at intensity 0.2, seed 42.
DRIFT_SCENARIO_SHOCK_SQL = f"""
SELECT customer_id, recency * (1 - 0.5 * 0.2) AS recency, frequency, monetary * 1.2 AS monetary,
       tenure, total_revenue * (1 + 0.8 * 0.2) AS total_revenue, category_diversity,
       CAST(channel_diversity AS DOUBLE) * 0.8 AS channel_diversity, cross_sell_rate,
       cart_conversion_rate * 1.2 AS cart_conversion_rate, persona, is_subscriber,
       subscription_plan, CAST(CASE WHEN {_U} < 0.1 + 0.2 THEN 1 ELSE is_churned END AS INTEGER)
       AS is_churned, future_clv
FROM ({BUILD_FEATURE_STORE_SQL})
"""

#: Gradual drift with the default factors, seed 42.
DRIFT_SCENARIO_GRADUAL_SQL = f"""
SELECT customer_id, recency, frequency, monetary * 1.01 AS monetary, tenure,
       total_revenue * 1.02 AS total_revenue,
       CAST(category_diversity AS DOUBLE) * 0.95 AS category_diversity, channel_diversity,
       cross_sell_rate, cart_conversion_rate, persona, is_subscriber, subscription_plan,
       CAST(CASE WHEN {_U} < 0.05 THEN 1 ELSE is_churned END AS INTEGER) AS is_churned, future_clv
FROM ({BUILD_FEATURE_STORE_SQL})
"""

# --- jobs ---------------------------------------------------------------------


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = layout_for(spark, data_dir)
    baseline = read_feature_snapshot(spark, layout.table("feature_snapshot"))
    return ops.stack_samples(baseline, current_feature_store(spark, data_dir))


def psi_own_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per feature, each side cut at its own deciles."""
    return ops.psi_own_bins(materialize(_samples(spark, data_dir)))


def psi_baseline_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per feature, both sides cut at the baseline's deciles."""
    return ops.psi_baseline_bins(materialize(_samples(spark, data_dir)))


def ks_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample KS statistic and p-value per feature."""
    return ops.ks_two_sample(materialize(_samples(spark, data_dir)))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = materialize(_samples(spark, data_dir))
    psi = ops.psi_own_bins(samples)
    ks = ops.ks_two_sample(samples)
    return psi.join(ks, "feature").select(
        "feature", "psi", "ks_stat", "ks_p_value",
        ops.drift_verdict(F.col("psi"), F.col("ks_p_value")).alias("drift"))


def drift_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI and KS of every feature against the frozen baseline; written and exported as CSV."""
    layout = layout_for(spark, data_dir)
    written = write_and_reload(drift_report(spark, data_dir), layout.output(DRIFT_REPORT))
    export_csv(written.coalesce(1), layout.output(DRIFT_REPORT_CSV))
    return written


def _current_report(spark: SparkSession, data_dir: str) -> DataFrame:
    path = layout_for(spark, data_dir).output(DRIFT_REPORT)
    if table_exists(spark, path):
        return read_table(spark, path)
    return drift_monitoring_job(spark, data_dir)


def drift_flags(spark: SparkSession, data_dir: str, psi_threshold: float = ops.PSI_ALERT,
                ks_p_threshold: float = ops.KS_P_ALERT) -> DataFrame:
    """The drift report re-judged under the given thresholds, ranked by PSI."""
    return ops.drift_flags(_current_report(spark, data_dir), psi_threshold, ks_p_threshold)


def distribution_overlay(spark: SparkSession, data_dir: str, feature: str = "monetary",
                         nbins: int = 40) -> DataFrame:
    """Baseline and current densities of one feature on shared bins."""
    return ops.distribution_overlay(_samples(spark, data_dir), feature, nbins)


def drift_scenario_shock(spark: SparkSession, data_dir: str, intensity: float = 0.2,
                         seed: int = 42) -> DataFrame:
    """The current feature store under a what-if shock (the stored table is untouched)."""
    return ops.shock_scenario(current_feature_store(spark, data_dir), intensity, seed)


def drift_scenario_gradual(spark: SparkSession, data_dir: str, monetary: float = 1.01,
                           total_revenue: float = 1.02, category_diversity: float = 0.95,
                           churn_share: float = 0.05, seed: int = 42) -> DataFrame:
    """The current feature store under what-if gradual drift, one factor per column."""
    return ops.gradual_scenario(current_feature_store(spark, data_dir), monetary, total_revenue,
                                category_diversity, churn_share, seed)


def baseline_snapshot_job(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Freeze the feature store as the drift baseline unless one exists (or on refresh)."""
    layout = layout_for(spark, data_dir)
    return save_baseline(current_feature_store(spark, data_dir), layout.kept(BASELINE),
                         layout.kept(BASELINE_BACKUP), refresh=refresh)


def _prediction_drift(spark: SparkSession, data_dir: str, baseline: DataFrame) -> DataFrame:
    if model_path(spark, data_dir) is None:
        return ops.unknown_prediction_drift(spark)
    model, _ = require_model(spark, data_dir)
    current = align_features(current_feature_store(spark, data_dir))
    b = model_ops.log_predictions(model, align_features(baseline))
    c = model_ops.log_predictions(model, current)
    return ops.prediction_drift(b, c)


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI and KS of the saved model's log-space predictions, snapshot against current.

    Without a saved model the statistics are null and the verdict ``Unknown``.
    """
    snapshot = read_feature_snapshot(spark, layout_for(spark, data_dir).table("feature_snapshot"))
    return _prediction_drift(spark, data_dir, snapshot)


def retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether prediction drift calls for retraining, and why."""
    return ops.retrain_decision(prediction_drift(spark, data_dir))


def drift_retrain_job(spark: SparkSession, data_dir: str, force: bool = False,
                      params: model_ops.BoostingParams = model_ops.BoostingParams()) -> DataFrame:
    """Check prediction drift against the baseline; retrain and refresh it when needed.

    The baseline is the one frozen by :func:`baseline_snapshot_job`, or the
    published snapshot while none has been frozen. Without any model the
    statistics are missing, which forces a first training. Returns one row:
    retrained, model version path, reason, psi, ks_p_value and the new
    model's holdout metrics (null when nothing was trained).
    """
    layout = layout_for(spark, data_dir)
    frozen = layout.kept(BASELINE)
    baseline = (read_table(spark, frozen) if table_exists(spark, frozen)
                else read_feature_snapshot(spark, layout.table("feature_snapshot")))
    decision = ops.retrain_decision(
        _prediction_drift(spark, data_dir, baseline)).first()
    retrain = bool(decision["retrain"]) or force
    reason = decision["reason"] if not force or decision["retrain"] else "forced"
    if retrain:
        registered = train_and_register(spark, data_dir, params)
        save_baseline(current_feature_store(spark, data_dir), frozen,
                      layout.kept(BASELINE_BACKUP), refresh=True)
        return registered.select(
            F.lit(True).alias("retrained"), F.col("path").alias("model_path"),
            F.lit(reason).alias("reason"),
            F.lit(decision["psi"]).cast("double").alias("psi"),
            F.lit(decision["ks_p_value"]).cast("double").alias("ks_p_value"),
            "mae", "rmse", "r2")
    return spark.createDataFrame(
        [(False, model_path(spark, data_dir), reason, decision["psi"],
          decision["ks_p_value"], None, None, None)],
        "retrained boolean, model_path string, reason string, psi double, ks_p_value double, "
        "mae double, rmse double, r2 double")


"""Job-level behaviour without a saved model, and the workspace layout."""

from __future__ import annotations

import pytest
from patronage.plans import drift
from patronage.plans.layout import layout_for


def test_prediction_drift_without_a_model_is_unknown(spark, sf001, fresh_workspace):
    row = drift.prediction_drift(spark, sf001).first()
    assert (row.psi, row.ks_stat, row.ks_p_value, row.drift) == (None, None, None, "Unknown")
    decision = drift.retrain_decision(spark, sf001).first()
    assert decision.retrain and decision.reason == "no model or drift statistics"


def test_outputs_of_different_inputs_never_mix(spark, data_root, fresh_workspace):
    a = layout_for(spark, f"{data_root}/sf0.01").output("t")
    b = layout_for(spark, f"{data_root}/sf0.001").output("t")
    assert a != b and a.startswith(fresh_workspace)


def test_period_summaries_take_in_late_and_replaced_files(spark, tmp_path, fresh_workspace):
    import datetime as dt

    from patronage.plans import periods
    from patronage.schemas import PURCHASES

    # Made-up orders: a flat month, then one with twice the amounts.
    def arrive(name, start, days, factor):
        rows = [(i, f"o{i}", dt.datetime(2024, 1, 1) + dt.timedelta(start + i % days), str(factor * (i % 100 + 1)),
                 None, None, None, None, None, None, None) for i in range(3000)]
        folder = tmp_path / "in" / "purchases.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        spark.createDataFrame(rows, PURCHASES).toPandas().to_parquet(folder / name, coerce_timestamps="us")

    arrive("a.parquet", 0, 30, 1)
    arrive("b.parquet", 30, 30, 2)
    drift = {r.bucket: r for r in periods.period_drift_job(spark, str(tmp_path / "in")).collect()}
    assert drift[5].upper_edge == pytest.approx(50, abs=1) and drift[10].upper_edge is None
    assert sum(r.baseline_share for r in drift.values()) == pytest.approx(1)
    # Of 2, 4, .. 200 a twentieth is at most 10, and 55 % are above 90.
    assert drift[1].current_share == pytest.approx(0.05, abs=0.02)
    assert drift[10].current_share == pytest.approx(0.55, abs=0.02)

    arrive("late.parquet", 30, 30, 2)
    days = periods.daily_summaries(spark, str(tmp_path / "in"))
    assert {r.n for r in days.where("day >= '2024-01-31'").collect()} == {200}
    arrive("b.parquet", 30, 15, 2)
    days = periods.daily_summaries(spark, str(tmp_path / "in"))
    assert {r.n for r in days.where("day >= '2024-01-31'").collect()} == {300, 100}


def test_report_figures_match_the_queries(spark, sf001, fresh_workspace):
    from patronage.plans import kpis

    figures = {(r.report, r.item, r.metric): r.value for r in kpis.reports_job(spark, sf001).collect()}
    overview = kpis.business_overview(spark, sf001).first()
    assert figures[("business", "all", "revenue")] == overview.revenue
    assert figures[("business", "all", "customers")] == overview.customers
    segments = {k[1]: v for k, v in figures.items() if k[0] == "segments"}
    assert sum(segments.values()) == overview.customers


def test_jobs_accept_empty_tables(spark, tmp_path, fresh_workspace):
    from patronage import schemas
    from patronage.plans import cohorts, features, kpis, logs, playbook, rfm

    folder = str(tmp_path / "empty")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    jobs = [features.build_feature_store, features.point_in_time_features,
            features.future_value_label, rfm.rfm_segmentation_job, rfm.rfm_rank_scores,
            cohorts.cohort_retention_job, cohorts.cohort_retention_wide, kpis.business_overview,
            kpis.executive_summary, kpis.clv_histogram,
            playbook.retention_playbook_job, playbook.top_customers, drift.drift_monitoring_job,
            drift.psi_baseline_bins, drift.distribution_overlay, logs.log_ingest_job,
            logs.log_stream_job, logs.purchase_stream_revenue]
    for job in jobs:
        assert job(spark, folder).count() in (0, 1), job.__name__
    # the report table lists every figure, each null or zero
    assert kpis.reports_job(spark, folder).where("value <> 0").count() == 0


def _copy(spark, source: str, target: str, tables: dict) -> str:
    for name, change in tables.items():
        change(spark.read.parquet(f"{source}/{name}.parquet")).write.mode("overwrite").parquet(
            f"{target}/{name}.parquet")
    return target


def test_changed_inputs_are_never_answered_from_old_tables(spark, sf001, tmp_path, fresh_workspace):
    from patronage.plans import rfm

    folder, all_rows = str(tmp_path / "in"), lambda df: df
    _copy(spark, sf001, folder, {"purchases": all_rows})
    total = lambda: sum(r[1] for r in rfm.segment_counts(spark, folder).collect())
    before = total()
    _copy(spark, sf001, folder, {"purchases": lambda df: df.where("customer_id % 2 = 0")})
    customers = spark.read.parquet(f"{folder}/purchases.parquet").select("customer_id").distinct().count()
    assert total() == customers < before


def test_an_interrupted_write_counts_as_absent(spark, sf001, fresh_workspace):
    import os

    from patronage.plans import rfm

    path = layout_for(spark, sf001).output(rfm.SEGMENTS)
    os.makedirs(f"{path}/_temporary")
    assert rfm.segment_counts(spark, sf001).count() > 0


def test_streams_with_other_filters_do_not_share_results(spark, sf001, fresh_workspace):
    from patronage.plans import logs

    for level in ("ERROR", "ALL", "ERROR"):
        streamed = logs.log_stream_filter(spark, sf001, level=level)
        batch = logs.filter_logs(spark, sf001, level=level)
        assert sorted(streamed.select("host", "file", "line_no").collect()) == sorted(
            batch.select("host", "file", "line_no").collect())


def test_large_amounts_count_in_full_and_impossible_ones_are_errors(spark):
    from pyspark.errors import ArithmeticException, NumberFormatException

    from patronage.functions import parse_amount

    read = lambda text: spark.createDataFrame([(text,)], "a string").select(
        parse_amount("a").cast("double")).first()[0]
    assert read(" 1500000000000.00 ") == 1.5e12
    assert read("1e3") == 0.0
    with pytest.raises((ArithmeticException, NumberFormatException)):
        read("9" * 30)

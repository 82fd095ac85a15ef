"""Sources and sinks: declared schemas, fallbacks, round trips and the baseline."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import compare_frames
from patronage.plans import features as feature_jobs
from patronage.plans import rfm as rfm_jobs
from patronage.plans.layout import layout_for
from patronage.schemas import CUSTOMER_STATUS, PURCHASES
from patronage.sources import (
    MissingColumnsError,
    TableMissingError,
    read_customer_status,
    read_purchases,
    read_table,
    restore_baseline,
    save_baseline,
)
from patronage.sources.store import read_csv_export


def test_missing_required_column_is_named(spark, sf001, tmp_path):
    path = str(tmp_path / "purchases.parquet")
    spark.read.parquet(os.path.join(sf001, "purchases.parquet")).drop("amount").write.parquet(path)
    with pytest.raises(MissingColumnsError, match="amount"):
        read_purchases(spark, path)


def test_optional_table_absent_reads_empty(spark, tmp_path):
    df = read_customer_status(spark, str(tmp_path / "nothing.parquet"))
    assert df.count() == 0 and df.schema == CUSTOMER_STATUS


def test_declared_schema_is_used(spark, sf001):
    assert read_purchases(spark, os.path.join(sf001, "purchases.parquet")).schema == PURCHASES


def test_cleaned_table_is_preferred_and_equal(spark, sf001, fresh_workspace):
    fallback = feature_jobs.load_purchases(spark, sf001).toPandas()
    written = feature_jobs.ingest_purchases(spark, sf001)
    assert written.count() == spark.read.parquet(os.path.join(sf001, "purchases.parquet")).count()
    preferred = feature_jobs.load_purchases(spark, sf001)
    assert all("purchases_clean" in path for path in preferred.inputFiles())
    assert not compare_frames(preferred.toPandas(), fallback, None)


def test_feature_store_must_exist_to_be_read(spark, sf001, fresh_workspace):
    with pytest.raises(TableMissingError):
        feature_jobs.read_feature_store(spark, sf001)
    built = feature_jobs.build_feature_store(spark, sf001)
    again = feature_jobs.read_feature_store(spark, sf001)
    assert built.count() == again.count()


def test_segment_csv_export_round_trips(spark, sf001, fresh_workspace):
    segments = rfm_jobs.rfm_segmentation_job(spark, sf001)
    path = layout_for(spark, sf001).output(rfm_jobs.SEGMENTS_CSV)
    back = read_csv_export(spark, path, segments.schema)
    assert not compare_frames(back.toPandas(), segments.toPandas(), ["customer_id"])


def test_baseline_is_created_once_backed_up_and_restored(spark, sf001, tmp_path):
    fs = feature_jobs.current_feature_store(spark, sf001)
    base, backup = str(tmp_path / "baseline"), str(tmp_path / "backup")
    with pytest.raises(TableMissingError):
        restore_baseline(spark, base, backup)
    first = save_baseline(fs, base, backup)
    assert first.count() == fs.count() and "customer_id" in first.columns
    changed = fs.withColumn("monetary", F.col("monetary") * 2)
    kept = save_baseline(changed, base, backup)
    assert kept.agg(F.sum("monetary")).first()[0] == fs.agg(F.sum("monetary")).first()[0]
    refreshed = save_baseline(changed, base, backup, refresh=True)
    assert refreshed.agg(F.sum("monetary")).first()[0] == pytest.approx(
        2 * fs.agg(F.sum("monetary")).first()[0])
    restored = restore_baseline(spark, base, backup)
    assert restored.agg(F.sum("monetary")).first()[0] == fs.agg(F.sum("monetary")).first()[0]
    assert read_table(spark, backup).count() == fs.count()


def test_log_files_are_read_with_their_names(spark, tmp_path):
    from patronage.operators import logs
    from patronage.sources import read_log_files
    # Log lines below are made up for the test.
    (tmp_path / "app.log").write_text(
        "2024-01-01 10:00:00,000 — api — ERROR — boom\nplain line\n", encoding="utf-8")
    (tmp_path / "app.log.1").write_text(
        "2023-12-31 10:00:00,000 — api — INFO — rotated\n", encoding="utf-8")
    lines = read_log_files(spark, str(tmp_path))
    assert sorted((r.file, r.value) for r in lines.collect()) == [
        ("app.log", "2024-01-01 10:00:00,000 — api — ERROR — boom"), ("app.log", "plain line")]
    assert [r.level for r in logs.parse_logs(lines).collect()] == ["ERROR"]


def test_only_a_missing_cleaned_table_falls_back(spark, sf001, fresh_workspace):
    import pathlib

    target = pathlib.Path(layout_for(spark, sf001).output(feature_jobs.CLEAN_PURCHASES))
    target.mkdir(parents=True)
    # Not a Parquet file: made up for the test to simulate a damaged table.
    (target / "part-00000.parquet").write_bytes(b"this is not parquet")
    with pytest.raises(Exception) as caught:
        feature_jobs.load_purchases(spark, sf001).collect()
    assert "PATH_NOT_FOUND" not in str(caught.value)


def test_csv_exports_are_read_when_there_is_no_parquet(spark, sf001, tmp_path):
    import pandas as pd

    from patronage.plans import kpis

    folder = tmp_path / "csv"
    folder.mkdir()
    raw = spark.read.parquet(os.path.join(sf001, "purchases.parquet")).limit(500).toPandas()
    raw.to_csv(folder / "purchases.csv", index=False)
    df = read_purchases(spark, str(folder / "purchases.parquet"))
    assert df.schema == PURCHASES and df.count() == 500
    back = df.toPandas()
    assert back["order_date"].equals(pd.to_datetime(raw["order_date"]))
    assert kpis.business_overview(spark, str(folder)).first().transactions == 500
    assert read_customer_status(spark, str(folder / "customer_status.parquet")).count() == 0

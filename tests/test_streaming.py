"""Streams resume after a stop and end equal to the batch result."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import compare_frames
from patronage.operators import kpis, logs
from patronage.streaming import logs as log_streams
from patronage.streaming import purchases as purchase_streams


def split_into_files(spark, table: str, folder: str, parts: int, order: str):
    """Write the table as ``parts`` files, in arrival order, into a new folder."""
    df = spark.read.parquet(table).withColumn("_r", F.monotonically_increasing_id())
    df = df.withColumn("_part", (F.percent_rank().over(Window.orderBy(order, "_r")) * parts)
                       .cast("int"))
    paths = []
    for i in range(parts + 1):
        chunk = df.where(F.col("_part") == i).drop("_r", "_part")
        path = os.path.join(folder, f"part-{i:03d}")
        chunk.write.parquet(path)
        paths.append(path)
    return paths


def move_in(paths, source):
    """Make finished files visible to the stream, one chunk folder at a time."""
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(source, f"{os.path.basename(p)}-{name}"))


def test_purchase_stream_resumes_and_equals_batch(spark, sf001, tmp_path):
    chunks = split_into_files(spark, os.path.join(sf001, "purchases.parquet"),
                              str(tmp_path / "chunks"), 3, "customer_id")
    source = tmp_path / "source"
    source.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    move_in(chunks[:2], str(source))
    purchase_streams.monthly_revenue_stream(spark, str(source), out, ckpt).awaitTermination()
    move_in(chunks[2:], str(source))
    purchase_streams.monthly_revenue_stream(spark, str(source), out, ckpt).awaitTermination()
    # a restart with nothing new must not count anything twice
    purchase_streams.monthly_revenue_stream(spark, str(source), out, ckpt).awaitTermination()
    got = spark.read.parquet(out).toPandas()
    want = kpis.monthly_revenue(spark.read.parquet(os.path.join(sf001, "purchases.parquet"))).toPandas()
    assert not compare_frames(got[["month", "revenue", "orders"]], want, ["month"])


def test_log_streams_resume_and_equal_batch(spark, sf001, tmp_path):
    table = os.path.join(sf001, "log_lines.parquet")
    chunks = split_into_files(spark, table, str(tmp_path / "chunks"), 2, "line_no")
    source = tmp_path / "source"
    source.mkdir()
    f_out, f_ckpt = str(tmp_path / "f_out"), str(tmp_path / "f_ckpt")
    c_out, c_ckpt = str(tmp_path / "c_out"), str(tmp_path / "c_ckpt")
    for batch in (chunks[:1], chunks[1:]):
        move_in(batch, str(source))
        log_streams.log_filter_stream(spark, str(source), f_out, f_ckpt).awaitTermination()
        log_streams.log_counts_stream(spark, str(source), c_out, c_ckpt).awaitTermination()
    lines = spark.read.parquet(table)
    got_f = spark.read.parquet(f_out).toPandas()
    want_f = logs.filter_logs(lines).toPandas()
    assert not compare_frames(got_f, want_f, ["host", "file", "line_no"])
    got_c = log_streams.read_log_counts(spark, c_out).toPandas()
    want_c = logs.timeline(logs.parse_logs(logs.live_files(lines))).toPandas()
    assert not compare_frames(got_c[["minute", "level", "lines"]], want_c, ["minute", "level"])
    assert isinstance(got_c, pd.DataFrame)


def test_streams_without_input_give_empty_results(spark, tmp_path):
    from patronage.plans.logs import _read_output
    empty = _read_output(spark, str(tmp_path / "never-written"), "month date, revenue double, orders long")
    assert empty.count() == 0 and empty.columns == ["month", "revenue", "orders"]


def test_log_counts_with_a_watermark(spark, sf001, tmp_path):
    table = os.path.join(sf001, "log_lines.parquet")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    log_streams.log_counts_stream(spark, table, out, ckpt, watermark="3650 days").awaitTermination()
    got = log_streams.read_log_counts(spark, out).toPandas()
    lines = spark.read.parquet(table)
    want = logs.timeline(logs.parse_logs(logs.live_files(lines))).toPandas()
    assert not compare_frames(got[["minute", "level", "lines"]], want, ["minute", "level"])

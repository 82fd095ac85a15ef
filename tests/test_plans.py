"""Physical plans: pushdown, pruning, and no Python or pairwise stages where none belong."""

from __future__ import annotations

from patronage.plans import kpis, playbook, rfm


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(text: str) -> list[str]:
    """Window operators over all rows in one task.

    Spark prints ``Window [exprs], [partition], [order]``; without a
    partition the middle list is left out.
    """
    return [line for line in text.split("\n")
            if "Window [" in line and line.count("], [") < 2]


def test_window_check_sees_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    global_rank = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    per_group = spark.range(10).withColumn(
        "r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert unpartitioned_windows(plan_text(global_rank))
    assert not unpartitioned_windows(plan_text(per_group))


def test_customer_filter_reaches_the_scan(spark, sf001):
    text = plan_text(playbook.customer_timeline(spark, sf001))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,100000)]" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(kpis.revenue_by_channel(spark, sf001))
    assert "ReadSchema: struct<amount:string,channel:string>" in text


def _compositions(spark, data_dir):
    from patronage.operators import cohorts as c_ops
    from patronage.operators import drift as d_ops
    from patronage.operators import features as f_ops
    from patronage.operators import playbook as p_ops
    from patronage.sources import read_customer_status, read_feature_snapshot, read_purchases

    raw = read_purchases(spark, f"{data_dir}/purchases.parquet")
    status = read_customer_status(spark, f"{data_dir}/customer_status.parquet")
    fs = f_ops.feature_store(raw, status)
    snapshot = read_feature_snapshot(spark, f"{data_dir}/feature_snapshot.parquet")
    return {
        "feature_store": fs,
        "segments": rfm.segmentation(raw),
        "cohorts": c_ops.cohort_retention(c_ops.cohort_activity(raw)),
        "unified": playbook.unified(spark, data_dir),
        "playbook_rules": p_ops.with_tiers(playbook.unified(spark, data_dir)),
        "drift": d_ops.feature_drift(snapshot, fs),
        "executive": kpis.executive_summary(spark, data_dir),
    }


def test_no_python_or_pairwise_operators(spark, sf001, fresh_workspace):
    for name, df in _compositions(spark, sf001).items():
        text = plan_text(df)
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                       "BroadcastNestedLoopJoin"):
            assert banned not in text, (name, banned)
        assert not unpartitioned_windows(text), name


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from patronage.operators import features as f_ops
    from patronage.sources import read_customer_status, read_purchases

    raw = read_purchases(spark, f"{sf001}/purchases.parquet")
    status = read_customer_status(spark, f"{sf001}/customer_status.parquet")
    a = f_ops.feature_store(raw.repartition(3), status).toPandas()
    b = f_ops.feature_store(raw.repartition(17, "order_id"), status.repartition(5)).toPandas()
    a = a.sort_values("customer_id").reset_index(drop=True)
    b = b.sort_values("customer_id").reset_index(drop=True)
    assert a.equals(b)
    s1 = rfm.segmentation(raw.repartition(2)).toPandas().sort_values("customer_id")
    s2 = rfm.segmentation(raw.repartition(13)).toPandas().sort_values("customer_id")
    assert s1.reset_index(drop=True).equals(s2.reset_index(drop=True))


def test_hot_customer_is_reduced_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from patronage.operators import features as f_ops
    from patronage.schemas import PURCHASES

    # One customer holds a third of the rows; the rows are made up for the test.
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 1_000_000).cast("long")
        .alias("customer_id"),
        F.col("id").cast("string").alias("order_id"),
        F.timestamp_add("MINUTE", F.col("id"), F.lit("2024-01-01").cast("timestamp_ntz")).alias("order_date"),
        F.lit("10.00").alias("amount"), F.lit("Books").alias("category"), F.lit("App").alias("channel"),
        F.lit(1).alias("is_repeat"), F.lit(None).cast("string").alias("persona"),
        F.lit(None).cast("int").alias("is_subscriber"), F.lit(None).cast("string").alias("subscription_plan"),
        F.lit(None).cast("int").alias("is_churned"))
    rows = spark.createDataFrame(rows.rdd, PURCHASES)
    fs = f_ops.feature_store(rows, None)
    text = plan_text(fs)
    # partial aggregation below the exchange on customer_id
    exchange = text.index("Exchange hashpartitioning(customer_id")
    assert "HashAggregate" in text[exchange:]
    hot = fs.where(F.col("customer_id") == 7).first()
    assert hot.frequency == 10_000 and hot.monetary == 100_000.0


def test_rows_are_not_dealt_out_by_their_spelling(spark, sf001):
    from patronage.operators.quality import faulty_rows
    from patronage.sources import read_purchases

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with a feed too large for a broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(faulty_rows(read_purchases(spark, f"{sf001}/purchases.parquet")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # With six categories, a shuffle by category would fill six tasks at most.
    assert text.count("BroadcastHashJoin") == 2 and "hashpartitioning(customer_id" in text
    assert "hashpartitioning(category" not in text and "hashpartitioning(channel" not in text

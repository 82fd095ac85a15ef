"""RFM segmentation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import rfm as ops
from patronage.plans.layout import layout_for
from patronage.sources import export_csv, read_purchases, read_table, table_exists, write_table

SEGMENTS = "rfm_segments"
SEGMENTS_CSV = "rfm_segments_csv"

# --- reference SQL (DuckDB) ---------------------------------------------------

_DAYS = "CAST(floor(date_diff('microsecond', {a}, {b}) / 86400000000.0) AS BIGINT)"

#: The RFM table: distinct orders, mean amount (junk is null), tenure without +1.
RFM_TABLE_SQL = rf"""
WITH p AS (
  SELECT customer_id, order_id, order_date,
         CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END AS a
  FROM purchases),
s AS (SELECT max(order_date) + INTERVAL 1 DAY AS snap FROM purchases)
SELECT customer_id,
       {_DAYS.format(a='max(order_date)', b='any_value(s.snap)')} AS recency,
       count(DISTINCT order_id) AS frequency,
       CASE WHEN count(a) > 0 THEN CAST(sum(a) AS DOUBLE) / count(a) END AS monetary,
       {_DAYS.format(a='min(order_date)', b='max(order_date)')} AS tenure_days,
       CAST(coalesce(sum(a), 0) AS DOUBLE) AS total_revenue
FROM p, s
GROUP BY customer_id
"""

_QUINTILES = "[0.0, 0.2, 0.4, 0.6, 0.8, 1.0]"


def _score_sql(col: str, edges: str) -> str:
    return (f"CAST(CASE WHEN {col} IS NOT NULL THEN greatest(1, "
            f"len(list_filter(list_distinct({edges}), lambda e: e < {col}))) END AS INTEGER)")


#: Quintile scores over the RFM table, all ascending.
RFM_SCORES_SQL = f"""
WITH t AS ({RFM_TABLE_SQL}),
e AS (SELECT quantile_cont(recency, {_QUINTILES}) AS er,
             quantile_cont(frequency, {_QUINTILES}) AS ef,
             quantile_cont(monetary, {_QUINTILES}) AS em FROM t),
sc AS (SELECT t.*, {_score_sql('recency', 'er')} AS R_score,
              {_score_sql('frequency', 'ef')} AS F_score,
              {_score_sql('monetary', 'em')} AS M_score,
              e.er AS er
       FROM t, e)
SELECT customer_id, R_score, F_score, M_score,
       CAST(100 * R_score + 10 * F_score + M_score AS INTEGER) AS RFM_score
FROM sc
"""

_SEGMENT_SQL = """CASE WHEN R_score >= 4 AND F_score >= 4 THEN 'Champions'
            WHEN R_score >= 3 AND F_score >= 3 THEN 'Loyal'
            WHEN R_score >= 4 AND F_score <= 2 THEN 'At Risk'
            WHEN R_score <= 2 AND F_score >= 3 THEN 'Potential Loyalist'
            WHEN R_score <= 2 AND F_score <= 2 THEN 'Hibernating'
            ELSE 'Others' END"""

#: The full segment table.
RFM_SEGMENTATION_SQL = f"""
WITH t AS ({RFM_TABLE_SQL}), s AS ({RFM_SCORES_SQL})
SELECT t.*, s.R_score, s.F_score, s.M_score, s.RFM_score, {_SEGMENT_SQL} AS rfm_segment
FROM t JOIN s USING (customer_id)
"""

#: Customers per segment.
SEGMENT_COUNTS_SQL = f"""
SELECT rfm_segment, count(*) AS customers FROM ({RFM_SEGMENTATION_SQL})
GROUP BY rfm_segment
"""

#: Value proxy per customer.
RFM_VALUE_MAP_SQL = f"""
SELECT customer_id, recency, frequency, monetary, RFM_score, rfm_segment,
       monetary * frequency AS clv_proxy
FROM ({RFM_SEGMENTATION_SQL})
"""

#: Segments with recency scored so recent buyers are high.
RFM_SEGMENTS_INVERTED_RECENCY_SQL = f"""
WITH t AS ({RFM_TABLE_SQL}),
e AS (SELECT quantile_cont(recency, {_QUINTILES}) AS er,
             quantile_cont(frequency, {_QUINTILES}) AS ef,
             quantile_cont(monetary, {_QUINTILES}) AS em FROM t),
sc AS (SELECT t.customer_id,
              CAST(greatest(len(list_distinct(er)) - 1, 1) + 1 - {_score_sql('recency', 'er')}
                   AS INTEGER) AS R_score,
              {_score_sql('frequency', 'ef')} AS F_score,
              {_score_sql('monetary', 'em')} AS M_score
       FROM t, e)
SELECT customer_id, R_score, F_score, M_score,
       CAST(100 * R_score + 10 * F_score + M_score AS INTEGER) AS RFM_score,
       {_SEGMENT_SQL} AS rfm_segment
FROM sc
"""


def _rank_sql(col: str) -> str:
    return f"""CASE WHEN {col} IS NULL THEN NULL
       WHEN count({col}) OVER () = 1 THEN 1
       ELSE greatest(1, CAST(ceil((row_number() OVER (PARTITION BY {col} IS NULL
                 ORDER BY {col}, customer_id) - 1) * 5.0 / (count({col}) OVER () - 1)) AS INTEGER))
       END"""


#: Equal-width bins over ranks (ties broken by customer_id).
RFM_RANK_SCORES_SQL = f"""
WITH t AS ({RFM_TABLE_SQL}),
sc AS (SELECT customer_id, CAST({_rank_sql('recency')} AS INTEGER) AS R_score,
              CAST({_rank_sql('frequency')} AS INTEGER) AS F_score,
              CAST({_rank_sql('monetary')} AS INTEGER) AS M_score FROM t)
SELECT *, CAST(100 * R_score + 10 * F_score + M_score AS INTEGER) AS RFM_score FROM sc
"""

#: Moves between segments in the last 90 days.
SEGMENT_MIGRATION_SQL = f"""
WITH now AS ({RFM_SEGMENTATION_SQL}),
dated AS (SELECT * FROM purchases
          WHERE order_date <= (SELECT max(order_date) - INTERVAL 90 DAY FROM purchases)),
before AS ({RFM_SEGMENTATION_SQL.replace("FROM purchases", "FROM dated")}),
moves AS (SELECT coalesce(b.rfm_segment, 'New') AS from_segment, n.rfm_segment AS to_segment,
                 count(*) AS customers
          FROM now n LEFT JOIN before b USING (customer_id) GROUP BY ALL)
SELECT *, customers / sum(customers) OVER (PARTITION BY from_segment) AS share FROM moves
"""

# --- jobs ---------------------------------------------------------------------


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_purchases(spark, layout_for(spark, data_dir).table("purchases"))


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer recency, distinct orders, mean amount, tenure and revenue."""
    return ops.rfm_table(_purchases(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile scores from exact quantile edges."""
    scores = ops.rfm_scores(ops.rfm_table(_purchases(spark, data_dir)))
    return scores.select("customer_id", "R_score", "F_score", "M_score", "RFM_score")


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile scores from sketch edges (rank error at most 1/10000 of the customers)."""
    scores = ops.rfm_scores(ops.rfm_table(_purchases(spark, data_dir)), approximate=True)
    return scores.select("customer_id", "R_score", "F_score", "M_score", "RFM_score")


def rfm_rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width bins over ranks: the fallback scoring."""
    scores = ops.rank_scores(ops.rfm_table(_purchases(spark, data_dir)))
    return scores.select("customer_id", "R_score", "F_score", "M_score", "RFM_score")


def rfm_segments_inverted_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments with recent buyers scoring high on R."""
    scores = ops.rfm_scores(ops.rfm_table(_purchases(spark, data_dir)), invert_recency=True)
    return ops.rfm_segments(scores).select(
        "customer_id", "R_score", "F_score", "M_score", "RFM_score", "rfm_segment")


def segmentation(purchases: DataFrame) -> DataFrame:
    """RFM table, quintile scores and segment names for every buyer."""
    return ops.rfm_segments(ops.rfm_scores(ops.rfm_table(purchases)))


def rfm_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment every buyer; write the table and export it as CSV."""
    layout = layout_for(spark, data_dir)
    segments = segmentation(_purchases(spark, data_dir))
    write_table(segments, layout.output(SEGMENTS))
    written = spark.read.parquet(layout.output(SEGMENTS))
    export_csv(written, layout.output(SEGMENTS_CSV))
    return written


def current_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written segment table of ``data_dir``, computing it first when absent."""
    path = layout_for(spark, data_dir).output(SEGMENTS)
    if table_exists(spark, path):
        return read_table(spark, path)
    return rfm_segmentation_job(spark, data_dir)


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment, largest first."""
    return ops.segment_counts(current_segments(spark, data_dir))


def rfm_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order value times distinct orders, beside the segment scores."""
    return ops.rfm_value_map(current_segments(spark, data_dir))


def segment_migration_job(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """How customers moved between RFM segments in the last ``days`` days.

    The earlier segments are those the segmentation gave when the feed ended
    that long before its latest order: snapshot date and score edges come
    from the earlier rows alone.
    """
    purchases = _purchases(spark, data_dir)
    until = purchases.agg(F.timestamp_add("DAY", F.lit(-days), F.max("order_date"))).scalar()
    before = segmentation(purchases.where(F.col("order_date") <= until))
    return ops.segment_migration(before, current_segments(spark, data_dir))

"""Cohort retention jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import cohorts as ops
from patronage.plans.features import CLEAN_PURCHASES_SQL
from patronage.plans.layout import layout_for
from patronage.sources import read_purchases, write_and_reload

COHORT_RETENTION = "cohort_retention"

# --- reference SQL (DuckDB) ---------------------------------------------------

#: Dated purchases tagged with month, first month and offset.
COHORT_INDEX_SQL = """
WITH d AS (SELECT customer_id, order_id, order_date,
                  CAST(date_trunc('month', order_date) AS DATE) AS order_month
           FROM purchases WHERE order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_month) AS cohort_month FROM d GROUP BY customer_id)
SELECT customer_id, order_id, order_date, order_month, cohort_month,
       CAST(12 * (year(order_month) - year(cohort_month))
            + month(order_month) - month(cohort_month) AS INTEGER) AS cohort_index
FROM d JOIN f USING (customer_id)
"""

#: Distinct active customers per cohort and offset.
COHORT_ACTIVITY_SQL = f"""
SELECT cohort_month, cohort_index, count(DISTINCT customer_id) AS active_customers
FROM ({COHORT_INDEX_SQL}) GROUP BY cohort_month, cohort_index
"""

#: Customers per cohort.
COHORT_SIZES_SQL = f"""
SELECT cohort_month, active_customers AS cohort_size
FROM ({COHORT_ACTIVITY_SQL}) WHERE cohort_index = 0
"""

#: Zero-filled retention per cohort and observed offset.
COHORT_RETENTION_SQL = f"""
WITH a AS ({COHORT_ACTIVITY_SQL}),
s AS (SELECT cohort_month, active_customers AS cohort_size FROM a WHERE cohort_index = 0),
i AS (SELECT DISTINCT cohort_index FROM a)
SELECT s.cohort_month, i.cohort_index, s.cohort_size,
       coalesce(a.active_customers, 0) AS active_customers,
       round_even(coalesce(a.active_customers, 0) * 1000.0 / s.cohort_size, 0) / 1000 AS retention
FROM s CROSS JOIN i
LEFT JOIN a ON a.cohort_month = s.cohort_month AND a.cohort_index = i.cohort_index
"""


def cohort_retention_wide_sql(max_index: int) -> str:
    """The wide retention matrix with columns m0..m<max_index>."""
    cells = ",\n       ".join(
        f"coalesce(max(retention) FILTER (WHERE cohort_index = {i}), 0.0) AS m{i}"
        for i in range(max_index + 1))
    return f"""
SELECT cohort_month, cohort_size,
       {cells}
FROM ({COHORT_RETENTION_SQL})
GROUP BY cohort_month, cohort_size
"""


#: The wide matrix over the full purchase span (offsets 0..17).
COHORT_RETENTION_WIDE_SQL = cohort_retention_wide_sql(17)

#: Kaplan-Meier share of reordering customers per cohort and day.
REPURCHASE_CURVE_SQL = """
WITH d AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM purchases WHERE order_date IS NOT NULL),
n AS (SELECT customer_id, day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next,
             row_number() OVER (PARTITION BY customer_id ORDER BY day) AS place FROM d),
w AS (SELECT CAST(date_trunc('month', day) AS DATE) AS cohort_month, next IS NOT NULL AS reordered,
             coalesce(next, (SELECT max(day) FROM d)) - day AS wait FROM n WHERE place = 1),
g AS (SELECT cohort_month, wait, count(*) AS n, count_if(reordered) AS reordered FROM w GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY cohort_month ORDER BY wait DESC) AS at_risk FROM g)
SELECT cohort_month, CAST(wait AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk, reordered,
       1 - product(1 - reordered / at_risk) OVER (PARTITION BY cohort_month ORDER BY wait) AS reorder_share
FROM r WHERE reordered > 0
"""

#: Revenue per cohort and month since the first order, running total included.
COHORT_REVENUE_SQL = f"""
WITH c AS ({CLEAN_PURCHASES_SQL}),
d AS (SELECT customer_id, amount_dec, date_trunc('month', order_date) AS month,
             min(date_trunc('month', order_date)) OVER (PARTITION BY customer_id) AS cohort
      FROM c WHERE order_date IS NOT NULL),
s AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM d GROUP BY cohort),
g AS (SELECT cohort, cohort_size, unnest(range(date_diff('month', cohort, (SELECT max(month) FROM d)) + 1)) AS i FROM s),
r AS (SELECT cohort, i, cohort_size, CAST(coalesce(sum(amount_dec), 0) AS DOUBLE) AS revenue
      FROM g LEFT JOIN d USING (cohort) WHERE d.month = cohort + to_months(CAST(i AS INTEGER)) GROUP BY ALL),
f AS (SELECT g.cohort, g.i, g.cohort_size, coalesce(r.revenue, 0) AS revenue FROM g LEFT JOIN r USING (cohort, i))
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(i AS INTEGER) AS cohort_index, cohort_size, revenue,
       sum(revenue) OVER w AS cumulative_revenue, sum(revenue) OVER w / cohort_size AS revenue_per_customer
FROM f WINDOW w AS (PARTITION BY cohort ORDER BY i)
"""

# --- jobs ---------------------------------------------------------------------


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_purchases(spark, layout_for(spark, data_dir).table("purchases"))


def cohort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated purchases tagged with order month, cohort month and month offset."""
    return ops.cohort_index(_purchases(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active customers per cohort and offset, observed pairs only."""
    return ops.cohort_activity(_purchases(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per monthly acquisition cohort."""
    return ops.cohort_sizes(ops.cohort_activity(_purchases(spark, data_dir)))


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort sizes, activity and rounded retention per offset; written as a table."""
    layout = layout_for(spark, data_dir)
    retention = ops.cohort_retention(ops.cohort_activity(_purchases(spark, data_dir)))
    return write_and_reload(retention, layout.output(COHORT_RETENTION))


def cohort_retention_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retention matrix, one row per cohort and one column per month offset."""
    activity = ops.cohort_activity(_purchases(spark, data_dir))
    retention = ops.cohort_retention(activity, contiguous=True)
    top = activity.agg(F.max("cohort_index")).first()[0]
    offsets = list(range(int(top) + 1)) if top is not None else [0]
    return ops.cohort_retention_wide(retention, offsets)


def repurchase_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast first-time buyers order again, per cohort; those who have not yet count as open."""
    return ops.repurchase_curve(_purchases(spark, data_dir))


def cohort_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cohort has spent per customer, month by month since its first order."""
    return ops.cohort_revenue(_purchases(spark, data_dir))

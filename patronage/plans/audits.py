"""Checks of inputs and outcomes: the purchase feed, bundles and published scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import backtest, baskets, quality
from patronage.plans.features import CLEAN_PURCHASES_SQL
from patronage.plans.layout import layout_for
from patronage.sources import read_clv_predictions, read_purchases, write_and_reload

QUARANTINE = "purchases_quarantine"

# --- reference SQL (DuckDB) ---------------------------------------------------

#: Later revenue per decile of each version's scores.
SCORE_BACKTEST_SQL = f"""
WITH c AS ({CLEAN_PURCHASES_SQL}),
p AS (SELECT DISTINCT customer_id, model_version, predicted_clv, scored_at FROM clv_predictions
      WHERE predicted_clv IS NOT NULL AND NOT isnan(predicted_clv)),
r AS (SELECT *, row_number() OVER (PARTITION BY model_version
                                   ORDER BY predicted_clv DESC, customer_id) AS place,
             count(*) OVER (PARTITION BY model_version) AS n FROM p),
l AS (SELECT p.customer_id, p.model_version, sum(c.amount_dec) AS later
      FROM p JOIN c ON c.customer_id = p.customer_id AND c.order_date > p.scored_at GROUP BY ALL),
d AS (SELECT model_version, CAST((place - 1) * 10 // n + 1 AS INTEGER) AS decile, count(*) AS customers,
             avg(predicted_clv) AS mean_predicted, sum(coalesce(later, 0)) AS later
      FROM r LEFT JOIN l USING (customer_id, model_version) GROUP BY ALL)
SELECT model_version, decile, customers, mean_predicted, CAST(later AS DOUBLE) AS later_revenue,
       CAST(later AS DOUBLE) / nullif(CAST(sum(later) OVER (PARTITION BY model_version) AS DOUBLE), 0)
           AS revenue_share
FROM d
"""

#: Categories bought by the same customers.
CATEGORY_AFFINITY_SQL = r"""
WITH b AS (SELECT DISTINCT customer_id, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category
           FROM purchases WHERE regexp_replace(category, '^\s+|\s+$', '', 'g') <> ''),
s AS (SELECT category, count(*) AS n FROM b GROUP BY category)
SELECT x.category AS category_a, y.category AS category_b, any_value(sx.n) AS customers_a,
       any_value(sy.n) AS customers_b, count(*) AS customers_both,
       count(*) * (SELECT count(DISTINCT customer_id) FROM b) / (any_value(sx.n) * any_value(sy.n)) AS lift
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.category < y.category
JOIN s sx ON sx.category = x.category JOIN s sy ON sy.category = y.category
GROUP BY ALL
"""

#: Rows of the raw feed per issue.
PURCHASE_QUALITY_SQL = r"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY customer_id, order_id, order_date, amount, category, channel,
                                        is_repeat, persona, is_subscriber, subscription_plan, is_churned) AS copy,
                  lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category_text,
                  lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel_text
           FROM purchases),
c AS (SELECT category, category_text, count(*) AS n FROM p GROUP BY ALL),
h AS (SELECT channel, channel_text, count(*) AS n FROM p GROUP BY ALL),
f AS (SELECT amount IS NULL OR NOT regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'),
                                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AS bad_amount,
             order_date IS NULL AS missing_date,
             coalesce(category_text, '') = '' AS missing_category,
             coalesce(channel_text, '') = '' AS missing_channel,
             category IN (SELECT x.category FROM c x JOIN c y USING (category_text) WHERE x.n < y.n)
                 AND category IS NOT NULL AS variant_category,
             channel IN (SELECT x.channel FROM h x JOIN h y USING (channel_text) WHERE x.n < y.n)
                 AND channel IS NOT NULL AS variant_channel,
             copy > 1 AS repeated_row
      FROM p),
a AS (SELECT *, bad_amount OR missing_date OR missing_category OR missing_channel
                OR coalesce(variant_category, false) OR coalesce(variant_channel, false) OR repeated_row AS "any"
      FROM f),
t AS (SELECT count(*) AS n, {counts} FROM a)
SELECT issue, CAST(hits AS BIGINT) AS "rows", CASE WHEN n > 0 THEN hits / n ELSE 0.0 END AS share
FROM t UNPIVOT (hits FOR issue IN ({names}))
""".replace("{counts}", ", ".join(f'count_if("{i}") AS "{i}"' for i in (*quality.ISSUES, quality.ANY))
            ).replace("{names}", ", ".join(f'"{i}"' for i in (*quality.ISSUES, quality.ANY)))

# --- jobs ---------------------------------------------------------------------


def score_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the later revenue came from the customers each published version ranked highest.

    Versions cover periods of different length, so compare their shares, not
    their amounts.
    """
    layout = layout_for(spark, data_dir)
    return backtest.score_backtest(read_clv_predictions(spark, layout.table("clv_predictions")),
                                   read_purchases(spark, layout.table("purchases")))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories that the same customers buy more often than chance, to choose bundles."""
    return baskets.category_affinity(read_purchases(spark, layout_for(spark, data_dir).table("purchases")))


def purchase_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each kind of faulty row in the raw feed and write those rows to a quarantine table.

    The quarantine holds the rows as received with the names of their issues.
    The feed itself stays as it is.
    """
    layout = layout_for(spark, data_dir)
    purchases = read_purchases(spark, layout.table("purchases"))
    faulty = write_and_reload(quality.faulty_rows(purchases), layout.output(QUARANTINE))
    return quality.issue_counts(faulty, purchases.agg(F.count(F.lit(1))).scalar())

"""Backtest of published scores: did the customers ranked highest spend the most?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import MONEY
from patronage.operators.features import amount_of
from patronage.operators.ordered import materialize, prefix_sums

DECILES = 10


def usable_scores(scores: DataFrame) -> DataFrame:
    """One row per customer and model version; null and NaN scores are left out."""
    return (scores.where(F.col("predicted_clv").isNotNull() & ~F.isnan("predicted_clv"))
            .dropDuplicates(["customer_id", "model_version"])
            .select("customer_id", "model_version", "predicted_clv", "scored_at"))


def score_deciles(scores: DataFrame) -> DataFrame:
    """Adds ``decile``: 1 for the highest tenth of a version's scores, ties by customer_id.

    Ranks are running counts over range partitions, so no task sorts a whole version.
    """
    keyed = scores.withColumn("_low", -F.col("predicted_clv")).withColumn("_one", F.lit(1))
    ranked = prefix_sums(keyed, order=["_low", "customer_id"], sums=["_one"], by=["model_version"])
    sizes = scores.groupBy("model_version").agg(F.count(F.lit(1)).alias("_n"))
    decile = F.floor((F.col("cum__one") - 1) * DECILES / F.col("_n")) + 1
    return ranked.join(sizes, "model_version").select(*scores.columns, decile.cast("int").alias("decile"))


def later_spend(scores: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per customer and version what the customer spent after the version scored them.

    A customer's scores are one row in the join, so purchases pass it once
    however many versions there are. The inner join lets Spark split the rows
    of a customer who holds a large share of them.
    """
    scored = scores.groupBy("customer_id").agg(
        F.collect_list(F.struct("model_version", "scored_at")).alias("versions"))
    orders = purchases.select("customer_id", "order_date", amount_of(purchases).alias("_amount"))
    return (orders.join(scored, "customer_id")
            .select("customer_id", "order_date", "_amount", F.explode("versions").alias("_v"))
            .where(F.col("order_date") > F.col("_v.scored_at"))
            .groupBy("customer_id", F.col("_v.model_version").alias("model_version"))
            .agg(F.sum("_amount").alias("later")))


def score_backtest(scores: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per version and decile: customers, mean score, later revenue and its share of the version's."""
    scores = materialize(usable_scores(scores))
    spent = later_spend(scores, purchases)
    deciles = (score_deciles(scores).join(spent, ["customer_id", "model_version"], "left")
               .groupBy("model_version", "decile")
               .agg(F.count(F.lit(1)).alias("customers"), F.avg("predicted_clv").alias("mean_predicted"),
                    F.sum(F.coalesce("later", F.lit(0).cast(MONEY))).alias("later")))
    deciles = materialize(deciles)
    totals = deciles.groupBy("model_version").agg(F.sum("later").cast("double").alias("_total"))
    revenue = F.col("later").cast("double")
    return deciles.join(totals, "model_version").select(
        "model_version", "decile", "customers", "mean_predicted", revenue.alias("later_revenue"),
        F.when(F.col("_total") != 0, revenue / F.col("_total")).alias("revenue_share"))

"""Which product categories the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import lowered, trimmed


def customer_categories(purchases: DataFrame) -> DataFrame:
    """Per customer the sorted set of categories bought, in lower case without outer white space.

    A customer's rows shrink to their categories before the shuffle, however
    many rows there are.
    """
    return (purchases.select("customer_id", lowered(trimmed("category")).alias("category"))
            .where(F.col("category") != "").groupBy("customer_id")
            .agg(F.sort_array(F.collect_set("category")).alias("categories")))


def category_affinity(purchases: DataFrame) -> DataFrame:
    """Pairs of categories with their customers and lift.

    Lift is how many times more customers buy both than if the two were
    bought independently. Pairs that nobody buys together are left out.
    """
    bought = customer_categories(purchases)
    single = bought.select(F.explode("categories").alias("category")).groupBy("category").agg(
        F.count(F.lit(1)).alias("n"))
    pairs = (bought.select("categories", F.posexplode("categories").alias("at", "category_a"))
             .select("category_a", F.explode(F.slice("categories", F.col("at") + 2, F.size("categories")))
                     .alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("customers_both")))
    everyone = bought.agg(F.count(F.lit(1))).scalar()
    side = lambda x: single.select(F.col("category").alias(f"category_{x}"), F.col("n").alias(f"customers_{x}"))
    expected = F.col("customers_a").cast("double") * F.col("customers_b") / everyone
    return pairs.join(side("a"), "category_a").join(side("b"), "category_b").select(
        "category_a", "category_b", "customers_a", "customers_b", "customers_both",
        (F.col("customers_both") / expected).alias("lift"))

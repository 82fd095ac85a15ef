"""RFM table, quintile scores and segments.

The RFM table uses its own definitions, different from the feature store:
frequency is the number of distinct orders, monetary the mean order-line
amount (junk amounts are null, not 0) and tenure has no +1.

Scores ascend for all three measures, so the longest-absent customers get
the highest R; ``invert_recency`` gives the conventional direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import MONEY, day_diff
from patronage.operators.features import amount_of, snapshot_date
from patronage.operators.ordered import (
    approx_quantiles,
    exact_quantiles,
    materialize,
    prefix_sums,
)

RFM_MEASURES = ("recency", "frequency", "monetary")
#: Quintile edges of the quantile scores.
QUINTILES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
BINS = 5

#: Segment names, tested in this order on the R and F scores.
CHAMPIONS = "Champions"
LOYAL = "Loyal"
AT_RISK = "At Risk"
POTENTIAL_LOYALIST = "Potential Loyalist"
HIBERNATING = "Hibernating"
OTHERS = "Others"
#: Where customers come from who had not bought yet.
NEW = "New"


def rfm_table(purchases: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """Per buyer recency, distinct-order frequency, mean amount, tenure and revenue.

    Distinct orders are counted in two steps (per customer and order, then
    per customer), each with map-side partial aggregation, so a customer
    holding a large share of all rows never lands whole in one task.
    """
    snap = snapshot if snapshot is not None else snapshot_date(purchases)
    per_order = (purchases
                 .select("customer_id", "order_id", "order_date",
                         amount_of(purchases, default=None).alias("_a"))
                 .groupBy("customer_id", "order_id")
                 .agg(F.count("_a").alias("_na"), F.sum("_a").alias("_sa"),
                      F.min("order_date").alias("_f"), F.max("order_date").alias("_l")))
    per_customer = (per_order.groupBy("customer_id")
                    .agg(F.count("order_id").alias("frequency"),
                         F.sum("_na").alias("_na"), F.sum("_sa").alias("_sa"),
                         F.min("_f").alias("_f"), F.max("_l").alias("_l")))
    total = F.col("_sa").cast("double")
    return per_customer.select(
        "customer_id",
        day_diff("_l", snap).alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.when(F.col("_na") > 0, total / F.col("_na")).alias("monetary"),
        day_diff("_f", "_l").alias("tenure_days"),
        F.coalesce(total, F.lit(0).cast(MONEY).cast("double")).alias("total_revenue"),
    )


def _long(rfm: DataFrame, measures=RFM_MEASURES) -> DataFrame:
    return rfm.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in measures])).alias("_m")).select("customer_id", "_m.*")


def quintile_edges(rfm: DataFrame, approximate: bool = False,
                   accuracy: int = 10_000) -> Column:
    """Scalar subquery: a struct with one edge array per measure."""
    long = _long(rfm)
    if approximate:
        q = approx_quantiles(long, "value", QUINTILES, by=["measure"], accuracy=accuracy)
    else:
        q = exact_quantiles(long, "value", QUINTILES, by=["measure"])
    row = q.groupBy().pivot("measure", list(RFM_MEASURES)).agg(F.first("quantiles"))
    return row.select(F.struct(*[F.col(m) for m in RFM_MEASURES])).scalar()


def quantile_score(value: Column, edges: Column) -> Column:
    """Number of distinct edges strictly below the value, at least 1.

    Bins are right-closed, the minimum scores 1, tied values share a score
    and a constant column scores 1. Null stays null.
    """
    below = F.size(F.filter(F.array_distinct(edges), lambda e: e < value))
    return F.when(value.isNotNull(), F.greatest(F.lit(1), below))


def bin_count(edges: Column) -> Column:
    """Number of quantile bins left after equal edges merge (at least 1)."""
    return F.greatest(F.size(F.array_distinct(edges)) - 1, F.lit(1))


def _with_rfm_score(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "RFM_score",
        (F.col("R_score") * 100 + F.col("F_score") * 10 + F.col("M_score")).cast("int"))


def rfm_scores(rfm: DataFrame, invert_recency: bool = False,
               approximate: bool = False) -> DataFrame:
    """Quintile scores R, F, M from exact (or sketch) quantile edges."""
    # The edges are projected into a column first: Spark does not evaluate
    # subqueries inside higher-order functions.
    rfm = materialize(rfm)
    with_edges = rfm.withColumn("_edges", quintile_edges(rfm, approximate=approximate))
    edges = F.col("_edges")
    scores = {m: quantile_score(F.col(m).cast("double"), edges.getField(m)).cast("int")
              for m in RFM_MEASURES}
    r = scores["recency"]
    if invert_recency:
        r = (bin_count(edges.getField("recency")) + 1 - r).cast("int")
    out = with_edges.select(*rfm.columns, r.alias("R_score"), scores["frequency"].alias("F_score"),
                            scores["monetary"].alias("M_score"))
    return _with_rfm_score(out)


def rank_scores(rfm: DataFrame, bins: int = BINS) -> DataFrame:
    """Equal-width bins over ranks 1..n (ties broken by customer_id).

    score = max(1, ceil((rank - 1) * bins / (n - 1))), 1 when n = 1. Ranks
    come from distributed prefix sums, not from one global window.
    """
    rfm = materialize(rfm)
    long = _long(rfm).where(F.col("value").isNotNull()).withColumn("_one", F.lit(1))
    ranked = prefix_sums(long, order=["value", "customer_id"], sums=["_one"], by=["measure"])
    counts = long.groupBy("measure").agg(F.count(F.lit(1)).alias("_n"))
    scored = ranked.join(F.broadcast(counts), "measure").select(
        "customer_id", "measure",
        F.when(F.col("_n") == 1, F.lit(1)).otherwise(
            F.greatest(F.lit(1), F.ceil((F.col("cum__one") - 1) * bins / (F.col("_n") - 1))))
        .cast("int").alias("score"))
    wide = (scored.groupBy("customer_id")
            .pivot("measure", list(RFM_MEASURES)).agg(F.first("score"))
            .select("customer_id", F.col("recency").alias("R_score"),
                    F.col("frequency").alias("F_score"), F.col("monetary").alias("M_score")))
    return _with_rfm_score(rfm.join(wide, "customer_id", "left"))


def segment(r: Column, f: Column) -> Column:
    """First matching segment on the R and F scores; nulls fall to Others."""
    return (F.when((r >= 4) & (f >= 4), CHAMPIONS)
            .when((r >= 3) & (f >= 3), LOYAL)
            .when((r >= 4) & (f <= 2), AT_RISK)
            .when((r <= 2) & (f >= 3), POTENTIAL_LOYALIST)
            .when((r <= 2) & (f <= 2), HIBERNATING)
            .otherwise(OTHERS))


def rfm_segments(scores: DataFrame) -> DataFrame:
    return scores.withColumn("rfm_segment", segment(F.col("R_score"), F.col("F_score")))


def segment_counts(segments: DataFrame) -> DataFrame:
    """Customers per segment, largest first, ties by name."""
    return (segments.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.desc("customers"), F.asc("rfm_segment")))


def rfm_value_map(segments: DataFrame) -> DataFrame:
    """A value proxy per customer: mean order value times distinct orders."""
    return segments.select(
        "customer_id", "recency", "frequency", "monetary", "RFM_score", "rfm_segment",
        (F.col("monetary") * F.col("frequency")).alias("clv_proxy"))


def segment_migration(before: DataFrame, now: DataFrame) -> DataFrame:
    """Customers per pair of earlier and current segment, and their share of the earlier one.

    Customers of ``now`` that ``before`` lacks come from ``New``.
    """
    moves = (now.select("customer_id", F.col("rfm_segment").alias("to_segment"))
             .join(before.select("customer_id", F.col("rfm_segment").alias("from_segment")), "customer_id", "left")
             .groupBy(F.coalesce("from_segment", F.lit(NEW)).alias("from_segment"), "to_segment")
             .agg(F.count(F.lit(1)).alias("customers")))
    # At most one row for each pair of segments reaches this window.
    total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return moves.withColumn("share", F.col("customers") / total)

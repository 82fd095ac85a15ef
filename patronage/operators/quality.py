"""Faults in the raw purchase feed, found before it shapes features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import lowered, trimmed
from patronage.operators.features import amount_of
from patronage.operators.ordered import SENT_TO_ALL, materialize

ANY = "any"
ISSUES = ("bad_amount", "missing_date", "missing_category", "missing_channel", "variant_category",
          "variant_channel", "repeated_row")


def rare_spellings(purchases: DataFrame, column: str) -> DataFrame:
    """Values that a more frequent one equals but for case and outer white space."""
    counts = (purchases.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_text", lowered(trimmed(column))))
    usual = counts.groupBy("_text").agg(F.max("_n").alias("_most"))
    return counts.join(usual, "_text").where(F.col("_n") < F.col("_most")).select(column)


def faulty_rows(purchases: DataFrame) -> DataFrame:
    """Every row with an issue, as received, with the names of its issues.

    Of rows that are equal in every column, all but one are repeats. Equal
    rows are counted before the shuffle and travel as one. A feed has few
    categories and channels, so the rare spellings go to the rows: sending the
    rows to their spelling would put most of the feed into a few tasks.
    """
    columns = purchases.columns
    rows = purchases.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    for column in ("category", "channel"):
        rare = materialize(rare_spellings(purchases, column).withColumn(f"_rare_{column}", F.lit(True)))
        rows = rows.join(F.broadcast(rare) if rare.count() <= SENT_TO_ALL else rare, column, "left")

    def missing(column: str) -> Column:
        return F.coalesce(trimmed(column) == "", F.lit(True))

    tests = {
        "bad_amount": amount_of(purchases, default=None).isNull(),
        "missing_date": F.col("order_date").isNull(),
        "missing_category": missing("category"),
        "missing_channel": missing("channel"),
        "variant_category": F.col("_rare_category").isNotNull(),
        "variant_channel": F.col("_rare_channel").isNotNull(),
    }
    found = F.filter(F.array(*[F.when(test, name) for name, test in tests.items()]), lambda x: x.isNotNull())
    # Copy 0 is the row itself; the others are repeats on top of its own issues.
    each = rows.select(*columns, found.alias("_found"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)).alias("_copy"))
    issues = F.when(F.col("_copy") > 0, F.array_append("_found", F.lit("repeated_row"))).otherwise(F.col("_found"))
    return each.select(*columns, issues.alias("issues")).where(F.size("issues") > 0)


def issue_counts(faulty: DataFrame, total: Column) -> DataFrame:
    """Rows and share of all ``total`` rows for each issue, and for any of them."""
    counts = faulty.select(F.explode(F.array_append("issues", F.lit(ANY))).alias("issue")).groupBy("issue").agg(
        F.count(F.lit(1)).alias("rows"))
    names = faulty.sparkSession.createDataFrame([(name,) for name in (*ISSUES, ANY)], "issue string")
    rows = F.coalesce("rows", F.lit(0))
    return names.join(counts, "issue", "left").select(
        "issue", rows.cast("long").alias("rows"),
        F.when(total > 0, rows / total).otherwise(0.0).alias("share"))

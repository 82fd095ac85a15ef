"""Draw a training mix whose sources meet target weights.

The corpus is a tree: domains hold languages, which hold sources. A token
budget flows from the root to the leaves in proportion to the target weights.
A branch that has too few tokens, even when read several times, gives what it
cannot use to its siblings first; only what the whole family cannot use
reaches the branches of its ancestors. Each leaf then supplies the beginning
of its documents in a seeded random order, drawn anew for each pass over them.

Only sums per leaf and per slice of a leaf's order are gathered; documents
themselves are never sorted or moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from patronage.llm.shared import WORD, read, settled

#: Documents in a slice of a leaf's order; one slice per leaf is looked at closely.
SLICE = 5000
#: Stands for a missing domain, language or source.
MISSING = "\u0000"

#: Weight among siblings by level; a value that is not listed weighs 1.
WEIGHTS = (
    {"crawl": 2.0, "curated": 3.0},
    {"en": 7.0, "de": 1.0, "fr": 1.0, "es": 1.0},
    {},
)


def _weight(level: str, weights: dict[str, float]) -> Column:
    value = F.lit(1.0)
    for name, weight in weights.items():
        value = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(value)
    return value


def leaf_quotas(leaves: DataFrame, levels: list[str], weights, budget: float, epochs: int) -> DataFrame:
    """Add ``quota``, the tokens that each leaf supplies; ``leaves`` holds levels and tokens.

    The quotas add up to the budget, or to all that ``epochs`` passes give.
    """
    nodes = leaves.withColumn("quota", F.least(
        F.lit(float(budget)), epochs * F.sum("tokens").over(W.partitionBy(F.lit(0))).cast("double")))
    for depth, level in enumerate(levels):
        parent = levels[:depth]
        branch = (nodes.groupBy(*parent, level)
                  .agg(F.first("quota").alias("given"), (epochs * F.sum("tokens")).cast("double").alias("most"))
                  .withColumn("weight", _weight(level, weights[depth])))
        family = W.partitionBy(*parent, F.lit(0))
        # Branches fill up in this order as the family's budget rises.
        order = family.orderBy(F.col("most") / F.col("weight"), level)
        filled = (F.sum("most").over(order.rowsBetween(W.unboundedPreceding, 0))
                  + F.col("most") / F.col("weight")
                  * F.coalesce(F.sum("weight").over(order.rowsBetween(1, W.unboundedFollowing)), F.lit(0.0)))
        branch = branch.withColumn("full", filled <= F.col("given"))
        used = F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(family), F.lit(0.0))
        others = F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
        branch = branch.withColumn("share", F.when(F.col("full"), F.col("most")).otherwise(
            F.least(F.col("most"), (F.col("given") - used) * F.col("weight") / others)))
        nodes = nodes.drop("quota").join(
            branch.select(*parent, level, F.col("share").alias("quota")), [*parent, level])
    return nodes


def mix_sources(documents: DataFrame, *, levels: list[str], weights=WEIGHTS, tokens: str,
                id_column: str = "doc_id", share: float = 0.5, epochs: int = 2,
                seed: int = 1) -> DataFrame:
    """Draw documents so that the branches of the tree meet their weights.

    ``levels`` names the tree's columns from the root down, ``weights`` the
    weight of each value among its siblings by level, ``tokens`` the column
    with each row's length. The budget is ``share`` of all tokens. Returns
    the rows drawn with all their columns and ``epoch`` (from 0); a row drawn
    in several passes is returned once for each.

    A leaf's quota is met to half a document. Null levels form a branch of
    their own; null lengths count as 0. Rows that repeat id and length are
    drawn together. An empty table stays empty. A column named epoch is replaced.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    # The caller's columns travel as one, so that their names cannot clash with those used here.
    keyed = documents.drop("epoch").select(
        F.struct("*").alias("row"), F.coalesce(F.col(tokens).cast("long"), F.lit(0)).alias("_tokens"),
        F.col(id_column).alias("_id"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(n) for n, c in zip(names, levels, strict=True)])
    slim = settled(keyed.select(*names, "_tokens", "_id"))
    leaves = slim.groupBy(*names).agg(F.sum("_tokens").alias("tokens"), F.count("*").alias("n"))
    total = slim.agg(F.sum("_tokens")).first()[0] or 0
    plan = leaf_quotas(leaves, names, weights, share * total, epochs)
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("quota") / F.col("tokens") + 1e-9)).otherwise(0)
    plan = settled(plan.withColumn("_passes", F.least(passes, F.lit(epochs)).cast("int"))
                   .withColumn("_open", F.greatest(F.col("quota") - F.col("_passes") * F.col("tokens"), F.lit(0.0)))
                   .withColumn("_slices", F.ceil(F.col("n") / SLICE)).drop("quota", "tokens", "n"))

    # The last, unfinished pass: find the document at which each leaf's quota is met.
    turn = F.xxhash64(F.lit(seed), "_passes", "_id", "_tokens")
    placed = slim.join(plan, names).withColumn("_turn", turn).withColumn(
        "_slice", F.floor((F.col("_turn") / 2.0 ** 64 + 0.5) * F.col("_slices")))
    slices = placed.groupBy(*names, "_slice").agg(F.sum("_tokens").alias("held"), F.first("_open").alias("_open"))
    ahead = F.sum("held").over(W.partitionBy(*names).orderBy("_slice")) - F.col("held")
    edge = (slices.withColumn("ahead", ahead)
            .filter((F.col("ahead") < F.col("_open")) & (F.col("_open") <= F.col("ahead") + F.col("held")))
            .select(*names, "_slice", "ahead"))
    order = W.partitionBy(*names).orderBy("_turn", "_id").rowsBetween(W.unboundedPreceding, 0)
    last = (placed.join(edge, [*names, "_slice"])
            .withColumn("_middle", F.col("ahead") + F.sum("_tokens").over(order) - F.col("_tokens") / 2)
            .groupBy(*names).agg(
                F.max(F.when(F.col("_middle") <= F.col("_open"), F.col("_turn"))).alias("_last"),
                F.min("_turn").alias("_first")))
    plan = plan.join(last, names, "left").withColumn(
        "_last", F.when(F.col("_first").isNotNull(), F.coalesce("_last", F.col("_first") - 1))).drop("_first")

    drawn = F.col("_passes") + F.when(turn <= F.col("_last"), 1).otherwise(0)
    return (keyed.join(settled(plan), names).withColumn("_drawn", drawn).filter(F.col("_drawn") > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_drawn") - 1)))
            .select("row.*", "epoch"))


def with_domain(documents: DataFrame) -> DataFrame:
    """Add ``domain``: the web crawl (src0) or the curated sources, and the word count."""
    return documents.withColumns({
        "domain": F.when(F.col("source") == "src0", "crawl").otherwise("curated"),
        "n_words": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")})


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the corpus's words, drawn by domain, language and source."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    documents = with_domain(documents).drop("text")
    return mix_sources(documents, levels=["domain", "lang", "source"], tokens="n_words")

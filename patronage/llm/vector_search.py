"""Exact top-k search by inner product with a vector-approximation file.

Vectors are cut into blocks. In a block every component is stored as the
number of a quantisation cell (one byte). Scanning the cells bounds each
vector's score for a query from above and below; the exact vectors are then
read in order of their upper bounds until no unread vector can still enter
the query's k best. The best of all blocks are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from patronage.llm.shared import read, ship_package

#: Vectors held at once by a task: queries of a group, candidates of a group.
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16384
CELLS = 64
#: Exact vectors read per query between two looks at the bound.
STRIDE = 64


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell numbers (one byte a component) and each cell's lower and upper edge by dimension."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    width = np.where(high > low, (high - low) / CELLS, 1.0)
    cells = np.clip((vectors - low) // width, 0, CELLS - 1).astype(np.uint8)
    steps = np.arange(CELLS)[:, None]
    # Widened by a rounding step, so that a value on an edge lies inside its cell.
    slack = 1e-9 * (np.abs(low) + np.abs(high) + 1)
    return cells, low + steps * width - slack, low + (steps + 1) * width + slack


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                  ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its id, and ids and scores of the k best vectors of this block.

    Equal scores go to the smaller id; a vector with the query's id is left out.
    """
    if not len(vectors):
        return
    cells, lower, upper = quantised(vectors)
    dims = np.arange(vectors.shape[1])
    cell_low, cell_high = lower[cells, dims], upper[cells, dims]
    for at in range(0, len(queries), 256):
        part = queries[at:at + 256]
        up, down = np.maximum(part, 0), np.minimum(part, 0)
        most = up @ cell_high.T + down @ cell_low.T
        least = up @ cell_low.T + down @ cell_high.T
        for row, (query, own) in enumerate(zip(part, query_ids[at:at + 256], strict=True)):
            bound, others = most[row], ids != own
            # At least k vectors score this much, so lower bounds rule the rest out.
            if others.sum() > k:
                floor = np.partition(np.where(others, least[row], -np.inf), -k)[-k]
                others &= bound >= floor
            wanted = np.flatnonzero(others)
            wanted = wanted[np.argsort(-bound[wanted], kind="stable")]
            found_ids, found = np.empty(0, np.int64), np.empty(0)
            for step in range(0, len(wanted), STRIDE):
                if len(found) == k and bound[wanted[step]] < found[-1]:
                    break
                rows = wanted[step:step + STRIDE]
                found = np.concatenate([found, vectors[rows] @ query])
                found_ids = np.concatenate([found_ids, ids[rows]])
                keep = np.lexsort((found_ids, -found))[:k]
                found, found_ids = found[keep], found_ids[keep]
            yield int(own), found_ids, found


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best vectors of each query: query_id, rank (from 1), vec_id, score.

    Both inputs hold vec_id (long) and vector (array of integers, less than
    2^53 in any inner product). Vectors that are null or hold a null take no
    part; a vector shorter than another counts as filled up with zeros. A
    query never finds its own id. Ties go to the smaller vec_id. Repeated
    candidate rows count once each. Repeated queries count as one; of different
    vectors under one id, the smallest in array order is searched for.
    """
    ship_package(vectors.sparkSession)
    usable = lambda df: df.select("vec_id", "vector").filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
        & ~F.exists("vector", lambda x: x.isNull()))
    vectors = usable(vectors)
    queries = usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_queries = queries.count()
    q_blocks = max(1, -(-n_queries // QUERY_BLOCK))
    c_blocks = max(1, -(-vectors.count() // CANDIDATE_BLOCK))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row once for every block of the other side."""
        return df.withColumns({
            own: F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))})

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        width = max([0, *asked["vector"].map(len), *stored["vector"].map(len)])

        def matrix(column: pd.Series) -> np.ndarray:
            out = np.zeros((len(column), width))
            for i, x in enumerate(column):
                out[i, :len(x)] = x
            return out

        found = [(own, ids, scores.astype(np.int64)) for own, ids, scores in best_of_block(
            matrix(asked["vector"]), asked["vec_id"].to_numpy(),
            matrix(stored["vector"]), stored["vec_id"].to_numpy(), k)]
        return pd.DataFrame({
            "query_id": np.repeat([x[0] for x in found], [len(x[1]) for x in found]).astype("int64"),
            "vec_id": np.concatenate([np.empty(0, np.int64), *(x[1] for x in found)]),
            "score": np.concatenate([np.empty(0, np.int64), *(x[2] for x in found)])})

    asked = dealt(queries, "_q", q_blocks, "_c", c_blocks).groupBy("_q", "_c")
    stored = dealt(vectors, "_c", c_blocks, "_q", q_blocks).groupBy("_q", "_c")
    found = asked.cogroup(stored).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_steps(embedding: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if any component is null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(F.forall(embedding, finite),
                  F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding by integer inner product."""
    vectors = read(spark, folder, "embeddings").select(
        "vec_id", whole_steps(F.col("embedding"), 64).alias("vector"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0), 20)

"""Exact path-dependent TreeSHAP for the boosted-tree forecast.

Spark ML has no SHAP, so the trees of the saved model (their splits, leaf
values and training covers, a few thousand nodes whatever the data size)
are shipped to the Python workers, and ``mapInPandas`` explains each Arrow
batch with NumPy. Customers whose features lie between the same split
thresholds have the same SHAP values, so each such set is explained once.

For one tree the path-dependent expectation given a feature set S is
``sum over leaves L of v_L * prod over path features j of (o_j if j in S
else z_j)``, where z_j is the product of cover fractions of the path's
splits on j and o_j(x) says whether x satisfies all of them (Lundberg,
Erion and Lee, 2018). Each leaf is therefore a product game, whose Shapley
values have a closed form through elementary symmetric polynomials of the
z_j; the computation is vectorised over the rows of a batch, leaf by leaf.
The base value is the same expectation with S empty, so the values of a
row plus the base value add up to its prediction.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows explained in one go, which bounds a task's memory.
ROWS_AT_ONCE = 500


@dataclass
class Leaf:
    value: float
    features: np.ndarray   # unique path features, shape (d,)
    lower: np.ndarray      # x must be > lower (per feature)
    upper: np.ndarray      # x must be <= upper (per feature)
    zero: np.ndarray       # product of cover fractions per feature


def leaves_of_tree(nodes: dict[int, dict]) -> list[Leaf]:
    """Flatten one tree (node id -> node) into leaves with merged path conditions."""
    out: list[Leaf] = []

    def walk(node_id: int, path: dict[int, list[float]]) -> None:
        node = nodes[node_id]
        if node["left"] < 0:
            feats = np.array(sorted(path), dtype=np.int64)
            lower = np.array([path[f][0] for f in feats], dtype=np.float64)
            upper = np.array([path[f][1] for f in feats], dtype=np.float64)
            zero = np.array([path[f][2] for f in feats], dtype=np.float64)
            out.append(Leaf(node["value"], feats, lower, upper, zero))
            return
        f, thr, cover = node["feature"], node["threshold"], node["cover"]
        for child, goes_left in ((node["left"], True), (node["right"], False)):
            frac = nodes[child]["cover"] / cover if cover > 0 else 0.0
            lo, hi, z = path.get(f, (-np.inf, np.inf, 1.0))
            new = dict(path)
            new[f] = (lo, min(hi, thr), z * frac) if goes_left else (max(lo, thr), hi, z * frac)
            walk(child, new)

    walk(0, {})
    return out


def _shapley_weights(d: int) -> np.ndarray:
    """w(k) = k! (d - k - 1)! / d! for coalitions of size k among d players."""
    return np.array([factorial(k) * factorial(d - k - 1) / factorial(d) for k in range(d)])


@dataclass
class LeafGroup:
    """All leaves whose paths test ``d`` distinct features, as arrays."""

    features: np.ndarray   # (L, d) feature indices
    lower: np.ndarray      # (L, d)
    upper: np.ndarray      # (L, d)
    table: np.ndarray      # (L, 2^d, d) SHAP contribution per satisfied-pattern


def _pattern_table(scale: np.ndarray, zero: np.ndarray) -> np.ndarray:
    """SHAP contributions of L product games for each of the 2^d patterns.

    For pattern bits o (which path features the row satisfies) and leaf
    factor z: phi_i = scale (o_i - z_i) prod_{j != i, o_j = 0} z_j
    sum_k w(k) e_{|A| - k}(z_A), A = {j != i : o_j = 1}.
    """
    n_leaves, d = zero.shape
    patterns = 1 << d
    bits = ((np.arange(patterns)[:, None] >> np.arange(d)[None, :]) & 1).astype(np.float64)
    w = _shapley_weights(d)
    table = np.zeros((n_leaves, patterns, d))
    for i in range(d):
        outside = np.ones((n_leaves, patterns))
        e = np.zeros((d, n_leaves, patterns))
        e[0] = 1.0
        count = np.zeros(patterns, dtype=np.int64)
        for j in range(d):
            if j == i:
                continue
            o = bits[:, j][None, :]
            zj = zero[:, j][:, None]
            outside *= np.where(o > 0, 1.0, zj)
            e[1:] = e[1:] + (o * zj)[None, :, :] * e[:-1]
            count += bits[:, j].astype(np.int64)
        total = np.zeros((n_leaves, patterns))
        for k in range(d):
            idx = count - k
            ok = idx >= 0
            picked = e[np.clip(idx, 0, d - 1), :, np.arange(patterns)].T
            total += np.where(ok[None, :], w[k] * picked, 0.0)
        table[:, :, i] = scale[:, None] * (bits[:, i][None, :] - zero[:, i][:, None]) * outside * total
    return table


def build_groups(trees: list[list[Leaf]], weights: list[float]) -> tuple[dict[int, LeafGroup], float]:
    """Group the leaves of all trees by path length and precompute their tables.

    Returns the groups and the model's base value (expected prediction under
    the training covers).
    """
    by_d: dict[int, list[tuple[float, Leaf]]] = {}
    base = 0.0
    for leaves, weight in zip(trees, weights):
        for leaf in leaves:
            scale = float(weight) * leaf.value
            d = len(leaf.features)
            base += scale * float(np.prod(leaf.zero)) if d else scale
            if d and scale != 0.0:
                by_d.setdefault(d, []).append((scale, leaf))
    groups = {}
    for d, items in by_d.items():
        scale = np.array([s for s, _ in items])
        zero = np.stack([lf.zero for _, lf in items])
        groups[d] = LeafGroup(
            features=np.stack([lf.features for _, lf in items]),
            lower=np.stack([lf.lower for _, lf in items]),
            upper=np.stack([lf.upper for _, lf in items]),
            table=_pattern_table(scale, zero))
    return groups, base


def explain_rows(x: np.ndarray, groups: dict[int, LeafGroup], n_features: int,
                 chunk: int = 512) -> np.ndarray:
    """SHAP values of rows ``x`` (n, n_features) from precomputed leaf groups."""
    n = x.shape[0]
    phi = np.zeros((n, n_features))
    for d, g in groups.items():
        powers = 1 << np.arange(d)
        for start in range(0, len(g.features), chunk):
            feats = g.features[start:start + chunk]
            lc = len(feats)
            xs = x[:, feats]                                           # (n, lc, d)
            ones = (xs > g.lower[start:start + lc]) & (xs <= g.upper[start:start + lc])
            pattern = ones.astype(np.int64) @ powers                   # (n, lc)
            contrib = g.table[start:start + lc][np.arange(lc)[None, :], pattern]   # (n, lc, d)
            onehot = np.zeros((lc * d, n_features))
            onehot[np.arange(lc * d), feats.reshape(-1)] = 1.0
            phi += contrib.reshape(n, lc * d) @ onehot
    return phi


def explain_leaves(x: np.ndarray, leaves: list[Leaf], weight: float,
                   phi: np.ndarray) -> float:
    """Add one tree's SHAP values of rows ``x`` to ``phi``; return its base value."""
    groups, base = build_groups([leaves], [weight])
    phi += explain_rows(x, groups, phi.shape[1])
    return base


def tree_tables(spark: SparkSession, model_path: str, model: PipelineModel) -> list[list[Leaf]]:
    """Read the saved trees (splits, leaf values, covers) of the boosting stage."""
    gbt = model.stages[-1]
    stage_dir = f"{model_path}/stages/{len(model.stages) - 1}_{gbt.uid}"
    rows = (spark.read.parquet(f"{stage_dir}/data")
            .select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats",
                    "nodeData.leftChild", "nodeData.rightChild",
                    F.col("nodeData.split.featureIndex").alias("feature"),
                    F.col("nodeData.split.leftCategoriesOrThreshold").alias("thr"))
            .collect())
    trees: dict[int, dict[int, dict]] = {}
    for r in rows:
        thr = r["thr"][0] if r["thr"] else 0.0
        trees.setdefault(r["treeID"], {})[r["id"]] = {
            "value": float(r["prediction"]), "cover": float(r["impurityStats"][0]),
            "left": int(r["leftChild"]), "right": int(r["rightChild"]),
            "feature": int(r["feature"]), "threshold": float(thr)}
    return [leaves_of_tree(trees[t]) for t in sorted(trees)]


def split_cell(features: list[str], leaves: list[list[Leaf]]) -> Column:
    """How many of each feature's split thresholds a row exceeds; -1 for a missing value."""
    cuts: list[set[float]] = [set() for _ in features]
    for leaf in (leaf for tree in leaves for leaf in tree):
        for f, low, high in zip(leaf.features, leaf.lower, leaf.upper):
            cuts[f].update(float(t) for t in (low, high) if np.isfinite(t))

    def exceeded(value: Column, thresholds: set[float]) -> Column:
        above = F.filter(F.array(*map(F.lit, sorted(thresholds))).cast("array<double>"), lambda t: value > t)
        return F.when(value.isNull() | F.isnan(value), -1).otherwise(F.size(above))

    return F.array(*[exceeded(F.col(f), cuts[i]) for i, f in enumerate(features)])


def shap_values(rows: DataFrame, features: list[str], leaves: list[list[Leaf]],
                weights: list[float], key: str = "customer_id") -> DataFrame:
    """Per row: one SHAP value per feature, the base value and the tree sum.

    ``rows`` holds the model's (standardised) inputs under ``features``.
    The leaf tables are computed once on the driver; their size is bounded
    by the model (trees x leaves x 2^depth), not by the data, and they
    travel with the task.
    """
    fields = [T.StructField("_cell", T.ArrayType(T.IntegerType()))]
    fields += [T.StructField(f, T.DoubleType()) for f in features]
    fields += [T.StructField("_base", T.DoubleType()), T.StructField("_tree_sum", T.DoubleType())]
    schema = T.StructType(fields)

    groups, base = build_groups(leaves, weights)

    def explain(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=np.float64)
            phi = np.concatenate([explain_rows(x[i:i + ROWS_AT_ONCE], groups, len(features))
                                  for i in range(0, max(len(x), 1), ROWS_AT_ONCE)])
            out = pd.DataFrame(phi, columns=features)
            out.insert(0, "_cell", pdf["_cell"].to_numpy())
            out["_base"] = base
            out["_tree_sum"] = base + phi.sum(axis=1)
            yield out

    # Python workers may not have this package installed: ship the explainer
    # (and its leaf tables) with the task instead of importing it there.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    placed = rows.withColumn("_cell", split_cell(features, leaves))
    # Few rows, but much work for each: spread them over all cores.
    cells = placed.groupBy("_cell").agg(*[F.min(f).alias(f) for f in features]).repartition(
        rows.sparkSession.sparkContext.defaultParallelism)
    values = cells.mapInPandas(explain, schema)
    return placed.select(key, "_cell").join(values, "_cell").drop("_cell")


def mean_abs_shap(values: DataFrame, features: list[str]) -> DataFrame:
    """Mean |SHAP| per feature, ranked (ties by name)."""
    long = values.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.abs(F.col(f)).alias("v")) for f in features]))
        .alias("_s")).select("_s.*")
    agg = long.groupBy("feature").agg(F.avg("v").alias("mean_abs_shap"))
    w = Window.orderBy(F.desc("mean_abs_shap"), F.asc("feature"))
    return agg.select("feature", "mean_abs_shap", F.row_number().over(w).cast("int").alias("rank"))

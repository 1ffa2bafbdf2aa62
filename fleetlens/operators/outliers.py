"""Isolation-forest outlier model over tick features, trained and applied on Spark.

* Sampling: each tree needs its own sample of min(256, n) nominal rows. A hash of the row
  decides for how many trees it is a candidate, twice as many as needed in all; the first 256
  of each tree in hash order are kept. The sample is at most trees x 256 rows whatever the
  history size, and the same under any partitioning.
* Growing: one ``applyInPandas`` group per tree holds at most 256 rows. Nodes come out as
  rows (tree, node, feature, split, left, right, size), which is the stored model table.
* Scoring: the node table (at most trees x 511 rows by construction) is shipped to the
  tasks and every Arrow batch walks all trees at once with numpy. A score depends only on a
  row's features, so equal rows get equal flags under any partitioning.
* Threshold: the 98th percentile of training scores, found by counting scores per bin and
  then again within the bin that holds it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fleetlens.functions.columns import clean

FEATURES = ("motor_temp", "motor_current", "battery_pct", "v_lin", "min_obstacle_dist")
# features whose null reading has a stand-in value
NULL_AS = {"v_lin": 0.0, "min_obstacle_dist": 3.5}
N_TREES = 100
SAMPLE = 256
SEED = 42
QUANTILE = 0.98
EULER = 0.5772156649015329
BLOCK_ROWS = 256

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("split", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("psi", T.LongType()),
    ]
)


def feature_columns() -> list[Column]:
    out = []
    for f in FEATURES:
        v = clean(f)
        if f in NULL_AS:
            v = F.coalesce(F.col(f).cast("double"), F.lit(NULL_AS[f]))
            v = F.nanvl(v, F.lit(None).cast("double"))
        out.append(v.alias(f"_x_{f}"))
    return out


def usable(df: DataFrame) -> Column:
    """True where every feature is present after the stand-ins."""
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f"_x_{f}").isNotNull()
    return cond


def c_factor(m):
    """Average path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def training_sample(rows: DataFrame, n: int, trees: int = N_TREES, psi: int = SAMPLE, seed: int = SEED) -> DataFrame:
    """Up to ``psi`` rows per tree, drawn without replacement within each tree."""
    h = F.xxhash64(F.lit(seed), *[F.col(f"_x_{f}") for f in FEATURES], "ts", "robot_id", "run_id")
    part = F.pmod(F.xxhash64(F.lit(seed), h), F.lit(1 << 20)) / float(1 << 20)
    copies = F.least(F.floor(F.lit(2.0 * trees * psi / max(n, 1)) + part), F.lit(trees)).cast("int")
    base = rows.withColumn("_h", h).withColumn("_copies", copies).filter("_copies > 0")
    trees_of = F.transform(F.sequence(F.lit(1), F.col("_copies")), lambda j: F.pmod(F.col("_h") + j, F.lit(trees)).cast("int"))
    ex = base.select("*", F.explode(trees_of).alias("tree"))
    pri = F.xxhash64(F.lit(seed + 1), F.col("tree"), F.col("_h"))
    w = Window.partitionBy("tree").orderBy(pri)
    return ex.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= psi).drop("_r", "_h", "_copies")


def _grow(seed: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = pdf[[f"_x_{f}" for f in FEATURES]].to_numpy(dtype=float)
        x = x[np.lexsort(x.T)]  # rows arrive in any order
        psi = len(x)
        max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
        rng = np.random.default_rng([seed, tree])
        nodes = []
        stack = [(np.arange(psi), 0, 0)]
        nodes.append(None)
        while stack:
            idx, depth, nid = stack.pop()
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            free = np.flatnonzero(hi > lo)
            if depth >= max_depth or len(idx) <= 1 or free.size == 0:
                nodes[nid] = (tree, nid, -1, float("nan"), -1, -1, len(idx), psi)
                continue
            f = int(rng.choice(free))
            split = float(rng.uniform(lo[f], hi[f]))
            go_left = sub[:, f] < split
            left, right = len(nodes), len(nodes) + 1
            nodes.extend([None, None])
            nodes[nid] = (tree, nid, f, split, left, right, len(idx), psi)
            stack.append((idx[go_left], depth + 1, left))
            stack.append((idx[~go_left], depth + 1, right))
        return pd.DataFrame(nodes, columns=[f.name for f in NODE_SCHEMA.fields])

    return grow


def grow_forest(sample: DataFrame, seed: int = SEED) -> DataFrame:
    cols = ["tree", *[f"_x_{f}" for f in FEATURES]]
    return sample.select(*cols).groupBy("tree").applyInPandas(_grow(seed), NODE_SCHEMA)


class Forest:
    """A stored forest laid out for batch traversal: all trees' nodes in one flat array, where
    a leaf points to itself and holds its path length (depth plus c(leaf size))."""

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
        self.trees = int(nodes["tree"].max()) + 1
        sizes = nodes.groupby("tree")["node"].max().reindex(range(self.trees)).fillna(-1).astype(int) + 1
        self.offset = np.concatenate([[0], np.cumsum(sizes.to_numpy())[:-1]]).astype(np.int64)
        total = int(sizes.sum())
        g = self.offset[nodes["tree"].to_numpy()] + nodes["node"].to_numpy()
        feat = nodes["feature"].to_numpy()
        leaf = feat < 0
        self.feature = np.zeros(total, dtype=np.int64)
        self.split = np.full(total, np.nan)  # no value reaches a leaf's split, so rows stay there
        self.left = np.arange(total, dtype=np.int64)
        self.right = np.arange(total, dtype=np.int64)
        self.feature[g[~leaf]] = feat[~leaf]
        self.split[g[~leaf]] = nodes["split"].to_numpy()[~leaf]
        base = self.offset[nodes["tree"].to_numpy()]
        self.left[g[~leaf]] = base[~leaf] + nodes["left"].to_numpy()[~leaf]
        self.right[g[~leaf]] = base[~leaf] + nodes["right"].to_numpy()[~leaf]
        # depth of every node, from its parent's depth
        depth = np.zeros(total)
        order = np.argsort(g)
        for i in order:
            if not leaf[i]:
                d = depth[g[i]] + 1.0
                depth[self.left[g[i]]] = d
                depth[self.right[g[i]]] = d
        self.value = np.zeros(total)
        self.value[g[leaf]] = depth[g[leaf]] + c_factor(nodes["size"].to_numpy()[leaf])
        self.steps = int(depth.max()) + 1 if total else 1
        psi = nodes.groupby("tree")["psi"].first().to_numpy()
        self.c_psi = float(np.mean(c_factor(psi)))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Few rows at a time, so that what a step reads and writes stays in the processor's cache."""
        return np.concatenate([self._scores(x[i : i + BLOCK_ROWS]) for i in range(0, len(x), BLOCK_ROWS)] or [np.empty(0)])

    def _scores(self, x: np.ndarray) -> np.ndarray:
        first = np.arange(len(x))[:, None] * x.shape[1]
        values = np.ascontiguousarray(x).ravel()
        node = np.broadcast_to(self.offset, (len(x), self.trees))
        for _ in range(self.steps):
            # siblings are neighbours
            node = self.left.take(node) + (values.take(first + self.feature.take(node)) >= self.split.take(node))
        mean_path = self.value.take(node).mean(axis=1)
        return np.power(2.0, -mean_path / self.c_psi)


def score_column(forest: Forest) -> Column:
    """Outlier score of the row's features; null where a feature is missing."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("double")
    def score(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
        ok = ~np.isnan(x).any(axis=1)
        out = np.full(len(x), np.nan)
        if ok.any():
            out[ok] = forest.scores(x[ok])
        return pd.Series(out).where(ok, None)

    return score(*[F.col(f"_x_{f}") for f in FEATURES])


def train(nominal: DataFrame, seed: int = SEED) -> DataFrame:
    """The node table of a forest grown on the usable rows of ``nominal``."""
    rows = nominal.select("run_id", "robot_id", "ts", *feature_columns())
    rows = rows.filter(usable(rows))
    n = rows.count()
    if n == 0:
        raise ValueError("no usable training rows")
    return grow_forest(training_sample(rows, n, seed=seed), seed)


def with_scores(df: DataFrame, forest: Forest) -> DataFrame:
    x = df.select("*", *feature_columns())
    return x.withColumn("score", F.when(usable(x), score_column(forest))).drop(*[f"_x_{f}" for f in FEATURES])


def threshold_of(scored_training: DataFrame, quantile: float = QUANTILE, bins: int = 4096) -> float:
    """The smallest training score that ``quantile`` of all scores don't exceed, to within
    1 / ``bins`` ** 2. Scores lie between 0 and 1."""
    rank = math.ceil(quantile * scored_training.count())
    low, width, below, top = 0.0, 1.0, 0, 0.0
    for _ in range(2):
        width /= bins
        at = F.floor((F.col("score") - low) / width)
        counts = scored_training.groupBy(at.alias("bin")).agg(F.count("*").alias("n"), F.max("score").alias("top"))
        inside = counts.filter(F.col("bin").between(0, bins)).orderBy("bin").collect()
        for row in inside:
            top = row["top"]
            if below + row["n"] >= rank:
                low += row["bin"] * width
                break
            below += row["n"]
    return top

"""Scoring payments with a boosted-tree model, blending and deciding.

A model is a node table (tree, node, feature, threshold, left, right,
value, count): inner nodes send `x <= threshold` left, leaves carry a
margin contribution, and the score is the sigmoid of the summed margin.
The node table is small and fixed by training, so it is read once on the
driver and compiled into column expressions that run inside whole-stage
code generation; very large forests switch to vectorised NumPy traversal
over Arrow batches instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payguard.functions import vocab

TID = "transaction_id"

# Above this many nodes the forest is evaluated with NumPy in Arrow batches
# rather than as one generated expression.
EXPRESSION_NODE_BUDGET = 4000


class TreeModel:
    """A forest held as per-tree NumPy arrays, built from a node table."""

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.drop_duplicates(["tree", "node"]).sort_values(["tree", "node"])
        self.nodes = nodes.reset_index(drop=True)
        self.trees = []
        for _, g in self.nodes.groupby("tree", sort=True):
            size = int(g["node"].max()) + 1
            feat = np.full(size, None, dtype=object)
            thr = np.zeros(size)
            left = np.full(size, -1, dtype=np.int64)
            right = np.full(size, -1, dtype=np.int64)
            val = np.zeros(size)
            cnt = np.zeros(size)
            for r in g.itertuples(index=False):
                n = int(r.node)
                feat[n] = r.feature if isinstance(r.feature, str) else None
                thr[n] = np.nan if pd.isna(r.threshold) else float(r.threshold)
                left[n] = -1 if pd.isna(r.left) else int(r.left)
                right[n] = -1 if pd.isna(r.right) else int(r.right)
                val[n] = 0.0 if pd.isna(r.value) else float(r.value)
                cnt[n] = 0.0 if pd.isna(r.count) else float(r.count)
            self.trees.append(dict(feature=feat, threshold=thr, left=left, right=right,
                                   value=val, count=cnt))

    @classmethod
    def from_table(cls, nodes: DataFrame) -> "TreeModel":
        cols = ["tree", "node", "feature", "threshold", "left", "right", "value", "count"]
        return cls(nodes.select(*cols).toPandas())

    @property
    def n_nodes(self) -> int:
        return len(self.nodes)

    def features(self) -> list[str]:
        return sorted({f for t in self.trees for f in t["feature"] if f is not None})

    # ------------------------------------------------------------ expression
    def margin_expr(self, value_of=None) -> Column:
        """The summed leaf value as one Spark expression."""
        value_of = value_of or (lambda f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)))
        total = None
        for t in self.trees:
            e = self._node_expr(t, 0, value_of)
            total = e if total is None else total + e
        return total if total is not None else F.lit(0.0)

    def _node_expr(self, t, n, value_of) -> Column:
        if n < 0 or n >= len(t["left"]):
            return F.lit(0.0)
        if t["left"][n] < 0:
            return F.lit(float(t["value"][n]))
        f = t["feature"][n]
        x = value_of(f) if f is not None else F.lit(0.0)
        thr = t["threshold"][n]
        cond = x <= F.lit(float(thr)) if not np.isnan(thr) else F.lit(False)
        return F.when(cond, self._node_expr(t, int(t["left"][n]), value_of)).otherwise(
            self._node_expr(t, int(t["right"][n]), value_of))

    # ------------------------------------------------------------ numpy
    def margins(self, X: pd.DataFrame) -> np.ndarray:
        """Summed leaf values for a batch of rows (missing inputs are 0)."""
        return sum(self.tree_values(X), np.zeros(len(X)))

    def tree_values(self, X: pd.DataFrame) -> Iterator[np.ndarray]:
        """Tree by tree, the value of the leaf that each row reaches."""
        n = len(X)
        names = self.features()
        mat = np.zeros((n, max(len(names), 1)))
        for j, f in enumerate(names):
            if f in X:
                mat[:, j] = X[f].astype(float).fillna(0.0).to_numpy()
        col_of = {f: j for j, f in enumerate(names)}
        rows = np.arange(n)
        zero_col = mat.shape[1]
        mat = np.hstack([mat, np.zeros((n, 1))])
        for t in self.trees:
            # A split on an absent input reads 0; a missing child ends the
            # walk with nothing added.
            fidx = np.array([col_of.get(f, zero_col) if f is not None else zero_col
                             for f in t["feature"]], dtype=np.int64)
            size = len(t["left"])
            node = np.zeros(n, dtype=np.int64)
            alive = np.full(n, size > 0)
            while True:
                inner = alive & (t["left"][np.where(alive, node, 0)] >= 0)
                if not inner.any():
                    break
                cur = np.where(inner, node, 0)
                x = mat[rows, fidx[cur]]
                nxt = np.where(x <= t["threshold"][cur], t["left"][cur], t["right"][cur])
                ok = (nxt >= 0) & (nxt < size)
                alive = np.where(inner, ok, alive)
                node = np.where(inner & ok, nxt, node)
            yield np.where(alive, t["value"][np.where(alive, node, 0)], 0.0)


def score_trees(features: DataFrame, model: TreeModel, keep: list[str] | None = None,
                force_arrow: bool = False) -> DataFrame:
    """Margin and sigmoid score per feature row (missing or null inputs are 0)."""
    keep = keep if keep is not None else [TID]
    if model.n_nodes <= EXPRESSION_NODE_BUDGET and not force_arrow:
        m = model.margin_expr()
        out = features.select(*keep, m.alias("margin"))
        return out.withColumn("score", 1.0 / (1.0 + F.exp(-F.col("margin"))))
    present = [f for f in model.features() if f in features.columns]
    schema = T.StructType([features.schema[k] for k in keep]
                          + [T.StructField("margin", T.DoubleType())])

    def batches(it):
        for pdf in it:
            out = pdf[keep].copy()
            out["margin"] = model.margins(pdf[present])
            yield out

    out = features.select(*keep, *[F.col(f).cast("double") for f in present if f not in keep]) \
        .mapInPandas(batches, schema)
    return out.withColumn("score", 1.0 / (1.0 + F.exp(-F.col("margin"))))


def ensemble_column(tree: Column, graph: Column, tree_weight: float = vocab.TREE_WEIGHT,
                    graph_weight: float = vocab.GRAPH_WEIGHT) -> Column:
    """Blend of two nullable scores: weighted when both exist, the present
    one alone, 0 when neither; clipped to [0, 1]."""
    blended = (F.when(tree.isNotNull() & graph.isNotNull(),
                      tree * tree_weight + graph * graph_weight)
               .when(tree.isNotNull(), tree).when(graph.isNotNull(), graph)
               .otherwise(F.lit(0.0)))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), blended))


def ensemble_score(rows: DataFrame, tree_col: str = "tree_score",
                   graph_col: str = "graph_score") -> DataFrame:
    return rows.select(TID, ensemble_column(F.col(tree_col), F.col(graph_col))
                       .alias("ensemble_score"))


def decision_column(score: Column, block: float = vocab.BLOCK_THRESHOLD,
                    step_up: float = vocab.STEP_UP_THRESHOLD) -> Column:
    return (F.when(score >= block, F.lit("BLOCK"))
            .when(score >= step_up, F.lit("STEP_UP")).otherwise(F.lit("APPROVE")))


def decide(rows: DataFrame, score_col: str = "ensemble_score",
           block: float = vocab.BLOCK_THRESHOLD,
           step_up: float = vocab.STEP_UP_THRESHOLD) -> DataFrame:
    """BLOCK at or above `block`, STEP_UP at or above `step_up`, else APPROVE."""
    return rows.select(TID, decision_column(F.col(score_col), block, step_up).alias("decision"))


def build_alerts(scored: DataFrame, critical: float = vocab.CRITICAL_THRESHOLD) -> DataFrame:
    """One open alert per blocked payment.

    The alert id is a hash of the transaction id, so re-running a job or a
    micro-batch produces the same alert rather than a duplicate.
    """
    s = F.col("ensemble_score")
    return scored.where(F.col("decision") == "BLOCK").select(
        F.concat(F.lit("alert_"), F.sha2(F.col(TID), 256).substr(1, 32)).alias("alert_id"),
        TID,
        F.col("sender_account_id").alias("account_id"),
        "timestamp",
        F.when(s >= critical, F.lit("CRITICAL")).otherwise(F.lit("HIGH")).alias("severity"),
        F.when(F.coalesce(F.col("sim_swap_detected"), F.lit(False)), F.lit("SIM_SWAP"))
        .alias("predicted_fraud_type"),
        F.lit("OPEN").alias("status"),
        s.alias("ensemble_score"),
        F.array(F.concat(F.lit("ensemble_score="),
                         F.format_string("%.3f", F.round(s, 3)))).alias("triggered_rules"),
    )


def nonzero_features(aligned: DataFrame, model: TreeModel) -> DataFrame:
    """Per payment, the map of non-zero model inputs and the raw score."""
    feats = vocab.MODEL_FEATURES
    m = F.map_from_arrays(F.array(*[F.lit(f) for f in feats]),
                          F.array(*[F.col(f) for f in feats]))
    scored = score_trees(aligned, model, keep=[TID] + feats)
    return scored.select(TID, F.map_filter(m, lambda k, v: v != 0).alias("features"),
                         F.col("score").alias("raw_score"))

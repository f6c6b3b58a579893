"""Scoring queries: tree scores, blends, decisions and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.operators import features as feat
from payguard.operators import scoring, serving
from payguard.plans import common
from payguard.plans.graph_model_jobs import graphsage_score
from payguard.session import written
from payguard.sources.messages import payment_events


def model(spark: SparkSession, data_dir: str) -> scoring.TreeModel:
    return scoring.TreeModel.from_table(common.tree_nodes(spark, data_dir))


def scored_payments(spark: SparkSession, data_dir: str,
                    graph_scores: DataFrame | None = None) -> DataFrame:
    """Clean payments with tree score, graph score (when given per account),
    ensemble score and decision."""
    clean = common.clean_table(spark, data_dir)
    feats = feat.build_features(clean, common.accounts(spark, data_dir),
                                common.swaps(spark, data_dir))
    trees = scoring.score_trees(feats, model(spark, data_dir), keep=[feat.TID])
    out = clean.select(feat.TID, "sender_account_id", "timestamp", "payment_rail",
                       "sim_swap_detected").join(trees, feat.TID)
    if graph_scores is not None:
        g = graph_scores.select(F.col("account_id").alias("sender_account_id"),
                                F.col("score").alias("graph_score"))
        out = out.join(g, "sender_account_id", "left")
    else:
        out = out.withColumn("graph_score", F.lit(None).cast("double"))
    out = out.withColumn("tree_score", F.col("score")).drop("score")
    out = out.withColumn("ensemble_score",
                         scoring.ensemble_column(F.col("tree_score"), F.col("graph_score")))
    return out.withColumn("decision", scoring.decision_column(F.col("ensemble_score")))


def score_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = common.clean_table(spark, data_dir)
    feats = feat.build_features(clean, common.accounts(spark, data_dir),
                                common.swaps(spark, data_dir))
    return scoring.score_trees(feats, model(spark, data_dir))


def decisions_by_rail(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many payments of each rail the tree model alone would block or challenge,
    zeros included."""
    rails = scored_payments(spark, data_dir).groupBy("payment_rail").agg(
        *[F.count_if(F.col("decision") == d).alias(d) for d in ("BLOCK", "STEP_UP")])
    return rails.unpivot("payment_rail", ["BLOCK", "STEP_UP"], "decision", "payments")


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model inputs of each payment event in the message log, as live scoring sees them."""
    events = payment_events(common.messages(spark, data_dir))
    return serving.serving_features(events, common.snapshots(spark, data_dir))


def nonzero_features(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = common.clean_table(spark, data_dir)
    feats = feat.build_features(clean, common.accounts(spark, data_dir),
                                common.swaps(spark, data_dir))
    return scoring.nonzero_features(feat.align_features(feats), model(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    from payguard.operators.training import split_counts
    return split_counts(common.tree_nodes(spark, data_dir))


def score_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job: score every clean payment with the tree model and its sender with
    the ring classifier, write the decisions and an alert for each blocked payment,
    and return the decisions as written."""
    scored = written(scored_payments(spark, data_dir, graphsage_score(spark, data_dir)), "decisions")
    written(scoring.build_alerts(scored), "alerts")
    return scored.select(feat.TID, "sender_account_id", "timestamp", "payment_rail", "tree_score",
                         "graph_score", "ensemble_score", "decision")

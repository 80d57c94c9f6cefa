"""Evaluation jobs over stored out-of-fold scores (``fold_scores``) and split nodes (``tree_splits``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoofscope.operators import folds, importance, metrics, scoring
from spoofscope.session import shared_dir
from spoofscope.sources.tables import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fold_scores")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: spoofed-class F1 of out-of-fold predictions at each of the 90 grid thresholds."""
    return metrics.threshold_sweep(_scores(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the grid threshold of best spoofed-class F1 (lowest on a tie)."""
    return metrics.best_threshold(metrics.threshold_sweep(_scores(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: out-of-fold confusion counts at 0.5 and at the tuned threshold."""
    s = _scores(spark, data_dir)
    return metrics.confusion_matrix(s, metrics.best_threshold(metrics.threshold_sweep(s)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: per-class precision, recall, F1, support, accuracy and averages, at 0.5 and tuned."""
    return metrics.classification_report(confusion_matrix(spark, data_dir))


def fold_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and validation fold: support-weighted F1 at 0.5."""
    return metrics.fold_weighted_f1(_scores(spark, data_dir))


def fold_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and fold: the positive-class weight its training part implies."""
    return metrics.fold_class_weight(_scores(spark, data_dir))


def oof_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full out-of-fold evaluation of every run in one row; each run's best threshold is saved.

    The thresholds are written as JSON (``run_id``, ``threshold``) to the new
    folder ``out_dir``, by default one under the shared checkpoint folder.
    """
    ev = metrics.oof_evaluation(_scores(spark, data_dir))
    out = out_dir or shared_dir(spark, "thresholds", unique=True)
    ev.select("run_id", F.col("best_threshold").alias("threshold")).write.json(out)
    return ev


def oof_fold_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: checks that stored out-of-fold scores are one per epoch, block-pure and cover 5 folds."""
    return folds.oof_fold_invariants(_scores(spark, data_dir))


def mean_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and feature: mean split gain per model, averaged over the run's models."""
    return importance.mean_feature_gain(read_table(spark, data_dir, "tree_splits"))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the 20 features of highest mean gain."""
    return importance.top_features(mean_feature_gain(spark, data_dir))


def attack_catch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which true attacks the held-out scores would have caught, and how soon."""
    runs = scoring.job_thresholds(read_table(spark, data_dir, "model_runs"))
    return metrics.attack_catch_report(read_table(spark, data_dir, "fold_scores"), runs)

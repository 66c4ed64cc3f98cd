"""Queries that evaluate logged predictions, stored models and reported training runs."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.models.registry import ModelRegistry
from txnscore.operators import metrics
from txnscore.operators.runs import compare_runs, flatten_runs, normalize_runs
from txnscore.plans.drift import run_drift_report
from txnscore.plans.scoring import compare_models
from txnscore.scratch import new_scratch_path
from txnscore.sources.run_table import RunTable
from txnscore.sources.tables import read_table

_EVALUATION_KEYS = ("evaluation_id",)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 for each logged evaluation."""
    return metrics.classification_metrics(
        read_table(spark, data_dir, "holdout_scores"), _EVALUATION_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each logged evaluation."""
    return metrics.roc_auc(
        read_table(spark, data_dir, "holdout_scores"), _EVALUATION_KEYS
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC for each logged evaluation to within 0.002."""
    return metrics.approximate_roc_auc(
        read_table(spark, data_dir, "holdout_scores"), _EVALUATION_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for each logged evaluation at thresholds from 5% to 95%."""
    return metrics.threshold_sweep(
        read_table(spark, data_dir, "holdout_scores"), _EVALUATION_KEYS
    )


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered model version on the training data to help choose the production model."""
    models = ModelRegistry(read_table(spark, data_dir, "model_registry")).load_all()
    return compare_models(read_table(spark, data_dir, "model_ready"), models)


def monitor_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift job, measuring each model feature's drift between the training data and the transaction feed."""
    training_df, transactions = (
        read_table(spark, data_dir, name)
        for name in ("model_ready", "raw_transactions")
    )
    return run_drift_report(training_df, transactions, new_scratch_path(spark, "drift"))


def record_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the reported training runs in a run table and return them with their version numbers."""
    table = RunTable(spark, new_scratch_path(spark, "runs"))
    table.record_reported(read_table(spark, data_dir, "training_runs"))
    return flatten_runs(table.read())


def compare_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reported training runs by model and hyperparameters, including the best run in each group."""
    return compare_runs(normalize_runs(read_table(spark, data_dir, "training_runs")))

"""Queries that cluster customers to derive a proxy risk label or apply a stored segmentation."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators import clustering, segments
from txnscore.operators.rfm import customer_rfm
from txnscore.plans.backtest import run_backtest
from txnscore.plans.training_set import run_labelling, run_training_set
from txnscore.schema import (
    CUSTOMER_COL,
    LABEL_COL,
    MODEL_FEATURES,
    RFM_COLUMNS,
    TRANSACTION_COLUMNS,
)
from txnscore.scratch import materialize, new_scratch_path
from txnscore.sources.csv_tables import write_reports
from txnscore.sources.tables import read_table

MIGRATION_START = "2025-05-01"
MIGRATION_END = "2025-11-01"
BACKTEST_SNAPSHOT = "2025-07-01 00:00:00"
BACKTEST_SEED = 7


def scale_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each customer's RFM and write the fitted means and standard deviations as a report."""
    rfm = _rfm(spark, data_dir)
    scaler = clustering.fit_scaling(rfm)
    write_reports(
        {"rfm_scaling": scaler.table(spark)}, new_scratch_path(spark, "scaling")
    )
    return rfm.withColumns(scaler.columns()).drop(*RFM_COLUMNS)


def label_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the labelling job and return each customer's RFM, k-means cluster and proxy label."""
    return run_labelling(
        read_table(spark, data_dir, "raw_transactions"),
        new_scratch_path(spark, "labelling"),
    ).customers


def cluster_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clusters and return the size, mean RFM and risk score of each, to explain the proxy label."""
    return clustering.label_customers(_rfm(spark, data_dir)).profile


def reproducible_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clusters and proxy labels with deterministic initialisation, so an audit can reproduce them exactly."""
    return clustering.label_customers_deterministically(_rfm(spark, data_dir)).customers


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clusters for k from 2 to 6, to show how the fit and the high-risk group vary with k."""
    return clustering.sweep_cluster_counts(_rfm(spark, data_dir))


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model features, cluster and proxy label for every transaction with a valid timestamp."""
    transactions = read_table(spark, data_dir, "raw_transactions").select(
        *TRANSACTION_COLUMNS
    )
    training_df = run_training_set(
        transactions, new_scratch_path(spark, "training-set")
    ).rows
    return training_df.select(
        "transaction_id", CUSTOMER_COL, *MODEL_FEATURES, "cluster_id", LABEL_COL
    )


def backtest_proxy_label(
    spark: SparkSession,
    data_dir: str,
    snapshot: str = BACKTEST_SNAPSHOT,
    seed: int = BACKTEST_SEED,
) -> DataFrame:
    """Run the backtest and return each customer's proxy label as of ``snapshot`` with their subsequent activity."""
    transactions = read_table(spark, data_dir, "raw_transactions").select(
        *TRANSACTION_COLUMNS
    )
    return run_backtest(
        transactions, new_scratch_path(spark, "backtest"), snapshot, seed=seed
    )


def assign_stored_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign current customers to the stored segments without refitting."""
    centers = _load_stored_centers(spark, data_dir)
    return segments.assign_segments(_rfm(spark, data_dir), centers)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, mean RFM and risk of each stored segment, and write them as a report."""
    profile = materialize(
        segments.profile_segments(assign_stored_segments(spark, data_dir))
    )
    write_reports({"cluster_analysis": profile}, new_scratch_path(spark, "segments"))
    return profile


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in the highest-risk stored segment."""
    return segments.get_high_risk_customers(
        segments.flag_riskiest_segment(assign_stored_segments(spark, data_dir))
    )


def segment_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of customers by stored segment for each pair of RFM metrics."""
    return segments.compute_pair_density(
        segments.flag_riskiest_segment(assign_stored_segments(spark, data_dir))
    )


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    start: str = MIGRATION_START,
    end: str = MIGRATION_END,
) -> DataFrame:
    """Count customer transitions between the stored segments from ``start`` to ``end``."""
    transactions = read_table(spark, data_dir, "raw_transactions")
    return segments.compute_segment_migration(
        transactions, _load_stored_centers(spark, data_dir), start, end
    )


def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_rfm(read_table(spark, data_dir, "raw_transactions")).drop(
        "snapshot_time"
    )


def _load_stored_centers(spark: SparkSession, data_dir: str) -> list[segments.Center]:
    return segments.centers_from_table(read_table(spark, data_dir, "segment_centers"))

"""Queries for customer features and supplied labels."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators import customers, labels, rfm
from txnscore.operators.cleaning import nullify_non_finite
from txnscore.plans.customer_table import CustomerTable
from txnscore.plans.features import run_workbook_features
from txnscore.plans.training_set import run_training_frame
from txnscore.schema import (
    AGGREGATE_COLUMNS,
    LABEL_COL,
    RFM_COLUMNS,
    ROW_ID_COL,
    TRANSACTION_COLUMNS,
)
from txnscore.scratch import new_scratch_path
from txnscore.sources.tables import read_table

MID_YEAR_SNAPSHOT = "2025-07-01 00:00:00"


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-customer transaction count, amount mean and stddev, total value and product category count."""
    return customers.customer_aggregates(
        read_table(spark, data_dir, "raw_transactions")
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM as of one day after the latest transaction in the dataset."""
    return rfm.customer_rfm(read_table(spark, data_dir, "raw_transactions"))


def rfm_at_snapshot(
    spark: SparkSession, data_dir: str, snapshot: str = MID_YEAR_SNAPSHOT
) -> DataFrame:
    """Compute each customer's RFM relative to ``snapshot``; later transactions make recency negative."""
    return rfm.customer_rfm(
        read_table(spark, data_dir, "raw_transactions"), snapshot
    ).drop("snapshot_time")


def rfm_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's point-in-time RFM at the start of every month, for backtesting without data leakage."""
    return rfm.compute_monthly_rfm(read_table(spark, data_dir, "raw_transactions"))


def signed_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer aggregates and RFM from signed amounts, so refunds offset spending."""
    return customers.compute_signed_amount_features(
        read_table(spark, data_dir, "raw_transactions")
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customer aggregates and RFM to every transaction with a valid timestamp."""
    enriched_df = customers.enrich_with_features(
        read_table(spark, data_dir, "raw_transactions")
    )
    return enriched_df.select(*TRANSACTION_COLUMNS, *AGGREGATE_COLUMNS, *RFM_COLUMNS)


def latest_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record of each customer's latest transaction."""
    return customers.get_latest_transactions(
        read_table(spark, data_dir, "raw_transactions")
    )


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job, adding calendar, customer and RFM features to the records in the input workbooks."""
    workbooks = read_table(spark, data_dir, "workbook_files")
    return run_workbook_features(
        workbooks, new_scratch_path(spark, "features")
    ).transactions


def merge_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the transaction feed into a stored customer table in monthly batches and return the table."""
    table = CustomerTable(spark, new_scratch_path(spark, "customers"))
    table.merge_monthly_loads(read_table(spark, data_dir, "raw_transactions"))
    return table.read()


def attach_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its customer's supplied label, defaulting to 0 when the label is missing."""
    transactions = nullify_non_finite(read_table(spark, data_dir, "raw_transactions"))
    labelled_df = labels.attach_labels(
        transactions, read_table(spark, data_dir, "risk_labels")
    )
    return labelled_df.select(*TRANSACTION_COLUMNS, LABEL_COL)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions and customers that match a supplied label, and break down the unmatched by reason."""
    transactions = read_table(spark, data_dir, "raw_transactions")
    return labels.compute_label_coverage(
        transactions, read_table(spark, data_dir, "risk_labels")
    )


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training data (model features and target) from the transaction feed and supplied labels."""
    transactions, risk_labels = (
        read_table(spark, data_dir, name)
        for name in ("raw_transactions", "risk_labels")
    )
    return run_training_frame(
        transactions, risk_labels, new_scratch_path(spark, "training-frame")
    ).drop(ROW_ID_COL)

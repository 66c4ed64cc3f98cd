"""Backtest the proxy label by checking whether customers flagged at a past snapshot became inactive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.functions.times import time_literal
from txnscore.operators.cleaning import with_valid_time
from txnscore.operators.clustering import N_CLUSTERS, SEED
from txnscore.operators.rfm import filter_eligible_rows, has_customer_and_value
from txnscore.plans.training_set import run_training_set
from txnscore.schema import CUSTOMER_COL, LABEL_COL, TIME_COL
from txnscore.scratch import materialize
from txnscore.sources.csv_tables import write_reports
from txnscore.sources.tables import write_table


def run_backtest(
    transactions: DataFrame,
    output_folder: str,
    snapshot: datetime | str,
    n_clusters: int = N_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Label customers from their eligible rows before the snapshot, then join the labels to their later activity.

    Writes the outputs of ``run_training_set`` for that history, ``backtest_customers`` as Parquet, and
    ``backtest_clusters`` as CSV. ``silent_share`` is the fraction of a cluster's customers with no later transactions.
    """
    is_before_snapshot = F.col(TIME_COL) < time_literal(snapshot)
    history_df = with_valid_time(transactions.filter(has_customer_and_value())).filter(
        is_before_snapshot
    )
    labelled_df = run_training_set(
        history_df, output_folder, n_clusters, snapshot, seed
    ).labelling.customers

    later_df = (
        filter_eligible_rows(transactions)
        .filter(~is_before_snapshot)
        .groupBy(CUSTOMER_COL)
    )
    later_df = later_df.agg(
        F.count("*").alias("later_transactions"),
        F.sum("transaction_value").alias("later_value"),
    )
    activity_cols = later_df.columns[1:]
    joined_df = labelled_df.join(later_df, CUSTOMER_COL, "left").fillna(
        0, activity_cols
    )
    customers = write_table(joined_df, output_folder, "backtest_customers")
    cluster_stats_df = materialize(
        customers.groupBy("cluster_id", LABEL_COL).agg(
            F.count("*").alias("n_customers"),
            *(F.sum(name).alias(name) for name in activity_cols),
            F.avg((F.col("later_transactions") == 0).cast("int")).alias("silent_share"),
        )
    )
    write_reports({"backtest_clusters": cluster_stats_df}, output_folder)
    inactivity_rates_df = F.broadcast(
        cluster_stats_df.select("cluster_id", "silent_share")
    )
    return customers.join(inactivity_rates_df, "cluster_id").select(
        *customers.columns, "silent_share"
    )

"""Monitor feature drift between a model's training data and current transactions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.functions.values import is_finite
from txnscore.models.preprocessor import MISSING_CATEGORY
from txnscore.operators.customers import enrich_with_features
from txnscore.operators.statistics import Values, compute_order_statistics
from txnscore.schema import (
    CATEGORICAL_FEATURES,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    require_columns,
)
from txnscore.scratch import materialize
from txnscore.session import create_local_table
from txnscore.sources.csv_tables import write_reports

N_BUCKETS = 10

# Floating-point sums vary slightly between runs, which must not move a value across a bucket edge.
EDGE_TOLERANCE = 1e-6

# Without this floor, a bucket that is empty in either dataset would make the stability index infinite.
MIN_BUCKET_FRACTION = 1e-4


def run_drift_report(
    training_df: DataFrame, transactions: DataFrame, report_folder: str
) -> DataFrame:
    """Count training and current rows by feature and bucket, and compute the population stability index (PSI).

    Categorical features get one bucket per category; numeric features are split at the training deciles. As a rule of
    thumb, a feature PSI above 0.25 calls for retraining. Writes ``feature_drift`` and ``drift_edges`` as CSV.
    """
    require_columns(training_df, MODEL_FEATURES, "The drift report")
    deciles = compute_order_statistics(
        Values(training_df, NUMERIC_FEATURES), _decile_ranks
    )
    edges = {name: sorted(set(deciles.get(name, []))) for name in NUMERIC_FEATURES}
    bucketed_df = _bucketize_features(training_df, edges, True).union(
        _bucketize_features(enrich_with_features(transactions), edges, False)
    )
    count_aggs = [
        F.count_if("is_training").alias("n_training"),
        F.count_if(~F.col("is_training")).alias("n_current"),
    ]
    drift_df = _with_stability_index(
        materialize(bucketed_df.groupBy("feature", "bucket").agg(*count_aggs))
    )

    edge_rows = [
        (name, i, edge)
        for name, col_edges in edges.items()
        for i, edge in enumerate(col_edges, start=1)
    ]
    edges_df = create_local_table(
        transactions.sparkSession, edge_rows, "feature string, edge_no int, edge double"
    )
    write_reports({"feature_drift": drift_df, "drift_edges": edges_df}, report_folder)
    return drift_df


def _decile_ranks(count: int) -> list[int]:
    return [(decile * count - 1) // N_BUCKETS for decile in range(1, N_BUCKETS)]


def _bucketize_features(
    df: DataFrame, edges: Mapping[str, list[float]], is_training: bool
) -> DataFrame:
    def assign_bucket(name: str) -> Column:
        exceeds_edge = (
            (F.col(name).cast("double") - edge > EDGE_TOLERANCE).cast("int")
            for edge in edges[name]
        )
        return F.when(is_finite(name), sum(exceeds_edge, F.lit(0)))

    buckets = {name: assign_bucket(name) for name in edges} | {
        name: F.col(name) for name in CATEGORICAL_FEATURES
    }
    bucket_cols = [
        F.coalesce(col.cast("string"), F.lit(MISSING_CATEGORY)).alias(name)
        for name, col in buckets.items()
    ]
    return df.unpivot([], bucket_cols, "feature", "bucket").withColumn(
        "is_training", F.lit(is_training)
    )


def _with_stability_index(counts_df: DataFrame) -> DataFrame:
    """Add each feature's PSI, or null if either dataset is empty. The broadcast tables have one row per feature."""

    def bucket_fraction(dataset: str) -> Column:
        total = F.col(f"all_{dataset}")
        return F.when(
            total > 0,
            F.greatest(F.try_divide(f"n_{dataset}", total), F.lit(MIN_BUCKET_FRACTION)),
        )

    datasets = ("training", "current")
    totals_df = counts_df.groupBy("feature").agg(
        *(F.sum(f"n_{name}").alias(f"all_{name}") for name in datasets)
    )
    expected, actual = map(bucket_fraction, datasets)
    psi = F.sum((actual - expected) * F.log(actual / expected)).alias("stability_index")
    psi_df = (
        counts_df.join(F.broadcast(totals_df), "feature").groupBy("feature").agg(psi)
    )
    return counts_df.join(F.broadcast(psi_df), "feature")

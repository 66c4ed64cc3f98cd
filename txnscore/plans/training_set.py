"""Jobs that prepare training data: labelled feature rows and their encoded feature vectors."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.models.preprocessor import Preprocessor
from txnscore.operators.clustering import (
    N_CLUSTERS,
    SEED,
    LabellingResult,
    label_customers,
    label_customers_deterministically,
)
from txnscore.operators.customers import (
    compute_customer_features,
    enrich_with_features,
    select_rfm,
)
from txnscore.operators.distributions import compute_density_curves, compute_histograms
from txnscore.operators.labels import (
    enrich_with_labels,
    label_or_default,
    log_default_label_count,
    select_training_columns,
    with_row_ids,
)
from txnscore.operators.rfm import customer_rfm
from txnscore.operators.segments import centers_to_table, compute_pair_density
from txnscore.operators.statistics import Values, summarize
from txnscore.schema import (
    ALL_NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    CUSTOMER_COL,
    LABEL_COL,
    RFM_COLUMNS,
    ROW_ID_COL,
)
from txnscore.scratch import materialize
from txnscore.session import run_concurrently
from txnscore.sizing import spread
from txnscore.sources.csv_tables import write_csv, write_reports
from txnscore.sources.tables import write_table


@dataclass(frozen=True)
class TrainingSet:
    """Enriched transactions with ``row_id``, ``cluster_id`` and a proxy label, plus the clustering result."""

    rows: DataFrame
    labelling: LabellingResult


def run_labelling(
    transactions: DataFrame,
    output_folder: str,
    n_clusters: int = N_CLUSTERS,
    deterministic: bool = False,
    snapshot: datetime | str | None = None,
    seed: int = SEED,
) -> LabellingResult:
    """Cluster customers on RFM, then write ``labelled_customers`` as Parquet and the ``write_labelling`` outputs.

    ``snapshot`` is the reference time for recency and does not filter rows. ``seed`` is ignored when
    ``deterministic`` is set.
    """
    rfm = customer_rfm(transactions, snapshot)
    labelling = (
        label_customers_deterministically(rfm, n_clusters)
        if deterministic
        else label_customers(rfm, n_clusters, seed)
    )
    run_concurrently(
        transactions.sparkSession,
        [
            lambda: write_table(
                labelling.customers, output_folder, "labelled_customers"
            ),
            lambda: write_labelling(labelling, output_folder),
        ],
    )
    return labelling


def run_training_set(
    transactions: DataFrame,
    output_folder: str,
    n_clusters: int = N_CLUSTERS,
    snapshot: datetime | str | None = None,
    seed: int = SEED,
) -> TrainingSet:
    """Build features, derive a proxy label by clustering and join it to every transaction with a valid timestamp.

    Writes ``training_set`` as Parquet. The CSV outputs are ``features`` and ``target_variable`` (join key
    ``row_id``), ``processed_customer_data`` (the same rows with all columns), and the reports from
    ``write_labelling`` and ``write_cluster_charts``. ``snapshot`` is the reference time for recency and does not
    filter rows.
    """
    customers = compute_customer_features(transactions, snapshot)
    labelling = label_customers(select_rfm(customers), n_clusters, seed)
    labelled_df = enrich_with_features(
        transactions, labelling.apply(customers)
    ).withColumn(LABEL_COL, label_or_default())
    training_set_df = write_table(
        with_row_ids(labelled_df), output_folder, "training_set"
    )
    model_input_df = select_training_columns(training_set_df, keys=[ROW_ID_COL])
    run_concurrently(
        transactions.sparkSession,
        [
            lambda: write_csv(
                training_set_df, output_folder, "processed_customer_data"
            ),
            lambda: write_csv(
                model_input_df.drop(LABEL_COL), output_folder, "features"
            ),
            lambda: write_csv(
                model_input_df.select(ROW_ID_COL, LABEL_COL),
                output_folder,
                "target_variable",
            ),
            lambda: write_labelling(labelling, output_folder),
            lambda: write_cluster_charts(labelling, output_folder),
            lambda: log_default_label_count(
                training_set_df.filter(F.col("cluster_id").isNull()).count()
            ),
        ],
    )
    return TrainingSet(training_set_df, labelling)


def write_labelling(labelling: LabellingResult, output_folder: str) -> None:
    """Write ``cluster_analysis`` and ``rfm_scaling`` as CSV, and ``segment_centers`` as Parquet for later use."""
    spark = labelling.customers.sparkSession
    is_high_risk = (F.col("cluster_id") == F.lit(labelling.high_risk_cluster)).cast(
        "int"
    )
    centers = centers_to_table(spark, labelling.centers).withColumn(
        LABEL_COL, is_high_risk
    )
    write_table(centers, output_folder, "segment_centers")
    write_reports(
        {
            "cluster_analysis": labelling.profile,
            "rfm_scaling": labelling.scaling.table(spark),
        },
        output_folder,
    )


def write_cluster_charts(labelling: LabellingResult, output_folder: str) -> None:
    """Write ``rfm_histograms``, ``rfm_densities`` and ``cluster_grids`` as CSV."""
    values = Values(labelling.customers, RFM_COLUMNS)
    summaries = summarize(values)
    charts = {
        "rfm_histograms": compute_histograms(values, summaries),
        "rfm_densities": compute_density_curves(values, summaries),
        "cluster_grids": compute_pair_density(labelling.customers),
    }
    write_reports(charts, output_folder)


def run_training_frame(
    transactions: DataFrame,
    labels: DataFrame,
    output_folder: str,
    snapshot: datetime | str | None = None,
) -> DataFrame:
    """Build the training data from supplied labels and write it as Parquet to ``training_frame``."""
    model_input_df = select_training_columns(
        enrich_with_labels(transactions, labels, snapshot)
    )
    return write_table(with_row_ids(model_input_df), output_folder, "training_frame")


def run_preprocessing(transactions: DataFrame, output_folder: str) -> Preprocessor:
    """Fit a preprocessor on all features of the enriched transactions.

    Writes the fitted feature slots to ``preprocessor`` (reload with ``Preprocessor.from_table``) and each row's
    feature vector to ``design_matrix``, both as Parquet.
    """
    key_columns = ["transaction_id", CUSTOMER_COL]
    enriched_df = enrich_with_features(
        spread(transactions), compute_customer_features(transactions)
    )
    required_columns = {*key_columns, *ALL_NUMERIC_FEATURES, *CATEGORICAL_FEATURES}
    features_df = materialize(
        enriched_df.select(
            *[name for name in enriched_df.columns if name in required_columns]
        )
    )
    preprocessor = Preprocessor.fit(
        features_df, ALL_NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    write_encoding(features_df, preprocessor, key_columns, output_folder)
    return preprocessor


def write_encoding(
    df: DataFrame,
    preprocessor: Preprocessor,
    passthrough_columns: list[str],
    output_folder: str,
) -> None:
    """Write ``preprocessor`` and ``design_matrix`` (passthrough columns plus a ``features`` vector) as Parquet."""
    vectors_df = preprocessor.vectorize(df, passthrough_columns)
    run_concurrently(
        df.sparkSession,
        [
            lambda: write_table(vectors_df, output_folder, "design_matrix"),
            lambda: write_table(
                preprocessor.table.hint("rebalance"), output_folder, "preprocessor"
            ),
        ],
    )

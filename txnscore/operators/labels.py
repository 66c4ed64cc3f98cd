"""Join customer risk labels to transactions. Unlabelled transactions default to not high risk."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.operators.cleaning import cast_customer_id_to_string
from txnscore.operators.customers import compute_customer_features, enrich_with_features
from txnscore.operators.joins import count_rows_by_key, lookup_join
from txnscore.schema import (
    CUSTOMER_COL,
    LABEL_COL,
    MODEL_FEATURES,
    ROW_ID_COL,
    get_present_columns,
    require_columns,
)
from txnscore.scratch import materialize

log = logging.getLogger(__name__)

DEFAULT_LABEL = 0

# Maps each outcome of the label join to whether its transactions get the default label.
OUTCOMES = {
    "labelled": False,
    "undecided": True,
    "no_label": True,
    "no_customer": True,
    "unused_label": False,
}


def label_or_default() -> Column:
    """Return the label column with nulls replaced by the default label."""
    return F.coalesce(F.col(LABEL_COL), F.lit(DEFAULT_LABEL))


def select_customer_labels(labels: DataFrame) -> DataFrame:
    """Select the customer id and an integer label from a table with one row per customer."""
    require_columns(labels, [CUSTOMER_COL, LABEL_COL], "The label table")
    return cast_customer_id_to_string(labels).select(
        CUSTOMER_COL, F.col(LABEL_COL).cast("int")
    )


def attach_labels(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_high_risk`` to every transaction, and log how many fell back to the default label."""
    labels = select_customer_labels(labels)
    prepared_df = _ensure_customer_id(transactions).drop(LABEL_COL)
    row_counts = materialize(count_rows_by_key(prepared_df, CUSTOMER_COL))
    unlabelled_counts = row_counts.join(
        labels.filter(F.col(LABEL_COL).isNotNull()), CUSTOMER_COL, "left_anti"
    )
    log_default_label_count(unlabelled_counts.agg(F.sum("n_rows")).first()[0] or 0)
    return lookup_join(prepared_df, labels, CUSTOMER_COL, row_counts).withColumn(
        LABEL_COL, label_or_default()
    )


def log_default_label_count(n_rows: int) -> None:
    """Log the number of transactions that took the default label, as a warning if there are any."""
    log.log(
        logging.WARNING if n_rows else logging.INFO,
        "%d transaction(s) took the default label",
        n_rows,
    )


def compute_label_coverage(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Count transactions and customers by label join outcome, including outcomes with a zero count."""
    joined_df = count_rows_by_key(_ensure_customer_id(transactions), CUSTOMER_COL).join(
        select_customer_labels(labels).withColumn("listed", F.lit(True)),
        CUSTOMER_COL,
        "full",
    )
    outcome = (
        F.when(F.isnull("n_rows"), "unused_label")
        .when(F.isnull(CUSTOMER_COL), "no_customer")
        .when(F.isnull("listed"), "no_label")
        .when(F.isnull(LABEL_COL), "undecided")
        .otherwise("labelled")
    )
    outcome_aggs = [
        F.struct(
            F.lit(name).alias("outcome"),
            F.coalesce(
                F.sum(F.when(F.col("outcome") == name, F.col("n_rows"))), F.lit(0)
            ).alias("n_rows"),
            F.count(F.when(F.col("outcome") == name, F.col(CUSTOMER_COL))).alias(
                "n_customers"
            ),
            F.lit(takes_default).alias("takes_default"),
        )
        for name, takes_default in OUTCOMES.items()
    ]
    return (
        joined_df.withColumn("outcome", outcome)
        .agg(F.array(*outcome_aggs).alias("rows"))
        .select(F.inline("rows"))
    )


def enrich_with_labels(
    transactions: DataFrame, labels: DataFrame, snapshot: datetime | str | None = None
) -> DataFrame:
    """Add features and the label (null if missing) to every transaction with a valid timestamp.

    Labels are joined to the customer table first, so the transactions are joined only once.
    """
    customers = compute_customer_features(transactions, snapshot).join(
        select_customer_labels(labels), CUSTOMER_COL, "left"
    )
    return enrich_with_features(transactions, materialize(customers))


def select_training_columns(
    labelled_df: DataFrame,
    keys: Sequence[str] = ("transaction_id", CUSTOMER_COL),
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Select the key columns, the available feature columns and the label for training."""
    require_columns(labelled_df, [*keys, LABEL_COL], "The training frame")
    available_features = get_present_columns(
        labelled_df, features, "The training frame"
    )
    return labelled_df.select(
        *keys, *available_features, label_or_default().alias(LABEL_COL)
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id``. The ids are non-deterministic, so write the result before reusing it."""
    return df.drop(ROW_ID_COL).select(
        F.monotonically_increasing_id().alias(ROW_ID_COL), "*"
    )


def _ensure_customer_id(transactions: DataFrame) -> DataFrame:
    require_columns(transactions, [CUSTOMER_COL], "Matching labels")
    return cast_customer_id_to_string(transactions)

"""Compute customer-level features and join them back to transactions.

All aggregates support partial aggregation, so rows of high-volume customers are combined map-side before the shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.functions.times import calendar_features, time_literal
from txnscore.functions.values import finite_or_null
from txnscore.operators.cleaning import (
    nullify_non_finite,
    with_calendar_features,
    cast_customer_id_to_string,
    with_valid_time,
)
from txnscore.operators.joins import lookup_join
from txnscore.operators.rfm import RFM_INPUTS, activity_aggregates, with_recency
from txnscore.schema import (
    AGGREGATE_COLUMNS,
    AMOUNT_COLUMNS,
    CUSTOMER_COL,
    MODEL_FEATURES,
    RFM_COLUMNS,
    TIME_COL,
    TRANSACTION_COLUMNS,
    get_present_columns,
    require_columns,
)
from txnscore.scratch import materialize

RFM_COLLISION_SUFFIX = "_rfm"


def customer_aggregates(transactions: DataFrame) -> DataFrame:
    """Compute the five aggregate features per customer over all rows, regardless of timestamp."""
    aggregates = [
        *_spending_aggregates(transactions),
        _count_distinct_categories(transactions),
    ]
    return (
        _prepare_customer_transactions(transactions)
        .groupBy(CUSTOMER_COL)
        .agg(*aggregates)
    )


def compute_customer_features(
    transactions: DataFrame, snapshot: datetime | str | None = None
) -> DataFrame:
    """Compute the five aggregate features and RFM per customer over rows with a valid timestamp, in one scan."""
    return _build_customer_table(transactions, snapshot).select(
        CUSTOMER_COL, *AGGREGATE_COLUMNS, *RFM_COLUMNS
    )


def select_rfm(customers: DataFrame) -> DataFrame:
    """Select the id and RFM columns from the output of ``compute_customer_features``, skipping customers without RFM."""
    return customers.filter(F.col("monetary").isNotNull()).select(
        CUSTOMER_COL, *RFM_COLUMNS
    )


def enrich_with_features(
    transactions: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Add calendar and customer features to every transaction with a valid timestamp.

    ``customers`` is the output of ``compute_customer_features``; any extra columns it has are added too.
    If the input already has an RFM column, it is kept and the new one gets the suffix ``_rfm``. Any other column
    with the same name is replaced.
    """
    customers = (
        compute_customer_features(transactions) if customers is None else customers
    )
    row_counts = customers.select(
        CUSTOMER_COL, F.col("total_transactions").alias("n_rows")
    )
    rfm_renames = {
        name: name + RFM_COLLISION_SUFFIX
        for name in RFM_COLUMNS
        if name in transactions.columns
    }
    features_df = customers.withColumnsRenamed(rfm_renames)
    feature_cols = [name for name in features_df.columns if name != CUSTOMER_COL]
    prepared_df = with_calendar_features(
        nullify_non_finite(cast_customer_id_to_string(transactions.drop(*feature_cols)))
    )
    return lookup_join(prepared_df, features_df, CUSTOMER_COL, row_counts)


def compute_signed_amount_features(transactions: DataFrame) -> DataFrame:
    """Compute aggregates and RFM from signed amounts, so that refunds offset spending.

    Unlike in ``compute_customer_features``, only rows with a transaction id are counted, the standard deviation of a
    single amount stays null, and rows with a null customer id can affect the snapshot time.
    """
    require_columns(
        transactions,
        [CUSTOMER_COL, TIME_COL, "transaction_id", "amount"],
        "Signed amount features",
    )
    amount = finite_or_null(F.col("amount").cast("double"))
    aggregated_df = (
        with_valid_time(cast_customer_id_to_string(transactions))
        .groupBy(CUSTOMER_COL)
        .agg(
            F.count("transaction_id").alias("total_transactions"),
            F.avg(amount).alias("avg_transaction_amount"),
            F.stddev_samp(amount).alias("std_transaction_amount"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_transaction_value"),
            _count_distinct_categories(transactions),
            F.max(TIME_COL).alias("last_time"),
        )
    )
    return (
        with_recency(materialize(aggregated_df))
        .filter(F.col(CUSTOMER_COL).isNotNull())
        .withColumns(
            {
                "frequency": F.col("total_transactions"),
                "monetary": F.col("total_transaction_value"),
            }
        )
        .select(CUSTOMER_COL, *AGGREGATE_COLUMNS, *RFM_COLUMNS)
    )


def get_latest_transactions(transactions: DataFrame) -> DataFrame:
    """Return the full record of each customer's latest transaction.

    Ties are broken by earliest load time, then by the remaining columns in order, ascending with nulls last.
    """
    latest = _latest_row_aggregate(transactions)
    return (
        with_valid_time(_prepare_customer_transactions(transactions))
        .groupBy(CUSTOMER_COL)
        .agg(latest)
        .select("latest.*")
    )


def build_scoring_features(
    transactions: DataFrame, snapshot: datetime | str | None = None
) -> DataFrame:
    """Build one model input row per customer from their customer features and their latest transaction.

    Requires one scan, plus a second scan of three columns to count product categories.
    """
    customers = _build_customer_table(
        transactions, snapshot, _latest_row_aggregate(transactions)
    )
    flattened_df = customers.select("latest.*", *AGGREGATE_COLUMNS, *RFM_COLUMNS)
    return flattened_df.withColumns(calendar_features(TIME_COL)).select(
        CUSTOMER_COL, *MODEL_FEATURES
    )


def _prepare_customer_transactions(transactions: DataFrame) -> DataFrame:
    return nullify_non_finite(
        cast_customer_id_to_string(transactions.filter(F.col(CUSTOMER_COL).isNotNull()))
    )


def _build_customer_table(
    transactions: DataFrame,
    snapshot: datetime | str | None,
    latest: Column | None = None,
) -> DataFrame:
    require_columns(transactions, RFM_INPUTS, "Customer features")
    spending_aggs = _spending_aggregates(transactions)
    category_count = _count_distinct_categories(transactions)
    by_customer = with_valid_time(_prepare_customer_transactions(transactions)).groupBy(
        CUSTOMER_COL
    )
    if latest is None:
        aggregated_df = by_customer.agg(
            *spending_aggs, category_count, *activity_aggregates()
        )
    else:
        # In the same aggregation as a distinct count, the wide latest row would be shuffled per category, then again.
        # Materialize the counts first to keep their hash table out of the join tasks.
        counts_df = materialize(by_customer.agg(category_count))
        aggregated_df = by_customer.agg(
            *spending_aggs, *activity_aggregates(), latest
        ).join(counts_df.hint("merge"), CUSTOMER_COL)
    return with_recency(materialize(aggregated_df), snapshot)


def _spending_aggregates(transactions: DataFrame) -> list[Column]:
    require_columns(
        transactions, [CUSTOMER_COL, *AMOUNT_COLUMNS], "Customer aggregates"
    )
    return [
        F.count("*").alias("total_transactions"),
        F.avg("amount").cast("double").alias("avg_transaction_amount"),
        F.coalesce(F.stddev_samp("amount"), F.lit(0.0)).alias("std_transaction_amount"),
        F.coalesce(F.sum("transaction_value"), F.lit(0.0)).alias(
            "total_transaction_value"
        ),
    ]


def _count_distinct_categories(transactions: DataFrame) -> Column:
    has_categories = get_present_columns(
        transactions, ["product_category"], "Counting product categories"
    )
    category_count = (
        F.count_distinct("product_category")
        if has_categories
        else F.lit(0).cast("bigint")
    )
    return category_count.alias("unique_product_categories")


def _latest_row_aggregate(transactions: DataFrame) -> Column:
    """Build the aggregate expression that returns a customer's latest row as the struct ``latest``.

    The row is reconstructed from its sort key, which contains all its values, to avoid shuffling them twice.
    """
    require_columns(transactions, TRANSACTION_COLUMNS, "Finding the latest transaction")
    epoch = time_literal("1970-01-01")
    tie_breakers = [
        name
        for name in ("loaded_at", *TRANSACTION_COLUMNS)
        if name in transactions.columns
    ]
    nulls_last_keys = [
        key
        for name in tie_breakers
        if name not in (CUSTOMER_COL, TIME_COL)
        for key in (F.isnull(name), name)
    ]
    min_sort_key = F.min(
        F.struct((epoch - F.col(TIME_COL)).alias("age"), *nulls_last_keys)
    )
    derived_cols = {
        CUSTOMER_COL: F.col(CUSTOMER_COL),
        TIME_COL: epoch - min_sort_key["age"],
    }
    return F.struct(
        *[
            derived_cols.get(name, min_sort_key[name]).alias(name)
            for name in TRANSACTION_COLUMNS
        ]
    ).alias("latest")

"""Compute features for scoring requests, each of which holds one customer's full history in ``entries``.

A history is a single array value, so all features are computed per row, with no shuffle or streaming state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.functions.times import calendar_features, elapsed_days
from txnscore.schema import (
    AMOUNT_COLUMNS,
    CATEGORICAL_FEATURES,
    MODEL_FEATURES,
    TIME_COL,
)


def flatten_histories(requests: DataFrame) -> DataFrame:
    """Explode each accepted request into one row per entry, with its array index as ``entry_no``."""
    entries = requests.select(
        "request_id", F.posexplode("entries").alias("entry_no", "entry")
    )
    return entries.select("request_id", "entry_no", "entry.*")


def with_request_features(requests: DataFrame) -> DataFrame:
    """Replace ``entries`` with the model features and ``last_time``, which are null for rejected requests.

    Transaction features come from the latest entry, with ties broken by array order. The snapshot is one day after
    that entry, so recency is always 1. The standard deviation of a single entry is null. Training defines both
    differently; see ``align_with_training``.
    """
    entries = F.col("entries")
    timestamps = entries[TIME_COL]
    amounts = entries["amount"]
    n_entries = F.array_size(entries)
    aggregated_df = requests.withColumns(
        {
            "latest": F.get(
                entries,
                F.array_position(timestamps, F.array_max(timestamps)).cast("int") - 1,
            ),
            "total_transactions": n_entries.cast("bigint"),
            "avg_transaction_amount": _sum_array(amounts) / n_entries,
            "total_transaction_value": _sum_array(entries["transaction_value"]),
        }
    )
    latest = F.col("latest")
    squared_deviations = F.zip_with(
        amounts,
        F.array_repeat("avg_transaction_amount", n_entries),
        lambda x, mean: (x - mean) ** 2,
    )
    features = aggregated_df.withColumns(
        {
            **{name: latest[name] for name in (*AMOUNT_COLUMNS, *CATEGORICAL_FEATURES)},
            **calendar_features(latest[TIME_COL]),
            "last_time": latest[TIME_COL],
            "std_transaction_amount": F.sqrt(
                F.try_divide(_sum_array(squared_deviations), n_entries - 1)
            ),
            "unique_product_categories": F.array_size(
                F.array_distinct(entries["product_category"])
            ).cast("bigint"),
            "recency": F.when(entries.isNotNull(), 1).cast("bigint"),
            "frequency": F.col("total_transactions"),
            "monetary": F.col("total_transaction_value"),
        }
    )
    return features.select(
        *requests.drop("entries").columns, "last_time", *MODEL_FEATURES
    )


def align_with_training(
    features: DataFrame, snapshot: Column | str = "received_at"
) -> DataFrame:
    """Match the training definitions: compute recency at ``snapshot`` and fill null standard deviations with 0."""
    return features.withColumns(
        {
            "recency": elapsed_days("last_time", snapshot),
            "std_transaction_amount": F.coalesce("std_transaction_amount", F.lit(0.0)),
        }
    )


def _sum_array(array_col: Column) -> Column:
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)

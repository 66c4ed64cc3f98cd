"""A persistent customer feature table, updated incrementally with each load of transactions.

The table stores partial aggregates that merge exactly: counts, sums, the latest timestamp, and the mean and sum of
squared deviations of the amounts. They are keyed by customer and product category, which gives exact distinct category
counts without storing a list per row. Each load only appends its own partial aggregates. These are merged on read,
when the features are also derived, and are compacted periodically.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.expressions import typed_literal
from txnscore.operators.cleaning import (
    nullify_non_finite,
    cast_customer_id_to_string,
    with_valid_time,
)
from txnscore.operators.joins import lookup_join
from txnscore.operators.rfm import RFM_INPUTS, activity_aggregates, with_recency
from txnscore.schema import CUSTOMER_COL, RFM_COLUMNS, require_columns
from txnscore.scratch import materialize
from txnscore.sources.stored_tables import AppendTable

log = logging.getLogger(__name__)

_KEYS = [CUSTOMER_COL, "product_category"]
_TYPES = dict.fromkeys(_KEYS, "string") | {
    "n_rows": "bigint",
    "n_amounts": "bigint",
    "amount_mean": "double",
    "amount_squares": "double",
    "last_time": "timestamp_ntz",
    "frequency": "bigint",
    "monetary": "double",
}
_UNTIL_SEPARATOR = " until "


class CustomerTable:
    """Incrementally updated customer features, stored in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.totals = AppendTable(spark, folder, _TYPES)

    def merge_load(self, transactions: DataFrame, load_name: str) -> None:
        """Merge a load of transactions, including late-arriving ones. Skip it if ``load_name`` was already merged."""
        if load_name in self.totals.update_names:
            log.info("Load %s was merged before and is skipped", load_name)
        else:
            self._merge(
                _filter_valid_rows(transactions)
                .groupBy(*_KEYS)
                .agg(*_batch_aggregates()),
                load_name,
            )

    def merge_monthly_loads(self, feed: DataFrame) -> None:
        """Merge a feed as one load per calendar month of ``loaded_at``, using a single scan.

        Each load's name records its month and high-water mark (the latest ``loaded_at``). If a month was already
        merged, possibly before it ended, only rows loaded after its high-water mark are merged.
        """
        require_columns(feed, ["loaded_at"], "Merging monthly loads")
        loaded_at = F.col("loaded_at").cast("timestamp_ntz")
        month = F.trunc(loaded_at.cast("date"), "month").cast("string")
        watermarks = dict(
            sorted(
                name.split(_UNTIL_SEPARATOR, 1)
                for name in self.totals.update_names
                if _UNTIL_SEPARATOR in name
            )
        )
        watermark = typed_literal(watermarks, "map<string, string>")[month].try_cast(
            "timestamp_ntz"
        )
        new_df = _filter_valid_rows(
            feed.filter(watermark.isNull() | (loaded_at > watermark))
        )
        partials_df = new_df.groupBy(month.alias("month"), *_KEYS).agg(
            *_batch_aggregates(), F.max(loaded_at).alias("landed")
        )
        monthly_df = materialize(partials_df, partition_by="month")
        new_watermarks = dict(
            monthly_df.groupBy("month").agg(F.max("landed").cast("string")).collect()
        )
        if None in new_watermarks:
            raise ValueError("Merging monthly loads needs a loaded_at on every row")
        for load_month, max_loaded_at in sorted(new_watermarks.items()):
            self._merge(
                monthly_df.filter(F.col("month") == load_month),
                load_month + _UNTIL_SEPARATOR + max_loaded_at,
            )

    def read(self) -> DataFrame:
        """Return each customer's five aggregates and RFM, equivalent to a full recompute over all merged loads."""
        n_categories = F.count_distinct("product_category").alias(
            "unique_product_categories"
        )
        amount_std = F.when(
            F.col("n_amounts") > 1,
            F.sqrt(F.col("amount_squares") / (F.col("n_amounts") - 1)),
        )
        return with_recency(
            materialize(
                _merge_partial_aggregates(
                    self.totals.read(), [CUSTOMER_COL], n_categories
                )
            )
        ).select(
            CUSTOMER_COL,
            F.col("n_rows").alias("total_transactions"),
            F.col("amount_mean").alias("avg_transaction_amount"),
            amount_std.otherwise(0.0).alias("std_transaction_amount"),
            F.coalesce("monetary", F.lit(0.0)).alias("total_transaction_value"),
            "unique_product_categories",
            *RFM_COLUMNS,
        )

    def _merge(self, partials_df: DataFrame, load_name: str) -> None:
        self.totals.append(partials_df, load_name)
        if self.totals.snapshot_is_due():
            self.totals.compact(_merge_partial_aggregates(self.totals.read(), _KEYS))


def _filter_valid_rows(transactions: DataFrame) -> DataFrame:
    require_columns(
        transactions, [*RFM_INPUTS, "amount", "product_category"], "Merging a load"
    )
    return with_valid_time(
        nullify_non_finite(
            cast_customer_id_to_string(transactions.filter(F.isnotnull(CUSTOMER_COL)))
        )
    )


def _batch_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.count("amount").alias("n_amounts"),
        F.avg("amount").alias("amount_mean"),
        (F.var_pop("amount") * F.count("amount")).alias("amount_squares"),
        *activity_aggregates(),
    ]


def _merge_partial_aggregates(
    partials_df: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial aggregates by key. Using a struct as the join key makes the join null-safe for categories."""
    partials_df = partials_df.withColumn("key", F.struct(*keys))
    mean = F.try_divide(
        F.sum(F.col("n_amounts") * F.col("amount_mean")), F.sum("n_amounts")
    ).alias("pooled_mean")
    sums = [
        F.sum(name).alias(name)
        for name in ("n_rows", "n_amounts", "frequency", "monetary")
    ]
    merged_df = materialize(
        partials_df.groupBy("key").agg(
            *sums, mean, F.max("last_time").alias("last_time"), *extra_aggs
        )
    )
    # Center on the pooled mean, not zero, to avoid catastrophic cancellation with large, low-variance amounts.
    delta = F.col("amount_mean") - F.col("pooled_mean")
    sum_sq = F.sum(F.col("amount_squares") + F.col("n_amounts") * delta * delta).alias(
        "amount_squares"
    )
    sum_sq_df = (
        lookup_join(partials_df, merged_df.select("key", "pooled_mean"), "key")
        .groupBy("key")
        .agg(sum_sq)
    )
    return (
        merged_df.join(sum_sq_df, "key")
        .select("key.*", "*")
        .drop("key")
        .withColumnRenamed("pooled_mean", "amount_mean")
    )

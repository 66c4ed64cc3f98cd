"""Compute recency, frequency and monetary value (RFM) per customer.

A transaction is *eligible* if it has a customer id, a valid timestamp and a finite value. Rows are not deduplicated.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.times import (
    elapsed_days,
    month_number,
    month_start,
    time_literal,
)
from txnscore.functions.values import is_finite
from txnscore.operators.cleaning import cast_customer_id_to_string, with_valid_time
from txnscore.schema import CUSTOMER_COL, RFM_COLUMNS, TIME_COL, require_columns
from txnscore.scratch import materialize

RFM_INPUTS = (CUSTOMER_COL, TIME_COL, "transaction_id", "transaction_value")


def has_customer_and_value() -> Column:
    """Return a predicate for rows with a non-null customer id and a finite transaction value."""
    return F.col(CUSTOMER_COL).isNotNull() & is_finite("transaction_value")


def filter_eligible_rows(transactions: DataFrame) -> DataFrame:
    """Select the RFM input columns and filter to eligible transactions."""
    require_columns(transactions, RFM_INPUTS, "RFM")
    filtered_df = transactions.select(*RFM_INPUTS).filter(has_customer_and_value())
    return with_valid_time(cast_customer_id_to_string(filtered_df))


def activity_aggregates() -> list[Column]:
    """Build the ``last_time``, ``frequency`` and ``monetary`` aggregates for rows with a valid timestamp.

    All three are null for a group with no finite transaction value.
    """
    has_finite_value = is_finite("transaction_value")
    return [
        F.max(F.when(has_finite_value, F.col(TIME_COL))).alias("last_time"),
        F.sum(
            F.when(has_finite_value, F.col("transaction_id").isNotNull().cast("bigint"))
        ).alias("frequency"),
        F.sum(
            F.when(has_finite_value, F.col("transaction_value").cast("double"))
        ).alias("monetary"),
    ]


def aggregate_customer_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate batch or streaming transactions into the snapshot-independent part of each customer's RFM."""
    return (
        filter_eligible_rows(transactions)
        .groupBy(CUSTOMER_COL)
        .agg(*activity_aggregates())
    )


def default_snapshot(activity: DataFrame) -> Column:
    """Return the maximum ``last_time`` plus 24 hours, which gives the most recent customer a recency of 1."""
    return time_literal(
        activity.agg(F.max("last_time")).first()[0]
    ) + F.make_dt_interval(F.lit(1))


def with_recency(
    activity: DataFrame, snapshot: datetime | str | None = None
) -> DataFrame:
    """Add ``snapshot_time`` and ``recency``, the days elapsed from ``last_time`` to the snapshot."""
    snapshot_time = (
        default_snapshot(activity) if snapshot is None else time_literal(snapshot)
    )
    return activity.withColumns(
        {
            "snapshot_time": snapshot_time,
            "recency": elapsed_days("last_time", snapshot_time),
        }
    )


def customer_rfm(
    transactions: DataFrame, snapshot: datetime | str | None = None
) -> DataFrame:
    """Compute each customer's RFM in one scan.

    Transactions after ``snapshot`` are included and make recency negative; use ``compute_rfm_as_of`` to exclude them.
    """
    activity = aggregate_customer_activity(transactions)
    if snapshot is None:
        activity = materialize(activity)
    return with_recency(activity, snapshot).select(
        CUSTOMER_COL, *RFM_COLUMNS, "snapshot_time"
    )


def compute_rfm_as_of(
    transactions: DataFrame, snapshots: Sequence[datetime | str]
) -> DataFrame:
    """Compute point-in-time RFM for each snapshot, using only the transactions strictly before it."""
    snapshot_times = F.explode(F.array_distinct(F.array(*map(time_literal, snapshots))))
    return (
        filter_eligible_rows(transactions)
        .withColumn("snapshot_time", snapshot_times)
        .filter(F.col(TIME_COL) < F.col("snapshot_time"))
        .groupBy("snapshot_time", CUSTOMER_COL)
        .agg(*activity_aggregates())
        .transform(_select_history_columns)
    )


def compute_monthly_rfm(transactions: DataFrame) -> DataFrame:
    """Compute point-in-time RFM at each month start, covering a customer's first month through the end of the data.

    Transactions are pre-aggregated by customer and month, so each window holds at most one row per month and each
    transaction is read only once.
    """
    monthly_activity = materialize(
        filter_eligible_rows(transactions)
        .groupBy(CUSTOMER_COL, month_number(TIME_COL).alias("month"))
        .agg(*activity_aggregates())
    )
    customer_window = Window.partitionBy(CUSTOMER_COL).orderBy("month")
    running_totals = monthly_activity.select(
        CUSTOMER_COL,
        "month",
        "last_time",
        F.sum("frequency").over(customer_window).alias("frequency"),
        F.sum("monetary").over(customer_window).alias("monetary"),
        F.lead("month").over(customer_window).alias("next_month"),
    ).withColumn(
        "holds_until",
        F.coalesce("next_month", monthly_activity.agg(F.max("month") + 1).scalar()),
    )
    return (
        running_totals.withColumn(
            "snapshot_month", F.explode(F.sequence(F.col("month") + 1, "holds_until"))
        )
        .withColumn("snapshot_time", month_start("snapshot_month"))
        .transform(_select_history_columns)
    )


def _select_history_columns(activity: DataFrame) -> DataFrame:
    recency = elapsed_days("last_time", "snapshot_time")
    return activity.withColumn("recency", recency).select(
        "snapshot_time", CUSTOMER_COL, *RFM_COLUMNS
    )

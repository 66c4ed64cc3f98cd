"""Row-level transaction cleaning, and data quality reports on what it removes.

The cleaning steps need no shuffle and support both batch and streaming DataFrames.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.functions.expressions import evaluate_once
from txnscore.functions.times import calendar_features, parse_time
from txnscore.functions.values import finite_or_null, is_finite
from txnscore.schema import (
    AMOUNT_COLUMNS,
    CUSTOMER_COL,
    RFM_COLUMNS,
    TIME_COL,
    TRANSACTION_COLUMNS,
    quoted,
    require_columns,
)

# Categorical columns whose nulls are filled during cleaning, and the fill value.
CATEGORY_FILL_COLUMNS = ("provider_id", "product_category", "channel_id")
UNKNOWN = "Unknown"


def nullify_non_finite(table: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_exprs = {
        name: finite_or_null(quoted(name))
        for name, dtype in table.dtypes
        if dtype in ("double", "float")
    }
    return table.withColumns(float_exprs) if float_exprs else table


def drop_non_finite(
    table: DataFrame, required: Sequence[str] = RFM_COLUMNS
) -> DataFrame:
    """Replace non-finite values with null, then drop rows with a null in any ``required`` column."""
    require_columns(table, required, "Dropping incomplete rows")
    return nullify_non_finite(table).dropna(subset=list(required))


def cast_customer_id_to_string(table: DataFrame) -> DataFrame:
    """Cast the customer id to string so that the join key has the same type across sources. Nulls are preserved."""
    return table.withColumn(CUSTOMER_COL, F.col(CUSTOMER_COL).cast("string"))


def has_valid_amounts() -> Column:
    """Return a predicate that is true when ``amount`` and ``transaction_value`` are both finite."""
    return is_finite("amount") & is_finite("transaction_value")


def fill_missing_categories(transactions: DataFrame) -> DataFrame:
    """Fill a null provider, product category or channel with ``Unknown``."""
    return transactions.fillna(UNKNOWN, list(CATEGORY_FILL_COLUMNS))


def clean(transactions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` followed by the transaction columns, drop rows with invalid amounts and fill null categories."""
    require_columns(transactions, TRANSACTION_COLUMNS, "Cleaning")
    return fill_missing_categories(
        transactions.select(*keep, *TRANSACTION_COLUMNS).filter(has_valid_amounts())
    )


def parse_transaction_time(
    transactions: DataFrame, parser: Callable[[str], Column] = parse_time
) -> Column:
    """Return the time column as ``timestamp_ntz``, whether it is stored as a string, a date or a timestamp."""
    require_columns(transactions, [TIME_COL], "Reading transaction times")
    return (
        parser(TIME_COL)
        if dict(transactions.dtypes)[TIME_COL] == "string"
        else F.col(TIME_COL).cast("timestamp_ntz")
    )


def apply_time_pattern(transactions: DataFrame, pattern: str | None) -> DataFrame:
    """Parse time strings with a Spark datetime pattern, if given, instead of as ISO. Unparseable values become null."""
    if pattern is None:
        return transactions
    return transactions.withColumn(
        TIME_COL,
        parse_transaction_time(transactions, partial(parse_time, pattern=pattern)),
    )


def with_valid_time(transactions: DataFrame) -> DataFrame:
    """Parse the time column and drop rows where it is missing or invalid."""
    parsed_time = parse_transaction_time(transactions)
    if dict(transactions.dtypes)[TIME_COL] == "string":
        parsed_time = evaluate_once(parsed_time)
    has_time = F.col(TIME_COL).isNotNull()
    return (
        transactions.filter(has_time).withColumn(TIME_COL, parsed_time).filter(has_time)
    )


def with_calendar_features(transactions: DataFrame) -> DataFrame:
    """Keep rows with a valid timestamp and add the six calendar features derived from it."""
    return with_valid_time(transactions).withColumns(calendar_features(TIME_COL))


def build_missing_value_report(transactions: DataFrame) -> DataFrame:
    """Count the missing values of each transaction column before and after ``clean``, in one scan."""
    require_columns(transactions, TRANSACTION_COLUMNS, "The missing value report")
    flagged_df = nullify_non_finite(
        transactions.select(*TRANSACTION_COLUMNS)
    ).withColumn("kept", has_valid_amounts())
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("missing_before"),
            F.count_if(
                F.isnull(name)
                & F.col("kept")
                & F.lit(name not in CATEGORY_FILL_COLUMNS)
            ).alias("missing_after"),
        )
        for name in TRANSACTION_COLUMNS
    ]
    counts = flagged_df.agg(
        F.array(*column_stats).alias("columns"),
        F.count("*").alias("rows_before"),
        F.count_if("kept").alias("rows_after"),
    )
    return counts.select(F.inline("columns"), "rows_before", "rows_after")


def build_row_loss_report(transactions: DataFrame) -> DataFrame:
    """Report the rows, transaction value and customers removed by each filter upstream of RFM, in one scan.

    Each row is tagged with the first filter it fails. A customer is counted as lost at the filter that
    removes their last remaining row.
    """
    require_columns(
        transactions, [CUSTOMER_COL, *AMOUNT_COLUMNS, TIME_COL], "The row loss report"
    )
    filters = {
        "amounts": has_valid_amounts(),
        "time": parse_transaction_time(transactions).isNotNull(),
        "customer": F.col(CUSTOMER_COL).isNotNull(),
    }
    steps = dict(enumerate(filters, start=1))
    failures = [
        F.when(~filters[name].eqNullSafe(True), step) for step, name in steps.items()
    ]
    first_failed_step = F.col("fails_at")
    stages = range(1, len(steps) + 2)
    customer_stats = (
        transactions.withColumn("fails_at", F.coalesce(*failures, F.lit(stages[-1])))
        .groupBy(CUSTOMER_COL)
        .agg(
            F.max(first_failed_step).alias("lost_at"),
            *[
                F.count_if(first_failed_step >= step).alias(f"rows_{step}")
                for step in stages
            ],
            *[
                F.sum(
                    F.when(
                        first_failed_step == step, finite_or_null("transaction_value")
                    )
                ).alias(f"value_{step}")
                for step in steps
            ],
        )
    )

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    step_stats = [
        F.struct(
            F.lit(step).alias("step_no"),
            F.lit(name).alias("filter_name"),
            sum_or_zero(f"rows_{step}").alias("rows_in"),
            (sum_or_zero(f"rows_{step}") - sum_or_zero(f"rows_{step + 1}")).alias(
                "rows_dropped"
            ),
            sum_or_zero(f"rows_{step + 1}").alias("rows_out"),
            sum_or_zero(f"value_{step}").cast("double").alias("value_dropped"),
            F.count_if((F.col("lost_at") == step) & F.isnotnull(CUSTOMER_COL)).alias(
                "customers_lost"
            ),
        )
        for step, name in steps.items()
    ]
    return customer_stats.agg(F.array(*step_stats).alias("steps")).select(
        F.inline("steps")
    )

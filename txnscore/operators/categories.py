"""Frequency statistics for categorical and string columns. Each report covers all its columns in one scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.operators.cleaning import with_valid_time
from txnscore.schema import TIME_COL, quoted
from txnscore.session import create_local_table

# Sketch sizes: distinct counts are accurate to about 0.6%, and frequencies to about 0.02% of the row count.
DISTINCT_SKETCH_BITS = 15
FREQUENT_ITEMS_TRACKED = 10_000


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows by ``column_name`` and ``category``, the value cast to string. Null counts as a separate category."""
    if not columns:
        return create_local_table(
            df.sparkSession, [], "column_name string, category string, n_rows bigint"
        )
    string_cols = [F.col(quoted(name)).cast("string").alias(name) for name in columns]
    unpivoted_df = df.unpivot([], string_cols, "column_name", "category")
    return unpivoted_df.groupBy("column_name", "category").agg(
        F.count("*").alias("n_rows")
    )


def top_categories(
    df: DataFrame, columns: Sequence[str], limit: int, count_nulls: bool = False
) -> DataFrame:
    """Rank the most frequent values of each column. Ties are broken by code point order, nulls last."""
    return rank_category_counts(category_counts(df, columns), limit, count_nulls)


def rank_category_counts(
    counts: DataFrame, limit: int, count_nulls: bool = False
) -> DataFrame:
    """Compute the result of ``top_categories`` from the output of ``category_counts``."""
    if not count_nulls:
        counts = counts.filter(F.col("category").isNotNull())
    # Spark applies the limit within each task before the window, so no partition receives all of a column's values.
    window = Window.partitionBy("column_name").orderBy(
        F.desc("n_rows"), F.asc_nulls_last("category")
    )
    ranked_df = counts.select(
        "column_name",
        F.row_number().over(window).alias("rank_no"),
        "category",
        "n_rows",
    )
    return ranked_df.filter(F.col("rank_no") <= limit)


def filter_to_top_categories(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Keep the rows whose value in ``column`` is among the ``limit`` most frequent."""
    top_df = top_categories(df, [column], limit).select(F.col("category").alias("_top"))
    return df.join(
        F.broadcast(top_df), F.col(column).cast("string") == F.col("_top"), "left_semi"
    )


def describe_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count, and most frequent value with its count."""
    return describe_category_counts(category_counts(df, columns), columns)


def describe_category_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the result of ``describe_string_columns`` from the output of ``category_counts``."""
    summary_df = (
        counts.filter(F.col("category").isNotNull())
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_values"),
            F.count("*").alias("n_unique"),
            F.min(F.struct(-F.col("n_rows"), "category"))["category"].alias(
                "top_value"
            ),
            F.max("n_rows").alias("top_count"),
        )
    )
    column_names_df = create_local_table(
        counts.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return column_names_df.join(summary_df, "column_name", "left").fillna(
        0, ["n_values", "n_unique"]
    )


def approx_describe_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate ``describe_string_columns`` with fixed-size sketches to avoid shuffling the values."""
    column_stats = []
    for name in columns:
        string_col = F.col(quoted(name)).cast("string")
        # The HLL sketch ignores empty strings, so add a prefix to have them counted.
        prefixed = F.concat(F.lit("="), string_col)
        most_frequent = F.call_function(
            "approx_top_k", string_col, F.lit(2), F.lit(FREQUENT_ITEMS_TRACKED)
        )
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(string_col).alias("n_values"),
                F.hll_sketch_estimate(
                    F.hll_sketch_agg(prefixed, DISTINCT_SKETCH_BITS)
                ).alias("n_unique"),
                F.get(
                    F.filter(most_frequent, lambda entry: entry["item"].isNotNull()), 0
                ).alias("top"),
                F.min(string_col).alias("any_value"),
            )
        )
    # If no frequency exceeds the sketch's error bound, any value is an equally valid estimate of the mode.
    return (
        df.agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
        .select(
            "column_name",
            "n_values",
            F.least("n_unique", "n_values").alias("n_unique"),
            F.coalesce("top.item", "any_value").alias("top_value"),
            F.coalesce("top.count", F.when(F.col("n_values") > 0, 1)).alias(
                "top_count"
            ),
        )
    )


def time_patterns(transactions: DataFrame) -> DataFrame:
    """Count transactions with a valid timestamp by hour of day and by month of year."""
    time_units = [F.hour(TIME_COL).alias("hour"), F.month(TIME_COL).alias("month")]
    unpivoted_df = with_valid_time(transactions).unpivot(
        [], time_units, "time_unit", "unit_no"
    )
    return unpivoted_df.groupBy("time_unit", "unit_no").agg(
        F.count("*").alias("n_rows")
    )

"""Queries that compute summary statistics and chart data for transactions and features."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators import categories, correlation, distributions
from txnscore.operators.cleaning import CATEGORY_FILL_COLUMNS, clean
from txnscore.operators.customers import compute_customer_features
from txnscore.operators.rfm import customer_rfm
from txnscore.operators.statistics import Values, approximate_quartiles, summarize
from txnscore.plans.cleaning import run_cleaning
from txnscore.plans.exploration import CHART_CATEGORY_LIMIT, run_exploration
from txnscore.plans.features import (
    select_chart_values,
    write_feature_reports,
    write_value_counts,
)
from txnscore.schema import (
    AMOUNT_COLUMNS,
    CUSTOMER_COL,
    FEED_TYPES,
    LABEL_COL,
    NUMERIC_FEATURES,
    RFM_COLUMNS,
    TRANSACTION_COLUMNS,
    get_numeric_columns,
)
from txnscore.scratch import new_scratch_path
from txnscore.sources.locations import read_rows
from txnscore.sources.tables import read_table
from txnscore.storage import join_path


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job, profiling every column of the cleaned transactions."""
    return run_exploration(
        _read_transactions(spark, data_dir), new_scratch_path(spark, "exploration")
    )


def profile_cleaned_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job, then the exploration job on its CSV output, read back as a downstream job would."""
    output_folder = new_scratch_path(spark, "cleaned-deliveries")
    run_cleaning(read_table(spark, data_dir, "csv_files"), output_folder)
    return run_exploration(
        read_rows(spark, join_path(output_folder, "cleaned_data")), output_folder
    )


def feature_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reporting job, summarizing every numeric column of the enriched transactions and the RFM table."""
    transactions = _read_transactions(spark, data_dir)
    return write_feature_reports(
        transactions,
        compute_customer_features(transactions),
        new_scratch_path(spark, "feature-reports"),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix for the numeric columns of the cleaned transactions."""
    cleaned_df = clean(_read_transactions(spark, data_dir))
    return correlation.compute_correlation_matrix(
        cleaned_df, get_numeric_columns(cleaned_df)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the numeric model features and the label to detect redundancy and target leakage."""
    return correlation.compute_pairwise_correlations(
        read_table(spark, data_dir, "model_ready"), [*NUMERIC_FEATURES, LABEL_COL]
    )


def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the cleaned transaction amounts and values."""
    amounts = _read_cleaned_amounts(spark, data_dir)
    return distributions.compute_histograms(amounts, summarize(amounts))


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact kernel density curves of the cleaned transaction amounts and values."""
    amounts = _read_cleaned_amounts(spark, data_dir)
    return distributions.compute_density_curves(amounts, summarize(amounts))


def approx_amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density curves of the cleaned amounts and values to about 1%, at a fraction of the cost."""
    return distributions.approximate_density_curves(
        _read_cleaned_amounts(spark, data_dir)
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for the cleaned transaction amounts and values."""
    amounts = _read_cleaned_amounts(spark, data_dir)
    return distributions.box_summaries(amounts, summarize(amounts))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions whose amount or value lies outside the 1.5 * IQR fences."""
    amounts = _read_cleaned_amounts(spark, data_dir)
    return distributions.box_outliers(
        amounts, summarize(amounts), keep=["transaction_id", CUSTOMER_COL]
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of three customer aggregates and the RFM columns."""
    values = select_chart_values(
        compute_customer_features(_read_transactions(spark, data_dir))
    )
    return distributions.compute_histograms(values, summarize(values))


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact kernel density curves of three customer aggregates and the RFM columns."""
    values = select_chart_values(
        compute_customer_features(_read_transactions(spark, data_dir))
    )
    return distributions.compute_density_curves(values, summarize(values))


def time_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by hour of day and by month of year."""
    return categories.time_patterns(_read_transactions(spark, data_dir))


def value_counts_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent countries, product categories, channels and providers, counting null as a value."""
    return write_value_counts(
        _read_transactions(spark, data_dir), new_scratch_path(spark, "value-counts")
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent providers, product categories and channels in the cleaned transactions."""
    return categories.top_categories(
        clean(_read_transactions(spark, data_dir)),
        CATEGORY_FILL_COLUMNS,
        CHART_CATEGORY_LIMIT,
    )


def rows_in_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the cleaned transactions to the ten most frequent product categories."""
    return categories.filter_to_top_categories(
        clean(_read_transactions(spark, data_dir)),
        "product_category",
        CHART_CATEGORY_LIMIT,
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute single-pass summaries of amounts, values and RFM, with a quartile rank error of at most 0.1%."""
    transactions = _read_transactions(spark, data_dir)
    return approximate_quartiles(transactions, AMOUNT_COLUMNS).union(
        approximate_quartiles(customer_rfm(transactions), RFM_COLUMNS)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count and most frequent value of each string column in the transaction feed."""
    string_columns = [
        name for name in TRANSACTION_COLUMNS if FEED_TYPES[name] == "string"
    ]
    return categories.approx_describe_string_columns(
        _read_transactions(spark, data_dir), string_columns
    )


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def _read_cleaned_amounts(spark: SparkSession, data_dir: str) -> Values:
    return Values(clean(_read_transactions(spark, data_dir)), AMOUNT_COLUMNS)

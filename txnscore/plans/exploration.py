"""Exploratory data analysis (EDA) job for cleaned transactions."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from txnscore.operators.categories import (
    category_counts,
    describe_category_counts,
    rank_category_counts,
)
from txnscore.operators.cleaning import CATEGORY_FILL_COLUMNS, clean
from txnscore.operators.correlation import compute_correlation_matrix
from txnscore.operators.distributions import (
    box_outliers,
    box_summaries,
    compute_density_curves,
    compute_histograms,
)
from txnscore.operators.statistics import Values, summaries_to_table, summarize
from txnscore.schema import AMOUNT_COLUMNS, CUSTOMER_COL, get_numeric_columns
from txnscore.scratch import materialize
from txnscore.session import run_concurrently
from txnscore.sources.csv_tables import write_csv, write_reports

CHART_CATEGORY_LIMIT = 10


def run_exploration(transactions: DataFrame, report_folder: str) -> DataFrame:
    """Clean transactions, write their chart data as CSV, and return a summary of every column.

    Writes ``eda_summary``, ``correlations``, ``top_categories`` and, for amounts and values, ``histograms``,
    ``densities``, ``box_summaries`` and ``box_outliers``.
    """
    spark = transactions.sparkSession
    cleaned_df = clean(transactions)
    numeric_cols = get_numeric_columns(cleaned_df)
    categorical_cols = [name for name in cleaned_df.columns if name not in numeric_cols]

    def profile_numeric_columns() -> DataFrame:
        value_counts = Values(cleaned_df, numeric_cols).tallied()
        summaries = summarize(value_counts)
        amounts = replace(value_counts, columns=AMOUNT_COLUMNS)
        min_values = {name: summary.minimum for name, summary in summaries.items()}
        charts = {
            "correlations": compute_correlation_matrix(
                cleaned_df, numeric_cols, min_values
            ),
            "histograms": compute_histograms(amounts, summaries),
            "densities": compute_density_curves(amounts, summaries),
            "box_summaries": box_summaries(amounts, summaries),
        }
        outliers = box_outliers(
            Values(cleaned_df, AMOUNT_COLUMNS),
            summaries,
            keep=["transaction_id", CUSTOMER_COL],
        )
        write_outliers = partial(write_csv, outliers, report_folder, "box_outliers")
        run_concurrently(
            spark, [partial(write_reports, charts, report_folder), write_outliers]
        )
        return summaries_to_table(spark, summaries, numeric_cols)

    def profile_categorical_columns() -> DataFrame:
        counts_df = materialize(category_counts(cleaned_df, categorical_cols))
        chart_counts_df = counts_df.filter(
            counts_df["column_name"].isin(*CATEGORY_FILL_COLUMNS)
        )
        write_reports(
            {
                "top_categories": rank_category_counts(
                    chart_counts_df, CHART_CATEGORY_LIMIT
                )
            },
            report_folder,
        )
        return materialize(describe_category_counts(counts_df, categorical_cols))

    numeric_stats, categorical_stats = run_concurrently(
        spark, [profile_numeric_columns, profile_categorical_columns]
    )
    summary = numeric_stats.unionByName(categorical_stats, allowMissingColumns=True)
    write_reports({"eda_summary": summary}, report_folder)
    return summary

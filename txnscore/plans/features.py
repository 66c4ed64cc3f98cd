"""Feature engineering job and its reports.

Reports read the transactions and the customer table separately instead of joining them. Weighting customer features
by transaction count gives the statistics of the enriched table without building it.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.operators.categories import time_patterns, top_categories
from txnscore.operators.cleaning import (
    with_calendar_features,
    apply_time_pattern,
    with_valid_time,
)
from txnscore.operators.customers import (
    compute_customer_features,
    enrich_with_features,
    select_rfm,
)
from txnscore.operators.distributions import compute_density_curves, compute_histograms
from txnscore.operators.statistics import Values, describe_numbers, summarize
from txnscore.schema import (
    DELIVERY_TYPES,
    RFM_COLUMNS,
    TRANSACTION_COLUMNS,
    get_present_columns,
)
from txnscore.scratch import materialize
from txnscore.session import run_concurrently
from txnscore.sources.csv_tables import write_reports
from txnscore.sources.deliveries import WORKBOOK_RULES, load_deliveries
from txnscore.sources.tables import write_table
from txnscore.sources.workbooks import parse_workbooks

# Categorical columns for the value count reports, and customer aggregates for the charts.
VALUE_COUNT_COLUMNS = ("country_code", "product_category", "channel_id", "provider_id")
CHART_AGGREGATE_COLUMNS = (
    "total_transactions",
    "avg_transaction_amount",
    "total_transaction_value",
)
VALUE_COUNT_LIMIT = 20
CHART_PRODUCT_LIMIT = 10


@dataclass(frozen=True)
class FeatureTables:
    """The enriched transactions and per-customer RFM features."""

    transactions: DataFrame
    rfm: DataFrame


def run_workbook_features(
    workbooks: DataFrame,
    output_folder: str,
    types: Mapping[str, str] = DELIVERY_TYPES,
    snapshot: datetime | str | None = None,
    time_pattern: str | None = None,
) -> FeatureTables:
    """Run the feature job on the combined records of valid workbooks, listing invalid ones in ``rejected_files``."""
    load = load_deliveries(
        parse_workbooks(workbooks),
        replace(WORKBOOK_RULES, time_pattern=time_pattern),
        types,
    )
    write_reports({"rejected_files": load.rejected_files}, output_folder)
    return run_features(
        load.records.select(*TRANSACTION_COLUMNS), output_folder, snapshot
    )


def run_features(
    transactions: DataFrame,
    output_folder: str,
    snapshot: datetime | str | None = None,
    time_pattern: str | None = None,
) -> FeatureTables:
    """Write ``enriched_transactions`` and ``rfm`` as Parquet, and all feature reports and chart tables as CSV.

    ``snapshot`` is the reference time for recency; it filters no rows. For ``time_pattern``, see ``apply_time_pattern``.
    """
    transactions = apply_time_pattern(transactions, time_pattern)
    customers = compute_customer_features(transactions, snapshot)
    enriched_df, rfm_df, *_ = run_concurrently(
        transactions.sparkSession,
        [
            lambda: write_table(
                enrich_with_features(transactions, customers),
                output_folder,
                "enriched_transactions",
            ),
            lambda: write_table(select_rfm(customers), output_folder, "rfm"),
            lambda: write_feature_reports(transactions, customers, output_folder),
            lambda: write_feature_charts(transactions, customers, output_folder),
        ],
    )
    return FeatureTables(enriched_df, rfm_df)


def write_feature_reports(
    transactions: DataFrame, customers: DataFrame, report_folder: str
) -> DataFrame:
    """Write ``numerical_features_summary``, ``rfm_summary`` and the value counts. Return the two summaries unioned."""
    transaction_stats, customer_stats, rfm_stats, _ = run_concurrently(
        transactions.sparkSession,
        [
            partial(
                describe_numbers,
                with_calendar_features(transactions.drop(*customers.columns)),
            ),
            partial(describe_numbers, customers, weight="total_transactions"),
            partial(describe_numbers, select_rfm(customers)),
            partial(write_value_counts, transactions, report_folder),
        ],
    )
    feature_stats = transaction_stats.union(customer_stats)
    write_reports(
        {"numerical_features_summary": feature_stats, "rfm_summary": rfm_stats},
        report_folder,
    )
    return feature_stats.select(F.lit("features").alias("report"), "*").union(
        rfm_stats.select(F.lit("rfm"), "*")
    )


def write_value_counts(transactions: DataFrame, report_folder: str) -> DataFrame:
    """Write the most frequent values of each categorical column, including null, as ``<column>_value_counts``."""
    columns = get_present_columns(
        transactions, VALUE_COUNT_COLUMNS, "The value count report"
    )
    counts_df = materialize(
        top_categories(
            with_valid_time(transactions), columns, VALUE_COUNT_LIMIT, count_nulls=True
        )
    )
    reports = {
        f"{name}_value_counts": counts_df.filter(F.col("column_name") == name)
        for name in columns
    }
    write_reports(reports, report_folder)
    return counts_df


def write_feature_charts(
    transactions: DataFrame, customers: DataFrame, report_folder: str
) -> None:
    """Write ``feature_histograms``, ``feature_densities``, ``time_patterns`` and ``top_product_categories``."""
    values = select_chart_values(customers)
    valid_time_df = with_valid_time(transactions)
    summaries = summarize(values)
    product_cols = get_present_columns(
        transactions, ["product_category"], "The product chart"
    )
    charts = {
        "feature_histograms": compute_histograms(values, summaries),
        "feature_densities": compute_density_curves(values, summaries),
        "time_patterns": time_patterns(valid_time_df),
        "top_product_categories": top_categories(
            valid_time_df, product_cols, CHART_PRODUCT_LIMIT
        ),
    }
    write_reports(charts, report_folder)


def select_chart_values(customers: DataFrame) -> Values:
    """Select the three chart aggregates, weighted by transaction count, and the unweighted RFM columns."""
    return Values(
        customers,
        (*CHART_AGGREGATE_COLUMNS, *RFM_COLUMNS),
        dict.fromkeys(CHART_AGGREGATE_COLUMNS, "total_transactions"),
    )

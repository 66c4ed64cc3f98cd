"""Queries that read, validate, clean and export transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.operators import cleaning
from txnscore.plans.cleaning import run_cleaning
from txnscore.schema import (
    CALENDAR_FEATURES,
    CUSTOMER_COL,
    FEED_TYPES,
    LABEL_COL,
    MODEL_FEATURES,
    ROW_ID_COL,
    TIME_COL,
    TRANSACTION_COLUMNS,
)
from txnscore.scratch import materialize, new_scratch_path
from txnscore.sources import deliveries
from txnscore.sources.csv_files import parse_csv_files
from txnscore.sources.csv_tables import read_csv, write_csv, write_reports
from txnscore.sources.tables import read_table
from txnscore.sources.workbooks import parse_workbooks


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all input CSV records into one typed DataFrame, regardless of each file's column order and quoting."""
    return deliveries.extract_typed_records(
        parse_csv_files(read_table(spark, data_dir, "csv_files"))
    ).drop("row_no")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and count missing values per column in each input CSV file to detect schema drift."""
    return deliveries.infer_column_types(
        parse_csv_files(read_table(spark, data_dir, "csv_files"))
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of each readable workbook into one typed DataFrame, and report unreadable workbooks."""
    parsed_df = parse_workbooks(read_table(spark, data_dir, "workbook_files"))
    load_result = deliveries.load_deliveries(parsed_df, deliveries.PERMISSIVE_RULES)
    write_reports(
        {"rejected_files": load_result.rejected_files},
        new_scratch_path(spark, "workbooks"),
    )
    return load_result.records.withColumnRenamed("row_no", "sheet_row")


def check_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file and workbook, returning whether it would be loaded and any rejection reason."""

    def build_validation_report(
        file_format: str, parsed_df: DataFrame, rules: deliveries.FileValidationRules
    ) -> DataFrame:
        report_columns = (
            "file_id",
            "verdict",
            "absent_columns",
            "n_records",
            "n_bad_times",
        )
        return deliveries.validate_files(parsed_df, rules).select(
            F.lit(file_format).alias("file_kind"), *report_columns
        )

    csv_files = parse_csv_files(read_table(spark, data_dir, "csv_files"))
    workbooks = parse_workbooks(read_table(spark, data_dir, "workbook_files"))
    csv_report = build_validation_report("csv", csv_files, deliveries.CSV_RULES)
    return csv_report.union(
        build_validation_report("xlsx", workbooks, deliveries.WORKBOOK_RULES)
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the cleaned records from the CSV files that pass validation."""
    return run_cleaning(
        read_table(spark, data_dir, "csv_files"), new_scratch_path(spark, "cleaning")
    ).drop("row_no")


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions and their memos as CSV, then read them back as a downstream job would."""
    column_types = {name: FEED_TYPES[name] for name in (*TRANSACTION_COLUMNS, "memo")}
    transactions = cleaning.nullify_non_finite(
        read_table(spark, data_dir, "raw_transactions").select(*column_types)
    )
    return read_csv(
        spark,
        write_csv(transactions, new_scratch_path(spark, "export"), "transactions"),
        column_types,
        line_end="\n",
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per transaction column before and after cleaning, and write the result as a report."""
    report = materialize(
        cleaning.build_missing_value_report(
            read_table(spark, data_dir, "raw_transactions")
        )
    )
    write_reports({"missing_values": report}, new_scratch_path(spark, "missing-values"))
    return report


def row_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows, value and customers dropped for missing amounts, invalid timestamps or missing customer IDs."""
    return cleaning.build_row_loss_report(
        read_table(spark, data_dir, "raw_transactions")
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features for every transaction with a valid timestamp."""
    calendar_df = cleaning.with_calendar_features(
        read_table(spark, data_dir, "raw_transactions")
    )
    return calendar_df.select(
        "transaction_id", CUSTOMER_COL, TIME_COL, *CALENDAR_FEATURES
    )


def drop_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the training data for clustering: replace NaN and infinity with null, and drop rows with missing RFM."""
    training_df = read_table(spark, data_dir, "model_ready")
    return cleaning.drop_non_finite(training_df).select(
        ROW_ID_COL, CUSTOMER_COL, *MODEL_FEATURES, LABEL_COL
    )

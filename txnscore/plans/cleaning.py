"""Jobs that validate input files and clean their transactions."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from txnscore.functions.times import parse_time_strictly
from txnscore.operators.cleaning import (
    clean,
    build_missing_value_report,
    parse_transaction_time,
)
from txnscore.schema import DELIVERY_TYPES, TIME_COL
from txnscore.scratch import materialize
from txnscore.session import run_concurrently
from txnscore.sources.csv_files import parse_csv_files
from txnscore.sources.csv_tables import write_csv, write_reports
from txnscore.sources.deliveries import (
    CSV_RULES,
    WORKBOOK_RULES,
    validate_files,
    infer_column_types,
    load_deliveries,
)
from txnscore.sources.workbooks import parse_workbooks


def run_file_check(
    files: DataFrame, report_folder: str, time_pattern: str | None = None
) -> None:
    """Validate CSV files or workbooks without ingesting them. Write ``verdicts`` and ``column_types`` as CSV."""
    is_excel = "xlsx_bytes" in files.columns
    parsed_df = materialize(
        parse_workbooks(files) if is_excel else parse_csv_files(files)
    )
    rules = WORKBOOK_RULES if is_excel else CSV_RULES
    validation_df = validate_files(parsed_df, replace(rules, time_pattern=time_pattern))
    write_reports(
        {"verdicts": validation_df, "column_types": infer_column_types(parsed_df)},
        report_folder,
    )


def run_cleaning(
    csv_files: DataFrame,
    output_folder: str,
    types: Mapping[str, str] = DELIVERY_TYPES,
    time_pattern: str | None = None,
) -> DataFrame:
    """Clean and return the records of all valid files, keyed by ``file_id`` and ``row_no``.

    An entire file is rejected if it is empty, lacks a transaction column or contains an invalid timestamp. Writes
    ``cleaned_data``, ``missing_values`` and ``rejected_files`` as CSV. Timestamps are parsed as ISO strings or with
    the Spark datetime pattern ``time_pattern``, and are always written in ISO format.
    """
    load = load_deliveries(
        parse_csv_files(csv_files), replace(CSV_RULES, time_pattern=time_pattern), types
    )
    cleaned_df = clean(load.records, keep=["file_id", "row_no"])
    _write_outputs(
        load.records, cleaned_df, output_folder, rejected_files=load.rejected_files
    )
    return cleaned_df


def run_bulk_cleaning(
    transactions: DataFrame, output_folder: str, time_pattern: str | None = None
) -> DataFrame:
    """Clean a single table of any size, unlike ``run_cleaning``, which needs each input file to fit in one task.

    There is no file-level rejection, so an invalid timestamp in a retained row fails the job. Writes ``cleaned_data``
    and ``missing_values`` as CSV.
    """
    parsed_time = parse_transaction_time(
        transactions, partial(parse_time_strictly, pattern=time_pattern)
    )
    cleaned_df = clean(transactions).withColumn(TIME_COL, parsed_time)
    _write_outputs(transactions, cleaned_df, output_folder)
    return cleaned_df


def _write_outputs(
    raw_df: DataFrame,
    cleaned_df: DataFrame,
    output_folder: str,
    **extra_reports: DataFrame
) -> None:
    reports = {"missing_values": build_missing_value_report(raw_df), **extra_reports}
    run_concurrently(
        cleaned_df.sparkSession,
        [
            partial(write_csv, cleaned_df, output_folder, "cleaned_data"),
            partial(write_reports, reports, output_folder),
        ],
    )

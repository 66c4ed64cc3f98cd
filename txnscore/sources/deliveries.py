"""Validate and load delivered transaction files, which vary in header, column order and data quality.

CSV files and workbooks are first parsed into a common format, a *delivery* table, with one row per file *chunk*.
Every file has at least one chunk, and most have exactly one. The columns are:

- ``file_id`` and ``file_name``;
- ``problem``: why the file cannot be read, or null;
- ``header``: the file's column names;
- ``records``: up to ``RECORDS_PER_CHUNK`` structs of ``row_no`` (the header is row 1) and ``cells`` (all strings).

Each chunk is validated within its own row. Only counts are aggregated by file, never the records themselves.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.expressions import typed_literal, bind_once
from txnscore.functions.times import parse_time
from txnscore.functions.values import inferred_type, is_present, parse_field, type_rank
from txnscore.operators.joins import lookup_join
from txnscore.schema import (
    AMOUNT_COLUMNS,
    CUSTOMER_COL,
    DELIVERY_TYPES,
    HEADER_NAMES,
    TIME_COL,
    TRANSACTION_COLUMNS,
)
from txnscore.scratch import materialize
from txnscore.storage import qualify_path

log = logging.getLogger(__name__)

DELIVERY_SCHEMA = (
    "file_id bigint, file_name string, problem string, header array<string>, "
    "records array<struct<row_no: int, cells: array<string>>>"
)
RECORDS_PER_CHUNK = 2000
ACCEPTED = "ok"

_FILE_COLUMNS = ("file_id", "file_name", "problem", "absent_columns")
_COUNT_COLUMNS = ("n_records", "n_bad_times")


@dataclass(frozen=True)
class FileValidationRules:
    """Rules a file must pass to be loaded. Timestamps are ISO strings or follow the Spark datetime ``time_pattern``."""

    required: Sequence[str]
    allows_bad_times: bool
    has_date_cells: bool = False
    time_pattern: str | None = None

    def read_time(self, text: Column | str) -> Column:
        """Parse a timestamp. Workbook date cells are read as ISO strings, regardless of the format of text cells."""
        timestamp = parse_time(text, self.time_pattern)
        return (
            F.coalesce(timestamp, parse_time(text))
            if self.time_pattern and self.has_date_cells
            else timestamp
        )

    def verdict(self) -> Column:
        """Derive the status of a file or chunk from its validation results."""
        rejection_reason = F.when(F.isnotnull("problem"), "unreadable").when(
            F.col("absent_columns") != "", "missing_column"
        )
        if not self.allows_bad_times:
            rejection_reason = rejection_reason.when(
                F.col("n_bad_times") > 0, "bad_time"
            )
        return rejection_reason.otherwise(ACCEPTED)


@dataclass(frozen=True)
class Load:
    """Load result: records from accepted files, with parsed timestamps, and rejected files with their reasons."""

    records: DataFrame
    rejected_files: DataFrame


PERMISSIVE_RULES = FileValidationRules((), allows_bad_times=True)
CSV_RULES = FileValidationRules(TRANSACTION_COLUMNS, allows_bad_times=False)
WORKBOOK_RULES = FileValidationRules(
    ("transaction_id", CUSTOMER_COL, *AMOUNT_COLUMNS, TIME_COL),
    allows_bad_times=True,
    has_date_cells=True,
)


def read_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Recursively read the matching files under a path as rows of ``file_id``, ``file_name`` and ``content``.

    The ID is a hash of the file's relative path, so it stays the same when the whole folder is moved.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(str(path))
    )
    file_id = F.xxhash64(F.replace("path", F.lit(qualify_path(spark, path))))
    return files.select(
        file_id.alias("file_id"), F.col("path").alias("file_name"), "content"
    )


def validate_files(deliveries: DataFrame, rules: FileValidationRules) -> DataFrame:
    """Return each file's ``verdict``, missing columns, record count and invalid timestamp count."""
    return _aggregate_by_file(_with_validation_results(deliveries, rules), rules)


def extract_typed_records(
    deliveries: DataFrame, column_types: Mapping[str, str] = DELIVERY_TYPES
) -> DataFrame:
    """Return one row per record with ``file_id``, ``row_no`` and the typed transaction columns.

    The timestamp stays a string. Columns are resolved against each file's header, and missing columns are null.
    """
    return (
        _explode_records(deliveries, ["file_id"], column_types)
        .filter(F.isnotnull("place"))
        .drop("place")
    )


def load_deliveries(
    deliveries: DataFrame,
    rules: FileValidationRules,
    column_types: Mapping[str, str] = DELIVERY_TYPES,
) -> Load:
    """Validate all files and extract typed records from the accepted ones, reading each file only once."""
    chunks = _with_validation_results(deliveries, rules).withColumns(
        {
            "records": F.when(rules.verdict() == ACCEPTED, F.col("records")),
            "lacks": _missing_headers(TRANSACTION_COLUMNS),
        }
    )
    # One staging table holds both the records and, on the first row of each chunk, the validation results.
    chunk_columns = [*_FILE_COLUMNS, *_COUNT_COLUMNS, "lacks"]
    is_first_row = F.isnull("place") | (F.col("place") == 0)
    exploded = (
        _explode_records(chunks, [*chunk_columns, "times"], column_types)
        .withColumn(TIME_COL, F.get("times", "place"))
        .drop("times")
    )
    first_row_exprs = {
        name: F.when(is_first_row, F.col(name))
        for name in chunk_columns
        if name != "file_id"
    }
    staged = materialize(exploded.withColumns(first_row_exprs))
    chunk_results = staged.filter(is_first_row)
    extra_aggs = [
        F.max("lacks").alias("lacks"),
        F.bool_or(F.isnotnull("place")).alias("is_staged"),
    ]
    files = materialize(_aggregate_by_file(chunk_results, rules, *extra_aggs))

    is_accepted = F.col("verdict") == ACCEPTED
    if set(rules.required) != set(TRANSACTION_COLUMNS):
        _warn_missing_columns(files.filter(is_accepted))
    records = staged.filter(F.isnotnull("place")).select(
        "file_id", "row_no", *TRANSACTION_COLUMNS
    )
    return Load(
        records=_drop_rejected_file_records(
            records, files.filter(~is_accepted & F.col("is_staged")), files
        ),
        rejected_files=files.filter(~is_accepted).drop("lacks", "is_staged"),
    )


def infer_column_types(deliveries: DataFrame) -> DataFrame:
    """Infer each file's column types from all its records, and count the missing values per column."""

    def extract_column(name: Column, index: Column) -> Column:
        fields = F.transform("records", lambda record: F.get(record["cells"], index))
        return F.struct(
            name.alias("header_name"),
            (index + 1).alias("column_no"),
            fields.alias("fields"),
        )

    columns_df = deliveries.select(
        "file_id", F.inline(F.transform("header", extract_column))
    )
    return columns_df.groupBy("file_id", "header_name", "column_no").agg(
        inferred_type(F.max(F.array_max(F.transform("fields", type_rank)))).alias(
            "inferred_type"
        ),
        F.sum(F.array_size("fields")).alias("n_records"),
        F.sum(F.array_size(F.filter("fields", lambda field: ~is_present(field)))).alias(
            "n_missing"
        ),
    )


def _with_validation_results(
    chunks: DataFrame, rules: FileValidationRules
) -> DataFrame:
    """Add each chunk's validation results and a ``times`` array of its parsed timestamps."""

    def get_cells_at(index: Column) -> Column:
        return F.transform("records", lambda record: F.get(record["cells"], index))

    timestamps = F.transform(
        "time_texts", lambda text: F.when(is_present(text), rules.read_time(text))
    )
    with_timestamps = chunks.withColumn(
        "time_texts", bind_once(_header_index(TIME_COL), get_cells_at)
    ).withColumn("times", timestamps)
    n_present = F.array_size(F.filter("time_texts", is_present))
    n_valid = F.array_size(F.array_compact("times"))
    return with_timestamps.withColumns(
        {
            "absent_columns": _missing_headers(rules.required),
            "n_records": F.array_size("records"),
            "n_bad_times": n_present - n_valid,
        }
    ).drop("time_texts")


def _aggregate_by_file(
    chunk_results: DataFrame, rules: FileValidationRules, *extra_aggs: Column
) -> DataFrame:
    totals = chunk_results.groupBy(*_FILE_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS], *extra_aggs
    )
    return totals.withColumn("verdict", rules.verdict())


def _warn_missing_columns(accepted_files: DataFrame) -> None:
    missing_columns = accepted_files.filter(F.col("lacks") != "").select(
        F.explode(F.split("lacks", ",")).alias("name")
    )
    for name, n_files in sorted(missing_columns.groupBy("name").count().collect()):
        log.warning(
            "%d accepted file(s) lack the optional column %s, which is read as null",
            n_files,
            name,
        )


def _drop_rejected_file_records(
    records: DataFrame, rejected_files: DataFrame, all_files: DataFrame
) -> DataFrame:
    """Drop records from valid chunks of files rejected because of another chunk. Usually there are none."""
    if rejected_files.isEmpty():
        return records
    rejected_flags = materialize(
        rejected_files.select("file_id", F.lit(True).alias("is_spoiled"))
    )
    row_counts = all_files.select("file_id", F.col("n_records").alias("n_rows"))
    return (
        lookup_join(records, rejected_flags, "file_id", row_counts)
        .filter(F.isnull("is_spoiled"))
        .drop("is_spoiled")
    )


def _explode_records(
    chunks: DataFrame, keep_columns: Sequence[str], column_types: Mapping[str, str]
) -> DataFrame:
    """Explode chunks into typed records indexed by ``place``. An empty chunk yields one row with a null ``place``."""
    positions = F.struct(
        *[_header_index(name).alias(name) for name in TRANSACTION_COLUMNS]
    )
    records = chunks.withColumn("positions", positions).select(
        *keep_columns,
        "positions",
        F.posexplode_outer("records").alias("place", "record"),
    )
    cells = [
        F.expr(f"get(record.cells, positions.{name}) AS {name}")
        for name in TRANSACTION_COLUMNS
    ]
    typed_columns = {
        name: parse_field(F.col(name), dtype) for name, dtype in column_types.items()
    }
    return records.select(*keep_columns, "place", "record.row_no", *cells).withColumns(
        typed_columns
    )


def _missing_headers(columns: Sequence[str]) -> Column:
    """Return the comma-separated header names of the given transaction columns that are missing from a file."""
    expected_headers = typed_literal(
        [HEADER_NAMES[name] for name in columns], "array<string>"
    )
    return F.array_join(F.array_except(expected_headers, "header"), ",")


def _header_index(column: str) -> Column:
    """Return the zero-based index of a transaction column in a file's header, or -1 if it is missing."""
    return (F.array_position("header", HEADER_NAMES[column]) - 1).cast("int")

"""Read and write CSV tables whose files share one schema: job outputs, reports and exports.

For delivered files, whose headers may differ, see ``deliveries``.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.values import inferred_type, parse_field, type_rank
from txnscore.schema import quoted, normalize_column_names
from txnscore.session import run_concurrently
from txnscore.storage import join_path

# Use standard CSV. By default Spark escapes quotes with a backslash and trims whitespace on write.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default Spark truncates timestamps to milliseconds.
_TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_TIME_FORMATS = {
    "timestampNTZFormat": _TIMESTAMP_PATTERN,
    "timestampFormat": f"{_TIMESTAMP_PATTERN}XXX",
}


def write_csv(table: DataFrame, folder: str, name: str) -> str:
    """Write a DataFrame in parallel as CSV to ``folder/name``, overwriting existing output, and return the path."""
    path = join_path(folder, name)
    table.write.mode("overwrite").options(
        **_DIALECT, **_TIME_FORMATS, lineSep="\n"
    ).csv(path)
    return path


def write_reports(reports: Mapping[str, DataFrame], folder: str) -> None:
    """Write reports concurrently, each to ``folder/<name>`` in as few sorted CSV files as its size allows."""

    def write_report(name: str, report: DataFrame) -> None:
        write_csv(
            report.hint("rebalance").sortWithinPartitions(*map(quoted, report.columns)),
            folder,
            name,
        )

    if reports:
        spark = next(iter(reports.values())).sparkSession
        run_concurrently(
            spark,
            [partial(write_report, name, report) for name, report in reports.items()],
        )


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    multiline: bool = True,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files with a header. Empty fields, missing-value tokens and unparseable values become null.

    ``column_types`` maps column names to types. The types of any other columns are inferred with an extra scan.
    Transaction columns may use their source header names, such as ``CustomerId``.

    With ``multiline`` enabled, each file is read by one task; disable it to split very large files. Set
    ``line_end`` to preserve carriage returns within fields.
    """
    reader = spark.read.options(**_DIALECT, multiLine=multiline, enforceSchema=False)
    raw_df = normalize_column_names(
        (reader.option("lineSep", line_end) if line_end else reader).csv(str(path))
    )
    declared_types = dict(column_types or {})
    dtypes = infer_types(raw_df.drop(*declared_types)) | declared_types
    return raw_df.select(
        *[
            parse_field(F.col(quoted(name)), dtypes[name]).alias(name)
            for name in raw_df.columns
        ]
    )


def infer_types(raw_df: DataFrame) -> dict[str, str]:
    """Infer ``bigint``, ``double`` or ``string`` for each string column by scanning all its values."""
    if not raw_df.columns:
        return {}
    dtypes = raw_df.agg(
        *[
            inferred_type(F.max(type_rank(F.col(quoted(name)))))
            for name in raw_df.columns
        ]
    ).first()
    return dict(zip(raw_df.columns, dtypes, strict=True))

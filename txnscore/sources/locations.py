"""Format-aware readers for job inputs, so that any source can feed any job."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.schema import (
    DELIVERY_TYPES,
    FEED_TYPES,
    REQUEST_TYPES,
    to_ddl,
    normalize_column_names,
)
from txnscore.scratch import materialize
from txnscore.sources.csv_files import read_csv_folder
from txnscore.sources.csv_tables import read_csv
from txnscore.sources.workbooks import read_workbook_folder
from txnscore.storage import iter_file_names

FORMATS = ("parquet", "csv", "xlsx", "json")

# Country codes can be numeric or alphabetic, so their type is inferred.
_COUNTRY = "country_code"
_DECLARED_TYPES = {
    name: dtype
    for name, dtype in (FEED_TYPES | DELIVERY_TYPES).items()
    if name != _COUNTRY
}


def detect_format(spark: SparkSession, path: str) -> str:
    """Detect the input format from the extension of the first data file at a path."""
    for name in iter_file_names(spark, path):
        extension = posixpath.splitext(name)[1].removeprefix(".")
        if extension in FORMATS:
            return extension
    raise FileNotFoundError(f"{path} holds no file of the formats {', '.join(FORMATS)}")


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files or workbooks as one row per file, either directly or from a Parquet table that stores them."""
    readers = {"csv": read_csv_folder, "xlsx": read_workbook_folder}
    reader = readers.get(detect_format(spark, path))
    return reader(spark, path) if reader else spark.read.parquet(path)


def read_rows(
    spark: SparkSession, path: str, line_breaks_in_fields: bool = True
) -> DataFrame:
    """Read transactions, labels or feature rows from Parquet, or from CSV files with a common header.

    For CSV, transaction columns use their declared types and the rest are inferred. Jobs scan their input several
    times, so CSV is parsed once and materialized as Parquet.
    """
    file_format = detect_format(spark, path)
    if file_format == "csv":
        df = read_csv(spark, path, _DECLARED_TYPES, line_breaks_in_fields)
        if (_COUNTRY, "double") in df.dtypes:
            df = df.withColumn(
                _COUNTRY,
                F.when(F.col(_COUNTRY) % 1 == 0, F.col(_COUNTRY).try_cast("bigint")),
            )
        return materialize(df)
    if file_format != "parquet":
        raise ValueError(
            f"{path} holds {file_format} files, but this job reads Parquet or CSV"
        )
    return normalize_column_names(spark.read.parquet(path))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read rows of ``request_id``, ``received_at`` and ``request_body`` from Parquet or JSON Lines."""
    return (
        spark.read.schema(to_ddl(REQUEST_TYPES))
        .format(detect_format(spark, path))
        .load(path)
    )

"""Batch and streaming readers for Parquet tables, and Parquet writers for job outputs."""

import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnscore.schema import to_ddl
from txnscore.session import run_concurrently
from txnscore.storage import is_file, join_path


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the table ``<name>.parquet`` in a folder."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a folder."""
    return spark.read.parquet(get_table_path(folder, name))


def read_stream(
    spark: SparkSession,
    path: str,
    column_types: dict[str, str],
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream with an explicit schema."""
    reader = spark.readStream.schema(to_ddl(column_types))
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    if is_file(spark, path):
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", str(path))
    return reader.parquet(str(path))


def write_table(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table as Parquet to ``<folder>/<name>``, overwriting any previous output, and read it back."""
    path = join_path(folder, name)
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write multiple tables concurrently using ``write_table``."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        [partial(write_table, table, folder, name) for name, table in tables.items()],
    )

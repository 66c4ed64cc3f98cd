"""Spark helpers shared by the corpus operators: tokenisation patterns and utilities for adding result columns."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnscore.scratch import materialize

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def nest_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the given working columns."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unnest_row(df: DataFrame, **results: Column) -> DataFrame:
    """Reverse ``nest_row`` and add the result columns, replacing any original columns of the same name."""
    original_cols = [
        F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return df.select(
        *original_cols, *(column.alias(name) for name, column in results.items())
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to limit Python worker memory, unless the session already configures it."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def with_arrow_columns(
    docs: DataFrame, compute: Callable[..., list], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` returns as Arrow arrays for each batch of ``inputs``.

    Only the input columns are serialised to Python, and a single worker computes all the new columns.
    """
    limit_arrow_batch_size(docs.sparkSession)
    names = StructType.fromDDL(schema).names

    @F.arrow_udf(schema)
    def annotations(*columns: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(compute(*columns), names)

    result = annotations(*inputs)
    return docs.withColumns({name: result[name] for name in names})


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared scratch directory and delete its shuffle files before the next step starts."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)

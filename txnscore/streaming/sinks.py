"""Append and upsert streaming sinks, both with exactly-once semantics.

Without a trigger ``interval``, a query processes all available data and stops. With one, such as
``"30 seconds"``, it keeps running.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnscore.schema import to_ddl
from txnscore.session import is_single_machine
from txnscore.sources.stored_tables import KeyedTable
from txnscore.storage import join_path

_STATE_STORE = "spark.sql.streaming.stateStore"

STREAM_SETTINGS = {
    # Concurrent writers let a task write valid and invalid rows without sorting by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Late data is always counted, so state is never evicted. RocksDB keeps it on disk rather than on the heap.
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = Lock()


def start_append_sink(
    df: DataFrame, output_folder: str, partition_col: str, interval: str | None
) -> StreamingQuery:
    """Append rows to a Parquet table partitioned by ``partition_col``.

    This separates valid and invalid rows with a single scan of the input and a single commit.
    """
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(partition_col)
        .option("path", _get_table_path(output_folder))
    )
    return _start_query(df.sparkSession, writer, output_folder, interval)


def read_append_sink(
    spark: SparkSession, output_folder: str, column_types: dict[str, str]
) -> DataFrame:
    """Read the rows committed by ``start_append_sink``."""
    return spark.read.schema(to_ddl(column_types)).parquet(
        _get_table_path(output_folder)
    )


def start_upsert_sink(
    agg_df: DataFrame, output_folder: str, keys: Sequence[str], interval: str | None
) -> StreamingQuery:
    """Upsert each micro-batch's updated aggregates into a keyed table."""
    spark = agg_df.sparkSession
    table = KeyedTable(spark, _get_table_path(output_folder), dict(agg_df.dtypes), keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, f"batch-{batch_id}"):
            # This replayed batch is already committed, but must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()

    return _start_query(
        spark,
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_folder,
        interval,
    )


def read_upsert_sink(
    spark: SparkSession,
    output_folder: str,
    column_types: dict[str, str],
    keys: Sequence[str],
) -> DataFrame:
    """Read the current snapshot of the table written by ``start_upsert_sink``."""
    return KeyedTable(spark, _get_table_path(output_folder), column_types, keys).read()


def _get_table_path(output_folder: str) -> str:
    return join_path(output_folder, "table")


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_folder: str,
    interval: str | None,
) -> StreamingQuery:
    writer_with_trigger = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _stream_start_lock, _stream_defaults(spark):
        return writer_with_trigger.option(
            "checkpointLocation", join_path(output_folder, "checkpoint")
        ).start()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query copies them at startup."""
    settings = dict(STREAM_SETTINGS)
    if is_single_machine(spark):
        # Spark never coalesces state store partitions, and the default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

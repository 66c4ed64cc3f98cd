"""Scratch storage for intermediate results that must survive executor loss.

Results are written to a per-process subfolder of the shared folder configured in
``spark.checkpoint.dir``.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from txnscore.session import is_single_machine
from txnscore.storage import resolve_hadoop_path, join_path

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_PROCESS_FOLDER_NAME = f"txnscore-{uuid.uuid4().hex}"
_process_folders: set[str] = set()
_local_folder_lock = Lock()


@functools.cache
def _get_local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="txnscore-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor of the cluster can reach"
        )
    with _local_folder_lock:
        return Path(_get_local_folder().name).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unused path in the shared folder."""
    process_folder = join_path(get_shared_folder(spark), _PROCESS_FOLDER_NAME)
    _process_folders.add(process_folder)
    return join_path(process_folder, f"{prefix}-{uuid.uuid4().hex[:12]}")


def materialize(table: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    This truncates the lineage, freezes non-deterministic values, and gives Spark accurate size statistics
    for choosing a join strategy. Filters on the ``partition_by`` column benefit from partition pruning.
    """
    path = new_scratch_path(table.sparkSession, "table")
    table.write.parquet(path, partitionBy=partition_by)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context, for iterative fitting. Lost blocks are recomputed."""
    if table.is_cached:
        yield table
        return
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def cleanup_scratch_dir(spark: SparkSession) -> None:
    """Delete this process's scratch folders. DataFrames backed by them can no longer be read."""
    while _process_folders:
        fs, process_folder = resolve_hadoop_path(spark, _process_folders.pop())
        fs.delete(process_folder, True)

"""Size-based broadcast and repartitioning heuristics. They affect performance only, not results."""

from pyspark.sql import DataFrame


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For stored tables it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether a table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_in_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size is below the minimum split size, ``spark.sql.files.openCostInBytes``."""
    return estimate_size_in_bytes(df) < _get_sql_conf(df).filesOpenCostInBytes()


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores for expensive per-row work, if the input files yield too few splits."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimate_size_in_bytes(df)
        >= parallelism * _get_sql_conf(df).filesOpenCostInBytes()
    ):
        return df
    return df.repartition(parallelism) if 0 < len(df.inputFiles()) < parallelism else df


def rebalance_chunks(chunks: DataFrame, source: DataFrame) -> DataFrame:
    """Repartition chunks of source rows across all cores, if one large row could cause a straggler task.

    This applies when the source is read in a single wave of tasks. With more waves, other tasks keep the cores busy.
    """
    parallelism = source.sparkSession.sparkContext.defaultParallelism
    is_single_wave = (
        estimate_size_in_bytes(source)
        < parallelism * _get_sql_conf(source).filesMaxPartitionBytes()
    )
    return (
        chunks.repartition(parallelism)
        if is_single_wave and source.inputFiles()
        else chunks
    )


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()

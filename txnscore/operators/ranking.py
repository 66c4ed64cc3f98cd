"""Distributed ranking within groups of any size.

A window over a whole group runs in a single task. To avoid this, rows are split into range buckets and ranked within
each bucket, then offset by the total row count of the preceding buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from txnscore.scratch import materialize
from txnscore.session import get_shuffle_partitions, create_local_table

ROW_INDEX = "_ordinal"
BUCKETS_PER_PARTITION = 8


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``ROW_INDEX``, the zero-based position of each row within its group when sorted by ``order_by``."""
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    # A single struct as the join key makes the join null-safe for the grouping columns.
    bucket_key = F.struct(
        F.struct(F.lit(True), *group_cols).alias("group"),
        F.spark_partition_id().alias("band"),
    )
    # Range boundaries are sampled, so materialize to give both branches of the plan the same buckets.
    bucketed_df = materialize(
        sorted_df.withColumns(
            {"_piece": bucket_key, "_place": F.monotonically_increasing_id()}
        )
    )
    bucket_stats = bucketed_df.groupBy("_piece").agg(
        F.count("*").alias("size"), F.min("_place").alias("first_place")
    )
    offset = _bucket_offset("_piece.group", "_piece.band") - F.col("first_place")
    joined_df = bucketed_df.join(
        materialize(bucket_stats.select("_piece", offset.alias("_shift"))), "_piece"
    )
    return joined_df.withColumn(ROW_INDEX, F.col("_place") + F.col("_shift")).drop(
        "_piece", "_place", "_shift"
    )


def assign_stratified_splits(
    df: DataFrame,
    keys: Sequence[str],
    stratum_col: str,
    split_points: Mapping[int, Sequence[int]],
    seed: int,
) -> Column:
    """Return each row's split index, dividing each integer stratum at ``split_points`` in a seeded random order.

    The split index is the number of the stratum's zero-based split points at or before the row. Rows are ordered by
    a hash of ``keys``, which must uniquely identify a row, so the order does not depend on storage or partitioning.
    Only buckets containing a split point are ranked, to find the boundary hashes. Comparing rows against those
    boundaries needs no shuffle.
    """
    row_hash = F.struct(
        F.xxhash64(F.lit(seed), *keys).alias("high"),
        F.xxhash64(F.lit(~seed), *keys).alias("low"),
    )
    bucket_bits = (
        BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    bucket = F.shiftright(row_hash["high"], 64 - bucket_bits)
    hashed_df = df.select(
        F.col(stratum_col).cast("int").alias("stratum"),
        bucket.alias("band"),
        row_hash.alias("draw"),
    )

    split_rows = [
        (stratum, position)
        for stratum, positions in split_points.items()
        for position in positions
    ]
    split_points_df = create_local_table(
        df.sparkSession, split_rows, "stratum int, position bigint"
    )
    bucket_sizes = hashed_df.groupBy("stratum", "band").agg(F.count("*").alias("size"))
    boundary_buckets = (
        bucket_sizes.withColumn("first_position", _bucket_offset("stratum", "band"))
        .join(F.broadcast(split_points_df), "stratum")
        .withColumn("place", F.col("position") - F.col("first_position") + 1)
        .filter(F.col("place").between(1, F.col("size")))
        .groupBy("stratum", "band")
        .agg(F.collect_list("place").alias("cut_places"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("stratum", "band").orderBy("draw")
    )
    ranked_df = hashed_df.join(
        F.broadcast(boundary_buckets), ["stratum", "band"]
    ).withColumn("place", rank_in_bucket)
    boundary_rows = (
        ranked_df.withColumn("cut_place", F.explode("cut_places"))
        .filter("place = cut_place")
        .collect()
    )

    def is_at_or_after(boundary: Row) -> Column:
        boundary_hash = F.expr(
            f"struct({boundary.draw.high}L AS high, {boundary.draw.low}L AS low)"
        )
        return (
            (F.col(stratum_col).cast("int") == boundary.stratum)
            & (row_hash >= boundary_hash)
        ).cast("int")

    return sum(map(is_at_or_after, boundary_rows), F.lit(0))


def _bucket_offset(group_col: str, bucket_col: str) -> Column:
    """Return the total ``size`` of a group's preceding buckets. The window holds only one row per bucket."""
    return F.sum("size").over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    ) - F.col("size")

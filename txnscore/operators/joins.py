"""A many-to-one lookup join that handles data skew by salting hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.schema import quoted
from txnscore.session import get_shuffle_partitions
from txnscore.sizing import fits_broadcast

SALT_BUCKETS_PER_PARTITION = 4


def count_rows_by_key(df: DataFrame, key: str) -> DataFrame:
    """Count the rows per key as ``n_rows``."""
    return df.groupBy(key).agg(F.count("*").alias("n_rows"))


def find_hot_keys(key_counts: DataFrame, key: str) -> DataFrame:
    """Return the hot keys, with the number of salt buckets each needs as ``_pieces``.

    The bucket size assumes ``SALT_BUCKETS_PER_PARTITION`` equal buckets per shuffle partition, and a key is hot if it
    fills more than one. There are therefore fewer hot keys than buckets, regardless of data volume.
    """
    total_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        key_counts.sparkSession
    )
    row_fraction = F.col("n_rows") / key_counts.agg(F.sum("n_rows")).scalar()
    n_buckets = F.ceil(row_fraction * total_buckets).cast("int")
    return key_counts.select(key, n_buckets.alias("_pieces")).filter(
        F.col("_pieces") > 1
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, key_counts: DataFrame | None = None
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one row per join key. Unmatched rows get nulls.

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise, rows with a hot key are
    salted by source partition id, which also distributes identical rows and is stable across task retries. Only the
    lookup rows for hot keys are replicated, once per salt value. Rows with a null key never match and are salted in
    the same way.

    Passing precomputed ``key_counts`` (see ``count_rows_by_key``) saves a scan of ``df``. The counts only affect
    partition balance, never the result.
    """
    output_cols = [quoted(name) for name in (*df.columns, *lookup_df.drop(key).columns)]
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "left").select(*output_cols)
    hot_keys = F.broadcast(
        find_hot_keys(
            count_rows_by_key(df, key) if key_counts is None else key_counts, key
        )
    )
    n_buckets = F.coalesce("_pieces", F.lit(1))
    partition_id = F.spark_partition_id()
    salt = F.when(F.col(key).isNull(), partition_id).otherwise(partition_id % n_buckets)
    salted_df = df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_pieces")
    salt_values = F.explode(F.sequence(F.lit(0), n_buckets - 1))
    replicated_df = (
        lookup_df.join(hot_keys, key, "left")
        .withColumn("_salt", salt_values)
        .drop("_pieces")
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").select(*output_cols)

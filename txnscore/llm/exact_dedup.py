"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are grouped by length and then by prefix hash, and only the remaining duplicate candidates are hashed in full.
Candidates are identified map-side with a bounded-size bitmap, so no text is shuffled for hashing, and a row that is
ruled out early is never shuffled at all. A false positive in the bitmap costs one extra hash and does not affect the
result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.llm.documents import (
    document_id,
    settle,
    unnest_row,
    text_or_empty,
    nest_row,
)
from txnscore.operators.joins import lookup_join
from txnscore.schema import quoted

PREFIX_CHARS = 128
BITMAP_WORDS = 1 << 20


def mark_copies(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, bitmap_words: int = BITMAP_WORDS
) -> DataFrame:
    """Add ``keep_id`` (the maximum ``doc_id`` among identical texts), ``group_size`` and a ``kept`` flag.

    Null text is treated as empty. Exactly one row per group is kept: null ids rank last, and ties on the id are
    broken by a hash of the other columns.

    ``bitmap_words`` caps the number of broadcast rows, each holding two numbers. Neither tuning parameter affects the
    result.
    """
    unique_rows, candidates = _split_and_mark_duplicates(
        docs, prefix_chars, bitmap_words
    )
    result_cols = {name: F.col(name) for name in ("keep_id", "group_size", "kept")}
    return unnest_row(unique_rows, **result_cols).union(
        unnest_row(candidates, **result_cols)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, returning the original rows that ``mark_copies`` flags as ``kept``."""
    unique_rows, candidates = _split_and_mark_duplicates(
        docs, PREFIX_CHARS, BITMAP_WORDS
    )
    return unnest_row(unique_rows).union(unnest_row(candidates.filter("kept")))


def _split_and_mark_duplicates(
    docs: DataFrame, prefix_chars: int, bitmap_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return two marked DataFrames: rows proven unique by length or prefix, and candidates compared by full text."""
    df = nest_row(
        docs,
        doc_id=document_id(),
        text=text_or_empty(),
        length=F.octet_length(text_or_empty()),
        prefix=F.xxhash64(F.substring(text_or_empty(), 1, prefix_chars)),
        tie_break=F.xxhash64(
            F.to_json(F.struct(*map(quoted, docs.drop("text").columns)))
        ),
    )
    signatures = settle(df.select("length", "prefix"))
    same_length = _mark_duplicate_candidates(
        signatures, signatures, ["length"], bitmap_words
    ).filter("survives")
    df = _mark_duplicate_candidates(df, same_length, ["length", "prefix"], bitmap_words)
    singleton_cols = {
        "keep_id": F.col("doc_id"),
        "group_size": F.lit(1).cast("bigint"),
        "kept": F.lit(True),
    }
    return df.filter("NOT survives").withColumns(
        singleton_cols
    ), _mark_duplicates_by_digest(df.filter("survives"))


def _mark_duplicates_by_digest(df: DataFrame) -> DataFrame:
    """Group by digest and join the results back on digest and id, which avoids skew from large groups."""
    # Keep the digest non-nullable, or the join's null filter would be pushed down to the scan and hash every text.
    df = df.withColumn("digest", F.coalesce(F.unhex(F.sha2("text", 256)), F.lit(b"")))
    hashed = settle(df.select("digest", "doc_id"))
    groups = hashed.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    join_key = F.concat(
        "digest", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    ).alias("key")
    is_keep_id = F.col("keep_id").eqNullSafe(F.col("doc_id")).alias("id_wins")
    group_lookup = lookup_join(hashed.distinct(), groups, "digest").select(
        join_key, "keep_id", "group_size", is_keep_id
    )

    # Apply the window first so that the join reuses its partitioning.
    is_first = F.row_number().over(Window.partitionBy("key").orderBy("tie_break")) == 1
    joined = (
        df.withColumn("key", join_key)
        .withColumn("is_first", is_first)
        .join(group_lookup, "key")
    )
    return joined.withColumn("kept", F.col("id_wins") & F.col("is_first"))


def _mark_duplicate_candidates(
    df: DataFrame, candidates: DataFrame, keys: list[str], bitmap_words: int
) -> DataFrame:
    """Add ``survives``, which is true if two or more ``candidates`` have the row's ``keys``. Allows false positives."""
    word_index = F.pmod(F.shiftright(F.xxhash64(*keys), 6), F.lit(bitmap_words))
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(F.xxhash64(*keys), F.lit(64)).cast("int"),
    )
    duplicate_keys = candidates.groupBy(*keys).count().filter("count > 1")
    bitmap = settle(
        duplicate_keys.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
    )
    joined = df.withColumn("word", word_index).join(F.broadcast(bitmap), "word", "left")
    return joined.withColumn(
        "survives", F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    ).drop("word", "bits")

"""Predefined queries that run the corpus operators on the ``documents`` table in a data directory.

Each query returns one row per document. Large outputs, such as texts and token ids, are reduced to SHA-256 digests so
that two runs over a large corpus can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm import bpe
from txnscore.llm.documents import text_or_empty
from txnscore.llm.exact_dedup import mark_copies
from txnscore.llm.jaccard_join import group_near_duplicates
from txnscore.llm.language_id import fit_dictionaries, identify_languages, is_held_out
from txnscore.llm.licenses import scan_licenses
from txnscore.llm.mixing import plan_mix
from txnscore.llm.secret_scan import PATTERNS, scan_secrets
from txnscore.llm.substring_dedup import remove_repeated_passages
from txnscore.llm.token_counts import count_tokens
from txnscore.sizing import spread
from txnscore.sources.tables import read_table
from txnscore.storage import join_path

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning across cores if the input is a single small file."""
    return spread(read_table(spark, data_dir, "documents"))


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). Paths without a scheme are local."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    uri = (
        tokenizer_dir
        if "://" in tokenizer_dir
        else f"file://{os.path.abspath(tokenizer_dir)}"
    )
    return bpe.Tokenizer.load(spark, join_path(uri, TOKENIZER_FILE))


def tokens_with_digests(docs: DataFrame, tokenizer: bpe.Tokenizer) -> DataFrame:
    """Encode and decode each text. Return ``token_ids``, the token count, and digests of the ids and decoded text."""
    return bpe.round_trip(docs.select("doc_id", "text"), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted on the 80% training split."""
    dictionaries = fit_dictionaries(
        read_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    predictions = identify_languages(read_documents(spark, data_dir), dictionaries)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document. Return word counts and the result's digest."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the 2,048-token context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), load_default_tokenizer(spark)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with five-word shingle Jaccard similarity >= 0.75."""
    return group_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a corpus-sized mix with round-robin source weights 5, 2, 1."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokens_with_digests(
        read_documents(spark, data_dir), load_default_tokenizer(spark)
    ).drop("token_ids")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, their most restrictive terms, and their spans."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "terms",
        _format_spans(F.col("findings"), "license").alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates by text and mark the document with the largest id in each group as the one to keep."""
    docs = read_table(spark, data_dir, "documents")
    marked = mark_copies(
        docs.select("doc_id", "text", F.sha2(text_or_empty(), 256).alias("text_sha256"))
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's secret pattern matches, and all spans including entropy hits."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(_format_spans(filter_by_kind(*PATTERNS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets"), "kind").alias("spans"),
    )


def _format_spans(spans: Column, label: str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[label], span["start"], span["end"]),
        ),
        ",",
    )

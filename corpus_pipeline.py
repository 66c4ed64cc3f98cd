"""Build a deduplicated, weighted and tokenized training corpus from raw documents.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, and all of them accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from txnscore.llm.documents import settle
from txnscore.llm.exact_dedup import drop_exact_duplicates
from txnscore.llm.jaccard_join import drop_near_duplicates
from txnscore.llm.language_id import drop_unidentified, fit_dictionaries, is_held_out
from txnscore.llm.mixing import mix_sources
from txnscore.llm.queries import (
    SOURCE_WEIGHTS,
    read_documents,
    load_default_tokenizer,
    tokens_with_digests,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language dictionaries on the labelled documents and drop documents without a confident language match.

    Null and empty texts are dropped, as is every row if no document is labelled. A null ``lang`` alone does not cause
    a row to be dropped.
    """
    return drop_unidentified(docs, fit_dictionaries(docs.filter(~is_held_out())))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, repeat or trim documents so that each source, including null, matches its target weight.

    Texts with no words are dropped.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's training ``token_ids``, the token count, and digests of the ids and the decoded text.

    Null and empty texts have no token ids. A document repeated by source mixing has one row per repetition.
    """
    return tokens_with_digests(docs, load_default_tokenizer(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs

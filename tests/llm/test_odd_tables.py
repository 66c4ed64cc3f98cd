"""Tests for every operator and stage on nulls, duplicates, very long texts, column name collisions and empty input."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tests.llm.corpus import DOCUMENTS, random_words
from tests.support import assert_same_rows
from txnscore.llm import bpe
from txnscore.llm.exact_dedup import mark_copies
from txnscore.llm.fingerprints import add_fingerprints
from txnscore.llm.jaccard_join import group_near_duplicates
from txnscore.llm.language_id import fit_dictionaries, identify_languages
from txnscore.llm.licenses import scan_licenses
from txnscore.llm.mixing import plan_mix
from txnscore.llm.queries import load_default_tokenizer
from txnscore.llm.secret_scan import scan_secrets
from txnscore.llm.substring_dedup import remove_repeated_passages
from txnscore.llm.token_counts import count_tokens
from txnscore.scratch import materialize
from txnscore.session import create_local_table

TEXT, OTHER, LONG = (
    " ".join(random_words(random.Random(length), length))
    for length in (60, 61, 100_000)
)
ROWS = [
    (1, TEXT, "en", "web", 1),
    (1, TEXT, "en", "web", 1),
    (2, TEXT, None, None, None),
    (None, TEXT, "en", "web", 1),
    (None, None, None, None, None),
    (3, "", "en", "web", 0),
    (4, None, "en", "web", 0),
    (5, TEXT, "en", "web", 1),
    (5, OTHER, "en", "web", 1),
    (6, LONG, "en", "books", 1),
]
CONFLICTING_COLUMNS = """row key count size digest length prefix bucket shard seats taken kept score terms secrets word bits weight
component_id n_words n_tokens fingerprint token_ids words_left _salt odd.name""".split()

# Each entry holds an operator, a SQL expression for its documented edge-case output, and the expected value per row.
OPERATORS = {
    "languages": (
        lambda docs: identify_languages(docs, fit_dictionaries(docs)),
        "lang_pred",
        ["en", "en", "en", "en", "und", "und", "und", "en", "en", "en"],
    ),
    "passages": (
        remove_repeated_passages,
        "n_removed",
        [0, 0, 60, 0, 0, 0, 0, 60, 60, 0],
    ),
    "counts": (
        lambda docs: count_tokens(docs, load_default_tokenizer(docs.sparkSession)),
        "sign(n_tokens)",
        [1, 1, 1, 1, 0, 0, 0, 1, 1, 1],
    ),
    "groups": (
        group_near_duplicates,
        "component_id",
        [1, 1, 1, None, None, 3, 4, 5, 5, 6],
    ),
    "mix": (
        lambda docs: plan_mix(docs, {"web": 1, None: 1}, block_words=1),
        "taken",
        [180, 180, 180, 180, 0, 0, 0, 180, 183, 0],
    ),
    "fingerprints": (
        add_fingerprints,
        "sign(length(fingerprint))",
        [1, 1, 1, 1, 0, 0, 0, 1, 1, 1],
    ),
    "tokens": (
        lambda docs: bpe.round_trip(docs, load_default_tokenizer(docs.sparkSession)),
        "sign(size(token_ids) + length(decoded))",
        [1, 1, 1, 1, 0, 0, 0, 1, 1, 1],
    ),
    "licenses": (scan_licenses, "size(licenses)", [0] * 10),
    "copies": (mark_copies, "keep_id", [5, 5, 5, 5, 4, 4, 4, 5, 5, 6]),
    "secrets": (scan_secrets, "size(secrets)", [0] * 10),
}

# Expected output ids for each stage. Source mixing repeats rows, so only its distinct ids are compared.
KEPT_IDS = {
    "exact_dedup": [4, 5, 5, 6],
    "ngram_jaccard_join": [1, 1, None, None, 3, 4, 5, 5, 6],
    "source_mixing": [1, 2, None, 5, 6],
    "bpe_encoding": [row[0] for row in ROWS],
}


def table(spark, rows):
    docs = create_local_table(
        spark,
        [(*row, index) for index, row in enumerate(rows)],
        f"{DOCUMENTS}, place int",
    )
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own")) | {
        "tags": F.create_map(F.lit("a"), F.lit(1))
    }
    return materialize(docs.coalesce(2).withColumns(extra_columns))


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ROWS)


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_edge_cases_and_preserve_other_columns(odd, empty, name):
    operator, result_expr, expected = OPERATORS[name]
    result_df = operator(odd)
    empty_result_df = operator(empty)
    rows = sorted(
        result_df.withColumn("result", F.expr(result_expr)).toArrow().to_pylist(),
        key=lambda row: row["place"],
    )
    assert [row["result"] for row in rows] == expected
    assert [
        (row["doc_id"], row["text"], row["lang"], row["source"], row["n_chars"])
        for row in rows
    ] == ROWS
    assert sum(rows[0][column] != "own" for column in CONFLICTING_COLUMNS) <= 2
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_stages_preserve_schema_and_return_expected_rows(
    spark, odd, empty, name, stage
):
    result_df = stage(spark, odd, "")
    assert name == "bpe_encoding" or result_df.dtypes == odd.dtypes
    if name == "language_id":
        assert (
            {0, 1, 2, 3, 7}
            <= {row.place for row in result_df.collect()}
            <= {0, 1, 2, 3, 7, 8, 9}
        )
    else:
        ids = [(row.doc_id,) for row in result_df.collect()]
        assert_same_rows(
            set(ids) if name == "source_mixing" else ids,
            [(doc_id,) for doc_id in KEPT_IDS[name]],
        )
    assert stage(spark, empty, "").collect() == []

"""Tests for substring deduplication against brute-force and SQL reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    apply_random_edits,
    random_words,
    split_words,
)
from tests.support import assert_same_rows, run_sql
from txnscore.llm.count_min import CountMinSketch
from txnscore.llm.queries import repeated_passages
from txnscore.llm.queries_sql import REPEATED_PASSAGES
from txnscore.llm.substring_dedup import remove_repeated_passages


def reference_dedup(texts: dict[int, str | None], window: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        seen.update(ngrams)
    return deduplicated


@pytest.mark.parametrize(("window", "counters_per_key"), [(50, 8), (7, 0.01)])
def test_dedup_matches_reference_regardless_of_sketch_saturation(
    spark, window, counters_per_key
):
    rng = random.Random(window)
    passages = [
        random_words(rng, length)
        for length in (window - 1, window, window + 1, 3 * window, 400)
    ]
    texts = [None, "", " \n", "la " * 300, "la\t" * 70, "a b " * 60, "a b " * 60]
    for _ in range(60):
        parts = [
            apply_random_edits(rng, rng.choice(passages), rng.choice([0, 0, 1, 3]))
            for _ in range(2)
        ]
        words = parts[0] + random_words(rng, rng.randint(0, 90)) + parts[1]
        texts.append(rng.choice(" \n").join(words))
    rare_passages = [" ".join(random_words(rng, window)) for _ in range(10)]
    texts = rare_passages + texts + rare_passages
    ids = rng.sample(range(-(10**15), 10**15), len(texts))

    actual = collect_by_id(
        remove_repeated_passages(
            make_documents(spark, texts, ids), window, counters_per_key
        )
    )
    expected = reference_dedup(dict(zip(ids, texts)), window)
    assert {
        doc_id: split_words(row["kept_text"]) for doc_id, row in actual.items()
    } == expected
    for doc_id, row in actual.items():
        assert (
            row["n_words"]
            == len(split_words(row["text"]))
            == len(expected[doc_id]) + row["n_removed"]
        )
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["removed_spans"]
        )


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 22_000, 1, 4).select(
        F.xxhash64(F.col("id") % 20_000).alias("key")
    )
    counts = Counter(keys_df.toArrow()["key"].to_pylist())
    candidate_keys = set(
        CountMinSketch(keys_df, "key", 22_000)
        .at_least(keys_df, 2)
        .toArrow()["key"]
        .to_pylist()
    )
    assert {key for key, count in counts.items() if count > 1} <= candidate_keys
    assert 2_000 <= len(candidate_keys) < 2_100


def test_repeated_passages_query_matches_sql(spark, data_dir):
    assert_same_rows(
        repeated_passages(spark, data_dir), run_sql(REPEATED_PASSAGES, data_dir)
    )

"""Tests for similarity digests, using a reference implementation of feature selection and texts with known overlap."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, make_documents, random_words
from txnscore.llm import fingerprints
from txnscore.llm.arrays import hash_slices
from txnscore.llm.fingerprints import (
    NEIGHBOURHOOD,
    WINDOW,
    add_fingerprints,
    add_similarity,
    compare_texts,
)
from txnscore.session import create_local_table


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random_words(random.Random(seed), n_words))


def reference_features(data: bytes) -> list[bytes]:
    def score_rarity(window: bytes) -> int:
        entropy = sum(
            round(-n / WINDOW * math.log2(n / WINDOW) * 1024)
            for n in Counter(window).values()
        )
        distance = abs(entropy - int(fingerprints.TYPICAL_ENTROPY * 1024))
        return 0 if entropy < fingerprints.MIN_ENTROPY * 1024 else 1 + distance

    windows = [data[start : start + WINDOW] for start in range(len(data) - WINDOW + 1)]
    rarities = [score_rarity(window) for window in windows]
    votes = Counter(
        max(
            range(max(start, 0), min(start + NEIGHBOURHOOD, len(windows))),
            key=rarities.__getitem__,
        )
        for start in range(1 - NEIGHBOURHOOD, len(windows))
    )
    return list(
        dict.fromkeys(
            windows[index]
            for index in sorted(votes)
            if votes[index] >= fingerprints.MIN_VOTES
        )
    )


def test_features_match_reference_regardless_of_batch_position():
    texts = [
        text.encode()
        for text in (
            random_text(0, 300),
            "=" * 500,
            "ab" * 16,
            random_text(1, 20_000),
            random_text(0, 300) * 3,
        )
    ]
    text_indices, hashes = fingerprints._extract_features(texts)
    for index, text in enumerate(texts):
        buffer = np.frombuffer(b"".join(reference_features(text)), np.uint8)
        starts = np.arange(0, len(buffer), WINDOW)
        assert (
            hashes[text_indices == index].tolist()
            == hash_slices(buffer, starts, np.full(len(starts), WINDOW)).tolist()
        )


@pytest.mark.parametrize("n_words", [400, 20_000])
def test_similarity_approximates_overlap_fraction(spark, n_words):
    text = random_text(2, n_words)
    other = random_text(3, n_words)
    offsets = [len(text) * quarters // 4 for quarters in range(4)]
    rows = [
        (quarters, text, text[:offset] + other[offset:])
        for quarters, offset in enumerate(offsets)
    ] + [(4, text, text)]
    compared_df = compare_texts(
        create_local_table(spark, rows, "doc_id int, text string, draft string"),
        {"draft": "draft"},
    )
    results = collect_by_id(
        add_similarity(compared_df, "draft_fingerprint", "fingerprint")
    )
    assert [results[doc_id]["near_draft"] for doc_id in range(5)] == pytest.approx(
        [0, 0.25, 0.5, 0.75, 1], abs=0.12
    )
    assert results[0]["near_draft"] < 0.01 and results[4]["near_draft"] == 1
    assert all(row["likeness"] == row["near_draft"] for row in results.values())


def test_equal_texts_have_equal_fingerprints_and_null_is_treated_as_empty(spark):
    texts = [None, "", "a", "b", random_text(4, 50)]
    results = collect_by_id(
        add_fingerprints(make_documents(spark, texts + texts[::-1]))
    )
    digests = [results[doc_id]["fingerprint"] for doc_id in range(10)]
    assert (
        digests == digests[::-1] and digests[:2] == ["", ""] and len(set(digests)) == 4
    )
    pairs = [(0, None, ""), (1, None, digests[2]), (2, digests[2], digests[3])]
    results = collect_by_id(
        add_similarity(
            create_local_table(spark, pairs, "doc_id int, a string, b string"), "a", "b"
        )
    )
    assert [results[doc_id]["likeness"] for doc_id in range(3)] == [1, 0, 0]

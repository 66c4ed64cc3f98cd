"""Tests for the Jaccard join, its prefix tree and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import make_documents, apply_random_edits, random_words
from tests.support import assert_same_rows, read_sample_rows
from txnscore.llm.components import connected_components
from txnscore.llm.jaccard_join import group_near_duplicates, similar_pairs
from txnscore.llm.prefix_tree import PrefixTree
from txnscore.llm.queries import near_duplicate_groups
from txnscore.session import create_local_table


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        b" ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def reference_pairs(
    sets: dict[int, frozenset], threshold_percent: int = 75
) -> list[tuple]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    pairs = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return [pair for pair in pairs if 100 * pair[2] >= threshold_percent * pair[3]]


def reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_groups(texts: dict[int, str | None]) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    return [
        (doc_id, len(sets[doc_id]), min_id)
        for doc_id, min_id in reference_components(sets, reference_pairs(sets)).items()
    ]


@pytest.fixture(scope="module")
def families() -> dict[int, str | None]:
    """Texts by id: edge cases, pairs at and just below the threshold, an edit chain, and many variants of a template."""
    rng = random.Random(4)
    texts = [
        None,
        "",
        " ",
        "one two",
        "ONE\ttwo",
        "two one",
        "É a",
        "é a",
        "a b c d e",
        "la " * 9,
        "la " * 90,
    ]
    at_threshold, below_threshold, chain, template = (
        random_words(rng, length) for length in (44, 44, 120, 90)
    )
    word_lists = [
        at_threshold,
        at_threshold[:34],
        below_threshold,
        below_threshold[:33],
    ]
    for _ in range(25):
        word_lists.append(chain := apply_random_edits(rng, chain, 2))
    word_lists += [
        apply_random_edits(rng, template, rng.randint(0, 5)) for _ in range(70)
    ]
    word_lists += [apply_random_edits(rng, words, 1) for words in word_lists[-25:]]
    word_lists += [template + random_words(rng, rng.randint(5, 40)) for _ in range(25)]
    texts += map(" ".join, word_lists)
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_prefix_tree_pairs_match_brute_force(percent):
    rng = random.Random(percent)
    for universe_size in (6, 14, 200):
        sets = [
            frozenset(rng.sample(range(universe_size), rng.randint(1, universe_size)))
            for _ in range(80)
        ]
        tree = PrefixTree(
            [np.array(sorted(items)) for items in sets],
            np.array([len(items) for items in sets]),
        )
        matches = tree.matches(percent, np.arange(len(sets)))
        actual = [
            (a, b, overlap)
            for b, match_ids, overlaps in matches
            for a, overlap in zip(match_ids, overlaps)
        ]
        assert sorted(actual) == [
            pair[:3] for pair in reference_pairs(dict(enumerate(sets)), percent)
        ]


def test_splitting_blocks_preserves_groups(spark, families):
    grouped_df = group_near_duplicates(
        make_documents(spark, [*families.values()], [*families]), piece_shingles=3_000
    )
    assert_same_rows(
        grouped_df.select("doc_id", "n_shingles", "component_id"),
        expected_groups(families),
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, families):
    pairs_df, members_df = similar_pairs(
        make_documents(spark, [*families.values()], [*families]), piece_shingles=6_000
    )
    sets = {
        doc_id: shingle_set
        for doc_id, text in families.items()
        if (shingle_set := shingles(text))
    }
    representatives = {sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True)}
    assert_same_rows(
        pairs_df,
        reference_pairs(
            {doc_id: shingle_set for shingle_set, doc_id in representatives.items()}
        ),
    )
    assert_same_rows(
        members_df,
        [
            (doc_id, representatives[shingle_set])
            for doc_id, shingle_set in sets.items()
        ],
    )


def test_groups_match_brute_force_with_shared_boilerplate(spark):
    rng = random.Random(5)
    boilerplate = random_words(rng, 30)
    texts = [
        " ".join(boilerplate + random_words(rng, rng.randint(0, 12)))
        for _ in range(1_200)
    ]
    grouped_df = group_near_duplicates(
        make_documents(spark, texts), piece_shingles=60_000
    )
    assert_same_rows(
        grouped_df.select("doc_id", "n_shingles", "component_id"),
        expected_groups(dict(enumerate(texts))),
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_local_table(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(
        components_df,
        [(node, min_id) for node, min_id in expected.items() if node != min_id],
    )


def test_query_matches_brute_force(spark, regular_data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(regular_data_dir, "documents")
    }
    assert_same_rows(
        near_duplicate_groups(spark, regular_data_dir), expected_groups(texts)
    )

"""Tests for apportionment and source mixing against reference implementations."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, make_documents, random_words, split_words
from tests.support import assert_same_rows, physical_plan, read_sample_rows
from txnscore.llm.apportionment import sainte_lague
from txnscore.llm.mixing import mix_sources, plan_mix
from txnscore.llm.queries import source_mix
from txnscore.session import create_local_table


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plans: dict, rows: list[dict]) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
        sampled_sizes[row["source"]] += plans[row["doc_id"]]["taken"]
    targets = reference_targets(sizes)
    assert len(plans) == len(rows) and sampled_sizes == pytest.approx(targets, abs=32)
    for row in rows:
        plan, source = plans[row["doc_id"]], row["source"]
        assert (plan["size"], plan["source_size"]) == (
            len(split_words(row["text"])),
            sizes[source],
        )
        assert (
            plan["target"] == pytest.approx(targets[source])
            and 0 <= plan["taken"] <= 3 * plan["size"]
        )


def planned_passages(plan: dict) -> list[str]:
    """Return the full text, the slice starting at ``first_word``, and the remainder that wraps around to the start."""
    words = split_words(plan["text"])
    end = plan["first_word"] + plan["taken"] % plan["size"]
    return [
        plan["text"],
        "\n".join(words[plan["first_word"] : end]),
        "\n".join(words[: max(0, end - len(words))]),
    ]


@pytest.fixture(scope="module")
def lopsided(spark):
    """Skewed corpus in which one source has most rows, some are too small for their weight, and one has no words."""
    rng = random.Random(5)
    sources = (
        ["hot"] * 900 + ["Tiny"] * 2 + ["small"] * 25 + ["émigré"] * 200 + [None] * 60
    )
    texts = ["\n".join(random_words(rng, rng.randint(0, 60))) for _ in sources]
    return make_documents(
        spark, [*texts, None, " "], sources=[*sources, "mute", "mute"]
    )


def test_sainte_lague_allocates_seats_by_highest_quotient(spark):
    rng, rows, expected = random.Random(3), [], []
    for election in range(60):
        votes = [
            rng.choice([0, 1, 3, 3, 15, 70, 5_000]) for _ in range(rng.randint(1, 12))
        ]
        total_seats, seats = rng.choice([0, 1, 5, 40, 300]), [0] * len(votes)
        for _ in range(total_seats if any(votes) else 0):
            seats[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                )
            ] += 1
        rows += [
            (party, n_votes, total_seats, election)
            for party, n_votes in enumerate(votes)
        ]
        expected += [
            (party, n_votes, total_seats, election, seats[party])
            for party, n_votes in enumerate(votes)
        ]
    parties_df = create_local_table(
        spark, rows, "party int, votes bigint, house bigint, election int"
    )
    assert_same_rows(
        sainte_lague(parties_df, *map(F.col, parties_df.columns)), expected
    )


def test_plan_meets_capped_targets_and_is_deterministic_per_seed(lopsided):
    plan_df = plan_mix(lopsided, (5, 2, 1))
    plans = collect_by_id(plan_df)
    assert_meets_targets(plans, list(plans.values()))
    assert plans[900]["taken"] > 2 * plans[900]["size"]
    assert collect_by_id(plan_mix(lopsided.repartition(7), (5, 2, 1))) == plans
    assert collect_by_id(plan_mix(lopsided, (5, 2, 1), seed=1)) != plans
    assert "Python" not in physical_plan(plan_df)


def test_mix_output_matches_plan(lopsided):
    weights = {"hot": 1, "small": 1, None: 1, "absent": 9}
    plans = collect_by_id(plan_mix(lopsided, weights, share=0.3))
    mixed_df = mix_sources(lopsided, weights, share=0.3)
    assert mixed_df.columns == lopsided.columns
    word_counts = Counter()
    for row in mixed_df.collect():
        assert row.text in planned_passages(plans[row.doc_id]) and row.n_chars == len(
            row.text
        )
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter(
        {doc_id: row["taken"] for doc_id, row in plans.items()}
    )
    assert {plans[doc_id]["source"] for doc_id in word_counts} == {"hot", "small", None}
    assert word_counts.total() == pytest.approx(
        0.3 * sum(row["size"] for row in plans.values()), abs=64
    )


@pytest.mark.parametrize(
    ("n_docs", "n_copies", "share"),
    [(4, 1, 0.55), (4, 1, 1.55), (1, 1, 0.05), (1, 1, 0.95), (1, 2, 0.95)],
)
def test_mix_contains_exact_words_of_selected_blocks(spark, n_docs, n_copies, share):
    texts = [
        " \n".join(f"d{doc_id}w{index}" for index in range(640 // n_docs))
        for doc_id in range(n_docs)
    ]
    docs = make_documents(spark, texts * n_copies, ids=[*range(n_docs)] * n_copies)
    hashed_docs = docs.select(
        F.xxhash64(F.lit(42), "doc_id", "text"),
        F.xxhash64(F.lit(42), "source", F.expr("0L")),
        "text",
    )
    hashed_docs = sorted(set(hashed_docs.collect()))
    ordered_words = [
        word
        for *_, text in hashed_docs
        for word in split_words(text)
        for _ in range(n_copies)
    ]
    start = hashed_docs[0][1] % (len(ordered_words) // 32) * 32
    selected = [
        ordered_words[(start + offset) % len(ordered_words)]
        for offset in range(round(share * len(ordered_words)))
    ]
    assert not selected[0].endswith("w0")

    mixed_rows = mix_sources(docs, [1], share=share).collect()
    assert Counter(
        word for row in mixed_rows for word in split_words(row.text)
    ) == Counter(selected)
    assert all(
        row.text in texts[row.doc_id] and row.n_chars == len(row.text.strip())
        for row in mixed_rows
    )


def test_query_meets_source_targets(spark, data_dir):
    assert_meets_targets(
        collect_by_id(source_mix(spark, data_dir)),
        read_sample_rows(data_dir, "documents"),
    )

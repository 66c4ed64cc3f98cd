"""Tests for token encoding, decoding and counting, using the tokenizers library as the reference."""

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from tests.llm.corpus import collect_by_id, make_documents
from tests.support import assert_same_rows, physical_plan, read_sample_rows
from txnscore.llm import bpe, queries, token_counts
from txnscore.llm.hash_table import ABSENT, HashTable
from txnscore.llm.merge_tree import BpeMerger
from txnscore.llm.token_counts import count_tokens
from txnscore.session import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "It's 12345 O'CLOCK, isn't it?!  We'll  see.\r\n\r\n",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|≯",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ é ́ Å 한국어 日本語　の 👩‍👩‍👧 ½² ٣٤",
    "a  b \nc\u0085 d\x1c e\x00f\x0bg​ h",
    "a" * 5_000,
    "Donaudampfschifffahrtsgesellschaft" * 40,
    "-" * 63 + " " + "-" * 64 + " " + "-" * 65,
]


def library(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def load_tokenizer_config(name: str) -> dict:
    return json.loads(
        Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    return bpe.Tokenizer(load_tokenizer_config(request.param)), library(request.param)


def test_encoding_and_decoding_match_reference(spark, both):
    tokenizer, reference = both
    actual = collect_by_id(
        bpe.decode(
            bpe.encode(make_documents(spark, EDGE_CASE_TEXTS), tokenizer), tokenizer
        )
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id]["token_ids"] == ids
        assert actual[doc_id]["decoded"] == reference.decode(
            ids, skip_special_tokens=False
        )
        assert not tokenizer.restores_bytes or actual[doc_id]["decoded"] == (text or "")


def test_encoding_random_unicode_matches_reference(both):
    tokenizer, reference = both
    rng = random.Random(7)
    fragments = [*"   \n\t'sStdl1.", "'re", "<|endoftext|>", *"  　 ́Σİ"]

    def random_fragment() -> str:
        code_point = rng.randrange(rng.choice([0x80, 0x250, 0x3100, 0x20000]))
        return (
            rng.choice(fragments)
            if rng.random() < 0.5 or 0xD800 <= code_point < 0xE000
            else chr(code_point)
        )

    texts = [
        "".join(random_fragment() for _ in range(rng.randint(0, 30)))
        for _ in range(5_000)
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected
    assert tokenizer.encode(pa.array([None, ""], pa.string())).to_pylist() == [[], []]


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, both):
    tokenizer, reference = both
    rows = [(0, None), (1, []), (2, [None, 70, -5, 10**6, 71]), (3, [127, 70, 160])]
    actual = collect_by_id(
        bpe.decode(
            create_local_table(spark, rows, "doc_id int, token_ids array<int>"),
            tokenizer,
        )
    )
    expected = ["", "", reference.decode([70, 71]), reference.decode([127, 70, 160])]
    assert [actual[doc_id]["decoded"] for doc_id in range(4)] == expected


@pytest.mark.parametrize("length", [3, 101])
def test_leftmost_lowest_rank_merge_is_applied_first(length):
    merger = BpeMerger([(1, 2, 3), (1, 1, 4)])
    merged = merger.merge(
        np.array([1] * length + [1, 1, 2]), np.array([0, length, length + 3])
    ).to_pylist()
    assert merged == [[4] * (length // 2) + [1], [1, 3]]


def test_rejects_unsupported_tokenizer_configs():
    base_config = load_tokenizer_config("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="dropout"):
        bpe.Tokenizer(base_config | {"model": base_config["model"] | {"dropout": 0.1}})
    with pytest.raises(ValueError, match="Latin"):
        bpe.Tokenizer(base_config | {"normalizer": {"type": "NFKD"}})


@pytest.mark.parametrize(
    "tiers", [{}, {"table_size": 3, "cache_size": 2, "sample_documents": 8}]
)
def test_token_counts_match_reference_regardless_of_cache_tier_sizes(
    spark, both, tiers
):
    tokenizer, reference = both
    counts_df = count_tokens(
        make_documents(spark, EDGE_CASE_TEXTS * 2), tokenizer, **tiers
    ).select("doc_id", "n_bytes", "n_tokens")
    texts = [text or "" for text in EDGE_CASE_TEXTS * 2]
    expected = [
        (doc_id, len(text.encode()), len(reference.encode(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(counts_df, expected)
    assert "Exchange" not in physical_plan(counts_df)


def test_lookup_table_contains_most_frequent_pre_tokens_across_documents(
    spark, both, monkeypatch
):
    shared_values = []
    original_share = token_counts.share
    monkeypatch.setattr(
        token_counts,
        "share",
        lambda session, value: shared_values.append(value)
        or original_share(session, value),
    )
    texts = [" usual"] * 9_000 + [
        " zebra" * 10_000,
        " quagga" * 5_000,
        " okapi" * 8_000,
    ]
    count_tokens(
        make_documents(spark, [" quagga" * 5_000, *texts]), both[0], table_size=2
    )
    (lookup_table,) = [value for value in shared_values if isinstance(value, HashTable)]
    pre_tokens = (
        both[0].pre_tokenizer.split(pa.array([" zebra quagga usual okapi"])).distinct
    )
    assert (
        lookup_table.get(token_counts._hash_pre_tokens(pre_tokens)) != ABSENT
    ).tolist() == [True, True, False, False]


def test_hash_table_finds_only_inserted_keys():
    keys = np.random.default_rng(0).permutation(20_000).astype(np.int64) << 20
    actual = HashTable(keys[:10_000], np.arange(10_000)).get(keys)
    assert actual.tolist() == [*range(10_000), *[ABSENT] * 10_000]


def test_token_queries_match_reference(spark, regular_data_dir):
    reference = library(queries.TOKENIZER_FILE)
    rows = read_sample_rows(regular_data_dir, "documents")
    encoded = [
        (row, reference.encode(row["text"], add_special_tokens=False).ids)
        for row in rows
    ]
    assert_same_rows(
        queries.token_counts(spark, regular_data_dir),
        [
            (row["doc_id"], len(row["text"].encode()), len(ids), len(ids) > 2048)
            for row, ids in encoded
        ],
    )
    assert_same_rows(
        queries.encoded_documents(spark, regular_data_dir),
        [
            (
                row["doc_id"],
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(reference.decode(ids, False)),
            )
            for row, ids in encoded
        ],
    )

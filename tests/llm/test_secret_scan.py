"""Tests for secret scanning against a reference implementation. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from tests.llm.corpus import collect_by_id, make_documents
from tests.support import assert_same_rows, physical_plan, read_sample_rows
from txnscore.llm.queries import document_secrets
from txnscore.llm.secret_scan import ALLOW_LIST, CHARACTER_CLASSES, scan_secrets

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "q7ZxK2mW9pLr4TvB8nYc3HdF"
UUID = "3f9a1c7e-52b8-4d06-a9e4-71c0b5d28f36"


def entropy(window: str) -> float:
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def reference_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *match.span(), None)
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span(), None)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span(), None)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    for kind, alphabet, window, min_bits in CHARACTER_CLASSES:
        for run in re.finditer(f"[{re.escape(alphabet)}]{{{window},}}", text):
            max_entropy = max(
                entropy(run[0][start : start + window])
                for start in range(len(run[0]) - window + 1)
            )
            if max_entropy >= min_bits and not any(
                re.fullmatch(pattern, run[0]) for pattern in ALLOW_LIST
            ):
                spans.append((kind, *run.span(), pytest.approx(max_entropy, abs=1e-5)))
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference(spark):
    rng = random.Random(10)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀é",
        "AKIA",
        UUID,
        "a" * 31,
        "x" * 7,
    ]
    alphabets = [
        "0123456789abcdef",
        string.ascii_uppercase + string.digits,
        CHARACTER_CLASSES[1].alphabet,
    ]

    def random_fragment() -> str:
        noise = "".join(
            rng.choices(rng.choice(alphabets), k=rng.choice([3, 8, 11, 12, 20, 32]))
        )
        return noise if rng.random() < 0.25 else rng.choice(fragments)

    texts = [
        None,
        "",
        "token=secret :12345678",
        "AKIA" + "Z" * 11,
        "password=hunter2hunter2 " * 3_000,
    ]
    texts += ["".join(random_fragment() for _ in range(25)) for _ in range(300)]
    scanned_df = scan_secrets(make_documents(spark, texts))
    actual = {
        doc_id: [tuple(span.values()) for span in row["secrets"]]
        for doc_id, row in collect_by_id(scanned_df).items()
    }
    assert actual == {
        doc_id: reference_spans(text or "") for doc_id, text in enumerate(texts)
    }
    assert len({span[0] for spans in actual.values() for span in spans}) == 5
    assert not re.search("Python|Exchange", physical_plan(scanned_df))


def test_sliding_window_detects_padded_key_and_allow_list_only_suppresses_entropy_matches(
    spark,
):
    texts = [
        RANDOM_KEY.center(424, "A"),
        UUID,
        "ThisIsJustAnotherLongFunctionName",
        "token=EXAMPLE" + RANDOM_KEY,
    ]
    docs_df = make_documents(spark, texts)

    def detect_kinds(**options) -> list[list[str]]:
        rows_by_id = collect_by_id(scan_secrets(docs_df, **options))
        return [
            [span["kind"] for span in rows_by_id[doc_id]["secrets"]]
            for doc_id in range(4)
        ]

    assert detect_kinds() == [["entropy_base64"], [], [], ["assign"]]
    assert detect_kinds(allow_list=[])[3] == ["assign", "entropy_base64"]
    assert detect_kinds(allow_list=[".*"]) == [[], [], [], ["assign"]]


def test_document_secrets_query_matches_reference(spark, data_dir):
    def build_expected_row(row: dict) -> tuple:
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end, _ in reference_spans(row["text"] or "")
        ]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        pattern_spans = ",".join(
            span for span in spans if not span.startswith("entropy")
        )
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            ",".join(spans),
        )

    assert_same_rows(
        document_secrets(spark, data_dir),
        [build_expected_row(row) for row in read_sample_rows(data_dir, "documents")],
    )

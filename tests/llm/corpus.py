"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame

from txnscore.session import create_local_table

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def make_documents(
    spark, texts, ids=None, langs=None, sources=None, n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``texts``, defaulting to sequential ids from 0, English and a single source."""
    columns = (
        ids or range(len(texts)),
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
    )
    rows = [(*row, len(row[1] or "")) for row in zip(*columns, strict=True)]
    return create_local_table(spark, rows, DOCUMENTS).coalesce(n_partitions)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` edits, each replacing one word with zero to two random words."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = random_words(rng, rng.randint(0, 2))
    return words


def collect_by_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}

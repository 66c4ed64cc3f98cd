"""Tests for language identification on held-out documents and synthetic languages."""

import random
import zlib

import pytest

from tests.llm.corpus import collect_by_id, make_documents, random_words
from tests.support import read_sample_rows
from txnscore.llm.language_id import (
    drop_unidentified,
    fit_dictionaries,
    identify_languages,
)
from txnscore.llm.queries import document_languages

LEXICONS = {
    name: random_words(random.Random(0), 300, alphabet)
    for name, alphabet in [("aa", "aeknt"), ("bb", "oumsr")]
}


def random_text(language: str, seed: int, n_words: int = 80) -> str:
    return " ".join(random.Random(seed).choices(LEXICONS[language], k=n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    langs = ["aa", "bb"] * 20
    return make_documents(
        spark, [random_text(lang, seed) for seed, lang in enumerate(langs)], langs=langs
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return fit_dictionaries(labelled)


def test_predicts_language_of_held_out_documents(spark, data_dir):
    results = collect_by_id(document_languages(spark, data_dir))
    rows = read_sample_rows(data_dir, "documents")
    assert len(results) == len(rows)
    assert all(
        result["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, result in results.items()
    )
    assert all(0 <= result["score"] <= 1 for result in results.values())
    holdout_rows = [
        row
        for row in rows
        if results[row["doc_id"]]["held_out"] and row["lang"] and row["text"]
    ]
    assert sum(
        results[row["doc_id"]]["lang_pred"] == row["lang"] for row in holdout_rows
    ) > 0.97 * len(holdout_rows)
    assert sum(results[row["doc_id"]]["rejected"] for row in holdout_rows) < 0.02 * len(
        holdout_rows
    )


def test_rejects_texts_without_known_language(spark, dictionaries):
    cyrillic_text = " ".join(random_words(random.Random(1), 200, "абвгдежз"))
    docs = make_documents(
        spark,
        [
            random_text("aa", 90),
            random_text("bb", 91).upper(),
            cyrillic_text,
            None,
            "",
            "12 + 3 = 15",
        ],
    )
    results = collect_by_id(identify_languages(docs, dictionaries))
    assert [results[doc_id]["lang_pred"] for doc_id in (0, 1, 3, 4, 5)] == [
        "aa",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert results[2]["lang_pred"] in LEXICONS
    assert [results[doc_id]["rejected"] for doc_id in range(6)] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert collect_by_id(drop_unidentified(docs, dictionaries)) == {
        doc_id: collect_by_id(docs)[doc_id] for doc_id in (0, 1)
    }


def test_prediction_uses_full_text_and_ignores_label(spark, dictionaries):
    docs = make_documents(
        spark,
        [random_text("aa", 1, 40) + " " + random_text("bb", 2, 50_000)],
        langs=["aa"],
    )
    assert identify_languages(docs, dictionaries).first().lang_pred == "bb"


def test_short_foreign_passage_does_not_change_prediction_for_long_text(
    spark, dictionaries
):
    long_text = random_text("bb", 4, 50_000)
    passage = random_text("aa", 5, 1_000)
    repetitive_text = " ".join(random.Random(6).choices(LEXICONS["bb"][:100], k=50_000))
    docs = make_documents(
        spark, [long_text, f"{long_text} {passage}", f"{passage} {repetitive_text}"]
    )
    results = collect_by_id(identify_languages(docs, dictionaries))
    assert [
        (result["lang_pred"], result["rejected"]) for result in results.values()
    ] == [("bb", False)] * 3
    assert results[1]["score"] == pytest.approx(results[0]["score"], rel=0.1)


def test_identifies_language_from_one_or_two_words(spark, dictionaries):
    langs = ["aa", "bb"] * 10
    long_words = {
        lang: [word for word in dictionaries[lang].decode().split() if len(word) > 5]
        for lang in LEXICONS
    }
    texts = [
        " ".join(long_words[lang][index : index + 1 + index // 10])
        for index, lang in enumerate(langs)
    ]
    results = collect_by_id(
        identify_languages(make_documents(spark, texts), dictionaries)
    )
    assert [results[doc_id]["lang_pred"] for doc_id in range(20)] == langs
    assert not any(result["rejected"] for result in results.values())


def test_tie_is_broken_alphabetically_and_rejected(spark, dictionaries):
    identical_dictionaries = dict.fromkeys(["zz", "yy"], dictionaries["aa"])
    result = identify_languages(
        make_documents(spark, [random_text("aa", 3)]), identical_dictionaries
    ).first()
    assert (result.lang_pred, result.score, result.rejected) == ("yy", 0.0, True)


def test_accepts_with_one_dictionary_and_rejects_with_none(spark, dictionaries):
    docs = make_documents(spark, [random_text("aa", 0)])
    assert not identify_languages(docs, {"aa": dictionaries["aa"]}).first().rejected
    assert identify_languages(docs, {}).first()[-3:] == ("und", 0.0, True)


def test_dictionaries_are_bounded_and_ignore_duplicates_and_partitioning(
    labelled, dictionaries
):
    assert fit_dictionaries(labelled.union(labelled).repartition(5)) == dictionaries
    assert all(
        len(dictionary) <= 4 * 52
        for dictionary in fit_dictionaries(labelled, 4, 50).values()
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_dictionaries(labelled, max_languages=1)

"""Tests for exact deduplication, using texts that diverge at each refinement level and a SQL reference."""

import pytest

from tests.llm.corpus import make_documents
from tests.support import assert_same_rows, physical_plan, run_sql
from txnscore.llm.documents import settle
from txnscore.llm.exact_dedup import drop_exact_duplicates, mark_copies
from txnscore.llm.queries import exact_copies
from txnscore.llm.queries_sql import EXACT_COPIES


@pytest.mark.parametrize("options", [{}, {"prefix_chars": 2, "bitmap_words": 1}])
def test_marks_only_identical_texts_as_duplicates(spark, options):
    prefix = "same beginning " * 30
    texts = [
        None,
        "",
        " ",
        "ab",
        "Ab",
        "ab",
        "ab ",
        "é",
        "é",
        prefix + "x",
        prefix + "y",
        prefix + "x",
        "alone",
    ]
    marked_df = mark_copies(make_documents(spark, texts), **options)
    groups = [
        [
            other_id
            for other_id, other in enumerate(texts)
            if (other or "") == (text or "")
        ]
        for text in texts
    ]
    expected = [
        (doc_id, max(group), len(group), doc_id == max(group))
        for doc_id, group in enumerate(groups)
    ]
    assert_same_rows(
        marked_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )
    assert "Python" not in physical_plan(marked_df)


def test_keeps_one_row_per_text_with_null_or_duplicate_ids(spark):
    docs = make_documents(
        spark, ["a", "a", "a", "b", "b", "c", "d"], [7, 7, None, None, None, 7, None]
    )
    assert_same_rows(
        drop_exact_duplicates(docs).select("doc_id", "text"),
        [(7, "a"), (None, "b"), (7, "c"), (None, "d")],
    )


def test_fully_hashes_only_duplicate_candidates_and_shuffles_them_once(
    spark, as_if_large
):
    deduped_df = drop_exact_duplicates(
        settle(make_documents(spark, ["a", "a", "b", "alone"]))
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange hashpartitioning(key") == 2
    ), "one for the rows and one for their verdicts"
    assert plan.count("sha2(") == 1
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(1, "a"), (2, "b"), (3, "alone")]
    )


def test_query_matches_sql(spark, data_dir):
    assert_same_rows(exact_copies(spark, data_dir), run_sql(EXACT_COPIES, data_dir))

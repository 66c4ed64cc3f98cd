"""Tests for cleaning, RFM, customer features and labels, using small handwritten datasets."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_transactions,
    physical_plan,
    shuffle_schemas,
    to_tuples,
)
from txnscore.operators import cleaning, customers, labels, rfm
from txnscore.schema import (
    AGGREGATE_COLUMNS,
    CALENDAR_FEATURES,
    CUSTOMER_COL,
    LABEL_COL,
    RFM_COLUMNS,
    TIME_COL,
    TRANSACTION_COLUMNS,
)
from txnscore.scratch import materialize
from txnscore.session import create_local_table
from txnscore.sources.tables import read_table


def make_labels_df(spark, *rows):
    return create_local_table(spark, rows, "customer_id string, is_high_risk int")


def test_cleaning_keeps_duplicates_and_fills_only_three_categorical_columns(spark):
    null_fields = dict.fromkeys(["provider_id", "pricing_strategy", CUSTOMER_COL])
    df = make_transactions(
        spark,
        null_fields,
        null_fields,
        {"amount": math.nan},
        {"transaction_value": -math.inf},
        {"amount": None},
    )
    assert (
        to_tuples(cleaning.clean(df).select(*null_fields))
        == [("Unknown", None, None)] * 2
    )


@pytest.mark.parametrize("kind", ["string", "timestamp_ntz"])
def test_calendar_features_accept_string_or_timestamp_column(spark, kind):
    df = make_transactions(
        spark,
        {TIME_COL: "2025-03-09 02:30:59"},
        {TIME_COL: "2025-03-10"},
        {TIME_COL: None},
    )
    features_df = cleaning.with_calendar_features(
        df.withColumn(TIME_COL, F.col(TIME_COL).cast(kind))
    )
    assert to_tuples(features_df.select(*CALENDAR_FEATURES)) == [
        (2, 9, 3, 2025, 150, 1),
        (0, 10, 3, 2025, 0, 0),
    ]


def test_rfm_counts_only_eligible_rows(spark):
    df = make_transactions(
        spark,
        {TIME_COL: "2025-01-01 18:00:00"},
        {TIME_COL: "2025-01-01 18:00:00"},
        {TIME_COL: "2025-06-01", "transaction_value": math.nan},
        {TIME_COL: "junk"},
        {CUSTOMER_COL: "A ", TIME_COL: "2025-01-10 12:00:00", "transaction_id": None},
        {CUSTOMER_COL: None, TIME_COL: "2025-07-01"},
    )
    snapshot_time = datetime(2025, 1, 11, 12)
    assert_same_rows(
        rfm.customer_rfm(df),
        [("a", 9, 2, 20.0, snapshot_time), ("A ", 1, 0, 10.0, snapshot_time)],
    )
    assert_same_rows(
        rfm.customer_rfm(df, datetime(2025, 1, 10, 6)).select("recency"), [(8,), (-1,)]
    )


def test_snapshot_cutoff_is_exclusive(spark):
    df = make_transactions(spark, {TIME_COL: "2024-11-30"}, {TIME_COL: "2025-02-01"})
    assert_same_rows(
        rfm.compute_monthly_rfm(df).select("snapshot_time", "recency", "frequency"),
        [
            (datetime(2024, 12, 1), 1, 1),
            (datetime(2025, 1, 1), 32, 1),
            (datetime(2025, 2, 1), 63, 1),
            (datetime(2025, 3, 1), 28, 2),
        ],
    )
    assert to_tuples(
        rfm.compute_rfm_as_of(df, ["2025-02-01"]).select(*RFM_COLUMNS)
    ) == [(63, 1, 10.0)]


def test_enrichment_keeps_rows_with_invalid_values_or_null_customer_id(spark):
    invalid_values = {
        CUSTOMER_COL: "b",
        "amount": math.inf,
        "transaction_value": None,
        "product_category": None,
    }
    df = make_transactions(
        spark,
        {"amount": 4.0},
        {"amount": 8.0, "product_category": ""},
        invalid_values,
        {CUSTOMER_COL: None},
    )
    customer_a_row = ("a", 2, 6.0, math.sqrt(8), 20.0, 2, 1, 2, 20.0)
    expected = [
        customer_a_row,
        customer_a_row,
        ("b", 1, None, 0.0, 0.0, 0, None, None, None),
        (None,) * 9,
    ]
    assert_same_rows(
        customers.enrich_with_features(df).select(
            CUSTOMER_COL, *AGGREGATE_COLUMNS, *RFM_COLUMNS
        ),
        expected,
    )


def test_enrichment_keeps_existing_rfm_column_and_suffixes_new_column(spark):
    df = make_transactions(spark, {}).withColumns(
        {"recency": F.lit(99), "total_transactions": F.lit(99), CUSTOMER_COL: F.lit(7)}
    )
    enriched_df = customers.enrich_with_features(df).select(
        CUSTOMER_COL, "recency", "recency_rfm", "frequency", "total_transactions"
    )
    assert to_tuples(enriched_df) == [("7", 99, 1, 1, 1)]


def test_distinct_category_count_is_zero_when_column_is_missing(spark, caplog):
    aggregated_df = customers.customer_aggregates(
        make_transactions(spark, {}).drop("product_category")
    )
    assert aggregated_df.first().unique_product_categories == 0
    assert "product_category" in caplog.text


def test_signed_amounts_offset_each_other(spark):
    later_null_customer = {CUSTOMER_COL: None, TIME_COL: "2025-01-05"}
    df = make_transactions(
        spark,
        {"amount": -30.0},
        {"amount": None, "transaction_id": None},
        later_null_customer,
    )
    assert to_tuples(customers.compute_signed_amount_features(df)) == [
        ("a", 1, -30.0, None, -30.0, 1, 4, 1, -30.0)
    ]


def test_latest_transaction_takes_all_fields_from_same_row(spark):
    latest_time = {TIME_COL: "2025-01-01 13:00:00"}
    df = make_transactions(
        spark,
        {"transaction_id": 0},
        latest_time | {"transaction_id": 1, "loaded_at": datetime(2025, 3, 1)},
        latest_time | {"transaction_id": None},
        latest_time | {"transaction_id": 5, "amount": math.nan},
        latest_time | {"transaction_id": 5, "amount": 99.0, "channel_id": None},
    )
    latest_df = customers.get_latest_transactions(df)
    assert to_tuples(latest_df.select("transaction_id", "amount", "channel_id")) == [
        (5, 99.0, None)
    ]


def test_latest_transaction_preserves_exact_timestamp_and_nulls(spark):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2025, 3, 9, 2, 30),
        datetime.max,
    ]
    expected = [
        dict.fromkeys(TRANSACTION_COLUMNS) | {CUSTOMER_COL: str(ts.year), TIME_COL: ts}
        for ts in timestamps
    ]
    input_rows = [row | {TIME_COL: row[TIME_COL].isoformat()} for row in expected]
    df = make_transactions(
        spark, *input_rows, *input_rows, {CUSTOMER_COL: None}, {TIME_COL: None}
    )
    assert_same_rows(customers.get_latest_transactions(df), expected)
    assert_same_rows(customers.get_latest_transactions(df.drop("loaded_at")), expected)


def test_latest_transaction_shuffle_does_not_duplicate_columns(spark):
    schemas = shuffle_schemas(
        customers.get_latest_transactions(make_transactions(spark, {}, {}))
    )
    assert [schema.count("provider_id") for schema in schemas] == [1]


def test_scoring_features_count_duplicates_and_keep_customers_without_categories(spark):
    df = make_transactions(
        spark,
        {"amount": 4.0},
        {"amount": 4.0},
        {"amount": 7.0, "product_category": "", TIME_COL: "2025-01-03 08:00:00"},
        {"product_category": "toys", TIME_COL: "junk"},
        {
            CUSTOMER_COL: "A",
            "amount": math.inf,
            "transaction_value": None,
            "product_category": None,
        },
        {CUSTOMER_COL: "", "transaction_id": None},
        {CUSTOMER_COL: "untimed", TIME_COL: None},
        {CUSTOMER_COL: None, TIME_COL: "2025-07-01"},
    )
    features_df = customers.build_scoring_features(df)
    assert_same_rows(
        features_df.select(
            CUSTOMER_COL,
            *AGGREGATE_COLUMNS,
            *RFM_COLUMNS,
            "amount",
            "product_category",
            "transaction_hour",
        ),
        [
            ("a", 3, 5.0, math.sqrt(3), 30.0, 2, 1, 3, 30.0, 7.0, "", 8),
            ("A", 1, None, 0.0, 0.0, 0, None, None, None, None, None, 12),
            ("", 1, 10.0, 0.0, 10.0, 1, 2, 0, 10.0, 10.0, "fuel", 12),
        ],
    )
    assert to_tuples(customers.build_scoring_features(make_transactions(spark))) == []


def test_scoring_features_shuffle_latest_row_once_without_broadcast(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(customers, "materialize", materialize_spy)
    step_dfs = [
        customers.build_scoring_features(
            make_transactions(spark, {}, {"product_category": "toys"})
        ),
        *materialized_dfs,
    ]
    assert (
        sum(
            "provider_id" in schema
            for step_df in step_dfs
            for schema in shuffle_schemas(step_df)
        )
        == 1
    )
    assert not any("Broadcast" in physical_plan(step_df) for step_df in step_dfs)


def test_unlabelled_transactions_get_default_label_and_are_reported(spark, caplog):
    df = make_transactions(
        spark,
        {},
        {},
        {CUSTOMER_COL: "undecided"},
        {CUSTOMER_COL: "A"},
        {CUSTOMER_COL: None},
    )
    labels_df = make_labels_df(spark, ("a", 1), ("undecided", None), ("gone", 1))
    assert (
        sorted(to_tuples(labels.attach_labels(df, labels_df).select(LABEL_COL)))
        == [(0,)] * 3 + [(1,)] * 2
    )
    assert "3 transaction(s) took the default label" in caplog.text
    assert to_tuples(labels.compute_label_coverage(df, labels_df)) == [
        ("labelled", 2, 1, False),
        ("undecided", 1, 1, True),
        ("no_label", 1, 1, True),
        ("no_customer", 1, 0, True),
        ("unused_label", 0, 1, False),
    ]


def test_select_training_columns_skips_missing_features_but_requires_label(
    spark, caplog
):
    df = make_transactions(spark, {}).select("transaction_id", CUSTOMER_COL, "amount")
    assert labels.select_training_columns(
        df.withColumn(LABEL_COL, F.lit(1))
    ).columns == [*df.columns, LABEL_COL]
    assert "recency" in caplog.text
    with pytest.raises(ValueError, match=LABEL_COL):
        labels.select_training_columns(df)


@pytest.mark.parametrize(
    ("operator", "column"),
    [
        (cleaning.clean, "fraud_result"),
        (cleaning.with_calendar_features, TIME_COL),
        (cleaning.drop_non_finite, "recency"),
        *[(rfm.customer_rfm, name) for name in rfm.RFM_INPUTS],
        *[
            (customers.customer_aggregates, name)
            for name in (CUSTOMER_COL, "amount", "transaction_value")
        ],
        (
            lambda df: labels.attach_labels(df, make_labels_df(df.sparkSession)),
            CUSTOMER_COL,
        ),
        (
            lambda df: labels.attach_labels(make_transactions(df.sparkSession), df),
            CUSTOMER_COL,
        ),
    ],
)
def test_missing_column_error_includes_column_name(spark, operator, column):
    with pytest.raises(ValueError, match=rf"needs the column\(s\) {column}"):
        operator(make_transactions(spark, {}).drop(column))


def test_rfm_prunes_columns_and_parses_timestamps_once(spark, small_data_dir):
    plan = physical_plan(
        rfm.aggregate_customer_activity(
            read_table(spark, small_data_dir, "raw_transactions")
        )
    )
    assert plan.count("regexp_extract") == 1 and plan.count("Exchange") == 1
    assert (
        "PushedFilters: [IsNotNull(" in plan
        and "memo" not in plan
        and "amount" not in plan
    )

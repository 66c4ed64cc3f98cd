"""Tests that stored tables and streams stay correct with late data, duplicates and restarts."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_transactions,
    request_body,
    make_requests,
    to_tuples,
)
from txnscore.models.registry import ModelRegistry
from txnscore.schema import CUSTOMER_COL, FEED_TYPES, REQUEST_TYPES, TIME_COL
from txnscore.sources.tables import read_stream, read_table
from txnscore.streaming import requests, transactions


def append_batch(df, input_dir):
    df.coalesce(1).write.mode("append").parquet(str(input_dir))


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a failure between writing a batch and committing it."""
    last_commit = max(
        (output_dir / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_each_row_is_cleaned_or_quarantined_exactly_once(spark, tmp_path):
    def process_available():
        stream_df = read_stream(spark, tmp_path / "in", FEED_TYPES)
        transactions.start_cleaning(stream_df, tmp_path / "out").awaitTermination()

    append_batch(
        make_transactions(spark, {}, {}, {TIME_COL: "junk", "channel_id": None}),
        tmp_path / "in",
    )
    process_available()
    delete_last_commit(tmp_path / "out")
    append_batch(
        make_transactions(
            spark, {TIME_COL: "2020-01-01", "channel_id": None}, {"amount": None}
        ),
        tmp_path / "in",
    )
    process_available()
    cleaned_df = transactions.read_cleaned(spark, tmp_path / "out").select(
        "channel_id", "transaction_year"
    )
    assert_same_rows(cleaned_df, [("web", 2025), ("web", 2025), ("Unknown", 2020)])
    quarantined_df = transactions.read_quarantined(spark, tmp_path / "out").select(
        TIME_COL, "channel_id", "reason"
    )
    assert_same_rows(
        quarantined_df,
        [("junk", None, "bad_time"), ("2025-01-01T12:00:00Z", "web", "missing_amount")],
    )


def test_rfm_handles_late_data_and_batch_replay(spark, tmp_path):
    def process_available():
        stream_df = read_stream(
            spark, tmp_path / "in", FEED_TYPES, max_bytes_per_batch=1
        )
        transactions.start_rfm(stream_df, tmp_path / "out").awaitTermination()

    append_batch(
        make_transactions(spark, {}, {}, {CUSTOMER_COL: "silent"}), tmp_path / "in"
    )
    process_available()
    delete_last_commit(tmp_path / "out")
    append_batch(make_transactions(spark, {TIME_COL: "2020-01-01"}), tmp_path / "in")
    append_batch(
        make_transactions(
            spark,
            {CUSTOMER_COL: "new", TIME_COL: "2025-01-11 12:00:00"},
            {TIME_COL: "junk"},
        ),
        tmp_path / "in",
    )
    process_available()
    earlier_ts = datetime(2025, 1, 1, 12)
    latest_ts = datetime(2025, 1, 11, 12)
    expected = [
        ("a", earlier_ts, 11, 3, 30.0),
        ("silent", earlier_ts, 11, 1, 10.0),
        ("new", latest_ts, 1, 1, 10.0),
    ]
    assert_same_rows(transactions.read_rfm(spark, tmp_path / "out"), expected)


def test_running_stream_processes_new_files_and_preserves_session_conf(spark, tmp_path):
    append_batch(make_transactions(spark, {}), tmp_path / "in")
    original_conf = spark.conf.getAll
    query = transactions.start_rfm(
        read_stream(spark, tmp_path / "in", FEED_TYPES), tmp_path / "out", "0.1 seconds"
    )
    try:
        query.processAllAvailable()
        append_batch(make_transactions(spark, {}), tmp_path / "in")
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_tuples(
        transactions.read_rfm(spark, tmp_path / "out").select("frequency")
    ) == [(2,)]
    assert "RocksDB" in (tmp_path / "out" / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.getAll == original_conf


def test_requests_are_deduplicated_across_batches_and_restarts(
    spark, small_data_dir, tmp_path
):
    model = ModelRegistry(read_table(spark, small_data_dir, "model_registry")).load(
        "random_forest"
    )
    output_dirs = {
        requests.start_scoring: tmp_path / "scores",
        requests.start_monitoring: tmp_path / "hours",
    }

    def process_available():
        for start_query, output_dir in output_dirs.items():
            start_query(
                read_stream(spark, tmp_path / "in", REQUEST_TYPES), model, output_dir
            ).awaitTermination()

    march_df = make_requests(
        spark, request_body({}), "junk", received_at=datetime(2025, 3, 9, 2, 30)
    )
    june_df = make_requests(spark, None, received_at=datetime(2025, 6, 1), first_id=2)
    append_batch(march_df.union(march_df).union(june_df), tmp_path / "in")
    process_available()
    for output_dir in output_dirs.values():
        delete_last_commit(output_dir)
    late_df = make_requests(
        spark, request_body({}), received_at=datetime(2025, 3, 9, 2), first_id=3
    )
    append_batch(march_df.union(late_df), tmp_path / "in")
    process_available()

    assert_same_rows(
        requests.read_responses(spark, tmp_path / "scores").select("request_id"),
        [("0",), ("3",)],
    )
    published_df = spark.read.parquet(str(tmp_path / "scores" / "table")).filter(
        "risk_probability IS NOT NULL"
    )
    responses_df = requests.read_responses(spark, tmp_path / "scores")
    assert_same_rows(published_df.select(*responses_df.columns), responses_df)
    rejected_df = requests.read_rejects(spark, tmp_path / "scores").drop("received_at")
    assert_same_rows(rejected_df, [("1", "bad_body", "junk"), ("2", "bad_body", None)])
    hourly_df = requests.read_hourly_outcomes(spark, tmp_path / "hours")
    counts_df = hourly_df.select(
        "hour_start", "n_requests", "n_rejected", F.isnull("mean_probability")
    )
    assert_same_rows(
        counts_df,
        [(datetime(2025, 3, 9, 2), 3, 1, False), (datetime(2025, 6, 1), 1, 1, True)],
    )


def test_duplicates_are_reprocessed_after_state_expiry_without_data_loss(
    spark, small_data_dir, tmp_path
):
    model = ModelRegistry(read_table(spark, small_data_dir, "model_registry")).load(
        "logistic_regression"
    )
    for request_id in (0, 1, 0):
        request_df = make_requests(spark, request_body({}), first_id=request_id)
        append_batch(request_df.union(request_df), tmp_path / "in")
        for start_query in (requests.start_scoring, requests.start_monitoring):
            stream_df = read_stream(spark, tmp_path / "in", REQUEST_TYPES)
            start_query(
                stream_df,
                model,
                tmp_path / start_query.__name__,
                forget_after="1 millisecond",
            ).awaitTermination()
    responses_df = requests.read_responses(spark, tmp_path / "start_scoring")
    assert_same_rows(responses_df.select("request_id"), [("0",), ("1",), ("0",)])
    assert (
        requests.read_hourly_outcomes(spark, tmp_path / "start_monitoring")
        .first()
        .n_requests
        == 3
    )

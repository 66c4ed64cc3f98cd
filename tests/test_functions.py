"""Tests for column expressions: number parsing, timestamps and risk formulas."""

import math
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from txnscore.functions import risk, times, values
from txnscore.session import create_local_table


def evaluate_on_texts(spark, function, texts):
    result_df = create_local_table(
        spark, [(text,) for text in texts], "text string"
    ).select(function(F.col("text")))
    return dict(zip(texts, result_df.toArrow().column(0).to_pylist(), strict=True))


def test_parse_number_accepts_only_plain_numeric_strings(spark):
    valid_cases = {"1": 1.0, "-2.50": -2.5, "+3e2": 300.0, "1E-2": 0.01, "007": 7.0}
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            " 1",
            "1 ",
            "1\n",
            ".5",
            "5.",
            "1,250",
            "0x1",
            "1d",
            "inf",
            "NaN",
            "1e999",
            "٣",
        ]
    )
    assert (
        evaluate_on_texts(spark, values.parse_number, [*valid_cases, *invalid_cases])
        == valid_cases | invalid_cases
    )


def test_parse_whole_preserves_integer_precision(spark):
    expected = {
        "701": 701,
        "701.00": 701,
        "7.01e2": 701,
        "-0": 0,
        "9007199254740993": 9007199254740993,
    }
    expected |= dict.fromkeys(
        ["701.5", "1e-1", "9223372036854775808", "1e30", "1e999", "lots"]
    )
    assert evaluate_on_texts(spark, values.parse_whole, list(expected)) == expected


def test_parse_time_preserves_wall_clock_time(spark):
    expected = {
        "2025-01-02": datetime(2025, 1, 2),
        "2025-01-02 03:04:05": datetime(2025, 1, 2, 3, 4, 5),
        "2025-01-02T03:04:05.12Z": datetime(2025, 1, 2, 3, 4, 5, 120000),
        "2025-01-02T03:04:05-05:30": datetime(2025, 1, 2, 3, 4, 5),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
    }
    assert evaluate_on_texts(spark, times.parse_time, list(expected)) == expected


def test_parse_time_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        "",
        "2025",
        "2025-1-2",
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
        "2025-01-02Z",
        "2025-01-02T03:04",
    ]
    invalid_inputs += [
        "2025-01-02T24:00:00",
        "2025-01-02T03:04:60",
        "2025-01-02T03:04:05.1234567",
        " 2025-01-02",
        "2025-01-02\n",
    ]
    assert evaluate_on_texts(spark, times.parse_time, invalid_inputs) == dict.fromkeys(
        invalid_inputs
    )


def test_strict_parsing_allows_null_and_raises_on_invalid_input(spark):
    parsed = evaluate_on_texts(spark, times.parse_time_strictly, [None, "2025-01-02"])
    assert parsed == {None: None, "2025-01-02": datetime(2025, 1, 2)}
    with pytest.raises(PySparkException, match="Not a valid time: soon"):
        evaluate_on_texts(spark, times.parse_time_strictly, ["soon"])


def test_parse_time_with_custom_pattern_handles_dst_gap(spark):
    parsed = evaluate_on_texts(
        spark,
        lambda text: times.parse_time(text, "dd/MM/yyyy HH:mm"),
        ["09/03/2025 02:30", "junk"],
    )
    assert parsed == {"09/03/2025 02:30": datetime(2025, 3, 9, 2, 30), "junk": None}


def test_parse_time_as_utc_applies_offsets(spark):
    expected = {
        "2025-01-02T02:18:49+03:00": datetime(2025, 1, 1, 23, 18, 49),
        "2025-01-02T02:18:49-05:30": datetime(2025, 1, 2, 7, 48, 49),
        "2025-01-02T02:18:49Z": datetime(2025, 1, 2, 2, 18, 49),
        "2025-01-02": datetime(2025, 1, 2),
    }
    assert evaluate_on_texts(spark, times.parse_time_as_utc, list(expected)) == expected


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        ("2025-03-01 18:45:00", "2025-03-04 12:00:00", 2),
        ("2025-03-01 06:00:00", "2025-03-01 00:00:00", -1),
        ("2025-03-02 00:00:00", "2025-03-01 00:00:00", -1),
        ("2025-03-09 02:30:00", "2025-03-10 02:30:00", 1),
        ("2025-03-01 00:00:00.000001", "2025-03-02 00:00:00", 0),
    ],
)
def test_elapsed_days_rounds_down_to_whole_days(spark, start, end, days):
    assert (
        spark.range(1)
        .select(times.elapsed_days(*map(times.time_literal, (start, end))))
        .first()[0]
        == days
    )


def test_hour_start_handles_dst_gap(spark):
    hour_starts = evaluate_on_texts(
        spark,
        lambda text: times.hour_start(times.parse_time(text)),
        ["2025-03-09 02:59:59"],
    )
    assert list(hour_starts.values()) == [datetime(2025, 3, 9, 2)]


def test_decision_threshold_is_applied_before_rounding(spark):
    decisions_df = create_local_table(spark, [(0.5,), (0.50004,)], "p double").select(
        *risk.decision_columns("p")
    )
    assert [tuple(row) for row in decisions_df.collect()] == [(0.5, False), (0.5, True)]


def test_disengagement_score_is_infinite_for_zero_frequency_or_monetary(spark):
    means_df = create_local_table(
        spark,
        [(40.0, 4.0, 600.0), (1.0, 0.0, 5.0), (1.0, 5.0, 0.0)],
        "r double, f double, m double",
    )
    scores = [
        row[0]
        for row in means_df.select(
            risk.disengagement_score(means_df.r, means_df.f, means_df.m)
        ).collect()
    ]
    assert scores == [pytest.approx(12.1005), math.inf, math.inf]

"""Tests for timestamp precision across jobs and for the time pattern, snapshot and seed CLI options."""

from datetime import datetime

import pytest

from tests.support import assert_same_rows, read_csv_rows, make_transactions, to_tuples
from tests.test_csv import HEADER, RECORD, make_csv_files_df
from txnscore.cli import parse_arguments
from txnscore.operators import clustering
from txnscore.operators.rfm import customer_rfm
from txnscore.plans.cleaning import run_cleaning
from txnscore.plans.exploration import run_exploration
from txnscore.schema import CUSTOMER_COL, TIME_COL
from txnscore.sources.locations import read_rows

MONTH_FIRST = ("--time-pattern", "MM/dd/yyyy HH:mm")


def run_cli(spark, *argv):
    args = parse_arguments(list(map(str, argv)))
    args.command(spark, args)


def make_csv(*timestamps):
    records = [
        RECORD.replace("2025-01-01", timestamp).replace(",a,", f",c{index},")
        for index, timestamp in enumerate(timestamps)
    ]
    return "\n".join([HEADER, *records])


def test_microsecond_precision_is_preserved_across_jobs(spark, tmp_path):
    timestamps = [
        "2025-01-01T10:00:00.000900",
        "2025-01-01T10:00:00.000500",
        "2025-01-02T10:00:00.000100",
    ]
    cleaned_df = run_cleaning(make_csv_files_df(spark, make_csv(*timestamps)), tmp_path)
    reloaded_df = read_rows(spark, str(tmp_path / "cleaned_data"))
    assert_same_rows(customer_rfm(reloaded_df), customer_rfm(cleaned_df))
    profile = (
        run_exploration(reloaded_df, tmp_path)
        .filter(f"column_name = '{TIME_COL}'")
        .first()
    )
    assert (profile.n_unique, profile.top_value) == (3, min(timestamps))
    run_cli(
        spark,
        "build-training-set",
        tmp_path / "cleaned_data",
        tmp_path,
        "--clusters",
        2,
        "--snapshot",
        "2025-02-01",
    )
    for name in ("cleaned_data", "processed_customer_data"):
        assert sorted(
            row[TIME_COL] for row in read_csv_rows(tmp_path / name)
        ) == sorted(timestamps)


def test_clean_commands_use_time_pattern_option(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, timestamp in {
        "good": "03/09/2025 02:18",
        "unreal": "02/30/2025 10:00",
        "iso": "2025-03-09",
    }.items():
        (tmp_path / "in" / f"{name}.csv").write_text(make_csv(timestamp))
    run_cli(spark, "clean", tmp_path / "in", tmp_path, *MONTH_FIRST)
    run_cli(
        spark,
        "clean-bulk",
        tmp_path / "in" / "good.csv",
        tmp_path / "bulk",
        *MONTH_FIRST,
    )
    for output_dir in (tmp_path, tmp_path / "bulk"):
        assert [
            row[TIME_COL] for row in read_csv_rows(output_dir / "cleaned_data")
        ] == ["2025-03-09T02:18:00.000000"]
    assert [row["verdict"] for row in read_csv_rows(tmp_path / "rejected_files")] == [
        "bad_time"
    ] * 2


@pytest.mark.parametrize(
    ("command", "result"),
    [
        ("features", "rfm"),
        ("label", "labelled_customers"),
        ("build-training-set", "training_set"),
    ],
)
def test_jobs_use_time_pattern_snapshot_and_seed_options(
    spark, tmp_path, monkeypatch, command, result
):
    captured_seeds = []
    original_kmeans = clustering.KMeans
    monkeypatch.setattr(
        clustering,
        "KMeans",
        lambda **kwargs: captured_seeds.append(kwargs["seed"])
        or original_kmeans(**kwargs),
    )
    rows = [
        {CUSTOMER_COL: f"c{day}", TIME_COL: f"03/{day:02d}/2025 00:00"}
        for day in (1, 4, 20)
    ]
    make_transactions(spark, *rows).write.parquet(str(tmp_path / "in"))
    seed_args = [] if command == "features" else ["--seed", 7]
    run_cli(
        spark,
        command,
        tmp_path / "in",
        tmp_path,
        *MONTH_FIRST,
        "--snapshot",
        datetime(2025, 3, 11),
        *seed_args,
    )
    actual_df = spark.read.parquet(str(tmp_path / result)).select(
        CUSTOMER_COL, "recency"
    )
    assert (
        dict(to_tuples(actual_df)) == {"c1": 10, "c4": 7, "c20": -9}
        and captured_seeds == seed_args[1:]
    )

"""Tests for CSV ingestion and for CSV as an interchange format between jobs."""

import csv
import io
import random
import re
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    make_transactions,
    physical_plan,
    read_sample_rows,
    to_tuples,
)
from txnscore.plans.cleaning import run_bulk_cleaning, run_cleaning
from txnscore.plans.exploration import run_exploration
from txnscore.queries import ingestion, profiling
from txnscore.schema import FEED_TYPES, HEADER_NAMES, TIME_COL
from txnscore.scratch import materialize
from txnscore.session import create_local_table
from txnscore.sources.csv_files import parse_csv_files, read_csv_folder
from txnscore.sources.csv_tables import read_csv, write_csv
from txnscore.sources.deliveries import (
    CSV_RULES,
    RECORDS_PER_CHUNK,
    validate_files,
    infer_column_types,
    load_deliveries,
    extract_typed_records,
)
from txnscore.sources.locations import read_rows
from txnscore.sources.tables import write_table

HEADER = ",".join(HEADER_NAMES.values())
RECORD = "7,a,-5,5,701.0,PV-1,fuel,web,2025-01-01,2,0"

# Synthetic field values that cover CSV edge cases.
EDGE_CASE_FIELDS = [
    " a ",
    "a,b",
    '"',
    'a""b',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "\n\n",
    "\\",
    '\\"',
    "#a",
    "é🙂",
    "x" * 50_000,
]


def make_csv_files_df(spark, *texts):
    rows = [(file_id, f"{file_id}.csv", text) for file_id, text in enumerate(texts)]
    return create_local_table(
        spark, rows, "file_id bigint, file_name string, csv_text string"
    )


def parse_sample_files(data_dir):
    return {
        file["file_id"]: brute_force.parse_csv(file["csv_text"])
        for file in read_sample_rows(data_dir, "csv_files")
    }


def expected_validation_result(header, records):
    if header is None:
        return "unreadable", None, None, None
    missing_columns = ",".join(
        name for name in HEADER_NAMES.values() if name not in header
    )
    n_bad_times = brute_force.count_invalid_timestamps(records)
    return (
        "missing_column" if missing_columns else "bad_time" if n_bad_times else "ok",
        missing_columns,
        len(records),
        n_bad_times,
    )


def test_sample_file_parsing_matches_reference(spark, data_dir):
    expected = [
        (file_id, *brute_force.typed_record(record).values())
        for file_id, (_, records) in parse_sample_files(data_dir).items()
        for record in records
    ]
    assert_same_rows(ingestion.read_csv_files(spark, data_dir), expected, tolerance=0)


def test_sample_file_validation_matches_reference(spark, data_dir):
    expected = [
        ("csv", file_id, *expected_validation_result(*content))
        for file_id, content in parse_sample_files(data_dir).items()
    ]
    assert_same_rows(
        ingestion.check_input_files(spark, data_dir).filter("file_kind = 'csv'"),
        expected,
    )


def test_sample_file_cleaning_matches_reference(spark, data_dir):
    expected = []
    for file_id, (header, records) in parse_sample_files(data_dir).items():
        for row in map(
            brute_force.typed_record,
            records if expected_validation_result(header, records)[0] == "ok" else [],
        ):
            row |= {
                name: row[name] or "Unknown"
                for name in ("provider_id", "product_category", "channel_id")
            }
            if None not in (row["amount"], row["transaction_value"]):
                expected.append(
                    (
                        file_id,
                        *(
                            row
                            | {TIME_COL: brute_force.parse_local_time(row[TIME_COL])}
                        ).values(),
                    )
                )
    assert_same_rows(
        ingestion.clean_transactions(spark, data_dir), expected, tolerance=0
    )


def test_sample_file_type_inference_matches_reference(spark, data_dir):
    expected = []
    for file_id, (header, records) in parse_sample_files(data_dir).items():
        for column_no, name in enumerate(header or [], start=1):
            non_null_values = [
                record[name]
                for record in records
                if record.get(name) not in brute_force.MISSING
            ]
            dtype = (
                "double"
                if records and None not in map(brute_force.number, non_null_values)
                else "string"
            )
            if dtype == "double" and sum(
                bool(re.fullmatch(r"[+-]?\d{1,18}", text)) for text in non_null_values
            ) == len(records):
                dtype = "bigint"
            expected.append(
                (
                    file_id,
                    name,
                    column_no,
                    dtype,
                    len(records),
                    len(records) - len(non_null_values),
                )
            )
    assert_same_rows(ingestion.infer_csv_types(spark, data_dir), expected)


def test_csv_round_trip_preserves_cleaned_data_statistics(
    spark, regular_data_dir, tmp_path
):
    direct_df = run_exploration(
        ingestion.clean_transactions(spark, regular_data_dir), tmp_path
    )
    round_trip_df = profiling.profile_cleaned_deliveries(spark, regular_data_dir)
    # Timestamps use a "T" separator in CSV and a space elsewhere.
    comparable_top_value = F.when(F.col("column_name") != TIME_COL, F.col("top_value"))
    assert_same_rows(
        *[
            summary_df.withColumn("top_value", comparable_top_value)
            for summary_df in (round_trip_df, direct_df)
        ]
    )


def test_parser_round_trips_random_csv_writer_output(spark):
    rng, tables, texts = random.Random(1), [], []
    for _ in range(150):
        tables.append(
            [
                rng.choices([*EDGE_CASE_FIELDS, "", "", "1"], k=rng.randint(1, 4))
                for _ in range(rng.randint(1, 5))
            ]
        )
        buffer = io.StringIO()
        line_end = rng.choice(["\n", "\r\n"])
        writer = csv.writer(
            buffer,
            lineterminator=line_end,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        for row in tables[-1]:
            writer.writerows([row, []] if rng.random() < 0.2 else [row])
        texts.append(
            rng.choice(["", "\ufeff"])
            + buffer.getvalue().removesuffix(rng.choice(["", line_end]))
        )
    for file in parse_csv_files(make_csv_files_df(spark, *texts)).collect():
        assert [file.header, *(record.cells for record in file.records)] == tables[
            file.file_id
        ]


def test_mid_field_quote_is_literal_and_unclosed_quote_extends_to_eof(spark):
    [file] = parse_csv_files(
        make_csv_files_df(spark, 'a,b\n5" disk,1\n2,"cut\noff')
    ).collect()
    assert [record.cells for record in file.records] == [
        ['5" disk', "1"],
        ["2", "cut\noff"],
    ]


def test_columns_are_matched_by_exact_name_and_short_records_are_padded(spark):
    text = 'Extra,Value,amount,CustomerId,CountryCode\nx,"NA",3,"N/A ",701.5\ny,2e1'
    records_df = extract_typed_records(parse_csv_files(make_csv_files_df(spark, text)))
    actual_df = records_df.select(
        "row_no", "customer_id", "amount", "transaction_value", "country_code"
    )
    assert to_tuples(actual_df) == [
        (2, "N/A ", None, None, None),
        (3, None, None, 20.0, None),
    ]


def test_validation_reports_each_failure_type(spark):
    texts = [
        "",
        "\ufeff",
        HEADER,
        f"{HEADER}\n{RECORD}\n8,a,,,,,,,soon",
        "Amount,TransactionStartTime\n1,soon",
    ]
    validation_df = validate_files(
        parse_csv_files(make_csv_files_df(spark, *texts)), CSV_RULES
    )
    assert to_tuples(
        validation_df.orderBy("file_id").select("verdict", "n_records", "n_bad_times")
    ) == [
        ("unreadable", None, None),
        ("unreadable", None, None),
        ("ok", 0, 0),
        ("bad_time", 2, 1),
        ("missing_column", 1, 1),
    ]
    assert physical_plan(validation_df).count(
        "Exchange"
    ) == 1 and "partial_sum" in physical_plan(validation_df)


def test_large_file_is_split_across_partitions_but_accepted_or_rejected_atomically(
    spark, tmp_path
):
    n_records = 4 * RECORDS_PER_CHUNK
    valid_csv = "\n".join([HEADER, *[RECORD] * n_records])
    files_df = write_table(
        make_csv_files_df(spark, valid_csv, valid_csv + "\nlast,a,1,1,,,,,soon"),
        tmp_path,
        "files",
    )
    result = load_deliveries(parse_csv_files(files_df), CSV_RULES)
    assert_same_rows(
        result.records.select("file_id", "row_no"),
        [(0, row_no) for row_no in range(2, n_records + 2)],
    )
    assert to_tuples(
        result.rejected_files.select("file_id", "n_records", "n_bad_times")
    ) == [(1, n_records + 1, 1)]
    id_types_df = infer_column_types(parse_csv_files(files_df)).filter(
        "header_name = 'TransactionId'"
    )
    assert_same_rows(
        id_types_df.select("inferred_type", "n_records"),
        [("bigint", n_records), ("string", n_records + 1)],
    )
    partition_ids_df = (
        extract_typed_records(parse_csv_files(files_df.filter("file_id = 0")))
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() == min(4, spark.sparkContext.defaultParallelism)


def test_custom_format_timestamp_is_parsed_once_for_validation_and_load(
    spark, tmp_path, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("txnscore.sources.deliveries.materialize", materialize_spy)
    texts = [
        f"{HEADER}\n7,a,1,1,,,,,03/04/2025 02:18\n8,a,1,1,,,,,{timestamp}"
        for timestamp in ("NA", "02/30/2025 02:18")
    ]
    files_df = write_table(make_csv_files_df(spark, *texts), tmp_path, "files")
    result = load_deliveries(
        parse_csv_files(files_df), replace(CSV_RULES, time_pattern="MM/dd/yyyy HH:mm")
    )
    assert_same_rows(
        result.records.select("file_id", TIME_COL),
        [(0, datetime(2025, 3, 4, 2, 18)), (0, None)],
    )
    assert to_tuples(
        result.rejected_files.select("file_name", "n_records", "n_bad_times")
    ) == [("1.csv", 2, 1)]
    assert "".join(plans).count("gettimestamp") == 1


def test_types_are_inferred_from_every_record(spark):
    text = 'whole,gap,huge,none,word\n"1",1,9223372036854775808,NA,1\n-2,,1,,one'
    types_df = infer_column_types(
        parse_csv_files(make_csv_files_df(spark, text, "only_header"))
    )
    assert dict(to_tuples(types_df.select("header_name", "inferred_type"))) == {
        "whole": "bigint",
        "gap": "double",
        "huge": "double",
        "none": "double",
        "word": "string",
        "only_header": "string",
    }


def test_cleaning_job_writes_outputs_and_overwrites_on_rerun(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "good.csv").write_text(
        f"{HEADER}\n{RECORD}\n{RECORD}\n8,b,1,1\n9,c,,1"
    )
    (input_dir / "bad.csv").write_text("Amount\n1")
    for _ in range(2):
        run_cleaning(read_csv_folder(spark, input_dir), output_dir)
    assert sorted(
        row["channel_id"] for row in read_csv_rows(output_dir / "cleaned_data")
    ) == ["Unknown", "web", "web"]
    missing_counts = {
        row["column_name"]: list(row.values())[1:]
        for row in read_csv_rows(output_dir / "missing_values")
    }
    assert missing_counts["amount"] == ["1", "0", "4", "3"] and missing_counts[
        "country_code"
    ] == ["2", "1", "4", "3"]
    [rejected_file] = read_csv_rows(output_dir / "rejected_files")
    assert (
        rejected_file["file_name"].endswith("bad.csv")
        and rejected_file["verdict"] == "missing_column"
    )


def test_file_ids_are_independent_of_base_directory(spark, tmp_path):
    for name in (
        "here/a.csv",
        "here/sub/a.csv",
        "over there/a.csv",
        "over there/sub/a.csv",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(HEADER)
    first_ids, second_ids = (
        set(to_tuples(read_csv_folder(spark, path).select("file_id")))
        for path in tmp_path.iterdir()
    )
    assert first_ids == second_ids and len(first_ids) == 2


def test_bulk_cleaning_processes_single_table_and_fails_on_invalid_timestamp(
    spark, tmp_path
):
    (tmp_path / "all.csv").write_text(
        f"Extra,{HEADER}\n" + f"x,{RECORD}\n" * 3 + "y,8,b,1,1\nz,9,c,NA,1"
    )
    cleaned_df = run_bulk_cleaning(
        read_rows(spark, str(tmp_path / "all.csv"), line_breaks_in_fields=False),
        tmp_path,
    )
    assert_same_rows(
        cleaned_df.select("channel_id", TIME_COL),
        [("web", datetime(2025, 1, 1))] * 3 + [("Unknown", None)],
    )
    assert (
        len(read_csv_rows(tmp_path / "cleaned_data")) == 4
        and len(read_csv_rows(tmp_path / "missing_values")) == 11
    )
    with pytest.raises(SparkRuntimeException, match="Not a valid time: soon"):
        run_bulk_cleaning(make_transactions(spark, {TIME_COL: "soon"}), tmp_path)


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    numeric_cases = [
        {"amount": amount, "transaction_id": 2**63 - 1}
        for amount in (0.1 + 0.2, 5e-324, -1.7e308, 1e22)
    ]
    string_cases = [
        {"memo": text, "customer_id": text}
        for text in [*EDGE_CASE_FIELDS, "\x00", "\ufeffa", "\t", " "]
    ]
    original_df = make_transactions(
        spark, *numeric_cases, *string_cases, dict.fromkeys(FEED_TYPES)
    )
    path = write_csv(original_df, tmp_path / "new" / "folder", "export")
    assert_same_rows(
        read_csv(spark, path, FEED_TYPES, line_end="\n"), original_df, tolerance=0
    )


@pytest.mark.parametrize("line_breaks_in_fields", [True, False])
def test_read_csv_infers_undeclared_types_and_maps_headers_to_column_names(
    spark, tmp_path, line_breaks_in_fields
):
    (tmp_path / "a.csv").write_bytes(
        b"CustomerId,count,a.share\r\n007,1,n/a\r\n8,2,0.5\r\n"
    )
    df = read_csv(spark, tmp_path, {"customer_id": "string"}, line_breaks_in_fields)
    assert df.dtypes == [
        ("customer_id", "string"),
        ("count", "bigint"),
        ("a.share", "double"),
    ]
    assert to_tuples(df) == [("007", 1, None), ("8", 2, 0.5)]

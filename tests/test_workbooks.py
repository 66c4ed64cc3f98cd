"""Tests for Excel workbook ingestion and the workbook feature job."""

import html
import io
import re
import zipfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    run_sql,
    read_sample_rows,
    to_tuples,
)
from txnscore.plans.features import run_workbook_features
from txnscore.queries import features, ingestion
from txnscore.queries.shared_sql import CUSTOMER_CTES
from txnscore.schema import DELIVERY_TYPES, TIME_COL
from txnscore.session import create_local_table
from txnscore.sources.deliveries import (
    PERMISSIVE_RULES,
    RECORDS_PER_CHUNK,
    load_deliveries,
)
from txnscore.sources.workbooks import parse_workbooks, read_workbook_folder

REQUIRED = ["TransactionId", "CustomerId", "Amount", "Value", "TransactionStartTime"]


def text(value, name=""):
    return f'<c {name} t="inlineStr"><is><t>{value}</t></is></c>'


def cell(value, attributes=""):
    return f"<c {attributes}><v>{value}</v></c>"


def make_workbook(header, *rows, shared="", settings=""):
    """Build XLSX bytes with the given rows on the first sheet, which is deliberately not ``sheet1.xml``."""
    rows_xml = "".join(
        f"<row>{row}</row>" for row in ("".join(map(text, header)), *rows)
    )
    parts = {
        "_rels/.rels": '<Links><Link Id="a" Type="x/officeDocument" Target="xl/workbook.xml"/></Links>',
        "xl/workbook.xml": f'<workbook xmlns="m" xmlns:r="r">{settings}'
        '<sheets><sheet sheetId="2" r:id="data"/><sheet sheetId="1" r:id="draft"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Links><Link Id="data" Type="x/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        '<Link Id="draft" Type="x/worksheet" Target="worksheets/sheet1.xml"/>'
        '<Link Id="texts" Type="x/sharedStrings" Target="sharedStrings.xml"/></Links>',
        "xl/sharedStrings.xml": f'<sst xmlns="m">{shared}</sst>',
        "xl/worksheets/sheet1.xml": "<worksheet/>",
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="m"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, part in parts.items():
            archive.writestr(name, part)
    return buffer.getvalue()


def load(spark, *contents, **type_overrides):
    rows = [
        (file_id, f"{file_id}.xlsx", content)
        for file_id, content in enumerate(contents)
    ]
    files_df = create_local_table(
        spark, rows, "file_id bigint, file_name string, xlsx_bytes binary"
    )
    return load_deliveries(
        parse_workbooks(files_df), PERMISSIVE_RULES, DELIVERY_TYPES | type_overrides
    )


def parse_sample_sheet(content):
    """Return a sample workbook's header and its records by row number, using regexes instead of an XML parser."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None, {}
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_xml = parts[
        "xl/"
        + re.search(
            rf'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
    ]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    header = {}
    records = {}
    for column, row, attributes, inner_xml in re.findall(
        r'<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>', sheet_xml, re.DOTALL
    ):
        value = re.sub("<.*?>", "", inner_xml)
        value = html.unescape(
            re.sub("<.*?>", "", shared_strings[int(value)])
            if 't="s"' in attributes
            else value
        )
        if row == "1":
            header[column] = value
            continue
        if "t=" not in attributes and header[column] == "TransactionStartTime":
            value = str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86400))
            )
        elif "t=" not in attributes and float(value).is_integer():
            value = str(int(float(value)))
        records.setdefault(int(row), {})[header[column]] = (
            None if 't="e"' in attributes else value
        )
    return list(header.values()), records


def read_sample_sheets(data_dir):
    return {
        file["file_id"]: parse_sample_sheet(file["xlsx_bytes"])
        for file in read_sample_rows(data_dir, "workbook_files")
    }


def test_reads_sample_workbooks(spark, data_dir):
    expected = []
    for file_id, (_, records) in read_sample_sheets(data_dir).items():
        for row_no, row in zip(
            records, map(brute_force.typed_record, records.values()), strict=True
        ):
            expected.append(
                (
                    file_id,
                    row_no,
                    *(
                        row | {TIME_COL: brute_force.parse_local_time(row[TIME_COL])}
                    ).values(),
                )
            )
    assert_same_rows(ingestion.read_workbooks(spark, data_dir), expected, tolerance=0)


def test_validates_sample_workbooks(spark, data_dir):
    expected = []
    for file_id, (header, records) in read_sample_sheets(data_dir).items():
        missing_columns = ",".join(
            name for name in REQUIRED if name not in (header or [])
        )
        n_invalid_timestamps = brute_force.count_invalid_timestamps(records.values())
        validation_result = (
            "missing_column" if missing_columns else "ok",
            missing_columns,
            len(records),
            n_invalid_timestamps,
        )
        expected.append(
            (
                "xlsx",
                file_id,
                *(validation_result if header else ("unreadable", None, None, None)),
            )
        )
    assert_same_rows(
        ingestion.check_input_files(spark, data_dir).filter("file_kind = 'xlsx'"),
        expected,
    )


def test_combines_and_enriches_sample_workbooks(spark, data_dir, tmp_path):
    valid_sheets = [
        records
        for header, records in read_sample_sheets(data_dir).values()
        if set(REQUIRED) <= set(header or [])
    ]
    combined_records = [
        brute_force.typed_record(record)
        for records in valid_sheets
        for record in records.values()
    ]
    pq.write_table(
        pa.Table.from_pylist(combined_records), tmp_path / "raw_transactions.parquet"
    )
    actual_df = features.engineer_features(spark, data_dir)
    assert_same_rows(
        actual_df,
        run_sql(
            f"WITH {CUSTOMER_CTES} SELECT {', '.join(actual_df.columns)} FROM enriched",
            tmp_path,
        ),
    )


def test_parses_all_cell_types(spark):
    shared_strings = "<si><r><t>sp</t></r><r><t>lit </t></r><rPh><t>note</t></rPh></si>"
    content = make_workbook(
        ["CustomerId", "FraudResult", "Amount", "TransactionStartTime"],
        cell("1.2345678901E10")
        + cell(1, 't="b"')
        + cell("#DIV/0!", 't="e"')
        + cell("45658.999999"),
        cell(0, 't="s"') + text("45658", 'r="D3"'),
        text("NA") + cell("0.0") + text("-2.5") + text("2025-03-09T02:30:00+03:00"),
        "",
        shared=shared_strings,
    )
    assert to_tuples(
        load(spark, content).records.select(
            "row_no", "customer_id", "fraud_result", "amount", TIME_COL
        )
    ) == [
        (2, "12345678901", 1, None, datetime(2025, 1, 2)),
        (3, "split ", None, None, None),
        (4, None, 0, -2.5, datetime(2025, 3, 9, 2, 30)),
        (5, None, None, None, None),
    ]


def test_reads_all_rows_when_sheet_exceeds_chunk_size(spark):
    size = RECORDS_PER_CHUNK + 1
    records_df = load(
        spark,
        make_workbook(["Amount"], *map(cell, range(size))),
        make_workbook(["Amount"]),
    ).records
    assert_same_rows(
        records_df.select("row_no", "amount"),
        [(index + 2, float(index)) for index in range(size)],
    )


def test_country_code_can_be_read_as_string(spark):
    content = make_workbook(["CountryCode"], text("US"), cell("701.0"))
    assert to_tuples(load(spark, content).records.select("country_code")) == [
        (None,),
        (701,),
    ]
    assert to_tuples(
        load(spark, content, country_code="string").records.select("country_code")
    ) == [("US",), ("701",)]


def test_handles_1904_date_system_and_out_of_range_dates(spark):
    content = make_workbook(
        ["TransactionStartTime"],
        cell("1.5"),
        cell("1e20"),
        settings='<workbookPr date1904="1"/>',
    )
    assert to_tuples(load(spark, content).records.select(TIME_COL)) == [
        (datetime(1904, 1, 2, 12),),
        (None,),
    ]


def test_rejects_corrupt_workbooks_with_reason(spark):
    valid_workbook = make_workbook(["Amount"], cell(1))
    empty_archive = io.BytesIO()
    zipfile.ZipFile(empty_archive, "w").close()
    # These files are intentionally corrupt.
    corrupt_workbooks = [
        b"",
        b"not a workbook",
        valid_workbook[:200],
        empty_archive.getvalue(),
        make_workbook(["Amount"], "<c><v>1</c>"),
    ]
    result = load(spark, valid_workbook, *corrupt_workbooks)
    assert to_tuples(result.records.select("file_id", "amount")) == [(0, 1.0)]
    rejected = result.rejected_files.collect()
    assert sorted(file.file_id for file in rejected) == [1, 2, 3, 4, 5]
    assert all(file.verdict == "unreadable" and file.problem for file in rejected)


def test_feature_job_aggregates_customers_across_files_and_writes_reports(
    spark, tmp_path, caplog
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "a.xlsx").write_bytes(
        make_workbook(REQUIRED, cell(1) + cell(77) + cell(5) + cell(5) + cell(45658))
    )
    (input_dir / "b.xlsx").write_bytes(
        make_workbook(REQUIRED, cell(2) + text(77) + cell(7) + cell(7) + cell(45660))
    )
    (input_dir / "c.xlsx").write_bytes(
        make_workbook(REQUIRED[1:], cell(77) + cell(9) + cell(9) + cell(45670))
    )
    result = run_workbook_features(read_workbook_folder(spark, input_dir), output_dir)
    assert to_tuples(result.rfm) == [("77", 1, 2, 12.0)]
    assert "2 accepted file(s) lack the optional column ChannelId" in caplog.text
    assert [
        row["absent_columns"] for row in read_csv_rows(output_dir / "rejected_files")
    ] == ["TransactionId"]
    reports = [
        "numerical_features_summary",
        "rfm_summary",
        "feature_histograms",
        "time_patterns",
    ]
    assert all(
        read_csv_rows(output_dir / name)
        for name in [*reports, "country_code_value_counts"]
    )
    assert (output_dir / "feature_densities").exists() and (
        output_dir / "top_product_categories"
    ).exists()

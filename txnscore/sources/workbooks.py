"""Read and parse delivered ``.xlsx`` workbooks.

Spark has no built-in Excel reader. Tasks unzip each workbook and extract the cells of its first sheet as strings.
Column mapping, casting and validation then use the same Spark expressions as for CSV files.
"""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from string import ascii_uppercase
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnscore.schema import HEADER_NAMES, TIME_COL, require_columns
from txnscore.sizing import spread
from txnscore.sources.deliveries import DELIVERY_SCHEMA, RECORDS_PER_CHUNK, read_files

# Epochs for Excel serial dates in the default (1900) and 1904 date systems.
_EXCEL_EPOCH_1900 = datetime(1899, 12, 30)
_EXCEL_EPOCH_1904 = datetime(1904, 1, 1)
_SECONDS_PER_DAY = 86_400
_MAX_EXPONENT = 308
_MAX_COLUMN_LETTERS = 3

# Exceptions raised when reading a corrupt archive or malformed XML inside it.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_workbook_folder(
    spark: SparkSession, path: str, pattern: str = "*.xlsx"
) -> DataFrame:
    """Read the workbooks under a path as rows of ``file_id``, ``file_name`` and ``xlsx_bytes``."""
    return read_files(spark, path, pattern).withColumnRenamed("content", "xlsx_bytes")


def parse_workbooks(files_df: DataFrame) -> DataFrame:
    """Parse the first sheet of each workbook into a delivery table. Corrupt workbooks are reported in ``problem``."""
    columns = ["file_id", "file_name", "xlsx_bytes"]
    require_columns(files_df, columns, "Reading workbooks")
    arrow_schema = to_arrow_schema(StructType.fromDDL(DELIVERY_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [file | chunk for chunk in _read_chunks(file["xlsx_bytes"])],
                    arrow_schema,
                )

    return spread(files_df.select(*columns)).mapInArrow(parse_batches, DELIVERY_SCHEMA)


def _read_chunks(content: bytes) -> list[dict]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            header, records = _read_first_sheet(archive)
    except _CORRUPT_WORKBOOK_ERRORS as error:
        return [{"problem": f"{type(error).__name__}: {error}"}]
    offsets = range(0, len(records) or 1, RECORDS_PER_CHUNK)
    return [
        {"header": header, "records": records[offset : offset + RECORDS_PER_CHUNK]}
        for offset in offsets
    ]


def _read_first_sheet(archive: zipfile.ZipFile) -> tuple[list, list[dict]]:
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    rels = _read_relationships(archive, workbook_path)
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    rel_id = {name.rpartition("}")[2]: value for name, value in first_sheet.items()}[
        "id"
    ]
    uses_1904 = any(
        properties.get("date1904") in ("1", "true")
        for properties in workbook.findall("{*}workbookPr")
    )
    epoch = _EXCEL_EPOCH_1904 if uses_1904 else _EXCEL_EPOCH_1900
    ns = workbook.tag.removesuffix("workbook")
    string_items = (
        _iter_elements(archive, rels["sharedStrings"], ns + "si")
        if "sharedStrings" in rels
        else []
    )
    shared_strings = [_extract_text(item, ns) for item in string_items]

    header = []
    records = []
    row_no = 0
    time_col_index = None
    for row in _iter_elements(archive, rels[rel_id], ns + "row"):
        row_no, cells = int(row.get("r", row_no + 1)), []
        for cell in row.findall(ns + "c"):
            cells += [None] * (
                _column_letters_to_index(cell.get("r", "").rstrip("0123456789"))
                - len(cells)
            )
            cells.append(
                _format_cell(
                    cell,
                    ns,
                    shared_strings,
                    epoch if len(cells) == time_col_index else None,
                )
            )
        if row_no == 1:
            header = cells
            time_col_index = (
                header.index(HEADER_NAMES[TIME_COL])
                if HEADER_NAMES[TIME_COL] in header
                else None
            )
        else:
            records.append({"row_no": row_no, "cells": cells})
    return header, records


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of an OOXML part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    paths = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield a part's XML elements with the given tag, without loading the whole document into memory."""
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _format_cell(
    cell: ElementTree.Element,
    ns: str,
    shared_strings: list[str],
    epoch: datetime | None,
) -> str | None:
    """Format a cell as a CSV value. ``ns`` is the XML namespace; with an ``epoch``, numbers become timestamps."""
    cell_type = cell.get("t", "n")
    value = cell.findtext(ns + "v")
    if cell_type == "inlineStr":
        return "".join([_extract_text(item, ns) for item in cell])
    if cell_type == "e" or not value:
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type != "n":
        return value
    try:
        number = Decimal(value)
        if epoch:
            seconds = (number * _SECONDS_PER_DAY).quantize(1, ROUND_HALF_UP)
            return (epoch + timedelta(seconds=int(seconds))).isoformat()
        return (
            str(int(number))
            if number.adjusted() <= _MAX_EXPONENT and number == int(number)
            else value
        )
    except (ArithmeticError, ValueError):
        return value


def _extract_text(item: ElementTree.Element, ns: str) -> str:
    """Concatenate the text runs of a string item, excluding phonetic annotations."""
    return "".join(
        [run.findtext(ns + "t", "") for run in (item, *item.findall(ns + "r"))]
    )


def _column_letters_to_index(letters: str) -> int:
    """Convert column letters to a zero-based index: ``A`` is 0, ``AB`` is 27, and an empty string is -1."""
    if len(letters) > _MAX_COLUMN_LETTERS:
        raise ValueError(f"There is no column {letters}")
    column_number = 0
    for letter in letters:
        column_number = column_number * 26 + ascii_uppercase.index(letter) + 1
    return column_number - 1

"""Read and parse delivered CSV files.

Spark's CSV reader applies one header to all files. Delivered files can have different headers, so each is parsed
with regular expressions instead, which keeps the work in the JVM.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.expressions import evaluate_once
from txnscore.schema import require_columns
from txnscore.sizing import rebalance_chunks
from txnscore.sources.deliveries import RECORDS_PER_CHUNK, read_files

_BYTE_ORDER_MARK = "\ufeff"

# Atomic groups and possessive quantifiers never backtrack, so matching takes linear time and constant stack space for
# any field length. Java scans a run of characters faster with "(?>x*)" than with "x*+".
_QUOTED_TEXT = r'(?>[^"]*)(?:""(?>[^"]*))*+'
_UNQUOTED_TEXT = r"(?>[^,\r\n]*)(?:\r(?!\n)(?>[^,\r\n]*))*+"
FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+{_UNQUOTED_TEXT}'
_LINE_WITHOUT_QUOTES = r'(?>[^"\r\n]*)(?=\r?\n|\z)'
_NON_BLANK_RECORD = rf"(?!\r?\n|\z)(?:{_LINE_WITHOUT_QUOTES}|{FIELD}(?:,{FIELD})*+)"


def read_csv_folder(
    spark: SparkSession, path: str, pattern: str = "*.csv"
) -> DataFrame:
    """Recursively read the UTF-8 files under a path as rows of ``file_id``, ``file_name`` and ``csv_text``."""
    text = F.col("content").cast("string").alias("csv_text")
    return read_files(spark, path, pattern).select("file_id", "file_name", text)


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse whole CSV files into a delivery table, skipping blank lines and preserving quoted line breaks."""
    require_columns(files, ["file_id", "file_name", "csv_text"], "Reading CSV files")
    lines = evaluate_once(split_records("csv_text"))
    chunk_starts = F.sequence(
        F.lit(2), F.greatest(F.array_size("lines"), F.lit(2)), F.lit(RECORDS_PER_CHUNK)
    )
    chunks = (
        files.select("file_id", "file_name", lines.alias("lines"))
        .select("*", F.get("lines", 0).alias("header_line"))
        .withColumn("first_row", F.explode(chunk_starts))
        .withColumn(
            "piece", evaluate_once(F.slice("lines", "first_row", RECORDS_PER_CHUNK))
        )
        .drop("lines")
    )

    def parse_record(line: Column, index: Column) -> Column:
        return F.struct(
            (F.col("first_row") + index).alias("row_no"),
            split_fields(line).alias("cells"),
        )

    with_header = rebalance_chunks(chunks, files).withColumn(
        "header", evaluate_once(split_fields(F.col("header_line")))
    )
    has_header = F.isnotnull("header")
    return with_header.select(
        "file_id",
        "file_name",
        F.when(~has_header, "the file has no header").alias("problem"),
        "header",
        F.when(has_header, F.transform("piece", parse_record)).alias("records"),
    )


def split_records(text: Column | str) -> Column:
    """Split a file's text into raw CSV records, starting with the header."""
    return F.regexp_extract_all(
        F.regexp_replace(text, rf"\A{_BYTE_ORDER_MARK}", ""),
        F.lit(_NON_BLANK_RECORD),
        0,
    )


def split_fields(line: Column) -> Column:
    """Split a CSV record into fields and unquote them."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD})"), 1)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)

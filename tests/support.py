"""Helpers for building test inputs and comparing results."""

import csv
import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from txnscore.schema import FEED_TYPES, REQUEST_TYPES, to_ddl
from txnscore.session import create_local_table

DEFAULT_TRANSACTION = {
    "transaction_id": 1,
    "customer_id": "a",
    "amount": 10.0,
    "transaction_value": 10.0,
    "country_code": 701,
    "provider_id": "PV-1",
    "product_category": "fuel",
    "channel_id": "web",
    "transaction_start_time": "2025-01-01T12:00:00Z",
    "pricing_strategy": "2",
    "fraud_result": 0,
    "memo": None,
    "loaded_at": datetime(2025, 1, 2),
}

DEFAULT_REQUEST_ENTRY = {
    "Amount": 10,
    "Value": 10,
    "CountryCode": 701,
    "ProviderId": "PV-1",
    "PricingStrategy": "2",
    "ProductCategory": "fuel",
    "ChannelId": "web",
    "TransactionStartTime": "2025-01-01T12:00:00Z",
}


def make_transactions(spark, *overrides: dict) -> DataFrame:
    """Build a transactions DataFrame with one row per override dict, using defaults for the other fields."""
    return create_local_table(
        spark,
        [tuple((DEFAULT_TRANSACTION | override).values()) for override in overrides],
        to_ddl(FEED_TYPES),
    )


def request_body(*overrides: dict) -> str:
    """Build a JSON request body with one entry per override dict, using defaults for the other fields."""
    return json.dumps(
        {"transactions": [DEFAULT_REQUEST_ENTRY | override for override in overrides]}
    )


def make_requests(
    spark,
    *bodies: str | None,
    received_at: datetime = datetime(2025, 2, 1),
    first_id: int = 0,
) -> DataFrame:
    """Build a requests DataFrame with the given bodies and consecutive IDs."""
    rows = [
        (str(request_id), received_at, body)
        for request_id, body in enumerate(bodies, first_id)
    ]
    return create_local_table(spark, rows, to_ddl(REQUEST_TYPES))


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def read_csv_rows(output_dir) -> list[dict]:
    """Read all rows from a CSV output directory using Python's csv module."""
    rows = []
    for path in sorted(Path(output_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def to_tuples(table) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = table.to_pylist() if isinstance(table, pa.Table) else table
    return [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates. `tolerance` applies only to floats."""
    actual, expected = (
        sorted(to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(a, b, tolerance) for a, b in pairs
        ), f"\n{actual_row} instead of\n{expected_row}"


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_schemas(df: DataFrame) -> list[str]:
    """Return the schema, including nested fields, of each shuffle in a DataFrame's physical plan."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    schemas = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            schemas.append(node.schema().catalogString())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return schemas


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        "a float" if isinstance(value, float) else repr(value) for value in row
    ]
    return exact_key, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b

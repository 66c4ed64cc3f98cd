"""Synthetic tables randomly sampled from the edge-case values of each column."""

import math
import random
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_VALUES_BY_TYPE = {
    "double": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        0.25,
        -5.0,
        17.5,
        300.0,
        2.0**20,
    ],
    "int64": [None, 0, 1, 7, 701, -3],
    "int32": [None, 0, 1],
    "string": [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "missing",
        "Unknown",
        "NA",
        "it's",
        "\\",
        '"',
        "x,\r\ny",
        "🙂",
        "～",
    ],
    "timestamp[us]": [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 31, 23, 59),
        datetime(2025, 4, 1),
    ],
}
EDGE_VALUES_BY_COLUMN = {
    "transaction_start_time": [
        *[
            None,
            "",
            "junk",
            "2025-02-30",
            "2024-12-31T23:59:59.999999Z",
            "2025-03-09 02:30:00",
        ],
        *[
            "2025-05-01",
            "2025-05-01T00:00:00+03:00",
            "2025-10-31T23:59:59-05:30",
            "2025-11-01",
        ],
    ],
    "probability": [None, math.nan, 0.0, 0.15, 0.5, 0.50003, 0.95, 1.0],
    "params": [
        None,
        [],
        [("C", "1")],
        [("max_depth", "None"), ("C", "1"), ("C", None)],
        [(None, "2")],
    ],
    "run_metrics": [
        None,
        [],
        [("roc_auc", 0.5)],
        [("roc_auc", 0.9), ("roc_auc", math.nan)],
        [("f1", None)],
    ],
}

# Each table's unique key, if any, and its other non-nullable columns.
TABLE_CONSTRAINTS = {
    "raw_transactions": (None, ["loaded_at"]),
    "risk_labels": ("customer_id", []),
    "model_ready": ("row_id", ["is_high_risk"]),
    "holdout_scores": ("example_id", ["evaluation_id"]),
    "training_runs": ("run_id", ["model_name", "started_at"]),
}
TABLES_WITH_DUPLICATES = ("raw_transactions", "holdout_scores", "training_runs")


def write_edge_case_tables(output_dir: Path, n_rows: int, sample_dir: str) -> None:
    """Write edge-case tables using a sample dataset's schemas, and copy its model registry and segment centers."""
    rng = random.Random(11)
    for name, (unique_key, non_null_columns) in TABLE_CONSTRAINTS.items():
        schema = pq.read_schema(Path(sample_dir) / f"{name}.parquet")
        columns = {}
        for field in schema:
            choices = (
                EDGE_VALUES_BY_COLUMN.get(field.name)
                or EDGE_VALUES_BY_TYPE[str(field.type)]
            )
            if field.name == "customer_id":
                choices = [*choices, *["busy"] * 30, *map(str, range(0, 800, 16))]
            choices = [
                value
                for value in choices
                if value is not None or field.name not in non_null_columns
            ]
            sampled = pa.array(rng.choices(choices, k=n_rows), field.type)
            columns[field.name] = (
                pa.array(range(n_rows), pa.int64()).cast(field.type)
                if field.name == unique_key
                else sampled
            )
        table = pa.table(columns)
        duplicates = table.slice(
            0, n_rows // 10 if name in TABLES_WITH_DUPLICATES else 0
        )
        pq.write_table(
            pa.concat_tables([table, duplicates]), output_dir / f"{name}.parquet"
        )
    for name in ("model_registry", "segment_centers"):
        shutil.copyfile(
            Path(sample_dir) / f"{name}.parquet", output_dir / f"{name}.parquet"
        )

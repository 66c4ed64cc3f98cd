"""End-to-end tests for the training pipeline against a reference implementation."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_same_rows, to_tuples
from tests.test_csv import expected_validation_result, parse_sample_files
from txnscore.operators.customers import enrich_with_features
from txnscore.plans.training_set import run_preprocessing
from txnscore.queries import scoring
from txnscore.schema import LABEL_COL, TIME_COL
from txnscore.sources.tables import read_table


def get_labels(rows):
    return np.array([row[LABEL_COL] for row in rows])


def test_pipeline_risk_scores_are_consistent_with_labels(spark, regular_data_dir):
    rows = to_tuples(scoring.files_to_risk_scores(spark, regular_data_dir))
    txns_by_customer = {}
    for header, records in parse_sample_files(regular_data_dir).values():
        for row in map(
            brute_force.typed_record,
            records if expected_validation_result(header, records)[0] == "ok" else [],
        ):
            if None not in (
                row["customer_id"],
                row["amount"],
                row["transaction_value"],
                row[TIME_COL],
            ):
                txns_by_customer.setdefault(row["customer_id"], []).append(row)
    latest_times = {
        key: max(brute_force.parse_local_time(row[TIME_COL]) for row in txns)
        for key, txns in txns_by_customer.items()
    }
    recency = {
        key: (max(latest_times.values()) - timestamp).days + 1
        for key, timestamp in latest_times.items()
    }
    frequency = {
        key: sum(row["transaction_id"] is not None for row in txns)
        for key, txns in txns_by_customer.items()
    }
    monetary = {
        key: sum(row["transaction_value"] for row in txns)
        for key, txns in txns_by_customer.items()
    }
    assert_same_rows(
        [row[:4] for row in rows],
        [(key, recency[key], frequency[key], monetary[key]) for key in latest_times],
    )
    brute_force.check_labelling(rows)
    assert brute_force.roc_auc([row[5] for row in rows], [row[6] for row in rows]) > 0.9

"""Tests for the backtest, explanation and drift monitoring jobs against reference implementations."""

import math
from collections import Counter

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    make_transactions,
    run_sql,
    read_sample_rows,
    to_tuples,
)
from txnscore.plans.backtest import run_backtest
from txnscore.plans.drift import run_drift_report
from txnscore.queries import evaluation, scoring, segmentation
from txnscore.queries.shared_sql import CUSTOMER_CTES, days_between_sql
from txnscore.schema import CUSTOMER_COL, MODEL_FEATURES, NUMERIC_FEATURES
from txnscore.sources.tables import read_table


def test_backtest_labels_use_only_pre_snapshot_data(spark, data_dir):
    snapshot = f"TIMESTAMP '{segmentation.BACKTEST_SNAPSHOT}'"
    expected = run_sql(
        f"""WITH {CUSTOMER_CTES}, split AS (SELECT *, moment < {snapshot} AS past FROM eligible)
            SELECT customer_id, {days_between_sql("max(moment) FILTER (past)", snapshot)} AS recency,
                count(transaction_id) FILTER (past), sum(transaction_value) FILTER (past),
                count(*) FILTER (NOT past), coalesce(sum(transaction_value) FILTER (NOT past), 0)
            FROM split GROUP BY customer_id HAVING bool_or(past)""",
        data_dir,
    )
    rows = to_tuples(segmentation.backtest_proxy_label(spark, data_dir))
    assert_same_rows([(*row[:4], *row[6:8]) for row in rows], expected)
    brute_force.check_labelling(rows)
    cluster_sizes = Counter(row[4] for row in rows)
    inactive_counts = Counter(row[4] for row in rows if not row[6])
    assert all(
        row[8] == pytest.approx(inactive_counts[row[4]] / cluster_sizes[row[4]])
        for row in rows
    )


def test_backtest_allows_empty_history_but_raises_on_too_few_customers(spark, tmp_path):
    transactions_df = make_transactions(
        spark, {}, {CUSTOMER_COL: "b", "transaction_value": 1.0}
    )
    assert run_backtest(transactions_df, tmp_path, "2020-01-01").collect() == []
    with pytest.raises(ValueError, match="distinct RFM points"):
        run_backtest(transactions_df, tmp_path, "2030-01-01")


def test_flagged_requests_are_explained_by_feature_ablation(spark, small_data_dir):
    registry = read_sample_rows(small_data_dir, "model_registry")
    expected = []
    [model] = [
        row
        for row in registry
        if (row["model_name"], row["stage"]) == ("random_forest", "Production")
    ]
    bodies = {
        row["request_id"]: row["request_body"]
        for row in read_sample_rows(small_data_dir, "scoring_requests")
    }
    for request_id, body in bodies.items():
        features = (
            entries := brute_force.parse_request(body)[1]
        ) and brute_force.request_features(entries)
        if (
            features
            and (probability := brute_force.predict_probability(model, features)) > 0.5
        ):
            mask_values = {
                name: None if name in NUMERIC_FEATURES else "no such category"
                for name in MODEL_FEATURES
            }
            variants = {
                name: features | {name: value} for name, value in mask_values.items()
            }
            ablations = [
                (brute_force.predict_probability(model, variant), name)
                for name, variant in variants.items()
            ]
            expected += [
                (
                    request_id,
                    name,
                    probability,
                    ablated_prob,
                    rank if probability - ablated_prob > 1e-9 else None,
                )
                for rank, (ablated_prob, name) in enumerate(sorted(ablations), start=1)
            ]
    assert expected
    assert_same_rows(scoring.explain_risk_decisions(spark, small_data_dir), expected)


def test_drift_psi_uses_training_set_deciles(spark, data_dir):
    training = run_sql("FROM model_ready", data_dir).to_pydict()
    expected = []
    current = run_sql(f"WITH {CUSTOMER_CTES} FROM enriched", data_dir).to_pydict()

    def is_finite(value):
        return value is not None and math.isfinite(value)

    def count_by_bucket(name, values):
        if name not in NUMERIC_FEATURES:
            return Counter(map(brute_force.category_of, values))
        sorted_values = sorted(filter(is_finite, training[name]))
        edges = {
            sorted_values[math.ceil(decile * len(sorted_values) / 10) - 1]
            for decile in range(1, 10)
        }
        return Counter(
            (
                str(sum(value - edge > 1e-6 for edge in edges))
                if is_finite(value)
                else "missing"
            )
            for value in values
        )

    for name in MODEL_FEATURES:
        train_counts, current_counts = count_by_bucket(
            name, training[name]
        ), count_by_bucket(name, current[name])
        proportions = [
            [
                max(counts[bucket] / counts.total(), 1e-4)
                for counts in (train_counts, current_counts)
            ]
            for bucket in train_counts | current_counts
        ]
        psi = sum((c - t) * math.log(c / t) for t, c in proportions)
        expected += [
            (name, bucket, train_counts[bucket], current_counts[bucket], psi)
            for bucket in train_counts | current_counts
        ]
    assert_same_rows(evaluation.monitor_feature_drift(spark, data_dir), expected)


def test_drift_psi_is_null_for_empty_training_set(spark, small_data_dir, tmp_path):
    drift_df = run_drift_report(
        read_table(spark, small_data_dir, "model_ready").limit(0),
        make_transactions(spark, {}),
        tmp_path,
    )
    assert_same_rows(
        drift_df.drop("bucket"), [(name, 0, 1, None) for name in MODEL_FEATURES]
    )
    assert len(read_csv_rows(tmp_path / "feature_drift")) == len(MODEL_FEATURES)

"""Tests for train/test splits, cross-validation folds and evaluation metrics."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tests.support import assert_same_rows, run_sql
from txnscore.queries import evaluation, evaluation_sql


def assert_stratified_holdout(labels_and_splits):
    class_counts = Counter(label for label, _ in labels_and_splits)
    total = len(labels_and_splits)
    holdout_counts = Counter(
        label for label, split in labels_and_splits if split == "test"
    )
    assert holdout_counts.total() == -(-total // 5)
    assert all(
        abs(holdout_counts[label] - holdout_counts.total() * count / total) <= 0.5
        for label, count in class_counts.items()
    )


def assert_stratified_folds(rows):
    for labels in ([0], [1], [0, 1]):
        fold_sizes = np.bincount(
            [fold for _, label, fold in rows if label in labels], minlength=5
        )
        assert len(fold_sizes) == 5 and fold_sizes.all() and np.ptp(fold_sizes) <= 1


def test_approx_roc_auc_matches_sql_within_tolerance(spark, data_dir):
    assert_same_rows(
        evaluation.approx_roc_auc(spark, data_dir),
        run_sql(evaluation_sql.ROC_AUC, data_dir),
        0.002,
    )

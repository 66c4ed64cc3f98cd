"""Tests for clustering, proxy labels and persisted segmentations."""

import math

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_same_rows, read_csv_rows, run_sql, to_tuples
from txnscore.operators import clustering, segments
from txnscore.plans.training_set import run_training_set
from txnscore.queries import features_sql, segmentation
from txnscore.schema import CUSTOMER_COL, LABEL_COL, RFM_COLUMNS
from txnscore.session import create_local_table
from txnscore.sources.tables import read_table


def make_rfm_df(spark, *points):
    rows = [(f"c{index}", *point) for index, point in enumerate(points)]
    return create_local_table(
        spark,
        rows,
        "customer_id string, recency bigint, frequency bigint, monetary double",
    )


def sample_rfm(data_dir):
    return [row[:4] for row in to_tuples(run_sql(features_sql.CUSTOMER_RFM, data_dir))]


def test_labels_sample_customers(spark, data_dir):
    labelled_rows = to_tuples(segmentation.label_customers(spark, data_dir))
    assert_same_rows([row[:4] for row in labelled_rows], sample_rfm(data_dir))
    brute_force.check_labelling(labelled_rows)


def test_cluster_analysis_matches_labelled_customers(spark, small_data_dir):
    labelled_rows = np.array(
        [
            row[1:]
            for row in to_tuples(segmentation.label_customers(spark, small_data_dir))
        ]
    )
    clusters = to_tuples(segmentation.cluster_analysis(spark, small_data_dir))
    assert sorted(row[0] for row in clusters) == [0, 1, 2]
    for cluster_id, size, *means, risk_score, is_high_risk in clusters:
        assert risk_score == pytest.approx(
            0.3 * means[0] + 0.4 / means[1] + 0.3 / means[2]
        )
        members = labelled_rows[labelled_rows[:, 3] == cluster_id]
        assert [size, *means, cluster_id, is_high_risk] == pytest.approx(
            [len(members), *members.mean(axis=0)]
        )


def test_deterministic_init_matches_reference_kmeans(spark, data_dir):
    rows = sorted(sample_rfm(data_dir), key=lambda row: (row[1], -row[2], -row[3]))
    points = [row[1:] for row in rows]
    scaled = brute_force.standardise(points)
    assignments = brute_force.run_lloyd(
        scaled, scaled[[0, (len(rows) - 1) // 2, -1]]
    ).tolist()
    high_risk_cluster = brute_force.riskiest_cluster(points, assignments)
    expected = [
        (*row, cluster_id, int(cluster_id == high_risk_cluster))
        for row, cluster_id in zip(rows, assignments, strict=True)
    ]
    assert_same_rows(segmentation.reproducible_segments(spark, data_dir), expected)


def test_cluster_count_sweep_reports_converged_clusters(spark, data_dir):
    points = np.array([row[1:] for row in sample_rfm(data_dir)], dtype=float)
    scaled = brute_force.standardise(points)
    sweep_rows = sorted(to_tuples(segmentation.cluster_count_sweep(spark, data_dir)))
    for k in range(2, 7):
        _, ids, sizes, *means, within_ss, risk_scores, high_risk_flags = np.array(
            [row for row in sweep_rows if row[0] == k]
        ).T
        centers = (np.array(means).T - points.mean(axis=0)) / points.std(axis=0)
        assert ids.tolist() == list(range(k)) and sizes.sum() == len(points)
        assert np.abs(
            np.bincount(brute_force.assign_clusters(scaled, centers)) - sizes
        ).max() <= 0.01 * len(points)
        assert within_ss.sum() + sizes @ (centers**2).sum(axis=1) == pytest.approx(
            scaled.size
        )
        assert high_risk_flags.tolist() == np.eye(k)[risk_scores.argmax()].tolist()


def test_training_set_contains_features_and_proxy_labels(spark, data_dir):
    training_df = segmentation.build_training_set(spark, data_dir)
    expected_features = run_sql(features_sql.TRAINING_FRAME, data_dir).drop_columns(
        LABEL_COL
    )
    assert_same_rows(training_df.drop("cluster_id", LABEL_COL), expected_features)
    customers_df = (
        training_df.dropna(subset="recency")
        .select(CUSTOMER_COL, *RFM_COLUMNS, "cluster_id", LABEL_COL)
        .distinct()
    )
    brute_force.check_labelling(to_tuples(customers_df))
    assert to_tuples(
        training_df.filter("recency IS NULL").select("cluster_id", LABEL_COL).distinct()
    ) == [(None, 0)]


def test_training_set_job_writes_consistent_outputs_and_reusable_centers(
    spark, small_data_dir, tmp_path, caplog
):
    result = run_training_set(
        read_table(spark, small_data_dir, "raw_transactions"), tmp_path
    )
    expected = {
        str(row_id): str(label)
        for row_id, label in to_tuples(result.rows.select("row_id", LABEL_COL))
    }
    for name in ("target_variable", "processed_customer_data"):
        assert {
            row["row_id"]: row[LABEL_COL] for row in read_csv_rows(tmp_path / name)
        } == expected
    assert {
        row["row_id"] for row in read_csv_rows(tmp_path / "features")
    } == expected.keys()
    assert [
        row["cluster_id"] for row in read_csv_rows(tmp_path / "cluster_analysis")
    ] == ["0", "1", "2"]
    for name in ("rfm_scaling", "rfm_histograms", "rfm_densities", "cluster_grids"):
        assert read_csv_rows(tmp_path / name)
    assert "took the default label" in caplog.text
    centers = segments.centers_from_table(
        spark.read.parquet(str(tmp_path / "segment_centers"))
    )
    reassigned_df = segments.assign_segments(result.labelling.customers, centers)
    assert_same_rows(
        reassigned_df.select(CUSTOMER_COL, "cluster_id"),
        result.labelling.customers.select(CUSTOMER_COL, "cluster_id"),
    )


def test_k_distinct_points_form_k_clusters(spark):
    rfm_df = make_rfm_df(
        spark,
        (250, 1, 40.0),
        *[(20, 6, 700.0)] * 300,
        (150, 2, 90.0),
        (1, 1, math.inf),
        (None, 1, 1.0),
    )
    labelling = clustering.label_customers(rfm_df)
    assert to_tuples(
        labelling.profile.select("cluster_id", "n_customers", LABEL_COL)
    ) == [(0, 300, 0), (1, 1, 0), (2, 1, 1)]
    assert labelling.high_risk_cluster == 2
    assert to_tuples(segments.get_high_risk_customers(labelling.customers)) == [
        ("c0", 2, 250, 1, 40.0)
    ]


def test_labelling_rejects_too_few_distinct_points_but_accepts_empty_input(spark):
    two_points_df = make_rfm_df(spark, *[(1, 1, 1.0), (2, 2, 2.0)] * 3)
    with pytest.raises(ValueError, match="only 2"):
        clustering.label_customers(two_points_df)
    assert (
        to_tuples(
            clustering.sweep_cluster_counts(two_points_df).select(
                "n_clusters", "within_ss"
            )
        )
        == [(2, 0.0)] * 2
    )
    empty_result = clustering.label_customers(make_rfm_df(spark))
    assert empty_result.customers.isEmpty() and empty_result.high_risk_cluster is None


def test_empty_clusters_are_reseeded(spark):
    rfm_df = make_rfm_df(spark, *[(recency, 1, 0.1) for recency in (1, 2, 50, 51, 200)])
    scaling = clustering.fit_scaling(rfm_df)
    assert scaling.spreads[1:] == (1.0, 1.0)
    centers = clustering.fill_empty_clusters(
        rfm_df, scaling, scaling.centers([(1, 1, 0.1), (1, 1, 0.1)]), 3
    )
    assert sorted(center.position[0] for center in centers) == [1.5, 50.5, 200.0]


def test_duplicate_initial_centers_leave_later_clusters_empty(spark):
    labelled_df = clustering.label_customers_deterministically(
        make_rfm_df(spark, (5, 1, 1.0), (5, 1, 1.0))
    ).customers
    assert to_tuples(labelled_df.select("cluster_id", LABEL_COL)) == [(0, 1)] * 2


def test_distance_ties_resolve_to_lowest_cluster_id(spark):
    scales = (2.0, 1.0, 1.0)
    centers = [
        segments.Center(2**40, (0.0, 1.0, 1.0), scales),
        segments.Center(7, (8.0, 1.0, 1.0), scales),
    ]
    assigned_df = segments.assign_segments(
        make_rfm_df(spark, (4, 1, 1.0), (2, 1, 1.0)), centers
    )
    assert to_tuples(assigned_df.select("cluster_id", "squared_distance")) == [
        (7, 4.0),
        (2**40, 1.0),
    ]

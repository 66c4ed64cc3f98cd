"""Tests for summary statistics, chart tables, correlations and sketches against NumPy and exact counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    assert_same_rows,
    read_csv_rows,
    make_transactions,
    physical_plan,
    run_sql,
    read_sample_rows,
    to_tuples,
)
from txnscore.operators import categories, distributions
from txnscore.operators.correlation import compute_correlation_matrix
from txnscore.operators.customers import compute_customer_features
from txnscore.operators.statistics import Values, describe_numbers, summarize
from txnscore.plans.exploration import run_exploration
from txnscore.plans.features import write_feature_reports
from txnscore.queries import features_sql, profiling, profiling_sql
from txnscore.schema import FEED_TYPES, TRANSACTION_COLUMNS
from txnscore.session import create_local_table
from txnscore.sources.tables import read_table

RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "long tails": RNG.standard_cauchy(20_000),
    "money": np.round(RNG.lognormal(6, 2, 5001), 2),
    "ties": RNG.integers(-2, 3, 3000).astype(float),
    "large offset": 1e15 + RNG.permutation(2000),
    "mostly one value": np.append(np.full(900, 7.0), RNG.normal(size=100)),
    "two values": np.array([1.0, 10.0]),
}
EXTREME_DISTRIBUTIONS = {
    "neighbouring doubles": np.append(1 + RNG.permutation(1000) * 2.0**-52, 1.005),
    "tiny": np.array([-5e-324, -0.0, 0.0, 5e-324, 1e-310, 1e-300]),
    "constant": np.full(7, 0.1),
    "single": np.array([3.0]),
}


def make_values(spark, samples):
    max_length = max(map(len, samples.values()))
    table = pa.table(
        {
            name: np.append(values, [np.nan] * (max_length - len(values)))
            for name, values in samples.items()
        }
    )
    return Values(spark.createDataFrame(table).repartition(5), list(samples))


def collect_by_column(df, *columns):
    rows_by_column = {}
    for name, *row in sorted(to_tuples(df.select("column_name", *columns))):
        rows_by_column.setdefault(name, []).append(row)
    return {name: np.array(rows).T for name, rows in rows_by_column.items()}


def exact_density(values, points):
    bandwidth = (values - values[0]).std(ddof=1) * len(values) ** -0.2
    return np.exp(-(((points[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * math.sqrt(math.tau)
    )


def test_summaries_are_exact_across_distributions(spark):
    probabilities = (0.0, 0.01, 0.25, 0.5, 0.75, 1.0)
    summaries = summarize(
        make_values(spark, DISTRIBUTIONS | EXTREME_DISTRIBUTIONS), probabilities
    )
    for name, values in (DISTRIBUTIONS | EXTREME_DISTRIBUTIONS).items():
        actual = summaries[name]
        sorted_values = np.sort(values)
        for probability in probabilities:
            position = probability * (len(values) - 1)
            lower = sorted_values[math.floor(position)]
            upper = sorted_values[math.ceil(position)]
            assert actual.quantiles[probability] == lower + (upper - lower) * (
                position % 1
            ), name
        assert (actual.count, actual.minimum, actual.maximum) == (
            len(values),
            sorted_values[0],
            sorted_values[-1],
        )
        assert actual.mean == pytest.approx(math.fsum(values) / len(values), rel=1e-12)
        assert actual.std == (
            pytest.approx((values - values[0]).std(ddof=1), rel=1e-9)
            if len(values) > 1
            else None
        )


def test_weighted_summary_matches_repeated_rows(spark):
    values = RNG.normal(size=200)
    weights = RNG.integers(1, 50, 200)
    df = spark.createDataFrame(pa.table({"x": values, "times": weights}))
    actual = summarize(Values(df, ["x"], {"x": "times"}))["x"]
    repeated = np.repeat(values, weights)
    expected = [
        len(repeated),
        repeated.mean(),
        repeated.std(ddof=1),
        *np.quantile(repeated, [0.25, 0.5, 0.75]),
    ]
    assert [
        actual.count,
        actual.mean,
        actual.std,
        *actual.quantiles.values(),
    ] == pytest.approx(expected)


def test_describe_numbers_selects_by_type_and_skips_null_and_non_finite_values(spark):
    rows = [
        (1, math.nan, "x"),
        (2, math.inf, "y"),
        (3, None, "z"),
        (10, None, None),
        (None, None, None),
    ]
    summary_df = describe_numbers(
        create_local_table(spark, rows, "`a.b` int, value double, word string")
    )
    expected = [
        ("a.b", 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0),
        ("value", 0, *[None] * 7),
    ]
    assert_same_rows(summary_df, expected)


def test_histograms_match_numpy(spark):
    samples = {
        name: DISTRIBUTIONS[name]
        for name in ("long tails", "money", "mostly one value", "two values")
    }
    values = make_values(spark, samples | {"constant": np.full(7, 2.0)})
    actual = collect_by_column(
        distributions.compute_histograms(values, summarize(values)),
        "bin_no",
        "bin_low",
        "bin_high",
        "n_values",
    )
    assert actual.pop("constant").T.tolist() == [[0, 1.5, 2.5, 7]]
    for name, (_, lower_edges, upper_edges, counts) in actual.items():
        expected_counts, edges = np.histogram(samples[name], "auto")
        assert counts.tolist() == expected_counts.tolist()
        assert np.allclose(lower_edges, edges[:-1]) and np.allclose(
            upper_edges, edges[1:]
        )


def test_density_curves_match_brute_force_kde(spark):
    values = make_values(
        spark, DISTRIBUTIONS | {"constant": np.full(7, 0.1), "single": np.ones(1)}
    )
    exact = collect_by_column(
        distributions.compute_density_curves(values, summarize(values)),
        "point_no",
        "x",
        "density",
    )
    approximate = collect_by_column(
        distributions.approximate_density_curves(values), "point_no", "density"
    )
    assert exact.keys() == approximate.keys() == DISTRIBUTIONS.keys()
    for name, (_, points, density) in exact.items():
        expected = exact_density(DISTRIBUTIONS[name], points)
        assert np.allclose(density, expected, rtol=1e-7, atol=1e-30), name
        assert np.allclose(
            approximate[name][1], expected, rtol=0.01, atol=1e-4 * expected.max()
        ), name


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    values = make_values(
        spark, {"x": np.array([-3.0, -2.0, 1.0, 1.0, 2.0, 3.0, 3.0, 6.0, 7.0]), "y": []}
    )
    summaries = summarize(values)
    expected = [("x", 9, 1.0, 2.0, 3.0, -2.0, 6.0, 1, 1), ("y", 0, *[None] * 5, 0, 0)]
    assert_same_rows(distributions.box_summaries(values, summaries), expected)
    assert_same_rows(
        distributions.box_outliers(values, summaries),
        [("x", -3.0, "low"), ("x", 7.0, "high")],
    )


def test_correlations_use_complete_pairs_and_handle_large_offsets_and_constants(spark):
    rows = [
        (2**62 + n, float(n * n) if n != 3 else math.nan, 0.1 if n != 3 else 5.0, None)
        for n in range(30)
    ]
    df = create_local_table(
        spark, rows, "id bigint, square double, flat double, nothing int"
    ).repartition(7)
    actual = {
        (a, b): stats
        for a, b, *stats in to_tuples(compute_correlation_matrix(df, df.columns))
    }
    valid_indices = np.delete(np.arange(30), 3)
    assert len(actual) == 16
    assert (
        actual["id", "square"]
        == actual["square", "id"]
        == [29, pytest.approx(np.corrcoef(valid_indices, valid_indices**2)[0, 1])]
    )
    assert actual["flat", "square"] == [29, None] and actual["flat", "flat"] == [
        30,
        1.0,
    ]
    assert actual["id", "nothing"] == [0, None]


def test_top_categories_break_ties_by_code_point_with_nulls_last(spark):
    df = create_local_table(
        spark,
        [(value,) for value in ("🙂", "～", "a", "B", "", None, "z", "z")],
        "c string",
    )
    ranked_df = categories.top_categories(df, ["c"], 20, count_nulls=True)
    assert [row.category for row in ranked_df.orderBy("rank_no").collect()] == [
        "z",
        "",
        "B",
        "a",
        "～",
        "🙂",
        None,
    ]
    assert "Partial" in physical_plan(
        categories.top_categories(spark.range(100), ["id"], 3)
    )


def check_sketches(profile_df, columns):
    rows = to_tuples(profile_df)
    assert sorted(row[0] for row in rows) == sorted(columns)
    for name, n_values, n_unique, top_value, top_count in rows:
        counts = Counter(value for value in columns[name] if value is not None)
        assert n_values == counts.total() and abs(n_unique - len(counts)) <= max(
            0.03 * len(counts), 1
        )
        if not counts:
            assert top_value is None and top_count is None
            continue
        tolerance = 0.001 * n_values + 1
        assert (
            top_value in counts
            and max(counts.values()) - counts[top_value] <= tolerance
        )
        assert abs(top_count - counts[top_value]) <= tolerance


def test_sketches_handle_unique_empty_and_null_values(spark):
    size = 60_000
    columns = {
        "unique": [str(n) for n in range(size)],
        "mostly_null": ["" if n % 10 == 0 else None for n in range(size)],
        "slightly_ahead": ["x" if n % 500 == 0 else str(n) for n in range(size)],
        "absent": [None] * size,
    }
    df = spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
    )
    check_sketches(
        categories.approx_describe_string_columns(df.repartition(3), list(columns)),
        columns,
    )


def test_approx_profile_of_sample_data_is_within_error_bounds(spark, data_dir):
    rows = read_sample_rows(data_dir, "raw_transactions")
    columns = {
        name: [row[name] for row in rows]
        for name in TRANSACTION_COLUMNS
        if FEED_TYPES[name] == "string"
    }
    check_sketches(profiling.approx_column_profile(spark, data_dir), columns)


def test_approx_quartiles_of_sample_data_are_within_rank_error(spark, data_dir):
    columns = run_sql("FROM raw_transactions", data_dir).to_pydict()
    columns |= run_sql(features_sql.CUSTOMER_RFM, data_dir).to_pydict()
    actual = to_tuples(profiling.approx_quartiles(spark, data_dir))
    assert len(actual) == 5
    for name, count, minimum, *quartiles, maximum in actual:
        values = np.array(columns[name], dtype=float)
        values = values[np.isfinite(values)]
        assert (count, minimum, maximum) == pytest.approx(
            (len(values), values.min(), values.max())
        )
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (values < estimate - 1e-9).sum() <= (probability + 0.001) * count + 1
            assert (values <= estimate + 1e-9).sum() >= (
                probability - 0.001
            ) * count - 1


def test_approx_densities_of_sample_data_are_within_tolerance(spark, data_dir):
    expected = {
        row[:2]: row[3]
        for row in to_tuples(run_sql(profiling_sql.AMOUNT_DENSITIES, data_dir))
    }
    actual = {
        row[:2]: row[3]
        for row in to_tuples(profiling.approx_amount_density(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.01, abs=1e-20)


def test_exploration_job_writes_all_tables_and_overwrites_on_rerun(spark, tmp_path):
    run_exploration(make_transactions(spark, {"provider_id": "earlier"}), tmp_path)
    run_exploration(
        make_transactions(
            spark, *[{"amount": amount} for amount in (1.0, 2.0, 3.0, 4.0, 99.0)]
        ),
        tmp_path,
    )
    expected_counts = {
        "eda_summary": 11,
        "correlations": 25,
        "densities": 200,
        "box_summaries": 2,
        "box_outliers": 1,
    }
    assert {
        name: len(read_csv_rows(tmp_path / name)) for name in expected_counts
    } == expected_counts
    assert (
        sum(int(row["n_values"]) for row in read_csv_rows(tmp_path / "histograms"))
        == 10
    )
    assert {row["category"] for row in read_csv_rows(tmp_path / "top_categories")} == {
        "PV-1",
        "fuel",
        "web",
    }


def test_exploration_job_scans_input_at_most_six_times(
    spark, regular_data_dir, tmp_path
):
    df = read_table(spark, regular_data_dir, "raw_transactions")
    rows_read = spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    run_exploration(df.mapInArrow(track_rows_read, df.schema), tmp_path).collect()
    assert 0 < rows_read.value <= 6 * df.count()


def test_feature_reports_skip_missing_categorical_column(spark, tmp_path, caplog):
    df = make_transactions(spark, {}, {"channel_id": None}).drop("provider_id")
    write_feature_reports(df, compute_customer_features(df), tmp_path)
    assert (
        "provider_id" in caplog.text
        and not (tmp_path / "provider_id_value_counts").exists()
    )
    expected_counts = {
        "numerical_features_summary": 19,
        "rfm_summary": 3,
        "channel_id_value_counts": 2,
    }
    assert {
        name: len(read_csv_rows(tmp_path / name)) for name in expected_counts
    } == expected_counts

"""Compute the data for histograms, density curves and box plots.

Operators take values and their summaries (see ``statistics``), so several charts can share one summary. Each then
needs a single scan, grouped by the chart's bins or grid points.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.operators.statistics import (
    ColumnSummary,
    Values,
    summaries_to_table,
    lookup_by_column,
    summarize,
)

CURVE_POINTS = 200
MIN_DENSITY = 1e-30
WHISKER_IQR_MULTIPLIER = 1.5

# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF_BANDWIDTHS = 39

# At this resolution, replacing values with their bin mean changes a kernel by under 1%, out to nine bandwidths.
BINS_PER_BANDWIDTH = 32


def bin_count(summary: ColumnSummary) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts, with the latter capped at 2 sqrt(n)."""
    if summary.span == 0:
        return 1
    count = summary.count
    iqr = summary.interquartile_range
    freedman_diaconis = summary.span * count ** (1 / 3) / (2 * iqr) if iqr else math.inf
    return math.ceil(
        max(math.log2(count) + 1, min(freedman_diaconis, 2 * math.sqrt(count)))
    )


def bandwidth(summary: ColumnSummary) -> float:
    """Compute the kernel bandwidth using Scott's rule."""
    return summary.std * summary.count ** (-1 / 5)


def compute_histograms(
    values: Values, summaries: Mapping[str, ColumnSummary]
) -> DataFrame:
    """Compute an equal-width histogram per column, including empty bins. A constant column has one bin of width 1."""
    column_stats = {
        name: summaries[name] for name in values.columns if name in summaries
    }
    start = lookup_by_column(
        [
            stats.minimum if stats.span else stats.minimum - 0.5
            for stats in column_stats.values()
        ]
    )
    span = lookup_by_column([stats.span or 1.0 for stats in column_stats.values()])
    n_bins = lookup_by_column(list(map(bin_count, column_stats.values())), "int")
    bin_no = F.col("bin_no")
    bin_expr = F.least(
        F.floor((F.col("value") - start) * n_bins / span), n_bins - 1
    ).cast("int")
    binned_df = values.stack(list(column_stats)).select(
        "column_no", bin_expr.alias("bin_no"), "weight"
    )
    return _sum_by_position(binned_df, len(column_stats), n_bins).select(
        _column_name(column_stats),
        "bin_no",
        (start + bin_no * span / n_bins).alias("bin_low"),
        (start + (bin_no + 1) * span / n_bins).alias("bin_high"),
        F.col("total").alias("n_values"),
    )


def compute_density_curves(
    values: Values, summaries: Mapping[str, ColumnSummary]
) -> DataFrame:
    """Evaluate each column's Gaussian kernel density exactly, at evenly spaced points from minimum to maximum.

    ``height`` is the density scaled to match the column's histogram. Constant columns are skipped.
    """
    column_stats = _get_non_constant_summaries(values, summaries)
    histogram_area = lookup_by_column(
        [stats.count * stats.span / bin_count(stats) for stats in column_stats.values()]
    )
    curves = _sum_kernels(values.tally(list(column_stats)), column_stats)
    return curves.withColumn("height", F.col("density") * histogram_area).drop(
        "column_no"
    )


def approximate_density_curves(values: Values) -> DataFrame:
    """Approximate the density curves to within about 1%.

    Values are first aggregated into narrow bins, so the number of kernels no longer scales with the row count.
    No quantiles are needed.
    """
    column_stats = _get_non_constant_summaries(values, summarize(values, shares=()))
    value, weight = F.col("value"), F.col("weight")
    start = lookup_by_column([stats.minimum for stats in column_stats.values()])
    bin_width = lookup_by_column(
        [bandwidth(stats) / BINS_PER_BANDWIDTH for stats in column_stats.values()]
    )
    binned_df = (
        values.stack(list(column_stats))
        .groupBy("column_no", F.floor((value - start) / bin_width))
        .agg(
            (start + F.sum(weight * (value - start)) / F.sum(weight)).alias("value"),
            F.sum(weight).alias("weight"),
        )
    )
    return _sum_kernels(binned_df, column_stats).drop("column_no")


def box_summaries(values: Values, summaries: Mapping[str, ColumnSummary]) -> DataFrame:
    """Compute each column's quartiles, whiskers (the most extreme values within the IQR fences) and outlier counts."""
    column_stats = {
        name: summaries[name] for name in values.columns if name in summaries
    }
    value, (lower, upper) = F.col("value"), _compute_iqr_fences(column_stats)
    inlier_value = F.when(value.between(lower, upper), value)
    tail_stats = (
        values.stack(list(column_stats))
        .groupBy("column_no")
        .agg(
            _column_name(column_stats),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(F.when(value < lower, F.col("weight"))).alias("n_below"),
            F.sum(F.when(value > upper, F.col("weight"))).alias("n_above"),
        )
    )
    summary_df = summaries_to_table(
        values.table.sparkSession, summaries, values.columns
    )
    quartiles = summary_df.select("column_name", "n_values", "q1", "q2", "q3")
    return quartiles.join(tail_stats.drop("column_no"), "column_name", "left").fillna(
        0, ["n_below", "n_above"]
    )


def box_outliers(
    values: Values, summaries: Mapping[str, ColumnSummary], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the values strictly outside the IQR fences, each with the ``keep`` columns of its source row."""
    column_stats = {
        name: summaries[name] for name in values.columns if name in summaries
    }
    value, (lower, upper) = F.col("value"), _compute_iqr_fences(column_stats)
    side = F.when(value < lower, "low").otherwise("high")
    outliers = values.stack(list(column_stats), keep).filter(
        ~value.between(lower, upper)
    )
    return outliers.select(
        _column_name(column_stats), *keep, value.alias("observed"), side.alias("side")
    )


def _get_non_constant_summaries(
    values: Values, summaries: Mapping[str, ColumnSummary]
) -> dict[str, ColumnSummary]:
    return {
        name: summaries[name]
        for name in values.columns
        if name in summaries and summaries[name].std
    }


def _column_name(column_stats: Mapping[str, ColumnSummary]) -> Column:
    return lookup_by_column(list(column_stats), "string").alias("column_name")


def _compute_iqr_fences(
    column_stats: Mapping[str, ColumnSummary],
) -> tuple[Column, Column]:
    lower = [
        stats.quantiles[0.25] - WHISKER_IQR_MULTIPLIER * stats.interquartile_range
        for stats in column_stats.values()
    ]
    upper = [
        stats.quantiles[0.75] + WHISKER_IQR_MULTIPLIER * stats.interquartile_range
        for stats in column_stats.values()
    ]
    return lookup_by_column(lower), lookup_by_column(upper)


def _sum_by_position(df: DataFrame, n_columns: int, n_positions: Column) -> DataFrame:
    """Sum (``column_no``, position, amount) rows into a ``total`` per column and position, zero-filling any gaps."""
    _, position_col, amount_col = df.columns
    column_indices = df.sparkSession.range(0, n_columns, numPartitions=1).selectExpr(
        "int(id) AS column_no"
    )
    zeros_df = column_indices.select(
        "column_no", F.explode(F.sequence(F.lit(0), n_positions - 1)), F.lit(0)
    )
    return (
        df.union(zeros_df)
        .groupBy("column_no", position_col)
        .agg(F.sum(amount_col).alias("total"))
    )


def _sum_kernels(
    stacked_df: DataFrame, column_stats: Mapping[str, ColumnSummary]
) -> DataFrame:
    """Sum weighted Gaussian kernels into a density, evaluating each only at grid points within its cutoff radius."""
    start = lookup_by_column([stats.minimum for stats in column_stats.values()])
    span = lookup_by_column([stats.span for stats in column_stats.values()])
    kernel_bandwidth = lookup_by_column(list(map(bandwidth, column_stats.values())))
    normalizer = lookup_by_column(
        [
            stats.count * bandwidth(stats) * math.sqrt(math.tau)
            for stats in column_stats.values()
        ]
    )

    value = F.col("value")
    last_index = CURVE_POINTS - 1
    position = (value - start) / span * last_index
    radius = KERNEL_CUTOFF_BANDWIDTHS * kernel_bandwidth / span * last_index
    point_indices = F.sequence(
        F.greatest(F.floor(position - radius), F.lit(0)).cast("int"),
        F.least(F.ceil(position + radius), F.lit(last_index)).cast("int"),
    )
    x = start + F.col("point_no") * span / last_index
    distance = (x - value) / kernel_bandwidth
    kernel = (F.col("weight") * F.exp(-distance * distance / 2)).alias("kernel")
    kernels = stacked_df.withColumn("point_no", F.explode(point_indices)).select(
        "column_no", "point_no", kernel
    )
    density = F.col("total") / normalizer
    return _sum_by_position(kernels, len(column_stats), F.lit(CURVE_POINTS)).select(
        "column_no",
        _column_name(column_stats),
        "point_no",
        x.alias("x"),
        F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
    )

"""Exact summary statistics for numeric columns, including quantiles, without sorting or shuffling the values.

Spark's exact ``percentile`` collects every distinct value of a column in one task. Instead, the first scan builds a
histogram with bins of about 1% relative width to locate the bin containing each target rank. Each later scan subdivides
only those bins, until each holds a single distinct value. Monetary values take two scans and arbitrary doubles at most
five. Only bin counts are shuffled and collected, and their number is bounded by the constants below, not by data size.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.expressions import typed_literal
from txnscore.functions.values import finite_or_null, is_finite
from txnscore.schema import get_numeric_columns, quoted
from txnscore.scratch import materialize
from txnscore.session import run_concurrently, create_local_table

QUARTILES = (0.25, 0.5, 0.75)

BINS_PER_DOUBLING = 64
BINS_PER_REFINEMENT = 4096
_MIN_EXPONENT = -1075

# A column has a narrow range if its standard deviation is below this fraction of its absolute mean.
_NARROW_RANGE_THRESHOLD = 1e-5

SUMMARY_SCHEMA = (
    "column_name string, n_values bigint, mean double, std double, "
    "minimum double, q1 double, q2 double, q3 double, maximum double"
)


@dataclass(frozen=True)
class Values:
    """The finite values of selected numeric columns of a table. The columns are scanned together.

    The table is scanned more than once and must be deterministic. Floating-point sums are not, so
    ``materialize`` aggregates first.

    ``weights`` maps a column to a column of positive integer frequency weights. This allows customer features to be
    weighted by transaction count without joining them to the transactions.
    """

    table: DataFrame
    columns: Sequence[str]
    weights: Mapping[str, str] = field(default_factory=dict)

    def stack(self, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
        """Unpivot to one row per finite ``value``, with its ``weight`` and ``column_no`` (index into ``columns``)."""
        row_exprs = [
            f"{i}, double({quoted(name)}), bigint({quoted(self.weights[name]) if name in self.weights else 1})"
            for i, name in enumerate(columns)
        ] or ["0, double(NULL), 0L"]
        stack_expr = F.expr(f"stack({len(row_exprs)}, {', '.join(row_exprs)})").alias(
            "column_no", "value", "weight"
        )
        return self.table.select(*keep, stack_expr).where(is_finite("value"))

    def tally(self, columns: Sequence[str]) -> DataFrame:
        """Like ``stack``, but return one row per column and distinct value, with the weights summed."""
        return (
            self.stack(columns)
            .groupBy("column_no", "value")
            .agg(F.sum("weight").alias("weight"))
        )

    def tallied(self) -> "Values":
        """Materialize the value counts from ``tally`` so that several charts can share one scan of the table."""
        value_cols = [
            F.when(F.col("column_no") == i, F.col("value")).alias(name)
            for i, name in enumerate(self.columns)
        ]
        counts_df = materialize(
            self.tally(self.columns).select(
                *value_cols, F.col("weight").alias("_weight")
            )
        )
        return Values(counts_df, self.columns, dict.fromkeys(self.columns, "_weight"))


@dataclass(frozen=True)
class ColumnSummary:
    """Summary statistics for a column with at least one value."""

    count: int
    mean: float
    squared_deviations: float
    minimum: float
    maximum: float
    quantiles: dict[float, float]

    @property
    def span(self) -> float:
        """The range (maximum minus minimum)."""
        return self.maximum - self.minimum

    @property
    def std(self) -> float | None:
        """The sample standard deviation, or None if there is only one value."""
        return (
            math.sqrt(self.squared_deviations / (self.count - 1))
            if self.count > 1
            else None
        )

    @property
    def interquartile_range(self) -> float:
        """The third quartile minus the first quartile."""
        return self.quantiles[0.75] - self.quantiles[0.25]


class _Bracket(NamedTuple):
    """An inclusive range of a column's values, where ``first_rank`` is the rank of the lowest value."""

    column: str
    low: float
    high: float
    first_rank: int


def lookup_by_column(constants: Sequence, data_type: str = "double") -> Column:
    """Look up a per-column constant by ``column_no``. ``constants`` must follow the order of the stacked columns."""
    return F.get(typed_literal(list(constants), f"array<{data_type}>"), "column_no")


def summarize(
    values: Values, shares: Sequence[float] = QUARTILES
) -> dict[str, ColumnSummary]:
    """Compute summary statistics per column. Quantiles use linear interpolation; empty columns are omitted."""
    histograms = _compute_log_histograms(values)
    positions = {
        name: {q: q * (bins.n.sum() - 1) for q in shares}
        for name, bins in histograms.items()
    }
    brackets = {
        (name, rank): _find_bracket(name, histograms[name], 0, rank)
        for name, quantile_positions in positions.items()
        for position in quantile_positions.values()
        for rank in (math.floor(position), math.ceil(position))
    }
    tasks = [
        partial(_refine_brackets, values, brackets),
        partial(_compute_moments, values, histograms),
    ]
    value_at_rank, moments = run_concurrently(values.table.sparkSession, tasks)

    def interpolate_quantile(name: str, position: float) -> float:
        lower = value_at_rank[name, math.floor(position)]
        upper = value_at_rank[name, math.ceil(position)]
        return lower + (upper - lower) * float(position % 1)

    return {
        name: ColumnSummary(
            count=int(histograms[name].n.sum()),
            mean=mean,
            squared_deviations=squared_deviations,
            minimum=float(histograms[name].low.min()),
            maximum=float(histograms[name].high.max()),
            quantiles={
                q: interpolate_quantile(name, position)
                for q, position in positions[name].items()
            },
        )
        for name, (mean, squared_deviations) in moments.items()
    }


def compute_order_statistics(
    values: Values, get_ranks: Callable[[int], Iterable[int]]
) -> dict[str, list[float]]:
    """Return each non-empty column's values at the zero-based ranks given by ``get_ranks(value_count)``."""
    histograms = _compute_log_histograms(values)
    ranks = {
        name: list(get_ranks(int(bins.n.sum()))) for name, bins in histograms.items()
    }
    brackets = {
        (name, rank): _find_bracket(name, histograms[name], 0, rank)
        for name in ranks
        for rank in ranks[name]
    }
    value_at_rank = _refine_brackets(values, brackets)
    return {
        name: [value_at_rank[name, rank] for rank in column_ranks]
        for name, column_ranks in ranks.items()
    }


def summaries_to_table(
    spark: SparkSession, summaries: Mapping[str, ColumnSummary], columns: Sequence[str]
) -> DataFrame:
    """Convert summaries to a DataFrame with one row per column. Empty columns get a count of 0 and null statistics."""

    def to_row(name: str) -> tuple:
        if name not in summaries:
            return (name, 0, *[None] * 7)
        summary = summaries[name]
        quartiles = [summary.quantiles[q] for q in QUARTILES]
        return (
            name,
            summary.count,
            summary.mean,
            summary.std,
            summary.minimum,
            *quartiles,
            summary.maximum,
        )

    return create_local_table(spark, map(to_row, columns), SUMMARY_SCHEMA)


def describe_numbers(table: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of every numeric column."""
    columns = get_numeric_columns(table)
    summaries = summarize(
        Values(table, columns, dict.fromkeys(columns, weight) if weight else {})
    )
    return summaries_to_table(table.sparkSession, summaries, columns)


def approximate_quartiles(
    table: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count, min and max, plus quartiles within a relative ``rank_error``, in one scan."""
    # Merging sketches across tasks adds error, so use a higher accuracy than the requested bound.
    accuracy = math.ceil(4 / rank_error)

    def build_stats_struct(name: str) -> Column:
        value = finite_or_null(F.col(quoted(name)).cast("double"))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_values"),
            F.min(value).alias("minimum"),
            F.percentile_approx(value, list(QUARTILES), accuracy).alias("quartiles"),
            F.max(value).alias("maximum"),
        )

    quartiles = [
        F.col("quartiles")[i].alias(f"q{i + 1}") for i in range(len(QUARTILES))
    ]
    stats_df = table.agg(
        F.array(*map(build_stats_struct, columns)).alias("columns")
    ).select(F.inline("columns"))
    return stats_df.select("column_name", "n_values", "minimum", *quartiles, "maximum")


def _compute_log_histograms(values: Values) -> dict[str, pd.DataFrame]:
    """Build a histogram per column using log-scale bins, which need no prior knowledge of the value range."""
    magnitude = F.floor((F.log2(F.abs("value")) - _MIN_EXPONENT) * BINS_PER_DOUBLING)
    bin_id = F.coalesce(F.signum("value").cast("bigint") * magnitude, F.lit(0))
    moment_aggs = [
        F.sum(F.col("weight") * F.col("value")).alias("sum"),
        F.var_pop("value").alias("variance"),
    ]
    histograms = _collect_histograms(values.stack(values.columns), bin_id, *moment_aggs)
    return {values.columns[column_no]: bins for column_no, bins in histograms.items()}


def _collect_histograms(
    stacked_df: DataFrame, bin_id: Column, *extra_aggs: Column
) -> dict[int, pd.DataFrame]:
    """Collect each stacked column's histogram as sorted bins, each with its weighted count ``n``, min and max."""
    bin_aggs = [
        F.sum("weight").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
    bins = (
        stacked_df.groupBy("column_no", bin_id.alias("cell"))
        .agg(*bin_aggs, *extra_aggs)
        .toArrow()
        .to_pandas()
    )
    return dict(iter(bins.sort_values("cell").groupby("column_no")))


def _find_bracket(
    column: str, bins: pd.DataFrame, first_rank: int, rank: int
) -> _Bracket:
    """Find the bin containing ``rank``, where ``first_rank`` is the rank of the lowest value in ``bins``."""
    end_ranks = first_rank + bins.n.to_numpy().cumsum()
    bin_index = end_ranks.searchsorted(rank, side="right")
    low = float(bins.low.iloc[bin_index])
    high = float(bins.high.iloc[bin_index])
    return _Bracket(
        column, low, high, int(end_ranks[bin_index] - bins.n.iloc[bin_index])
    )


def _refine_brackets(
    values: Values, brackets: dict[tuple[str, int], _Bracket]
) -> dict[tuple[str, int], float]:
    """Find the value for each (column, rank) pair. Each scan reads only the columns with unresolved brackets."""
    while unresolved := sorted(
        {bracket for bracket in brackets.values() if bracket.low < bracket.high}
    ):
        columns, lows, highs, _ = zip(*unresolved, strict=True)
        value = F.col("value")
        low = lookup_by_column(lows)
        high = lookup_by_column(highs)
        in_range_df = values.stack(columns).where(value.between(low, high))
        histograms = _collect_histograms(
            in_range_df, F.floor((value - low) / (high - low) * BINS_PER_REFINEMENT)
        )
        sub_bins = {bracket: histograms[i] for i, bracket in enumerate(unresolved)}
        brackets = {
            (name, rank): (
                _find_bracket(name, sub_bins[bracket], bracket.first_rank, rank)
                if bracket in sub_bins
                else bracket
            )
            for (name, rank), bracket in brackets.items()
        }
    return {key: bracket.low for key, bracket in brackets.items()}


def _compute_moments(
    values: Values, histograms: Mapping[str, pd.DataFrame]
) -> dict[str, tuple[float, float]]:
    """Compute each column's mean and sum of squared deviations.

    Both are derived from the per-bin moments. An extra scan, centered on the mean, is needed for weighted columns
    (bin variances are unweighted) and for narrow-range columns (rounding error in the bin means would matter).
    """
    moments, rescan_cols = {}, []
    for name, bins in histograms.items():
        low = bins.low.min()
        high = bins.high.max()
        mean = bins["sum"].sum() / bins.n.sum()
        sum_sq = (bins.n * (bins.variance + (bins["sum"] / bins.n - mean) ** 2)).sum()
        moments[name] = (
            (float(low), 0.0) if low == high else (float(mean), float(sum_sq))
        )
        if low < high and (
            name in values.weights
            or math.sqrt(sum_sq / bins.n.sum()) < abs(mean) * _NARROW_RANGE_THRESHOLD
        ):
            rescan_cols.append(name)
    if rescan_cols:
        weight = F.col("weight")
        delta = F.col("value") - lookup_by_column(
            [moments[name][0] for name in rescan_cols]
        )
        sums = [F.sum(weight), F.sum(weight * delta), F.sum(weight * delta * delta)]
        for column_no, count, sum_delta, sum_sq in (
            values.stack(rescan_cols).groupBy("column_no").agg(*sums).collect()
        ):
            name = rescan_cols[column_no]
            moments[name] = (
                moments[name][0] + sum_delta / count,
                max(sum_sq - sum_delta * sum_delta / count, 0.0),
            )
    return moments

"""Pearson correlations, each over the rows where both of its columns have a finite value."""

from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.functions.values import finite_or_null
from txnscore.schema import quoted
from txnscore.session import create_local_table
from txnscore.sizing import spread

ColumnMinima = Mapping[str, float] | None


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str], minima: ColumnMinima = None
) -> DataFrame:
    """Correlate every ordered pair of columns, including the diagonal. Precomputed ``minima`` save a scan."""
    upper_triangle = _correlate_pairs(
        df, list(combinations_with_replacement(columns, 2)), minima
    )
    symmetric_pairs = F.array_distinct(
        F.array(F.array("column_a", "column_b"), F.array("column_b", "column_a"))
    )
    return upper_triangle.withColumn("pair", F.explode(symmetric_pairs)).select(
        F.col("pair")[0].alias("column_a"),
        F.col("pair")[1].alias("column_b"),
        "n_pairs",
        "correlation",
    )


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate each pair of distinct columns once, with the two names in alphabetical order."""
    return _correlate_pairs(df, list(combinations(sorted(columns), 2)))


def _correlate_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], minima: ColumnMinima = None
) -> DataFrame:
    """Correlate the given pairs of columns. The result is null where either column is constant.

    Pairs are exploded into rows and used as the grouping key of one small aggregation. Separate aggregate
    expressions for each pair would quickly make the plan too wide for Spark to compile.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    n_columns = len(columns)
    indexed_pairs = [
        (columns.index(a) * n_columns + columns.index(b), a, b) for a, b in pairs
    ]
    observations = (
        spread(df)
        .select(F.array(*_as_doubles(df, columns, minima)).alias("row"))
        .select(
            "row",
            F.explode(F.lit([pair_no for pair_no, _, _ in indexed_pairs])).alias(
                "pair_no"
            ),
        )
        .selectExpr(
            "pair_no",
            f"row[int(pair_no div {n_columns})] AS a",
            f"row[pair_no % {n_columns}] AS b",
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )
    # Detect constant columns by comparing min and max, since their computed variance is not always exactly 0.
    both_non_constant = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    pair_stats = observations.groupBy("pair_no").agg(
        F.count("*").alias("n_pairs"), F.when(both_non_constant, pearson).alias("r")
    )
    pair_names = create_local_table(
        df.sparkSession, indexed_pairs, "pair_no int, column_a string, column_b string"
    )
    is_perfect_correlation = (F.abs("r") > 1) | (F.col("column_a") == F.col("column_b"))
    return pair_names.join(pair_stats, "pair_no", "left").select(
        "column_a",
        "column_b",
        F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
        F.when(is_perfect_correlation, F.signum("r"))
        .otherwise(F.col("r"))
        .alias("correlation"),
    )


def _as_doubles(
    df: DataFrame, columns: Sequence[str], minima: ColumnMinima
) -> list[Column]:
    """Cast columns to finite doubles, subtracting the minimum from bigints first to preserve precision in large ids."""
    dtypes = dict(df.dtypes)
    bigint_cols = [name for name in columns if dtypes[name] == "bigint"]
    if minima is None:
        minima = (
            dict(
                zip(
                    bigint_cols,
                    df.agg(*[F.min(quoted(name)) for name in bigint_cols]).first(),
                )
            )
            if bigint_cols
            else {}
        )

    def cast_to_double(name: str) -> Column:
        value = F.col(quoted(name))
        if name not in bigint_cols or minima.get(name) is None:
            return finite_or_null(value.cast("double"))
        offset = F.lit(min(int(minima[name]), 2**63 - 1))
        return F.coalesce(
            F.try_subtract(value, offset).cast("double"), value.cast("double") - offset
        )

    return [cast_to_double(name) for name in columns]

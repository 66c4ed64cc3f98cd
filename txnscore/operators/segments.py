"""Apply a segmentation: assign customers to segments, profile the segments and flag the riskiest.

A segmentation is a small set of cluster centers. They are inlined as literals in the plan, so assignment needs no join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscore.functions.expressions import sql_double
from txnscore.functions.risk import DEFAULT_WEIGHTS, RiskWeights, disengagement_score
from txnscore.functions.times import time_literal
from txnscore.operators.rfm import compute_rfm_as_of
from txnscore.schema import (
    CUSTOMER_COL,
    LABEL_COL,
    RFM_COLUMNS,
    to_ddl,
    require_columns,
)
from txnscore.session import create_local_table

GRID_BINS = 50
NEW_CUSTOMER_SEGMENT_ID = -1

CENTER_TYPES = {"cluster_id": "bigint"} | {
    f"{name}_{suffix}": "double"
    for name in RFM_COLUMNS
    for suffix in ("center", "spread")
}


@dataclass(frozen=True)
class Center:
    """A cluster center in unscaled RFM units, with the per-feature scales used to standardise distances."""

    cluster_id: int
    position: tuple[float, ...]
    spreads: tuple[float, ...]

    def squared_distance_sql(self) -> str:
        """Build the SQL expression for the squared standardised distance from a row's RFM to this center."""
        scaled_diffs = [
            f"(({name} - {sql_double(coordinate)}) / {sql_double(scale)})"
            for name, coordinate, scale in zip(
                RFM_COLUMNS, self.position, self.spreads, strict=True
            )
        ]
        return " + ".join(f"{diff} * {diff}" for diff in scaled_diffs)


def centers_from_table(centers_df: DataFrame) -> list[Center]:
    """Load cluster centers from a stored segmentation with one row per segment."""
    require_columns(centers_df, CENTER_TYPES, "A stored segmentation")
    rows = centers_df.collect()
    if not rows:
        raise ValueError("A stored segmentation must have at least one segment")
    return [
        Center(
            row.cluster_id,
            *(
                tuple(row[f"{name}_{suffix}"] for name in RFM_COLUMNS)
                for suffix in ("center", "spread")
            ),
        )
        for row in rows
    ]


def centers_to_table(spark: SparkSession, centers: Sequence[Center]) -> DataFrame:
    """Convert cluster centers to a DataFrame with the schema that ``centers_from_table`` expects."""
    rows = [
        (
            center.cluster_id,
            *(
                value
                for pair in zip(center.position, center.spreads, strict=True)
                for value in pair
            ),
        )
        for center in centers
    ]
    return create_local_table(spark, rows, to_ddl(CENTER_TYPES))


def assign_segments(rfm: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Add the ``cluster_id`` of the nearest center and the ``squared_distance`` to it. Ties go to the lowest id."""
    require_columns(rfm, RFM_COLUMNS, "Assigning segments")
    sorted_centers = sorted(centers, key=lambda center: center.cluster_id)
    distances_sql = ", ".join(
        center.squared_distance_sql() for center in sorted_centers
    )
    ids_sql = ", ".join(f"{center.cluster_id}L" for center in sorted_centers)
    assignment_cols = {
        "cluster_id": F.expr(
            f"get(array({ids_sql}), int(array_position(_distances, array_min(_distances))) - 1)"
        ),
        "squared_distance": F.expr("array_min(_distances)"),
    }
    return (
        rfm.withColumn("_distances", F.expr(f"array({distances_sql})"))
        .withColumns(assignment_cols)
        .drop("_distances")
    )


def profile_segments(
    assigned_df: DataFrame,
    weights: RiskWeights = DEFAULT_WEIGHTS,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute each segment's size, mean RFM and risk score, and flag the riskiest. Ties go to the lowest id."""
    segment_stats = assigned_df.groupBy("cluster_id").agg(
        F.count("*").alias("n_customers"),
        *[F.avg(name).alias(f"mean_{name}") for name in RFM_COLUMNS],
        *extra_aggs,
    )
    risk_score = disengagement_score(
        *[F.col(f"mean_{name}") for name in RFM_COLUMNS], weights
    )
    # An unpartitioned window is safe here because there is only one row per segment.
    risk_rank = F.row_number().over(Window.orderBy(F.desc("risk_score"), "cluster_id"))
    return segment_stats.withColumn("risk_score", risk_score).withColumn(
        LABEL_COL, (risk_rank == 1).cast("int")
    )


def flag_riskiest_segment(
    assigned_df: DataFrame, weights: RiskWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add ``is_high_risk``, which is 1 for customers in the riskiest segment."""
    riskiest_id = (
        profile_segments(assigned_df, weights)
        .filter(F.col(LABEL_COL) == 1)
        .select("cluster_id")
        .scalar()
    )
    return assigned_df.withColumn(
        LABEL_COL, (F.col("cluster_id") == riskiest_id).cast("int")
    )


def get_high_risk_customers(flagged_df: DataFrame) -> DataFrame:
    """Return the high-risk customers with their segment and RFM."""
    return flagged_df.filter(F.col(LABEL_COL) == 1).select(
        CUSTOMER_COL, "cluster_id", *RFM_COLUMNS
    )


def compute_pair_density(flagged_df: DataFrame, n_bins: int = GRID_BINS) -> DataFrame:
    """Compute a 2D histogram of customers by segment for each pair of RFM measures, to bound scatter plot size."""
    rfm_bounds = flagged_df.agg(
        *[
            F.array(F.min(name), F.max(name)).cast("array<double>")
            for name in RFM_COLUMNS
        ]
    ).first()

    def get_bin_index(name: str, low: float | None, high: float | None) -> Column:
        if low == high:
            return F.lit(0)
        return F.least(
            F.floor((F.col(name) - low) * n_bins / (high - low)), F.lit(n_bins - 1)
        ).cast("int")

    bins = {
        name: get_bin_index(name, *bounds)
        for name, bounds in zip(RFM_COLUMNS, rfm_bounds, strict=True)
    }
    pair_bins = [
        F.struct(
            F.lit(f"{x}_{y}").alias("plane"),
            bins[x].alias("x_bin"),
            bins[y].alias("y_bin"),
        )
        for x, y in combinations(RFM_COLUMNS, 2)
    ]
    binned_df = flagged_df.select(
        F.inline(F.array(*pair_bins)), "cluster_id", LABEL_COL
    )
    return binned_df.groupBy(*binned_df.columns).agg(F.count("*").alias("n_customers"))


def compute_segment_migration(
    transactions: DataFrame,
    centers: Sequence[Center],
    start: datetime | str,
    end: datetime | str,
) -> DataFrame:
    """Count customers by segment transition between two snapshots, in one scan. New customers start in segment -1."""

    def get_segment_at(snapshot: datetime | str) -> Column:
        return F.max(
            F.when(
                F.col("snapshot_time") == time_literal(snapshot), F.col("cluster_id")
            )
        )

    transitions = (
        assign_segments(compute_rfm_as_of(transactions, [start, end]), centers)
        .groupBy(CUSTOMER_COL)
        .agg(
            F.coalesce(get_segment_at(start), F.lit(NEW_CUSTOMER_SEGMENT_ID)).alias(
                "from_cluster"
            ),
            get_segment_at(end).alias("to_cluster"),
        )
        .filter(F.col("to_cluster").isNotNull())
        .groupBy("from_cluster", "to_cluster")
        .agg(F.count("*").alias("n_customers"))
    )
    from_cluster_total = F.sum("n_customers").over(Window.partitionBy("from_cluster"))
    return transitions.withColumn(
        "from_share", F.col("n_customers") / from_cluster_total
    )

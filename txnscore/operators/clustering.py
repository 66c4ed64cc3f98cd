"""Customer segmentation by k-means on standardised RFM, and the proxy risk label derived from it.

The data has no credit default labels, so the least engaged customer cluster is used as a proxy.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.risk import DEFAULT_WEIGHTS, RiskWeights
from txnscore.operators.cleaning import drop_non_finite
from txnscore.operators.ranking import ROW_INDEX, with_row_index
from txnscore.operators.segments import Center, assign_segments, profile_segments
from txnscore.schema import CUSTOMER_COL, LABEL_COL, RFM_COLUMNS, require_columns
from txnscore.scratch import cached, materialize
from txnscore.session import run_concurrently, create_local_table

N_CLUSTERS = 3
SEED = 42
MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Scaling:
    """The means and population standard deviations of the three RFM measures. A constant measure is scaled by 1."""

    means: tuple[float, ...]
    spreads: tuple[float, ...]
    n_customers: int

    def columns(self) -> dict[str, Column]:
        """Return the standardised measure expressions, keyed by ``<measure>_scaled``."""
        return {
            f"{name}_scaled": (F.col(name) - mean) / stddev
            for name, mean, stddev in zip(
                RFM_COLUMNS, self.means, self.spreads, strict=True
            )
        }

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the mean and standard deviation of each measure."""
        rows = zip(RFM_COLUMNS, self.means, self.spreads, strict=True)
        return create_local_table(
            spark, rows, "measure string, mean double, spread double"
        )

    def centers(self, positions: Iterable[Sequence[float]]) -> list[Center]:
        """Build cluster centers with zero-based ids from positions in unscaled RFM units."""
        return [
            Center(cluster_id, tuple(map(float, point)), self.spreads)
            for cluster_id, point in enumerate(positions)
        ]


@dataclass(frozen=True)
class LabellingResult:
    """Labelled customers and the fitted parameters. ``high_risk_cluster`` is ``None`` if there are no customers."""

    customers: DataFrame
    profile: DataFrame
    scaling: Scaling
    centers: list[Center]
    high_risk_cluster: int | None

    def apply(self, rfm: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and ``is_high_risk`` without refitting. Rows with missing RFM values get nulls."""
        return _flag_high_risk(
            _assign_clusters(rfm, self.centers), self.high_risk_cluster
        )


def fit_scaling(rfm: DataFrame) -> Scaling:
    """Compute each measure's mean and population standard deviation. MLlib's scaler would use the sample estimate."""
    require_columns(rfm, RFM_COLUMNS, "Scaling RFM")
    moments = []
    for name in RFM_COLUMNS:
        value = F.col(name).cast("double")
        fallback_moments = F.array(F.coalesce(F.min(value), F.lit(0.0)), F.lit(1.0))
        observed_moments = F.array(F.avg(value), F.stddev_pop(value))
        moments.append(
            F.when(F.min(value) < F.max(value), observed_moments).otherwise(
                fallback_moments
            )
        )
    n_customers, *moment_pairs = rfm.agg(F.count("*"), *moments).first()
    means, stddevs = zip(*moment_pairs, strict=True)
    return Scaling(means, stddevs, n_customers)


def label_customers(
    rfm: DataFrame,
    n_clusters: int = N_CLUSTERS,
    seed: int = SEED,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> LabellingResult:
    """Fit ``n_clusters`` non-empty clusters and flag the least engaged one as high risk.

    Customers with a missing or infinite measure are excluded. Clusters are numbered from the most to the least
    recently active. Raises ``ValueError`` if there are valid customers but fewer distinct points than clusters.
    """
    customers = _materialize_complete_rfm(rfm)
    scaling, n_points = run_concurrently(
        rfm.sparkSession,
        [
            partial(fit_scaling, customers),
            partial(_count_distinct_points, customers, n_clusters),
        ],
    )
    if 0 < n_points < n_clusters:
        raise ValueError(
            f"{n_clusters} clusters need as many distinct RFM points, but there are only {n_points}"
        )
    centers = _fit_centers(customers, scaling, n_clusters, seed) if n_points else []
    return _build_labelling_result(customers, scaling, centers, weights)


def label_customers_deterministically(
    rfm: DataFrame, n_clusters: int = N_CLUSTERS, weights: RiskWeights = DEFAULT_WEIGHTS
) -> LabellingResult:
    """Label customers deterministically, so that an audit can reproduce the labels on any Spark cluster.

    Customers are ranked from most to least engaged, and the centers are initialised at evenly spaced ranks.
    """
    customers = _materialize_complete_rfm(rfm)
    scaling = fit_scaling(customers)
    if not scaling.n_customers:
        return _build_labelling_result(customers, scaling, [], weights)
    initial_ranks = [
        i * (scaling.n_customers - 1) // max(n_clusters - 1, 1)
        for i in range(n_clusters)
    ]
    # The customer id tiebreaker does not affect the result, but avoids skew by spreading tied rows across tasks.
    ranked_df = with_row_index(
        customers, ["recency", F.desc("frequency"), F.desc("monetary"), CUSTOMER_COL]
    )
    point_by_rank = {
        rank: point
        for _, *point, rank in ranked_df.filter(
            F.col(ROW_INDEX).isin(initial_ranks)
        ).collect()
    }
    centers = refine_centers(
        customers, scaling.centers(point_by_rank[rank] for rank in initial_ranks)
    )
    return _build_labelling_result(customers, scaling, centers, weights)


def sweep_cluster_counts(
    rfm: DataFrame,
    counts: Sequence[int] = range(2, 7),
    seed: int = SEED,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Profile the clusters for each cluster count, including the within-cluster sum of squares (``within_ss``).

    Counts above the number of distinct points are skipped.
    """
    customers = _materialize_complete_rfm(rfm)
    scaling = fit_scaling(customers)
    within_ss = F.count("*") * sum(
        F.var_pop(scaled) for scaled in scaling.columns().values()
    )

    def profile_clusters(centers: list[Center]) -> DataFrame:
        clusters = profile_segments(
            _assign_clusters(customers, centers),
            weights,
            [within_ss.alias("within_ss")],
        )
        return clusters.select(F.lit(len(centers)).alias("n_clusters"), "*")

    n_points = _count_distinct_points(customers, max(counts))
    fit_jobs = [
        partial(_fit_centers, customers, scaling, count, seed)
        for count in counts
        if count <= n_points
    ]
    empty_df = profile_clusters([]).limit(0)
    return reduce(
        DataFrame.union,
        map(profile_clusters, run_concurrently(rfm.sparkSession, fit_jobs)),
        empty_df,
    )


def refine_centers(
    rfm: DataFrame, centers: list[Center], max_iterations: int = MAX_ITERATIONS
) -> list[Center]:
    """Run Lloyd's algorithm until assignments converge. MLlib's DataFrame API does not accept initial centers.

    Each iteration is one aggregation with a row per cluster. Centers are passed back as literals, so the query plan
    does not grow. An empty cluster keeps its center. Returns the centers used for the final assignment.
    """
    with cached(rfm.select(*RFM_COLUMNS)) as points:
        previous_centers = None
        for _ in range(max_iterations - 1):
            previous_df = (
                assign_segments(points, previous_centers)
                if previous_centers
                else points.withColumn("cluster_id", F.lit(-1))
            )
            clusters = (
                assign_segments(
                    previous_df.withColumnRenamed("cluster_id", "before"), centers
                )
                .groupBy("cluster_id")
                .agg(
                    F.expr("count_if(cluster_id != before) AS n_moved"),
                    F.array(*map(F.avg, RFM_COLUMNS)).alias("mean"),
                )
                .collect()
            )
            if not any(cluster.n_moved for cluster in clusters):
                break
            means = {cluster.cluster_id: tuple(cluster.mean) for cluster in clusters}
            previous_centers = centers
            centers = [
                replace(center, position=means.get(center.cluster_id, center.position))
                for center in centers
            ]
    return centers


def fill_empty_clusters(
    rfm: DataFrame, scaling: Scaling, centers: list[Center], n_clusters: int
) -> list[Center]:
    """Reseed missing and empty clusters, one at a time, at the point farthest from its assigned center."""
    for _ in range(MAX_ITERATIONS):
        assigned_df = assign_segments(rfm, centers)
        non_empty_ids = assigned_df.agg(F.collect_set("cluster_id")).first()[0]
        if len(non_empty_ids) == n_clusters:
            return centers
        farthest_point = (
            assigned_df.orderBy(F.desc("squared_distance"), *RFM_COLUMNS)
            .select(*RFM_COLUMNS)
            .first()
        )
        retained_positions = [
            center.position for center in centers if center.cluster_id in non_empty_ids
        ]
        centers = refine_centers(
            rfm, scaling.centers([*retained_positions, farthest_point])
        )
    raise ValueError(
        f"The customers' RFM values lie too close together to form {n_clusters} clusters"
    )


def _materialize_complete_rfm(rfm: DataFrame) -> DataFrame:
    """Materialize the customers with complete RFM so that later passes do not recompute it from transactions."""
    require_columns(rfm, [CUSTOMER_COL, *RFM_COLUMNS], "Clustering")
    return materialize(drop_non_finite(rfm.select(CUSTOMER_COL, *RFM_COLUMNS)))


def _count_distinct_points(rfm: DataFrame, enough: int) -> int:
    return rfm.select(*RFM_COLUMNS).distinct().limit(enough).count()


def _fit_centers(
    rfm: DataFrame, scaling: Scaling, n_clusters: int, seed: int
) -> list[Center]:
    points = rfm.select(
        array_to_vector(F.array(*scaling.columns().values())).alias("features")
    )
    model = KMeans(k=n_clusters, seed=seed, maxIter=MAX_ITERATIONS).fit(points)
    fitted_centers = scaling.centers(
        scaled * scaling.spreads + scaling.means for scaled in model.clusterCenters()
    )
    all_centers = fill_empty_clusters(rfm, scaling, fitted_centers, n_clusters)
    return scaling.centers(sorted(center.position for center in all_centers))


def _assign_clusters(rfm: DataFrame, centers: list[Center]) -> DataFrame:
    assigned_df = (
        assign_segments(rfm, centers)
        if centers
        else rfm.withColumn("cluster_id", F.lit(None))
    )
    return assigned_df.withColumn("cluster_id", F.col("cluster_id").cast("int")).drop(
        "squared_distance"
    )


def _flag_high_risk(assigned_df: DataFrame, high_risk_cluster: int | None) -> DataFrame:
    return assigned_df.withColumn(
        LABEL_COL, (F.col("cluster_id") == F.lit(high_risk_cluster)).cast("int")
    )


def _build_labelling_result(
    customers: DataFrame, scaling: Scaling, centers: list[Center], weights: RiskWeights
) -> LabellingResult:
    assigned_df = _assign_clusters(customers, centers)
    profile = profile_segments(assigned_df, weights)
    clusters = profile.collect()
    high_risk_cluster = next(
        (cluster.cluster_id for cluster in clusters if cluster[LABEL_COL]), None
    )
    return LabellingResult(
        customers=_flag_high_risk(assigned_df, high_risk_cluster),
        profile=create_local_table(
            customers.sparkSession, sorted(clusters), profile.schema
        ),
        scaling=scaling,
        centers=centers,
        high_risk_cluster=high_risk_cluster,
    )

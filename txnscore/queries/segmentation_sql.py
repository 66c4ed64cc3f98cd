"""DuckDB reference SQL for the queries that use a stored segmentation."""

from itertools import combinations

from txnscore.queries.shared_sql import CUSTOMER_CTES, days_between_sql
from txnscore.schema import RFM_COLUMNS

_SQUARED_DISTANCE = " + ".join(
    f"pow(({name} - {name}_center) / {name}_spread, 2)" for name in RFM_COLUMNS
)


def _nearest_center_sql(rfm_table: str) -> str:
    return f"""
    SELECT *, (SELECT first(cluster_id ORDER BY {_SQUARED_DISTANCE}, cluster_id) FROM segment_centers) AS cluster_id,
           (SELECT min({_SQUARED_DISTANCE}) FROM segment_centers) AS squared_distance
    FROM {rfm_table}"""


def _rfm_before_sql(cutoff_date: str) -> str:
    return f"""(
    SELECT customer_id, {days_between_sql("max(moment)", f"TIMESTAMP '{cutoff_date}'")} AS recency,
           count(transaction_id) AS frequency, sum(transaction_value) AS monetary
    FROM eligible WHERE moment < TIMESTAMP '{cutoff_date}' GROUP BY customer_id)"""


def _zero_if_constant_sql(column: str, expr: str) -> str:
    return f"CASE WHEN min({column}) OVER () < max({column}) OVER () THEN {expr} ELSE 0 END"


def _standardize_sql(column: str) -> str:
    return _zero_if_constant_sql(
        column, f"({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER ()"
    )


def _grid_bin_sql(column: str) -> str:
    low = f"min({column}) OVER ()"
    high = f"max({column}) OVER ()"
    return _zero_if_constant_sql(
        column, f"least(floor(({column} - {low}) * 50 / ({high} - {low})), 49)::INT"
    )


_SEGMENT_CTES = f"""{CUSTOMER_CTES},
assigned AS ({_nearest_center_sql("rfm")}),
scored AS (
    SELECT cluster_id, count(*) AS n_customers,
           avg(recency) AS mean_recency, avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary,
           CASE WHEN mean_frequency = 0 OR mean_monetary = 0 THEN 'infinity'::DOUBLE
                ELSE 0.3 * mean_recency + 0.4 / mean_frequency + 0.3 / mean_monetary END AS risk_score
    FROM assigned GROUP BY cluster_id),
profile AS (
    SELECT *, (row_number() OVER (ORDER BY risk_score DESC, cluster_id) = 1)::INT AS is_high_risk FROM scored)"""

SCALED_RFM = f"""
WITH {CUSTOMER_CTES} SELECT customer_id, {", ".join(f"{_standardize_sql(name)} AS {name}_scaled" for name in RFM_COLUMNS)} FROM rfm"""

ASSIGNED_SEGMENTS = f"WITH {_SEGMENT_CTES} SELECT * FROM assigned"

SEGMENT_PROFILE = f"WITH {_SEGMENT_CTES} SELECT * FROM profile"

HIGH_RISK_CUSTOMERS = f"""
WITH {_SEGMENT_CTES}
SELECT customer_id, cluster_id, recency, frequency, monetary
FROM assigned JOIN profile USING (cluster_id) WHERE is_high_risk = 1"""

SEGMENT_PAIR_DENSITY = f"WITH {_SEGMENT_CTES} " + " UNION ALL ".join(
    f"""
    SELECT '{x}_{y}' AS plane, x_bin, y_bin, cluster_id, is_high_risk, count(*) AS n_customers
    FROM (SELECT {_grid_bin_sql(x)} AS x_bin, {_grid_bin_sql(y)} AS y_bin, cluster_id FROM assigned)
    JOIN profile USING (cluster_id) GROUP BY x_bin, y_bin, cluster_id, is_high_risk"""
    for x, y in combinations(RFM_COLUMNS, 2)
)

SEGMENT_MIGRATION = f"""
WITH {CUSTOMER_CTES},
earlier AS ({_nearest_center_sql(_rfm_before_sql("2025-05-01"))}),
later AS ({_nearest_center_sql(_rfm_before_sql("2025-11-01"))}),
moves AS (
    SELECT coalesce(earlier.cluster_id, -1) AS from_cluster, later.cluster_id AS to_cluster, count(*) AS n_customers
    FROM later LEFT JOIN earlier USING (customer_id) GROUP BY ALL)
SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY from_cluster) AS from_share FROM moves"""

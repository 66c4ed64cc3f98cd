"""DuckDB reference SQL for the summary statistics and chart data."""

from itertools import combinations, product

from txnscore.queries.shared_sql import (
    CUSTOMER_CTES,
    FEED_CTES,
    TRANSACTION_SELECT_LIST,
    unpivot_sql,
)
from txnscore.schema import (
    AGGREGATE_COLUMNS,
    AMOUNT_COLUMNS,
    CALENDAR_FEATURES,
    LABEL_COL,
    NUMERIC_FEATURES,
    RFM_COLUMNS,
    TRANSACTION_COLUMNS,
)

_NUMERIC_COLUMNS = (
    "transaction_id",
    "amount",
    "transaction_value",
    "country_code",
    "fraud_result",
)
_STRING_COLUMNS = tuple(
    name for name in TRANSACTION_COLUMNS if name not in _NUMERIC_COLUMNS
)

_AMOUNT_VALUES_CTES = (
    f"{FEED_CTES}, observed AS ({unpivot_sql('cleaned', AMOUNT_COLUMNS, 'DOUBLE')})"
)
_FEATURE_VALUES_CTES = f"""{CUSTOMER_CTES},
observed AS (
    SELECT * FROM (
        {unpivot_sql("enriched", ("total_transactions", "avg_transaction_amount", "total_transaction_value"), "DOUBLE")}
        UNION ALL {unpivot_sql("rfm", RFM_COLUMNS, "DOUBLE")})
    WHERE v IS NOT NULL)"""

_DISTRIBUTION_STATS_CTES = """
spreads AS (
    SELECT column_name, count(*) AS n, min(v) AS lo, max(v) - min(v) AS r, stddev_samp(v) * pow(count(*), -0.2) AS h,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
    FROM observed GROUP BY column_name),
shapes AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
           ceil(greatest(log2(n) + 1, least(r * pow(n, 1 / 3) / nullif(2 * (q3 - q1), 0), 2 * sqrt(n))))::INT AS k
    FROM spreads)"""


def _offset_from_min_sql(column: str) -> str:
    """Return SQL that subtracts a column's minimum, as DuckDB's stddev otherwise loses precision on large IDs."""
    return f"({column} - min({column}) OVER ())::DOUBLE"


def _describe_numeric_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{column}' AS column_name, count(v) AS n_values, avg(v) AS mean, stddev_samp(d) AS std, min(v) AS minimum,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3, max(v) AS maximum
    FROM (SELECT {column}::DOUBLE AS v, {_offset_from_min_sql(column)} AS d FROM {table})"""


def _describe_string_sql(column: str) -> str:
    return f"""
    SELECT '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(*) AS n_unique,
           first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count
    FROM (SELECT {column} AS v, count(*) AS n FROM cleaned WHERE v IS NOT NULL GROUP BY v)"""


def _correlation_sql(table: str, column_a: str, column_b: str) -> str:
    return f"""
    SELECT '{column_a}' AS column_a, '{column_b}' AS column_b, count(*) AS n_pairs,
           CASE WHEN max(x) > 0 AND max(y) > 0 THEN corr(x, y) END AS correlation
    FROM (SELECT {_offset_from_min_sql(column_a)} AS x, {_offset_from_min_sql(column_b)} AS y
          FROM {table} WHERE isfinite({column_a}::DOUBLE) AND isfinite({column_b}::DOUBLE))"""


def _histograms_sql(values_ctes: str) -> str:
    return f"""
    WITH {values_ctes}, {_DISTRIBUTION_STATS_CTES},
    layouts AS (
        SELECT column_name, if(r = 0, lo - 0.5, lo) AS lo, if(r = 0, 1, r) AS r, if(r = 0, 1, k) AS k FROM shapes),
    counts AS (
        SELECT column_name, least(floor((v - lo) * k / r), k - 1)::INT AS bin_no, count(*) AS n_values
        FROM observed JOIN layouts USING (column_name) GROUP BY ALL)
    SELECT column_name, bin_no, lo + bin_no * r / k AS bin_low, lo + (bin_no + 1) * r / k AS bin_high,
           coalesce(n_values, 0) AS n_values
    FROM (SELECT *, unnest(range(k))::INT AS bin_no FROM layouts) LEFT JOIN counts USING (column_name, bin_no)"""


def _densities_sql(values_ctes: str) -> str:
    return f"""
    WITH {values_ctes}, {_DISTRIBUTION_STATS_CTES},
    points AS (
        SELECT *, lo + point_no * r / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS point_no FROM shapes)
        WHERE r > 0),
    curves AS (
        SELECT column_name, point_no, x, n * r / k AS area,
               avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS exact
        FROM points JOIN observed USING (column_name) GROUP BY ALL)
    SELECT column_name, point_no, x, if(exact < 1e-30, 0, exact) AS density, density * area AS height FROM curves"""


def _top_categories_sql(table: str, columns: tuple[str, ...], limit: int) -> str:
    return f"""
    SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v NULLS LAST)::INT AS rank_no,
           v AS category, n AS n_rows
    FROM (SELECT column_name, v, count(*) AS n FROM ({unpivot_sql(table, columns, "VARCHAR")}) GROUP BY ALL)
    QUALIFY rank_no <= {limit}"""


TRANSACTION_PROFILE = f"WITH {FEED_CTES} " + " UNION ALL BY NAME ".join(
    [
        *(_describe_numeric_sql("cleaned", name) for name in _NUMERIC_COLUMNS),
        *map(_describe_string_sql, _STRING_COLUMNS),
    ]
)

FEATURE_SUMMARIES = f"WITH {CUSTOMER_CTES} " + " UNION ALL ".join(
    f"SELECT '{report}' AS report, * FROM ({_describe_numeric_sql(table, name)})"
    for report, table, columns in [
        (
            "features",
            "enriched",
            (*_NUMERIC_COLUMNS, *CALENDAR_FEATURES, *AGGREGATE_COLUMNS, *RFM_COLUMNS),
        ),
        ("rfm", "rfm", RFM_COLUMNS),
    ]
    for name in columns
)

CORRELATION_MATRIX = f"WITH {FEED_CTES} " + " UNION ALL ".join(
    _correlation_sql("cleaned", a, b) for a, b in product(_NUMERIC_COLUMNS, repeat=2)
)

FEATURE_CORRELATIONS = " UNION ALL ".join(
    _correlation_sql("model_ready", a, b)
    for a, b in combinations(sorted([*NUMERIC_FEATURES, LABEL_COL]), 2)
)

AMOUNT_HISTOGRAMS = _histograms_sql(_AMOUNT_VALUES_CTES)
FEATURE_HISTOGRAMS = _histograms_sql(_FEATURE_VALUES_CTES)
AMOUNT_DENSITIES = _densities_sql(_AMOUNT_VALUES_CTES)
FEATURE_DENSITIES = _densities_sql(_FEATURE_VALUES_CTES)

BOX_SUMMARIES = f"""
WITH {_AMOUNT_VALUES_CTES}, {_DISTRIBUTION_STATS_CTES}
SELECT column_name, count(v) AS n_values, q1, q2, q3,
       min(v) FILTER (v BETWEEN lower_fence AND upper_fence) AS whisker_low,
       max(v) FILTER (v BETWEEN lower_fence AND upper_fence) AS whisker_high,
       count(*) FILTER (v < lower_fence) AS n_below,
       count(*) FILTER (v > upper_fence) AS n_above
FROM (SELECT unnest({list(AMOUNT_COLUMNS)}) AS column_name)
LEFT JOIN shapes USING (column_name) LEFT JOIN observed USING (column_name)
GROUP BY column_name, q1, q2, q3"""

BOX_OUTLIERS = f"WITH {_AMOUNT_VALUES_CTES}, {_DISTRIBUTION_STATS_CTES} " + " UNION ALL ".join(
    f"""
    SELECT column_name, transaction_id, customer_id, {name} AS observed, if({name} < lower_fence, 'low', 'high') AS side
    FROM cleaned JOIN shapes ON column_name = '{name}' AND {name} NOT BETWEEN lower_fence AND upper_fence"""
    for name in AMOUNT_COLUMNS
)

TIME_PATTERNS = f"""
WITH {FEED_CTES}
SELECT 'hour' AS time_unit, transaction_hour AS unit_no, count(*) AS n_rows FROM timed GROUP BY transaction_hour
UNION ALL SELECT 'month', transaction_month, count(*) FROM timed GROUP BY transaction_month"""

VALUE_COUNTS = f"""
WITH {FEED_CTES} {_top_categories_sql("timed", ("country_code", "product_category", "channel_id", "provider_id"), 20)}"""

TOP_CATEGORIES = f"WITH {FEED_CTES} {_top_categories_sql('cleaned', ('provider_id', 'product_category', 'channel_id'), 10)}"

ROWS_IN_TOP_CATEGORIES = f"""
WITH {FEED_CTES}
SELECT {TRANSACTION_SELECT_LIST} FROM cleaned
WHERE product_category IN (SELECT category FROM ({_top_categories_sql("cleaned", ("product_category",), 10)}))"""

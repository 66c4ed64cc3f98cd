"""DuckDB reference SQL for fitting and applying a preprocessor."""

from txnscore.queries.shared_sql import CUSTOMER_CTES, finite_or_null_sql
from txnscore.schema import ALL_NUMERIC_FEATURES, CATEGORICAL_FEATURES, NUMERIC_FEATURES


def unpivot_features_sql(
    table: str, key: str, numeric_features: tuple[str, ...] = NUMERIC_FEATURES
) -> str:
    """Build SQL that unpivots to one row per key and feature, with a finite numeric ``v`` or a ``category``."""
    numeric_exprs = [
        (name, f"{finite_or_null_sql(name)}::DOUBLE", "NULL::VARCHAR")
        for name in numeric_features
    ]
    categorical_exprs = [
        (name, "NULL", f"coalesce({name}::VARCHAR, 'missing')")
        for name in CATEGORICAL_FEATURES
    ]
    return " UNION ALL ".join(
        f"SELECT {key} AS row_key, {index} AS place, '{name}' AS feature, {value} AS v, {category} AS category FROM {table}"
        for index, (name, value, category) in enumerate(
            numeric_exprs + categorical_exprs
        )
    )


_PREPROCESSOR_CTES = """
filled AS (
    SELECT * REPLACE (coalesce(v, fill_with) AS v)
    FROM cells JOIN (SELECT feature, median(v) AS fill_with FROM cells GROUP BY feature) USING (feature)
    WHERE fill_with IS NOT NULL OR category IS NOT NULL),
slots AS (
    SELECT (row_number() OVER (ORDER BY place, category) - 1)::INT AS slot, feature, category, fill_with,
           if(min(v) = max(v), min(v), avg(v)) AS center, if(min(v) = max(v), 1, stddev_pop(v)) AS spread
    FROM filled GROUP BY place, feature, category, fill_with)"""

PREPROCESSOR_SLOTS = f"""
WITH {CUSTOMER_CTES}, cells AS ({unpivot_features_sql("enriched", "NULL", ALL_NUMERIC_FEATURES)}), {_PREPROCESSOR_CTES}
SELECT * FROM slots"""

DESIGN_MATRIX = f"""
WITH cells AS ({unpivot_features_sql("model_ready", "row_id")}), {_PREPROCESSOR_CTES}
SELECT row_key AS row_id, filled.feature, slot, coalesce((v - center) / spread, 1) AS encoded
FROM filled JOIN slots ON filled.feature = slots.feature AND filled.category IS NOT DISTINCT FROM slots.category"""

"""DuckDB reference SQL for scoring with stored models. Trees are traversed with a recursive CTE."""

from txnscore.queries.features_sql import IS_LATEST
from txnscore.queries.shared_sql import CUSTOMER_CTES
from txnscore.queries.training_sql import unpivot_features_sql

PRODUCTION_FOREST_FILTER = "stage = 'Production' AND model_name = 'random_forest'"


def prediction_ctes_sql(table: str, key: str, model_filter: str) -> str:
    """Build CTEs ending in ``predictions``, which has a probability per row for each model matching the filter."""
    return f"""
    models AS (SELECT * FROM model_registry WHERE {model_filter}),
    slots AS (
        SELECT model_id, (generate_subscripts(slots, 1) - 1)::INT AS slot, unnest(slots, recursive := true)
        FROM models),
    nodes AS (SELECT model_id, unnest(nodes, recursive := true) FROM models),
    cells AS ({unpivot_features_sql(table, key)}),
    inputs AS (
        SELECT used.model_id, row_key, cells.feature, slot,
               if(slot IS NULL, 0, coalesce((coalesce(v, fill_with) - center) / spread, 1)) AS encoded
        FROM cells JOIN (SELECT DISTINCT model_id, feature FROM slots) used USING (feature)
        LEFT JOIN slots ON slots.model_id = used.model_id AND slots.feature = cells.feature
                       AND slots.category IS NOT DISTINCT FROM cells.category),
    walks AS (
        SELECT model_id, row_key, tree_no, node_no
        FROM (SELECT DISTINCT model_id, row_key FROM inputs) JOIN nodes USING (model_id) WHERE node_no = 0
        UNION ALL
        SELECT model_id, row_key, tree_no, if(coalesce(encoded, 0) <= threshold, low_node, high_node)
        FROM walks JOIN nodes USING (model_id, tree_no, node_no) LEFT JOIN inputs USING (model_id, row_key, slot)
        WHERE nodes.slot IS NOT NULL),
    predictions AS (
        SELECT model_id, row_key, sum(leaf_risk ORDER BY tree_no) / count(*) AS probability
        FROM walks JOIN nodes USING (model_id, tree_no, node_no) WHERE slot IS NULL GROUP BY model_id, row_key
        UNION ALL
        SELECT model_id, row_key, 1 / (1 + exp(-intercept - sum(weights[slot + 1] * encoded ORDER BY slot)))
        FROM inputs JOIN (SELECT model_id, intercept, weights FROM models WHERE len(nodes) = 0) USING (model_id)
        GROUP BY model_id, row_key, intercept)"""


ENCODED_ROWS = f"""
WITH RECURSIVE {prediction_ctes_sql("model_ready", "row_id", PRODUCTION_FOREST_FILTER)}
SELECT row_key AS row_id, feature, slot, encoded FROM inputs"""

PRODUCTION_PREDICTIONS = f"""
WITH RECURSIVE {prediction_ctes_sql("model_ready", "row_id", "stage = 'Production'")}
SELECT model_name, row_key AS row_id, model_version, probability, (probability > 0.5)::INT AS predicted
FROM predictions JOIN models USING (model_id)"""

CUSTOMER_SCORES = f"""
WITH RECURSIVE {CUSTOMER_CTES},
latest AS (SELECT * FROM enriched WHERE customer_id IS NOT NULL QUALIFY {IS_LATEST}),
{prediction_ctes_sql("latest", "customer_id", PRODUCTION_FOREST_FILTER)}
SELECT row_key AS customer_id, round(probability, 4) AS risk_probability, probability > 0.5 AS is_high_risk
FROM predictions"""

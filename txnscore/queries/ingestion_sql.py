"""DuckDB reference SQL for the cleaning and export queries."""

from txnscore.functions.values import MISSING_TOKENS
from txnscore.queries.shared_sql import FEED_CTES, finite_or_null_sql
from txnscore.schema import (
    CALENDAR_FEATURES,
    CATEGORICAL_FEATURES,
    FEED_TYPES,
    NUMERIC_FEATURES,
    TRANSACTION_COLUMNS,
)

_EXPORTED_COLUMNS = ", ".join(
    (
        f"CASE WHEN {name} NOT IN {MISSING_TOKENS} THEN {name} END AS {name}"
        if FEED_TYPES[name] == "string"
        else name
    )
    for name in (*TRANSACTION_COLUMNS, "memo")
)
EXPORTED_TRANSACTIONS = f"WITH {FEED_CTES} SELECT {_EXPORTED_COLUMNS} FROM feed"

MISSING_VALUE_REPORT = f"WITH {FEED_CTES} " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name,
           (SELECT count(*) FROM feed WHERE {name} IS NULL) AS missing_before,
           (SELECT count(*) FROM cleaned WHERE {name} IS NULL) AS missing_after,
           (SELECT count(*) FROM feed) AS rows_before,
           (SELECT count(*) FROM cleaned) AS rows_after"""
    for name in TRANSACTION_COLUMNS
)

ROW_LOSS_REPORT = f"""
WITH {FEED_CTES},
step0 AS (SELECT * FROM feed),
step1 AS (SELECT * FROM cleaned),
step2 AS (SELECT * FROM step1 WHERE moment IS NOT NULL),
step3 AS (SELECT * FROM step2 WHERE customer_id IS NOT NULL)
""" + " UNION ALL ".join(
    f"""
    SELECT {step} AS step_no, '{name}' AS filter_name,
           count(*) AS rows_in,
           count(*) FILTER ({drop_condition}) AS rows_dropped,
           (SELECT count(*) FROM step{step}) AS rows_out,
           coalesce(sum(transaction_value) FILTER ({drop_condition}), 0) AS value_dropped,
           count(DISTINCT customer_id) - (SELECT count(DISTINCT customer_id) FROM step{step}) AS customers_lost
    FROM step{step - 1}"""
    for step, name, drop_condition in [
        (1, "amounts", "amount IS NULL OR transaction_value IS NULL"),
        (2, "time", "moment IS NULL"),
        (3, "customer", "customer_id IS NULL"),
    ]
)

TIME_FEATURES = f"""
WITH {FEED_CTES}
SELECT transaction_id, customer_id, transaction_start_time, {", ".join(CALENDAR_FEATURES)} FROM timed"""

FINITE_TRAINING_ROWS = f"""
SELECT row_id, customer_id,
       {", ".join(f"{finite_or_null_sql(name)} AS {name}" for name in NUMERIC_FEATURES)},
       {", ".join(CATEGORICAL_FEATURES)}, is_high_risk
FROM model_ready
WHERE recency IS NOT NULL AND frequency IS NOT NULL AND isfinite(monetary)"""

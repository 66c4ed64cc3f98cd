"""DuckDB reference SQL for the feature and label queries."""

from txnscore.queries.shared_sql import (
    AGGREGATE_SELECT_LIST,
    CUSTOMER_CTES,
    FEATURE_SELECT_LIST,
    FEED_CTES,
    CUSTOMER_AGGREGATE_EXPRS,
    TRANSACTION_SELECT_LIST,
    days_between_sql,
)
from txnscore.schema import TRANSACTION_COLUMNS

IS_LATEST = f"""row_number() OVER (
    PARTITION BY customer_id
    ORDER BY moment DESC, loaded_at, {", ".join(f"{name} NULLS LAST" for name in TRANSACTION_COLUMNS)}) = 1"""

CUSTOMER_AGGREGATES = f"""
WITH {FEED_CTES} SELECT customer_id, {CUSTOMER_AGGREGATE_EXPRS} FROM feed WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CUSTOMER_FEATURES = f"WITH {CUSTOMER_CTES} SELECT * FROM customers"

CUSTOMER_RFM = f"""
WITH {CUSTOMER_CTES} SELECT *, (SELECT max(moment) + INTERVAL 1 DAY FROM eligible) AS snapshot_time FROM rfm"""

RFM_AT_SNAPSHOT = f"""
WITH {CUSTOMER_CTES}
SELECT customer_id, {days_between_sql("max(moment)", "TIMESTAMP '2025-07-01'")} AS recency,
       count(transaction_id) AS frequency, sum(transaction_value) AS monetary
FROM eligible GROUP BY customer_id"""

MONTHLY_RFM = f"""
WITH {CUSTOMER_CTES},
snapshots AS (
    SELECT unnest(generate_series(date_trunc('month', min(moment))::TIMESTAMP,
                                  date_trunc('month', max(moment)) + INTERVAL 1 MONTH,
                                  INTERVAL 1 MONTH)) AS snapshot_time
    FROM eligible)
SELECT snapshot_time, customer_id, {days_between_sql("max(moment)", "snapshot_time")} AS recency,
       count(transaction_id) AS frequency, sum(transaction_value) AS monetary
FROM eligible JOIN snapshots ON moment < snapshot_time
GROUP BY snapshot_time, customer_id"""

SIGNED_AMOUNT_FEATURES = f"""
WITH {FEED_CTES}
SELECT customer_id,
       count(transaction_id) AS total_transactions,
       avg(amount) AS avg_transaction_amount,
       stddev_samp(amount) AS std_transaction_amount,
       coalesce(sum(amount), 0) AS total_transaction_value,
       count(DISTINCT product_category) AS unique_product_categories,
       {days_between_sql("max(moment)", "(SELECT max(moment) FROM timed)")} + 1 AS recency,
       count(transaction_id) AS frequency,
       coalesce(sum(amount), 0) AS monetary
FROM timed WHERE customer_id IS NOT NULL GROUP BY customer_id"""

ENRICHED_TRANSACTIONS = f"""
WITH {CUSTOMER_CTES} SELECT {TRANSACTION_SELECT_LIST}, {AGGREGATE_SELECT_LIST}, recency, frequency, monetary FROM enriched"""

LATEST_TRANSACTIONS = f"""
WITH {FEED_CTES} SELECT {TRANSACTION_SELECT_LIST} FROM timed WHERE customer_id IS NOT NULL QUALIFY {IS_LATEST}"""

LABELLED_TRANSACTIONS = f"""
WITH {FEED_CTES}
SELECT {TRANSACTION_SELECT_LIST}, coalesce(is_high_risk, 0) AS is_high_risk
FROM feed LEFT JOIN risk_labels USING (customer_id)"""

_LABEL_JOIN = "raw_transactions JOIN risk_labels USING (customer_id)"
LABEL_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{outcome}' AS outcome, {row_count_expr}::BIGINT AS n_rows, count(DISTINCT customer_id) AS n_customers,
           {uses_default} AS takes_default
    FROM {source}"""
    for outcome, row_count_expr, uses_default, source in [
        (
            "labelled",
            "count(*)",
            False,
            f"{_LABEL_JOIN} WHERE is_high_risk IS NOT NULL",
        ),
        ("undecided", "count(*)", True, f"{_LABEL_JOIN} WHERE is_high_risk IS NULL"),
        (
            "no_label",
            "count(customer_id)",
            True,
            "raw_transactions ANTI JOIN risk_labels USING (customer_id)",
        ),
        ("no_customer", "count(*)", True, "raw_transactions WHERE customer_id IS NULL"),
        (
            "unused_label",
            "0",
            False,
            "risk_labels ANTI JOIN raw_transactions USING (customer_id)",
        ),
    ]
)

TRAINING_FRAME = f"""
WITH {CUSTOMER_CTES}
SELECT transaction_id, customer_id, {FEATURE_SELECT_LIST}, coalesce(is_high_risk, 0) AS is_high_risk
FROM enriched LEFT JOIN risk_labels USING (customer_id)"""

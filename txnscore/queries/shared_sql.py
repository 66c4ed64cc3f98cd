"""CTEs and expressions shared by the DuckDB reference queries."""

from txnscore.schema import AGGREGATE_COLUMNS, MODEL_FEATURES, TRANSACTION_COLUMNS

TRANSACTION_SELECT_LIST = ", ".join(TRANSACTION_COLUMNS)
AGGREGATE_SELECT_LIST = ", ".join(AGGREGATE_COLUMNS)
FEATURE_SELECT_LIST = ", ".join(MODEL_FEATURES)


def finite_or_null_sql(column: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column} END"


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses an ISO timestamp, ignoring any UTC offset. Invalid strings become null."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
    return rf"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'
        THEN try_cast(regexp_replace({column}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END"""


def days_between_sql(start: str, end: str) -> str:
    """Build SQL for the number of 24-hour periods between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400000000)::BIGINT"


def unpivot_sql(table: str, columns: tuple[str, ...], dtype: str) -> str:
    """Build SQL that unpivots columns into rows of ``column_name`` and ``v``."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name}::{dtype} AS v FROM {table}"
        for name in columns
    )


CUSTOMER_AGGREGATE_EXPRS = """
    count(*) AS total_transactions,
    avg(amount) AS avg_transaction_amount,
    coalesce(stddev_samp(amount), 0) AS std_transaction_amount,
    coalesce(sum(transaction_value), 0) AS total_transaction_value,
    count(DISTINCT product_category) AS unique_product_categories"""

CALENDAR_FEATURE_EXPRS = """
    hour(moment)::INT AS transaction_hour,
    day(moment)::INT AS transaction_day,
    month(moment)::INT AS transaction_month,
    year(moment)::INT AS transaction_year,
    (hour(moment) * 60 + minute(moment))::INT AS minutes_since_midnight,
    (isodow(moment) >= 6)::INT AS is_weekend"""

FEED_CTES = f"""
feed AS (
    SELECT * REPLACE ({finite_or_null_sql("amount")} AS amount, {finite_or_null_sql("transaction_value")} AS transaction_value),
           {parse_timestamp_sql("transaction_start_time")} AS moment
    FROM raw_transactions),
cleaned AS (
    SELECT * REPLACE (coalesce(provider_id, 'Unknown') AS provider_id,
                      coalesce(product_category, 'Unknown') AS product_category,
                      coalesce(channel_id, 'Unknown') AS channel_id)
    FROM feed WHERE amount IS NOT NULL AND transaction_value IS NOT NULL),
timed AS (SELECT * REPLACE (moment AS transaction_start_time), {CALENDAR_FEATURE_EXPRS} FROM feed WHERE moment IS NOT NULL)"""

CUSTOMER_CTES = f"""{FEED_CTES},
eligible AS (SELECT * FROM timed WHERE customer_id IS NOT NULL AND transaction_value IS NOT NULL),
rfm AS (
    SELECT customer_id,
           {days_between_sql("max(moment)", "(SELECT max(moment) FROM eligible)")} + 1 AS recency,
           count(transaction_id) AS frequency,
           sum(transaction_value) AS monetary
    FROM eligible GROUP BY customer_id),
customers AS (
    SELECT * FROM (SELECT customer_id, {CUSTOMER_AGGREGATE_EXPRS} FROM timed WHERE customer_id IS NOT NULL GROUP BY customer_id)
    LEFT JOIN rfm USING (customer_id)),
enriched AS (SELECT * FROM timed LEFT JOIN customers USING (customer_id))"""

"""DuckDB batch queries for the expected output of the transaction streams."""

from txnscore.queries.shared_sql import (
    CALENDAR_FEATURE_EXPRS,
    CUSTOMER_CTES,
    FEED_CTES,
    TRANSACTION_SELECT_LIST,
)

CLEANED_FEED = f"""
WITH {FEED_CTES}
SELECT {TRANSACTION_SELECT_LIST}, {CALENDAR_FEATURE_EXPRS}
FROM (SELECT * REPLACE (moment AS transaction_start_time) FROM cleaned WHERE moment IS NOT NULL)"""

CURRENT_RFM = f"""
WITH {CUSTOMER_CTES}
SELECT * FROM (SELECT customer_id, max(moment) AS last_time FROM eligible GROUP BY customer_id)
JOIN rfm USING (customer_id)"""

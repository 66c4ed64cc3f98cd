"""Column names, types and feature lists shared by all jobs."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

log = logging.getLogger(__name__)

CUSTOMER_COL = "customer_id"
TIME_COL = "transaction_start_time"
LABEL_COL = "is_high_risk"
ROW_ID_COL = "row_id"

# Maps each transaction column to its name in delivered files and scoring requests.
HEADER_NAMES = {
    "transaction_id": "TransactionId",
    "customer_id": "CustomerId",
    "amount": "Amount",
    "transaction_value": "Value",
    "country_code": "CountryCode",
    "provider_id": "ProviderId",
    "product_category": "ProductCategory",
    "channel_id": "ChannelId",
    "transaction_start_time": "TransactionStartTime",
    "pricing_strategy": "PricingStrategy",
    "fraud_result": "FraudResult",
}
TRANSACTION_COLUMNS = tuple(HEADER_NAMES)

# Transaction IDs are arbitrary strings in delivered files and integers in the feed.
DELIVERY_TYPES = dict.fromkeys(TRANSACTION_COLUMNS, "string") | {
    "amount": "double",
    "transaction_value": "double",
    "country_code": "bigint",
    "fraud_result": "int",
}
FEED_TYPES = DELIVERY_TYPES | {
    "transaction_id": "bigint",
    "memo": "string",
    "loaded_at": "timestamp_ntz",
}
REQUEST_TYPES = {
    "request_id": "string",
    "received_at": "timestamp_ntz",
    "request_body": "string",
}

AMOUNT_COLUMNS = ("amount", "transaction_value")
AGGREGATE_COLUMNS = (
    "total_transactions",
    "avg_transaction_amount",
    "std_transaction_amount",
    "total_transaction_value",
    "unique_product_categories",
)
RFM_COLUMNS = ("recency", "frequency", "monetary")
DATE_PARTS = ("transaction_hour", "transaction_day", "transaction_month")
CALENDAR_FEATURES = (
    *DATE_PARTS,
    "transaction_year",
    "minutes_since_midnight",
    "is_weekend",
)

# Model features, in input order.
NUMERIC_FEATURES = (*AMOUNT_COLUMNS, *AGGREGATE_COLUMNS, *RFM_COLUMNS, *DATE_PARTS)
CATEGORICAL_FEATURES = (
    "channel_id",
    "provider_id",
    "product_category",
    "pricing_strategy",
    "country_code",
)
MODEL_FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

# All numeric features of an enriched transaction, including three that the models do not use.
ALL_NUMERIC_FEATURES = (
    *AMOUNT_COLUMNS,
    *AGGREGATE_COLUMNS,
    *RFM_COLUMNS,
    *CALENDAR_FEATURES,
)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots, spaces and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename source headers, such as ``CustomerId``, to the canonical column names that operators expect."""
    header_to_column = {header: name for name, header in HEADER_NAMES.items()}
    return df.toDF(*[header_to_column.get(name, name) for name in df.columns])


def require_columns(df: DataFrame, names: Iterable[str], operation: str) -> None:
    """Raise ``ValueError`` listing the missing columns if the DataFrame lacks any of ``names``."""
    columns = df.columns
    missing = [name for name in names if name not in columns]
    if missing:
        raise ValueError(
            f"{operation} needs the column(s) {', '.join(missing)}; the input has {', '.join(columns)}"
        )


def get_present_columns(
    df: DataFrame, names: Iterable[str], operation: str
) -> list[str]:
    """Return the optional columns present in the DataFrame and log a warning for any that are missing."""
    columns, names = df.columns, list(names)
    missing = [name for name in names if name not in columns]
    if missing:
        log.warning(
            "%s goes without the absent column(s) %s", operation, ", ".join(missing)
        )
    return [name for name in names if name in columns]


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns, including IDs."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]

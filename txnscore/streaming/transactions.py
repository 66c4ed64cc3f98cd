"""Streaming jobs that clean the transaction feed and incrementally update RFM metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnscore.functions.times import calendar_features
from txnscore.operators.cleaning import (
    fill_missing_categories,
    has_valid_amounts,
    parse_transaction_time,
)
from txnscore.operators.rfm import aggregate_customer_activity, with_recency
from txnscore.schema import (
    CALENDAR_FEATURES,
    CUSTOMER_COL,
    FEED_TYPES,
    RFM_COLUMNS,
    TIME_COL,
    TRANSACTION_COLUMNS,
    to_ddl,
)
from txnscore.streaming.sinks import (
    read_append_sink,
    read_upsert_sink,
    start_append_sink,
    start_upsert_sink,
)

_CLEANED_TYPES = (
    {name: FEED_TYPES[name] for name in TRANSACTION_COLUMNS}
    | {TIME_COL: "timestamp_ntz"}
    | dict.fromkeys(CALENDAR_FEATURES, "int")
)
_CLASSIFIED_TYPES = _CLEANED_TYPES | {
    "reason": "string",
    "original": f"struct<{to_ddl(FEED_TYPES)}>",
    "outcome": "string",
}
_ACTIVITY_TYPES = {
    CUSTOMER_COL: "string",
    "last_time": "timestamp_ntz",
    "frequency": "bigint",
    "monetary": "double",
}


def start_cleaning(
    feed_df: DataFrame, output_folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume cleaning the feed. Each row is either cleaned or quarantined with its raw values and a reason."""
    reason = F.when(~has_valid_amounts().eqNullSafe(True), "missing_amount").when(
        F.isnull(TIME_COL), "bad_time"
    )
    parsed_df = feed_df.withColumns(
        {"original": F.struct(*FEED_TYPES), TIME_COL: parse_transaction_time(feed_df)}
    )
    validated_df = parsed_df.withColumn("reason", reason)
    is_quarantined = F.col("reason").isNotNull()
    classified_df = fill_missing_categories(validated_df).withColumns(
        calendar_features(TIME_COL)
        | {
            "original": F.when(is_quarantined, F.col("original")),
            "outcome": F.when(is_quarantined, "set_aside").otherwise("cleaned"),
        }
    )
    return start_append_sink(
        classified_df.select(*_CLASSIFIED_TYPES), output_folder, "outcome", interval
    )


def read_cleaned(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the transactions cleaned so far, with their calendar features."""
    return (
        read_append_sink(spark, output_folder, _CLASSIFIED_TYPES)
        .filter("outcome = 'cleaned'")
        .select(*_CLEANED_TYPES)
    )


def read_quarantined(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the rows quarantined so far, each with its ``reason``."""
    classified_df = read_append_sink(spark, output_folder, _CLASSIFIED_TYPES)
    return classified_df.filter("outcome = 'set_aside'").select("original.*", "reason")


def start_rfm(
    feed_df: DataFrame, output_folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume the per-customer RFM aggregation. The state holds three values per customer."""
    return start_upsert_sink(
        aggregate_customer_activity(feed_df), output_folder, [CUSTOMER_COL], interval
    )


def read_rfm(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the current RFM metrics. Recency is computed at read time, so it also increases for inactive customers."""
    activity_df = read_upsert_sink(
        spark, output_folder, _ACTIVITY_TYPES, [CUSTOMER_COL]
    )
    return with_recency(activity_df).select(CUSTOMER_COL, "last_time", *RFM_COLUMNS)
